"""Tests for the physical plan properties that determine how jobs scale."""

import re
from datetime import date

import pytest

from tests.support import get_final_plan, settings
from tiffin import Period, Sources
from tiffin.catalog import QUERIES
from tiffin.operators.joins import lookup_join, semi_join
from tiffin.operators.merge import latest_per_key
from tiffin.plans import staging
from tiffin.plans.marts import read_order_totals
from tiffin.storage.scratch import materialize
from tiffin.storage.table import TableSpec

# Simulate terabyte-scale planning on a few megabytes: disable automatic broadcasts and lower the skew thresholds.
CLUSTER_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "ledger_violations",
        "settlement_rollup",
        "peak_orders_in_flight",
        "approx_hot_keys",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, folder, name):
    plan = get_physical_plan(QUERIES[name](spark, folder))
    assert not re.findall(
        "Python|InPandas|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


def test_json_is_parsed_once_when_filtering_on_multiple_fields(spark, folder):
    lines_df = QUERIES["payment_lines"](spark, folder).where(
        "order_key IS NOT NULL AND price > 0 AND account_id > 0"
    )
    plan = lines_df._jdf.queryExecution().optimizedPlan().toString()
    # Expect one typed parse plus the raw-token fallback for documents that do not match the schema.
    assert (plan.count("from_json("), plan.count("regexp_extract_all(")) == (2, 1)


def test_cursor_and_run_date_filters_are_pushed_down(spark, folder):
    sources = Sources.from_folder(spark, folder)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThan(id,7)" in get_physical_plan(
            staging.EVENTS.pending(sources["bonus_outbox"], 7)
        )
        documents_df = staging.ORDERS.pending(sources["order_docs"], "2025-02-01")
        assert "GreaterThan(update_ts,2025-02-01" in get_physical_plan(documents_df)
        deliveries_df = staging.filter_deliveries_by_period(
            sources["delivery_feed"], Period.day(date(2025, 1, 1))
        )
        assert "LessThan(delivery_ts,2025-01-02)" in get_physical_plan(deliveries_df)


def test_lookup_join_splits_skewed_key_when_parents_are_grouped_by_join_key(spark):
    children_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    parents_df = latest_per_key(
        spark.range(300_000).selectExpr("id AS key", "id AS value"), ["key"]
    )
    with settings(spark, CLUSTER_SCALE_CONF):
        joined_df = lookup_join(children_df, parents_df, "key").selectExpr(
            "max(concat(text, value))"
        )
        assert "skew=true" in get_final_plan(joined_df)


def test_ranked_reports_apply_window_group_limit_before_shuffle(spark, loaded):
    for name in ("payout_audit_sample", "top_products_per_restaurant"):
        assert re.search(
            r"WindowGroupLimit .*Partial",
            get_physical_plan(QUERIES[name](spark, loaded.location.path)),
        )


def test_semi_join_deduplicates_skewed_keys_before_joining(spark):
    users_df = spark.range(1000).toDF("user_id")
    keys_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS user_id"
    )
    with settings(spark, CLUSTER_SCALE_CONF):
        plan = get_final_plan(semi_join(users_df, keys_df))
    assert re.search(
        r"LeftSemi.*HashAggregate.*Exchange.*HashAggregate", plan, re.DOTALL
    )


def test_small_key_lookup_prunes_partitions_and_uses_broadcast_join(spark, warehouse):
    table = warehouse.table(
        TableSpec(
            "layer",
            "events",
            "id bigint, day date, text string",
            ("id",),
            dated_by="day",
        )
    )
    for ids_df in (spark.range(1000), spark.range(1000, 1010)):
        table.upsert(
            ids_df.selectExpr("id", "make_date(2025, id div 100 + 1, 1) AS day")
        )
    assert "Join" not in get_physical_plan(table.read())
    matched_df = table.rows_for(
        materialize(table.read().where("id BETWEEN 990 AND 1004").select("id", "day"))
    )
    partitions = {
        file.split("/")[-2] for file in matched_df.inputFiles() if "=" in file
    }
    assert partitions == {"part=2025-10-01", "part=2025-11-01"}
    assert (
        "BroadcastHashJoin" in get_final_plan(matched_df) and matched_df.count() == 15
    )


def test_mart_refresh_period_is_pushed_down_to_order_and_fact_scans(spark, loaded):
    totals_df = read_order_totals(loaded, [Period.day(date(2025, 1, 20))])
    assert {file.split("/")[-2] for file in totals_df.inputFiles()} == {"part=2025-01"}
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            get_physical_plan(totals_df).count("GreaterThanOrEqual(order_ts,2025-01-20")
            == 2
        )
