"""Tests that the rows read and written by a small incremental batch do not grow with table history."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.scenario import BASE_TS, Scenario, make_order_item, make_payment_line
from tests.support import rows, measure_rows_scanned
from tiffin import (
    Partitioning,
    Warehouse,
    refresh_changed,
    run_detail,
    run_staging,
    run_warehouse,
    tables,
)
from tiffin.operators.keys import with_surrogate_ids
from tiffin.operators.pushdown import MAX_IN_LIST_SIZE
from tiffin.plans import detail
from tiffin.plans.integrity import verify_keys
from tiffin.session import run_concurrently
from tiffin.storage.scratch import Scratch
from tiffin.storage.table import TableSpec, WriteCounts

ORDERS_PER_DAY = 400
TABLE_SPEC = TableSpec(
    "layer", "things", "id bigint, key string, day date", ("key",), dated_by="day"
)


def add_sale(scenario, sale_id, product_id, order_ts):
    scenario.order(f"o{sale_id}", make_order_item(product_id), placed=order_ts)
    scenario.payment(
        sale_id, f"o{sale_id}", make_payment_line(product_id), made=order_ts
    )
    scenario.delivery(f"o{sale_id}", f"d{sale_id}", made=order_ts, fetched=order_ts)


def history(spark, folder, days):
    """Build a warehouse with ``days`` days of sales, each in a different month.

    Sale IDs are interleaved across days, so key-range pruning cannot skip any day.
    """
    scenario = Scenario()
    initial_ts = BASE_TS - timedelta(days=1000)
    scenario.restaurant("r1", saved=initial_ts)
    scenario.user("u1", saved=initial_ts)
    scenario.courier("c1")
    for day in range(days):
        for n in range(ORDERS_PER_DAY):
            add_sale(
                scenario,
                n * 20 + day,
                f"p{n % 7}",
                BASE_TS - timedelta(days=31 * day, seconds=n),
            )
    scenario.order(
        "first offer", make_order_item("rare", 80), placed=BASE_TS - timedelta(days=31)
    )
    scenario.order("last offer", make_order_item("rare", 90))
    warehouse = Warehouse(spark, str(folder), Partitioning(key_ranges=2))
    run_warehouse(warehouse, scenario.sources(spark))
    return warehouse


@pytest.fixture(scope="module")
def costs(spark, tmp_path_factory):
    """Measure rows scanned per step and total rows written for one batch, with 2 and with 20 days of history."""
    batch = Scenario()
    batch_ts = BASE_TS + timedelta(hours=1)
    row_counts = {}
    add_sale(batch, 90_000, "novelty", batch_ts)
    batch.payment(90_001, "o21", make_payment_line("p1", 5), made=batch_ts)
    batch.order("last offer", make_order_item("p1"), saved=batch_ts)
    loads = (
        partial(history, spark, tmp_path_factory.mktemp("history"), days)
        for days in (2, 20)
    )
    for warehouse in run_concurrently(spark, *loads):
        folder = Path(warehouse.location.path)
        existing_files = set(folder.rglob("*.parquet"))
        steps = {
            "staging": partial(run_staging, warehouse, batch.sources(spark)),
            "products": partial(
                run_detail,
                warehouse,
                detail.with_prerequisites(detail.PRODUCTS),
                verify=False,
            ),
            "orders and sales": partial(run_detail, warehouse, verify=False),
            "key checks": partial(
                verify_keys, warehouse, [load.table for load in detail.STAR_LOADS]
            ),
            "marts": partial(refresh_changed, warehouse),
        }
        for name, step in steps.items():
            row_counts.setdefault(name, []).append(
                measure_rows_scanned(
                    spark, tmp_path_factory.mktemp("events") / "log", step
                )
            )
        rows_written = (
            pq.read_metadata(file).num_rows
            for file in set(folder.rglob("*.parquet")) - existing_files
        )
        row_counts.setdefault("written", []).append(sum(rows_written))
        assert rows(
            warehouse.read(tables.DM_PRODUCTS).filter("product_id = 'rare'"),
            "product_price",
        ) == [(80,)]
        assert rows(
            warehouse.read(tables.FCT_PRODUCT_SALES).filter("order_key = 'o21'"),
            "total_sum",
        ) == [(5,)]
    return row_counts


@pytest.mark.parametrize(
    "step",
    ["staging", "products", "orders and sales", "key checks", "marts", "written"],
)
def test_incremental_cost_is_stable_with_10x_history(costs, step):
    short_history_cost, long_history_cost = costs[step]
    assert 0 < long_history_cost <= 1.2 * short_history_cost


def test_surrogate_id_assignment_does_not_scan_existing_ids(spark, warehouse, tmp_path):
    def assign_ids(start, end):
        return with_surrogate_ids(
            create_records_df(spark, start, end).select("key"),
            warehouse,
            TABLE_SPEC,
            Scratch(spark),
        )

    assign_ids(0, 100_000)
    assert (
        measure_rows_scanned(
            spark, tmp_path / "log", lambda: assign_ids(100_000, 100_020)
        )
        < 100
    )


def create_records_df(
    spark, start, end, day="date_add(DATE '2025-01-01', int(id DIV 1000))"
):
    return spark.range(start, end).selectExpr(
        "id", "md5(string(id)) AS key", f"{day} AS day"
    )


def get_scanned_partitions(df):
    return sorted(
        {Path(file).parent.name.partition("=")[2] for file in df.inputFiles()}
    )


def test_lookup_above_in_list_limit_reads_full_rows_only_from_matching_partitions(
    spark, warehouse
):
    table = warehouse.table(TABLE_SPEC)
    table.upsert(create_records_df(spark, 0, 20_000))
    unknown_df = create_records_df(spark, 20_000, 20_001 + MAX_IN_LIST_SIZE)
    matched_df = table.rows_for(
        unknown_df.union(create_records_df(spark, 19_500, 20_000))
        .union(create_records_df(spark, 3000, 3001))
        .select("key")
    )
    assert rows(matched_df, "id") == [(3000,), *((n,) for n in range(19_500, 20_000))]
    assert get_scanned_partitions(matched_df) == ["2025-01-04", "2025-01-20"]
    assert get_scanned_partitions(table.rows_for(unknown_df.select("key"))) == []


def test_large_batch_matches_deleted_rows_and_rows_with_changed_or_null_dates(
    spark, warehouse
):
    table = warehouse.table(TABLE_SPEC)
    end = 4010 + MAX_IN_LIST_SIZE
    table.upsert(
        create_records_df(spark, 0, 4000).union(
            create_records_df(spark, 4000, 4010, "date(NULL)")
        )
    )
    table.restate(
        create_records_df(spark, 0, 0),
        create_records_df(spark, 3000, 4000).select("key"),
    )
    batch_df = create_records_df(spark, 2990, end, "DATE '2026-01-01'")
    assert table.history_for(batch_df.select("key")).count() == 1020
    assert table.upsert(batch_df) == WriteCounts(
        inserted=1000 + MAX_IN_LIST_SIZE, updated=20
    )
    assert rows(table.read().filter("id >= 2000").groupBy("day").count()) == [
        (date(2025, 1, 3), 990),
        (date(2026, 1, 1), end - 2990),
    ]


def test_lookup_cost_for_mostly_recent_keys_is_stable_with_10x_history(spark, tmp_path):
    def measure_lookup_cost(days):
        end = days * 3000
        table = Warehouse(spark, str(tmp_path / f"{days} days")).table(TABLE_SPEC)
        table.upsert(
            create_records_df(
                spark, 0, end, "date_add(DATE '2025-01-01', int(id DIV 3000))"
            )
        )
        keys_df = (
            create_records_df(spark, end - 5000, end + 50)
            .union(create_records_df(spark, 7, 8))
            .select("key")
        )
        matched_ids = []
        cost = measure_rows_scanned(
            spark,
            tmp_path / f"log{days}",
            lambda: matched_ids.extend(rows(table.rows_for(keys_df), "id")),
        )
        assert matched_ids == [(7,), *((n,) for n in range(end - 5000, end))]
        return cost

    short_history_cost = measure_lookup_cost(6)
    long_history_cost = measure_lookup_cost(60)
    assert 0 < long_history_cost <= 1.2 * short_history_cost


def test_lookup_with_duplicate_keys_returns_each_match_once_across_all_dates(
    spark, warehouse
):
    table = warehouse.table(TABLE_SPEC)
    table.upsert(create_records_df(spark, 0, 40_000))
    table.upsert(
        create_records_df(spark, 0, 3, "DATE '9999-12-31'").union(
            create_records_df(spark, 3, 6, "date(NULL)")
        )
    )
    table.restate(
        create_records_df(spark, 0, 0), create_records_df(spark, 6, 9).select("key")
    )
    keys_df = create_records_df(spark, 0, 50_000).filter("id % 3 = 0").select("key")
    keys_df = keys_df.union(keys_df).union(keys_df.selectExpr("string(NULL)"))
    assert rows(table.rows_for(keys_df), "id") == [
        (n,) for n in range(0, 40_000, 3) if n != 6
    ]


def test_large_history_lookup_returns_both_rows_for_duplicated_keys(spark, warehouse):
    table = warehouse.table(TABLE_SPEC)
    table.upsert(create_records_df(spark, 0, 12_000))
    table.append(create_records_df(spark, 0, 3000, "DATE '2026-01-01'"))
    assert (
        table.history_for(create_records_df(spark, 0, 3000).select("key")).count()
        == 6000
    )
