"""Large loads shuffle keys, and shuffle full rows only for matching keys."""

import json
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import measure_shuffle_bytes, create_df, rows, settings
from tiffin import PartitionBy, Partitioning, Warehouse
from tiffin.operators.keys import (
    compact_parent_lookup,
    assign_ids,
    hashed_id,
    id_registry_spec,
    materialize_with_foreign_keys,
    with_foreign_key,
)
from tiffin.plans import detail, dimensions, polling, sales, staging, tables
from tiffin.plans.increments import Increment
from tiffin.plans.integrity import find_key_violations
from tiffin.sources.courier_service import CourierService
from tiffin.storage.scratch import Scratch
from tiffin.storage.table import TableSpec, WriteCounts
from tiffin.streaming.counts import read_batch_counts, stage_batch

TABLE_SPEC = TableSpec(
    "layer",
    "things",
    "key bigint, line int, version int, text string",
    ("key", "line"),
    ("version",),
    dated_by="make_date(2025, version, 1)",
)
# Synthetic, incompressible text payload.
TEXT = "concat(sha2(string(id), 512), sha2(string(-id - 1), 512))"
TEXT_BYTES = 256


@pytest.fixture(autouse=True)
def too_large_to_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def create_records_df(spark, start, end, version, line=0):
    return spark.range(start, end, 1, 2).selectExpr(
        "id AS key", f"{line} line", f"{version} version", f"{TEXT} text"
    )


def collect_key_ranges(table):
    return rows(
        table.read()
        .groupBy("version", "line")
        .agg(F.min("key"), F.max("key"), F.count("*"))
    )


def test_large_upserts_shuffle_only_matched_rows(spark, tmp_path):
    table = Warehouse.temporary(spark).table(TABLE_SPEC)
    write_counts = []
    first_df = create_records_df(spark, 0, 10_000, 2).union(
        create_records_df(spark, 30_000, 30_010, 9)
    )
    second_df = (
        create_records_df(spark, 9900, 20_000, 3)
        .union(create_records_df(spark, 0, 50, 1))
        .union(create_records_df(spark, 50, 60, 2))
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        tmp_path / "log",
        lambda: write_counts.extend(map(table.upsert, (first_df, second_df))),
    )
    assert write_counts == [
        WriteCounts(inserted=10_010),
        WriteCounts(inserted=10_000, updated=100),
    ]
    assert collect_key_ranges(table) == [
        (2, 0, 0, 9899, 9900),
        (3, 0, 9900, 19_999, 10_100),
        (9, 0, 30_000, 30_009, 10),
    ]
    assert table.written_since(1).count() == 10_100
    assert not any("2025-09" in file for file in table.changes_since(1).inputFiles())
    assert (table.upsert(second_df), table.last_load) == (WriteCounts(), 2)
    assert shuffle_bytes < 0.15 * 20_000 * TEXT_BYTES


@pytest.mark.parametrize("by_keys", [True, False])
def test_large_restatement_deletes_and_reinserts_only_within_scope(spark, by_keys):
    table = Warehouse.temporary(spark).table(TABLE_SPEC)
    keys_df = spark.range(6000).selectExpr("int(id % 3000) AS key")
    scope = keys_df if by_keys else F.col("key") < 3000
    table.upsert(create_records_df(spark, 0, 5000, 2))
    batch_df = create_records_df(spark, 0, 1000, 1).union(
        create_records_df(spark, 500, 1500, "int(NULL)", line=1)
    )
    assert table.restate(batch_df, scope) == WriteCounts(
        inserted=1000, updated=1000, deleted=2000
    )
    assert collect_key_ranges(table) == [
        (None, 1, 500, 1499, 1000),
        (1, 0, 0, 999, 1000),
        (2, 0, 3000, 4999, 2000),
    ]
    assert table.restate(create_records_df(spark, 0, 3000, 1), scope) == WriteCounts(
        inserted=2000, deleted=1000
    )
    assert collect_key_ranges(table) == [
        (1, 0, 0, 2999, 3000),
        (2, 0, 3000, 4999, 2000),
    ]


def test_large_key_lookup_does_not_shuffle_unmatched_rows(spark, tmp_path):
    table = Warehouse.temporary(spark).table(TABLE_SPEC)
    keys_df = spark.range(0, 30_000, 10).toDF("key")
    actual = []
    table.upsert(create_records_df(spark, 0, 30_000, 1))
    shuffle_bytes = measure_shuffle_bytes(
        spark, tmp_path / "log", lambda: actual.extend(rows(table.rows_for(keys_df)))
    )
    assert [key for key, *_ in actual] == list(range(0, 30_000, 10))
    assert shuffle_bytes < 0.25 * 30_000 * TEXT_BYTES
    assert set(actual) <= set(rows(table.rows_for(keys_df, exact=False)))


def test_key_checks_shuffle_text_only_for_duplicate_keys(spark, tmp_path):
    warehouse = Warehouse.temporary(spark)
    spec = TableSpec("layer", "texts", "text string", ("text",))
    violations = []
    warehouse.table(spec).append(
        create_records_df(spark, 0, 5000, 1).union(create_records_df(spark, 7, 8, 1))
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        tmp_path / "log",
        lambda: violations.extend(rows(find_key_violations(warehouse, [spec], {}))),
    )
    assert violations == [
        ("texts key", 0, create_records_df(spark, 7, 8, 1).first().text, 2)
    ]
    assert shuffle_bytes < 0.2 * 5000 * TEXT_BYTES


def test_compact_parent_lookup_resolves_all_keys_from_only_missing_and_reassigned_ids(
    spark,
):
    parents_df = create_df(
        spark,
        "key string, id bigint",
        [("usual", None), ("moved", 7), ("childless", 8)],
    )
    parents_df = parents_df.withColumn("id", F.coalesce("id", hashed_id(["key"])))
    children_df = create_df(
        spark,
        "key string",
        [("usual",), ("usual",), ("moved",), ("moved",), ("missing",), (None,)],
    )
    compact_df = compact_parent_lookup(parents_df, children_df, Scratch(spark))
    assert rows(compact_df, "key", "id") == [
        (None, None),
        ("missing", None),
        ("moved", 7),
    ]
    actual, expected = (
        rows(with_foreign_key(children_df, lookup_df, "key", "ref"))
        for lookup_df in (compact_df, parents_df)
    )
    assert actual == expected


def test_first_run_prefilters_rows_by_key_with_few_false_positives(spark):
    warehouse = Warehouse.temporary(spark)
    warehouse.table(TABLE_SPEC).upsert(create_records_df(spark, 0, 5000, 1))
    actual = rows(
        Increment(warehouse, {}, Scratch(spark)).narrowed(
            TABLE_SPEC, spark.range(50).toDF("key")
        ),
        "key",
    )
    assert actual[:50] == [(key,) for key in range(50)] and len(actual) < 55


def generate_order_versions(spark):
    """Generate 12,000 synthetic orders, the first 100 of which have a second version."""
    update_ts_expr = "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, id)"
    columns = (
        "string(id % 12000) AS object_id",
        f"{update_ts_expr} AS update_ts",
        f"{TEXT} AS object_value",
    )
    return spark.range(0, 12_100, 1, 2).selectExpr(*columns)


def test_staging_shuffles_only_documents_with_multiple_versions(spark, tmp_path):
    warehouse = Warehouse.temporary(spark)
    versions_df = generate_order_versions(spark)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        tmp_path / "log",
        lambda: staging.run_load(warehouse, staging.ORDERS, versions_df),
    )
    assert rows(warehouse.read(staging.ORDERS.table)) == rows(
        staging.ORDERS.table.latest(versions_df)
    )
    assert shuffle_bytes < 0.2 * 12_000 * TEXT_BYTES


def test_sales_facts_shuffle_only_lines_with_duplicate_keys(spark, tmp_path):
    line_cols = (
        "string(id % 5000) order_key",
        "'p' product_id",
        "id event_id",
        "0 position",
        "string(NULL) reason",
    )
    validated_df = spark.range(0, 5050, 1, 2).selectExpr(*line_cols, f"{TEXT} text")
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        tmp_path / "log",
        lambda: actual.extend(
            rows(sales.build_sales_facts(validated_df, is_kept=True))
        ),
    )
    assert len(actual) == 5000 and actual == rows(sales.build_sales_facts(validated_df))
    assert shuffle_bytes < 0.2 * 5000 * TEXT_BYTES


def test_product_join_does_not_shuffle_valid_payment_lines_with_default_ids(
    spark, tmp_path
):
    def build_lines_expr(product_expr):
        amount_fields = (
            "1 quantity, 1 price, 1 product_cost, 0 bonus_payment, 0 bonus_grant"
        )
        return f"array(struct({product_expr} product_id, {amount_fields}, {TEXT} text)) lines"

    event_cols = (
        "id event_id",
        "5 event_ts",
        "true readable",
        "string(id) order_key",
        "false has_gaps",
    )
    product_expr = "CASE id WHEN 1 THEN 'moved' WHEN 2 THEN 'later' WHEN 3 THEN 'unknown' ELSE 'usual' END"
    payments_df = Scratch(spark).keep(
        spark.range(0, 5000, 1, 2).selectExpr(
            *event_cols, build_lines_expr(product_expr)
        )
    )
    orders_df = spark.range(1, 5000, 1, 2).selectExpr(
        "id", "string(id) order_key", "0 order_ts"
    )
    actual = []
    product_rows = [("usual", None, 0, 9), ("moved", 7, 0, 9), ("later", None, 6, 9)]
    products_df = create_df(
        spark,
        "product_id string, id bigint, active_from int, active_to int",
        product_rows,
    )
    products_df = products_df.withColumn(
        "id", F.coalesce("id", hashed_id(["product_id"]))
    )
    validated_df = sales.validate_payments(payments_df, orders_df, products_df)
    shuffle_bytes = measure_shuffle_bytes(
        spark, tmp_path / "log", lambda: actual.extend(validated_df.collect())
    )
    reasons = {row.event_id: row.reason for row in actual if row.reason}
    ids = dict(rows(products_df, "product_id", "id"))
    assert reasons == {
        0: "unknown_order",
        2: "product_not_active",
        3: "unknown_product",
    }
    assert len(actual) == 5000 and all(
        row.product_ref == ids.get(row.product_id) for row in actual
    )
    assert shuffle_bytes < 1.8 * 5000 * TEXT_BYTES


def test_monthly_partitioned_table_avoids_bloom_filter_overhead(spark, tmp_path):
    def measure_table_bytes(partition_by):
        warehouse_dir = tmp_path / partition_by.name
        table = Warehouse(
            spark, str(warehouse_dir), Partitioning(partition_by, key_ranges=1)
        ).table(TABLE_SPEC)
        table.upsert(create_records_df(spark, 0, 20_000, 1).drop("text"))
        return sum(file.stat().st_size for file in warehouse_dir.rglob("*.parquet"))

    assert measure_table_bytes(PartitionBy.MONTH) < 0.5 * measure_table_bytes(
        PartitionBy.DAY
    )


def test_deduplication_across_files_does_not_shuffle_single_version_rows(
    spark, tmp_path
):
    versions_df = Scratch(spark).keep(generate_order_versions(spark))
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        tmp_path / "log",
        lambda: actual.extend(rows(staging.ORDERS.staged(versions_df))),
    )
    assert actual == rows(staging.ORDERS.table.latest(versions_df))
    assert shuffle_bytes < 0.2 * 12_000 * TEXT_BYTES


def test_initial_id_assignment_does_not_shuffle_natural_keys(spark, tmp_path):
    registry = Warehouse.temporary(spark).table(
        id_registry_spec(TableSpec("layer", "texts", "text string", ("text",)))
    )
    texts_df = create_records_df(spark, 0, 5000, 1).select("text")
    assigned_rows = []

    def collect_assigned_ids():
        assigned_rows.extend(
            rows(assign_ids(texts_df, ["text"], registry, Scratch(spark)))
        )

    assert (
        measure_shuffle_bytes(spark, tmp_path / "log", collect_assigned_ids)
        < 0.1 * 5000 * TEXT_BYTES
    )
    assert assigned_rows == rows(texts_df.withColumn("id", hashed_id(["text"])))
    assert assigned_rows == rows(
        registry.read().filter("issued_on IS NULL").select("owner.text", "id")
    )


def generate_staged_deliveries(spark, start, end, rate=5):
    """Generate synthetic deliveries with long IDs, matching the staging table schema."""
    timestamp_cols = (
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, id) AS delivery_ts",
        "delivery_ts AS fetched_at",
    )
    value_cols = (
        "'c' courier_id",
        f"int({rate}) rate",
        "CAST(NULL AS decimal(14,2)) tip_sum",
    )
    return spark.range(start, end, 1, 2).selectExpr(
        "string(id) order_id", f"{TEXT} delivery_id", *value_cols, *timestamp_cols
    )


def test_only_deliveries_with_multiple_orders_are_shuffled(spark, tmp_path):
    warehouse = Warehouse.temporary(spark)
    batches = []
    duplicates_df = generate_staged_deliveries(spark, 0, 20, rate=3).withColumn(
        "order_id", F.lit("other")
    )
    warehouse.table(tables.STG_DELIVERIES).upsert(
        generate_staged_deliveries(spark, 0, 5000).union(duplicates_df)
    )
    increment = Increment(warehouse, {}, Scratch(spark))
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        tmp_path / "log",
        lambda: batches.append(detail.DELIVERIES.batch(increment)),
    )
    assert rows(batches[0].rows.groupBy("rate").count()) == [(3, 20), (5, 4980)]
    assert shuffle_bytes < 0.2 * 5000 * TEXT_BYTES


def test_stream_deduplication_does_not_shuffle_deliveries_with_unique_timestamps(
    spark, tmp_path
):
    def create_stream_records(start, end, polled_at):
        deliveries_df = generate_staged_deliveries(spark, start, end)
        return deliveries_df.withColumns(
            {
                "delivery_ts": F.expr("string(delivery_ts)"),
                "polled_at": F.expr(polled_at),
            }
        )

    warehouse = Warehouse.temporary(spark)
    load = staging.DELIVERIES
    poll_ts_expr = "TIMESTAMP_NTZ '2025-02-01'"
    warehouse.table(load.table).upsert(generate_staged_deliveries(spark, 0, 100))
    batch_df = create_stream_records(110, 5000, poll_ts_expr).union(
        create_stream_records(90, 110, poll_ts_expr).withColumn(
            "fetched_at", F.expr(poll_ts_expr)
        )
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        tmp_path / "log",
        lambda: stage_batch(warehouse, "pages", load, 0, batch_df),
    )
    assert rows(
        read_batch_counts(warehouse), "rows_read", "rows_inserted", "rows_updated"
    ) == [(4910, 4900, 0)]
    assert shuffle_bytes < 1.6 * 5000 * TEXT_BYTES


def test_orders_with_default_parent_ids_are_shuffled_once_without_broadcast(
    spark, tmp_path
):
    warehouse = Warehouse.temporary(spark)
    order_ts_expr = "TIMESTAMP_NTZ '2025-01-01'"
    results = []
    user_expr = "CASE id WHEN 1 THEN 'moved' WHEN 2 THEN 'missing' WHEN 3 THEN NULL ELSE 'usual' END AS user_id"
    order_cols = (
        f"{TEXT} order_key",
        "true readable",
        "'CLOSED' order_status",
        f"{order_ts_expr} order_ts",
        "'r' restaurant_id",
    )
    warehouse.table(tables.PARSED_ORDERS).upsert(
        spark.range(0, 5000, 1, 2).selectExpr(*order_cols, user_expr)
    )
    users_df = create_df(
        spark, "user_id string, id bigint", [("usual", None), ("moved", 7)]
    )
    users_df = users_df.withColumn("id", F.coalesce("id", hashed_id(["user_id"])))
    warehouse.table(tables.DM_USERS).upsert(users_df)
    for spec in (tables.DM_RESTAURANTS, tables.DM_TIMESTAMPS):
        parent_df = spark.sql(f"SELECT 'r' restaurant_id, {order_ts_expr} ts")
        warehouse.table(spec).upsert(parent_df.withColumn("id", hashed_id(spec.key)))

    def resolve_foreign_keys():
        batch = detail.ORDERS.batch(Increment(warehouse, {}, Scratch(spark)))
        results.extend(
            [
                rows(batch.rows, "user_id", "user_ref"),
                rows(batch.rejected, "user_id", "reason"),
            ]
        )

    assert (
        measure_shuffle_bytes(spark, tmp_path / "log", resolve_foreign_keys)
        < 1.5 * 5000 * TEXT_BYTES
    )
    assert len(results[0]) == 4998 and set(results[0]) == set(rows(users_df))
    assert results[1] == [(None, "unknown_user"), ("missing", "unknown_user")]


def test_lines_of_always_active_products_are_validated_once_per_product(
    spark, tmp_path
):
    amount_fields = (
        "1 quantity, 1 price, 1 product_cost, 0 bonus_payment, 0 bonus_grant"
    )
    lines_expr = f"transform(sequence(0, IF(id < 2, 50, 49)), n -> struct(string(n) product_id, {amount_fields})) lines"
    event_cols = (
        "xxhash64(id) event_id",
        "id event_ts",
        "true readable",
        "string(id) order_key",
        "false has_gaps",
    )
    payments_df = Scratch(spark).keep(
        spark.range(0, 2000, 1, 2).selectExpr(*event_cols, lines_expr)
    )
    orders_df = spark.range(0, 2000, 1, 2).selectExpr(
        "id", "string(id) order_key", "0 order_ts"
    )
    actual = []
    products_df = spark.range(51).selectExpr(
        "string(id) product_id", "0 active_from", "IF(id = 50, 1, 2000) active_to"
    )
    validated_df = sales.validate_payments(
        payments_df, orders_df, products_df.withColumn("id", hashed_id(["product_id"]))
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, tmp_path / "log", lambda: actual.extend(validated_df.collect())
    )
    assert len(actual) == 100_002
    rejected_rows = [
        (row.order_key, row.product_id, row.reason) for row in actual if row.reason
    ]
    assert rejected_rows == [("1", "50", "product_not_active")]
    assert shuffle_bytes < 6 * len(actual)


def test_materialization_omits_default_foreign_keys_and_restores_them_on_read(spark):
    def measure_file_bytes(df):
        return sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())

    lines_df = (
        spark.range(0, 20_000, 1, 2)
        .selectExpr("string(id) AS key")
        .withColumn("ref", hashed_id(["key"]))
    )
    lines_df = lines_df.union(
        create_df(
            spark,
            "key string, ref bigint",
            [("moved", 7), ("missing", None), (None, None)],
        )
    )
    materialized_df = materialize_with_foreign_keys(
        lines_df, {"ref": "key"}, Scratch(spark)
    )
    assert rows(materialized_df) == rows(lines_df)
    assert (
        measure_file_bytes(materialized_df)
        < measure_file_bytes(Scratch(spark).keep(lines_df)) - 7 * 20_000
    )


def test_poll_compares_fetched_and_stored_deliveries_with_one_shuffle_per_side(
    spark, tmp_path
):
    warehouse, polls = Warehouse.temporary(spark), []
    warehouse.table(tables.STG_DELIVERIES).upsert(
        generate_staged_deliveries(spark, 0, 4990)
    )
    source_df = generate_staged_deliveries(
        spark, 0, 5000, rate="IF(id < 7, NULL, 5)"
    ).drop("fetched_at")
    records = [
        row.asDict()
        for row in source_df.withColumn(
            "delivery_ts", F.expr("string(delivery_ts)")
        ).collect()
    ]

    def get(_, params):
        matching_records = [
            record
            for record in records
            if params.get("from", "") <= record["delivery_ts"] < params["to"]
        ]
        return json.dumps(matching_records[params["offset"] :][: params["limit"]])

    def poll():
        polls.append(
            polling.poll_deliveries(
                warehouse, CourierService(get), Scratch(spark), datetime(2025, 2, 1)
            ).run
        )

    # The comparison shuffles each side once, and the upsert shuffles the partition that it rewrites.
    assert (
        measure_shuffle_bytes(spark, tmp_path / "log", poll) < 3.6 * 5000 * TEXT_BYTES
    )
    assert (polls[0].rows_read, polls[0].rows_written) == (5000, 17)
    assert rows(
        warehouse.read(tables.STG_DELIVERIES).select(source_df.columns)
    ) == rows(source_df)


def create_warehouse_with_orders(spark, orders_df):
    """Create a warehouse with parsed orders and three restaurants, one with an ID other than its default hash."""
    warehouse = Warehouse.temporary(spark)
    restaurant_rows = [("usual", None), ("other", None), ("moved", 7)]
    restaurants_df = create_df(
        spark, "restaurant_id string, id bigint", restaurant_rows
    )
    restaurants_df = restaurants_df.withColumn(
        "id", F.coalesce("id", hashed_id(["restaurant_id"]))
    )
    warehouse.table(tables.DM_RESTAURANTS).upsert(restaurants_df)
    warehouse.table(tables.PARSED_ORDERS).upsert(orders_df)
    return warehouse


def test_only_latest_line_per_product_is_shuffled_in_full(spark, tmp_path):
    update_ts_expr = (
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, id) AS update_ts"
    )
    batches = []
    order_cols = (
        "string(id) order_key",
        update_ts_expr,
        "true readable",
        "'usual' restaurant_id",
        "1 item_count",
    )
    items_expr = f"array(struct(string(id % 1000), {TEXT}, id, 1)) items"
    warehouse = create_warehouse_with_orders(
        spark, spark.range(0, 8000, 1, 8).selectExpr(*order_cols, items_expr)
    )
    increment = Increment(warehouse, {}, Scratch(spark))
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        tmp_path / "log",
        lambda: batches.append(detail.PRODUCTS.batch(increment)),
    )
    first_seen_expr = "minute(active_from) * 60 + second(active_from)"
    actual = rows(batches[0].rows, "int(product_id)", first_seen_expr, "product_price")
    assert actual == [
        (product_id, product_id, 7000 + product_id) for product_id in range(1000)
    ]
    assert shuffle_bytes < 1.8 * 1000 * TEXT_BYTES


def test_restaurant_join_shuffles_only_orders_that_may_be_rejected(spark, tmp_path):
    restaurant_expr = "CASE id WHEN 1 THEN 'moved' WHEN 2 THEN 'missing' WHEN 3 THEN NULL ELSE 'usual' END AS restaurant_id"
    order_cols = (
        f"{TEXT} order_key",
        "id != 4 AS readable",
        restaurant_expr,
        "IF(id = 5, NULL, 0) item_count",
    )
    warehouse = create_warehouse_with_orders(
        spark, spark.range(0, 5000, 1, 2).selectExpr(*order_cols)
    )
    rejected_rows = []

    def collect_rejected_rows():
        batch = detail.PRODUCTS.batch(Increment(warehouse, {}, Scratch(spark)))
        rejected_rows.extend(
            rows(batch.rejected, "restaurant_id", "reason", "order_key")
        )

    assert (
        measure_shuffle_bytes(spark, tmp_path / "log", collect_rejected_rows)
        < 0.1 * 5000 * TEXT_BYTES
    )
    unknown_restaurants = [
        (None, "unknown_restaurant"),
        ("missing", "unknown_restaurant"),
    ]
    assert [row[:2] for row in rejected_rows] == [
        *unknown_restaurants,
        ("usual", "missing_items"),
        ("usual", "unreadable"),
    ]


def test_large_product_batch_matches_full_build_with_ties_nulls_and_multiple_restaurants(
    spark,
):
    def build_choice_expr(salt, *values):
        return f"array({', '.join(values)})[pmod(hash(id, {salt}), {len(values)})]"

    update_ts_expr = build_choice_expr(
        1, "NULL", *(f"TIMESTAMP_NTZ '2025-0{month}-01'" for month in (1, 2, 3))
    )
    restaurant_expr = build_choice_expr(
        2, "'usual'", "'other'", "'moved'", "'missing'", "NULL"
    )
    item_expr = "struct(string(nullif(pmod(hash(id, n), 2500), 0)), string(id), nullif(pmod(hash(n, id), 9), 0), 1)"
    order_cols = (
        "string(id) order_key",
        f"{update_ts_expr} update_ts",
        "true readable",
        f"{restaurant_expr} restaurant_id",
    )
    item_cols = ("3 item_count", f"transform(array(0, 1, 0), n -> {item_expr}) items")
    warehouse = create_warehouse_with_orders(
        spark, spark.range(0, 4000, 1, 2).selectExpr(*order_cols, *item_cols)
    )
    orders_df = warehouse.read(tables.PARSED_ORDERS)
    restaurants_df = warehouse.read(tables.DM_RESTAURANTS)
    batch = detail.PRODUCTS.batch(Increment(warehouse, {}, Scratch(spark)))
    assert rows(batch.rows) == rows(dimensions.products(orders_df, restaurants_df))
    assert rows(batch.rejected) == rows(
        dimensions.find_rejected_items(orders_df, restaurants_df)
    )
    assert len(set(rows(batch.rows, "restaurant_id", "active_from IS NULL"))) == 6
