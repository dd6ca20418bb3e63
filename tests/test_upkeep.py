"""Repartitioning a table must preserve both its rows and the change feed read by downstream consumers."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import rows, stopping_at
from tiffin import PartitionBy, Partitioning, Period, Warehouse
from tiffin.plans.upkeep import RepartitionResult, repartition_tables
from tiffin.storage.table import TableSpec, WriteCounts

TABLE_SPEC = TableSpec(
    "layer", "things", "key bigint, label string, day date", ("key",), dated_by="day"
)
JANUARY_DATE_EXPR = "make_date(2025, 1, int(id % 3) + 1)"


def create_records_df(spark, start, end, label="a", day="NULL"):
    return spark.range(start, end).selectExpr(
        "id AS key", f"'{label}' AS label", f"date({day}) AS day"
    )


def test_repartition_limits_write_amplification_after_eightfold_growth(
    spark, warehouse
):
    def upsert_and_count_rewritten_rows(label):
        existing_files = set(folder.rglob("*.parquet"))
        assert table.upsert(create_records_df(spark, 7, 8, label)) == WriteCounts(
            updated=1
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in set(folder.rglob("*.parquet")) - existing_files
        )

    table = warehouse.table(TABLE_SPEC)
    folder = Path(warehouse.location.path)
    table.upsert(create_records_df(spark, 0, 1000))
    assert repartition_tables(warehouse, [TABLE_SPEC], rows_per_range=500) == []
    baseline_count = upsert_and_count_rewritten_rows("b")
    table.append(create_records_df(spark, 1000, 8000))
    assert repartition_tables(warehouse, [TABLE_SPEC], 500) == [
        RepartitionResult("layer/things", "day", 16, 8000)
    ]
    assert upsert_and_count_rewritten_rows("c") < 1.2 * baseline_count
    assert table.read().count() == 8000


def test_repartition_preserves_change_feed_including_deletes(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), Partitioning(PartitionBy.MONTH, 1)).table(
        TABLE_SPEC
    )
    table.upsert(
        create_records_df(spark, 0, 9).union(
            create_records_df(spark, 9, 15, day=JANUARY_DATE_EXPR)
        )
    )
    table.restate(
        create_records_df(spark, 7, 8, "b"),
        create_records_df(spark, 7, 10).select("key"),
    )
    history = rows(table.changes_since(0))
    changes = rows(table.changes_since(1))

    assert table.repartition(Partitioning(PartitionBy.MONTH, 4)) == 9
    assert table.repartition(Partitioning(PartitionBy.DAY, 4)) == 6
    assert (
        rows(table.changes_since(0)),
        rows(table.changes_since(1)),
        len(changes),
    ) == (history, changes, 3)
    assert (table.last_load, table.changes_since(2).inputFiles()) == (2, [])
    second_day_df = table.read([Period.day(date(2025, 1, 2))])
    assert (rows(second_day_df, "key"), len(second_day_df.inputFiles())) == (
        [(10,), (13,)],
        1,
    )
    assert table.upsert(create_records_df(spark, 6, 11, "c")) == WriteCounts(
        inserted=2, updated=3
    )


def test_failed_repartition_leaves_table_unchanged_and_can_be_retried(spark, warehouse):
    table = warehouse.table(TABLE_SPEC)
    table.upsert(create_records_df(spark, 0, 40))
    with stopping_at(warehouse, "layer/things/journal", record=2):
        repartition_tables(warehouse, [TABLE_SPEC], rows_per_range=10)
    assert (table.partitioning.key_ranges, table.read().count()) == (2, 40)
    assert [
        len(repartition_tables(warehouse, [TABLE_SPEC], rows_per_range=10))
        for _ in range(2)
    ] == [1, 0]
    assert (table.partitioning.key_ranges, table.read().count()) == (4, 40)


def test_repartition_is_metadata_only_when_no_rows_move(spark, warehouse):
    table = warehouse.table(TABLE_SPEC)
    table.upsert(create_records_df(spark, 0, 3))
    table.upsert(create_records_df(spark, 0, 3, day=JANUARY_DATE_EXPR))
    files = sorted(table.read().inputFiles())
    assert table.repartition(Partitioning(key_ranges=8)) == 0
    assert (
        table.partitioning.key_ranges,
        table.last_load,
        sorted(table.read().inputFiles()),
    ) == (8, 2, files)


def test_repartition_skips_missing_tables_and_rejects_zero_rows_per_range(warehouse):
    assert (
        repartition_tables(warehouse, dates=PartitionBy.MONTH) == []
        and not warehouse.location.exists()
    )
    with pytest.raises(ValueError, match="room for a row"):
        repartition_tables(warehouse, rows_per_range=0)
