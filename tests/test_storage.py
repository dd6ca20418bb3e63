"""Tests for keyed tables, journals, published results and scratch storage."""

import random
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import SimulatedJobFailure, create_df, rows, stopping_at
from tiffin import PartitionBy, Partitioning, Period, Warehouse
from tiffin.storage.journal import Journal
from tiffin.storage.scratch import Scratch
from tiffin.storage.table import TableSpec, WriteCounts

SCHEMA = "key int, version int, label string"
# Version 0 maps to January 2025, version 1 to February and so on, so an update can move a row across partitions.
TABLE_SPEC = TableSpec(
    "layer",
    "things",
    SCHEMA,
    ("key",),
    ("version",),
    dated_by="make_date(2025, version + 1, 15)",
)


@pytest.mark.parametrize(
    "dated_by", [TABLE_SPEC.dated_by, "make_date(2025, nullif(key % 4, 0), 1)", "NULL"]
)
def test_random_writes_match_dict_model(spark, warehouse, dated_by):
    rng, table, expected = (
        random.Random(7),
        warehouse.table(replace(TABLE_SPEC, dated_by=dated_by)),
        {},
    )
    for step in range(9):
        before, previous_load = dict(expected), table.last_load
        scope = range(rng.randrange(6), rng.randrange(14, 20))
        batch = {
            key: (key, rng.randrange(4), rng.choice(["x", None]))
            for key in rng.sample(scope, 7)
        }
        batch_df = create_df(spark, SCHEMA, batch.values())
        if step % 3 == 0:
            counts = table.upsert(batch_df)
            expected |= {
                key: row
                for key, row in batch.items()
                if row[1] >= before.get(key, row)[1]
            }
        else:
            keys_df = create_df(spark, "key int", [(key,) for key in [*scope, *scope]])
            counts = table.restate(
                batch_df, keys_df if step % 3 == 1 else F.col("key").isin(*scope)
            )
            expected = {
                key: row for key, row in before.items() if key not in scope
            } | batch

        changed = {key for key in expected if expected[key] != before.get(key)}
        assert rows(table.read()) == sorted(expected.values())
        assert rows(table.written_since(previous_load), "key") == [
            (key,) for key in sorted(changed)
        ]
        existing = set(before)
        assert counts == WriteCounts(
            len(changed - existing),
            len(changed & existing),
            len(existing - set(expected)),
        )
    lookup_keys_df = create_df(spark, "key int", [(8,), (9,), (9,), (12,), (None,)])
    assert rows(table.rows_for(lookup_keys_df)) == [
        expected[key] for key in (8, 9, 12) if key in expected
    ]


def test_repeated_write_commits_nothing(spark, warehouse):
    table = warehouse.table(TABLE_SPEC)
    batch_df = create_df(spark, SCHEMA, [(1, 1, "a")])
    table.upsert(batch_df)
    assert (
        table.upsert(batch_df)
        == table.restate(batch_df)
        == table.upsert(batch_df.limit(0))
        == WriteCounts()
    )
    assert (table.last_load, warehouse.superseded_folders()) == (1, [])


def test_keep_columns_retain_initial_values(spark, warehouse):
    table = warehouse.table(replace(TABLE_SPEC, keep=("label",)))
    table.upsert(create_df(spark, SCHEMA, [(1, 1, "first"), (2, 1, None)]))
    table.restate(
        create_df(spark, SCHEMA, [(1, 2, "second"), (2, 2, "second"), (3, 2, "second")])
    )
    assert rows(table.read()) == [(1, 2, "first"), (2, 2, None), (3, 2, "second")]


def test_reads_are_isolated_from_failed_and_later_writes(spark, warehouse):
    table = warehouse.table(TABLE_SPEC)
    table.upsert(create_df(spark, SCHEMA, [(1, 1, "old")]))
    snapshot_df = table.read()
    batch_df = spark.range(0, 4, 1, 4).selectExpr(
        "id AS key", "2 AS version", "'new' AS label"
    )
    with pytest.raises(PySparkException, match="bad row"):
        table.upsert(
            batch_df.withColumn(
                "label", F.expr("IF(key = 3, raise_error('bad row'), label)")
            )
        )
    with stopping_at(warehouse, "layer/things/journal", record=2):
        table.upsert(batch_df)
    assert rows(table.read()) == [(1, 1, "old")]
    assert table.upsert(batch_df) == WriteCounts(inserted=3, updated=1)
    assert rows(snapshot_df) == [(1, 1, "old")]


def test_write_rewrites_only_affected_date_partitions(spark, warehouse):
    def get_files(month):
        return set(table.read([Period.month(2025, month)]).inputFiles())

    table = warehouse.table(TABLE_SPEC)
    records = [(0, 0, "a"), (1, 1, "a"), (2, 2, "a"), (3, 2, "a")]
    table.upsert(create_df(spark, SCHEMA, records))
    january, february, march = map(get_files, (1, 2, 3))
    table.restate(create_df(spark, SCHEMA, [*records[:3], (3, 2, "b")]))
    assert (get_files(1), get_files(2)) == (january, february) and not get_files(
        3
    ) & march
    assert set(table.changes_since(1).inputFiles()) == get_files(3)

    table.upsert(create_df(spark, SCHEMA, [(0, 3, "moved")]))
    assert (get_files(1), get_files(2)) == (set(), february)
    assert set(table.changes_since(2).inputFiles()) == get_files(4)
    assert rows(table.read()) == [
        (0, 3, "moved"),
        (1, 1, "a"),
        (2, 2, "a"),
        (3, 2, "b"),
    ]
    superseded = warehouse.superseded_folders()
    assert all(any(folder in file for folder in superseded) for file in january | march)
    assert not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )


@pytest.mark.parametrize(
    ("dates", "files"), [(PartitionBy.DAY, 3), (PartitionBy.MONTH, 1)]
)
def test_table_retains_original_partitioning(spark, warehouse, dates, files):
    spec = replace(TABLE_SPEC, dated_by="make_date(2025, 1, key)")
    Warehouse(spark, warehouse.location.path, Partitioning(dates)).table(spec).ensure()
    table = warehouse.table(spec)
    table.upsert(create_df(spark, SCHEMA, [(day, 1, "a") for day in (1, 2, 3)]))
    second_day_df = table.read([Period.day(date(2025, 1, 2))])
    assert rows(second_day_df) == [(2, 1, "a")] and len(second_day_df.inputFiles()) == 1
    assert (
        table.read([Period.month(2025, 1)]).count() == 3
        and len(table.read().inputFiles()) == files
    )
    with pytest.raises(ValueError, match="another rule"):
        warehouse.read(TABLE_SPEC)


def test_snapshot_upsert_to_undated_table_rewrites_only_changed_key_range(
    spark, tmp_path
):
    table = Warehouse(spark, str(tmp_path), Partitioning(key_ranges=16)).table(
        replace(TABLE_SPEC, dated_by="NULL")
    )
    snapshot_df = spark.range(0, 1600, 1, 8).selectExpr(
        "1599 - id AS key", "1 AS version", "'a' AS label"
    )
    table.upsert(snapshot_df)
    initial_files = set(tmp_path.rglob("*.parquet"))
    assert table.upsert(
        snapshot_df.withColumn("label", F.expr("IF(key = 7, 'b', label)"))
    ) == WriteCounts(updated=1)
    [rewritten_file] = set(tmp_path.rglob("*.parquet")) - initial_files
    keys = pq.read_table(rewritten_file)["key"].to_pylist()
    assert (
        len(initial_files) == 16
        and 7 in keys
        and len(keys) < 130
        and keys == sorted(keys)
    )
    matched_df = table.rows_for(spark.range(7, 8).toDF("key"))
    assert rows(matched_df) == [(7, 1, "b")] and len(matched_df.inputFiles()) == 1


def test_append_preserves_existing_partition_rows(spark, warehouse):
    table = warehouse.table(TABLE_SPEC)
    records = [(1, 1, "a"), (2, None, "undated"), (3, 1, "a"), (4, 0, "a")]
    assert [
        table.append(create_df(spark, SCHEMA, batch))
        for batch in (records[:2], records[2:])
    ] == [WriteCounts(2)] * 2
    assert (rows(table.read()), rows(table.written_since(1))) == (records, records[2:])
    assert rows(table.read_newest(), "key") == [(1,), (3,)]


def test_added_column_uses_default_for_existing_rows(spark, warehouse):
    warehouse.table(TABLE_SPEC).upsert(create_df(spark, SCHEMA, [(1, 1, "old")]))
    evolved = warehouse.table(
        replace(
            TABLE_SPEC, columns=f"{SCHEMA}, note string, tip int", defaults={"tip": "0"}
        )
    )
    evolved.ensure()
    evolved.ensure()
    evolved.upsert(create_df(spark, f"{SCHEMA}, tip int", [(2, 1, "new", None)]))
    assert rows(warehouse.read(TABLE_SPEC)) == [
        (1, 1, "old", None, 0),
        (2, 1, "new", None, None),
    ]


def test_table_reads_commits_from_another_handle(spark, warehouse):
    assert rows(warehouse.read(TABLE_SPEC)) == []
    Warehouse(spark, warehouse.location.path).table(TABLE_SPEC).upsert(
        create_df(spark, SCHEMA, [(1, 1, "a")])
    )
    assert rows(warehouse.read(TABLE_SPEC)) == [(1, 1, "a")]


def test_journal_returns_latest_record_and_rejects_conflicting_append(warehouse):
    journal = Journal(warehouse.location)
    for version in range(11):
        assert Journal(warehouse.location).latest()[0] == version
        journal.append({"n": version}, after=version)
    with pytest.raises(FileExistsError):
        journal.append({"n": "late"}, after=10)
    assert journal.latest() == (11, {"n": 10})


def test_only_completed_version_is_published(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.published("notes")
    with warehouse.publishing("notes") as version_dir:
        (version_dir / "text").create_text("finished")
    with pytest.raises(SimulatedJobFailure), warehouse.publishing(
        "notes"
    ) as version_dir:
        (version_dir / "text").create_text("abandoned")
        raise SimulatedJobFailure
    assert (warehouse.published("notes") / "text").read_text() == "finished"


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    other_scratch_df = Scratch(spark).keep(spark.range(3))
    with Scratch(spark) as scratch:
        file = Path(urlparse(scratch.keep(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
        assert file.is_relative_to(urlparse(checkpoint_dir).path)
    assert not file.exists()
    assert other_scratch_df.count() == 3


def test_scratch_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        Scratch(session)
