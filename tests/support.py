"""Test helpers for building small DataFrames and comparing results with each other and with their SQL specs."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.sources.raw import SCHEMAS
from tiffin.storage.warehouse import Warehouse

at = datetime.fromisoformat

# Maps a journal directory to the number of the record whose write should fail.
INJECTED_FAILURES: dict[str, int] = {}


def create_arrow_table(schema_ddl: str, records: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record, strict=True)) for record in records], schema
    )


def create_df(
    spark: SparkSession, schema_ddl: str, records: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema_ddl, records), StructType.fromDDL(schema_ddl)
    )


def normalize_rows(records: Iterable[tuple]) -> list[tuple]:
    """Round floats to remove floating-point noise, then sort the rows with nulls first."""
    rounded = (
        tuple(
            round(value, 9) if isinstance(value, float) else value for value in record
        )
        for record in records
    )
    return sorted(
        rounded, key=lambda record: [(value is not None, value) for value in record]
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows in sorted order, optionally selecting the given columns or SQL expressions."""
    return normalize_rows((df.selectExpr(*columns) if columns else df).collect())


def run_sql(statement: str, source_dir: Path | str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB statement against the raw tables in a source directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'"
        )
    return connection.sql(statement)


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_rows_scanned(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Count the rows all tasks read from files during ``action``, using an event log written to a new directory."""
    return _sum_task_metric(spark, log_dir, action, "Input Metrics", "Records Read")


def measure_shuffle_bytes(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Like :func:`measure_rows_scanned`, but return the shuffle bytes written by all tasks."""
    return _sum_task_metric(
        spark, log_dir, action, "Shuffle Write Metrics", "Shuffle Bytes Written"
    )


def _sum_task_metric(
    spark: SparkSession,
    log_dir: Path,
    action: Callable[[], object],
    group: str,
    metric: str,
) -> int:
    log_dir.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_args = ("log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()))
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *log_args, conf, context.hadoopConfiguration()
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    tasks = (
        json.loads(line)
        for line in (log_dir / "log").read_text().split("\n")
        if "TaskEnd" in line[:40]
    )
    return sum(
        task.get("Task Metrics", {}).get(group, {}).get(metric, 0) for task in tasks
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(warehouse: Warehouse, journal: str, record: int) -> Iterator[None]:
    """Inject a failure just before the given record number is written to a journal, and expect the block to raise."""
    journal_dir = (warehouse.location / journal).path
    INJECTED_FAILURES[journal_dir] = record
    with pytest.raises(Exception, match="stopped as planned"):
        yield
    del INJECTED_FAILURES[journal_dir]


def run_in_background(
    request: pytest.FixtureRequest, action: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``action`` to a thread pool for the ``name`` parameter of each selected test that uses the fixture.

    Small Spark jobs benefit from running concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(action, name)
        for name in (test.callspec.params["name"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)
