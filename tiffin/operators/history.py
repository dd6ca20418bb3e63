"""Temporal operators: validity intervals, as-of joins and interval merging."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.times import OPEN_END_TS, floor_time, time_literal
from tiffin.operators.ordered import lead, lag, running_max, running_sum, scan


def build_validity_intervals(
    observations: DataFrame, key: str, ts_col: str, value_col: str
) -> DataFrame:
    """Build SCD Type 2 history, with a new ``version`` each time a key's value changes.

    Expects one observation per key and timestamp. Each version is valid from ``active_from``
    (inclusive) to ``active_to`` (exclusive).
    """
    with_previous = scan(
        observations.select(key, ts_col, value_col),
        [key],
        [ts_col],
        before=lag(value_col),
    )
    changes = with_previous.filter(f"NOT (before <=> {value_col})").selectExpr(
        key, value_col, f"{ts_col} AS active_from"
    )
    versions = scan(
        changes,
        [key],
        ["active_from"],
        version=running_sum("1"),
        active_to=lead("active_from"),
    )
    active_to = F.coalesce("active_to", time_literal(OPEN_END_TS)).alias("active_to")
    return versions.select(
        key, F.col("version").cast("int"), value_col, "active_from", active_to
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    id_cols: Sequence[str],
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same ``keys`` at or before its ``ts_col``.

    ``right`` must be unique per key and timestamp, and ``id_cols`` must identify a ``left`` row. The
    inputs are unioned, sorted and forward-filled, which avoids a Cartesian product on hot keys.
    """
    value_cols = [name for name in right.columns if name not in (*keys, ts_col)]
    tagged_right = right.select(
        *keys,
        ts_col,
        F.struct(ts_col, *value_cols).alias("_step"),
        F.lit(False).alias("_is_row"),
    )
    combined = left.withColumn("_is_row", F.lit(True)).unionByName(
        tagged_right, allowMissingColumns=True
    )
    filled = scan(
        combined, keys, [ts_col, "_is_row", *id_cols], _found=running_max("_step")
    )
    return filled.filter("_is_row").select(
        *left.columns, *(f"_found.{name}" for name in value_cols)
    )


def merge_intervals(intervals: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Merge each key's intervals (``start``, ``end``, ``weight``) that are at most ``max_gap`` apart.

    Intervals starting in the same time bucket of length ``max_gap`` always merge, so they are
    pre-aggregated. This limits the window to a few rows per day, however many intervals a key has.
    """
    aggregations = (
        F.expr("min(start) AS start"),
        F.expr("max(end) AS end"),
        F.expr("sum(weight) AS weight"),
    )
    buckets = intervals.groupBy(
        key, floor_time(F.col("start"), max_gap).alias("slot")
    ).agg(*aggregations)
    window = Window.partitionBy(key).orderBy("start")
    merge_cutoff = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(max_gap)
    sessions = buckets.withColumn("opens", F.col("start") > merge_cutoff).withColumn(
        "run", F.count_if("opens").over(window)
    )
    return sessions.groupBy(key, "run").agg(*aggregations).drop("run")
