"""Window functions over groups of any size.

A standard window processes each group in a single task. Here the rows are first range-partitioned
by group key and sort order into partitions of similar size. Each partition is scanned independently,
and a summary with one row per partition and group propagates results across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.storage.scratch import materialize

_RANGE = "_range"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Scan:
    """A window function over the SQL expression ``value``, defined by a SQL template for each of its four steps."""

    value: str
    within_range: str
    range_summary: str
    across_ranges: str
    combined: str


def running_sum(value: str) -> Scan:
    """Build a scan for the sum of a non-null ``value`` up to and including the current row."""
    return Scan(
        value,
        within_range=f"sum({{value}}) OVER ({{window}} {_CUMULATIVE_FRAME})",
        range_summary="sum({value})",
        across_ranges=f"sum({{value}}) OVER ({{window}} {_PRECEDING_FRAME})",
        combined="{within} + coalesce({carried}, 0)",
    )


def running_max(value: str) -> Scan:
    """Build a scan for the maximum non-null ``value`` up to and including the current row."""
    return Scan(
        value,
        within_range=f"max({{value}}) OVER ({{window}} {_CUMULATIVE_FRAME})",
        range_summary="max({value})",
        across_ranges=f"max({{value}}) OVER ({{window}} {_PRECEDING_FRAME})",
        combined="greatest({within}, {carried})",
    )


def lag(value: str) -> Scan:
    """Build a scan for the previous row's ``value``, which must be non-null. A group's first row gets null."""
    return Scan(
        value,
        within_range="lag({value}) OVER ({window})",
        range_summary="max_by({value}, struct({order}))",
        across_ranges="lag({value}) OVER ({window})",
        combined="coalesce({within}, {carried})",
    )


def lead(value: str) -> Scan:
    """Build a scan for the next row's ``value``, which must be non-null. A group's last row gets null."""
    return Scan(
        value,
        within_range="lead({value}) OVER ({window})",
        range_summary="min_by({value}, struct({order}))",
        across_ranges="lead({value}) OVER ({window})",
        combined="coalesce({within}, {carried})",
    )


def scan(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed within each ``key`` in ascending ``order``.

    The key may be empty and must not be null; key and order together must be unique. The input is
    evaluated twice, once to sample the range bounds, so materialize expensive inputs first.
    """
    # Range bounds are sampled. Materialize so that both reads below see the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*key, *order).withColumn(_RANGE, F.spark_partition_id())
    )
    partition_cols = [_RANGE, *key]
    order_by = ", ".join(order)
    local_window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by}"
    cross_range_window = (
        f"PARTITION BY {', '.join(key)} ORDER BY {_RANGE}"
        if key
        else f"ORDER BY {_RANGE}"
    )

    local_exprs = []
    summary_exprs = []
    carry_exprs = []
    result_exprs = []
    for name, spec in scans.items():
        local_exprs.append(
            spec.within_range.format(value=spec.value, window=local_window)
            + f" AS _within_{name}"
        )
        summary_exprs.append(
            spec.range_summary.format(value=spec.value, order=order_by)
            + f" AS _summary_{name}"
        )
        carry_exprs.append(
            spec.across_ranges.format(
                value=f"_summary_{name}", window=cross_range_window
            )
            + f" AS _carry_{name}"
        )
        result_exprs.append(
            spec.combined.format(within=f"_within_{name}", carried=f"_carry_{name}")
            + f" AS {name}"
        )
    carry_df = (
        partitioned_df.groupBy(partition_cols)
        .agg(*map(F.expr, summary_exprs))
        .selectExpr(*partition_cols, *carry_exprs)
        .filter(" OR ".join(f"_carry_{name} IS NOT NULL" for name in scans))
    )
    return (
        partitioned_df.selectExpr("*", *local_exprs)
        .join(carry_df, partition_cols, "left")
        .selectExpr(*df.columns, *result_exprs)
    )
