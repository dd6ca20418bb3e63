"""Cursor-based incremental reads over an increasing ID or timestamp column."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from tiffin.functions.times import format_time

# A position in a source. Timestamps become strings after a JSON round trip.
Cursor = int | str | datetime


def cursor_literal(df: DataFrame, column: str, cursor: Cursor | None) -> Column:
    """Return the cursor as a literal of the column's data type, to allow predicate pushdown."""
    return F.lit(None if cursor is None else str(cursor)).cast(
        df.schema[column].dataType
    )


def format_cursor(cursor: Column, data_type: DataType) -> Column:
    """Format a cursor as a string for display, with microsecond precision for timestamps."""
    return (
        format_time(cursor, fraction=True)
        if data_type == TimestampNTZType()
        else cursor.cast("string")
    )


def is_after(df: DataFrame, column: str, cursor: Cursor) -> Column:
    """Return a predicate for rows strictly after the cursor. Nulls never match."""
    return F.col(column) > cursor_literal(df, column, cursor)


def filter_up_to(df: DataFrame, column: str, upper_bound: Cursor | None) -> DataFrame:
    """Return rows at or before ``upper_bound``, or no rows if it is ``None``."""
    return df.filter(F.col(column) <= cursor_literal(df, column, upper_bound))


def high_water_mark(df: DataFrame, column: str) -> Cursor | None:
    """Return the maximum value of ``column``, or ``None`` if it has no non-null values."""
    return df.agg(F.max(column)).first()[0]


def get_batch_upper_bound(
    pending: DataFrame, column: str, batch_size: int
) -> Cursor | None:
    """Return the inclusive upper bound of the next ``batch_size`` pending rows.

    Bounding by value instead of row count keeps ties in the same batch, so the next read's
    exclusive cursor cannot skip any of them.
    """
    if batch_size < 1:
        raise ValueError(f"a batch needs at least one row, got {batch_size}")
    # Aggregate first so the rows collected for the limit scale with shuffle partitions, not input files.
    value_counts = pending.groupBy(column).count().orderBy(column).limit(batch_size)
    rows_before = F.sum("count").over(Window.orderBy(column)) - F.col("count")
    return high_water_mark(
        value_counts.withColumn("before", rows_before).filter(f"before < {batch_size}"),
        column,
    )
