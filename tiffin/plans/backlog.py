"""Backlog sizing and batch planning for incremental loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.cursors import (
    Cursor,
    get_batch_upper_bound,
    cursor_literal,
    format_cursor,
    is_after,
    filter_up_to,
)
from tiffin.operators.ordered import lag, running_sum, scan
from tiffin.plans import staging
from tiffin.plans.staging import INITIAL_EVENT_CURSOR, StagingLoad
from tiffin.sources.raw import Sources
from tiffin.sources.saved_cursors import read_cursors

# Rows per batch for batched loads.
DOCUMENT_BATCH_SIZE = 10_000
EVENT_BATCH_SIZE = 1_500


def order_next_batch(
    spark: SparkSession, folder: str, size: int = DOCUMENT_BATCH_SIZE
) -> DataFrame:
    """Return the next ``size`` order documents after the saved cursor, including ties at the upper bound."""
    sources = Sources.from_folder(spark, folder)
    load = staging.ORDERS
    cursor = read_cursors(sources["load_cursors"], {load.source: load.start})[
        load.source
    ]
    pending_df = load.pending(sources[load.source], cursor)
    upper_bound = get_batch_upper_bound(pending_df, load.cursor_column, size)
    next_cursor = cursor_literal(pending_df, load.cursor_column, upper_bound)
    return filter_up_to(pending_df, load.cursor_column, upper_bound).withColumn(
        "next_cursor", next_cursor
    )


def cursor_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Report the pending row count and the saved and next cursors for each incremental source."""
    sources = Sources.from_folder(spark, folder)
    loads = [load for load in staging.LOADS if load.is_incremental]
    cursors = read_cursors(
        sources["load_cursors"], {load.source: load.start for load in loads}
    )
    return reduce(
        DataFrame.union,
        (
            summarize_backlog(load, sources[load.source], cursors[load.source])
            for load in loads
        ),
    )


def summarize_backlog(
    load: StagingLoad, raw_df: DataFrame, cursor: Cursor
) -> DataFrame:
    """Return a one-row summary of the backlog for ``load``: the rows of ``raw_df`` after ``cursor``."""
    cursor_col = load.cursor_column
    saved_cursor = cursor_literal(raw_df, cursor_col, cursor)
    data_type = raw_df.schema[cursor_col].dataType
    return raw_df.agg(
        F.lit(load.source).alias("source"),
        F.expr("count(*) AS total_rows"),
        F.count_if(is_after(raw_df, cursor_col, cursor)).alias("pending_rows"),
        format_cursor(saved_cursor, data_type).alias("saved_cursor"),
        format_cursor(F.greatest(F.max(cursor_col), saved_cursor), data_type).alias(
            "next_cursor"
        ),
    )


def outbox_batch_plan(
    spark: SparkSession, folder: str, size: int = EVENT_BATCH_SIZE
) -> DataFrame:
    """Split the event log into id ranges of ``size`` events, so that a backfill can resume from any batch."""
    pending_df = staging.EVENTS.pending(
        Sources.from_folder(spark, folder)["bonus_outbox"]
    )
    events_df = pending_df.select("id", "event_ts").distinct()
    numbered_df = scan(events_df, [], ["id"], place=running_sum("1"), before=lag("id"))
    return numbered_df.groupBy(F.expr(f"(place - 1) DIV {size} + 1 AS batch_no")).agg(
        F.expr(f"min(coalesce(before, {INITIAL_EVENT_CURSOR})) AS after_id"),
        F.expr("max(id) AS last_id"),
        F.expr("count(*) AS events"),
        F.expr("min(event_ts) AS min_event_ts"),
        F.expr("max(event_ts) AS max_event_ts"),
    )
