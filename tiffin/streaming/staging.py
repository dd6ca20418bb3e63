"""Streaming ingestion into the staging layer from five source tables and the paginated courier service."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.cursors import format_cursor
from tiffin.plans import staging
from tiffin.session import run_concurrently
from tiffin.sources.courier_service import CourierService
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.counts import COUNT_COLUMNS, read_batch_counts
from tiffin.streaming.micro_batches import ingest

FILE_SOURCE_LOADS = (
    staging.EVENTS,
    staging.RESTAURANTS,
    staging.ORDERS,
    staging.USERS,
    staging.COURIERS,
)
STREAMING_LOADS = (*FILE_SOURCE_LOADS, staging.DELIVERIES)


def stream_staging(
    warehouse: Warehouse,
    folder: str,
    service: CourierService,
    until: datetime,
    num_batches: int = 3,
) -> None:
    """Ingest a source folder and the deliveries made before ``until``, in about ``num_batches`` batches per stream.

    Each stream resumes from its own checkpoint. A failed stream does not stop or roll back the others.
    """
    run_concurrently(
        warehouse.spark,
        *(
            partial(ingest(warehouse, load).replay, folder, num_batches)
            for load in FILE_SOURCE_LOADS
        ),
        partial(
            ingest(warehouse, staging.DELIVERIES).drain, service, until, num_batches
        ),
    )


def get_staging_totals(warehouse: Warehouse) -> DataFrame:
    """Return the number of batches, total row counts and high-water mark for each streaming load."""

    def get_high_water_mark(load: staging.StagingLoad) -> DataFrame:
        candidates_df = staging.get_max_cursor_candidates(warehouse, load)
        formatted_cursor = format_cursor(
            F.max(load.cursor_column), candidates_df.schema[load.cursor_column].dataType
        )
        return candidates_df.agg(formatted_cursor.alias("high_water")).withColumn(
            "job", F.lit(load.name)
        )

    batch_counts_df = reduce(
        DataFrame.union, map(get_high_water_mark, STREAMING_LOADS)
    ).join(read_batch_counts(warehouse), "job", "left")
    sums = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in COUNT_COLUMNS)
    totals_df = batch_counts_df.groupBy("job", "high_water").agg(
        F.expr("count(batch_id) AS batches"), *sums
    )
    return totals_df.select("job", "batches", *COUNT_COLUMNS, "high_water")
