"""Stage micro-batches and record their row counts exactly once, even when a batch is replayed."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.merge import FIRST_LOAD
from tiffin.plans.polling import deduplicate_streamed_deliveries
from tiffin.plans.staging import StagingLoad, upsert_records
from tiffin.session import run_concurrently
from tiffin.sources.courier_service import POLLED_AT
from tiffin.storage.scratch import Scratch
from tiffin.storage.table import Table, WriteCounts
from tiffin.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

COUNT_COLUMNS = (
    "rows_read",
    "rows_skipped",
    "rows_rejected",
    "rows_inserted",
    "rows_updated",
)

_STREAM_PREFIX = "stream-"
_RECORD_SCHEMA = f"stream string, job string, batch_id bigint, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}"


def stage_batch(
    warehouse: Warehouse, stream: str, load: StagingLoad, batch_id: int, raw: DataFrame
) -> None:
    """Stage a batch using the rules of ``load``, then record its counts and the stream's running ``totals``.

    A replayed batch's rows may already be stored, so the table's last load number is recorded before the
    first attempt, and a replay counts the changes since that load.
    """
    name = _STREAM_PREFIX + "-".join(dict.fromkeys([stream, load.name]))
    table = warehouse.table(load.table)
    progress = warehouse.progress(name)
    attempts = warehouse.attempts(name)
    (completed_batches, last_batch), (started_batches, last_attempt) = (
        progress.latest(),
        attempts.latest(),
    )
    is_replay = last_attempt.get("batch_id") == batch_id
    if not is_replay:
        attempts.append(
            {"batch_id": batch_id, "load_before": table.last_load},
            after=started_batches,
        )

    pending = load.pending(raw)
    with Scratch(warehouse.spark) as scratch:
        to_upsert = (
            deduplicate_streamed_deliveries(warehouse, pending, scratch)
            if POLLED_AT in raw.columns
            else pending
        )
        (valid, invalid), rows_read = run_concurrently(
            warehouse.spark,
            lambda: upsert_records(warehouse, load, to_upsert),
            raw.count,
        )
    if last_batch.get("batch_id") == batch_id:
        return
    written = (
        _count_changes_since(table, last_attempt["load_before"])
        if is_replay
        else valid.written
    )
    skipped = rows_read - valid.records - invalid.records if load.is_incremental else 0
    counts = dict(
        zip(
            COUNT_COLUMNS,
            (rows_read, skipped, invalid.records, written.inserted, written.updated),
            strict=True,
        )
    )
    totals = {
        metric: value + last_batch.get("totals", {}).get(metric, 0)
        for metric, value in {"batches": 1, **counts}.items()
    }
    progress.append(
        {
            "stream": stream,
            "job": load.name,
            "batch_id": batch_id,
            **counts,
            "totals": totals,
        },
        completed_batches,
    )
    log.info("%s, batch %s: %s", name, batch_id, counts)


def read_batch_counts(warehouse: Warehouse) -> DataFrame:
    """Return one row per completed micro-batch of each ``stream`` and staging ``job``, reading only the warehouse."""
    journals = (
        warehouse.progress(job)
        for job in warehouse.jobs()
        if job.startswith(_STREAM_PREFIX)
    )
    empty_df = warehouse.spark.range(0).select(
        F.inline(F.lit(None).cast(f"array<struct<{_RECORD_SCHEMA}>>"))
    )
    return reduce(
        DataFrame.union,
        (journal.read(_RECORD_SCHEMA) for journal in journals),
        empty_df,
    )


def _count_changes_since(table: Table, load: int) -> WriteCounts:
    count_exprs = (
        f"count_if({FIRST_LOAD} > {load})",
        f"count_if({FIRST_LOAD} <= {load})",
    )
    return WriteCounts(*table.changes_since(load).selectExpr(*count_exprs).first())
