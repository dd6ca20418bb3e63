"""Load staging tables directly from the live bonus database and courier service, without a source folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.merge import FIRST_LOAD, LAST_LOAD
from tiffin.operators.quality import REASON, OnError, check, fail_on_any
from tiffin.plans import staging
from tiffin.plans.staging import COURIERS, DELIVERIES, StagingOptions, StagingRun
from tiffin.session import run_concurrently
from tiffin.sources.bonus_database import read_bonus_table
from tiffin.sources.courier_service import (
    POLLED_AT,
    WINDOW_COLUMNS,
    CourierService,
    ServiceError,
)
from tiffin.sources.paging import subtract_clamped, utc_now
from tiffin.sources.raw import Sources
from tiffin.storage.scratch import Scratch
from tiffin.storage.warehouse import Warehouse

# Ratings, tips and reassignments reach the courier service up to six weeks after a delivery.
CORRECTION_PERIOD = timedelta(days=42)


class PollResult(NamedTuple):
    """A poll's run summary and its valid ``records``, which are usable only while its scratch space is open."""

    run: StagingRun
    records: DataFrame


def poll_bonus_database(
    warehouse: Warehouse,
    connection: Mapping[str, str],
    table_names: Mapping[str, str],
    on_error: OnError = OnError.QUARANTINE,
) -> list[StagingRun]:
    """Stage the snapshot tables in full and the outbox incrementally from its saved cursor.

    ``table_names`` maps each raw table to be loaded to its name in the database.
    """
    loads_by_source = {load.source: load for load in staging.SYSTEMS["bonus"]}

    def read_table(source: str) -> DataFrame:
        _, last_run = warehouse.progress(loads_by_source[source].name).latest()
        return read_bonus_table(
            warehouse.spark,
            source,
            table_names[source],
            connection,
            last_run.get("read_through"),
        )

    selected_loads = [loads_by_source[source] for source in table_names]
    return staging.run_staging(
        warehouse, Sources(read_table), selected_loads, StagingOptions(on_error)
    )


def poll_courier_service(
    warehouse: Warehouse,
    service: CourierService,
    now: datetime | None = None,
    look_back: timedelta = CORRECTION_PERIOD,
    on_error: OnError = OnError.QUARANTINE,
) -> list[StagingRun]:
    """Run :func:`poll_couriers` and :func:`poll_deliveries`. A failure in one does not stop the other."""
    with Scratch(warehouse.spark) as scratch:
        return run_concurrently(
            warehouse.spark,
            lambda: poll_couriers(warehouse, service, scratch, on_error=on_error).run,
            lambda: poll_deliveries(
                warehouse, service, scratch, now or utc_now(), look_back, on_error
            ).run,
        )


def poll_couriers(
    warehouse: Warehouse,
    service: CourierService,
    scratch: Scratch,
    as_of: DataFrame | None = None,
    on_error: OnError = OnError.QUARANTINE,
) -> PollResult:
    """Stage the current courier snapshot, or the snapshots at the ``as_of`` timestamps.

    A snapshot with a failed page is skipped entirely. The error is raised after the complete snapshots are stored.
    """
    fetched = service.couriers(scratch, as_of)
    run = staging.run_load(
        warehouse, COURIERS, fetched.records, StagingOptions(on_error)
    )
    return PollResult(run, COURIERS.valid(fetched.all_records()))


def poll_deliveries(
    warehouse: Warehouse,
    service: CourierService,
    scratch: Scratch,
    now: datetime,
    look_back: timedelta = CORRECTION_PERIOD,
    on_error: OnError = OnError.QUARANTINE,
) -> PollResult:
    """Stage deliveries from ``look_back`` before the saved cursor (or from the start, if none) until ``now``.

    The cursor is the high-water mark of delivery time, so missed polls are backfilled. A failed page fails
    the poll, but earlier windows are staged first, so a long poll resumes from there without gaps.
    Records that are re-read with the same values are not marked as changed.
    """
    progress = warehouse.progress(DELIVERIES.name)
    table = warehouse.table(DELIVERIES.table)
    finished_runs, last_run = progress.latest()
    cursor = last_run.get("cursor") and datetime.fromisoformat(last_run["cursor"])
    fetched = service.deliveries_between(
        cursor and subtract_clamped(min(cursor, now), look_back), now, scratch
    )
    failure = fetched.first_failure()
    records = (
        fetched.records.filter(F.col("window_from") < failure.window_from)
        if failure
        else fetched.records
    )
    records = records.drop(*WINDOW_COLUMNS, "record_no")
    if on_error == OnError.FAIL:
        fail_on_any(
            DELIVERIES.invalid(records), f"{DELIVERIES.name} read an invalid record"
        )

    count = F.count("*").alias("records")
    valid, valid_stats = scratch.keep_and_measure(
        DELIVERIES.valid(records), count, F.max("delivery_ts").alias("latest")
    )
    invalid, invalid_stats = scratch.keep_and_measure(
        DELIVERIES.invalid(records), count
    )
    stored = table.rows_for(valid.select(*table.spec.key, "delivery_ts"), exact=False)
    changed_records = _get_changed_records(table.spec.latest(valid), stored)
    write_counts, _ = run_concurrently(
        warehouse.spark,
        lambda: table.upsert(changed_records, finished_runs + 1),
        lambda: warehouse.table(DELIVERIES.quarantine).upsert(
            _deduplicate_quarantine_rows(invalid, records.columns)
        ),
    )
    run = StagingRun(
        job=DELIVERIES.name,
        number=finished_runs + 1,
        cursor=max(filter(None, (cursor, valid_stats["latest"])), default=None),
        read_through=last_run.get("read_through"),
        rows_read=valid_stats["records"] + invalid_stats["records"],
        rows_rejected=invalid_stats["records"],
        rows_written=write_counts.total,
    )
    staging.commit_run(warehouse, run)
    if failure:
        raise ServiceError(
            f"the deliveries from {failure.window_from} on are not staged: {failure.error}"
        )
    return PollResult(run, valid)


def deduplicate_streamed_deliveries(
    warehouse: Warehouse, batch: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return streamed deliveries in the ``delivery_feed`` schema, dropping duplicates that differ only in poll time.

    A record whose ``fetched_at`` is the poll time is dropped if already staged. If it is invalid, ``fetched_at``
    is set to null so that it is quarantined only once. Records with a source-provided timestamp bypass the
    comparison. The comparison result is materialized in ``scratch``.
    """
    table = warehouse.table(DELIVERIES.table)
    uses_poll_time = F.col("fetched_at").eqNullSafe(F.col(POLLED_AT))
    with_poll_time, with_source_time = (
        batch.filter(cond).drop(POLLED_AT) for cond in (uses_poll_time, ~uses_poll_time)
    )
    if with_poll_time.isEmpty():
        return with_source_time
    stored = table.rows_for(
        DELIVERIES.valid(with_poll_time).select(*table.spec.key, "delivery_ts"),
        exact=False,
    )
    stored = stored.drop("fetched_at").withColumnRenamed("delivery_ts", "delivered_at")
    values = F.struct(*stored.columns).alias("values")
    validated = check(DELIVERIES.parse(with_poll_time), DELIVERIES.rules).select(
        "*", values
    )
    changed_records = validated.join(stored.select(values), "values", "left_anti")
    fetched_at = F.when(F.isnull(REASON), F.col("fetched_at"))
    return with_source_time.union(
        scratch.keep(
            changed_records.withColumn("fetched_at", fetched_at).select(
                with_source_time.columns
            )
        )
    )


def get_courier_poll_stats(warehouse: Warehouse, poll: PollResult) -> DataFrame:
    """Return the staged couriers read by ``poll``, with first-seen and last-seen timestamps and record counts."""
    stats = poll.records.groupBy("id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("records"),
    )
    return warehouse.read(COURIERS.table).drop("fetched_at").join(stats, "id")


def get_delivery_poll_stats(
    warehouse: Warehouse, polls: Sequence[PollResult]
) -> DataFrame:
    """Return the staged deliveries read by ``polls``.

    Each row includes the poll that inserted it, the poll that last changed it and the number of polls that read it.
    """
    key_columns = list(DELIVERIES.table.key)
    stored = warehouse.table(DELIVERIES.table).changes_since(0)
    polled_keys = reduce(
        DataFrame.union, (poll.records.select(key_columns).distinct() for poll in polls)
    )
    return stored.join(
        polled_keys.groupBy(key_columns).count(), key_columns
    ).selectExpr(
        *_exclude_poll_column(DELIVERIES.table.layout.names),
        f"{FIRST_LOAD} AS first_poll",
        f"{LAST_LOAD} AS changed_poll",
        "int(count) AS polls_read",
    )


def _exclude_poll_column(columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name != DELIVERIES.poll_column]


def _get_changed_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the records that are new or differ from ``stored``, ignoring the poll column.

    Both inputs have one row per key. Joining on the key alone reuses the shuffle that deduplicated ``records``.
    """
    key_columns = list(DELIVERIES.table.key)
    values = F.struct(*_exclude_poll_column(stored.drop(*key_columns).columns))
    joined = records.join(
        stored.select(*key_columns, values.alias("stored")), key_columns, "left"
    )
    return joined.filter(~values.eqNullSafe(F.col("stored"))).drop("stored")


def _deduplicate_quarantine_rows(
    invalid: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build deduplicated quarantine rows, excluding the poll column so that they are identical across polls."""
    return DELIVERIES.quarantine.latest(
        staging.with_quarantine_columns(invalid, _exclude_poll_column(columns))
    )
