"""The staging layer: a validated copy of each source, with the latest version of every key.

All eight loads follow the same steps: read the rows after the cursor, quarantine invalid records,
upsert the rest, and commit the cursor last. Loads are idempotent, so an interruption at any point
costs only the reprocessing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.documents import to_lossless_json
from tiffin.functions.times import Period, parse_time
from tiffin.operators import quality
from tiffin.operators.cursors import (
    Cursor,
    get_batch_upper_bound,
    cursor_literal,
    high_water_mark,
    is_after,
    filter_up_to,
)
from tiffin.operators.merge import latest_of_few_repeats
from tiffin.operators.quality import OnError, Rule, not_negative, required
from tiffin.plans import tables
from tiffin.session import run_concurrently
from tiffin.sources.raw import TIME_COLUMNS, Sources, wrap_in_envelope
from tiffin.storage.table import TableSpec, WriteCounts
from tiffin.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Starting positions for incremental loads that have no saved cursor.
INITIAL_EVENT_CURSOR = -1
INITIAL_DOCUMENT_CURSOR = datetime(2022, 1, 1)
# Up to this many records, a full shuffle is faster than finding the duplicate keys first.
_SMALL_BATCH_THRESHOLD = 10_000


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StagingLoad:
    """Configuration for loading one source table into one staging table.

    A load with a ``start`` is incremental: it reads only rows whose ``cursor_column`` is after the
    saved cursor. For other loads the cursor only records the high-water mark of the stored data; they read
    their full input or, if they have a ``poll_column``, everything from the last processed poll onward.
    ``parse`` adds columns for the validation rules; ``shape`` maps valid rows to the table schema. ``tie_breakers``
    are the version columns used only to make deduplication deterministic between otherwise equal versions.
    """

    source: str
    table: TableSpec
    rules: tuple[Rule, ...]
    cursor_column: str
    start: Cursor | None = None
    poll_column: str | None = None
    parse: Callable[[DataFrame], DataFrame] = _identity
    shape: Callable[[DataFrame], DataFrame] = _identity
    tie_breakers: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def quarantine(self) -> TableSpec:
        return tables.build_raw_quarantine_spec(self.name)

    @property
    def is_incremental(self) -> bool:
        return self.start is not None

    @property
    def position_column(self) -> str | None:
        """The source column that tracks the resume position, if any."""
        return self.cursor_column if self.is_incremental else self.poll_column

    def pending(self, raw: DataFrame, read_through: Cursor | None = None) -> DataFrame:
        """Return the source rows left to process after earlier runs have read up to ``read_through``."""
        if self.is_incremental:
            return raw.filter(
                is_after(
                    raw,
                    self.cursor_column,
                    self.start if read_through is None else read_through,
                )
            )
        if read_through is None:
            return raw
        # Reread the last poll in case it was still being written.
        return raw.filter(
            F.col(self.poll_column)
            >= cursor_literal(raw, self.poll_column, read_through)
        )

    def valid(self, raw: DataFrame) -> DataFrame:
        """Return all valid records in the table schema, including duplicates and old versions."""
        return self.shape(quality.filter_valid(self.parse(raw), self.rules))

    def invalid(self, raw: DataFrame) -> DataFrame:
        """Return the invalid records with their rejection ``reason``."""
        return quality.filter_invalid(self.parse(raw), self.rules)

    def staged(self, raw: DataFrame) -> DataFrame:
        """Return the rows that loading ``raw`` into an empty table would store, without writing them."""
        records = self.valid(self.pending(raw))
        # A single-file source needs the full shuffle to parallelize document parsing across cores.
        if self.is_incremental and len(raw.inputFiles()) > 1:
            return latest_of_few_repeats(records, self.table.key, self.table.version)
        return self.table.latest(records)


def _build_restaurant_envelope(documents: DataFrame) -> DataFrame:
    return wrap_in_envelope(
        documents, F.col("name"), F.array_size("menu").alias("menu_size")
    )


def _with_delivery_time(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "delivered_at", parse_time(F.col("delivery_ts"), fraction=True)
    )


def _with_typed_delivery_ts(records: DataFrame) -> DataFrame:
    return records.withColumn("delivery_ts", F.col("delivered_at")).drop("delivered_at")


RANKS = StagingLoad(
    "bonus_ranks",
    tables.STG_BONUS_RANKS,
    rules=(
        *required("id", "name", "bonus_percent", "min_payment_threshold"),
        *not_negative("bonus_percent", "min_payment_threshold"),
    ),
    cursor_column="id",
)
ACCOUNTS = StagingLoad(
    "bonus_users", tables.STG_BONUS_USERS, required("id", "order_user_id"), "id"
)
EVENTS = StagingLoad(
    "bonus_outbox",
    tables.STG_BONUS_EVENTS,
    rules=required("event_ts", "event_type", "event_value"),
    cursor_column="id",
    start=INITIAL_EVENT_CURSOR,
)
RESTAURANTS = StagingLoad(
    "restaurant_docs",
    tables.STG_RESTAURANTS,
    rules=required("_id"),
    cursor_column="update_ts",
    start=INITIAL_DOCUMENT_CURSOR,
    shape=_build_restaurant_envelope,
    tie_breakers=("object_value",),
)
ORDERS = StagingLoad(
    "order_docs",
    tables.STG_ORDERS,
    rules=required("object_id", "object_value"),
    cursor_column="update_ts",
    start=INITIAL_DOCUMENT_CURSOR,
)
USERS = replace(ORDERS, source="user_docs", table=tables.STG_USERS)
COURIERS = StagingLoad(
    "courier_feed",
    tables.STG_COURIERS,
    rules=required("_id", "name"),
    cursor_column="id",
    shape=lambda couriers: couriers.withColumnRenamed("_id", "id"),
)
# Ratings and tips change weeks after a delivery, so runs resume by poll time instead of delivery time.
DELIVERIES = StagingLoad(
    "delivery_feed",
    tables.STG_DELIVERIES,
    rules=(
        *required("order_id", "delivery_id", "courier_id", "delivery_ts"),
        Rule("bad_delivery_ts", "delivery_ts IS NOT NULL AND delivered_at IS NULL"),
    ),
    cursor_column="delivery_ts",
    poll_column="fetched_at",
    parse=_with_delivery_time,
    shape=_with_typed_delivery_ts,
)

SYSTEMS = {
    "bonus": (RANKS, ACCOUNTS, EVENTS),
    "order": (RESTAURANTS, ORDERS, USERS),
    "courier": (COURIERS, DELIVERIES),
}
LOADS = tuple(load for loads in SYSTEMS.values() for load in loads)


@dataclass(frozen=True)
class StagingOptions:
    """Runtime options for a staging load.

    ``batch_size`` limits an incremental load to about that many rows, leaving the rest for
    its next run. ``rescan`` rereads from the initial cursor to pick up late-arriving rows
    behind the saved one. ``run_date`` restricts the delivery load to deliveries made on that day,
    regardless of when they were fetched.
    """

    on_error: OnError = OnError.QUARANTINE
    batch_size: int | None = None
    rescan: bool = False
    run_date: date | None = None


DEFAULT_OPTIONS = StagingOptions()


@dataclass(frozen=True)
class StagingRun:
    """Summary of one run. Changed rows are tagged with ``number``; the next run resumes at ``read_through``."""

    job: str
    number: int
    cursor: Cursor | None
    read_through: Cursor | None
    rows_read: int
    rows_rejected: int
    rows_written: int


class BatchStats(NamedTuple):
    """Statistics for one upserted batch: input record count, maximum source position and write counts."""

    records: int
    furthest: Cursor | None
    written: WriteCounts


def run_staging(
    warehouse: Warehouse,
    sources: Sources,
    loads: Sequence[StagingLoad] = LOADS,
    options: StagingOptions = DEFAULT_OPTIONS,
) -> list[StagingRun]:
    """Run the loads concurrently. A failed load neither cancels nor rolls back the others."""

    def run_single_load(load: StagingLoad) -> StagingRun:
        return run_load(warehouse, load, sources[load.source], options)

    return run_concurrently(
        warehouse.spark, *(partial(run_single_load, load) for load in loads)
    )


def run_load(
    warehouse: Warehouse,
    load: StagingLoad,
    raw: DataFrame,
    options: StagingOptions = DEFAULT_OPTIONS,
) -> StagingRun:
    """Stage the new rows in ``raw``. An empty batch leaves the table and cursor unchanged.

    ``raw`` is scanned more than once and must not grow during the run. Readers in :mod:`tiffin.sources` guarantee this.
    """
    return commit_run(warehouse, write_batch(warehouse, load, raw, options))


def commit_run(warehouse: Warehouse, run: StagingRun) -> StagingRun:
    """Commit a run whose data has been written, advancing its load's cursor."""
    warehouse.progress(run.job).append(asdict(run), after=run.number - 1)
    log.info("%s", run)
    return run


def filter_deliveries_by_period(feed: DataFrame, period: Period) -> DataFrame:
    """Filter raw deliveries to ``period``. Valid timestamps sort as strings, which allows predicate pushdown."""
    delivery_ts = F.col("delivery_ts")
    upper_bound = f"{period.last.isoformat()[:-2]}{period.last.day + 1:02}"
    return feed.filter(
        (delivery_ts >= period.first.isoformat()) & (delivery_ts < upper_bound)
    )


def write_batch(
    warehouse: Warehouse,
    load: StagingLoad,
    raw: DataFrame,
    options: StagingOptions = DEFAULT_OPTIONS,
) -> StagingRun:
    """Write a batch as :func:`run_load` does, but without committing the cursor."""
    completed_runs, progress = warehouse.progress(load.name).latest()
    read_through = progress.get("read_through")
    is_single_day = load is DELIVERIES and options.run_date is not None
    if is_single_day:
        batch = filter_deliveries_by_period(raw, Period.day(options.run_date))
    else:
        batch = load.pending(raw, None if options.rescan else read_through)
    if load.is_incremental and options.batch_size is not None:
        batch = filter_up_to(
            batch,
            load.cursor_column,
            get_batch_upper_bound(batch, load.cursor_column, options.batch_size),
        )
    if options.on_error == OnError.FAIL:
        quality.fail_on_any(load.invalid(batch), f"{load.name} read an invalid record")

    valid_stats, invalid_stats = upsert_records(
        warehouse, load, batch, completed_runs + 1
    )
    if not is_single_day:
        max_positions = [
            stats.furthest
            for stats in (valid_stats, invalid_stats)
            if stats.furthest is not None
        ]
        read_through = max(max_positions, default=read_through)
    cursor = read_through
    if not load.is_incremental:
        cursor = high_water_mark(
            get_max_cursor_candidates(warehouse, load), load.cursor_column
        )
    return StagingRun(
        job=load.name,
        number=completed_runs + 1,
        cursor=cursor,
        read_through=read_through,
        rows_read=valid_stats.records + invalid_stats.records,
        rows_rejected=invalid_stats.records,
        rows_written=valid_stats.written.total,
    )


def get_max_cursor_candidates(warehouse: Warehouse, load: StagingLoad) -> DataFrame:
    """Return staged rows that include the maximum value of the load's cursor column."""
    table = warehouse.table(load.table)
    return (
        table.read_newest()
        if load.table.dated_by == load.cursor_column
        else table.read()
    )


def upsert_records(
    warehouse: Warehouse, load: StagingLoad, batch: DataFrame, run_number: int = 0
) -> list[BatchStats]:
    """Upsert valid records into the load's table and invalid ones into its quarantine, returning stats for both."""
    position_expr = load.position_column or "NULL"

    def deduplicate_and_upsert(spec: TableSpec, records: DataFrame) -> BatchStats:
        table = warehouse.table(spec)
        # A count taken during the write would precede its shuffle and double-count tasks retried after executor loss.
        count, max_position = records.selectExpr(
            "count(*)", f"max({position_expr})"
        ).first()
        if not count:
            table.ensure()
            return BatchStats(count, max_position, WriteCounts())
        # In snapshots and polls, most keys are duplicated.
        expect_few_duplicates = load.is_incremental and count > _SMALL_BATCH_THRESHOLD
        latest = (
            latest_of_few_repeats(records, spec.key, spec.version)
            if expect_few_duplicates
            else spec.latest(records)
        )
        return BatchStats(count, max_position, table.upsert(latest, run_number))

    return run_concurrently(
        warehouse.spark,
        lambda: deduplicate_and_upsert(load.table, load.valid(batch)),
        lambda: deduplicate_and_upsert(
            load.quarantine, with_quarantine_columns(load.invalid(batch), batch.columns)
        ),
    )


def with_quarantine_columns(rejected: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the quarantine columns: the source ``columns`` as a JSON ``record``, its ``fingerprint`` and timestamp."""
    time_expr = next(
        (name for name in columns if name in TIME_COLUMNS.values()),
        "CAST(NULL AS timestamp_ntz)",
    )
    serialized = rejected.withColumn("record", to_lossless_json(columns))
    return serialized.selectExpr(
        "*", "sha2(record, 256) AS fingerprint", f"{time_expr} AS recorded_at"
    )
