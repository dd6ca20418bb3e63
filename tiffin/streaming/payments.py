"""Streaming jobs that aggregate payment events from the outbox."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import floor_time
from tiffin.plans import parsing, staging
from tiffin.storage.scratch import Scratch
from tiffin.storage.table import TableSpec
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.micro_batches import StreamJob, process_pending_changes

WINDOW_LENGTH = timedelta(minutes=15)
_OUTBOX_SOURCES = (staging.EVENTS.source,)
_AMOUNT_COLUMNS = ("product_cost", "bonus_payment", "bonus_grant")
_AMOUNT_SCHEMA = ", ".join(f"{name} decimal(28,5)" for name in _AMOUNT_COLUMNS)

EVENT_TOTALS = TableSpec(
    "live",
    "event_totals",
    f"event_id bigint, window_start timestamp_ntz, line_count bigint, {_AMOUNT_SCHEMA}",
    key=("event_id",),
    dated_by="window_start",
)
PAYMENT_WINDOWS = TableSpec(
    "live",
    "payment_windows",
    f"window_start timestamp_ntz, events bigint, line_count bigint, {_AMOUNT_SCHEMA}",
    key=("window_start",),
    dated_by="window_start",
)
BONUS_LINES = TableSpec(
    "live",
    "bonus_lines",
    """account_id bigint, order_key string, product_id string, event_id bigint, position int, event_ts timestamp_ntz,
    bonus_payment decimal(19,5), bonus_grant decimal(19,5)""",
    key=("account_id", "order_key", "product_id"),
    version=("event_id", "position"),
    dated_by="event_ts",
)
BONUS_BALANCES = TableSpec(
    "live",
    "bonus_balances",
    """account_id bigint, orders bigint, granted decimal(28,5), spent decimal(28,5), balance decimal(28,5),
    last_event_id bigint""",
    key=("account_id",),
)


def payment_windows(
    warehouse: Warehouse, length: timedelta = WINDOW_LENGTH
) -> StreamJob:
    """Build a job that counts payment events and sums their amounts per event-time window, including corrections."""

    def process_batch(_: int, batch_df: DataFrame) -> None:
        window_start = floor_time(F.col("event_ts"), length).alias("window_start")
        amount_sums = [
            F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _AMOUNT_COLUMNS
        ]
        event_totals_df = (
            _parse_payment_lines(batch_df)
            .groupBy("event_id", window_start)
            .agg(F.expr("count(*) AS line_count"), *amount_sums)
        )
        warehouse.table(EVENT_TOTALS).upsert(event_totals_df)
        counts = (F.expr("count(*) AS events"), F.expr("sum(line_count) AS line_count"))
        _refresh_aggregates(
            warehouse, EVENT_TOTALS, PAYMENT_WINDOWS, *counts, *amount_sums
        )

    return StreamJob(warehouse, PAYMENT_WINDOWS.name, _OUTBOX_SOURCES, process_batch)


def bonus_balances(warehouse: Warehouse) -> StreamJob:
    """Build a job that maintains each account's bonus balance (granted minus spent).

    A correction replaces the original payment line.
    """

    def process_batch(_: int, batch_df: DataFrame) -> None:
        valid_lines_df = _parse_payment_lines(batch_df).dropna(
            subset=[*BONUS_LINES.key, "bonus_payment", "bonus_grant"]
        )
        warehouse.table(BONUS_LINES).upsert(
            BONUS_LINES.latest(valid_lines_df.select(BONUS_LINES.layout.names))
        )
        _refresh_aggregates(
            warehouse,
            BONUS_LINES,
            BONUS_BALANCES,
            F.expr("count(DISTINCT order_key) AS orders"),
            F.expr("sum(bonus_grant) AS granted"),
            F.expr("sum(bonus_payment) AS spent"),
            F.expr("sum(bonus_grant) - sum(bonus_payment) AS balance"),
            F.expr("max(event_id) AS last_event_id"),
        )

    return StreamJob(warehouse, BONUS_BALANCES.name, _OUTBOX_SOURCES, process_batch)


def _parse_payment_lines(batch_df: DataFrame) -> DataFrame:
    return parsing.payment_lines(
        parsing.parse_payments(staging.EVENTS.staged(batch_df))
    )


def _refresh_aggregates(
    warehouse: Warehouse, source: TableSpec, target: TableSpec, *aggregates: Column
) -> None:
    """Recompute the aggregates in ``target`` for groups with changed rows in ``source``."""

    def recompute_groups(changes_df: DataFrame, scratch: Scratch) -> None:
        changed_keys_df = scratch.keep(changes_df.select(*target.key).distinct())
        source_df = warehouse.table(source).rows_for(changed_keys_df)
        warehouse.table(target).restate(
            source_df.groupBy(*target.key).agg(*aggregates), changed_keys_df
        )

    process_pending_changes(warehouse, target.name, source, recompute_groups)
