"""Streaming jobs that process polled delivery records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.history import merge_intervals
from tiffin.operators.joins import lookup_join
from tiffin.plans import staging
from tiffin.storage.table import TableSpec
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.micro_batches import StreamJob

MAX_SHIFT_GAP = timedelta(hours=2)

SIGHTINGS = TableSpec(
    "live",
    "courier_sightings",
    "courier_id string, delivery_id string, delivery_ts timestamp_ntz",
    key=("courier_id", "delivery_id", "delivery_ts"),
    dated_by="delivery_ts",
)
SHIFTS = TableSpec(
    "live",
    "courier_shifts",
    "courier_id string, shift_start timestamp_ntz, shift_end timestamp_ntz, sightings bigint",
    key=("courier_id", "shift_start"),
    dated_by="shift_start",
)


def courier_shifts(
    warehouse: Warehouse, longest_pause: timedelta = MAX_SHIFT_GAP
) -> StreamJob:
    """Sessionize each courier's deliveries into shifts. A late-arriving record can merge two stored shifts."""

    def process_batch(_: int, records: DataFrame) -> None:
        events = warehouse.table(SIGHTINGS)
        shifts = warehouse.table(SHIFTS)
        events.upsert(
            staging.DELIVERIES.valid(records).select(*SIGHTINGS.key).distinct()
        )
        # Reprocessing delivery events would double-count them, so shifts are stamped with the last event
        # load they include. This commits the data and the cursor atomically.
        if events.last_load > shifts.last_load:
            new_events = events.written_since(shifts.last_load)
            extendable = _find_extendable_shifts(
                shifts.read(), new_events, longest_pause
            )
            intervals = new_events.selectExpr(
                "courier_id",
                "delivery_ts AS start",
                "delivery_ts AS end",
                "1L AS weight",
            )
            merged = merge_intervals(
                intervals.union(extendable), "courier_id", longest_pause
            ).toDF(*extendable.columns)
            shifts.restate(
                merged,
                extendable.union(merged).select(*SHIFTS.key),
                load=events.last_load,
            )

    return StreamJob(
        warehouse, SHIFTS.name, (staging.DELIVERIES.source,), process_batch
    )


def _find_extendable_shifts(
    shifts: DataFrame, new_events: DataFrame, longest_pause: timedelta
) -> DataFrame:
    """Return the shifts that end no earlier than ``longest_pause`` before their courier's earliest new event."""
    cutoffs = new_events.groupBy("courier_id").agg(
        (F.min("delivery_ts") - F.lit(longest_pause)).alias("reach")
    )
    return (
        lookup_join(shifts, cutoffs, "courier_id", "inner")
        .filter("shift_end >= reach")
        .select(shifts.columns)
    )
