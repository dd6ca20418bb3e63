"""Audits of source changes that are not visible in staging, which keeps only the latest version of each key."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.documents import explode_document_fields, parse_documents
from tiffin.functions.times import seconds_between
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import compare, latest_per_key
from tiffin.operators.ordered import lead, lag, running_max, scan
from tiffin.plans import staging
from tiffin.sources.raw import TIME_COLUMNS, Sources, repartition_across_cores
from tiffin.storage.scratch import materialize

POLLING_INTERVAL = timedelta(minutes=15)
JSON_COLUMNS = {
    "order_docs": "object_value",
    "user_docs": "object_value",
    "bonus_outbox": "event_value",
}


def profile_fields(sources: Sources) -> DataFrame:
    """Return the row count and first and last seen times per source, top-level JSON field and type."""
    json_dfs = (
        sources[name].selectExpr(
            f"'{name}' AS source", f"{TIME_COLUMNS[name]} AS seen", f"{column} AS text"
        )
        for name, column in JSON_COLUMNS.items()
    )
    return (
        explode_document_fields(
            repartition_across_cores(reduce(DataFrame.union, json_dfs)), "text"
        )
        .groupBy("source", "field", "json_type")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(seen) AS first_seen"),
            F.expr("max(seen) AS last_seen"),
        )
    )


def find_late_events(
    outbox: DataFrame, tolerance: timedelta = POLLING_INTERVAL
) -> DataFrame:
    """Return events whose event time is more than ``tolerance`` behind that of a previously committed event."""
    events = outbox.select("id", "event_ts", "event_type").distinct()
    # The running maximum includes the current row, which does not affect the result for a late event.
    events = scan(events, [], ["id"], newest_before=running_max("event_ts"))
    ts = F.col("event_ts")
    max_ts = F.col("newest_before")
    return events.filter(max_ts - ts > F.lit(tolerance)).withColumn(
        "late_seconds", seconds_between(ts, max_ts)
    )


def diff_snapshots(courier_feed: DataFrame) -> DataFrame:
    """Return couriers added, renamed or removed between consecutive full snapshots."""
    key_cols = ["courier_id", "fetched_at"]
    feed = staging.COURIERS.valid(courier_feed)
    current_names = latest_per_key(feed.withColumnRenamed("id", "courier_id"), key_cols)
    snapshots = scan(
        feed.select("fetched_at").distinct(),
        [],
        ["fetched_at"],
        next_fetch=lead("fetched_at"),
    )
    previous_names = lookup_join(
        current_names, snapshots.dropna(), "fetched_at", "inner"
    ).selectExpr("courier_id", "next_fetch AS fetched_at", "name")
    return (
        compare(previous_names, current_names, key_cols)
        .filter("change != 'unchanged'")
        .replace(
            {"inserted": "added", "updated": "renamed", "deleted": "removed"},
            subset="change",
        )
        .selectExpr(*key_cols, "change", "old.name AS old_name", "new.name AS new_name")
    )


def find_status_changes(order_docs: DataFrame) -> DataFrame:
    """Return status transitions between an order's parseable versions, with the time since the previous version."""
    documents = latest_per_key(
        staging.ORDERS.pending(order_docs), ["object_id", "update_ts"]
    )
    versions = materialize(
        parse_documents(documents, "object_value", "final_status: string")
        .selectExpr(
            "object_id AS order_key",
            "update_ts AS changed_at",
            "document.final_status AS status",
        )
        .filter("status IS NOT NULL")
    )
    return (
        scan(
            versions,
            ["order_key"],
            ["changed_at"],
            before=lag("struct(changed_at, status)"),
        )
        .filter("before.status != status")
        .select(
            "order_key",
            "changed_at",
            F.expr("before.status AS old_status"),
            F.expr("status AS new_status"),
            seconds_between(F.col("before.changed_at"), F.col("changed_at")).alias(
                "seconds_since_previous"
            ),
        )
    )
