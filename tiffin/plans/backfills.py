"""Backfill of delivery history from the paginated courier service, by time window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.money import MONEY_TOTAL_TYPE
from tiffin.operators.cursors import get_batch_upper_bound, is_after, filter_up_to
from tiffin.sources.courier_service import WINDOW_COLUMNS, CourierService, ServiceError
from tiffin.sources.raw import SCHEMAS
from tiffin.storage.scratch import Scratch
from tiffin.storage.table import TableSpec
from tiffin.storage.warehouse import Warehouse

EXTRACTED_DELIVERIES = TableSpec(
    "landing",
    "deliveries",
    f"window_from string, window_to string, record_no bigint, {SCHEMAS['delivery_feed']}",
    key=(*WINDOW_COLUMNS, "record_no"),
    dated_by="window_from",
)
FINISHED_WINDOWS = TableSpec(
    "landing",
    "delivery_windows",
    "window_from string, window_to string, pages bigint",
    key=tuple(WINDOW_COLUMNS),
)


def extract_deliveries(
    warehouse: Warehouse,
    service: CourierService,
    windows_df: DataFrame,
    windows_per_commit: int = 500,
) -> None:
    """Extract and store the records of every window not finished by a previous run.

    Records are written before their window is marked finished. Nothing is written for a window with a
    failed page; the other windows are still processed, and :class:`ServiceError` is raised at the end.
    """
    deliveries_table = warehouse.table(EXTRACTED_DELIVERIES)
    finished_table = warehouse.table(FINISHED_WINDOWS)
    with Scratch(warehouse.spark) as scratch:
        unfinished_df = scratch.keep(
            windows_df.select(WINDOW_COLUMNS)
            .distinct()
            .join(finished_table.read(), WINDOW_COLUMNS, "left_anti")
        )
        pending_df, first_failure = unfinished_df, None
        while upper_bound := get_batch_upper_bound(
            pending_df, "window_from", windows_per_commit
        ):
            with Scratch(warehouse.spark) as batch_scratch:
                fetch_result = service.deliveries(
                    filter_up_to(pending_df, "window_from", upper_bound), batch_scratch
                )
                succeeded_df = fetch_result.outcomes.filter("error IS NULL")
                deliveries_table.restate(
                    fetch_result.records, succeeded_df.select(WINDOW_COLUMNS)
                )
                finished_table.upsert(succeeded_df)
                first_failure = (
                    first_failure
                    or fetch_result.outcomes.filter("error IS NOT NULL").first()
                )
            pending_df = unfinished_df.filter(
                is_after(unfinished_df, "window_from", upper_bound)
            )
    if first_failure:
        raise ServiceError(
            f"some windows are unfinished, such as that from {first_failure.window_from}: {first_failure.error}"
        )


def read_extracted_feed(warehouse: Warehouse) -> DataFrame:
    """Read the extracted records as ``delivery_feed``. Stage them with ``rescan`` if a later poll was staged first."""
    return warehouse.read(EXTRACTED_DELIVERIES).drop(*EXTRACTED_DELIVERIES.key)


def summarize_extract(warehouse: Warehouse) -> DataFrame:
    """Compute control totals for each finished, non-empty window, for reconciliation against the service."""
    totals_df = (
        warehouse.read(EXTRACTED_DELIVERIES)
        .groupBy(WINDOW_COLUMNS)
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count(DISTINCT order_id, delivery_id) AS deliveries"),
            F.expr(
                f"CAST(coalesce(sum(tip_sum), 0) AS {MONEY_TOTAL_TYPE}) AS tip_total"
            ),
            F.expr("max(try_cast(delivery_ts AS timestamp_ntz)) AS last_delivery_ts"),
        )
    )
    return totals_df.join(warehouse.read(FINISHED_WINDOWS), WINDOW_COLUMNS).select(
        *WINDOW_COLUMNS,
        "records",
        "pages",
        "deliveries",
        "tip_total",
        "last_delivery_ts",
    )
