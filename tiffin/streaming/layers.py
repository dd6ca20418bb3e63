"""Streaming jobs that process each micro-batch through the warehouse layers, using the same loads as a batch run.

Those loads re-read their parent tables and retry pending rows on every run. A payment that arrives before its
order, or an order before its user, is therefore loaded by the first batch after the parent is stored,
whether this job or a batch run stored it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tiffin.functions.tariff import STANDARD_TARIFF, Tariff
from tiffin.plans import detail, staging, tables
from tiffin.plans.marts import MARTS, refresh_changed
from tiffin.session import run_concurrently
from tiffin.storage.table import TableSpec
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.counts import stage_batch
from tiffin.streaming.micro_batches import StreamJob

# Dimensions that change rarely enough to be batch-loaded while orders are streamed.
CATALOGUE_LOADS = (detail.RESTAURANTS, detail.COURIERS, detail.PRODUCTS)

_TRANSACTION_FEEDS = (staging.USERS, staging.ORDERS, staging.EVENTS, staging.DELIVERIES)
_SALES_LOADS = (detail.PARSED_PAYMENTS, detail.SALES)


def product_sales(warehouse: Warehouse) -> StreamJob:
    """Update the sales facts and their quarantine table from outbox events."""
    return _build_multi_layer_job(
        warehouse, "product_sales", [staging.EVENTS], _SALES_LOADS
    )


def settlements(warehouse: Warehouse, tariff: Tariff = STANDARD_TARIFF) -> StreamJob:
    """Like :func:`product_sales`, but also restate the settlements of restaurant days whose facts changed."""
    marts = [tables.SETTLEMENT_REPORT]
    return _build_multi_layer_job(
        warehouse, "live_settlements", [staging.EVENTS], _SALES_LOADS, marts, tariff
    )


def courier_ledger(warehouse: Warehouse, tariff: Tariff = STANDARD_TARIFF) -> StreamJob:
    """Stage deliveries, attribute each order to its courier, and restate the courier months that changed."""
    loads = (detail.DELIVERIES, detail.ORDERS)
    return _build_multi_layer_job(
        warehouse,
        "live_ledger",
        [staging.DELIVERIES],
        loads,
        [tables.COURIER_LEDGER],
        tariff,
    )


def trade(warehouse: Warehouse, tariff: Tariff = STANDARD_TARIFF) -> StreamJob:
    """Update users, orders, deliveries, facts and both marts. Catalogue dimensions are left to batch loads."""
    loads = [load for load in detail.LOADS if load not in CATALOGUE_LOADS]
    return _build_multi_layer_job(
        warehouse, "live_trade", _TRANSACTION_FEEDS, loads, MARTS, tariff
    )


def everything(warehouse: Warehouse, tariff: Tariff = STANDARD_TARIFF) -> StreamJob:
    """Like :func:`trade`, but also update restaurants, couriers and products."""
    feeds = (*_TRANSACTION_FEEDS, staging.RESTAURANTS, staging.COURIERS)
    return _build_multi_layer_job(
        warehouse, "live_warehouse", feeds, detail.LOADS, MARTS, tariff
    )


def _build_multi_layer_job(
    warehouse: Warehouse,
    name: str,
    feeds: Sequence[staging.StagingLoad],
    loads: Sequence[detail.DetailLoad],
    marts: Sequence[TableSpec] = (),
    tariff: Tariff = STANDARD_TARIFF,
) -> StreamJob:
    def process_batch(batch_id: int, *batches: DataFrame) -> None:
        feed_batches = zip(feeds, batches, strict=True)
        staging_tasks = (
            partial(stage_batch, warehouse, name, feed, batch_id, df)
            for feed, df in feed_batches
        )
        run_concurrently(warehouse.spark, *staging_tasks)
        detail.run_detail(warehouse, loads, verify=False)
        if marts:
            refresh_changed(warehouse, tariff, marts=marts)

    return StreamJob(
        warehouse, name, tuple(feed.source for feed in feeds), process_batch
    )
