"""Queries that run each streaming job by replaying a source folder in micro-batches into a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.keys import with_surrogate_ids
from tiffin.plans import detail, dimensions, payouts, staging, tables
from tiffin.plans.marts import MARTS
from tiffin.plans.queries import SALES_COLUMNS
from tiffin.plans.trial import run_loads_with_dependencies
from tiffin.plans.views import Views
from tiffin.sources.raw import Sources
from tiffin.storage.scratch import Scratch
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming import deliveries, layers, orders, payments
from tiffin.streaming.micro_batches import ingest


def _load_temp_warehouse(
    spark: SparkSession, folder: str, *loads: detail.DetailLoad
) -> Warehouse:
    """Create a temporary warehouse and run ``loads`` in it, excluding courier service data."""
    return run_loads_with_dependencies(
        Warehouse.temporary(spark),
        Sources.from_folder(spark, folder),
        *loads,
        deliveries=False,
    )


def stream_outbox_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the outbox and return the staged events with an ``event_date`` column."""
    job = ingest(Warehouse.temporary(spark), staging.EVENTS)
    return (
        job.replay(folder)
        .read(tables.STG_BONUS_EVENTS)
        .withColumn("event_date", F.to_date("event_ts"))
    )


def stream_order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream order versions and return the latest state of each order."""
    job = orders.order_states(Warehouse.temporary(spark))
    return job.replay(folder).read(orders.ORDER_STATES).drop("object_value")


def stream_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the outbox against preloaded dimensions and return the sales facts."""
    job = layers.product_sales(
        _load_temp_warehouse(spark, folder, detail.ORDERS, detail.PRODUCTS)
    )
    return job.replay(folder).read(tables.FCT_PRODUCT_SALES).select(*SALES_COLUMNS)


def stream_settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the outbox against preloaded dimensions and return the daily settlements."""
    job = layers.settlements(
        _load_temp_warehouse(spark, folder, detail.ORDERS, detail.PRODUCTS)
    )
    return job.replay(folder).read(tables.SETTLEMENT_REPORT)


def stream_courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The courier ledger after streaming the delivery feed against finished orders and sales."""
    warehouse = run_loads_with_dependencies(
        _load_temp_warehouse(spark, folder, detail.SALES),
        Sources.from_folder(spark, folder),
        detail.COURIERS,
    )
    return (
        layers.courier_ledger(warehouse)
        .replay(folder)
        .read(tables.COURIER_LEDGER)
        .select(*payouts.LEDGER_COLUMNS)
    )


def stream_warehouse_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stream users, orders, payments and deliveries against a preloaded catalogue and return the payout register."""
    sources = Sources.from_folder(spark, folder)
    warehouse = run_loads_with_dependencies(
        Warehouse.temporary(spark), sources, detail.RESTAURANTS, detail.COURIERS
    )
    products_df = dimensions.products(
        Views(spark, sources).parsed_orders, warehouse.read(tables.DM_RESTAURANTS)
    )
    with Scratch(spark) as scratch:
        products_df = with_surrogate_ids(
            scratch.keep(products_df), warehouse, tables.DM_PRODUCTS, scratch
        )
        warehouse.table(tables.DM_PRODUCTS).upsert(products_df)
    layers.trade(warehouse).replay(folder)
    return payouts.payout_register(*map(warehouse.read, MARTS))


def stream_payment_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the outbox and return payment counts, cost totals and bonus totals per 15-minute window."""
    return (
        payments.payment_windows(Warehouse.temporary(spark))
        .replay(folder)
        .read(payments.PAYMENT_WINDOWS)
    )


def stream_order_delivery_match(spark: SparkSession, folder: str) -> DataFrame:
    """Stream orders and deliveries and return closed orders, matched to on-time deliveries or flagged as overdue."""
    return (
        orders.delivery_matches(Warehouse.temporary(spark))
        .replay(folder)
        .read(orders.DELIVERY_MATCHES)
    )


def stream_bonus_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the outbox and return the balance of each bonus account."""
    return (
        payments.bonus_balances(Warehouse.temporary(spark))
        .replay(folder)
        .read(payments.BONUS_BALANCES)
    )


def stream_courier_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivery feed and return each courier's work shifts."""
    return (
        deliveries.courier_shifts(Warehouse.temporary(spark))
        .replay(folder)
        .read(deliveries.SHIFTS)
    )
