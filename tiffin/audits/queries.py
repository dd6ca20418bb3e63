"""Query entry points that run each audit against a folder.

Raw data audits require a source folder. The others also accept a warehouse folder and read its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.audits import drift, keys, reconciliation, rejects
from tiffin.operators.quality import OnError, rejected
from tiffin.plans import detail, tables
from tiffin.plans.full_run import run_warehouse
from tiffin.plans.trial import get_or_load_warehouse, get_warehouse_for_load
from tiffin.plans.views import open_views, open_sales_views
from tiffin.reports.histories import get_observed_prices
from tiffin.sources.raw import Sources


def rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order dimension's quarantine: unparseable orders and finalized ones with unresolved references."""
    warehouse = get_warehouse_for_load(spark, folder, detail.ORDERS, deliveries=False)
    return warehouse.read(tables.REJECTED_ORDERS).drop("object_value")


def rejected_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension's quarantined order lines. Position -1 marks an entire rejected order."""
    return (
        get_warehouse_for_load(spark, folder, detail.PRODUCTS)
        .read(tables.REJECTED_ITEMS)
        .drop("update_ts")
    )


def rejected_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact table's quarantined payment lines. Position -1 marks an entire rejected event."""
    warehouse = get_warehouse_for_load(spark, folder, detail.SALES, deliveries=False)
    return warehouse.read(tables.REJECTED_PAYMENTS).drop("event_value", "event_ts")


def delivery_violations(
    spark: SparkSession, folder: str, on_error: OnError = OnError.QUARANTINE
) -> DataFrame:
    """Return all rule violations in the raw delivery feed, including those of superseded records."""
    _, violations = rejects.validate_deliveries(
        Sources.from_folder(spark, folder)["delivery_feed"], on_error
    )
    return violations


def ledger_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the courier months withheld from the ledger, with the affected orders and revenue."""
    return rejected(open_sales_views(spark, folder).checked_ledger).select(
        tables.WITHHELD_LEDGER.layout.names
    )


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count quarantined rows by load and reason across all layers. Check this first after a run."""
    return rejects.count_quarantined(
        get_or_load_warehouse(spark, folder, run_warehouse)
    )


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate keys in the raw tables, distinguishing exact duplicates from conflicting versions."""
    return keys.find_duplicate_keys(Sources.from_folder(spark, folder))


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphaned foreign keys across the source systems, with the number of affected rows."""
    return keys.find_dangling_references(open_views(spark, folder))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return couriers, restaurants and users with at least 1% of the raw rows, such as shared accounts."""
    sources = Sources.from_folder(spark, folder)
    return keys.find_hot_keys(sources["order_docs"], sources["delivery_feed"])


def document_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile top-level fields in raw JSON for schema drift: types, row counts and first and last seen times."""
    return drift.profile_fields(Sources.from_folder(spark, folder))


def outbox_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return events that arrived more than one polling interval late, which a timestamp cursor would miss."""
    return drift.find_late_events(Sources.from_folder(spark, folder)["bonus_outbox"])


def courier_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a change log of the courier snapshots, including deletes that an upsert cannot detect."""
    return drift.diff_snapshots(Sources.from_folder(spark, folder)["courier_feed"])


def order_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status transitions that staging overwrites, such as orders cancelled after being closed."""
    return drift.find_status_changes(Sources.from_folder(spark, folder)["order_docs"])


def order_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return closed orders whose amounts differ between the order system and the bonus system."""
    views = open_sales_views(spark, folder)
    return reconciliation.reconcile_orders(
        views.closed_orders, views.parsed_orders, views.paid_lines
    )


def payout_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile both marts by month: revenue not credited to a courier, total payouts and platform margin."""
    return reconciliation.reconcile_marts(*open_sales_views(spark, folder).both_marts())


def uncredited_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return paid orders with no courier payout and the reason for each, to explain monthly uncredited revenue."""
    views = open_sales_views(spark, folder)
    return reconciliation.explain_uncredited(
        views.order_totals,
        views.order_deliveries,
        views.staged_deliveries,
        views.couriers,
    )


def payment_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each payment line's price with the product's list price as of the event time."""
    views = open_views(spark, folder)
    return reconciliation.compare_prices(
        views.parsed_payments,
        get_observed_prices(views.parsed_orders, views.restaurants),
    )


def payout_audit_sample(
    spark: SparkSession, folder: str, label: str = "audit"
) -> DataFrame:
    """Return a deterministic sample of three orders per restaurant and month, reproducible by an external auditor."""
    return reconciliation.sample_orders(
        open_sales_views(spark, folder).order_totals, label
    )
