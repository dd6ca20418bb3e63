"""Replay history as successive runs to show how a later run changes previously stored data.

Each function loads a temporary warehouse with the sources as of a cutoff, reruns the
regular job on the later data, and reports the outcome.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.money import MONEY_TOTAL_TYPE
from tiffin.functions.times import Period, time_literal
from tiffin.operators.cursors import filter_up_to
from tiffin.operators.keys import with_surrogate_ids
from tiffin.operators.merge import FIRST_LOAD, LAST_LOAD, compare
from tiffin.operators.quality import find_duplicate_keys, fail_on_any
from tiffin.plans import (
    detail,
    dimensions,
    marts,
    payouts,
    repairs,
    sales,
    staging,
    tables,
)
from tiffin.plans.full_run import run_warehouse
from tiffin.plans.queries import PRODUCT_COLUMNS
from tiffin.plans.trial import run_loads_with_dependencies
from tiffin.plans.views import Views
from tiffin.session import run_concurrently
from tiffin.sources.raw import Sources
from tiffin.storage.scratch import Scratch, materialize
from tiffin.storage.table import Table, TableSpec
from tiffin.storage.warehouse import Warehouse

# Payouts are made on the 10th of each month for the previous month.
PAYDAY = datetime(2025, 2, 10)
PAID_MONTH = Period.month(2025, 1)
WEEK_BEFORE_PAYDAY = Period(date(2025, 2, 3), date(2025, 2, 9))

ORDER_KEYS = TableSpec(
    "detail", "order_keys", "order_key string, id bigint", key=("order_key",)
)


def _compute_cutoff_and_full_views(
    spark: SparkSession,
    folder: str,
    cutoff: datetime,
    view: Callable[[Views], DataFrame],
) -> list[DataFrame]:
    """Concurrently materialize ``view`` over the sources as of ``cutoff`` and over the full sources."""
    sources = Sources.from_folder(spark, folder)
    return run_concurrently(
        spark,
        lambda: materialize(
            view(Views(spark, sources.before(cutoff)).ready_for_sales())
        ),
        lambda: materialize(view(Views(spark, sources).ready_for_sales())),
    )


def _filter_from_cutoff(documents: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the documents that :meth:`Sources.before` excludes."""
    return documents.filter(
        (F.col("update_ts") >= time_literal(cutoff)) | F.isnull("update_ts")
    )


def settlement_refresh(
    spark: SparkSession, folder: str, cutoff: datetime = PAYDAY
) -> DataFrame:
    """Report how a refresh restates the settlements stored at ``cutoff``, with the adjustment due for each day."""
    warehouse = Warehouse.temporary(spark)
    snapshots = []
    for validated in _compute_cutoff_and_full_views(
        spark, folder, cutoff, lambda views: views.checked_settlements
    ):
        marts.store_settlements(warehouse, validated)
        snapshots.append(warehouse.read(tables.SETTLEMENT_REPORT))
    key = tables.SETTLEMENT_REPORT.key
    reward_exprs = (
        f"{side}.restaurant_reward_sum AS {side}_reward" for side in ("old", "new")
    )
    return (
        compare(*snapshots, key)
        .selectExpr(*key, "change", *reward_exprs)
        .selectExpr(
            "*",
            f"CAST(coalesce(new_reward, 0) - coalesce(old_reward, 0) AS {MONEY_TOTAL_TYPE}) AS adjustment",
        )
    )


def courier_ledger_refresh(
    spark: SparkSession, folder: str, cutoff: datetime = PAYDAY
) -> DataFrame:
    """Refresh the ledger stored at ``cutoff`` and return updated measures, original names and previous payouts."""
    warehouse = Warehouse.temporary(spark)
    snapshots = []
    for validated in _compute_cutoff_and_full_views(
        spark, folder, cutoff, lambda views: views.checked_ledger
    ):
        marts.store_ledger(warehouse, validated)
        snapshots.append(warehouse.read(tables.COURIER_LEDGER))
    (initial, refreshed), key = snapshots, list(tables.COURIER_LEDGER.key)
    previous_rewards = initial.selectExpr(
        *key, "courier_reward_sum AS previous_reward_sum"
    )
    return refreshed.join(previous_rewards, key, "left").select(
        *payouts.LEDGER_COLUMNS, "previous_reward_sum"
    )


def settlement_month_backfill(
    spark: SparkSession,
    folder: str,
    period: Period = PAID_MONTH,
    cutoff: datetime = PAYDAY,
) -> DataFrame:
    """Return the settlements stored at ``cutoff`` with ``period`` backfilled and other periods unchanged."""
    sources = Sources.from_folder(spark, folder)
    mart = tables.SETTLEMENT_REPORT

    def build_detail_layer(snapshot: Sources) -> Warehouse:
        return run_loads_with_dependencies(
            Warehouse.temporary(spark), snapshot, detail.SALES, deliveries=False
        )

    cutoff_warehouse, full_warehouse = run_concurrently(
        spark,
        lambda: build_detail_layer(sources.before(cutoff)),
        lambda: build_detail_layer(sources),
    )
    marts.refresh_marts(cutoff_warehouse, marts=[mart])
    marts.refresh_marts(cutoff_warehouse, period, marts=[mart], detail=full_warehouse)
    return cutoff_warehouse.read(mart)


def warehouse_incremental_run(
    spark: SparkSession, folder: str, cutoff: datetime = PAYDAY
) -> DataFrame:
    """Compare payouts from a run at ``cutoff`` plus an incremental run with those from a single full run.

    They differ where a product keeps the ``active_from`` of the first run, or no longer appears in any order line.
    """
    warehouse = Warehouse.temporary(spark)
    sources = Sources.from_folder(spark, folder)

    def compute_incremental_payouts() -> DataFrame:
        run_warehouse(warehouse, sources.committed_by(cutoff))
        run_warehouse(warehouse, sources)
        return payouts.payout_register(*map(warehouse.read, marts.MARTS))

    def compute_single_run_payouts() -> DataFrame:
        return payouts.payout_register(
            *Views(spark, sources).ready_for_sales().both_marts()
        )

    (incremental, single_run), key = run_concurrently(
        spark, compute_incremental_payouts, compute_single_run_payouts
    ), ["payee_type", "payee_id", "period_start"]
    return incremental.join(
        single_run.selectExpr(*key, "reward_sum AS single_run_reward"), key, "full"
    ).selectExpr(
        "*",
        f"CAST(coalesce(reward_sum, 0) - coalesce(single_run_reward, 0) AS {MONEY_TOTAL_TYPE}) AS difference",
    )


def marts_changed_refresh(
    spark: SparkSession, folder: str, cutoff: datetime = PAYDAY
) -> DataFrame:
    """Incrementally refresh the payouts stored at ``cutoff`` and return them with each row's change type.

    ``changed_orders`` counts the orders added to, removed from or updated within a row's group.
    """
    warehouse = Warehouse.temporary(spark)
    sources = Sources.from_folder(spark, folder)
    run_warehouse(warehouse, sources.committed_by(cutoff))
    cutoff_snapshots = {mart: warehouse.read(mart) for mart in marts.MARTS}
    run_warehouse(warehouse, sources, only_changed=True)

    def classify_changes(
        mart: TableSpec, name_column: str, reward_column: str
    ) -> DataFrame:
        measures = (
            column
            for column in mart.layout.names
            if column not in (*mart.key, *mart.keep, name_column)
        )
        same_measures = " AND ".join(
            f"old.{column} <=> new.{column}" for column in measures
        )
        diff = compare(cutoff_snapshots[mart], warehouse.read(mart), mart.key)
        return diff.join(
            marts.last_changed_groups(warehouse, mart), list(mart.key), "left"
        ).selectExpr(
            *mart.key,
            "new.*",
            f"old.{reward_column} AS previous_reward_sum",
            "coalesce(changed_orders, 0) AS changed_orders",
            f"CASE WHEN change != 'updated' THEN change WHEN {same_measures} THEN 'renamed' ELSE 'restated' END change",
        )

    settlements = classify_changes(
        tables.SETTLEMENT_REPORT, "restaurant_name", "restaurant_reward_sum"
    )
    ledger = classify_changes(
        tables.COURIER_LEDGER, "courier_name", "courier_reward_sum"
    )
    return payouts.payout_register(
        settlements, ledger, "previous_reward_sum", "changed_orders", "change"
    )


def staging_restart_after_stop(
    spark: SparkSession,
    folder: str,
    first_through: datetime = datetime(2025, 1, 1),
    second_through: datetime = datetime(2025, 2, 10, 3),
) -> DataFrame:
    """Stage orders in three loads, interrupting the second before it commits its cursor and then restarting it.

    Return the staged table with the numbers of the loads that first and last wrote each row.
    """
    warehouse = Warehouse.temporary(spark)
    documents = Sources.from_folder(spark, folder)["order_docs"]
    first_snapshot, second_snapshot = (
        filter_up_to(documents, "update_ts", bound)
        for bound in (first_through, second_through)
    )
    staging.run_load(warehouse, staging.ORDERS, first_snapshot)
    staging.write_batch(warehouse, staging.ORDERS, second_snapshot)
    for snapshot in (second_snapshot, documents, documents):
        staging.run_load(warehouse, staging.ORDERS, snapshot)
    stored = warehouse.table(tables.STG_ORDERS).changes_since(0)
    return stored.selectExpr(
        "object_id",
        "update_ts",
        "object_value",
        f"{FIRST_LOAD} AS first_load",
        f"{LAST_LOAD} AS last_load",
    )


def staging_gap_repair(
    spark: SparkSession, folder: str, late: Period = WEEK_BEFORE_PAYDAY
) -> DataFrame:
    """Return the keys a repair finds missing or stale when rows for the ``late`` period arrive behind the cursors."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources.from_folder(spark, folder)
    staging.run_staging(warehouse, sources.without(late), repairs.INCREMENTAL_LOADS)
    repairs.repair_staging(warehouse, sources)
    return repairs.get_latest_findings(warehouse)


def late_parent_retry(
    spark: SparkSession, folder: str, cutoff: datetime = PAYDAY
) -> DataFrame:
    """Return orphaned orders and payments quarantined at ``cutoff``, flagging those resolved by the next run."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources.from_folder(spark, folder)
    run_loads_with_dependencies(
        warehouse, sources.committed_by(cutoff), detail.SALES, deliveries=False
    )
    orders = warehouse.read(tables.REJECTED_ORDERS).selectExpr(
        "'order' AS kind", "order_key AS item_key", "order_key", "reason"
    )
    events = warehouse.read(tables.REJECTED_PAYMENTS).selectExpr(
        "'event' AS kind", "CAST(event_id AS string) AS item_key", "order_key", "reason"
    )
    missing_parent_rules = (
        dimensions.UNKNOWN_RESTAURANT,
        dimensions.UNKNOWN_USER,
        sales.UNKNOWN_ORDER,
    )
    quarantined = orders.union(events).filter(
        F.col("reason").isin([rule.reason for rule in missing_parent_rules])
    )
    run_loads_with_dependencies(warehouse, sources, detail.SALES, deliveries=False)
    loaded = warehouse.read(tables.DM_ORDERS).select("order_key", "id")
    return quarantined.join(loaded, "order_key", "left").selectExpr(
        *quarantined.columns, "id IS NOT NULL AS resolved"
    )


def products_incremental_merge(
    spark: SparkSession, folder: str, cutoff: datetime = PAYDAY
) -> DataFrame:
    """Build the product dimension from orders before ``cutoff``, merge in the rest and report each row's change."""
    sources = Sources.from_folder(spark, folder)
    warehouse = Warehouse.temporary(spark)
    snapshots = []

    def build_product_batch(documents: DataFrame) -> DataFrame:
        views = Views(spark, sources.replacing(order_docs=documents))
        return materialize(dimensions.products(views.parsed_orders, views.restaurants))

    for products in run_concurrently(
        spark,
        lambda: build_product_batch(sources.before(cutoff)["order_docs"]),
        lambda: build_product_batch(_filter_from_cutoff(sources["order_docs"], cutoff)),
    ):
        table = _register_rows(warehouse, tables.DM_PRODUCTS, products)
        snapshots.append(table.read().select(*PRODUCT_COLUMNS))
    return compare(*snapshots, tables.DM_PRODUCTS.key).select(
        "product_id", "new.*", "change"
    )


def surrogate_key_assignment(
    spark: SparkSession, folder: str, cutoff: datetime = PAYDAY
) -> DataFrame:
    """Assign surrogate ids to order keys in two loads and return the ids after each. Existing ids never change."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources.from_folder(spark, folder)
    earlier_docs = sources.before(cutoff)["order_docs"]
    later_docs = _filter_from_cutoff(sources["order_docs"], cutoff)
    table = _register_rows(
        warehouse,
        ORDER_KEYS,
        earlier_docs.selectExpr("object_id AS order_key").distinct(),
        load=1,
    )
    first_load_ids = table.read().withColumnRenamed("id", "id_after_first")
    _register_rows(
        warehouse,
        ORDER_KEYS,
        later_docs.selectExpr("object_id AS order_key").distinct(),
        load=2,
    )
    fail_on_any(find_duplicate_keys(table.read(), ["id"]), "two order keys share an id")
    registered = table.changes_since(0).selectExpr(
        "order_key", f"{FIRST_LOAD} AS first_load", "id"
    )
    return registered.join(first_load_ids, "order_key", "left")


def _register_rows(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, load: int = 0
) -> Table:
    with Scratch(warehouse.spark) as scratch:
        warehouse.table(spec).upsert(
            with_surrogate_ids(df, warehouse, spec, scratch), load
        )
    return warehouse.table(spec)
