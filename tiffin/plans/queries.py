"""Query functions that return each warehouse table from a source folder or an existing warehouse.

Given a source folder, a function named after a load runs that load and its dependencies in an
empty temporary warehouse and returns the stored rows. Given a warehouse, it returns the table's current
contents, refreshing it first if it is a mart. Layer-level run summaries always require a source folder.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.money import MONEY_TYPE
from tiffin.functions.times import Period
from tiffin.operators.cursors import format_cursor
from tiffin.operators.quality import filter_accepted
from tiffin.plans import detail, marts, parsing, payouts, staging, tables
from tiffin.plans.full_run import run_warehouse
from tiffin.plans.trial import get_or_load_warehouse, get_warehouse_for_load
from tiffin.plans.views import open_views, open_sales_views
from tiffin.sources.raw import Sources
from tiffin.storage.scratch import materialize
from tiffin.storage.warehouse import Warehouse

DELIVERY_COLUMNS = (
    "order_id",
    "delivery_id",
    "courier_id",
    "delivery_ts",
    "rate",
    "tip_sum",
)
PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "product_price",
    "active_from",
    "active_to",
    "restaurant_id",
)
SALES_COLUMNS = (
    "order_key",
    "product_id",
    "count",
    "price",
    "total_sum",
    "bonus_payment",
    "bonus_grant",
)


def _read_staging_table(
    spark: SparkSession,
    folder: str,
    load: staging.StagingLoad,
    run_date: date | None = None,
) -> DataFrame:
    run_load = partial(
        staging.run_staging,
        loads=[load],
        options=staging.StagingOptions(run_date=run_date),
    )
    return get_or_load_warehouse(spark, folder, run_load).read(load.table)


def _read_detail_table(
    spark: SparkSession, folder: str, load: detail.DetailLoad
) -> DataFrame:
    return get_warehouse_for_load(spark, folder, load).read(load.table)


def stg_bonus_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return loyalty ranks that have a name and a non-negative percentage and threshold."""
    return _read_staging_table(spark, folder, staging.RANKS)


def stg_bonus_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return bonus accounts that reference an order system user, whether or not that user exists."""
    return _read_staging_table(spark, folder, staging.ACCOUNTS)


def stg_bonus_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated, unparsed outbox events of any type that have a payload."""
    return _read_staging_table(spark, folder, staging.EVENTS)


def stg_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each restaurant document as JSON text, with its name and menu size."""
    return _read_staging_table(spark, folder, staging.RESTAURANTS)


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order document as raw, unmodified text."""
    return _read_staging_table(spark, folder, staging.ORDERS)


def stg_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each user document as raw, unmodified text."""
    return _read_staging_table(spark, folder, staging.USERS)


def stg_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Return every courier that appears in any snapshot, with their latest name."""
    return _read_staging_table(spark, folder, staging.COURIERS).select("id", "name")


def stg_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently fetched valid record for each order and delivery id."""
    return _read_staging_table(spark, folder, staging.DELIVERIES).select(
        *DELIVERY_COLUMNS
    )


def stg_deliveries_day(
    spark: SparkSession, folder: str, run_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Return the deliveries made on ``run_date`` as staged by the daily load, including late-arriving records."""
    staged = _read_staging_table(spark, folder, staging.DELIVERIES, run_date)
    return staged.filter(Period.day(run_date).contains(F.col("delivery_ts"))).select(
        *DELIVERY_COLUMNS
    )


def staging_layer_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all staging loads and reconcile source row counts: skipped, rejected, superseded or stored."""
    warehouse = Warehouse.temporary(spark)
    sources = Sources.from_folder(spark, folder)
    summaries = []
    for load, run in zip(
        staging.LOADS, staging.run_staging(warehouse, sources), strict=True
    ):
        stored = warehouse.read(load.table)
        high_water_mark = format_cursor(
            F.max(load.cursor_column), stored.schema[load.cursor_column].dataType
        )
        source_count = (
            sources[load.source].count() if load.is_incremental else run.rows_read
        )
        summaries.append(
            stored.agg(
                F.expr("count(*) AS rows_stored"), high_water_mark.alias("high_water")
            ).selectExpr(
                f"'{run.job}' AS job",
                f"{source_count}L AS rows_read",
                f"{source_count - run.rows_read}L AS rows_skipped",
                f"{run.rows_rejected}L AS rows_rejected",
                f"{run.rows_read - run.rows_rejected}L - rows_stored AS rows_superseded",
                "rows_stored",
                "high_water",
            )
        )
    return reduce(DataFrame.union, summaries)


def dm_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return users whose latest document is parseable and has a name and a login."""
    return _read_detail_table(spark, folder, detail.USERS).drop("update_ts")


def dm_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Return restaurants whose latest document has a name, active from that document's timestamp."""
    return _read_detail_table(spark, folder, detail.RESTAURANTS)


def dm_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct order timestamps of closed and cancelled orders, with their calendar attributes."""
    return _read_detail_table(spark, folder, detail.TIMESTAMPS)


def dm_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all staged couriers, with surrogate ids."""
    return _read_detail_table(spark, folder, detail.COURIERS)


def dm_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per delivery id whose rating is null or between 1 and 5."""
    return _read_detail_table(spark, folder, detail.DELIVERIES)


def dm_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with the attributes from their latest order. Restaurant menus are not used."""
    return _read_detail_table(spark, folder, detail.PRODUCTS).select(
        "id", *PRODUCT_COLUMNS
    )


def dm_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return finished orders of known restaurants and users, with their delivery and courier where available."""
    return _read_detail_table(spark, folder, detail.ORDERS).drop(
        "item_count", *tables.FOREIGN_KEYS[tables.DM_ORDERS]
    )


def fct_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest accepted payment line for each finished order and product."""
    warehouse = get_warehouse_for_load(spark, folder, detail.SALES, deliveries=False)
    return warehouse.read(tables.FCT_PRODUCT_SALES).select(*SALES_COLUMNS)


def detail_layer_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run and verify the detail layer, and return the staged and stored row counts for each load."""
    warehouse = Warehouse.temporary(spark)
    upstream_loads = [
        load for load in staging.LOADS if load not in (staging.RANKS, staging.ACCOUNTS)
    ]
    staging.run_staging(warehouse, Sources.from_folder(spark, folder), upstream_loads)
    runs_by_job = {run.job: run for run in detail.run_detail(warehouse)}

    def get_row_counts(load: detail.DetailLoad) -> DataFrame:
        # Loads of JSON documents read their staged rows through an upstream parsing load.
        input_run = runs_by_job.get(load.inputs[0].name, runs_by_job[load.name])
        return warehouse.read(load.table).selectExpr(
            f"'{load.name}' AS job",
            f"{input_run.rows_read}L AS staged_rows",
            "count(*) AS rows_stored",
        )

    return reduce(DataFrame.union, map(get_row_counts, detail.STAR_LOADS))


def settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily settlements per restaurant: revenue, bonuses, the platform fee and the payout."""
    warehouse = get_warehouse_for_load(spark, folder, detail.SALES, deliveries=False)
    marts.refresh_marts(warehouse, marts=[tables.SETTLEMENT_REPORT])
    return warehouse.read(tables.SETTLEMENT_REPORT)


def courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly payouts per courier: pay by rating tier, plus their share of the tips."""
    warehouse = get_warehouse_for_load(spark, folder, detail.SALES)
    marts.refresh_marts(warehouse, marts=[tables.COURIER_LEDGER])
    return warehouse.read(tables.COURIER_LEDGER).select(*payouts.LEDGER_COLUMNS)


def courier_ledger_line_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger with ratings and tips counted per sales line, and the payout difference from order grain."""
    views = open_sales_views(spark, folder)
    credits = materialize(views.credits)
    by_order, by_line = (
        filter_accepted(payouts.validate_ledger(credits, views.couriers, grain=grain))
        for grain in (payouts.Grain.ORDER, payouts.Grain.LINE)
    )
    key_columns = list(tables.COURIER_LEDGER.key)
    return by_line.join(
        by_order.selectExpr(*key_columns, "courier_reward_sum AS by_order"),
        key_columns,
        "left",
    ).selectExpr(
        *payouts.LEDGER_COLUMNS,
        f"CAST(courier_reward_sum - by_order AS {MONEY_TYPE}) AS reward_difference",
    )


def warehouse_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every layer of the warehouse and return both stored marts as one payout register."""
    warehouse = get_or_load_warehouse(spark, folder, run_warehouse)
    return payouts.payout_register(
        warehouse.read(tables.SETTLEMENT_REPORT), warehouse.read(tables.COURIER_LEDGER)
    )


def order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed header of every staged order, regardless of status and including malformed documents."""
    return open_views(spark, folder).parsed_orders.drop("items")


def order_item_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all line items of parseable staged orders. Invalid fields become null and the line is kept."""
    return parsing.explode_item_lines(open_views(spark, folder).parsed_orders).select(
        "order_key",
        "position",
        "update_ts",
        "product_id",
        "product_name",
        "price",
        "quantity",
    )


def payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all typed lines of parseable payment events, before any lookups or merging."""
    lines = parsing.payment_lines(open_views(spark, folder).parsed_payments)
    event_columns = ("event_id", "position", "event_ts", "order_key", "account_id")
    return lines.select(*event_columns, *parsing.PAYMENT_LINE)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unrounded sales totals of each closed order, which feed both marts."""
    order_columns = ("order_key", "restaurant_id", "user_id", "order_ts")
    totals = open_sales_views(spark, folder).order_totals
    return totals.select(
        *order_columns, "line_count", "total_sum", "bonus_payment", "bonus_grant"
    )
