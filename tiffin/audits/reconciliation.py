"""Reconcile orders with payments, charged prices with list prices, and the two marts with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.money import (
    MEASURE_TOTAL_TYPE,
    MONEY_TOTAL_TYPE,
    sum_measure,
    sum_money,
)
from tiffin.functions.times import OPEN_END_TS, month_start, time_literal
from tiffin.operators.history import as_of_join
from tiffin.operators.joins import lookup_join
from tiffin.operators.quality import rejected
from tiffin.plans import parsing, payouts
from tiffin.plans.dimensions import IS_DELIVERED, RATE_IN_RANGE
from tiffin.plans.tables import COURIER_LEDGER
from tiffin.storage.scratch import materialize, materialize_all


def reconcile_orders(
    orders: DataFrame, parsed_orders: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return the ``orders`` whose booked revenue is missing or does not exactly match the sum of their items."""
    items = parsing.explode_item_lines(parsed_orders)
    item_totals = items.groupBy("order_key").agg(
        sum_measure(F.expr("price * quantity")).alias("ordered")
    )
    paid_totals = sales.groupBy("order_key").agg(
        sum_measure("total_sum").alias("paid_sum")
    )
    return (
        orders.join(item_totals, "order_key", "left")
        .join(paid_totals, "order_key", "left")
        .selectExpr(
            "*", f"CAST(coalesce(ordered, 0) AS {MEASURE_TOTAL_TYPE}) AS items_sum"
        )
        .filter("NOT (paid_sum <=> items_sum)")
        .selectExpr(
            "order_key",
            "restaurant_id",
            """CASE WHEN paid_sum IS NULL THEN 'unpaid'
                    WHEN paid_sum < items_sum THEN 'underpaid'
                    ELSE 'overpaid' END AS finding""",
            "items_sum",
            "paid_sum",
            f"CAST(coalesce(paid_sum, 0) - items_sum AS {MEASURE_TOTAL_TYPE}) AS difference",
        )
    )


def reconcile_marts(settlements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Sum the two marts' rounded amounts by month. The processing fee appears in both but is counted once."""
    restaurants = settlements.selectExpr(
        "trunc(settlement_date, 'month') AS month_start",
        "orders_total_sum AS revenue",
        "order_processing_fee AS fees",
        "restaurant_reward_sum AS restaurant_payouts",
        "orders_count AS uncredited_orders",
    )
    couriers = ledger.selectExpr(
        "make_date(settlement_year, settlement_month, 1) AS month_start",
        "orders_total_sum AS courier_revenue",
        "courier_tips_sum AS tips",
        "courier_reward_sum AS courier_payouts",
        "-orders_count AS uncredited_orders",
    )
    amount_cols = (
        "revenue",
        "fees",
        "restaurant_payouts",
        "courier_revenue",
        "tips",
        "courier_payouts",
    )
    return (
        restaurants.unionByName(couriers, allowMissingColumns=True)
        .fillna(0, subset=amount_cols)
        .groupBy("month_start")
        .agg(
            *(sum_money(col).alias(col) for col in amount_cols),
            F.expr("sum(uncredited_orders) AS uncredited_orders"),
        )
        .selectExpr(
            "*",
            f"CAST(revenue - courier_revenue AS {MONEY_TOTAL_TYPE}) AS uncredited_revenue",
            f"CAST(fees + tips - courier_payouts AS {MONEY_TOTAL_TYPE}) AS platform_margin",
        )
    )


def explain_uncredited(
    order_totals: DataFrame,
    order_deliveries: DataFrame,
    staged_deliveries: DataFrame,
    couriers: DataFrame,
) -> DataFrame:
    """Return the order totals missing from the courier ledger, each with a ``reason``.

    The reason is ``no_delivery`` if no delivery is staged, ``rate_out_of_range`` if the delivery is quarantined
    for its rating, ``unknown_courier``, or otherwise the reason the courier's month was withheld.
    """
    deliveries = order_deliveries.select(
        "order_key", "delivery_id", "courier_id", "rate", "tip_sum"
    )
    orders = order_totals.select(
        "order_key", "restaurant_id", "order_ts", "line_count", "total_sum"
    )
    staged_keys = staged_deliveries.selectExpr(
        "order_id AS order_key", "true AS is_staged"
    ).distinct()
    orders = materialize(
        orders.join(deliveries, "order_key", "left").join(
            staged_keys, "order_key", "left"
        )
    )
    withheld = rejected(payouts.validate_ledger(orders.filter(IS_DELIVERED), couriers))
    with_month = orders.selectExpr("*", *payouts.LEDGER_MONTH)
    with_reason = lookup_join(
        with_month, withheld.select(*COURIER_LEDGER.key, "reason"), COURIER_LEDGER.key
    ).selectExpr(
        "order_key",
        "restaurant_id",
        "courier_id",
        "order_ts",
        "total_sum",
        f"""CASE WHEN is_staged IS NULL THEN 'no_delivery'
                 WHEN delivery_id IS NULL THEN '{RATE_IN_RANGE.reason}'
                 WHEN courier_id IS NULL THEN 'unknown_courier'
                 ELSE reason END AS reason""",
    )
    return rejected(with_reason)


def compare_prices(payments: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each line of the parsed ``payments`` with the latest price observed at or before its event time."""
    lines = parsing.payment_lines(payments).selectExpr(
        "event_id", "position", "product_id", "price AS charged_price", "event_ts AS at"
    )
    lines, prices = materialize_all(lines, prices.withColumnRenamed("update_ts", "at"))
    list_price = F.when(
        F.col("at") < time_literal(OPEN_END_TS), F.col("product_price")
    ).alias("list_price")
    return (
        as_of_join(lines, prices, ["product_id"], "at", ["event_id", "position"])
        .select("event_id", "position", "product_id", "charged_price", list_price)
        .selectExpr(
            "*", "CAST(charged_price - list_price AS decimal(20,5)) AS difference"
        )
    )


def sample_orders(
    order_totals: DataFrame, label: str, sample_size: int = 3
) -> DataFrame:
    """Select the ``sample_size`` orders with the smallest SHA-256 of ``label:order_key`` per restaurant and month.

    ``weight`` is the sampling weight: the number of orders that each sampled order represents.
    """
    group_cols = ["restaurant_id", "month_start"]
    with_month = order_totals.withColumn("month_start", month_start("order_ts"))
    orders = materialize(with_month.select("order_key", *group_cols, "total_sum"))
    order_hash = F.sha2(F.concat(F.lit(f"{label}:"), "order_key"), 256)
    # Spark pushes a small rank limit down to each task, so a large group is never shuffled in full to one task.
    ranked_orders = orders.withColumn(
        "draw", F.row_number().over(Window.partitionBy(group_cols).orderBy(order_hash))
    )
    group_sizes = orders.groupBy(group_cols).agg(F.expr("count(*) AS group_orders"))
    return (
        ranked_orders.filter(f"draw <= {sample_size}")
        .join(group_sizes, group_cols)
        .select("order_key", *group_cols, "draw", "total_sum", "group_orders")
        .selectExpr("*", f"group_orders / least(group_orders, {sample_size}) AS weight")
    )
