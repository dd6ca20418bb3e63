"""Statements and approval lists built from the two payout marts. Only already-rounded values are summed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.money import MONEY_TOTAL_TYPE, sum_money
from tiffin.functions.times import month_start
from tiffin.plans.tables import COURIER_LEDGER
from tiffin.reports.levels import cube_by_restaurant_and_month


def roll_up_settlements(settlements: DataFrame) -> DataFrame:
    """Aggregate daily settlements into monthly statements, with totals by restaurant, by month and overall."""
    daily_settlements = settlements.withColumn(
        "month_start", month_start("settlement_date")
    )
    amount_cols = ("orders_total_sum", "order_processing_fee", "restaurant_reward_sum")
    return cube_by_restaurant_and_month(
        daily_settlements,
        F.expr("count(*) AS settlement_rows"),
        F.expr("sum(orders_count) AS orders_count"),
        *(sum_money(name).alias(name) for name in amount_cols),
    )


def compute_running_payouts(settlements: DataFrame) -> DataFrame:
    """Compute the month-to-date payout and rolling seven-day order count and revenue for each settlement.

    Window partitions have one row per day, so they stay small even for the busiest restaurant.
    """
    restaurant_window = Window.partitionBy("restaurant_id").orderBy(
        F.unix_date("settlement_date")
    )
    week_window = restaurant_window.rangeBetween(-6, 0)
    month_window = Window.partitionBy(
        "restaurant_id", month_start("settlement_date")
    ).orderBy("settlement_date")
    return settlements.select(
        "restaurant_id",
        "settlement_date",
        "restaurant_reward_sum",
        F.sum("restaurant_reward_sum")
        .over(month_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("month_to_date_reward"),
        F.sum("orders_count").over(week_window).alias("week_orders"),
        F.sum("orders_total_sum")
        .over(week_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("week_revenue"),
    )


def compute_tier_transitions(ledger: DataFrame) -> DataFrame:
    """Compute the previous month's tier and the consecutive months in the current tier for each ledger row.

    ``ledger`` must include the ``tier`` and ``floor_applied`` columns.
    """
    courier_window = Window.partitionBy("courier_id").orderBy("month_number")
    is_consecutive = (
        F.lag("month_number").over(courier_window) == F.col("month_number") - 1
    )
    tier_start_month = F.max(
        F.expr("IF(previous_tier <=> tier, NULL, month_number)")
    ).over(courier_window)
    return (
        ledger.withColumn(
            "month_number", F.expr("settlement_year * 12 + settlement_month")
        )
        .withColumn(
            "previous_tier", F.when(is_consecutive, F.lag("tier").over(courier_window))
        )
        .withColumn("months_in_tier", F.col("month_number") - tier_start_month + 1)
        .select(
            *COURIER_LEDGER.key,
            "tier",
            "floor_applied",
            "previous_tier",
            "months_in_tier",
        )
    )


def get_largest_payouts(ledger: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` largest monthly payouts, ranked from 1. The limit is applied before the global window."""
    sort_cols = (F.desc("courier_reward_sum"), *COURIER_LEDGER.key)
    top_payouts = ledger.orderBy(*sort_cols).limit(top_n)
    rank = F.row_number().over(Window.orderBy(*sort_cols)).alias("place")
    return top_payouts.select(
        *COURIER_LEDGER.key, rank, "courier_name", "orders_count", "courier_reward_sum"
    )
