"""Calculate daily restaurant payouts and monthly courier payouts.

Both include closed orders that have sales facts, attributed to the period in which the order was placed.
All arithmetic is exact, and each output is rounded once, at the end.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.money import sum_measure, sum_money, to_money
from tiffin.functions.tariff import STANDARD_TARIFF, Tariff
from tiffin.operators.joins import lookup_join
from tiffin.operators.quality import Rule, check
from tiffin.plans.dimensions import IS_DELIVERED
from tiffin.plans.parsing import IS_CLOSED

SETTLEMENT_COLUMNS = (
    "restaurant_id",
    "restaurant_name",
    "settlement_date",
    "orders_count",
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "orders_bonus_granted_sum",
    "order_processing_fee",
    "restaurant_reward_sum",
)
LEDGER_COLUMNS = (
    "courier_id",
    "courier_name",
    "settlement_year",
    "settlement_month",
    "orders_count",
    "orders_total_sum",
    "rate_avg",
    "order_processing_fee",
    "courier_order_sum",
    "courier_tips_sum",
    "courier_reward_sum",
)
# The settlement month an order is attributed to.
LEDGER_MONTH = (
    "year(order_ts) AS settlement_year",
    "month(order_ts) AS settlement_month",
)
# Per-order measures aggregated into the courier's monthly totals.
CREDIT_COLUMNS = ("total_sum", "rate", "tip_sum")

OVERFLOW = Rule("overflow", "overflows")
LEDGER_RULES = (
    Rule("bad_year", "settlement_year NOT BETWEEN 2000 AND 2100"),
    Rule("no_rate", "rate_count IS NULL"),
    Rule("no_tip", "tips IS NULL"),
    Rule("negative_amount", "round(least_amount, 2) < 0"),
    OVERFLOW,
)


class Grain(StrEnum):
    """The aggregation grain for delivery ratings and tips: counted once per order or once per sales line."""

    ORDER = "order"
    LINE = "line"


def order_totals(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Return closed orders that have sales, with their line counts and summed amounts."""
    totals = sales.groupBy("order_key").agg(
        F.expr("count(*) AS line_count"),
        *(
            sum_measure(name).alias(name)
            for name in ("total_sum", "bonus_payment", "bonus_grant")
        ),
    )
    return orders.filter(IS_CLOSED).join(totals, "order_key")


def get_courier_order_totals(
    totals: DataFrame, order_deliveries: DataFrame
) -> DataFrame:
    """Join order totals to deliveries, keeping orders whose delivery and courier are both known."""
    delivered = order_deliveries.filter(IS_DELIVERED).select(
        "order_key", "courier_id", "rate", "tip_sum"
    )
    return totals.select("order_key", "order_ts", "line_count", "total_sum").join(
        delivered, "order_key"
    )


def validate_settlements(
    totals: DataFrame, restaurants: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Aggregate ``totals`` by restaurant and day, setting ``reason`` on rows that must be withheld."""
    daily_totals = totals.groupBy(
        "restaurant_id", F.expr("to_date(order_ts) AS settlement_date")
    ).agg(
        F.expr("count(*) AS orders_count"),
        sum_measure("total_sum").alias("revenue"),
        sum_measure("bonus_payment").alias("bonuses_paid"),
        sum_measure("bonus_grant").alias("bonuses_granted"),
    )
    revenue = F.col("revenue")
    bonuses_paid = F.col("bonuses_paid")
    amounts = {
        "orders_total_sum": revenue,
        "orders_bonus_payment_sum": bonuses_paid,
        "orders_bonus_granted_sum": F.col("bonuses_granted"),
        "order_processing_fee": tariff.processing_fee(revenue),
        "restaurant_reward_sum": tariff.restaurant_reward(revenue, bonuses_paid),
    }
    enriched = lookup_join(
        daily_totals,
        restaurants.select("restaurant_id", "restaurant_name"),
        "restaurant_id",
        "inner",
    )
    return check(_with_rounded_amounts(enriched, amounts), [OVERFLOW]).select(
        *SETTLEMENT_COLUMNS, "revenue", "reason"
    )


def validate_ledger(
    credits: DataFrame,
    couriers: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
    grain: Grain = Grain.ORDER,
) -> DataFrame:
    """Aggregate ``credits`` by courier and month, setting ``reason`` on rows that must be withheld.

    ``credits`` are order totals with the ``courier_id``, ``rate`` and ``tip_sum`` of their delivery.
    In addition to the ledger columns, ``tier`` and ``floor_applied`` show how the pay was calculated.
    """
    weight = "line_count" if grain == Grain.LINE else "1"
    monthly_totals = credits.groupBy("courier_id", *map(F.expr, LEDGER_MONTH)).agg(
        F.expr("count(*) AS orders_count"),
        sum_measure("total_sum").alias("revenue"),
        F.expr(f"sum(rate * {weight}) AS rate_sum"),
        F.expr(f"sum({weight}) FILTER (WHERE rate IS NOT NULL) AS rate_count"),
        sum_money(F.expr(f"tip_sum * {weight}")).alias("tips"),
    )
    order_count, revenue, tips, tier, pay = map(
        F.col, ("orders_count", "revenue", "tips", "tier", "pay")
    )
    monthly_pay = (
        lookup_join(
            monthly_totals,
            couriers.select("courier_id", "courier_name"),
            "courier_id",
            "inner",
        )
        .withColumn("tier", tariff.tier(F.col("rate_sum"), F.col("rate_count")))
        .withColumns(
            {
                "pay": tariff.courier_pay(tier, order_count, revenue),
                "floor_applied": tariff.floor_pay(tier, order_count)
                > tariff.share_pay(tier, revenue),
                "rate_avg": F.expr(
                    "CAST(CAST(rate_sum AS decimal(20,0)) / rate_count AS decimal(3,2))"
                ),
            }
        )
    )
    amounts = {
        "orders_total_sum": revenue,
        "order_processing_fee": tariff.processing_fee(revenue),
        "courier_order_sum": pay,
        "courier_tips_sum": tips,
        "courier_reward_sum": tariff.courier_reward(pay, tips),
    }
    rounded = _with_rounded_amounts(monthly_pay, amounts).withColumn(
        "least_amount", F.least(*amounts.values())
    )
    return check(rounded, LEDGER_RULES).select(
        *LEDGER_COLUMNS, "revenue", "tier", "floor_applied", "reason"
    )


def _with_rounded_amounts(df: DataFrame, exact: dict[str, Column]) -> DataFrame:
    """Add the ``exact`` amounts as rounded money columns, and set ``overflows`` if any is too large to store."""
    rounded = df.withColumns({name: to_money(value) for name, value in exact.items()})
    return rounded.withColumn(
        "overflows", F.expr(" OR ".join(f"{name} IS NULL" for name in exact))
    )


def payout_register(
    settlements: DataFrame, ledger: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Union both marts into one row per payee and period. ``passthrough_columns`` must exist in both."""
    common_columns = ("orders_count", "orders_total_sum", "order_processing_fee")
    restaurant_payouts = settlements.selectExpr(
        "'restaurant' AS payee_type",
        "restaurant_id AS payee_id",
        "settlement_date AS period_start",
        "restaurant_name AS payee_name",
        *common_columns,
        "restaurant_reward_sum AS reward_sum",
        *passthrough_columns,
    )
    courier_payouts = ledger.selectExpr(
        "'courier' AS payee_type",
        "courier_id AS payee_id",
        "make_date(settlement_year, settlement_month, 1) AS period_start",
        "courier_name AS payee_name",
        *common_columns,
        "courier_reward_sum AS reward_sum",
        *passthrough_columns,
    )
    return restaurant_payouts.unionByName(courier_payouts)
