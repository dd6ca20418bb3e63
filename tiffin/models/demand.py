"""Forecast daily closed orders per restaurant as a recent demand level times weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.models.holdout import TRAINING_END, publish_metrics
from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import materialize
from tiffin.storage.warehouse import Warehouse

DEMAND_MODEL = "restaurant_demand"
HALF_LIFE_DAYS = 28
# Orders per weekday at which a restaurant's own seasonality gets the same weight as the global seasonality.
PATTERN_PRIOR_ORDERS = 50


def forecast_demand(
    warehouse: Warehouse,
    orders: DataFrame,
    start_date: date = TRAINING_END.date(),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date`` for each restaurant with earlier orders.

    Trains only on orders before ``start_date``. Publishes the mean squared error of the forecast
    and of a seasonal naive baseline that repeats the last week.
    """
    day_offset = F.datediff(F.to_date("order_ts"), F.lit(start_date)).alias("day")
    daily_counts = materialize(
        orders.groupBy("restaurant_id", day_offset).agg(F.expr("count(*) AS orders"))
    )
    predictions = _forecast_by_weekday(daily_counts.filter("day < 0")).filter(
        f"weekday < {horizon_days}"
    )
    predictions = predictions.selectExpr(
        "*", f"explode(sequence(weekday, {horizon_days - 1}, 7)) AS day"
    )
    forecasts = materialize(
        predictions.join(daily_counts, ["restaurant_id", "day"], "left").fillna(
            {"orders": 0}
        )
    )
    errors = forecasts.selectExpr(
        "avg(pow(orders - forecast_orders, 2)) AS mean_squared_error",
        "avg(pow(orders - last_week, 2)) AS error_of_repeating_last_week",
    )
    publish_metrics(warehouse, DEMAND_MODEL, errors.first().asDict())
    forecast_date = F.date_add(F.lit(start_date), "day").alias("forecast_date")
    return forecasts.select(
        "restaurant_id",
        forecast_date,
        F.expr("orders AS actual_orders"),
        "forecast_orders",
    )


def _forecast_by_weekday(history: DataFrame) -> DataFrame:
    """Return one forecast per restaurant and weekday. The first forecast day is day 0 and weekday 0."""
    weighted = history.selectExpr(
        "*", "pmod(day, 7) AS weekday", f"pow(2, day / {HALF_LIFE_DAYS}) AS weight"
    )
    observed = weighted.groupBy("restaurant_id", "weekday").agg(
        F.expr("sum(weight * orders) AS observed"),
        F.expr("sum(orders) FILTER (WHERE day >= -7) AS last_week"),
    )
    # When inferring the opening day, ignore outlier dates so old that their weight is lost to rounding.
    opening_day = F.expr(
        "least(coalesce(min(day) FILTER (WHERE 1 + weight > 1), min(day)), -7) AS opened"
    )
    # A weekday's weights since opening, including days without orders, form a geometric series.
    weekly_decay = f"pow(2, -7 / {HALF_LIFE_DAYS})"
    num_weeks = "(weekday - opened) div 7"
    exposure = f"pow(2, (weekday - 7) / {HALF_LIFE_DAYS}) * (1 - pow({weekly_decay}, {num_weeks})) / (1 - {weekly_decay})"
    weekday_stats = (
        weighted.groupBy("restaurant_id")
        .agg(opening_day)
        .selectExpr("*", "explode(sequence(0, 6)) AS weekday")
        .withColumn("exposure", F.expr(exposure))
        .join(observed, ["restaurant_id", "weekday"], "left")
        .fillna({"observed": 0, "last_week": 0})
    )
    seasonality = weekday_stats.groupBy("weekday").agg(
        F.expr("(sum(observed) + 1) / sum(exposure) AS common_rate")
    )
    restaurant_window = Window.partitionBy("restaurant_id")
    level = F.sum("observed").over(restaurant_window) / F.sum(
        F.expr("exposure * common_rate")
    ).over(restaurant_window)
    seasonal_adjustment = f"(observed + {PATTERN_PRIOR_ORDERS}) / (rate * exposure + {PATTERN_PRIOR_ORDERS})"
    return (
        lookup_join(weekday_stats, seasonality, "weekday")
        .withColumn("rate", level * F.col("common_rate"))
        .selectExpr(
            "restaurant_id",
            "weekday",
            "last_week",
            f"rate * {seasonal_adjustment} AS forecast_orders",
        )
    )
