"""Entry points for fitting each model on a warehouse or a source folder.

Models and holdout metrics are saved to the ``target`` warehouse, which defaults to the input warehouse.
For a source folder with no ``target``, they are temporary and are discarded when the application ends.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.models import (
    anomalies,
    demand,
    outcomes,
    ratings,
    recommendations,
    segments,
)
from tiffin.models.holdout import TRAINING_END
from tiffin.plans.views import open_views, open_sales_views
from tiffin.reports.queries import delivery_trips
from tiffin.storage.warehouse import Warehouse


def delivery_time_model(
    spark: SparkSession,
    folder: str,
    training_end: datetime = TRAINING_END,
    target: str = "",
) -> DataFrame:
    """Return actual and predicted wait times for held-out trips, using restaurant, courier, hour and order size."""
    warehouse = Warehouse.for_results(spark, folder, target)
    return outcomes.score_waits(warehouse, delivery_trips(spark, folder), training_end)


def low_rating_model(
    spark: SparkSession,
    folder: str,
    training_end: datetime = TRAINING_END,
    target: str = "",
) -> DataFrame:
    """Predict each held-out trip's probability of a rating that would lower the courier's tier."""
    warehouse = Warehouse.for_results(spark, folder, target)
    return outcomes.score_ratings(
        warehouse, delivery_trips(spark, folder), training_end
    )


def order_cancellation_model(
    spark: SparkSession,
    folder: str,
    training_end: datetime = TRAINING_END,
    target: str = "",
) -> DataFrame:
    """Predict the cancellation probability of each held-out order, including open orders."""
    headers = open_views(spark, folder).parsed_orders
    warehouse = Warehouse.for_results(spark, folder, target)
    return outcomes.score_cancellations(warehouse, headers, training_end)


def courier_rating_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    """Return each courier's mean rating, both raw and adjusted for restaurant effects."""
    return ratings.adjusted_ratings(delivery_trips(spark, folder))


def restaurant_demand_forecast(
    spark: SparkSession,
    folder: str,
    training_end: datetime = TRAINING_END,
    target: str = "",
) -> DataFrame:
    """Return forecast and actual daily closed orders per restaurant for the four-week holdout period."""
    orders = open_views(spark, folder).closed_orders
    warehouse = Warehouse.for_results(spark, folder, target)
    return demand.forecast_demand(warehouse, orders, training_end.date())


def product_recommendations(
    spark: SparkSession,
    folder: str,
    training_end: datetime = TRAINING_END,
    target: str = "",
) -> DataFrame:
    """Recommend five unpurchased products to each customer in the training period."""
    warehouse = Warehouse.for_results(spark, folder, target)
    return recommendations.recommend(
        warehouse, open_sales_views(spark, folder).closed_sales, training_end
    )


def customer_segments(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Return each paying customer's recency, order count, spend and segment (one of five)."""
    warehouse = Warehouse.for_results(spark, folder, target)
    return segments.segment_customers(
        warehouse, open_sales_views(spark, folder).order_totals
    )


def payout_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank daily restaurant payouts and monthly courier payouts by anomaly score."""
    return anomalies.score_payouts(*open_sales_views(spark, folder).both_marts())
