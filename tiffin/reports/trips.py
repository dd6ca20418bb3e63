"""Delivery reports: wait times and peak order concurrency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.times import floor_time, month_start, seconds_between
from tiffin.plans.dimensions import IS_DELIVERED

# Order-to-delivery durations that exceed this, or are not positive, are treated as clock errors.
MAX_TRIP_DURATION = timedelta(hours=24)


def get_valid_trips(orders: DataFrame, order_deliveries: DataFrame) -> DataFrame:
    """Return the orders with a known courier and a plausible delivery time."""
    order_ts = F.col("order_ts")
    delivery_ts = F.col("delivery_ts")
    return (
        orders.join(order_deliveries.filter(IS_DELIVERED), "order_key")
        .filter(
            (delivery_ts > order_ts)
            & (delivery_ts - order_ts <= F.lit(MAX_TRIP_DURATION))
        )
        .select(
            "order_key",
            "restaurant_id",
            "user_id",
            "courier_id",
            "order_ts",
            "delivery_ts",
            seconds_between(order_ts, delivery_ts).alias("wait_seconds"),
            "item_count",
            "rate",
            "tip_sum",
        )
    )


def compute_wait_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum wait time per restaurant and month.

    Trips are pre-aggregated into a histogram with one-second buckets, so a group's row count is bounded
    by the number of seconds in a day.
    """
    group_cols = ["restaurant_id", "month_start"]
    histogram = trips.groupBy(
        "restaurant_id", month_start("order_ts").alias("month_start"), "wait_seconds"
    ).count()
    group_window = Window.partitionBy(group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(group_window.orderBy("wait_seconds")),
            "trips": F.sum("count").over(group_window),
        }
    )
    return cumulative_counts.groupBy(*group_cols, "trips").agg(
        *(
            F.expr(
                f"min(wait_seconds) FILTER (WHERE reached * 100 >= trips * {percentile}) AS p{percentile}_seconds"
            )
            for percentile in (50, 90, 99)
        ),
        F.expr("max(wait_seconds) AS max_seconds"),
    )


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute the daily peak number of orders placed but not yet delivered, and when it was first reached.

    Uses a sweep line: each trip emits +1 at its start and -1 at its end. A trip that crosses midnight emits
    another +1 at midnight, so the running sum can be partitioned by day. Orders are placed on whole seconds,
    so end times can be rounded up to the second, leaving each day with at most one row per second.
    """
    one_second = timedelta(seconds=1)
    end_ts = floor_time(
        F.col("delivery_ts") + F.lit(one_second - timedelta.resolution), one_second
    )
    intervals = trips.select("order_ts", end_ts.alias("end_ts"))
    deltas = intervals.selectExpr("""stack(3,
            order_ts, 1, 1,
            end_ts, 0, -1,
            CAST(to_date(end_ts) AS timestamp_ntz), 0, IF(to_date(end_ts) > to_date(order_ts), 1, 0)
        ) AS (at, started, step)""")
    running_counts = (
        deltas.groupBy(F.to_date("at").alias("order_date"), "at")
        .agg(F.expr("sum(started) AS started"), F.expr("sum(step) AS step"))
        .selectExpr(
            "*", "sum(step) OVER (PARTITION BY order_date ORDER BY at) AS in_flight"
        )
    )
    return (
        running_counts.filter("started > 0")
        .groupBy("order_date")
        .agg(
            F.expr("sum(started) AS trips_started"),
            F.expr("max(in_flight) AS peak_in_flight"),
            F.expr("min(struct(-in_flight, at)).at AS peak_ts"),
        )
    )
