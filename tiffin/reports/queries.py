"""Report entry points, each taking a warehouse or source folder.

Given a warehouse, a report reads its tables. Given a source folder, it computes what it needs from
the sources. Name histories and linked accounts require historical versions, which only a source folder has.
Exports and sketches are written to the ``target`` warehouse, which defaults to the input warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.quality import filter_accepted
from tiffin.plans import staging
from tiffin.plans.views import open_views, open_sales_views
from tiffin.reports import customers, histories, products, statements, trips
from tiffin.sources.raw import Sources
from tiffin.storage.warehouse import Warehouse


def settlement_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly restaurant statements, with subtotals by restaurant and by month and a grand total."""
    return statements.roll_up_settlements(open_sales_views(spark, folder).settlements)


def restaurant_running_payout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's month-to-date payout and rolling seven-day order count and revenue."""
    return statements.compute_running_payouts(
        open_sales_views(spark, folder).settlements
    )


def courier_tier_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Return each courier's monthly pay tier, whether its pay floor applied, and how the tier changed."""
    return statements.compute_tier_transitions(
        filter_accepted(open_sales_views(spark, folder).checked_ledger)
    )


def largest_courier_payouts(
    spark: SparkSession, folder: str, cap: int = 1000
) -> DataFrame:
    """Rank the largest monthly courier payouts for approval. The row limit does not affect the ledger."""
    return statements.get_largest_payouts(open_sales_views(spark, folder).ledger, cap)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every price each product has been ordered at, with validity intervals."""
    views = open_views(spark, folder)
    return histories.build_price_history(views.parsed_orders, views.restaurants)


def restaurant_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every name each restaurant has had, with validity intervals."""
    return histories.build_name_history(
        Sources.from_folder(spark, folder)["restaurant_docs"]
    )


def delivery_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wait time, rating and tip of every closed order delivered within 24 hours."""
    views = open_views(spark, folder)
    return trips.get_valid_trips(views.closed_orders, views.order_deliveries)


def delivery_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact median and tail percentiles of wait time per restaurant and month."""
    return trips.compute_wait_percentiles(delivery_trips(spark, folder))


def peak_orders_in_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily peak number of in-flight orders, for courier capacity planning."""
    return trips.compute_daily_peak_concurrency(delivery_trips(spark, folder))


def top_products_per_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products per restaurant and month, by revenue from closed orders."""
    views = open_sales_views(spark, folder)
    return products.rank_best_sellers(views.closed_sales, views.products)


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sets of two to four products frequently bought together at each restaurant."""
    return products.bought_together(open_sales_views(spark, folder).closed_sales)


def sales_wide_export(spark: SparkSession, folder: str, target: str = "") -> DataFrame:
    """Publish the denormalized sales facts, partitioned by order month, and return the published table."""
    warehouse = Warehouse.for_results(spark, folder, target)
    return products.publish_wide_sales(
        warehouse, products.build_wide_sales(open_sales_views(spark, folder))
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and revenue over time for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(
        open_sales_views(spark, folder).order_totals
    )


def approx_distinct_customers(
    spark: SparkSession, folder: str, target: str = ""
) -> DataFrame:
    """Estimate distinct customers per restaurant and month, per restaurant, per month and overall."""
    warehouse = Warehouse.for_results(spark, folder, target)
    customers.store_customer_sketches(
        warehouse, open_views(spark, folder).parsed_orders
    )
    return customers.estimate_distinct_customers(
        warehouse.read(customers.CUSTOMER_SKETCHES)
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly order revenue quantiles, which show where percentage-based pay exceeds the pay floors."""
    return customers.estimate_order_value_quantiles(
        open_sales_views(spark, folder).order_totals
    )


def linked_user_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Map each user account to a customer, so that duplicate registrations count once."""
    return customers.link_accounts(Sources.from_folder(spark, folder)["user_docs"])


def loyalty_rank_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each bonus account a loyalty rank based on its owner's total spend."""
    views = open_sales_views(spark, folder)
    return customers.assign_ranks(
        views.staged(staging.ACCOUNTS), views.staged(staging.RANKS), views.order_totals
    )
