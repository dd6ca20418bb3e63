"""Product reports: best sellers, market basket analysis and the denormalized sales export."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.money import sum_measure
from tiffin.functions.times import month_start
from tiffin.operators.itemsets import find_frequent_itemsets
from tiffin.operators.joins import lookup_join
from tiffin.plans.views import Views
from tiffin.storage.files import create_parquet_writer
from tiffin.storage.scratch import materialize
from tiffin.storage.warehouse import Warehouse

WIDE_SALES = "wide_sales"


def rank_best_sellers(
    sales: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue per restaurant and month, with their revenue share."""
    group_cols = ["restaurant_id", "month_start"]
    product_sales = materialize(
        sales.groupBy(
            "restaurant_id", month_start("order_ts").alias("month_start"), "product_id"
        ).agg(F.sum("count").alias("units"), sum_measure("total_sum").alias("revenue"))
    )
    # Spark applies a small rank limit in each task before the shuffle, so no task receives a whole large group.
    rank = F.row_number().over(
        Window.partitionBy(group_cols).orderBy(F.desc("revenue"), "product_id")
    )
    top_products = product_sales.withColumn("place", rank).filter(f"place <= {top_n}")
    totals = product_sales.groupBy(group_cols).agg(
        F.sum("revenue").alias("all_revenue")
    )
    enriched_df = lookup_join(
        top_products.join(totals, group_cols),
        products.select("product_id", "product_name"),
        "product_id",
    )
    return enriched_df.selectExpr(
        *group_cols,
        "place",
        "product_id",
        "product_name",
        "units",
        "revenue",
        "try_divide(double(revenue), double(all_revenue)) AS revenue_share",
    )


def bought_together(
    sales: DataFrame,
    max_size: int = 4,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(2, 100),
) -> DataFrame:
    """Find each restaurant's itemsets of two to ``max_size`` products that meet ``min_baskets`` and ``min_support``."""
    purchases = sales.selectExpr(
        "restaurant_id AS market", "order_key AS basket", "product_id AS item"
    )
    return find_frequent_itemsets(
        purchases, max_size, min_baskets, min_support
    ).selectExpr(
        "market AS restaurant_id",
        "array_join(items, ',') AS product_ids",
        "size(items) AS set_size",
        "baskets",
        "baskets / market_baskets AS support",
    )


def build_wide_sales(views: Views) -> DataFrame:
    """Join all sales facts, including those of cancelled orders, to their current dimension attributes."""
    deliveries = views.order_deliveries.select("order_key", "courier_id", "delivery_ts")
    orders = views.orders.join(deliveries, "order_key", "left")
    orders = lookup_join(
        orders,
        views.restaurants.select("restaurant_id", "restaurant_name"),
        "restaurant_id",
    )
    orders = lookup_join(orders, views.users.select("user_id", "user_login"), "user_id")
    orders = lookup_join(
        orders, views.couriers.select("courier_id", "courier_name"), "courier_id"
    )
    line_items = lookup_join(
        views.paid_lines,
        views.products.select("product_id", "product_name"),
        "product_id",
    )
    return lookup_join(line_items, orders, "order_key", "inner").select(
        "order_key",
        "product_id",
        F.date_format(F.to_date("order_ts"), "yyyy-MM").alias("order_month"),
        "order_ts",
        "order_status",
        "product_name",
        "restaurant_name",
        "user_login",
        "courier_name",
        "delivery_ts",
        "count",
        "total_sum",
        "bonus_payment",
        "bonus_grant",
    )


def publish_wide_sales(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Replace the published wide table, partitioned by order month, and read it back."""
    with warehouse.publishing(WIDE_SALES) as version:
        # Unlike repartition, the rebalance hint splits a skewed month across as many tasks as needed.
        create_parquet_writer(sales.hint("rebalance", "order_month")).partitionBy(
            "order_month"
        ).save(version.path)
    published_df = warehouse.spark.read.schema(sales.schema).parquet(
        warehouse.published(WIDE_SALES).path
    )
    return published_df.select(sales.columns)
