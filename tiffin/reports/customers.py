"""Customer reports: cohort retention, distinct counts, order values, identity resolution and loyalty ranks."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.documents import parse_documents
from tiffin.functions.money import MEASURE_TOTAL_TYPE, sum_measure
from tiffin.functions.times import month_start
from tiffin.operators.components import connected_components
from tiffin.operators.history import as_of_join
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import latest_per_key
from tiffin.plans.parsing import IS_CLOSED
from tiffin.reports.levels import cube_by_restaurant_and_month
from tiffin.sources.raw import repartition_across_cores
from tiffin.storage.scratch import materialize
from tiffin.storage.table import TableSpec
from tiffin.storage.warehouse import Warehouse

CUSTOMER_SKETCHES = TableSpec(
    "marts",
    "customer_sketches",
    "restaurant_id string, month_start date, orders bigint, sketch binary",
    key=("restaurant_id", "month_start"),
)
# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14

ORDER_VALUE_PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of an approximate quantile is at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_cohort_retention(order_totals: DataFrame) -> DataFrame:
    """Compute monthly active users, retention and revenue for each cohort, defined by month of first order."""
    # Both windows have one row per month for each user or cohort, so their partitions stay small.
    user_months = (
        order_totals.groupBy("user_id", month_start("order_ts").alias("month"))
        .agg(sum_measure("total_sum").alias("spend"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    return (
        user_months.groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(F.expr("count(*) AS active_users"), sum_measure("spend").alias("revenue"))
        .withColumn(
            "cohort_users",
            F.min_by("active_users", "months_since").over(
                Window.partitionBy("cohort_month")
            ),
        )
        .withColumn("retention", F.expr("active_users / cohort_users"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_users",
            "active_users",
            "retention",
            "revenue",
        )
    )


def store_customer_sketches(warehouse: Warehouse, orders: DataFrame) -> None:
    """Store one HyperLogLog sketch of the users with closed orders per restaurant and month."""
    closed_orders = orders.filter(IS_CLOSED).dropna(
        subset=["restaurant_id", "user_id", "order_ts"]
    )
    # Hash the ids first: sketches skip empty strings, but an empty id still counts as a user.
    sketches = closed_orders.groupBy(
        "restaurant_id", month_start("order_ts").alias("month_start")
    ).agg(
        F.expr("count(*) AS orders"),
        F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("sketch"),
    )
    warehouse.table(CUSTOMER_SKETCHES).restate(sketches)


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers at every aggregation level by merging the sketches."""
    return cube_by_restaurant_and_month(
        sketches,
        F.expr("sum(orders) AS orders"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS customers"),
    )


def estimate_order_value_quantiles(order_totals: DataFrame) -> DataFrame:
    """Estimate percentiles of order revenue per month. Each result is the exact value of an actual order."""
    order_values = materialize(
        order_totals.select(month_start("order_ts").alias("month_start"), "total_sum")
    )
    order_values = order_values.withColumn(
        "estimate", F.col("total_sum").cast("double")
    )
    quantiles = [percentile / 100 for percentile in ORDER_VALUE_PERCENTILES]
    estimates = (
        order_values.groupBy("month_start")
        .agg(
            F.expr("count(*) AS orders"),
            F.percentile_approx("estimate", quantiles, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("percentile", F.lit(list(ORDER_VALUE_PERCENTILES)))
        .selectExpr("month_start", "orders", "inline(arrays_zip(percentile, estimate))")
    )
    # percentile_approx uses doubles, which cannot represent every decimal, so join back for the exact value.
    return (
        lookup_join(order_values, estimates, ["month_start", "estimate"], "inner")
        .groupBy("month_start", "percentile", "orders")
        .agg(F.expr("min(total_sum) AS order_value"))
    )


def link_accounts(user_docs: DataFrame) -> DataFrame:
    """Resolve accounts into customers by transitively linking those that share a login in any version."""
    # Lowercase ASCII only: logins that differ in the case of other letters may belong to different people.
    normalized_login = F.translate(
        F.trim("document.login"), string.ascii_uppercase, string.ascii_lowercase
    )
    versions = parse_documents(
        repartition_across_cores(user_docs), "object_value", "login: string"
    )
    logins = materialize(
        versions.select(
            F.expr("object_id AS node"), normalized_login.alias("login")
        ).distinct()
    )

    nonempty_logins = logins.filter("login != ''")
    login_groups = nonempty_logins.groupBy("login").agg(
        F.expr("min(node) AS neighbour"), F.expr("count(*) AS users")
    )
    edges = lookup_join(
        nonempty_logins, login_groups.filter("users > 1"), "login", "inner"
    ).select("node", "neighbour")
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(
        F.expr("count(*) AS accounts")
    )
    return (
        logins.select("node")
        .distinct()
        .join(lookup_join(components, component_sizes, "component"), "node", "left")
        .selectExpr(
            "node AS user_id",
            "coalesce(component, node) AS customer_id",
            "coalesce(accounts, 1) AS accounts",
        )
    )


def assign_ranks(
    accounts: DataFrame, ranks: DataFrame, order_totals: DataFrame
) -> DataFrame:
    """Return each staged bonus account with its owner's total spend and the highest rank it qualifies for."""
    user_spend = order_totals.groupBy("user_id").agg(F.expr("sum(total_sum) AS spend"))
    accounts = accounts.selectExpr("id AS account_id", "order_user_id AS user_id")
    accounts = lookup_join(accounts, user_spend, "user_id").selectExpr(
        "account_id",
        "user_id",
        f"CAST(coalesce(spend, 0) AS {MEASURE_TOTAL_TYPE}) AS spend",
    )
    ranks = ranks.selectExpr(
        "min_payment_threshold AS spend",
        "id AS rank_id",
        "name AS rank_name",
        "bonus_percent",
    )
    return as_of_join(
        accounts,
        latest_per_key(ranks, ["spend"], ["rank_id"]),
        [],
        "spend",
        ["account_id"],
    )
