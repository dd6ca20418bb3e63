"""Recommend products that a customer has not purchased yet.

Customers tend to reorder from the same restaurants, so each restaurant has a candidate pool (the
``shelf`` column) of products ranked by buyer count. A global pool ranks all products. A product's score
is the probability that the user's next order comes from a pool, times the share of that pool's
customers who bought the product. The highest score across pools is used.

The ranking within a pool is the same for every user. If a user has purchased ``n`` products from a pool,
their top ``k`` unpurchased products are among its first ``k + n``, so scoring only those is exact.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.models.holdout import TRAINING_END, publish_metrics, train_test_split
from tiffin.operators.joins import lookup_join, semi_join
from tiffin.operators.ordered import running_sum, scan
from tiffin.session import run_concurrently
from tiffin.storage.scratch import materialize, materialize_all
from tiffin.storage.table import TableSpec
from tiffin.storage.warehouse import Warehouse

RECOMMENDATIONS = TableSpec(
    "marts",
    "recommendations",
    "user_id string, place int, product_id string, score double",
    key=("user_id", "place"),
)
# The pool of all products. Restaurant pools are prefixed so that no restaurant ID can collide with it.
_GLOBAL_POOL = "all"
_RESTAURANT_POOL = "concat('at ', restaurant_id) AS shelf"
_USER_PRODUCT_KEY = ["user_id", "product_id"]
# Maximum ranks exploded from one row, to avoid task skew from users with very many purchases.
_RANKS_PER_ROW = 10_000


def recommend(
    warehouse: Warehouse,
    sales: DataFrame,
    training_end: datetime = TRAINING_END,
    top_k: int = 5,
) -> DataFrame:
    """Write and return each user's ``top_k`` recommendations, based on ``sales`` before ``training_end``.

    Publishes the number of users who bought a recommended product in the holdout period, along with
    the same metric for a best-seller baseline.
    """
    purchases = materialize(
        sales.selectExpr(
            "user_id", _RESTAURANT_POOL, "order_key", "order_ts", "product_id"
        )
    )
    train_df, test_df = train_test_split(purchases, training_end)
    candidates = materialize(_generate_candidates(train_df, top_k))
    table = warehouse.table(RECOMMENDATIONS)
    table.restate(_best(candidates, top_k))

    def count_hits(recommended: DataFrame) -> int:
        return (
            semi_join(test_df, recommended.select("user_id", "product_id"))
            .select("user_id")
            .distinct()
            .count()
        )

    best_sellers = _best(
        candidates.selectExpr(*_USER_PRODUCT_KEY, "overall_score AS score").filter(
            "score IS NOT NULL"
        ),
        top_k,
    )
    hits, baseline_hits = run_concurrently(
        warehouse.spark,
        lambda: count_hits(table.read()),
        lambda: count_hits(best_sellers),
    )
    publish_metrics(
        warehouse,
        RECOMMENDATIONS.name,
        {"hits": hits, "hits_of_best_sellers": baseline_hits},
    )
    return table.read()


def _generate_candidates(train_df: DataFrame, top_k: int) -> DataFrame:
    """Return the unpurchased products that could rank in each user's ``top_k``.

    ``score`` is the maximum across pools; ``overall_score`` is the global pool score, if any.
    """
    buyer_counts = train_df.groupBy("product_id", "shelf").agg(
        F.count_distinct("user_id").alias("buyers")
    )
    product_pools, purchased, order_counts = materialize_all(
        # Assign a product sold by several restaurants to the pool where it has the most buyers.
        buyer_counts.groupBy("product_id")
        .agg(F.expr("max(struct(buyers, shelf)) AS home"))
        .select("product_id", "home.*"),
        train_df.select("user_id", "product_id").distinct(),
        train_df.groupBy("user_id", "shelf").agg(
            F.count_distinct("order_key").alias("orders")
        ),
    )
    # Add a pseudocount of one global pool order per user to model trying a new restaurant.
    order_counts = order_counts.union(
        order_counts.selectExpr("user_id", f"'{_GLOBAL_POOL}'", "1L").distinct()
    )
    ranks = _get_ranks_to_score(
        order_counts, lookup_join(purchased, product_pools, "product_id"), top_k
    )
    candidates = lookup_join(
        ranks,
        _rank_pool_products(product_pools, purchased, order_counts),
        ["shelf", "rank"],
        "inner",
    )
    candidates = candidates.selectExpr(
        *_USER_PRODUCT_KEY,
        f"shelf = '{_GLOBAL_POOL}' AS is_overall",
        "chance * appeal AS score",
    )
    # The anti join already partitions by user and product, so the aggregation needs no extra shuffle.
    return (
        candidates.join(purchased, _USER_PRODUCT_KEY, "left_anti")
        .groupBy(_USER_PRODUCT_KEY)
        .agg(
            F.expr("max(score) AS score"),
            F.expr("max(score) FILTER (WHERE is_overall) AS overall_score"),
        )
    )


def _rank_pool_products(
    product_pools: DataFrame, purchased: DataFrame, order_counts: DataFrame
) -> DataFrame:
    """Rank each pool's products by buyer count. ``appeal`` is the share of the pool's customers who bought each."""
    global_pool = purchased.groupBy("product_id").agg(
        F.expr("count(*) AS buyers"), F.lit(_GLOBAL_POOL).alias("shelf")
    )
    customer_counts = order_counts.groupBy("shelf").agg(F.expr("count(*) AS customers"))
    popularity = lookup_join(
        product_pools.unionByName(global_pool), customer_counts, "shelf"
    ).selectExpr(
        "shelf", "product_id", "-buyers AS rarity", "buyers / customers AS appeal"
    )
    return scan(popularity, ["shelf"], ["rarity", "product_id"], rank=running_sum("1"))


def _get_ranks_to_score(
    order_counts: DataFrame, purchased: DataFrame, top_k: int
) -> DataFrame:
    """Return each ``rank`` to score per user and pool, with the probability (``chance``) of ordering from it."""
    purchase_counts = purchased.selectExpr(
        "user_id", f"explode(array(shelf, '{_GLOBAL_POOL}')) AS shelf"
    )
    purchase_counts = purchase_counts.groupBy("user_id", "shelf").agg(
        F.expr("count(*) AS owned")
    )
    user_totals = order_counts.groupBy("user_id").agg(
        F.expr("sum(orders) AS all_orders")
    )
    return (
        lookup_join(
            order_counts.join(purchase_counts, ["user_id", "shelf"], "left"),
            user_totals,
            "user_id",
        )
        .selectExpr(
            "user_id",
            "shelf",
            "orders / all_orders AS chance",
            f"coalesce(owned, 0) + {top_k} AS depth",
        )
        .selectExpr(
            "*", f"explode(sequence(1L, depth, {_RANKS_PER_ROW}L)) AS first_rank"
        )
        .repartition("user_id", "first_rank")
        .selectExpr(
            "*",
            f"explode(sequence(first_rank, least(first_rank + {_RANKS_PER_ROW - 1}, depth))) AS rank",
        )
    )


def _best(candidates: DataFrame, top_k: int) -> DataFrame:
    scores = candidates.select(*_USER_PRODUCT_KEY, "score")
    # Spark applies a small rank limit in each task before the shuffle, so a large group is never shuffled in full.
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    )
    return scores.withColumn("place", rank).filter(f"place <= {top_k}")
