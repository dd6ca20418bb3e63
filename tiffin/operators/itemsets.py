"""Frequent itemset mining with a maximum itemset size and a per-market support threshold.

Itemsets grow one item at a time. Each frequent prefix has a projected database: the distinct
suffixes of the baskets that contain it, with their counts. Items that are infrequent for that prefix
are pruned before the next expansion, so the cost of a large basket depends on the frequent itemsets
it contains rather than on all its item combinations.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup_join, semi_join
from tiffin.storage.scratch import materialize


def find_frequent_itemsets(
    purchases: DataFrame, max_size: int, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Find each market's itemsets of 2 to ``max_size`` items that meet both ``min_baskets`` and ``min_support``.

    ``min_support`` is a fraction of the market's baskets. ``purchases`` has one row per ``market``,
    ``basket`` and ``item``. The result has ``market``, the sorted ``items``, the number of ``baskets``
    containing them and the market's total basket count, ``market_baskets``.
    """
    if max_size < 2:
        raise ValueError(f"a set has at least two items, got max_size={max_size}")
    purchases = materialize(purchases)
    market_totals = materialize(
        purchases.groupBy("market").agg(
            F.count_distinct("basket").alias("market_baskets")
        )
    )
    is_frequent = f"baskets >= {min_baskets} AND baskets * {min_support.denominator} >= market_baskets * {min_support.numerator}"

    itemsets_by_size = []
    candidates = purchases.selectExpr(
        "*", "CAST(array() AS array<string>) AS head", "1L AS copies"
    )
    for size in range(1, max_size + 1):
        counts = candidates.groupBy("market", "head", "item").agg(
            F.expr("sum(copies) AS baskets")
        )
        frequent = materialize(
            lookup_join(
                counts.filter(f"baskets >= {min_baskets}"), market_totals, "market"
            ).filter(is_frequent)
        )
        itemsets_by_size.append(
            frequent.selectExpr(
                "market",
                "array_append(head, item) AS items",
                "baskets",
                "market_baskets",
            )
        )
        if size < max_size:
            candidates = _extend_itemsets(
                semi_join(candidates, frequent.select("market", "head", "item"))
            )
    return reduce(DataFrame.union, itemsets_by_size[1:])


def _extend_itemsets(frequent_items: DataFrame) -> DataFrame:
    """Append each frequent item to its prefix (``head``) and emit the later items in its basket as candidates."""
    suffixes = materialize(
        frequent_items.groupBy("market", "head", "basket", "copies")
        .agg(F.expr("sort_array(collect_list(item)) AS rest"))
        .filter("size(rest) > 1")
        .groupBy("market", "head", "rest")
        .agg(F.expr("min(basket) AS basket"), F.expr("sum(copies) AS copies"))
        .repartition(frequent_items.sparkSession.sparkContext.defaultParallelism)
    )
    return suffixes.selectExpr("*", "posexplode(rest) AS (place, chosen)").selectExpr(
        "market",
        "basket",
        "copies",
        "array_append(head, chosen) AS head",
        "explode(slice(rest, place + 2, size(rest))) AS item",
    )
