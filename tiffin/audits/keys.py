"""Audits of source system keys: duplicates, orphaned foreign keys and hot keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.documents import parse_documents
from tiffin.operators.quality import find_orphan_keys
from tiffin.plans import staging
from tiffin.plans.views import Views
from tiffin.sources.raw import Sources, repartition_across_cores

# Expected unique key of each raw table.
SOURCE_KEYS = {
    "bonus_outbox": ("id",),
    "bonus_users": ("order_user_id",),
    "order_docs": ("object_id",),
    "user_docs": ("object_id",),
    "delivery_feed": ("order_id", "delivery_id"),
}


def find_duplicate_keys(sources: Sources) -> DataFrame:
    """Return keys with multiple raw rows. ``distinct_rows`` is 1 for exact duplicates and higher for conflicts."""
    return reduce(
        DataFrame.union,
        (
            _find_source_duplicates(name, sources[name], key_cols)
            for name, key_cols in SOURCE_KEYS.items()
        ),
    )


def _find_source_duplicates(
    source: str, raw_df: DataFrame, key_cols: tuple[str, ...]
) -> DataFrame:
    versions = (
        raw_df.dropna(subset=list(key_cols))
        .groupBy(raw_df.columns)
        .agg(F.expr("count(*) AS copies"))
    )
    key_counts = versions.groupBy(*key_cols).agg(
        F.expr("sum(copies) AS row_count"), F.expr("count(*) AS distinct_rows")
    )
    key_1, key_2, *_ = (*key_cols, "''")
    return key_counts.filter("row_count > 1").selectExpr(
        f"'{source}' AS source",
        f"string({key_1}) AS key_1",
        f"{key_2} AS key_2",
        "row_count",
        "distinct_rows",
    )


def find_dangling_references(views: Views) -> DataFrame:
    """Return source foreign keys that have no matching parent row in the warehouse."""
    deliveries = views.staged_deliveries
    accounts = views.staged(staging.ACCOUNTS)
    orphan_dfs = {
        "delivery_order": find_orphan_keys(
            deliveries, "order_id", views.staged(staging.ORDERS), "object_id"
        ),
        "delivery_courier": find_orphan_keys(
            deliveries, "courier_id", views.couriers, "courier_id"
        ),
        "delivery_dimension": find_orphan_keys(
            deliveries, "delivery_id", views.deliveries, "delivery_id"
        ),
        "account_user": find_orphan_keys(
            accounts, "order_user_id", views.users, "user_id"
        ),
    }
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(f"'{name}' AS relation", "*")
            for name, df in orphan_dfs.items()
        ),
    )


def find_hot_keys(
    order_docs: DataFrame, delivery_feed: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Return courier, restaurant and user IDs found in at least ``min_percent`` of the raw rows for their key type.

    Counts are exact, because map-side aggregation before the shuffle makes them cheap.
    """
    fk_schema = "restaurant: struct<id: string>, user: struct<id: string>"
    order_fks = parse_documents(
        repartition_across_cores(order_docs), "object_value", fk_schema
    ).selectExpr(
        "stack(2, 'restaurant', document.restaurant.id, 'user', document.user.id) AS (kind, key_value)"
    )
    keys = order_fks.union(delivery_feed.selectExpr("'courier'", "courier_id"))
    counts = (
        keys.dropna()
        .groupBy("kind", "key_value")
        .agg(F.expr("count(*) AS estimated_rows"))
    )
    totals = counts.groupBy("kind").agg(F.expr("sum(estimated_rows) AS total_rows"))
    # Broadcast the totals, which have only three rows, one per key type.
    return counts.join(F.broadcast(totals), "kind").filter(
        f"estimated_rows * 100 >= total_rows * {min_percent}"
    )
