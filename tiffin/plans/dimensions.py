"""DataFrame transformations that build the seven dimensions.

A ``check_`` function returns all its rows with a ``reason`` column that is null for valid rows.
Parent dimensions must include their surrogate ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.documents import parse_documents
from tiffin.functions.times import OPEN_END_TS, calendar_parts, time_literal
from tiffin.operators.joins import (
    lookup_join,
    with_bloom_match_flag,
    apply_bloom_filter,
    split_by_bloom_filter,
)
from tiffin.operators.keys import compact_parent_lookup, hashed_id, with_foreign_key
from tiffin.operators.merge import latest_of_few_repeats, latest_per_key
from tiffin.operators.quality import (
    REASON,
    Rule,
    filter_accepted,
    check,
    filter_invalid,
    in_range,
    filter_valid,
    required,
)
from tiffin.plans.parsing import IS_FINISHED, explode_item_lines
from tiffin.plans.tables import WHOLE_RECORD_POSITION
from tiffin.storage.scratch import Scratch

UNREADABLE = Rule("unreadable", "NOT readable")
UNKNOWN_RESTAURANT = Rule("unknown_restaurant", "restaurant_ref IS NULL")
UNKNOWN_USER = Rule("unknown_user", "user_ref IS NULL")
BAD_DATE = Rule("bad_date", "order_ts IS NULL")
MISSING_ITEMS = Rule("missing_items", "item_count IS NULL")
RATE_IN_RANGE = in_range("rate", 1, 5)
ITEM_RULES = required("product_id", "product_name", "price")

IS_DELIVERED = "courier_id IS NOT NULL AND delivery_id IS NOT NULL"

# The ordering fields precede the product attributes, so max() selects a product's latest line.
_LINE_STRUCT = """struct(update_ts AS seen_at, order_key AS seen_in_order, position AS seen_at_position,
    product_name, price AS product_price)"""


def check_users(staged: DataFrame) -> DataFrame:
    users = parse_documents(
        staged, "object_value", "name: string, login: string"
    ).selectExpr(
        "object_id AS user_id",
        "document.name AS user_name",
        "document.login AS user_login",
        "update_ts",
        "document IS NOT NULL AS readable",
    )
    return check(users, [UNREADABLE, *required("user_name", "user_login")]).drop(
        "readable"
    )


def check_restaurants(staged: DataFrame) -> DataFrame:
    restaurants = staged.selectExpr(
        "object_id AS restaurant_id",
        "name AS restaurant_name",
        "update_ts AS active_from",
    )
    return check(
        restaurants.withColumn("active_to", time_literal(OPEN_END_TS)),
        required("restaurant_name"),
    )


def couriers(staged: DataFrame) -> DataFrame:
    return staged.selectExpr("id AS courier_id", "name AS courier_name")


def check_deliveries(staged: DataFrame) -> DataFrame:
    return check(staged, [RATE_IN_RANGE])


def deliveries(staged: DataFrame, is_kept: bool = False) -> DataFrame:
    """Return one row per delivery with a valid rating, keeping the latest if it appears under several orders.

    Set ``is_kept`` if ``staged`` is materialized. It is then scanned several times so that only duplicates are shuffled.
    """
    valid = filter_accepted(check_deliveries(staged)).select(
        "delivery_id", "delivery_ts", "order_id", "rate", "tip_sum"
    )
    deduplicate = latest_of_few_repeats if is_kept else latest_per_key
    return deduplicate(valid, ["delivery_id"], ["delivery_ts", "order_id"]).drop(
        "order_id"
    )


def check_order_times(orders: DataFrame) -> DataFrame:
    return check(filter_possibly_finished(orders), [UNREADABLE, BAD_DATE])


def build_timestamps(orders: DataFrame) -> DataFrame:
    """Return one row per distinct timestamp at which a finished order was placed."""
    timestamps = (
        filter_accepted(check_order_times(orders))
        .selectExpr("order_ts AS ts")
        .distinct()
    )
    return timestamps.withColumns(calendar_parts(F.col("ts")))


def usable_items(orders: DataFrame) -> DataFrame:
    """Return the item lines that have a product id, name and price, from orders of any status."""
    return filter_valid(explode_item_lines(orders), ITEM_RULES)


def products(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return one row per product ordered from a known restaurant, with its first-seen time and latest attributes."""
    return build_products_from_lines(usable_items(orders), restaurants)


def build_products_from_lines(lines: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Build the same result as :func:`products` from the output of :func:`usable_items`.

    Lines are aggregated to one row per product and restaurant before the restaurant lookup, so
    high-volume restaurants do not skew the join.
    """
    return _build_products_from_offers(_aggregate_offers(lines, restaurants))


def find_restaurant_id_exceptions(
    orders: DataFrame, restaurants: DataFrame, scratch: Scratch
) -> DataFrame:
    """Each ``restaurant_id`` of ``orders`` that is null or unknown, or has not its first hash as id."""
    return compact_parent_lookup(
        restaurants, orders.select("restaurant_id"), scratch
    ).select("restaurant_id")


def build_products_bulk(
    orders: DataFrame, restaurants: DataFrame, exceptions: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build the same result as :func:`products` for a large, materialized batch of orders.

    ``exceptions`` is the output of :func:`find_restaurant_id_exceptions`.

    Map-side aggregation becomes less effective as product cardinality grows. Each product's earliest and latest
    timestamps are therefore computed first, so most older lines can be filtered out before the shuffle.
    """
    exception_lines, regular_lines = map(
        usable_items, split_by_bloom_filter(orders, exceptions)
    )
    agg_exprs = ("min(update_ts) AS active_from", "max(update_ts) AS update_ts")
    time_ranges = scratch.keep(
        regular_lines.groupBy("product_id").agg(*map(F.expr, agg_exprs))
    )
    latest_lines = apply_bloom_filter(
        regular_lines, time_ranges.drop("active_from")
    ).select(
        "product_id",
        "restaurant_id",
        F.expr(f"{_LINE_STRUCT} AS line"),
        hashed_id(["restaurant_id"]).alias("restaurant_ref"),
    )
    return _build_products_from_offers(
        _aggregate_offers(exception_lines, restaurants)
        .unionByName(latest_lines, allowMissingColumns=True)
        .unionByName(time_ranges.drop("update_ts"), allowMissingColumns=True)
    )


def _aggregate_offers(lines: DataFrame, restaurants: DataFrame) -> DataFrame:
    agg_exprs = ("min(update_ts) AS active_from", f"max({_LINE_STRUCT}) AS line")
    return _with_restaurant(
        lines.groupBy("product_id", "restaurant_id").agg(*map(F.expr, agg_exprs)),
        restaurants,
        "inner",
    )


def _build_products_from_offers(offers: DataFrame) -> DataFrame:
    return (
        offers.groupBy("product_id")
        .agg(
            F.expr("min(active_from) AS active_from"),
            F.expr("max(struct(line, restaurant_id, restaurant_ref)) AS offer"),
        )
        .select(
            "product_id",
            "active_from",
            "offer.line.*",
            "offer.restaurant_id",
            "offer.restaurant_ref",
        )
        .withColumn("active_to", time_literal(OPEN_END_TS))
    )


def find_rejected_items(
    orders: DataFrame, restaurants: DataFrame, exceptions: DataFrame | None = None
) -> DataFrame:
    """Return the whole orders and individual lines that are excluded from :func:`products`.

    Given ``exceptions`` from :func:`find_restaurant_id_exceptions`, only orders that may be rejected are
    joined to their restaurant.
    """
    columns = ["order_key", "position", REASON, "restaurant_id", "update_ts"]
    candidates = orders
    if exceptions is not None:
        flagged = with_bloom_match_flag(orders, "is_unusual", exceptions)
        candidates = flagged.filter(
            f"is_unusual OR {UNREADABLE.broken_when} OR {MISSING_ITEMS.broken_when}"
        )
    invalid_orders = filter_invalid(
        _with_restaurant(candidates, restaurants),
        [UNREADABLE, UNKNOWN_RESTAURANT, MISSING_ITEMS],
    )
    invalid_lines = filter_invalid(explode_item_lines(orders), ITEM_RULES)
    return (
        invalid_orders.withColumn("position", F.lit(WHOLE_RECORD_POSITION))
        .select(columns)
        .union(invalid_lines.select(columns))
    )


def check_orders(
    orders: DataFrame, restaurants: DataFrame, users: DataFrame
) -> DataFrame:
    """Resolve the restaurant and user of finished orders and validate them. Open orders are skipped, not rejected."""
    headers = with_foreign_key(
        filter_possibly_finished(orders).drop("items"),
        restaurants,
        "restaurant_id",
        "restaurant_ref",
    )
    resolved = with_foreign_key(headers, users, "user_id", "user_ref")
    return check(
        resolved, [UNREADABLE, UNKNOWN_RESTAURANT, BAD_DATE, UNKNOWN_USER]
    ).drop("readable")


def order_deliveries(
    staged: DataFrame, known_deliveries: DataFrame, known_couriers: DataFrame
) -> DataFrame:
    """Return each order's latest staged delivery, with the timestamp, rating and tip from the dimension.

    ``delivery_id`` and ``courier_id`` are each null if they have no match in their dimension.
    """
    return with_delivery_foreign_keys(
        get_latest_deliveries(staged), known_deliveries, known_couriers
    )


def get_latest_deliveries(staged: DataFrame) -> DataFrame:
    """Return the ``delivery_id`` and ``courier_id`` of each order's latest staged delivery."""
    candidates = staged.selectExpr(
        "order_id AS order_key", "delivery_ts", "delivery_id", "courier_id"
    )
    return latest_per_key(
        candidates, ["order_key"], ["delivery_ts", "delivery_id"]
    ).drop("delivery_ts")


def with_delivery_foreign_keys(
    orders: DataFrame, known_deliveries: DataFrame, known_couriers: DataFrame
) -> DataFrame:
    """Add delivery and courier foreign keys to ``orders``, setting unmatched ``delivery_id`` and ``courier_id`` to null."""
    attribute_columns = [
        name for name in known_deliveries.columns if name not in ("id", "delivery_id")
    ]
    resolved = with_foreign_key(
        orders, known_deliveries, "delivery_id", "delivery_ref", attribute_columns
    )
    resolved = with_foreign_key(resolved, known_couriers, "courier_id", "courier_ref")
    return resolved.withColumns(
        {
            "delivery_id": F.expr("IF(delivery_ref IS NULL, NULL, delivery_id)"),
            "courier_id": F.expr("IF(courier_ref IS NULL, NULL, courier_id)"),
        }
    )


def filter_possibly_finished(orders: DataFrame) -> DataFrame:
    """Return closed and cancelled orders, plus those whose status cannot be parsed."""
    return orders.filter(f"NOT readable OR {IS_FINISHED}")


def _with_restaurant(
    df: DataFrame, restaurants: DataFrame, how: str = "left"
) -> DataFrame:
    return lookup_join(
        df,
        restaurants.selectExpr("restaurant_id", "id AS restaurant_ref"),
        "restaurant_id",
        how,
    )
