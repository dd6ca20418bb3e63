"""Change history (SCD Type 2 validity intervals) for attributes that the dimensions overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiffin.operators.history import build_validity_intervals
from tiffin.operators.joins import semi_join
from tiffin.operators.merge import latest_per_key
from tiffin.plans import dimensions, staging


def get_observed_prices(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return each product's price at each order update time, breaking ties by highest order key and position."""
    line_items = dimensions.usable_items(
        semi_join(orders, restaurants.select("restaurant_id"))
    )
    prices = line_items.selectExpr(
        "product_id", "update_ts", "order_key", "position", "price AS product_price"
    )
    return latest_per_key(
        prices, ["product_id", "update_ts"], ["order_key", "position"]
    ).drop("order_key", "position")


def build_price_history(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Collapse consecutive equal prices into one version. Reverting to an earlier price starts a new version."""
    return build_validity_intervals(
        get_observed_prices(orders, restaurants),
        "product_id",
        "update_ts",
        "product_price",
    )


def build_name_history(restaurant_docs: DataFrame) -> DataFrame:
    """Collapse consecutive equal names in the raw documents into one version, regardless of arrival order."""
    documents = staging.RESTAURANTS.pending(restaurant_docs)
    names = documents.selectExpr(
        "_id AS restaurant_id", "update_ts", "name AS restaurant_name"
    ).dropna()
    names = latest_per_key(names, ["restaurant_id", "update_ts"])
    return build_validity_intervals(
        names, "restaurant_id", "update_ts", "restaurant_name"
    )
