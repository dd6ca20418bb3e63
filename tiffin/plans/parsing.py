"""Parse staged JSON order documents and payment events into typed headers and lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.documents import amount, integer, parse_documents, precise_amount
from tiffin.functions.times import parse_time

ORDER_FIELDS = """
    date: string, final_status: string, restaurant: struct<id: string>, user: struct<id: string>,
    order_items: array<struct<id: string, name: string, price: variant, quantity: variant>>"""
PAYMENT_FIELDS = """
    user_id: variant, order_id: string,
    product_payments: array<struct<product_id: string, quantity: variant, price: variant,
        product_cost: variant, bonus_payment: variant, bonus_grant: variant>>"""

PAYMENT_EVENT = "bonus_transaction"
PAYMENT_AMOUNTS = ("price", "product_cost", "bonus_payment", "bonus_grant")
PAYMENT_LINE = ("product_id", "quantity", *PAYMENT_AMOUNTS)

IS_CLOSED = "order_status = 'CLOSED'"
IS_FINISHED = "order_status IN ('CLOSED', 'CANCELLED')"


def parse_orders(staged: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each order document into a typed row with an ``items`` array, keeping malformed documents.

    ``passthrough_columns`` are staged columns to include unchanged.
    """
    return parse_documents(staged, "object_value", ORDER_FIELDS).select(
        F.expr("object_id AS order_key"),
        "update_ts",
        F.expr("document IS NOT NULL AS readable"),
        F.expr("document.final_status AS order_status"),
        parse_time(F.col("document.date")).alias("order_ts"),
        F.expr("document.restaurant.id AS restaurant_id"),
        F.expr("document.user.id AS user_id"),
        F.expr("array_size(document.order_items) AS item_count"),
        F.transform("document.order_items", _parse_item).alias("items"),
        *passthrough_columns,
    )


def _parse_item(item: Column) -> Column:
    return F.struct(
        item["id"].alias("product_id"),
        item["name"].alias("product_name"),
        amount(item["price"]).alias("price"),
        integer(item["quantity"]).alias("quantity"),
    )


def parse_payments(staged: DataFrame) -> DataFrame:
    """Parse each payment event into a typed row with a ``lines`` array, keeping malformed events.

    ``has_gaps`` flags events with a missing or invalid value in any line. Other event types are never parsed.
    """
    payments = staged.filter(f"event_type = '{PAYMENT_EVENT}'")
    events = parse_documents(payments, "event_value", PAYMENT_FIELDS).select(
        F.expr("id AS event_id"),
        "event_ts",
        F.expr("document IS NOT NULL AS readable"),
        F.expr("document.order_id AS order_key"),
        integer(F.col("document.user_id"), "bigint").alias("account_id"),
        F.transform("document.product_payments", _parse_payment_line).alias("lines"),
    )
    has_null_field = " OR ".join(f"line.{name} IS NULL" for name in PAYMENT_LINE)
    return events.selectExpr(
        "*", f"exists(lines, line -> {has_null_field}) IS TRUE AS has_gaps"
    )


def _parse_payment_line(line: Column) -> Column:
    return F.struct(
        line["product_id"].alias("product_id"),
        integer(line["quantity"]).alias("quantity"),
        *(precise_amount(line[name]).alias(name) for name in PAYMENT_AMOUNTS),
    )


def explode_item_lines(orders: DataFrame) -> DataFrame:
    """Explode parsed orders into one row per item, keeping the order-level columns."""
    return flatten(orders, "items").filter("position IS NOT NULL")


def payment_lines(payments: DataFrame) -> DataFrame:
    """Explode parsed payments into one row per line, keeping the event-level columns."""
    return flatten(payments, "lines").filter("position IS NOT NULL")


def flatten(df: DataFrame, array_column: str) -> DataFrame:
    """Explode a struct array into its fields and ``position``; a null or empty array yields one row with nulls."""
    exploded = df.selectExpr(
        "*", f"posexplode_outer({array_column}) AS (position, element)"
    )
    return exploded.select("*", "element.*").drop(array_column, "element")
