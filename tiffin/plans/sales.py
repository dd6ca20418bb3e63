"""Build sales facts: the amount paid per order and product, according to the bonus system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import (
    lookup_join,
    apply_bloom_filter,
    split_by_bloom_filter,
)
from tiffin.operators.keys import hashed_id
from tiffin.operators.merge import latest_of_few_repeats, latest_per_key
from tiffin.operators.quality import REASON, Rule, filter_accepted, check, rejected
from tiffin.plans.dimensions import UNREADABLE
from tiffin.plans.parsing import PAYMENT_LINE, flatten, payment_lines
from tiffin.plans.tables import FCT_PRODUCT_SALES, WHOLE_RECORD_POSITION

UNKNOWN_ORDER = Rule("unknown_order", "order_ref IS NULL")
EVENT_RULES = (UNREADABLE, Rule("missing_order_id", "order_key IS NULL"), UNKNOWN_ORDER)

BAD_LINE = Rule("bad_line", "event_has_bad_line")
UNKNOWN_PRODUCT = Rule("unknown_product", "product_ref IS NULL")
LINE_RULES = (
    BAD_LINE,
    UNKNOWN_PRODUCT,
    Rule("product_not_active", "NOT product_is_active"),
)

# These reasons reject every line of an event; the others reject a single line.
EVENT_REJECTION_REASONS = [rule.reason for rule in (*EVENT_RULES, BAD_LINE)]


def validate_lines(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Validate parsed payment lines against the products active at event time, adding a ``reason`` column."""
    return _with_rejection_reason(
        _build_matched_lines(payments, products).filter("position IS NOT NULL"),
        LINE_RULES,
    )


def validate_payments(
    payments: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return validated lines for events with a known order, and one rejected row for each remaining event."""
    irregular, regular = (
        _join_orders(df, orders)
        for df in split_by_bloom_filter(
            payments, _find_irregular_events(payments, products)
        )
    )
    lines = _build_matched_lines(irregular, products).unionByName(
        _build_regular_lines(regular)
    )
    lines = lines.filter(f"position IS NOT NULL OR {UNKNOWN_ORDER.broken_when}")
    return _with_rejection_reason(lines, (*EVENT_RULES, *LINE_RULES))


def _join_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    events = lookup_join(
        payments,
        orders.selectExpr("order_key", "order_ts", "id AS order_ref"),
        "order_key",
    )
    return events.withColumn(
        "lines", F.expr(f"IF({UNKNOWN_ORDER.broken_when}, NULL, lines)")
    )


def _find_irregular_events(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Return ids of events with missing fields, or with a product that is unknown, inactive or has a rehashed id."""
    lines = payment_lines(payments.filter("NOT has_gaps")).select(
        "product_id", "event_id", "event_ts"
    )
    lines = _join_products(
        apply_bloom_filter(lines, _find_irregular_products(lines, products)), products
    )
    return (
        _filter_irregular_lines(lines)
        .select("event_id")
        .union(payments.filter("has_gaps").select("event_id"))
    )


def _find_irregular_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the ids of products that make at least one line irregular.

    Each product has a single validity period, so checking its earliest and latest event time is sufficient.
    """
    agg_exprs = (
        "min(event_ts) AS first_ts",
        "max(event_ts) AS last_ts",
        "every(event_ts IS NOT NULL) AS is_dated",
    )
    time_ranges = (
        lines.groupBy("product_id")
        .agg(*map(F.expr, agg_exprs))
        .join(products, "product_id", "left")
    )
    is_active = "is_dated AND active_from <= first_ts AND last_ts < active_to AS product_is_active"
    return _filter_irregular_lines(
        time_ranges.selectExpr("product_id", "id AS product_ref", is_active)
    ).select("product_id")


def _filter_irregular_lines(matched: DataFrame) -> DataFrame:
    is_regular = F.col("product_is_active") & (
        F.col("product_ref") == hashed_id(["product_id"])
    )
    return matched.filter(~is_regular.eqNullSafe(True))


def _build_regular_lines(payments: DataFrame) -> DataFrame:
    """Build the same output as :func:`_build_matched_lines` for regular events, avoiding the product join's shuffle."""
    product_ref = F.when(F.isnotnull("product_id"), hashed_id(["product_id"]))
    return flatten(payments, "lines").withColumns(
        {
            "product_ref": product_ref,
            "product_is_active": F.lit(True),
            "event_has_bad_line": F.lit(False),
        }
    )


def _join_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    product_lookup = products.selectExpr(
        "product_id", "id AS product_ref", "active_from", "active_to"
    )
    return lookup_join(lines, product_lookup, "product_id").selectExpr(
        "* EXCEPT (active_from, active_to)",
        "active_from <= event_ts AND event_ts < active_to AS product_is_active",
    )


def _build_matched_lines(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Explode events into lines, flagging whether each line's product is active and its event has a bad line.

    A line is bad if it has no product id, or matches an active product but has null fields. The window runs
    only on events with missing fields, and each window partition is bounded by the lines of one payload.
    """
    lines = _join_products(flatten(payments, "lines"), products)
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in PAYMENT_LINE)
    has_bad_line = f"bool_or(product_id IS NULL OR product_is_active AND ({is_incomplete})) OVER (PARTITION BY event_id)"
    incomplete_event_lines = lines.filter("has_gaps").selectExpr(
        "*", f"{has_bad_line} AS event_has_bad_line"
    )
    return incomplete_event_lines.union(
        lines.filter("NOT has_gaps").selectExpr("*", "false")
    )


def _with_rejection_reason(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    validation_columns = (
        "readable",
        "has_gaps",
        "event_ts",
        "product_is_active",
        "event_has_bad_line",
    )
    return check(lines, rules).drop("account_id", *validation_columns)


def build_sales_facts(validated: DataFrame, is_kept: bool = False) -> DataFrame:
    """Deduplicate accepted lines to the latest per order and product. Amounts are not summed.

    Set ``is_kept`` if ``validated`` is materialized: it is then scanned several times to shuffle only duplicate keys.
    """
    lines = filter_accepted(validated).withColumnsRenamed(
        {"quantity": "count", "product_cost": "total_sum"}
    )
    deduplicate = latest_of_few_repeats if is_kept else latest_per_key
    return deduplicate(lines, FCT_PRODUCT_SALES.key, FCT_PRODUCT_SALES.version)


def rejected_payments(validated: DataFrame) -> DataFrame:
    """Return one row per event-level rejection and one per line-level rejection."""
    is_event_rejection = F.col(REASON).isin(EVENT_REJECTION_REASONS)
    return (
        rejected(validated)
        .filter(~is_event_rejection | F.expr("coalesce(position, 0) = 0"))
        .withColumns(
            {
                "position": F.when(is_event_rejection, WHOLE_RECORD_POSITION).otherwise(
                    F.col("position")
                ),
                "product_id": F.when(~is_event_rejection, F.col("product_id")),
            }
        )
    )
