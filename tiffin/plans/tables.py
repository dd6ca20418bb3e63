"""Table specs for the staging, detail and mart layers and their quarantine tables.

A column ending in ``_ref`` is a foreign key to a parent's surrogate ``id``. The parent's business key is
denormalized alongside it, so marts and reports need no join just to identify a restaurant or a day.

Tables that grow with transaction volume are partitioned by date. Orders, facts and marts all use the order date,
so a mart period is computed from the same period upstream. Users, restaurants, couriers and products
can be updated regardless of age and are looked up without a date, so they are partitioned by key.
"""

from __future__ import annotations

from dataclasses import replace

from tiffin.sources.raw import DOCUMENT_ENVELOPE, SCHEMAS
from tiffin.storage.table import TableSpec

STG_BONUS_RANKS = TableSpec(
    "staging", "stg_bonus_ranks", SCHEMAS["bonus_ranks"], key=("id",)
)
STG_BONUS_USERS = TableSpec(
    "staging", "stg_bonus_users", SCHEMAS["bonus_users"], key=("id",)
)
STG_BONUS_EVENTS = TableSpec(
    "staging",
    "stg_bonus_events",
    SCHEMAS["bonus_outbox"],
    key=("id",),
    dated_by="event_ts",
)
STG_RESTAURANTS = TableSpec(
    "staging",
    "stg_restaurants",
    f"{DOCUMENT_ENVELOPE}, name string, menu_size int",
    key=("object_id",),
    version=("update_ts", "name", "menu_size", "object_value"),
)
STG_ORDERS = TableSpec(
    "staging",
    "stg_orders",
    DOCUMENT_ENVELOPE,
    key=("object_id",),
    version=("update_ts", "object_value"),
    dated_by="update_ts",
)
STG_USERS = replace(STG_ORDERS, name="stg_users", dated_by="NULL")
STG_COURIERS = TableSpec(
    "staging",
    "stg_couriers",
    "id string, name string, fetched_at timestamp_ntz",
    key=("id",),
    version=("fetched_at", "name"),
)
STG_DELIVERIES = TableSpec(
    "staging",
    "stg_deliveries",
    """order_id string, delivery_id string, courier_id string, delivery_ts timestamp_ntz, rate int,
    tip_sum decimal(14,2), fetched_at timestamp_ntz""",
    key=("order_id", "delivery_id"),
    version=("fetched_at", "delivery_ts", "courier_id", "rate", "tip_sum"),
    dated_by="delivery_ts",
    sought_by=("delivery_id", "courier_id"),
)

# Staged JSON parsed into typed columns once and shared by all downstream loads.
PARSED_ORDERS = TableSpec(
    "detail",
    "parsed_orders",
    """order_key string, update_ts timestamp_ntz, readable boolean, order_status string,
    order_ts timestamp_ntz, restaurant_id string, user_id string, item_count int,
    items array<struct<product_id: string, product_name: string, price: decimal(14,2), quantity: int>>""",
    key=("order_key",),
    dated_by="update_ts",
    sought_by=("restaurant_id",),
)
# Order lines that can supply product attributes. New lines go to the latest day, and each day is sorted by product.
ITEM_LINES = TableSpec(
    "detail",
    "item_lines",
    """product_id string, restaurant_id string, order_key string, position int, update_ts timestamp_ntz,
    product_name string, price decimal(14,2)""",
    key=("order_key", "position"),
    dated_by="update_ts",
    sorted_by=("product_id",),
    sought_by=("product_id",),
)
PARSED_PAYMENTS = TableSpec(
    "detail",
    "parsed_payments",
    """event_id bigint, event_ts timestamp_ntz, readable boolean, order_key string, account_id bigint,
    lines array<struct<product_id: string, quantity: int, price: decimal(19,5),
    product_cost: decimal(19,5), bonus_payment: decimal(19,5), bonus_grant: decimal(19,5)>>, has_gaps boolean""",
    key=("event_id",),
    dated_by="event_ts",
    sought_by=("order_key",),
)

DM_USERS = TableSpec(
    "detail",
    "dm_users",
    "id bigint, user_id string, user_name string, user_login string, update_ts timestamp_ntz",
    key=("user_id",),
)
DM_RESTAURANTS = TableSpec(
    "detail",
    "dm_restaurants",
    """id bigint, restaurant_id string, restaurant_name string, active_from timestamp_ntz,
    active_to timestamp_ntz""",
    key=("restaurant_id",),
)
DM_TIMESTAMPS = TableSpec(
    "detail",
    "dm_timestamps",
    "id bigint, ts timestamp_ntz, year int, month int, day int, date date, time string",
    key=("ts",),
    dated_by="ts",
)
DM_COURIERS = TableSpec(
    "detail",
    "dm_couriers",
    "id bigint, courier_id string, courier_name string",
    key=("courier_id",),
)
DM_DELIVERIES = TableSpec(
    "detail",
    "dm_deliveries",
    "id bigint, delivery_id string, delivery_ts timestamp_ntz, rate int, tip_sum decimal(14,2)",
    key=("delivery_id",),
    defaults={"tip_sum": "0"},
    dated_by="delivery_ts",
)
# The seen_ columns identify the source order line for a product's attributes.
DM_PRODUCTS = TableSpec(
    "detail",
    "dm_products",
    """id bigint, product_id string, product_name string, product_price decimal(14,2),
    active_from timestamp_ntz, active_to timestamp_ntz, restaurant_id string, restaurant_ref bigint,
    seen_at timestamp_ntz, seen_in_order string, seen_at_position int""",
    key=("product_id",),
    version=("seen_at", "seen_in_order", "seen_at_position"),
    keep=("active_from",),
    sought_by=("seen_in_order", "restaurant_id"),
)
DM_ORDERS = TableSpec(
    "detail",
    "dm_orders",
    """id bigint, order_key string, order_status string, restaurant_id string, order_ts timestamp_ntz,
    user_id string, courier_id string, delivery_id string, item_count int, restaurant_ref bigint,
    timestamp_ref bigint, user_ref bigint, courier_ref bigint, delivery_ref bigint""",
    key=("order_key",),
    dated_by="order_ts",
    sought_by=("delivery_id", "delivery_ref", "user_id", "user_ref", "restaurant_id"),
)
FCT_PRODUCT_SALES = TableSpec(
    "detail",
    "fct_product_sales",
    """order_key string, product_id string, count int, price decimal(19,5), total_sum decimal(19,5),
    bonus_payment decimal(19,5), bonus_grant decimal(19,5), order_ref bigint, product_ref bigint,
    order_ts timestamp_ntz, event_id bigint, position int""",
    key=("order_key", "product_id"),
    version=("event_id", "position"),
    dated_by="order_ts",
    sought_by=("product_id", "product_ref"),
)

# Maps each table's foreign key columns to the parent tables they reference.
FOREIGN_KEYS = {
    DM_PRODUCTS: {"restaurant_ref": DM_RESTAURANTS},
    DM_ORDERS: {
        "restaurant_ref": DM_RESTAURANTS,
        "timestamp_ref": DM_TIMESTAMPS,
        "user_ref": DM_USERS,
        "courier_ref": DM_COURIERS,
        "delivery_ref": DM_DELIVERIES,
    },
    FCT_PRODUCT_SALES: {"order_ref": DM_ORDERS, "product_ref": DM_PRODUCTS},
}

# Each closed order's contribution to a mart row, keyed by the order key followed by the mart key.
RESTAURANT_CREDITS = TableSpec(
    "marts",
    "restaurant_credits",
    """order_key string, restaurant_id string, settlement_date date, total_sum decimal(28,5),
    bonus_payment decimal(28,5), bonus_grant decimal(28,5)""",
    key=("order_key", "restaurant_id", "settlement_date"),
    dated_by="settlement_date",
    sorted_by=("restaurant_id",),
    sought_by=("restaurant_id",),
)
# Rating and tip are weighted by ``weight``. A credit keeps its original date, since moving it within
# the month would not change the payout.
COURIER_CREDITS = TableSpec(
    "marts",
    "courier_credits",
    """order_key string, courier_id string, settlement_year int, settlement_month int, first_dated date,
    total_sum decimal(28,5), rate int, tip_sum decimal(14,2), weight bigint""",
    key=("order_key", "courier_id", "settlement_year", "settlement_month"),
    keep=("first_dated",),
    dated_by="first_dated",
    sorted_by=("courier_id",),
    sought_by=("courier_id",),
)

SETTLEMENT_REPORT = TableSpec(
    "marts",
    "settlement_report",
    """restaurant_id string, restaurant_name string, settlement_date date, orders_count bigint,
    orders_total_sum decimal(14,2), orders_bonus_payment_sum decimal(14,2),
    orders_bonus_granted_sum decimal(14,2), order_processing_fee decimal(14,2),
    restaurant_reward_sum decimal(14,2)""",
    key=("restaurant_id", "settlement_date"),
    dated_by="settlement_date",
)
COURIER_LEDGER = TableSpec(
    "marts",
    "courier_ledger",
    """id bigint, courier_id string, courier_name string, settlement_year int, settlement_month int,
    orders_count bigint, orders_total_sum decimal(14,2), rate_avg decimal(3,2),
    order_processing_fee decimal(14,2), courier_order_sum decimal(14,2), courier_tips_sum decimal(14,2),
    courier_reward_sum decimal(14,2), created_at timestamp, updated_at timestamp""",
    key=("courier_id", "settlement_year", "settlement_month"),
    keep=("courier_name", "created_at", "updated_at"),
    defaults={"created_at": "current_timestamp()", "updated_at": "current_timestamp()"},
    dated_by="make_date(settlement_year, settlement_month, 1)",
)


def build_raw_quarantine_spec(name: str) -> TableSpec:
    """Build the quarantine spec for the load ``name``: rejected records as JSON, deduplicated by fingerprint."""
    columns = (
        "fingerprint string, reason string, record string, recorded_at timestamp_ntz"
    )
    return TableSpec(
        "quarantine", name, columns, key=("fingerprint",), dated_by="recorded_at"
    )


REJECTED_USERS = TableSpec(
    "quarantine", "dm_users", "user_id string, reason string", key=("user_id",)
)
REJECTED_RESTAURANTS = TableSpec(
    "quarantine",
    "dm_restaurants",
    "restaurant_id string, reason string",
    key=("restaurant_id",),
)
REJECTED_TIMES = TableSpec(
    "quarantine",
    "dm_timestamps",
    "order_key string, reason string, update_ts timestamp_ntz",
    key=("order_key",),
    dated_by="update_ts",
)
REJECTED_DELIVERIES = TableSpec(
    "quarantine",
    "dm_deliveries",
    "order_id string, delivery_id string, reason string, rate int, delivery_ts timestamp_ntz",
    key=("order_id", "delivery_id"),
    dated_by="delivery_ts",
    sought_by=("delivery_id",),
)
REJECTED_ITEMS = TableSpec(
    "quarantine",
    "dm_products",
    "order_key string, position int, reason string, restaurant_id string, update_ts timestamp_ntz",
    key=("order_key", "position"),
    dated_by="update_ts",
    sought_by=("restaurant_id",),
)
REJECTED_ORDERS = TableSpec(
    "quarantine",
    "dm_orders",
    """order_key string, reason string, update_ts timestamp_ntz, restaurant_id string, user_id string,
    object_value string""",
    key=("order_key",),
    dated_by="update_ts",
    sought_by=("restaurant_id", "user_id"),
)
REJECTED_PAYMENTS = TableSpec(
    "quarantine",
    "fct_product_sales",
    """event_id bigint, position int, reason string, order_key string, product_id string, event_value string,
    event_ts timestamp_ntz""",
    key=("event_id", "position"),
    dated_by="event_ts",
    sought_by=("product_id",),
)
WITHHELD_SETTLEMENTS = TableSpec(
    "quarantine",
    "settlement_report",
    "restaurant_id string, settlement_date date, reason string, orders_count bigint, revenue decimal(28,5)",
    key=SETTLEMENT_REPORT.key,
)
WITHHELD_LEDGER = TableSpec(
    "quarantine",
    "courier_ledger",
    """courier_id string, settlement_year int, settlement_month int, reason string, orders_count bigint,
    revenue decimal(28,5)""",
    key=COURIER_LEDGER.key,
)

# Sentinel position for a quarantine row that represents a whole order or event rather than a single line.
WHOLE_RECORD_POSITION = -1
