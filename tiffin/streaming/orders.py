"""Streaming jobs that process order document versions."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup_join
from tiffin.plans import parsing, staging, tables
from tiffin.session import run_concurrently
from tiffin.storage.scratch import Scratch
from tiffin.storage.table import TableSpec
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.micro_batches import StreamJob

DELIVERY_SLA = timedelta(hours=2)

# The raw document is stored as a tiebreaker for versions with the same update timestamp.
ORDER_STATES = TableSpec(
    "live",
    "order_states",
    """order_key string, update_ts timestamp_ntz, readable boolean, order_status string, order_ts timestamp_ntz,
    restaurant_id string, user_id string, item_count int, object_value string""",
    key=("order_key",),
    version=("update_ts", "object_value"),
    dated_by="update_ts",
)
DELIVERY_MATCHES = TableSpec(
    "live",
    "delivery_matches",
    "order_key string, order_ts timestamp_ntz, deliveries bigint, first_delivery_ts timestamp_ntz, overdue boolean",
    key=("order_key",),
    dated_by="order_ts",
)
# The matching job stores its own copy of both join inputs, so that it can run concurrently with the other jobs.
_MATCH_ORDERS = replace(ORDER_STATES, name="delivery_match_orders")
_MATCH_DELIVERIES = replace(
    tables.STG_DELIVERIES, layer="live", name="delivery_match_deliveries"
)


def _parse_order_states(documents: DataFrame) -> DataFrame:
    return parsing.parse_orders(staging.ORDERS.staged(documents), "object_value")


def order_states(warehouse: Warehouse) -> StreamJob:
    """Upsert the typed header of each order's latest version, even if that version cannot be parsed."""

    def process_batch(_: int, documents: DataFrame) -> None:
        warehouse.table(ORDER_STATES).upsert(_parse_order_states(documents))

    return StreamJob(
        warehouse, ORDER_STATES.name, (staging.ORDERS.source,), process_batch
    )


def delivery_matches(
    warehouse: Warehouse, promise: timedelta = DELIVERY_SLA
) -> StreamJob:
    """Flag closed orders with no delivery within the SLA (``promise``). Either side may arrive arbitrarily late."""

    def process_batch(_: int, raw_orders: DataFrame, raw_deliveries: DataFrame) -> None:
        affected_keys = raw_orders.selectExpr("object_id AS order_key").union(
            raw_deliveries.select("order_id")
        )
        with Scratch(warehouse.spark) as scratch:
            keys, *_ = run_concurrently(
                warehouse.spark,
                lambda: scratch.keep(affected_keys.distinct()),
                lambda: warehouse.table(_MATCH_ORDERS).upsert(
                    _parse_order_states(raw_orders)
                ),
                lambda: warehouse.table(_MATCH_DELIVERIES).upsert(
                    staging.DELIVERIES.staged(raw_deliveries)
                ),
            )
            orders = warehouse.table(_MATCH_ORDERS).rows_for(keys)
            deliveries = warehouse.table(_MATCH_DELIVERIES).rows_for(
                keys.toDF("order_id")
            )
            warehouse.table(DELIVERY_MATCHES).restate(
                _match_orders_to_deliveries(orders, deliveries, promise), keys
            )

    return StreamJob(
        warehouse,
        DELIVERY_MATCHES.name,
        (staging.ORDERS.source, staging.DELIVERIES.source),
        process_batch,
    )


def _match_orders_to_deliveries(
    orders: DataFrame, deliveries: DataFrame, promise: timedelta
) -> DataFrame:
    closed_orders = orders.filter(
        f"{parsing.IS_CLOSED} AND order_ts IS NOT NULL"
    ).select("order_key", "order_ts")
    order_ts = F.col("order_ts")
    on_time_stats = (
        lookup_join(
            deliveries.withColumnRenamed("order_id", "order_key"),
            closed_orders,
            "order_key",
            "inner",
        )
        .filter(F.col("delivery_ts").between(order_ts, order_ts + F.lit(promise)))
        .groupBy("order_key")
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr("min(delivery_ts) AS first_delivery_ts"),
        )
    )
    matches = closed_orders.join(on_time_stats, "order_key", "left").fillna(
        {"deliveries": 0}
    )
    return matches.withColumn("overdue", F.col("deliveries") == 0)
