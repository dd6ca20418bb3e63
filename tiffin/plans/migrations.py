"""Schema migration that adds delivery columns to an order table loaded before the courier service integration.

This is a metadata-only change. Data files are not rewritten: Spark returns an added column's
default when reading files that predate it, so the migration cost is independent of table size.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tiffin.storage.table import TableSpec
from tiffin.storage.warehouse import Warehouse

ORDER_LOG = TableSpec(
    "detail",
    "order_log",
    "order_key string, order_status string, order_ts timestamp_ntz",
    key=("order_key",),
    dated_by="order_ts",
)
ORDER_LOG_WITH_DELIVERIES = replace(
    ORDER_LOG,
    columns=f"{ORDER_LOG.columns}, courier_id string, delivery_id string, tip_sum decimal(14,2)",
    defaults={"tip_sum": "0"},
)


def log_delivered_orders(
    warehouse: Warehouse, orders: DataFrame, order_deliveries: DataFrame
) -> DataFrame:
    """Evolve the order log's schema if needed, upsert ``orders`` with their deliveries, and return the full table.

    Pre-migration rows default to a tip of 0. A new order without a delivery keeps its null tip.
    """
    order_log = warehouse.table(ORDER_LOG_WITH_DELIVERIES)
    order_log.ensure()
    order_log.upsert(orders.join(order_deliveries, "order_key", "left"))
    return order_log.read()
