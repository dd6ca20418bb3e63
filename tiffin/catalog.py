"""Registry of named queries, which run on a folder, and streaming jobs, which run on a warehouse."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiffin.audits import queries as audits
from tiffin.models import queries as models
from tiffin.plans import backlog, replays, staging
from tiffin.plans import queries as loads
from tiffin.reports import queries as reports
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming import deliveries, layers, orders, payments
from tiffin.streaming import queries as streams
from tiffin.streaming.micro_batches import StreamJob, ingest

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(member: object) -> bool:
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "folder"]


QUERIES: dict[str, Query] = {
    name: query
    for module in (loads, replays, backlog, audits, reports, streams, models)
    for name, query in vars(module).items()
    if _is_query(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

STREAM_JOBS: dict[str, Callable[[Warehouse], StreamJob]] = {
    "stage_events": partial(ingest, load=staging.EVENTS),
    "stage_restaurants": partial(ingest, load=staging.RESTAURANTS),
    "stage_orders": partial(ingest, load=staging.ORDERS),
    "stage_users": partial(ingest, load=staging.USERS),
    "stage_couriers": partial(ingest, load=staging.COURIERS),
    "stage_deliveries": partial(ingest, load=staging.DELIVERIES),
    "product_sales": layers.product_sales,
    "settlements": layers.settlements,
    "courier_ledger": layers.courier_ledger,
    "trade": layers.trade,
    "everything": layers.everything,
    "payment_windows": payments.payment_windows,
    "bonus_balances": payments.bonus_balances,
    "order_states": orders.order_states,
    "delivery_matches": orders.delivery_matches,
    "courier_shifts": deliveries.courier_shifts,
}
