"""The detail layer: incremental loads of the dimensions and the sales facts.

Rows with a missing parent are quarantined and reprocessed when that parent arrives.
When a restaurant, user, product or order is deleted, its dependent rows are quarantined again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import with_bloom_match_flag, semi_join
from tiffin.operators.keys import (
    compact_parent_lookup,
    materialize_with_foreign_keys,
    with_foreign_key,
)
from tiffin.operators.pushdown import MAX_IN_LIST_SIZE
from tiffin.operators.quality import REASON, OnError, filter_accepted, rejected
from tiffin.plans import dimensions, parsing, sales, tables
from tiffin.plans.increments import Batch, DetailLoad, DetailRun, Increment, run_load
from tiffin.plans.integrity import verify_keys
from tiffin.session import run_concurrently
from tiffin.storage.table import TableSpec
from tiffin.storage.warehouse import Warehouse


def _build_parsed_orders_batch(run: Increment) -> Batch:
    staged = run.new(tables.STG_ORDERS)
    return Batch(
        parsing.parse_orders(staged), staged.selectExpr("object_id AS order_key")
    )


def _build_parsed_payments_batch(run: Increment) -> Batch:
    staged = run.new(tables.STG_BONUS_EVENTS)
    return Batch(parsing.parse_payments(staged), staged.selectExpr("id AS event_id"))


def _build_users_batch(run: Increment) -> Batch:
    """Validate changed users. An invalid latest document deletes the user, with no fallback to an older version."""
    checked = run.scratch.keep(dimensions.check_users(run.new(tables.STG_USERS)))
    keys = checked.select("user_id")
    return Batch(filter_accepted(checked), keys, rejected(checked), keys)


def _build_restaurants_batch(run: Increment) -> Batch:
    checked = dimensions.check_restaurants(run.new(tables.STG_RESTAURANTS))
    keys = checked.select("restaurant_id")
    return Batch(filter_accepted(checked), keys, rejected(checked), keys)


def _build_timestamps_batch(run: Increment) -> Batch:
    """Build the timestamps of changed orders. This dimension is insert-only."""
    orders = run.new(tables.PARSED_ORDERS)
    rejected_times = rejected(dimensions.check_order_times(orders))
    timestamps = run.scratch.keep(dimensions.build_timestamps(orders))
    return Batch(
        timestamps, rejected=rejected_times, rechecked=orders.select("order_key")
    )


def _build_couriers_batch(run: Increment) -> Batch:
    return Batch(dimensions.couriers(run.new(tables.STG_COURIERS)))


def _build_deliveries_batch(run: Increment) -> Batch:
    """Deduplicate each changed delivery across all its staged records, including those under other orders."""
    keys = run.new(tables.STG_DELIVERIES).select("delivery_id")
    staged = run.keep_needed(tables.STG_DELIVERIES, keys)
    deliveries = run.scratch.keep(dimensions.deliveries(staged, is_kept=True))
    return Batch(deliveries, keys, rejected(dimensions.check_deliveries(staged)), keys)


def _build_item_lines_batch(run: Increment) -> Batch:
    orders = run.new(tables.PARSED_ORDERS)
    return Batch(dimensions.usable_items(orders), orders.select("order_key"))


def _build_products_batch(run: Increment) -> Batch:
    """Upsert or delete products based on changed orders and orders whose restaurant was inserted or deleted."""
    orders = run.new(tables.PARSED_ORDERS)
    if not run.is_first and run.has_changed(tables.DM_RESTAURANTS):
        quarantined_or_orphaned = run.children(
            (tables.REJECTED_ITEMS, run.came_or_went(tables.DM_RESTAURANTS)),
            (tables.PARSED_ORDERS, run.went(tables.DM_RESTAURANTS)),
        )
        orders = run.keep_needed(
            tables.PARSED_ORDERS,
            _union_order_keys(run, orders, *quarantined_or_orphaned),
        )
    keys = orders.select("order_key")
    restaurants = run.needed(tables.DM_RESTAURANTS, orders.select("restaurant_id"))
    if orders.count() > MAX_IN_LIST_SIZE:
        exceptions = dimensions.find_restaurant_id_exceptions(
            orders, restaurants, run.scratch
        )
        products = run.scratch.keep(
            dimensions.build_products_bulk(orders, restaurants, exceptions, run.scratch)
        )
    else:
        exceptions = None
        products = run.scratch.keep(dimensions.products(orders, restaurants))
    quarantine_kwargs = {
        "rejected": dimensions.find_rejected_items(orders, restaurants, exceptions),
        "rechecked": keys,
    }
    if (
        run.is_first
        or (orphaned := _find_orphaned_products(run, keys, products)).isEmpty()
    ):
        return Batch(products, **quarantine_kwargs)

    # Rebuild orphaned products from their latest remaining line. If none remains, retain the product while its restaurant exists.
    orphaned_ids = orphaned.select("product_id")
    lines = run.keep_needed(tables.ITEM_LINES, orphaned_ids)
    restaurant_ids = lines.select("restaurant_id").union(
        orphaned.select("restaurant_id")
    )
    restaurants = run.needed(tables.DM_RESTAURANTS, restaurant_ids)
    rebuilt = run.scratch.keep(dimensions.build_products_from_lines(lines, restaurants))
    retained = semi_join(orphaned, restaurants.select("restaurant_id")).join(
        rebuilt, "product_id", "left_anti"
    )
    rows = run.scratch.keep(rebuilt.unionByName(retained.drop("id")))
    return Batch(
        rows,
        orphaned_ids,
        **quarantine_kwargs,
        further=products.join(orphaned_ids, "product_id", "left_anti"),
    )


def _find_orphaned_products(
    run: Increment, order_keys: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return stored products whose source line or restaurant was deleted and that no ``incoming`` row supersedes."""
    lookup_keys = (order_keys.toDF("seen_in_order"), run.went(tables.DM_RESTAURANTS))
    candidates = reduce(
        DataFrame.union,
        run.all_needed(*((tables.DM_PRODUCTS, keys) for keys in lookup_keys)),
    ).distinct()
    version = F.struct(*tables.DM_PRODUCTS.version)
    compared = candidates.join(
        incoming.select("product_id", version.alias("fresh")), "product_id", "left"
    )
    return run.scratch.keep(
        compared.filter(F.isnull("fresh") | (F.col("fresh") < version)).drop("fresh")
    )


def _build_orders_batch(run: Increment) -> Batch:
    """Recompute all five foreign keys of each affected order."""
    keys = (
        run.new(tables.PARSED_ORDERS).select("order_key")
        if run.is_first
        else _find_affected_orders(run)
    )
    orders = run.needed(tables.PARSED_ORDERS, keys, exact=False).drop("items")
    if not run.is_first:
        # Reprocessing a few unaffected orders is harmless and cheaper than filtering them out.
        orders = run.scratch.keep(orders)
        keys = keys.union(orders.select("order_key"))
    staged_deliveries = run.keep_needed(
        tables.STG_DELIVERIES, orders.selectExpr("order_key AS order_id"), exact=False
    )
    finished = dimensions.filter_possibly_finished(orders)

    def build_parent_lookup(spec: TableSpec, parent_keys: DataFrame) -> DataFrame:
        return compact_parent_lookup(
            run.needed(spec, parent_keys, exact=False), parent_keys, run.scratch
        )

    restaurants, users, timestamps, known_deliveries, couriers = run_concurrently(
        run.warehouse.spark,
        partial(
            build_parent_lookup, tables.DM_RESTAURANTS, finished.select("restaurant_id")
        ),
        partial(build_parent_lookup, tables.DM_USERS, finished.select("user_id")),
        partial(
            build_parent_lookup,
            tables.DM_TIMESTAMPS,
            finished.selectExpr("order_ts AS ts"),
        ),
        partial(
            build_parent_lookup,
            tables.DM_DELIVERIES,
            staged_deliveries.select("delivery_id"),
        ),
        partial(
            build_parent_lookup,
            tables.DM_COURIERS,
            staged_deliveries.select("courier_id"),
        ),
    )
    exceptions = {
        "restaurant_id": restaurants,
        "user_id": users,
        "order_ts": timestamps.withColumnRenamed("ts", "order_ts"),
        "delivery_id": known_deliveries,
        "courier_id": couriers,
    }
    # The exception lookups can grow too large to broadcast, so join only the orders that may match one.
    with_deliveries = finished.join(
        dimensions.get_latest_deliveries(staged_deliveries), "order_key", "left"
    )
    exception_keys = (df.select(key).dropna() for key, df in exceptions.items())
    flagged = run.scratch.keep(
        with_bloom_match_flag(with_deliveries, "is_unusual", *exception_keys)
    )
    exception_orders = run.scratch.keep(
        _resolve_foreign_keys(flagged.filter("is_unusual"), exceptions)
    )
    regular_orders = _resolve_foreign_keys(
        flagged.filter("NOT is_unusual"),
        {key: df.limit(0) for key, df in exceptions.items()},
    )
    checked = exception_orders.unionByName(regular_orders).drop("is_unusual")

    def with_raw_payloads(rejected_df: DataFrame) -> DataFrame:
        documents = run.narrowed(
            tables.STG_ORDERS, rejected_df.selectExpr("order_key AS object_id")
        )
        return documents.selectExpr("object_id AS order_key", "object_value").join(
            rejected_df, "order_key"
        )

    return Batch(
        filter_accepted(checked), keys, rejected(checked), keys, with_raw_payloads
    )


def _resolve_foreign_keys(
    orders: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add five foreign keys and a ``reason`` to ``orders``. ``parents`` maps each key column to its lookup."""
    orders = dimensions.with_delivery_foreign_keys(
        orders, parents["delivery_id"], parents["courier_id"]
    )
    checked = dimensions.check_orders(
        orders, parents["restaurant_id"], parents["user_id"]
    )
    return with_foreign_key(checked, parents["order_ts"], "order_ts", "timestamp_ref")


def _find_affected_orders(run: Increment) -> DataFrame:
    """Return the keys of orders that changed or whose restaurant, user, delivery or courier changed.

    Inserting a required parent affects only quarantined orders. Loaded orders are searched only for deleted parents.
    """
    required = [
        spec
        for spec in (tables.DM_RESTAURANTS, tables.DM_USERS)
        if run.has_changed(spec)
    ]
    optional = [
        spec
        for spec in (tables.DM_DELIVERIES, tables.DM_COURIERS)
        if run.has_changed(spec)
    ]
    children = run.children(
        *((tables.REJECTED_ORDERS, run.came_or_went(parent)) for parent in required),
        *((tables.DM_ORDERS, run.went(parent)) for parent in required),
        *((tables.STG_DELIVERIES, run.came_or_went(parent)) for parent in optional),
    )
    changed = (run.new(tables.PARSED_ORDERS), run.new(tables.STG_DELIVERIES), *children)
    return _union_order_keys(
        run, *(df.withColumnRenamed("order_id", "order_key") for df in changed)
    )


def _build_sales_batch(run: Increment) -> Batch:
    """Recompute each affected order from all its events, so a retried event cannot overwrite a newer one."""
    payments = run.new(tables.PARSED_PAYMENTS)
    if not run.is_first:
        affected_keys = _union_order_keys(
            run,
            payments,
            run.changed(tables.DM_ORDERS),
            *_find_payments_for_changed_products(run),
        )
        without_order = payments.filter("order_key IS NULL")
        affected_payments = run.needed(
            tables.PARSED_PAYMENTS, affected_keys, exact=False
        )
        payments = run.scratch.keep(affected_payments.unionByName(without_order))
    order_keys = payments.select("order_key")
    event_ids = payments.select("event_id")
    product_ids = parsing.payment_lines(payments).select("product_id")
    orders, products = run.all_needed(
        (tables.DM_ORDERS, order_keys), (tables.DM_PRODUCTS, product_ids), exact=False
    )
    foreign_keys = {"order_ref": "order_key", "product_ref": "product_id"}
    checked = materialize_with_foreign_keys(
        sales.validate_payments(payments, orders, products), foreign_keys, run.scratch
    )

    def with_raw_payloads(rejected_df: DataFrame) -> DataFrame:
        events = run.narrowed(
            tables.STG_BONUS_EVENTS, rejected_df.selectExpr("event_id AS id")
        )
        return events.selectExpr("id AS event_id", "event_ts", "event_value").join(
            rejected_df, "event_id"
        )

    return Batch(
        sales.build_sales_facts(checked, is_kept=True),
        order_keys,
        sales.rejected_payments(checked),
        event_ids,
        with_raw_payloads,
    )


def _find_payments_for_changed_products(run: Increment) -> list[DataFrame]:
    """Return DataFrames with the order key of every payment line whose product was inserted or deleted.

    Each such line is quarantined or loaded as a fact, unless it is incomplete and its whole event was rejected.
    """
    if not run.has_changed(tables.DM_PRODUCTS):
        return []
    deleted_products = run.went(tables.DM_PRODUCTS)
    quarantined, facts, invalid_events = run.children(
        (tables.REJECTED_PAYMENTS, run.came_or_went(tables.DM_PRODUCTS)),
        (tables.FCT_PRODUCT_SALES, deleted_products),
        (
            tables.REJECTED_PAYMENTS,
            deleted_products.select(F.lit(sales.BAD_LINE.reason).alias(REASON)),
        ),
    )
    invalid_events = run.needed(
        tables.PARSED_PAYMENTS, invalid_events.select("event_id")
    )
    return [
        quarantined,
        facts,
        semi_join(parsing.payment_lines(invalid_events), deleted_products),
    ]


def _union_order_keys(run: Increment, *dfs: DataFrame) -> DataFrame:
    return run.scratch.keep(
        reduce(DataFrame.union, (df.select("order_key") for df in dfs)).distinct()
    )


PARSED_ORDERS = DetailLoad(
    tables.PARSED_ORDERS, (tables.STG_ORDERS,), _build_parsed_orders_batch
)
PARSED_PAYMENTS = DetailLoad(
    tables.PARSED_PAYMENTS, (tables.STG_BONUS_EVENTS,), _build_parsed_payments_batch
)
ITEM_LINES = DetailLoad(
    tables.ITEM_LINES, (tables.PARSED_ORDERS,), _build_item_lines_batch
)
USERS = DetailLoad(
    tables.DM_USERS, (tables.STG_USERS,), _build_users_batch, tables.REJECTED_USERS
)
RESTAURANTS = DetailLoad(
    tables.DM_RESTAURANTS,
    (tables.STG_RESTAURANTS,),
    _build_restaurants_batch,
    tables.REJECTED_RESTAURANTS,
)
TIMESTAMPS = DetailLoad(
    tables.DM_TIMESTAMPS,
    (tables.PARSED_ORDERS,),
    _build_timestamps_batch,
    tables.REJECTED_TIMES,
)
COURIERS = DetailLoad(tables.DM_COURIERS, (tables.STG_COURIERS,), _build_couriers_batch)
DELIVERIES = DetailLoad(
    tables.DM_DELIVERIES,
    (tables.STG_DELIVERIES,),
    _build_deliveries_batch,
    tables.REJECTED_DELIVERIES,
)
PRODUCTS = DetailLoad(
    tables.DM_PRODUCTS,
    (tables.PARSED_ORDERS, tables.ITEM_LINES, tables.DM_RESTAURANTS),
    _build_products_batch,
    tables.REJECTED_ITEMS,
)
ORDERS = DetailLoad(
    tables.DM_ORDERS,
    (
        tables.PARSED_ORDERS,
        tables.STG_DELIVERIES,
        tables.DM_RESTAURANTS,
        tables.DM_USERS,
        tables.DM_TIMESTAMPS,
        tables.DM_DELIVERIES,
        tables.DM_COURIERS,
    ),
    _build_orders_batch,
    tables.REJECTED_ORDERS,
)
SALES = DetailLoad(
    tables.FCT_PRODUCT_SALES,
    (tables.PARSED_PAYMENTS, tables.DM_ORDERS, tables.DM_PRODUCTS),
    _build_sales_batch,
    tables.REJECTED_PAYMENTS,
)

# Listed in dependency order: each load follows those that write its inputs.
STAR_LOADS = (
    USERS,
    RESTAURANTS,
    TIMESTAMPS,
    COURIERS,
    DELIVERIES,
    PRODUCTS,
    ORDERS,
    SALES,
)
LOADS = (PARSED_ORDERS, PARSED_PAYMENTS, ITEM_LINES, *STAR_LOADS)


def with_prerequisites(*targets: DetailLoad) -> tuple[DetailLoad, ...]:
    """Return the given loads and their transitive dependencies, in execution order."""
    required_tables = {load.table for load in targets}
    for load in reversed(LOADS):
        if load.table in required_tables:
            required_tables.update(load.inputs)
    return tuple(load for load in LOADS if load.table in required_tables)


def run_detail(
    warehouse: Warehouse,
    loads: Sequence[DetailLoad] = LOADS,
    on_error: OnError = OnError.QUARANTINE,
    verify: bool = True,
) -> list[DetailRun]:
    """Run each load as soon as its inputs are loaded, then check unique and foreign keys if ``verify`` is set.

    A load whose inputs have not changed is a no-op, so a restart skips completed work.
    """

    def run_when_ready(
        load: DetailLoad, upstream: list[Future[DetailRun]]
    ) -> DetailRun:
        for future in upstream:
            future.result()
        return run_load(warehouse, load, on_error)

    futures: dict[TableSpec, Future[DetailRun]] = {}
    with ThreadPoolExecutor(max_workers=len(LOADS)) as pool:
        for load in sorted(loads, key=LOADS.index):
            upstream = [futures[spec] for spec in load.inputs if spec in futures]
            futures[load.table] = pool.submit(
                inheritable_thread_target(warehouse.spark)(run_when_ready),
                load,
                upstream,
            )
    runs = [future.result() for future in futures.values()]
    if verify:
        verify_keys(warehouse, [load.table for load in STAR_LOADS])
    return runs
