"""The mart layer: write and refresh the daily settlements and the monthly courier ledger.

Each mart is aggregated from a stored table of *credits*: one order's contribution to a restaurant day or courier
month. A credit's key includes its grouping key, so an order that changes group leaves a tombstone. The credits
changed since the last completed refresh therefore identify exactly the groups to recompute, even after an
interrupted run. Groups that no longer exist are deleted, because a reassigned order would otherwise be paid twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.tariff import STANDARD_TARIFF, Tariff
from tiffin.functions.times import Period, in_any_period
from tiffin.operators.joins import lookup_join
from tiffin.operators.keys import with_surrogate_ids
from tiffin.operators.quality import OnError, filter_accepted, fail_on_any, rejected
from tiffin.plans import payouts, tables
from tiffin.plans.increments import Increment
from tiffin.plans.payouts import Grain
from tiffin.session import run_concurrently
from tiffin.storage.scratch import Scratch
from tiffin.storage.table import Scope, TableSpec, WriteCounts
from tiffin.storage.warehouse import Warehouse

MARTS = (tables.SETTLEMENT_REPORT, tables.COURIER_LEDGER)

_INPUTS = (
    tables.DM_ORDERS,
    tables.FCT_PRODUCT_SALES,
    tables.DM_DELIVERIES,
    tables.DM_RESTAURANTS,
)
_ORDER_COLUMNS = (
    "order_key",
    "order_status",
    "order_ts",
    "restaurant_id",
    "courier_id",
    "delivery_id",
)

# Reads a detail table, returning at least the rows that match the given keys.
_Fetch = Callable[[TableSpec, DataFrame], DataFrame]


@dataclass(frozen=True)
class _PayoutTerms:
    tariff: Tariff
    grain: Grain

    def __str__(self) -> str:
        return f"{self.tariff} per {self.grain}"


@dataclass(frozen=True)
class _Mart:
    """A mart's tables and its transforms: order totals to ``credits``, and credits to validated mart rows."""

    table: TableSpec
    withheld: TableSpec
    credits: TableSpec
    credit: Callable[[DataFrame, _Fetch, _PayoutTerms], DataFrame]
    check: Callable[[DataFrame, _Fetch, _PayoutTerms], DataFrame]


def refresh_marts(
    warehouse: Warehouse,
    *periods: Period,
    tariff: Tariff = STANDARD_TARIFF,
    grain: Grain = Grain.ORDER,
    on_error: OnError = OnError.QUARANTINE,
    marts: Sequence[TableSpec] = MARTS,
    detail: Warehouse | None = None,
) -> dict[str, WriteCounts]:
    """Recompute ``marts`` from the detail layer (read from ``detail`` if given) and return write counts per mart.

    With ``periods``, only the matching order and fact partitions are read. Courier pay depends on
    the whole month, so the ledger is skipped unless every period covers whole months.
    """
    source = detail or warehouse
    terms = _PayoutTerms(tariff, grain)
    if not all(period.is_whole_months for period in periods):
        marts = [mart for mart in marts if mart != tables.COURIER_LEDGER]

    def build_period_filter(spec: TableSpec) -> Column | None:
        return in_any_period(periods, F.expr(spec.dated_by)) if periods else None

    def fetch(spec: TableSpec, keys: DataFrame) -> DataFrame:
        return source.table(spec).rows_for(keys) if periods else source.read(spec)

    def refresh(mart: _Mart) -> WriteCounts:
        if _get_mart_cursor(warehouse, mart.table) and (
            detail or not _get_mart_cursor(warehouse, mart.table, terms)
        ):
            _save_progress(warehouse, mart, {})
        credits = warehouse.table(mart.credits)
        credits.restate(
            mart.credit(totals, fetch, terms), build_period_filter(mart.credits)
        )
        validated = mart.check(credits.read(periods or None), fetch, terms)
        write_counts = _store_mart(
            warehouse, mart, validated, build_period_filter(mart.table), on_error
        )
        return (
            write_counts
            if periods or detail
            else _finish_refresh(warehouse, mart, cursor, terms, write_counts)
        )

    with Scratch(warehouse.spark) as scratch:
        cursor, totals = _get_input_cursor(source), read_order_totals(
            source, periods or None
        )
        totals = scratch.keep(totals) if periods or len(marts) > 1 else totals
        return _for_each_mart(warehouse, marts, refresh)


def refresh_changed(
    warehouse: Warehouse,
    tariff: Tariff = STANDARD_TARIFF,
    grain: Grain = Grain.ORDER,
    on_error: OnError = OnError.QUARANTINE,
    marts: Sequence[TableSpec] = MARTS,
) -> dict[str, WriteCounts]:
    """Refresh ``marts`` incrementally, with the same result as :func:`refresh_marts`.

    A restaurant day or courier month is recomputed only if it gained or lost an order, or if an order's
    amounts, rating or tip changed. A restaurant's new name is applied to all of its rows. Falls back to a
    full refresh if a mart has never had one, or was last refreshed with a different tariff or grain.
    """
    terms = _PayoutTerms(tariff, grain)
    cursor = _get_input_cursor(warehouse)
    mart_cursors = {mart: _get_mart_cursor(warehouse, mart, terms) for mart in marts}
    if not all(mart_cursors.values()):
        return refresh_marts(
            warehouse, tariff=tariff, grain=grain, on_error=on_error, marts=marts
        )
    if all(
        mart_cursors[mart] == _get_input_cursor(warehouse, _MARTS[mart].credits)
        for mart in marts
    ):
        return {mart.name: WriteCounts() for mart in marts}

    def refresh(mart: _Mart) -> WriteCounts:
        increment = Increment(warehouse, mart_cursors[mart.table], scratch)
        fetch = partial(increment.needed, exact=False)
        warehouse.table(mart.credits).restate(
            mart.credit(totals, fetch, terms), order_keys
        )
        group_keys = increment.changed(mart.credits).select(*mart.table.key)
        has_restaurant_changes = mart is _SETTLEMENTS and increment.has_changed(
            tables.DM_RESTAURANTS
        )
        if has_restaurant_changes:
            affected_credits = increment.needed(
                mart.credits, increment.came_or_went(tables.DM_RESTAURANTS)
            )
            group_keys = group_keys.union(affected_credits.select(*mart.table.key))
        group_keys = scratch.keep(group_keys.distinct())
        validated = mart.check(
            increment.keep_needed(mart.credits, group_keys), fetch, terms
        )
        write_counts = _store_mart(warehouse, mart, validated, group_keys, on_error)
        write_counts += (
            _update_restaurant_names(increment)
            if has_restaurant_changes
            else WriteCounts()
        )
        return _finish_refresh(warehouse, mart, cursor, terms, write_counts)

    with Scratch(warehouse.spark) as scratch:
        changes = Increment(
            warehouse,
            {name: min(c[name] for c in mart_cursors.values()) for name in cursor},
            scratch,
        )
        order_keys = _find_changed_orders(
            changes, with_deliveries=tables.COURIER_LEDGER in marts
        )
        sales, orders = run_concurrently(
            warehouse.spark,
            lambda: changes.needed(tables.FCT_PRODUCT_SALES, order_keys, exact=False),
            lambda: changes.needed(tables.DM_ORDERS, order_keys),
        )
        totals = scratch.keep(
            payouts.order_totals(sales, orders.select(*_ORDER_COLUMNS))
        )
        return _for_each_mart(warehouse, marts, refresh)


def last_changed_groups(warehouse: Warehouse, mart: TableSpec) -> DataFrame:
    """Return the mart keys whose orders changed in the last refresh, with a ``changed_orders`` count."""
    _, last_run = warehouse.progress(mart.name).latest()
    changes = warehouse.table(_MARTS[mart].credits).changes_since(
        last_run.get("credits_before", 0)
    )
    return changes.groupBy(*mart.key).agg(F.expr("count(*) AS changed_orders"))


def read_order_totals(
    warehouse: Warehouse, periods: Sequence[Period] | None = None
) -> DataFrame:
    """Return the totals of closed orders placed in ``periods``, or of all closed orders by default."""
    sales, orders = (
        warehouse.table(spec).read(periods)
        for spec in (tables.FCT_PRODUCT_SALES, tables.DM_ORDERS)
    )
    return payouts.order_totals(sales, orders.select(*_ORDER_COLUMNS))


def store_settlements(
    warehouse: Warehouse,
    validated: DataFrame,
    scope: Scope | None = None,
    on_error: OnError = OnError.QUARANTINE,
) -> WriteCounts:
    """Overwrite the settlements in ``scope`` with the accepted rows of ``validated``."""
    return _store_mart(warehouse, _SETTLEMENTS, validated, scope, on_error)


def store_ledger(
    warehouse: Warehouse,
    validated: DataFrame,
    scope: Scope | None = None,
    on_error: OnError = OnError.QUARANTINE,
) -> WriteCounts:
    """Overwrite the ledger in ``scope`` with the accepted rows of ``validated``, except for preserved columns."""
    return _store_mart(warehouse, _LEDGER, validated, scope, on_error)


def _build_restaurant_credits(totals: DataFrame, *_: object) -> DataFrame:
    return totals.selectExpr("*", "to_date(order_ts) AS settlement_date")


def _build_courier_credits(
    totals: DataFrame, fetch: _Fetch, terms: _PayoutTerms
) -> DataFrame:
    deliveries = fetch(tables.DM_DELIVERIES, totals.select("delivery_id")).select(
        "delivery_id", "rate", "tip_sum"
    )
    return lookup_join(
        totals.filter("courier_id IS NOT NULL"), deliveries, "delivery_id", "inner"
    ).selectExpr(
        "*",
        *payouts.LEDGER_MONTH,
        "to_date(order_ts) AS first_dated",
        f"{'line_count' if terms.grain == Grain.LINE else 1} AS weight",
    )


def _build_checked_settlements(
    credits: DataFrame, fetch: _Fetch, terms: _PayoutTerms
) -> DataFrame:
    restaurants = fetch(tables.DM_RESTAURANTS, credits.select("restaurant_id"))
    totals = credits.withColumnRenamed("settlement_date", "order_ts")
    return payouts.validate_settlements(totals, restaurants, terms.tariff)


def _build_checked_ledger(
    credits: DataFrame, fetch: _Fetch, terms: _PayoutTerms
) -> DataFrame:
    couriers = fetch(tables.DM_COURIERS, credits.select("courier_id"))
    totals = credits.selectExpr(
        "courier_id",
        "first_dated AS order_ts",
        "weight AS line_count",
        *payouts.CREDIT_COLUMNS,
    )
    return payouts.validate_ledger(totals, couriers, terms.tariff, terms.grain)


_SETTLEMENTS = _Mart(
    tables.SETTLEMENT_REPORT,
    tables.WITHHELD_SETTLEMENTS,
    tables.RESTAURANT_CREDITS,
    _build_restaurant_credits,
    _build_checked_settlements,
)
_LEDGER = _Mart(
    tables.COURIER_LEDGER,
    tables.WITHHELD_LEDGER,
    tables.COURIER_CREDITS,
    _build_courier_credits,
    _build_checked_ledger,
)
_MARTS = {mart.table: mart for mart in (_SETTLEMENTS, _LEDGER)}


def _for_each_mart(
    warehouse: Warehouse,
    marts: Sequence[TableSpec],
    refresh: Callable[[_Mart], WriteCounts],
) -> dict[str, WriteCounts]:
    write_counts = run_concurrently(
        warehouse.spark, *(partial(refresh, _MARTS[mart]) for mart in marts)
    )
    return {mart.name: counts for mart, counts in zip(marts, write_counts, strict=True)}


def _find_changed_orders(increment: Increment, with_deliveries: bool) -> DataFrame:
    changes = [
        increment.changed(tables.DM_ORDERS),
        increment.changed(tables.FCT_PRODUCT_SALES),
    ]
    if with_deliveries:
        changes.append(
            increment.needed(
                tables.DM_ORDERS,
                increment.changed(tables.DM_DELIVERIES).select("delivery_id"),
            )
        )
    return increment.scratch.keep(
        reduce(DataFrame.union, (df.select("order_key") for df in changes)).distinct()
    )


def _update_restaurant_names(increment: Increment) -> WriteCounts:
    new_names = increment.new(tables.DM_RESTAURANTS).select(
        "restaurant_id", "restaurant_name"
    )
    stored = increment.needed(
        tables.SETTLEMENT_REPORT, new_names.select("restaurant_id")
    )
    joined = lookup_join(
        stored.withColumnRenamed("restaurant_name", "former_name"),
        new_names,
        "restaurant_id",
        "inner",
    )
    return increment.warehouse.table(tables.SETTLEMENT_REPORT).upsert(
        joined.filter("restaurant_name != former_name")
    )


def _store_mart(
    warehouse: Warehouse,
    mart: _Mart,
    validated: DataFrame,
    scope: Scope | None,
    on_error: OnError,
) -> WriteCounts:
    table = warehouse.table(mart.table)
    withheld_table = warehouse.table(mart.withheld)
    with Scratch(warehouse.spark) as scratch:
        validated = scratch.keep(validated)
        if on_error == OnError.FAIL:
            fail_on_any(
                rejected(validated), f"{mart.table.name} has a row that cannot be paid"
            )
        write_counts, _ = run_concurrently(
            warehouse.spark,
            lambda: table.restate(
                with_surrogate_ids(
                    filter_accepted(validated), warehouse, mart.table, scratch
                ),
                scope,
            ),
            lambda: withheld_table.restate(rejected(validated), scope),
        )
    return write_counts


def _get_input_cursor(warehouse: Warehouse, *extra_tables: TableSpec) -> dict[str, int]:
    return {
        spec.name: warehouse.table(spec).last_load for spec in (*_INPUTS, *extra_tables)
    }


def _get_mart_cursor(
    warehouse: Warehouse, mart: TableSpec, terms: _PayoutTerms | None = None
) -> dict[str, int]:
    """Return the cursor up to which the whole mart is refreshed, or ``{}`` if unknown or the given terms differ."""
    _, last_run = warehouse.progress(mart.name).latest()
    return (
        last_run["cursor"]
        if last_run and (terms is None or last_run["terms"] == str(terms))
        else {}
    )


def _finish_refresh(
    warehouse: Warehouse,
    mart: _Mart,
    cursor: Mapping[str, int],
    terms: _PayoutTerms,
    write_counts: WriteCounts,
) -> WriteCounts:
    run_state = {
        "cursor": {
            **cursor,
            mart.credits.name: warehouse.table(mart.credits).last_load,
        },
        "credits_before": _get_mart_cursor(warehouse, mart.table).get(
            mart.credits.name, 0
        ),
        "terms": str(terms),
    }
    _save_progress(warehouse, mart, run_state | asdict(write_counts))
    return write_counts


def _save_progress(
    warehouse: Warehouse, mart: _Mart, run_state: dict[str, object]
) -> None:
    progress = warehouse.progress(mart.table.name)
    progress.append(run_state, after=progress.latest()[0])
