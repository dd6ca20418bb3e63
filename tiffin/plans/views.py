"""DataFrame views of the warehouse tables, used by audits, reports and models.

Views are either read from a stored warehouse or computed directly from a source folder. Computed views
use the same transformations as the loads, so they match a single load into an empty warehouse.
"""

from __future__ import annotations

from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.joins import lookup_join
from tiffin.operators.keys import hashed_id
from tiffin.operators.quality import filter_accepted
from tiffin.plans import dimensions, parsing, payouts, sales, staging, tables
from tiffin.plans.staging import StagingLoad
from tiffin.session import run_concurrently
from tiffin.sources.raw import Sources
from tiffin.storage.scratch import materialize
from tiffin.storage.table import TableSpec
from tiffin.storage.warehouse import Warehouse


def open_views(spark: SparkSession, folder: str) -> Views:
    """Return lazily evaluated views over a warehouse or a source folder."""
    warehouse = Warehouse.at(spark, folder)
    return (
        StoredViews(warehouse)
        if warehouse
        else Views(spark, Sources.from_folder(spark, folder))
    )


def open_sales_views(spark: SparkSession, folder: str) -> Views:
    """Like :func:`open_views`, but with the shared inputs of the sales facts materialized."""
    return open_views(spark, folder).ready_for_sales()


class Views:
    """Tables computed from the sources. Their ``id`` columns only indicate whether a parent lookup matched."""

    def __init__(self, spark: SparkSession, sources: Sources) -> None:
        self._spark = spark
        self._sources = sources

    def keep(self, *names: str) -> Self:
        """Materialize the named views concurrently so that downstream views reuse the results."""

        def materialize_view(name: str) -> None:
            setattr(self, name, materialize(getattr(self, name)))

        run_concurrently(
            self._spark, *(partial(materialize_view, name) for name in names)
        )
        return self

    def ready_for_sales(self) -> Self:
        """Materialize the views that the sales facts read more than once, to avoid reparsing documents."""
        return self.keep(
            "parsed_orders", "parsed_payments", "users", "restaurants"
        ).keep("product_validity")

    def staged(self, load: StagingLoad) -> DataFrame:
        return load.staged(self._sources[load.source])

    @cached_property
    def parsed_orders(self) -> DataFrame:
        return parsing.parse_orders(self.staged(staging.ORDERS))

    @cached_property
    def parsed_payments(self) -> DataFrame:
        return parsing.parse_payments(self.staged(staging.EVENTS))

    @cached_property
    def users(self) -> DataFrame:
        return _with_hashed_id(
            filter_accepted(dimensions.check_users(self.staged(staging.USERS))),
            "user_id",
        )

    @cached_property
    def restaurants(self) -> DataFrame:
        return _with_hashed_id(
            filter_accepted(
                dimensions.check_restaurants(self.staged(staging.RESTAURANTS))
            ),
            "restaurant_id",
        )

    @cached_property
    def couriers(self) -> DataFrame:
        return _with_hashed_id(
            dimensions.couriers(self.staged(staging.COURIERS)), "courier_id"
        )

    @cached_property
    def staged_deliveries(self) -> DataFrame:
        return self.staged(staging.DELIVERIES)

    @cached_property
    def deliveries(self) -> DataFrame:
        return _with_hashed_id(
            dimensions.deliveries(self.staged_deliveries), "delivery_id"
        )

    @cached_property
    def products(self) -> DataFrame:
        return _with_hashed_id(
            dimensions.products(self.parsed_orders, self.restaurants), "product_id"
        )

    @cached_property
    def product_validity(self) -> DataFrame:
        """Only the product columns needed to validate payments, which are cheaper to compute than the rest."""
        return self.products.select("id", "product_id", "active_from", "active_to")

    @cached_property
    def orders(self) -> DataFrame:
        """The order dimension without its delivery columns, which are in :attr:`order_deliveries`."""
        checked_df = dimensions.check_orders(
            self.parsed_orders, self.restaurants, self.users
        )
        return _with_hashed_id(filter_accepted(checked_df), "order_key")

    @cached_property
    def closed_orders(self) -> DataFrame:
        return self.orders.filter(parsing.IS_CLOSED)

    @cached_property
    def order_deliveries(self) -> DataFrame:
        return dimensions.order_deliveries(
            self.staged_deliveries, self.deliveries, self.couriers
        )

    @cached_property
    def paid_lines(self) -> DataFrame:
        """The sales facts. May include orphan rows for unknown orders, which are dropped when joined to orders."""
        return sales.build_sales_facts(
            sales.validate_lines(self.parsed_payments, self.product_validity)
        )

    @cached_property
    def closed_sales(self) -> DataFrame:
        """The sales facts of closed orders, joined with the order columns."""
        return lookup_join(self.paid_lines, self.closed_orders, "order_key", "inner")

    @cached_property
    def order_totals(self) -> DataFrame:
        return payouts.order_totals(self.paid_lines, self.orders)

    @cached_property
    def credits(self) -> DataFrame:
        return payouts.get_courier_order_totals(
            self.order_totals, self.order_deliveries
        )

    @cached_property
    def checked_settlements(self) -> DataFrame:
        return payouts.validate_settlements(self.order_totals, self.restaurants)

    @cached_property
    def checked_ledger(self) -> DataFrame:
        return payouts.validate_ledger(self.credits, self.couriers)

    @cached_property
    def settlements(self) -> DataFrame:
        return filter_accepted(self.checked_settlements)

    @cached_property
    def ledger(self) -> DataFrame:
        return filter_accepted(self.checked_ledger)

    def both_marts(self) -> tuple[DataFrame, DataFrame]:
        """Return the settlements and the ledger, computing their shared order totals only once."""
        order_totals = materialize(self.order_totals)
        settlements = payouts.validate_settlements(order_totals, self.restaurants)
        ledger = payouts.validate_ledger(
            payouts.get_courier_order_totals(order_totals, self.order_deliveries),
            self.couriers,
        )
        return filter_accepted(settlements), filter_accepted(ledger)


def _with_hashed_id(dimension: DataFrame, key: str) -> DataFrame:
    return dimension.withColumn("id", hashed_id([key]))


def _stored_table_property(spec: TableSpec) -> cached_property[DataFrame]:
    return cached_property(lambda views: views.warehouse.read(spec))


class StoredViews(Views):
    """Views backed by stored warehouse tables where available. Never reads the sources."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, Sources.from_frames())
        self.warehouse = warehouse

    def keep(self, *names: str) -> Self:
        """No-op: the expensive views are already stored."""
        return self

    def staged(self, load: StagingLoad) -> DataFrame:
        return self.warehouse.read(load.table)

    parsed_orders = _stored_table_property(tables.PARSED_ORDERS)
    parsed_payments = _stored_table_property(tables.PARSED_PAYMENTS)
    users = _stored_table_property(tables.DM_USERS)
    restaurants = _stored_table_property(tables.DM_RESTAURANTS)
    couriers = _stored_table_property(tables.DM_COURIERS)
    deliveries = _stored_table_property(tables.DM_DELIVERIES)
    products = _stored_table_property(tables.DM_PRODUCTS)
    settlements = _stored_table_property(tables.SETTLEMENT_REPORT)
    ledger = _stored_table_property(tables.COURIER_LEDGER)

    @cached_property
    def paid_lines(self) -> DataFrame:
        return self.warehouse.read(tables.FCT_PRODUCT_SALES).drop("order_ts")

    @cached_property
    def orders(self) -> DataFrame:
        return self.warehouse.read(tables.DM_ORDERS).drop(
            "courier_id", "courier_ref", "delivery_id", "delivery_ref"
        )

    @cached_property
    def order_deliveries(self) -> DataFrame:
        order_refs = self.warehouse.read(tables.DM_ORDERS).select(
            "order_key", "courier_id", "delivery_id"
        )
        return lookup_join(order_refs, self.deliveries.drop("id"), "delivery_id")

    def both_marts(self) -> tuple[DataFrame, DataFrame]:
        return self.settlements, self.ledger
