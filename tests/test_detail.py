"""Tests for incremental detail-layer loads: late-arriving and deleted parents, corrections and failure recovery."""

from datetime import timedelta

import pytest

from tests.scenario import (
    BASE_TS,
    Scenario,
    make_order_item,
    make_payment_line,
    make_random_scenario,
    make_base_scenario,
)
from tests.support import at, create_df, rows, stopping_at
from tiffin import (
    DataQualityError,
    OnError,
    StagingOptions,
    run_detail,
    run_staging,
    tables,
)
from tiffin.operators.quality import filter_accepted, rejected
from tiffin.plans import detail, dimensions, replays, sales
from tiffin.plans.integrity import find_key_violations, verify_keys
from tiffin.plans.views import Views

NEXT_DAY_TS = BASE_TS + timedelta(days=1)


def load(warehouse, scenario):
    run_staging(
        warehouse,
        scenario.sources(warehouse.spark),
        options=StagingOptions(rescan=True),
    )
    return {run.job: run for run in run_detail(warehouse)}


def test_quarantined_rows_load_when_parents_arrive_despite_job_failure(warehouse):
    scenario = make_base_scenario()
    scenario.order("no restaurant", make_order_item("p2"), restaurant="r2")
    scenario.order("no user", user="u2")
    scenario.order("open", status="OPEN")
    scenario.order("no courier")
    scenario.order("no delivery")
    scenario.delivery("no courier", "d1", "c0")
    scenario.payment(1, "no restaurant", make_payment_line("p2"))
    scenario.payment(2, "no user", make_payment_line("p1", 100))
    scenario.payment(3, "open")
    scenario.payment(4, "no delivery", make_payment_line("p1"), make_payment_line("p2"))
    load(warehouse, scenario)
    initial_ids = rows(warehouse.read(tables.DM_ORDERS), "order_key", "id")
    assert rows(
        warehouse.read(tables.REJECTED_ORDERS),
        "order_key",
        "reason",
        "object_value LIKE '{%}'",
    ) == [
        ("no restaurant", "unknown_restaurant", True),
        ("no user", "unknown_user", True),
    ]
    assert rows(
        warehouse.read(tables.REJECTED_PAYMENTS), "event_id", "position", "reason"
    ) == [
        *((event_id, -1, "unknown_order") for event_id in (1, 2, 3)),
        (4, 1, "unknown_product"),
    ]

    scenario.restaurant("r2", saved=NEXT_DAY_TS)
    scenario.user("u2", saved=NEXT_DAY_TS)
    scenario.courier("c0", fetched=NEXT_DAY_TS)
    scenario.order("open", make_order_item("p1", 120), saved=NEXT_DAY_TS)
    scenario.delivery("no delivery", "d2")
    scenario.payment(5, "no user", make_payment_line("p1", 70))
    with stopping_at(warehouse, "progress/dm_orders", record=2):
        load(warehouse, scenario)
    runs = {run.job: run for run in run_detail(warehouse)}

    assert runs["dm_users"].rows_read == 0
    assert (
        runs["fct_product_sales"].rows_read,
        runs["fct_product_sales"].rows_written,
    ) == (1, 4)
    assert set(initial_ids) < set(
        rows(warehouse.read(tables.DM_ORDERS), "order_key", "id")
    )
    assert rows(
        warehouse.read(tables.DM_ORDERS), "order_key", "courier_id", "delivery_id"
    ) == [
        ("no courier", "c0", "d1"),
        ("no delivery", "c1", "d2"),
        ("no restaurant", None, None),
        ("no user", None, None),
        ("open", None, None),
    ]
    assert rows(
        warehouse.read(tables.FCT_PRODUCT_SALES), "order_key", "product_id", "total_sum"
    ) == [
        ("no delivery", "p1", 100),
        ("no delivery", "p2", 100),
        ("no restaurant", "p2", 100),
        ("no user", "p1", 70),
        ("open", "p1", 100),
    ]
    products = rows(
        warehouse.read(tables.DM_PRODUCTS), "product_id", "product_price", "active_from"
    )
    assert products == [("p1", 120, BASE_TS), ("p2", 100, BASE_TS)]
    for quarantine in (
        tables.REJECTED_ORDERS,
        tables.REJECTED_ITEMS,
        tables.REJECTED_PAYMENTS,
    ):
        assert rows(warehouse.read(quarantine)) == []


def test_incremental_loads_of_random_dirty_data_match_full_load(spark, warehouse):
    full_scenario = make_random_scenario(2)
    for batch_index in range(3):
        batch = Scenario()
        batch.tables = {
            name: records[batch_index::3]
            for name, records in full_scenario.tables.items()
        }
        load(warehouse, batch)

    views = Views(spark, full_scenario.sources(spark)).ready_for_sales()
    orders_df = dimensions.check_orders(
        views.parsed_orders, views.restaurants, views.users
    )
    # A product's active_from is set by the first load that sees it, so validate against the stored products.
    payments_df = sales.validate_payments(
        views.parsed_payments, views.orders, warehouse.read(tables.DM_PRODUCTS)
    )
    expected = {
        tables.DM_USERS: views.users,
        tables.DM_RESTAURANTS: views.restaurants,
        tables.DM_COURIERS: views.couriers,
        tables.DM_DELIVERIES: views.deliveries,
        tables.DM_ORDERS: filter_accepted(orders_df).join(
            views.order_deliveries, "order_key", "left"
        ),
        tables.FCT_PRODUCT_SALES: sales.build_sales_facts(payments_df),
        tables.REJECTED_DELIVERIES: rejected(
            dimensions.check_deliveries(views.staged_deliveries)
        ),
        tables.REJECTED_ORDERS: rejected(orders_df),
        tables.REJECTED_PAYMENTS: sales.rejected_payments(payments_df),
    }
    for spec, expected_df in expected.items():
        columns = [name for name in spec.layout.names if name in expected_df.columns]
        assert (
            rows(warehouse.read(spec), *columns) == rows(expected_df, *columns) != []
        ), spec.name
    attributes = ("product_id", "product_name", "product_price", "restaurant_id")
    assert set(rows(views.products, *attributes)) <= set(
        rows(warehouse.read(tables.DM_PRODUCTS), *attributes)
    )
    assert not any(run.rows_read or run.rows_written for run in run_detail(warehouse))


def test_payment_lines_are_split_into_facts_and_rejections(spark):
    scenario = make_base_scenario()
    scenario.order("o1", make_order_item("p1"), make_order_item("p2"))
    scenario.payment(
        1,
        "o1",
        make_payment_line("p1", 10),
        make_payment_line("p1", 11),
        make_payment_line("p9", "n/a"),
        make_payment_line("p2", 20),
    )
    scenario.payment(
        2, "o1", make_payment_line("p1", 12), make_payment_line("p2", "n/a")
    )
    scenario.payment(3, "o1", make_payment_line("p1", 13), make_payment_line(None))
    scenario.payment(
        4, "o1", make_payment_line("p2", None), made=BASE_TS - timedelta(microseconds=1)
    )
    scenario.payment(5, "o1", make_payment_line("p2", 21), made=dimensions.OPEN_END_TS)
    scenario.payment(6, None)
    views = Views(spark, scenario.sources(spark))
    validated_df = sales.validate_payments(
        views.parsed_payments, views.orders, views.products
    )
    assert rows(sales.build_sales_facts(validated_df), "product_id", "total_sum") == [
        ("p1", 11),
        ("p2", 20),
    ]
    assert rows(
        sales.rejected_payments(validated_df), "event_id", "position", "reason"
    ) == [
        (1, 2, "unknown_product"),
        (2, -1, "bad_line"),
        (3, -1, "bad_line"),
        (4, 0, "product_not_active"),
        (5, 0, "product_not_active"),
        (6, -1, "missing_order_id"),
    ]


def test_strict_load_fails_before_writing(spark, warehouse):
    scenario = Scenario()
    scenario.delivery("o1", "d1", rate=5)
    scenario.delivery("o2", "d2", rate=6)
    run_staging(warehouse, scenario.sources(spark))
    with pytest.raises(DataQualityError, match="rate_out_of_range"):
        run_detail(warehouse, [detail.DELIVERIES], OnError.FAIL)
    assert warehouse.table(tables.DM_DELIVERIES).last_load == 0


def test_new_row_with_duplicate_id_or_dangling_foreign_key_fails_run(spark, warehouse):
    users, orders = specs = tables.DM_USERS, tables.DM_ORDERS
    user_schema = "id bigint, user_id string"
    order_schema = "id bigint, order_key string, user_ref bigint"
    warehouse.table(users).upsert(create_df(spark, user_schema, [(1, "a"), (2, "b")]))
    verify_keys(warehouse, specs)
    warehouse.table(orders).upsert(
        create_df(spark, order_schema, [(1, "o1", 2), (2, "o2", None)])
    )
    verify_keys(warehouse, specs)

    warehouse.table(users).upsert(create_df(spark, user_schema, [(1, "c")]))
    with pytest.raises(
        DataQualityError,
        match="'subject': 'dm_users id', 'id': 1, 'key': '', 'owners': 2",
    ):
        run_detail(warehouse, [detail.COURIERS])
    warehouse.table(orders).upsert(create_df(spark, order_schema, [(3, "o3", 3)]))
    violations_df = find_key_violations(
        warehouse, specs, {users.name: 1, orders.name: 1}
    )
    assert rows(violations_df, "id", "owners") == [(1, 2), (3, 0)]


def test_deleting_referenced_parent_fails_key_check(spark, warehouse):
    restaurants, products = map(
        warehouse.table, specs := (tables.DM_RESTAURANTS, tables.DM_PRODUCTS)
    )
    restaurants.upsert(
        create_df(
            spark, "id bigint, restaurant_id string", [(1, "r1"), (2, "r2"), (3, "r3")]
        )
    )
    products.upsert(
        create_df(
            spark, "id bigint, product_id string, restaurant_ref bigint", [(1, "p1", 2)]
        )
    )
    verify_keys(warehouse, specs)
    restaurants.restate(restaurants.read().filter("id < 3"))
    verify_keys(warehouse, specs)
    restaurants.restate(restaurants.read().filter("id < 2"))
    with pytest.raises(
        DataQualityError,
        match="'subject': 'dm_restaurants id', 'id': 2, 'key': '', 'owners': 0",
    ):
        verify_keys(warehouse, specs)


def test_products_are_recomputed_when_restaurant_is_deleted_and_restored(warehouse):
    def load_products_and_sales():
        load(warehouse, scenario)
        products = rows(
            warehouse.read(tables.DM_PRODUCTS),
            "product_id",
            "product_price",
            "restaurant_id",
        )
        return products, rows(
            warehouse.read(tables.FCT_PRODUCT_SALES), "product_id", "total_sum"
        )

    scenario = make_base_scenario()
    scenario.restaurant("r2")
    scenario.order("o1", make_order_item("shared", 100))
    scenario.order(
        "o2",
        make_order_item("shared", 120),
        make_order_item("own", 500),
        restaurant="r2",
        status="OPEN",
    )
    scenario.payment(
        1, "o1", make_payment_line("shared", 100), make_payment_line("own", 500)
    )
    # This entire correction is rejected as long as its incomplete line references a known product.
    scenario.order("o3", make_order_item("spare"))
    scenario.payment(
        2, "o3", make_payment_line("spare", 30), make_payment_line("own", "n/a")
    )
    baseline = [("own", 500, "r2"), ("shared", 120, "r2"), ("spare", 100, "r1")], [
        ("own", 500),
        ("shared", 100),
    ]
    assert load_products_and_sales() == baseline
    scenario.restaurant("r2", None, NEXT_DAY_TS)
    assert load_products_and_sales() == (
        [("shared", 100, "r1"), ("spare", 100, "r1")],
        [("shared", 100), ("spare", 30)],
    )
    assert rows(warehouse.read(tables.REJECTED_ITEMS), "order_key", "reason") == [
        ("o2", "unknown_restaurant")
    ]
    scenario.restaurant("r2", "Reopened", NEXT_DAY_TS + timedelta(days=1))
    assert load_products_and_sales() == baseline


def test_incremental_payout_exceeds_single_run_when_product_keeps_original_active_from(
    spark, tmp_path
):
    scenario = make_base_scenario()
    january = at("2025-01-15 12:00")
    scenario.order("saved again", make_order_item("p1"), placed=january)
    scenario.order("saved again", make_order_item("p1"), placed=january, saved=BASE_TS)
    scenario.payment(1, "saved again", make_payment_line("p1", 100), made=january)
    scenario.order("saved once", make_order_item("p2"), placed=january)
    scenario.payment(2, "saved once", make_payment_line("p2", 400), made=january)
    scenario.restaurant("withdrawn")
    scenario.restaurant("withdrawn", None, BASE_TS)
    scenario.order(
        "orphaned", make_order_item("p3"), restaurant="withdrawn", placed=january
    )
    scenario.payment(3, "orphaned", make_payment_line("p3", 900), made=january)
    payouts_df = replays.warehouse_incremental_run(spark, scenario.write(tmp_path))
    assert rows(
        payouts_df, "payee_id", "reward_sum", "single_run_reward", "difference"
    ) == [("r1", 375, 300, 75)]
