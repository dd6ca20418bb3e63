"""Edge case tests for reports and audits, with hand-calculated expected results."""

from datetime import date

import pytest

from tests.scenario import (
    Scenario,
    make_order_item,
    make_payment_line,
    make_base_scenario,
)
from tests.support import at, create_df, rows
from tiffin import DataQualityError, OnError, run_warehouse
from tiffin.audits import drift, rejects
from tiffin.audits import queries as audits
from tiffin.reports import customers, products, statements, trips


def test_peak_concurrency_counts_trips_across_midnight_with_exclusive_end(spark):
    intervals = [
        ("03-01 23:50:00", "03-02 00:10:00.000001"),
        ("03-01 23:55:00", "03-02 00:00:00"),
        ("03-02 00:00:00", "03-02 00:10:00"),
        ("03-02 00:10:00", "03-02 00:20:00"),
        ("03-02 00:10:00", "03-03 00:05:00"),
    ]
    trip_rows = [(at(f"2025-{start}"), at(f"2025-{end}")) for start, end in intervals]
    peaks_df = trips.compute_daily_peak_concurrency(
        create_df(spark, "order_ts timestamp_ntz, delivery_ts timestamp_ntz", trip_rows)
    )
    assert rows(peaks_df) == [
        (date(2025, 3, 1), 2, 2, at("2025-03-01 23:55")),
        (date(2025, 3, 2), 3, 3, at("2025-03-02 00:10")),
    ]


def test_tier_streak_spans_year_boundary_and_resets_after_missing_month(spark):
    months = [(2024, 12, 2), (2025, 1, 2), (2025, 3, 2), (2025, 4, 3)]
    schema = "courier_id string, settlement_year int, settlement_month int, tier int, floor_applied boolean"
    transitions_df = statements.compute_tier_transitions(
        create_df(spark, schema, [("c1", *month, False) for month in months])
    )
    assert [row[-2:] for row in rows(transitions_df)] == [
        (None, 1),
        (2, 2),
        (None, 1),
        (2, 1),
    ]


def test_accounts_are_linked_transitively_by_historical_logins(spark):
    scenario = Scenario()
    logins = [
        ("a", "ann"),
        ("b", " ANN "),
        ("b", "bob"),
        ("c", "bob"),
        ("d", "É"),
        ("e", "é"),
        ("d", " "),
        ("e", ""),
    ]
    for account, login in logins:
        scenario.user(account, login)
    linked_df = customers.link_accounts(scenario.sources(spark)["user_docs"])
    assert rows(linked_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_event_exactly_one_polling_interval_behind_is_not_late(spark):
    scenario = Scenario()
    for event_id, time in enumerate(["12:15:00", "12:00:00", "11:59:59.999999"]):
        scenario.payment(event_id, "o1", made=at(f"2025-03-01 {time}"))
    assert rows(
        drift.find_late_events(scenario.sources(spark)["bonus_outbox"]),
        "id",
        "late_seconds",
    ) == [(2, 900)]


def test_delivery_validation_separates_invalid_records_or_raises_in_fail_mode(spark):
    scenario = Scenario()
    scenario.delivery("", "d1", rate=None, tip=-1)
    scenario.delivery(None, "d2", rate=6, made="2025-03-01T10:00:00")
    feed_df = scenario.sources(spark)["delivery_feed"]
    valid_df, violations_df = rejects.validate_deliveries(feed_df)
    assert rows(valid_df) == scenario.tables["delivery_feed"][:1]
    assert rows(violations_df, "rule") == [
        ("bad_delivery_ts",),
        ("missing_order_id",),
        ("rate_out_of_range",),
    ]
    with pytest.raises(DataQualityError):
        rejects.validate_deliveries(feed_df, OnError.FAIL)


def test_export_overwrites_previous_output_and_partitions_by_month(spark, warehouse):
    schema = "order_month string, product_name string"
    sales = [("2025-01", 'Щи "à la"\n'), ("2025-02", None)]
    products.publish_wide_sales(
        warehouse, create_df(spark, schema, [("2024-12", "Soup"), *sales])
    )
    assert (
        rows(products.publish_wide_sales(warehouse, create_df(spark, schema, sales)))
        == sales
    )
    partition_dirs = warehouse.published(products.WIDE_SALES).children()
    assert sorted(path.name for path in partition_dirs) == [
        "order_month=2025-01",
        "order_month=2025-02",
    ]


def test_audits_report_excluded_records_with_reasons(spark, warehouse):
    scenario = make_base_scenario()
    scenario.courier("unrated")
    scenario.courier("nameless", None)
    scenario.courier("nameless", None)
    for event_id, order in enumerate(
        ["credited", "undelivered", "rated six", "by a stranger", "never rated"]
    ):
        scenario.order(order)
        scenario.payment(event_id, order, make_payment_line("p1"))
    scenario.delivery("credited", "d1")
    scenario.delivery("rated six", "d2", rate=6)
    scenario.delivery("by a stranger", "d3", "stranger")
    scenario.delivery("never rated", "d4", "unrated", rate=None)
    scenario.order(
        "odd lines",
        make_order_item("p1"),
        make_order_item(None),
        make_order_item("p2", "n/a"),
        status="OPEN",
    )
    scenario.order("elsewhere", restaurant="r9", status="OPEN")
    run_warehouse(warehouse, scenario.sources(spark))

    assert rows(
        audits.uncredited_orders(spark, warehouse.location.path), "order_key", "reason"
    ) == [
        ("by a stranger", "unknown_courier"),
        ("never rated", "no_rate"),
        ("rated six", "rate_out_of_range"),
        ("undelivered", "no_delivery"),
    ]
    assert rows(audits.rejected_items(spark, warehouse.location.path)) == [
        ("elsewhere", -1, "unknown_restaurant", "r9"),
        ("odd lines", 1, "missing_product_id", "r1"),
        ("odd lines", 2, "missing_price", "r1"),
    ]
    assert rows(audits.quarantine_summary(spark, warehouse.location.path)) == [
        ("courier_ledger", "no_rate", 1),
        ("dm_deliveries", "rate_out_of_range", 1),
        ("dm_products", "missing_price", 1),
        ("dm_products", "missing_product_id", 1),
        ("dm_products", "unknown_restaurant", 1),
        ("stg_couriers", "missing_name", 1),
    ]
