"""Tests for the payout marts and their refreshes, using a hand-calculated example."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.scenario import make_order_item, make_payment_line, make_base_scenario
from tests.support import at, create_df, rows, stopping_at
from tiffin import (
    DataQualityError,
    Grain,
    OnError,
    Period,
    Tariff,
    run_detail,
    run_staging,
    run_warehouse,
)
from tiffin.plans import marts, payouts, tables
from tiffin.plans.marts import last_changed_groups, refresh_changed, refresh_marts
from tiffin.storage.table import WriteCounts

# Order key -> (restaurant, order time, status, delivery as (courier, rating, tip) or None).
ORDERS = {
    "o1": ("r1", "2025-03-01 10:00:00", "CLOSED", ("c1", 5, 100)),
    "o2": ("r1", "2025-03-01 10:00:00", "CLOSED", ("c1", 2, 0)),
    "o3": ("r2", "2025-03-31 23:59:59", "CLOSED", ("c2", 4, "10.10")),
    "o4": ("r2", "2025-04-01 00:00:00", "CLOSED", ("c2", 4, 0)),
    "o5": ("r2", "2025-04-01 12:00:00", "CLOSED", ("c2", 5, 50)),
    "o6": ("r1", "2025-04-02 09:00:00", "CLOSED", ("c3", 5, 0)),
    "o7": ("r1", "2025-04-02 10:00:00", "CANCELLED", ("c3", 1, 0)),
    "o8": ("r1", "2025-04-03 11:00:00", "CLOSED", None),
    "o9": ("r1", "2025-04-03 12:00:00", "OPEN", None),
}
# Order key -> list of (product, cost, bonuses paid, bonuses granted).
ORDER_LINES = {
    "o1": [("p1", 1000, 100, 45), ("p2", 500, 0, 25), ("p3", 300, 0, 15)],
    "o2": [("p1", 1000, 0, 50)],
    "o3": [("p4", 5000, 500, 225)],
    "o4": [("p4", 2500, 0, 125)],
    "o5": [("p4", 2500, 0, 125)],
    "o6": [("p5", 100.1, 100.1, 0)],
    "o7": [("p1", 1000, 0, 0)],
    "o8": [("p2", 500, 0, 25)],
    "o9": [("p2", 500, 0, 25)],
}
EXPECTED_SETTLEMENTS = [
    "r1 Canteen 2025-03-01 2 2800.00 100.00 135.00 700.00 2000.00",
    "r1 Canteen 2025-04-02 1 100.10 100.10 0.00 25.03 -25.03",
    "r1 Canteen 2025-04-03 1 500.00 0.00 25.00 125.00 375.00",
    "r2 Canteen 2025-03-31 1 5000.00 500.00 225.00 1250.00 3250.00",
    "r2 Canteen 2025-04-01 2 5000.00 0.00 250.00 1250.00 3750.00",
]
EXPECTED_LEDGER = [
    "c1 Rider 2025 3 2 2800.00 3.50 700.00 200.00 100.00 295.00",
    "c2 Rider 2025 3 1 5000.00 4.00 1250.00 350.00 10.10 359.60",
    "c2 Rider 2025 4 2 5000.00 4.50 1250.00 400.00 50.00 447.50",
    "c3 Rider 2025 4 1 100.10 5.00 25.03 200.00 0.00 200.00",
]
CREDITS_SCHEMA = "courier_id string, order_ts timestamp_ntz, total_sum decimal(28,5), rate int, tip_sum decimal(14,2)"


@pytest.fixture
def example():
    scenario = make_base_scenario()
    scenario.restaurant("r2")
    for event_id, (order, (restaurant, time, status, delivery)) in enumerate(
        ORDERS.items()
    ):
        order_ts, lines = at(time), ORDER_LINES[order]
        scenario.order(
            order,
            *(make_order_item(line[0]) for line in lines),
            restaurant=restaurant,
            placed=order_ts,
            status=status,
        )
        scenario.payment(
            event_id,
            order,
            *(make_payment_line(*line) for line in lines),
            made=order_ts,
        )
        if delivery:
            scenario.courier(delivery[0])
            scenario.delivery(
                order, f"d{event_id}", *delivery, made=order_ts + timedelta(hours=1)
            )
    return scenario


def format_mart_rows(warehouse):
    settlements = rows(warehouse.read(tables.SETTLEMENT_REPORT))
    ledger = rows(warehouse.read(tables.COURIER_LEDGER), *payouts.LEDGER_COLUMNS)
    return [" ".join(map(str, row)) for row in settlements + ledger]


def checked_ledger(spark, credits, **options):
    couriers_df = create_df(
        spark,
        "courier_id string, courier_name string",
        {(credit[0], "Rider") for credit in credits},
    )
    return payouts.validate_ledger(
        create_df(spark, CREDITS_SCHEMA, credits), couriers_df, **options
    )


def test_marts_match_expected_rows_at_order_and_line_grain(spark, warehouse, example):
    run_warehouse(warehouse, example.sources(spark))
    assert format_mart_rows(warehouse) == EXPECTED_SETTLEMENTS + EXPECTED_LEDGER
    assert set(run_warehouse(warehouse, example.sources(spark)).marts.values()) == {
        WriteCounts()
    }

    refresh_changed(warehouse, grain=Grain.LINE)
    tripled_tip_row = "c1 Rider 2025 3 2 2800.00 4.25 700.00 300.00 300.00 585.00"
    assert format_mart_rows(warehouse) == [
        *EXPECTED_SETTLEMENTS,
        tripled_tip_row,
        *EXPECTED_LEDGER[1:],
    ]


def test_refresh_recomputes_only_its_period_without_duplicate_payouts(
    spark, warehouse, example
):
    run_warehouse(warehouse, example.sources(spark))
    initial_rows = rows(
        warehouse.read(tables.COURIER_LEDGER),
        "id",
        "courier_name",
        "created_at",
        "updated_at",
    )

    update_ts = at("2025-05-01")
    example.payment(20, "o2", make_payment_line("p1", 0), made=update_ts)
    example.order(
        "o8", make_order_item("p2"), placed=at("2025-04-02 11:00"), saved=update_ts
    )
    example.delivery("o6", "d5", "c2", made=at("2025-04-02 10:00"), fetched=update_ts)
    example.courier("c2", "Renamed", update_ts)
    run_staging(warehouse, example.sources(spark))
    run_detail(warehouse)

    april_counts = refresh_marts(warehouse, Period.month(2025, 4))
    assert set(april_counts.values()) == {WriteCounts(updated=1, deleted=1)}
    assert set(format_mart_rows(warehouse)) - {
        *EXPECTED_SETTLEMENTS,
        *EXPECTED_LEDGER,
    } == {
        "r1 Canteen 2025-04-02 2 600.10 100.10 25.00 150.03 349.98",
        "c2 Rider 2025 4 3 5100.10 4.67 1275.03 525.00 50.00 572.50",
    }
    assert refresh_marts(warehouse, Period.day(date(2025, 3, 1))) == {
        "settlement_report": WriteCounts(updated=1)
    }
    assert refresh_marts(warehouse) == {
        "settlement_report": WriteCounts(),
        "courier_ledger": WriteCounts(updated=1),
    }
    remaining_rows = rows(
        warehouse.read(tables.COURIER_LEDGER),
        "id",
        "courier_name",
        "created_at",
        "updated_at",
    )
    assert set(remaining_rows) < set(initial_rows)


def update_rows(warehouse, spec, condition, **assignments):
    """Update matching rows of a detail table with an upsert to simulate a load."""
    updated_df = (
        warehouse.read(spec)
        .filter(condition)
        .withColumns({name: F.expr(expr) for name, expr in assignments.items()})
    )
    warehouse.table(spec).upsert(updated_df)


def test_incremental_refresh_recomputes_only_changed_groups_and_propagates_renames(
    spark, warehouse, example
):
    def run_refresh():
        write_counts = refresh_changed(warehouse).values()
        return [
            (counts, rows(last_changed_groups(warehouse, mart)))
            for counts, mart in zip(write_counts, marts.MARTS)
        ]

    run_warehouse(warehouse, example.sources(spark))
    update_rows(
        warehouse, tables.FCT_PRODUCT_SALES, "order_key = 'o2'", total_sum="900"
    )
    assert run_refresh() == [
        (WriteCounts(updated=1), [("r1", date(2025, 3, 1), 1)]),
        (WriteCounts(updated=1), [("c1", 2025, 3, 1)]),
    ]

    update_rows(
        warehouse,
        tables.DM_RESTAURANTS,
        "restaurant_id = 'r1'",
        restaurant_name="'Bistro'",
    )
    update_rows(
        warehouse,
        tables.DM_ORDERS,
        "order_key = 'o5'",
        order_ts="TIMESTAMP_NTZ '2025-04-20'",
    )
    update_rows(warehouse, tables.DM_DELIVERIES, "delivery_id = 'd5'", rate="NULL")
    assert run_refresh() == [
        (
            WriteCounts(inserted=1, updated=4),
            [("r2", date(2025, 4, 1), 1), ("r2", date(2025, 4, 20), 1)],
        ),
        (WriteCounts(deleted=1), [("c3", 2025, 4, 1)]),
    ]
    assert rows(warehouse.read(tables.WITHHELD_LEDGER), "courier_id", "reason") == [
        ("c3", "no_rate")
    ]
    assert {
        *refresh_changed(warehouse).values(),
        *refresh_marts(warehouse).values(),
    } == {WriteCounts()}


def test_order_is_paid_once_when_date_reverts_after_interrupted_or_partial_refresh(
    spark, warehouse, example
):
    def set_order_date(day):
        for spec in (tables.DM_ORDERS, tables.FCT_PRODUCT_SALES):
            update_rows(
                warehouse, spec, "order_key = 'o3'", order_ts=f"TIMESTAMP_NTZ '{day}'"
            )

    run_warehouse(warehouse, example.sources(spark))
    set_order_date("0001-01-01")
    with stopping_at(warehouse, "progress/settlement_report", record=2):
        refresh_changed(warehouse)
    set_order_date("9999-12-31")
    assert refresh_marts(warehouse, Period.month(9999, 12))[
        "settlement_report"
    ] == WriteCounts(inserted=1)
    assert rows(warehouse.read(tables.WITHHELD_LEDGER), "settlement_year") == [
        (1,),
        (9999,),
    ]
    set_order_date("2025-03-31")
    refresh_changed(warehouse)
    assert (
        format_mart_rows(warehouse),
        rows(warehouse.read(tables.WITHHELD_LEDGER)),
    ) == (EXPECTED_SETTLEMENTS + EXPECTED_LEDGER, [])


def test_tier_uses_unrounded_average_rating(spark):
    credits = [
        ("c1", at("2025-03-01"), Decimal(10_000), rate, Decimal(0))
        for rate in [5] * 26 + [4] * 3 + [None]
    ]
    ledger_df = checked_ledger(spark, credits)
    assert rows(ledger_df, "rate_avg", "tier", "courier_order_sum") == [
        (Decimal("4.90"), 3, 24_000)
    ]


def test_ledger_applies_custom_tariff(spark):
    tariff = Tariff(
        fee_share=Decimal("0.1"), tip_share=Decimal(1), tiers=Tariff().tiers[:1]
    )
    ledger_df = checked_ledger(
        spark, [("c1", at("2025-03-01"), Decimal(1000), 5, Decimal(30))], tariff=tariff
    )
    assert rows(ledger_df, "order_processing_fee", "courier_reward_sum") == [(100, 130)]


def test_invalid_ledger_rows_are_withheld_or_fail_the_refresh(spark, warehouse):
    march_ts, zero_tip = at("2025-03-01"), Decimal(0)
    credits = [
        ("bad_year", at("1970-01-01"), Decimal(1), None, None),
        ("no_rate", march_ts, Decimal(1), None, None),
        ("no_tip", march_ts, Decimal(-1), 5, None),
        ("negative_amount", march_ts, Decimal("-0.005"), 5, zero_tip),
        ("overflow", march_ts, Decimal("999999999999.995"), 5, zero_tip),
        ("paid", march_ts, Decimal("-0.00499"), 5, zero_tip),
    ]
    with pytest.raises(DataQualityError):
        marts.store_ledger(
            warehouse, checked_ledger(spark, credits), on_error=OnError.FAIL
        )
    marts.store_ledger(warehouse, checked_ledger(spark, credits))
    assert rows(warehouse.read(tables.COURIER_LEDGER), "courier_id") == [("paid",)]
    assert (
        rows(warehouse.read(tables.WITHHELD_LEDGER), "courier_id = reason")
        == [(True,)] * 5
    )
