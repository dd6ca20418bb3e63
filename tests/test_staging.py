"""Test cursors, duplicates, invalid records and crash recovery in the staging loads."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.scenario import BASE_TS, Scenario, make_random_scenario
from tests.support import at, rows, stopping_at
from tiffin import (
    DataQualityError,
    OnError,
    Sources,
    StagingOptions,
    run_staging,
    tables,
)
from tiffin.plans import staging


def run_staging_load(warehouse, load, scenario, **options):
    return staging.run_load(
        warehouse,
        load,
        scenario.sources(warehouse.spark)[load.source],
        StagingOptions(**options),
    )


def test_rerun_leaves_tables_and_cursors_unchanged(spark, warehouse):
    sources = make_random_scenario(1).sources(spark)
    specs = [spec for load in staging.LOADS for spec in (load.table, load.quarantine)]
    first_runs = run_staging(warehouse, sources)
    last_loads = [warehouse.table(spec).last_load for spec in specs]
    second_runs = run_staging(warehouse, sources)
    assert all(run.rows_written for run in first_runs)
    assert [warehouse.table(spec).last_load for spec in specs] == last_loads
    assert [str(run.cursor) for run in second_runs] == [
        str(run.cursor) for run in first_runs
    ]


def test_event_cursor_advances_past_quarantined_events(warehouse):
    scenario = Scenario()
    for event_id, payload in [
        (-1, "{}"),
        (0, "cut off {"),
        (0, "cut off {"),
        (9, None),
        (9, None),
    ]:
        scenario.add("bonus_outbox", event_id, BASE_TS, "promo_notice", payload)
    run = run_staging_load(warehouse, staging.EVENTS, scenario)
    assert (run.cursor, run.rows_read, run.rows_rejected, run.rows_written) == (
        9,
        4,
        2,
        1,
    )
    [(reason, record)] = rows(
        warehouse.read(staging.EVENTS.quarantine), "reason", "record"
    )
    assert (reason, json.loads(record)["id"]) == ("missing_event_value", 9)
    assert run_staging_load(warehouse, staging.EVENTS, scenario).rows_read == 0


def test_rescan_loads_late_arriving_rows_behind_cursor(warehouse):
    scenario = Scenario()
    scenario.payment(10, "o1")
    run_staging_load(warehouse, staging.EVENTS, scenario)
    scenario.payment(5, "o1")
    assert run_staging_load(warehouse, staging.EVENTS, scenario).rows_written == 0
    run = run_staging_load(warehouse, staging.EVENTS, scenario, rescan=True)
    assert (run.cursor, run.rows_read, run.rows_written) == (10, 2, 1)


def test_batches_include_all_documents_tied_at_batch_boundary(warehouse):
    scenario = Scenario()
    for i, microseconds in enumerate([0, 1, 1, 1, 2, 3, 3]):
        scenario.order(f"o{i}", saved=BASE_TS + timedelta(microseconds=microseconds))
    assert [
        run_staging_load(warehouse, staging.ORDERS, scenario, batch_size=2).rows_read
        for _ in range(3)
    ] == [4, 3, 0]
    assert warehouse.read(tables.STG_ORDERS).count() == 7


def test_retry_after_crash_between_data_write_and_cursor_commit_is_idempotent(
    warehouse,
):
    scenario = Scenario()
    scenario.order("o1")
    run_staging_load(warehouse, staging.ORDERS, scenario)
    for key in ("o1", "o2"):
        scenario.order(key, saved=BASE_TS + timedelta(days=1))
    with stopping_at(warehouse, "progress/stg_orders", record=2):
        run_staging_load(warehouse, staging.ORDERS, scenario)
    run = run_staging_load(warehouse, staging.ORDERS, scenario)
    assert (run.number, run.cursor, run.rows_read) == (
        2,
        BASE_TS + timedelta(days=1),
        2,
    )
    stored_df = warehouse.table(tables.STG_ORDERS).changes_since(0)
    assert rows(stored_df, "object_id", "_first_load", "_last_load") == [
        ("o1", 1, 2),
        ("o2", 2, 2),
    ]


def test_snapshot_upserts_by_key_without_deleting(warehouse):
    old_snapshot = Scenario()
    new_snapshot = Scenario()
    old_snapshot.courier("c5", "Old name")
    old_snapshot.courier("c9", "Leaver")
    new_snapshot.courier("c1", "Newcomer", BASE_TS)
    new_snapshot.courier("c5", "New name", BASE_TS)
    new_snapshot.courier("c9", None, BASE_TS)
    assert [
        run_staging_load(warehouse, staging.COURIERS, snapshot).cursor
        for snapshot in (old_snapshot, new_snapshot, old_snapshot)
    ] == ["c9"] * 3
    expected = [("c1", "Newcomer"), ("c5", "New name"), ("c9", "Leaver")]
    assert rows(warehouse.read(tables.STG_COURIERS), "id", "name") == expected


def test_restaurant_document_is_staged_without_data_loss(warehouse):
    scenario = Scenario()
    name = 'Пельменная "Ёж" \U0001f35c\n'
    menu = [
        {
            "id": "p1",
            "name": "Soup",
            "price": Decimal("999999999999.99"),
            "category": None,
        },
        None,
    ]
    scenario.add("restaurant_docs", "r1", at("2025-01-01 10:00:00.000001"), name, menu)
    run_staging_load(warehouse, staging.RESTAURANTS, scenario)
    document = json.loads(
        warehouse.read(tables.STG_RESTAURANTS).first().object_value, parse_float=Decimal
    )
    assert document == {
        "_id": "r1",
        "update_ts": "2025-01-01 10:00:00.000001",
        "name": name,
        "menu": menu,
    }


def test_run_date_loads_only_that_day_and_preserves_other_rows(warehouse):
    scenario = Scenario()
    timestamps = [
        "2025-02-28 23:59:59.999999",
        "2025-03-01 00:00:00",
        "2025-03-01 23:59:59.9",
        "2025-03-02 00:00:00",
    ]
    for i, delivery_ts in enumerate(timestamps):
        scenario.delivery(
            f"o{i}", "d", made=delivery_ts, fetched=at("2025-06-01") + timedelta(days=i)
        )
    runs = [
        run_staging_load(
            warehouse, staging.DELIVERIES, scenario, run_date=date(2025, 3, day)
        )
        for day in (2, 1, 1)
    ]
    assert [run.rows_written for run in runs] == [1, 2, 0]
    assert rows(warehouse.read(tables.STG_DELIVERIES), "order_id") == [
        ("o1",),
        ("o2",),
        ("o3",),
    ]
    assert run_staging_load(warehouse, staging.DELIVERIES, scenario).rows_written == 1


def test_deliveries_resume_from_last_poll_to_capture_late_ratings(warehouse):
    scenario = Scenario()
    poll_times = [BASE_TS + timedelta(days=day) for day in range(3)]
    scenario.delivery("o1", "d1", rate=None, made=BASE_TS, fetched=poll_times[0])
    scenario.delivery("o2", "d2", made=poll_times[1], fetched=poll_times[1])
    run_staging_load(warehouse, staging.DELIVERIES, scenario)
    scenario.delivery("o3", "d3", made=BASE_TS, fetched=poll_times[1])
    scenario.delivery("o1", "d1", rate=2, made=BASE_TS, fetched=poll_times[2])
    run = run_staging_load(warehouse, staging.DELIVERIES, scenario)
    assert (run.cursor, run.read_through, run.rows_read, run.rows_written) == (
        poll_times[1],
        poll_times[2],
        3,
        2,
    )


def test_empty_run_increments_run_number(warehouse):
    scenario = Scenario()
    assert run_staging_load(warehouse, staging.ORDERS, scenario).cursor is None
    scenario.order("o1")
    assert (
        run_staging_load(warehouse, staging.ORDERS, scenario).number
        == warehouse.table(tables.STG_ORDERS).last_load
        == 2
    )


def test_failed_strict_load_writes_nothing_and_does_not_block_other_loads(
    spark, warehouse
):
    scenario = Scenario()
    scenario.add("bonus_users", 1, "u1")
    scenario.add("bonus_users", 2, None)
    scenario.payment(1, "o1")
    with pytest.raises(DataQualityError, match="missing_order_user_id"):
        run_staging(
            warehouse,
            scenario.sources(spark),
            staging.SYSTEMS["bonus"],
            StagingOptions(OnError.FAIL),
        )
    assert warehouse.read(tables.STG_BONUS_USERS).count() == 0
    assert warehouse.read(tables.STG_BONUS_EVENTS).count() == 1
    assert warehouse.jobs() == [staging.EVENTS.name, staging.RANKS.name]


def test_load_reads_only_its_own_source(spark, warehouse):
    courier_sources = Sources.from_frames(
        courier_feed=make_random_scenario(1).sources(spark)["courier_feed"]
    )
    [run] = run_staging(warehouse, courier_sources, [staging.COURIERS])
    assert run.rows_written == 5
