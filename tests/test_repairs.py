"""Tests for detecting and repairing late-arriving source rows that a load cursor has already passed."""

from datetime import timedelta

from tests.scenario import EARLY_TS, BASE_TS, make_order_item, make_base_scenario
from tests.support import rows, stopping_at
from tiffin import run_staging, tables
from tiffin.plans import staging
from tiffin.plans.repairs import INCREMENTAL_LOADS, get_latest_findings, repair_staging

DAYS = [BASE_TS + timedelta(days=day) for day in range(5)]


def test_late_rows_are_reported_and_repair_is_resumable_and_idempotent(
    spark, warehouse
):
    def get_load_state():
        specs = [
            spec for load in INCREMENTAL_LOADS for spec in (load.table, load.quarantine)
        ]
        cursors = [warehouse.progress(load.name).latest() for load in INCREMENTAL_LOADS]
        return [warehouse.table(spec).last_load for spec in specs], cursors

    scenario = make_base_scenario()
    sources = scenario.sources(spark)
    scenario.payment(10, "o1")
    scenario.add("bonus_outbox", 3, BASE_TS, "promo_notice", None)
    scenario.order("overtaken", saved=DAYS[0])
    scenario.order("ahead", saved=DAYS[4])
    scenario.add("restaurant_docs", "tied", EARLY_TS, "Canteen", [{"id": "a"}])
    for order, fetched_ts in (
        ("rated", DAYS[1]),
        ("fetched again", DAYS[1]),
        ("ahead", DAYS[4]),
    ):
        scenario.delivery(order, "d", rate=None, made=BASE_TS, fetched=fetched_ts)
    run_staging(warehouse, sources, INCREMENTAL_LOADS)
    initial_state = get_load_state()

    scenario.payment(5, "o1")
    scenario.payment(5, "o1")
    scenario.add("bonus_outbox", 6, BASE_TS, "promo_notice", None)
    for order in ("overtaken", "ahead", "unseen"):
        scenario.order(order, make_order_item("p2"), saved=DAYS[2])
    scenario.add("restaurant_docs", "tied", EARLY_TS, "Canteen", [{"id": "b"}])
    for order, rate in (("rated", 4), ("fetched again", None), ("ahead", 1), (None, 5)):
        scenario.delivery(order, "d", rate=rate, made=BASE_TS, fetched=DAYS[2])
    expected = [
        ("stg_bonus_events", "5", "", "missing", None, BASE_TS),
        ("stg_deliveries", "rated", "d", "stale", BASE_TS, BASE_TS),
        ("stg_orders", "overtaken", "", "stale", DAYS[0], DAYS[2]),
        ("stg_orders", "unseen", "", "missing", None, DAYS[2]),
    ]
    repair_staging(warehouse, sources, report_only=True)
    assert (rows(get_latest_findings(warehouse)), get_load_state()) == (
        expected,
        initial_state,
    )

    with stopping_at(warehouse, "progress/repair-stg_orders", record=2):
        repair_staging(warehouse, sources)
    repair_staging(warehouse, sources, [staging.ORDERS])
    assert rows(get_latest_findings(warehouse)) == expected
    repaired_keys = [
        rows(warehouse.table(load.table).written_since(1), load.table.key[0])
        for load in INCREMENTAL_LOADS
    ]
    assert repaired_keys == [
        [(5,)],
        [],
        [("overtaken",), ("unseen",)],
        [],
        [("rated",)],
    ]
    assert rows(warehouse.read(tables.STG_DELIVERIES), "rate") == [
        (None,),
        (None,),
        (4,),
    ]
    assert warehouse.table(staging.EVENTS.quarantine).written_since(1).count() == 1

    repaired_state = get_load_state()
    assert not any(
        run.missing or run.stale for run in repair_staging(warehouse, sources)
    )
    assert (
        rows(get_latest_findings(warehouse)),
        get_load_state(),
        repaired_state[1],
    ) == ([], repaired_state, initial_state[1])
