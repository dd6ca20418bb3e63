"""Tests for every streaming job on out-of-order, dirty data, with a mid-batch failure and restart."""

from datetime import date, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.scenario import (
    BASE_TS,
    Scenario,
    make_payment_line,
    make_random_scenario,
    make_base_scenario,
)
from tests.support import (
    create_arrow_table,
    at,
    run_in_background,
    normalize_rows,
    rows,
    run_sql,
    stopping_at,
)
from tiffin import Warehouse, run_warehouse, tables
from tiffin.plans import detail, staging
from tiffin.plans.marts import MARTS
from tiffin.plans.payouts import payout_register
from tiffin.plans.trial import run_loads_with_dependencies
from tiffin.sources.raw import SCHEMAS
from tiffin.sql_specs import get_sql_spec
from tiffin.streaming import deliveries, layers, orders, payments
from tiffin.streaming.micro_batches import ingest

# SQL spec name -> (job factory, prerequisite loads, target table).
JOBS = {
    "stg_bonus_events": (
        partial(ingest, load=staging.EVENTS),
        [],
        tables.STG_BONUS_EVENTS,
    ),
    "rejected_payments": (
        layers.product_sales,
        [detail.ORDERS, detail.PRODUCTS],
        tables.REJECTED_PAYMENTS,
    ),
    "settlement_report": (
        layers.settlements,
        [detail.ORDERS, detail.PRODUCTS],
        tables.SETTLEMENT_REPORT,
    ),
    "courier_ledger": (layers.courier_ledger, [detail.SALES], tables.COURIER_LEDGER),
    "payment_windows": (payments.payment_windows, [], payments.PAYMENT_WINDOWS),
    "bonus_balances": (payments.bonus_balances, [], payments.BONUS_BALANCES),
    "order_headers": (orders.order_states, [], orders.ORDER_STATES),
    "order_delivery_matches": (orders.delivery_matches, [], orders.DELIVERY_MATCHES),
    "courier_shifts": (deliveries.courier_shifts, [], deliveries.SHIFTS),
}


def write_landing_files(landing_dir, job, scenario, part, num_parts=1):
    """Write every ``num_parts``-th row of each job source to the landing directory as ``<part>.parquet``."""
    for source in job.sources:
        source_dir = landing_dir / f"{source}.parquet"
        source_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(
                SCHEMAS[source], scenario.tables[source][part % num_parts :: num_parts]
            ),
            source_dir / ".draft",
        )
        (source_dir / ".draft").rename(source_dir / f"{part}.parquet")


def run_with_restart(spark, folder, spec_name):
    """Fail and restart a job. Return the batch IDs after the restart, the actual rows and the SQL spec's rows."""
    (make_job, prerequisites, table), scenario, landing_dir = (
        JOBS[spec_name],
        make_random_scenario(3),
        folder / "landing",
    )
    job = make_job(warehouse := Warehouse(spark, str(folder / "warehouse")))
    empty_sources = {
        source: Scenario().sources(spark)[source] for source in job.sources
    }
    run_loads_with_dependencies(
        warehouse, scenario.sources(spark).replacing(**empty_sources), *prerequisites
    )

    write_landing_files(landing_dir, job, scenario, 0, 3)
    write_landing_files(landing_dir, job, scenario, 1, 3)
    with stopping_at(warehouse, f"{table.layer}/{table.name}/journal", record=2):
        job.watch(str(landing_dir), files_per_batch=1).awaitTermination()
    write_landing_files(landing_dir, job, scenario, 2, 3)
    restarted_query = job.watch(str(landing_dir), files_per_batch=1)
    restarted_query.awaitTermination()

    expected = run_sql(get_sql_spec(spec_name), scenario.write(folder / "whole"))
    batch_ids = [progress.batchId for progress in restarted_query.recentProgress]
    return (
        batch_ids,
        rows(warehouse.read(table), *expected.columns),
        normalize_rows(expected.fetchall()),
    )


@pytest.fixture(scope="module")
def restarts(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")
    yield from run_in_background(
        request, lambda name: run_with_restart(spark, folder / name, name)
    )


def test_single_file_replay_resumes_after_failure(warehouse, tmp_path):
    job = deliveries.courier_shifts(warehouse)
    folder = make_random_scenario(3).write(tmp_path / "sources")
    with stopping_at(warehouse, "live/courier_shifts/journal", record=3):
        job.replay(folder)
    shifts = job.replay(folder).read(deliveries.SHIFTS)
    assert rows(shifts) == normalize_rows(
        run_sql(get_sql_spec("courier_shifts"), folder).fetchall()
    )


def test_running_stream_settles_late_arriving_order_from_batch_load(
    spark, warehouse, tmp_path
):
    job = layers.settlements(warehouse)
    first_batch = Scenario()
    second_batch = Scenario()
    dimension_data = make_base_scenario()
    first_batch.payment(1, "o1", make_payment_line("p1", 400))
    second_batch.payment(2, "o2", make_payment_line("p1", 100))
    dimension_data.order("o1")
    dimension_data.order("o2")
    write_landing_files(tmp_path, job, first_batch, 0)
    query = job.watch(
        str(tmp_path), files_per_batch=1, every=timedelta(milliseconds=100)
    )
    try:
        query.processAllAvailable()
        assert rows(warehouse.read(tables.REJECTED_PAYMENTS), "reason") == [
            ("unknown_order",)
        ]
        run_loads_with_dependencies(
            warehouse, dimension_data.sources(spark), detail.ORDERS, detail.PRODUCTS
        )
        write_landing_files(tmp_path, job, second_batch, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(
        warehouse.read(tables.SETTLEMENT_REPORT), "orders_count", "orders_total_sum"
    ) == [(2, 500)]


def test_streamed_date_updates_move_orders_to_any_month_in_both_marts(
    spark, warehouse, tmp_path
):
    scenario = make_base_scenario()
    updates = Scenario()
    scenario.order("o1")
    scenario.payment(1, "o1", make_payment_line("p1", 4000))
    scenario.delivery("o1", "d1")
    for event_id, boundary_date in enumerate(["0001-01-01", "9999-12-31"], 2):
        scenario.order(boundary_date)
        scenario.payment(event_id, boundary_date)
        scenario.delivery(boundary_date, boundary_date)
        updates.order(
            boundary_date, placed=at(boundary_date), saved=BASE_TS + timedelta(days=1)
        )
    run_warehouse(warehouse, scenario.sources(spark))
    updates.order("o1", placed=BASE_TS + timedelta(days=31))
    write_landing_files(tmp_path, job := layers.everything(warehouse), updates, 0)
    job.watch(str(tmp_path), files_per_batch=1).awaitTermination()
    register = rows(
        payout_register(*map(warehouse.read, MARTS)),
        "payee_id",
        "period_start",
        "reward_sum",
    )
    april = date(2025, 4, 1)
    assert register == [
        ("c1", april, 400),
        ("r1", date.min, 75),
        ("r1", april, 3000),
        ("r1", date.max, 75),
    ]
