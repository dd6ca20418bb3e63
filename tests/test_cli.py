"""Tests for the CLI commands, invoked as a scheduler would invoke them."""

import csv
import json

import pytest

from tests.scenario import Scenario, make_payment_line, make_base_scenario
from tests.support import at, rows
from tests.test_sources import DELIVERIES, make_fake_service
from tiffin import Warehouse, cli, tables
from tiffin.catalog import STREAM_JOBS
from tiffin.models.track_record import TargetEncodingModel
from tiffin.reports.products import WIDE_SALES
from tiffin.streaming.orders import DELIVERY_MATCHES


@pytest.fixture
def tiffin(spark, capsys):
    def run_cli(*arguments):
        cli.main([str(argument) for argument in arguments])
        return json.loads(capsys.readouterr().out or "null")

    return run_cli


def test_batch_layers_produce_payout_file_and_streams_update_payouts(
    spark, tiffin, tmp_path
):
    def query_payouts(output_dir):
        tiffin(
            "query",
            warehouse,
            "warehouse_full_run",
            "--output",
            output_dir,
            "--format",
            "csv",
        )
        records = [
            row
            for file in output_dir.glob("*.csv")
            for row in csv.DictReader(file.read_text().splitlines())
        ]
        return {row["payee_id"]: row["reward_sum"] for row in records}

    scenario = make_base_scenario()
    warehouse = tmp_path / "warehouse"
    scenario.order("o1")
    scenario.payment(1, "o1", make_payment_line("p1", 4000))
    scenario.delivery("o1", "d1")
    scenario.delivery("o2", "d2", made="2025-03-02 10:00:00")
    tiffin(
        "stage",
        scenario.write(tmp_path / "sources"),
        warehouse,
        "--run-date",
        "2025-03-01",
    )
    tiffin("detail", warehouse)
    assert (
        tiffin("marts", warehouse, "--month", "2025-03")["courier_ledger"]["inserted"]
        == 1
    )
    assert (
        tiffin("status", warehouse)["stg_deliveries"]["cursor"] == "2025-03-01 13:00:00"
    )
    assert query_payouts(tmp_path / "first") == {"r1": "3000.00", "c1": "400.00"}

    changes = {
        change["table"]: change
        for change in tiffin("repartition", warehouse, "--dates", "month")
    }
    assert (
        changes["detail/dm_orders"]["partition_by"],
        changes["detail/dm_orders"]["rows_rewritten"],
    ) == ("month", 1)
    assert (
        changes["detail/dm_users"]["rows_rewritten"]
        == changes["ids/dm_orders"]["rows_rewritten"]
        == 0
    )
    assert not any(run["rows_read"] for run in tiffin("detail", warehouse))

    corrections = Scenario()
    landing_dir = tmp_path / "landing"
    corrections.payment(2, "o1", make_payment_line("p1", 3000))
    corrections.delivery("o1", "d1", rate=4, fetched=at("2025-04-01"))
    for source, job in (
        ("bonus_outbox", "settlements"),
        ("delivery_feed", "courier_ledger"),
    ):
        corrections.sources(spark)[source].write.parquet(
            str(landing_dir / f"{source}.parquet")
        )
        tiffin("stream", landing_dir, warehouse, job)
    assert query_payouts(tmp_path / "second") == {"r1": "2250.00", "c1": "210.00"}
    assert (
        tiffin("status", warehouse)["stream-live_ledger-stg_deliveries"]["totals"][
            "rows_updated"
        ]
        == 1
    )
    tiffin("batches", warehouse, "--output", tmp_path / "batches")
    assert rows(spark.read.parquet(str(tmp_path / "batches")), "stream") == [
        ("live_ledger",),
        ("live_settlements",),
    ]
    tiffin(
        "repair",
        tmp_path / "sources",
        warehouse,
        "--report-only",
        "--output",
        tmp_path / "gaps",
    )
    assert rows(spark.read.parquet(str(tmp_path / "gaps")), "row_key", "finding") == [
        ("o2", "missing")
    ]
    assert any(
        "marts/courier_ledger" in folder for folder in tiffin("superseded", warehouse)
    )


def test_streaming_jobs_have_unique_checkpoints(warehouse):
    assert len({make_job(warehouse).name for make_job in STREAM_JOBS.values()}) == len(
        STREAM_JOBS
    )


def test_strict_run_exits_with_reason_on_rule_violation(tiffin, tmp_path, capsys):
    scenario = Scenario()
    scenario.courier("c1", None)
    with pytest.raises(SystemExit, match="1"):
        tiffin(
            "run",
            scenario.write(tmp_path / "sources"),
            tmp_path / "warehouse",
            "--on-error",
            "fail",
        )
    assert "missing_name" in capsys.readouterr().err


def test_query_parameters_are_typed_and_validated(spark, tiffin, tmp_path):
    scenario = Scenario()
    scenario.delivery("o1", "d1")
    sources = scenario.write(tmp_path / "sources")
    tiffin(
        "query",
        sources,
        "stg_deliveries_day",
        "run_date=2025-03-01",
        "--output",
        tmp_path / "day",
    )
    assert spark.read.parquet(str(tmp_path / "day")).count() == 1
    with pytest.raises(SystemExit, match="no parameter day"):
        tiffin("query", sources, "stg_deliveries_day", "day=2025-03-01")


def test_poll_requests_lookback_days_before_cursor(
    spark, tiffin, tmp_path, monkeypatch
):
    def fake_transport(url, headers):
        def get(endpoint, params):
            record = {
                "order_id": url,
                "courier_id": headers["Key"],
                "delivery_ts": params.get("from"),
            }
            is_empty = params["offset"] or params.get("to", "now") < "2025"
            return json.dumps(
                [] if is_empty else [record | {"delivery_id": params.get("to")}]
            )

        return get

    # The URL and API key are fake, and no network requests are made.
    config_path = tmp_path / "settings.json"
    warehouse = tmp_path / "warehouse"
    config_path.write_text(
        json.dumps(
            {
                "courier": {
                    "url": "https://couriers.example",
                    "headers": {"Key": "made-up"},
                }
            }
        )
    )
    monkeypatch.setattr(cli, "http_transport", fake_transport)
    tiffin("poll", warehouse, "courier", config_path, "--until", "2025-03-02")
    _, run = tiffin("poll", warehouse, "courier", config_path, "--until", "2025-03-04")
    assert (run["rows_read"], run["cursor"]) == (45, "2025-03-03 00:00:00")
    staged_df = (
        Warehouse(spark, str(warehouse)).table(tables.STG_DELIVERIES).written_since(1)
    )
    assert rows(staged_df, "string(delivery_ts)") == [
        ("2025-03-02 00:00:00",),
        ("2025-03-03 00:00:00",),
    ]


def test_two_source_stream_reads_deliveries_from_service(
    spark, tiffin, tmp_path, monkeypatch
):
    scenario = Scenario()
    config_path = tmp_path / "settings.json"
    warehouse = tmp_path / "warehouse"
    scenario.order("o25", placed=at("2025-03-01 23:00"))
    scenario.sources(spark)["order_docs"].write.parquet(
        str(tmp_path / "order_docs.parquet")
    )
    # The URL is fake, and no network requests are made.
    config_path.write_text(json.dumps({"courier": {"url": "https://couriers.example"}}))
    monkeypatch.setattr(
        cli, "http_transport", lambda *_: make_fake_service(DELIVERIES).transport
    )
    tiffin("stream", tmp_path, warehouse, "delivery_matches", "--service", config_path)
    matches_df = Warehouse(spark, str(warehouse)).read(DELIVERY_MATCHES)
    assert rows(matches_df, "order_key", "first_delivery_ts") == [
        ("o25", at("2025-03-02"))
    ]


def test_ingest_stages_restaurant_export_with_names(spark, tiffin, tmp_path):
    export_path = tmp_path / "restaurants.jsonl"
    warehouse = tmp_path / "warehouse"
    export_path.write_text(
        '{"_id": "r1", "update_ts": "2025-03-01 10:00:00", "name": "Canteen", "menu": [{}, {}]}'
    )
    assert tiffin("ingest", export_path, warehouse, "restaurants")["keys_inserted"] == 1
    assert (
        tiffin("status", warehouse)["stg_restaurants"]["cursor"]
        == "2025-03-01 10:00:00"
    )
    staged_df = Warehouse(spark, str(warehouse)).read(tables.STG_RESTAURANTS)
    assert rows(staged_df, "object_id", "name", "menu_size") == [("r1", "Canteen", 2)]


def test_saved_model_scores_orders_without_refitting(
    spark, tiffin, data_dir, tmp_path, monkeypatch
):
    sources = data_dir / "sf0.001"
    model_dir = tmp_path / "models"
    tiffin(
        "query",
        sources,
        "delivery_time_model",
        f"target={model_dir}",
        "--output",
        tmp_path / "fitted",
    )
    monkeypatch.delattr(TargetEncodingModel, "fit")
    order_args = ("--orders", sources, "--since", "2025-03-01")
    tiffin(
        "score",
        model_dir,
        "delivery_time",
        *order_args,
        "--output",
        tmp_path / "scored",
    )
    fitted_df, scored_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("fitted", "scored")
    )
    assert (
        rows(scored_df, "order_key", "prediction")
        == rows(fitted_df, "order_key", "predicted_seconds")
        != []
    )


def test_second_export_overwrites_first_in_given_warehouse(spark, tiffin, tmp_path):
    scenario = make_base_scenario()
    warehouse = tmp_path / "warehouse"
    scenario.order("o1")
    for event_id, cost in enumerate([100, 70]):
        scenario.payment(event_id, "o1", make_payment_line("p1", cost))
        tiffin("run", scenario.write(tmp_path / f"sources{event_id}"), warehouse)
        tiffin(
            "query",
            warehouse,
            "sales_wide_export",
            "--output",
            tmp_path / f"shown{event_id}",
        )
    published = Warehouse(spark, str(warehouse)).published(WIDE_SALES)
    assert rows(spark.read.parquet(published.path), "total_sum") == [(70,)]
