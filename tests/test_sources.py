"""Test the three source readers without a server. URLs, keys and corrupt lines are synthetic."""

import io
import json
import subprocess
import sys
import urllib.error
import urllib.request
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark import cloudpickle

from tests.scenario import BASE_TS
from tests.support import at, create_df, rows
from tiffin import Period, tables
from tiffin.audits.rejects import count_quarantined
from tiffin.plans import backfills, exports, polling, staging
from tiffin.sources import courier_service
from tiffin.sources.bonus_database import read_bonus_table
from tiffin.sources.courier_service import (
    CourierService,
    ServiceError,
    http_transport,
    build_time_windows,
)
from tiffin.sources.raw import SCHEMAS
from tiffin.sources.saved_cursors import read_cursors
from tiffin.storage.scratch import Scratch

THREE_DAYS = Period(date(2025, 3, 1), date(2025, 3, 3))
COURIERS = [{"_id": f"c{n:02}", "name": "Rider"} for n in range(30)]
# 25 records share a timestamp on the first day, so they tie across pages. One more falls on the second day.
DELIVERIES = [
    {
        "order_id": f"o{n}",
        "delivery_id": "d",
        "courier_id": "c",
        "delivery_ts": f"2025-03-0{1 + n // 25} 00:00:00",
    }
    | {"rate": 5, "tip_sum": 0.1}
    for n in range(26)
]


def make_fake_service(deliveries, failures=()):
    """Create a fake courier service. ``failures`` maps (window start, offset) to a bad response or an exception."""
    responses = dict(failures)
    records = {"couriers": COURIERS, "deliveries": deliveries}

    def get(endpoint, params):
        start = params.get("from")
        offset = params["offset"]
        response = responses.get((start, offset))
        if isinstance(response, Exception):
            raise response
        matching_records = records[endpoint]
        if "to" in params:
            matching_records = [
                record
                for record in matching_records
                if (start or "") <= record["delivery_ts"] < params["to"]
            ]
        return response or json.dumps(
            matching_records[offset : offset + params["limit"]]
        )

    return CourierService(get, page_size=10, readers_per_window=2, connections=2)


def test_outbox_is_read_in_jdbc_partitions_and_polled_from_cursor(
    spark, warehouse, tmp_path
):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    connection = {"url": "jdbc:derby:memory:bonus;create=true"}

    def insert_events(ids):
        events_df = create_df(
            spark,
            SCHEMAS["bonus_outbox"].upper(),
            [(n, BASE_TS, "promo_notice", "{}") for n in ids],
        )
        events_df.coalesce(1).write.save(
            format="jdbc", mode="append", dbtable="outbox", **connection
        )

    insert_events(range(20))
    pending_df = read_bonus_table(
        spark, "bonus_outbox", "outbox", connection, after_id=7, connections=4
    )
    insert_events([20])
    assert pending_df.rdd.glom().map(len).collect().count(0) == 0
    assert staging.run_load(warehouse, staging.EVENTS, pending_df).cursor == 19
    assert rows(warehouse.read(tables.STG_BONUS_EVENTS)) == [
        (n, BASE_TS, "promo_notice", "{}") for n in range(8, 20)
    ]
    polls = [
        polling.poll_bonus_database(warehouse, connection, {"bonus_outbox": "outbox"})
        for _ in range(2)
    ]
    assert [(run.cursor, run.rows_read) for [run] in polls] == [(20, 1), (20, 0)]


def test_export_is_staged_and_corrupt_lines_are_quarantined(spark, warehouse, tmp_path):
    old_doc, new_doc = (
        f'{{"_id": "o1", "update_ts": "2025-03-0{day} 10:00:00", "note": "щи"}}'
        for day in (1, 2)
    )
    corrupt_lines = {
        '{"_id": "o1", "update_ts": "2025-03-03 10:00:00"': "unreadable",
        '{"update_ts": "2025-03-03 10:00:00"}': "missing_object_id",
        '{"_id": "o1", "update_ts": "tomorrow"}': "bad_update_ts",
    }
    (tmp_path / "orders.jsonl").write_text(
        "\n".join([new_doc, old_doc, old_doc, *corrupt_lines, *corrupt_lines]),
        encoding="utf-8",
    )
    _, staged_df = exports.ingest_export(
        warehouse, str(tmp_path / "orders.jsonl"), staging.ORDERS, Scratch(spark)
    )
    assert rows(staged_df) == [("o1", at("2025-03-02 10:00"), new_doc, 3)]
    quarantine_df = warehouse.read(exports.corrupt_lines(staging.ORDERS))
    assert rows(
        quarantine_df, "get_json_object(record, '$.object_value')", "reason"
    ) == sorted(corrupt_lines.items())
    assert rows(count_quarantined(warehouse)) == [
        ("stg_orders_export", reason, 1) for reason in sorted(corrupt_lines.values())
    ]


def test_export_resumes_from_cursor_and_skips_processed_files(
    spark, warehouse, tmp_path
):
    def ingest(filename=None, *documents):
        lines = (
            json.dumps({"_id": key, "update_ts": f"2025-03-0{day} 10:00:00"})
            for key, day in documents
        )
        if filename:
            (export_dir / filename).write_text("\n".join([*lines, "corrupt"]))
        run, _ = exports.ingest_export(
            warehouse, str(export_dir), staging.USERS, Scratch(spark)
        )
        return run.rows_read, run.keys_inserted, run.keys_updated, str(run.cursor)

    (export_dir := tmp_path / "export").mkdir()
    assert ingest("first [1] 50%.jsonl", ("u1", 1), ("u2", 2)) == (
        3,
        2,
        0,
        "2025-03-02 10:00:00",
    )
    assert ingest("second.jsonl", ("behind", 2), ("u1", 3), ("u3", 4)) == (
        3,
        1,
        1,
        "2025-03-04 10:00:00",
    )
    assert ingest() == (0, 0, 0, "2025-03-04 10:00:00")
    assert warehouse.table(tables.STG_USERS).last_load == 2


def test_export_read_in_batches_has_one_cursor_and_one_version_per_key(
    spark, warehouse, tmp_path, monkeypatch
):
    (export_dir := tmp_path / "export").mkdir()
    for day in range(1, 10):
        lines = (
            json.dumps({"_id": key, "update_ts": f"2025-03-0{day} 10:00:00"})
            for key in ("daily", f"u{day}")
        )
        (export_dir / f"{day}.jsonl").write_text("\n".join([*lines, "corrupt"]))
    file_batches = []
    read_export = exports.read_export
    monkeypatch.setattr(
        exports,
        "read_export",
        lambda session, paths: file_batches.append(paths)
        or read_export(session, paths),
    )

    run, staged_df = exports.ingest_export(
        warehouse, str(export_dir), staging.USERS, Scratch(spark), files_at_once=3
    )
    assert (len(file_batches), sum(map(len, file_batches))) == (3, 9)
    assert (run.rows_read, run.rows_rejected, run.keys_inserted, run.cursor) == (
        27,
        9,
        10,
        at("2025-03-09 10:00"),
    )
    assert rows(
        staged_df.filter("versions > 1"), "object_id", "update_ts", "versions"
    ) == [("daily", run.cursor, 9)]


def test_time_windows_cover_period_without_exceeding_its_end(spark):
    windows_df = build_time_windows(
        spark, Period.day(date(2025, 3, 1)), timedelta(hours=16)
    )
    assert rows(windows_df) == [
        ("2025-03-01 00:00:00", "2025-03-01 16:00:00"),
        ("2025-03-01 16:00:00", "2025-03-02 00:00:00"),
    ]


@pytest.mark.parametrize(
    "bad_page", [OSError("timed out"), '[{"order_id"', '{"error": "busy"}', "[]"]
)
def test_bad_page_fails_its_window_and_next_run_retries_only_that_window(
    spark, warehouse, bad_page
):
    first_day = "2025-03-01 00:00:00"
    second_day = "2025-03-02 00:00:00"
    windows_df = build_time_windows(spark, THREE_DAYS)
    with pytest.raises(ServiceError, match=first_day):
        backfills.extract_deliveries(
            warehouse,
            make_fake_service(DELIVERIES, {(first_day, 10): bad_page}),
            windows_df,
        )
    assert rows(backfills.read_extracted_feed(warehouse), "order_id") == [("o25",)]

    backfills.extract_deliveries(
        warehouse,
        make_fake_service(DELIVERIES, {(second_day, 0): OSError("read again")}),
        windows_df,
    )
    summary = rows(
        backfills.summarize_extract(warehouse),
        "window_from",
        "records",
        "pages",
        "deliveries",
        "tip_total",
    )
    assert summary == [
        (first_day, 25, 3, 25, Decimal("2.50")),
        (second_day, 1, 1, 1, Decimal("0.10")),
    ]
    assert (
        staging.run_load(
            warehouse, staging.DELIVERIES, backfills.read_extracted_feed(warehouse)
        ).rows_written
        == 26
    )


def test_incomplete_snapshot_stages_nothing_and_does_not_block_deliveries(warehouse):
    with pytest.raises(ServiceError, match="timed out"):
        polling.poll_courier_service(
            warehouse,
            make_fake_service(DELIVERIES, {(None, 20): OSError("timed out")}),
            BASE_TS,
        )
    assert [
        warehouse.read(spec).count()
        for spec in (tables.STG_COURIERS, tables.STG_DELIVERIES)
    ] == [0, 25]
    polling.poll_courier_service(warehouse, make_fake_service(DELIVERIES), BASE_TS)
    assert rows(warehouse.read(tables.STG_COURIERS), "id", "name") == [
        tuple(courier.values()) for courier in COURIERS
    ]


def test_polls_catch_up_on_missed_and_failed_days_and_on_late_ratings(spark, warehouse):
    def poll(now, deliveries, failures=()):
        run, _ = polling.poll_deliveries(
            warehouse, make_fake_service(deliveries, failures), Scratch(spark), at(now)
        )
        return run.rows_read, run.rows_written

    invalid_record = DELIVERIES[0] | {"order_id": None}
    assert poll("2025-03-01 23:00", [invalid_record, *DELIVERIES]) == (26, 25)
    with pytest.raises(ServiceError, match="timed out"):
        poll(
            "2025-03-02 23:00",
            DELIVERIES,
            {("2025-03-01 00:00:00", 10): OSError("timed out")},
        )
    assert poll("2025-03-03 23:00", [invalid_record, *DELIVERIES]) == (27, 1)
    assert poll("2025-04-06 23:00", [DELIVERIES[0] | {"rate": 1}, *DELIVERIES[1:]]) == (
        26,
        1,
    )
    changed_df = warehouse.table(tables.STG_DELIVERIES).written_since(1)
    assert rows(changed_df, "order_id", "rate") == [("o0", 1), ("o25", 5)]
    assert warehouse.read(staging.DELIVERIES.quarantine).count() == 1


def make_deliveries(timestamps):
    return [
        DELIVERIES[0] | {"order_id": f"o{n}", "delivery_ts": str(ts)}
        for n, ts in enumerate(sorted(timestamps))
    ]


def test_long_and_dense_windows_are_bisected_and_empty_years_are_skipped():
    burst_timestamps = [BASE_TS + timedelta(seconds=n / 2) for n in range(200)]
    tied_timestamps = [BASE_TS - timedelta(days=1)] * 50
    deliveries = make_deliveries(
        [
            at("0001-01-01"),
            *(BASE_TS - timedelta(days=30 * n) for n in range(25)),
            *burst_timestamps,
            *tied_timestamps,
        ]
    )
    windows = replace(make_fake_service(deliveries), window_pages=2).delivery_windows(
        "", "2026-01-01 00:00:00"
    )
    sizes = [
        sum(start <= record["delivery_ts"] < end for record in deliveries)
        for start, end in windows
    ]
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(windows))
    assert sum(sizes) == len(deliveries) and 35 < len(windows) < 80
    assert [window for window, size in zip(windows, sizes) if size > 20] == [
        (str(tied_timestamps[0]), "2025-02-28 12:00:01")
    ]


def test_initial_two_year_poll_is_split_into_windows_and_resumes_at_failed_page(
    spark, warehouse
):
    def poll(failures=()):
        return polling.poll_deliveries(
            warehouse,
            make_fake_service(deliveries, failures),
            Scratch(spark),
            BASE_TS,
            timedelta(),
        ).run

    deliveries = make_deliveries(BASE_TS - timedelta(days=30 * n) for n in range(1, 25))
    assert (
        rows(
            make_fake_service(deliveries)
            .deliveries_between(None, BASE_TS, Scratch(spark))
            .outcomes,
            "pages",
        )
        == [(1,)] * 24
    )
    with pytest.raises(ServiceError, match="from 2024-12-01 00:00:00 on"):
        poll({("2024-12-01 00:00:00", 0): OSError("timed out")})
    assert warehouse.read(tables.STG_DELIVERIES).count() == 21
    assert ((run := poll()).rows_read, run.rows_written) == (4, 3)


def test_executors_can_fetch_pages_without_this_package(tmp_path):
    task = CourierService(http_transport("https://couriers.example", {}))._page_reader(
        "couriers", {}
    )
    script = "import pickle, sys; sys.modules['tiffin'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task),
        cwd=tmp_path,
        check=True,
    )


def test_http_retries_transient_errors_but_not_forbidden(monkeypatch):
    statuses, requests = [503, 429, 200, 403], []

    def urlopen(request, timeout):
        requests.append((request.full_url, request.headers))
        if (status := statuses.pop(0)) != 200:
            raise urllib.error.HTTPError(request.full_url, status, "", None, None)
        return io.BytesIO(b"[]")

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    monkeypatch.setattr(courier_service.time, "sleep", lambda _: None)
    get = http_transport("https://couriers.example/", {"Authorization": "made-up"})
    assert get("deliveries", {"from": "2025-03-01 00:00:00"}) == "[]"
    url = "https://couriers.example/deliveries?from=2025-03-01+00%3A00%3A00"
    assert requests == [(url, {"Authorization": "made-up"})] * 3
    with pytest.raises(urllib.error.HTTPError):
        get("deliveries", {})


def test_saved_cursors_fall_back_to_their_defaults(spark):
    cases = {
        '{"last_loaded_id": 0}': (-1, 0),
        '{"last_loaded_id": "7"}': (-1, -1),
        '{"last_loaded_ts": "2025-01-02T03:04:05.1234567"}': (
            BASE_TS,
            at("2025-01-02 03:04:05.123456"),
        ),
        '{"last_loaded_ts": "2025-01-02"}': (BASE_TS, BASE_TS),
        '{"last_loaded_ts": ': (BASE_TS, BASE_TS),
    }
    cursors_df = create_df(
        spark, SCHEMAS["load_cursors"], [(text, text) for text in cases]
    )
    defaults = {text: default for text, (default, _) in cases.items()} | {
        "never saved": 5
    }
    assert read_cursors(cursors_df, defaults) == {
        text: cursor for text, (_, cursor) in cases.items()
    } | {"never saved": 5}
