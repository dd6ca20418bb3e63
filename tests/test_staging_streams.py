"""Test the staging streams, their batch counts and the courier service streaming source. All records are synthetic."""

from datetime import timedelta

import pytest
from tests.support import at, rows
from tests.test_sources import DELIVERIES, make_fake_service
from tiffin import tables
from tiffin.plans import staging
from tiffin.sources.paging import PagedEndpoint, PageStream
from tiffin.streaming.counts import COUNT_COLUMNS, read_batch_counts
from tiffin.streaming.micro_batches import ingest

FIRST_DAY = "2025-03-01 00:00:00"
SECOND_DAY = "2025-03-02 00:00:00"


def test_stream_with_lookback_upserts_late_ratings_and_skips_unchanged_rows(
    spark, warehouse
):
    invalid_record = DELIVERIES[0] | {"order_id": None}
    job = ingest(warehouse, staging.DELIVERIES)
    for until, first_delivery in (
        ("2025-03-01 23:00:00", DELIVERIES[0]),
        ("2025-03-05 00:00:00", DELIVERIES[0] | {"rate": 1}),
    ):
        stream = make_fake_service(
            [invalid_record, first_delivery, *DELIVERIES[1:]]
        ).delivery_stream(spark, timedelta(days=2), until)
        job.watch("unused", 1, delivery_feed=stream).awaitTermination()
    assert rows(read_batch_counts(warehouse), "batch_id", *COUNT_COLUMNS) == [
        (0, 26, 0, 1, 25, 0),
        (1, 27, 0, 1, 1, 1),
    ]
    assert rows(
        warehouse.table(tables.STG_DELIVERIES).written_since(1), "order_id", "rate"
    ) == [("o0", 1), ("o25", 5)]
    assert warehouse.read(staging.DELIVERIES.quarantine).count() == 1


@pytest.mark.parametrize(
    "bad_page",
    [OSError("timed out"), '[{"order_id"', '{"error": "busy"}', "[]", "[{}]"],
)
def test_bad_page_mid_window_fails_its_task(bad_page):
    transport = make_fake_service(DELIVERIES, {(FIRST_DAY, 10): bad_page}).transport
    endpoint = PagedEndpoint(
        transport,
        "deliveries",
        {},
        page_size=10,
        readers=2,
        connections=3,
        window_pages=5,
    )
    stream = PageStream(endpoint, timedelta(), until="2025-04-01 00:00:00")
    partitions = stream.partitions(stream.initialOffset(), stream.latestOffset())
    assert len(partitions) == 3
    with pytest.raises(OSError, match="incomplete"):
        [batch for partition in partitions for batch in stream.read(partition)]
