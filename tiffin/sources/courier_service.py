"""Client for the courier service's paginated API. Executors fetch the pages, and Spark parses them."""

from __future__ import annotations

import itertools
import math
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.documents import amount, integer, parse_documents
from tiffin.functions.times import Period, format_time, parse_time, time_literal
from tiffin.operators.joins import lookup_join
from tiffin.sources.paging import (
    PagedEndpoint,
    PageStream,
    Transport,
    Window,
    create_paged_source,
    format_service_time,
    utc_now,
)
from tiffin.storage.scratch import Scratch

WINDOW_COLUMNS = ["window_from", "window_to"]
POLLED_AT = "polled_at"
# Query parameters that set the sort order of the deliveries endpoint. The names are defined by the API.
_DELIVERY_SORT_PARAMS = {"sort_field": "date", "sort_direction": "asc"}
_COURIER_FIELDS = "_id: string, name: string"
_DELIVERY_FIELDS = """order_id: string, delivery_id: string, courier_id: string, delivery_ts: string,
    rate: variant, tip_sum: variant"""


class ServiceError(Exception):
    """Raised when the service does not return all of the requested data."""


def http_transport(
    base_url: str,
    headers: Mapping[str, str],
    timeout: float = 60,
    max_attempts: int = 4,
) -> Transport:
    """Create an HTTP GET transport that retries network errors, 429s and 5xx responses with exponential backoff."""

    def get(endpoint: str, params: Mapping[str, str | int]) -> str:
        url = f"{base_url.rstrip('/')}/{endpoint}?{urllib.parse.urlencode(params)}"
        request = urllib.request.Request(url, headers=dict(headers))
        for attempt in itertools.count(1):
            try:
                with urllib.request.urlopen(request, timeout=timeout) as response:
                    return response.read().decode()
            except OSError as error:
                is_non_retryable = (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code < 500
                    and error.code != 429
                )
                if is_non_retryable or attempt == max_attempts:
                    raise
                time.sleep(2 ** (attempt - 1))

    return get


def build_time_windows(
    spark: SparkSession, period: Period, window_size: timedelta = timedelta(days=1)
) -> DataFrame:
    """Split ``period`` into ``[window_from, window_to)`` windows, with bounds in the API's timestamp format."""
    start = time_literal(period.first) + F.lit(window_size) * F.col("id")
    end = F.least(start + F.lit(window_size), period.end)
    window_ids_df = spark.range(math.ceil(period.length / window_size))
    return window_ids_df.select(format_time(start), format_time(end)).toDF(
        *WINDOW_COLUMNS
    )


@dataclass(frozen=True)
class FetchResult:
    """The ``records`` from fully fetched windows, plus one status row per window in ``outcomes``.

    Each outcome has the number of non-empty ``pages`` and, if the window is incomplete, an ``error``.
    """

    records: DataFrame
    outcomes: DataFrame

    def first_failure(self) -> Row | None:
        """Return the outcome of the earliest failed window, or ``None`` if all succeeded."""
        return self.outcomes.where("error IS NOT NULL").orderBy(*WINDOW_COLUMNS).first()

    def all_records(self) -> DataFrame:
        """Return the records, raising :class:`ServiceError` if any window failed."""
        if failure := self.first_failure():
            raise ServiceError(f"the service's answer is incomplete: {failure.error}")
        return self.records


@dataclass(frozen=True)
class CourierService:
    """Courier API client with pagination and concurrency settings.

    Time ranges are split into windows of at most ``window_pages`` pages. Each window's pages are distributed
    across ``readers_per_window`` readers, so even an unsplittable window is fetched in parallel.
    ``connections`` limits the number of concurrent requests.
    """

    transport: Transport
    page_size: int = 100
    readers_per_window: int = 4
    connections: int = 16
    window_pages: int = 40

    def delivery_windows(self, start: str, end: str) -> list[Window]:
        """Return sorted, size-limited windows covering deliveries in ``[start, end)``. An empty ``start`` is unbounded."""
        return self._listing("deliveries", _DELIVERY_SORT_PARAMS).split((start, end))

    def deliveries_between(
        self, start: datetime | None, end: datetime, scratch: Scratch
    ) -> FetchResult:
        """Fetch :meth:`deliveries` from an optional ``start`` up to ``end``, using ``end`` as ``fetched_at``."""
        windows = self.delivery_windows(
            format_service_time(start) if start else "", format_service_time(end)
        )
        bounds = {
            name: pa.array([window[index] for window in windows], pa.string())
            for index, name in enumerate(WINDOW_COLUMNS)
        }
        return self.deliveries(
            scratch.spark.createDataFrame(pa.table(bounds)), scratch, end
        )

    def delivery_stream(
        self,
        spark: SparkSession,
        look_back: timedelta = timedelta(),
        until: str | None = None,
    ) -> DataFrame:
        """Stream deliveries with the ``delivery_feed`` schema plus each micro-batch's ``polled_at`` timestamp.

        A micro-batch starts ``look_back`` before the previous one ended and reads up to ``until`` (default: now).
        Its end time is the default for records with no ``fetched_at``. Any failed page fails the micro-batch.
        """
        page_stream = PageStream(
            self._listing("deliveries", _DELIVERY_SORT_PARAMS), look_back, until
        )
        spark.dataSource.register(
            source := create_paged_source(f"deliveries_{uuid.uuid4().hex}", page_stream)
        )
        parsed_df = _parse_pages(
            spark.readStream.format(source.name()).load(),
            f"{_DELIVERY_FIELDS}, fetched_at: string",
        )
        records_df = _cast_delivery_fields(
            parsed_df.selectExpr(
                "inline(document.records)", f"CAST({POLLED_AT} AS timestamp_ntz)"
            )
        )
        return records_df.withColumn(
            "fetched_at",
            F.coalesce(parse_time(F.col("fetched_at"), fraction=True), POLLED_AT),
        )

    def couriers(
        self, scratch: Scratch, as_of_df: DataFrame | None = None
    ) -> FetchResult:
        """Fetch full ``courier_feed`` snapshots: one per ``fetched_at`` in ``as_of_df``, or the current one by default."""
        times_df = (
            scratch.spark.sql("SELECT CAST(NULL AS timestamp_ntz) AS fetched_at")
            if as_of_df is None
            else as_of_df
        )
        windows_df = times_df.selectExpr(
            "'' AS window_from", "coalesce(string(fetched_at), '') AS window_to"
        ).distinct()
        result = self._fetch("couriers", {}, _COURIER_FIELDS, windows_df, scratch)
        fetched_at = F.coalesce(
            F.col("window_to").try_cast("timestamp_ntz"), time_literal(utc_now())
        )
        return FetchResult(
            result.records.select("record.*", fetched_at.alias("fetched_at")),
            result.outcomes,
        )

    def deliveries(
        self, windows_df: DataFrame, scratch: Scratch, now: datetime | None = None
    ) -> FetchResult:
        """Fetch each window's deliveries with the ``delivery_feed`` schema plus the window bounds and ``record_no``."""
        result = self._fetch(
            "deliveries", _DELIVERY_SORT_PARAMS, _DELIVERY_FIELDS, windows_df, scratch
        )
        records_df = _cast_delivery_fields(
            result.records.select(*WINDOW_COLUMNS, "record_no", "record.*")
        )
        return FetchResult(
            records_df.withColumn("fetched_at", time_literal(now or utc_now())),
            result.outcomes,
        )

    def _fetch(
        self,
        endpoint: str,
        params: Mapping[str, str],
        fields: str,
        windows_df: DataFrame,
        scratch: Scratch,
    ) -> FetchResult:
        readers_df = windows_df.selectExpr(
            *WINDOW_COLUMNS,
            f"explode(sequence(0, {self.readers_per_window - 1})) AS reader",
        )
        # Each task requests its windows in order to benefit from server-side caching.
        responses_df = (
            readers_df.repartition(self.connections)
            .sortWithinPartitions(*WINDOW_COLUMNS)
            .mapInPandas(
                self._page_reader(endpoint, params),
                "window_from string, window_to string, offset bigint, body string, error string",
            )
        )
        # Materialize the pages so downstream actions do not call the API again.
        pages_df = scratch.keep(
            _parse_pages(responses_df, fields).selectExpr(
                *WINDOW_COLUMNS,
                "offset",
                "document.records",
                "coalesce(error, IF(document.records IS NULL, 'a page is no JSON array', NULL)) AS error",
            )
        )
        outcomes_df, metrics = scratch.keep_and_measure(
            _compute_window_outcomes(pages_df), F.count("error").alias("failed")
        )
        complete_df = (
            lookup_join(
                pages_df,
                outcomes_df.where("error IS NOT NULL"),
                WINDOW_COLUMNS,
                "left_anti",
            )
            if metrics["failed"]
            else pages_df
        )
        records_df = complete_df.selectExpr(
            "*", "posexplode(records) AS (position, record)"
        )
        return FetchResult(
            records_df.selectExpr(
                *WINDOW_COLUMNS, "offset + position AS record_no", "record"
            ),
            outcomes_df,
        )

    def _listing(self, endpoint: str, params: Mapping[str, str]) -> PagedEndpoint:
        paging_settings = (
            self.page_size,
            self.readers_per_window,
            self.connections,
            self.window_pages,
        )
        return PagedEndpoint(self.transport, endpoint, params, *paging_settings)

    def _page_reader(
        self, endpoint: str, params: Mapping[str, str]
    ) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Build a ``mapInPandas`` function that fetches every n-th page of each window until one is empty or fails."""
        paged_endpoint = self._listing(endpoint, params)

        def fetch_window_pages(
            window_from: str, window_to: str, reader_index: int
        ) -> Iterator[tuple]:
            for page in paged_endpoint.pages((window_from, window_to), reader_index):
                yield window_from, window_to, page.offset, page.body, page.error

        def read_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pages = (
                page
                for batch in batches
                for row in batch.itertuples(index=False)
                for page in fetch_window_pages(*row)
            )
            while chunk := list(itertools.islice(pages, 100)):
                yield pd.DataFrame(
                    chunk, columns=[*WINDOW_COLUMNS, "offset", "body", "error"]
                )

        return read_partition


def _parse_pages(pages_df: DataFrame, fields: str) -> DataFrame:
    wrapped_df = pages_df.withColumn(
        "body", F.concat(F.lit('{"records":'), "body", F.lit("}"))
    )
    return parse_documents(wrapped_df, "body", f"records: array<struct<{fields}>>")


def _cast_delivery_fields(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.withColumns(
        {"rate": integer(F.col("rate")), "tip_sum": amount(F.col("tip_sum"))}
    )


def _compute_window_outcomes(pages_df: DataFrame) -> DataFrame:
    """Compute each window's page count and error. Offset gaps, e.g. from a short or empty non-final page, are errors."""
    has_gap = "sum(size(records)) != max(offset + size(records)) FILTER (WHERE size(records) > 0)"
    return pages_df.groupBy(WINDOW_COLUMNS).agg(
        F.expr("count_if(size(records) > 0) AS pages"),
        F.expr(
            f"coalesce(min(error), IF({has_gap}, 'the pages do not fit together', NULL)) AS error"
        ),
    )
