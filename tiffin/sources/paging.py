"""API pagination by time window, offset and limit, for batch and streaming reads."""

from __future__ import annotations

import itertools
import json
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes an endpoint and query parameters, and returns the response body or raises. Must be thread-safe.
Transport = Callable[[str, Mapping[str, str | int]], str]
# Inclusive start and exclusive end in the API's timestamp format. An empty string means unbounded.
Window = tuple[str, str]

# Placeholder start for computing the midpoint of a window with no lower bound. The first half stays unbounded.
_NOMINAL_START = datetime(1970, 1, 1)
_SECOND = timedelta(seconds=1)


class Page(NamedTuple):
    """A single API response: either its ``body`` and number of ``records``, or an ``error``."""

    offset: int
    body: str | None
    records: int
    error: str | None


@dataclass(frozen=True)
class PagedEndpoint:
    """A paginated API endpoint. Each window's pages are distributed round-robin across ``readers``."""

    transport: Transport
    endpoint: str
    parameters: Mapping[str, str]
    page_size: int
    readers: int
    connections: int
    window_pages: int

    def pages(self, window: Window, reader_index: int) -> Iterator[Page]:
        """Yield the pages of ``window`` assigned to one reader, stopping after the first empty or failed page."""
        for offset in itertools.count(
            reader_index * self.page_size, self.readers * self.page_size
        ):
            yield (page := self.ask(window, offset, self.page_size))
            if not page.records:
                return

    def ask(self, window: Window, offset: int, limit: int) -> Page:
        bounds = {
            name: bound
            for name, bound in zip(("from", "to"), window, strict=True)
            if bound
        }
        try:
            body = self.transport(
                self.endpoint,
                {**self.parameters, **bounds, "offset": offset, "limit": limit},
            )
            if not isinstance(records := json.loads(body), list):
                raise ValueError("a page is no JSON array")
        except (OSError, ValueError) as error:
            return Page(offset, None, 0, f"offset {offset}: {error}")
        return Page(offset, body, len(records), None)

    def split(self, window: Window) -> list[Window]:
        """Bisect a window into sorted subwindows, each within one day and at most ``window_pages`` pages long.

        Each step probes the API with single-record requests: empty windows are dropped, and windows that span
        multiple days or exceed the page limit are bisected. A one-second window is never split. Probed records
        are discarded, so only the window bounds are collected.
        """
        subwindows = []
        pending = [window] if window[0] < window[1] else []
        with ThreadPoolExecutor(self.connections) as pool:
            while pending:
                results = list(pool.map(self._halved_if_need_be, pending))
                subwindows += [parts[0] for parts in results if len(parts) == 1]
                pending = [
                    half for parts in results if len(parts) == 2 for half in parts
                ]
        return sorted(subwindows)

    def _halved_if_need_be(self, window: Window) -> list[Window]:
        """Drop, keep or bisect a window. If a probe fails, keep the window so the read can succeed or report the error."""
        start, end = window
        first_ts = datetime.fromisoformat(start) if start else _NOMINAL_START
        last_ts = datetime.fromisoformat(end) - _SECOND
        probe = self.ask(window, 0, 1)
        day_diff = (last_ts.date() - first_ts.date()).days
        if not probe.records:
            return [window] if probe.error else []
        if last_ts <= first_ts or not (
            day_diff or self.ask(window, self.window_pages * self.page_size, 1).records
        ):
            return [window]
        if day_diff:
            midpoint = datetime.combine(
                last_ts.date() - timedelta(days=day_diff // 2), datetime.min.time()
            )
        else:
            midpoint = first_ts + (last_ts - first_ts + _SECOND) // 2
        return [
            (start, format_service_time(midpoint)),
            (format_service_time(midpoint), end),
        ]


@dataclass(frozen=True)
class PageStream(DataSourceStreamReader):
    """Stream reader for a paginated endpoint. The stream offset is the timestamp up to which data has been read.

    Each micro-batch starts ``look_back`` before the previous offset and ends at ``until``, or the current time if unset.
    """

    listing: PagedEndpoint
    look_back: timedelta
    until: str | None

    def initialOffset(self) -> dict:
        return {"until": ""}

    def latestOffset(self) -> dict:
        return {"until": self.until or format_service_time(utc_now())}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        since = start["until"] and format_service_time(
            subtract_clamped(datetime.fromisoformat(start["until"]), self.look_back)
        )
        assignments = list(
            itertools.product(
                range(self.listing.readers), self.listing.split((since, end["until"]))
            )
        )
        num_tasks = max(min(self.listing.connections, len(assignments)), 1)
        # Assign adjacent windows to the same task to benefit from server-side caching.
        slice_bounds = itertools.pairwise(
            len(assignments) * index // num_tasks for index in range(num_tasks + 1)
        )
        return [
            InputPartition((end["until"], assignments[lower:upper]))
            for lower, upper in slice_bounds
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        polled_at, assignments = partition.value
        bodies = (
            body
            for reader_index, window in assignments
            for body in self._bodies(window, reader_index)
        )
        while chunk := list(itertools.islice(bodies, 100)):
            yield pa.record_batch(
                {"body": chunk, "polled_at": [polled_at] * len(chunk)}
            )

    def _bodies(self, window: Window, reader_index: int) -> Iterator[str]:
        """Yield response bodies, failing the micro-batch if a request fails or a non-final page is short."""
        for page in self.listing.pages(window, reader_index):
            is_short = not page.error and page.records < self.listing.page_size
            page_to_check = (
                self.listing.ask(window, page.offset + self.listing.page_size, 1)
                if is_short
                else page
            )
            if page_to_check.error or (is_short and page_to_check.records):
                raise OSError(
                    f"the window {window} is incomplete: {page_to_check.error or 'the pages do not fit together'}"
                )
            yield page.body
            if is_short:
                return


class PagedSource(DataSource):
    """Base class for the data sources built by :func:`create_paged_source`."""

    stream: PageStream

    def schema(self) -> str:
        return "body string, polled_at string"

    def streamReader(self, schema: object) -> PageStream:
        return self.stream


def create_paged_source(name: str, stream: PageStream) -> type[DataSource]:
    """Create a data source bound to ``stream``. Passing it as an option would leak credentials into Spark's logs."""
    return type(name, (PagedSource,), {"stream": stream, "__module__": __name__})


def format_service_time(timestamp: datetime) -> str:
    """Format a timestamp for the API, truncated to whole seconds."""
    return timestamp.isoformat(" ", "seconds")


def subtract_clamped(timestamp: datetime, delta: timedelta) -> datetime:
    return timestamp - min(delta, timestamp - datetime.min)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
