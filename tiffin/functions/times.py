"""Date and time helpers. All timestamps are ``timestamp_ntz`` and independent of the session time zone."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# End-of-validity timestamp for current dimension rows.
OPEN_END_TS = datetime(2099, 12, 31)

# yyyy-MM-dd HH:mm:ss. Spark's cast accepts many other formats, so the format is validated first.
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION_PATTERN = r"(\.[0-9]{1,6})?"


def time_literal(value: date | datetime) -> Column:
    """Convert a Python date or datetime to a ``timestamp_ntz`` literal. Dates map to midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def parse_time(text: Column, fraction: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, returning null if invalid. ``fraction`` allows up to six fractional digits."""
    pattern = _TIMESTAMP_PATTERN + (_FRACTION_PATTERN if fraction else "") + r"\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def format_time(timestamp: Column, fraction: bool = False) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, with exactly six fractional digits if ``fraction`` is set."""
    parts = F.split(timestamp.cast("string"), r"\.")
    if not fraction:
        return F.get(parts, 0)
    microseconds = F.rpad(F.coalesce(F.get(parts, 1), F.lit("")), 6, "0")
    return F.concat(F.get(parts, 0), F.lit("."), microseconds)


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Return the year, month, day of month, date and ``HH:mm:ss`` time, keyed by column name."""
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day": F.dayofmonth(timestamp),
        "date": F.to_date(timestamp),
        "time": F.substring_index(format_time(timestamp), " ", -1),
    }


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("interval second").cast("bigint")


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval``, measured from midnight of the same day."""
    midnight = F.to_date(timestamp).cast("timestamp_ntz")
    bucket_index = F.floor(
        seconds_between(midnight, timestamp) / interval.total_seconds()
    )
    return midnight + F.lit(interval) * bucket_index


@dataclass(frozen=True)
class Period:
    """A date range from ``first`` through ``last``. The inclusive end avoids date overflow in year 9999."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period must end after it starts, got {self.first} to {self.last}"
            )

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @property
    def is_whole_months(self) -> bool:
        return (
            self.first.day == 1
            and self.last == Period.month(self.last.year, self.last.month).last
        )

    @property
    def length(self) -> timedelta:
        return self.last - self.first + timedelta(days=1)

    @property
    def end(self) -> Column:
        """The exclusive end (midnight after the last day), computed in Spark because it can overflow in Python."""
        return time_literal(self.last) + F.lit(timedelta(days=1))

    def contains(self, timestamp: Column) -> Column:
        """Check whether a date or timestamp falls within the period."""
        return (timestamp >= time_literal(self.first)) & (timestamp < self.end)


def in_any_period(periods: Iterable[Period], timestamp: Column) -> Column:
    """Check whether a date or timestamp falls within any of the periods."""
    return reduce(
        lambda acc, period: acc | period.contains(timestamp), periods, F.lit(False)
    )
