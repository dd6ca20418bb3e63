"""Table partitioning and file layout, chosen to reduce write amplification and the data scanned by lookups.

Rows with a date are partitioned by that date, and all other rows by key hash range. Files are sorted within
each partition. They include Parquet Bloom filters unless the table is partitioned for
bulk loads.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum

from tiffin.functions.times import Period

_RANGE_PREFIX = "keys-"
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "200000"}


class PartitionBy(IntEnum):
    """Date partition granularity. Each value is the length of the date prefix used as the partition name."""

    MONTH = len("yyyy-MM")
    DAY = len("yyyy-MM-dd")


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme. Smaller partitions make incremental loads cheaper, but the initial load writes more files."""

    dates: PartitionBy = PartitionBy.DAY
    key_ranges: int = 64

    def __post_init__(self) -> None:
        if self.key_ranges < 1:
            raise ValueError(
                f"a table needs at least one key range, got {self.key_ranges}"
            )

    @property
    def is_coarse(self) -> bool:
        """Whether there are few enough partitions that each task can write to all of them and a large batch touches most."""
        return self.dates == PartitionBy.MONTH and self.key_ranges == 1

    def file_options(self, lookup_columns: Iterable[str]) -> dict[str, str]:
        """Return Parquet writer options. Bulk loads omit Bloom filters, as they have too many keys for an IN filter."""
        return (
            dict(_SMALL_ROW_GROUP_OPTIONS)
            if self.is_coarse
            else build_data_skipping_options(lookup_columns)
        )

    def date_name(self, time_expr: str) -> str:
        """Return a SQL expression for the partition name of a date or timestamp. Null input yields null."""
        return f"left(string(date({time_expr})), {int(self.dates)})"

    def range_name(self, key_expr: str) -> str:
        """Return a SQL expression for the hash range partition name of a row with no date."""
        return f"concat('{_RANGE_PREFIX}', shiftright(shiftrightunsigned(xxhash64({key_expr}), 32) * {self.key_ranges}, 32))"

    def agrees_on(self, partition: str, other: Partitioning) -> bool:
        """Return whether ``partition`` contains the same rows under both partitioning schemes."""
        return (
            self.key_ranges == other.key_ranges
            if is_key_range(partition)
            else self.dates == other.dates
        )

    def overlaps(self, partition: str, period: Period) -> bool:
        return (
            period.first.isoformat()[: self.dates]
            <= partition
            <= period.last.isoformat()[: self.dates]
        )


INCREMENTAL_PARTITIONING = Partitioning()
BULK_LOAD_PARTITIONING = Partitioning(PartitionBy.MONTH, key_ranges=1)


def is_key_range(partition: str) -> bool:
    return partition.startswith(_RANGE_PREFIX)


def build_data_skipping_options(columns: Iterable[str]) -> dict[str, str]:
    """Build Parquet writer options that let IN filters on ``columns`` skip nearly all non-matching row groups.

    A lookup tests up to a few thousand values per Bloom filter, so the false positive rate must be very low. This
    costs five bytes per value. Row groups are capped to fit the largest filter (1 MB); smaller ones get smaller filters.
    Pages are also kept small, since filters on the sort column can skip pages within a row group.
    """
    bloom_options = {"enabled": "true", "fpp": "0.000001", "candidates.number": "9"}
    return {
        **{
            f"parquet.bloom.filter.{name}#{column}": value
            for column in columns
            for name, value in bloom_options.items()
        },
        "parquet.bloom.filter.adaptive.enabled": "true",
        **_SMALL_ROW_GROUP_OPTIONS,
        "parquet.page.row.count.limit": "1000",
    }
