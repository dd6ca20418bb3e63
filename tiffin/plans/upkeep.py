"""Table maintenance: repartition stored tables as they grow.

An incremental load rewrites every partition that contains a changed row. New date partitions are added over time,
but key-range partitions only get larger, so updating a user or product would cost more every month. Doubling the
number of ranges when they exceed a target size keeps that cost stable, and rewrites a table only when it doubles.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from tiffin.operators.keys import id_registry_spec
from tiffin.plans import tables
from tiffin.storage.layout import PartitionBy, Partitioning
from tiffin.storage.table import TableSpec
from tiffin.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

ROWS_PER_RANGE = 100_000


@dataclass(frozen=True)
class RepartitionResult:
    """A table's new partitioning and the number of rows rewritten."""

    table: str
    partition_by: str
    key_ranges: int
    rows_rewritten: int


def list_layer_tables() -> list[TableSpec]:
    """Return the table specs of all layers, including their surrogate id registries."""
    specs = [spec for spec in vars(tables).values() if isinstance(spec, TableSpec)]
    return specs + [
        id_registry_spec(spec)
        for spec in specs
        if "id" in spec.layout.names and "id" not in spec.key
    ]


def repartition_tables(
    warehouse: Warehouse,
    specs: Sequence[TableSpec] | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
    dates: PartitionBy | None = None,
) -> list[RepartitionResult]:
    """Double each table's key range count until the ranges average at most ``rows_per_range`` rows.

    If given, ``dates`` sets the date partition granularity. Ranges are never merged, and tables that need no
    change or were never written are skipped. Each table is rewritten atomically, so an interrupted run is
    safe to retry. Must not run concurrently with a load.
    """
    if rows_per_range < 1:
        raise ValueError(f"a key range must have room for a row, got {rows_per_range}")
    results = []
    for table in map(warehouse.table, list_layer_tables() if specs is None else specs):
        if not table.last_load:
            continue
        current = table.partitioning
        undated_count = table.count_undated()
        num_ranges = current.key_ranges
        while num_ranges * rows_per_range < undated_count:
            num_ranges *= 2
        target = Partitioning(PartitionBy(dates or current.dates), num_ranges)
        if target != current:
            name = f"{table.spec.layer}/{table.spec.name}"
            results.append(
                RepartitionResult(
                    name,
                    target.dates.name.lower(),
                    num_ranges,
                    table.repartition(target),
                )
            )
            log.info("%s", results[-1])
    return results
