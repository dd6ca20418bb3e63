"""Incremental loading for tables in the detail layer.

A load's cursor holds the last processed load number of each input table. Each run finds the keys
affected by later changes, recomputes only those, and commits the cursor last. Recomputation is
idempotent, so an interruption at any point costs only the repeated work.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame

from tiffin.operators.joins import apply_bloom_filter
from tiffin.operators.keys import with_surrogate_ids
from tiffin.operators.merge import DELETED, FIRST_LOAD
from tiffin.operators.quality import OnError, fail_on_any
from tiffin.session import run_concurrently
from tiffin.storage.scratch import Scratch
from tiffin.storage.table import Table, TableSpec, WriteCounts
from tiffin.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Increment:
    """Read access to the warehouse for one run of a load, relative to its cursor."""

    warehouse: Warehouse
    cursor: Mapping[str, int]
    scratch: Scratch

    @property
    def is_first(self) -> bool:
        return not self.cursor

    def has_changed(self, spec: TableSpec) -> bool:
        return self.warehouse.table(spec).last_load > self.cursor.get(spec.name, 0)

    def needed(self, spec: TableSpec, keys: DataFrame, exact: bool = True) -> DataFrame:
        """Return the rows matching ``keys``, avoiding a full scan for small increments. The first run reads all rows.

        If ``exact`` is false, the result may also include other keys, each with all its rows.
        """
        return (
            self.warehouse.read(spec)
            if self.is_first
            else self.warehouse.table(spec).rows_for(keys, exact)
        )

    def all_needed(
        self, *lookups: tuple[TableSpec, DataFrame], exact: bool = True
    ) -> list[DataFrame]:
        """Run :meth:`needed` concurrently for several ``(spec, keys)`` pairs."""
        return run_concurrently(
            self.warehouse.spark,
            *(partial(self.needed, *lookup, exact) for lookup in lookups),
        )

    def keep_needed(
        self, spec: TableSpec, keys: DataFrame, exact: bool = True
    ) -> DataFrame:
        """Return the result of :meth:`needed`, materialized for reuse except on the first run."""
        df = self.needed(spec, keys, exact)
        return df if self.is_first else self.scratch.keep(df)

    def narrowed(self, spec: TableSpec, keys: DataFrame) -> DataFrame:
        """Prefilter a table for a join with ``keys``, even on the first run. Some false positives may remain."""
        df = self.needed(spec, keys, exact=False)
        return apply_bloom_filter(df, keys) if self.is_first else df

    def new(self, spec: TableSpec) -> DataFrame:
        """Return the rows inserted or updated since the last run."""
        return self.warehouse.table(spec).written_since(self.cursor.get(spec.name, 0))

    def changed(self, spec: TableSpec) -> DataFrame:
        """Return the rows inserted, updated or deleted since the last run, with their audit columns."""
        return self.warehouse.table(spec).changes_since(self.cursor.get(spec.name, 0))

    def went(self, spec: TableSpec) -> DataFrame:
        """Return the keys deleted since the last run."""
        return self.changed(spec).filter(DELETED).select(*spec.key)

    def came_or_went(self, spec: TableSpec) -> DataFrame:
        """Return the keys inserted or deleted since the last run. Updates do not affect child rows."""
        last_processed_load = self.cursor.get(spec.name, 0)
        return (
            self.changed(spec)
            .filter(f"{DELETED} OR {FIRST_LOAD} > {last_processed_load}")
            .select(*spec.key)
        )

    def children(self, *lookups: tuple[TableSpec, DataFrame]) -> list[DataFrame]:
        """For each ``(spec, parent_keys)`` pair, return the table's rows that reference those keys.

        Deleted rows are included, so a restart still finds the rows that an interrupted run deleted.
        """
        tasks = (
            partial(self.warehouse.table(spec).history_for, parent_keys)
            for spec, parent_keys in lookups
        )
        return run_concurrently(self.warehouse.spark, *tasks)


@dataclass(frozen=True)
class Batch:
    """The data that one run writes.

    ``rows`` replace the table's rows for the keys in ``scope``, or are upserted if there is no scope.
    ``further`` holds additional rows to upsert. ``rejected`` replaces the quarantined rows for the keys
    in ``rechecked``, and ``with_texts`` adds their raw payloads from staging.
    """

    rows: DataFrame
    scope: DataFrame | None = None
    rejected: DataFrame | None = None
    rechecked: DataFrame | None = None
    with_texts: Callable[[DataFrame], DataFrame] | None = None
    further: DataFrame | None = None


@dataclass(frozen=True)
class DetailLoad:
    """The incremental load definition for a detail table. The first of its ``inputs`` is the primary source."""

    table: TableSpec
    inputs: tuple[TableSpec, ...]
    batch: Callable[[Increment], Batch]
    quarantine: TableSpec | None = None

    @property
    def name(self) -> str:
        return self.table.name


@dataclass(frozen=True)
class DetailRun:
    """The cursor and row counts for one run of a load."""

    job: str
    cursor: dict[str, int]
    rows_read: int = 0
    rows_written: int = 0
    rows_quarantined: int = 0


def run_load(
    warehouse: Warehouse, load: DetailLoad, on_error: OnError = OnError.QUARANTINE
) -> DetailRun:
    """Incrementally update one table and its quarantine from its inputs."""
    progress = warehouse.progress(load.name)
    finished_runs, last_run = progress.latest()
    cursor = {spec.name: warehouse.table(spec).last_load for spec in load.inputs}
    if cursor == last_run.get("cursor"):
        return DetailRun(load.name, cursor)

    with Scratch(warehouse.spark) as scratch:
        increment = Increment(warehouse, last_run.get("cursor", {}), scratch)
        batch = load.batch(increment)
        if load.quarantine and on_error == OnError.FAIL:
            fail_on_any(batch.rejected, f"{load.name} cannot load a row")
        written, quarantined, rows_read = run_concurrently(
            warehouse.spark,
            lambda: _write_batch(warehouse, load.table, batch, scratch),
            lambda: (
                _quarantine_rejected(warehouse.table(load.quarantine), batch, scratch)
                if load.quarantine
                else WriteCounts()
            ),
            increment.new(load.inputs[0]).count,
        )
    run = DetailRun(
        load.name,
        cursor,
        rows_read,
        written.total,
        quarantined.inserted + quarantined.updated,
    )
    progress.append(asdict(run), after=finished_runs)
    log.info("%s", run)
    return run


def _write_batch(
    warehouse: Warehouse, spec: TableSpec, batch: Batch, scratch: Scratch
) -> WriteCounts:
    table = warehouse.table(spec)
    df = with_surrogate_ids(batch.rows, warehouse, spec, scratch)
    written = (
        table.upsert(df) if batch.scope is None else table.restate(df, batch.scope)
    )
    return (
        written
        if batch.further is None
        else written + _write_batch(warehouse, spec, Batch(batch.further), scratch)
    )


def _quarantine_rejected(
    quarantine: Table, batch: Batch, scratch: Scratch
) -> WriteCounts:
    # Materialize the rejected rows because they are read twice: to prefilter the raw payloads and to join them.
    df = (
        batch.with_texts(scratch.keep(batch.rejected))
        if batch.with_texts
        else batch.rejected
    )
    return quarantine.restate(df, batch.rechecked)
