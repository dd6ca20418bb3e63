"""Upserts into plain Parquet, which has no ``MERGE INTO``.

Writes are copy-on-write: a batch is merged with the stored rows on the table key, the affected partitions are
written to new folders, and a new table pointer is committed that maps each partition to its folder. A read is a
plain scan. Commits are atomic, so readers never see a partial write and a failed job leaves the table unchanged.
Each table must have one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tiffin.functions.times import Period, in_any_period
from tiffin.operators.joins import (
    lookup_join,
    apply_bloom_filter,
    split_by_bloom_filter,
)
from tiffin.operators.merge import (
    AUDIT_SCHEMA,
    CHANGE,
    DELETED,
    LAST_LOAD,
    RESTATED,
    as_inserted,
    conform_to_schema,
    latest_per_key,
    merge,
)
from tiffin.operators.pushdown import MAX_IN_LIST_SIZE, KeyFilter
from tiffin.storage.files import Location, NewFolder, create_parquet_writer
from tiffin.storage.journal import Journal
from tiffin.storage.layout import INCREMENTAL_PARTITIONING, Partitioning, is_key_range
from tiffin.storage.scratch import Scratch

# The stored rows that a batch restates: a predicate on key columns, or values of some key columns.
Scope = Column | DataFrame

_DATA, _JOURNAL = "data", "journal"
_PARTITION = "part"
_FORMER_PARTITION = "_former_part"
# For lookups that can stop early: the number of partitions scanned first, and the growth factor per step.
_FIRST_STEP, _STEP_GROWTH = 2, 8
# A large batch is merged in one pass if the table is coarsely partitioned and at most this many times its row count.
_ONE_PASS_RATIO = 10


@dataclass(frozen=True)
class TableSpec:
    """A table's location, schema, merge rules and physical layout.

    ``key`` columns are never null. ``version`` orders the rows of each key, so that a late-arriving
    older row cannot overwrite a newer one. ``keep`` columns retain their first written value. ``defaults``
    are SQL expressions for columns missing from a batch or from older rows.

    ``dated_by`` is the SQL expression for a row's partition date, whose value may change. Rows with a null date
    are partitioned by the first key column. Files are sorted by ``sorted_by`` and then by key. Lookups are
    optimized for the first key column, ``id`` and the columns in ``sought_by``.
    """

    layer: str
    name: str
    columns: str
    key: tuple[str, ...]
    version: tuple[str, ...] = ()
    keep: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict, hash=False)
    dated_by: str = "NULL"
    sorted_by: tuple[str, ...] = ()
    sought_by: tuple[str, ...] = ()

    @cached_property
    def layout(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def is_dated_by(self, columns: Iterable[str]) -> bool:
        """Return whether the partition date can be derived from ``columns`` alone."""
        return set(re.findall(r"\w+", self.dated_by)) & set(self.layout.names) <= set(
            columns
        )

    def latest(self, versions: DataFrame, *aggregates: Column) -> DataFrame:
        """Deduplicate to the latest row per key, with any ``aggregates`` computed over all of its versions."""
        return latest_per_key(versions, self.key, self.version, aggregates)


@dataclass(frozen=True)
class WriteCounts:
    """The number of rows inserted, updated and deleted by a write."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0

    def __add__(self, other: WriteCounts) -> WriteCounts:
        return WriteCounts(
            self.inserted + other.inserted,
            self.updated + other.updated,
            self.deleted + other.deleted,
        )

    @property
    def total(self) -> int:
        return self.inserted + self.updated + self.deleted


class _Partition(NamedTuple):
    """The load that last changed a partition, and its folder (``None`` if the partition is now empty)."""

    load: int
    folder: str | None


@dataclass(frozen=True)
class _Pointer:
    """A table snapshot: the latest journal record, with its schema extended by any new columns in the spec."""

    number: int
    layout: StructType
    layout_is_saved: bool
    partitioning: Partitioning
    partitions: Mapping[str, _Partition]

    @property
    def load(self) -> int:
        return max(
            (partition.load for partition in self.partitions.values()), default=0
        )


class Table:
    """A Parquet table that reads as empty until first written. ``partitioning`` applies only on creation."""

    def __init__(
        self,
        location: Location,
        spec: TableSpec,
        partitioning: Partitioning = INCREMENTAL_PARTITIONING,
    ) -> None:
        self.spec = spec
        self.spark = location.spark
        self._data = location / _DATA
        self._journal = Journal(location / _JOURNAL)
        self._partitioning = partitioning
        self._whole_scan: dict[int, DataFrame] = {}

    @property
    def last_load(self) -> int:
        """The number of the last load that changed the table; 0 if none has."""
        return self._pointer().load

    @property
    def partitioning(self) -> Partitioning:
        return self._pointer().partitioning

    def count_undated(self) -> int:
        """Count the rows in key-range partitions, including soft-deleted rows."""
        pointer = self._pointer()
        return self._scan(pointer, filter(is_key_range, pointer.partitions)).count()

    def read(self, periods: Sequence[Period] | None = None) -> DataFrame:
        """Return the active rows, optionally only those dated in ``periods``. Later writes do not affect the result."""
        if periods is None:
            return self.written_since(0)
        pointer = self._pointer()
        names = {
            name
            for name in pointer.partitions
            for period in periods
            if pointer.partitioning.overlaps(name, period)
        }
        return _get_active_rows(self._scan(pointer, names)).filter(
            in_any_period(periods, F.expr(self.spec.dated_by))
        )

    def read_newest(self) -> DataFrame:
        """Return the active rows of the latest date partition."""
        pointer = self._pointer()
        dates = [
            name
            for name, partition in pointer.partitions.items()
            if partition.folder and not is_key_range(name)
        ]
        return _get_active_rows(self._scan(pointer, sorted(dates)[-1:]))

    def rows_for(self, keys: DataFrame, exact: bool = True) -> DataFrame:
        """Return the active rows matching ``keys``, which should be cheap to evaluate several times.

        A full key is unique, so its lookup stops at the first match. With ``exact=False``, the result may
        also include all rows of some other keys, if that avoids a shuffle.
        """
        return _get_active_rows(
            self._find(
                self._pointer(),
                keys,
                exact,
                until_found=set(self.spec.key) <= set(keys.columns),
            )
        )

    def history_for(self, keys: DataFrame, exact: bool = True) -> DataFrame:
        """Like :meth:`rows_for`, but include soft-deleted rows and audit columns, and do not assume unique keys."""
        return self._find(self._pointer(), keys, exact)

    def written_since(self, load: int) -> DataFrame:
        """Return the active rows inserted or updated after ``load``."""
        return _get_active_rows(self.changes_since(load))

    def changes_since(self, load: int) -> DataFrame:
        """Return the latest state of each row changed after ``load``, including soft deletes and audit columns."""
        pointer = self._pointer()
        df = self._scan(
            pointer,
            [
                name
                for name, partition in pointer.partitions.items()
                if partition.load > load
            ],
        )
        return df.filter(f"{LAST_LOAD} > {load}") if load else df

    def ensure(self) -> None:
        """Create the table if it does not exist and add any missing declared columns, without rewriting data."""
        pointer = self._pointer()
        if not pointer.layout_is_saved:
            self._publish(pointer)

    def append(self, batch: DataFrame, load: int = 0) -> WriteCounts:
        """Insert rows without looking up their keys, which must be distinct and new."""
        return self._write(batch, None, load, is_new=True)

    def upsert(self, batch: DataFrame, load: int = 0) -> WriteCounts:
        """Insert new keys, and update existing ones unless their stored version is greater.

        The batch must have one row per key. Changed rows are stamped with ``load``, or with the next
        unused load number if that is higher.
        """
        return self._write(batch, None, load)

    def restate(
        self, batch: DataFrame, scope: Scope | None = None, load: int = 0
    ) -> WriteCounts:
        """Replace the rows in ``scope`` (default: all) with ``batch``, soft-deleting those missing from it.

        The batch must have one row per key, and lie within the scope.
        """
        return self._write(batch, F.lit(True) if scope is None else scope, load)

    def repartition(self, partitioning: Partitioning) -> int:
        """Change the partitioning scheme and return the number of rows rewritten.

        Rows keep their load numbers, so downstream incremental jobs see no change.
        """
        pointer = self._pointer()
        if partitioning == pointer.partitioning:
            return 0
        stale = {
            name
            for name in pointer.partitions
            if not pointer.partitioning.agrees_on(name, partitioning)
        }
        retained = {
            name: partition
            for name, partition in pointer.partitions.items()
            if name not in stale
        }
        new_pointer = replace(pointer, partitioning=partitioning, partitions=retained)
        if any(pointer.partitions[name].folder for name in stale):
            return self._save(
                new_pointer,
                self._scan(pointer, stale),
                max(pointer.partitions[name].load for name in stale),
            )
        self._publish(new_pointer)
        return 0

    def _pointer(self) -> _Pointer:
        record_number, record = self._journal.latest()
        if not record:
            return _Pointer(
                record_number, self.spec.layout, False, self._partitioning, {}
            )
        if record.get("dated_by") != self.spec.dated_by:
            raise ValueError(
                f"{self._data.path} is partitioned by another rule and has to be loaded again"
            )
        saved_schema = StructType.fromJson(record["layout"])
        new_fields = [
            self._with_default(column)
            for column in self.spec.layout
            if column.name not in saved_schema.names
        ]
        partitioning = Partitioning(**record["partitioning"])
        partitions = {
            name: _Partition(*partition)
            for name, partition in record["partitions"].items()
        }
        return _Pointer(
            record_number,
            StructType([*saved_schema, *new_fields]),
            not new_fields,
            partitioning,
            partitions,
        )

    def _publish(self, pointer: _Pointer) -> None:
        partition_spec = {
            "dated_by": self.spec.dated_by,
            "partitioning": asdict(pointer.partitioning),
        }
        record = {
            "layout": pointer.layout.jsonValue(),
            **partition_spec,
            "partitions": pointer.partitions,
        }
        self._journal.append(record, after=pointer.number)

    def _with_default(self, column: StructField) -> StructField:
        """Attach metadata to a new column so that Spark fills in its default when reading files that predate it."""
        default = self.spec.defaults.get(column.name)
        return StructField(
            column.name,
            column.dataType,
            True,
            {"EXISTS_DEFAULT": default} if default else {},
        )

    def _places(self, pointer: _Pointer) -> tuple[str, str]:
        """Return SQL expressions for a row's date partition and its fallback key-range partition."""
        key = pointer.layout[self.spec.key[0]]
        typed_key = f"CAST(`{key.name}` AS {key.dataType.simpleString()})"
        return pointer.partitioning.date_name(
            self.spec.dated_by
        ), pointer.partitioning.range_name(typed_key)

    def _partition_name(self, pointer: _Pointer) -> Column:
        return F.expr(f"coalesce({', '.join(self._places(pointer))})")

    def _scan(self, pointer: _Pointer, names: Iterable[str]) -> DataFrame:
        names = sorted(pointer.partitions.keys() & names)
        is_full_scan = len(names) == len(pointer.partitions)
        cached_scan = self._whole_scan.get(pointer.number)
        if is_full_scan and cached_scan is not None:
            return cached_scan
        schema = StructType([*pointer.layout, *AUDIT_SCHEMA])
        folders = (pointer.partitions[n].folder for n in names)
        paths = [(self._data / folder).path for folder in folders if folder]
        if not paths:
            return conform_to_schema(self.spark.range(0), schema).limit(0)
        df = self.spark.read.schema(schema).parquet(*paths)
        if is_full_scan:
            # Reuse the scan: listing every folder is slow, and a run queries the same snapshot many times.
            self._whole_scan = {pointer.number: df}
        return df

    def _find(
        self,
        pointer: _Pointer,
        keys: Scope,
        exact: bool = True,
        until_found: bool = False,
    ) -> DataFrame:
        """Look up the rows matching ``keys``, using partition pruning and predicate pushdown where possible."""
        if not pointer.partitions:
            return self._scan(pointer, [])
        if isinstance(keys, Column):
            return self._scan(pointer, pointer.partitions).filter(keys)
        has_date = self.spec.is_dated_by(keys.columns)
        has_range_key = self.spec.key[0] in keys.columns
        partition_exprs = [
            expr
            for expr, usable in zip(self._places(pointer), (has_date, has_range_key))
            if usable
        ]
        key_filter = KeyFilter.of(keys, partition_exprs)
        unpruned = [
            name
            for name in pointer.partitions
            if not (has_range_key if is_key_range(name) else has_date)
        ]
        if pointer.partitioning.is_coarse and not key_filter.lists_keys:
            return (key_filter.among if exact else key_filter.candidates)(
                self._scan(pointer, key_filter.places.union(unpruned))
            )
        if len(unpruned) > 1 and not key_filter.lists_keys:
            unpruned = (self._first_holders if until_found else self._holders)(
                pointer, unpruned, key_filter
            )
        return key_filter.among(
            self._scan(
                pointer,
                () if key_filter.is_empty else key_filter.places.union(unpruned),
            )
        )

    def _holders(
        self, pointer: _Pointer, names: Iterable[str], key_filter: KeyFilter
    ) -> list[str]:
        """Return the partitions in ``names`` that contain a matching row, reading only key and date columns.

        Predicate pushdown is unavailable with too many keys for an IN list. This avoids reading and joining
        every partition in full.
        """
        return (
            self._locate(pointer, names, key_filter)
            .agg(F.collect_set(_PARTITION))
            .first()[0]
        )

    def _first_holders(
        self, pointer: _Pointer, names: Iterable[str], key_filter: KeyFilter
    ) -> list[str]:
        """Like :meth:`_holders`, but for full keys, scanning the most recently written partitions first.

        Most keys in a batch are recent, so they are matched early and removed from the filter. Once the
        remaining keys fit in an IN list, predicate pushdown applies to all older partitions.
        """
        names = sorted(
            names, key=lambda name: (pointer.partitions[name].load, name), reverse=True
        )
        matched_names, step = [], _FIRST_STEP
        with Scratch(self.spark) as scratch:
            while len(names) > 2 * step and not key_filter.lists_keys:
                matched_keys = self._locate(pointer, names[:step], key_filter)
                matched_keys, metrics = scratch.keep_and_measure(
                    matched_keys, F.collect_set(_PARTITION).alias("holders")
                )
                if metrics["holders"]:
                    matched_names += metrics["holders"]
                    unmatched_keys = key_filter.keys.distinct().join(
                        matched_keys, key_filter.keys.columns, "left_anti"
                    )
                    key_filter = KeyFilter.of(scratch.keep(unmatched_keys))
                names, step = names[step:], step * _STEP_GROWTH
            return (
                matched_names
                if key_filter.is_empty
                else matched_names + self._holders(pointer, names, key_filter)
            )

    def _locate(
        self, pointer: _Pointer, names: Iterable[str], key_filter: KeyFilter
    ) -> DataFrame:
        """Return the matching keys in the given partitions, each with its partition name."""
        partition_col = self._partition_name(pointer).alias(_PARTITION)
        return key_filter.among(
            self._scan(pointer, names).select(*key_filter.keys.columns, partition_col)
        )

    def _write(
        self, batch: DataFrame, scope: Scope | None, load: int, is_new: bool = False
    ) -> WriteCounts:
        pointer, spec = self._pointer(), self.spec
        batch = conform_to_schema(batch, pointer.layout, spec.defaults)
        load = max(load, pointer.load + 1)
        partition_col = self._partition_name(pointer)
        if not pointer.partitions:
            return WriteCounts(
                inserted=self._save(
                    pointer, as_inserted(batch, load).drop(CHANGE), load
                )
            )
        with Scratch(self.spark) as scratch:
            if is_new:
                merged = as_inserted(batch, load).withColumn(
                    _FORMER_PARTITION, F.expr("string(NULL)")
                )
            else:
                batch = scratch.keep(batch) if scope is None else batch
                merge_scope = batch.select(*spec.key) if scope is None else scope
                if self._is_bulk(pointer, merge_scope):
                    batch = (
                        scratch.keep(batch) if isinstance(scope, DataFrame) else batch
                    )
                    return self._rewrite(
                        pointer, self._all_merged(pointer, batch, scope, load), load
                    )
                stored = self._find(pointer, merge_scope)
                stored = stored.withColumns(
                    {
                        RESTATED: F.lit(scope is not None),
                        _FORMER_PARTITION: partition_col,
                    }
                )
                merged = merge(stored, batch, spec.key, load, spec.version, spec.keep)
            changes, metrics = _materialize_changes(
                merged.withColumn(_PARTITION, partition_col), scratch
            )
            old_partitions = metrics.pop("former")
            new_partitions = metrics.pop("present")
            if affected_partitions := {*old_partitions, *new_partitions}:
                unchanged = self._scan(pointer, affected_partitions)
                unchanged = (
                    _exclude_keys(
                        unchanged, changes.select(*spec.key), sum(metrics.values())
                    )
                    if old_partitions
                    else unchanged
                )
                self._save(
                    pointer, changes.unionByName(unchanged), load, affected_partitions
                )
        self.ensure()
        return WriteCounts(**metrics)

    def _is_bulk(self, pointer: _Pointer, scope: Scope) -> bool:
        """Return whether a write covers so much of the table that computing its changes first would save no work."""
        if not pointer.partitioning.is_coarse:
            return False
        stored = self._scan(pointer, pointer.partitions)
        scope_size = (
            stored.filter(scope) if isinstance(scope, Column) else scope
        ).count()
        return (
            scope_size > MAX_IN_LIST_SIZE
            and scope_size * _ONE_PASS_RATIO >= stored.count()
        )

    def _all_merged(
        self, pointer: _Pointer, batch: DataFrame, scope: Scope | None, load: int
    ) -> DataFrame:
        """Return the full table merged with ``batch``. Only rows that may match the other side are shuffled."""
        spec = self.spec
        stored = self._scan(pointer, pointer.partitions)
        stored = stored.withColumn(_FORMER_PARTITION, self._partition_name(pointer))
        if isinstance(scope, Column):
            candidates = stored.filter(scope)
            unchanged = stored.filter(~scope.eqNullSafe(True))
            to_merge, to_insert = batch, batch.limit(0)
        else:
            keys = (
                batch.select(*spec.key)
                if scope is None
                else conform_to_schema(scope, batch.select(scope.columns).schema)
            )
            candidates, unchanged = split_by_bloom_filter(stored, keys)
            to_merge, to_insert = split_by_bloom_filter(
                batch, candidates.select(keys.columns)
            )
        if isinstance(scope, DataFrame):
            restated = (
                apply_bloom_filter(keys, candidates.select(keys.columns))
                .distinct()
                .withColumn(RESTATED, F.lit(True))
            )
            candidates = lookup_join(candidates, restated, keys.columns).fillna(
                {RESTATED: False}
            )
        else:
            candidates = candidates.withColumn(RESTATED, F.lit(scope is not None))
        return (
            merge(candidates, to_merge, spec.key, load, spec.version, spec.keep)
            .unionByName(unchanged.withColumn(CHANGE, F.lit("unchanged")))
            .unionByName(as_inserted(to_insert, load), allowMissingColumns=True)
        )

    def _rewrite(self, pointer: _Pointer, merged: DataFrame, load: int) -> WriteCounts:
        """Write all ``merged`` rows, and commit only the partitions that changed."""
        df = self._placed(pointer, merged)
        observation = Observation()
        affected_exprs = (
            F.when(F.col(CHANGE) != "unchanged", F.col(name))
            for name in (_FORMER_PARTITION, _PARTITION)
        )
        df = df.observe(
            observation,
            *_build_change_count_exprs(),
            F.concat(*map(F.collect_set, affected_exprs)).alias("touched"),
        )
        folder, partition_folders = self._write_files(
            pointer, df.drop(CHANGE, _FORMER_PARTITION), load
        )
        metrics = dict(observation.get)
        if affected_partitions := set(metrics.pop("touched")):
            self._point_to(
                pointer,
                {name: partition_folders.get(name) for name in affected_partitions},
                load,
            )
        else:
            folder.discard()
            self.ensure()
        return WriteCounts(**metrics)

    def _save(
        self, pointer: _Pointer, df: DataFrame, load: int, replaced: Iterable[str] = ()
    ) -> int:
        """Write whole partitions, commit them in place of the ``replaced`` ones, and return the row count."""
        df = self._placed(pointer, df)
        observation = Observation()
        folder, partition_folders = self._write_files(
            pointer, df.observe(observation, F.expr("count(*) AS rows")), load
        )
        if not partition_folders:
            folder.discard()
            self.ensure()
            return 0
        self._point_to(
            pointer,
            {
                name: partition_folders.get(name)
                for name in {*replaced, *partition_folders}
            },
            load,
        )
        return observation.get["rows"]

    def _placed(self, pointer: _Pointer, df: DataFrame) -> DataFrame:
        """Add the partition column, and rebalance on it unless the partitioning is coarse."""
        df = df.withColumn(_PARTITION, self._partition_name(pointer))
        # Rebalancing compacts each small partition into one file. The shuffle is only worthwhile with many partitions.
        return (
            df
            if pointer.partitioning.is_coarse
            else df.hint("rebalance", F.col(_PARTITION))
        )

    def _write_files(
        self, pointer: _Pointer, df: DataFrame, load: int
    ) -> tuple[NewFolder, dict[str, str]]:
        """Write ``df`` to a new folder, and return that folder with a map of partition names to subfolders."""
        folder = self._data.new_folder(f"load-{load:08d}")
        spec = self.spec
        writer = create_parquet_writer(
            df.sortWithinPartitions(_PARTITION, *spec.sorted_by, *spec.key)
        )
        options = pointer.partitioning.file_options(
            {spec.key[0], "id", *spec.sought_by}
        )
        writer.options(**options).partitionBy(_PARTITION).save(folder.path)
        return folder, {
            child.name.partition("=")[2]: f"{folder.name}/{child.name}"
            for child in folder.children()
        }

    def _point_to(
        self, pointer: _Pointer, folders: Mapping[str, str | None], load: int
    ) -> None:
        partitions = {
            name: _Partition(load, folder) for name, folder in folders.items()
        }
        self._publish(replace(pointer, partitions={**pointer.partitions, **partitions}))


def superseded_folders(location: Location) -> list[str]:
    """Return the partition folders that the table at ``location`` does not currently reference."""
    _, record = Journal(location / _JOURNAL).latest()
    referenced = {
        _Partition(*partition).folder
        for partition in record.get("partitions", {}).values()
    }
    folders = (location / _DATA).children()
    return [
        child.path
        for folder in folders
        for child in folder.children()
        if f"{folder.name}/{child.name}" not in referenced
    ]


def _get_active_rows(df: DataFrame) -> DataFrame:
    return df.filter(f"NOT {DELETED}").drop(*AUDIT_SCHEMA.names)


def _exclude_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Anti-join ``df`` with ``keys``.

    Spark broadcasts a small key set. For a large one, a Bloom filter avoids shuffling every row.
    """
    candidates, unmatched = (
        split_by_bloom_filter(df, keys)
        if key_count > MAX_IN_LIST_SIZE
        else (df, df.limit(0))
    )
    return candidates.join(keys, keys.columns, "left_anti").unionByName(unmatched)


def _build_change_count_exprs() -> list[Column]:
    return [
        F.expr(f"count_if({CHANGE} = '{change_type}') AS {change_type}")
        for change_type in asdict(WriteCounts())
    ]


def _materialize_changes(
    merged: DataFrame, scratch: Scratch
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize and return changed rows, with counts by change type and ``former`` and ``present`` partitions."""
    partition_aggs = F.collect_set(_FORMER_PARTITION).alias("former"), F.collect_set(
        _PARTITION
    ).alias("present")
    changes, metrics = scratch.keep_and_measure(
        merged.filter(f"{CHANGE} != 'unchanged'"),
        *_build_change_count_exprs(),
        *partition_aggs,
    )
    return changes.drop(CHANGE, _FORMER_PARTITION, _PARTITION), dict(metrics)
