"""Unique and foreign key checks for the detail layer, since Parquet enforces neither constraint.

Each non-deleted row is the *owner* of its natural key and surrogate id, and *references* the ids of its
parents. Every value must have exactly one owner, which lets all checks share one aggregation. It covers
the rows written since the last successful check. Older rows are fetched only for the values that those
rows own or reference, and for the ids of parents deleted since then.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import apply_bloom_filter
from tiffin.operators.merge import DELETED, LAST_LOAD
from tiffin.operators.quality import fail_on_any
from tiffin.plans.tables import FOREIGN_KEYS
from tiffin.session import run_concurrently
from tiffin.storage.table import TableSpec
from tiffin.storage.warehouse import Warehouse

_KEY_ENTRY_COLUMNS = ("subject", "id", "key")


def verify_keys(warehouse: Warehouse, specs: Sequence[TableSpec]) -> None:
    """Raise if changes since the last successful check cause a duplicate key or id, or a dangling foreign key."""
    progress = warehouse.progress("key_checks")
    passed_checks, last_check = progress.latest()
    last_cursor = last_check.get("cursor", {})
    cursor = {spec.name: warehouse.table(spec).last_load for spec in specs}
    if cursor != last_cursor:
        fail_on_any(
            find_key_violations(warehouse, specs, last_cursor),
            "the detail layer breaks a key",
        )
        progress.append({"cursor": cursor}, after=passed_checks)


def find_key_violations(
    warehouse: Warehouse, specs: Sequence[TableSpec], last_cursor: Mapping[str, int]
) -> DataFrame:
    """Return the key values whose ``owners`` count is not 1. ``last_cursor`` holds each table's last verified load."""
    changes = {
        spec: warehouse.table(spec).changes_since(last_cursor.get(spec.name, 0))
        for spec in specs
    }
    upserted = {spec: df.filter(f"NOT {DELETED}") for spec, df in changes.items()}
    foreign_keys = [
        (child, *foreign_key)
        for child in specs
        for foreign_key in FOREIGN_KEYS.get(child, {}).items()
    ]

    def read_verified_entries(
        spec: TableSpec, keys: DataFrame, entry_expr: str, exact: bool = False
    ) -> DataFrame:
        """Read the entries of previously verified rows that match ``keys``.

        Extra owner entries are harmless, but extra foreign keys would appear dangling, so those lookups need ``exact``.
        """
        df = warehouse.table(spec).history_for(keys, exact)
        return _unpivot_entries(
            df.filter(f"{LAST_LOAD} <= {last_cursor[spec.name]} AND NOT {DELETED}"),
            [entry_expr],
        )

    lookups = []
    for spec in (spec for spec in specs if last_cursor.get(spec.name)):
        lookups.append(
            partial(
                read_verified_entries,
                spec,
                upserted[spec].select(*spec.key),
                _natural_key_entry(spec),
            )
        )
        referenced_ids = [
            upserted[child].select(column)
            for child, column, parent in foreign_keys
            if parent == spec
        ]
        for entry_expr in _surrogate_id_entries(spec):
            lookups.append(
                partial(
                    read_verified_entries,
                    spec,
                    _union([upserted[spec].select("id"), *referenced_ids]),
                    entry_expr,
                )
            )
    for child, column, parent in foreign_keys:
        if (
            last_cursor.get(child.name)
            and last_cursor.get(parent.name, 0) < warehouse.table(parent).last_load
        ):
            deleted_parents = (
                warehouse.table(parent)
                .changes_since(last_cursor.get(parent.name, 0))
                .filter(DELETED)
            )
            deleted_ids = deleted_parents.selectExpr(f"id AS {column}")
            lookups.append(
                partial(
                    read_verified_entries,
                    child,
                    deleted_ids,
                    _foreign_key_entry(column, parent),
                    exact=True,
                )
            )

    entries = [
        _unpivot_entries(
            df,
            [
                _natural_key_entry(spec),
                *_surrogate_id_entries(spec),
                *_foreign_key_entries(spec),
            ],
        )
        for spec, df in upserted.items()
    ]
    entries = _union([*entries, *run_concurrently(warehouse.spark, *lookups)])
    # Natural keys are never referenced, so those with a unique hash are valid and need not be shuffled.
    entries = entries.withColumn("digest", F.expr("IF(key = '', id, xxhash64(key))"))
    candidates = _find_owner_count_violations(entries, ("subject", "digest")).drop(
        "owners"
    )
    return _find_owner_count_violations(
        apply_bloom_filter(entries, candidates), _KEY_ENTRY_COLUMNS
    )


def _find_owner_count_violations(
    entries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return (
        entries.groupBy(*columns)
        .agg(F.expr("sum(owns) AS owners"))
        .filter("owners != 1")
    )


def _natural_key_entry(spec: TableSpec) -> str:
    key_expr = (
        f"string({spec.key[0]})"
        if len(spec.key) == 1
        else f"to_json(array({', '.join(spec.key)}))"
    )
    return f"'{spec.name} key', 0L, {key_expr}, 1"


def _surrogate_id_entries(spec: TableSpec) -> list[str]:
    return [f"'{spec.name} id', id, '', 1"] if "id" in spec.layout.names else []


def _foreign_key_entries(spec: TableSpec) -> list[str]:
    return [
        _foreign_key_entry(column, parent)
        for column, parent in FOREIGN_KEYS.get(spec, {}).items()
    ]


def _foreign_key_entry(column: str, parent: TableSpec) -> str:
    return f"'{parent.name} id', {column}, '', 0"


def _unpivot_entries(df: DataFrame, entry_exprs: Sequence[str]) -> DataFrame:
    stack_expr = f"stack({len(entry_exprs)}, {', '.join(entry_exprs)}) AS ({', '.join(_KEY_ENTRY_COLUMNS)}, owns)"
    return df.selectExpr(stack_expr).filter("id IS NOT NULL")


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
