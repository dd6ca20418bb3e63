"""Upserts as DataFrame expressions, for storage that has no ``MERGE INTO``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.operators.joins import split_by_bloom_filter

# Audit columns on every merged row: the load that inserted it, the load that last changed it, and a soft-delete flag.
FIRST_LOAD = "_first_load"
LAST_LOAD = "_last_load"
DELETED = "_deleted"
AUDIT_SCHEMA = (
    StructType()
    .add(FIRST_LOAD, "integer")
    .add(LAST_LOAD, "integer")
    .add(DELETED, "boolean")
)
# Input of merge(): whether the batch is authoritative for a target row.
RESTATED = "_restated"
# Output of merge(): 'inserted', 'updated', 'deleted' or 'unchanged'.
CHANGE = "_change"


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    version: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the highest ``version``. The other columns break ties, and nulls sort lowest.

    The ordering is total, so the result does not depend on partitioning or on retries. Map-side
    partial aggregation prevents a key with many versions from skewing a single task.
    Named ``aggregates`` over all rows of a key are added as extra columns.
    """
    order_cols = [
        *version,
        *(name for name in rows.columns if name not in (*key, *version)),
    ]
    if not order_cols and not aggregates:
        return rows.distinct()
    latest_df = rows.groupBy(*key).agg(
        F.expr(f"max(struct({_column_list_sql(order_cols)})) AS latest"), *aggregates
    )
    select_exprs = (
        f"`{name}`" if name in key else f"latest.`{name}`" for name in rows.columns
    )
    return latest_df.selectExpr(
        *select_exprs, f"* EXCEPT ({_column_list_sql([*key, 'latest'])})"
    )


def latest_of_few_repeats(
    rows: DataFrame, key: Sequence[str], version: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like :func:`latest_per_key`, for wide rows that have few duplicates and are cheap to read three times.

    Key hashes are counted first, so rows with a unique hash usually skip the shuffle.
    """
    hashed_df = rows.withColumn("_digest", F.xxhash64(*key))
    duplicate_hashes_df = (
        hashed_df.groupBy("_digest").count().filter("count > 1").select("_digest")
    )
    candidates_df, unique_df = (
        df.drop("_digest")
        for df in split_by_bloom_filter(hashed_df, duplicate_hashes_df)
    )
    return latest_per_key(candidates_df, key, version).unionByName(unique_df)


def conform_to_schema(
    rows: DataFrame, schema: StructType, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast the columns of ``rows`` to match ``schema`` exactly.

    A missing column is filled with its default (a SQL expression), or null if it has none. Existing nulls are preserved.
    """
    column_exprs = {**(defaults or {}), **{name: f"`{name}`" for name in rows.columns}}
    return rows.selectExpr(
        *(
            f"CAST({column_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def as_inserted(batch_df: DataFrame, load: int) -> DataFrame:
    """Mark every row as inserted, equivalent to a :func:`merge` into an empty target."""
    return batch_df.selectExpr(
        "*",
        f"{load} AS {FIRST_LOAD}",
        f"{load} AS {LAST_LOAD}",
        f"false AS {DELETED}",
        f"'inserted' AS {CHANGE}",
    )


def merge(
    target_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    load: int,
    version: Sequence[str] = (),
    insert_only_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert a batch into the target and label each row with its change type. Both must be unique on ``key``.

    ``target_df`` has the batch's columns, the audit columns and ``_restated``. A restated row takes
    the batch's values, or is soft-deleted if it is missing from the batch. Any other row is updated only
    if the batch row's ``version`` is at least its own. ``insert_only_cols`` are never updated.
    Extra columns of ``target_df`` are passed through, and are null for new keys.
    """
    value_cols = [name for name in batch_df.columns if name not in key]
    extra_cols = [
        name
        for name in target_df.columns
        if name not in (*batch_df.columns, *AUDIT_SCHEMA.names, RESTATED)
    ]
    old_df = target_df.selectExpr(
        *_quote_columns(key), f"struct(* EXCEPT ({_column_list_sql(key)})) AS old"
    )
    new_df = batch_df.selectExpr(
        *_quote_columns(key), f"struct({_column_list_sql(value_cols)}) AS new"
    )
    is_stale_sql = (
        f"struct({_column_list_sql(version, 'new')}) < struct({_column_list_sql(version, 'old')})"
        if version
        else "false"
    )
    change_type_sql = f"""
        CASE WHEN new IS NULL THEN IF(old.{RESTATED} AND NOT old.{DELETED}, 'deleted', 'unchanged')
             WHEN old IS NULL OR old.{DELETED} THEN 'inserted'
             WHEN {_null_safe_equals_sql(name for name in value_cols if name not in insert_only_cols)} THEN 'unchanged'
             WHEN {is_stale_sql} AND NOT old.{RESTATED} THEN 'unchanged'
             ELSE 'updated' END"""

    def build_merged_column_sql(name: str) -> str:
        overwrite_on = (
            "'inserted'" if name in insert_only_cols else "'inserted', 'updated'"
        )
        return (
            f"IF({CHANGE} IN ({overwrite_on}), new.`{name}`, old.`{name}`) AS `{name}`"
        )

    return (
        new_df.join(old_df, list(key), "full")
        .selectExpr("*", f"{change_type_sql} AS {CHANGE}")
        .selectExpr(
            *(
                f"`{name}`" if name in key else build_merged_column_sql(name)
                for name in batch_df.columns
            ),
            f"IF({CHANGE} = 'inserted', {load}, old.{FIRST_LOAD}) AS {FIRST_LOAD}",
            f"IF({CHANGE} = 'unchanged', old.{LAST_LOAD}, {load}) AS {LAST_LOAD}",
            f"IF({CHANGE} = 'unchanged', old.{DELETED}, {CHANGE} = 'deleted') AS {DELETED}",
            CHANGE,
            *(f"old.{name}" for name in _quote_columns(extra_cols)),
        )
    )


def compare(before_df: DataFrame, after_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Diff two versions of a table, returning the key, ``old`` and ``new`` structs, and the ``change`` type."""
    value_cols = [name for name in after_df.columns if name not in key]
    old_df = before_df.selectExpr(
        *_quote_columns(key), f"struct({_column_list_sql(value_cols)}) AS old"
    )
    new_df = after_df.selectExpr(
        *_quote_columns(key), f"struct({_column_list_sql(value_cols)}) AS new"
    )
    return old_df.join(new_df, list(key), "full").selectExpr(
        "*",
        f"""CASE WHEN old IS NULL THEN 'inserted'
                 WHEN new IS NULL THEN 'deleted'
                 WHEN {_null_safe_equals_sql(value_cols)} THEN 'unchanged'
                 ELSE 'updated' END AS change""",
    )


def _quote_columns(names: Iterable[str]) -> list[str]:
    return [f"`{name}`" for name in names]


def _column_list_sql(names: Iterable[str], qualifier: str | None = None) -> str:
    return ", ".join(
        f"{qualifier}.{name}" if qualifier else name for name in _quote_columns(names)
    )


def _null_safe_equals_sql(names: Iterable[str]) -> str:
    return (
        " AND ".join(f"old.{name} <=> new.{name}" for name in _quote_columns(names))
        or "true"
    )
