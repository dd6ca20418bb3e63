"""Hash-based surrogate ids, which avoid numbering rows sequentially in a single task.

An id is a hash of the natural key. A few collisions are expected among billions of keys, so each table has a
registry of its assigned ids. The registry is append-only and ordered by id.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup_join
from tiffin.operators.quality import DataQualityError
from tiffin.storage.scratch import Scratch
from tiffin.storage.table import Table, TableSpec
from tiffin.storage.warehouse import Warehouse

ID_BITS = 63
MAX_ATTEMPTS = 32

_IS_EXCEPTION = "_is_exception"


def hashed_id(
    key: Sequence[str], attempt: Column | None = None, bits: int = ID_BITS
) -> Column:
    """Hash ``key`` to a non-negative candidate id for the given attempt (the first by default)."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(0) if attempt is None else attempt, *key), 64 - bits
    )


def with_foreign_key(
    df: DataFrame,
    parent_df: DataFrame,
    key: str,
    fk_col: str,
    parent_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the parent's ``id`` as ``fk_col`` (null if there is no parent), along with its ``parent_cols``.

    ``parent_df`` may come from :func:`compact_parent_lookup`, in which case ``parent_cols`` are not available.
    """
    if _IS_EXCEPTION not in parent_df.columns:
        return lookup_join(
            df, parent_df.select(key, F.col("id").alias(fk_col), *parent_cols), key
        )
    joined_df = lookup_join(df, parent_df.withColumnRenamed("id", fk_col), key)
    uses_initial_hash = F.isnull(_IS_EXCEPTION) & F.isnotnull(key)
    return joined_df.withColumn(
        fk_col, F.when(uses_initial_hash, hashed_id([key])).otherwise(F.col(fk_col))
    ).drop(_IS_EXCEPTION)


def compact_parent_lookup(
    parent_df: DataFrame, keys: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build the minimal lookup that :func:`with_foreign_key` needs to resolve ``keys`` against ``parent_df``.

    It contains only orphan keys and keys whose id differs from their initial hash. The result is usually small
    enough to broadcast, so only the keys are shuffled rather than the full rows.
    """
    joined_df = keys.distinct().join(
        parent_df.select(*keys.columns, "id"), keys.columns, "left"
    )
    exceptions_df = joined_df.filter(~F.col("id").eqNullSafe(hashed_id(keys.columns)))
    return scratch.keep(exceptions_df).withColumn(_IS_EXCEPTION, F.lit(True))


def materialize_with_foreign_keys(
    df: DataFrame, natural_key_by_fk: Mapping[str, str], scratch: Scratch
) -> DataFrame:
    """Materialize ``df`` with :meth:`Scratch.keep`, given the natural key column for each foreign key column.

    Hashes do not compress, so each id is stored XORed with its key's initial hash, which usually gives zero.
    """
    xor_exprs = {
        fk_col: F.col(fk_col).bitwiseXOR(hashed_id([key]))
        for fk_col, key in natural_key_by_fk.items()
    }
    return scratch.keep(df.withColumns(xor_exprs)).withColumns(xor_exprs)


def id_registry_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of a table's id registry, which stores each id and its natural key (``owner``) by issue date."""
    key_fields = ", ".join(spec.layout[name].simpleString() for name in spec.key)
    return TableSpec(
        "ids",
        spec.name,
        f"id bigint, owner struct<{key_fields}>, issued_on date",
        ("id",),
        dated_by="issued_on",
    )


def with_surrogate_ids(
    df: DataFrame, warehouse: Warehouse, spec: TableSpec, scratch: Scratch
) -> DataFrame:
    """Add a surrogate ``id`` to ``df`` if the target table's schema has that column."""
    if "id" not in spec.layout.names:
        return df
    return assign_ids(df, spec.key, warehouse.table(id_registry_spec(spec)), scratch)


def assign_ids(
    df: DataFrame,
    key: Sequence[str],
    registry: Table,
    scratch: Scratch,
    bits: int = ID_BITS,
) -> DataFrame:
    """Add an ``id`` that is unique per key, reusing the existing id for keys already in ``registry``.

    On a collision, the id stays with its registered key or goes to the smallest new key, and the other keys are
    rehashed. Collisions are rare, so the registry is usually probed once. New ids are registered before they
    are returned, so an id is never stored without a registry entry.
    """
    if not registry.last_load:
        initial_df = df.withColumn("id", hashed_id(key, bits=bits))
        # Check for collisions on the ids alone to avoid shuffling or materializing their keys.
        if not initial_df.groupBy("id").count().filter("count > 1").count():
            registry.append(initial_df.select("id", F.struct(*key).alias("owner")))
            return initial_df
    key = list(key)
    candidates_df = df.withColumn("_attempt", F.lit(0))
    rehashed_keys_df = None
    for _ in range(MAX_ATTEMPTS):
        candidates_df = candidates_df.withColumn(
            "id", hashed_id(key, F.col("_attempt"), bits)
        )
        owners_df, metrics = scratch.keep_and_measure(
            _resolve_id_owners(
                candidates_df.select("id", F.struct(*key).alias("owner")), registry
            ),
            F.expr("count_if(is_contested) AS contested"),
            F.expr("count_if(is_new) AS new"),
        )
        if not metrics["contested"]:
            if metrics["new"]:
                # Leave ids from the initial load undated, or every later load that day would rewrite them.
                issued_on = F.current_date() if registry.last_load else F.lit(None)
                registry.append(
                    owners_df.filter("is_new").withColumn("issued_on", issued_on)
                )
            return candidates_df.drop("_attempt")
        collisions_df = candidates_df.join(
            owners_df.filter("is_contested"), "id"
        ).filter(F.struct(*key) != F.col("owner"))
        attempts_df = collisions_df.select(*key, F.expr("_attempt + 1 AS _attempt"))
        attempts_df = (
            attempts_df
            if rehashed_keys_df is None
            else attempts_df.union(rehashed_keys_df)
        )
        rehashed_keys_df = scratch.keep(
            attempts_df.groupBy(*key).agg(F.expr("max(_attempt) AS _attempt"))
        )
        candidates_df = df.join(rehashed_keys_df, key, "left").fillna({"_attempt": 0})
    raise DataQualityError(
        f"two values of {key} would share an id even after {MAX_ATTEMPTS} attempts"
    )


def _resolve_id_owners(candidates_df: DataFrame, registry: Table) -> DataFrame:
    """Return each candidate id with its resolved ``owner`` and the ``is_new`` and ``is_contested`` (collision) flags."""
    # Most candidate ids are new, so a lookup with early termination would only add steps.
    registered_df = registry.history_for(candidates_df.select("id")).selectExpr(
        "id", "owner", "false AS is_new"
    )
    return (
        registered_df.union(candidates_df.selectExpr("id", "owner", "true"))
        .groupBy("id")
        .agg(
            F.expr("min(struct(is_new, owner)) AS first"),
            F.expr("min(owner) != max(owner) AS is_contested"),
        )
        .select("id", "first.*", "is_contested")
    )
