"""Predicate pushdown for key lookups.

Spark pushes literals down to Parquet's statistics, dictionaries and Bloom filters, but not join keys.
Small key sets are therefore collected into IN lists. Large ones use min/max bounds, then a Bloom filter and a join.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tiffin.operators.joins import semi_join, apply_bloom_filter

# Maximum number of keys to collect into an IN list.
MAX_IN_LIST_SIZE = 2000


@dataclass(frozen=True)
class KeyFilter:
    """A filter on ``keys``. Every matching row satisfies ``predicate``, with no false positives if ``is_exact``.

    If ``lists_keys`` is false, the predicate is only a min/max range, which prunes little when keys are scattered.
    """

    keys: DataFrame
    predicate: str
    is_exact: bool
    places: frozenset[str]
    lists_keys: bool = True

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        partition_exprs: Sequence[str] = (),
        max_list_size: int = MAX_IN_LIST_SIZE,
    ) -> KeyFilter:
        """Build a filter for ``keys``, collecting the values of the low-cardinality SQL ``partition_exprs`` as ``places``."""
        keys, dtypes = keys.dropna(), dict(keys.dtypes)

        def try_build_in_filter(keys_df: DataFrame) -> KeyFilter | None:
            key_rows = keys_df.selectExpr(
                *(_to_binary_sql(f"`{name}`") for name in dtypes), *partition_exprs
            ).take(max_list_size + 1)
            if len(key_rows) > max_list_size:
                return None
            column_values = [set(column) for column in zip(*key_rows)]
            in_predicates = (
                f"`{name}` IN ({_to_sql_literals(values, dtypes[name])})"
                for name, values in zip(dtypes, column_values)
            )
            is_exact = len(dtypes) == 1 or len(key_rows) <= 1
            return cls(
                keys,
                " AND ".join(in_predicates) or "false",
                is_exact,
                frozenset().union(*column_values[len(dtypes) :]),
            )

        if key_filter := try_build_in_filter(keys):
            return key_filter
        min_max_exprs = (
            f"array({_to_binary_sql(f'min(`{name}`)')}, {_to_binary_sql(f'max(`{name}`)')})"
            for name in dtypes
        )
        collect_exprs = (f"collect_set({expr})" for expr in partition_exprs)
        *stats, approx_key_count = keys.selectExpr(
            *min_max_exprs, *collect_exprs, "approx_count_distinct(xxhash64(*))"
        ).first()
        # Deduplication costs a shuffle, so skip it if the distinct keys would far exceed the limit.
        if approx_key_count <= 2 * max_list_size and (
            key_filter := try_build_in_filter(keys.distinct())
        ):
            return key_filter
        range_predicates = (
            f"`{name}` {op} {_to_sql_literals([bound], dtypes[name])}"
            for name, bounds in zip(dtypes, stats)
            for op, bound in zip((">=", "<="), bounds, strict=True)
        )
        return cls(
            keys,
            " AND ".join(range_predicates),
            False,
            frozenset().union(*stats[len(dtypes) :]),
            lists_keys=False,
        )

    @property
    def is_empty(self) -> bool:
        return self.predicate == "false"

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match a key on all key columns."""
        candidates_df = self.candidates(df)
        return candidates_df if self.is_exact else semi_join(candidates_df, self.keys)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Pre-filter ``df`` without shuffling it. The result may include false positives."""
        df = df.filter(self.predicate)
        return df if self.lists_keys else apply_bloom_filter(df, self.keys)


def _to_binary_sql(expr: str) -> str:
    return f"binary(string({expr}))"


def _to_sql_literals(values: Iterable[bytes], data_type: str) -> str:
    """Format byte-encoded strings as SQL literals, hex-encoding any that may be unsafe to quote."""
    literals = (
        (
            f"'{value.decode()}'"
            if re.fullmatch(rb"[\w .:+-]*", value)
            else f"string(X'{value.hex()}')"
        )
        for value in sorted(values)
    )
    return ", ".join(
        literal if data_type == "string" else f"CAST({literal} AS {data_type})"
        for literal in literals
    )
