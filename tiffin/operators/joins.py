"""Many-to-one joins that tolerate heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"
# Maximum Bloom filter size in 64-bit words. Ten million keys give a false positive rate of about 20%.
_BLOOM_FILTER_WORDS = 1 << 19
_WORD, _BITS = "_sieve_word", "_sieve_bits"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on the shared ``key`` columns, tolerating key skew.

    Spark broadcasts the lookup table if it is small at runtime, and otherwise splits skewed
    partitions of the shuffle join. It can only split them when both sides are read directly from a
    shuffle, which is not the case when one side was just grouped by the same key. Adding the key's
    hash to the join key forces a separate shuffle on each side and provides a cheap leading sort column.
    """
    key = [key] if isinstance(key, str) else list(key)
    key_hash = F.xxhash64(*key)
    hashed_df, hashed_lookup_df = (
        side.withColumn(_KEY_HASH, key_hash) for side in (df, lookup_df)
    )
    return hashed_df.join(hashed_lookup_df, [_KEY_HASH, *key], how).drop(_KEY_HASH)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys`` on all columns of ``keys``.

    Spark cannot split skewed partitions on the right side of a semi join, so the keys are deduplicated first.
    """
    matched_df = lookup_join(df, keys.distinct(), keys.columns, "left_semi")
    return matched_df.selectExpr(*(f"`{name}`" for name in df.columns))


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    Only the candidates need to be joined. Rows with equal keys end up in the same output. The broadcast Bloom filter
    has a bounded size, so more keys only raise its false positive rate. Key column types must match on both sides.
    """
    bloom_df, join_condition, might_contain = _build_bloom_filter(keys)
    candidates_df = df.join(bloom_df, join_condition).filter(might_contain)
    unmatched_df = df.join(bloom_df, join_condition, "left").filter(~might_contain)
    return candidates_df.drop(_WORD, _BITS), unmatched_df.drop(_WORD, _BITS)


def with_bloom_match_flag(
    df: DataFrame, flag_col: str, *key_sets: DataFrame
) -> DataFrame:
    """Add ``flag_col``, true for rows that are :func:`split_by_bloom_filter` candidates for any of ``key_sets``."""
    df = df.withColumn(flag_col, F.lit(False))
    for bloom_df, join_condition, might_contain in map(_build_bloom_filter, key_sets):
        df = (
            df.join(bloom_df, join_condition, "left")
            .withColumn(flag_col, F.col(flag_col) | might_contain)
            .drop(_WORD, _BITS)
        )
    return df


def _build_bloom_filter(keys: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Return the Bloom filter's words, the condition that joins a row to its word, and the membership predicate."""
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in keys.columns)})"
    word_index = F.expr(f"{key_hash} & {_BLOOM_FILTER_WORDS - 1}")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (32, 40, 48)
    )
    bloom_df = F.broadcast(
        keys.groupBy(word_index.alias(_WORD)).agg(F.expr(f"bit_or({mask}) AS {_BITS}"))
    )
    return (
        bloom_df,
        word_index == F.col(_WORD),
        F.expr(f"(coalesce({_BITS}, 0) & ({mask})) = ({mask})"),
    )


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows :func:`semi_join` would, plus any false positives, without shuffling ``df``."""
    return split_by_bloom_filter(df, keys)[0]
