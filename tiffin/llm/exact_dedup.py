"""Exact deduplication that uses only DataFrame operations and is safe against hash collisions.

Duplicates are aggregated in three stages, each grouping by the digest *and* the full text: within each
task, then per salted digest, then across salts. This limits skew: even a text that makes up a third of the
corpus is emitted at most ``salts`` times per task, and reaches its final task at most ``salts`` times in total.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.tasks import (
    non_text_struct,
    releasing_shuffles,
    row_sort_key,
    text_or_empty,
)
from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import materialize

DEFAULT_SALTS = 32


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def group_duplicates(
    docs: DataFrame,
    salts: int = DEFAULT_SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest`` for each row.

    Rows are grouped by identical text, with null treated as empty. Each group keeps its largest ``doc_id``;
    null ids rank lowest. Every occurrence of a repeated row is counted and returned. The grouping is the
    same for any ``digest`` function, regardless of collisions.
    """
    texts = docs.select("doc_id", text_or_empty()).withColumn(
        "digest", digest(F.col("text"))
    )
    with releasing_shuffles(docs.sparkSession):
        groups = materialize(_aggregate_by_text(texts, salts))
    # Only rows with a digest collision need the full text in their join key.
    collisions = materialize(
        groups.filter("ambiguous").select("digest", "ambiguous").distinct()
    )
    members = lookup_join(texts, collisions, "digest").select(
        "doc_id", "digest", _collision_key()
    )
    return lookup_join(members, groups, ["digest", "witness"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.expr("doc_id <=> keep_id AS kept"),
        "digest",
    )


def drop_duplicate_texts(
    docs: DataFrame,
    salts: int = DEFAULT_SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return one full row per distinct text, choosing the row that :func:`group_duplicates` keeps.

    Ties on id and text prefer empty text over null, then the greatest JSON value of the remaining columns.
    The selected row is carried through all three aggregation stages to avoid joining back to the input.
    """
    payload = non_text_struct(docs)
    rank = F.struct(
        "doc_id",
        F.isnotnull("text").alias("has_text"),
        row_sort_key(payload).alias("others"),
    )
    candidates = docs.select(
        text_or_empty(),
        F.struct(rank.alias("rank"), payload.alias("others")).alias("winner"),
    )
    salt = F.pmod(F.xxhash64("winner.rank.doc_id"), F.lit(salts))
    best_row = F.expr("max_by(winner, winner.rank) AS winner")
    best_per_salt = candidates.groupBy(
        digest(F.col("text")).alias("digest"), salt, "text"
    ).agg(best_row)
    best_per_text = best_per_salt.groupBy("digest", "text").agg(best_row)
    deduplicated = best_per_text.selectExpr(
        "IF(winner.rank.has_text, text, NULL) AS text", "winner.others.*"
    )
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


def _aggregate_by_text(texts: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per distinct text. The first groupBy's partial aggregation is the per-task stage."""
    salted_groups = texts.groupBy(
        "digest", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"), "text"
    ).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return (
        salted_groups.repartition("digest")
        .groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .withColumn("ambiguous", F.count("*").over(Window.partitionBy("digest")) > 1)
        .select("digest", "ambiguous", _collision_key(), "keep_id", "group_size")
    )


def _collision_key() -> Column:
    return F.expr("IF(ambiguous, text, '') AS witness")
