"""Corpus preprocessing pipeline: language filtering, exact and near deduplication, PII redaction, sequence packing.

Each stage takes a SparkSession, the previous stage's output, and the input data directory. All stages except the
last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import exact_dedup, language, pii, simhash
from tiffin.llm.queries import is_held_out, pack_documents, read_table
from tiffin.llm.tasks import releasing_shuffles
from tiffin.storage.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, has no letters, or matches no language learned from the labels in ``docs``.

    Each row is classified on its full text only, so duplicate rows get the same result. If no rows are labelled,
    every text containing a letter is kept.
    """
    return language.filter_by_language(
        docs, language.fit_language_model(docs.filter(~is_held_out()))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the highest ID. Null text is treated as empty.

    Texts are compared in full, regardless of length. Null IDs rank lowest. Ties on ID and text are broken by
    keeping the row whose remaining columns sort last when serialized as JSON.
    """
    return exact_dedup.drop_duplicate_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID per SimHash cluster (4-word shingles, Hamming distance <= 4).

    Fingerprints cover the full text. Texts that are null, empty or have no words form one cluster. Ties on ID,
    including null, are broken by the smallest text, then by the smallest JSON serialization of the other columns.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=4, radius=4)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Texts are scanned in full, regardless of length.

    All rows are kept, including duplicates. Empty and null texts are unchanged; null text gets a null ``n_chars``.
    """
    return pii.redact_pii(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into segments packed into 2048-token windows, each matching the source distribution.

    Long texts span multiple windows, and null or empty texts yield only the end token. Duplicate rows are packed
    separately, a null source is treated as empty, and null IDs sort first in their queue.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to Parquet and deleted once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        with scratch, releasing_shuffles(spark):
            scratch = Scratch(spark)
            docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
