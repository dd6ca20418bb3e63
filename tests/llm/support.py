"""Test data builders and reference implementations shared across operator tests."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Mapping

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, normalize_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "digest",
    "keep_id",
    "identity",
    "row",
    "node",
    "parent",
    "fingerprint",
    "guess",
    "spans",
    "ids",
    "lines",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's they'll  we'VE 'tis ''s\t'd",
    "tabs\t\tand \u00a0 no-break \u2003spaces \u3000\r\n  ",
    "naïve e\u0301 Привет 你好 🙂👩‍👩‍👧 ٣٤ ½",
    "\x00 nul \x1c\x85 <|endoftext|>",
    "12345678901234567890 3.14, $5!!!",
)


def create_documents_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame, padding missing trailing fields with nulls and adding ``CONFLICTING_COLUMNS``."""
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(*record, *[None] * (5 - len(record))) for record in records],
    )
    return docs.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def generate_text(
    seed: Hashable, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random space-separated words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> Mapping:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left, right in edges:
        low, high = sorted((find(left), find(right)))
        parent[high] = low
    return {node: find(node) for node in parent}


def fetch_sql_rows(query: str, sf_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "conversations"):
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{sf_dir}/{name}.parquet'")
    return normalize_rows(connection.sql(query).fetchall())
