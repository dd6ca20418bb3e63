"""Near-duplicate document detection using SimHash (Charikar 2002) and a Hamming distance threshold.

The 64 bits are split into ``radius + key_blocks`` blocks. Two fingerprints within the radius agree in at
least ``key_blocks`` of them, so one bucket per block combination gives no false negatives (Manku et al. 2007).
Buckets contain only distinct fingerprints, which are compared using bit slicing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tiffin.llm.bit_slices import BITS, find_close_pairs, pack_bits, unpack_bits
from tiffin.llm.buckets import cluster_buckets
from tiffin.llm.tasks import (
    Batches,
    non_text_struct,
    map_batches,
    row_sort_key,
    text_or_empty,
)
from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import materialize

_SHINGLES_PER_CHUNK = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class SimHash:
    """Computes and matches SimHash fingerprints.

    ``key_blocks`` and ``slice_size`` affect only performance. With the defaults, each fingerprint is assigned
    to 15 buckets with keys of at least 20 bits; beyond ten billion documents, three key blocks are cheaper.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    key_blocks: int = 2
    slice_size: int = 4096

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.key_blocks) < 1
            or not 0 <= self.radius <= BITS - self.key_blocks
        ):
            raise ValueError(
                f"{self} needs a word per shingle, a key block and a bit for every block"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise majority of the XXH64 shingle hashes of UTF-8 ``text``, or 0 if it has no words.

        Ties leave a bit unset. Lowercasing and whitespace splitting are ASCII-only. Repeated shingles are
        counted each time, and a text with fewer than ``shingle_words`` words is a single shingle.
        """
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(self.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
            bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_CHUNK]).sum(
                axis=0, dtype=np.uint16
            )
        return int(pack_bits(2 * bit_counts > len(hashes))[0])

    def fingerprint_batches(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = np.fromiter(
                (self.fingerprint(text.as_py()) for text in batch["text"]), np.uint64
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints.view(np.int64)}
            )

    def buckets(self, fingerprint: Column) -> Column:
        """Return a fingerprint's bucket keys, one for each combination of key blocks."""
        num_blocks = self.radius + self.key_blocks
        block_masks = [
            2**high - 2**low
            for low, high in pairwise(
                BITS * i // num_blocks for i in range(num_blocks + 1)
            )
        ]
        masks = np.array(
            [sum(subset) for subset in combinations(block_masks, self.key_blocks)],
            np.uint64,
        ).view(np.int64)
        return F.array(
            *(
                F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask))
                for mask in masks.tolist()
            )
        )

    def match(
        self, members: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return find_close_pairs(
            members["node"].to_numpy().view(np.uint64), offsets, self.radius
        )


DEFAULT_SIMHASH = SimHash()


def compute_fingerprints(
    docs: DataFrame, simhash: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Return each row's ``doc_id`` and full-text ``fingerprint`` as a signed integer. Null text is treated as empty."""
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    return map_batches(
        texts, simhash.fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def cluster_fingerprints(
    fingerprints: DataFrame, simhash: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null ids are ignored when computing ``component_id``. ``fingerprints`` is read twice.
    """
    nodes = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    members = nodes.select(
        F.explode(simhash.buckets(F.col("node"))).alias("bucket"), "node"
    )
    forest = cluster_buckets(members, simhash.match, simhash.slice_size)
    node_roots = nodes.join(forest, "node", "left").withColumn(
        "parent", F.coalesce("parent", "node")
    )
    component_ids = node_roots.groupBy("parent").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = lookup_join(node_roots, component_ids, "parent").selectExpr(
        "node AS fingerprint", "component_id"
    )
    return lookup_join(
        fingerprints.select("doc_id", "fingerprint"), component_lookup, "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def group_near_duplicates(
    docs: DataFrame, simhash: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, including duplicate rows.

    Null texts and texts with no words have fingerprint 0 and are clustered like any other.
    """
    return cluster_fingerprints(
        materialize(compute_fingerprints(docs, simhash)), simhash
    )


def drop_near_duplicates(
    docs: DataFrame, simhash: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Keep the document with the minimum id in each connected component, preserving all its columns.

    Rows with the same id, including null, count as one document, and the row whose text sorts first is
    kept. Ties are broken by the JSON encoding of the remaining columns, in ascending order.
    """
    canonical_docs = group_near_duplicates(docs, simhash).filter(
        "doc_id <=> component_id"
    )
    join_key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id")).alias(
        "identity"
    )
    sort_key = F.struct("text", row_sort_key(non_text_struct(docs)))
    unique_docs = docs.groupBy(join_key).agg(
        F.min_by(F.struct("*"), sort_key).alias("row")
    )
    return unique_docs.join(
        canonical_docs.select(join_key).distinct(), "identity", "left_semi"
    ).select("row.*")
