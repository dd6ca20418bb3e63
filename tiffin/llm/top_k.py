"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm of Cao and Wang (2004).

The dimensions are split across several *lists*, and a score is the sum of one partial score per list.
Queries are partitioned into blocks and candidates into shards, so a task holds one of each, both of bounded size.

1. Each shard computes full scores for the top candidates in its lists and reports the best. The k-th best score
   collected for a query is an actual score, so it is a lower bound on the true k-th score and a safe cutoff.
   The shard also reports an upper bound on all its scores: a candidate outside the top of every list scores
   no higher in each list than the last of that list's top candidates.
2. Each query and its cutoff are sent only to shards whose upper bound reaches the cutoff, and compared only with
   candidates whose norm is large enough. Any candidate that reaches the cutoff scores at least ``cutoff / lists``
   in some list, so only entries at or above that uniform threshold are needed.
3. Each shard resolves the missing partial scores of those entries, and the exact scores are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.ragged import expand_indices
from tiffin.llm.tasks import ship_package
from tiffin.storage.scratch import Scratch

_SCORES_PER_STEP = 1 << 21
_SCORE_SENTINEL = -(1 << 62)
_ENTRY_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "bound": pa.int64(),
    }
)


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``vector``, computed as ``floor(scale * x)`` for each component of ``embedding``.

    Rows are dropped if the embedding is null or contains a null or non-finite component.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    num_lists: int = 2,
    block_rows: int = 4096,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Ties go to the smaller id. Shorter vectors are
    zero-padded, ids are deduplicated by keeping the greatest vector, and rows containing any null are
    dropped. Raises an error if the terms of a score sum to more than 62 bits.
    The last three arguments affect only performance.
    """
    if min(k, num_lists, block_rows, shard_rows) < 1:
        raise ValueError("k, lists, block_rows and shard_rows must be positive")
    ship_package(queries.sparkSession)
    scratch = Scratch(queries.sparkSession)
    queries, num_blocks = _partition_vectors(queries, "block", block_rows, scratch)
    candidates, num_shards = _partition_vectors(
        candidates, "shard", shard_rows, scratch
    )
    search = _ShardSearch.over(num_shards, k, num_lists, skip_own_id)

    def run_phase(
        query_df: DataFrame,
        shard_df: DataFrame,
        phase: Callable[..., Iterator[pa.RecordBatch]],
    ) -> DataFrame:
        entries = (
            query_df.groupBy("block", "shard")
            .cogroup(shard_df.groupBy("block", "shard"))
            .applyInArrow(
                lambda block, shard: pa.Table.from_batches(
                    phase(block, shard), _ENTRY_SCHEMA
                ),
                from_arrow_schema(_ENTRY_SCHEMA),
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return scratch.keep(entries).withColumn(
            "rank", F.row_number().over(rank_window)
        )

    queries = queries.selectExpr("vec_id AS query_id", "vector AS query", "block")
    top_per_shard = run_phase(
        queries.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
        ),
        candidates.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        ),
        search.leaders,
    )
    cutoffs = top_per_shard.where(F.col("rank") == k).selectExpr(
        "query_id", "score AS cutoff"
    )
    target_shards = top_per_shard.join(cutoffs, "query_id", "left").where(
        "cutoff IS NULL OR bound >= cutoff"
    )
    target_shards = target_shards.select(
        "query_id", _partition_id(num_shards).alias("shard"), "cutoff"
    ).distinct()
    routed_queries = scratch.keep(target_shards).join(queries, "query_id")
    block_shard_pairs = routed_queries.selectExpr("block AS met", "shard").distinct()
    results = run_phase(
        routed_queries,
        candidates.join(block_shard_pairs, "shard").withColumnRenamed("met", "block"),
        search.above_cutoff,
    )
    return results.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _partition_vectors(
    vectors: DataFrame, partition_col: str, target_rows: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with their partition id in ``partition_col``, and the partition count."""
    typed = vectors.selectExpr(
        "CAST(vec_id AS bigint)", "CAST(vector AS array<bigint>)"
    )
    valid = typed.where(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    deduplicated, metrics = scratch.keep_and_measure(
        valid.groupBy("vec_id").agg(F.max("vector").alias("vector")),
        F.count("*").alias("rows"),
    )
    num_partitions = max(math.ceil(metrics["rows"] / target_rows), 1)
    return (
        deduplicated.withColumn(partition_col, _partition_id(num_partitions)),
        num_partitions,
    )


def _partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


@dataclass(frozen=True)
class _ShardSearch:
    """Searches one candidate shard for one block of queries."""

    k: int
    reported_leaders: int
    lists: int
    skip_own_id: bool

    @classmethod
    def over(
        cls, num_shards: int, k: int, num_lists: int, skip_own_id: bool
    ) -> _ShardSearch:
        """Configure a search over ``num_shards`` shards.

        Hashing spreads a query's top candidates across shards, so a few from each give a tight cutoff.
        """
        return cls(k, min(k, math.ceil(2 * k / num_shards)), num_lists, skip_own_id)

    def leaders(self, block: pa.Table, shard: pa.Table) -> Iterator[pa.RecordBatch]:
        """Run phase 1: yield each query's top candidates in this shard, with upper bounds on the scores."""
        for queries, ids, partial_scores in self._score_lists(
            block, shard, np.full(len(block), _SCORE_SENTINEL)
        ):
            depth = min(self.k + self.skip_own_id, len(ids))
            top_idx = np.argpartition(partial_scores, -depth, axis=2)[:, :, -depth:]
            top_mask = np.zeros(partial_scores.shape[1:], bool)
            np.put_along_axis(top_mask, np.hstack(top_idx), True, axis=1)
            query_idx, vec_idx = np.nonzero(top_mask)
            bounds = (
                np.take_along_axis(partial_scores, top_idx[:, :, :1], axis=2)[:, :, 0]
                .astype(object)
                .sum(axis=0)
            )
            bounds = np.clip(bounds, _SCORE_SENTINEL, -_SCORE_SENTINEL).astype(np.int64)
            scores = partial_scores[:, query_idx, vec_idx].sum(axis=0)
            entries = [
                queries["query_id"].to_numpy()[query_idx],
                ids[vec_idx],
                scores,
                np.maximum(scores, bounds[query_idx]),
            ]
            yield self._best(np.array(entries), self.reported_leaders)

    def above_cutoff(
        self, block: pa.Table, shard: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Run phases 2 and 3. A query with fewer than k scores from phase 1 has no cutoff."""
        for queries, ids, partial_scores in self._score_lists(
            block, shard, _get_cutoffs(block)
        ):
            cutoffs = _get_cutoffs(queries)
            thresholds = -(-cutoffs // self.lists)
            query_idx, vec_idx = np.nonzero(
                (partial_scores >= thresholds[:, None]).any(axis=0)
            )
            scores = partial_scores[:, query_idx, vec_idx].sum(axis=0)
            entries = np.array(
                [
                    queries["query_id"].to_numpy()[query_idx],
                    ids[vec_idx],
                    scores,
                    scores,
                ]
            )
            yield self._best(entries[:, scores >= cutoffs[query_idx]], self.k)

    def _score_lists(
        self, block: pa.Table, shard: pa.Table, cutoffs: np.ndarray
    ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        """Yield each chunk of queries with its candidate ids and per-list partial scores.

        Candidates whose norm is too small to reach any cutoff in the chunk are pruned.
        """
        if not len(block) or not len(shard):
            return
        queries, candidates = _to_matrices(block["query"], shard["vector"])
        query_norms, norms = (
            np.linalg.norm(matrix.astype(float), axis=1)
            for matrix in (queries, candidates)
        )
        score_bound = query_norms.max() * norms.max()
        norm_order = np.argsort(-norms)
        # Floating-point multiplication is much faster, so use it whenever the result is exact.
        dtype = float if score_bound < 2**52 else np.int64
        queries, candidates = queries.astype(dtype), candidates[norm_order].astype(
            dtype
        )
        query_ids = block["query_id"].to_numpy()
        ids = shard["vec_id"].to_numpy()[norm_order]
        min_norms = cutoffs / np.maximum(query_norms, 1) * (1 - 1e-9)
        chunk_size = max(_SCORES_PER_STEP // (len(shard) * self.lists), 1)
        for start in range(0, len(block), chunk_size):
            chunk = slice(start, start + chunk_size)
            eligible = slice(np.count_nonzero(norms >= min_norms[chunk].min()))
            if score_bound >= -_SCORE_SENTINEL:
                magnitudes = (
                    np.abs(queries[chunk].astype(float))
                    @ np.abs(candidates[eligible].astype(float)).T
                )
                pair_mask = (query_ids[chunk, None] != ids[eligible]) | (
                    not self.skip_own_id
                )
                if (magnitudes[pair_mask] >= -_SCORE_SENTINEL).any():
                    raise OverflowError(
                        "an inner product of these vectors does not fit 62 bits"
                    )
            yield block[chunk], ids[eligible], _compute_partial_scores(
                queries[chunk], candidates[eligible], self.lists
            )

    def _best(self, entries: np.ndarray, limit: int) -> pa.RecordBatch:
        if self.skip_own_id:
            entries = entries[:, entries[0] != entries[1]]
        entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
        ranks = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
        return pa.record_batch(list(entries[:, ranks < limit]), schema=_ENTRY_SCHEMA)


def _get_cutoffs(queries: pa.Table) -> np.ndarray:
    return queries["cutoff"].fill_null(_SCORE_SENTINEL).to_numpy()


def _compute_partial_scores(
    queries: np.ndarray, candidates: np.ndarray, num_lists: int
) -> np.ndarray:
    parts = zip(
        *(
            np.array_split(matrix, num_lists, axis=1)
            for matrix in (queries, candidates)
        ),
        strict=True,
    )
    return np.array(
        [query_part @ candidate_part.T for query_part, candidate_part in parts],
        np.int64,
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices with one row per vector, zero-padded to a common width."""
    arrays = [column.combine_chunks() for column in columns]
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    width = int(max(map(np.max, lengths)))
    matrices = [np.zeros((len(array), width), np.int64) for array in arrays]
    for matrix, array, row_lengths in zip(matrices, arrays, lengths, strict=True):
        matrix[expand_indices(row_lengths)] = array.flatten().to_numpy()
    return matrices
