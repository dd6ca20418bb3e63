"""Remove exact and near-duplicate lines across the corpus, keeping the first occurrence of each.

Identical lines are first deduplicated map-side. The remaining lines get MinHash band keys, which are shuffled
without the text. Only lines that share a key are joined back to their text: exact duplicates are merged globally,
and the rest are verified by exact Jaccard similarity. Union-find groups the confirmed pairs into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.buckets import cluster_buckets
from tiffin.llm.minhash import MinHash, mix_bits
from tiffin.llm.ragged import lengths_to_offsets, expand_indices, find_run_offsets
from tiffin.llm.tasks import Batches, map_batches, releasing_shuffles, rebatch_by_bytes
from tiffin.storage.scratch import Scratch, materialize

DEFAULT_MINHASH = MinHash()

_LINE_SCHEMA = "line string, first struct<document: struct<doc_id: bigint, version: bigint>, number: int>"
_DEDUPLICATED_SCHEMA = (
    "doc_id bigint, text string, n_lines bigint, removed_lines array<int>"
)

_BLOCK_BYTES = 1 << 20
_SLICE_BYTES = 1 << 20
_KEYS_PER_CELL = 1 << 18
_CELLS_PER_TASK = 4
# A key is hot if about 8,000 or more lines share it. The hot key list sent to every task is at most 2 MB.
_SAMPLE_SHARE = 1 / 256
_HOT_KEY_SAMPLE_THRESHOLD = 32
_MOST_HOT_KEYS = 1 << 18
_LARGE_BUCKET_SIZE = 8
_LARGE_BUCKET_COLLISIONS = 4


def dedup_lines(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH, slice_size: int = 256
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and zero-based ``removed_lines``.

    Lines are split on "\\n". Each component of similar lines keeps the line with the lowest ``doc_id`` (nulls
    first), then the lowest line number. Lines shorter than a shingle only match exactly, and blank lines are
    always kept. A null text stays null and has no lines. Rows with the same id and text count as one
    document, and each gets its result. Lines are compared in full, in slices of about ``slice_size`` lines
    or 1 MB, whichever is smaller, so memory scales with the longest line rather than the line count.
    """
    document_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("version"),
    )
    texts = docs.select(document_key.alias("document"), "text")
    # Node ids are nondeterministic, so they must be materialized before use.
    extracted_lines = map_batches(
        texts, _extract_distinct_lines, _LINE_SCHEMA
    ).withColumn("node", F.monotonically_increasing_id())
    has_shingle = (
        F.length(F.left("line", F.lit(minhash.shingle_chars))) == minhash.shingle_chars
    )
    with Scratch(docs.sparkSession) as scratch, releasing_shuffles(docs.sparkSession):
        lines, metrics = scratch.keep_and_measure(
            extracted_lines, F.count("*").alias("lines")
        )
        shared_buckets = scratch.keep(
            _find_shared_buckets(lines.filter(has_shingle), metrics["lines"], minhash)
        )
        candidates = scratch.keep(
            lines.join(shared_buckets, "node", "left").filter(
                F.isnotnull("buckets") | ~has_shingle
            )
        )
        distinct_lines = scratch.keep(
            _merge_exact_duplicates(candidates).withColumn(
                "weight", _line_weight(slice_size)
            )
        )
        members = distinct_lines.select(
            F.explode("buckets").alias("bucket"), "node", "line", "weight"
        )
        representatives = _select_representatives(
            distinct_lines,
            cluster_buckets(members, minhash.match, slice_size, "weight"),
        )
        retained_lines = materialize(
            _get_retained_line_numbers(lines, candidates, representatives)
        )
    annotated_texts = texts.join(retained_lines, "document", "left").select(
        "document.doc_id", "text", "kept"
    )
    return map_batches(annotated_texts, _remove_lines, _DEDUPLICATED_SCHEMA)


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lines and each text's line count. Unlike Spark's ``split``, this avoids decoding."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lines.value_lengths().fill_null(0).to_numpy()


def _is_blank(lines: pa.Array) -> np.ndarray:
    return np.array(pc.or_(pc.utf8_is_space(lines), pc.equal(lines, "")))


def _extract_distinct_lines(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct non-blank lines with their ``first`` occurrence in that batch."""
    for batch in batches:
        sorted_batch = batch.take(
            pc.array_sort_indices(batch["document"], null_placement="at_start")
        )
        lines, counts = _split_lines(sorted_batch["text"])
        (rows, line_numbers), encoded = (
            expand_indices(counts),
            lines.dictionary_encode(),
        )
        _, first_indices = np.unique(encoded.indices, return_index=True)
        locations = {
            "document": sorted_batch["document"].take(rows[first_indices]),
            "number": line_numbers[first_indices].astype(np.int32),
        }
        distinct_lines = pa.record_batch(
            {
                "line": encoded.dictionary,
                "first": pa.record_batch(locations).to_struct_array(),
            }
        )
        yield distinct_lines.filter(~_is_blank(encoded.dictionary))


def _remove_lines(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebuild each text from its blank lines and the lines whose numbers are in ``kept``."""
    for batch in batches:
        (lines, counts), retained = _split_lines(batch["text"]), batch["kept"]
        offsets = lengths_to_offsets(counts)
        line_numbers = expand_indices(counts)[1].astype(np.int32)
        keep_mask = _is_blank(lines)
        keep_mask[
            offsets[retained.value_parent_indices().to_numpy()]
            + retained.flatten().to_numpy()
        ] = True
        retained_offsets = lengths_to_offsets(keep_mask)[offsets]
        retained_lines = pa.ListArray.from_arrays(
            retained_offsets, lines.filter(keep_mask), mask=batch["text"].is_null()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.binary_join(retained_lines, "\n"),
                "n_lines": counts.astype(np.int64),
                "removed_lines": pa.ListArray.from_arrays(
                    offsets - retained_offsets, line_numbers[~keep_mask]
                ),
            }
        )


def _merge_exact_duplicates(proposed: DataFrame) -> DataFrame:
    """Keep the ``first`` occurrence of each ``line``. Identical lines have the same keys, hence the same ``buckets``."""
    earliest = F.min(F.struct("first", "node", "buckets")).alias("earliest")
    return (
        proposed.groupBy(F.xxhash64("line"), "line")
        .agg(earliest)
        .select("line", "earliest.*")
    )


def _select_representatives(distinct_lines: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the ``first`` occurrence in each connected component."""
    components = (
        distinct_lines.select("node", "first")
        .join(forest, "node", "left")
        .groupBy(F.coalesce("parent", "node"))
    )
    return components.agg(F.min("first").alias("first"))


def _get_retained_line_numbers(
    lines: DataFrame, proposed: DataFrame, winners: DataFrame
) -> DataFrame:
    """Return the ``kept`` line numbers per ``document``: non-candidate lines plus component representatives."""
    dfs_by_kind = {"listed": lines, "proposed": proposed, "winners": winners}
    labelled_dfs = (
        df.select("first.*", F.lit(kind).alias("kind"))
        for kind, df in dfs_by_kind.items()
    )
    locations = reduce(DataFrame.union, labelled_dfs)
    all_lines, candidates, representatives = (
        F.collect_list(F.when(F.col("kind") == kind, F.col("number")))
        for kind in dfs_by_kind
    )
    return (
        locations.repartition("document")
        .groupBy("document")
        .agg(
            F.concat(F.array_except(all_lines, candidates), representatives).alias(
                "kept"
            )
        )
    )


def _line_weight(slice_size: int) -> Column:
    """Return the slice capacity a ``line`` uses: above 1 for long lines, but capped so it never fills a slice alone."""
    byte_weight = F.ceil(F.octet_length("line") / _SLICE_BYTES * slice_size)
    return F.least(byte_weight, F.lit(math.ceil(slice_size / 2)))


def _find_shared_buckets(lines: DataFrame, count: int, minhash: MinHash) -> DataFrame:
    """Return each ``node`` that shares a band key with another node, along with its ``buckets``.

    Nearly all keys are unique, so they are shuffled in arrays and only the shared ones are expanded into rows.
    """
    members = (
        _build_key_cells(lines, count, minhash)
        .groupBy("cell")
        .applyInArrow(_find_shared_keys, "bucket bigint, node bigint")
    )
    # A node has at most one row per band, spread across cells, so map-side aggregation would save little.
    return (
        members.repartition("node")
        .distinct()
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("buckets"))
    )


def _build_key_cells(lines: DataFrame, count: int, minhash: MinHash) -> DataFrame:
    """Partition band ``keys`` and their ``nodes`` by ``cell``. Cells and partitions scale with the line ``count``."""
    cells = max(math.ceil(count * minhash.bands / _KEYS_PER_CELL), 1)
    num_partitions = max(
        math.ceil(cells / _CELLS_PER_TASK),
        min(cells, lines.sparkSession.sparkContext.defaultParallelism),
    )
    keys = map_batches(
        lines.select("node", "line"),
        partial(_partition_keys, minhash, cells, _find_hot_keys(lines, minhash)),
        "cell int, keys array<bigint>, nodes array<bigint>",
    )
    return keys.repartition(num_partitions, "cell")


def _find_hot_keys(lines: DataFrame, minhash: MinHash) -> np.ndarray:
    """Detect skewed keys from a sample. They only affect partitioning, never the result."""
    sample = lines.select("line").sample(_SAMPLE_SHARE, seed=0)
    counts = (
        map_batches(sample, partial(_compute_band_keys, minhash), "key bigint")
        .groupBy("key")
        .count()
    )
    hot_keys = (
        counts.filter(F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
        .orderBy(F.desc("count"), "key")
        .limit(_MOST_HOT_KEYS)
    )
    return np.array([row.key for row in hot_keys.collect()], np.int64)


def _compute_band_keys(minhash: MinHash, batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_bytes(batches, _BLOCK_BYTES, "line"):
        yield pa.record_batch(
            {"key": minhash.band_keys(block["line"].to_pylist()).ravel()}
        )


def _partition_keys(
    minhash: MinHash, cells: int, hot_keys: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Hash-partition keys into cells. Hot keys are known to be shared, so they are salted per block into negative cells."""
    for block in rebatch_by_bytes(batches, _BLOCK_BYTES, "line"):
        keys = minhash.band_keys(block["line"].to_pylist()).ravel()
        nodes = np.repeat(block["node"].to_numpy(), minhash.bands)
        cell_ids = np.where(
            pc.is_in(keys, pa.array(hot_keys)),
            ~(_hash_integers(nodes[:1]) % cells),
            keys % cells,
        )
        cell_ids, order = np.divmod(
            np.sort(cell_ids * len(keys) + np.arange(len(keys))), len(keys)
        )
        offsets = find_run_offsets(cell_ids)
        arrays = (
            pa.ListArray.from_arrays(offsets, values[order]) for values in (keys, nodes)
        )
        yield pa.record_batch(
            [cell_ids[offsets[:-1]].astype(np.int32), *arrays],
            names=["cell", "keys", "nodes"],
        )


def _find_duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of keys that occur more than once, sorted by key."""
    sorted_keys = np.sort(keys)
    indices = np.flatnonzero(
        pc.is_in(keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]))
    )
    return indices[np.argsort(keys[indices], kind="stable")]


def _find_shared_keys(cell: pa.Table) -> pa.Table:
    """Return the bucket memberships of the lines in a cell that share a key.

    Similar lines collide in many bands, so a bucket fully contained in this cell is re-keyed by a hash of its
    members to deduplicate those collisions. Large buckets keep a few copies, because connecting all their
    members requires slicing them in different ways.
    """
    keys, nodes = (
        cell[name].combine_chunks().flatten().to_numpy() for name in ("keys", "nodes")
    )
    if cell["cell"][0].as_py() < 0:
        return pa.table({"bucket": keys, "node": nodes})
    shared_indices = _find_duplicate_indices(keys)
    buckets, offsets, sizes = np.unique(
        keys[shared_indices], return_index=True, return_counts=True
    )
    salts = np.where(
        sizes < _LARGE_BUCKET_SIZE,
        0,
        _hash_integers(buckets) % _LARGE_BUCKET_COLLISIONS,
    )
    buckets = (
        np.add.reduceat(_hash_integers(nodes[shared_indices] + 1), offsets) + salts
    )
    return pa.table(
        {"bucket": np.repeat(buckets, sizes), "node": nodes[shared_indices]}
    )


def _hash_integers(values: np.ndarray) -> np.ndarray:
    return mix_bits(values.astype(np.uint64)).view(np.int64)
