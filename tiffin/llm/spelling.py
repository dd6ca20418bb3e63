"""Group spelling variants in a corpus by mapping each word to a more frequent word at edit distance 1.

Neighbours (words at edit distance 1) are the pairs accepted by composing the vocabulary's minimal acceptor with a
one-edit transducer and the same acceptor again. No executor needs the whole acceptor: neighbours share the prefix
before the edit and the suffix after it, so the composition can be partitioned into blocks (*cells*). The blocking
key is a length, the segment of positions containing the edit, and the characters outside that segment. A block's
words form its initial states. Each task takes whole blocks, minimises them together and enumerates the accepted
pairs. Every pair belongs to exactly one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.automata import (
    END_MARK,
    TO_DELETE,
    TO_REPLACE,
    Acceptor,
    find_one_edit_pairs,
)
from tiffin.llm.ragged import expand_indices, flatten_bytes, find_run_offsets
from tiffin.llm.tasks import Batches, map_batches, releasing_shuffles, rebatch_by_key
from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import Scratch, materialize

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A block holds words of ``size`` or ``size + 1`` symbols (including the end marker) that match outside its segment.
_BLOCKING_KEY = ["size", "start", "stop", "outside"]
_TERMINATED_WORD = "word || '$'"
# Automata advance one position at a time, so wider segments are split in half first.
_MAX_SEGMENT_WIDTH = 32
_NEIGHBOURS_SCHEMA = "word string, n_near bigint, best string, best_n bigint"


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match, lowercasing only ASCII letters. Null texts produce no rows."""
    matches = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("run"),
    )
    lower_expr = f"IF(octet_length(run) = length(run), lower(run), translate(run, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}'))"
    return matches.selectExpr("doc_id", f"{lower_expr} AS word")


def build_vocabulary(
    words: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each ``word`` with its row count ``n``, including duplicate rows.

    Only words with at least ``min_length`` code points and ``min_count`` rows are returned.
    """
    word_counts = words.groupBy("word").agg(F.count("*").alias("n"))
    # A single expression stops Spark from pushing the length filter down and evaluating it for every occurrence.
    return word_counts.filter(
        f"IF(n >= {min_count}, length(word), NULL) >= {min_length}"
    )


def group_variants(
    words: DataFrame, dominance: int = 2, cell_words: int = 20_000
) -> DataFrame:
    """Return ``n_near``, ``form``, the form's count ``form_n`` and ``root`` for each ``word`` with count ``n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` counts
    them. A word's form is its most frequent neighbour (ties go to the first in code-point order) if that neighbour
    is at least ``dominance`` times as frequent, and null otherwise. The root is the end of the chain of forms.
    Counts are summed per word, and null words and words without a positive count are dropped. There is no limit
    on word length.

    Blocks with more than ``cell_words`` words are split, which bounds task memory without affecting the result.
    """
    if dominance <= 1:
        raise ValueError(
            f"forms could run in circles unless dominance exceeds 1, got {dominance}"
        )
    spark = words.sparkSession
    with Scratch(spark) as scratch, releasing_shuffles(spark):
        word_counts = scratch.keep(
            words.groupBy("word").agg(F.sum("n").alias("n"))
        ).filter("word IS NOT NULL AND n > 0")
        neighbours = _find_neighbours(
            _assign_blocks(word_counts, cell_words, scratch), cell_words
        ).groupBy("word")
        neighbours = neighbours.agg(
            F.expr("sum(n_near) AS n_near"),
            F.expr("min(struct(-best_n AS rarity, best)) AS best"),
        )
        forms = word_counts.join(neighbours, "word", "left").selectExpr(
            "word",
            f"IF(-best.rarity >= {dominance} * n, best.best, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "IF(form IS NULL, NULL, -best.rarity) AS form_n",
        )
        forms = materialize(forms)
        roots = _resolve_roots(forms)
    return forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _assign_blocks(words: DataFrame, cell_words: int, scratch: Scratch) -> DataFrame:
    """Return one row per word and block. The alphabet bounds the size of a block with a one-position segment."""
    members = words.selectExpr("word", "n", "explode(array(0, 1)) AS extra")
    members = members.selectExpr(
        "*", "length(word) + 1 - extra AS size", "0 AS start", "size AS stop"
    )
    finalized = []
    while True:
        members = _split_blocks(members)
        block_sizes = members.groupBy(_BLOCKING_KEY).agg(F.count("*").alias("words"))
        too_large = f"words > {cell_words} AND stop - start > 1 OR stop - start > {_MAX_SEGMENT_WIDTH}"
        oversized_blocks, metrics = scratch.keep_and_measure(
            block_sizes.filter(too_large), F.count("*").alias("cells")
        )
        if not metrics["cells"]:
            return reduce(DataFrame.unionByName, finalized, members)
        members = scratch.keep(lookup_join(members, oversized_blocks, _BLOCKING_KEY))
        finalized.append(members.filter("words IS NULL").drop("words"))
        members = members.filter("words > 1")


def _split_blocks(members: DataFrame) -> DataFrame:
    midpoint = "int((start + stop) DIV 2)"
    halves_expr = f"inline(array(struct(start, {midpoint} AS stop), struct({midpoint} AS start, stop)))"
    segments = members.selectExpr("word", "n", "extra", "size", halves_expr).filter(
        "start < stop"
    )
    return segments.selectExpr(
        "*",
        f"left(word, start) || substr({_TERMINATED_WORD}, stop + extra + 1) AS outside",
    )


def _find_neighbours(members: DataFrame, words_at_once: int) -> DataFrame:
    """Return the neighbour count and most frequent neighbour for each word and block where it has neighbours."""
    keyed = members.selectExpr(
        f"concat_ws(':', {', '.join(_BLOCKING_KEY)}) AS cell",
        "xxhash64(cell) AS lot",
        "extra",
        f"substr({_TERMINATED_WORD}, start + 1, stop + extra - start) AS inside",
        "stop = size AS reaches_end",
        "word",
        "n",
    )
    keyed = keyed.repartition("lot").sortWithinPartitions(
        "lot", "cell", "extra", "inside"
    )
    return map_batches(
        keyed, partial(_summarize_neighbours, words_at_once), _NEIGHBOURS_SCHEMA
    )


def _summarize_neighbours(
    words_at_once: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for members in rebatch_by_key(batches, "lot", words_at_once):
        pairs = _find_neighbour_pairs(members)
        by_frequency = pc.sort_indices(
            members, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        best_ranks = np.full(len(members), len(members))
        np.minimum.at(
            best_ranks, pairs.ravel(), np.argsort(by_frequency)[pairs[:, ::-1].ravel()]
        )
        matched, n_near = np.unique(pairs, return_counts=True)
        forms = members.take(by_frequency[best_ranks[matched]])
        columns = {
            "word": members["word"].take(matched),
            "n_near": n_near,
            "best": forms["word"],
            "best_n": forms["n"],
        }
        yield pa.record_batch(columns)


def _find_neighbour_pairs(members: pa.RecordBatch) -> np.ndarray:
    """Return the neighbour pairs in sorted blocks as row indices.

    The shorter and longer words of a block have separate roots in the acceptor.
    """
    group_keys = (
        pc.dictionary_encode(members["cell"]).indices.to_numpy() * 2
        + members["extra"].to_numpy()
    )
    offsets = find_run_offsets(group_keys)
    lengths = pc.utf8_length(members["inside"]).to_numpy()
    code_points = np.full((len(members), lengths.max()), -1)
    text = flatten_bytes(members["inside"])[0].tobytes().decode()
    code_points[expand_indices(lengths)] = np.frombuffer(
        text.encode("utf-32-le"), "<u4"
    )
    reaches_end = members["reaches_end"].to_numpy(zero_copy_only=False)
    code_points[reaches_end, lengths[reaches_end] - 1] = END_MARK
    acceptor = Acceptor.minimal(code_points, expand_indices(np.diff(offsets))[0])

    group_keys = group_keys[offsets[:-1]]
    shorter = np.flatnonzero((group_keys % 2 == 0) & (np.diff(offsets) > 1))
    longer = np.flatnonzero(group_keys[1:] // 2 == group_keys[:-1] // 2) + 1
    root_pairs = np.stack(
        [np.concatenate([shorter, longer]), np.concatenate([shorter, longer - 1])],
        axis=1,
    )
    modes = np.repeat([TO_REPLACE, TO_DELETE], [len(shorter), len(longer)])
    origins, ranks = find_one_edit_pairs(
        acceptor, np.insert(acceptor.roots[root_pairs], 1, modes, axis=1)
    )
    return offsets[root_pairs[origins]] + ranks


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer jumping.

    Counts grow geometrically along a chain, so only a few iterations are needed.
    """
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    scratch = Scratch(forms.sparkSession)
    while True:
        joined = lookup_join(roots, roots.toDF("root", "further"), "root")
        with scratch:
            scratch = Scratch(forms.sparkSession)
            joined, metrics = scratch.keep_and_measure(
                joined, F.count("further").alias("moved")
            )
        roots = joined.selectExpr("word", "coalesce(further, root) AS root")
        if not metrics["moved"]:
            return roots
