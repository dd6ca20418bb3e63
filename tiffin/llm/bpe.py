"""Byte-level BPE encoding and decoding. Merges run as Spark expressions over distinct words.

The most frequent words in the corpus are encoded once and broadcast as a size-limited lookup table.
Each task then packs a block of texts into one row containing the distinct words missing from that table
and the texts split into segments (``stretches``). A segment either references a missing word or holds
known token ids. The missing words are encoded within that row. This avoids shuffling the texts, whereas
joining the encoded words back would shuffle every word occurrence.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.bpe_fold import Ranks, let, build_word_encoder
from tiffin.llm.pre_tokens import byte_level_pre_tokens
from tiffin.llm.ragged import flatten_bytes
from tiffin.llm.tasks import (
    Batches,
    map_batches,
    releasing_shuffles,
    rebatch_by_bytes,
    text_or_empty,
)
from tiffin.storage.scratch import Scratch

_BLOCK_SCHEMA = """words array<array<smallint>>,
    docs array<struct<doc_id: bigint, stretches: array<struct<word: int, ids: array<int>>>>>"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read ranks from a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(piece): int(rank) for piece, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Ranks,
    common_bytes: int = 8 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, without special tokens. Null text is treated as empty.

    Text is split into words by ``BYTE_LEVEL_PATTERN``. A word in the vocabulary becomes a single token. In any
    other word, the lowest-ranked adjacent pair is merged, leftmost first, until no pair has a rank.
    ``common_bytes`` caps the total size of the frequent words that are broadcast. Neither it nor
    ``block_bytes`` affects the result.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a rank for every single byte")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    encode_word = build_word_encoder(ranks)
    frequent_words = _encode_frequent_words(
        texts, encode_word, common_bytes, block_bytes
    )
    # Lookups use the first match, so a vocabulary word stays one token regardless of how it would merge.
    vocab = pa.table(
        [list(ranks), [[rank] for rank in ranks.values()]], frequent_words.schema
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        pa.concat_tables([vocab, frequent_words])
    )

    def build_block_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            _build_block_row(block, broadcast_lookup.value)
            for block in rebatch_by_bytes(batches, block_bytes)
        )

    def assemble_docs(encoded_words: Column) -> Column:
        def resolve_ids(segment: Column) -> Column:
            return F.coalesce(encoded_words[segment["word"]], segment["ids"])

        return F.transform(
            "docs",
            lambda doc: F.struct(
                doc["doc_id"], F.transform(doc["stretches"], resolve_ids)
            ),
        )

    encoded_docs = map_batches(texts, build_block_rows, _BLOCK_SCHEMA).select(
        F.inline_outer(let(F.transform("words", encode_word), assemble_docs))
    )
    return encoded_docs.toDF("doc_id", "ids").withColumn("ids", F.flatten("ids"))


def decode(ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. Null input returns null, and an out-of-range id raises an error."""
    pieces = {rank: piece for piece, rank in ranks.items()}
    return concat_pieces(
        ids, [pieces.get(rank, b"") for rank in range(max(pieces) + 1)]
    )


def concat_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    """Concatenate the binary pieces indexed by ``ids``."""
    piece_array = F.from_json(
        F.lit(json.dumps([base64.b64encode(piece).decode() for piece in pieces])),
        "array<binary>",
    )
    # Only strings can be concatenated in linear time. The casts preserve every byte, even invalid UTF-8.
    lookup_table = piece_array.cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda token_id: lookup_table[token_id]), ""
    ).cast("binary")


def _encode_frequent_words(
    texts: DataFrame,
    encode_word: Callable[[Column], Column],
    max_bytes: int,
    block_bytes: int,
) -> pa.Table:
    """Return ``word`` and ``ids`` for the most frequent words, up to a total word size of ``max_bytes``."""

    def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, block_bytes):
            words, word_indices, _ = byte_level_pre_tokens(block["text"])
            yield pa.record_batch({"word": words, "count": np.bincount(word_indices)})

    counts = (
        map_batches(texts, count_words, "word binary, count bigint")
        .groupBy("word")
        .sum()
        .toDF("word", "count")
    )
    repeated = counts.filter("count > 1").selectExpr(
        "word", "int(8 * log2(count)) AS level"
    )
    word_bytes = F.expr(
        "transform(sequence(1, length(word)), n -> smallint(conv(hex(substring(word, n, 1)), 16, 10)))"
    )
    with Scratch(texts.sparkSession) as scratch, releasing_shuffles(texts.sparkSession):
        repeated = scratch.keep(repeated)
        # Find the frequency cutoff from a histogram of at most 512 levels to avoid a global sort of the words.
        sizes = sorted(
            repeated.groupBy("level").agg(F.sum(F.length("word"))).collect(),
            reverse=True,
        )
        cumulative_sizes = accumulate(size for _, size in sizes)
        levels = [
            level
            for (level, _), total in zip(sizes, cumulative_sizes, strict=True)
            if total <= max_bytes
        ]
        return (
            repeated.filter(F.col("level").isin(levels))
            .select("word", let(word_bytes, encode_word).alias("ids"))
            .toArrow()
        )


def _build_block_row(block: pa.RecordBatch, lookup_table: pa.Table) -> pa.RecordBatch:
    """Build one row with the bytes of the words missing from the lookup table and the texts split around them."""
    words, word_indices, doc_offsets = byte_level_pre_tokens(block["text"])
    lookup_table = lookup_table.filter(pc.is_in(lookup_table["word"], words))
    ids = (
        lookup_table["ids"]
        .take(pc.index_in(words, lookup_table["word"]))
        .combine_chunks()
    )
    is_missing = ids.is_null().to_numpy(zero_copy_only=False)
    data, word_offsets = flatten_bytes(words.filter(is_missing))

    missing_positions = np.flatnonzero(is_missing[word_indices])
    occurrence_ids = ids.take(word_indices)
    segment_offsets = np.unique(
        np.concatenate([doc_offsets, missing_positions, missing_positions + 1])
    )
    first_words = word_indices[segment_offsets[:-1]]
    segments = _to_struct_array(
        word=pa.array(
            np.cumsum(is_missing, dtype=np.int32)[first_words] - 1,
            mask=~is_missing[first_words],
        ),
        ids=pa.ListArray.from_arrays(
            occurrence_ids.offsets.take(segment_offsets), occurrence_ids.values
        ),
    )
    segments_by_doc = pa.ListArray.from_arrays(
        np.searchsorted(segment_offsets, doc_offsets), segments
    )
    columns = {
        "words": pa.ListArray.from_arrays(word_offsets, data.astype(np.int16)),
        "docs": _to_struct_array(doc_id=block["doc_id"], stretches=segments_by_doc),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(rows)], rows)
            for name, rows in columns.items()
        }
    )


def _to_struct_array(**fields: pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
