"""Pack documents into training windows that each contain the sources in fixed proportions.

Texts are tokenized once and materialized. A running sum, range-partitioned to handle skewed sources,
assigns each document a position in its source's queue. Using only that position and the round-robin
schedule, any task can split a document into pieces and assign them to windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.mixture import Paths, RoundRobin
from tiffin.llm.ragged import to_binary_array, lengths_to_offsets, flatten_bytes
from tiffin.llm.tasks import Batches, map_batches, rebatch_by_bytes, text_or_empty
from tiffin.llm.token_ids import ByteLevelTokenizer
from tiffin.operators.joins import lookup_join
from tiffin.operators.ordered import running_sum, scan
from tiffin.storage.scratch import Scratch

ID_TYPE = np.dtype("<u4")

_TEXT_BLOCK_BYTES = 16 << 20
_ID_BLOCK_BYTES = 2 << 20
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack(
    docs: DataFrame,
    tokenizer: ByteLevelTokenizer,
    end_id: int,
    window: int = 2048,
    mixture: Mapping[str, float] | None = None,
) -> DataFrame:
    """Pack documents into windows and return one row per document piece.

    Every token belongs to exactly one piece, and only the last window may be partially filled.

    The columns are ``doc_id``, the piece's ``start`` and ``length`` in its document, its ``ids`` as
    little-endian 32-bit integers, ``doc_tokens``, its ``sequence_id``, and its ``offset`` in that sequence.

    ``mixture`` maps sources to their share of every window. Unlisted sources split the remainder in
    proportion to their token counts, so by default every window matches the corpus distribution, regardless
    of the number of sources. When a source is exhausted, its share is redistributed to the others.

    ``end_id`` is appended to each document's token ids. Null texts and sources are treated as empty strings,
    queues are ordered by ``doc_id`` with nulls first, and duplicate rows are packed separately.
    """
    mixture = dict(mixture or {})
    if (
        window < 1
        or any(share <= 0 for share in mixture.values())
        or round(sum(mixture.values()), 9) > 1
    ):
        raise ValueError(
            "the window and all shares must be positive, and the shares add up to 1 at most"
        )
    scratch = Scratch(docs.sparkSession)
    tokenized = scratch.keep(_tokenize(docs, tokenizer, end_id))
    sources, round_robin = _assign_queues(tokenized, mixture, window, scratch)

    doc_lengths = tokenized.select("source", "doc_id", "checksum", "row", "doc_tokens")
    positions = scan(
        doc_lengths,
        ["source"],
        ["doc_id", "checksum", "row"],
        end=running_sum("doc_tokens"),
    )
    positions = lookup_join(positions, sources, "source", "inner").select(
        "row", "doc_tokens", "end", "queue", "leaf", "path"
    )
    positioned_docs = tokenized.select("row", "doc_id", "ids").join(positions, "row")
    return map_batches(
        positioned_docs,
        partial(_split_into_pieces, round_robin, tokenizer.id_type),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids``, unpadded ``n_tokens`` and ``piece_offsets``.

    A sequence is padded to ``window`` unless its length is a power of two.
    """
    grouped_pieces = pieces.groupBy("sequence_id").agg(
        F.expr("array_sort(collect_list(struct(offset, ids))) AS pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    padding_expr = f"unhex(repeat('{pad_hex}', IF(bit_count(n_tokens) = 1, 0, {window} - n_tokens)))"
    return grouped_pieces.selectExpr(
        "sequence_id",
        f"concat(aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)), {padding_expr}) AS ids",
        "n_tokens",
        "pieces.offset AS piece_offsets",
    )


def _tokenize(docs: DataFrame, tokenizer: ByteLevelTokenizer, end_id: int) -> DataFrame:
    """Tokenize documents and add a unique ``row`` id to distinguish duplicate rows.

    ``row`` is nondeterministic, so the result must be materialized before use.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, _TEXT_BLOCK_BYTES):
            ids, offsets = broadcast_tokenizer.value.encode(block["text"])
            lengths = np.diff(offsets) + 1
            terminated_ids = to_binary_array(
                np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
            )
            yield block.drop_columns("text").append_column(
                "doc_tokens", lengths
            ).append_column("ids", terminated_ids)

    source = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")
    texts = docs.select(F.col("doc_id").cast("bigint"), source, text_or_empty())
    tokenized = map_batches(
        texts,
        tokenize_blocks,
        "doc_id bigint, source string, doc_tokens bigint, ids binary",
    )
    return tokenized.withColumns(
        {"checksum": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
    )


def _assign_queues(
    tokenized: DataFrame, mixture: Mapping[str, float], window: int, scratch: Scratch
) -> tuple[DataFrame, RoundRobin]:
    """Return each source's ``queue``, ``leaf`` and ``path``, along with the round-robin schedule.

    Each source in ``mixture`` gets its own queue. The remaining sources share one queue as leaves of a tree.
    """
    queue = F.pmod(
        F.array_position(F.lit(list(mixture)).cast("array<string>"), F.col("source"))
        - 1,
        len(mixture) + 1,
    )
    sizes = ", ".join(
        f"coalesce(sum(tokens) FILTER (WHERE queue = {queue_id}), 0)"
        for queue_id in range(len(mixture) + 1)
    )
    totals = scratch.keep(
        tokenized.groupBy("source", queue.alias("queue")).agg(
            F.sum("doc_tokens").alias("tokens")
        )
    )
    sizes, num_sources = totals.selectExpr(f"array({sizes})", "count(*)").first()

    leaves = scan(totals, ["queue"], ["source"], so_far=running_sum("1L")).selectExpr(
        "*", "so_far - 1 AS leaf"
    )
    nodes_expr = f"transform(sequence(0, {max(num_sources - 1, 0).bit_length()}), level -> shiftright(leaf, level))"
    path_nodes = leaves.selectExpr("*", f"posexplode({nodes_expr}) AS (level, node)")
    node_keys = ["queue", "level", "node"]
    path_nodes = lookup_join(
        path_nodes,
        path_nodes.groupBy(node_keys).agg(F.sum("tokens").alias("size")),
        node_keys,
        "inner",
    )
    path = F.expr("sort_array(collect_list(size)) AS path")
    # Unlisted sources must be packed even if the shares sum to 1; a tiny weight schedules them last.
    weights = [*mixture.values(), max(1 - sum(mixture.values()), 1e-12)]
    return scratch.keep(
        path_nodes.groupBy("source", "queue", "leaf").agg(path)
    ), RoundRobin.over(sizes, weights, window)


def _split_into_pieces(
    round_robin: RoundRobin, id_type: np.dtype, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_bytes(batches, _ID_BLOCK_BYTES, "ids"):
        queues, doc_tokens, ends = (
            block[name].to_numpy() for name in ("queue", "doc_tokens", "end")
        )
        paths = Paths.of(
            block["leaf"].to_numpy(),
            block["path"].flatten().to_numpy().reshape(len(block), -1),
        )
        pieces = np.hstack(
            list(round_robin.cut(queues, ends - doc_tokens, doc_tokens, paths))
        )
        doc_indices, starts, lengths, sequence_ids, offsets = pieces[
            :, np.argsort(pieces[0], kind="stable")
        ]
        ids = flatten_bytes(block["ids"])[0].view(id_type).astype(ID_TYPE)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )
