"""Count tokens with a unigram tokenizer (Kudo 2018), reusing work across pre-tokens with a common prefix.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts the distinct
pre-tokens of a block of texts into a trie, and computes a forward score only when it adds a node. A pre-token's
terminal node stores its token count. No shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tiffin.llm.pre_tokens import PreTokens, cut
from tiffin.llm.ragged import lengths_to_offsets, flatten_bytes
from tiffin.llm.tasks import Batches, map_batches, rebatch_by_bytes

BLOCK_BYTES = 8 << 20

_SPACE_MARK = "▁"
# Byte-fallback tokens score this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
# Costs are packed integers: fixed-point negative log-probability in the high bits, token count in the low bits.
_UNITS_PER_NAT = 1 << 20
_TOKEN_LIMIT = 1 << 32
_MAX_CACHED_DEPTH = 1 << 14


class UnigramModel:
    """A vocabulary of pieces and their log-probabilities. Uncovered bytes fall back to single-byte tokens."""

    def __init__(self, log_probabilities: Mapping[str, float]) -> None:
        self.log_probabilities = dict(log_probabilities)

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load the pieces from a SentencePiece model file.

        The integer scores in a BPE model are merge ranks. They are converted to log-probabilities using
        Zipf's law, so token counts approximate that tokenizer's counts but may not match exactly.
        """
        processor = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        scores = [processor.get_score(piece_id) for piece_id in ids]
        if all(score.is_integer() for score in scores):
            harmonic = sum(1 / rank for rank in range(1, len(ids) + 1))
            scores = [-math.log(rank * harmonic) for rank in range(1, len(ids) + 1)]
        pieces = (
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in ids
        )
        return cls(dict(zip(pieces, scores, strict=True)))

    @cached_property
    def endings(self) -> dict[bytes, tuple[tuple[int, int], ...]]:
        """Map every prefix of a piece to the length and cost of each piece that is a suffix of that prefix."""
        fallback = min(self.log_probabilities.values(), default=0) - _FALLBACK_PENALTY
        scores = {bytes([byte]): fallback for byte in range(256)}
        scores |= {
            piece.encode(): score for piece, score in self.log_probabilities.items()
        }
        costs = {
            piece: round(-score * _UNITS_PER_NAT) * _TOKEN_LIMIT + 1
            for piece, score in scores.items()
        }
        prefixes = {piece[: end + 1] for piece in costs for end in range(len(piece))}
        return {
            text: tuple(
                (len(text) - start, costs[text[start:]])
                for start in range(len(text))
                if text[start:] in costs
            )
            for text in prefixes
        }

    @cached_property
    def _never_adjacent(self) -> np.ndarray:
        table = np.ones(1 << 16, bool)
        table[
            [
                a << 8 | b
                for piece in self.log_probabilities
                for a, b in pairwise(piece.encode())
            ]
        ] = False
        return table

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Split between bytes that are never adjacent in any piece. Every segmentation has a boundary there."""
        data, offsets = flatten_bytes(texts)
        return cut(
            data,
            offsets,
            self._never_adjacent[np.roll(data, 1).astype(np.uint16) << 8 | data],
        )


class PrefixTrie:
    """A byte trie of pre-tokens. Each node stores the cost and token count of its prefix's best segmentation.

    When pre-tokens are inserted in ascending order, each shares its longest common prefix with the previous one.
    Only that path is cached, up to ``_MAX_CACHED_DEPTH``, so memory usage does not depend on the text.
    """

    def __init__(self, model: UnigramModel) -> None:
        self._endings = model.endings
        self._reach = max(map(len, model.endings))
        self._last, self._scored = b"", 0
        self._forward = [0]
        # For each node, the start offset of the longest suffix that is also a prefix of some piece.
        self._open_from = [0]

    def __len__(self) -> int:
        """Return the number of prefixes scored so far."""
        return self._scored

    def insert(self, pre_token: bytes) -> tuple[int, int]:
        """Add any missing nodes and return the terminal node's fixed-point cost and token count."""
        endings = self._endings
        forward = self._forward
        match_starts = self._open_from
        prefix_len = 0
        for previous_byte, byte in zip(self._last, pre_token):
            if previous_byte != byte:
                break
            prefix_len += 1
        del forward[prefix_len + 1 :], match_starts[prefix_len + 1 :]
        start = match_starts[-1]
        for end in range(prefix_len + 1, len(pre_token) + 1):
            while (pieces := endings.get(pre_token[start:end])) is None:
                start += 1
            match_starts.append(start)
            forward.append(min([forward[-length] + cost for length, cost in pieces]))
            if not end % _MAX_CACHED_DEPTH:
                del (
                    forward[_MAX_CACHED_DEPTH + 1 : -self._reach],
                    match_starts[_MAX_CACHED_DEPTH + 1 :],
                )
        self._last, self._scored = (
            pre_token[:_MAX_CACHED_DEPTH],
            self._scored + len(pre_token) - prefix_len,
        )
        return divmod(forward[-1], _TOKEN_LIMIT)


def count_tokens(
    docs: DataFrame, model: UnigramModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` with the ``n_tokens`` and ``log_probability`` of each full text's most likely segmentation.

    As in SentencePiece, a space is prepended to the text and "▁" is treated as a space; nothing else is
    normalised. Ties go to the segmentation with the fewest tokens. Null and empty texts have zero tokens, and
    rows are not deduplicated. Each task holds one block of texts in memory, or a single text if that is larger.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            _count_block(block, broadcast_model.value)
            for block in rebatch_by_bytes(batches, block_bytes)
        )

    normalized_text = F.expr(
        f"IF(text != '', ' ' || replace(text, '{_SPACE_MARK}', ' '), '') AS text"
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), normalized_text)
    return map_batches(
        texts, count_partition, "doc_id bigint, n_tokens bigint, log_probability double"
    )


def _count_block(block: pa.RecordBatch, model: UnigramModel) -> pa.RecordBatch:
    distinct, indices, offsets = model.pre_tokens(block["text"])
    sort_order = pc.sort_indices(distinct).to_numpy()
    sorted_results = map(
        PrefixTrie(model).insert, distinct.take(sort_order).to_pylist()
    )
    results = np.fromiter(sorted_results, np.dtype((np.int64, 2)))[
        np.argsort(sort_order)
    ]
    costs, counts = (
        np.diff(lengths_to_offsets(values[indices])[offsets]) for values in results.T
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_tokens": counts,
            "log_probability": -costs / _UNITS_PER_NAT,
        }
    )
