"""Byte-level BPE merges as a Spark expression, using higher-order functions over a literal rank map."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

Ranks = Mapping[bytes, int]

# Each part of a word is packed into one integer. From high to low bits: its merge rank with the next part,
# its position in the word, and its token id. The smallest integer is therefore the next part to merge.
_ID_BITS, _RANK_SHIFT = 18, 45
_ID_MASK = (1 << _ID_BITS) - 1
_POSITION_MASK = (1 << _RANK_SHIFT) - 1 - _ID_MASK
_NO_MERGE = _ID_MASK << _RANK_SHIFT
_END_OF_WORD = 256
_MAX_LENGTH = 1 << _RANK_SHIFT - _ID_BITS
# Bytes consumed per stride, and the number of parts to backtrack on each attempt to append a stride.
_STRIDE, _REOPENED = 64, (2, 8, 64, _MAX_LENGTH)
# Spark map lookups are linear scans, so the rank map is bucketed into small maps by key modulo bucket count.
_RANKS_PER_MAP = 3


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, using an aggregate over an empty array so that ``value`` is evaluated only once."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def build_word_encoder(ranks: Ranks) -> Callable[[Column], Column]:
    """Build a function that encodes a word, given as a non-empty byte array of any length, to token ids."""
    if max(ranks.values()) >= _ID_MASK:
        raise ValueError(f"ranks must lie below {_ID_MASK}")
    first_parts = _build_initial_parts(ranks)
    rank_maps = _build_rank_maps(ranks)
    maps_literal = _large_literal(rank_maps, "array<map<string, bigint>>").cast(
        "array<map<bigint, bigint>>"
    )

    def get_merge_rank(maps: Column, left: Column, right: Column) -> Column:
        rank = let(
            F.shiftleft(left, _ID_BITS).bitwiseOR(right),
            lambda pair: maps[pair % len(rank_maps)][pair],
        )
        return F.coalesce(rank, F.lit(_NO_MERGE))

    return lambda word: let(
        maps_literal,
        lambda maps: _merge_in_strides(
            word,
            partial(_merge_from_position, first_parts, partial(get_merge_rank, maps)),
        ),
    )


def _large_literal(value: list, data_type: str) -> Column:
    """Serialize a large constant as one JSON string that Spark constant-folds during query planning."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _build_initial_parts(ranks: Ranks) -> Column:
    """Build a lookup table of initial packed parts, without positions, indexed by byte and next byte."""

    def pack_part(byte: int, next_byte: int) -> int:
        merge_rank = (
            _ID_MASK
            if next_byte == _END_OF_WORD
            else ranks.get(bytes([byte, next_byte]), _ID_MASK)
        )
        return merge_rank << _RANK_SHIFT | ranks[bytes([byte])]

    parts = [
        [pack_part(byte, next_byte) for next_byte in range(_END_OF_WORD + 1)]
        for byte in range(256)
    ]
    return _large_literal(parts, "array<array<bigint>>")


def _build_rank_maps(ranks: Ranks) -> list[dict[int, int]]:
    """Build bucketed maps of merge ranks for all id pairs whose concatenated bytes are in the vocabulary."""
    splits = (
        (piece[:offset], piece[offset:], rank)
        for piece, rank in ranks.items()
        for offset in range(1, len(piece))
    )
    pairs = {
        ranks[a] << _ID_BITS | ranks[b]: rank
        for a, b, rank in splits
        if a in ranks and b in ranks
    }
    maps: list[dict[int, int]] = [{} for _ in range(len(pairs) // _RANKS_PER_MAP | 1)]
    for pair, rank in pairs.items():
        maps[pair % len(maps)][pair] = rank << _RANK_SHIFT
    return maps


def _merge_in_strides(
    word: Column, merge_bytes: Callable[[Column, Column], Column]
) -> Column:
    """Apply merges one stride at a time, because merging a whole word at once is quadratic in its length.

    Each stride is merged together with the bytes of the last few parts. If the first of those parts is unchanged,
    no merge can affect earlier parts. Otherwise, backtrack further, to the start of the word if necessary.
    """

    def remerge_suffix(parts: Column, end: Column, prefix_length: Column) -> Column:
        def concat_if_stable(suffix: Column) -> Column:
            is_stable = (prefix_length == 0) | (
                suffix[0].bitwiseXOR(boundary_part).bitwiseAND(_ID_MASK) == 0
            )
            return F.when(is_stable, F.concat(F.slice(parts, 1, prefix_length), suffix))

        boundary_part = F.get(parts, prefix_length)
        start = F.shiftright(
            F.coalesce(boundary_part, F.lit(0)).bitwiseAND(_POSITION_MASK), _ID_BITS
        ).cast("int")
        return let(
            let(
                start,
                lambda offset: let(
                    F.slice(word, offset + 1, end - offset),
                    lambda chunk: merge_bytes(chunk, offset),
                ),
            ),
            concat_if_stable,
        )

    def append_stride(parts: Column, stride_start: Column) -> Column:
        def try_backtrack(acc: Column, depth: Column) -> Column:
            prefix_length = F.greatest(F.size(parts) - depth, F.lit(0))
            return F.coalesce(
                acc, remerge_suffix(parts, stride_start + _STRIDE, prefix_length)
            )

        return F.aggregate(
            F.lit(list(_REOPENED)), F.lit(None).cast("array<bigint>"), try_backtrack
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.size(word) - 1, F.lit(_STRIDE)),
        F.array().cast("array<bigint>"),
        append_stride,
        lambda parts: F.transform(
            parts, lambda part: part.bitwiseAND(_ID_MASK).cast("int")
        ),
    )


def _merge_from_position(
    first_parts: Column,
    merger: Callable[[Column, Column], Column],
    word: Column,
    start: Column,
) -> Column:
    """Merge the bytes in ``word`` into packed parts, numbering their positions from ``start``.

    A sentinel that never merges is prepended so that every real part has a predecessor.
    """

    def init_part(byte: Column, position: Column) -> Column:
        next_byte = F.coalesce(
            F.get(word, position + 1), F.lit(_END_OF_WORD).cast("smallint")
        )
        return first_parts[byte][next_byte].bitwiseOR(
            F.shiftleft((start + position).cast("bigint"), _ID_BITS)
        )

    def merge_pair(parts: Column, best: Column, index: Column) -> Column:
        merged_id = F.shiftright(best, _RANK_SHIFT)
        prev_part = parts[index - 2]
        next_part = F.get(parts, index + 1)
        updated_parts = F.array(
            merger(prev_part.bitwiseAND(_ID_MASK), merged_id).bitwiseOR(
                prev_part.bitwiseAND(_POSITION_MASK | _ID_MASK)
            ),
            merger(merged_id, next_part.bitwiseAND(_ID_MASK))
            .bitwiseOR(best.bitwiseAND(_POSITION_MASK))
            .bitwiseOR(merged_id),
        )
        return F.concat(
            F.slice(parts, 1, index - 2),
            updated_parts,
            F.slice(parts, index + 2, _MAX_LENGTH),
        )

    def apply_best_merge(parts: Column, best: Column) -> Column:
        # Inside a lambda, counting is several times cheaper than array_position.
        index = F.size(
            F.filter(
                parts,
                lambda part: part.bitwiseAND(_POSITION_MASK)
                <= best.bitwiseAND(_POSITION_MASK),
            )
        )
        return F.when(
            best < _NO_MERGE, let(index, partial(merge_pair, parts, best))
        ).otherwise(parts)

    return F.aggregate(
        F.slice(word, 2, _MAX_LENGTH),
        F.concat(F.array(F.lit(_NO_MERGE | _ID_MASK)), F.transform(word, init_part)),
        lambda parts, _: let(F.array_min(parts), partial(apply_best_merge, parts)),
        lambda parts: F.slice(parts, 2, _MAX_LENGTH),
    )
