"""Bit-sliced Hamming distance computation over 64 fingerprints at a time.

Each block of 64 fingerprints is transposed into bit planes: word ``b`` holds bit ``b`` of each fingerprint,
one per *lane*. A single XOR then compares one probe bit with the whole block, and carry-save adders
accumulate the differences in counters that are also bit-sliced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = 64
LANES = 64
_PLANES_PER_STEP = 8
_ALL_BITS_MASK = np.uint64(2**64 - 1)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, least significant bit first."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed by bit and block. The last block is zero-padded."""
    return pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).T
    )


def find_close_pairs(
    fingerprints: np.ndarray, group_offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all fingerprint pairs in the same group that differ in at most ``radius`` bits.

    Each fingerprint probes the blocks that hold the rest of its group. All probes advance together, one
    block at a time, so memory usage is linear in the number of fingerprints.
    """
    planes = to_bit_planes(fingerprints)
    probe_indices = np.arange(len(fingerprints))
    ends = np.repeat(group_offsets[1:], np.diff(group_offsets))
    starts = probe_indices + 1
    while (active := starts < ends).any():
        probe_indices = probe_indices[active]
        starts = starts[active]
        ends = ends[active]
        blocks, first_lanes = np.divmod(starts, LANES)
        unused_lanes = np.maximum((blocks + 1) * LANES - ends, 0)
        lane_masks = (_ALL_BITS_MASK << first_lanes.astype(np.uint64)) & (
            _ALL_BITS_MASK >> unused_lanes.astype(np.uint64)
        )
        matched_indices, lane_masks = _match_within_radius(
            planes, fingerprints[probe_indices], blocks, lane_masks, radius
        )
        hits, hit_lanes = np.nonzero(unpack_bits(lane_masks))
        yield probe_indices[matched_indices[hits]], blocks[
            matched_indices[hits]
        ] * LANES + hit_lanes
        starts = (blocks + 1) * LANES


def _match_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of probes within ``radius`` of a selected lane in their block, and the matching lane masks."""
    # Initialize counters to their maximum minus ``radius``, so a lane overflows exactly when it exceeds the radius.
    counter_bits = max(radius.bit_length(), 3)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(
            len(probes), _ALL_BITS_MASK if initial_count >> bit & 1 else 0, np.uint64
        )
        for bit in range(counter_bits)
    ]
    candidates = np.arange(len(probes))
    for start_bit in range(0, BITS, _PLANES_PER_STEP):
        carries = [
            planes[bit, blocks] ^ -(probes >> bit & 1)
            for bit in range(start_bit, start_bit + _PLANES_PER_STEP)
        ]
        for counter in counters:
            carries = _carry_save_add(counter, carries)
        lane_masks = lane_masks & ~carries[0]
        active = np.flatnonzero(lane_masks)
        candidates, probes, blocks, lane_masks = (
            candidates[active],
            probes[active],
            blocks[active],
            lane_masks[active],
        )
        counters = [counter[active] for counter in counters]
    return candidates, lane_masks


def _carry_save_add(counter: np.ndarray, addends: list[np.ndarray]) -> list[np.ndarray]:
    """Add equal-weight words to ``counter`` in place, two at a time, and return the carries for the next bit."""
    carries = []
    for left, right in zip(addends[::2], [*addends[1::2], np.uint64(0)], strict=False):
        partial_sum = left ^ right
        carries.append(left & right | counter & partial_sum)
        counter ^= partial_sum
    return carries
