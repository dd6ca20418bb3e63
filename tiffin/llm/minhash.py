"""MinHash on character shingles: LSH band keys for candidate generation, and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tiffin.llm.ragged import lengths_to_offsets

_EMPTY_HASH = np.uint32(2**32 - 1)
_MATRIX_CELLS = 1 << 20
# Odd multipliers for bit mixing, keyed by word size: the golden ratio and a MurmurHash3 finalizer constant.
_MULTIPLIERS = {
    32: (0x9E3779B1, 0x85EBCA6B),
    64: (0x9E3779B97F4A7C15, 0xFF51AFD7ED558CCD),
}


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding lines whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles are ``shingle_chars`` characters long. Two lines are a candidate pair if all ``rows`` values
    match in any of the ``bands``. With the defaults, recall is 99.9% at the threshold and nearly 100% above 0.85.
    """

    shingle_chars: int = 7
    threshold: float = 0.8
    bands: int = 24
    rows: int = 6

    def signatures(self, lines: Sequence[str]) -> np.ndarray:
        """Compute a signature of ``bands * rows`` values per line. Each line must contain at least one shingle.

        Uses one permutation hashing (Li et al. 2012) with optimal densification (Shrivastava 2017): each bin
        keeps its minimum hash, and an empty bin copies the first non-empty bin in its own probe sequence.
        """
        num_bins, (code_points, lengths) = self.bands * self.rows, _to_code_points(
            lines
        )
        padded = np.pad(code_points, (0, self.shingle_chars))
        hashes = _hash_columns(
            [
                padded[shift : shift + len(code_points)]
                for shift in range(self.shingle_chars)
            ],
            32,
        )
        hashes[
            lengths_to_offsets(lengths)[1:, None] - np.arange(1, self.shingle_chars)
        ] = _EMPTY_HASH
        min_hashes = np.full(len(lines) * num_bins, _EMPTY_HASH)
        np.minimum.at(
            min_hashes,
            np.repeat(np.arange(len(lines)) * num_bins, lengths)
            + ((hashes >> 16) * num_bins >> 16),
            hashes,
        )

        signatures = min_hashes.copy()
        empty_indices = np.flatnonzero(min_hashes == _EMPTY_HASH)
        empty_bins = empty_indices % num_bins
        for probe_offsets in self._steps_to_lenders:
            signatures[empty_indices] = probed_hashes = min_hashes[
                empty_indices + probe_offsets[empty_bins]
            ]
            still_empty = np.flatnonzero(probed_hashes == _EMPTY_HASH)
            empty_indices = empty_indices[still_empty]
            empty_bins = empty_bins[still_empty]
        return signatures.reshape(len(lines), num_bins)

    def band_keys(self, lines: Sequence[str]) -> np.ndarray:
        """Return an integer LSH bucket key for each line and band."""
        signatures = self.signatures(lines).reshape(len(lines), self.rows, self.bands)
        band_ids = np.broadcast_to(
            np.arange(self.bands, dtype=np.uint32), (len(lines), self.bands)
        )
        return _hash_columns([band_ids, *signatures.swapaxes(0, 1)], 64).view(np.int64)

    def match(
        self, members: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of lines within each group whose exact Jaccard similarity meets the threshold."""
        pairs, num_buffered = [], 0
        groups = [
            (start, end) for start, end in pairwise(offsets.tolist()) if end - start > 1
        ]
        for start, end in groups:
            overlap = self.shared_shingles(members["line"][start:end].to_pylist())
            sizes = overlap.diagonal()
            pairs.append(
                np.argwhere(
                    overlap / (sizes[:, None] + sizes - overlap) >= self.threshold
                )
                + start
            )
            num_buffered += len(pairs[-1])
            if num_buffered >= _MATRIX_CELLS or (start, end) == groups[-1]:
                yield tuple(np.concatenate(pairs).T)
                pairs, num_buffered = [], 0

    def shared_shingles(self, lines: Sequence[str]) -> np.ndarray:
        """Count the distinct shingles shared by each pair of lines, as the incidence matrix times its transpose."""
        code_points, lengths = _to_code_points(lines)
        rows = np.repeat(np.arange(len(lines)), lengths - self.shingle_chars + 1)
        starts = np.arange(len(rows)) + rows * (self.shingle_chars - 1)
        columns, unique_codes = pd.factorize(self._exact_codes(code_points)[starts])
        overlap = np.zeros((len(lines), len(lines)))
        chunk_size = max(_MATRIX_CELLS // len(lines), 1)
        for chunk_start in range(0, len(unique_codes), chunk_size):
            incidence = np.zeros(
                (len(lines), min(chunk_size, len(unique_codes) - chunk_start)),
                np.float32,
            )
            in_chunk = (columns >= chunk_start) & (columns < chunk_start + chunk_size)
            incidence.ravel()[
                (rows * incidence.shape[1] + columns - chunk_start)[in_chunk]
            ] = 1
            overlap += incidence @ incidence.T
        return overlap

    def _exact_codes(self, code_points: np.ndarray) -> np.ndarray:
        """Encode the shingle at each position as a collision-free integer, factorizing codes to avoid overflow."""
        num_shingles = len(code_points) - self.shingle_chars + 1
        char_bits = int(code_points.max()).bit_length()
        codes = code_points[:num_shingles].astype(np.int64)
        used_bits = char_bits
        for shift in range(1, self.shingle_chars):
            if used_bits + char_bits > 63:
                codes, unique_codes = pd.factorize(codes)
                used_bits = len(unique_codes).bit_length()
            codes <<= char_bits
            codes |= code_points[shift : shift + num_shingles]
            used_bits += char_bits
        return mix_bits(codes.view(np.uint64))

    @cached_property
    def _steps_to_lenders(self) -> np.ndarray:
        """Relative probe offsets, indexed by attempt and bin. Each bin probes all bins in a fixed pseudorandom order."""
        num_bins = self.bands * self.rows
        sort_keys = mix_bits(
            np.arange(num_bins * num_bins, dtype=np.uint64) + np.uint64(1)
        ).reshape(num_bins, num_bins)
        return np.argsort(sort_keys, axis=0) - np.arange(num_bins)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned integers in place."""
    bits = 8 * values.itemsize
    for multiplier in _MULTIPLIERS[bits]:
        values ^= values >> bits // 2
        values *= multiplier
    values ^= values >> bits // 2
    return values


def _to_code_points(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all lines and the length of each line."""
    return np.frombuffer("".join(lines).encode("utf-32-le"), "<u4"), np.fromiter(
        map(len, lines), np.int64, len(lines)
    )


def _hash_columns(columns: Sequence[np.ndarray], bits: int) -> np.ndarray:
    hashes = np.ones(columns[0].shape, f"uint{bits}")
    for column in columns:
        hashes *= _MULTIPLIERS[bits][0]
        hashes += column
    return mix_bits(hashes)
