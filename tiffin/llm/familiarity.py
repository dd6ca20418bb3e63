"""Score texts by their byte trigram overlap with a model's training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tiffin.llm.ragged import lengths_to_offsets

# Map every byte that cannot be part of a letter in lowercased UTF-8 to a space.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).islower() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class TrigramProfile:
    """Frequent byte trigrams centered on a letter, stored in ``usual`` as packed integers."""

    usual: np.ndarray

    @classmethod
    def of(
        cls, texts_by_language: Sequence[Sequence[bytes]], coverage: float = 0.99
    ) -> TrigramProfile:
        """Build a profile from the most frequent trigrams that account for ``coverage`` of each language's total."""
        frequent_trigrams = []
        for texts in texts_by_language:
            trigrams, is_letter = _extract_trigrams(texts)
            distinct, counts = np.unique(trigrams[is_letter], return_counts=True)
            sorted_counts = np.sort(counts)
            min_count = sorted_counts[
                np.cumsum(sorted_counts) > (1 - coverage) * counts.sum()
            ].min(initial=counts.sum())
            frequent_trigrams.append(distinct[counts >= min_count])
        return cls(np.unique(np.concatenate(frequent_trigrams)))

    def familiar_shares(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the fraction of each lowercased text's trigrams found in the profile, or 0 if it has none."""
        (trigrams, is_letter), starts = (
            _extract_trigrams(texts),
            lengths_to_offsets([len(text) + 1 for text in texts])[:-1],
        )
        match_counts, letter_counts = (
            np.add.reduceat(mask, starts, dtype=np.int32)
            for mask in (self._table[trigrams], is_letter)
        )
        return match_counts / np.maximum(letter_counts, 1)

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(1 << 24, bool)
        table[self.usual] = True
        return table


def _extract_trigrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed trigram centered on each byte and a mask of the bytes that belong to letters.

    Both arrays include an entry for a trailing space after each text.
    """
    data = np.frombuffer(
        b" ".join([b"", *texts, b" "]).translate(_LETTER_TRANSLATION_TABLE), np.uint8
    ).astype(np.int32)
    return data[:-2] << 16 | data[1:-1] << 8 | data[2:], data[1:-1] != ord(" ")
