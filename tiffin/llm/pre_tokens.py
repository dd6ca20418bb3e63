"""Split a batch of texts into dictionary-encoded pre-tokens, so that each distinct one is tokenized only once."""

from __future__ import annotations

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from tiffin.llm.ragged import to_binary_array, expand_indices, flatten_bytes

# The pre-tokenization pattern for byte-level BPE, and the English contractions it matches first.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens.

    ``distinct`` is the dictionary, ``refers`` holds the dictionary index of each occurrence, and ``bounds``
    holds each text's offsets into ``refers``.
    """

    distinct: pa.BinaryArray
    refers: np.ndarray
    bounds: np.ndarray


def cut(
    data: np.ndarray, text_offsets: np.ndarray, is_token_start: np.ndarray
) -> PreTokens:
    """Split text bytes into pre-tokens at text boundaries and wherever ``is_token_start`` is true."""
    is_token_start = np.append(is_token_start, True)
    is_token_start[text_offsets] = True
    token_offsets = np.flatnonzero(is_token_start)
    encoded = to_binary_array(data, token_offsets).dictionary_encode()
    return PreTokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(token_offsets, text_offsets),
    )


def byte_level_pre_tokens(texts: pa.Array) -> PreTokens:
    """Pre-tokenize non-null texts with a vectorized equivalent of ``BYTE_LEVEL_PATTERN``."""
    data, text_offsets = flatten_bytes(texts)
    classes = _classify_bytes(data)
    is_text_start = np.zeros(len(data) + max(map(len, _CONTRACTIONS)), bool)
    is_text_start[text_offsets] = True
    is_token_start = is_text_start.copy()
    is_token_start[1 : len(data)] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run if more text follows; a plain space prefixes the next pre-token.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _BLANK)
        & (classes[1:] != _BLANK)
        & ~is_text_start[1 : len(data)]
    )
    is_token_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_token_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_token_start[: len(data)])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(contraction[1:], 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_token_start[matches + 1], is_token_start[matches + len(contraction)] = (
            False,
            True,
        )
    return cut(data, text_offsets, is_token_start[: len(data)])


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    table = _build_char_class_table()
    classes = np.frombuffer(bytearray(data).translate(table[:256].tobytes()), np.uint8)
    lead_positions = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    char_indices, offsets = expand_indices(sizes)
    positions = lead_positions[char_indices] + offsets
    sizes = sizes[char_indices]
    bits = (data[positions] & np.where(offsets, 0x3F, 0x7F >> sizes)) << 6 * (
        sizes - 1 - offsets
    )
    classes[positions] = table[np.add.reduceat(bits, np.flatnonzero(offsets == 0))][
        char_indices
    ]
    return classes


@cache
def _build_char_class_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_BLANK, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] = char_class
    return table
