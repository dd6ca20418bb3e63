"""Encode texts with a ``tokenizers`` byte-level BPE model, tokenizing each distinct word once per block."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tiffin.llm.pre_tokens import byte_level_pre_tokens
from tiffin.llm.ragged import to_binary_array, lengths_to_offsets, flatten_bytes

# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARACTERS = np.arange(256, dtype="<u2")
_BYTE_CHARACTERS[sorted(set(range(256)) - _PRINTABLE_BYTES)] = 0x100 + np.arange(
    256 - len(_PRINTABLE_BYTES)
)


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A tokenizer stored as its JSON definition. Special-token strings in the input are encoded as plain text."""

    definition: str

    @classmethod
    def from_file(cls, path: str) -> ByteLevelTokenizer:
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        options = (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        if config["normalizer"] or options != ("ByteLevel", False, True):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        return cls(definition)

    @property
    def id_type(self) -> np.dtype:
        """The smallest unsigned dtype that can hold every token id."""
        return _load_tokenizer(self.definition)[1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids with per-text offsets."""
        words, indices, offsets = byte_level_pre_tokens(texts)
        tokenize = _load_tokenizer(self.definition)[0].model.tokenize
        ids, lengths = [], []
        for tokens in map(tokenize, _to_byte_level_strings(words)):
            lengths.append(len(tokens))
            ids += [token.id for token in tokens]
        data, word_offsets = flatten_bytes(
            to_binary_array(
                np.array(ids, self.id_type), lengths_to_offsets(lengths)
            ).take(indices)
        )
        return data.view(self.id_type), word_offsets[offsets] // self.id_type.itemsize


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, np.dtype]:
    tokenizer = Tokenizer.from_str(definition)
    return tokenizer, np.min_scalar_type(
        max(tokenizer.get_vocab().values())
    ).newbyteorder("<")


def _to_byte_level_strings(words: pa.BinaryArray) -> Iterator[str]:
    data, offsets = flatten_bytes(words)
    characters = _BYTE_CHARACTERS[data].tobytes().decode("utf-16-le")
    return map(
        characters.__getitem__, map(slice, offsets[:-1].tolist(), offsets[1:].tolist())
    )
