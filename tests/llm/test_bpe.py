import random
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import rows
from tiffin.llm import bpe, queries
from tiffin.llm.pre_tokens import BYTE_LEVEL_PATTERN, byte_level_pre_tokens

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.get_tokenizer_path("byte_bpe_50k.tiktoken"))


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_round_trips(spark, texts, ranks, **options):
    encoded_df = bpe.encode(
        create_documents_df(spark, enumerate(texts)).coalesce(2), ranks, **options
    )
    result = rows(encoded_df.withColumn("decoded", bpe.decode(F.col("ids"), ranks)))
    encode = build_tiktoken_encoding(ranks).encode_ordinary
    assert result == [
        (n, encode(text or ""), (text or "").encode()) for n, text in enumerate(texts)
    ]


@settings(max_examples=1000)
@given(
    st.lists(
        st.text("'''   strevmld\n\t\x1c\x85\u00a0\u2003é你🙂7٣.", max_size=12)
        | st.text(max_size=5),
        max_size=5,
    )
)
def test_pre_tokenization_matches_regex(texts):
    unique_words, indices, offsets = byte_level_pre_tokens(
        pa.array(["sliced off", *texts])[1:]
    )
    words = [word.decode() for word in unique_words.take(indices).to_pylist()]
    expected = [regex.findall(BYTE_LEVEL_PATTERN, text) for text in texts]
    assert [words[start:end] for start, end in pairwise(offsets)] == expected
    assert len(unique_words) == len(set(words))


def test_sample_encoding_matches_tiktoken(spark, sample, sample_texts, ranks):
    encode = build_tiktoken_encoding(ranks).encode_ordinary
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array(encode(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids.tobytes()).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert rows(queries.bpe_round_trip(spark, sample)) == expected


def test_round_trips_edge_case_and_long_texts(spark, ranks):
    repeated_texts = [
        unit * repeats
        for unit in ("a", " ", "=", "你好", "ab")
        for repeats in (127, 253, 254, 255, 256, 20_001)
    ]
    assert_round_trips(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *repeated_texts,
            generate_text(0, 3000).replace(" ", ""),
            generate_text(1, 200) * 500,
        ],
        ranks,
    )


def test_shuffled_merge_ranks_match_tiktoken(spark):
    tokens = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=size)
    ]
    shuffled_ranks = BYTE_RANKS | {
        token: rank
        for rank, token in enumerate(random.Random(3).sample(tokens, 30), 256)
    }
    texts = [
        generate_text(seed, seed, "ab").replace(" ", "", seed - 3)
        for seed in [*range(90), 1, 2]
    ]
    assert_round_trips(spark, texts, shuffled_ranks, common_bytes=20, block_bytes=2000)


def test_round_trips_when_last_byte_shifts_all_preceding_merges(spark):
    word = bytes(
        [
            *range(1, 9),
            *range(14, 28),
            *range(33, 39),
            *range(40, 48),
            *range(58, 65),
            *range(91, 97),
        ]
    )
    word += word[::2] + word[::3]
    pairs = [word[i : i + 2] for i in reversed(range(len(word) - 1))]
    texts = [word[:end].decode() for end in (64, 65, 66, len(word))]
    assert_round_trips(
        spark, texts, BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    )


def test_encode_handles_null_ids_duplicates_and_empty_input(spark):
    docs = create_documents_df(spark, [(None, "a"), (1, "b"), (1, "b")])
    assert rows(bpe.encode(docs, BYTE_RANKS)) == [(None, [97]), (1, [98]), (1, [98])]
    assert rows(bpe.encode(create_documents_df(spark, []), BYTE_RANKS)) == []


def test_decode_preserves_invalid_utf8_and_rejects_unknown_ids(spark):
    assert rows(
        spark.range(1).select(bpe.decode(F.lit([255, 0, 195]), BYTE_RANKS))
    ) == [(b"\xff\x00\xc3",)]
    with pytest.raises(Exception, match="INVALID_ARRAY_INDEX"):
        spark.range(1).select(bpe.decode(F.lit([256]), BYTE_RANKS)).collect()


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="every single byte"):
        bpe.encode(create_documents_df(spark, []), {b"a": 0})
