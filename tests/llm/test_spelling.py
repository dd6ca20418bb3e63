"""Tests for spelling variant grouping against a brute-force reference. The words are synthetic."""

import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support import create_df, normalize_rows, rows
from tiffin.llm.automata import TO_DELETE, TO_REPLACE, Acceptor, find_one_edit_pairs
from tiffin.llm.spelling import group_variants, extract_words, build_vocabulary


def is_within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(longer) - len(shorter) > 1 or shorter == longer:
        return False
    prefix_length = len(os.path.commonprefix([shorter, longer]))
    return (
        longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(shorter) == len(longer)) :]
    )


def reference_variants(counts):
    neighbors = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    dominant_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(dominant_forms[word]) if word in dominant_forms else word

    return normalize_rows(
        (
            word,
            dominant_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(dominant_forms.get(word)),
        )
        for word, n in counts.items()
    )


def collect_variant_groups(spark, records, **options):
    words_df = create_df(spark, "word string, n bigint", records)
    conflicting_columns_df = words_df.withColumns(
        {name: F.lit("clash") for name in ("form", "root", "size", "start", "cell")}
    )
    return rows(group_variants(conflicting_columns_df, **options))


def build_acceptor(*languages):
    encoded_words = [
        [*map(ord, word), *[-1] * (8 - len(word))]
        for words in languages
        for word in words
    ]
    return Acceptor.minimal(
        np.array(encoded_words),
        np.repeat(range(len(languages)), list(map(len, languages))),
    )


def test_common_suffixes_share_states():
    acceptor = build_acceptor(["taps", "tips", "tops"], ["aps", "ips", "ops"], ["ps"])
    assert (len(acceptor.first_arc) - 1, len(acceptor.symbol)) == (5, 6)


@given(
    *(
        st.sets(st.text("abé", min_size=size, max_size=size), min_size=1, max_size=40)
        for size in (3, 4)
    )
)
def test_finds_each_one_edit_pair_exactly_once(short_words, long_words):
    word_lists = short_words, long_words = [
        sorted(f"{word}$" for word in words) for words in (short_words, long_words)
    ]
    acceptor = build_acceptor(short_words, long_words)
    short_root, long_root = acceptor.roots
    origins, ranks = find_one_edit_pairs(
        acceptor,
        np.array(
            [[short_root, TO_REPLACE, short_root], [long_root, TO_DELETE, short_root]]
        ),
    )
    actual = [
        (word_lists[origin][input_rank], short_words[output_rank])
        for origin, (input_rank, output_rank) in zip(origins, ranks, strict=True)
    ]
    candidates = [
        *itertools.combinations(short_words, 2),
        *itertools.product(long_words, short_words),
    ]
    assert sorted(actual) == sorted(
        pair for pair in candidates if is_within_one_edit(*pair)
    )


@pytest.mark.parametrize("cell_words", [20_000, 3])
def test_dense_vocabulary_matches_brute_force_regardless_of_cell_size(
    spark, cell_words
):
    rng = random.Random(5)
    words = {"".join(rng.choices("aab$é🙂", k=rng.randrange(8))) for _ in range(1500)}
    counts = {word: int(2 ** rng.uniform(0, 9)) for word in sorted(words)}
    assert collect_variant_groups(
        spark, counts.items(), cell_words=cell_words
    ) == reference_variants(counts)


def test_resolves_dominant_forms_with_ties_chains_and_invalid_rows(spark):
    chain = [
        ("colour", 3),
        ("color", 6),
        ("colon", 12),
        ("dolor", 12),
        ("colons", 20),
        ("colons", 3),
    ]
    assert collect_variant_groups(
        spark, [*chain, ("apart", 5), (None, 9), ("aparts", None), ("apar", 0)]
    ) == [
        ("apart", None, "apart", 5, 0, None),
        ("colon", None, "colon", 12, 2, None),
        ("colons", None, "colons", 23, 1, None),
        ("color", "colon", "colon", 6, 3, 12),
        ("colour", "color", "colon", 3, 1, 6),
        ("dolor", None, "dolor", 12, 1, None),
    ]


def test_very_long_words_and_long_chains(spark):
    long_word = "".join(random.Random(1).choices("acgt", k=3000))
    counts = {
        long_word: 9,
        long_word[1:]: 3,
        f"{long_word[:1500]}x{long_word[1501:]}": 4,
        f"{long_word}a": 30,
        long_word[::-1]: 3,
    }
    counts |= {"z" * (5 + step): 2**step for step in range(40)}
    assert collect_variant_groups(spark, counts.items()) == reference_variants(counts)


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLE École2école, a×b÷c",
        "ÉCOLE œuvre",
        "ÉCOLE œuvre",
        "four " * 100_000 + "Tails tails",
    ]
    words_df = extract_words(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    assert rows(build_vocabulary(words_df, min_count=2)) == [("tails", 2), ("École", 4)]
    assert {("a×b÷c", 1), ("école", 1), ("uvre", 2), ("four", 100_000)} <= set(
        rows(build_vocabulary(words_df, 4, 1))
    )


def test_empty_input_and_invalid_dominance(spark):
    vocabulary_df = build_vocabulary(extract_words(create_documents_df(spark, [])))
    assert rows(group_variants(vocabulary_df)) == []
    with pytest.raises(ValueError, match="circles"):
        group_variants(vocabulary_df, dominance=1)
