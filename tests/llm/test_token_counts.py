import tracemalloc

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import rows
from tiffin.llm import queries
from tiffin.llm.token_counts import PrefixTrie, UnigramModel, count_tokens

TOY_VOCAB = {
    "a": -2.0,
    "b": -2.0,
    "ab": -4.0,
    "ba": -2.5,
    "aab": -3.0,
    "bbab": -1.0,
    " ": -1.0,
    " a": -1.5,
}


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_sentencepiece(
        queries.get_tokenizer_path("piece_bpe_32k.model")
    )


def reference_token_counts(model, texts):
    """Count tokens by running the Hugging Face Unigram tokenizer on each full text."""
    byte_fallback = [(f"<0x{byte:02X}>", -20.0) for byte in range(256)]
    tokenizer = Tokenizer(
        Unigram(
            [("<unk>", -20.0), *byte_fallback, *model.log_probabilities.items()],
            0,
            True,
        )
    )
    return [len(tokenizer.encode(f" {text}")) if text else 0 for text in texts]


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece in filter(word.startswith, TOY_VOCAB):
        yield from (
            [piece, *rest] for rest in enumerate_segmentations(word[len(piece) :])
        )


@given(st.lists(st.text("ab ", min_size=1, max_size=9)))
def test_trie_finds_best_segmentation_and_scores_each_prefix_once(words):
    trie = PrefixTrie(UnigramModel(TOY_VOCAB))
    for word in sorted(words):
        _, expected_count = min(
            (-sum(map(TOY_VOCAB.get, pieces)), len(pieces))
            for pieces in enumerate_segmentations(word)
        )
        assert trie.insert(word.encode())[1] == expected_count
    assert len(trie) == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_peak_memory_is_bounded_for_long_pre_tokens():
    words = sorted(
        ("ab" * 17_000 + generate_text(seed, 800, "ab").replace(" ", "")).encode()
        for seed in range(8)
    )
    model = UnigramModel(TOY_VOCAB)
    separate_trie_results = [PrefixTrie(model).insert(word) for word in words]
    tracemalloc.start()
    shared_trie_results = list(map(PrefixTrie(model).insert, words))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert shared_trie_results == separate_trie_results and peak_bytes < 4_000_000


def test_sample_counts_match_unigram_and_approximate_sentencepiece_bpe(
    spark, sample, sample_texts, model
):
    texts = [text for _, text in sorted(sample_texts.items())]
    counts = [count for _, count, _ in rows(queries.token_counts(spark, sample))]
    assert counts == reference_token_counts(model, texts)
    bpe_encodings = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path("piece_bpe_32k.model")
    ).encode(texts)
    assert sum(counts) == pytest.approx(sum(map(len, bpe_encodings)), rel=0.05)


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_edge_case_counts_match_reference_regardless_of_block_size(
    spark, model, block_bytes
):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "ab" * 100_000]
    docs_df = create_documents_df(
        spark, [(None, "no id"), *((len(text or ""), text) for text in texts)]
    ).coalesce(2)
    expected = sorted(
        zip(
            (len(text or "") for text in texts),
            reference_token_counts(model, texts),
            strict=True,
        )
    )
    assert rows(count_tokens(docs_df, model, block_bytes), "doc_id", "n_tokens") == [
        (None, 2),
        *expected,
    ]


def test_scores_match_hand_computed_values(spark):
    docs_df = create_documents_df(spark, [(1, "aab"), (2, "a▁ab"), (3, "é"), (4, None)])
    assert rows(count_tokens(docs_df, UnigramModel(TOY_VOCAB))) == [
        (1, 2, -4.0),
        (2, 3, -5.0),
        (3, 3, -29.0),
        (4, 0, 0.0),
    ]


def test_empty_table(spark):
    assert (
        rows(count_tokens(create_documents_df(spark, []), UnigramModel(TOY_VOCAB)))
        == []
    )
