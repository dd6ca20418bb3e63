import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import rows
from tiffin.llm import queries
from tiffin.llm.mixture import CREDIT_PER_TOKEN, Paths, RoundRobin
from tiffin.llm.packing import assemble_sequences, pack
from tiffin.llm.token_ids import ByteLevelTokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelTokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))


def reference_token_ids(texts):
    hf_tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens = True
    encodings = hf_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


def reference_round_robin(sizes, weights, window):
    """Yield each token's (queue, position) in order, using sequential deficit round-robin."""
    emitted = [0] * len(sizes)
    deficits = [0] * len(sizes)
    while active_queues := [
        queue for queue, size in enumerate(sizes) if emitted[queue] < size
    ]:
        for queue in active_queues:
            deficits[queue] += round(
                weights[queue]
                / sum(weights[q] for q in active_queues)
                * window
                * CREDIT_PER_TOKEN
            )
            while deficits[queue] >= CREDIT_PER_TOKEN and emitted[queue] < sizes[queue]:
                yield queue, emitted[queue]
                emitted[queue] += 1
                deficits[queue] -= CREDIT_PER_TOKEN


def contiguous_length(spans):
    """Return the total length of the spans, asserting that they start at 0 and have no gaps or overlaps."""
    end = 0
    for start, length in sorted(spans):
        assert start == end and length > 0
        end += length
    return end


@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 50)), min_size=1, max_size=6),
    st.integers(1, 20),
)
def test_token_placement_matches_reference_round_robin(queues, window):
    sizes, weights = zip(*queues, strict=True)
    spans = np.array(
        [
            (q, pos, min(7, size - pos))
            for q, size in enumerate(sizes)
            for pos in range(0, size, 7)
        ]
    )
    placements = {}
    for pieces in RoundRobin.over(sizes, weights, window).cut(*spans.reshape(-1, 3).T):
        for span_index, start, length, sequence, offset in pieces.T:
            queue, span_start, _ = spans[span_index]
            assert offset + length <= window
            placements |= {
                sequence * window + offset + n: (queue, span_start + start + n)
                for n in range(length)
            }
    assert placements == dict(enumerate(reference_round_robin(sizes, weights, window)))


def test_packs_all_sample_tokens_into_full_windows(spark, sample, sample_texts):
    token_ids = dict(
        zip(sample_texts, reference_token_ids(sample_texts.values()), strict=True)
    )
    by_doc = defaultdict(list)
    by_sequence = defaultdict(list)
    for doc_id, start, length, checksum, doc_tokens, sequence, offset in rows(
        queries.packed_pieces(spark, sample)
    ):
        assert (checksum, doc_tokens) == (
            zlib.crc32(token_ids[doc_id][start : start + length]),
            len(token_ids[doc_id]),
        )
        by_doc[doc_id].append((start, length))
        by_sequence[sequence].append((offset, length))
    assert {doc_id: contiguous_length(pieces) for doc_id, pieces in by_doc.items()} == {
        n: len(token_ids[n]) for n in token_ids
    }
    *full_lengths, last_length = (
        contiguous_length(by_sequence[sequence]) for sequence in range(len(by_sequence))
    )
    assert set(full_lengths) == {2048} and last_length <= 2048


def test_windows_match_mixture_weights_regardless_of_partitioning(spark, tokenizer):
    sources = ["web"] * 60 + ["books"] * 10 + ["code"] * 20 + [None, "tiny"] * 5
    docs_df = create_documents_df(
        spark,
        [(n, generate_text(n, 60), None, source) for n, source in enumerate(sources)],
    )
    options = {"end_id": 1, "window": 100, "mixture": {"books": 0.555, "absent": 0.1}}
    pieces = rows(pack(docs_df.repartition(7), tokenizer, **options))
    assert pieces == rows(pack(docs_df.coalesce(1), tokenizer, **options))

    book_tokens = Counter()
    for doc_id, _, length, _, _, sequence, _ in pieces:
        book_tokens[sequence] += length * (sources[doc_id] == "books")
    counts_before_exhaustion = [
        book_tokens[sequence] for sequence in range(max(+book_tokens) - 1)
    ]
    target_count = 100 * 0.555 / 0.9
    assert len(counts_before_exhaustion) > 20 and all(
        abs(count - target_count) < 3 for count in counts_before_exhaustion
    )
    assert (
        abs(
            sum(counts_before_exhaustion) - target_count * len(counts_before_exhaustion)
        )
        < 3
    )


def test_windows_preserve_proportions_of_many_skewed_sources(spark, tokenizer):
    records = [
        (n, generate_text(n, 20 + 4000 // (n % 200 + 1)), None, f"site {n % 200}")
        for n in range(400)
    ]
    packed_df = pack(
        create_documents_df(spark, records), tokenizer, end_id=1, window=500
    )
    pieces = rows(packed_df, "doc_id", "sequence_id", "offset", "length")
    token_counts = np.zeros((200, max(sequence for _, sequence, _, _ in pieces) + 1))
    for doc_id, sequence, _, length in pieces:
        token_counts[doc_id % 200, sequence] += length
    assert (
        contiguous_length(
            (sequence * 500 + offset, length) for _, sequence, offset, length in pieces
        )
        == token_counts.sum()
    )
    expected_counts = (
        np.outer(token_counts.sum(axis=1), token_counts.sum(axis=0))
        / token_counts.sum()
    )
    # Each level of the tree contributes less than one token of rounding error.
    assert np.abs((token_counts - expected_counts).cumsum(axis=1)).max() < np.log2(200)


@given(
    st.integers(1, 10**14),
    st.integers(1, 10**14),
    st.floats(0, 1, exclude_max=True),
    st.integers(0, 1),
)
def test_token_position_round_trips_for_large_sources(
    source_size, other_size, fraction, leaf
):
    path = Paths.of(
        np.array([leaf]), np.array([[source_size, source_size + other_size]])
    )
    position = min(int(source_size * fraction), source_size - 1)
    queue_position = path.position_in_queue(np.array([position]))
    turn, tokens_ahead = path.own_turn(np.array([queue_position, queue_position + 1]))
    assert (turn.ravel().tolist(), tokens_ahead) == ([position, position + 1], 0)


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer):
    long_text = generate_text(0, 30_000) + "a" * 9000
    records = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (60, long_text),
    ]
    windows = rows(
        assemble_sequences(
            pack(create_documents_df(spark, records), tokenizer, end_id=1, window=500),
            window=500,
            pad_id=7,
        )
    )
    expected = np.concatenate(reference_token_ids(text for _, text in records))
    padded = np.pad(expected, (0, -len(expected) % 500), constant_values=7)
    assert b"".join(ids for _, ids, _, _ in windows) == padded.tobytes()


def test_last_window_with_power_of_two_length_is_not_padded(spark, tokenizer):
    packed_df = pack(create_documents_df(spark, [(1, "a b c")]), tokenizer, end_id=1)
    assert rows(
        assemble_sequences(packed_df), "length(ids) / 4", "n_tokens", "piece_offsets"
    ) == [(4, 4, [0])]


def test_empty_table(spark, tokenizer):
    assert rows(pack(create_documents_df(spark, []), tokenizer, end_id=1)) == []


def test_rejects_invalid_settings(spark, tokenizer):
    with pytest.raises(ValueError, match="add up to 1"):
        pack(
            create_documents_df(spark, []),
            tokenizer,
            end_id=1,
            mixture={"a": 0.7, "b": 0.4},
        )
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))
