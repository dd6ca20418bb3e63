import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    reference_connected_components,
    generate_text,
)
from tests.support import rows
from tiffin.llm import line_dedup, queries
from tiffin.llm.line_dedup import dedup_lines
from tiffin.llm.minhash import MinHash


def shingles(line):
    return {line[start : start + 7] for start in range(max(len(line) - 6, 1))}


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_dedup(texts):
    lines = {
        (doc_id, pos): line
        for doc_id, text in texts.items()
        for pos, line in enumerate(text.split("\n"))
    }
    shingle_sets = {key: shingles(line) for key, line in lines.items() if line.strip()}
    candidate_pairs = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 0.8 <= len(shingle_sets[a]) / len(shingle_sets[b]) <= 1.25
    )
    roots = reference_connected_components(
        shingle_sets,
        (
            (a, b)
            for a, b in candidate_pairs
            if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
        ),
    )
    expected = []
    for doc_id, text in sorted(texts.items()):
        doc_lines = text.split("\n")
        removed = [
            pos
            for pos in range(len(doc_lines))
            if roots.get((doc_id, pos), (doc_id, pos)) != (doc_id, pos)
        ]
        deduped_text = "\n".join(
            line for pos, line in enumerate(doc_lines) if pos not in removed
        )
        expected.append((doc_id, deduped_text, len(doc_lines), removed))
    return expected


def test_smallest_sample_matches_brute_force(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    expected = brute_force_dedup(
        dict(rows(queries.read_table(spark, sf_dir, "documents"), "doc_id", "text"))
    )
    assert rows(queries.deduplicated_lines(spark, sf_dir)) == expected
    assert any(removed for *_, removed in expected)


@pytest.mark.parametrize("most_hot_keys", [0, 5, 1000])
def test_transitive_matches_near_misses_and_hot_keys_across_cells(
    spark, monkeypatch, most_hot_keys
):
    monkeypatch.setattr(line_dedup, "_KEYS_PER_CELL", 500)
    monkeypatch.setattr(line_dedup, "_SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(line_dedup, "_MOST_HOT_KEYS", most_hot_keys)
    footer = generate_text("footer", 30)
    prefix = generate_text("short", 6)
    base_text = generate_text("ribbon", 200)
    texts = {
        n: f"{footer} page {n}\n{prefix} {generate_text(n, 1)}\n\n{base_text[12 * n : 12 * n + 200]}\n{generate_text(n, 20)}"
        for n in range(90)
    }
    expected = brute_force_dedup(texts)
    assert (
        rows(dedup_lines(create_documents_df(spark, texts.items()), slice_size=10))
        == expected
    )
    assert expected[0][3] == [] and {0, 3} <= set(expected[50][3])


def test_frequent_footer_does_not_skew_cell_sizes(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_KEYS_PER_CELL", 50)
    monkeypatch.setattr(line_dedup, "_SAMPLE_SHARE", 0.5)
    line_expr = f"IF(id % 3 = 0, concat('{generate_text('footer', 30)} ', id), sha2(string(id), 256)) AS line"
    lines_df = spark.range(0, 960, 1, 40).selectExpr("id AS node", line_expr)
    cells_df = line_dedup._build_key_cells(lines_df, 960, MinHash(bands=1))
    sizes = [
        size
        for _, size in rows(
            cells_df.selectExpr("cell", "explode(keys)").groupBy("cell").count()
        )
    ]
    assert sum(sizes) == 960 and max(sizes) < 80


def test_many_long_near_duplicates_are_compared_in_bounded_memory(spark):
    class MemoryCheckedMinHash(MinHash):
        def shared_shingles(self, lines):
            tracemalloc.start()
            shared_counts = MinHash.shared_shingles(self, lines)
            _, peak = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            assert peak < 200e6, f"{len(lines)} lines took {peak} bytes"
            return shared_counts

    long_text = generate_text(0, 20_000)
    docs = create_documents_df(spark, [(n, f"{long_text} {n}") for n in range(64)])
    removed = rows(dedup_lines(docs, MemoryCheckedMinHash()), "doc_id", "removed_lines")
    assert removed == [(0, []), *((n, [0]) for n in range(1, 64))]


def test_removes_out_of_order_duplicates_across_partitions(spark):
    footer = generate_text("footer", 20)
    texts = {
        n: f"ok\n{footer}\n{generate_text(n % 30, 9)}\n{footer} {n % 4}\n{n % 7}"
        for n in reversed(range(60))
    }
    assert rows(
        dedup_lines(create_documents_df(spark, texts.items()).repartition(11))
    ) == brute_force_dedup(texts)


@pytest.mark.parametrize("length", [15, 42, 186, 1806])
def test_lsh_has_high_recall_at_similarity_threshold(length):
    shift = (length - 6) // 9
    base_texts = [generate_text(seed, length // 3 + 5) for seed in range(400)]
    left = [text[:length] for text in base_texts]
    right = [text[shift : shift + length] for text in base_texts]
    assert jaccard(shingles(left[0]), shingles(right[0])) == 0.8
    minhash = MinHash()
    assert (
        minhash.signatures(left) == minhash.signatures(right)
    ).mean() == pytest.approx(0.8, abs=0.01)
    assert (minhash.band_keys(left) == minhash.band_keys(right)).any(
        axis=1
    ).mean() >= 0.99
    assert not (
        minhash.band_keys(left) == np.roll(minhash.band_keys(right), 1, axis=0)
    ).any()


def test_edge_case_rows(spark):
    long_text = generate_text(0, 60_000)
    records = [(None, "no id"), (1, None), (2, ""), (3, "a\n\n a\na\n \nno id\n")]
    records += [(4, "🙂"), (4, "🙂"), (5, long_text), (6, long_text + "!")]
    assert rows(dedup_lines(create_documents_df(spark, records))) == [
        (None, "no id", 1, []),
        (1, None, 0, []),
        (2, "", 1, []),
        (3, "a\n\n a\n \n", 7, [3, 5]),
        (4, "🙂", 1, []),
        (4, "🙂", 1, []),
        (5, long_text, 1, []),
        (6, "", 1, [0]),
    ]


def test_splits_only_on_line_feeds_and_preserves_unicode_blank_lines(spark):
    blank_lines = "\u00a0\u3000\n\r\n\u00a0\u3000"
    records = [
        (1, blank_lines),
        (2, "é\r\né\u2028é\né\r"),
        (3, f"é\u2028é\n{blank_lines}"),
    ]
    assert rows(dedup_lines(create_documents_df(spark, records))) == [
        (1, blank_lines, 3, []),
        (2, "é\r\né\u2028é", 3, [2]),
        (3, blank_lines, 4, [0]),
    ]


def test_empty_table(spark):
    assert rows(dedup_lines(create_documents_df(spark, []))) == []


@given(
    st.lists(
        st.text("ab\0é你\U0010ffff", min_size=7, max_size=30), min_size=1, max_size=5
    )
)
def test_shared_shingle_counts_are_exact_for_unicode_text(lines):
    lines = [*lines, lines[0] + lines[-1]]
    assert MinHash().shared_shingles(lines).tolist() == [
        [len(shingles(a) & shingles(b)) for b in lines] for a in lines
    ]
