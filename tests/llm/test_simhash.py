import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_connected_components,
    generate_text,
)
from tests.support import create_df, normalize_rows, rows
from tiffin.llm import queries
from tiffin.llm.bit_slices import find_close_pairs
from tiffin.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    group_near_duplicates,
    cluster_fingerprints,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingle_starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_components(fingerprints, radius=4):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return reference_connected_components(fingerprints, edges)


def generate_fingerprint_cluster(size, flip_limit):
    """Generate fingerprints by flipping random bits of a fixed base fingerprint."""
    rng = np.random.default_rng(size)
    masks = [
        sum(
            1 << int(bit)
            for bit in set(rng.integers(64, size=rng.integers(flip_limit)))
        )
        for _ in range(size)
    ]
    return np.array(masks, np.uint64) ^ np.uint64(0xDEADBEEF12345678)


def test_sample_matches_brute_force(spark, sample, sample_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    component_ids = reference_components(fingerprints)
    assert rows(queries.near_duplicates(spark, sample)) == sorted(
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in fingerprints
    )
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "ÉCOLE Of A", "a b c d e", generate_text(0, 70_000)],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert SimHash().fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 17, 63])
def test_find_close_pairs_matches_brute_force(radius):
    fingerprints = generate_fingerprint_cluster(330, radius + 4)
    bounds = np.array([0, 1, 3, 64, 65, 128, 330])
    actual = sorted(
        pair
        for batch in find_close_pairs(fingerprints, bounds, radius)
        for pair in zip(*batch, strict=True)
    )
    groups = (combinations(range(start, end), 2) for start, end in pairwise(bounds))
    assert actual == [
        (a, b)
        for pairs in groups
        for a, b in pairs
        if int(fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "simhash", [SimHash(slice_size=16), SimHash(radius=3, key_blocks=1)]
)
def test_dense_near_duplicate_cluster_matches_reference_components(spark, simhash):
    fingerprints = generate_fingerprint_cluster(400, 9)
    fingerprints_df = create_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        enumerate(fingerprints.view(np.int64).tolist()),
    )
    expected = reference_components(
        dict(enumerate(fingerprints.tolist())), simhash.radius
    )
    assert rows(
        cluster_fingerprints(fingerprints_df, simhash), "doc_id", "component_id"
    ) == normalize_rows(expected.items())


def test_handles_null_blank_and_duplicate_rows(spark):
    text = generate_text(1, 3000)
    docs_df = create_documents_df(
        spark,
        [
            (5, text),
            (5, text),
            (7, text.upper() + " x"),
            (2, None),
            (3, " "),
            (None, ""),
            (9, "x"),
        ],
    )
    groups = rows(group_near_duplicates(docs_df), "doc_id", "component_id")
    assert groups == [(None, 2), (2, 2), (3, 2), (5, 5), (5, 5), (7, 5), (9, 9)]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [(2, None), (5, text), (9, "x")]


def test_tie_break_on_equal_id_and_text_is_order_independent(spark):
    docs_df = create_documents_df(
        spark, [(1, "a", "fr"), (1, "a", "de"), (2, "b", "de"), (2, "b", "fr")]
    ).coalesce(1)
    deduplicated_df = drop_near_duplicates(
        docs_df.selectExpr("*", "map('k', lang) AS notes")
    )
    assert rows(deduplicated_df, "doc_id", "notes.k") == [(1, "de"), (2, "de")]


def test_empty_table(spark):
    assert rows(group_near_duplicates(create_documents_df(spark, []))) == []
