"""Tests for the Merkle manifest against a pure-Python reference implementation."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import normalize_rows, rows
from tiffin.llm.merkle import Manifest, build_manifest, proof_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_digest(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_reference_tree(nodes, fan_out):
    """Return the Merkle root and each node's proof: its left and right siblings at every level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for position, proof in enumerate(proofs):
            group_index, slot = divmod(position // span, fan_out)
            proof.append(
                (
                    "".join(groups[group_index][:slot]),
                    "".join(groups[group_index][slot + 1 :]),
                )
            )
        nodes, span = [digest(*group) for group in groups], span * fan_out
    return nodes[0], proofs


def build_reference_manifest(records, fan_out=16):
    """Return the expected (doc_id, leaf, subroot, root, proof) row for each record."""
    by_source = defaultdict(list)
    for record in records:
        by_source[record[3]].append((record[0], reference_leaf_digest(*record)))
    sources = [
        normalize_rows(by_source[source])
        for (source,) in normalize_rows((source,) for source in by_source)
    ]
    trees = [
        build_reference_tree([leaf for _, leaf in leaves], fan_out)
        for leaves in sources
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return normalize_rows(
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for leaves, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs, strict=True
        )
        for (doc_id, leaf), proof in zip(leaves, proofs, strict=True)
    )


def generate_corpus(source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        (n * 7919 % 1009 - 500, f"Text {n}", "en", source, n)
        for n, source in enumerate(sources)
    ]


def test_proofs_match_reference_at_fan_out_boundaries(spark):
    source_sizes = {
        None: 2,
        "": 1,
        "a": 16,
        "B": 17,
        "é": 256,
        "￿": 257,
        "🙂": 15,
        **{f"s{n}": 1 for n in range(10)},
    }
    records = generate_corpus(source_sizes)
    assert rows(
        build_manifest(create_documents_df(spark, records).repartition(5)).proofs()
    ) == build_reference_manifest(records)


def test_deep_trees_handle_edge_cases_tied_ids_and_duplicates(spark):
    edge_cases = [
        (n % 3 or None, text, None, "odd", None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)])
    ]
    records = [
        *generate_corpus({"hot": 130, "x": 1, "y": 3, "z": 2}),
        *edge_cases,
        *edge_cases[:4],
    ]
    docs_df = create_documents_df(spark, records).withColumns(
        {name: F.lit(0) for name in ("tree", "leaf", "position", "copy")}
    )
    verification_df = build_manifest(docs_df, fan_out=2).verify(docs_df)
    assert rows(verification_df) == [
        (*row, row[3], True) for row in build_reference_manifest(records, fan_out=2)
    ]


def test_single_document_root_equals_leaf(spark):
    proofs_df = build_manifest(
        create_documents_df(spark, [(7, "é", "fr", None, 1)])
    ).proofs()
    leaf = digest("1:7", "-", "2:fr", "1:1", "2:é")
    assert rows(proofs_df.withColumn("proof", proof_digest(F.col("proof")))) == [
        (7, leaf, leaf, leaf, digest(""))
    ]


def test_saved_manifest_detects_changed_moved_and_missing_documents(spark, tmp_path):
    records = [(n, f"Text {n}", "en", f"s{n % 2}", 6) for n in range(40)] + [
        (40, None, "en", "s0", 0)
    ]
    build_manifest(create_documents_df(spark, records)).save(str(tmp_path / "manifest"))
    changed_records = [
        (1, "text 1", "en", "s1", 6),
        (2, "Text 2", "en", "s1", 6),
        *records[3:40],
        (40, "", "en", "s0", 0),
    ]
    verification_df = Manifest.load(spark, str(tmp_path / "manifest")).verify(
        create_documents_df(spark, [*changed_records, (99, "New")])
    )
    assert verification_df.count() == len(records)
    failed_rows = rows(
        verification_df.filter("NOT verified"), "doc_id", "folded_root IS NULL"
    )
    assert failed_rows == [(0, True), (1, False), (2, False), (40, False)]


def test_empty_input_and_invalid_fan_out(spark):
    empty_df = create_documents_df(spark, [])
    assert rows(build_manifest(empty_df).verify(empty_df)) == []
    with pytest.raises(ValueError, match="fan-out"):
        build_manifest(empty_df, fan_out=1)
