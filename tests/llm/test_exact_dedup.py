from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, fetch_sql_rows
from tests.support import get_final_plan, normalize_rows, rows
from tiffin.llm import exact_dedup, queries
from tiffin.sql_specs import get_sql_spec

LONG_TEXT = "long " * 400_000
RECORDS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "A",
            "é",
            "e\u0301",
            LONG_TEXT,
            LONG_TEXT + "!",
            LONG_TEXT,
        ]
    ),
    (4, "a"),
    (14, "a"),
]


def expected_groups(records):
    ids_by_text = defaultdict(list)
    for doc_id, text in records:
        ids_by_text[text or ""].append(doc_id)
    return normalize_rows(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    )


def test_sample_matches_reference_sql(spark, sample):
    assert rows(queries.exact_copies(spark, sample)) == fetch_sql_rows(
        get_sql_spec("exact_copies"), sample
    )


@pytest.mark.parametrize(
    "digest", [exact_dedup.sha256, lambda text: F.length(text) % 3]
)
def test_groups_only_identical_texts_despite_hash_collisions(spark, digest):
    groups_df = exact_dedup.group_duplicates(
        create_documents_df(spark, RECORDS), salts=3, digest=digest
    )
    assert rows(groups_df.drop("digest")) == expected_groups(RECORDS)


def test_null_id_is_kept_only_if_text_is_unique(spark):
    groups_df = exact_dedup.group_duplicates(
        create_documents_df(spark, [(None, "a"), (1, "a"), (None, None)])
    )
    a_digest = sha256(b"a").hexdigest()
    empty_digest = sha256(b"").hexdigest()
    assert rows(groups_df) == [
        (None, None, 1, True, empty_digest),
        (None, 1, 2, False, a_digest),
        (1, 1, 2, True, a_digest),
    ]


def test_groups_skewed_text_without_python_udfs(spark):
    docs = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) AS text"
    )
    hot_key_df = (
        exact_dedup.group_duplicates(docs)
        .where("group_size > 1")
        .groupBy("keep_id", "group_size")
        .count()
    )
    assert rows(hot_key_df) == [(29_997, 10_000, 10_000)]
    assert not any(
        operator in get_final_plan(hot_key_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_dedup_keeps_one_complete_row_per_text(spark):
    docs = create_documents_df(
        spark,
        [
            (1, "a", "en"),
            (2, "a", "de"),
            (2, "a", "de"),
            (3, None),
            (4, ""),
            (None, "b"),
            (1, "c"),
        ],
    )
    deduped_df = exact_dedup.drop_duplicate_texts(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text", "lang") == [
        (None, "b", None),
        (1, "c", None),
        (2, "a", "de"),
        (4, "", None),
    ]


@pytest.mark.parametrize(
    "digest", [exact_dedup.sha256, lambda text: F.length(text) % 3]
)
def test_dedup_keeps_highest_id_per_text_despite_hash_collisions(spark, digest):
    deduped_df = exact_dedup.drop_duplicate_texts(
        create_documents_df(spark, RECORDS), salts=3, digest=digest
    )
    expected_by_text = {
        text or "": (doc_id, text) for doc_id, text in normalize_rows(RECORDS)
    }
    assert rows(deduped_df, "doc_id", "text") == normalize_rows(
        expected_by_text.values()
    )
    assert not any(
        operator in get_final_plan(deduped_df)
        for operator in ("Python", "Pandas", "Join")
    )


@pytest.mark.parametrize("order", [1, -1])
def test_tie_breaking_is_independent_of_input_order(spark, order):
    docs = create_documents_df(
        spark,
        [
            (1, "a", "de"),
            (1, "a", "fr"),
            (1, "a", "en"),
            (2, "", "de"),
            (2, None, "fr"),
        ][::order],
    )
    conflicting_columns = {
        "winner": F.expr("map('k', lang)"),
        "rank": F.lit(1),
        "digest": F.lit("mine"),
        "a.b": F.lit(2),
    }
    docs = docs.coalesce(1).withColumns(conflicting_columns)
    deduped_df = exact_dedup.drop_duplicate_texts(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert rows(deduped_df, "doc_id", "text", "winner.k", "digest") == [
        (1, "a", "fr", "mine"),
        (2, "", "de", "mine"),
    ]


def test_empty_table(spark):
    assert rows(exact_dedup.drop_duplicate_texts(create_documents_df(spark, []))) == []
    assert rows(exact_dedup.group_duplicates(create_documents_df(spark, []))) == []
