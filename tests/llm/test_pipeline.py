from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import create_documents_df, generate_text
from tests.support import rows
from tiffin.llm.queries import (
    deduplicated_lines,
    nearest_vectors,
    read_table,
    get_tokenizer_path,
)
from tiffin.storage.scratch import materialize

CLEAN_TEXTS = {n: generate_text(n, 1500, ("abcdef", "uvwxyz")[n % 2]) for n in range(8)}
# The email address is synthetic.
PII_TEXT = f"{generate_text('private', 100, 'abcdef')} kim [at] example [dot] com"
RECORDS = [
    *(
        (n, text, ("aa", "bb")[n % 2], f"source {n % 3}")
        for n, text in CLEAN_TEXTS.items()
    ),
    (7, CLEAN_TEXTS[7], "bb", "source 1"),
    (10, None),
    (11, "12345 !!!", "aa"),
    (12, CLEAN_TEXTS[0]),
    (13, CLEAN_TEXTS[1] + " xyz"),
    (14, PII_TEXT),
    (None, generate_text("no id", 50, "abcdef")),
]


def test_each_stage_applies_to_previous_stage_output(spark):
    docs_df, ids_by_stage = create_documents_df(spark, RECORDS), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, input_dtypes = (
            materialize(stage(spark, docs_df, "unused")),
            docs_df.dtypes,
        )
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append([doc_id for (doc_id,) in rows(docs_df, "doc_id")])
    final_ids = [None, *range(1, 8), 12, 14]
    assert ids_by_stage == [
        [None, *range(8), 7, 12, 13, 14],
        [None, *range(1, 8), 12, 13, 14],
        final_ids,
        final_ids,
    ]
    assert docs_df.filter("n_chars = length(text)").count() == len(final_ids)


def test_language_filter_drops_unknown_languages_and_noise_but_keeps_unlabeled_corpus(
    spark, sample
):
    unknown_texts = [
        "Съешь ещё этих мягких булок",
        "今天天气很好，我们去公园。",
        "مرحبا بكم في المدينة",
        "asdfg qwpoi zxcvb",
    ]
    unlabeled_df = create_documents_df(
        spark, enumerate([*unknown_texts, "123", None], -9)
    )
    docs_df = read_table(spark, sample, "documents")
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs_df.union(unlabeled_df.select(docs_df.columns)), "unused"
    )
    [(unknown_count, known_count)] = rows(
        filtered_df, "count_if(doc_id < 0)", "count_if(doc_id >= 0)"
    )
    assert unknown_count == 0 and known_count >= 995
    assert rows(
        corpus_pipeline.keep_known_languages(spark, unlabeled_df, "unused"), "text"
    ) == sorted(zip(unknown_texts))


def test_stages_handle_null_empty_long_and_duplicate_texts(spark):
    long_text = generate_text("long", 150_000, "abcdef")
    docs_df = materialize(
        create_documents_df(
            spark, [(1, None), (2, ""), (3, long_text, "aa"), (3, long_text, "aa")]
        )
    )
    *filtered_dfs, packed_df = (
        stage(spark, docs_df, "unused") for _, stage in corpus_pipeline.STAGES
    )
    null_row = (1, None)
    empty_row = (2, 0)
    long_row = (3, len(long_text))
    rows_by_stage = [rows(df, "doc_id", "length(text)") for df in filtered_dfs]
    assert rows_by_stage == [
        [long_row, long_row],
        [empty_row, long_row],
        [null_row, long_row],
        [null_row, empty_row, long_row, long_row],
    ]
    token_count = (
        len(
            Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).encode(
                long_text, add_special_tokens=False
            )
        )
        + 1
    )
    assert rows(packed_df.groupBy("doc_id").sum("length")) == [
        (1, 1),
        (2, 1),
        (3, 2 * token_count),
    ]


def test_packed_windows_decode_to_cleaned_texts(spark, tmp_path):
    create_documents_df(spark, RECORDS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    token_ids_by_doc = defaultdict(list)
    for doc_id, _, piece in rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "ids"
    ):
        token_ids_by_doc[doc_id] += np.frombuffer(piece, "<u4").tolist()
    decode = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).decode
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in token_ids_by_doc.items()
    } == {
        **{n or 12: text for n, text in CLEAN_TEXTS.items()},
        14: PII_TEXT.partition("kim")[0] + "<EMAIL>",
        None: RECORDS[-1][1],
    }


def test_empty_table(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
