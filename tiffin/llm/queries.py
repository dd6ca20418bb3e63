"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import (
    bpe,
    exact_dedup,
    language,
    line_dedup,
    main_text,
    packing,
    pii,
    simhash,
    top_k,
)
from tiffin.llm.token_counts import UnigramModel, count_tokens
from tiffin.llm.token_ids import ByteLevelTokenizer

END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 25% holdout set excluded from language model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document. Per-type counts and the digest exclude obfuscated matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("bigint")

    unobfuscated_spans = F.filter("spans", lambda span: ~span.disguised)
    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(unobfuscated_spans, kind).alias(f"n_{kind}")
            for kind in pii.PII_TYPES
        ),
        F.sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(unobfuscated_spans))
        .cast("bigint")
        .alias("n_disguised"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using unigram tokenization with the 32k SentencePiece vocabulary."""
    model = UnigramModel.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), model)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and the size of the exact-duplicate group for each document."""
    return exact_dedup.group_duplicates(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every 20th embedding by inner product, after quantizing to steps of 1/64."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_k.top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2048-token windows using the 50k byte-level vocabulary and return the pieces."""
    tokenizer = ByteLevelTokenizer.from_file(
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return packing.pack(docs, tokenizer, END_OF_DOCUMENT_ID, window=2048)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents and return each piece's position and a checksum of its token ids."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the 50k byte-level BPE ranks, returning digests of both results."""
    ranks = bpe.read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    little_endian_ids = [
        rank.to_bytes(4, "little") for rank in range(max(ranks.values()) + 1)
    ]
    return bpe.encode(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(bpe.concat_pieces(F.col("ids"), little_endian_ids), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length, using weights trained on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    texts = main_text.extract_main_text(
        pages, main_text.fit_weights(main_text.label_by_markup(pages))
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
