"""Language identification using a byte-level CNN, with predictions averaged over all windows of each text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.byte_cnn import PADDING, ByteCnn, TrainingConfig, train
from tiffin.llm.familiarity import TrigramProfile
from tiffin.llm.ragged import lengths_to_offsets
from tiffin.llm.tasks import ship_package, rebatch_by_bytes, text_or_empty

UNDETERMINED = "und"
DEFAULT_TRAINING_CONFIG = TrainingConfig()
MAX_LANGUAGES = 1000

_LETTER_PATTERN = regex.compile(r"\p{L}")
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its class labels and trigram profile. Empty if there was no labelled text."""

    languages: tuple[str, ...] = ()
    network: ByteCnn | None = None
    trigrams: TrigramProfile | None = None

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return the most likely language of each text and its probability, breaking ties by language name.

        Windows cover the whole lower-cased text. Their probabilities are averaged, weighted by the number of
        bytes that may encode letters, so a mixed-language text scores roughly its dominant language's share.
        """
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        valid_rows = [
            row for row, text in enumerate(texts) if _LETTER_PATTERN.search(text)
        ]
        if not valid_rows or self.network is None:
            return predictions
        window_size = self.network.window
        encoded = (texts[row].lower().encode() for row in valid_rows)
        padded = [text + PADDING * (-len(text) % window_size) for text in encoded]
        windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, window_size)
        letter_counts = (
            ((windows >= ord("a")) & (windows <= ord("z"))) | (windows > 0x7F)
        ).sum(axis=1, keepdims=True)
        window_offsets = lengths_to_offsets(
            [len(text) // window_size for text in padded]
        )[:-1]
        scores = np.add.reduceat(
            self.network.probabilities(windows) * letter_counts, window_offsets
        )
        for row, class_index, score in zip(
            valid_rows,
            scores.argmax(axis=1),
            scores.max(axis=1) / scores.sum(axis=1),
            strict=True,
        ):
            predictions[row] = self.languages[class_index], float(score)
        return predictions


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = 4000,
    example_chars: int = 1024,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with a null ``lang`` or no letters.

    Training runs on the driver with a bounded sample: at most ``max_examples`` excerpts of ``example_chars``
    characters, split evenly across languages. A hash of the text selects both the rows and the excerpt
    offsets, so the model is independent of partitioning and duplicate texts count once.
    """
    valid_df = labelled_df.select("lang", "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN.pattern)
    )
    valid_df = valid_df.withColumn("lot", F.xxhash64("text"))
    counts_by_lang = dict(
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("lot"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts_by_lang:
        return LanguageModel()

    # Estimate each row's rank within its language without a sort, by scaling a uniform hash by the text count.
    text_count = F.create_map(
        *(F.lit(value) for entry in counts_by_lang.items() for value in entry)
    )[F.col("lang")]
    start = F.expr(
        f"pmod(lot, greatest(length(text) - {example_chars}, 0) + 1) + 1"
    ).cast("int")
    ranked_df = valid_df.withColumn(
        "rank", F.shiftrightunsigned("lot", 1) / 2.0**63 * text_count
    )
    examples_df = ranked_df.filter(
        F.col("rank") < max_examples / len(counts_by_lang)
    ).select("rank", "lang", F.substring("text", start, example_chars).alias("text"))
    texts = defaultdict(list)
    for example in (
        examples_df.distinct()
        .orderBy("rank", "lang", "text")
        .limit(max_examples)
        .collect()
    ):
        texts[example.lang].append(example.text.lower().encode())
    languages = tuple(sorted(texts))
    texts_by_class = [texts[language] for language in languages]
    return (
        LanguageModel(
            languages,
            train(texts_by_class, training),
            TrigramProfile.of(texts_by_class),
        )
        if texts
        else LanguageModel()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row, predicted from the text alone.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is untrained.
    """
    return docs.select("doc_id", _predict_language(docs.sparkSession, model)).select(
        "doc_id", "guess.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    min_trigram_coverage: float = 0.4,
) -> DataFrame:
    """Keep the rows whose text is classified as one of the model's languages with at least ``min_score``.

    The network always predicts one of its own languages. To reject other languages and noise, at least
    ``min_trigram_coverage`` of the text's trigrams must also be in the model's trigram profile. Null texts
    and texts with no letters are dropped. An untrained model keeps all other rows.
    """

    def compute_keep_mask(texts: list[str]) -> np.ndarray:
        if model.trigrams is None:
            return np.array([bool(_LETTER_PATTERN.search(text)) for text in texts])
        is_confident = [
            language != UNDETERMINED and score >= min_score
            for language, score in model.predict(texts)
        ]
        return is_confident & (
            model.trigrams.familiar_shares([text.lower().encode() for text in texts])
            >= min_trigram_coverage
        )

    @F.arrow_udf("boolean")
    def is_identified(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                keep
                for block in _iter_blocks(texts)
                for keep in compute_keep_mask(block).tolist()
            ],
            pa.bool_(),
        )

    ship_package(docs.sparkSession)
    return docs.filter(is_identified(text_or_empty()))


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = [
            prediction
            for block in _iter_blocks(texts)
            for prediction in model.predict(block)
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    ship_package(spark)
    return predict_batch(text_or_empty()).alias("guess")


def _iter_blocks(texts: pa.Array) -> Iterator[list[str]]:
    return (
        block["text"].to_pylist()
        for block in rebatch_by_bytes([pa.record_batch({"text": texts})], _BLOCK_BYTES)
    )
