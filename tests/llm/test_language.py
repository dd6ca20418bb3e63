import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, generate_text
from tests.support import rows
from tiffin.llm import queries
from tiffin.llm.byte_cnn import ByteCnn, TrainingConfig
from tiffin.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcdef", "bb": "uvwxyz", "cc": "абвгде"}
FAST_TRAINING_CONFIG = TrainingConfig(steps=120)


def create_labelled_df(spark):
    languages = ["aa"] * 200 + ["bb"] * 20 + ["cc"] * 3
    records = [
        (n, generate_text(n, 80, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    return create_documents_df(
        spark,
        [
            *records,
            records[0],
            (900, None, "xx"),
            (901, "123", "yy"),
            (902, "no label", None),
        ],
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_labelled_df(spark),
        max_examples=60,
        example_chars=200,
        training=FAST_TRAINING_CONFIG,
    )


def test_held_out_accuracy_on_sample(spark, sample):
    predictions_df = queries.document_languages(spark, sample).join(
        queries.read_table(spark, sample, "documents"), "doc_id"
    )
    [(count, accuracy)] = rows(
        predictions_df.filter("held_out"), "count(*)", "avg(int(lang_pred = lang))"
    )
    assert 200 < count < 300 and accuracy > 0.97
    assert predictions_df.filter("score BETWEEN 0.25 AND 1").count() == 1000


def test_held_out_labels_and_sources_do_not_leak_into_predictions(spark, tmp_path):
    docs = create_labelled_df(spark)
    corrupted_label = F.when(queries.is_held_out(), "zz").otherwise(docs.lang)
    relabelled_df = docs.withColumns({"lang": corrupted_label, "source": docs.lang})
    for name, df in (("given", docs), ("relabelled", relabelled_df)):
        df.write.parquet(str(tmp_path / name / "documents.parquet"))
    baseline, actual = (
        rows(queries.document_languages(spark, str(tmp_path / name)))
        for name in ("given", "relabelled")
    )
    assert baseline == actual and {held_out for _, held_out, _, _ in baseline} == {
        True,
        False,
    }


def test_forward_pass_matches_reference_implementation():
    def reference_probabilities(window):
        features = [
            max(
                0,
                *(
                    sum(bank[n][window[start + n]][channel] for n in range(len(bank)))
                    for start in range(10 - len(bank))
                ),
            )
            for bank in network.filters
            for channel in range(2)
        ]
        exp_logits = [
            math.exp(sum(map(np.multiply, features, weights)))
            for weights in network.weights.T
        ]
        return [value / sum(exp_logits) for value in exp_logits]

    rng = np.random.default_rng(1)
    network = ByteCnn.untrained(3, TrainingConfig(window=9, filters_per_width=2), rng)
    windows = rng.integers(256, size=(300, 9)).astype(np.uint8)
    assert network.probabilities(windows) == pytest.approx(
        np.array(list(map(reference_probabilities, windows))), abs=1e-6
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial = ByteCnn.untrained(3, TrainingConfig(window=9, filters_per_width=2), rng)
    network = ByteCnn(
        9,
        tuple(bank.astype(float) for bank in initial.filters),
        initial.weights.astype(float),
        np.zeros(3),
    )
    windows = rng.integers(256, size=(5, 9)).astype(np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-7, parameter.shape)
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_training_samples_rare_languages_and_is_independent_of_partitioning(
    spark, model
):
    retrained = fit_language_model(
        create_labelled_df(spark).repartition(5),
        max_examples=60,
        example_chars=200,
        training=FAST_TRAINING_CONFIG,
    )
    assert model.languages == retrained.languages == ("aa", "bb", "cc")
    assert np.array_equal(model.network.weights, retrained.network.weights)


def test_prediction_uses_full_text(model):
    [(language, score)] = model.predict(
        [
            generate_text(1, 50_000, ALPHABETS["aa"])
            + generate_text(2, 150_000, ALPHABETS["bb"])
        ]
    )
    assert (language, score) == ("bb", pytest.approx(0.75, abs=0.02))


def test_edge_case_rows(spark, model):
    mixed_text = " ".join(
        generate_text(3, num_words, ALPHABETS[lang])
        for lang, num_words in (("aa", 220), ("bb", 200), ("cc", 100))
    )
    non_alpha_records = [(1, None), (2, ""), (3, "12 ½ 🙂")]
    docs = create_documents_df(
        spark,
        [
            (None, "АБВГ ДЕАБ"),
            *non_alpha_records,
            (4, "zyx wuv"),
            (4, "zyx wuv"),
            (5, mixed_text),
        ],
    )
    predictions = rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score > 0"
    )
    undetermined = [(doc_id, "und", False) for doc_id in (1, 2, 3)]
    assert predictions == [
        (None, "cc", True),
        *undetermined,
        (4, "bb", True),
        (4, "bb", True),
        (5, "aa", True),
    ]
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and rows(filtered_df, "doc_id") == [
        (None,),
        (4,),
        (4,),
    ]


def test_empty_tables(spark, model):
    empty_df = create_documents_df(spark, [])
    assert rows(identify_languages(empty_df, model)) == []
    assert rows(
        identify_languages(
            create_documents_df(spark, [(1, "text")]), fit_language_model(empty_df)
        )
    ) == [(1, "und", 0.0)]
