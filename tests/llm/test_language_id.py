from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from carestrata.llm import language_id
from carestrata.llm.sampling import balanced_sample
from tests.helpers import tuples
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    huge_text,
    edge_case_rows,
    generate_text,
)


def make_labelled_rows(seeds, words=60):
    return [
        (seed, generate_text(seed, words, lang), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        *make_labelled_rows(range(20)),
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, generate_text(3), None),
    ]
    return language_id.train(documents(spark, rows, clashing=True), steps=100)


def test_identifies_language_of_unseen_texts(spark, network):
    predictions = language_id.identify_languages(
        documents(spark, make_labelled_rows(range(100, 130), words=8)), network
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_prediction_uses_entire_text(spark, network):
    text = f"{generate_text(1, 500, 'en')} {generate_text(2, 5_000, 'de')} {generate_text(3, 500, 'en')}"
    assert (
        language_id.identify_languages(documents(spark, [(1, text, "en")]), network)
        .first()
        .lang_pred
        == "de"
    )


def test_texts_without_letters_are_undetermined(spark, network):
    assert network.languages == ("de", "el", "en")
    predictions = language_id.identify_languages(
        documents(spark, edge_case_rows(), clashing=True), network
    ).collect()
    assert len(predictions) == len(edge_case_rows())
    for row in predictions:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )


def test_handles_single_language_and_empty_training_sets(spark):
    docs = documents(spark, [(1, "words", "en")])
    for train_df, expected in ((docs, ("en", 1.0)), (docs.limit(0), ("und", 0.0))):
        assert tuples(
            language_id.identify_languages(docs, language_id.train(train_df)),
            "lang_pred",
            "score",
        ) == [expected]


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(5)
    param_names = ("kernels", "filter_bias", "weights", "bias")
    base_model = replace(
        network,
        **{
            name: rng.normal(0, 0.1, getattr(network, name).shape)
            for name in param_names
        },
    )
    windows = rng.integers(0, 256, (67, 4))
    labels = np.array([0, 1, 2, 0])

    def loss(model):
        return -np.log(
            model.probabilities(model.pooled(model.responses(windows)))[
                np.arange(4), labels
            ]
        ).mean()

    for name, gradient in zip(
        param_names, language_id.compute_gradients(base_model, windows, labels)
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed_model = replace(
            base_model, **{name: getattr(base_model, name) + delta}
        )
        assert loss(perturbed_model) - loss(base_model) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_predictions_match_reference_implementation(spark, network):
    def reference_predict(text):
        data = text.encode().lower()
        probs = np.zeros(len(network.languages))
        for start in range(0, len(data), network.window_bytes):
            max_pooled = np.full(len(network.filter_bias), -np.inf)
            for pos in range(start, start + network.window_bytes):
                receptive_field = [
                    *data[pos : pos + len(network.kernels)],
                    *[256] * len(network.kernels),
                ]
                max_pooled = np.maximum(
                    max_pooled,
                    sum(
                        kernel[byte]
                        for kernel, byte in zip(network.kernels, receptive_field)
                    ),
                )
            exp_logits = np.exp(
                np.maximum(max_pooled + network.filter_bias, 0) @ network.weights
                + network.bias
            )
            probs += (
                exp_logits
                / exp_logits.sum()
                * min(len(data) - start, network.window_bytes)
                / len(data)
            )
        return network.languages[probs.argmax()], pytest.approx(probs.max(), abs=1e-6)

    texts = [
        "A",
        f"{generate_text(1, 30)} {generate_text(2, 40, 'de').upper()}",
        generate_text(3, 25, "el"),
        "x" * 64,
        "x" * 65,
    ]
    predictions_df = language_id.identify_languages(
        documents(spark, enumerate(texts)).coalesce(1), network
    )
    assert tuples(predictions_df, "doc_id", "lang_pred", "score") == [
        (n, *reference_predict(text)) for n, text in enumerate(texts)
    ]


def test_breaks_ties_by_language_order_and_handles_huge_texts(spark, network):
    uniform_model = replace(network, weights=0 * network.weights, bias=0 * network.bias)
    docs = documents(spark, [(1, huge_text())] * 2)
    assert (
        tuples(
            language_id.identify_languages(docs, uniform_model), "lang_pred", "score"
        )
        == [("de", pytest.approx(1 / 3))] * 2
    )
    assert (
        tuples(language_id.identify_languages(docs, network), "lang_pred")
        == [("en",)] * 2
    )


def test_training_samples_all_parts_of_long_text(spark):
    bilingual_text = (
        f"{generate_text(1, 20_000, 'de')} {generate_text(2, 20_000, 'el')}"
    )
    model = language_id.train(
        documents(
            spark, [(1, bilingual_text, "two"), (2, generate_text(3, 20_000), "one")]
        ),
        steps=100,
    )
    predictions_df = language_id.identify_languages(
        documents(spark, make_labelled_rows([9])), model
    )
    assert tuples(predictions_df, "lang", "lang_pred") == [
        ("de", "two"),
        ("el", "two"),
        ("en", "one"),
    ]


def test_training_is_robust_to_many_noisy_labels(spark):
    noisy_rows = [
        (n, text, f"stray{n}{lang}")
        for n, text, lang in make_labelled_rows(range(9_000, 9_400), words=12)
    ]
    model = language_id.train(
        documents(spark, make_labelled_rows(range(9_000), words=12) + noisy_rows),
        steps=200,
    )
    predictions_df = language_id.identify_languages(
        documents(spark, make_labelled_rows(range(20_000, 20_100))), model
    )
    assert (
        len(model.languages) == 1_203
        and predictions_df.filter("lang_pred = lang").count() > 0.99 * 300
    )


def test_sample_has_requested_size_and_is_balanced_and_deterministic(spark):
    df = spark.range(5_000).selectExpr(
        "id", "IF(id < 20, 'rare', IF(id < 1000, 'fewer', 'common')) AS label"
    )
    sample = tuples(balanced_sample(df, "label", "id", 200))
    label_counts = Counter(label for _, label, _ in sample)
    assert (
        len(sample) == 200
        and label_counts["rare"] == 20
        and 70 < label_counts["fewer"] < 110
    )
    assert tuples(balanced_sample(df.repartition(3), "label", "id", 200)) == sample
    assert balanced_sample(df, "label", "id", 5_000).count() == 5_000
