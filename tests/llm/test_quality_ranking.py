import numpy as np
import pyarrow as pa
import pytest

from carestrata.llm import quality_ranking
from carestrata.sources.tables import create_local_df
from tests.helpers import tuples
from tests.llm.corpus import documents, huge_text, edge_case_rows, generate_text

# Corruptions used to generate synthetic low-quality text.
TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", "$$ "),
    str.upper,
    lambda text: f"{text[:5]} " * 100,
)
ROWS = [
    (n, TEXT_CORRUPTIONS[n % 3](generate_text(n)) if n % 4 == 0 else generate_text(n))
    for n in range(200)
]
KNOWN_LABELS = [(n, int(n % 4 > 0)) for n in range(100)]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, quality INT")


def test_classifies_unlabelled_documents(spark):
    scored_df = quality_ranking.classify(
        documents(spark, ROWS), labels(spark, KNOWN_LABELS)
    )
    assert tuples(scored_df, "doc_id", "predicted") == [
        (n, int(n % 4 > 0)) for n in range(200)
    ]


def test_threshold_quantile_matches_negative_label_ratio_with_edge_cases(spark):
    label_rows = [*KNOWN_LABELS, (1, 1), (2, 0), (3, None), (None, 1), (9999, 0)]
    bad_rows = [(n, TEXT_CORRUPTIONS[0](generate_text(n))) for n in range(300, 500)]
    docs_df = documents(
        spark,
        [*ROWS, *bad_rows, *edge_case_rows(), (7_000, huge_text())],
        clashing=True,
    )
    scored_rows = quality_ranking.classify(docs_df, labels(spark, label_rows)).collect()
    assert len(scored_rows) == docs_df.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    threshold = sorted(row.strength for row in scored_rows)[len(scored_rows) * 25 // 99]
    assert all(row.predicted == (row.strength >= threshold) for row in scored_rows)
    by_id = {row.doc_id: row for row in scored_rows}
    assert (
        by_id[1000].score == by_id[1001].score and by_id[-5].score == by_id[2**62].score
    )

    filtered_df = quality_ranking.keep_good(docs_df, labels(spark, label_rows))
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.predicted for row in scored_rows
    )


def test_fit_ranker_matches_pairwise_gradient_descent(spark):
    pairs = [(n, 4 * (n % 9)) for n in range(1, 36) if n % 4] + [(4, 1), (0, 4)]
    docs_df = documents(spark, ROWS[:36])
    pairs_df = create_local_df(spark, pairs, "winner BIGINT, loser BIGINT")
    ranker = quality_ranking.fit_ranker(docs_df, pairs_df, ridge=0.1)

    features = quality_ranking.extract_text_features(
        pa.array([text for _, text in ROWS[:36]])
    )
    scaled = (features - features.mean(axis=0)) / np.maximum(features.std(axis=0), 0.02)
    weights, diffs = np.zeros(scaled.shape[1]), [
        scaled[winner] - scaled[loser] for winner, loser in pairs
    ]
    for _ in range(3_000):
        weights += 0.05 * (
            sum(diff / (1 + np.exp(diff @ weights)) for diff in diffs) / len(diffs)
            - 0.1 * weights
        )
    actual = [
        strength for _, strength in tuples(docs_df, "doc_id", ranker.strength("text"))
    ]
    assert actual == pytest.approx(scaled @ weights, abs=1e-3)


def test_learns_ranking_from_pairwise_preferences(spark):
    docs_df = documents(
        spark,
        [(n, generate_text(n, 300).replace(" ", "# ", 30 * n)) for n in range(10)],
    )
    pairs = [(0, 2), (2, 4), (4, 6), (6, 8), (0, 8), (2, 6), (77, 0), (None, 1)]
    ranker = quality_ranking.fit_ranker(
        docs_df, create_local_df(spark, pairs, "winner BIGINT, loser BIGINT"), ridge=1.0
    )
    strengths = [
        value for _, value in tuples(docs_df, "doc_id", ranker.strength("text"))
    ]
    assert strengths[1] > strengths[5] > strengths[9]


@pytest.mark.parametrize(
    ("share", "rejected"), [(0, 0), (0.25, 2), (0.5, 2), (0.6, 6), (1, 9)]
)
def test_threshold_is_exact_quantile_and_keeps_ties(spark, share, rejected):
    values = [-3.0, -1.0, 0.0, 0.0, 0.0, 0.0, 1.0, 2.0, 3.0, 4.0]
    strengths_df = create_local_df(
        spark, enumerate(values), "doc_id BIGINT, strength DOUBLE"
    )
    threshold = quality_ranking.compute_threshold(strengths_df, share)
    assert (
        sum(value < threshold.strength for value in values)
        == rejected
        == 10 * threshold.quantile
    )


@pytest.mark.parametrize("known", [[], [(1, 0)]], ids=["no_labels", "one_quality"])
def test_keeps_all_documents_without_preference_pairs(spark, known):
    assert quality_ranking.keep_good(
        documents(spark, ROWS), labels(spark, known)
    ).count() == len(ROWS)
