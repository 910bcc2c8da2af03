from itertools import combinations

import numpy as np
import pytest

from carestrata.llm import quality_rules, robust_covariance
from carestrata.sources.tables import create_local_df
from tests.helpers import sort_key, tuples
from tests.llm import brute_force
from tests.llm.corpus import documents, huge_text, edge_case_rows, generate_text


def make_text_with_markup(seed):
    return generate_text(seed).replace(" ", "<> ", 60)


@pytest.fixture(scope="module")
def corpus():
    """Return rows where markup is an outlier in `web` (25% of documents) but the norm in `code`."""
    phrase = " ".join(generate_text("run", 8).split())
    return [
        *(
            (n, make_text_with_markup(n) if n < 25 else generate_text(n), "en", "web")
            for n in range(100)
        ),
        *((n, make_text_with_markup(n), "en", "code") for n in range(100, 150)),
        *(
            (
                n,
                make_text_with_markup(n) if n == 150 else generate_text(n, lang="de"),
                "de",
                f"tiny{n}",
            )
            for n in range(150, 190)
        ),
        (500, f"{phrase} {generate_text(5, 40)} {phrase} end {phrase}"),
        (501, f"{phrase} {generate_text(6, 38)} {phrase}"),
        (502, huge_text()),
        *edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def judged(spark, corpus):
    return quality_rules.evaluate_quality(
        documents(spark, corpus, clashing=True)
    ).collect()


def test_statistics_match_brute_force(corpus, judged):
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.word_chars,
            r.n_symbols,
            r.n_dup_lines,
            r.n_repeat_words,
        )
        for r in judged
    ]
    expected = [(row[0], *brute_force.statistics(row[1])) for row in corpus]
    assert sorted(actual, key=sort_key) == sorted(expected, key=sort_key)
    for row in judged:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert (row.distance is None) == row.base_failed and not (
            row.base_failed and row.kept
        )


def test_detects_outliers_per_group(judged):
    rejected_ids = {row.doc_id for row in judged if not row.kept}
    assert rejected_ids & set(range(190)) == {*range(25), 150}


def brute_force_mcd_distances(points, std_floors):
    """Return Mahalanobis distances from the minimum-determinant subset of 9 of 12 points, refitted on its inliers."""

    def fit_gaussian(subset, scale):
        return subset.mean(axis=0), scale * np.cov(subset.T, bias=True) + np.diag(
            np.square(std_floors)
        )

    def squared_distances(centre, covariance):
        return np.einsum(
            "ni,ij,nj->n", points - centre, np.linalg.inv(covariance), points - centre
        )

    # In five dimensions: consistency factors for 60% and 97.5% of normal data, and the 97.5% chi-squared quantile.
    subset_fits = (
        fit_gaussian(np.array(subset), 1.6996) for subset in combinations(points, 9)
    )
    best_fit = min(subset_fits, key=lambda fit: np.linalg.det(fit[1]))
    return np.sqrt(
        squared_distances(
            *fit_gaussian(points[squared_distances(*best_fit) <= 12.8325], 1.05553)
        )
    )


def test_distances_and_kept_flags_match_brute_force_mcd(spark):
    groups = {
        "clean": [generate_text(n, 60 + 9 * n) for n in range(12)],
        "marked up": [
            make_text_with_markup(n) if n < 3 else generate_text(n, 90 + n)
            for n in range(12)
        ],
        "glued": [
            (
                generate_text(n, 400).replace("n ", "n").replace("e ", "e")
                if n < 2
                else generate_text(n, 200)
            )
            for n in range(12)
        ],
    }
    rows = [
        (n, text, "en", source)
        for source, texts in groups.items()
        for n, text in enumerate(texts)
    ]
    quality_df = quality_rules.evaluate_quality(
        documents(spark, rows), prior_documents=0
    )
    actual = tuples(quality_df, "doc_id", "source", "distance", "kept")
    for source, texts in groups.items():
        n_words, n_chars, n_symbols, _, _ = np.array(
            list(map(brute_force.statistics, texts))
        ).T
        features = [
            np.log(n_words),
            np.log(n_chars / n_words),
            np.sqrt(n_symbols / n_chars),
            0 * n_words,
            0 * n_words,
        ]
        expected = brute_force_mcd_distances(
            np.rint(np.transpose(features) * 1024) / 1024, [0.5, 0.05, 0.03, 0.2, 0.2]
        )
        group_rows = [row[2:] for row in actual if row[1] == source]
        assert group_rows == [(pytest.approx(d, 1e-4), d**2 < 30.856) for d in expected]
    assert sum(not kept for *_, kept in actual) == 5


def test_prior_weight_decays_smoothly_with_group_size(spark):
    sizes = (1, 29, 30, 31, 3_000)
    rows = [(size, [1.0]) for size in sizes for _ in range(size)]
    points_df = create_local_df(spark, rows, "group INT, point ARRAY<DOUBLE>")
    prior_exprs = (
        "struct(array(0D) AS centre, array(1D) AS factor) AS fit",
        "30D AS points",
    )
    fits_df = robust_covariance.fit(
        points_df,
        [1.0],
        priors=points_df.select("group").distinct().selectExpr("*", *prior_exprs),
    )
    assert tuples(fits_df, "group", fits_df["fit.centre"][0]) == [
        (size, pytest.approx(size / (size + 30))) for size in sizes
    ]


def test_fit_is_robust_to_one_third_outliers(spark, large_data):
    rng = np.random.default_rng(6)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    inliers = rng.multivariate_normal([10, -5], covariance, 4_000)
    # Multivariate outliers: each coordinate is plausible on its own, but the combination is not.
    outliers = rng.normal([7, -2], 0.6, (2_000, 2))
    groups = {
        "mixed": np.vstack([inliers, outliers]),
        "constant": np.ones((50, 2)),
        "single": np.zeros((1, 2)),
    }
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    points_df = create_local_df(spark, rows, "group STRING, point ARRAY<DOUBLE>")
    fits = dict(robust_covariance.fit(points_df, floors=[0.01, 0.01]).collect())

    cholesky = np.zeros((2, 2))
    cholesky[np.tril_indices(2)] = fits["mixed"].factor
    assert fits["mixed"].centre == pytest.approx([10, -5], abs=0.15)
    assert cholesky @ cholesky.T == pytest.approx(covariance, rel=0.15)
    assert (fits["constant"].centre, fits["single"].factor) == (
        [1, 1],
        pytest.approx([0.01, 0, 0.01]),
    )


def test_chi_squared_quantiles_match_reference_values():
    assert robust_covariance.chi_squared_quantile(0.975, 5) == pytest.approx(
        12.8325, abs=1e-4
    )
    assert robust_covariance.chi_squared_quantile(0.5, 2) == pytest.approx(
        2 * np.log(2)
    )
