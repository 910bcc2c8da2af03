"""Reference k-means implementation in NumPy for validating the distributed fits."""

import numpy as np


def z_scores(points):
    points = np.asarray(points, dtype=float)
    has_variance = points.min(axis=0) < points.max(axis=0)
    return np.where(
        has_variance,
        (points - points.mean(axis=0)) / np.where(has_variance, points.std(axis=0), 1),
        0,
    )


def record_vectors(rows):
    """Return z-score vectors of age, risk_score, gender_encoded and label-encoded disease_category."""
    category_codes = {
        name: code
        for code, name in enumerate(sorted({r["disease_category"] for r in rows}))
    }
    return z_scores(
        [
            [
                r["age"],
                r["risk_score"],
                r["gender_encoded"],
                category_codes[r["disease_category"]],
            ]
            for r in rows
        ]
    )


def assign_nearest_centres(points, centres):
    diffs = points[:, None] - centres
    return np.einsum("nkd,nkd->nk", diffs, diffs).argmin(axis=1)


def run_lloyd(points, centres, tolerance=0.0, max_iterations=300):
    """Run Lloyd's algorithm from the initial `centres` and return the cluster labels."""
    for _ in range(max_iterations):
        labels, previous_centres = assign_nearest_centres(points, centres), centres
        centres = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(previous_centres)
            ]
        )
        if ((centres - previous_centres) ** 2).sum() <= tolerance:
            break
    return assign_nearest_centres(points, centres)


def inertia(points, labels):
    return sum(
        points[labels == i].var(axis=0).sum() * (labels == i).sum() for i in set(labels)
    )


def best_inertia(points, k):
    """Return the lowest inertia across ten converged k-means++ runs."""
    rng = np.random.default_rng(0)
    inertias = []
    for _ in range(10):
        centres = [points[rng.integers(len(points))]]
        for _ in range(min(k, len(np.unique(points, axis=0))) - 1):
            min_sq_distances = (
                ((points[:, None] - np.array(centres)) ** 2).sum(axis=2).min(axis=1)
            )
            centres.append(
                points[
                    rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
                ]
            )
        inertias.append(inertia(points, run_lloyd(points, np.array(centres))))
    return min(inertias)


def assert_converged(points, labels, k=4):
    """Assert that no expected cluster is empty and at least 99% of points are assigned to the nearest centroid."""
    expected_labels = range(min(k, len(np.unique(points, axis=0))))
    assert sorted(set(labels)) == list(expected_labels)
    centres = np.array([points[labels == i].mean(axis=0) for i in expected_labels])
    assert (assign_nearest_centres(points, centres) == labels).mean() >= 0.99
