"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from collections import Counter, defaultdict

import numpy as np

from tests.support import collect_rows, run_sql


def solve_factors(ratings, fixed_factors, loss) -> dict[str, np.ndarray]:
    """Solve the least-squares factors per ID from ``ratings`` rows of (id, fixed_id, quantity)."""
    factor_matrix = np.array(list(fixed_factors.values()))
    rank = factor_matrix.shape[1]
    lhs = defaultdict(lambda: loss.implicit * factor_matrix.T @ factor_matrix)
    rhs = defaultdict(lambda: np.zeros(rank))
    counts = Counter()
    for key, fixed_id, quantity in ratings:
        vector = fixed_factors[fixed_id]
        weight = loss.confidence * abs(quantity) if loss.implicit else 1
        lhs[key] += weight * np.outer(vector, vector)
        if quantity > 0 or not loss.implicit:
            rhs[key] += (1 + weight if loss.implicit else quantity) * vector
            counts[key] += 1
    penalty = loss.regularisation * np.eye(rank)
    return {
        key: np.linalg.solve(matrix + max(counts[key], 1) * penalty, rhs[key])
        for key, matrix in lhs.items()
    }


def assert_same_vectors(actual, expected) -> None:
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        np.testing.assert_allclose(
            actual[key], vector, atol=1e-3 * np.abs(vector).max() + 1e-6
        )


def tag_matrix(shop) -> tuple[list[str], list[str], np.ndarray]:
    """Return a shop's sorted user IDs, sorted tags and dense binary user-tag matrix."""
    sql = "SELECT uid, tag FROM tb_user_tag WHERE uid IS NOT NULL AND tag IS NOT NULL"
    pairs = set(collect_rows(run_sql(shop, sql)))
    uids = sorted({uid for uid, _ in pairs})
    tags = sorted({tag for _, tag in pairs})
    return (
        uids,
        tags,
        np.array([[(uid, tag) in pairs for tag in tags] for uid in uids], dtype=float),
    )


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def kmeans_with_frequency_init(
    vectors: np.ndarray, k: int, max_iterations: int
) -> np.ndarray:
    """Return squared distances to the final centroids. Expects ``vectors`` sorted by uid."""
    centroids = np.array(
        [vector for vector, _ in Counter(map(tuple, vectors)).most_common(k)]
    )
    for _ in range(max_iterations):
        labels = squared_distances(vectors, centroids).round(9).argmin(axis=1)
        for label in set(labels):
            centroids[label] = vectors[labels == label].mean(axis=0)
    return squared_distances(vectors, centroids)


def silhouette(vectors: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for distances, label in zip(squared_distances(vectors, vectors), labels):
        intra_distances = distances[labels == label]
        inter_means = [
            distances[labels == other].mean() for other in set(labels) - {label}
        ]
        if len(intra_distances) == 1 or not inter_means:
            scores.append(0.0)
        else:
            a = intra_distances.sum() / (len(intra_distances) - 1)
            b = min(inter_means)
            scores.append((b - a) / max(a, b))
    return float(np.mean(scores))
