"""Clusters against plain rounds that compute every distance."""

import hashlib
import math

import numpy as np
import pytest

from orderlake.llm.centroids import LARGEST, Centroids, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def plain_clusters(vectors, clusters, rounds):
    """Clusters, squared distances and centroids of integer vectors by id."""
    drawn = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    points, matrix = np.array([vectors[i] for i in drawn]), np.array(list(vectors.values()))
    for turn in range(rounds + 1):
        distances = ((matrix[:, None] - points[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if turn < rounds:
            for c in set(nearest.tolist()):
                points[c] = matrix[nearest == c].sum(axis=0) // (nearest == c).sum()
    return {i: (int(c), int(d[c])) for i, c, d in zip(vectors, nearest, distances)}, points


def made_up_vectors(rows, components):
    random = np.random.default_rng(7)
    centres = random.normal(size=(9, components))
    made = centres[random.integers(0, 9, rows)] + random.normal(scale=0.4, size=(rows, components))
    made[rows // 2 : rows // 2 + 20] = made[0]  # copies, so that centroids can be equal and clusters empty
    return made.astype(np.float32)


@pytest.mark.parametrize(("clusters", "rounds"), [(1, 2), (2, 3), (25, 5), (500, 2)])
def test_clusters_equal_plain_rounds(spark, clusters, rounds):
    made = made_up_vectors(400, 6)
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [math.nan] * 6, [math.inf] * 6]
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(made)] + [(1000 + i, v, 0, "x") for i, v in enumerate(odd)]
    found, points = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters, rounds, components=6)
    vectors = {i: np.floor(v.astype(np.float64) * 256).astype(np.int64) for i, v in enumerate(made)}
    expected, centroids = plain_clusters(vectors, clusters, rounds)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert (points == centroids).all()


def test_search_leaves_out_most_distances(monkeypatch):
    vectors = np.floor(made_up_vectors(4000, 6) * 256).astype(np.int64)
    centroids, compared = Centroids(vectors[::100]), []
    squared = centroids.squared
    monkeypatch.setattr(centroids, "squared", lambda v, c: compared.append(len(v)) or squared(v, c))
    distances = ((vectors[:, None] - centroids.points[None]) ** 2).sum(axis=2)
    nearest = distances.argmin(axis=1)
    first, second, to_first, to_second = centroids.two_nearest(vectors, nearest, (nearest + 1) % 40)
    assert (first == nearest).all()
    assert (np.sort(distances, axis=1)[:, :2].T == [to_first, to_second]).all()
    assert sum(compared) < 0.75 * distances.size


def test_no_usable_vectors_and_huge_components(spark):
    none, points = cluster_vectors(spark.createDataFrame([(1, None, 0, "x")], SCHEMA))
    assert none.collect() == [] and len(points) == 0
    huge = [(1, [1e30, -1e30], 0, "x"), (None, [0.0, 0.5], 0, "x"), (2, [0.0, 0.5], 0, "x"), (2, [0.0, 0.5], 0, "x")]
    found, points = cluster_vectors(spark.createDataFrame(huge, SCHEMA), 2, 1, components=2)
    assert sorted(r.vec_id or 0 for r in found.collect()) == [0, 1, 2, 2]
    assert abs(points).max() <= LARGEST
