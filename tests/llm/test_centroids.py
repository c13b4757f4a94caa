"""Centroid clustering against plain distances in Python integers."""

from __future__ import annotations

import hashlib
from math import floor

import numpy as np
import pytest

from pointmend.llm.centroids import Bisectors, cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string, distance string"


def brute_force(rows, clusters, rounds, length):
    kept = [
        (i, [floor(64 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == length and None not in v and np.isfinite(v).all()
    ]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:clusters]]

    def assign():
        found = []
        for i, v in kept:
            distance, c = min((sum((x - y) ** 2 for x, y in zip(v, m)), c) for c, m in enumerate(centroids))
            found.append((i, c, distance, v))
        return found

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [v for _, k, _, v in found if k == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return sorted(r[:3] for r in assign()), centroids


def made_up_vectors(length):
    rng = np.random.default_rng(5)
    rows = [(rng.standard_normal(length) * 2 + 3 * (i % 4)).tolist() for i in range(150)]
    rows += [rows[0], rows[0], rows[7], [0.0] * length, [-0.5] * length, None, [], [1.0], [None] * length]
    rows += [[float("nan")] * length, [float("inf")] + [0.0] * (length - 1), [1.0] * (length + 1)]
    return list(enumerate(rows)) + [(3, rows[3]), (3, rows[9])]


@pytest.mark.parametrize("length, clusters, rounds", [(64, 16, 3), (2, 9, 4), (3, 400, 1)])
def test_equals_plain_distances(spark, length, clusters, rounds):
    rows = made_up_vectors(length)
    table = spark.createDataFrame([(i, v, "x", None) for i, v in rows], SCHEMA).repartition(5)
    members, centroids = cluster_vectors(table, clusters, rounds, length)
    expected, final = brute_force(rows, clusters, rounds, length)
    assert sorted(map(tuple, members.collect())) == expected
    found = {r.cluster: r for r in centroids.collect()}
    assert [found[c].centroid for c in range(len(final))] == final
    for c, r in found.items():
        own = [d for _, k, d in expected if k == c]
        assert (r.vectors, r.cluster_inertia, r.inertia) == (len(own), sum(own), sum(d for _, _, d in expected))


def test_a_vector_between_two_centroids_goes_to_the_smaller_number():
    planes = Bisectors.between(np.array([[4, 0], [0, 0], [2, 2], [0, 0]]))
    winner, distance = planes.nearest(np.array([[2, 0], [0, 0], [2, 1], [1, 1]]))
    assert winner.tolist() == [0, 1, 2, 1] and distance.tolist() == [4, 0, 1, 2]


def test_without_usable_vectors(spark):
    for rows in ([], [(1, None), (None, [1.0])]):
        members, centroids = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
        assert members.count() == centroids.count() == 0


def test_a_vector_without_id_is_clustered(spark):
    rows = [(None, [0.0, 0.0]), (1, [1.0, 1.0]), (2, [9.0, 9.0])]
    members, _ = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), clusters=2, length=2)
    found = {r.vec_id: r.cluster for r in members.collect()}
    assert found[None] == found[1] != found[2]
