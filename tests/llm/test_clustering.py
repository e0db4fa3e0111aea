"""Clusters against plain rounds over whole vectors."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from cohortlens.llm.clustering import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, ids int, chunk int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "a", 2, 3) for i, v in rows], SCHEMA).repartition(3)


def plain(rows, dims, k, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]

    def nearest():
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in distances]

    for _ in range(rounds):
        chosen = nearest()
        for c in range(len(centroids)):
            own = [v for (_, v), (cluster, _) in zip(kept, chosen, strict=True) if cluster == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    chosen = nearest()
    inertia = [sum(d for cluster, d in chosen if cluster == c) for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), digests[c]) for (i, _), (c, d) in zip(kept, chosen, strict=True))


@pytest.mark.parametrize("dims", [3, 40])
def test_clusters(spark, dims):
    rnd = random.Random(5)
    # Eighths are exact as floats, and few different ones give ties.
    rows = [(i, [rnd.randrange(-9, 9) / 8 for _ in range(dims)]) for i in range(200)]
    rows += [(200 + i, rows[0][1]) for i in range(60)]
    odd = [(300, None), (301, []), (302, [1.0] * (dims + 1)), (303, [float("nan")] * dims), (304, [float("inf")] * dims), (305, [None] * dims), (306, [1e30] * dims)]
    found = cluster_vectors(table(spark, rows + odd), dims, rounds=3).collect()
    assert sorted(map(tuple, found)) == plain(rows, dims, 8, 3)


def test_fewer_vectors_than_clusters(spark):
    rows = [(7, [0.5, 0.25]), (8, [3.0, -1.0]), (9, [3.0, -1.0])]
    assert sorted(map(tuple, cluster_vectors(table(spark, rows), 2, rounds=2).collect())) == plain(rows, 2, 8, 2)


def test_null_and_repeated_ids(spark):
    found = cluster_vectors(table(spark, [(None, [0.0]), (1, [1.0]), (1, [1.0]), (2, [9.0])]), 1, k=2, rounds=2).collect()
    assert sorted(str(r.vec_id) for r in found) == ["1", "1", "2", "None"]


def test_no_vectors(spark):
    found = cluster_vectors(table(spark, [(1, None)]), 64)
    assert found.count() == 0
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
