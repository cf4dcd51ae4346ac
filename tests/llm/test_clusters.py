import hashlib
import math
import random

import numpy as np
import pytest

from tablelens.llm.clusters import cluster_vectors, nearest, vantage_tree


@pytest.mark.parametrize("k", [1, 3, 6, 40])
def test_tree_search_equals_comparing_all(k):
    rng = np.random.default_rng(k)
    centroids = rng.integers(-3, 4, (k, 3))  # small values give many ties and equal centroids
    vectors = np.concatenate([rng.integers(-4, 5, (500, 3)), centroids, [[10**8] * 3, [-(10**8)] * 3]])
    found, distance = nearest(vectors, centroids, vantage_tree(centroids))
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def brute(rows, k, rounds):
    kept = [(i, [math.floor(8 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 2 and all(x is not None and abs(x) < 1e6 for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"5:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    place = lambda v: min((away(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        own = [place(v)[1] for _, v in kept]
        for n in set(own):
            members = [v for (_, v), o in zip(kept, own, strict=True) if o == n]
            centroids[n] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return sorted((i or -1, place(v)[1], place(v)[0]) for i, v in kept), centroids


def test_clusters_equal_plain_python(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 3, 0.4), rng.gauss(0, 0.4)]) for i in range(300)]
    rows += [(7, [0.5, 0.5])] * 3 + [(None, [9.0, 9.0]), (400, None), (401, [1.0]), (402, [1.0, None]), (403, [math.nan, 1.0]),
                                     (404, [math.inf, 1.0]), (405, [1e300, 1.0]), (406, [])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, cluster string, id int")
    placed, centroids = cluster_vectors(table, k=7, rounds=3, scale=8.0, width=2, seed=5)
    expected = brute(rows, 7, 3)
    assert sorted((r.id or -1, r.cluster, r.distance) for r in placed.collect()) == expected[0]
    assert [r.centroid for r in centroids.orderBy("cluster").collect()] == expected[1]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [3.0])], "vec_id long, embedding array<float>")
    placed, centroids = cluster_vectors(table, k=9, rounds=2, scale=1.0, width=1)
    assert centroids.count() == 2 and {r.distance for r in placed.collect()} == {0}
    placed, centroids = cluster_vectors(table.limit(0), k=9, rounds=2, scale=1.0, width=1)
    assert placed.count() == centroids.count() == 0
