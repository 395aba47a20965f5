"""Clusters of vectors, against plain distances in whole numbers."""

import hashlib
import math

import numpy as np

from tablewash.llm import centroids


def expected(rows, count=16, rounds=3):
    points = [(i, [min(max(math.floor(64 * x), -2 ** 20), 2 ** 20) for x in v]) for i, v in rows
              if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(points, key=lambda p: (hashlib.sha256(f"1:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1]))
    centers = [p[1] for p in first[:count]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centers))

    for _ in range(rounds):
        members = [[p for p in (q[1] for q in points) if nearest(p)[1] == k] for k in range(len(centers))]
        centers = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centers)]
    found = [(i, *nearest(p)[::-1]) for i, p in points]
    sums = [sum(d for _, k, d in found if k == c) for c in range(len(centers))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return sorted(((i, k, d, sums[k], sum(sums), names[k]) for i, k, d in found), key=str)


def test_clusters_equal_plain_distances(spark):
    r = np.random.default_rng(3)
    rows = [(k, (r.normal(size=64) * 0.1 + (k % 7) * 0.05).tolist()) for k in range(150)]
    # Odd rows: repeated vectors and ids, nulls, other lengths, not finite, and far too large.
    rows += [(900, rows[0][1]), (900, rows[0][1]), (None, rows[1][1]), (901, None), (902, [0.5] * 63), (903, [0.5] * 65),
             (904, [None] + [0.1] * 63), (905, [float("nan")] + [0.1] * 63), (906, [float("inf")] * 64), (907, []),
             (908, [1e300] + [-1e300] * 63)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((tuple(x) for x in centroids.clustered(df).collect()), key=str)
    assert got == expected(rows)
    few = centroids.clustered(df.where("vec_id < 3"))
    assert sorted(tuple(x) for x in few.collect()) == expected(rows[:3])
    assert centroids.clustered(df.limit(0)).count() == 0


def test_ties_go_to_the_smaller_number():
    points = np.random.default_rng(4).integers(-3, 4, (500, 64))
    centers = np.concatenate([points[:5], points[:5], -points[:5]])
    cluster, distance = centroids.nearest(points, centers)
    full = ((points[:, None] - centers) ** 2).sum(2)
    assert (cluster == full.argmin(1)).all() and (distance == full.min(1)).all()
