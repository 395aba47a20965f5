"""Clusters whole vectors around centroids, by progressive search in the Walsh-Hadamard domain.

Vectors are rounded down to integers, so every distance and mean is exact and
reruns agree.  The transform keeps distances (times the number of components)
and gathers what tells vectors apart coarsely in its first coefficients.  A
search adds up squared differences from coarse to fine; a centroid whose sum
already exceeds the full distance of a good one is strictly worse and is left
out, and the others get all coefficients.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.tables import stored

COMPONENTS = 64
#: Integers per unit: a component x counts as floor(SCALE * x).
SCALE = 64
#: Integers beyond this count as this, which keeps every sum of a distance within 64 bits.
LARGEST = 1 << 20
#: Coefficients after which centroids are left out.
CHECKPOINTS = (8, 16, 32, COMPONENTS)


def walsh_matrix() -> np.ndarray:
    """The Hadamard matrix with its columns from the fewest changes of sign to the most."""
    h = np.ones((1, 1), np.int64)
    while len(h) < COMPONENTS:
        h = np.block([[h, h], [h, -h]])
    return h[:, np.argsort((np.diff(h, axis=0) != 0).sum(0), kind="stable")]


_WALSH = walsh_matrix()


def whole_vectors(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Ids and integer vectors of the rows that have exactly 64 finite components."""
    right = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), COMPONENTS))
    x = right.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, COMPONENTS)
    finite = np.isfinite(x).all(1)
    with np.errstate(over="ignore"):
        return right.column(0).filter(pa.array(finite)), \
            np.clip(np.floor(SCALE * x[finite]), -LARGEST, LARGEST).astype(np.int64)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller one of equals, and the squared distance to it."""
    x, c = points @ _WALSH, centroids @ _WALSH
    first = CHECKPOINTS[0]
    sums = ((x[:, None, :first] - c[None, :, :first]) ** 2).sum(2)
    good = sums.argmin(1)
    bound = ((x - c[good]) ** 2).sum(1)
    row, number = np.nonzero(sums <= bound[:, None])
    total = sums[row, number]
    for start, end in zip(CHECKPOINTS, CHECKPOINTS[1:]):
        total = total + ((x[row, start:end] - c[number, start:end]) ** 2).sum(1)
        left = total <= bound[row]
        row, number, total = row[left], number[left], total[left]
    best = np.full(sums.shape, np.iinfo(np.int64).max)
    best[row, number] = total
    chosen = best.argmin(1)
    return chosen, best[np.arange(len(points)), chosen] // COMPONENTS


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per task: number and sum of the vectors nearest to each centroid."""
    counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for batch in batches:
        _, points = whole_vectors(batch)
        if len(points):
            cluster, _ = nearest(points, centroids)
            counts += np.bincount(cluster, minlength=len(centroids))
            np.add.at(totals, cluster, points)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(centroids))), pa.array(counts), pa.array(totals.tolist(), pa.list_(pa.int64()))],
        names=["cluster", "n", "total"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, points = whole_vectors(batch)
        if len(points):
            cluster, distance = nearest(points, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=["id", "cluster", "distance"])


def _integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, points = whole_vectors(batch)
        yield pa.RecordBatch.from_arrays([ids, pa.array(points.tolist(), pa.list_(pa.int64()))], names=["id", "point"])


def first_centroids(rows: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:id``, in that order; equal ids follow by their vectors."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    points = rows.mapInArrow(_integers, f"id {rows.schema['id'].dataType.simpleString()}, point array<long>")
    chosen = points.orderBy(key, "point").limit(count).select("point").collect()
    return np.array([r.point for r in chosen], np.int64).reshape(-1, COMPONENTS)


def moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; one without vectors stays."""
    sums = rows.mapInArrow(partial(_sums, centroids=centroids), "cluster long, n long, total array<long>") \
        .groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[k]) for k in range(COMPONENTS)])
    out = centroids.copy()
    for cluster, n, *total in sums.collect():
        if n:
            out[cluster] = [t // n for t in total]
    return out


def clustered(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 16,
              rounds: int = 3, seed: int = 1) -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every whole vector.

    Only vectors of exactly 64 components, none null or not finite, take part.
    ``distance`` is the squared distance to the vector's centroid in integer
    units; the inertias add it up over its cluster and over all vectors, and are
    null beyond 64 bits.  With fewer vectors than ``count`` each starts a cluster
    of its own; repeated ids and rows count each; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    centroids = first_centroids(rows, count, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(rows, centroids)
    kind = rows.schema["id"].dataType.simpleString()
    found = stored(rows.mapInArrow(partial(_assigned, centroids=centroids), f"id {kind}, cluster int, distance long")
                   if len(centroids) else rows.limit(0).selectExpr("id", "0 as cluster", "0L as distance"), "clusters")
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertias = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")) \
        .join(F.broadcast(vectors.sparkSession.createDataFrame(list(enumerate(names)), "cluster int, centroid_sha256 string")),
              "cluster")
    whole = found.agg(F.try_sum("distance")).first()[0]
    return found.join(F.broadcast(inertias), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", F.lit(whole).cast("long").alias("inertia"),
        "centroid_sha256")
