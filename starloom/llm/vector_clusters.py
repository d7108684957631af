"""Clustering of vectors around centroids, with the nearest centroid found by Orchard's search.

For every centroid the others are listed by their distance from it. A vector
starts at some centroid and goes along its list; as soon as a nearer centroid
turns up, the search goes on in that one's list. Centroids already measured
are skipped, and a list ends where its distances exceed twice the vector's
own: by the triangle inequality nothing behind can be nearer.

All arithmetic is on whole numbers, so results do not depend on how the
vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import stored

# Vectors measured at once, and flags of measured centroids kept for them.
BATCH_VECTORS = 8192
BATCH_FLAGS = 1 << 24


def whole_vectors(embeddings: DataFrame, size: int, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``, each component being ``floor(scale * x)``.

    Kept are vectors of exactly ``size`` components, none NULL, NaN or
    infinite. A component so large that distances would not fit 64 bits
    (for 64 components and scale 1024, about 92,000) counts as infinite.
    """
    largest = float(int(2**29.5 / size**0.5))
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fits = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest))
    kept = embeddings.where((F.size("embedding") == size) & F.coalesce(fits, F.lit(False)))
    whole = F.transform(scaled, lambda x: F.floor(x).cast("int"))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid all centroids by squared distance from it, itself first, and those distances."""
    apart = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
    apart[np.diag_indices(len(centroids))] = -1
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.take_along_axis(apart, order, axis=1)


def nearest(vectors: np.ndarray, centroids: np.ndarray, lists: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller one of equals, and the squared distance."""
    order, apart = lists
    n, k = len(vectors), len(centroids)
    best = np.zeros(n, dtype=np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    measured = np.zeros((n, k), dtype=bool)
    measured[:, 0] = True
    # Vectors still searching, and how far each is in the list of its best centroid.
    going, at = np.arange(n), np.ones(n, dtype=np.int64)
    while k > 1:
        going = going[at[going] < k]
        going = going[apart[best[going], at[going]] <= 4 * distance[going]]
        if not len(going):
            break
        other = order[best[going], at[going]]
        at[going] += 1
        new = ~measured[going, other]
        row, other = going[new], other[new]
        measured[row, other] = True
        found = ((vectors[row] - centroids[other]) ** 2).sum(axis=1)
        nearer = (found < distance[row]) | ((found == distance[row]) & (other < best[row]))
        row = row[nearer]
        best[row], distance[row], at[row] = other[nearer], found[nearer], 1
    return best, distance


def _searched(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, nearest centroids and distances, a bounded number of vectors at a time."""
    lists = neighbour_lists(centroids)
    step = max(1, min(BATCH_VECTORS, BATCH_FLAGS // len(centroids)))
    for batch in batches:
        for first in range(0, batch.num_rows, step):
            part = batch.slice(first, step)
            flat = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            vectors = flat.reshape(part.num_rows, -1)
            yield part.column("vec_id"), vectors, *nearest(vectors, centroids, lists)


def _assign(centroids: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, best, distance in _searched(batches, centroids):
            columns = [ids, pa.array(best.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return assign


def _sum(centroids: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each task's number of vectors and componentwise sums for every cluster it meets."""

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(centroids), dtype=np.int64)
        sums = np.zeros(centroids.shape, dtype=np.int64)
        for _, vectors, best, _ in _searched(batches, centroids):
            order = np.argsort(best, kind="stable")
            met, first = np.unique(best[order], return_index=True)
            sums[met] += np.add.reduceat(vectors[order], first, axis=0)
            count += np.bincount(best, minlength=len(centroids))
        met = np.flatnonzero(count)
        columns = [pa.array(met.astype(np.int32)), pa.array(count[met]), pa.array(list(sums[met]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    return total


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``, in that order; fewer if there are fewer."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(digest, "vector").limit(k).select("vector").collect()
    return np.array([r.vector for r in rows], dtype=np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of the vectors nearest to it; one without any stays."""
    sums = vectors.mapInArrow(_sum(centroids), "cluster int, n long, sums array<long>")
    parts = sums.select("cluster", "n", F.posexplode("sums").alias("component", "part"))
    exact = F.sum(F.col("part").cast("decimal(38,0)")).alias("total")
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "component").agg(exact, F.sum("n").alias("n")).collect():
        moved[row.cluster, row.component] = int(row.total) // row.n
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector, and the final centroids.

    ``vectors`` is the result of ``whole_vectors`` and is read once a round,
    so it should be a stored table. Repeated rows count as often as they
    occur. Without vectors there are no centroids and no rows.
    """
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        moved = moved_centroids(vectors, centroids)
        if np.array_equal(moved, centroids):
            break
        centroids = moved
    return vectors.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long"), centroids


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all ``embeddings`` of 64 components, with each cluster's inertia and centroid digest."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    found, centroids = cluster_vectors(stored(whole_vectors(embeddings, 64), "whole-vectors"))
    assigned = stored(found, "vector-clusters")
    sums = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    clusters = [(k, sums.get(k, 0), sum(sums.values()), d) for k, d in enumerate(digests)]
    facts = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return assigned.join(F.broadcast(facts), "cluster").select(*columns)
