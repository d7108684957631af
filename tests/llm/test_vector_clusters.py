"""Clustering of whole-number vectors against plain Python on small made-up vectors."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from starloom.llm import vector_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _vectors() -> list[tuple]:
    pick = random.Random(5)
    rows = [(k, [pick.choice([-1, 1]) * (k % 5) + pick.gauss(0, 0.3) for _ in range(4)], "x") for k in range(300)]
    rows += [(k, [0.5, 0.5, 0.0, 0.0], "tie") for k in range(300, 320)] + [rows[7], rows[7]]
    odd = [None, [], [1.0] * 3, [1.0] * 5, [1.0, None, 0.0, 0.0], [math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0]]
    return rows + [(900 + k, v, None) for k, v in enumerate(odd)] + [(None, [9.0, 9.0, 9.0, 9.0], None)]


def _expected(rows, k, rounds):
    kept = []
    for vec_id, v, _ in rows:
        if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v):
            kept.append((vec_id, [math.floor(1024 * float(np.float32(x))) for x in v]))
    ranked = sorted(kept, key=lambda r: (sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in ranked[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        best = assign()
        for j in range(len(centroids)):
            own = [v for (_, v), (_, b) in zip(kept, best) if b == j]
            if own:
                centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((-1 if i is None else i, b, d) for (i, _), (d, b) in zip(kept, assign())), centroids


@pytest.mark.parametrize(("k", "rounds"), [(1, 3), (8, 10), (40, 4), (1000, 1)])
def test_clusters_equal_a_search_of_all_centroids(spark, k, rounds):
    rows = _vectors()
    vectors = vector_clusters.whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 4)
    got, centroids = vector_clusters.cluster_vectors(vectors, k, rounds)
    want, final = _expected(rows, k, rounds)
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.cluster, r.distance) for r in got.collect()) == want
    assert centroids.tolist() == final


def test_no_vectors(spark):
    vectors = vector_clusters.whole_vectors(spark.createDataFrame([(1, None, None)], SCHEMA), 4)
    got, centroids = vector_clusters.cluster_vectors(vectors)
    assert got.count() == 0
    assert len(centroids) == 0


def test_embeddings_carry_inertia_and_centroid_digests(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = vector_clusters.clustered_embeddings(spark, tables).collect()
    assert len({r.vec_id for r in rows}) == len(rows) > 0
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    vectors = {r.vec_id: r.vector for r in vector_clusters.whole_vectors(
        spark.read.parquet(f"{tables}/embeddings.parquet"), 64).collect()}
    _, centroids = vector_clusters.cluster_vectors(
        vector_clusters.whole_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), 64))
    for r in rows:
        own = [s.distance for s in rows if s.cluster == r.cluster]
        assert r.cluster_inertia == sum(own)
        assert r.distance == min(sum((a - b) ** 2 for a, b in zip(vectors[r.vec_id], c)) for c in centroids.tolist())
        digest = sha256(",".join(map(str, centroids[r.cluster].tolist())).encode()).hexdigest()
        assert r.centroid_sha256 == digest
