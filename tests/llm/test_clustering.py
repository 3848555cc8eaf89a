"""Clusters of vectors against plain k-means in whole numbers."""

import hashlib
import os

import numpy as np

from canvass.llm.clustering import cluster_vectors, encode_chunk, run_clustering

SCHEMA = "vec_id bigint, embedding array<double>, cluster string"


def plain_clusters(rows, rounds=10):
    """Rows of (vec_id, vector) in eight clusters, one vector at a time."""
    kept = [(i, [int(np.floor(x * 1024)) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:8]
    centroids = [v for _, v in first]

    def assign():
        found = []
        for _, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
            found.append((distances.index(min(distances)), min(distances)))
        return found

    for _ in range(rounds):
        nearest = assign()
        for k in range(len(centroids)):
            members = [v for (_, v), (c, _) in zip(kept, nearest, strict=True) if c == k]
            if members:
                centroids[k] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    nearest = assign()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = sum(d for _, d in nearest)
    return sorted((i, k, d, sum(e for c, e in nearest if c == k), total, digests[k]) for (i, _), (k, d) in zip(kept, nearest, strict=True))


def test_embeddings_match_plain_k_means(spark, test_data_dir):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(test_data_dir, name)
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        assert sorted(map(tuple, run_clustering(spark, folder).collect())) == plain_clusters(rows)


def test_copies_ties_and_unusable_vectors(spark):
    near, far = [0.25] * 64, [-3.0] * 32 + [2.5] * 32
    rows = [(i, near) for i in range(50)] + [(i, far) for i in range(50, 60)] + [(3, near)]
    odd = [(70, None), (71, near[:63]), (72, [None, *near[1:]]), (73, [float("nan"), *near[1:]]), (74, [float("inf"), *near[1:]]), (75, [])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA).repartition(5)
    assert sorted(map(tuple, cluster_vectors(frame).collect())) == plain_clusters(rows)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [1.0] * 64), (2, [2.0] * 64)]
    assert sorted(map(tuple, cluster_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect())) == plain_clusters(rows)
    empty = cluster_vectors(spark.createDataFrame([(1, [1e9] * 64, "x")], SCHEMA))
    assert empty.count() == 0
    assert empty.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_dictionaries_lose_nothing():
    rng = np.random.default_rng(1)
    for vectors in (rng.integers(-900, 900, (400, 64)), np.tile(rng.integers(-9, 9, (5, 64)), (80, 1))):
        blocks = encode_chunk(vectors)
        assert (np.concatenate([entries[codes] for entries, codes in blocks], axis=1) == vectors).all()
    assert len(blocks) == 1
