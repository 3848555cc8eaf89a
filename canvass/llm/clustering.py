"""Exact k-means over vectors stored as codes of subvector dictionaries.

The vectors are dealt into chunks. A chunk cuts its vectors into blocks of dimensions and
keeps each distinct subvector of a block once, with a code per vector; nothing is lost. A
block is as wide as its dictionary stays small beside the number of vectors, so repeated
vectors end as one code and unrelated ones as a code per dimension. Each round computes
the distance of every dictionary entry to the centroids once and adds up the entries'
distances by code. The sums that move a centroid are taken the same way, by how often each
entry occurs in its cluster.

Components are whole numbers, so results do not depend on how the rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.session import materialise, working_copy

CLUSTERS = 8
ROUNDS = 10
SEED = 3
DIMENSIONS = 64
SCALE = 1024
# Larger components would make a squared distance of more than 64 bits.
LARGEST = 1 << 27
# Vectors in a chunk, and how many of them there must be for each dictionary entry.
CHUNK_ROWS = 16384
ROWS_PER_ENTRY = 4


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, the components times 1024 rounded down, of all vectors
    with 64 finite components. Those with a component beyond 2^17 take no part."""
    embedding = F.col("embedding").cast("array<double>")
    whole = vectors.select("vec_id", F.transform(embedding, lambda x: x * SCALE).alias("scaled")).where(F.size("scaled") == DIMENSIONS)
    usable = F.forall("scaled", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    return whole.where(usable).select("vec_id", F.transform("scaled", lambda x: F.floor(x)).alias("vector"))


def encode_chunk(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The blocks of a chunk from the first dimension to the last: distinct subvectors and
    each vector's code. Neighbouring blocks merge while the dictionary stays small."""
    blocks = []
    for column in vectors.T:
        entries, codes = np.unique(column, return_inverse=True)
        blocks.append((entries[:, None], codes))
    merged = True
    while merged and len(blocks) > 1:
        merged, wider = False, []
        for left, right in zip(blocks[::2], blocks[1::2], strict=False):
            pairs, codes = np.unique(left[1] * len(right[0]) + right[1], return_inverse=True)
            if len(pairs) * ROWS_PER_ENTRY <= len(vectors):
                a, b = np.divmod(pairs, len(right[0]))
                wider.append((np.concatenate([left[0][a], right[0][b]], axis=1), codes))
                merged = True
            else:
                wider += [left, right]
        blocks = wider + blocks[len(blocks) // 2 * 2 :]
    return blocks


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per chunk: ids, and widths, sizes, entries and codes of the blocks."""
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            chunk = batch.slice(start, CHUNK_ROWS)
            blocks = encode_chunk(chunk["vector"].flatten().to_numpy().reshape(-1, DIMENSIONS))
            row = {
                "vec_ids": chunk["vec_id"].to_pylist(),
                "widths": [entries.shape[1] for entries, _ in blocks],
                "sizes": [len(entries) for entries, _ in blocks],
                "entries": np.concatenate([entries.ravel() for entries, _ in blocks]).astype("<i4").tobytes(),
                "codes": np.concatenate([codes for _, codes in blocks]).astype("<u2").tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], schema=CHUNK)


CHUNK = pa.schema([("vec_ids", pa.list_(pa.int64())), ("widths", pa.list_(pa.int32())), ("sizes", pa.list_(pa.int32())), ("entries", pa.binary()), ("codes", pa.binary())])
CHUNK_SQL = "vec_ids array<bigint>, widths array<int>, sizes array<int>, entries binary, codes binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The stored chunks, one at a time."""
    for batch in batches:
        for place in range(batch.num_rows):
            yield batch.slice(place, 1).to_pylist()[0]


def _blocks(chunk: dict) -> list[tuple[np.ndarray, np.ndarray]]:
    """What :func:`encode_chunk` returned for a stored chunk."""
    entries = np.frombuffer(chunk["entries"], "<i4").astype(np.int64)
    codes = np.frombuffer(chunk["codes"], "<u2").reshape(len(chunk["widths"]), -1)
    ends = np.cumsum(np.multiply(chunk["widths"], chunk["sizes"]))
    return [(part.reshape(-1, width), c) for part, width, c in zip(np.split(entries, ends[:-1]), chunk["widths"], codes, strict=True)]


def nearest_centroids(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector of a chunk, the first of equally near ones, and
    its squared distance."""
    distances = np.zeros((len(blocks[0][1]), len(centroids)), np.int64)
    start = 0
    for entries, codes in blocks:
        part = centroids[:, start : start + entries.shape[1]]
        distances += ((entries[:, None] - part) ** 2).sum(axis=2)[codes]
        start += entries.shape[1]
    nearest = distances.argmin(axis=1)
    return nearest, np.take_along_axis(distances, nearest[:, None], axis=1)[:, 0]


def _next_centroids(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The means, rounded down, of the vectors nearest to each centroid."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each cluster the sum of every component, then the number of vectors.
        total = np.zeros((len(centroids), DIMENSIONS + 1), np.int64)
        for chunk in _chunks(batches):
            blocks = _blocks(chunk)
            nearest, _ = nearest_centroids(blocks, centroids)
            start = 0
            for entries, codes in blocks:
                counts = np.bincount(nearest * len(entries) + codes, minlength=len(centroids) * len(entries))
                total[:, start : start + entries.shape[1]] += counts.reshape(len(centroids), -1) @ entries
                start += entries.shape[1]
            total[:, DIMENSIONS] += np.bincount(nearest, minlength=len(centroids))
        places = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], names=["place", "total"])

    total = np.zeros(len(centroids) * (DIMENSIONS + 1), object)
    # Sums over all tasks may outgrow 64 bits where components are large.
    for place, value in chunks.mapInArrow(sums, "place bigint, total bigint").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        total[place] = int(value)
    total = total.reshape(len(centroids), -1)
    return np.array([c if not t[-1] else [int(x) // t[-1] for x in t[:-1]] for c, t in zip(centroids, total, strict=True)], np.int64)


def _assigned(chunks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` of every vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            nearest, distance = nearest_centroids(_blocks(chunk), centroids)
            columns = [pa.array(chunk["vec_ids"], pa.int64()), pa.array(nearest.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return chunks.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """The vectors in ``clusters`` groups around their means.

    Reads ``vec_id`` and ``embedding``. Vectors of another length than 64, and those with a
    null, non-finite or huge component, take no part (see :func:`whole_vectors`). The
    first centroids are the vectors whose ids have the smallest SHA-256 with the seed;
    there are fewer if there are fewer vectors. A vector equally near to two centroids
    joins the first; a centroid that no vector is nearest to stays. Repeated rows count
    each.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (the sum of distances over the cluster and over all; null beyond 64
    bits) and ``centroid_sha256`` (of the centroid's components, joined by commas).
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(F.asc_nulls_last(order), "vector").limit(clusters).select("vector").collect()
    if not first:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    centroids = np.array([r.vector for r in first], np.int64)
    with working_copy(whole.mapInArrow(_encode, CHUNK_SQL), "subvector_dictionaries") as chunks:
        for _ in range(rounds):
            centroids = _next_centroids(chunks, centroids)
        assigned = materialise(_assigned(chunks, centroids), "clusters")
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    inertia = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    total = sum(int(r.inertia) for r in inertia)
    sums = {r.cluster: int(r.inertia) for r in inertia}
    fits = [(k, *(n if n < 1 << 63 else None for n in (sums.get(k, 0), total)), digest) for k, digest in digests]
    about = spark.createDataFrame(fits, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` of ``folder`` in clusters."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
