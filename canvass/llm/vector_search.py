"""Nearest neighbours with a forest of sorted hash prefixes (LSH forest).

Every tree gives each vector a long string of bits, one for each side of a random plane,
and keeps the strings sorted. All strings that begin like the query's lie next to each
other. A search descends in each tree to the longest common beginning, then shortens it
in all trees at once until enough vectors share it; those are compared exactly.

The indexed vectors are dealt out in blocks with a forest each. Every block meets every
query, so no vector is out of reach and no forest outgrows a task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
TREES = 16
BITS = 62
SEED = 11
# Vectors in a block, and queries that meet it at a time.
BLOCK_ROWS = 10_000
QUERY_ROWS = 5_000
# The search depth is fitted on a sample of the vectors, at most one block, with at most
# so many of them as queries, until it finds this share of the true neighbours.
FIT_QUERIES = 200
FIT_RECALL = 0.96


@dataclass
class Forest:
    """The trees over one block of vectors."""

    vectors: np.ndarray
    planes: np.ndarray
    centre: np.ndarray

    def __post_init__(self) -> None:
        hashes = self.hashes(self.vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """The bit string of each vector in each tree, as a number."""
        sides = np.einsum("nd,tbd->tnb", vectors - self.centre, self.planes, optimize=True) > 0
        return sides @ (1 << np.arange(BITS, dtype=np.int64)[::-1])

    def candidates(self, queries: np.ndarray, share: float) -> list[np.ndarray]:
        """For each query the places of the vectors that share the longest beginnings
        with it: the bits are shortened together until the trees hold at least ``share``
        times as many vectors as the block."""
        hashes = self.hashes(queries)
        # Even if all trees hold the same vectors, those are enough.
        wanted = max(len(self.planes) * (NEIGHBOURS + 1), share * len(self.vectors))
        first, last = np.zeros((2, len(self.planes), len(queries)), np.int64)
        left = np.ones(len(queries), bool)
        for free_bits in range(BITS + 1):
            low = hashes >> free_bits << free_bits
            starts = np.stack([np.searchsorted(s, v, "left") for s, v in zip(self.sorted, low, strict=True)])
            ends = np.stack([np.searchsorted(s, v + (1 << free_bits) - 1, "right") for s, v in zip(self.sorted, low, strict=True)])
            first[:, left], last[:, left] = starts[:, left], ends[:, left]
            left &= (last - first).sum(axis=0) < wanted
            if not left.any():
                break
        return [np.unique(np.concatenate([o[a:b] for o, a, b in zip(self.order, first[:, q], last[:, q], strict=True)])) for q in range(len(queries))]


def nearest(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, own_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and Euclidean distances of the nearest vectors, ties to the smaller id."""
    distances = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    order = np.lexsort([ids, distances])
    order = order[ids[order] != own_id][:NEIGHBOURS]
    return ids[order], distances[order]


def planes(dimensions: int) -> np.ndarray:
    """The random planes of all trees."""
    return np.random.default_rng(SEED).standard_normal((TREES, BITS, dimensions))


def fit_share(sample: np.ndarray) -> float:
    """The smallest share of a block to look at that finds enough true neighbours."""
    forest = Forest(sample, planes(sample.shape[1]), sample.mean(axis=0))
    ids, queries = np.arange(len(sample)), np.arange(min(len(sample), FIT_QUERIES))
    truth = [set(nearest(ids, sample, sample[q], q)[0]) for q in queries]
    share = 1 / 64
    while share < TREES:
        found = forest.candidates(sample[queries], share)
        hits = sum(len(t.intersection(c)) for t, c in zip(truth, found, strict=True))
        if hits >= FIT_RECALL * sum(map(len, truth)):
            break
        share *= 1.5
    return share


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` (double) and its length ``n`` of the rows that can be
    compared: not null, not zero, without null or non-finite components."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(vector, lambda x: x != 0)
    return table.where(F.col("vec_id").isNotNull() & finite & some).select("vec_id", vector.alias("vector"), F.size("embedding").alias("n"))


def search_vectors(table: DataFrame, is_query: Column) -> DataFrame:
    """The nearest neighbours of the rows for which ``is_query`` holds among all rows:
    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (Euclidean distance).

    ``table`` needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors that
    are null, zero or hold null or non-finite components take no part, and vectors of
    different length are never compared. A query has fewer than ``NEIGHBOURS`` rows only
    where there are fewer other vectors. Repeated rows count once.
    """
    vectors = usable_vectors(table).dropDuplicates(["vec_id", "vector"])
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(BLOCK_ROWS).collect()
    by_length: dict[int, list] = {}
    for r in sample:
        by_length.setdefault(r.n, []).append(r.vector)
    centres = {n: np.mean(v, axis=0) for n, v in by_length.items()}
    shares = {n: fit_share(np.array(v)) for n, v in by_length.items()}

    queries = vectors.where(is_query)
    n_blocks, n_rounds = (1 + frame.count() // size for frame, size in ((vectors, BLOCK_ROWS), (queries, QUERY_ROWS)))

    def dealt(frame: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        spread = frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)))
        return spread.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<bigint>"))).groupBy("n", "block", "round")

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not len(block) or not len(asked):
            return schema.empty_table()
        ids, held = block["vec_id"].to_numpy(), np.array(block["vector"].to_pylist())
        n = held.shape[1]
        forest = Forest(held, planes(n), centres.get(n, held.mean(axis=0)))
        wanted = np.array(asked["vector"].to_pylist())
        parts = []
        for query_id, query, places in zip(asked["vec_id"].to_pylist(), wanted, forest.candidates(wanted, shares.get(n, TREES)), strict=True):
            found, distances = nearest(ids[places], held[places], query, query_id)
            parts.append(pa.table([np.full(len(found), query_id), found, distances], schema=schema))
        return pa.concat_tables(parts)

    pairs = dealt(vectors, "block", n_blocks, "round", n_rounds).cogroup(dealt(queries, "round", n_rounds, "block", n_blocks))
    found = pairs.applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every hundredth of the ``embeddings`` of ``folder``."""
    return search_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
