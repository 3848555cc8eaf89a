"""Near duplicates by circulant MinHash, banding and exact verification.

A signature has 200 coordinates. Ordinarily each needs a permutation of its own. Here two
do for all: the first scatters a document's shingles, the second gives them their ranks,
and it is shifted round by one place for each further coordinate. The coordinate is the
smallest rank.

1. *Bands.* Five coordinates each make a band; documents that agree in one share a bucket.
   Two documents of similarity 0.8 miss each other in all 40 bands once in ten million.
2. *Heads.* Every document is compared with the first one of its buckets, on full sets.
   That connects most of each group of near copies, however large, in few comparisons.
3. *The rest.* Documents that share a bucket but are not connected yet are searched for
   shared shingles in an order that puts common ones last. By the place of the first
   shared one, or by their sketches, most pairs cannot link; the others are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.shingles import compare_sets, scatter, set_holders, set_id, shingle_overlap_needed, shingle_set, texts_of_sets, with_components
from canvass.operators.components import component_stars
from canvass.session import materialise

WORDS = 2
# Similarity in hundredths; the arithmetic stays in whole numbers.
SIMILARITY = 80
BANDS = 40
BAND_ROWS = 5
# Shingles found in so many sets are common; at most so many of the most frequent ones
# are sent to the workers.
COMMON_SETS = 8
MOST_COMMON = 1_000_000
# Sets of a large component that others are compared with first, for each shingle.
PROBES = 16
# Bits of a set's sketch, in columns of 64.
SKETCH_BITS = 512
SKETCH = [f"sketch_{i}" for i in range(SKETCH_BITS // 64)]
# Shingles ranked at a time.
RANKED_AT_ONCE = 4096


def _permute(places: np.ndarray) -> np.ndarray:
    """A permutation of the numbers below 2^32, in place (the finaliser of MurmurHash3)."""
    scratch = np.empty_like(places)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        np.right_shift(places, np.uint32(shift), out=scratch)
        places ^= scratch
        places *= np.uint32(factor)
    return places


def signature(shingles: np.ndarray) -> np.ndarray:
    """The coordinates of a set that is not empty."""
    shifts = np.arange(BANDS * BAND_ROWS, dtype=np.uint32)[:, None]
    smallest = np.full(len(shifts), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(shingles), RANKED_AT_ONCE):
        places = _permute(shingles[start : start + RANKED_AT_ONCE].astype(np.uint32))
        np.minimum(smallest, _permute(places - shifts).min(axis=1), out=smallest)
    return smallest


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; sets with equal keys share a bucket."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for coordinates in signature(shingles).reshape(BANDS, BAND_ROWS).T:
        keys = scatter((keys << np.uint64(1)) + coordinates)
    return keys.view(np.int64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of the shingles falls on each of SKETCH_BITS places, as 64-bit
    numbers. Sketches differ in no more bits than their sets do in shingles."""
    odd = np.bincount(shingles & (SKETCH_BITS - 1), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set with its size, and its bands where the batch has them first."""
    for batch in batches:
        ids, sizes, bands, seen = [], [], [], set()
        for text in batch["text"]:
            shingles = shingle_set(text.as_py(), WORDS)
            ids.append(set_id(shingles))
            sizes.append(len(shingles))
            bands.append(band_keys(shingles) if len(shingles) and ids[-1] not in seen else None)
            seen.add(ids[-1])
        columns = [batch["doc_id"], pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "set_id", "n", "bands"])


def _common_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles that many of these texts share, the most frequent ones if there are too
    many, sorted. Which ones are found affects the speed, never the result."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.zeros(0, np.int64), *(shingle_set(text.as_py(), WORDS) for text in batch["text"])]
            shingles, counts = np.unique(np.concatenate(held), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles[counts > 1]), pa.array(counts[counts > 1])], names=["shingle", "n"])

    counted = texts.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_SETS)
    return np.sort(np.array([r.shingle for r in counted.orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).select("shingle").collect()], np.int64))


def _prefixes(texts: DataFrame) -> DataFrame:
    """The shingles by which each set can be found: ``set_id``, ``n``, ``shingle``, ``left``
    and the columns of the set's sketch.

    Puts common shingles last and returns those that come early enough to be the first
    that a linked pair shares, with the number ``left`` from there to the end.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_common_shingles(texts))
    names = ["set_id", "n", "shingle", "left", *SKETCH]

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((len(names), 0), np.int64)]
            for name, text in zip(batch["set_id"], batch["text"], strict=True):
                shingles = shingle_set(text.as_py(), WORDS)
                n = len(shingles)
                common = np.isin(shingles, shared.value, assume_unique=True)
                first = np.concatenate([shingles[~common], shingles[common]])[: n - -(-SIMILARITY * n // 100) + 1]
                rows = np.empty((len(names), len(first)), np.int64)
                rows[0], rows[1], rows[2], rows[3] = name.as_py(), n, first, n - np.arange(len(first))
                rows[4:] = sketch(shingles)[:, None]
                found.append(rows)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], names=names)

    return texts.select("set_id", "text").mapInArrow(order, ", ".join(f"{c} bigint" for c in names))


def _with_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``sets`` with the ``component`` of each ``set_id`` over the links."""
    stars = component_stars(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))).withColumnRenamed("vertex", "set_id")
    return sets.join(stars, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def _unconnected(regions: DataFrame, links: DataFrame) -> DataFrame:
    """The sets that share a region with others they are not connected to: ``set_id``."""
    placed = materialise(_with_components(regions.select("a", F.col("b").alias("set_id")), links), "placed_sets")
    apart = placed.groupBy("a").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one <> other")
    return placed.join(apart, "a", "left_semi").select("set_id").distinct()


def _possible_pairs(prefixes: DataFrame, links: DataFrame, probes: int | None) -> DataFrame:
    """The pairs of sets that may link and are not connected: ``a``, ``b``.

    Most sets with a shingle are connected already, so only those outside their largest
    component look for others; with ``probes``, only among so many of that component that
    have the fewest rare shingles, and so the most in common with the rest.
    """
    found = materialise(_with_components(prefixes, links), "shingle_prefixes")
    sizes = found.groupBy("shingle", "component").agg(F.count("n").alias("size"))
    largest = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("size").alias("components")).where("components > 1")
    both = found.join(largest.drop("components"), "shingle")
    others = both
    if probes is not None:
        order = F.row_number().over(Window.partitionBy("shingle").orderBy(F.desc("left"), "set_id"))
        others = both.where("component = largest").withColumn("order", order).where(F.col("order") <= probes)
    a, b = (side.select("shingle", "largest", *(F.col(c).alias(f"{c}_{name}") for c in ("set_id", "component", "n", "left", *SKETCH))) for name, side in (("a", both), ("b", others)))
    once = (F.col("component_b") == F.col("largest")) | (F.col("set_id_a") < F.col("set_id_b"))
    needed = shingle_overlap_needed("n_a", "n_b", SIMILARITY)
    unlike = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in SKETCH), F.lit(0))
    possible = (F.col("component_a") != F.col("component_b")) & (F.least("left_a", "left_b") >= needed) & (unlike <= F.col("n_a") + F.col("n_b") - 2 * needed)
    pairs = a.where("component_a <> largest").join(b.drop("largest"), "shingle").where(possible & once)
    return pairs.select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Documents grouped by similarity: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents link when their sets of word pairs have a Jaccard similarity of at least
    0.8. ``component_id`` is the smallest ``doc_id`` reachable over links, the document
    itself included, and ``kept`` marks the documents that bear it. Reads ``doc_id`` and
    ``text`` only. A null text, or one without words, has no shingles and no links.
    Repeated rows are each returned and judged by their own text. A row without ``doc_id``
    links documents only if another has an equal set.
    """
    docs = docs.select("doc_id", "text")
    described = materialise(docs.mapInArrow(_describe, "doc_id bigint, set_id bigint, n bigint, bands array<bigint>"), "signatures")
    holders = materialise(set_holders(described), "set_holders")

    bands = described.select("set_id", "n", F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min(F.struct("set_id", "n")).alias("head"), F.max("set_id").alias("last")).where("head.set_id <> last")
    regions = bands.join(heads, "band").where("set_id <> head.set_id")
    regions = materialise(regions.select(F.col("head.set_id").alias("a"), F.col("set_id").alias("b"), F.col("head.n").alias("n_a"), F.col("n").alias("n_b")).distinct(), "regions")

    similar_size = 100 * F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b")
    compared = compare_sets(regions.where(similar_size), texts_of_sets(docs, holders, regions.where(similar_size)), WORDS, SIMILARITY)
    links = materialise(compared.where("linked").select("a", "b"), "links")
    left_over = materialise(_unconnected(regions, links), "unconnected_sets")
    prefixes = materialise(_prefixes(texts_of_sets(docs, holders, left_over.select(F.col("set_id").alias("a"), F.col("set_id").alias("b")))), "shingle_prefixes")
    # A few probes connect most of what is left; the rest is compared with all.
    for probes in (PROBES, None):
        pairs = materialise(_possible_pairs(prefixes, links, probes), "pairs")
        more = compare_sets(pairs, texts_of_sets(docs, holders, pairs), WORDS, SIMILARITY).where("linked").select("a", "b")
        links = materialise(links.union(more), "links")
    grouped = with_components(described.drop("bands"), holders, links)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` of ``folder`` grouped by similarity."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
