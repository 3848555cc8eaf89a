"""Exact similarity join of documents by the Jaccard distance of their word n-grams.

Two documents link when their sets of shingles (runs of five words) have a Jaccard
similarity of at least 0.75, a distance of 0.25 or less. The join works in regions:

1. *Regions.* If the shingles of all documents are put in one order, linked documents
   share one among the first quarter of each. So documents that share such an anchor form
   a region, and no others need to be compared. Common shingles come last in the order,
   which keeps the regions small. (Unrelated documents are at distance 1 from every
   pivot, so pivots alone could not part them.)
2. *Pivots.* The first documents of a region are its pivots; every document of the region
   is compared with them. In a small region that compares all with all.
3. *Recursion.* In a larger region most documents are now connected through the pivots.
   Those left over are compared with a few more of the largest group, and what then is
   still apart with all documents that are not connected to it; by the triangle
   inequality only with those whose distance from the first pivot differs from its own by
   at most 0.25.

Documents with equal sets are one vertex throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.shingles import compare_sets, set_holders, set_id, shingle_overlap_needed, shingle_set, texts_of_sets, with_components
from canvass.operators.components import component_stars
from canvass.session import materialise

WORDS = 5
# Similarity in hundredths; the arithmetic stays in whole numbers.
SIMILARITY = 75
PIVOTS = 8
PROBES = 24
# Shingles found in so many sets are common; at most so many of the most frequent ones
# are sent to the workers. Which shingles these are affects the speed, never the result.
COMMON_SETS = 8
MOST_COMMON = 1_000_000
# Shingles that a task counts together.
COUNTED_AT_ONCE = 4_000_000


def anchor_count(n: int) -> int:
    """How many first shingles of a set of ``n`` a linked set must share one of."""
    return n - -(-SIMILARITY * n // 100) + 1


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document's set, and rows for shingles that a task met repeatedly."""
    seen: set[int] = set()
    held: list[np.ndarray] = []

    def repeated() -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
        keep = counts > 1
        nulls = pa.nulls(int(keep.sum()), pa.int64())
        return pa.RecordBatch.from_arrays([nulls, nulls, pa.array(counts[keep]), pa.array(shingles[keep])], names=["doc_id", "set_id", "n", "shingle"])

    for batch in batches:
        sets = [shingle_set(text.as_py(), WORDS) for text in batch["text"]]
        ids = [set_id(s) for s in sets]
        sizes = pa.array([len(s) for s in sets], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.int64()), sizes, pa.nulls(len(ids), pa.int64())], names=["doc_id", "set_id", "n", "shingle"])
        for i, s in zip(ids, sets, strict=True):
            if i not in seen:
                seen.add(i)
                held.append(s)
        if sum(map(len, held)) >= COUNTED_AT_ONCE:
            yield repeated()
            held.clear()
            seen.clear()
    yield repeated()


def _anchors(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """The anchors of every set, common shingles last: ``anchor``, ``set_id``, ``n`` and how
    many shingles are ``left`` from there on."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        seen: set[int] = set()
        for batch in batches:
            found, ids, sizes = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), WORDS)
                if not len(shingles) or (i := set_id(shingles)) in seen:
                    continue
                seen.add(i)
                if len(common):
                    is_common = common[np.searchsorted(common, shingles).clip(max=len(common) - 1)] == shingles
                    shingles = np.concatenate([shingles[~is_common], shingles[is_common]])
                found.append(shingles[: anchor_count(len(shingles))])
                ids.append(i)
                sizes.append(len(shingles))
            lengths = [len(f) for f in found]
            n = np.repeat(np.array(sizes, np.int32), lengths)
            left = np.concatenate([np.zeros(0, np.int32), *(size - np.arange(k, dtype=np.int32) for size, k in zip(sizes, lengths, strict=True))])
            columns = [np.concatenate([np.zeros(0, np.int64), *found]), np.repeat(np.array(ids, np.int64), lengths), n, left]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "set_id", "n", "left"])

    return docs.select("text").mapInArrow(anchors, "anchor bigint, set_id bigint, n int, left int")


def _pivot_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair the sets of each region with its first ones.

    Takes anchors in order and returns pairs (``a``, ``b``) with the number of anchors
    they were found by and how many shingles are ``left`` from there on in both. For
    regions with more sets than were paired with all others, it also returns a row per set
    with the region's ``anchor`` and first pivot ``a``.
    """
    none = np.zeros((4, 0), np.int64)
    # The first sets of the region at the end of the last batch, and that batch's last row.
    head, last = none, none
    for batch in batches:
        rows = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("anchor", "set_id", "n", "left")])
        if not rows.shape[1]:
            continue
        before = np.concatenate([last, rows], axis=1)
        fresh = np.ones(rows.shape[1], bool)
        fresh[rows.shape[1] - before.shape[1] + 1 :] = (before[:2, 1:] != before[:2, :-1]).any(axis=0)
        last = rows[:, -1:]
        rows = np.concatenate([head, rows[:, fresh]], axis=1)
        anchor, ids, n, left = rows
        place = np.arange(len(anchor))
        starts = np.maximum.accumulate(np.where(np.concatenate([[True], anchor[1:] != anchor[:-1]]), place, 0))
        new = place >= head.shape[1]
        rank = place - starts
        for k in range(PIVOTS):
            later = np.flatnonzero(new & (rank > k))
            pivot = starts[later] + k
            near = 100 * np.minimum(n[later], n[pivot]) >= SIMILARITY * np.maximum(n[later], n[pivot])
            later, pivot = later[near], pivot[near]
            pairs = np.stack([ids[pivot], ids[later], n[pivot], n[later], np.minimum(left[pivot], left[later])])
            yield _pair_batch(pairs, np.ones(len(later), np.int64), None)
        # Rows past the pivots. One alone has met all others, so it counts from the second on.
        crowd = np.flatnonzero(new & (rank > PIVOTS))
        crowd = np.concatenate([crowd[rank[crowd] == PIVOTS + 1] - 1, crowd])
        yield _pair_batch(np.stack([ids[starts[crowd]], ids[crowd], n[starts[crowd]], n[crowd], left[crowd]]), np.zeros(len(crowd), np.int64), anchor[crowd])
        first = starts[-1]
        head = rows[:, first : first + PIVOTS + 1]


def _pair_batch(pairs: np.ndarray, anchors: np.ndarray, region: np.ndarray | None) -> pa.RecordBatch:
    where = pa.nulls(pairs.shape[1], pa.int64()) if region is None else pa.array(region)
    return pa.RecordBatch.from_arrays([*(pa.array(c) for c in pairs), pa.array(anchors), where], names=["a", "b", "n_a", "n_b", "left", "anchors", "region"])


def _likely(pairs: DataFrame, crowd: DataFrame) -> DataFrame:
    """The pairs that may share enough shingles: ``a``, ``b``.

    No more can be shared than is left from the first common shingle on. And up to the end
    of the prefix that ends first, the anchors are all that a pair has in common, the rest
    of that set what it could share at most. Sets that both stand in a crowd may have met
    there uncounted, so the second rule does not judge them.
    """
    needed = shingle_overlap_needed("n_a", "n_b", SIMILARITY)
    pairs = materialise(pairs.groupBy("a", "b", "n_a", "n_b").agg(F.sum("anchors").alias("anchors"), F.max("left").alias("left")).where(F.col("left") >= needed), "shingle_pairs")
    enough = F.col("anchors") + F.ceil(SIMILARITY * F.greatest("n_a", "n_b") / 100) - 1 >= needed
    uncounted = pairs.where(~enough)
    for side in "ab":
        uncounted = uncounted.join(crowd.select(F.col("set_id").alias(side)), side, "left_semi")
    return pairs.where(enough).select("a", "b").union(uncounted.select("a", "b"))


def link_documents(docs: DataFrame) -> DataFrame:
    """Documents grouped by similarity: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document itself
    included. Reads ``doc_id`` and ``text`` only. A null text, or one without words, has
    no shingles and no links. Repeated rows are each returned.
    """
    docs = docs.select("doc_id", "text")
    described = materialise(docs.mapInArrow(_describe, "doc_id bigint, set_id bigint, n bigint, shingle bigint"), "shingle_sets")
    sets = described.where("set_id IS NOT NULL").drop("shingle")
    counted = described.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_SETS)
    common = [r.shingle for r in counted.orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).select("shingle").collect()]

    anchors = _anchors(docs, np.sort(np.array(common, np.int64))).repartition("anchor").sortWithinPartitions("anchor", "set_id")
    paired = materialise(anchors.mapInArrow(_pivot_pairs, "a bigint, b bigint, n_a bigint, n_b bigint, left bigint, anchors bigint, region bigint"), "shingle_pairs")
    crowd = paired.where("region IS NOT NULL").groupBy(F.col("a").alias("pivot"), F.col("b").alias("set_id"), F.col("n_b").alias("n")).agg(F.max("left").alias("left"))
    candidates = materialise(_likely(paired.where("region IS NULL"), crowd), "shingle_pairs")
    holders = materialise(set_holders(sets), "set_holders")
    first = materialise(compare_sets(candidates, texts_of_sets(docs, holders, candidates), WORDS, SIMILARITY), "shingle_links")
    links = first.where("linked").select("a", "b")
    # Most of what the pivots left over links with one of a few probes, the rest is
    # compared with all.
    for probes in (PROBES, None) if not crowd.isEmpty() else ():
        stars = component_stars(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        rest = materialise(_left_over(crowd, first, stars, probes), "shingle_pairs")
        links = materialise(links.union(compare_sets(rest, texts_of_sets(docs, holders, rest), WORDS, SIMILARITY).where("linked").select("a", "b")), "shingle_links")
    return with_components(sets, holders, links)


def _left_over(crowd: DataFrame, compared: DataFrame, components: DataFrame, probes: int | None) -> DataFrame:
    """The pairs of crowded regions that may link and are not connected yet: ``a``, ``b``.

    Regions with the same first pivot are taken together. In each, the documents outside
    the largest component are paired with those of other components, within the triangle
    inequality's window and if both have enough shingles left from the region's first
    anchor on; with ``probes``, only with so many of the largest component.
    """
    distance = compared.select(F.col("a").alias("pivot"), F.col("b").alias("set_id"), "distance")
    placed = (
        crowd.join(components.withColumnRenamed("vertex", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
        .join(distance, ["pivot", "set_id"], "left")
    )
    largest = (
        placed.groupBy("pivot", "component").agg(F.count("set_id").alias("size"))
        .groupBy("pivot").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("size").alias("components"))
        .where("components > 1")
        .drop("components")
    )
    placed = materialise(placed.join(largest, "pivot"), "crowded_regions")
    others = placed
    if probes is not None:
        order = F.row_number().over(Window.partitionBy("pivot").orderBy(F.xxhash64("set_id")))
        others = placed.where("component = largest").withColumn("order", order).where(F.col("order") <= probes).drop("order")
    a, b = placed.where("component <> largest").alias("a"), others.alias("b")
    window = F.coalesce(100 * F.abs(F.col("a.distance") - F.col("b.distance")) <= 100 - SIMILARITY + 1e-6, F.lit(True))
    sizes = 100 * F.least("a.n", "b.n") >= SIMILARITY * F.greatest("a.n", "b.n")
    once = (F.col("b.component") == F.col("b.largest")) | (F.col("a.set_id") < F.col("b.set_id"))
    apart = (F.col("a.pivot") == F.col("b.pivot")) & (F.col("a.component") != F.col("b.component"))
    needed = F.ceil(SIMILARITY * (F.col("a.n") + F.col("b.n")) / (100 + SIMILARITY))
    return a.join(b, apart & window & sizes & once & (F.least("a.left", "b.left") >= needed)).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()


def run_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` of ``folder`` grouped by similarity."""
    return link_documents(spark.read.parquet(f"{folder}/documents.parquet"))
