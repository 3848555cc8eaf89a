"""Ranked lexical search: the documents that score highest for each of many items.

Documents are indexed in shards. Within a shard, the documents that hold a term are dealt
into blocks of similar ones, and each block is summarised by the largest contribution
that any of its documents makes for each term. No document of a block can score more than
its summary does, so a block is passed over exactly when the summary stays below the
scores already found. Terms with high bounds are visited first, and once those left could
not lift any document into the result, the item is done with that shard.

The score is a variant of BM25 in whole numbers. A term held by ``df`` of ``N`` documents
weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``. A document with ``n`` terms, where
all documents have ``L``, gets ``w * (10^9 * tf div (1000 * tf + 8 * m))`` for a term that
occurs ``tf`` times in it, with ``m = 10 + 90 * n * N div L``.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.session import materialise

NEIGHBOURS = 10
# Items are searched together until their texts reach this size; it bounds what is
# broadcast at once.
ITEM_BYTES = 4_000_000
# Cells of a shard's table of documents by terms.
SHARD_CELLS = 8_000_000
# The average size of a block, in documents.
BLOCK_DOCUMENTS = 32
# Longer texts are taken apart in pieces of about so many bytes.
PIECE_BYTES = 1_000_000
# Tasks whose results are merged first, before those of all tasks are.
MERGED_TASKS = 256

# Terms are runs of ASCII letters and digits and of anything beyond ASCII. A-Z become
# lower case, all other bytes a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def term_lists(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, in order, a piece of it at a time."""
    data = (text or b"").translate(TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


@dataclass
class Searches:
    """A number of items to search for at once."""

    # Every term of an item and its number.
    numbers: dict[bytes, int] = field(default_factory=dict)
    # The terms of each item, as numbers.
    items: dict[int | None, np.ndarray] = field(default_factory=dict)

    def add(self, item_id: int | None, texts: list[bytes | None]) -> None:
        terms = {t for text in texts for piece in term_lists(text) for t in piece}
        if terms:
            self.items[item_id] = np.sort([self.numbers.setdefault(t, len(self.numbers)) for t in terms])

    def occurrences(self, text: bytes | None) -> tuple[list[int], int]:
        """The number of each occurrence of an item's term in a text, and how many terms
        the text has in all."""
        found, n = [], 0
        for terms in term_lists(text):
            n += len(terms)
            found += [i for i in map(self.numbers.get, terms) if i is not None]
        return found, n


@dataclass
class Statistics:
    """What the scores need to know about all documents."""

    documents: int
    terms: int
    weights: np.ndarray

    def contributions(self, tf: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The contribution, short of the weight, of terms in documents of ``n`` terms."""
        m = 10 + 90 * n * self.documents // self.terms
        return 10**9 * tf // (1000 * tf + 8 * m)


class Shard:
    """Some documents, with a posting list in blocks for every term that is asked for."""

    def __init__(self, doc_ids: np.ndarray, table: np.ndarray, asked: dict[int, np.ndarray]) -> None:
        self.doc_ids, self.table, self.asked = doc_ids, table, asked
        self.highest = table.max(axis=0, initial=0).astype(np.int64)
        self.lists: dict[int, tuple] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents with a term, grouped by similarity: their places, where each
        block starts, and the blocks' summaries over the terms asked for beside it."""
        if term not in self.lists:
            places = np.flatnonzero(self.table[:, term])
            rows = self.table[np.ix_(places, self.asked[term])]
            vectors = rows.astype(np.float32)
            leaders = vectors[::BLOCK_DOCUMENTS]
            leaders = leaders / np.linalg.norm(leaders, axis=1, keepdims=True)
            nearest = (vectors @ leaders.T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            self.lists[term] = places[order], starts, np.maximum.reduceat(rows[order], starts, axis=0).astype(np.int64)
        return self.lists[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: np.ndarray, neighbours: int) -> np.ndarray:
        """``best``, pairs of score and document in order, after a look at this shard."""
        bounds = weights * self.highest[terms]
        order = np.argsort(-bounds, kind="stable")
        left = bounds.sum()
        seen = np.zeros(len(self.doc_ids), bool)
        for k in order:
            least = best[neighbours - 1, 0] if len(best) >= neighbours else 1
            if left < least or not bounds[k]:
                break
            left -= bounds[k]
            places, starts, summaries = self.blocks(terms[k])
            possible = summaries[:, np.searchsorted(self.asked[terms[k]], terms)] @ weights >= least
            places = places[np.repeat(possible, np.diff(starts, append=len(places)))]
            places = places[~seen[places]]
            seen[places] = True
            scores = self.table[np.ix_(places, terms)].astype(np.int64) @ weights
            high = scores >= least
            if high.any():
                best = np.concatenate([best, np.stack([scores[high], self.doc_ids[places[high]]], axis=1)])
                best = best[np.lexsort([best[:, 1], -best[:, 0]])][:neighbours]
        return best


def _passes(items: DataFrame) -> Iterator[Searches]:
    """The items in groups of bounded size; rows that share an ``item_id`` are one item."""
    rows = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct().orderBy("item_id", "text").toLocalIterator()
    searches, size = Searches(), 0
    for item_id, same in itertools.groupby(rows, key=lambda r: r.item_id):
        texts = [r.text and bytes(r.text) for r in same]
        searches.add(item_id, texts)
        size += sum(len(t or b"") for t in texts)
        if searches.items and size >= ITEM_BYTES:
            yield searches
            searches, size = Searches(), 0
    if searches.items:
        yield searches


def _statistics(docs: DataFrame, shared) -> Statistics:
    """Counts over all documents: how many have terms, all their terms, and how many
    documents hold each term of the items."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = shared.value
        # The last two places count the documents with terms and their terms.
        size = len(searches.numbers)
        counts = np.zeros(size + 2, np.int64)
        for batch in batches:
            held: list[int] = []
            for text in batch["text"]:
                found, n = searches.occurrences(text.as_py())
                held += set(found)
                counts[size:] += (n > 0, n)
            counts += np.bincount(held, minlength=size + 2) if held else 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(counts)], names=["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term bigint, n bigint").where("n > 0").groupBy("term").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(shared.value.numbers) + 2, np.int64)
    for term, n in counted.collect():
        counts[term] = n
    *held, documents, terms = counts.tolist()
    return Statistics(documents, terms, np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held], np.int64))


def _best_of_tasks(docs: DataFrame, shared, statistics: Statistics, neighbours: int) -> DataFrame:
    """The best documents of each task for every item: ``item_id``, ``doc_id``, ``score``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = shared.value
        width = len(searches.numbers)
        together: dict[int, list[np.ndarray]] = {}
        for terms in searches.items.values():
            for term in terms.tolist():
                together.setdefault(term, []).append(terms)
        asked = {term: np.unique(np.concatenate(lists)) for term, lists in together.items()}
        best = {item_id: np.zeros((0, 2), np.int64) for item_id in searches.items}

        for doc_ids, cells, lengths in _cut(batches, searches, max(1, SHARD_CELLS // width)):
            cells, tf = np.unique(cells, return_counts=True)
            table = np.zeros((len(doc_ids), width), np.int32)
            table.flat[cells] = statistics.contributions(tf, lengths[cells // width])
            shard = Shard(doc_ids, table, asked)
            for item_id, terms in searches.items.items():
                best[item_id] = shard.search(terms, statistics.weights[terms], best[item_id], neighbours)

        for item_id, found in best.items():
            columns = [pa.array([item_id] * len(found), pa.int64()), pa.array(found[:, 1]), pa.array(found[:, 0])]
            yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def _cut(batches: Iterator[pa.RecordBatch], searches: Searches, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The documents in shards of at most ``most``: their ids, the cell in the table of
    documents by terms for every occurrence, and how many terms each has."""
    width = len(searches.numbers)
    for batch in batches:
        for start in range(0, batch.num_rows, most):
            part = batch.slice(start, most)
            cells, lengths = [np.zeros(0, np.int64)], []
            for place, text in enumerate(part["text"]):
                found, n = searches.occurrences(text.as_py())
                cells.append(np.array(found, np.int64) + place * width)
                lengths.append(n)
            yield part["doc_id"].to_numpy(), np.concatenate(cells), np.array(lengths, np.int64)


def _ranked(found: DataFrame, neighbours: int, *more: str) -> DataFrame:
    order = Window.partitionBy("item_id", *more).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)


def search_documents(docs: DataFrame, items: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The best documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are not read. An item gets its ``neighbours`` highest-scoring documents, fewer
    if fewer score above 0, equal scores in the order of ``doc_id``. Null or empty texts
    have no terms. Rows that share an ``item_id`` are one item with the terms of all of
    them. Repeated documents are ranked each; those without ``doc_id`` count towards the
    statistics but cannot be returned.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    result = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for searches in _passes(items):
        shared = spark.sparkContext.broadcast(searches)
        statistics = _statistics(docs, shared)
        if statistics.terms:
            found = _best_of_tasks(docs, shared, statistics, neighbours)
            merged = _ranked(found.withColumn("tasks", F.floor(F.spark_partition_id() / MERGED_TASKS)), neighbours, "tasks")
            ranked = _ranked(merged.drop("rank", "tasks"), neighbours)
            result = result.union(materialise(ranked.select("item_id", "rank", "doc_id", "score"), "lexical_search"))
        shared.destroy()
    return result


def run_lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best ``documents`` of ``folder`` for every item of its ``benchmark``."""
    return search_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
