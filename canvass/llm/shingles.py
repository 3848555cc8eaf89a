"""Sets of word n-grams (shingles), their exact comparison, and groups of similar texts.

Documents with equal sets are one set throughout, named by a fingerprint, so copies are
compared once and linked for free.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators.components import component_stars
from canvass.session import materialise

# Ids of documents to compare that may be broadcast (16 bytes each).
SENT_DOCUMENTS = 1_000_000
# A set held by more than one in so many documents is joined by broadcast; there cannot be
# more such sets than this number.
HOT_SHARE = 1000
# Longer texts are hashed in pieces of about so many bytes.
PIECE_BYTES = 1 << 18

ODD = 0x100000001B3
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IS_SPACE = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r "))
SPACE = re.compile(rb"[\t-\r ]")


def scatter(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly (the finaliser of SplitMix64)."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    factors = np.repeat(np.array([[ODD], [pow(ODD, -1, 1 << 64)]], np.uint64), 2 * PIECE_BYTES, axis=1)
    factors[:, 0] = 1
    up, down = np.cumprod(factors, axis=1, dtype=np.uint64)
    return up, down


def _word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word of a piece of text."""
    codes = LOWER[np.frombuffer(data, np.uint8)]
    inside = np.concatenate([[False], ~IS_SPACE[codes], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers()
    if len(codes) > len(up):
        # Only a single word of this length makes a piece so long.
        return np.array([_long_word_hash(codes[s:e]) for s, e in zip(starts, ends, strict=True)], np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * up[: len(codes)], dtype=np.uint64)])
    return scatter((sums[ends] - sums[starts]) * down[starts])


def _long_word_hash(codes: np.ndarray) -> int:
    """The same hash for a word longer than the table of powers, a part of it at a time."""
    up, _ = _powers()
    total, factor = 0, 1
    for start in range(0, len(codes), len(up)):
        part = codes[start : start + len(up)]
        total += factor * int(((part + np.uint64(1)) * up[: len(part)]).sum(dtype=np.uint64))
        factor = factor * pow(ODD, len(up), 1 << 64) % (1 << 64)
    return int(scatter(np.array([total % (1 << 64)], np.uint64))[0])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of
    fewer than ``words`` words is one shingle; one without words has none.
    """
    data = (text or "").encode("utf-8", "replace")
    hashes, start = [np.zeros(0, np.uint64)], 0
    while start < len(data):
        cut = SPACE.search(data, start + PIECE_BYTES)
        end = cut.start() if cut else len(data)
        hashes.append(_word_hashes(data[start:end]))
        start = end
    found = np.concatenate(hashes)
    if not len(found):
        return np.zeros(0, np.int64)
    n = min(words, len(found))
    shingles = np.zeros(len(found) - n + 1, np.uint64)
    for i in range(n):
        shingles = shingles * np.uint64(ODD) + found[i : len(shingles) + i]
    return np.unique(scatter(shingles).view(np.int64))


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of a set, equal for equal sets."""
    return int(scatter(np.uint64([scatter(shingles.view(np.uint64)).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def texts_of_sets(docs: DataFrame, holders: DataFrame, pairs: DataFrame) -> DataFrame:
    """The text of one document for each set that a pair names: ``set_id``, ``text``.

    Up to ``SENT_DOCUMENTS`` ids are sent to the texts, so that only the texts needed are
    shuffled; beyond, the two are joined by a shuffle of all.
    """
    named = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    needed = materialise(holders.join(named, "set_id").select("set_id", "doc_id"), "compared_documents")
    if needed.count() <= SENT_DOCUMENTS:
        needed = F.broadcast(needed)
    return docs.join(needed, "doc_id").select("set_id", "text")


def compare_sets(pairs: DataFrame, texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """The exact distance of each pair of sets ``a`` and ``b``, and whether they link:
    ``a``, ``b``, ``distance``, ``linked``. ``similarity`` is in hundredths."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, None
        for batch in batches:
            rows = []
            for a, b, text_a, text_b in zip(*(batch[c] for c in ("a", "b", "text_a", "text_b")), strict=True):
                if text_a != held:
                    held, first = text_a, shingle_set(text_a.as_py(), words)
                second = shingle_set(text_b.as_py(), words)
                # Rows that share a doc_id may differ in text; only that of the set counts.
                if (set_id(first), set_id(second)) == (a.as_py(), b.as_py()):
                    shared = len(np.intersect1d(first, second, assume_unique=True))
                    union = len(first) + len(second) - shared
                    rows.append((a.as_py(), b.as_py(), 1 - shared / union, 100 * shared >= similarity * union))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = (pa.int64(), pa.int64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["a", "b", "distance", "linked"])

    def side(name: str) -> DataFrame:
        return texts.select(F.col("set_id").alias(name), F.col("text").alias(f"text_{name}"))

    both = pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a").sortWithinPartitions("a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint, distance double, linked boolean")


def shingle_overlap_needed(n_a: str, n_b: str, similarity: int) -> F.Column:
    """How many shingles two sets of these sizes must share to link."""
    return F.ceil(similarity * (F.col(n_a) + F.col(n_b)) / (100 + similarity))


def set_holders(rows: DataFrame) -> DataFrame:
    """For every set with shingles the smallest ``doc_id`` that has it, and how many
    documents do: ``set_id``, ``doc_id``, ``copies``."""
    return rows.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.count("n").alias("copies"))


def with_components(rows: DataFrame, holders: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of documents.

    ``rows`` has ``doc_id``, ``set_id`` and ``n``; ``links`` has sets ``a`` and ``b``.
    ``component_id`` is the smallest ``doc_id`` reachable over links and equal sets.
    """
    named = holders.where("doc_id IS NOT NULL")
    edges = links.join(named.select(F.col("set_id").alias("a"), F.col("doc_id").alias("src")), "a").join(named.select(F.col("set_id").alias("b"), F.col("doc_id").alias("dst")), "b")
    stars = component_stars(edges.select("src", "dst")).withColumnRenamed("vertex", "doc_id")
    labels = holders.join(stars, "doc_id", "left").select("set_id", "copies", F.coalesce("component", "doc_id").alias("component_id"))
    labels = materialise(labels, "set_components")
    # Copies of one text may be a third of all rows. Such sets are few, so their rows are
    # joined where they are.
    copies = labels.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    hot = F.broadcast(labels.where(F.col("copies") * HOT_SHARE > copies).drop("copies"))
    labels = labels.where(F.col("copies") * HOT_SHARE <= copies).drop("copies")
    full = rows.where("n > 0")
    return (
        full.join(hot, "set_id")
        .unionByName(full.join(hot, "set_id", "left_anti").join(labels, "set_id"))
        .unionByName(rows.where("n = 0").withColumn("component_id", F.col("doc_id")))
        .select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    )
