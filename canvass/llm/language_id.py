"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of an n-gram is the product of
its letters' vectors, each rotated by its place in the n-gram; that of a text is the sum
over its n-grams. Texts of one language add up to the language's prototype, and a new
text has the language whose prototype is closest by cosine.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 1024
NGRAM = 3
# Letters share this many random vectors: far more than the letters of one alphabet.
LETTER_VECTORS = 1021
SEED = 7
UNDETERMINED = "und"
# Characters of which one step counts the n-grams together.
STEP_CHARS = 2_000_000


@functools.cache
def letter_vectors() -> np.ndarray:
    """A random vector for each letter slot; slot 0 stands for whatever separates words."""
    return np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (LETTER_VECTORS + 1, DIMENSIONS))


@functools.cache
def letter_slots() -> np.ndarray:
    """The slot of each code point's lower-case form; 0 for all that are no letters."""
    slots = np.zeros(0x110000, np.int16)
    for c in range(0x110000):
        if (letter := chr(c)).isalpha():
            slots[c] = 1 + ord(letter.lower()[0]) % LETTER_VECTORS
    return slots


def ngram_vectors(codes: np.ndarray) -> np.ndarray:
    """The vectors of n-grams given as numbers to the base of the slots."""
    bound = np.ones((len(codes), DIMENSIONS), np.int8)
    for place in range(NGRAM):
        codes, slot = np.divmod(codes, LETTER_VECTORS + 1)
        bound *= np.roll(letter_vectors(), place, axis=1)[slot]
    return bound.astype(np.float32)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One row per text: its vector scaled to length 1, or zeros if it has no letter."""
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    counted = []
    for text in texts:
        slots = letter_slots()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
        slots = np.concatenate([[0], slots, [0]]).astype(np.int64)
        slots = slots[(slots != 0) | (np.concatenate([[1], slots[:-1]]) != 0)]
        codes = sum(slots[i : len(slots) - NGRAM + 1 + i] * (LETTER_VECTORS + 1) ** i for i in range(NGRAM)) if len(slots) >= NGRAM else slots[:0]
        counted.append(np.unique(codes, return_counts=True))
    known = np.unique(np.concatenate([codes for codes, _ in counted])) if counted else np.zeros(0, np.int64)
    table = ngram_vectors(known)
    for row, (codes, counts) in enumerate(counted):
        if len(codes):
            vectors[row] = counts.astype(np.float32) @ table[np.searchsorted(known, codes)]
            vectors[row] /= max(np.linalg.norm(vectors[row]), 1e-9)
    return vectors


def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a step holds few texts or one long one."""
    for batch in batches:
        ends = np.cumsum([len(t.as_py() or "") for t in batch["text"]])
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + STEP_CHARS, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def language_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The prototype of each language, from ``text`` and ``lang`` of all given rows.

    Rows without a language or without a letter teach nothing. The sums are combined on
    the executors; the driver receives one vector per language.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in steps(batches):
            for lang, vector in zip(batch["lang"].to_pylist(), text_vectors(batch["text"].to_pylist()), strict=True):
                sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(sums, pa.string()), "total": pa.array(sums.values(), pa.list_(pa.float64()))})

    totals = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang").mapInArrow(bundle, "lang string, total array<double>")
    rows = totals.groupBy("lang").agg(vector_to_array(Summarizer.sum(array_to_vector("total"))).alias("total")).collect()
    return {r.lang: np.array(r.total) / np.linalg.norm(r.total) for r in sorted(rows) if np.any(r.total)}


def predict(texts: list[str | None], prototypes: dict[str, np.ndarray]) -> tuple[list[str], np.ndarray]:
    """The language of each text and how close it is to its prototype (0 to 1)."""
    vectors, names = text_vectors(texts), sorted(prototypes)
    if not names:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    cosines = vectors @ np.array([prototypes[n] for n in names], np.float32).T
    known = vectors.any(axis=1)
    found = [names[i] if k else UNDETERMINED for i, k in zip(cosines.argmax(axis=1), known, strict=True)]
    return found, np.where(known, cosines.max(axis=1, initial=0), 0).clip(0, 1).astype(float)


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 to 1) of every whole text.

    Reads ``doc_id`` and ``text`` only. A text that is null or has no letter is ``und``
    with score 0, as is every text when there are no prototypes; between equally close
    languages the first in alphabetical order wins. Repeated rows are each returned.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found, score = predict(batch["text"].to_pylist(), prototypes)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id bigint, lang_pred string, score double")


def keep_identified(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose text has a language other than ``und``, with that
    language where ``lang`` is null. All else stays as it is."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = pa.array(predict(batch["text"].to_pylist(), prototypes)[0], pa.string())
            filled = batch.set_column(batch.schema.get_field_index("lang"), "lang", pc.coalesce(batch["lang"], found))
            yield filled.filter(pc.not_equal(found, UNDETERMINED))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """True for the fifth of the documents that prototypes never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each of the ``documents`` of ``folder``, learned from those not
    held out: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    prototypes = language_prototypes(docs.where(~held_out()))
    return identify_languages(docs, prototypes).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
