"""Search of documents for passages of benchmark items, allowing for edits.

A passage within k edits of an item of k + 1 pieces holds at least one piece unchanged.
So each item is cut into one piece more than its error budget, one automaton finds the
pieces of all items in a document, and only around a piece found is the item compared,
with Myers' bit-parallel edit distance.

Texts are compared in lower case with everything but letters and digits as single spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Edits allowed per character of an item.
ERROR_RATE = 0.06
# Shorter items (in normalised characters) would match by chance; they must match whole.
EXACT_BELOW = 40
# Characters of items that one automaton holds. Further items take further passes.
AUTOMATON_CHARS = 4_000_000
SEPARATORS = re.compile(r"[\W_]+")
HIT_SCHEMA = "doc_id bigint, item_id bigint, distance int, n_matches int"


def normalise(text: str | None) -> str:
    """The form in which texts are compared, with a space at either end."""
    return f" {SEPARATORS.sub(' ', (text or '').lower()).strip()} "


def error_budget(item: str) -> int:
    """Edits within which a passage counts as a copy of the item."""
    return int(len(item) * ERROR_RATE) if len(item) >= EXACT_BELOW else 0


def pieces(item: str) -> list[tuple[int, str]]:
    """The item cut into one piece more than its error budget, each with its place."""
    n = error_budget(item) + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(i, item[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)]


def line_runs(item: str) -> list[str]:
    """From each line of an item on, the fewest lines that are long enough to allow edits.

    Any part of the item that has whole lines and that length holds one of them.
    """
    lines = item.split("\n")
    sizes = [len(normalise(line)) - 1 if normalise(line).strip() else 0 for line in lines]
    runs, end, size = [], 0, 1
    for start in range(len(lines)):
        while size < EXACT_BELOW and end < len(lines):
            size += sizes[end]
            end += 1
        if size < EXACT_BELOW:
            break
        if sizes[start]:
            runs.append("\n".join(lines[start:end]))
        size -= sizes[start]
    return runs


def with_line_runs(benchmark: DataFrame) -> DataFrame:
    """The items and the runs of their lines, as items of the same id: ``item_id``, ``text``.

    To search documents that may have lost single lines, and with them parts of an item.
    What is left of one in less than ``EXACT_BELOW`` characters on end could be there by
    chance and does not count.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, text) for i, item in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist(), strict=True) for text in {item, *line_runs(item or "")}]
            columns = zip(*rows, strict=True) if rows else [[]] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string()), strict=True)], names=["item_id", "text"])

    return benchmark.select("item_id", "text").mapInArrow(runs, "item_id bigint, text string")


def character_masks(pattern: str) -> dict[str, int]:
    """For each character the bits of the places it has in ``pattern``."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def nearest_distance(masks: dict[str, int], length: int, text: str) -> int:
    """The fewest edits that turn a pattern into some substring of ``text`` (Myers 1999).

    Two numbers hold, bit by bit, where the current column of the distance matrix rises
    and where it falls from one row to the next.
    """
    ones, last = (1 << length) - 1, 1 << (length - 1)
    rises, falls = ones, 0
    distance = best = length
    for c in text:
        same = masks.get(c, 0) | falls
        diagonal = ((rises + (same & rises)) ^ rises) | same
        grows, shrinks = falls | (ones & ~(rises | diagonal)), rises & diagonal
        if grows & last:
            distance += 1
        elif shrinks & last:
            distance -= 1
            best = min(best, distance)
        grows = grows << 1 & ones
        rises, falls = (shrinks << 1 & ones) | (ones & ~(grows | diagonal)), grows & diagonal
    return best


class ItemFinder:
    """Finds the items of a benchmark in documents."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(item_id, text, error_budget(text), character_masks(text)) for item_id, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text, *_) in enumerate(self.items):
            for start, piece in pieces(text):
                places.setdefault(piece, []).append((i, start))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """By item id: the smallest distance and the number of places where the item is."""
        tried: dict[int, int] = {}
        found: dict[int, tuple[int, int]] = {}
        for end, (length, places) in self.automaton.iter(text):
            for i, offset in places:
                item_id, item, budget, masks = self.items[i]
                start = end + 1 - length - offset
                # Pieces of one copy agree on its start but for the edits between them.
                if i in tried and start <= tried[i] + 2 * budget:
                    continue
                distance = nearest_distance(masks, len(item), text[max(0, start - budget) : start + len(item) + budget])
                if distance <= budget:
                    tried[i] = start
                    least, n = found.get(item_id, (distance, 0))
                    found[item_id] = (min(least, distance), n + 1)
        return found


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``distance`` (of the
    nearest copy, in edits) and ``n_matches`` (copies in the document).

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of
    ``benchmark``. Null texts and items without letter or digit match nothing; repeated
    rows of a document are each searched, repeated items with one id count together.

    Workers hold the items of one pass, at most ``AUTOMATON_CHARS`` characters; a larger
    benchmark takes several passes over the documents.
    """
    spark = docs.sparkSession
    size = F.length("text")
    sized = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    total = sized.agg(F.coalesce(F.sum(size), F.lit(0)).alias("n")).first().n
    n_passes = 1 + 2 * total // AUTOMATON_CHARS if total > AUTOMATON_CHARS else 1

    def one_pass(k: int) -> DataFrame:
        part = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == k).distinct()
        items = [(r.item_id, text) for r in part.collect() if (text := normalise(r.text)).strip()]
        shared = spark.sparkContext.broadcast(sorted(items))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value) if shared.value else None
            for batch in batches:
                rows = [
                    (doc_id.as_py(), item_id, distance, n)
                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    if finder
                    for item_id, (distance, n) in sorted(finder.find(normalise(text.as_py())).items())
                ]
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "item_id", "distance", "n_matches"])

        return docs.where("text IS NOT NULL").select("doc_id", "text").mapInArrow(search, HIT_SCHEMA)

    return reduce(DataFrame.union, map(one_pass, range(n_passes)))


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` of ``folder`` that hold items of its ``benchmark``."""
    return find_benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
