"""Shards of near equal size, found by histogram sort.

Documents are ordered by a hash of their text, so equal texts lie together. The keys
between shards are found without sorting: the bytes below a few candidate keys are
counted exactly, the candidates closed in around the wanted sizes, and the counting
repeated until every shard is within tolerance. Only then are the documents exchanged,
once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.session import materialise

N_SHARDS = 16
# How far a shard's end may be off, as a part of a shard's size.
TOLERANCE = 0.005
# Candidate keys per shard end and round.
PROBES = 64
# Documents that are numbered in one task.
SLOT_ROWS = 100_000
LEAST, BEYOND = -(1 << 63), 1 << 63


def bytes_below(rows: DataFrame, key: str, probes: list[int]) -> list[int]:
    """The exact sum of ``size`` over the rows whose ``key`` is below each probe."""
    edges = np.array(probes, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(edges) + 1)
        for batch in batches:
            bins = np.searchsorted(edges, batch[key].to_numpy(zero_copy_only=False), "right")
            totals += np.bincount(bins, batch["size"].to_numpy(zero_copy_only=False), len(totals))
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bin": pa.array(found, pa.int32()), "bytes": pa.array(totals[found].astype(np.int64))})

    counted = rows.select(key, "size").mapInArrow(count, "bin int, bytes bigint").groupBy("bin").agg(F.sum("bytes").alias("bytes"))
    in_bin = {r.bin: r.bytes for r in counted.collect()}
    return np.cumsum([in_bin.get(i, 0) for i in range(len(edges))]).tolist()


def find_splitters(rows: DataFrame, key: str, targets: list[int], total: int, tolerance: float) -> list[tuple[int, int]]:
    """For each target a key with about so many bytes below it, and those bytes.

    Where one key's rows lie across the target, that key is returned: its bytes begin
    below the target by more than ``tolerance`` and end above it.
    """
    ranges = [(LEAST, 0, BEYOND, total) for _ in targets]
    found: dict[int, tuple[int, int]] = {}
    while len(found) < len(targets):
        probes = sorted({low + (high - low) * k // (PROBES + 1) for i, (low, _, high, _) in enumerate(ranges) if i not in found for k in range(1, PROBES + 1)} - {LEAST})
        below = dict(zip(probes, bytes_below(rows, key, probes), strict=True)) if probes else {}
        for i, target in enumerate(targets):
            if i in found:
                continue
            low, low_bytes, high, high_bytes = ranges[i]
            known = {low: low_bytes, high: high_bytes} | {p: b for p, b in below.items() if low < p < high}
            nearest = min(known, key=lambda p: (abs(known[p] - target), p))
            low = max(p for p, b in known.items() if b <= target and p < BEYOND)
            high = min(p for p, b in known.items() if p > low)
            ranges[i] = (low, known[low], high, known[high])
            if abs(known[nearest] - target) <= tolerance and nearest != BEYOND:
                found[i] = (nearest, known[nearest])
            elif high - low == 1:
                found[i] = (low, known[low])
    return [found[i] for i in range(len(targets))]


def shard_ends(rows: DataFrame, n_shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The first (``_text_key``, ``_order``) of every shard but the first.

    A group of equal texts stays in one shard where the tolerance allows it; a larger one
    is divided by ``doc_id``.
    """
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("total")).first().total
    targets = [total * i // n_shards for i in range(1, n_shards)]
    slack = tolerance * total / n_shards
    ends = []
    by_text = find_splitters(rows, "_text_key", targets, total, slack)
    for key in sorted({k for (k, below), t in zip(by_text, targets, strict=True) if abs(below - t) > slack}):
        group = rows.where(F.col("_text_key") == F.lit(key))
        inside = [t - below for (k, below), t in zip(by_text, targets, strict=True) if k == key and abs(below - t) > slack]
        size = group.agg(F.sum("size").alias("size")).first().size
        ends += [(key, doc_id) for doc_id, _ in find_splitters(group, "_order", inside, size, slack)]
    ends += [(k, LEAST) for (k, below), t in zip(by_text, targets, strict=True) if abs(below - t) <= slack]
    return sorted(ends)


def shard_documents(docs: DataFrame, n_shards: int = N_SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with ``size`` (bytes of the text and one more), ``shard`` (from 0) and
    ``slot``, the document's place in its shard (from 0, without gaps).

    The shards hold nearly the same number of bytes: they differ by twice the tolerance
    and the size of one document at most. A null text has size 1. Rows without
    ``doc_id`` count as the smallest one, repeated rows are placed one by one. Other
    columns are kept, but any called like the new ones is replaced.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = docs.withColumns({"size": size, "_text_key": F.xxhash64("text"), "_order": F.coalesce("doc_id", F.lit(LEAST))})
    keys = materialise(rows.select("_text_key", "_order", "size"), "shard_keys")

    def reached(end: tuple[int, int]) -> Column:
        key, doc_id = map(F.lit, end)
        return ((F.col("_text_key") > key) | ((F.col("_text_key") == key) & (F.col("_order") >= doc_id))).cast("int")

    shard = sum((reached(end) for end in shard_ends(keys, n_shards, tolerance)), F.lit(0))
    parts = 1 + keys.count() // (n_shards * SLOT_ROWS)
    place = {"shard": shard, "_part": F.pmod(F.xxhash64("_order"), F.lit(parts)).cast("int")}
    counts = keys.withColumns(place).groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("shard").alias("_shard"), F.col("_part").alias("_of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    number = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_order", "_text_key"))
    # One row for each part of a shard, so the broadcast grows with the tasks, not the rows.
    return (
        rows.withColumns(place)
        .withColumn("slot", number)
        .join(F.broadcast(starts), (F.col("shard") == F.col("_shard")) & (F.col("_part") == F.col("_of")))
        .withColumn("slot", F.col("_start") + F.col("slot") - 1)
        .drop("_text_key", "_order", "_part", "_shard", "_of", "_start")
    )


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each of the ``documents`` of ``folder``, balanced by bytes:
    ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``
    (null, as this law says nothing about other numbers of shards)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
