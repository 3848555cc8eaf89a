"""Grammar-compressed files of token ids with random access.

Documents are written in ascending ``doc_id`` order as blocks of about a million ids.
Within a block the most frequent pairs of neighbouring symbols are replaced by new
symbols, again and again (Re-Pair). A block holds what is left of the sequence, the two
symbols behind each new one, and how many ids each new one stands for, so any stretch of
ids can be read without expanding the rest.

The files are Parquet tables with one row per block:

=============  =============================================================
``shard``      number of the task that wrote the block
``block``      place of the block within the shard
``first_doc``  smallest ``doc_id`` of the block
``doc_ids``    ids of its documents, in order
``n_tokens``   token count of each document
``sequence``   compressed symbols (unsigned 32-bit, little-endian)
``rules``      left and right symbol of each new symbol, in pairs
``lengths``    how many ids each new symbol stands for
=============  =============================================================
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.tokenizer import word_encoder
from canvass.session import new_run_folder

BLOCK_TOKENS = 1_000_000
# New symbols start here, above every vocabulary.
FIRST_RULE = 1 << 20
# A round replaces up to so many pairs at once; each must occur this often.
PAIRS_A_ROUND = 16384
LEAST_COUNT = 16
# Slots for looking up the pairs of a round; of two in one slot, one waits a round.
SLOT_BITS = 20
BLOCK_SCHEMA = (
    "shard int, block int, first_doc bigint, doc_ids array<bigint>, n_tokens array<bigint>, "
    "sequence binary, rules binary, lengths binary"
)


@dataclass
class Grammar:
    """A compressed sequence of ids."""

    sequence: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def symbol_lengths(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        lengths = np.ones(len(symbols), np.int64)
        new = symbols >= FIRST_RULE
        lengths[new] = self.lengths[symbols[new] - FIRST_RULE]
        return lengths

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` up to ``stop`` (the end if not given)."""
        ends = np.cumsum(self.symbol_lengths(self.sequence))
        stop = int(ends[-1] if len(ends) else 0) if stop is None else stop
        if start >= stop:
            return np.zeros(0, "<u4")
        first, last = np.searchsorted(ends, [start, stop - 1], "right")
        skipped = int(ends[first - 1]) if first else 0
        symbols = self.sequence[first : last + 1]
        while len(new := np.flatnonzero(symbols >= FIRST_RULE)):
            pairs = self.rules[symbols[new] - FIRST_RULE]
            symbols = np.repeat(symbols, np.where(symbols >= FIRST_RULE, 2, 1))
            places = new + np.arange(len(new))
            symbols[places], symbols[places + 1] = pairs[:, 0], pairs[:, 1]
        return symbols[start - skipped : stop - skipped]


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs of neighbours by new symbols until none is left."""
    symbols = ids.astype("<u4")
    rules, lengths = [np.zeros((0, 2), "<u4")], [np.zeros(0, "<u4")]
    n_rules = 0
    while True:
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        found, counts = np.unique(pairs, return_counts=True)
        frequent = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(frequent):
            break
        if len(frequent) > PAIRS_A_ROUND:
            frequent = np.sort(frequent[np.argsort(counts[frequent], kind="stable")[-PAIRS_A_ROUND:]])
        slots = np.zeros(1 << SLOT_BITS, np.int32)
        slots[_slot(found[frequent])] = np.arange(len(frequent))
        chosen = found[frequent[np.unique(slots[_slot(found[frequent])])]]
        slots[_slot(chosen)] = np.arange(len(chosen))
        rule = slots[_slot(pairs)]
        hits = np.flatnonzero(chosen[rule] == pairs)
        # Of hits that overlap in a row, every second one is replaced.
        starts = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, np.arange(len(hits)), 0))
        hits = hits[(np.arange(len(hits)) - starts) % 2 == 0]
        both = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype("<u4")
        known = Grammar(symbols, np.concatenate(rules), np.concatenate(lengths))
        lengths.append((known.symbol_lengths(both[:, 0]) + known.symbol_lengths(both[:, 1])).astype("<u4"))
        rules.append(both)
        symbols[hits] = FIRST_RULE + n_rules + rule[hits]
        n_rules += len(chosen)
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        symbols = symbols[keep]
    return Grammar(symbols, np.concatenate(rules), np.concatenate(lengths))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode every text of ``docs``, append ``end_id`` to each and write the ids to
    ``path`` in ascending ``doc_id`` order.

    Reads ``doc_id`` and ``text`` only. A null or empty text has just the end id. Rows
    without ``doc_id`` come first; rows that share one follow in the order of their texts.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        end = np.array([end_id], "<u4")
        shard, block = TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0

        def packed() -> pa.RecordBatch:
            grammar = compress(np.concatenate(parts))
            values = [shard, block, doc_ids[0], doc_ids, [len(p) for p in parts], *(x.tobytes() for x in (grammar.sequence, grammar.rules, grammar.lengths))]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
            names = ["shard", "block", "first_doc", "doc_ids", "n_tokens", "sequence", "rules", "lengths"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=names)

        for batch in batches:
            encoded = encoder.encode_all(batch["text"])
            for doc_id, ids in zip(batch["doc_id"], encoded, strict=True):
                doc_ids.append(doc_id.as_py())
                parts.append(np.concatenate([ids, end]))
                size += len(parts[-1])
                if size >= BLOCK_TOKENS:
                    yield packed()
                    block, doc_ids, parts, size = block + 1, [], [], 0
        if parts:
            yield packed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def block_starts(files: DataFrame) -> DataFrame:
    """How many ids stand before each block: ``shard``, ``block``, ``block_start``.

    Only the totals of the shards, one row per task that wrote, are added up in one place.
    """
    sizes = files.select("shard", "block", "first_doc", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("size"))
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.join(starts, "shard").select(
        "shard", "block", (F.col("shard_start") + F.coalesce(F.sum("size").over(within), F.lit(0))).alias("block_start")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files under ``path`` hold of each document: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                grammar = Grammar(np.frombuffer(b["sequence"], "<u4"), np.frombuffer(b["rules"], "<u4").reshape(-1, 2), np.frombuffer(b["lengths"], "<u4"))
                ids = grammar.read()
                ends = np.cumsum(b["n_tokens"])
                starts = ends - b["n_tokens"]
                checks = [zlib.crc32(ids[i:j].tobytes()) for i, j in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([b["shard"]] * len(ends), pa.int32()),
                    "block": pa.array([b["block"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(b["doc_ids"], pa.int64()),
                    "offset": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array(b["n_tokens"], pa.int64()),
                    "ids_crc32": pa.array(checks, pa.int64()),
                })

    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    held = files.mapInArrow(documents, "shard int, block int, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint")
    return held.join(block_starts(files), ["shard", "block"]).select("doc_id", (F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` of ``folder`` as token files under the shared checkpoint
    folder, with the word-level tokenizer of the folder that the environment variable
    TOKENIZER_DIR names, and return what reading them back gives."""
    path = new_run_folder(spark, "token_files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path)
