"""From raw documents to token ids: the stages that a training corpus passes through.

Each stage takes the session, the documents its predecessor kept and the folder of the
input tables. All but the last return documents in the columns they came in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.bpe import encode_documents
from canvass.llm.decontamination import find_benchmark_passages, with_line_runs
from canvass.llm.jaccard_join import link_documents
from canvass.llm.language_id import keep_identified, language_prototypes
from canvass.llm.line_dedup import drop_repeated_lines
from canvass.session import materialise


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, with that language where none is given; those
    without a letter go."""
    return keep_identified(docs, language_prototypes(docs))


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that stand in three or more of them."""
    aside = {c: free_name(docs, c) for c in ("n_lines", "n_dropped") if c in docs.columns}
    kept = drop_repeated_lines(docs.withColumnsRenamed(aside)).drop("n_lines", "n_dropped")
    kept = kept.withColumnsRenamed({new: old for old, new in aside.items()})
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` is called so."""
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells its rows apart, in the order of ``doc_id``, and the
    name of that column.

    That is ``doc_id`` itself unless it is missing or repeated somewhere. Then rows of equal
    ``doc_id`` and ``text`` become one, and all are numbered, those without an id last.
    """
    row = free_name(docs, "row")
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn(row, F.col("doc_id")), row
    order = [F.asc_nulls_last("doc_id"), F.asc("text")]
    ordered = docs.dropDuplicates(["doc_id", "text"]).repartitionByRange(*order).sortWithinPartitions(*order)
    return materialise(ordered.withColumn(row, F.monotonically_increasing_id()), "numbered_documents"), row


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near duplicates.

    A row without ``doc_id`` stays unless it is like another document. Rows that share a
    ``doc_id`` are documents of their own if their texts differ, and one if they are equal.
    """
    rows, row = with_row_ids(docs)
    kept = link_documents(rows.select(F.col(row).alias("doc_id"), "text")).where("doc_id = component_id")
    return rows.join(kept.select(F.col("doc_id").alias(row)), row, "left_semi").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark, nor what the removal of repeated
    lines has left of one. Each row is judged by its own text, with or without ``doc_id``."""
    rows, row = with_row_ids(docs)
    items = with_line_runs(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = find_benchmark_passages(rows.select(F.col(row).alias("doc_id"), "text"), items)
    return rows.join(found.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", keep_first_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
