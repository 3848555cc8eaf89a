"""Removal of lines that repeat across documents.

Every long line is reduced to a hash. The hashes, not the texts, are shuffled and sorted
by document; the occurrence that comes first, in the largest document, stays. What a
document loses comes back as a small bitmap that is applied to its text.

A line is compared by its text without ASCII white space at either end and with A-Z in
lower case. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.session import materialise

MIN_CHARS = 20
MIN_DOCUMENTS = 3
# Bits in one element of a bitmap.
WORD_BITS = 32
EDGE_SPACE = "\t\n\x0b\x0c\r "
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(EDGE_SPACE)), UPPER, LOWER)


def _text_key() -> Column:
    """Tells apart rows that share a ``doc_id`` but not their text."""
    return F.xxhash64("text")


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Which lines each document loses: ``doc_id``, ``text_key`` (a hash
    of its text), ``n_dropped`` and ``dropped``.

    A key of at least ``min_chars`` characters that at least ``min_documents`` documents
    hold loses all its lines except those of the largest ``doc_id`` holding it.
    ``dropped`` is an array of 32-bit words in which bit ``i % 32`` of word ``i / 32`` is
    set when line ``i`` goes; words after the last set bit are left out. Documents that
    lose nothing, and rows without ``doc_id``, are not returned.

    The occurrences are stored in ranges of keys, each key's from the largest document
    down. One line may stand in a third of all documents: its run then spans several
    ranges, each of which adds one row to the key's count, and the join back to the
    occurrences is one whose large partitions adaptive execution splits.
    """
    lines = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", _text_key().alias("text_key"), F.posexplode(_lines(F.col("text"))).alias("line", "value")
    )
    occurrences = materialise(
        lines.withColumn("value", _line_key(F.col("value")))
        .where(F.length("value") >= min_chars)
        .select("doc_id", "text_key", "line", F.xxhash64("value").alias("key"), F.crc32("value").alias("check"))
        .repartitionByRange("key", "check", F.desc("doc_id"))
        .sortWithinPartitions("key", "check", F.desc("doc_id"), "line"),
        "repeated_lines",
    )
    documents = occurrences.select("key", "check", "doc_id").distinct().groupBy("key", "check")
    counted = documents.agg(F.count("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
    # Written first: only a join of two plain shuffles can be split where one key is hot.
    repeated = materialise(counted.where(F.col("documents") >= min_documents).drop("documents"), "repeated_keys")
    dropped = occurrences.join(repeated, ["key", "check"]).where("doc_id <> keeper")
    words = dropped.groupBy("doc_id", "text_key", F.expr(f"int(line div {WORD_BITS})").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, line % {WORD_BITS})")).alias("bits"),
    )
    by_word = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    return (
        words.groupBy("doc_id", "text_key")
        .agg(F.sum(F.bit_count("bits")).alias("n_dropped"), by_word.alias("bits"), F.max("word").alias("last"))
        .select(
            "doc_id",
            "text_key",
            "n_dropped",
            F.transform(F.sequence(F.lit(0), "last"), lambda w: F.coalesce(F.col("bits")[w], F.lit(0))).alias("dropped"),
        )
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with each text reduced to the lines that stay, joined by line ends, and
    the columns ``n_lines`` (before) and ``n_dropped`` after it.

    A null or empty text is one empty line and stays as it is. Repeated rows of one
    ``doc_id`` count as one document and lose the same lines. Other columns are kept;
    any called ``n_lines`` or ``n_dropped`` is replaced.
    """
    bitmaps = repeated_line_bitmaps(docs, min_chars, min_documents).select(
        F.col("doc_id").alias("_doc_id"),
        F.col("text_key").alias("_text_key"),
        F.col("n_dropped").alias("_n_dropped"),
        F.col("dropped").alias("_dropped"),
    )

    def stays(line: Column, i: Column) -> Column:
        word = F.get("_dropped", F.floor(i / WORD_BITS).cast("int"))
        return F.coalesce(F.getbit(word, i % WORD_BITS), F.lit(0)) == 0

    kept = F.array_join(F.filter(_lines(F.col("text")), stays), "\n")
    return (
        docs.join(bitmaps, (F.col("doc_id") == F.col("_doc_id")) & (_text_key() == F.col("_text_key")), "left")
        .withColumn("n_lines", F.size(_lines(F.col("text"))).cast("long"))
        .withColumn("n_dropped", F.coalesce("_n_dropped", F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept))
        .drop("_doc_id", "_text_key", "_n_dropped", "_dropped")
    )


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS i
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), decided AS (
    SELECT k.*, coalesce(k.doc_id <> r.keeper, false) AS dropped FROM keyed k LEFT JOIN repeated r USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT dropped), '')) AS kept_sha256
FROM decided GROUP BY doc_id
"""


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the ``documents`` of ``folder``: ``doc_id``, ``n_lines``,
    ``n_dropped`` and the digest of the remaining text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
