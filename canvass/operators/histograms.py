"""Fixed-domain answer histograms.

Every bucket is a ``count_if`` in one aggregate, so buckets with no answers read 0 (a
pivot would give null) and the aggregate combines map-side before its shuffle. Answers
outside the domain count in the group's total but in no bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_counts(values: Sequence[int], answer: str = "answer", prefix: str = "count_") -> list[Column]:
    """One count column per value plus ``<prefix>null`` for unanswered rows."""
    cols = [F.count_if(F.col(answer) == F.lit(v)).alias(f"{prefix}{v}") for v in values]
    cols.append(F.count_if(F.col(answer).isNull()).alias(f"{prefix}null"))
    return cols


def wide_histogram(
    rows: DataFrame, keys: Sequence[str], values: Sequence[int], answer: str = "answer"
) -> DataFrame:
    """Per group: count_<v> for each value, count_null, and total (all rows)."""
    return rows.groupBy(*keys).agg(*bucket_counts(values, answer), F.count(F.lit(1)).alias("total"))


def shares_of(counts: DataFrame, values: Sequence[int], keys: Sequence[str]) -> DataFrame:
    """share_<v> = count_<v> / total for each bucket of a wide histogram."""
    names = [str(v) for v in values] + ["null"]
    return counts.select(
        *keys,
        *[(F.col(f"count_{n}") / F.col("total")).alias(f"share_{n}") for n in names],
    )


def long_histogram(
    rows: DataFrame,
    keys: Sequence[str],
    answer: str = "answer",
    domain: Sequence[int] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """One row per group and answer value that occurs: responses and share of the group.

    With ``domain`` only those values (and null) get rows; other values still count in
    the group's denominator. ``weight`` names a column of row multiplicities.
    """
    n = F.col(weight) if weight else F.lit(1)
    per_value = rows.groupBy(*keys, answer).agg(F.sum(n).cast("long").alias("responses"))
    # The group's total comes from its per-value rows (a handful per group) through a
    # window, which also keeps groups whose keys are null.
    total = F.sum("responses").over(Window.partitionBy(*keys))
    out = per_value.withColumn("_total", total)
    if domain is not None:
        out = out.where(F.col(answer).isNull() | F.col(answer).isin(list(domain)))
    return out.select(
        *keys, answer, "responses", (F.col("responses") / F.col("_total")).alias("share")
    )
