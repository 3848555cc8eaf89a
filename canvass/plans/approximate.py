"""Approximate answers for dashboards and capacity planning.

These trade exactness for work where that pays: quantiles from Spark's percentile sketch, participation from a
sample. The sample is drawn with a hash of the response id, not a random generator,
so a task recomputed after an executor loss keeps the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.expressions import RESPONSE_SOURCE, SCALE, ratio
from canvass.operators.cells import CELL_KEYS, cell_totals
from canvass.operators.model import ORG
from canvass.plans.distributions import typed_responses
from canvass.sources.tables import SurveyTables, read_parquet_tables


def approx_cell_responses(tables: SurveyTables) -> DataFrame:
    """Distinct responses and submissions per report cell.

    Counted exactly: repeated links collapse within the join's own partitioning, which
    costs less than merging a sketch of several kilobytes for each cell and task.
    """
    return cell_totals(tables).select(*CELL_KEYS, F.col("responses").alias("approx_responses"), "submitted")


def run_approx_cell_responses(spark: SparkSession, path: str) -> DataFrame:
    return approx_cell_responses(read_parquet_tables(spark, path))


def approx_answer_quantiles(tables: SurveyTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of submitted in-range answers per Scale
    survey (rank error at most 1/accuracy of the answers)."""
    rows = typed_responses(tables, SCALE).where(
        (F.col("submitted") == 1) & F.col("answer").between(1, 10)
    )
    q = F.percentile_approx("answer", [0.5, 0.9], accuracy)
    out = rows.groupBy(ORG, "survey_id").agg(F.count(F.lit(1)).alias("answers"), q.alias("_q"))
    return out.select(
        ORG, "survey_id", "answers",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
    )


def run_approx_answer_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx_answer_quantiles(read_parquet_tables(spark, path))


def in_sample(key: str, fraction: float, seed: int = 42):
    """Bernoulli selection from a hash of ``key``: each row independently with
    probability ``fraction``, the same rows on every run."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30))
    return bucket < F.lit(int(fraction * (1 << 30)))


def approx_survey_participation(tables: SurveyTables, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Participation per survey estimated from a hash sample of responses; every
    survey of the table gets a row, with a null estimate when none was sampled."""
    rows = tables.responses.where(F.col("survey_id").isNotNull())
    kept = in_sample("id", fraction, seed)
    out = rows.groupBy(ORG, "survey_id").agg(
        F.count_if(kept).alias("sampled"),
        F.count_if(kept & F.col("submitted_at").isNotNull()).alias("_sub"),
    )
    return out.select(ORG, "survey_id", "sampled", ratio("_sub", "sampled").alias("est_participation_rate"))


def run_approx_survey_participation(spark: SparkSession, path: str) -> DataFrame:
    return approx_survey_participation(read_parquet_tables(spark, path))


def approx_heavy_tags(tables: SurveyTables, min_share: float = 0.01) -> DataFrame:
    """Tags carrying at least ``min_share`` of all response links, with their counts.

    The per-tag count is an aggregate combined map-side (a hot tag costs one row per
    task), so it is computed exactly; the result has one row per tag that qualifies.
    The total is summed from the per-tag counts, so both read the same shuffle and the
    links are scanned once.
    """
    links = tables.filterships.where(F.col("source_type") == RESPONSE_SOURCE)
    per_tag = links.groupBy("filter_id").agg(F.count(F.lit(1)).alias("approx_links"))
    total = per_tag.agg(F.sum("approx_links").alias("_total")).withColumn("_one", F.lit(1))
    shares = per_tag.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return shares.where(F.col("approx_links") >= F.lit(min_share) * F.col("_total")).select(
        "filter_id", "approx_links", (F.col("approx_links") / F.col("_total")).alias("share")
    )


def run_approx_heavy_tags(spark: SparkSession, path: str) -> DataFrame:
    return approx_heavy_tags(read_parquet_tables(spark, path))


APPROX_HEAVY_TAGS_SQL = """
WITH l AS (SELECT filter_id FROM filterships WHERE source_type = 'Response'),
c AS (SELECT filter_id, COUNT(*) AS n FROM l GROUP BY filter_id)
SELECT filter_id, CAST(n AS BIGINT) AS approx_links, n::DOUBLE / (SELECT COUNT(*) FROM l) AS share
FROM c WHERE n >= 0.01 * (SELECT COUNT(*) FROM l)
"""
