"""Which tags describe the same people, for any period, from stored monthly summaries.

A summary is a theta sketch of the responses that carry a tag in a month: a few kilobytes
that can be united over months and intersected between tags. The large join of responses
and links is made once, when a month is summarized.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.expressions import month_start
from canvass.operators.model import ORG, usable_links
from canvass.session import new_run_folder
from canvass.sinks.partitioned import replace_partitions
from canvass.sources.tables import SurveyTables, read_parquet_tables

PERIOD = (date(2020, 1, 1), date(2020, 6, 1))
# Sketches keep up to 2**13 ids: exact below that, else a standard error of about 1.1 %.
SKETCH_SIZE = 13
SUMMARY_SCHEMA = "organization_id bigint, filter_id bigint, carriers binary, month date"


def summarize_tags(tables: SurveyTables, path: str, months: tuple[date, date] | None = None) -> None:
    """Store the summaries of each tag under ``path``, one partition per month in which
    responses were created.

    With ``months``, the first and the last one, only those are read and replaced, as when
    a month has ended or links were added to it.
    """
    responses = tables.responses.withColumn("month", month_start("created_at"))
    if months is not None:
        first, last = months
        # A condition on the stored column, so that it reaches the scan.
        responses = responses.where((F.col("created_at") >= F.lit(first)) & (F.col("created_at") < F.add_months(F.lit(last), 1)))
    carried = usable_links(tables, responses.select(F.col("id").alias("response_id"), ORG, "month"))
    summaries = carried.groupBy(ORG, "filter_id", "month").agg(F.theta_sketch_agg("response_id", SKETCH_SIZE).alias("carriers"))
    replace_partitions(summaries, path, "month", ORG, "filter_id")


def tag_overlap(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """For each two tags of an organization that responses of the period carry, about how
    many carry either one, both, and at least one of them.

    ``summaries`` is the table that :func:`summarize_tags` stores; only the partitions of
    the months from ``first`` to ``last`` are read. Pairs without overlap are included.
    """
    period = summaries.where(F.col("month").between(first, last))
    tags = period.groupBy(ORG, "filter_id").agg(F.theta_union_agg("carriers", SKETCH_SIZE).alias("carriers"))
    a, b = (tags.select(ORG, F.col("filter_id").alias(f"filter_id_{x}"), F.col("carriers").alias(x)) for x in "ab")
    return a.join(b, ORG).where("filter_id_a < filter_id_b").select(
        ORG, "filter_id_a", "filter_id_b",
        F.theta_sketch_estimate("a").alias("responses_a"),
        F.theta_sketch_estimate("b").alias("responses_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("responses_both"),
        F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_SIZE)).alias("responses_either"),
    )


def run_tag_overlap_for_period(spark: SparkSession, path: str, period: tuple[date, date] = PERIOD) -> DataFrame:
    """Summarize all months of the tables in ``path``, then answer for the period from the
    stored summaries."""
    stored = new_run_folder(spark, "tag_summaries")
    summarize_tags(read_parquet_tables(spark, path), stored)
    return tag_overlap(spark.read.schema(SUMMARY_SCHEMA).parquet(stored), *period)
