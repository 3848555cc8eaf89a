"""Expected final participation of surveys that are still open."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.functions.expressions import wall_clock
from canvass.operators.model import ORG
from canvass.sources.tables import SurveyTables, read_parquet_tables

DEFAULT_AS_OF = datetime(2020, 12, 1, 17)


def participation_forecast(tables: SurveyTables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """What share of each survey's responses will be submitted in the end, as expected at
    ``as_of`` from how quickly the organization's responses came in until then.

    The product-limit estimate gives the probability S(d) that a response stays open
    beyond an age of d days. One open at age a, where m is the greatest age seen, is
    submitted with probability 1 - S(m) / S(a). All sums run over counts per organization
    and age, or per survey and age, so responses are aggregated once.
    """
    now = wall_clock(as_of)
    submitted = F.coalesce(F.col("submitted_at") <= now, F.lit(False))
    until = F.when(submitted, F.col("submitted_at")).otherwise(now)
    age = F.greatest(F.floor(F.timestamp_diff("SECOND", F.col("created_at"), until) / 86_400), F.lit(0))
    by_age = (
        tables.responses.where(F.col(ORG).isNotNull() & F.col("survey_id").isNotNull() & (F.col("created_at") <= now))
        .groupBy(ORG, "survey_id", age.alias("age"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(submitted).alias("submitted"))
    )
    # One row per organization and day of age from here on.
    ages = by_age.groupBy(ORG, "age").agg(F.sum("n").alias("n"), F.sum("submitted").alias("ended"))
    older = Window.partitionBy(ORG).orderBy(F.desc("age"))
    stays = 1 - F.col("ended") / F.sum("n").over(older)
    up_to = Window.partitionBy(ORG).orderBy("age")
    # A day on which all that were left were submitted makes every later product zero.
    nothing_left = F.max((F.col("stays") <= 0).cast("int")).over(up_to)
    product = F.exp(F.sum(F.when(F.col("stays") > 0, F.ln("stays")).otherwise(0.0)).over(up_to))
    survival = ages.withColumn("stays", stays).select(ORG, "age", F.when(nothing_left == 1, 0.0).otherwise(product).alias("survival"))
    last = F.min("survival").over(Window.partitionBy(ORG))
    chance = survival.select(ORG, "age", F.when(F.col("survival") > 0, 1 - last / F.col("survival")).otherwise(0.0).alias("chance"))
    still_open = F.col("n") - F.col("submitted")
    return (
        by_age.join(chance, [ORG, "age"])
        .groupBy(ORG, "survey_id")
        .agg(
            F.sum("n").alias("responses"),
            F.sum("submitted").alias("submitted"),
            F.sum(still_open).alias("open_responses"),
            F.sum(F.col("submitted") + still_open * F.col("chance")).alias("expected_submitted"),
        )
        .withColumn("expected_participation_rate", F.col("expected_submitted") / F.col("responses"))
    )


def run_participation_forecast(spark: SparkSession, path: str) -> DataFrame:
    return participation_forecast(read_parquet_tables(spark, path))
