"""Learned views of participation and scores.

- participation_anomaly_alerts: each survey's participation against the organization's
  earlier surveys (z-score over a running window of its history).
- score_driver_analysis: how much carrying a tag, or belonging to a segment, separates
  scale scores within an organization (share of score variance explained by the split).
- nonresponse_risk_model: a logistic regression (Spark MLlib) that learns from past
  surveys which segments, tags, question types and organizations go with unsubmitted
  responses, and scores the responses still open.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.functions.expressions import SCALE, ratio
from canvass.operators.joins import lookup_join
from canvass.operators.model import (
    ORG,
    filter_labels,
    response_facts,
    response_links,
    segment_labels,
    survey_catalog,
)
from canvass.plans.distributions import typed_responses
from canvass.plans.quality import distinct_response_links
from canvass.sources.tables import SurveyTables, read_parquet_tables


def _per_survey_participation(tables: SurveyTables) -> DataFrame:
    cat = survey_catalog(tables).select(ORG, "survey_id", "created_at")
    rows = lookup_join(
        response_facts(tables), cat, [ORG, "survey_id"],
        broadcast=tables.broadcastable("surveys"), salt_by="response_id",
    )
    return rows.groupBy(ORG, "survey_id", "created_at").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("submitted").cast("long").alias("submitted")
    ).withColumn("participation_rate", ratio("submitted", "responses"))


def participation_anomaly_alerts(
    tables: SurveyTables, min_history: int = 4, z_threshold: float = 2.0, min_spread: float = 0.05
) -> DataFrame:
    """Every survey with its participation, the mean and spread of the organization's
    earlier surveys, the z-score, and ``alert`` when the survey is ``z_threshold``
    spreads below its history (with at least ``min_history`` earlier surveys).

    The spread is the standard deviation of the earlier rates, but at least
    ``min_spread``, so a very steady history neither hides a collapse (zero spread)
    nor turns a tiny dip into an alert. The window holds one organization's surveys.
    """
    surveys = _per_survey_participation(tables)
    history = (
        Window.partitionBy(ORG).orderBy("created_at", "survey_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out = (
        surveys.withColumn("history_surveys", F.count("participation_rate").over(history))
        .withColumn("history_mean", F.avg("participation_rate").over(history))
        .withColumn("history_std", F.stddev_samp("participation_rate").over(history))
    )
    spread = F.greatest(F.coalesce(F.col("history_std"), F.lit(0.0)), F.lit(min_spread))
    z = F.when(F.col("history_surveys") > 0, (F.col("participation_rate") - F.col("history_mean")) / spread)
    out = out.withColumn("z_score", z)
    alert = (F.col("history_surveys") >= min_history) & (F.col("z_score") <= -z_threshold)
    return out.withColumn("alert", F.coalesce(alert, F.lit(False))).select(
        ORG, "survey_id", "created_at", "responses", "participation_rate", "history_surveys",
        "history_mean", "history_std", "z_score", "alert",
    )


def run_participation_anomaly_alerts(spark: SparkSession, path: str) -> DataFrame:
    return participation_anomaly_alerts(read_parquet_tables(spark, path))


def score_driver_analysis(tables: SurveyTables) -> DataFrame:
    """Per organization and factor (each tag and each segment): responses with the
    factor, mean score with and without it, the lift, and explained_share, the share of
    the organization's score variance explained by splitting on the factor (the r^2 of
    a regression on the 0/1 indicator).

    Scores are submitted answers 1 to 10 to Scale surveys of the organization. Only
    sums and counts are aggregated (combined map-side), so hot tags cost nothing extra.
    """
    scores = typed_responses(tables, SCALE).where(
        (F.col("submitted") == 1) & F.col("answer").between(1, 10)
    ).select("response_id", ORG, "segment_id", F.col("answer").cast("double").alias("y"))
    # Per segment first (null segment included); organization totals come from those
    # small rows, so the scores are read once for both.
    per_segment = scores.groupBy(ORG, "segment_id").agg(
        F.count(F.lit(1)).alias("n_with"), F.sum("y").alias("sy_with"),
        F.sum(F.col("y") * F.col("y")).alias("syy_with"),
    )
    totals = per_segment.groupBy(ORG).agg(
        F.sum("n_with").alias("n"), F.sum("sy_with").alias("sy"), F.sum("syy_with").alias("syy")
    )
    # Tag links joined straight to the scored responses (tag and response of one
    # organization); a repeated link is counted once per response.
    tagged = response_links(tables).join(scores.select("response_id", ORG, "y"), ["response_id", ORG])
    per_pair = tagged.groupBy(ORG, "filter_id", "response_id").agg(F.first("y").alias("y"))
    by_tag = per_pair.groupBy(ORG, F.col("filter_id").alias("factor_id")).agg(
        F.count(F.lit(1)).alias("n_with"), F.sum("y").alias("sy_with")
    )
    by_tag = lookup_join(
        by_tag, filter_labels(tables).withColumnRenamed("filter_id", "factor_id").withColumnRenamed("filter_label", "label"),
        [ORG, "factor_id"], broadcast=tables.broadcastable("filters"),
    ).withColumn("factor", F.lit("filter"))
    by_segment = per_segment.where(F.col("segment_id").isNotNull()).select(
        ORG, F.col("segment_id").alias("factor_id"), "n_with", "sy_with"
    )
    by_segment = lookup_join(
        by_segment, segment_labels(tables).withColumnRenamed("segment_id", "factor_id").withColumnRenamed("segment_label", "label"),
        [ORG, "factor_id"], broadcast=tables.broadcastable("segments"),
    ).withColumn("factor", F.lit("segment"))
    factors = by_tag.unionByName(by_segment).join(totals, ORG)
    n_wo = F.col("n") - F.col("n_with")
    mean_with = F.col("sy_with") / F.col("n_with")
    mean_without = F.when(n_wo > 0, (F.col("sy") - F.col("sy_with")) / n_wo)
    ss_total = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    between = F.col("n_with") * n_wo / F.col("n") * F.pow(mean_with - mean_without, 2)
    return factors.select(
        ORG, "factor", "factor_id", "label", F.col("n_with").alias("responses_with"),
        mean_with.alias("mean_with"), mean_without.alias("mean_without"),
        (mean_with - mean_without).alias("lift"),
        F.when(ss_total > 0, between / ss_total).alias("explained_share"),
    )


def run_score_driver_analysis(spark: SparkSession, path: str) -> DataFrame:
    return score_driver_analysis(read_parquet_tables(spark, path))


RISK_FEATURES = 1 << 18


def risk_features(tables: SurveyTables) -> DataFrame:
    """One row per response of a survey of its organization: response_id,
    organization_id, survey_id, created_at (of the survey), label (1 = unsubmitted)
    and tokens (segment, question type, organization and each usable tag)."""
    cat = survey_catalog(tables).select(ORG, "survey_id", "created_at", "question_type_raw")
    facts = lookup_join(
        response_facts(tables), cat, [ORG, "survey_id"],
        broadcast=tables.broadcastable("surveys"), salt_by="response_id",
    )
    tags = distinct_response_links(tables).groupBy("response_id", ORG).agg(
        F.collect_list(F.concat(F.lit("tag:"), F.col("filter_id").cast("string"))).alias("tag_tokens")
    )
    rows = facts.join(tags, ["response_id", ORG], "left")
    base = F.array(
        F.concat(F.lit("seg:"), F.coalesce(F.col("segment_id").cast("string"), F.lit("none"))),
        F.concat(F.lit("type:"), F.coalesce(F.col("question_type_raw"), F.lit("none"))),
        F.concat(F.lit("org:"), F.col(ORG).cast("string")),
    )
    tokens = F.concat(base, F.coalesce(F.col("tag_tokens"), F.array().cast("array<string>")))
    return rows.select(
        "response_id", ORG, "survey_id", "created_at",
        (1 - F.col("submitted")).cast("double").alias("label"), tokens.alias("tokens"),
    )


def fit_risk_model(training: DataFrame, reg: float = 0.01, iterations: int = 30) -> PipelineModel:
    """Hash the tokens into a fixed-size sparse vector and fit a logistic regression."""
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=RISK_FEATURES, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=iterations),
    ])
    return pipeline.fit(training)


def nonresponse_risk_model(tables: SurveyTables, split: date = date(2020, 10, 1)) -> DataFrame:
    """Train on responses of surveys asked before ``split`` and score all open
    (unsubmitted) responses: response_id, organization_id,
    survey_id, risk (probability the response stays unsubmitted)."""
    rows = risk_features(tables)
    before = F.to_date("created_at") < F.lit(split)
    model = fit_risk_model(rows.where(before))
    open_rows = rows.where(F.col("label") == 1.0)
    scored = model.transform(open_rows)
    risk = vector_to_array("probability")[1]
    return scored.select("response_id", ORG, "survey_id", risk.alias("risk"))


def run_nonresponse_risk_model(spark: SparkSession, path: str) -> DataFrame:
    return nonresponse_risk_model(read_parquet_tables(spark, path))
