"""Scores made comparable: between two years, and between small and large cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.functions.expressions import SCALE, SCALE_VALUES, in_domain, ratio
from canvass.operators.cells import CELL_KEYS, cell_pairs
from canvass.operators.joins import lookup_join
from canvass.operators.model import ORG, segment_labels, survey_catalog
from canvass.plans.distributions import typed_responses
from canvass.plans.reports import CELL_TOTALS_SQL
from canvass.sources.tables import SurveyTables, read_parquet_tables

YEARS = (2019, 2020)


def score_change_explained(tables: SurveyTables, years: tuple[int, int] = YEARS) -> DataFrame:
    """What each group, a question asked of a segment label, adds to the change of its
    organization's score between two years of survey dates.

    ``score_effect`` is the part due to the group scoring differently and ``mix_effect``
    that due to its weight, its share of the submissions, having changed. The effects of an
    organization add up to its change. Scores are answer sums over submissions. Without
    submissions in a year, a group has weight 0 and no score there, and its score is taken
    as that of the other year. Organizations need submissions in both years.
    """
    rows = typed_responses(tables, SCALE).where(F.year("survey_day").isin(*years))
    rows = lookup_join(
        rows, segment_labels(tables), [ORG, "segment_id"], "left",
        broadcast=tables.broadcastable("segments"), salt_by="response_id",
    )
    sums = []
    for i, year in enumerate(years, 1):
        then = F.year("survey_day") == year
        sums += [F.count_if(then & (F.col("submitted") == 1)).alias(f"n{i}"), F.sum(F.when(then, F.col("answer"))).alias(f"sum{i}")]
    groups = rows.groupBy(ORG, "question_id", "segment_label").agg(*sums).where("n1 > 0 OR n2 > 0")

    # A few groups per organization are left, so a window over them is small.
    organization = Window.partitionBy(ORG)
    groups = groups.withColumns({
        f"{name}_{i}": value
        for i in (1, 2)
        for name, value in {
            "weight": ratio(f"n{i}", F.sum(f"n{i}").over(organization)),
            "score": ratio(F.coalesce(f"sum{i}", F.lit(0)), f"n{i}"),
            "total": ratio(F.sum(F.when(F.col(f"n{i}") > 0, F.coalesce(f"sum{i}", F.lit(0)))).over(organization), F.sum(f"n{i}").over(organization)),
        }.items()
    }).where("total_1 IS NOT NULL AND total_2 IS NOT NULL")
    s1, s2 = F.coalesce("score_1", "score_2"), F.coalesce("score_2", "score_1")
    w1, w2 = F.col("weight_1"), F.col("weight_2")
    middle = (F.col("total_1") + F.col("total_2")) / 2
    return groups.select(
        ORG, "question_id", "segment_label", "weight_1", "weight_2", "score_1", "score_2",
        ((s2 - s1) * (w1 + w2) / 2).alias("score_effect"),
        ((w2 - w1) * ((s1 + s2) / 2 - middle)).alias("mix_effect"),
    )


def run_score_change_explained(spark: SparkSession, path: str) -> DataFrame:
    return score_change_explained(read_parquet_tables(spark, path))


def steadied_cell_scores(tables: SurveyTables) -> DataFrame:
    """The mean answer of every report cell of a scale survey, drawn towards the survey's
    mean the more, the fewer answers it has and the less the survey's cells differ.

    Uses the submitted answers from 1 to 10; cells without any are left out. How much
    answers vary within cells and between them is estimated for each survey (empirical
    Bayes). Everything comes from counts, sums and sums of squares, so the answers are
    combined before they are shuffled.
    """
    catalog = survey_catalog(tables)
    pairs = cell_pairs(tables, catalog, catalog.where(F.col("question_type_raw") == SCALE))
    pairs = pairs.where((F.col("submitted") == 1) & in_domain("answer", SCALE_VALUES))
    answer = F.col("answer").cast("long")
    cells = pairs.groupBy(*CELL_KEYS).agg(
        F.count("answer").alias("answers"), F.sum(answer).alias("sum"), F.sum(answer * answer).alias("squares")
    )
    survey = Window.partitionBy(ORG, "survey_id")
    n, n_double, whole = F.col("answers"), F.col("answers").cast("double"), "decimal(38,0)"
    # Exact whole numbers up to the division, so that equal answers deviate by exactly 0.
    deviations = (n.cast(whole) * F.col("squares") - F.col("sum").cast(whole) * F.col("sum")).cast("double") / n_double
    cells = cells.withColumns({
        "mean_score": ratio("sum", "answers"),
        "survey_mean": ratio(F.sum("sum").over(survey), F.sum("answers").over(survey)),
        "cells": F.count(F.lit(1)).over(survey), "total": F.sum("answers").over(survey),
        "deviations": F.sum(deviations).over(survey), "total_squares": F.sum(n_double * n_double).over(survey),
    })
    gap = F.col("mean_score") - F.col("survey_mean")
    cells = cells.withColumns({
        "within": ratio("deviations", F.col("total") - F.col("cells")), "gaps": F.sum(n_double * gap * gap).over(survey)
    })
    between = ratio(F.col("gaps") - (F.col("cells") - 1) * F.col("within"), F.col("total") - F.col("total_squares") / F.col("total"))
    # Null where one cell, or one answer per cell, tells nothing about the variation.
    cells = cells.withColumn("between", F.when(F.col("cells") > 1, between))
    steadied = F.col("survey_mean") + gap * F.col("between") / (F.col("between") + F.col("within") / n)
    return cells.select(
        *CELL_KEYS, "answers", "mean_score", "survey_mean",
        F.when(F.col("between") > 0, steadied).otherwise(F.col("survey_mean")).alias("steadied_score"),
    )


def run_steadied_cell_scores(spark: SparkSession, path: str) -> DataFrame:
    return steadied_cell_scores(read_parquet_tables(spark, path))


# Reference SQL (DuckDB) for the tests.

SCORE_CHANGE_EXPLAINED_SQL = """
WITH scale AS (
  SELECT s.id, s.organization_id, q.id AS question_id, year(s.created_at) AS y
  FROM surveys s JOIN survey_templates t ON t.id = s.survey_template_id JOIN questions q ON q.id = t.question_id
  WHERE q.type = 'Question::ScaleQuestion' AND year(s.created_at) IN (2019, 2020)
),
grouped AS (
  SELECT r.organization_id, s.question_id, g.label, s.y, COUNT(r.submitted_at) AS n,
         COALESCE(SUM(r.question_response_integer), 0)::DOUBLE AS total
  FROM responses r JOIN scale s ON s.id = r.survey_id AND s.organization_id = r.organization_id
  LEFT JOIN segments g ON g.id = r.segment_id AND g.organization_id = r.organization_id
  GROUP BY ALL HAVING COUNT(r.submitted_at) > 0
),
overall AS (SELECT organization_id, y, SUM(n) AS n, SUM(total) / SUM(n) AS score FROM grouped GROUP BY ALL),
named AS (SELECT DISTINCT organization_id, question_id, label FROM grouped),
wide AS (
  SELECT k.*, COALESCE(a.n / o1.n, 0)::DOUBLE AS w1, COALESCE(b.n / o2.n, 0)::DOUBLE AS w2,
         a.total / a.n AS s1, b.total / b.n AS s2, (o1.score + o2.score) / 2 AS middle
  FROM named k
  JOIN overall o1 ON o1.organization_id = k.organization_id AND o1.y = 2019
  JOIN overall o2 ON o2.organization_id = k.organization_id AND o2.y = 2020
  LEFT JOIN grouped a ON a.organization_id = k.organization_id AND a.question_id = k.question_id
    AND a.label IS NOT DISTINCT FROM k.label AND a.y = 2019
  LEFT JOIN grouped b ON b.organization_id = k.organization_id AND b.question_id = k.question_id
    AND b.label IS NOT DISTINCT FROM k.label AND b.y = 2020
)
SELECT organization_id, question_id, label AS segment_label, w1 AS weight_1, w2 AS weight_2, s1 AS score_1, s2 AS score_2,
       (COALESCE(s2, s1) - COALESCE(s1, s2)) * (w1 + w2) / 2 AS score_effect,
       (w2 - w1) * ((COALESCE(s1, s2) + COALESCE(s2, s1)) / 2 - middle) AS mix_effect
FROM wide
"""

STEADIED_CELL_SCORES_SQL = f"""
WITH scale_cells AS (
  SELECT organization_id, survey_id, filter_id, segment_id FROM ({CELL_TOTALS_SQL})
  WHERE question_type_raw = 'Question::ScaleQuestion'
),
answered AS (
  SELECT DISTINCT c.*, r.id, r.question_response_integer::DOUBLE AS x
  FROM scale_cells c
  JOIN responses r ON r.organization_id = c.organization_id AND r.survey_id = c.survey_id AND r.segment_id = c.segment_id
  JOIN filterships l ON l.source_id = r.id AND l.filter_id = c.filter_id AND l.source_type = 'Response'
  WHERE r.submitted_at IS NOT NULL AND r.question_response_integer BETWEEN 1 AND 10
),
cell AS (
  SELECT organization_id, survey_id, filter_id, segment_id, COUNT(*) AS n, AVG(x) AS m, COUNT(*) * VAR_POP(x) AS dev
  FROM answered GROUP BY ALL
),
means AS (SELECT organization_id, survey_id, AVG(x) AS mean FROM answered GROUP BY ALL),
survey AS (
  SELECT c.organization_id, c.survey_id, s.mean, COUNT(*) AS k, SUM(n) AS total,
         SUM(dev) / NULLIF(SUM(n) - COUNT(*), 0) AS within,
         (SUM(n * (m - s.mean) ** 2) - (COUNT(*) - 1) * SUM(dev) / NULLIF(SUM(n) - COUNT(*), 0))
           / NULLIF(SUM(n) - SUM(n * n) / SUM(n), 0) AS between_cells
  FROM cell c JOIN means s USING (organization_id, survey_id) GROUP BY ALL
)
SELECT organization_id, survey_id, filter_id, segment_id, n AS answers, m AS mean_score, mean AS survey_mean,
       CASE WHEN k > 1 AND between_cells > 1e-12
            THEN mean + (m - mean) * between_cells / (between_cells + within / n) ELSE mean END AS steadied_score
FROM cell JOIN survey USING (organization_id, survey_id)
"""
