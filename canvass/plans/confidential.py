"""The segment report for readers who must not learn what single people answered.

A cell of few people is withheld. So is a cell that leaves few people of its segment out:
the segment's total minus the cell would show what those few answered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators.cells import CELL_KEYS, cell_pairs, label_cells, totals_of_pairs, with_label_pair_score, with_survey_info
from canvass.operators.model import ORG, response_facts, survey_catalog
from canvass.plans.reports import SEGMENT_REPORT_NULL_DIVISION_SQL
from canvass.sources.tables import SurveyTables, read_parquet_tables

LEAST_PEOPLE = 5


def confidential_segment_report(tables: SurveyTables, least_people: int = LEAST_PEOPLE) -> DataFrame:
    """The cells of the segment report, with ``people`` (distinct submitted responses), rate
    and score only where at least ``least_people`` are in the cell and either none or as
    many are in the rest of its segment, tagged or not.

    The score is the mean over the organization's Scale cells with the same labels that
    are not withheld, so withheld answers reach no row.
    """
    catalog = survey_catalog(tables)
    # A pair row is one response of its cell, however often the link is stored.
    cells = totals_of_pairs(tables, cell_pairs(tables, catalog), CELL_KEYS, F.sum("submitted").alias("people"))
    segment = [ORG, "survey_id", "segment_id"]
    everyone = response_facts(tables).where("survey_id IS NOT NULL AND segment_id IS NOT NULL").groupBy(*segment).agg(F.sum("submitted").alias("everyone"))
    others = F.col("everyone") - F.col("people")
    withheld = (F.col("people") < least_people) | ((others > 0) & (others < least_people))
    cells = cells.join(everyone, segment).withColumn("withheld", withheld)
    cells = label_cells(tables, cells, "null", catalog).withColumn("cell_score", F.when(~F.col("withheld"), F.col("cell_score")))
    report = with_survey_info(tables, with_label_pair_score(tables, cells), catalog)
    shown = [F.when(~F.col("withheld"), F.col(c)).alias(c) for c in ("people", "participation_rate", "avg_score_segment_filter")]
    return report.select(*CELL_KEYS, "prompt", "survey_day", "question_type", "filter_label", "segment_label", "withheld", *shown)


def run_confidential_segment_report(spark: SparkSession, path: str) -> DataFrame:
    return confidential_segment_report(read_parquet_tables(spark, path))


# Reference SQL (DuckDB) for the tests.
CONFIDENTIAL_SEGMENT_REPORT_SQL = f"""
WITH report AS ({SEGMENT_REPORT_NULL_DIVISION_SQL}),
inside AS (
  SELECT r.organization_id, r.survey_id, f.filter_id, r.segment_id, COUNT(DISTINCT r.id) AS people
  FROM responses r JOIN filterships f ON f.source_id = r.id AND f.source_type = 'Response'
  JOIN filters t ON t.id = f.filter_id AND t.organization_id = r.organization_id
  WHERE r.submitted_at IS NOT NULL GROUP BY ALL
),
everyone AS (
  SELECT organization_id, survey_id, segment_id, COUNT(DISTINCT id) AS everyone FROM responses WHERE submitted_at IS NOT NULL GROUP BY ALL
),
counted AS (
  SELECT r.*, COALESCE(people, 0) AS inside_people, COALESCE(everyone, 0) - COALESCE(people, 0) AS others
  FROM report r LEFT JOIN inside USING (organization_id, survey_id, filter_id, segment_id)
  LEFT JOIN everyone USING (organization_id, survey_id, segment_id)
),
judged AS (SELECT *, inside_people < {LEAST_PEOPLE} OR others BETWEEN 1 AND {LEAST_PEOPLE - 1} AS withheld FROM counted),
scores AS (
  SELECT organization_id, segment_label, filter_label, AVG(score_sum / submitted) AS score
  FROM judged WHERE NOT withheld AND question_type = 'Scale' GROUP BY ALL
)
SELECT organization_id, survey_id, filter_id, segment_id, prompt, survey_day, question_type, filter_label, segment_label, withheld,
       CASE WHEN NOT withheld THEN CAST(inside_people AS BIGINT) END AS people,
       CASE WHEN NOT withheld THEN participation_rate END AS participation_rate,
       CASE WHEN NOT withheld AND question_type = 'Scale' THEN score END AS avg_score_segment_filter
FROM judged LEFT JOIN scores USING (organization_id, segment_label, filter_label)
"""
