"""How the segment report changed from one weekly run to the next.

A response enters the report at the first run after it was issued, and counts as submitted
from the first run after that. So it changes a cell at two runs at most, and running sums
over those changes give what every run showed, without looking at a response once per run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.functions.expressions import col, ratio
from canvass.operators.cells import CELL_KEYS, cell_pairs
from canvass.plans.reports import CELL_TOTALS_SQL
from canvass.sources.tables import SurveyTables, read_parquet_tables

# The weekly run: every Tuesday at 17:00, from this day on.
FIRST_RUN = date(2019, 7, 9)
RUN_WEEKDAY = "TUE"
RUN_HOUR = 17


def first_run_day(moment: str | Column) -> Column:
    """The day of the first weekly run at or after a wall-clock time."""
    # In a day that ends with the run's hour, times up to that hour are of the day itself.
    day = F.to_date(col(moment) + F.make_dt_interval(hours=F.lit(24 - RUN_HOUR)) - F.expr("INTERVAL '0.000001' SECOND"))
    return F.greatest(F.next_day(F.date_sub(day, 1), RUN_WEEKDAY), F.lit(FIRST_RUN))


def weekly_report_revisions(tables: SurveyTables) -> DataFrame:
    """One row per weekly run and report cell whose responses or submissions the run
    changed, with the counts and rates before and after.

    Counts are those of the report: distinct responses, and submissions with repeated
    links counted. A cell's latest row holds what the report shows now.
    """
    seen = first_run_day("created_at")
    pairs = cell_pairs(tables, carry=[seen.alias("seen"), F.greatest(seen, first_run_day("submitted_at")).alias("completed")])
    completed = F.when(F.col("submitted") == 1, F.col("completed"))
    changes = F.array(
        F.struct(F.col("seen").alias("day"), F.lit(1).alias("responses"), F.lit(0).cast("long").alias("submitted")),
        F.struct(completed.alias("day"), F.lit(0).alias("responses"), F.col("copies").alias("submitted")),
    )
    changes = pairs.select(*CELL_KEYS, F.inline(changes)).where("day IS NOT NULL")
    changes = tables.deal(changes, *CELL_KEYS).groupBy(*CELL_KEYS, "day").agg(F.sum("responses").alias("new_responses"), F.sum("submitted").alias("new_submitted"))
    # A window holds the weeks in which one cell changed.
    so_far = Window.partitionBy(*CELL_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = changes.withColumns({c: F.sum(f"new_{c}").over(so_far) for c in ("responses", "submitted")})
    rows = rows.withColumns({f"previous_{c}": F.col(c) - F.col(f"new_{c}") for c in ("responses", "submitted")})
    return rows.select(
        (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(RUN_HOUR))).alias("run_at"),
        *CELL_KEYS, "responses", "submitted", "previous_responses", "previous_submitted",
        ratio("submitted", "responses").alias("participation_rate"),
        ratio("previous_submitted", "previous_responses").alias("previous_participation_rate"),
    )


def run_weekly_report_revisions(spark: SparkSession, path: str) -> DataFrame:
    return weekly_report_revisions(read_parquet_tables(spark, path))


# Reference SQL (DuckDB) for the tests: every run counts the responses it sees.
WEEKLY_REPORT_REVISIONS_SQL = f"""
WITH links AS (
  SELECT r.organization_id, r.survey_id, f.filter_id, r.segment_id, r.id, r.created_at, r.submitted_at
  FROM responses r JOIN filterships f ON f.source_id = r.id AND f.source_type = 'Response'
  JOIN filters t ON t.id = f.filter_id AND t.organization_id = r.organization_id
  SEMI JOIN ({CELL_TOTALS_SQL}) c
    ON c.organization_id = r.organization_id AND c.survey_id = r.survey_id AND c.filter_id = f.filter_id AND c.segment_id = r.segment_id
),
runs AS (
  SELECT unnest(generate_series(TIMESTAMP '2019-07-09 17:00:00', (SELECT max(greatest(created_at, coalesce(submitted_at, created_at))) FROM responses) + INTERVAL 7 DAY, INTERVAL 7 DAY)) AS run_at
),
shown AS (
  SELECT run_at, organization_id, survey_id, filter_id, segment_id, CAST(COUNT(DISTINCT id) AS BIGINT) AS responses,
         CAST(COUNT(*) FILTER (WHERE submitted_at <= run_at) AS BIGINT) AS submitted
  FROM runs JOIN links ON created_at <= run_at GROUP BY ALL
),
compared AS (
  SELECT *, COALESCE(LAG(responses) OVER w, 0) AS previous_responses, COALESCE(LAG(submitted) OVER w, 0) AS previous_submitted
  FROM shown WINDOW w AS (PARTITION BY organization_id, survey_id, filter_id, segment_id ORDER BY run_at)
)
SELECT run_at, organization_id, survey_id, filter_id, segment_id, responses, submitted, previous_responses, previous_submitted,
       submitted / responses AS participation_rate,
       CASE WHEN previous_responses > 0 THEN previous_submitted / previous_responses END AS previous_participation_rate
FROM compared WHERE responses <> previous_responses OR submitted <> previous_submitted
"""
