"""The segment report and its building blocks, for all organizations at once.

Each ``run_*`` function takes a Spark session and a folder holding the seven tables as
``<name>.parquet`` and returns the result DataFrame; the other functions take a
``SurveyTables`` so callers can read from JDBC, restrict tenants or pass test data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.expressions import SCALE, cell_score, normalize_label
from canvass.operators.cells import (
    CELL_KEYS,
    cell_totals,
    labelled_cells,
    reportable_surveys,
    survey_totals,
    with_label_pair_score,
    with_survey_info,
)
from canvass.operators.joins import lookup_join
from canvass.operators.model import (
    ORG,
    filter_labels,
    response_facts,
    survey_catalog,
    usable_links,
)
from canvass.sources.tables import SurveyTables, read_parquet_tables

REPORT_COLUMNS = [
    "organization_id", "survey_id", "filter_id", "segment_id", "prompt", "survey_day",
    "question_type", "filter_label", "segment_label", "responses", "submitted", "score_sum",
    "avg_score_segment_filter", "participation_rate", "org_participation_rate",
]


def segment_report(
    tables: SurveyTables,
    organizations: Iterable[int] | None = None,
    zero_division: str = "inf",
    surveys: DataFrame | None = None,
) -> DataFrame:
    """Score and participation per (survey, tag, segment) cell beside the organization's
    participation in the survey.

    ``zero_division="inf"`` gives signed Infinity for a cell with a nonzero answer sum
    and no submissions, which then dominates its label pair's mean; ``"null"`` treats
    such cells as undefined. ``surveys`` (organization_id, survey_id) limits the
    report to some surveys; the label-pair mean then spans only those.
    """
    tables = tables.for_organizations(organizations)
    catalog = survey_catalog(tables)
    cells = labelled_cells(tables, zero_division, catalog, surveys, survey_info=False)
    report = with_survey_info(tables, with_label_pair_score(tables, cells), catalog)
    return with_org_rate(tables, report, catalog).select(REPORT_COLUMNS)


def with_org_rate(tables: SurveyTables, cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach org_participation_rate to cell rows.

    The rates are computed for reportable surveys only, so the rate table has at most
    one row per survey; its size is then bounded by the counted surveys table and it
    is broadcast to the cells when that bound allows.
    """
    small = tables.broadcastable("surveys")
    responses = lookup_join(
        tables.responses, reportable_surveys(catalog), [ORG, "survey_id"], "left_semi",
        broadcast=small, salt_by="id",
    )
    rates = survey_totals(tables, responses).select(ORG, "survey_id", "org_participation_rate")
    return lookup_join(cells, rates, [ORG, "survey_id"], broadcast=small)


def run_segment_report(spark: SparkSession, path: str) -> DataFrame:
    """Segment report with Infinity for undefined nonzero cell scores."""
    return segment_report(read_parquet_tables(spark, path), zero_division="inf")


def run_segment_report_null_division(spark: SparkSession, path: str) -> DataFrame:
    """Segment report with undefined cell scores treated as missing."""
    return segment_report(read_parquet_tables(spark, path), zero_division="null")


def run_survey_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Every survey with its prompt, raw and decoded type and day."""
    cat = survey_catalog(read_parquet_tables(spark, path))
    return cat.select(
        ORG, "survey_id", "template_id", "prompt", "question_type_raw", "question_type", "survey_day"
    )


def run_response_facts(spark: SparkSession, path: str) -> DataFrame:
    """Every response with its submission flag."""
    return response_facts(read_parquet_tables(spark, path))


def response_tag_links(tables: SurveyTables) -> DataFrame:
    """Usable tag links with the tag's label, one row per stored link row."""
    links = usable_links(tables)
    labelled = lookup_join(
        links, filter_labels(tables), ["filter_id", ORG],
        broadcast=tables.broadcastable("filters"), salt_by="response_id",
    )
    return labelled.select(ORG, "response_id", "filter_id", "filter_label")


def run_response_tag_links(spark: SparkSession, path: str) -> DataFrame:
    return response_tag_links(read_parquet_tables(spark, path))


def run_survey_participation(spark: SparkSession, path: str) -> DataFrame:
    """Whole-organization participation per survey."""
    return survey_totals(read_parquet_tables(spark, path))


def run_cell_totals(spark: SparkSession, path: str) -> DataFrame:
    """Raw counts per report cell with the stored question type."""
    tables = read_parquet_tables(spark, path)
    catalog = survey_catalog(tables)
    cells = cell_totals(tables, catalog)
    info = catalog.select(ORG, "survey_id", "question_type_raw")
    cells = lookup_join(cells, info, [ORG, "survey_id"], broadcast=tables.broadcastable("surveys"))
    return cells.select(*CELL_KEYS, "question_type_raw", "responses", "submitted", "score_sum")


def cell_rates(tables: SurveyTables) -> DataFrame:
    """Participation rate and Scale score per cell beside the organization's rate."""
    catalog = survey_catalog(tables)
    cells = cell_totals(tables, catalog)
    info = catalog.select(ORG, "survey_id", "question_type_raw")
    cells = lookup_join(cells, info, [ORG, "survey_id"], broadcast=tables.broadcastable("surveys"))
    is_scale = F.col("question_type_raw") == F.lit(SCALE)
    return with_org_rate(tables, cells, catalog).select(
        *CELL_KEYS,
        F.try_divide(F.col("submitted").cast("double"), F.col("responses")).alias("participation_rate"),
        F.when(is_scale, cell_score("score_sum", "submitted", "null")).alias("cell_score"),
        "org_participation_rate",
    )


def run_cell_rates(spark: SparkSession, path: str) -> DataFrame:
    return cell_rates(read_parquet_tables(spark, path))


def label_pair_scores(
    tables: SurveyTables, normalize: bool = False, zero_division: str = "inf"
) -> DataFrame:
    """Per organization and (segment label, tag label) pair over Scale cells: number of
    cells, cells with submissions and the mean cell score the report shows.

    With ``normalize`` the labels are trimmed and case-folded before grouping.
    """
    cells = labelled_cells(tables, zero_division, survey_info=False)
    cells = cells.where(F.col("question_type_raw") == F.lit(SCALE))
    if normalize:
        cells = cells.withColumn("segment_label", normalize_label("segment_label")).withColumn(
            "filter_label", normalize_label("filter_label")
        )
    return cells.groupBy(ORG, "segment_label", "filter_label").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("submitted") > 0, F.lit(1))).alias("scored_cells"),
        F.avg("cell_score").alias("mean_score"),
    )


def run_label_pair_scores(spark: SparkSession, path: str) -> DataFrame:
    return label_pair_scores(read_parquet_tables(spark, path))


def run_normalized_label_pair_scores(spark: SparkSession, path: str) -> DataFrame:
    return label_pair_scores(read_parquet_tables(spark, path), normalize=True)


# Reference SQL (DuckDB, over views named like the tables) stating what the queries
# return, written independently of the DataFrame plans above and used by the tests.

def cells_sql(survey_filter: str = "") -> str:
    """CTEs of the report's joined set and cells; ``survey_filter`` is a WHERE clause on
    surveys ``s``."""
    return """
catalog AS (
  SELECT s.id AS survey_id, s.organization_id, q.prompt, q.type AS type_raw,
         CAST(s.created_at AS DATE) AS survey_day
  FROM surveys s
  LEFT JOIN survey_templates t ON s.survey_template_id = t.id
  LEFT JOIN questions q ON t.question_id = q.id
  {survey_filter}
),
links AS (
  SELECT f.source_id AS response_id, f.filter_id, fl.organization_id, fl.label AS filter_label
  FROM filterships f JOIN filters fl ON fl.id = f.filter_id
  WHERE f.source_type = 'Response'
),
tagged AS MATERIALIZED (
  SELECT r.organization_id, r.survey_id, l.filter_id, r.segment_id, r.id AS response_id,
         r.question_response_integer AS answer,
         CASE WHEN r.submitted_at IS NOT NULL THEN 1 ELSE 0 END AS submitted, l.filter_label
  FROM responses r
  JOIN links l ON l.response_id = r.id AND l.organization_id = r.organization_id
),
joined AS (
  SELECT r.organization_id, r.survey_id, r.filter_id, r.segment_id, r.response_id, r.answer,
         r.submitted, c.prompt, c.survey_day, c.type_raw, r.filter_label, sg.label AS segment_label
  FROM tagged r
  JOIN segments sg ON sg.id = r.segment_id AND sg.organization_id = r.organization_id
  JOIN catalog c ON c.survey_id = r.survey_id AND c.organization_id = r.organization_id
  WHERE c.prompt IS NOT NULL AND c.type_raw IS NOT NULL AND c.survey_day IS NOT NULL
    AND r.filter_label IS NOT NULL AND sg.label IS NOT NULL
),
cells AS (
  SELECT organization_id, survey_id, filter_id, segment_id,
         any_value(prompt) AS prompt, any_value(survey_day) AS survey_day,
         any_value(type_raw) AS type_raw, any_value(filter_label) AS filter_label,
         any_value(segment_label) AS segment_label,
         CAST(COUNT(DISTINCT response_id) AS BIGINT) AS responses,
         CAST(SUM(submitted) AS BIGINT) AS submitted,
         CAST(COALESCE(SUM(answer), 0) AS BIGINT) AS score_sum
  FROM joined GROUP BY organization_id, survey_id, filter_id, segment_id
),
org_rate AS (
  SELECT organization_id, survey_id,
         SUM(CASE WHEN submitted_at IS NOT NULL THEN 1 ELSE 0 END)::DOUBLE / COUNT(DISTINCT id)
           AS org_participation_rate
  FROM responses WHERE survey_id IS NOT NULL GROUP BY organization_id, survey_id
)""".replace("{survey_filter}", survey_filter)


_CELLS_SQL = cells_sql()

INF_SCORE = """CASE WHEN type_raw = 'Question::ScaleQuestion' THEN
      CASE WHEN submitted > 0 THEN score_sum::DOUBLE / submitted
           WHEN score_sum > 0 THEN 'Infinity'::DOUBLE
           WHEN score_sum < 0 THEN '-Infinity'::DOUBLE END END"""

NULL_SCORE = """CASE WHEN type_raw = 'Question::ScaleQuestion' AND submitted > 0
      THEN score_sum::DOUBLE / submitted END"""


def report_sql(score: str, survey_filter: str = "") -> str:
    return f"""
WITH {cells_sql(survey_filter)},
scored AS (SELECT *, {score} AS cell_score FROM cells)
SELECT c.organization_id, c.survey_id, c.filter_id, c.segment_id, c.prompt, c.survey_day,
       CASE c.type_raw WHEN 'Question::ScaleQuestion' THEN 'Scale'
                       WHEN 'Question::BooleanQuestion' THEN 'Yes/No'
                       WHEN 'Question::TextQuestion' THEN 'Text' END AS question_type,
       c.filter_label, c.segment_label, c.responses, c.submitted, c.score_sum,
       CASE WHEN c.type_raw = 'Question::ScaleQuestion' THEN
         AVG(CASE WHEN c.type_raw = 'Question::ScaleQuestion' THEN c.cell_score END)
           OVER (PARTITION BY c.organization_id, c.segment_label, c.filter_label) END
         AS avg_score_segment_filter,
       c.submitted::DOUBLE / c.responses AS participation_rate,
       o.org_participation_rate
FROM scored c JOIN org_rate o USING (organization_id, survey_id)
"""


SEGMENT_REPORT_SQL = report_sql(INF_SCORE)

SEGMENT_REPORT_NULL_DIVISION_SQL = report_sql(NULL_SCORE)

CELL_TOTALS_SQL = f"""
WITH {_CELLS_SQL}
SELECT organization_id, survey_id, filter_id, segment_id, type_raw AS question_type_raw,
       responses, submitted, score_sum
FROM cells
"""

CELL_RATES_SQL = f"""
WITH {_CELLS_SQL}
SELECT c.organization_id, c.survey_id, c.filter_id, c.segment_id,
       c.submitted::DOUBLE / c.responses AS participation_rate,
       {NULL_SCORE} AS cell_score, o.org_participation_rate
FROM cells c JOIN org_rate o USING (organization_id, survey_id)
"""


def _label_pairs_sql(label: str) -> str:
    return f"""
WITH {_CELLS_SQL},
scored AS (
  SELECT organization_id, {label.format("segment_label")} AS segment_label,
         {label.format("filter_label")} AS filter_label, submitted, {INF_SCORE} AS cell_score
  FROM cells WHERE type_raw = 'Question::ScaleQuestion'
)
SELECT organization_id, segment_label, filter_label, CAST(COUNT(*) AS BIGINT) AS cells,
       CAST(COUNT(*) FILTER (WHERE submitted > 0) AS BIGINT) AS scored_cells,
       AVG(cell_score) AS mean_score
FROM scored GROUP BY organization_id, segment_label, filter_label
"""


LABEL_PAIR_SCORES_SQL = _label_pairs_sql("{}")

NORMALIZED_LABEL_PAIR_SCORES_SQL = _label_pairs_sql("lower(trim({}))")

SURVEY_PARTICIPATION_SQL = """
SELECT organization_id, survey_id, CAST(COUNT(DISTINCT id) AS BIGINT) AS responses,
       CAST(COUNT(submitted_at) AS BIGINT) AS submitted,
       CAST(COALESCE(SUM(question_response_integer), 0) AS BIGINT) AS score_sum,
       COUNT(submitted_at)::DOUBLE / COUNT(DISTINCT id) AS org_participation_rate
FROM responses WHERE survey_id IS NOT NULL GROUP BY organization_id, survey_id
"""

SURVEY_CATALOG_SQL = """
SELECT s.organization_id, s.id AS survey_id, s.survey_template_id AS template_id, q.prompt,
       q.type AS question_type_raw,
       CASE q.type WHEN 'Question::ScaleQuestion' THEN 'Scale'
                   WHEN 'Question::BooleanQuestion' THEN 'Yes/No'
                   WHEN 'Question::TextQuestion' THEN 'Text' END AS question_type,
       CAST(s.created_at AS DATE) AS survey_day
FROM surveys s
LEFT JOIN survey_templates t ON s.survey_template_id = t.id
LEFT JOIN questions q ON t.question_id = q.id
"""

RESPONSE_FACTS_SQL = """
SELECT id AS response_id, organization_id, survey_id, segment_id,
       question_response_integer AS answer,
       CAST(CASE WHEN submitted_at IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS submitted
FROM responses
"""

RESPONSE_TAG_LINKS_SQL = """
SELECT r.organization_id, r.id AS response_id, f.filter_id, fl.label AS filter_label
FROM filterships f
JOIN filters fl ON fl.id = f.filter_id
JOIN responses r ON r.id = f.source_id AND r.organization_id = fl.organization_id
WHERE f.source_type = 'Response'
"""
