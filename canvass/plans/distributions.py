"""Answer distributions per survey: counts and shares of each answer value.

Distributions count every response naming a survey of the same organization, submitted
or not, tagged or not, with or without a segment. Surveys are matched within the tenant,
so a response naming another organization's survey counts for no survey.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.expressions import BOOLEAN, BOOLEAN_VALUES, SCALE, SCALE_VALUES
from canvass.operators.histograms import long_histogram, shares_of, wide_histogram
from canvass.operators.joins import lookup_join
from canvass.operators.model import ORG, response_facts, survey_catalog
from canvass.sources.tables import SurveyTables, read_parquet_tables

KINDS = {"boolean": (BOOLEAN, BOOLEAN_VALUES), "scale": (SCALE, SCALE_VALUES)}


def typed_responses(tables: SurveyTables, *question_types: str) -> DataFrame:
    """Responses of surveys of their own organization with one of the stored types.

    Columns: response_id, organization_id, survey_id, segment_id, answer, submitted,
    survey_day, question_id, question_type_raw.
    """
    surveys = (
        survey_catalog(tables)
        .where(F.col("question_type_raw").isin(*question_types))
        .select(ORG, "survey_id", "survey_day", "question_id", "question_type_raw")
    )
    return lookup_join(
        response_facts(tables), surveys, [ORG, "survey_id"],
        broadcast=tables.broadcastable("surveys"), salt_by="response_id",
    )


def answer_counts(
    tables: SurveyTables, kind: str, organizations: Iterable[int] | None = None
) -> DataFrame:
    """Per survey of the kind ('boolean' or 'scale'): survey_day, count_<v> per
    value, count_null, and total (all the survey's responses)."""
    question_type, values = KINDS[kind]
    rows = typed_responses(tables.for_organizations(organizations), question_type).drop("question_id")
    return wide_histogram(rows, [ORG, "survey_id", "survey_day"], values)


def answers_of_all_kinds(tables: SurveyTables, organizations: Iterable[int] | None = None) -> DataFrame:
    """The counts of both kinds of survey from one reading of the responses: as
    :func:`answer_counts`, with a column for each value of either kind and the survey's
    ``question_type_raw``, for :func:`counts_of_kind` to take apart."""
    rows = typed_responses(tables.for_organizations(organizations), *(stored for stored, _ in KINDS.values()))
    values = sorted({v for _, values in KINDS.values() for v in values})
    return wide_histogram(rows, [ORG, "survey_id", "survey_day", "question_type_raw"], values)


def counts_of_kind(counts: DataFrame, kind: str) -> DataFrame:
    """The rows and columns of one kind, as :func:`answer_counts` gives them."""
    question_type, values = KINDS[kind]
    buckets = [f"count_{v}" for v in (*values, "null")]
    return counts.where(F.col("question_type_raw") == question_type).select(ORG, "survey_id", "survey_day", *buckets, "total")


def answer_shares(
    tables: SurveyTables, kind: str, organizations: Iterable[int] | None = None
) -> DataFrame:
    """The counts as fractions of all the survey's responses."""
    _, values = KINDS[kind]
    keys = [ORG, "survey_id", "survey_day"]
    return shares_of(answer_counts(tables, kind, organizations), values, keys)


def _counts(kind: str, spark: SparkSession, path: str) -> DataFrame:
    return answer_counts(read_parquet_tables(spark, path), kind).drop("total")


def run_boolean_answer_counts(spark: SparkSession, path: str) -> DataFrame:
    return _counts("boolean", spark, path)


def run_scale_answer_counts(spark: SparkSession, path: str) -> DataFrame:
    return _counts("scale", spark, path)


def run_boolean_answer_shares(spark: SparkSession, path: str) -> DataFrame:
    return answer_shares(read_parquet_tables(spark, path), "boolean")


def run_scale_answer_shares(spark: SparkSession, path: str) -> DataFrame:
    return answer_shares(read_parquet_tables(spark, path), "scale")


def answer_histogram_long(tables: SurveyTables) -> DataFrame:
    """Per survey and answer value that occurs (null and out-of-range included): rows
    and share of the survey's rows, with the survey's stored type."""
    facts = response_facts(tables).where(F.col("survey_id").isNotNull())
    hist = long_histogram(facts, [ORG, "survey_id"])
    info = survey_catalog(tables).select(ORG, "survey_id", "question_type_raw")
    hist = lookup_join(hist, info, [ORG, "survey_id"], "left", broadcast=tables.broadcastable("surveys"))
    return hist.select(ORG, "survey_id", "question_type_raw", "answer", "responses", "share")


def run_answer_histogram_long(spark: SparkSession, path: str) -> DataFrame:
    return answer_histogram_long(read_parquet_tables(spark, path))


# Reference SQL (DuckDB) for the distributions, used by the tests.

_TYPED_SQL = """
WITH typed AS (
  SELECT r.organization_id, r.survey_id, CAST(s.created_at AS DATE) AS survey_day,
         r.question_response_integer AS a
  FROM responses r
  JOIN surveys s ON s.id = r.survey_id AND s.organization_id = r.organization_id
  JOIN survey_templates t ON t.id = s.survey_template_id
  JOIN questions q ON q.id = t.question_id
  WHERE q.type = '{qtype}'
)"""


def _distribution_sql(qtype: str, values: tuple[int, ...], shares: bool) -> str:
    if shares:
        cols = [f"COUNT(*) FILTER (WHERE a = {v})::DOUBLE / COUNT(*) AS share_{v}" for v in values]
        cols.append("COUNT(*) FILTER (WHERE a IS NULL)::DOUBLE / COUNT(*) AS share_null")
    else:
        cols = [f"CAST(COUNT(*) FILTER (WHERE a = {v}) AS BIGINT) AS count_{v}" for v in values]
        cols.append("CAST(COUNT(*) FILTER (WHERE a IS NULL) AS BIGINT) AS count_null")
    body = ",\n       ".join(cols)
    return (
        _TYPED_SQL.format(qtype=qtype)
        + f"\nSELECT organization_id, survey_id, survey_day,\n       {body}\n"
        + "FROM typed GROUP BY organization_id, survey_id, survey_day\n"
    )


BOOLEAN_ANSWER_COUNTS_SQL = _distribution_sql(BOOLEAN, BOOLEAN_VALUES, shares=False)
BOOLEAN_ANSWER_SHARES_SQL = _distribution_sql(BOOLEAN, BOOLEAN_VALUES, shares=True)
SCALE_ANSWER_COUNTS_SQL = _distribution_sql(SCALE, SCALE_VALUES, shares=False)
SCALE_ANSWER_SHARES_SQL = _distribution_sql(SCALE, SCALE_VALUES, shares=True)

ANSWER_HISTOGRAM_LONG_SQL = """
WITH t AS (
  SELECT r.organization_id, r.survey_id, r.question_response_integer AS answer, COUNT(*) AS n
  FROM responses r WHERE r.survey_id IS NOT NULL
  GROUP BY r.organization_id, r.survey_id, r.question_response_integer
)
SELECT t.organization_id, t.survey_id, q.type AS question_type_raw, t.answer,
       CAST(t.n AS BIGINT) AS responses,
       t.n::DOUBLE / SUM(t.n) OVER (PARTITION BY t.organization_id, t.survey_id) AS share
FROM t
LEFT JOIN surveys s ON s.id = t.survey_id AND s.organization_id = t.organization_id
LEFT JOIN survey_templates st ON st.id = s.survey_template_id
LEFT JOIN questions q ON q.id = st.question_id
"""
