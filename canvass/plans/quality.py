"""Data-quality jobs: broken references, unusable tag links, label variants, a cleaned
link table and per-organization extracts.

Problems in the inputs silently remove rows from the reports (a dangling template hides
a survey, a tag of another tenant drops a link). These jobs count such rows and write
them aside so they can be inspected.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.functions.expressions import RESPONSE_SOURCE, normalize_label
from canvass.operators.joins import lookup_join
from canvass.operators.model import ORG, usable_links
from canvass.session import new_run_folder
from canvass.sources.schemas import TABLE_NAMES
from canvass.sources.tables import SurveyTables, read_parquet_tables

INTEGRITY_CHECKS = (
    "survey_no_template",
    "template_no_question",
    "question_no_type",
    "response_no_survey",
    "response_foreign_survey",
    "response_no_segment",
    "response_foreign_segment",
    "link_no_filter",
    "link_foreign_filter",
)


def _differs(a: str, b: str) -> Column:
    """True when two organization ids differ, nulls compared as values."""
    return ~F.col(a).eqNullSafe(F.col(b))


def _lookup(df: DataFrame, dim: DataFrame, key: str, name: str, tables: SurveyTables,
            salt_by: str | None = None, org: bool = True) -> DataFrame:
    """Left-join a dimension's id (as ``key``) with a found-marker ``_<name>_found``
    and, when ``org``, its organization as ``_<name>_org``."""
    cols = [F.col("id").alias(key), F.lit(True).alias(f"_{name}_found")]
    if org:
        cols.append(F.col(ORG).alias(f"_{name}_org"))
    joined = lookup_join(df, dim.select(cols), key, "left", broadcast=tables.broadcastable(name), salt_by=salt_by)
    return joined.withColumn(f"_{name}_found", F.coalesce(F.col(f"_{name}_found"), F.lit(False)))


def _offending(rows: DataFrame, columns: list[str], **checks: Column) -> DataFrame:
    """The rows that fail some of the checks, once for each (``check_name``)."""
    failed = F.array_compact(F.array(*[F.when(failing, F.lit(name)) for name, failing in checks.items()]))
    return rows.select(*columns, F.explode(failed).alias("check_name"))


def integrity_violations(tables: SurveyTables) -> dict[str, DataFrame]:
    """By table, the rows that fail a check (repeats kept). Each table is read once and
    put to all its checks together."""
    s = _lookup(tables.surveys, tables.survey_templates, "survey_template_id", "survey_templates", tables, org=False)
    t = _lookup(tables.survey_templates, tables.questions, "question_id", "questions", tables, org=False)
    r = _lookup(tables.responses, tables.surveys, "survey_id", "surveys", tables, salt_by="id")
    r = _lookup(r, tables.segments, "segment_id", "segments", tables, salt_by="id")
    links = _lookup(tables.filterships, tables.filters, "filter_id", "filters", tables, salt_by="source_id")
    responses = tables.responses.select(F.col("id").alias("_id"), F.col(ORG).alias("_response_org"))
    is_response = F.col("source_type") == RESPONSE_SOURCE
    links, responses = tables.deal(links, "source_id"), tables.deal(responses, "_id")
    links = links.join(responses, is_response & (F.col("source_id") == F.col("_id")), "left")
    return {
        "surveys": _offending(s, tables.surveys.columns, survey_no_template=~F.col("_survey_templates_found")),
        "survey_templates": _offending(t, tables.survey_templates.columns, template_no_question=~F.col("_questions_found")),
        "questions": _offending(tables.questions, tables.questions.columns, question_no_type=F.col("type").isNull()),
        "responses": _offending(
            r, tables.responses.columns,
            response_no_survey=~F.col("_surveys_found"),
            response_foreign_survey=F.col("_surveys_found") & _differs("_surveys_org", ORG),
            response_no_segment=~F.col("_segments_found"),
            response_foreign_segment=F.col("_segments_found") & _differs("_segments_org", ORG),
        ),
        "filterships": _offending(
            links, tables.filterships.columns,
            link_no_filter=~F.col("_filters_found"),
            link_foreign_filter=F.col("_id").isNotNull() & F.col("_filters_found") & _differs("_filters_org", "_response_org"),
        ),
    }


def reference_integrity_audit(tables: SurveyTables, quarantine_dir: str) -> DataFrame:
    """Write the offending rows to ``quarantine_dir/<table>/check_name=<check>`` and return
    one row per check (all nine, zero included) with the number of offending rows."""
    out = quarantine_dir.rstrip("/")
    spark = tables.spark
    found = []
    for name, rows in integrity_violations(tables).items():
        rows.write.mode("errorifexists").partitionBy("check_name").parquet(f"{out}/{name}")
        schema = T.StructType([*tables.table(name).schema.fields, T.StructField("check_name", T.StringType())])
        found.append(spark.read.schema(schema).parquet(f"{out}/{name}").select("check_name", F.lit(1).alias("row")))
    every = spark.createDataFrame([(name, None) for name in INTEGRITY_CHECKS], "check_name string, row int")
    return reduce(DataFrame.union, found, every).groupBy("check_name").agg(F.count("row").alias("rows"))


def run_reference_integrity_audit(spark: SparkSession, path: str) -> DataFrame:
    return reference_integrity_audit(read_parquet_tables(spark, path), new_run_folder(spark, "integrity"))


def response_tag_audit(tables: SurveyTables) -> DataFrame:
    """Classify every link row: not_response, no_response, no_filter, other_tenant,
    repeated (a further copy of an identical link) or ok.

    Identical rows are grouped (partial aggregation first, so a much-repeated link
    costs one row per task) and expanded back into one 'ok' and n-1 'repeated' rows.
    """
    links = _lookup(tables.filterships, tables.filters, "filter_id", "filters", tables, salt_by="source_id")
    is_response = F.col("source_type") == RESPONSE_SOURCE
    responses = tables.responses.select(
        F.col("id").alias("_rid"), F.col(ORG).alias("_response_org"), F.lit(True).alias("_response_found")
    )
    links, responses = tables.deal(links, "source_id"), tables.deal(responses, "_rid")
    joined = links.join(responses, is_response & (F.col("source_id") == F.col("_rid")), "left")
    status = (
        F.when(~F.coalesce(is_response, F.lit(False)), F.lit("not_response"))
        .when(F.col("_response_found").isNull(), F.lit("no_response"))
        .when(~F.col("_filters_found"), F.lit("no_filter"))
        .when(_differs("_filters_org", "_response_org"), F.lit("other_tenant"))
    )
    grouped = joined.groupBy(
        "source_id", "filter_id", "source_type", F.col("_response_org").alias(ORG), status.alias("_status")
    ).agg(F.count(F.lit(1)).alias("_n"))
    expanded = grouped.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    final = F.coalesce(
        F.col("_status"), F.when(F.col("_copy") == 1, F.lit("ok")).otherwise(F.lit("repeated"))
    )
    return expanded.select("source_id", "filter_id", "source_type", ORG, final.alias("status"))


def response_tag_audit_job(tables: SurveyTables, out_dir: str) -> DataFrame:
    """Write the classified links to ``out_dir/links`` and the rejected ones (status
    other than 'ok') to ``out_dir/rejected``; return the classified links."""
    out = out_dir.rstrip("/")
    spark = tables.spark
    response_tag_audit(tables).write.mode("errorifexists").parquet(f"{out}/links")
    audited = spark.read.parquet(f"{out}/links")
    audited.where(F.col("status") != "ok").write.mode("errorifexists").parquet(f"{out}/rejected")
    return audited


def run_response_tag_audit(spark: SparkSession, path: str) -> DataFrame:
    return response_tag_audit_job(read_parquet_tables(spark, path), new_run_folder(spark, "tag_audit"))


def label_variants(tables: SurveyTables) -> DataFrame:
    """Labels of one organization that differ only in case or surrounding white space.

    Dimension tables only; each group holds the spellings of one label, so collecting
    them is bounded.
    """
    def variants(df: DataFrame, kind: str) -> DataFrame:
        rows = df.where(F.col("label").isNotNull()).select(
            F.lit(kind).alias("kind"), ORG, normalize_label("label").alias("normalized_label"), "label"
        )
        return rows.groupBy("kind", ORG, "normalized_label").agg(
            F.count_distinct("label").alias("variants"),
            F.count(F.lit(1)).alias("ids"),
            F.array_sort(F.collect_set("label")).alias("raw_labels"),
        ).where(F.col("variants") >= 2)

    return variants(tables.segments, "segment").unionByName(variants(tables.filters, "filter"))


def run_label_variants(spark: SparkSession, path: str) -> DataFrame:
    return label_variants(read_parquet_tables(spark, path))


def distinct_response_links(tables: SurveyTables) -> DataFrame:
    """Each distinct usable (response, tag) link once, with the number of stored copies.
    The collapse reuses the response-id partitioning of the link join."""
    return usable_links(tables).groupBy("response_id", "filter_id", ORG).agg(
        F.count(F.lit(1)).alias("copies")
    )


def distinct_response_links_job(tables: SurveyTables, out_path: str) -> DataFrame:
    """Write the cleaned link table to ``out_path`` and return it as written."""
    distinct_response_links(tables).write.mode("errorifexists").parquet(out_path)
    return tables.spark.read.parquet(out_path)


def run_distinct_response_links(spark: SparkSession, path: str) -> DataFrame:
    out = new_run_folder(spark, "links") + "/distinct_response_links.parquet"
    return distinct_response_links_job(read_parquet_tables(spark, path), out)


def organization_extract_tables(tables: SurveyTables, organizations: Iterable[int]) -> dict[str, DataFrame]:
    """The rows of each table that belong to the organizations, unchanged."""
    kept = tables.for_organizations(organizations)
    links = tables.filterships.where(F.col("source_type") == RESPONSE_SOURCE)
    links = links.join(kept.responses.select(F.col("id").alias("source_id")), "source_id", "left_semi")
    templates = tables.survey_templates.join(
        kept.surveys.select(F.col("survey_template_id").alias("id")), "id", "left_semi"
    )
    questions = tables.questions.join(templates.select(F.col("question_id").alias("id")), "id", "left_semi")
    return {
        "questions": questions,
        "survey_templates": templates,
        "surveys": kept.surveys,
        "segments": kept.segments,
        "filters": kept.filters,
        "responses": kept.responses,
        "filterships": links.select(tables.filterships.columns),
    }


def organization_extract(tables: SurveyTables, organizations: Iterable[int], out_dir: str) -> DataFrame:
    """Write ``out_dir/<table>.parquet`` for each table and return rows kept per table."""
    out = out_dir.rstrip("/")
    spark = tables.spark
    counts = None
    frames = organization_extract_tables(tables, organizations)
    for name in TABLE_NAMES:
        frames[name].write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
        n = spark.read.parquet(f"{out}/{name}.parquet").agg(F.count(F.lit(1)).alias("rows_kept")).select(
            F.lit(name).alias("table_name"), "rows_kept"
        )
        counts = n if counts is None else counts.unionByName(n)
    return counts


def run_organization_extract(spark: SparkSession, path: str) -> DataFrame:
    return organization_extract(read_parquet_tables(spark, path), [10007], new_run_folder(spark, "extract"))


# Reference SQL (DuckDB, over views named like the tables) for the tests.

REFERENCE_INTEGRITY_AUDIT_SQL = """
SELECT 'survey_no_template' AS check_name, CAST(COUNT(*) AS BIGINT) AS rows FROM surveys s
  WHERE NOT EXISTS (SELECT 1 FROM survey_templates t WHERE t.id = s.survey_template_id)
UNION ALL SELECT 'template_no_question', COUNT(*) FROM survey_templates t
  WHERE NOT EXISTS (SELECT 1 FROM questions q WHERE q.id = t.question_id)
UNION ALL SELECT 'question_no_type', COUNT(*) FROM questions WHERE type IS NULL
UNION ALL SELECT 'response_no_survey', COUNT(*) FROM responses r
  WHERE NOT EXISTS (SELECT 1 FROM surveys s WHERE s.id = r.survey_id)
UNION ALL SELECT 'response_foreign_survey', COUNT(*) FROM responses r
  JOIN surveys s ON s.id = r.survey_id WHERE s.organization_id IS DISTINCT FROM r.organization_id
UNION ALL SELECT 'response_no_segment', COUNT(*) FROM responses r
  WHERE NOT EXISTS (SELECT 1 FROM segments g WHERE g.id = r.segment_id)
UNION ALL SELECT 'response_foreign_segment', COUNT(*) FROM responses r
  JOIN segments g ON g.id = r.segment_id WHERE g.organization_id IS DISTINCT FROM r.organization_id
UNION ALL SELECT 'link_no_filter', COUNT(*) FROM filterships f
  WHERE NOT EXISTS (SELECT 1 FROM filters x WHERE x.id = f.filter_id)
UNION ALL SELECT 'link_foreign_filter', COUNT(*) FROM filterships f
  JOIN responses r ON r.id = f.source_id JOIN filters x ON x.id = f.filter_id
  WHERE f.source_type = 'Response' AND x.organization_id IS DISTINCT FROM r.organization_id
"""

RESPONSE_TAG_AUDIT_SQL = """
WITH j AS (
  SELECT f.source_id, f.filter_id, f.source_type,
         CASE WHEN f.source_type = 'Response' THEN r.organization_id END AS organization_id,
         CASE WHEN f.source_type IS DISTINCT FROM 'Response' THEN 'not_response'
              WHEN r.id IS NULL THEN 'no_response'
              WHEN x.id IS NULL THEN 'no_filter'
              WHEN x.organization_id IS DISTINCT FROM r.organization_id THEN 'other_tenant' END AS pre
  FROM filterships f
  LEFT JOIN responses r ON r.id = f.source_id AND f.source_type = 'Response'
  LEFT JOIN filters x ON x.id = f.filter_id
)
SELECT source_id, filter_id, source_type, organization_id,
       COALESCE(pre, CASE WHEN ROW_NUMBER() OVER (PARTITION BY source_id, filter_id, source_type, pre
                                                  ORDER BY source_id) = 1 THEN 'ok' ELSE 'repeated' END)
         AS status
FROM j
"""

LABEL_VARIANTS_SQL = """
WITH l AS (
  SELECT 'segment' AS kind, organization_id, label FROM segments WHERE label IS NOT NULL
  UNION ALL
  SELECT 'filter', organization_id, label FROM filters WHERE label IS NOT NULL
)
SELECT kind, organization_id, lower(trim(label)) AS normalized_label,
       CAST(COUNT(DISTINCT label) AS BIGINT) AS variants, CAST(COUNT(*) AS BIGINT) AS ids,
       list_sort(list(DISTINCT label)) AS raw_labels
FROM l GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT label) >= 2
"""

DISTINCT_RESPONSE_LINKS_SQL = """
SELECT f.source_id AS response_id, f.filter_id, r.organization_id, CAST(COUNT(*) AS BIGINT) AS copies
FROM filterships f
JOIN filters x ON x.id = f.filter_id
JOIN responses r ON r.id = f.source_id AND r.organization_id = x.organization_id
WHERE f.source_type = 'Response'
GROUP BY 1, 2, 3
"""

ORGANIZATION_EXTRACT_SQL = """
WITH r AS (SELECT * FROM responses WHERE organization_id = 10007),
s AS (SELECT * FROM surveys WHERE organization_id = 10007),
t AS (SELECT * FROM survey_templates WHERE id IN (SELECT survey_template_id FROM s))
SELECT 'questions' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_kept
  FROM questions WHERE id IN (SELECT question_id FROM t)
UNION ALL SELECT 'survey_templates', COUNT(*) FROM t
UNION ALL SELECT 'surveys', COUNT(*) FROM s
UNION ALL SELECT 'segments', COUNT(*) FROM segments WHERE organization_id = 10007
UNION ALL SELECT 'filters', COUNT(*) FROM filters WHERE organization_id = 10007
UNION ALL SELECT 'responses', COUNT(*) FROM r
UNION ALL SELECT 'filterships', COUNT(*) FROM filterships
  WHERE source_type = 'Response' AND source_id IN (SELECT id FROM r)
"""
