"""The survey data model: catalog, response facts and usable tag links.

Every fragment keeps ``organization_id`` so one plan serves one tenant or all of them.
Dimension tables are matched within the tenant: another organization's survey, segment
or tag never matches a response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.expressions import (
    RESPONSE_SOURCE,
    decode_question_type,
    submitted_flag,
    survey_day,
)
from canvass.operators.joins import lookup_join
from canvass.sources.tables import SurveyTables

ORG = "organization_id"


def survey_catalog(tables: SurveyTables) -> DataFrame:
    """Each survey with its template, question, prompt, type and day.

    Columns: organization_id, survey_id, template_id, question_id (null unless the
    question was found), prompt, question_type_raw, question_type, survey_day,
    created_at. One row per surveys row; surveys with no template or question keep
    null prompt and type.
    """
    surveys = tables.surveys.select(
        F.col("id").alias("survey_id"),
        ORG,
        F.col("survey_template_id").alias("template_id"),
        "created_at",
    )
    templates = tables.survey_templates.select(
        F.col("id").alias("template_id"), F.col("question_id").alias("template_question_id")
    )
    questions = tables.questions.select(
        F.col("id").alias("template_question_id"),
        F.col("id").alias("question_id"),
        "prompt",
        F.col("type").alias("question_type_raw"),
    )
    cat = lookup_join(
        surveys, templates, "template_id", "left",
        broadcast=tables.broadcastable("survey_templates"), salt_by="survey_id",
    )
    cat = lookup_join(
        cat, questions, "template_question_id", "left",
        broadcast=tables.broadcastable("questions"), salt_by="survey_id",
    )
    return cat.select(
        ORG,
        "survey_id",
        "template_id",
        "question_id",
        "prompt",
        "question_type_raw",
        decode_question_type("question_type_raw").alias("question_type"),
        survey_day("created_at").alias("survey_day"),
        "created_at",
    )


def response_facts(tables: SurveyTables, *more: Column) -> DataFrame:
    """Every response, submitted or not.

    Columns: response_id, organization_id, survey_id, segment_id, answer, submitted
    (1 when submitted_at is set) and those of ``more``, expressions on the table.
    """
    return tables.responses.select(
        F.col("id").alias("response_id"),
        ORG,
        "survey_id",
        "segment_id",
        F.col("question_response_integer").alias("answer"),
        submitted_flag("submitted_at").alias("submitted"),
        *more,
    )


def response_links(tables: SurveyTables, require_label: bool = False) -> DataFrame:
    """Link rows from a tag to a response, before matching the response.

    Keeps rows whose source_type is exactly ``Response`` and whose tag exists, with the
    tag's organization. Columns: response_id, filter_id, organization_id. Repeated
    links stay repeated. With ``require_label`` tags with a null label are dropped too.
    """
    links = tables.filterships.where(F.col("source_type") == RESPONSE_SOURCE).select(
        F.col("source_id").alias("response_id"), "filter_id"
    )
    tags = tables.filters
    if require_label:
        tags = tags.where(F.col("label").isNotNull())
    tags = tags.select(F.col("id").alias("filter_id"), ORG)
    return lookup_join(
        links, tags, "filter_id",
        broadcast=tables.broadcastable("filters"), salt_by="response_id",
    )


def usable_links(tables: SurveyTables, facts: DataFrame | None = None) -> DataFrame:
    """Tag links the reports count, joined to their response.

    A link is usable when its source is a response and its tag belongs to the
    response's organization. One row per stored link row (repeats kept). Columns:
    response_id, organization_id, filter_id plus the columns of ``facts`` (default
    response_id and organization_id only).

    This is the one large-to-large join: it shuffles links and responses on the
    response id, a unique key, so no task receives a hot key's rows.
    """
    if facts is None:
        facts = tables.responses.select(F.col("id").alias("response_id"), ORG)
    return join_links(tables, response_links(tables), facts)


def join_links(tables: SurveyTables, links: DataFrame, facts: DataFrame) -> DataFrame:
    """Join links to the rows of their responses, both dealt by response."""
    keys = ["response_id", ORG]
    return tables.deal(links, *keys).join(tables.deal(facts, *keys), keys)


def filter_labels(tables: SurveyTables) -> DataFrame:
    return tables.filters.select(F.col("id").alias("filter_id"), ORG, F.col("label").alias("filter_label"))


def segment_labels(tables: SurveyTables) -> DataFrame:
    return tables.segments.select(F.col("id").alias("segment_id"), ORG, F.col("label").alias("segment_label"))
