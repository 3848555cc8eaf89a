"""Report cells: (survey, tag, segment) groups of tagged, segmented responses.

A response with k usable tags sits in k cells; a link stored twice counts twice in the
sums but once in the distinct response count. Cells are computed in two aggregation
steps. The first collapses each (response, tag) pair to one row with the number of
stored copies; it needs no shuffle of its own because the link-to-response join already
partitioned the rows by response id. In the second step every pair row is a distinct
response of its cell, so the distinct count is a plain count with map-side partial
aggregation, which also absorbs hot cells such as a tag carried by most responses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions.expressions import SCALE, cell_score, ratio
from canvass.operators.joins import lookup_join
from canvass.operators.model import (
    ORG,
    filter_labels,
    join_links,
    response_facts,
    response_links,
    segment_labels,
    survey_catalog,
)
from canvass.sources.tables import SurveyTables

CELL_KEYS = [ORG, "survey_id", "filter_id", "segment_id"]


def reportable(catalog: DataFrame) -> DataFrame:
    """The surveys whose prompt, stored type and day are known."""
    return catalog.where("prompt IS NOT NULL AND question_type_raw IS NOT NULL AND survey_day IS NOT NULL")


def reportable_surveys(catalog: DataFrame) -> DataFrame:
    """Their keys (organization_id, survey_id)."""
    return reportable(catalog).select(ORG, "survey_id")


def cell_pairs(
    tables: SurveyTables,
    catalog: DataFrame | None = None,
    surveys: DataFrame | None = None,
    labelled: bool = True,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """One row per (response, usable tag) of the report's joined set.

    Responses must name a reportable survey and a labelled segment of their own
    organization; tags must be labelled and of that organization. ``surveys`` (keys
    organization_id, survey_id) narrows the surveys further. Columns: organization_id,
    survey_id, filter_id, segment_id, response_id, submitted, answer, copies, and those
    of ``carry``, expressions on the responses table. Without ``labelled`` neither the
    survey's question nor the labels are looked at.
    """
    facts = response_facts(tables, *carry).where(
        F.col("survey_id").isNotNull() & F.col("segment_id").isNotNull()
    )
    known = {"response_id", ORG, "submitted", "answer"}
    carried = [c for c in facts.columns if c not in known]
    if not labelled:
        return tagged_pairs(tables, facts, carried)
    if catalog is None:
        catalog = survey_catalog(tables)
    keep_surveys = reportable_surveys(catalog)
    if surveys is not None:
        keep_surveys = keep_surveys.join(surveys.select(ORG, "survey_id").distinct(), [ORG, "survey_id"], "left_semi")
    keep_segments = tables.segments.where(F.col("label").isNotNull()).select(
        F.col("id").alias("segment_id"), ORG
    )
    facts = lookup_join(
        facts, keep_surveys, [ORG, "survey_id"], "left_semi",
        broadcast=tables.broadcastable("surveys"), salt_by="response_id",
    )
    facts = lookup_join(
        facts, keep_segments, [ORG, "segment_id"], "left_semi",
        broadcast=tables.broadcastable("segments"), salt_by="response_id",
    )
    return tagged_pairs(tables, facts, carried, require_label=True)


def tagged_pairs(
    tables: SurveyTables,
    facts: DataFrame,
    carry: list[str],
    require_label: bool = False,
) -> DataFrame:
    """Join response rows to their usable tag links and collapse repeated links.

    ``facts`` holds response_id, organization_id, submitted, answer and the ``carry``
    columns (attributes of the response). One output row per (response, tag) with
    ``copies``, the number of stored link rows. The join shuffles both sides on the
    unique response id; the collapse reuses that partitioning.
    """
    joined = join_links(tables, response_links(tables, require_label=require_label), facts)
    return joined.groupBy(
        ORG, *carry, "filter_id", "response_id", "submitted", "answer"
    ).agg(F.count(F.lit(1)).alias("copies"))


def totals_of_pairs(tables: SurveyTables, pairs: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """responses (distinct), submitted and score_sum of pair rows grouped by ``keys``, and
    ``more`` aggregates.

    Exact only when ``keys`` include filter_id, so each pair row is a distinct response.
    """
    return tables.deal(pairs, *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.col("submitted") * F.col("copies")).alias("submitted"),
        F.coalesce(F.sum(F.col("answer") * F.col("copies")), F.lit(0)).cast("long").alias("score_sum"),
        *more,
    )


def cell_totals(
    tables: SurveyTables,
    catalog: DataFrame | None = None,
    surveys: DataFrame | None = None,
) -> DataFrame:
    """Raw counts per cell: organization_id, survey_id, filter_id, segment_id, responses,
    submitted, score_sum."""
    return totals_of_pairs(tables, cell_pairs(tables, catalog, surveys), CELL_KEYS)


def survey_totals(tables: SurveyTables, responses: DataFrame | None = None) -> DataFrame:
    """Whole-organization totals per survey, tagged or not, segmented or not.

    Columns: organization_id, survey_id, responses, submitted, score_sum,
    org_participation_rate. Response ids are the table's unique key, so counting rows
    counts distinct responses; the aggregate is combined map-side before its shuffle.
    """
    facts = response_facts(tables.with_tables(responses=responses) if responses is not None else tables)
    return (
        facts.where(F.col("survey_id").isNotNull())
        .groupBy(ORG, "survey_id")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.sum("submitted").cast("long").alias("submitted"),
            F.coalesce(F.sum("answer"), F.lit(0)).cast("long").alias("score_sum"),
        )
        .withColumn("org_participation_rate", ratio("submitted", "responses"))
    )


def labelled_cells(
    tables: SurveyTables,
    zero_division: str,
    catalog: DataFrame | None = None,
    surveys: DataFrame | None = None,
    survey_info: bool = True,
) -> DataFrame:
    """Cell totals with stored type and labels attached after aggregation, plus the
    cell's participation rate and score (``cell_score``, Scale cells only).

    With ``survey_info`` the day and decoded type are attached too; callers
    that shuffle the cells again (the label-pair window) attach them afterwards with
    ``with_survey_info`` so prompts do not travel through that shuffle.
    """
    if catalog is None:
        catalog = survey_catalog(tables)
    return label_cells(tables, cell_totals(tables, catalog, surveys), zero_division, catalog, survey_info)


def label_cells(
    tables: SurveyTables, cells: DataFrame, zero_division: str, catalog: DataFrame, survey_info: bool = False
) -> DataFrame:
    """Cell totals with the type and labels that the tables hold now, and their rates.

    Cells of a survey without question, or of a tag or segment without label, are left
    out, as in the report.
    """
    cols = ["question_type_raw"] + (["survey_day", "question_type"] if survey_info else [])
    info = reportable(catalog).select(ORG, "survey_id", *cols)
    tags, segments = filter_labels(tables).where("filter_label IS NOT NULL"), segment_labels(tables).where("segment_label IS NOT NULL")
    cells = lookup_join(cells, info, [ORG, "survey_id"], broadcast=tables.broadcastable("surveys"))
    cells = lookup_join(cells, tags, [ORG, "filter_id"], broadcast=tables.broadcastable("filters"))
    cells = lookup_join(cells, segments, [ORG, "segment_id"], broadcast=tables.broadcastable("segments"))
    is_scale = F.col("question_type_raw") == F.lit(SCALE)
    return cells.withColumn("participation_rate", ratio("submitted", "responses")).withColumn(
        "cell_score", F.when(is_scale, cell_score("score_sum", "submitted", zero_division))
    )


def with_label_pair_score(tables: SurveyTables, cells: DataFrame, label_cols: tuple[str, str] = ("segment_label", "filter_label")) -> DataFrame:
    """Add avg_score_segment_filter: the mean cell score over the organization's Scale
    cells sharing both labels, shown on Scale cells only.

    A window over (organization, segment label, tag label); its partitions hold one
    organization's cells of one label pair, a few per survey.
    """
    pair = Window.partitionBy(ORG, *label_cols)
    is_scale = F.col("question_type_raw") == F.lit(SCALE)
    return tables.deal(cells, ORG, *label_cols).withColumn(
        "avg_score_segment_filter",
        F.when(is_scale, F.avg(F.when(is_scale, F.col("cell_score"))).over(pair)),
    )


def with_survey_info(tables: SurveyTables, cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach prompt, survey_day and the decoded question_type to cell rows.

    The prompt is looked up by question, so that one asked in many surveys is sent once.
    """
    info = catalog.select(ORG, "survey_id", "question_id", "survey_day", "question_type")
    prompts = tables.questions.select(F.col("id").alias("question_id"), "prompt")
    cells = lookup_join(cells, info, [ORG, "survey_id"], broadcast=tables.broadcastable("surveys"))
    return lookup_join(cells, prompts, "question_id", "left", broadcast=tables.broadcastable("questions")).drop("question_id")
