"""Participation and score views beyond the weekly report.

Each view splits the same facts differently: by segment or by tag alone, by month, by
question across organizations, or as a funnel. All of them aggregate on ids first and
attach labels and types afterwards through size-checked lookups, so long strings stay
out of shuffles, and all of them combine map-side before shuffling, so a hot
organization or tag does not land whole on one task.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.functions.expressions import (
    wall_clock,
    BOOLEAN,
    SCALE,
    SCALE_VALUES,
    month_start,
    ratio,
    survey_day,
)
from canvass.operators.cells import (
    cell_pairs,
    labelled_cells,
    reportable_surveys,
    tagged_pairs,
    totals_of_pairs,
)
from canvass.operators.histograms import long_histogram
from canvass.operators.joins import lookup_join
from canvass.operators.model import (
    ORG,
    filter_labels,
    response_facts,
    response_links,
    segment_labels,
    survey_catalog,
    usable_links,
)
from canvass.plans.distributions import typed_responses
from canvass.plans.reports import (
    INF_SCORE,
    LABEL_PAIR_SCORES_SQL,
    REPORT_COLUMNS,
    cells_sql,
    label_pair_scores,
    report_sql,
    segment_report,
)
from canvass.sources.tables import SurveyTables, read_parquet_tables


def _score(score_sum: str, submitted: str, type_col: str = "question_type_raw"):
    """Report-style score: answer sum over submissions, Scale questions only."""
    return F.when(F.col(type_col) == F.lit(SCALE), ratio(score_sum, submitted))


def _survey_types(tables: SurveyTables) -> DataFrame:
    return survey_catalog(tables).select(ORG, "survey_id", "question_type_raw")


def _segmented(tables: SurveyTables, facts: DataFrame, labelled_only: bool = False) -> DataFrame:
    """Keep facts whose segment belongs to the response's organization."""
    segments = tables.segments
    if labelled_only:
        segments = segments.where(F.col("label").isNotNull())
    return lookup_join(
        facts, segments.select(F.col("id").alias("segment_id"), ORG), [ORG, "segment_id"], "left_semi",
        broadcast=tables.broadcastable("segments"), salt_by="response_id",
    )


def segment_participation(tables: SurveyTables) -> DataFrame:
    """Participation and Scale score per survey and segment, ignoring tags."""
    facts = _segmented(tables, response_facts(tables))
    totals = facts.groupBy(ORG, "survey_id", "segment_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("submitted").cast("long").alias("submitted"),
        F.coalesce(F.sum("answer"), F.lit(0)).cast("long").alias("score_sum"),
    )
    out = lookup_join(totals, segment_labels(tables), [ORG, "segment_id"], broadcast=tables.broadcastable("segments"))
    out = lookup_join(out, _survey_types(tables), [ORG, "survey_id"], "left", broadcast=tables.broadcastable("surveys"))
    return out.select(
        ORG, "survey_id", "segment_id", "segment_label", "responses", "submitted",
        ratio("submitted", "responses").alias("participation_rate"),
        _score("score_sum", "submitted").alias("score"),
    )


def run_segment_participation(spark: SparkSession, path: str) -> DataFrame:
    return segment_participation(read_parquet_tables(spark, path))


def filter_participation(tables: SurveyTables) -> DataFrame:
    """Participation and Scale score per survey and tag, ignoring segments; a repeated
    link counts in the sums each time."""
    facts = response_facts(tables).where(F.col("survey_id").isNotNull())
    pairs = tagged_pairs(tables, facts, ["survey_id"])
    totals = totals_of_pairs(tables, pairs, [ORG, "survey_id", "filter_id"])
    out = lookup_join(totals, filter_labels(tables), [ORG, "filter_id"], broadcast=tables.broadcastable("filters"))
    out = lookup_join(out, _survey_types(tables), [ORG, "survey_id"], "left", broadcast=tables.broadcastable("surveys"))
    return out.select(
        ORG, "survey_id", "filter_id", "filter_label", "responses", "submitted",
        ratio("submitted", "responses").alias("participation_rate"),
        _score("score_sum", "submitted").alias("score"),
    )


def run_filter_participation(spark: SparkSession, path: str) -> DataFrame:
    return filter_participation(read_parquet_tables(spark, path))


def _matched(tables: SurveyTables, columns: list[str]) -> DataFrame:
    """Responses matched to a survey of their own organization, with catalog columns."""
    cat = survey_catalog(tables).select(ORG, "survey_id", *columns)
    return lookup_join(
        response_facts(tables), cat, [ORG, "survey_id"],
        broadcast=tables.broadcastable("surveys"), salt_by="response_id",
    )


def monthly_participation(tables: SurveyTables) -> DataFrame:
    """Organization-wide participation per month of the survey date."""
    rows = _matched(tables, ["created_at"]).withColumn("month", month_start("created_at"))
    per_survey = rows.groupBy(ORG, "month", "survey_id").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("submitted").alias("submitted")
    )
    return (
        per_survey.groupBy(ORG, "month")
        .agg(
            F.count(F.lit(1)).alias("surveys"),
            F.sum("responses").cast("long").alias("responses"),
            F.sum("submitted").cast("long").alias("submitted"),
        )
        .withColumn("participation_rate", ratio("submitted", "responses"))
    )


def run_monthly_participation(spark: SparkSession, path: str) -> DataFrame:
    return monthly_participation(read_parquet_tables(spark, path))


def question_benchmark(tables: SurveyTables) -> DataFrame:
    """Each question across all organizations that asked it."""
    rows = _matched(tables, ["question_id", "question_type_raw"]).where(F.col("question_id").isNotNull())
    per_survey = rows.groupBy("question_id", "question_type_raw", ORG, "survey_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("submitted").alias("submitted"),
        F.sum("answer").alias("answer_sum"),
    )
    out = per_survey.groupBy("question_id", "question_type_raw").agg(
        F.count_distinct(ORG).alias("organizations"),
        F.count(F.lit(1)).alias("surveys"),
        F.sum("responses").cast("long").alias("responses"),
        F.sum("submitted").cast("long").alias("submitted"),
        F.coalesce(F.sum("answer_sum"), F.lit(0)).alias("score_sum"),
    )
    return out.select(
        "question_id", F.col("question_type_raw").alias("type"), "organizations", "surveys",
        "responses", "submitted", ratio("submitted", "responses").alias("participation_rate"),
        _score("score_sum", "submitted").alias("score"),
    )


def run_question_benchmark(spark: SparkSession, path: str) -> DataFrame:
    return question_benchmark(read_parquet_tables(spark, path))


def organization_score_trend(tables: SurveyTables) -> DataFrame:
    """Report-style Scale score per organization and month of the survey date, with the
    mean of in-range submitted answers beside it."""
    rows = typed_responses(tables, SCALE).withColumn("month", F.trunc("survey_day", "month"))
    in_range = (F.col("submitted") == 1) & F.col("answer").between(1, 10)
    out = rows.groupBy(ORG, "month").agg(
        F.sum("submitted").cast("long").alias("submitted"),
        F.coalesce(F.sum("answer"), F.lit(0)).cast("long").alias("score_sum"),
        F.avg(F.when(in_range, F.col("answer"))).alias("in_range_mean"),
    )
    return out.select(
        ORG, "month", "submitted", "score_sum", ratio("score_sum", "submitted").alias("score"), "in_range_mean"
    )


def run_organization_score_trend(spark: SparkSession, path: str) -> DataFrame:
    return organization_score_trend(read_parquet_tables(spark, path))


def survey_funnel(tables: SurveyTables) -> DataFrame:
    """Invitations, submissions, answers and unusable answers per survey."""
    facts = response_facts(tables).where(F.col("survey_id").isNotNull())
    rows = lookup_join(
        facts, _survey_types(tables), [ORG, "survey_id"], "left",
        broadcast=tables.broadcastable("surveys"), salt_by="response_id",
    )
    answered = F.col("answer").isNotNull()
    submitted = F.col("submitted") == 1
    qtype = F.col("question_type_raw")
    allowed = ((qtype == F.lit(SCALE)) & F.col("answer").between(1, 10)) | (
        (qtype == F.lit(BOOLEAN)) & F.col("answer").isin(0, 1)
    )
    return rows.groupBy(ORG, "survey_id", "question_type_raw").agg(
        F.count(F.lit(1)).alias("invited"),
        F.count_if(submitted).alias("submitted"),
        F.count_if(submitted & answered).alias("answered"),
        F.count_if(submitted & ~answered).alias("submitted_blank"),
        F.count_if(~submitted & answered).alias("drafts_with_answer"),
        F.count_if(answered & ~F.coalesce(allowed, F.lit(False))).alias("out_of_range"),
    )


def run_survey_funnel(spark: SparkSession, path: str) -> DataFrame:
    return survey_funnel(read_parquet_tables(spark, path))


def boolean_answers_by_segment(tables: SurveyTables) -> DataFrame:
    """Yes/no answer counts per survey and segment."""
    rows = _segmented(tables, typed_responses(tables, BOOLEAN))
    out = rows.groupBy(ORG, "survey_id", "segment_id").agg(
        F.count_if(F.col("answer") == 0).alias("count_0"),
        F.count_if(F.col("answer") == 1).alias("count_1"),
        F.count_if(F.col("answer").isNull()).alias("count_null"),
        F.count(F.lit(1)).alias("total"),
    )
    return out.select(
        ORG, "survey_id", "segment_id", "count_0", "count_1", "count_null",
        (F.col("count_1") / F.col("total")).alias("share_1"),
    )


def run_boolean_answers_by_segment(spark: SparkSession, path: str) -> DataFrame:
    return boolean_answers_by_segment(read_parquet_tables(spark, path))


def scale_answers_by_segment(tables: SurveyTables) -> DataFrame:
    """Scale answer distribution per survey and segment, long form."""
    rows = _segmented(tables, typed_responses(tables, SCALE))
    return long_histogram(rows, [ORG, "survey_id", "segment_id"], domain=SCALE_VALUES)


def run_scale_answers_by_segment(spark: SparkSession, path: str) -> DataFrame:
    return scale_answers_by_segment(read_parquet_tables(spark, path))


def scale_answers_by_filter(tables: SurveyTables) -> DataFrame:
    """Scale answer distribution per survey and tag, long form; repeated links count."""
    facts = typed_responses(tables, SCALE).select(ORG, "response_id", "survey_id", "submitted", "answer")
    pairs = tagged_pairs(tables, facts, ["survey_id"])
    return long_histogram(
        pairs, [ORG, "survey_id", "filter_id"], domain=SCALE_VALUES, weight="copies"
    )


def run_scale_answers_by_filter(spark: SparkSession, path: str) -> DataFrame:
    return scale_answers_by_filter(read_parquet_tables(spark, path))


def participation_rollup(tables: SurveyTables) -> DataFrame:
    """Participation per survey by segment and tag, by segment, by tag and overall.

    All four levels come from one pass over the (response, tag) pairs. The pairs are
    still partitioned by response after the link join, so a window over each
    response's pairs needs no shuffle: it marks one pair per response and sums the
    response's link rows. Levels without the tag count only marked pairs, so their
    response counts are distinct without a distinct aggregate. Grouping sets then
    aggregate every level map-side and shuffle once, instead of running the large
    link join once per level.
    """
    per_response = Window.partitionBy(ORG, "response_id")
    pairs = cell_pairs(tables).select(
        ORG, "survey_id", "segment_id", "filter_id", "submitted", "copies",
        (F.col("filter_id") == F.min("filter_id").over(per_response)).alias("first_tag"),
        F.sum("copies").over(per_response).alias("links"),
    )
    rolled = pairs.groupingSets(
        [[ORG, "survey_id", "segment_id", "filter_id"], [ORG, "survey_id", "segment_id"],
         [ORG, "survey_id", "filter_id"], [ORG, "survey_id"]],
        ORG, "survey_id", "segment_id", "filter_id",
    ).agg(
        F.grouping("segment_id").alias("without_segment"),
        F.grouping("filter_id").alias("without_tag"),
        F.count(F.lit(1)).alias("pair_rows"),
        F.sum(F.col("submitted") * F.col("copies")).alias("pair_submitted"),
        F.count_if("first_tag").alias("response_rows"),
        F.sum(F.when(F.col("first_tag"), F.col("submitted") * F.col("links"))).alias("response_submitted"),
    )
    with_tag = F.col("without_tag") == 0
    with_segment = F.col("without_segment") == 0
    out = rolled.select(
        ORG, "survey_id",
        F.when(with_segment & with_tag, F.lit("segment_filter"))
        .when(with_segment, F.lit("segment"))
        .when(with_tag, F.lit("filter"))
        .otherwise(F.lit("survey")).alias("level"),
        "segment_id", "filter_id",
        F.when(with_tag, F.col("pair_rows")).otherwise(F.col("response_rows")).alias("responses"),
        F.when(with_tag, F.col("pair_submitted")).otherwise(F.col("response_submitted")).cast("long").alias("submitted"),
    )
    return out.withColumn("participation_rate", ratio("submitted", "responses"))


def run_participation_rollup(spark: SparkSession, path: str) -> DataFrame:
    return participation_rollup(read_parquet_tables(spark, path))


def weakest_label_pairs(tables: SurveyTables, k: int = 5, min_scored_cells: int = 3) -> DataFrame:
    """Per organization, the k label pairs with the lowest finite report score among
    pairs with at least ``min_scored_cells`` scored cells.

    The rank filter lets Spark keep only the k best rows per organization in each task
    before the shuffle (window group limit).
    """
    pairs = label_pair_scores(tables).where(
        (F.col("scored_cells") >= min_scored_cells)
        & F.col("mean_score").isNotNull()
        & ~F.isnan("mean_score")
        & (F.abs("mean_score") != F.lit(float("inf")))
    )
    order = Window.partitionBy(ORG).orderBy("mean_score", "segment_label", "filter_label")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        ORG, F.col("rank").cast("int").alias("rank"), "segment_label", "filter_label", "scored_cells", "mean_score"
    )


def run_weakest_label_pairs(spark: SparkSession, path: str) -> DataFrame:
    return weakest_label_pairs(read_parquet_tables(spark, path))


def yes_share_trend(tables: SurveyTables) -> DataFrame:
    """Share of yes answers per organization and month across its yes/no surveys."""
    rows = typed_responses(tables, BOOLEAN).withColumn("month", F.trunc("survey_day", "month"))
    out = rows.groupBy(ORG, "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("answer") == 1).alias("yes"),
        F.count_if(F.col("answer") == 0).alias("no"),
    )
    return out.select(
        ORG, "month", "rows", "yes", "no",
        ratio("yes", "rows").alias("yes_share"),
        ratio("yes", F.col("yes") + F.col("no")).alias("yes_share_of_answered"),
    )


def run_yes_share_trend(spark: SparkSession, path: str) -> DataFrame:
    return yes_share_trend(read_parquet_tables(spark, path))


def segment_report_for_period(
    tables: SurveyTables, start: date = date(2020, 1, 1), end: date = date(2020, 7, 1)
) -> DataFrame:
    """The segment report over surveys asked on days in [start, end)."""
    day = survey_day("created_at")
    in_range = tables.surveys.where((day >= F.lit(start)) & (day < F.lit(end))).select(
        ORG, F.col("id").alias("survey_id")
    )
    return segment_report(tables, surveys=in_range).select(REPORT_COLUMNS)


def run_segment_report_for_period(spark: SparkSession, path: str) -> DataFrame:
    return segment_report_for_period(read_parquet_tables(spark, path))


def point_in_time_participation(
    tables: SurveyTables, as_of: datetime = datetime(2020, 6, 30, 17, 0, 0)
) -> DataFrame:
    """Participation per survey as it stood at ``as_of``: responses issued by then,
    submissions made by then."""
    cutoff = wall_clock(as_of)
    rows = tables.responses.where(F.col("survey_id").isNotNull() & (F.col("created_at") <= cutoff))
    submitted = F.col("submitted_at").isNotNull() & (F.col("submitted_at") <= cutoff)
    return (
        rows.groupBy(ORG, "survey_id")
        .agg(F.count(F.lit(1)).alias("responses"), F.count_if(submitted).alias("submitted"))
        .withColumn("org_participation_rate", ratio("submitted", "responses"))
    )


def run_point_in_time_participation(spark: SparkSession, path: str) -> DataFrame:
    return point_in_time_participation(read_parquet_tables(spark, path))


def segment_score_by_survey(tables: SurveyTables) -> DataFrame:
    """Report-style Scale score per survey and segment label, ignoring tags.

    Aggregated by segment id first, then labels are attached and ids sharing a label
    merged, so label strings only travel with already-aggregated rows.
    """
    rows = _segmented(tables, typed_responses(tables, SCALE), labelled_only=True)
    per_segment = rows.groupBy(ORG, "survey_id", "segment_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("submitted").alias("submitted"),
        F.sum("answer").alias("score_sum"),
    )
    labelled = lookup_join(per_segment, segment_labels(tables), [ORG, "segment_id"], broadcast=tables.broadcastable("segments"))
    out = labelled.groupBy(ORG, "survey_id", "segment_label").agg(
        F.sum("responses").cast("long").alias("responses"),
        F.sum("submitted").cast("long").alias("submitted"),
        F.coalesce(F.sum("score_sum"), F.lit(0)).cast("long").alias("score_sum"),
    )
    return out.withColumn("score", ratio("score_sum", "submitted"))


def run_segment_score_by_survey(spark: SparkSession, path: str) -> DataFrame:
    return segment_score_by_survey(read_parquet_tables(spark, path))


def question_answer_distribution(tables: SurveyTables) -> DataFrame:
    """Distribution of answers to each Scale question across all organizations."""
    rows = typed_responses(tables, SCALE).where(F.col("question_id").isNotNull())
    per_org = rows.groupBy("question_id", "answer", ORG).agg(F.count(F.lit(1)).alias("n"))
    per_value = per_org.groupBy("question_id", "answer").agg(
        F.sum("n").cast("long").alias("responses"), F.count(F.lit(1)).alias("organizations")
    )
    total = F.sum("responses").over(Window.partitionBy("question_id"))
    out = per_value.withColumn("share", F.col("responses") / total)
    return out.where(F.col("answer").isNull() | F.col("answer").isin(list(SCALE_VALUES))).select(
        "question_id", "answer", "responses", "share", "organizations"
    )


def run_question_answer_distribution(spark: SparkSession, path: str) -> DataFrame:
    return question_answer_distribution(read_parquet_tables(spark, path))


def survey_change_over_time(tables: SurveyTables) -> DataFrame:
    """Per organization and question, each asking's participation and score beside the
    previous asking's."""
    rows = _matched(tables, ["question_id", "question_type_raw", "created_at"]).where(
        F.col("question_id").isNotNull()
    )
    per_survey = rows.groupBy(ORG, "question_id", "survey_id", "created_at", "question_type_raw").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("submitted").alias("submitted"),
        F.coalesce(F.sum("answer"), F.lit(0)).alias("score_sum"),
    )
    per_survey = per_survey.select(
        ORG, "question_id", "survey_id", "created_at",
        ratio("submitted", "responses").alias("participation_rate"),
        _score("score_sum", "submitted").alias("score"),
    )
    order = Window.partitionBy(ORG, "question_id").orderBy("created_at", "survey_id")
    out = (
        per_survey.withColumn("previous_survey_id", F.lag("survey_id").over(order))
        .withColumn("previous_participation_rate", F.lag("participation_rate").over(order))
        .withColumn("previous_score", F.lag("score").over(order))
    )
    return out.withColumn(
        "participation_change", F.col("participation_rate") - F.col("previous_participation_rate")
    )


def run_survey_change_over_time(spark: SparkSession, path: str) -> DataFrame:
    return survey_change_over_time(read_parquet_tables(spark, path))


def organization_summary(tables: SurveyTables) -> DataFrame:
    """One line per organization: surveys, segments, tags, responses, participation,
    tagged responses and the first and last survey time."""
    zero = F.lit(0).cast("long")
    no_ts = F.lit(None).cast("timestamp_ntz")
    cols = ["surveys", "segments", "filters", "responses", "submitted", "tagged_responses"]

    def part(df, values: dict, first=no_ts, last=no_ts):
        return df.select(
            ORG, *[values.get(c, zero).alias(c) for c in cols],
            first.alias("first_survey_at"), last.alias("last_survey_at"),
        )

    surveys = tables.surveys.groupBy(ORG).agg(
        F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    segments = tables.segments.groupBy(ORG).agg(F.count(F.lit(1)).alias("n"))
    filters = tables.filters.groupBy(ORG).agg(F.count(F.lit(1)).alias("n"))
    responses = response_facts(tables).groupBy(ORG).agg(
        F.count(F.lit(1)).alias("n"), F.sum("submitted").cast("long").alias("s")
    )
    # One row per tagged response; the link join already partitioned rows by response.
    tagged = usable_links(tables).groupBy(ORG, "response_id").agg(F.count(F.lit(1)).alias("k"))
    tagged = tagged.groupBy(ORG).agg(F.count(F.lit(1)).alias("n"))
    parts = (
        part(surveys, {"surveys": F.col("n")}, F.col("first"), F.col("last"))
        .unionByName(part(segments, {"segments": F.col("n")}))
        .unionByName(part(filters, {"filters": F.col("n")}))
        .unionByName(part(responses, {"responses": F.col("n"), "submitted": F.col("s")}))
        .unionByName(part(tagged, {"tagged_responses": F.col("n")}))
    )
    out = parts.groupBy(ORG).agg(
        *[F.sum(c).cast("long").alias(c) for c in cols],
        F.min("first_survey_at").alias("first_survey_at"),
        F.max("last_survey_at").alias("last_survey_at"),
    )
    return out.select(
        ORG, "surveys", "segments", "filters", "responses", "submitted",
        F.when(F.col("responses") > 0, ratio("submitted", "responses")).alias("participation_rate"),
        "tagged_responses", "first_survey_at", "last_survey_at",
    )


def run_organization_summary(spark: SparkSession, path: str) -> DataFrame:
    return organization_summary(read_parquet_tables(spark, path))


def tags_per_response(tables: SurveyTables) -> DataFrame:
    """How many usable tag links responses carry, per organization.

    One left join of responses to their links (both shuffled once on the response
    id), counted per response on that partitioning, then a small aggregate.
    """
    links = response_links(tables).select("response_id", F.col(ORG).alias("_link_org"))
    facts = response_facts(tables).select("response_id", ORG, "submitted")
    joined = facts.join(
        links,
        (facts["response_id"] == links["response_id"]) & (facts[ORG] == links["_link_org"]),
        "left",
    ).drop(links["response_id"])
    per_response = joined.groupBy("response_id", ORG, "submitted").agg(
        F.count("_link_org").alias("links")
    )
    return per_response.groupBy(ORG, "links").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("submitted").cast("long").alias("submitted")
    )


def run_tags_per_response(spark: SparkSession, path: str) -> DataFrame:
    return tags_per_response(read_parquet_tables(spark, path))


def same_day_surveys(tables: SurveyTables) -> DataFrame:
    """Organizations that asked several surveys on one day, with the survey ids.

    A group holds one organization's surveys of one day, so collecting its ids is
    bounded by how many surveys anyone sends in a day.
    """
    rows = tables.surveys.select(ORG, survey_day("created_at").alias("survey_day"), "id")
    return (
        rows.groupBy(ORG, "survey_day")
        .agg(F.count(F.lit(1)).alias("surveys"), F.array_sort(F.collect_list("id")).alias("survey_ids"))
        .where(F.col("surveys") >= 2)
    )


def run_same_day_surveys(spark: SparkSession, path: str) -> DataFrame:
    return same_day_surveys(read_parquet_tables(spark, path))



def submission_latency(tables: SurveyTables, late_days: int = 20) -> DataFrame:
    """How long responses take to be submitted, per survey: submissions, mean hours
    from the response being issued to its submission, the share submitted within a
    day, the share arriving more than ``late_days`` days late (these change reports
    weeks after a survey), and submissions stamped before the response was issued.
    All exact sums and counts, combined map-side."""
    rows = tables.responses.where(F.col("survey_id").isNotNull() & F.col("submitted_at").isNotNull())
    # Wall-clock difference, independent of the session time zone.
    hours = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("submitted_at")) / F.lit(3_600_000_000.0)
    out = rows.groupBy(ORG, "survey_id").agg(
        F.count(F.lit(1)).alias("submitted"),
        F.avg(hours).alias("mean_hours_to_submit"),
        F.count_if(hours <= 24).alias("_day"),
        F.count_if(hours > late_days * 24).alias("_late"),
        F.count_if(hours < 0).alias("submitted_before_issue"),
    )
    return out.select(
        ORG, "survey_id", "submitted", "mean_hours_to_submit",
        (F.col("_day") / F.col("submitted")).alias("share_within_day"),
        (F.col("_late") / F.col("submitted")).alias("share_late"),
        "submitted_before_issue",
    )


def run_submission_latency(spark: SparkSession, path: str) -> DataFrame:
    return submission_latency(read_parquet_tables(spark, path))



def report_coverage(tables: SurveyTables) -> DataFrame:
    """Why responses are missing from the segment report, per survey: all responses,
    whether the survey can appear at all (prompt, type and day known), responses with
    a labelled segment of their organization, responses with a usable labelled tag,
    responses that reach at least one report cell, and that share.

    Tagged responses are found by collapsing the link join to one row per response;
    the left join to the responses reuses that partitioning.
    """
    catalog = survey_catalog(tables)
    facts = response_facts(tables).where(F.col("survey_id").isNotNull())
    reportable = reportable_surveys(catalog).withColumn("_rep", F.lit(True))
    facts = lookup_join(facts, reportable, [ORG, "survey_id"], "left",
                        broadcast=tables.broadcastable("surveys"), salt_by="response_id")
    segments = tables.segments.where(F.col("label").isNotNull()).select(
        F.col("id").alias("segment_id"), ORG, F.lit(True).alias("_seg")
    )
    facts = lookup_join(facts, segments, [ORG, "segment_id"], "left",
                        broadcast=tables.broadcastable("segments"), salt_by="response_id")
    tagged = response_links(tables, require_label=True).select("response_id", ORG).distinct()
    facts = facts.join(tagged.withColumn("_tag", F.lit(True)), ["response_id", ORG], "left")
    rep, seg, tag = (F.coalesce(F.col(c), F.lit(False)) for c in ("_rep", "_seg", "_tag"))
    out = facts.groupBy(ORG, "survey_id").agg(
        F.bool_or(rep).alias("survey_reportable"),
        F.count(F.lit(1)).alias("responses"),
        F.count_if(seg).alias("segmented"),
        F.count_if(tag).alias("tagged"),
        F.count_if(rep & seg & tag).alias("in_report"),
    )
    return out.withColumn("covered_share", ratio("in_report", "responses"))


def run_report_coverage(spark: SparkSession, path: str) -> DataFrame:
    return report_coverage(read_parquet_tables(spark, path))


def label_pair_trend(tables: SurveyTables) -> DataFrame:
    """Per organization, label pair and month of the survey date: the report's Scale
    cells of that month, how many had submissions, and their mean cell score (signed
    Infinity rules as in the report), to see whether a weak pair improves."""
    cells = labelled_cells(tables, "inf", survey_info=True).where(F.col("question_type_raw") == F.lit(SCALE))
    cells = cells.withColumn("month", F.trunc("survey_day", "month"))
    return cells.groupBy(ORG, "segment_label", "filter_label", "month").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("submitted") > 0).alias("scored_cells"),
        F.avg("cell_score").alias("mean_score"),
    )


def run_label_pair_trend(spark: SparkSession, path: str) -> DataFrame:
    return label_pair_trend(read_parquet_tables(spark, path))


def survey_reminder_targets(tables: SurveyTables) -> DataFrame:
    """Per survey, the segments and tags whose participation lags the survey's, with
    how many of their responses are still unsubmitted, to aim reminders.

    Only responses naming a survey of their own organization count. The survey's rate
    covers all of them; a segment row covers responses whose segment belongs to the
    organization, a tag row the distinct responses carrying a usable tag (a repeated
    link counts once: reminders go to people). A group lags when its rate is below the
    survey's, compared exactly as cross products of counts.

    Segment counts are combined map-side per (survey, segment id), null and foreign
    segments included, so they also add up to the survey's totals: a window over each
    survey's group rows yields them without aggregating the responses again. Labels
    are attached last, through one lookup over both kinds of group.
    """
    surveys = tables.surveys.select(F.col("id").alias("survey_id"), ORG)
    facts = lookup_join(
        response_facts(tables), surveys, [ORG, "survey_id"], "left_semi",
        broadcast=tables.broadcastable("surveys"), salt_by="response_id",
    )

    def counts(df, kind, key):
        return df.groupBy(ORG, "survey_id", key).agg(
            F.count(F.lit(1)).alias("responses"),
            F.sum("submitted").cast("long").alias("submitted"),
        ).select(ORG, "survey_id", F.lit(kind).alias("kind"), F.col(key).alias("group_id"), "responses", "submitted")

    groups = counts(facts, "segment", "segment_id").unionByName(
        counts(tagged_pairs(tables, facts, ["survey_id"]), "filter", "filter_id")
    )
    per_survey = Window.partitionBy(ORG, "survey_id")
    is_segment = F.col("kind") == F.lit("segment")
    groups = groups.select(
        "*",
        F.sum(F.when(is_segment, F.col("responses"))).over(per_survey).alias("survey_responses"),
        F.sum(F.when(is_segment, F.col("submitted"))).over(per_survey).alias("survey_submitted"),
    )
    lags = F.col("submitted") * F.col("survey_responses") < F.col("survey_submitted") * F.col("responses")
    labels = segment_labels(tables).select(
        F.lit("segment").alias("kind"), ORG, F.col("segment_id").alias("group_id"), F.col("segment_label").alias("label"),
    ).unionByName(filter_labels(tables).select(
        F.lit("filter").alias("kind"), ORG, F.col("filter_id").alias("group_id"), F.col("filter_label").alias("label"),
    ))
    out = lookup_join(
        groups.where(lags), labels, ["kind", ORG, "group_id"],
        broadcast=tables.broadcastable("segments") and tables.broadcastable("filters"),
    )
    rate = ratio("submitted", "responses")
    survey_rate = ratio("survey_submitted", "survey_responses")
    return out.select(
        ORG, "survey_id", "kind", "group_id", "label", "responses", "submitted",
        (F.col("responses") - F.col("submitted")).alias("pending"),
        rate.alias("participation_rate"),
        survey_rate.alias("survey_participation_rate"),
        (survey_rate - rate).alias("rate_gap"),
    )


def run_survey_reminder_targets(spark: SparkSession, path: str) -> DataFrame:
    return survey_reminder_targets(read_parquet_tables(spark, path))


def segment_participation_trend(tables: SurveyTables) -> DataFrame:
    """Per organization, segment label and month of the survey date: surveys asked,
    responses, submissions and participation rate, to see which departments disengage.

    Responses must name a survey and a labelled segment of their own organization;
    segment ids sharing a label count together (labels as stored). Counts are combined
    map-side per (survey, segment id), so only ids cross the large shuffle; labels
    attach to that aggregate, which is summed per survey and label and then per month.
    """
    rows = _matched(tables, ["created_at"]).where(F.col("segment_id").isNotNull())
    # The month is the survey's, so keying on it does not split any group.
    per_segment = rows.groupBy(ORG, "survey_id", month_start("created_at").alias("month"), "segment_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("submitted").alias("submitted"),
    )
    labels = segment_labels(tables).where(F.col("segment_label").isNotNull())
    labelled = lookup_join(per_segment, labels, [ORG, "segment_id"], broadcast=tables.broadcastable("segments"))
    per_survey = labelled.groupBy(ORG, "segment_label", "survey_id", "month").agg(
        F.sum("responses").alias("responses"),
        F.sum("submitted").alias("submitted"),
    )
    return (
        per_survey.groupBy(ORG, "segment_label", "month")
        .agg(
            F.count(F.lit(1)).alias("surveys"),
            F.sum("responses").cast("long").alias("responses"),
            F.sum("submitted").cast("long").alias("submitted"),
        )
        .withColumn("participation_rate", ratio("submitted", "responses"))
    )


def run_segment_participation_trend(spark: SparkSession, path: str) -> DataFrame:
    return segment_participation_trend(read_parquet_tables(spark, path))


def segment_score_trend(tables: SurveyTables) -> DataFrame:
    """Per organization, segment label and month of the survey date: the report-style
    Scale score (answer sum over submissions, drafts' answers included) across the
    month's Scale surveys, to read beside the participation trend.

    Responses must name a Scale survey and a labelled segment of their own
    organization; segment ids sharing a label count together. Sums combine map-side
    per (survey, segment id) before labels are attached.
    """
    rows = _segmented(tables, typed_responses(tables, SCALE), labelled_only=True)
    # The month is the survey's, so keying on it does not split any group.
    per_segment = rows.groupBy(ORG, "survey_id", F.trunc("survey_day", "month").alias("month"), "segment_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("submitted").alias("submitted"),
        F.sum("answer").alias("score_sum"),
    )
    labelled = lookup_join(per_segment, segment_labels(tables), [ORG, "segment_id"], broadcast=tables.broadcastable("segments"))
    per_survey = labelled.groupBy(ORG, "segment_label", "survey_id", "month").agg(
        F.sum("responses").alias("responses"),
        F.sum("submitted").alias("submitted"),
        F.sum("score_sum").alias("score_sum"),
    )
    out = per_survey.groupBy(ORG, "segment_label", "month").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.sum("responses").cast("long").alias("responses"),
        F.sum("submitted").cast("long").alias("submitted"),
        F.coalesce(F.sum("score_sum"), F.lit(0)).cast("long").alias("score_sum"),
    )
    return out.withColumn("score", ratio("score_sum", "submitted"))


def run_segment_score_trend(spark: SparkSession, path: str) -> DataFrame:
    return segment_score_trend(read_parquet_tables(spark, path))


# Reference SQL (DuckDB, over views named like the tables) for the tests.

_MATCHED_SQL = """
matched AS (
  SELECT r.id, r.organization_id, r.survey_id, r.segment_id, r.question_response_integer AS a,
         CASE WHEN r.submitted_at IS NOT NULL THEN 1 ELSE 0 END AS sub,
         s.created_at, q.id AS question_id, q.type AS qtype
  FROM responses r
  JOIN surveys s ON s.id = r.survey_id AND s.organization_id = r.organization_id
  LEFT JOIN survey_templates t ON t.id = s.survey_template_id
  LEFT JOIN questions q ON q.id = t.question_id
)"""

_TYPES_SQL = """
types AS (
  SELECT s.id AS survey_id, s.organization_id, q.type AS qtype
  FROM surveys s LEFT JOIN survey_templates t ON t.id = s.survey_template_id
  LEFT JOIN questions q ON q.id = t.question_id
)"""

_LINKS_SQL = """
links AS (
  SELECT f.source_id AS response_id, f.filter_id, fl.organization_id
  FROM filterships f JOIN filters fl ON fl.id = f.filter_id
  WHERE f.source_type = 'Response'
)"""

SEGMENT_PARTICIPATION_SQL = f"""
WITH {_TYPES_SQL}
SELECT r.organization_id, r.survey_id, r.segment_id, any_value(sg.label) AS segment_label,
       CAST(COUNT(DISTINCT r.id) AS BIGINT) AS responses,
       CAST(COUNT(r.submitted_at) AS BIGINT) AS submitted,
       COUNT(r.submitted_at)::DOUBLE / COUNT(DISTINCT r.id) AS participation_rate,
       CASE WHEN any_value(ty.qtype) = 'Question::ScaleQuestion' AND COUNT(r.submitted_at) > 0
            THEN COALESCE(SUM(r.question_response_integer), 0)::DOUBLE / COUNT(r.submitted_at) END AS score
FROM responses r
JOIN segments sg ON sg.id = r.segment_id AND sg.organization_id = r.organization_id
LEFT JOIN types ty ON ty.survey_id = r.survey_id AND ty.organization_id = r.organization_id
GROUP BY r.organization_id, r.survey_id, r.segment_id
"""

FILTER_PARTICIPATION_SQL = f"""
WITH {_TYPES_SQL}, {_LINKS_SQL},
j AS MATERIALIZED (
  SELECT r.organization_id, r.survey_id, l.filter_id, r.id, r.submitted_at, r.question_response_integer AS a
  FROM responses r JOIN links l ON l.response_id = r.id AND l.organization_id = r.organization_id
  WHERE r.survey_id IS NOT NULL
)
SELECT j.organization_id, j.survey_id, j.filter_id, any_value(fl.label) AS filter_label,
       CAST(COUNT(DISTINCT j.id) AS BIGINT) AS responses,
       CAST(COUNT(j.submitted_at) AS BIGINT) AS submitted,
       COUNT(j.submitted_at)::DOUBLE / COUNT(DISTINCT j.id) AS participation_rate,
       CASE WHEN any_value(ty.qtype) = 'Question::ScaleQuestion' AND COUNT(j.submitted_at) > 0
            THEN COALESCE(SUM(j.a), 0)::DOUBLE / COUNT(j.submitted_at) END AS score
FROM j JOIN filters fl ON fl.id = j.filter_id
LEFT JOIN types ty ON ty.survey_id = j.survey_id AND ty.organization_id = j.organization_id
GROUP BY j.organization_id, j.survey_id, j.filter_id
"""

MONTHLY_PARTICIPATION_SQL = f"""
WITH {_MATCHED_SQL}
SELECT organization_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
       CAST(COUNT(DISTINCT survey_id) AS BIGINT) AS surveys,
       CAST(COUNT(DISTINCT id) AS BIGINT) AS responses, CAST(SUM(sub) AS BIGINT) AS submitted,
       SUM(sub)::DOUBLE / COUNT(DISTINCT id) AS participation_rate
FROM matched GROUP BY 1, 2
"""

QUESTION_BENCHMARK_SQL = f"""
WITH {_MATCHED_SQL}
SELECT question_id, any_value(qtype) AS type,
       CAST(COUNT(DISTINCT organization_id) AS BIGINT) AS organizations,
       CAST(COUNT(DISTINCT survey_id) AS BIGINT) AS surveys,
       CAST(COUNT(DISTINCT id) AS BIGINT) AS responses, CAST(SUM(sub) AS BIGINT) AS submitted,
       SUM(sub)::DOUBLE / COUNT(DISTINCT id) AS participation_rate,
       CASE WHEN any_value(qtype) = 'Question::ScaleQuestion' AND SUM(sub) > 0
            THEN COALESCE(SUM(a), 0)::DOUBLE / SUM(sub) END AS score
FROM matched WHERE question_id IS NOT NULL GROUP BY question_id
"""

ORGANIZATION_SCORE_TREND_SQL = f"""
WITH {_MATCHED_SQL}
SELECT organization_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
       CAST(SUM(sub) AS BIGINT) AS submitted, CAST(COALESCE(SUM(a), 0) AS BIGINT) AS score_sum,
       CASE WHEN SUM(sub) > 0 THEN COALESCE(SUM(a), 0)::DOUBLE / SUM(sub) END AS score,
       AVG(a) FILTER (WHERE sub = 1 AND a BETWEEN 1 AND 10) AS in_range_mean
FROM matched WHERE qtype = 'Question::ScaleQuestion' GROUP BY 1, 2
"""

SURVEY_FUNNEL_SQL = f"""
WITH {_TYPES_SQL}
SELECT r.organization_id, r.survey_id, any_value(ty.qtype) AS question_type_raw,
       CAST(COUNT(*) AS BIGINT) AS invited,
       CAST(COUNT(r.submitted_at) AS BIGINT) AS submitted,
       CAST(COUNT(*) FILTER (WHERE r.submitted_at IS NOT NULL AND r.question_response_integer IS NOT NULL) AS BIGINT) AS answered,
       CAST(COUNT(*) FILTER (WHERE r.submitted_at IS NOT NULL AND r.question_response_integer IS NULL) AS BIGINT) AS submitted_blank,
       CAST(COUNT(*) FILTER (WHERE r.submitted_at IS NULL AND r.question_response_integer IS NOT NULL) AS BIGINT) AS drafts_with_answer,
       CAST(COUNT(*) FILTER (WHERE r.question_response_integer IS NOT NULL AND NOT (
              (ty.qtype IS NOT DISTINCT FROM 'Question::ScaleQuestion' AND r.question_response_integer BETWEEN 1 AND 10)
           OR (ty.qtype IS NOT DISTINCT FROM 'Question::BooleanQuestion' AND r.question_response_integer IN (0, 1))))
            AS BIGINT) AS out_of_range
FROM responses r
LEFT JOIN types ty ON ty.survey_id = r.survey_id AND ty.organization_id = r.organization_id
WHERE r.survey_id IS NOT NULL
GROUP BY r.organization_id, r.survey_id
"""

BOOLEAN_ANSWERS_BY_SEGMENT_SQL = f"""
WITH {_MATCHED_SQL}
SELECT m.organization_id, m.survey_id, m.segment_id,
       CAST(COUNT(*) FILTER (WHERE a = 0) AS BIGINT) AS count_0,
       CAST(COUNT(*) FILTER (WHERE a = 1) AS BIGINT) AS count_1,
       CAST(COUNT(*) FILTER (WHERE a IS NULL) AS BIGINT) AS count_null,
       COUNT(*) FILTER (WHERE a = 1)::DOUBLE / COUNT(*) AS share_1
FROM matched m JOIN segments sg ON sg.id = m.segment_id AND sg.organization_id = m.organization_id
WHERE m.qtype = 'Question::BooleanQuestion'
GROUP BY 1, 2, 3
"""

SCALE_ANSWERS_BY_SEGMENT_SQL = f"""
WITH {_MATCHED_SQL},
c AS (
  SELECT m.organization_id, m.survey_id, m.segment_id, m.a AS answer, COUNT(*) AS n
  FROM matched m JOIN segments sg ON sg.id = m.segment_id AND sg.organization_id = m.organization_id
  WHERE m.qtype = 'Question::ScaleQuestion' GROUP BY 1, 2, 3, 4
),
s AS (SELECT *, SUM(n) OVER (PARTITION BY organization_id, survey_id, segment_id) AS tot FROM c)
SELECT organization_id, survey_id, segment_id, answer, CAST(n AS BIGINT) AS responses, n::DOUBLE / tot AS share
FROM s WHERE answer IS NULL OR answer BETWEEN 1 AND 10
"""

SCALE_ANSWERS_BY_FILTER_SQL = f"""
WITH {_MATCHED_SQL}, {_LINKS_SQL},
c AS (
  SELECT m.organization_id, m.survey_id, l.filter_id, m.a AS answer, COUNT(*) AS n
  FROM matched m JOIN links l ON l.response_id = m.id AND l.organization_id = m.organization_id
  WHERE m.qtype = 'Question::ScaleQuestion' GROUP BY 1, 2, 3, 4
),
s AS (SELECT *, SUM(n) OVER (PARTITION BY organization_id, survey_id, filter_id) AS tot FROM c)
SELECT organization_id, survey_id, filter_id, answer, CAST(n AS BIGINT) AS responses, n::DOUBLE / tot AS share
FROM s WHERE answer IS NULL OR answer BETWEEN 1 AND 10
"""

YES_SHARE_TREND_SQL = f"""
WITH {_MATCHED_SQL}
SELECT organization_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE a = 1) AS BIGINT) AS yes,
       CAST(COUNT(*) FILTER (WHERE a = 0) AS BIGINT) AS no,
       COUNT(*) FILTER (WHERE a = 1)::DOUBLE / COUNT(*) AS yes_share,
       CASE WHEN COUNT(*) FILTER (WHERE a IN (0, 1)) > 0
            THEN COUNT(*) FILTER (WHERE a = 1)::DOUBLE / COUNT(*) FILTER (WHERE a IN (0, 1)) END
         AS yes_share_of_answered
FROM matched WHERE qtype = 'Question::BooleanQuestion' GROUP BY 1, 2
"""

POINT_IN_TIME_PARTICIPATION_SQL = """
SELECT organization_id, survey_id, CAST(COUNT(DISTINCT id) AS BIGINT) AS responses,
       CAST(COUNT(*) FILTER (WHERE submitted_at <= TIMESTAMP '2020-06-30 17:00:00') AS BIGINT) AS submitted,
       COUNT(*) FILTER (WHERE submitted_at <= TIMESTAMP '2020-06-30 17:00:00')::DOUBLE / COUNT(DISTINCT id)
         AS org_participation_rate
FROM responses
WHERE survey_id IS NOT NULL AND created_at <= TIMESTAMP '2020-06-30 17:00:00'
GROUP BY 1, 2
"""

SEGMENT_SCORE_BY_SURVEY_SQL = f"""
WITH {_MATCHED_SQL}
SELECT m.organization_id, m.survey_id, sg.label AS segment_label,
       CAST(COUNT(DISTINCT m.id) AS BIGINT) AS responses, CAST(SUM(m.sub) AS BIGINT) AS submitted,
       CAST(COALESCE(SUM(m.a), 0) AS BIGINT) AS score_sum,
       CASE WHEN SUM(m.sub) > 0 THEN COALESCE(SUM(m.a), 0)::DOUBLE / SUM(m.sub) END AS score
FROM matched m JOIN segments sg ON sg.id = m.segment_id AND sg.organization_id = m.organization_id
WHERE m.qtype = 'Question::ScaleQuestion' AND sg.label IS NOT NULL
GROUP BY 1, 2, 3
"""

QUESTION_ANSWER_DISTRIBUTION_SQL = f"""
WITH {_MATCHED_SQL},
c AS (
  SELECT question_id, a AS answer, COUNT(*) AS n, COUNT(DISTINCT organization_id) AS orgs
  FROM matched WHERE qtype = 'Question::ScaleQuestion' AND question_id IS NOT NULL GROUP BY 1, 2
),
s AS (SELECT *, SUM(n) OVER (PARTITION BY question_id) AS tot FROM c)
SELECT question_id, answer, CAST(n AS BIGINT) AS responses, n::DOUBLE / tot AS share,
       CAST(orgs AS BIGINT) AS organizations
FROM s WHERE answer IS NULL OR answer BETWEEN 1 AND 10
"""

SURVEY_CHANGE_OVER_TIME_SQL = f"""
WITH {_MATCHED_SQL},
p AS (
  SELECT organization_id, question_id, survey_id, any_value(created_at) AS created_at,
         SUM(sub)::DOUBLE / COUNT(DISTINCT id) AS participation_rate,
         CASE WHEN any_value(qtype) = 'Question::ScaleQuestion' AND SUM(sub) > 0
              THEN COALESCE(SUM(a), 0)::DOUBLE / SUM(sub) END AS score
  FROM matched WHERE question_id IS NOT NULL GROUP BY 1, 2, 3
),
w AS (
  SELECT *,
    LAG(survey_id) OVER o AS previous_survey_id,
    LAG(participation_rate) OVER o AS previous_participation_rate,
    LAG(score) OVER o AS previous_score
  FROM p WINDOW o AS (PARTITION BY organization_id, question_id ORDER BY created_at, survey_id)
)
SELECT organization_id, question_id, survey_id, created_at, participation_rate, score,
       previous_survey_id, previous_participation_rate, previous_score,
       participation_rate - previous_participation_rate AS participation_change
FROM w
"""

ORGANIZATION_SUMMARY_SQL = f"""
WITH {_LINKS_SQL},
orgs AS (
  SELECT organization_id FROM surveys UNION SELECT organization_id FROM segments
  UNION SELECT organization_id FROM filters UNION SELECT organization_id FROM responses
),
sv AS (SELECT organization_id, COUNT(*) n, MIN(created_at) f, MAX(created_at) l FROM surveys GROUP BY 1),
sg AS (SELECT organization_id, COUNT(*) n FROM segments GROUP BY 1),
fl AS (SELECT organization_id, COUNT(*) n FROM filters GROUP BY 1),
rs AS (SELECT organization_id, COUNT(*) n, COUNT(submitted_at) s FROM responses GROUP BY 1),
tg AS (
  SELECT r.organization_id, COUNT(DISTINCT r.id) n
  FROM responses r JOIN links l ON l.response_id = r.id AND l.organization_id = r.organization_id
  GROUP BY 1
)
SELECT o.organization_id, CAST(COALESCE(sv.n, 0) AS BIGINT) AS surveys,
       CAST(COALESCE(sg.n, 0) AS BIGINT) AS segments, CAST(COALESCE(fl.n, 0) AS BIGINT) AS filters,
       CAST(COALESCE(rs.n, 0) AS BIGINT) AS responses, CAST(COALESCE(rs.s, 0) AS BIGINT) AS submitted,
       CASE WHEN rs.n > 0 THEN rs.s::DOUBLE / rs.n END AS participation_rate,
       CAST(COALESCE(tg.n, 0) AS BIGINT) AS tagged_responses,
       sv.f AS first_survey_at, sv.l AS last_survey_at
FROM orgs o
LEFT JOIN sv ON sv.organization_id IS NOT DISTINCT FROM o.organization_id
LEFT JOIN sg ON sg.organization_id IS NOT DISTINCT FROM o.organization_id
LEFT JOIN fl ON fl.organization_id IS NOT DISTINCT FROM o.organization_id
LEFT JOIN rs ON rs.organization_id IS NOT DISTINCT FROM o.organization_id
LEFT JOIN tg ON tg.organization_id IS NOT DISTINCT FROM o.organization_id
"""

TAGS_PER_RESPONSE_SQL = f"""
WITH {_LINKS_SQL},
per AS (
  SELECT r.id, r.organization_id, r.submitted_at, COUNT(l.response_id) AS links
  FROM responses r LEFT JOIN links l ON l.response_id = r.id AND l.organization_id = r.organization_id
  GROUP BY r.id, r.organization_id, r.submitted_at
)
SELECT organization_id, CAST(links AS BIGINT) AS links, CAST(COUNT(*) AS BIGINT) AS responses,
       CAST(COUNT(submitted_at) AS BIGINT) AS submitted
FROM per GROUP BY 1, 2
"""

SAME_DAY_SURVEYS_SQL = """
SELECT organization_id, CAST(created_at AS DATE) AS survey_day, CAST(COUNT(*) AS BIGINT) AS surveys,
       list_sort(list(id)) AS survey_ids
FROM surveys GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

WEAKEST_LABEL_PAIRS_SQL_TEMPLATE = """
WITH pairs AS ({pairs}),
ok AS (
  SELECT * FROM pairs
  WHERE scored_cells >= 3 AND mean_score IS NOT NULL AND isfinite(mean_score)
),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY organization_id
                               ORDER BY mean_score, segment_label, filter_label) AS rnk
  FROM ok
)
SELECT organization_id, CAST(rnk AS INTEGER) AS rank, segment_label, filter_label, scored_cells, mean_score
FROM r WHERE rnk <= 5
"""

WEAKEST_LABEL_PAIRS_SQL = WEAKEST_LABEL_PAIRS_SQL_TEMPLATE.format(pairs=LABEL_PAIR_SCORES_SQL)

SEGMENT_REPORT_FOR_PERIOD_SQL = report_sql(
    INF_SCORE,
    "WHERE CAST(s.created_at AS DATE) >= DATE '2020-01-01'"
    " AND CAST(s.created_at AS DATE) < DATE '2020-07-01'",
)

PARTICIPATION_ROLLUP_SQL = f"""
WITH {cells_sql()}
SELECT organization_id, survey_id, 'segment_filter' AS level, segment_id, filter_id,
       CAST(COUNT(DISTINCT response_id) AS BIGINT) AS responses, CAST(SUM(submitted) AS BIGINT) AS submitted,
       SUM(submitted)::DOUBLE / COUNT(DISTINCT response_id) AS participation_rate
FROM joined GROUP BY organization_id, survey_id, segment_id, filter_id
UNION ALL
SELECT organization_id, survey_id, 'segment', segment_id, NULL,
       COUNT(DISTINCT response_id), SUM(submitted), SUM(submitted)::DOUBLE / COUNT(DISTINCT response_id)
FROM joined GROUP BY organization_id, survey_id, segment_id
UNION ALL
SELECT organization_id, survey_id, 'filter', NULL, filter_id,
       COUNT(DISTINCT response_id), SUM(submitted), SUM(submitted)::DOUBLE / COUNT(DISTINCT response_id)
FROM joined GROUP BY organization_id, survey_id, filter_id
UNION ALL
SELECT organization_id, survey_id, 'survey', NULL, NULL,
       COUNT(DISTINCT response_id), SUM(submitted), SUM(submitted)::DOUBLE / COUNT(DISTINCT response_id)
FROM joined GROUP BY organization_id, survey_id
"""

SUBMISSION_LATENCY_SQL = """
WITH r AS (
  SELECT organization_id, survey_id,
         (epoch_us(submitted_at) - epoch_us(created_at)) / 3600000000.0 AS h
  FROM responses WHERE survey_id IS NOT NULL AND submitted_at IS NOT NULL
)
SELECT organization_id, survey_id, CAST(COUNT(*) AS BIGINT) AS submitted, AVG(h) AS mean_hours_to_submit,
       COUNT(*) FILTER (WHERE h <= 24)::DOUBLE / COUNT(*) AS share_within_day,
       COUNT(*) FILTER (WHERE h > 480)::DOUBLE / COUNT(*) AS share_late,
       CAST(COUNT(*) FILTER (WHERE h < 0) AS BIGINT) AS submitted_before_issue
FROM r GROUP BY 1, 2
"""

REPORT_COVERAGE_SQL = """
WITH rep AS (
  SELECT s.id AS survey_id, s.organization_id
  FROM surveys s JOIN survey_templates t ON s.survey_template_id = t.id JOIN questions q ON t.question_id = q.id
  WHERE q.prompt IS NOT NULL AND q.type IS NOT NULL
),
tagged AS MATERIALIZED (
  SELECT DISTINCT r.id
  FROM filterships f JOIN filters x ON x.id = f.filter_id
  JOIN responses r ON r.id = f.source_id AND r.organization_id = x.organization_id
  WHERE f.source_type = 'Response' AND x.label IS NOT NULL
),
j AS (
  SELECT r.organization_id, r.survey_id, rep.survey_id IS NOT NULL AS is_rep,
         sg.id IS NOT NULL AS is_seg, tg.id IS NOT NULL AS is_tag
  FROM responses r
  LEFT JOIN rep ON rep.survey_id = r.survey_id AND rep.organization_id = r.organization_id
  LEFT JOIN segments sg ON sg.id = r.segment_id AND sg.organization_id = r.organization_id AND sg.label IS NOT NULL
  LEFT JOIN tagged tg ON tg.id = r.id
  WHERE r.survey_id IS NOT NULL
)
SELECT organization_id, survey_id, bool_or(is_rep) AS survey_reportable, CAST(COUNT(*) AS BIGINT) AS responses,
       CAST(COUNT(*) FILTER (WHERE is_seg) AS BIGINT) AS segmented,
       CAST(COUNT(*) FILTER (WHERE is_tag) AS BIGINT) AS tagged,
       CAST(COUNT(*) FILTER (WHERE is_rep AND is_seg AND is_tag) AS BIGINT) AS in_report,
       COUNT(*) FILTER (WHERE is_rep AND is_seg AND is_tag)::DOUBLE / COUNT(*) AS covered_share
FROM j GROUP BY 1, 2
"""

LABEL_PAIR_TREND_SQL = f"""
WITH {cells_sql()},
scored AS (
  SELECT organization_id, segment_label, filter_label,
         CAST(date_trunc('month', survey_day) AS DATE) AS month, submitted, {INF_SCORE} AS cell_score
  FROM cells WHERE type_raw = 'Question::ScaleQuestion'
)
SELECT organization_id, segment_label, filter_label, month, CAST(COUNT(*) AS BIGINT) AS cells,
       CAST(COUNT(*) FILTER (WHERE submitted > 0) AS BIGINT) AS scored_cells, AVG(cell_score) AS mean_score
FROM scored GROUP BY 1, 2, 3, 4
"""

SURVEY_REMINDER_TARGETS_SQL = f"""
WITH {_LINKS_SQL},
own AS MATERIALIZED (
  SELECT r.id, r.organization_id, r.survey_id, r.segment_id,
         CASE WHEN r.submitted_at IS NOT NULL THEN 1 ELSE 0 END AS sub
  FROM responses r
  WHERE EXISTS (SELECT 1 FROM surveys s WHERE s.id = r.survey_id AND s.organization_id = r.organization_id)
),
tot AS (
  SELECT organization_id, survey_id, COUNT(*) AS n, SUM(sub) AS k FROM own GROUP BY 1, 2
),
grp AS (
  SELECT o.organization_id, o.survey_id, 'segment' AS kind, o.segment_id AS group_id,
         any_value(sg.label) AS label, COUNT(*) AS n, SUM(o.sub) AS k
  FROM own o JOIN segments sg ON sg.id = o.segment_id AND sg.organization_id = o.organization_id
  GROUP BY 1, 2, 4
  UNION ALL
  SELECT o.organization_id, o.survey_id, 'filter', l.filter_id,
         any_value(fl.label), COUNT(DISTINCT o.id), COUNT(DISTINCT CASE WHEN o.sub = 1 THEN o.id END)
  FROM own o JOIN links l ON l.response_id = o.id AND l.organization_id = o.organization_id
  JOIN filters fl ON fl.id = l.filter_id
  GROUP BY 1, 2, 4
)
SELECT g.organization_id, g.survey_id, g.kind, g.group_id, g.label,
       CAST(g.n AS BIGINT) AS responses, CAST(g.k AS BIGINT) AS submitted, CAST(g.n - g.k AS BIGINT) AS pending,
       g.k::DOUBLE / g.n AS participation_rate, t.k::DOUBLE / t.n AS survey_participation_rate,
       t.k::DOUBLE / t.n - g.k::DOUBLE / g.n AS rate_gap
FROM grp g JOIN tot t USING (organization_id, survey_id)
WHERE g.k * t.n < t.k * g.n
"""

SEGMENT_PARTICIPATION_TREND_SQL = f"""
WITH {_MATCHED_SQL}
SELECT m.organization_id, sg.label AS segment_label, CAST(date_trunc('month', m.created_at) AS DATE) AS month,
       CAST(COUNT(DISTINCT m.survey_id) AS BIGINT) AS surveys,
       CAST(COUNT(*) AS BIGINT) AS responses, CAST(SUM(m.sub) AS BIGINT) AS submitted,
       SUM(m.sub)::DOUBLE / COUNT(*) AS participation_rate
FROM matched m JOIN segments sg ON sg.id = m.segment_id AND sg.organization_id = m.organization_id
WHERE sg.label IS NOT NULL
GROUP BY 1, 2, 3
"""

SEGMENT_SCORE_TREND_SQL = f"""
WITH {_MATCHED_SQL}
SELECT m.organization_id, sg.label AS segment_label, CAST(date_trunc('month', m.created_at) AS DATE) AS month,
       CAST(COUNT(DISTINCT m.survey_id) AS BIGINT) AS surveys,
       CAST(COUNT(*) AS BIGINT) AS responses, CAST(SUM(m.sub) AS BIGINT) AS submitted,
       CAST(COALESCE(SUM(m.a), 0) AS BIGINT) AS score_sum,
       CASE WHEN SUM(m.sub) > 0 THEN COALESCE(SUM(m.a), 0)::DOUBLE / SUM(m.sub) END AS score
FROM matched m JOIN segments sg ON sg.id = m.segment_id AND sg.organization_id = m.organization_id
WHERE m.qtype = 'Question::ScaleQuestion' AND sg.label IS NOT NULL
GROUP BY 1, 2, 3
"""
