"""Plan properties: built-in operators only, tenant filters reach the scan, and the
salted fallback for large dimensions returns the same rows as the broadcast plan."""

from canvass.plans.distributions import answer_counts
from canvass.plans.reports import segment_report
from canvass.sources.tables import BROADCAST_MAX_ROWS_CONF, read_parquet_tables
from tests.oracle import data_dir


def _rounded(df):
    """Rows with doubles rounded to 9 places: averages of doubles differ in the last
    bits when the rows are summed in another order."""
    def norm(v):
        return round(v, 9) if isinstance(v, float) and v == v and abs(v) != float("inf") else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_udf_or_cartesian_product(spark):
    plan = _plan(segment_report(read_parquet_tables(spark, data_dir("sf0.001"))))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_tenant_filter_reaches_the_parquet_scan(spark):
    df = answer_counts(read_parquet_tables(spark, data_dir("sf0.001")), "scale", [10007])
    plan = _plan(df)
    assert "PushedFilters: [In(organization_id, [10007])" in plan or "EqualTo(organization_id,10007)" in plan


def test_salted_joins_give_the_same_report(spark):
    tables = read_parquet_tables(spark, data_dir("odd"))
    broadcast = _rounded(segment_report(tables))
    spark.conf.set(BROADCAST_MAX_ROWS_CONF, "10")
    try:
        salted_tables = read_parquet_tables(spark, data_dir("odd"))
        salted = segment_report(salted_tables)
        assert "canvass_salt" in _plan(salted)
        assert _rounded(salted) == broadcast
    finally:
        spark.conf.unset(BROADCAST_MAX_ROWS_CONF)


def test_repartitioned_input_gives_the_same_report(spark):
    tables = read_parquet_tables(spark, data_dir("odd"))
    base = _rounded(segment_report(tables))
    shuffled = tables.with_tables(
        responses=tables.responses.repartition(13),
        filterships=tables.filterships.repartition(7, "filter_id"),
    )
    assert _rounded(segment_report(shuffled)) == base


SALTED_CASES = [
    "cell_totals", "cell_rates", "filter_participation", "segment_participation", "boolean_answer_counts",
    "scale_answers_by_filter", "survey_funnel", "response_tag_links", "report_coverage", "question_benchmark",
    "survey_reminder_targets", "participation_rollup", "segment_participation_trend", "segment_score_trend",
]


def test_wall_clock_results_do_not_depend_on_the_session_time_zone(spark):
    from canvass.plans.participation import (
        run_point_in_time_participation,
        run_submission_latency,
        run_yes_share_trend,
    )

    path = data_dir("odd")
    runs = (run_submission_latency, run_yes_share_trend, run_point_in_time_participation)
    before = [_rounded(run(spark, path)) for run in runs]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [_rounded(run(spark, path)) for run in runs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
