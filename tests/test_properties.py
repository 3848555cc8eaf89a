"""Properties on random small tables (made up for the test): the core reports agree
with the reference SQL, organization rates lie in [0, 1], and histogram buckets plus
out-of-range answers add up to the survey's responses."""

import tempfile
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from canvass.operators.cells import survey_totals
from canvass.plans import distributions, reports
from canvass.sources.schemas import SCHEMAS
from canvass.sources.tables import SurveyTables, read_parquet_tables
from tests.oracle import assert_same_rows

TYPES = ["Question::ScaleQuestion", "Question::BooleanQuestion", "Question::TextQuestion",
         "Question::RankQuestion", "question::scalequestion", None]
LABELS = ["Sales", "Sales ", "sales", "Équipe", None]
ANSWERS = [None, -1, 0, 1, 2, 5, 10, 11]
SOURCES = ["Response", "Response", "Response", "User", "response"]
T0 = datetime(2020, 1, 6, 9)


@st.composite
def survey_tables(draw):
    orgs = st.sampled_from([1, 2, 3])
    questions = [(q, draw(st.sampled_from(["How are you?", None])), draw(st.sampled_from(TYPES))) for q in range(1, 6)]
    templates = [(t, draw(st.sampled_from([1, 2, 3, 4, 5, None, 99]))) for t in range(11, 16)]
    surveys = [
        (s, draw(orgs), draw(st.sampled_from([11, 12, 13, 14, 15, None, 98])), T0 + timedelta(days=7 * (s % 4)))
        for s in range(1, 9)
    ]
    segments = [(g, draw(orgs), draw(st.sampled_from(LABELS))) for g in range(1, 6)]
    filters = [(f, draw(orgs), draw(st.sampled_from(LABELS))) for f in range(1, 6)]
    responses = []
    for r in range(1, draw(st.integers(5, 40)) + 1):
        submitted = draw(st.booleans())
        created = T0 + timedelta(minutes=r)
        responses.append((
            r, draw(orgs), draw(st.sampled_from([1, 2, 3, 4, 5, 6, 7, 8, None, 97])),
            draw(st.sampled_from([1, 2, 3, 4, 5, None, 96])), draw(st.sampled_from(ANSWERS)),
            created + timedelta(hours=3) if submitted else None, created, created,
        ))
    links = [
        (draw(st.integers(1, 45)), draw(st.sampled_from([1, 2, 3, 4, 5, 6])), draw(st.sampled_from(SOURCES)))
        for _ in range(draw(st.integers(0, 80)))
    ]
    return dict(questions=questions, survey_templates=templates, surveys=surveys, segments=segments,
                filters=filters, responses=responses, filterships=links)


def _write(spark, data) -> str:
    path = tempfile.mkdtemp(prefix="canvass-prop-")
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(survey_tables())
def test_random_tables(spark, data):
    path = _write(spark, data)
    for run, sql in [
        (reports.run_segment_report, reports.SEGMENT_REPORT_SQL),
        (reports.run_segment_report_null_division, reports.SEGMENT_REPORT_NULL_DIVISION_SQL),
        (reports.run_label_pair_scores, reports.LABEL_PAIR_SCORES_SQL),
        (distributions.run_scale_answer_counts, distributions.SCALE_ANSWER_COUNTS_SQL),
    ]:
        assert_same_rows(run(spark, path), sql, path)
    tables: SurveyTables = read_parquet_tables(spark, path)
    for r in survey_totals(tables).collect():
        assert 0.0 <= r.org_participation_rate <= 1.0
    counts = distributions.answer_counts(tables, "scale").collect()
    out_of_range = {(r[1], r[2]): 0 for r in data["responses"]}
    for r in data["responses"]:
        if r[4] is not None and not 1 <= r[4] <= 10:
            out_of_range[(r[1], r[2])] += 1
    for c in counts:
        in_buckets = sum(c[f"count_{v}"] for v in range(1, 11)) + c.count_null
        assert in_buckets + out_of_range[(c.organization_id, c.survey_id)] == c.total
