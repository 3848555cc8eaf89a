"""Reports on the hand fixture against values worked out by hand."""

import math
from datetime import date

import pytest

from canvass.plans.distributions import answer_counts, answer_shares
from canvass.plans.participation import participation_rollup, survey_reminder_targets
from canvass.plans.reports import segment_report
from tests.fixture import LINKS, RESPONSES, fixture_tables, ts

INF = math.inf

# (survey, filter, segment): (filter label, segment label, label-pair score,
# participation rate, organization rate) for organization 1.
EXPECTED_ORG1 = {
    (101, 1, 1): ("Remote", "Eng", 5.5, 2 / 3, 0.8),
    (101, 2, 1): ("Senior", "Eng", 8.0, 1.0, 0.8),
    (102, 1, 2): ("Remote", "Eng", 5.5, 2.0, 1 / 3),
    (102, 2, 1): ("Senior", "Eng", 8.0, 0.0, 1 / 3),
    (102, 2, 3): ("Senior", "Sales", INF, 0.0, 1 / 3),
    (103, 1, 1): ("Remote", "Eng", None, 2 / 3, 2 / 3),
    (104, 2, 3): ("Senior", "Sales", None, 1.0, 1.0),
    (106, 1, 1): ("Remote", "Eng", None, 1.0, 1.0),
}


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-12)


@pytest.mark.parametrize("mode", ["inf", "null"])
def test_segment_report_org1(spark, mode):
    rows = segment_report(fixture_tables(spark), organizations=[1], zero_division=mode).collect()
    got = {(r.survey_id, r.filter_id, r.segment_id): r for r in rows}
    assert set(got) == set(EXPECTED_ORG1)
    for key, (flabel, slabel, score, rate, org_rate) in EXPECTED_ORG1.items():
        r = got[key]
        if mode == "null" and score == INF:
            score = None
        assert (r.filter_label, r.segment_label) == (flabel, slabel)
        assert _same(r.avg_score_segment_filter, score), key
        assert _same(r.participation_rate, rate), key
        assert _same(r.org_participation_rate, org_rate), key
    # Survey 105's template is dangling, so it has no prompt and no cell.
    assert got[(101, 1, 1)].prompt == "How happy are you?"
    assert got[(101, 1, 1)].survey_day == date(2024, 1, 2)
    assert got[(102, 1, 2)].survey_day == date(2024, 1, 9)
    assert got[(103, 1, 1)].question_type == "Yes/No"
    assert got[(106, 1, 1)].question_type is None
    # The repeated link doubles both sums but not the distinct count.
    assert (got[(102, 1, 2)].responses, got[(102, 1, 2)].submitted, got[(102, 1, 2)].score_sum) == (1, 2, 8)


def test_segment_report_all_organizations_is_union_of_single_ones(spark):
    tables = fixture_tables(spark)
    both = sorted(segment_report(tables).collect())
    one = segment_report(tables, organizations=[1]).collect()
    two = segment_report(tables, organizations=[2]).collect()
    assert both == sorted(one + two)
    (row,) = two
    assert (row.avg_score_segment_filter, row.participation_rate, row.org_participation_rate) == (9.0, 1.0, 1.0)


def test_organization_without_tags_gives_empty_report(spark):
    tables = fixture_tables(spark, filters=[(3, 2, "Remote")])
    assert segment_report(tables, organizations=[1]).count() == 0


def test_scale_counts_and_shares(spark):
    tables = fixture_tables(spark)
    counts = {r.survey_id: r for r in answer_counts(tables, "scale", [1]).collect()}
    assert set(counts) == {101, 102}
    c101 = counts[101]
    assert [c101[f"count_{v}"] for v in range(1, 11)] == [0, 0, 0, 0, 0, 1, 0, 1, 0, 1]
    assert c101.count_null == 1 and c101.total == 5 and c101.survey_day == date(2024, 1, 2)
    c102 = counts[102]
    assert [c102[f"count_{v}"] for v in range(1, 11)] == [0, 0, 0, 1, 1, 0, 0, 0, 0, 0]
    assert c102.count_null == 1
    shares = {r.survey_id: r for r in answer_shares(tables, "scale", [1]).collect()}
    s101 = shares[101]
    total = sum(s101[f"share_{v}"] for v in range(1, 11)) + s101.share_null
    assert math.isclose(total, 0.8)
    assert math.isclose(shares[102].share_4, 1 / 3)


def test_boolean_counts_and_shares(spark):
    tables = fixture_tables(spark)
    (row,) = answer_counts(tables, "boolean", [1]).collect()
    assert (row.survey_id, row.survey_day, row.count_0, row.count_1, row.count_null) == (
        103, date(2024, 1, 16), 1, 1, 1,
    )
    (share,) = answer_shares(tables, "boolean", [1]).collect()
    assert all(math.isclose(share[c], 1 / 3) for c in ("share_0", "share_1", "share_null"))


def test_score_of_cell_submitted_without_answers_is_zero(spark):
    # Response 3 submitted with no answer: its Scale cell scores 0 and lowers the pair.
    responses = [
        (3, 1, 101, 1, None, ts("2024-01-03 10:00:00")) if r[0] == 3 else r for r in RESPONSES
    ]
    tables = fixture_tables(spark, responses=responses)
    got = {(r.survey_id, r.filter_id, r.segment_id): r for r in segment_report(tables, [1]).collect()}
    # Cell (101, 1, 1): responses 1, 2, 3 -> sum 14 over 3 submissions; pair with (102, 1, 2) = 4.0.
    assert _same(got[(101, 1, 1)].avg_score_segment_filter, (14 / 3 + 4.0) / 2)


def test_reminder_targets(spark):
    # Made-up extras: organization 2 answering organization 1's survey 101 (not counted
    # there), and a second copy of the link from unsubmitted response 3 to "Remote"
    # (counted once: one person to remind).
    responses = [*RESPONSES, (16, 2, 101, 4, None, None)]
    links = [*LINKS, (3, 1, "Response")]
    tables = fixture_tables(spark, responses=responses, links=links)
    got = {
        (r.survey_id, r.kind, r.group_id): (r.label, r.responses, r.submitted, r.pending, r.participation_rate,
                                            r.survey_participation_rate, r.rate_gap)
        for r in survey_reminder_targets(tables).collect()
    }
    # Survey 101 takes 4 of 5; 102 takes 1 of 3; 103 (2 of 3) has no group below it.
    expected = {
        (101, "segment", 1): ("Eng", 3, 2, 1, 2 / 3, 0.8),
        (101, "filter", 1): ("Remote", 4, 3, 1, 0.75, 0.8),
        (102, "segment", 1): ("Eng", 1, 0, 1, 0.0, 1 / 3),
        (102, "segment", 3): ("Sales", 1, 0, 1, 0.0, 1 / 3),
        (102, "filter", 2): ("Senior", 2, 0, 2, 0.0, 1 / 3),
    }
    assert set(got) == set(expected)
    for key, (label, n, k, pending, rate, survey_rate) in expected.items():
        row = got[key]
        assert row[:4] == (label, n, k, pending)
        assert _same(row[4], rate) and _same(row[5], survey_rate) and _same(row[6], survey_rate - rate)


def test_participation_rollup_levels(spark):
    got = {
        (r.survey_id, r.level, r.segment_id, r.filter_id): (r.responses, r.submitted)
        for r in participation_rollup(fixture_tables(spark)).collect()
        if r.organization_id == 1 and r.survey_id in (101, 102)
    }
    # Survey 101: response 1 carries both tags, 2 and 3 only "Remote"; 4 has no segment
    # and 5 only another tenant's tag, so neither is in the joined set. Survey 102:
    # response 6 links to "Remote" twice, so its submission counts twice.
    expected = {
        (101, "segment_filter", 1, 1): (3, 2),
        (101, "segment_filter", 1, 2): (1, 1),
        (101, "segment", 1, None): (3, 3),
        (101, "filter", None, 1): (3, 2),
        (101, "filter", None, 2): (1, 1),
        (101, "survey", None, None): (3, 3),
        (102, "segment_filter", 2, 1): (1, 2),
        (102, "segment_filter", 3, 2): (1, 0),
        (102, "segment_filter", 1, 2): (1, 0),
        (102, "segment", 2, None): (1, 2),
        (102, "segment", 3, None): (1, 0),
        (102, "segment", 1, None): (1, 0),
        (102, "filter", None, 1): (1, 2),
        (102, "filter", None, 2): (2, 0),
        (102, "survey", None, None): (3, 2),
    }
    assert got == expected
