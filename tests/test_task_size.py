"""However many tag links are stored, a task gets a bounded number of them."""

import re

import pytest

from canvass.operators.cells import cell_totals
from canvass.plans.approximate import approx_cell_responses
from canvass.plans.confidential import confidential_segment_report
from canvass.plans.participation import filter_participation, participation_rollup, survey_reminder_targets, weakest_label_pairs
from canvass.plans.quality import distinct_response_links, response_tag_audit
from canvass.plans.reports import cell_rates, segment_report
from canvass.plans.revisions import weekly_report_revisions
from canvass.sources import tables as sources
from tests.fixture import LINKS, fixture_tables


def _rows(df):
    return sorted(df.collect(), key=repr)


@pytest.mark.parametrize("plan", [
    participation_rollup,
    response_tag_audit,
    weekly_report_revisions,
    filter_participation,
    survey_reminder_targets,
    distinct_response_links,
    cell_rates,
    cell_totals,
    confidential_segment_report,
    segment_report,
    approx_cell_responses,
    weakest_label_pairs,
])
def test_tasks_multiply_with_the_links(spark, monkeypatch, capsys, plan):
    links = LINKS * 4
    expected = _rows(plan(fixture_tables(spark, links=links)))
    monkeypatch.setattr(sources, "LINKS_PER_TASK", 1)
    dealt = plan(fixture_tables(spark, links=links))
    dealt.explain()
    assert re.search(rf"hashpartitioning\(.*, {len(links)}\)", capsys.readouterr().out)
    assert _rows(dealt) == expected
