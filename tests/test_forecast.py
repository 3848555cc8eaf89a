"""The participation forecast against a direct computation."""

import math
from collections import Counter, defaultdict

from canvass.plans.forecast import DEFAULT_AS_OF, participation_forecast
from canvass.sources.tables import read_parquet_tables
from tests.oracle import data_dir


def test_forecast_matches_the_product_limit_estimate(spark):
    tables = read_parquet_tables(spark, data_dir("odd"))
    groups = defaultdict(list)
    for r in tables.responses.collect():
        if r.organization_id is not None and r.survey_id is not None and r.created_at <= DEFAULT_AS_OF:
            done = r.submitted_at is not None and r.submitted_at <= DEFAULT_AS_OF
            age = max(0, ((r.submitted_at if done else DEFAULT_AS_OF) - r.created_at).days)
            groups[r.organization_id].append((r.survey_id, age, done))
    expected = {}
    for org, rows in groups.items():
        ages, ended = Counter(a for _, a, _ in rows), Counter(a for _, a, done in rows if done)
        survival, s, left = {}, 1.0, len(rows)
        for age in range(max(ages) + 1):
            if age in ages:
                s *= 1 - ended[age] / left
                left -= ages[age]
            survival[age] = s
        for survey, age, done in rows:
            total = expected.setdefault((org, survey), [0, 0, 0.0])
            total[0] += 1
            total[1] += done
            total[2] += 1 if done else (1 - s / survival[age] if survival[age] else 0)
    found = participation_forecast(tables).collect()
    assert len(found) == len(expected)
    for r in found:
        n, submitted, sure = expected[r.organization_id, r.survey_id]
        assert (r.responses, r.submitted, r.open_responses) == (n, submitted, n - submitted)
        assert math.isclose(r.expected_submitted, sure, rel_tol=1e-9)
        assert r.submitted <= r.expected_submitted + 1e-9 <= r.responses + 2e-9
