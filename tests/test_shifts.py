"""Stretches of steady participation against all possible divisions."""

import math
from datetime import date

import numpy as np

from canvass.plans.participation import MONTHLY_PARTICIPATION_SQL
from canvass.plans.shifts import divide, run_participation_shifts
from tests.oracle import data_dir, duckdb_rows


def divisions(months, start=0):
    """Every way to divide the months from ``start`` on into stretches of three or more."""
    yield [start]
    for following in range(start + 3, months - 2):
        for rest in divisions(months, following):
            yield [start, *rest]


def best_division(responses, submitted):
    months = len(responses)
    if months < 6:
        return [0]
    rates = [s / n for s, n in zip(submitted, responses, strict=True)]
    noise = [(rates[i] - rates[i + 1]) ** 2 / (1 / responses[i] + 1 / responses[i + 1]) for i in range(months - 1)]
    penalty = 3 * sum(noise) / len(noise) * math.log(months)

    def total(starts):
        cost = penalty * (len(starts) - 1)
        for i, e in zip(starts, [*starts[1:], months], strict=True):
            mean = sum(submitted[i:e]) / sum(responses[i:e])
            cost += sum(n * (r - mean) ** 2 for n, r in zip(responses[i:e], rates[i:e], strict=True))
        return round(cost, 9)

    return min(divisions(months), key=lambda starts: (total(starts), len(starts), starts))


def test_best_of_all_divisions():
    random = np.random.default_rng(5)
    several = 0
    for months in [*range(1, 15), *range(6, 15), 16, 17]:
        responses = random.integers(5, 200, months)
        level = np.where(np.arange(months) < months // 2, 0.8, 0.4)
        submitted = random.binomial(responses, level)
        found = divide(responses.astype(float), submitted.astype(float))
        assert found == best_division(responses.tolist(), submitted.tolist())
        several += len(found) > 1
    assert several > 5


def test_equal_rates_and_ties():
    n = np.array([3.0, 30, 6, 9, 300, 12, 3, 6, 9])
    assert divide(n, n / 3) == [0]
    assert divide(n, n * 0) == [0]
    # A month between two levels suits either side equally: the earlier start wins.
    same = np.full(13, 100.0)
    between = np.array([20.0] * 6 + [50] + [80] * 6)
    assert divide(same, between) == best_division(same.tolist(), between.tolist()) == [0, 6]


def test_a_long_series_with_planted_shifts():
    random = np.random.default_rng(9)
    responses = np.full(240, 5000.0)
    level = np.repeat([0.7, 0.5, 0.6], 80)
    assert divide(responses, random.binomial(5000, level).astype(float)) == [0, 80, 160]


def test_every_organization_on_whole_tables(spark):
    for name in ("odd", "sf0.001"):
        columns, rows = duckdb_rows(MONTHLY_PARTICIPATION_SQL, data_dir(name))
        series = {}
        for row in sorted((dict(zip(columns, r, strict=True)) for r in rows), key=lambda r: r["month"]):
            series.setdefault(row["organization_id"], []).append(row)
        expected = {}
        for organization, months in series.items():
            if len(months) > 18:  # all divisions of a longer series are too many to list
                starts = divide(*(np.array([m[c] for m in months], float) for c in ("responses", "submitted")))
            else:
                starts = best_division([m["responses"] for m in months], [m["submitted"] for m in months])
            before = None
            for i, e in zip(starts, [*starts[1:], len(months)], strict=True):
                rate = sum(m["submitted"] for m in months[i:e]) / sum(m["responses"] for m in months[i:e])
                expected[(organization, months[i]["month"])] = (months[e - 1]["month"], e - i, rate, None if before is None else rate - before)
                before = rate
        found = {(r.organization_id, r.first_month): tuple(r)[2:] for r in run_participation_shifts(spark, data_dir(name)).collect()}
        assert found.keys() == expected.keys() and all(isinstance(day, date) for _, day in found)
        for key, (last, months, rate, change) in expected.items():
            assert found[key][:2] == (last, months) and math.isclose(found[key][2], rate)
            assert found[key][3] is None if change is None else math.isclose(found[key][3], change)
