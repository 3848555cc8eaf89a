"""When an organization's participation lastingly rose or fell.

The responses are reduced to one row per organization and month in Spark. What is left of
an organization, a row per month, is then divided into stretches by dynamic programming.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from canvass.operators.model import ORG
from canvass.plans.participation import monthly_participation
from canvass.sources.tables import SurveyTables, read_parquet_tables

LEAST_MONTHS = 3
# A further stretch must explain this many times the chance variation, times ln(months).
PENALTY = 3.0
# Totals closer than this share of the undivided total count as equal.
ROUNDING = 1e-9
SHIFTS_SCHEMA = "organization_id bigint, first_month date, last_month date, months bigint, participation_rate double, change double"


def stretch_costs(responses: np.ndarray, submitted: np.ndarray) -> np.ndarray:
    """Entry (i, e): the sum of n * (rate - common rate)^2 over the months i to e - 1;
    infinite for stretches that are too short."""
    months = len(responses)
    costs = np.full((months + 1, months + 1), math.inf)
    n, hits, cost = np.zeros(months), np.zeros(months), np.zeros(months)
    for e in range(months):
        # Month e joins all stretches that start at it or before.
        begun = slice(0, e)
        gap = submitted[e] / responses[e] - hits[begun] / n[begun]
        cost[begun] += gap * gap * responses[e] * n[begun] / (responses[e] + n[begun])
        n[: e + 1] += responses[e]
        hits[: e + 1] += submitted[e]
        long_enough = max(0, e + 2 - LEAST_MONTHS)
        costs[:long_enough, e + 1] = cost[:long_enough]
    return costs


def divide(responses: np.ndarray, submitted: np.ndarray) -> list[int]:
    """The first places of the stretches into which a series of months is best divided.

    The best division has the least sum of squares plus a penalty for each stretch after
    the first. Of equal ones, that with fewer stretches wins, then that with earlier starts.
    """
    months = len(responses)
    if months < 2 * LEAST_MONTHS:
        return [0]
    costs = stretch_costs(responses, submitted)
    near = costs[0, months] * ROUNDING
    rates = submitted / responses
    noise = np.mean(np.diff(rates) ** 2 / (1 / responses[1:] + 1 / responses[:-1]))
    penalty = PENALTY * noise * math.log(months)
    # rest[k][i]: the least cost of dividing the months from i on into k + 1 stretches.
    rest = [costs[:, months]]
    for _ in range(months // LEAST_MONTHS - 1):
        rest.append((costs + rest[-1]).min(axis=1))
    totals = np.array([r[0] + k * penalty for k, r in enumerate(rest)])
    stretches = int(np.argmax(totals <= totals.min() + near))
    starts = [0]
    spent = 0.0
    for k in reversed(range(stretches)):
        onward = spent + costs[starts[-1]] + rest[k]
        following = int(np.argmax(onward <= rest[stretches][0] + near))
        spent += costs[starts[-1], following]
        starts.append(following)
    return starts


def _stretches(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("month", ignore_index=True)
    n, hits = months["responses"].to_numpy(float), months["submitted"].to_numpy(float)
    starts = divide(n, hits)
    ends = [*starts[1:], len(months)]
    rates = [hits[i:e].sum() / n[i:e].sum() for i, e in zip(starts, ends, strict=True)]
    return pd.DataFrame({
        ORG: months[ORG].iloc[0],
        "first_month": [months["month"][i] for i in starts],
        "last_month": [months["month"][e - 1] for e in ends],
        "months": [e - i for i, e in zip(starts, ends, strict=True)],
        "participation_rate": rates,
        "change": [None, *np.diff(rates)],
    })


def participation_shifts(tables: SurveyTables) -> DataFrame:
    """The stretches of steady participation of each organization, at least three months
    each, with the change from the stretch before (null for the first).

    Months are those of the surveys' dates; months without responses are passed over. An
    organization with fewer than six months has one stretch.
    """
    months = monthly_participation(tables).select(ORG, "month", "responses", "submitted")
    return months.groupBy(ORG).applyInPandas(_stretches, SHIFTS_SCHEMA)


def run_participation_shifts(spark: SparkSession, path: str) -> DataFrame:
    return participation_shifts(read_parquet_tables(spark, path))
