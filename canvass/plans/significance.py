"""Which segments answer a scale survey differently from the rest of their organization.

Welch's test compares a segment with all other answers to the survey. Everything it needs
comes from counts, sums and sums of squares, so the answers are read once and combined
before they are shuffled. The sums stay whole numbers until the end, so a scale read from
the other end gives exactly the same result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from canvass.functions.expressions import SCALE, SCALE_VALUES, in_domain
from canvass.operators.joins import lookup_join
from canvass.operators.model import ORG, segment_labels
from canvass.plans.distributions import typed_responses
from canvass.sources.tables import SurveyTables, read_parquet_tables

FALSE_DISCOVERY_RATE = 0.05
LEAST_ANSWERS = 2


def two_sided_p(t_squared: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """The probability that Student's t with these degrees of freedom is at least as far
    from 0: the regularized incomplete beta function, by its continued fraction."""
    x = freedom / (freedom + t_squared)
    a, b = freedom / 2, np.full(len(x), 0.5)
    # The fraction converges fast on this side of the mean; on the other side it is
    # taken for the complement.
    other = x > (a + 1) / (a + b + 2)
    # 1 - x without the loss of digits near 1.
    y = t_squared / (freedom + t_squared)
    a, b, x, y = np.where(other, b, a), np.where(other, a, b), np.where(other, y, x), np.where(other, x, y)
    tiny = 1e-300
    with np.errstate(divide="ignore"):
        logs = a * np.log(x) + b * np.log(y)
    gammas = np.array([math.lgamma(p + q) - math.lgamma(p) - math.lgamma(q) for p, q in zip(a, b, strict=True)])
    front = np.exp(logs + gammas) / a
    c, d = np.ones(len(x)), 1 / np.maximum(1 - (a + b) * x / (a + 1), tiny)
    fraction = d.copy()
    for m in range(1, 10_000):
        before = fraction.copy()
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 + step * d
            c = 1 + step / c
            d, c = 1 / np.where(np.abs(d) < tiny, tiny, d), np.where(np.abs(c) < tiny, tiny, c)
            fraction *= d * c
        if np.all(np.abs(fraction - before) <= 1e-15 * np.abs(fraction)):
            break
    tail = front * fraction
    return np.where(other, 1 - tail, tail)


@F.pandas_udf(DoubleType())
def _p_value(t_squared: pd.Series, freedom: pd.Series) -> pd.Series:
    known = t_squared.notna() & freedom.notna()
    result = pd.Series(np.nan, index=t_squared.index)
    result[known] = two_sided_p(t_squared[known].to_numpy(), freedom[known].to_numpy())
    return result


def significant_segment_gaps(tables: SurveyTables, false_discovery_rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Per scale survey and segment label the mean answer inside and outside, the p-value
    of their difference, and whether it is significant.

    Uses submitted answers from 1 to 10. Segments of one label are one; answers without a
    label count outside only. Rows need two answers on either side; the p-value is null
    if neither side's answers vary. Significance controls the share of false findings
    within each organization (Benjamini-Hochberg).
    """
    answers = typed_responses(tables, SCALE).where((F.col("submitted") == 1) & in_domain("answer", SCALE_VALUES))
    labels = segment_labels(tables).where("segment_id IS NOT NULL")
    answers = lookup_join(answers, labels, [ORG, "segment_id"], "left", broadcast=tables.broadcastable("segments"), salt_by="response_id")
    whole = "decimal(38,0)"
    sums = answers.groupBy(ORG, "survey_id", "segment_label").agg(
        F.count("answer").alias("n"), F.sum("answer").alias("sum"), F.sum(F.col("answer") * F.col("answer")).alias("squares")
    )
    survey = Window.partitionBy(ORG, "survey_id")
    sums = sums.withColumns({f"rest_{c}": F.sum(c).over(survey) - F.col(c) for c in ("n", "sum", "squares")})
    sums = sums.where(F.col("segment_label").isNotNull() & (F.col("n") >= LEAST_ANSWERS) & (F.col("rest_n") >= LEAST_ANSWERS))

    def spread(side: str):
        """The squared error of a side's mean."""
        n, total, squares = (F.col(f"{side}{c}").cast(whole) for c in ("n", "sum", "squares"))
        n_double = F.col(f"{side}n").cast("double")
        return (n * squares - total * total).cast("double") / (n_double * n_double * (n_double - 1))

    gap = (F.col("sum").cast(whole) * F.col("rest_n") - F.col("rest_sum").cast(whole) * F.col("n")).cast("double") / (F.col("n").cast("double") * F.col("rest_n"))
    tested = sums.withColumns({"error": spread(""), "rest_error": spread("rest_"), "gap": gap})
    both = F.col("error") + F.col("rest_error")
    freedom = both * both / (F.col("error") * F.col("error") / (F.col("n") - 1) + F.col("rest_error") * F.col("rest_error") / (F.col("rest_n") - 1))
    tested = tested.withColumns({"t_squared": F.when(both > 0, F.col("gap") * F.col("gap") / both), "freedom": F.when(both > 0, freedom)})
    tested = tested.withColumn("p_value", F.when(F.col("t_squared").isNotNull(), _p_value("t_squared", "freedom")))

    # The largest p-value that is at most its rank's share of the rate is the limit.
    organization = Window.partitionBy(ORG)
    rank = F.row_number().over(organization.orderBy(F.asc_nulls_last("p_value")))
    allowed = rank * false_discovery_rate / F.count("p_value").over(organization)
    tested = tested.withColumn("allowed", F.when(F.col("p_value").isNotNull(), allowed))
    limit = F.max(F.when(F.col("p_value") <= F.col("allowed"), F.col("p_value"))).over(organization)
    return tested.withColumn("limit", limit).select(
        ORG, "survey_id", "segment_label", F.col("n").alias("answers"), (F.col("sum") / F.col("n")).alias("mean_score"),
        (F.col("rest_sum") / F.col("rest_n")).alias("rest_mean"), "p_value", F.coalesce(F.col("p_value") <= F.col("limit"), F.lit(False)).alias("significant"),
    )


def run_significant_segment_gaps(spark: SparkSession, path: str) -> DataFrame:
    return significant_segment_gaps(read_parquet_tables(spark, path))
