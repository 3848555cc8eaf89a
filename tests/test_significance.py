"""Segment gaps against a test computed from the single answers."""

import math

import numpy as np
from pyspark.sql import functions as F

from canvass.plans.significance import run_significant_segment_gaps, significant_segment_gaps, two_sided_p
from canvass.sources.tables import read_parquet_tables
from tests.oracle import data_dir, duckdb_rows

ANSWERS_SQL = """
SELECT r.organization_id, r.survey_id, g.label, r.question_response_integer AS answer
FROM responses r JOIN surveys s ON s.id = r.survey_id AND s.organization_id = r.organization_id
JOIN survey_templates t ON t.id = s.survey_template_id JOIN questions q ON q.id = t.question_id
LEFT JOIN segments g ON g.id = r.segment_id AND g.organization_id = r.organization_id
WHERE q.type = 'Question::ScaleQuestion' AND r.submitted_at IS NOT NULL AND r.question_response_integer BETWEEN 1 AND 10
"""


def tail_by_integration(t, freedom):
    """Both tails of Student's t, by adding up its density over the angle atan(x / sqrt(freedom))."""
    edge = math.atan(t / math.sqrt(freedom))
    angles = np.linspace(edge, math.pi / 2, 400_001)
    density = np.cos(angles) ** (freedom - 1)
    factor = math.exp(math.lgamma((freedom + 1) / 2) - math.lgamma(freedom / 2)) / math.sqrt(math.pi)
    return 2 * factor * np.trapezoid(density, angles)


def test_tail_of_students_t():
    cases = [(t, f) for t in (0.001, 0.5, 1.0, 2.0, 5.0, 12.0) for f in (1.0, 1.7, 4.0, 30.5, 900.0)]
    found = two_sided_p(np.array([t * t for t, _ in cases]), np.array([f for _, f in cases]))
    for p, case in zip(found, cases, strict=True):
        assert math.isclose(p, tail_by_integration(*case), rel_tol=1e-7, abs_tol=1e-14), case
    # Known values: Cauchy's distribution, and a table's two-sided 5 % point.
    assert math.isclose(two_sided_p(np.array([1.0]), np.array([1.0]))[0], 0.5)
    assert abs(two_sided_p(np.array([2.228139**2]), np.array([10.0]))[0] - 0.05) < 1e-7
    assert two_sided_p(np.array([0.0]), np.array([7.0]))[0] == 1


def plain_gaps(path):
    _, rows = duckdb_rows(ANSWERS_SQL, path)
    surveys = {}
    for organization, survey, label, answer in rows:
        surveys.setdefault((organization, survey), []).append((label, answer))
    found = {}
    for key, answers in surveys.items():
        for label in {a[0] for a in answers} - {None}:
            inside, outside = [x for g, x in answers if g == label], [x for g, x in answers if g != label]
            if min(len(inside), len(outside)) < 2:
                continue
            errors = [np.var(side, ddof=1) / len(side) for side in (inside, outside)]
            p = None
            if sum(errors) > 0:
                t = abs(np.mean(inside) - np.mean(outside)) / math.sqrt(sum(errors))
                p = tail_by_integration(t, sum(errors) ** 2 / sum(e * e / (len(side) - 1) for e, side in zip(errors, (inside, outside), strict=True)))
            found[(*key, label)] = (len(inside), np.mean(inside), np.mean(outside), p)
    significant = set()
    for organization in {k[0] for k in found}:
        tested = sorted((v[3], k) for k, v in found.items() if k[0] == organization and v[3] is not None)
        passing = [i for i, (p, _) in enumerate(tested, 1) if p <= 0.05 * i / len(tested)]
        significant |= {k for _, k in tested[: max(passing, default=0)]}
    return found, significant


def test_matches_a_test_on_single_answers(spark):
    for name in ("odd", "sf0.001"):
        expected, significant = plain_gaps(data_dir(name))
        rows = {tuple(r[:3]): r for r in run_significant_segment_gaps(spark, data_dir(name)).collect()}
        assert set(rows) == set(expected)
        for key, (n, mean, rest, p) in expected.items():
            row = rows[key]
            assert row.answers == n and math.isclose(row.mean_score, mean) and math.isclose(row.rest_mean, rest)
            assert row.p_value is None if p is None else math.isclose(row.p_value, p, rel_tol=1e-6, abs_tol=1e-12)
        assert {k for k, r in rows.items() if r.significant} == significant


def test_reading_the_scale_from_the_other_end_changes_nothing(spark):
    tables = read_parquet_tables(spark, data_dir("odd"))
    answer = F.col("question_response_integer")
    turned = tables.with_tables(responses=tables.responses.withColumn("question_response_integer", 11 - answer))
    columns = ["organization_id", "survey_id", "segment_label", "p_value", "significant"]
    rows, others = ({r[:3]: r[3:] for r in significant_segment_gaps(t).select(columns).collect()} for t in (tables, turned))
    assert rows == others


def test_finds_a_planted_gap(spark):
    tables = read_parquet_tables(spark, data_dir("odd"))
    scale = F.col("question_response_integer").between(1, 10)
    label = tables.segments.where("label IS NOT NULL").groupBy("label").count().orderBy(F.desc("count"), "label").first().label
    low = tables.segments.where(F.col("label") == label).select(F.col("id").alias("segment_id"), F.lit(True).alias("low"))
    planted = tables.responses.join(low, "segment_id", "left").withColumn("question_response_integer", F.when(scale, F.when(F.col("low"), 1 + F.col("id") % 2).otherwise(9 + F.col("id") % 2)).cast("int"))
    found = significant_segment_gaps(tables.with_tables(responses=planted.select(tables.responses.columns))).where((F.col("segment_label") == label) & (F.col("answers") >= 6)).collect()
    assert found and all(r.significant and r.mean_score < r.rest_mean for r in found)
