"""Laws of the comparable scores; their values are compared with SQL in test_oracles."""

import math

import numpy as np
from pyspark.sql import functions as F

from canvass.plans.scores import score_change_explained, steadied_cell_scores
from canvass.sources.tables import read_parquet_tables
from tests.fixture import fixture_tables
from tests.oracle import data_dir


def test_effects_add_up_to_the_change(spark):
    rows = score_change_explained(read_parquet_tables(spark, data_dir("odd"))).collect()
    assert rows
    for organization in {r.organization_id for r in rows}:
        groups = [r for r in rows if r.organization_id == organization]
        before, after = (sum(r[f"weight_{i}"] * (r[f"score_{i}"] or 0) for r in groups) for i in (1, 2))
        assert math.isclose(sum(r.weight_1 for r in groups), 1) and math.isclose(sum(r.weight_2 for r in groups), 1)
        assert math.isclose(sum(r.score_effect + r.mix_effect for r in groups), after - before, abs_tol=1e-9)


def test_no_score_change_without_both_years(spark):
    assert score_change_explained(fixture_tables(spark), (2023, 2024)).count() == 0


def test_steadied_scores_lie_between_the_means_and_follow_a_turned_scale(spark):
    tables = read_parquet_tables(spark, data_dir("odd"))
    turned = tables.responses.withColumn("question_response_integer", 11 - F.col("question_response_integer"))
    rows, others = ({tuple(r)[:4]: r for r in steadied_cell_scores(t).collect()} for t in (tables, tables.with_tables(responses=turned)))
    assert rows and rows.keys() == others.keys()
    for key, row in rows.items():
        low, high = sorted((row.mean_score, row.survey_mean))
        assert low - 1e-9 <= row.steadied_score <= high + 1e-9
        assert math.isclose(others[key].steadied_score, 11 - row.steadied_score, abs_tol=1e-9)


def test_steadied_scores_are_closer_to_planted_ones(spark):
    """Made-up answers: each of 40 segments has a true level, most have few answers."""
    random = np.random.default_rng(3)
    levels = random.normal(5.5, 0.7, 40)
    segments = [(i, 1, f"Team {i}") for i in range(40)]
    responses, links = [], []
    submitted = fixture_tables(spark).responses.where("id = 1").first().submitted_at
    for i, level in enumerate(levels):
        for answer in np.clip(np.rint(random.normal(level, 2, 4 if i % 4 else 60)), 1, 10):
            responses.append((len(responses) + 1, 1, 101, i, int(answer), submitted))
            links.append((len(responses), 1, "Response"))
    tables = fixture_tables(spark, responses=responses, links=links)
    tables = tables.with_tables(segments=spark.createDataFrame(segments, tables.segments.schema))
    rows = steadied_cell_scores(tables).collect()
    raw, steadied = (sum((r[c] - levels[r.segment_id]) ** 2 for r in rows) for c in ("mean_score", "steadied_score"))
    assert len(rows) == 40 and steadied < 0.7 * raw
