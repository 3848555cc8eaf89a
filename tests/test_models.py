"""Learned views on small rows built by the tests (all made up for the tests)."""

from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from canvass.plans.models import (
    fit_risk_model,
    participation_anomaly_alerts,
    risk_features,
    score_driver_analysis,
)
from tests.fixture import fixture_tables


def _synthetic(spark, n=600):
    """Org 1 asks one scale survey a week; segment 1 never submits, segment 3 always
    does, and tag 1 lifts scores by 4 points."""
    surveys = [(100 + w, 1, 11, datetime(2024, 1, 1 + w, 9)) for w in range(10)]
    responses, links = [], []
    rid = 0
    for w in range(10):
        for i in range(n // 10):
            rid += 1
            seg = 1 if i % 2 == 0 else 3
            submitted = None if seg == 1 else datetime(2024, 1, 1 + w, 12)
            tag = 1 if i % 4 < 2 else 2
            answer = 8 if tag == 1 else 4
            if w == 9 and i % 5:
                submitted = None
            responses.append((rid, 1, 100 + w, seg, answer, submitted))
            links.append((rid, tag, "Response"))
    tables = fixture_tables(spark, responses=responses, links=links)
    surveys_df = spark.createDataFrame(surveys, tables.surveys.schema)
    return tables.with_tables(surveys=surveys_df)


def test_risk_model_learns_planted_signal(spark):
    rows = risk_features(_synthetic(spark))
    train, test = rows.randomSplit([0.7, 0.3], seed=7)
    model = fit_risk_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.9


def test_anomaly_alert_flags_the_collapsed_survey(spark):
    alerts = {r.survey_id: r for r in participation_anomaly_alerts(_synthetic(spark)).collect()}
    assert alerts[109].alert
    assert not any(alerts[s].alert for s in range(100, 109))
    assert alerts[100].history_surveys == 0 and alerts[109].history_surveys == 9


def test_score_driver_finds_the_tag_effect(spark):
    rows = score_driver_analysis(_synthetic(spark)).collect()
    tag1 = next(r for r in rows if r.factor == "filter" and r.factor_id == 1)
    assert tag1.lift == 4.0 and abs(tag1.explained_share - 1.0) < 1e-9
    seg3 = next(r for r in rows if r.factor == "segment" and r.factor_id == 3)
    assert seg3.mean_without is None
