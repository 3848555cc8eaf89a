"""Label normalisation and the session helpers."""

import os
from types import SimpleNamespace

import pytest

from canvass.plans.quality import label_variants
from canvass.plans.reports import label_pair_scores
from canvass.session import checkpoint_root, materialise, new_run_folder, working_copy
from tests.fixture import FILTERS, SEGMENTS, fixture_tables


def test_label_variants_fold_unicode_case_and_outer_white_space(spark):
    # Made-up labels: one team spelled four ways, plus an unrelated label.
    segments = [(1, 1, "ÉQUIPE"), (2, 1, " équipe"), (3, 1, "Équipe\t"), (4, 1, "équipe"), (5, 1, "Sales"), (6, 2, "ÉQUIPE")]
    tables = fixture_tables(spark).with_tables(
        segments=spark.createDataFrame(segments, "id BIGINT, organization_id BIGINT, label STRING")
    )
    rows = [r for r in label_variants(tables).collect() if r.kind == "segment"]
    assert len(rows) == 1
    (row,) = rows
    assert (row.organization_id, row.normalized_label, row.variants, row.ids) == (1, "équipe", 4, 4)
    assert row.raw_labels == sorted(["ÉQUIPE", " équipe", "Équipe\t", "équipe"])


def test_normalized_pair_scores_ignore_case_and_outer_spaces(spark):
    base = sorted(label_pair_scores(fixture_tables(spark), normalize=True).collect())
    segments = [(i, o, f"  {label.upper()} ") for i, o, label in SEGMENTS]
    filters = [(i, o, label.lower() + "\t") for i, o, label in FILTERS]
    tables = fixture_tables(spark, filters=filters).with_tables(
        segments=spark.createDataFrame(segments, "id BIGINT, organization_id BIGINT, label STRING")
    )
    assert sorted(label_pair_scores(tables, normalize=True).collect()) == base


def test_a_sharp_s_equals_a_double_one(spark):
    segments = [(1, 1, "Außendienst"), (2, 1, "AUSSENDIENST")]
    tables = fixture_tables(spark).with_tables(
        segments=spark.createDataFrame(segments, "id BIGINT, organization_id BIGINT, label STRING")
    )
    assert [r.variants for r in label_variants(tables).collect() if r.kind == "segment"] == [2]


def test_a_local_working_folder_is_refused_on_a_cluster():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/home/user/spark-warehouse"}
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_a_working_copy_is_removed(spark):
    with working_copy(spark.range(5), "test_copy") as copy:
        assert copy.count() == 5
        (folder,) = {os.path.dirname(f.removeprefix("file://")) for f in copy.inputFiles()}
    assert not os.path.exists(folder)


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialise_keeps_rows_and_schema(spark):
    df = fixture_tables(spark).responses
    copy = materialise(df, "test_copy")
    assert copy.schema == df.schema
    assert sorted(copy.collect()) == sorted(df.collect())
    assert "InMemoryFileIndex" in copy._jdf.queryExecution().executedPlan().toString() or copy.inputFiles()
