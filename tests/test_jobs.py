"""Write jobs: CSV round trips, per-organization replacement and the validated load."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from canvass.plans.jobs import all_organizations_export, organization_report_run
from canvass.sinks.csv_reports import CSV_OPTIONS
from canvass.sources.load import MissingColumnError, survey_tables_load
from canvass.sources.schemas import SCHEMAS, TABLE_NAMES
from canvass.sources.tables import read_parquet_tables
from tests.fixture import FILTERS, fixture_tables


def _scratch():
    return tempfile.mkdtemp(prefix="canvass-test-")


def _read_csv(spark, path):
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)


def test_weekly_files_have_display_headers_and_order(spark):
    # Made-up tag label with quotes, a comma and surrounding spaces.
    filters = [(1, 1, ' Remote, "hybrid" '), *FILTERS[1:]]
    out = _scratch()
    tables = fixture_tables(spark, filters=filters)
    rows = organization_report_run(tables, 1, out)
    assert rows.count() == 8
    report = _read_csv(spark, f"{out}/report.csv")
    assert report.columns == [
        "Question", "Date Asked", "Filter", "Segment", "Avg Score by Segment&Filter",
        "Participation rate", "Org Avg Participation Rate",
    ]
    got = report.collect()
    assert len(got) == 8
    assert got[0]["Filter"] == ' Remote, "hybrid" '
    assert got[0]["Date Asked"] == "2024-01-02"
    # Blank for a missing score, Infinity for the undefined label pair.
    scores = [r["Avg Score by Segment&Filter"] for r in got]
    assert None in scores and "Infinity" in scores
    assert len(glob.glob(f"{out}/report.csv/*.csv")) == 1
    scale = _read_csv(spark, f"{out}/scale_score.csv")
    assert scale.columns == ["date", *[str(v) for v in range(1, 11)], "nan"]
    assert [r["date"] for r in scale.collect()] == ["2024-01-02", "2024-01-09"]
    boolean = _read_csv(spark, f"{out}/boolean_pct.csv")
    assert boolean.columns == ["date", "0", "1", "nan"]
    # A second run replaces the files instead of adding to them.
    organization_report_run(tables, 1, out)
    assert _read_csv(spark, f"{out}/report.csv").count() == 8


def test_organization_without_tags_writes_header_only_report(spark):
    out = _scratch()
    tables = fixture_tables(spark, filters=[(3, 2, "Remote")])
    assert organization_report_run(tables, 1, out).count() == 0
    lines = open(glob.glob(f"{out}/report.csv/*.csv")[0], encoding="utf-8").read().splitlines()
    assert lines[0].startswith("Question,Date Asked")
    assert len(lines) == 1


def test_export_replaces_only_the_organizations_written(spark):
    out = _scratch()
    tables = fixture_tables(spark)
    manifest = {(r.organization_id, r.report): r.rows_written for r in all_organizations_export(tables, out).collect()}
    assert manifest[(1, "segment_report")] == 8
    assert manifest[(2, "segment_report")] == 1
    assert manifest[(1, "scale_counts")] == 2
    assert (2, "boolean_counts") not in manifest
    org1 = sorted(glob.glob(f"{out}/segment_report/organization_id=1/*.csv"))
    before = [open(f, encoding="utf-8").read() for f in org1]
    # Rewrite organization 2 only; organization 1's files stay as they were.
    all_organizations_export(tables, out, organizations=[2])
    assert sorted(glob.glob(f"{out}/segment_report/organization_id=1/*.csv")) == org1
    assert [open(f, encoding="utf-8").read() for f in org1] == before
    org1_rows = _read_csv(spark, f"{out}/segment_report/organization_id=1").collect()
    assert [(int(r.survey_id), int(r.filter_id), int(r.segment_id)) for r in org1_rows] == sorted(
        (int(r.survey_id), int(r.filter_id), int(r.segment_id)) for r in org1_rows
    )


def _write_csv_tables(spark, tables, folder, drop=None):
    for name in TABLE_NAMES:
        df = tables.table(name)
        if drop and name == drop[0]:
            df = df.drop(drop[1])
        df.select([F.col(c).cast("string") for c in df.columns]).coalesce(1).write.options(**CSV_OPTIONS).csv(
            f"{folder}/{name}.csv"
        )


def test_load_quarantines_unreadable_rows(spark):
    src = _scratch()
    tables = fixture_tables(spark)
    # Made-up corrupt rows: an id that is not a number and a response with no id.
    bad = spark.createDataFrame(
        [("x1", "1", "101", "1", "5", None, "2024-01-01 00:00:00", "2024-01-01 00:00:00"),
         (None, "1", "101", "1", "5", None, "2024-01-01 00:00:00", "2024-01-01 00:00:00"),
         ("99", "1", "101", "1", "seven", None, "2024-01-01 00:00:00", "2024-01-01 00:00:00")],
        ", ".join(f"{f.name} string" for f in SCHEMAS["responses"].fields),
    )
    responses = tables.responses.select([F.col(c).cast("string") for c in tables.responses.columns]).unionByName(bad)
    _write_csv_tables(spark, tables.with_tables(responses=responses), src)
    snap = os.path.join(_scratch(), "snapshot")
    counts = {r.table_name: r for r in survey_tables_load(spark, src, snap, fmt="csv").collect()}
    assert set(counts) == set(TABLE_NAMES)
    r = counts["responses"]
    assert (r.rows_read, r.rows_written, r.rows_rejected) == (18, 15, 3)
    assert counts["filterships"].rows_rejected == 0
    reasons = sorted(x.reason for x in spark.read.parquet(f"{snap}/_rejected/responses.parquet").collect())
    assert reasons == ["null id", "unreadable id", "unreadable question_response_integer"]
    loaded = read_parquet_tables(spark, snap)
    assert loaded.responses.schema == SCHEMAS["responses"]
    assert sorted(loaded.responses.collect()) == sorted(tables.responses.collect())
    assert loaded.filterships.count() == tables.filterships.count()


def test_texts_survive_writing_and_loading(spark):
    src, snap = _scratch(), os.path.join(_scratch(), "snapshot")
    # Made-up labels that CSV has to quote.
    labels = ['Remote "hybrid", EU', "two\nlines", " spaces ", "Außendienst", '"', "a\\b"]
    filters = spark.createDataFrame([(i, 1, label) for i, label in enumerate(labels)], SCHEMAS["filters"])
    _write_csv_tables(spark, fixture_tables(spark).with_tables(filters=filters), src)
    survey_tables_load(spark, src, snap, fmt="csv")
    assert sorted(read_parquet_tables(spark, snap).filters.collect()) == sorted(filters.collect())


def test_an_emptied_organization_keeps_no_old_rows(spark):
    out = _scratch()
    tables = fixture_tables(spark)
    all_organizations_export(tables, out, [1, 2])
    emptied = tables.with_tables(responses=tables.responses.where("organization_id <> 2"))
    manifest = all_organizations_export(emptied, out, [1, 2])
    assert {r.organization_id for r in manifest.collect()} == {1}
    for name in ("segment_report", "scale_counts"):
        (line,) = spark.read.text(f"{out}/{name}/organization_id=2").collect()
        assert line.value.startswith("survey_id,")


def test_load_fails_on_missing_column(spark):
    src = _scratch()
    _write_csv_tables(spark, fixture_tables(spark), src, drop=("segments", "label"))
    with pytest.raises(MissingColumnError, match="segments: missing column"):
        survey_tables_load(spark, src, os.path.join(_scratch(), "snapshot"), fmt="csv")


def test_command_line_lists_and_runs_queries(spark, capsys, tmp_path):
    from canvass.__main__ import main
    from tests.oracle import data_dir

    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "segment_report" in names and "scale_answer_shares" in names
    out = str(tmp_path / "same_day.parquet")
    assert main(["query", "same_day_surveys", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
