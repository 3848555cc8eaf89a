"""Files delivered to customers, confidential reports and weekly revisions: their laws."""

import csv
import glob

import pytest
from pyspark.sql import functions as F

from canvass.plans import jobs
from canvass.plans.confidential import confidential_segment_report
from canvass.plans.jobs import customer_deliveries
from canvass.plans.reports import segment_report
from canvass.plans.revisions import first_run_day, weekly_report_revisions
from canvass.operators.cells import CELL_KEYS, cell_totals
from canvass.sources.tables import read_parquet_tables
from tests.fixture import fixture_tables
from tests.oracle import data_dir


def delivered(out, customer, report):
    """The rows of a customer's file; there must be exactly one."""
    [path] = glob.glob(f"{out}/customer_id={customer}/report={report}/part-*")
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def people(spark, customers, owners):
    return spark.createDataFrame([(c,) for c in customers], "customer_id bigint"), spark.createDataFrame(owners, "organization_id bigint, customer_id bigint")


def test_deliveries_replace_the_files_of_the_run_before(spark, tmp_path, monkeypatch):
    tables, out = fixture_tables(spark), str(tmp_path / "out")
    first = customer_deliveries(tables, *people(spark, [7, 8, 9], [(1, 7), (2, 8)]), out).collect()
    assert {(r.customer_id, r.report) for r in first} == {(c, r) for c in (7, 8, 9) for r in jobs.EXPORT_REPORTS}
    for row in first:
        assert len(delivered(out, row.customer_id, row.report)) == row.rows_written + 1
    report = segment_report(tables, [1]).orderBy("survey_id", "filter_id", "segment_id").collect()
    header, *rows = delivered(out, 7, "segment_report")
    assert header[:4] == ["Question", "Date Asked", "Filter", "Segment"]
    assert [r[:4] for r in rows] == [[r.prompt, str(r.survey_day), r.filter_label, r.segment_label] for r in report]
    assert len(delivered(out, 9, "scale_counts")) == 1

    before = {(c, r): delivered(out, c, r) for c in (7, 8, 9) for r in jobs.EXPORT_REPORTS}
    monkeypatch.setattr(jobs, "csv_line", lambda *columns: F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        customer_deliveries(tables, *people(spark, [7, 8, 9], [(2, 7), (1, 8)]), out)
    monkeypatch.undo()
    assert {(c, r): delivered(out, c, r) for c in (7, 8, 9) for r in jobs.EXPORT_REPORTS} == before

    # Customer 8 has left, and its organization belongs to customer 9.
    second = customer_deliveries(tables, *people(spark, [7, 9], [(1, 7), (2, 9)]), out).collect()
    assert {r.customer_id for r in second} == {7, 9}
    assert delivered(out, 9, "segment_report") == before[8, "segment_report"]
    assert all(len(delivered(out, 8, r)) == 1 for r in jobs.EXPORT_REPORTS)


def test_a_higher_bound_withholds_more(spark):
    tables = read_parquet_tables(spark, data_dir("odd"))
    released = [{r[:4] for r in confidential_segment_report(tables, k).where("NOT withheld").collect()} for k in (1, 2, 3, 5, 9)]
    assert len(released[0]) > len(released[-1])
    assert all(more >= fewer for more, fewer in zip(released, released[1:]))


def test_withheld_answers_reach_no_row(spark):
    tables = read_parquet_tables(spark, data_dir("odd"))
    report = confidential_segment_report(tables).cache()
    links = tables.filterships.where("source_type = 'Response'").select(F.col("source_id").alias("id"), "filter_id")
    placed = tables.responses.join(links, "id").join(report.select(*CELL_KEYS, "withheld"), CELL_KEYS)
    hidden = placed.groupBy("id").agg(F.every("withheld").alias("hidden")).where("hidden")
    changed = tables.responses.join(hidden, "id", "left").withColumn("question_response_integer", F.when(F.col("hidden"), 10 - F.col("question_response_integer")).otherwise(F.col("question_response_integer")))
    assert hidden.count() > 0
    after = confidential_segment_report(tables.with_tables(responses=changed.select(tables.responses.columns)))
    # Sums of doubles depend on their order in the last digits.
    rounded = F.round("avg_score_segment_filter", 9)
    rows = [sorted(map(str, r.withColumn("avg_score_segment_filter", rounded).collect())) for r in (report, after)]
    assert rows[0] == rows[1]


def test_latest_revisions_are_the_cells_of_today(spark):
    tables = read_parquet_tables(spark, data_dir("odd"))
    latest = weekly_report_revisions(tables).groupBy(*CELL_KEYS).agg(F.max_by(F.struct("responses", "submitted"), "run_at").alias("now")).select(*CELL_KEYS, "now.*")
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, cell_totals(tables).drop("score_sum").collect()))


def test_runs_see_what_happened_up_to_their_minute(spark):
    times = ["2018-05-01 00:00:00", "2019-07-09 17:00:00", "2019-07-09 17:00:00.000001", "2019-07-16 17:00:00", "2019-07-17 00:00:00", "2019-07-22 23:59:59"]
    frame = spark.createDataFrame([(t,) for t in times], "t string").select(first_run_day(F.col("t").cast("timestamp_ntz")).cast("string"))
    assert [r[0] for r in frame.collect()] == ["2019-07-09", "2019-07-09", "2019-07-16", "2019-07-16", "2019-07-23", "2019-07-23"]
