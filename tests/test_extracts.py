"""The stored copy of a live responses table."""

import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from canvass.plans.extracts import ResponseCopy
from canvass.sources.load import read_source
from tests.fixture import fixture_tables

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
# Made-up times of change.
EARLY, LATE = datetime(2024, 3, 1), datetime(2024, 3, 2)


def at(responses, moment):
    return responses.withColumn("updated_at", F.lit(moment).cast("timestamp_ntz"))


def counts(row):
    return tuple(row)[:5]


def test_changes_new_rows_and_repeats(spark, tmp_path):
    first = at(fixture_tables(spark).responses, EARLY)
    copy = ResponseCopy(spark, str(tmp_path), range_ids=5)
    assert copy.read().count() == 0 and copy.last() is None
    submitted = first.where("submitted_at IS NOT NULL").count()
    assert counts(copy.extract(first)) == (1, 15, 0, 15, submitted)
    assert counts(copy.extract(first)) == (2, 0, 0, 15, submitted)
    # Response 3 is submitted later, 31 is new, and 7 comes with an older state.
    changed = at(first.where("id = 3"), LATE).withColumn("submitted_at", F.col("updated_at"))
    new = at(first.where("id = 1").withColumn("id", F.lit(31).cast("long")), LATE)
    old = at(first.where("id = 7"), EARLY - timedelta(minutes=5)).withColumn("question_response_integer", F.lit(1))
    now = first.where("id NOT IN (3, 7)").union(changed).union(new)
    assert counts(copy.extract(now.union(old))) == (3, 1, 1, 16, submitted + 2)
    assert sorted(copy.read().collect()) == sorted(now.union(first.where("id = 7")).collect())
    assert sorted(counts(r)[0] for r in copy.history().collect()) == [1, 2, 3]


def test_only_ranges_with_changes_are_read_and_written(spark, tmp_path):
    first = at(fixture_tables(spark).responses, EARLY)
    copy = ResponseCopy(spark, str(tmp_path), range_ids=5)
    copy.extract(first)
    last = copy.extract(at(first.where("id = 7"), LATE))
    assert {r.id_range: r.run_number for r in last.ranges} == {0: 1, 1: 2, 2: 1, 3: 1}
    assert copy.read().count() == 15


def test_late_rows_are_found_by_the_overlap(spark, tmp_path):
    first = at(fixture_tables(spark).responses, EARLY)
    copy = ResponseCopy(spark, str(tmp_path), overlap=timedelta(minutes=10))
    copy.extract(first.where("id > 2"))
    late = at(first.where("id = 1"), EARLY - timedelta(minutes=9)).union(at(first.where("id = 2"), EARLY - timedelta(minutes=11)))
    assert counts(copy.extract(late))[:3] == (2, 1, 0)


def test_a_failed_extract_is_run_again(spark, tmp_path, monkeypatch):
    first = at(fixture_tables(spark).responses, EARLY)
    later = first.where("id <> 3").union(at(first.where("id = 3"), LATE))
    copy = ResponseCopy(spark, str(tmp_path), range_ids=5)
    copy.extract(first)
    # The ranges are written, the row of the log is not.
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("lost")))
    with pytest.raises(RuntimeError, match="lost"):
        copy.extract(later)
    monkeypatch.undo()
    assert copy.last().run_number == 1
    assert sorted(copy.read().collect()) == sorted(first.collect())
    assert counts(copy.extract(later))[:4] == (2, 0, 1, 15)
    assert sorted(copy.read().collect()) == sorted(later.collect())


def test_a_database_returns_only_changed_rows(spark, tmp_path):
    url = f"jdbc:derby:memory:canvass_{uuid.uuid4().hex[:8]};create=true"
    first = at(fixture_tables(spark).responses, EARLY)

    def store(rows, mode):
        rows.select([F.col(c).alias(c.upper()) for c in rows.columns]).write.options(**DRIVER).mode(mode).jdbc(url, "RESPONSES")

    copy = ResponseCopy(spark, str(tmp_path), overlap=timedelta(0))
    store(first, "overwrite")
    copy.extract(read_source(spark, "responses", url, "jdbc", DRIVER, 2))
    new = at(first.where("id = 1").withColumn("id", F.lit(31).cast("long")), LATE)
    store(new, "append")
    live = read_source(spark, "responses", url, "jdbc", DRIVER, 2)
    plan = copy.changes(live, copy.last().bookmark)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(UPDATED_AT" in plan.split("PushedFilters")[1], plan
    assert counts(copy.extract(live))[:4] == (2, 1, 0, 16)
    assert spark.read.parquet(f"{tmp_path}/changes/run_number=2").count() == 1
    assert sorted(copy.read().collect()) == sorted(first.union(new).collect())
