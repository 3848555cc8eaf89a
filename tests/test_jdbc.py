"""JDBC reads through an embedded in-memory Derby database (inside the Spark JVM, no
server): the reports read over JDBC equal the reports read from the same rows in memory."""

import os
import tempfile
import uuid

from pyspark.sql import functions as F

from canvass.plans.distributions import answer_counts
from canvass.plans.reports import segment_report
from canvass.sources.load import survey_tables_load
from canvass.sources.schemas import TABLE_NAMES
from canvass.sources.tables import read_jdbc_tables, read_parquet_tables
from tests.fixture import fixture_tables

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _database(spark, tables):
    url = f"jdbc:derby:memory:canvass_{uuid.uuid4().hex[:8]};create=true"
    for name in TABLE_NAMES:
        df = tables.table(name)
        # Upper-case column names so the unquoted names in queries resolve in Derby.
        strings = ", ".join(f"{f.name.upper()} VARCHAR(8000)" for f in df.schema.fields if f.dataType.typeName() == "string")
        writer = df.select([F.col(c).alias(c.upper()) for c in df.columns]).write.options(**DRIVER)
        if strings:
            writer = writer.option("createTableColumnTypes", strings)
        writer.jdbc(url, name.upper())
    return url


def test_reports_over_jdbc_equal_in_memory(spark):
    tables = fixture_tables(spark)
    url = _database(spark, tables)
    jdbc = read_jdbc_tables(spark, url, DRIVER, num_partitions=3)
    assert jdbc.responses.schema == tables.responses.schema
    assert jdbc.responses.rdd.getNumPartitions() == 3
    assert sorted(segment_report(jdbc).collect()) == sorted(segment_report(tables).collect())
    assert sorted(answer_counts(jdbc, "scale").collect()) == sorted(answer_counts(tables, "scale").collect())


def test_load_from_jdbc_writes_the_same_snapshot(spark):
    tables = fixture_tables(spark)
    url = _database(spark, tables)
    snap = os.path.join(tempfile.mkdtemp(prefix="canvass-jdbc-"), "snapshot")
    counts = {r.table_name: r for r in survey_tables_load(spark, url, snap, fmt="jdbc", jdbc_properties=DRIVER).collect()}
    assert counts["responses"].rows_written == 15 and counts["filterships"].rows_written == 18
    loaded = read_parquet_tables(spark, snap)
    assert sorted(loaded.responses.collect()) == sorted(tables.responses.collect())


def test_only_the_links_of_one_organization_are_read(spark):
    tables = fixture_tables(spark)
    jdbc = read_jdbc_tables(spark, _database(spark, tables), DRIVER, num_partitions=2, organizations=[2])
    assert sorted(r.source_id for r in jdbc.filterships.collect()) == [5, 15]
    assert sorted(segment_report(jdbc).collect()) == sorted(segment_report(tables, [2]).collect())
