"""Tag overlaps from stored summaries against exact counts."""

from datetime import date

from pyspark.sql import functions as F

from canvass.plans.overlap import SUMMARY_SCHEMA, run_tag_overlap_for_period, summarize_tags, tag_overlap
from canvass.sources.tables import read_parquet_tables
from tests.oracle import data_dir, duckdb_rows

CARRIED_SQL = """
SELECT DISTINCT r.organization_id, l.filter_id, r.id FROM responses r
JOIN filterships l ON l.source_id = r.id AND l.source_type = 'Response'
JOIN filters f ON f.id = l.filter_id AND f.organization_id = r.organization_id
WHERE r.created_at >= '{}' AND r.created_at < '{}'
"""


def exact(path, first, after):
    carriers = {}
    for organization, tag, response in duckdb_rows(CARRIED_SQL.format(first, after), path)[1]:
        carriers.setdefault((organization, tag), set()).add(response)
    return {
        (o, a, b): (len(x), len(y), len(x & y), len(x | y))
        for (o, a), x in carriers.items() for (p, b), y in carriers.items() if o == p and a < b
    }


def assert_close(rows, expected):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert found.keys() == expected.keys() and found
    for place in range(4):
        near = sum(abs(found[k][place] - expected[k][place]) <= 0.05 * expected[k][3] for k in expected)
        assert near >= 0.95 * len(expected)


def test_estimates_are_close_to_exact_counts(spark):
    for name in ("odd", "sf0.001", "sf0.01"):
        rows = run_tag_overlap_for_period(spark, data_dir(name)).collect()
        assert_close(rows, exact(data_dir(name), "2020-01-01", "2020-07-01"))


def test_other_periods_and_a_month_summarized_again(spark, tmp_path):
    tables = read_parquet_tables(spark, data_dir("odd"))
    path = str(tmp_path / "summaries")
    april = F.month("created_at") == 4
    summarize_tags(tables.with_tables(responses=tables.responses.where(~april)), path)
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    assert tag_overlap(summaries, date(2020, 4, 1), date(2020, 4, 1)).count() == 0
    summarize_tags(tables, path, (date(2020, 4, 1), date(2020, 4, 1)))
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    for first, last, after in (((2020, 4), (2020, 4), "2020-05-01"), ((2019, 11), (2020, 5), "2020-06-01")):
        assert_close(tag_overlap(summaries, date(*first, 1), date(*last, 1)).collect(), exact(data_dir("odd"), date(*first, 1), after))
