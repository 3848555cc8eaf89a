"""Removal of repeated lines against reference SQL and a brute-force version."""

import hashlib
import os
import random
from collections import defaultdict

import duckdb
import pytest

from canvass.llm.line_dedup import LINE_DEDUP_SQL, drop_repeated_lines, repeated_line_bitmaps, run_line_dedup

SCHEMA = "doc_id bigint, text string, n_lines string"


def brute_force(rows):
    """The kept text of each row."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip("\t\n\x0b\x0c\r "))

    holders = defaultdict(set)
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    drops = {k: max(d) for k, d in holders.items() if len(k) >= 20 and len(d) >= 3}
    return {(i, t): "\n".join(x for x in (t or "").split("\n") if drops.get(key(x), i) == i) for i, t, _ in rows}


def test_lines_of_every_kind(spark):
    rng = random.Random(5)
    parts = ["A line of the licence text", " a LINE of the licence text\t", "short", "", "é" * 20, "É" * 20, "é" * 19, "another line that is long enough", "x" * 5000]
    rows = [(i, "\n".join(rng.choice(parts) for _ in range(rng.randint(1, 80))), "x") for i in range(60)]
    rows += [(100, None, "x"), (101, "", "x"), (102, "\n\n", "x"), rows[3], rows[3], (4, parts[0], "x")]
    result = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = brute_force(rows)
    assert sorted((r.doc_id, r.text or "") for r in result) == sorted((i, expected[i, t]) for i, t, _ in rows)
    for r in result:
        assert r.n_lines - r.n_dropped == (len(r.text.split("\n")) if r.text else r.n_lines - r.n_dropped)


def test_bitmaps_hold_the_dropped_lines(spark):
    line = "this line stands in three documents"
    rows = [(i, "\n".join(["own"] * (30 + i) + [line]), None) for i in range(3)]
    found = {r.doc_id: (r.n_dropped, list(r.dropped)) for r in repeated_line_bitmaps(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: (1, [1 << 30]), 1: (1, [1 << 31])}


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_documents_match_reference_sql(spark, test_data_dir, folder):
    path = os.path.join(test_data_dir, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
    assert sorted(map(tuple, run_line_dedup(spark, path).collect())) == sorted(con.execute(LINE_DEDUP_SQL).fetchall())


def test_digest_of_an_empty_remainder(spark, tmp_path):
    spark.createDataFrame([(1, None, None)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = run_line_dedup(spark, str(tmp_path)).collect()
    assert (row.n_lines, row.n_dropped, row.kept_sha256) == (1, 0, hashlib.sha256(b"").hexdigest())
