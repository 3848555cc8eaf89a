"""Helpers to compare Spark results with DuckDB over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "questions", "survey_templates", "surveys", "segments", "filters", "responses", "filterships",
)


def data_dir(name: str) -> str:
    """Folder of one data set (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(sql: str, path: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a DuckDB query over views of the parquet tables."""
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:.6f}" if math.isfinite(v) else str(v)))
        else:
            out.append((0, repr(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected_sql: str, path: str, key: list[str] | None = None) -> None:
    """The Spark result has the same columns and multiset of rows as the SQL in DuckDB.

    Floats are compared to 1e-9 (sums of doubles depend on their order); rows are
    matched after sorting on ``key`` (default all columns, floats rounded).
    """
    names, expected = duckdb_rows(expected_sql, path)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    idx = [names.index(c) for c in (key or names)]
    got.sort(key=lambda r: _key(tuple(r[i] for i in idx)))
    exp.sort(key=lambda r: _key(tuple(r[i] for i in idx)))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (a, b) in enumerate(zip(got, exp)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs:\n spark  {a}\n duckdb {b}")
