"""Nearest neighbours against brute force."""

import os

import numpy as np
from pyspark.sql import functions as F

from canvass.llm import vector_search
from canvass.llm.vector_search import run_vector_search, search_vectors

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def neighbours(vectors, query_id):
    """Brute force: (distance, id) of the ten nearest."""
    query = np.array(vectors[query_id], np.float64)
    others = [(float(np.sqrt(((np.array(v, np.float64) - query) ** 2).sum())), i) for i, v in vectors.items() if i != query_id]
    return sorted(others)[:10]


def found_by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_recall_on_embeddings(spark, test_data_dir, monkeypatch):
    folder = os.path.join(test_data_dir, "sf0.1")
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding}
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 700)
    found = found_by_query(run_vector_search(spark, folder).collect())
    assert set(found) == {i for i in vectors if i % 100 == 0}
    hits = 0
    for query_id, rows in found.items():
        truth = neighbours(vectors, query_id)
        assert len(rows) == 10
        assert all(abs(score - np.linalg.norm(np.subtract(vectors[i], vectors[query_id], dtype=np.float64))) < 1e-12 for score, i in rows)
        hits += len({i for _, i in truth} & {i for _, i in rows})
    assert hits >= 0.9 * 10 * len(found)


def test_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0], "x") for i in range(40)] + [(40, [3.0, 2.0], "x"), (41, [1.0, 2.0, 3.0], "x"), (41, [1.0, 2.0, 3.0], "x"), (42, [1.0, 2.0, 4.0], "x")]
    rows += [(50, None, "x"), (51, [0.0, 0.0], "x"), (52, [1.0, None], "x"), (53, [1.0, float("nan")], "x"), (54, [float("inf"), 1.0], "x"), (55, [], "x"), (None, [1.0, 1.0], "x")]
    found = found_by_query(search_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(5, 40, 41, 51)).collect())
    assert found == {
        5: [(0.0, i) for i in (0, 1, 2, 3, 4, 6, 7, 8, 9, 10)],
        40: [(2.0, i) for i in range(10)],
        41: [(1.0, 42)],
    }


def test_empty_table(spark):
    assert search_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
