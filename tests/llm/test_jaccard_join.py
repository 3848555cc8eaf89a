"""The Jaccard join against brute force over all pairs."""

import os

import pytest

from canvass.llm import jaccard_join
from canvass.llm.jaccard_join import PIVOTS, link_documents, run_jaccard_join
from canvass.llm.shingles import set_id, shingle_set
from tests.llm.similar_texts import brute_force, corpus

SCHEMA = "doc_id bigint, text string, n string"


def expected_groups(docs):
    return brute_force(docs, 5, 75)


@pytest.mark.parametrize(("families", "size", "passages", "common"), [(12, 30, 150, 8), (3, 120, 60, 8), (40, 4, 0, 2), (3, 80, 100, 10**9)])
def test_groups_match_brute_force(spark, monkeypatch, families, size, passages, common):
    monkeypatch.setattr(jaccard_join, "COMMON_SETS", common)
    docs = corpus(families, families, size, passages)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs] + [(3, docs[3][1], "x")], SCHEMA).repartition(3)
    assert sorted(map(tuple, link_documents(frame).collect())) == expected_groups([*docs, docs[3]])


def test_first_set_past_the_pivots_meets_all_others(spark):
    """Made-up forms filled in differently; only two of each are alike enough to link."""
    families = {}
    for seed in range(5000):
        word = lambda *parts: "-".join(map(str, (seed, *parts)))
        template, alike = [word("t", i) for i in range(89)], [word("s", i) for i in range(3)]
        texts = [" ".join([*template, *(alike if k < 2 else []), *(word(k, i) for i in range(12 if k < 2 else 15))]) for k in range(12)]
        order = sorted(range(12), key=lambda k: set_id(shingle_set(texts[k], 5)))
        places = {order.index(0), order.index(1)}
        if PIVOTS in places:
            families.setdefault(frozenset(places), texts)
        if len(families) == 11:
            break
    assert len(families) == 11
    docs = list(enumerate(t for texts in families.values() for t in texts))
    expected = expected_groups(docs)
    assert len({c for *_, c in expected}) == 11 * 11
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], SCHEMA)
    assert sorted(map(tuple, link_documents(frame).collect())) == expected


def test_documents_match_brute_force(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.001")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(map(tuple, run_jaccard_join(spark, folder).collect())) == expected_groups(docs)


def test_empty_table(spark):
    assert link_documents(spark.createDataFrame([], SCHEMA)).count() == 0
