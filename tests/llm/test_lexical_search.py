"""Ranked search against a document-at-a-time scorer."""

import math
import os
import re

import pytest

from canvass.llm import lexical_search
from canvass.llm.lexical_search import run_lexical_search, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id bigint, text string, score string", "item_id bigint, text string, doc_id bigint"


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items):
    """The ten best documents of every item, from each document's terms in turn."""
    counted = [(i, terms(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in counted), sum(len(t) for _, t in counted)
    held = {}
    for _, t in counted:
        for term in set(t):
            held[term] = held.get(term, 0) + 1
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    result = []
    for item_id, asked in wanted.items():
        scores = []
        for doc_id, t in counted:
            m = 10 + 90 * len(t) * n_docs // n_terms if n_terms else 0
            score = 0
            for term in asked & set(t):
                tf = t.count(term)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)]
    return sorted(result, key=str)


def found(frame):
    assert frame.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.mark.parametrize("cells", [8_000_000, 60_000])
def test_benchmark_matches_plain_search(spark, test_data_dir, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "SHARD_CELLS", cells)
    for name in ("sf0.001", "odd"):
        folder = os.path.join(test_data_dir, name)
        docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
        assert found(run_lexical_search(spark, folder)) == plain_search(docs, items)


def test_ties_odd_texts_and_several_passes(spark, monkeypatch):
    docs = [(i, "the red fox", "x") for i in range(30)]
    docs += [(40, "Red  RED é ä red", "x"), (41, None, "x"), (42, "", "x"), (43, "?! --", "x"), (44, "fox " * 5000, "x"), (44, "fox " * 5000, "x"), (None, "red fox fox", "x")]
    items = [(1, "RED fox!", 0), (2, None, 0), (3, "...", 0), (4, "unknown", 0), (5, "fox", 0), (5, "É é ä", 0), (5, "fox", 0), (None, "red", 0)]
    expected = plain_search([d[:2] for d in docs], [i[:2] for i in items])
    frames = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS)
    assert found(search_documents(*frames)) == expected
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 1)
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 7)
    assert found(search_documents(*frames)) == expected


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "x")], DOCS), spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert search_documents(docs, items.limit(0)).count() == 0
    assert search_documents(docs.limit(0), items).count() == 0
