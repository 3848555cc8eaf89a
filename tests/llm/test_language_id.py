"""Language identification by held-out accuracy and on odd texts."""

import os

import numpy as np

from canvass.llm.language_id import DIMENSIONS, identify_languages, language_prototypes, predict, run_language_id, text_vectors

SCHEMA = "doc_id bigint, text string, lang string, score string"


def test_held_out_documents_are_recognised(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = run_language_id(spark, folder).collect()
    assert len(rows) == len(truth)
    held_out = [r.lang_pred == truth[r.doc_id] for r in rows if r.held_out]
    assert len(held_out) > 100
    assert np.mean(held_out) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    rows = [(1, "the cat and the hat", "en", None), (2, "der Hund und die Katze", "de", None), (3, "no language", None, None), (4, None, "fr", None)]
    prototypes = language_prototypes(spark.createDataFrame(rows, SCHEMA))
    assert set(prototypes) == {"en", "de"}
    odd = [(1, None), (2, ""), (3, "123 !?\n"), (4, "THE HAT"), (4, "THE HAT"), (5, "und die " * 50_000), (6, "日本"), (None, "a")]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in odd], SCHEMA)
    found = sorted(((r.doc_id or 0, r.lang_pred, r.score) for r in identify_languages(docs, prototypes).collect()))
    assert [f[:2] for f in found[1:7]] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "de")]
    assert found[1][2] == 0
    assert len(found) == len(odd)


def test_one_letter_is_enough():
    names = ["de", "en"]
    prototypes = dict(zip(names, text_vectors(["ich und du", "a cat and a hat"]), strict=True))
    found, score = predict(["A", "5 a", " a!", "5 !", " "], prototypes)
    assert found == ["en"] * 3 + ["und"] * 2
    assert (score[:3] > 0).all()
    assert not score[3:].any()


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert language_prototypes(empty) == {}
    assert identify_languages(empty, {}).count() == 0
    (row,) = identify_languages(spark.createDataFrame([(1, "text", None, None)], SCHEMA), {}).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_languages(empty, {"en": np.ones(DIMENSIONS)}).count() == 0
