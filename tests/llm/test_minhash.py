"""Near duplicates against brute force over all pairs."""

import os

import numpy as np
import pytest

from canvass.llm.minhash import _possible_pairs, _prefixes, near_duplicates, run_near_duplicates, signature
from canvass.llm.shingles import shingle_set
from tests.llm.similar_texts import brute_force, corpus

SCHEMA = "doc_id bigint, text string, n string"


def expected(docs):
    return sorted((*row, row[0] == row[2]) for row in brute_force(docs, 2, 80))


@pytest.mark.parametrize(("families", "size", "passages", "most_edits"), [(12, 30, 150, 12), (3, 120, 60, 10), (40, 4, 0, 20), (4, 90, 0, 8)])
def test_groups_match_brute_force(spark, families, size, passages, most_edits):
    docs = corpus(families + size, families, size, passages, most_edits)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs] + [(3, docs[3][1], "x")], SCHEMA).repartition(3)
    assert sorted(map(tuple, near_duplicates(frame).collect())) == expected([*docs, docs[3]])


def test_documents_match_brute_force(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.001")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(map(tuple, run_near_duplicates(spark, folder).collect())) == expected(docs)


def test_rows_without_id_and_empty_table(spark):
    rows = [(4, "a b c", "x"), (None, "A b c", "x"), (None, "something else", "x"), (7, None, "x")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(4, 2, 4, True), (None, 2, 4, False), (None, 1, None, True), (7, 0, 7, True)], key=str)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_just_short_of_the_similarity_are_not_compared(spark):
    # Made-up texts of 200 word pairs; each has ten words of its own.
    rng = np.random.default_rng(7)
    texts = []
    for i in range(40):
        own = set((20 * np.arange(10) + rng.integers(1, 19, 10)).tolist())
        texts.append((i, " ".join(f"own{i}x{w}" if w in own else f"w{w}" for w in range(201))))
    prefixes = _prefixes(spark.createDataFrame(texts, "set_id bigint, text string").coalesce(1))
    none = spark.createDataFrame([], "a bigint, b bigint")
    assert _possible_pairs(prefixes, none, None).count() < 40


def test_signatures_estimate_the_similarity():
    rng = np.random.default_rng(5)
    for shared in (50, 200, 350):
        words = [f"w{i}" for i in rng.permutation(100_000)]
        a, b = (shingle_set(" ".join(words[start : start + 401]), 2) for start in (0, 400 - shared))
        assert abs((signature(a) == signature(b)).mean() - shared / (800 - shared)) < 0.12


def test_long_words_and_texts_have_one_hash_wherever_they_are_cut():
    long_word, filler = "x" * 1_200_000, "b c " * 100_000
    assert set(shingle_set(f"a {long_word} d", 2)) <= set(shingle_set(f"{filler} a {long_word} d {filler}", 2))
    assert len(shingle_set(filler, 2)) == 2
