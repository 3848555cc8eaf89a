"""Benchmark passages in documents against a brute-force edit distance."""

import random

from canvass.llm import decontamination
from canvass.llm.decontamination import character_masks, error_budget, find_benchmark_passages, line_runs, nearest_distance, normalise, pieces

DOCS = "doc_id bigint, text string, item_id string"
ITEMS = "item_id bigint, text string, doc_id string"


def edits_to_substring(pattern, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        above, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(above[j - 1] + (c != d), above[j] + 1, row[-1] + 1))
    return min(row)


def test_distance_matches_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(low, 25))) for low in (1, 0))
        assert nearest_distance(character_masks(pattern), len(pattern), text) == edits_to_substring(pattern, text)


def test_pieces_cover_the_item():
    item = normalise("one two three four five six seven eight nine ten")
    assert "".join(p for _, p in pieces(item)) == item
    assert len(pieces(item)) == error_budget(item) + 1


def test_line_runs_are_the_shortest_long_enough():
    long, short = "a line that is long enough to be searched alone", "a shorter line of text"
    assert line_runs(f"{long}\n\n{short}\n{short} too\n{long}\nend") == [long, f"{short}\n{short} too", f"{short} too\n{long}", long]
    assert line_runs(short) == line_runs("") == []


def test_edited_copies_are_found_and_others_are_not(spark, monkeypatch):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9)))
    items = [(i, " ".join(word() for _ in range(rng.randint(2, 40)))) for i in range(40)]
    docs = []
    for doc_id in range(120):
        text = list(" ".join(word() for _ in range(60)))
        if doc_id % 3:
            copy = list(items[doc_id % 40][1].upper())
            for _ in range(rng.randint(0, 9)):
                copy[rng.randrange(len(copy))] = rng.choice(["", "x", "yz"])
            text[100:100] = f". {''.join(copy)}! "
        docs.append((doc_id, "".join(text)))
    docs += [(900, None), (901, ""), (902, items[3][1]), (902, items[3][1]), (903, "z " * 100_000 + items[5][1])]
    expected = set()
    for doc_id, text in docs[:-1]:
        for item_id, item in items:
            distance = edits_to_substring(normalise(item), normalise(text))
            if distance <= error_budget(normalise(item)):
                expected.add((doc_id, item_id, distance))
    frame = spark.createDataFrame([(*d, "x") for d in docs], DOCS)
    benchmark = spark.createDataFrame([(*i, "x") for i in [*items, (50, None), (51, " ?!"), (None, "abc"), items[0]]], ITEMS)
    for limit in (4_000_000, 900):
        monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", limit)
        rows = find_benchmark_passages(frame, benchmark).collect()
        assert {(r.doc_id, r.item_id, r.distance) for r in rows if r.doc_id != 903} == expected
        assert [r.item_id for r in rows if r.doc_id == 903] == [5]
        assert sum(r.doc_id == 902 for r in rows) == 2
    assert len(expected) > 50


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert find_benchmark_passages(docs, items).count() == 0
    assert find_benchmark_passages(spark.createDataFrame([(1, "a", "x")], DOCS), items).count() == 0
