"""Shards: balance, gapless slots and equal texts together."""

import random
from collections import Counter, defaultdict

from canvass.llm import sharding
from canvass.llm.sharding import shard_documents

SCHEMA = "doc_id bigint, text string, shard string, source string"


def check(docs, rows, n_shards, largest):
    found = docs.collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in found) == sorted((i or 0, t or "") for i, t in rows)
    sizes, slots = Counter({i: 0 for i in range(n_shards)}), defaultdict(list)
    for r in found:
        assert r.size == len((r.text or "").encode()) + 1
        assert r.source == "x"
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(sizes) == set(range(n_shards))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest + 0.02 * sum(sizes.values()) / n_shards
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return found


def test_shards_are_even_with_a_third_of_the_rows_alike(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_ROWS", 50)
    rng = random.Random(1)
    rows = [(i, "é" * rng.randint(0, 200)) if i % 3 else (i, "the same text " * 10) for i in range(3_000)] + [(None, None), (5, "x"), (5, "x")]
    docs = spark.createDataFrame([(*r, "9", "x") for r in rows], SCHEMA)
    check(shard_documents(docs, 16), rows, 16, 401)


def test_small_groups_of_equal_texts_stay_together(spark):
    rows = [(i, f"text {i // 2} " * 5) for i in range(4_000)]
    found = check(shard_documents(spark.createDataFrame([(*r, "9", "x") for r in rows], SCHEMA), 4), rows, 4, 60)
    shards = defaultdict(set)
    for r in found:
        shards[r.text].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_few_rows_or_none(spark):
    assert shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = shard_documents(spark.createDataFrame([(1, None, "9", "x"), (2, "a" * 100_000, "9", "x")], SCHEMA)).collect()
    assert sorted(r.size for r in rows) == [1, 100_001]
    assert all(0 <= r.shard < 16 and r.slot == 0 for r in rows)
