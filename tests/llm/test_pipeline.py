"""The pipeline on documents made up for the test: every stage's decision shows."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice("the of and house river stone tree under light over".split()) + rng.choice("abcdefgh") for _ in range(n))
    texts = {i: prose(80) for i in range(20)}
    texts[20] = "12 34 !?"
    texts[21] = None
    licence = "This line of a licence stands in several documents."
    for i in (1, 2, 3):
        texts[i] += "\n" + licence
    texts[22] = texts[5].upper() + " more"
    item = prose(30)
    texts[6] = f"{prose(40)} {item} {prose(40)}"
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: tokenizer.decode(r.ids) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    kept = {i: t for i, t in texts.items() if i not in (6, 20, 21, 22)}
    for i in (1, 2):
        kept[i] = kept[i].removesuffix("\n" + licence)
    assert found == kept


def test_items_that_lost_a_line_are_still_found(spark, tmp_path):
    """Made-up texts: the middle line of the item repeats, so only one document keeps it."""
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    item = "\n".join(prose(12) for _ in range(3))
    docs = [(i, f"{prose(60)} {item} {prose(60)}" if i < 4 else prose(120), "en", "s", 0) for i in range(8)]
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    lines = corpus_pipeline.keep_first_lines(spark, spark.createDataFrame(docs, SCHEMA), str(tmp_path))
    assert lines.where(F.contains("text", F.lit(item))).count() == 1
    assert {r.doc_id for r in corpus_pipeline.keep_uncontaminated(spark, lines, str(tmp_path)).collect()} == {4, 5, 6, 7}


def test_missing_and_repeated_ids(spark, tmp_path):
    rng = random.Random(5)
    a, b, c, d, item = (" ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(40)) for _ in range(5))
    rows = [(1, a), (None, b), (None, f"{a} more"), (7, c), (7, c), (7, d), (8, f"{d} more"), (None, item), (7, f"{item} {item[::-1]}")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = lambda frame: sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, str(tmp_path))
    assert found(kept) == sorted([(1, a), (None, b), (7, c), (7, d), rows[-2], rows[-1]], key=str)
    assert found(corpus_pipeline.keep_uncontaminated(spark, kept, str(tmp_path))) == sorted([(1, a), (None, b), (7, c), (7, d)], key=str)


def test_columns_named_like_those_of_the_stages_stay(spark, tmp_path):
    """Made-up texts with a shared line, which only the last document keeps."""
    line = "This line stands in all three of the documents."
    docs = spark.createDataFrame(
        [(i, f"{word * 9}\n{line}", "en", "s", 0, f"row {i}", 70 + i, "kept") for i, word in enumerate(["tree ", "house ", "river "])],
        f"{SCHEMA}, row string, n_lines int, n_dropped string",
    )
    spark.createDataFrame([(1, "house " * 9)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = docs
    for stage in (corpus_pipeline.keep_first_lines, corpus_pipeline.keep_one_of_similar, corpus_pipeline.keep_uncontaminated):
        found = stage(spark, found, str(tmp_path))
        assert found.columns == docs.columns
    assert sorted(tuple(r)[5:] for r in found.collect()) == [("row 0", 70, "kept"), ("row 2", 72, "kept")]


def test_stages_keep_the_columns_and_take_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 0
