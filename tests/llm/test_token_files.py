"""Token files: round trips of the grammar and of whole tables."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from canvass.llm import token_files, tokenizer
from canvass.llm.token_files import compress, read_token_files, write_token_files
from canvass.llm.tokenizer import WordEncoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, start string"


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(1)
    phrases = [rng.integers(0, 49_000, n) for n in (3, 7, 20, 1)]
    many = np.concatenate([phrases[i] for i in rng.integers(0, 4, 3_000)])
    for ids in (many, np.full(10_001, 5), rng.integers(0, 3, 5_000), np.zeros(0, int), np.array([7])):
        grammar = compress(ids.astype("<u4"))
        assert grammar.read().tolist() == ids.tolist()
        for start, stop in ((0, 1), (3, 3), (10, 900), (len(ids) - 1, len(ids))):
            if 0 <= start and stop <= len(ids):
                assert grammar.read(start, stop).tolist() == ids[start:stop].tolist()
    assert len(compress(many.astype("<u4")).sequence) < len(many) / 4


def test_no_frequent_pair_is_left():
    rng = np.random.default_rng(2)
    ids = rng.integers(0, 40_000, 100_000)
    for i in range(0, 2_000, 100):
        ids[i : i + 8] = range(8)
    grammar = compress(ids.astype("<u4"))
    pairs = np.stack([grammar.sequence[:-1], grammar.sequence[1:]], axis=1)
    assert np.unique(pairs, axis=0, return_counts=True)[1].max() < token_files.LEAST_COUNT
    assert grammar.read().tolist() == ids.tolist()


def test_tables_read_back_in_order(spark, tmp_path, monkeypatch):
    texts = ["The cat's hat.", None, "", "<|endoftext|> Ünder x", "the the the " * 500, "A" * 3_000]
    rows = [(i * 7 % 61, texts[i % len(texts)], "x") for i in range(61)] + [(5, "the same id", "x"), (5, "the same id", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 700)
    write_token_files(docs, f"{tmp_path}/files", FILE)
    whole = Tokenizer.from_file(FILE)
    start, expected = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = [tuple(r) for r in read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()]
    assert found == expected


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], SCHEMA), f"{tmp_path}/files", FILE)
    assert read_token_files(spark, f"{tmp_path}/files").count() == 0


def test_words_parted_by_white_space_encode_like_whole_texts():
    encoder, whole = WordEncoder(FILE), Tokenizer.from_file(FILE)
    assert encoder.drops_space
    parts = ["Don't", "ÑEZLL", "é", "é", "́", "ΣΑΣ", "İstanbul", "x1y2", "...", "a.b", "<|endoftext|>", "</w>", "日本語", "﻿", "'s", "ﬁ"]
    for gap in (*" \t\n\v\f\r\x85\xa0\u1680\u2003\u2028\u202f\u3000", " \n ", "\x1c", " \x1f"):
        for i, part in enumerate(parts):
            text = gap.join([part, *parts[i:], ""])
            assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, (gap, part)


def test_runs_of_letters_encode_like_whole_texts():
    encoder, whole = WordEncoder(FILE), Tokenizer.from_file(FILE)
    letters = [chr(c) for c in range(256) if chr(c).isalpha()]
    rng = np.random.default_rng(3)
    words = letters + [a + b for a in letters for b in "aZé"] + ["".join(rng.choice(letters, n)) for n in rng.integers(2, 70, 3_000)]
    for word in words:
        assert encoder[word] == np.array(whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes(), word


def test_new_words_are_encoded_together(monkeypatch):
    encoder, whole = WordEncoder(FILE), Tokenizer.from_file(FILE)
    rng = np.random.default_rng(4)
    letters, marks = list("abcdeXYZéÀßÿ"), ["", "", ",", "...", "%%%", "'s", "'", "_", "-x", "!'t", "7", "\u0338", "<|endoftext|>", "Σ"]
    words = ["".join(rng.choice(letters, n)) + str(rng.choice(marks)) for n in rng.integers(1, 80, 4_000)]
    texts = [None, "", " \n", *(" ".join(rng.choice(words, 50)) for _ in range(200)), "a\x1cb c", " ".join(words)]
    expected = [whole.encode(text or "", add_special_tokens=False).ids for text in texts]
    monkeypatch.setattr(tokenizer, "WORDS_AT_ONCE", 400)
    for cached in (200_000, 1_000, 3):
        monkeypatch.setattr(tokenizer, "CACHED_WORDS", cached)
        assert [ids.tolist() for ids in encoder.encode_all(texts)] == expected

    def alone(word):
        raise AssertionError(f"{word} was encoded alone")

    monkeypatch.setattr(tokenizer, "CACHED_WORDS", 200_000)
    encoder = WordEncoder(FILE)
    monkeypatch.setattr(WordEncoder, "__missing__", lambda self, word: alone(word))
    assert [ids.tolist() for ids in encoder.encode_all(["Some new words", "some more"])] == [
        whole.encode(text, add_special_tokens=False).ids for text in ("Some new words", "some more")
    ]


def test_a_word_is_encoded_once_for_many_texts(monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHED_WORDS", 50)
    encoder, whole, encoded = WordEncoder(FILE), Tokenizer.from_file(FILE), []

    class Recorded:
        def __init__(self, letters):
            self.letters = letters

        def encode_batch_fast(self, texts, **options):
            encoded.extend(" ".join(texts).split())
            return self.letters.encode_batch_fast(texts, **options)

    encoder.letters = Recorded(encoder.letters)
    words = [a + b + c for a in "abcde" for b in "fghij" for c in "klmno"]
    texts = [" ".join(words[i:] + words[:i]) for i in range(0, 125, 5)] * 100
    found = list(encoder.encode_all(texts))
    assert sorted(encoded) == sorted(words)
    assert found[7].tolist() == whole.encode(texts[7], add_special_tokens=False).ids


def test_kept_runs_give_the_same_ids(monkeypatch):
    whole = Tokenizer.from_file(FILE)
    groups = [["Un été, déjà.", "the cat... The CAT"], ["The été!", None, "a new word"], [], ["the cat", "déjà; un Été"]]
    expected = [[whole.encode(text or "", add_special_tokens=False).ids for text in texts] for texts in groups]
    for kept in (0, 60, 1 << 20):
        monkeypatch.setattr(tokenizer, "KEPT_BYTES", kept)
        encoder = WordEncoder(FILE)
        assert [[ids.tolist() for ids in encoder.encode_all(texts)] for texts in groups] == expected
