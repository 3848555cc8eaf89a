"""BPE encoding against the tokenizers library on whole texts."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from canvass.llm.bpe import decode_documents, encode_documents, encoding_digests, join_encodings, join_tree
from canvass.llm.tokenizer import WHITE_SPACE, word_encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, ids string"
LIBRARY = Tokenizer.from_file(FILE)


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def odd_texts(seed, n, longest):
    """Made-up texts of pieces that interact when a text is cut between them."""
    rng = random.Random(seed)
    parts = ["'", "s", "'re", "ll", " ", "  ", "\n", "\t", "!", "...", "1", "23", "é", "日本", "😀", "é", "　", "\xa0", "the", " and", "ing", "aaaa", "<|endoftext|>", "<|endof", "text|>", "\x1c", "Σ", "A"]
    for _ in range(n):
        few = rng.sample(parts, rng.randint(1, 8))
        yield "".join(rng.choice(few) for _ in range(rng.randint(0, longest)))


@pytest.mark.parametrize("file", [FILE, WORD_FILE])
def test_words_encode_as_the_whole_text(file):
    tokenizer, encoder = Tokenizer.from_file(file), word_encoder(file)
    for text in odd_texts(1, 3000, 40):
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_white_space_is_what_the_tokenizer_takes_for_it():
    split = Tokenizer.from_file(FILE).pre_tokenizer.pre_tokenize_str
    for c in map(chr, [*range(0x3100), 0xFEFF]):
        # Only white space after them keeps two line ends together.
        taken = split(f"\n\n{c}b")[0][1] == (0, 2)
        assert taken == bool(re.match(f"[{WHITE_SPACE}]", c)), hex(ord(c))


def test_joined_pieces_encode_as_the_whole_text():
    tokenizer, encoder = Tokenizer.from_file(FILE), word_encoder(FILE)
    rng = random.Random(2)
    for text in odd_texts(3, 4000, 150):
        if len(text) > 1:
            cut = rng.randrange(1, len(text))
            joined = join_encodings(encoder.encode(text[:cut]), encoder.encode(text[cut:]), FILE)
            assert joined.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, (text, cut)


def test_long_unsplit_runs_join_without_encoding_all_again():
    for text in ("a" * 30_000, "ab!1" * 9_000, " " * 20_001 + "x", "thequickbrownfox" * 2_000):
        parts = [word_encoder(FILE).encode(text[i : i + 1_000]) for i in range(0, len(text), 1_000)]
        assert join_tree(parts, FILE).tolist() == library_ids(text)


def test_documents_of_every_kind(spark):
    texts = [None, "", "a", "<|endoftext|> x", *odd_texts(4, 60, 300), "word " * 3_000]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(7, texts[7], "clash")] * 2 + [(99, "word " * 3_000, "x")] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    encoded = encode_documents(docs, FILE, piece_chars=50)
    assert sorted((r.doc_id, r.ids) for r in encoded.collect()) == sorted((i, library_ids(t)) for i, t, _ in rows)
    assert sorted((r.doc_id, r.text) for r in decode_documents(encoded, FILE).collect()) == sorted((i, t or "") for i, t, _ in rows)
    for r in encoding_digests(docs, FILE, piece_chars=50).collect():
        text = dict((i, t) for i, t, _ in rows)[r.doc_id] or ""
        ids = library_ids(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert encode_documents(docs, FILE).count() == 0
    assert encoding_digests(docs, FILE).count() == 0


def test_decoding_ids_that_split_a_character():
    from canvass.llm.bpe import decode

    ids = np.array(library_ids("日本😀"), "<u4")
    for n in range(len(ids) + 1):
        assert decode(ids[:n], FILE) == LIBRARY.decode(ids[:n].tolist(), skip_special_tokens=False)
