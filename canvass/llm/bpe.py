"""Byte-level BPE encoding and decoding of whole documents.

Documents up to ``piece_chars`` characters are encoded where they are read. Longer ones
are cut into pieces that any task may encode; the pieces' encodings are then
concatenated as a tree. A cut may fall inside a token, so around each join a window of
both sides is encoded again, twice as wide each time, until its outer tokens are those
that the sides already had. BPE merges within a stretch of text never reach past two
neighbouring tokens that hold on their own, so everything outside the window is then
exactly what encoding the whole text would give.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.tokenizer import token_bytes, word_encoder

PIECE_CHARS = 20_000
# Wider than any special token's text, so that one cut in two is seen whole.
FIRST_WINDOW_BYTES = 64


def join_encodings(left: np.ndarray, right: np.ndarray, tokenizer_file: str, window: int = FIRST_WINDOW_BYTES) -> np.ndarray:
    """The encoding of two adjacent pieces of one text, from the encodings of each."""
    table, encoder = token_bytes(tokenizer_file), word_encoder(tokenizer_file)
    while True:
        a, tail = len(left), b""
        while a and (len(tail) < window or tail[0] & 0xC0 == 0x80):
            a -= 1
            tail = table[left[a]] + tail
        b, head = 0, b""
        while b < len(right) and (len(head) < window or table[right[b]][0] & 0xC0 == 0x80):
            head += table[right[b]]
            b += 1
        middle = encoder.encode((tail + head).decode())
        left_agrees = a == 0 or middle[0] == left[a]
        right_agrees = b == len(right) or middle[-1] == right[b - 1]
        if left_agrees and right_agrees:
            return np.concatenate([left[:a], middle, right[b:]])
        window *= 2


def join_tree(parts: list[np.ndarray], tokenizer_file: str) -> np.ndarray:
    """The encoding of a text from those of its pieces, joined two by two."""
    while len(parts) > 1:
        pairs = [parts[i : i + 2] for i in range(0, len(parts), 2)]
        parts = [join_encodings(*pair, tokenizer_file) if len(pair) == 2 else pair[0] for pair in pairs]
    return parts[0]


def decode(ids: np.ndarray, tokenizer_file: str) -> str:
    """The text of a sequence of ids; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(token_bytes(tokenizer_file).__getitem__, ids.tolist())).decode("utf-8", "replace")


def _ids_row(ids: np.ndarray, tokenizer_file: str) -> dict:
    return {"ids": ids.astype("<i4")}


def _digest_row(ids: np.ndarray, tokenizer_file: str) -> dict:
    return {
        "n_tokens": len(ids),
        "ids_sha256": hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest(),
        "decoded_sha256": hashlib.sha256(decode(ids, tokenizer_file).encode()).hexdigest(),
    }


def _encode(docs: DataFrame, tokenizer_file: str, piece_chars: int, row, schema: str) -> DataFrame:
    """Encode each document and return ``doc_id`` with what ``row`` makes of its ids."""
    columns = [c.split()[0] for c in schema.split(", ")]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            rows = [row(encoder.encode(text.as_py()), tokenizer_file) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array([r[c] for r in rows]) for c in columns[1:])], names=columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, key, text in zip(*(batch[c] for c in ("doc_id", "text_key", "text")), strict=True):
                text = text.as_py()
                pieces = [text[i : i + piece_chars] for i in range(0, len(text), piece_chars)]
                n = len(pieces)
                yield pa.RecordBatch.from_pydict({"doc_id": [doc_id.as_py()] * n, "text_key": [key.as_py()] * n, "piece": range(n), "text": pieces})

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            ids = pa.array([encoder.encode(text.as_py()).tobytes() for text in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], batch["piece"], ids], names=["doc_id", "text_key", "piece", "ids"])

    def join(pieces: pd.DataFrame) -> pd.DataFrame:
        copies = int((pieces["piece"] == 0).sum())
        parts = pieces.drop_duplicates("piece").sort_values("piece")["ids"]
        ids = join_tree([np.frombuffer(part, "<u4") for part in parts], tokenizer_file)
        return pd.DataFrame([{"doc_id": pieces["doc_id"].iloc[0], **row(ids, tokenizer_file)}] * copies, columns=columns)

    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text") > piece_chars, F.lit(False))
    short = docs.where(~is_long).mapInArrow(whole, schema)
    pieces = (
        docs.where(is_long)
        .select("doc_id", F.xxhash64("text").alias("text_key"), "text")
        .mapInArrow(cut, "doc_id bigint, text_key bigint, piece bigint, text string")
        .repartition("doc_id", "piece")
    )
    encoded = pieces.mapInArrow(encode_pieces, "doc_id bigint, text_key bigint, piece bigint, ids binary")
    return short.union(encoded.groupBy("doc_id", "text_key").applyInPandas(join, schema))


def encode_documents(docs: DataFrame, tokenizer_file: str, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``ids``.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored. A null or
    empty text has no ids, a repeated row is returned as often, an empty table gives an
    empty one. ``tokenizer_file`` must be readable on every worker.
    """
    return _encode(docs, tokenizer_file, piece_chars, _ids_row, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The text of each row's ``ids``: ``doc_id``, ``text``. Null ids give an empty text."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [decode(np.array(ids.as_py() or [], "<u4"), tokenizer_file) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(texts, "doc_id bigint, text string")


def encoding_digests(docs: DataFrame, tokenizer_file: str, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Encode and decode every document and return digests to compare corpora by:
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text). Inputs are treated as in
    :func:`encode_documents`."""
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _encode(docs, tokenizer_file, piece_chars, _digest_row, schema)


def run_encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the encoded and decoded ``documents`` of ``folder``, with the byte-level
    tokenizer of the folder that the environment variable TOKENIZER_DIR names."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encoding_digests(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file)
