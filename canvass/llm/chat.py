"""Chat transcripts rebuilt from event logs and written in a training format.

A chat service logs what happens to each turn: a whole message, streamed deltas, an edit
of the text, or a regeneration that starts the answer anew. The log is dealt out by
conversation and turn and read in the order of its events; folding them gives the final
messages. Each message is written between control strings, those within its text being
escaped, and the spans that a model learns from are marked.

A conversation may be far longer than the rest, so turns are folded and written
independently. Only reading a conversation back in order happens in one task, as a stream.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>\n"
# Strings that tokenizers or chat templates may take for control tokens; none is left
# intact within a message.
CONTROL = re.compile(r"\\|<(?=\||/?s>|</?SYS>)|\[(?=/?INST\])")
ESCAPES = {"\\": "\\\\", "<": "\\l", "[": "\\b"}
UNESCAPES = {code: character for character, code in ESCAPES.items()}
LEARNED_ROLE = "assistant"
EVENT_COLUMNS = ["conv_id", "turn", "seq", "kind", "role", "text"]
MESSAGE_SCHEMA = "conv_id bigint, turn bigint, place int, role string, text string"
FORMATTED_SCHEMA = "conv_id bigint, turn bigint, place int, formatted string, loss_start int, loss_end int"


def escape(text: str) -> str:
    """``text`` without intact control strings."""
    return CONTROL.sub(lambda found: ESCAPES[found[0]], text)


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return re.sub(r"\\[\\lb]", lambda found: UNESCAPES[found[0]], text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Rows gathered into batches of a few megabytes of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size >= chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of a chat log: ``conv_id``, ``turn``, ``place``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``turn``, ``seq`` (order within the turn), ``kind``,
    ``role`` and ``text``; other columns are ignored. By ``kind``, an event

    - ``message`` opens a message with its text (so does any event before one is open),
    - ``delta`` adds its text to the message,
    - ``edit`` replaces the text,
    - ``regenerate`` does the same with the beginning of a new answer.

    A null text is empty, a null kind is a message. Events equal in ``seq`` follow in the
    order of role and text. ``place`` counts the messages of a turn.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("place", pa.int32()), ("role", pa.string()), ("text", pa.string())])

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, turn), logged in groupby(_rows(batches), key=lambda r: r[:2]):
            place, role, parts = -1, None, []
            for _, _, _, kind, new_role, text in logged:
                if place < 0 or kind not in ("delta", "edit", "regenerate"):
                    if place >= 0:
                        yield conv_id, turn, place, role, "".join(parts)
                    place, role, parts = place + 1, new_role, []
                elif kind != "delta":
                    parts = []
                parts.append(text or "")
            yield conv_id, turn, place, role, "".join(parts)

    ordered = events.select(EVENT_COLUMNS).repartition("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "seq", "role", "text")
    return ordered.mapInArrow(lambda batches: _batches(messages(batches), schema), MESSAGE_SCHEMA)


def format_messages(messages: DataFrame) -> DataFrame:
    """Each message in the training format: ``conv_id``, ``turn``, ``place``,
    ``formatted`` and the span ``loss_start`` to ``loss_end`` within it that is learned
    (empty unless the assistant speaks). A conversation's text is the messages' in order
    of ``turn`` and ``place``. Null roles and texts are written as empty ones."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("place", pa.int32()), ("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32())])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turn, place, role, text in _rows(batches):
            opening, body = f"{TURN}{escape(role or '')}{BODY}", escape(text or "")
            start = len(opening)
            end = start + len(body) if role == LEARNED_ROLE else start
            yield conv_id, turn, place, f"{opening}{body}{END}", start, end

    columns = ["conv_id", "turn", "place", "role", "text"]
    return messages.select(columns).mapInArrow(lambda batches: _batches(written(batches), schema), FORMATTED_SCHEMA)


def read_formatted(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold, as digests: ``conv_id``, ``n_turns``,
    ``turns_sha256`` (role, line end, text, line end of each turn), ``loss_chars`` and
    ``loss_sha256`` (of the learned text) and ``formatted_chars``. Texts are taken from
    the format, unescaped."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, parts in groupby(_rows(batches), key=lambda r: r[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for *_, text, start, end in parts:
                formatted_chars += len(text)
                loss_text = unescape(text[start:end])
                loss_chars += len(loss_text)
                loss.update(loss_text.encode())
                for turn in text.removeprefix(TURN).removesuffix(END).split(END + TURN):
                    role, body = map(unescape, turn.split(BODY))
                    n_turns += 1
                    turns.update(f"{role}\n{body}\n".encode())
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

    ordered = formatted.select("conv_id", "turn", "place", "formatted", "loss_start", "loss_end").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "place")
    return ordered.mapInArrow(
        lambda batches: _batches(digests(batches), schema),
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Rebuild, format and read back conversations given as one row per message
    (``conv_id``, ``turn``, ``role``, ``text``); see :func:`read_formatted`."""
    events = conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
    return read_formatted(format_messages(fold_events(events)))
