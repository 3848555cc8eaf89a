"""Declared schemas of the seven survey tables.

Ids are BIGINT, the answer is INT, prompts, labels and types are STRING, and times are
wall-clock TIMESTAMP_NTZ with no time zone. The first column of each table is its key
(``source_id`` for the key-less link table).
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "questions": T.StructType(
        [T.StructField("id", L), T.StructField("prompt", S), T.StructField("type", S)]
    ),
    "survey_templates": T.StructType(
        [T.StructField("id", L), T.StructField("question_id", L)]
    ),
    "surveys": T.StructType(
        [
            T.StructField("id", L),
            T.StructField("organization_id", L),
            T.StructField("survey_template_id", L),
            T.StructField("created_at", TS),
        ]
    ),
    "segments": T.StructType(
        [T.StructField("id", L), T.StructField("organization_id", L), T.StructField("label", S)]
    ),
    "filters": T.StructType(
        [T.StructField("id", L), T.StructField("organization_id", L), T.StructField("label", S)]
    ),
    "responses": T.StructType(
        [
            T.StructField("id", L),
            T.StructField("organization_id", L),
            T.StructField("survey_id", L),
            T.StructField("segment_id", L),
            T.StructField("question_response_integer", T.IntegerType()),
            T.StructField("submitted_at", TS),
            T.StructField("created_at", TS),
            T.StructField("updated_at", TS),
        ]
    ),
    "filterships": T.StructType(
        [T.StructField("source_id", L), T.StructField("filter_id", L), T.StructField("source_type", S)]
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Tables that grow only with the number of organizations (or not at all); these are the
# candidates for broadcast joins. responses and filterships grow with the data.
DIMENSIONS: tuple[str, ...] = ("questions", "survey_templates", "surveys", "segments", "filters")

# Column a large JDBC read is split on.
SPLIT_COLUMN = {name: SCHEMAS[name].fields[0].name for name in SCHEMAS}
