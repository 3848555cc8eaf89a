"""A hand-made fixture of fifteen responses covering the report's edge cases.

All rows are made up for the tests. Organization 1 has two segments sharing the label
"Eng", a draft with a score, a cell with no answers, a repeated tag link, a response
tagged only through a non-response link and another tenant's tag, an out-of-range
answer, a survey with a dangling template, and text and rank questions. Organization 2
reuses the same labels.
"""

from __future__ import annotations

from datetime import datetime

from canvass.sources.schemas import SCHEMAS
from canvass.sources.tables import SurveyTables


def ts(s: str | None):
    return None if s is None else datetime.fromisoformat(s)


QUESTIONS = [
    (1, "How happy are you?", "Question::ScaleQuestion"),
    (2, "Would you recommend us?", "Question::BooleanQuestion"),
    (3, "Any comments?", "Question::TextQuestion"),
    (4, "Rank the perks", "Question::RankQuestion"),
]
TEMPLATES = [(11, 1), (12, 2), (13, 3), (14, 4)]
SURVEYS = [
    (101, 1, 11, ts("2024-01-02 09:00:00")),
    (102, 1, 11, ts("2024-01-09 23:59:59")),
    (103, 1, 12, ts("2024-01-16 09:00:00")),
    (104, 1, 13, ts("2024-01-23 09:00:00")),
    (105, 1, 99, ts("2024-01-30 09:00:00")),
    (106, 1, 14, ts("2024-02-06 09:00:00")),
    (201, 2, 11, ts("2024-01-02 09:00:00")),
]
SEGMENTS = [(1, 1, "Eng"), (2, 1, "Eng"), (3, 1, "Sales"), (4, 2, "Eng")]
FILTERS = [(1, 1, "Remote"), (2, 1, "Senior"), (3, 2, "Remote")]
_S1 = "2024-01-03 10:00:00"
RESPONSES = [
    (1, 1, 101, 1, 8, ts(_S1)),
    (2, 1, 101, 1, 6, ts(_S1)),
    (3, 1, 101, 1, None, None),
    (4, 1, 101, None, 10, ts(_S1)),
    (5, 1, 101, 3, 11, ts(_S1)),
    (6, 1, 102, 2, 4, ts("2024-01-10 10:00:00")),
    (7, 1, 102, 3, 5, None),
    (8, 1, 102, 1, None, None),
    (9, 1, 103, 1, 1, ts("2024-01-17 10:00:00")),
    (10, 1, 103, 1, 0, ts("2024-01-17 10:00:00")),
    (11, 1, 103, 1, None, None),
    (12, 1, 104, 3, None, ts("2024-01-24 10:00:00")),
    (13, 1, 105, 1, 7, ts("2024-01-31 10:00:00")),
    (14, 1, 106, 1, 2, ts("2024-02-07 10:00:00")),
    (15, 2, 201, 4, 9, ts(_S1)),
]
LINKS = [
    (1, 1, "Response"), (1, 2, "Response"), (2, 1, "Response"), (3, 1, "Response"),
    (4, 1, "Response"), (5, 1, "User"), (5, 3, "Response"), (6, 1, "Response"),
    (6, 1, "Response"), (7, 2, "Response"), (8, 2, "Response"), (9, 1, "Response"),
    (10, 1, "Response"), (11, 1, "Response"), (12, 2, "Response"), (13, 1, "Response"),
    (14, 1, "Response"), (15, 3, "Response"),
]


def fixture_tables(spark, responses=None, links=None, filters=None) -> SurveyTables:
    """The fixture as SurveyTables; responses get created_at/updated_at from submitted_at."""
    rows = []
    for r in responses if responses is not None else RESPONSES:
        created = ts("2024-01-01 00:00:00")
        rows.append((*r, created, r[5] or created))
    data = {
        "questions": QUESTIONS,
        "survey_templates": TEMPLATES,
        "surveys": SURVEYS,
        "segments": SEGMENTS,
        "filters": filters if filters is not None else FILTERS,
        "responses": rows,
        "filterships": links if links is not None else LINKS,
    }
    return SurveyTables(**{k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in data.items()})
