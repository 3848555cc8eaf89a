"""Column expressions shared by the reports. All are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored question types the reports recognise, and the names they are shown under.
SCALE = "Question::ScaleQuestion"
BOOLEAN = "Question::BooleanQuestion"
TEXT = "Question::TextQuestion"
QUESTION_TYPE_NAMES = {SCALE: "Scale", BOOLEAN: "Yes/No", TEXT: "Text"}

# Answer values counted by the distributions: yes/no questions take 0 and 1, scale
# questions 1 to 10. Other integers count in no bucket.
BOOLEAN_VALUES = (0, 1)
SCALE_VALUES = tuple(range(1, 11))

# Link rows whose source is a response carry exactly this source type.
RESPONSE_SOURCE = "Response"

ZERO_DIVISION_MODES = ("null", "inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_question_type(stored: str | Column) -> Column:
    """Display name of a stored type; null for any other value (case matters)."""
    stored = col(stored)
    expr = None
    for raw, shown in QUESTION_TYPE_NAMES.items():
        expr = (F.when if expr is None else expr.when)(stored == F.lit(raw), F.lit(shown))
    return expr


def submitted_flag(submitted_at: str | Column) -> Column:
    """1 when the response was submitted, else 0."""
    return col(submitted_at).isNotNull().cast("int")


def survey_day(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(col(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the month of a wall-clock timestamp."""
    return F.trunc(F.to_date(col(ts)), "month")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def cell_score(score_sum: str | Column, submitted: str | Column, zero_division: str) -> Column:
    """Score of a report cell: answer sum over submissions.

    With no submissions the score is null in ``"null"`` mode. In ``"inf"`` mode a zero
    sum is still null (an undefined value the label-pair mean skips) while a positive or
    negative sum gives signed Infinity, as a floating-point division would.
    """
    if zero_division not in ZERO_DIVISION_MODES:
        raise ValueError(f"zero_division must be one of {ZERO_DIVISION_MODES}")
    num, den = col(score_sum), col(submitted)
    quotient = ratio(num, den)
    if zero_division == "null":
        return quotient
    return (
        F.when(den != 0, quotient)
        .when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
    )


def normalize_label(label: str | Column) -> Column:
    """Label with surrounding white space removed and case folded (Unicode-aware: by way
    of upper case, so that a sharp s equals a double one)."""
    # The optimizer drops an upper() that stands directly within a lower().
    return F.lower(F.regexp_replace(F.upper(col(label)), r"(?U)^\s+|\s+$", ""))


def wall_clock(moment) -> Column:
    """A TIMESTAMP_NTZ literal for a naive datetime, read as wall-clock time whatever the
    session time zone."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def in_domain(answer: str | Column, values: tuple[int, ...]) -> Column:
    return col(answer).isin(list(values))
