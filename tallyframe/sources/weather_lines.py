"""Parse landed ISD-Lite text lines into typed hourly observations.

A clean line holds twelve space-padded integers: year, month, day, hour and
the eight measures. The scan keeps lines with exactly twelve tokens whose
date fields are 32-bit integers; a measure that is -9999 or unreadable
becomes null. Rejected lines go to a quarantine table with the first reason
that applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import int32_or_null, is_int32_token, rtrim_ws, split_ws, starts_with_ws
from tallyframe.schemas import DATE_FIELDS, MEASURES, MISSING_CODE
from tallyframe.sources.lines import distinct_lines, materialize

FIELD_COUNT = 12


def _with_tokens(lines: DataFrame) -> DataFrame:
    trimmed = materialize(lines, "text", rtrim_ws(F.col("line")))
    return materialize(trimmed, "tokens", split_ws(F.col("text")))


def _tokenized(lines: DataFrame, extra: list[str]) -> DataFrame:
    return _with_tokens(distinct_lines(lines, extra))


def _reason():
    text, tokens = F.col("text"), F.col("tokens")
    bad_date = ~(
        is_int32_token(F.get(tokens, 0))
        & is_int32_token(F.get(tokens, 1))
        & is_int32_token(F.get(tokens, 2))
        & is_int32_token(F.get(tokens, 3))
    )
    return (
        F.when(text == "", "empty")
        .when(starts_with_ws(text), "leading_blank")
        .when(F.size(tokens) != FIELD_COUNT, "field_count")
        .when(bad_date, "bad_date")
    )


def classify_weather_lines(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct lines with ``text``, ``tokens`` and a rejection ``reason``.

    ``reason`` is null for a line the scan keeps, otherwise the first of
    empty, leading_blank, field_count and bad_date that applies.
    """
    return _tokenized(lines, extra or []).withColumn("reason", _reason())


def weather_well_formed(lines: DataFrame, fields: int = FIELD_COUNT) -> DataFrame:
    """Lines with exactly ``fields`` white-space separated tokens, and the tokens.

    Contents are not checked; a line that begins with white space has an
    empty first token.
    """
    tok = _tokenized(lines, [])
    return tok.where(F.size("tokens") == fields).select("file_name", "line_no", "tokens")


def _typed(classified: DataFrame, keep_missing_code: bool = False, keep: tuple = ()) -> DataFrame:
    tokens = F.col("tokens")
    dates = [int32_or_null(F.get(tokens, i)).alias(c) for i, c in enumerate(DATE_FIELDS)]
    measures = []
    for i, c in enumerate(MEASURES, start=len(DATE_FIELDS)):
        v = int32_or_null(F.get(tokens, i))
        measures.append((v if keep_missing_code else F.when(v != MISSING_CODE, v)).alias(c))
    station = F.regexp_replace(F.col("file_name"), r"-[^-]*$", "").alias("station")
    carried = [c for c in ("landed_at", *keep) if c in classified.columns]
    return classified.where(F.col("reason").isNull()).select(
        "file_name", "line_no", station, *dates, *measures, *carried
    )


def weather_line_scan(
    lines: DataFrame, keep_landed_at: bool = False, keep_missing_code: bool = False
) -> DataFrame:
    """Typed observations, one per kept line.

    Columns: file_name, line_no, station, year, month, day, hour and the
    eight measures; with ``keep_landed_at`` also the line's landing time.
    Measures written as -9999 are null unless ``keep_missing_code`` is set;
    unreadable measures are always null.
    """
    extra = ["landed_at"] if keep_landed_at else []
    return _typed(classify_weather_lines(lines, extra), keep_missing_code)


def typed_rows(lines: DataFrame) -> DataFrame:
    """Every row that the line scan can read, typed, with its text and landing time; -9999 stays.

    Rows are taken one by one, so another text of the same line is a row of
    its own. That also suits streams.
    """
    return _typed(_with_tokens(lines).withColumn("reason", _reason()), keep_missing_code=True, keep=("line",))


def observation_quarantine(lines: DataFrame) -> DataFrame:
    """Every rejected line with its landing time, original text and reason."""
    classified = classify_weather_lines(lines, ["landed_at"])
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "landed_at", "line", "reason"
    )


def split_weather_lines(
    lines: DataFrame, keep_missing_code: bool = False, keep_line: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Typed observations (with landed_at) and rejected lines from one scan.

    With ``keep_line`` the typed rows also carry their original line text.
    """
    classified = classify_weather_lines(lines, ["landed_at"])
    rejected = classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "landed_at", "line", "reason"
    )
    return _typed(classified, keep_missing_code, ("line",) if keep_line else ()), rejected
