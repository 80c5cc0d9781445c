"""Tokenising and number parsing for landed text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: space, tab, LF, VT, FF and CR (the \s class of Java regular
# expressions, which the token split uses).
WHITE_SPACE = " \t\n\x0b\x0c\r"
_WS_RUN = r"\s+"

# Patterns end in \z: $ would also match before a line end at the end of the
# text, and NEL or LS count as line ends there.

# Optional sign and decimal digits only: "07" and "+7" are integers,
# "7.0", "1e2" and "7a" are not.
INT_TOKEN = r"^[+-]?[0-9]+\z"

# A score is an optional sign, digits, and optionally a point and digits.
SCORE_TOKEN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# A report value: a signed decimal with optional fraction and exponent.
DECIMAL_TOKEN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def rtrim_ws(line: Column) -> Column:
    """The line without trailing white space (this also drops a CR line end)."""
    return F.rtrim(line, F.lit(WHITE_SPACE))


def starts_with_ws(text: Column) -> Column:
    """True when the text begins with white space."""
    return F.substring(text, 1, 1).isin(*WHITE_SPACE)


def split_ws(text: Column) -> Column:
    """Pieces between runs of white space.

    Applied to right-trimmed text: a leading blank yields an empty first
    token, and an empty text yields one empty token.
    """
    return F.split(text, _WS_RUN)


def is_int32_token(token: Column) -> Column:
    """True when the token is an integer that fits in 32 bits."""
    return token.rlike(INT_TOKEN) & token.try_cast("int").isNotNull()


def int32_or_null(token: Column) -> Column:
    """The token's value as an int, or null when it is not a 32-bit integer."""
    return F.when(token.rlike(INT_TOKEN), token.try_cast("int"))


def is_score_number(token: Column) -> Column:
    """True for a plain decimal score; NaN, Infinity and exponents are not."""
    return token.rlike(SCORE_TOKEN)


def parse_report_number(text: Column) -> Column:
    """Read a report value as a double.

    Accepts a signed decimal with optional exponent, and NaN / Infinity with
    an optional sign. Anything else, including the empty string, is null.
    """
    return (
        F.when(text.rlike(DECIMAL_TOKEN), text.try_cast("double"))
        .when(text.rlike(r"^[+-]?NaN\z"), F.lit(float("nan")))
        .when(text.rlike(r"^\+?Infinity\z"), F.lit(float("inf")))
        .when(text == "-Infinity", F.lit(float("-inf")))
    )
