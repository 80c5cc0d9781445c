"""Generated lines: the Spark parsers agree with a plain-Python reading of the rules.

All lines here are generated and made up for the tests.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe.sources import score_lines as sheets
from tallyframe.sources import weather_lines
from tests.fixtures import raw_lines, score_lines

WS = " \t\n\x0b\x0c\r"
TOKENS = st.sampled_from(
    ["1", "07", "+5", "-3", "89.5", "-0.5", "1.", ".5", "1e2", "NaN", "Infinity", "-9999", "2147483648",
     "99999999999", "abc", "缺考", "A+", "-", "é", "num", "math", "English", "12a4", "N/A", "0"]
)
SEPS = st.sampled_from([" ", "  ", "\t", " \t "])
ENDS = st.sampled_from(["", " ", "\t", "\r", " \r", "\t\r"])
STARTS = st.sampled_from(["", "", "", " ", "\t"])


@st.composite
def lines(draw):
    tokens = draw(st.lists(TOKENS, min_size=0, max_size=14))
    seps = [draw(SEPS) for _ in tokens]
    body = "".join(t + s for t, s in zip(tokens, seps)).rstrip(" \t") if tokens else ""
    return draw(STARTS) + body + draw(ENDS)


def _text(line):
    return line.rstrip(WS)


def _score_expected(line):
    text = _text(line)
    if text == "":
        return ("malformed", "empty")
    if text[0] in WS:
        return ("malformed", "leading_blank")
    tokens = re.split(r"[ \t\n\x0b\x0c\r]+", text)
    if len(tokens) < 4:
        return ("malformed", "too_few_tokens")
    numeric = [re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) is not None for t in tokens[2:4]]
    if numeric[0] != numeric[1]:
        return ("malformed", "one_score")
    if not numeric[0]:
        return ("header", None)
    return ("data", (tokens[0], tokens[1], float(tokens[2]), float(tokens[3])))


def _int32(token):
    if re.fullmatch(r"[+-]?[0-9]+", token) and -(2**31) <= int(token) < 2**31:
        return int(token)
    return None


def _weather_expected(line):
    text = _text(line)
    if text == "":
        return "empty"
    if text[0] in WS:
        return "leading_blank"
    tokens = re.split(r"[ \t\n\x0b\x0c\r]+", text)
    if len(tokens) != 12:
        return "field_count"
    if any(_int32(t) is None for t in tokens[:4]):
        return "bad_date"
    values = [_int32(t) for t in tokens]
    return tuple(values[:4] + [None if v == -9999 else v for v in values[4:]])


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(lines(), min_size=1, max_size=120))
def test_score_lines_match_rules(spark, generated):
    df = score_lines(spark, {"gen.txt": generated})
    data = {r.line_no: (r.num, r.name, r.math, r.english) for r in sheets.score_scan(df).collect()}
    rejected = {r.line_no: r.reason for r in sheets.score_quarantine(df).collect()}
    for line_no, line in enumerate(generated, start=1):
        kind, detail = _score_expected(line)
        if kind == "data":
            assert data.get(line_no) == detail, repr(line)
        elif kind == "malformed":
            assert rejected.get(line_no) == detail, repr(line)
        else:
            assert line_no not in data and line_no not in rejected, repr(line)


@st.composite
def weather_like(draw):
    if draw(st.booleans()):
        return draw(lines())
    tokens = [draw(TOKENS) for _ in range(draw(st.sampled_from([11, 12, 12, 12, 13])))]
    return draw(STARTS) + draw(SEPS).join(tokens) + draw(ENDS)


@SETTINGS
@given(st.lists(weather_like(), min_size=1, max_size=120))
def test_weather_lines_match_rules(spark, generated):
    df = raw_lines(spark, {"123456-99999-2021": generated})
    cols = ["year", "month", "day", "hour", "air_temp", "dew_point", "pressure", "wind_dir",
            "wind_speed", "sky_cover", "precip_1h", "precip_6h"]
    kept = {r.line_no: tuple(r[c] for c in cols) for r in weather_lines.weather_line_scan(df).collect()}
    rejected = {r.line_no: r.reason for r in weather_lines.observation_quarantine(df).collect()}
    for line_no, line in enumerate(generated, start=1):
        expected = _weather_expected(line)
        if isinstance(expected, tuple):
            assert kept.get(line_no) == expected, repr(line)
        else:
            assert rejected.get(line_no) == expected, repr(line)
