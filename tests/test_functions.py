"""Column builders: float text, wind levels, score bands, parsing, calendar."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.functions import (
    int32_or_null,
    is_valid_hour,
    parse_report_number,
    score_band,
    wind_level,
    with_float_text,
)


def java_float_text(x: float) -> str:
    """Shortest float32 text in Java's layout, from numpy's shortest repr."""
    f = np.float32(x)
    if np.isnan(f):
        return "NaN"
    if np.isinf(f):
        return "Infinity" if f > 0 else "-Infinity"
    if f == 0:
        return "-0.0" if math.copysign(1.0, float(f)) < 0 else "0.0"
    sci = np.format_float_scientific(f, unique=True, trim="-", exp_digits=1)
    mantissa, exp = sci.split("e")
    e = int(exp)
    sign = "-" if mantissa.startswith("-") else ""
    digits = mantissa.lstrip("-").replace(".", "")
    if 1e-3 <= abs(float(f)) < 1e7:
        if e >= 0:
            padded = digits.ljust(e + 1, "0")
            return sign + padded[: e + 1] + "." + (padded[e + 1 :] or "0")
        return sign + "0." + "0" * (-e - 1) + digits
    return sign + digits[0] + "." + (digits[1:] or "0") + "E" + str(e)


def test_float_text_matches_shortest_float32(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate(
        [
            rng.uniform(0, 40, 3000),
            10 ** rng.uniform(-12, 14, 3000),
            -rng.uniform(0, 100, 500),
            [0.0, 1e-4, 1e7, 9999999.0, 0.001, 95.0, 75.5, 23.60176, 3234615.25, 238436.625],
            [1.4e-45, 3.4e38, float("nan"), float("inf"), -float("inf")],
        ]
    ).astype(np.float32)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = {r.v if not math.isnan(r.v) else "nan": r.s for r in with_float_text(df, "v", "s").collect()}
    for v in values:
        key = float(v) if not np.isnan(v) else "nan"
        assert got[key] == java_float_text(float(v)), float(v)


def test_float_text_examples(spark):
    df = spark.createDataFrame([(75.5,), (95.0,), (1e-4,), (23.601759910583496,), (None,)], "v double")
    assert [r.s for r in with_float_text(df, "v", "s").collect()] == ["75.5", "95.0", "1.0E-4", "23.60176", None]


@pytest.mark.parametrize(
    "speed, level",
    [
        (0.0, "无风"), (0.2, "清风"), (3.3, "清风"), (3.31, "微风"), (5.4, "和风"), (7.9, "强风"),
        (13.8, "疾风"), (17.1, "大风"), (21.7, "烈风"), (24.4, "烈风"), (28.4, "狂风"),
        (32.6, "暴风"), (32.7, "暴风以上"), (float("inf"), "暴风以上"), (-1.0, ""),
        (float("nan"), ""), (None, ""),
    ],
)
def test_wind_level_edges(spark, speed, level):
    df = spark.createDataFrame([(speed,)], "v double")
    assert df.select(wind_level(F.col("v")).alias("l")).first().l == level


@pytest.mark.parametrize(
    "score, default, contiguous",
    [
        (90.0, "90分以上", "90分以上"), (89.5, "60分以下", "80-89分"), (89.0, "80-89分", "80-89分"),
        (80.0, "80-89分", "80-89分"), (79.5, "60分以下", "60-79分"), (60.0, "60-79分", "60-79分"),
        (59.9, "60分以下", "60分以下"), (-5.0, "60分以下", "60分以下"), (150.0, "90分以上", "90分以上"),
    ],
)
def test_score_band_edges(spark, score, default, contiguous):
    df = spark.createDataFrame([(score,)], "s double")
    row = df.select(score_band(F.col("s")).alias("a"), score_band(F.col("s"), True).alias("b")).first()
    assert (row.a, row.b) == (default, contiguous)


def test_int32_tokens(spark):
    tokens = ["07", "+7", "-9999", "2147483647", "2147483648", "1.5", "1e2", "N/A", "12a4", ""]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = [r.v for r in df.select(int32_or_null(F.col("t")).alias("v")).collect()]
    assert got == [7, 7, -9999, 2147483647, None, None, None, None, None, None]


def test_report_numbers(spark):
    texts = ["14.5", "-1.0", "1e3", ".5", "5.", "NaN", "-Infinity", "Infinity", "n/a", "", "1,5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_report_number(F.col("t")).alias("v")).collect()]
    assert got[:5] == [14.5, -1.0, 1000.0, 0.5, 5.0]
    assert math.isnan(got[5]) and got[6] == -math.inf and got[7] == math.inf
    assert got[8:] == [None, None, None]


def test_calendar_validity(spark):
    rows = [
        (2020, 2, 29, 0, True), (2019, 2, 29, 0, False), (2021, 4, 31, 5, False), (2021, 1, 32, 0, False),
        (2021, 1, 31, 24, False), (2021, 13, 1, 0, False), (2000, 2, 29, 23, True), (1900, 2, 29, 0, False),
    ]
    df = spark.createDataFrame(rows, "year int, month int, day int, hour int, ok boolean")
    for r in df.select("ok", is_valid_hour().alias("got")).collect():
        assert r.ok == r.got
