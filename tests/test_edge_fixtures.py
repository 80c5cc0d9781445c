"""Hand-built score sheets and weather lines covering the parsing rules.

Every sheet, name, score and reading in this module is made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import scores, weather, wind
from tallyframe.sources import score_lines as sheets
from tallyframe.sources import weather_lines
from tests.fixtures import SCORES_EDGE, WEATHER_EDGE, raw_lines, score_lines


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.fixture(scope="module")
def edge_scores(spark):
    return score_lines(spark, SCORES_EDGE)


def test_student_average_uses_last_line(spark, edge_scores):
    got = _as_dict(scores.student_average(sheets.score_scan(edge_scores)), "num", "avg_score")
    assert got == {"001": 89.5, "002": 79.5, "003": 59.5, "004": 84.5, "005": 50.0}


def test_course_average_and_extremes(spark, edge_scores):
    long = sheets.score_header_scan(edge_scores)
    avg = _as_dict(scores.course_average(long), "course", "avg_score")
    assert avg["math"] == pytest.approx(429.5 / 6) and avg["english"] == pytest.approx(326.5 / 6)
    unpivoted = scores.unpivot_scores(sheets.score_scan(edge_scores))
    assert _as_dict(scores.course_max(unpivoted), "course", "max_score") == {"math": 100.0, "english": 89.0}
    assert _as_dict(scores.course_min(unpivoted), "course", "min_score") == {"math": 10.0, "english": 0.0}


def test_score_distribution_bands_and_totals(spark, edge_scores):
    dist = scores.score_distribution(scores.unpivot_scores(sheets.score_scan(edge_scores)))
    got = {(r.course, r.band): r.students for r in dist.collect()}
    assert got == {
        ("math", "90分以上"): 2, ("math", "80-89分"): 1, ("math", "60-79分"): 1, ("math", "60分以下"): 2,
        ("english", "80-89分"): 1, ("english", "60-79分"): 1, ("english", "60分以下"): 4,
        ("math", "总人数"): 6, ("english", "总人数"): 6,
    }


def test_seeded_extremes(spark):
    lines = score_lines(spark, {"f.txt": ["1 A -5 120", "2 B -1 150"]})
    unpivoted = scores.unpivot_scores(sheets.score_scan(lines))
    assert _as_dict(scores.course_max(unpivoted), "course", "max_score")["math"] == 0.0
    assert _as_dict(scores.course_min(unpivoted), "course", "min_score")["english"] == 100.0
    plain = _as_dict(scores.course_max(unpivoted, floor=None), "course", "max_score")
    assert plain["math"] == -1.0


def test_headers_carry_within_file_only(spark):
    lines = score_lines(
        spark,
        {
            "a.txt": ["num name physics chemistry", "1 A 50 60", "学号 姓名 Math English", "2 B 70 80"],
            "b.txt": ["3 C 90 91"],
        },
    )
    got = {(r.file_name, r.line_no, r.slot): r.course for r in sheets.score_header_scan(lines).collect()}
    assert got == {
        ("a.txt", 2, 1): "physics", ("a.txt", 2, 2): "chemistry",
        ("a.txt", 4, 1): "Math", ("a.txt", 4, 2): "English",
        ("b.txt", 1, 1): "math", ("b.txt", 1, 2): "english",
    }


def test_header_ranges_across_blocks(spark):
    body = [f"{i} S{i} {i % 100} {(i * 7) % 100}" for i in range(2, 40)]
    lines = score_lines(spark, {"big.txt": ["id name x y", *body[:20], "id name p q", *body[20:]]})
    got = sheets.score_header_scan(lines, block_lines=4).where(F.col("slot") == 1)
    by_line = {r.line_no: r.course for r in got.collect()}
    assert all(by_line[n] == "x" for n in range(2, 22)) and all(by_line[n] == "p" for n in range(23, 41))
    assert len(by_line) == 38


def test_score_quarantine_reasons(spark):
    lines = score_lines(
        spark,
        {"q.txt": ["", "   ", " 1 A 50 60", "1 A 50", "1 A 50 absent", "1 A NaN 5", "1 A 50 60 extra tokens", "1\tA\t50\t60 "]},
    )
    got = {r.line_no: r.reason for r in sheets.score_quarantine(lines).collect()}
    assert got == {1: "empty", 2: "empty", 3: "leading_blank", 4: "too_few_tokens", 5: "one_score", 6: "one_score"}
    kept = {r.line_no for r in sheets.score_scan(lines).collect()}
    assert kept == {7, 8}


def test_duplicate_copies_count_once(spark):
    lines = score_lines(spark, {"d.txt": ["1 A 50 60"]}).unionAll(score_lines(spark, {"d.txt": ["1 A 50 60"]}))
    assert sheets.score_scan(lines).count() == 1


@pytest.fixture(scope="module")
def edge_weather(spark):
    return weather_lines.weather_line_scan(raw_lines(spark, WEATHER_EDGE))


def test_weather_edge_monthly_and_daily(spark, edge_weather):
    assert _as_dict(weather.monthly_temperature(edge_weather), "month", "avg_temp_c") == {1: 3.0, 2: 5.5}
    daily = {(r.month, r.day): r.avg_wind for r in weather.daily_wind(edge_weather).collect()}
    assert daily == {(1, 1): 30.0, (2, 1): 0.0}


def test_weather_edge_levels_in_both_units(spark, edge_weather):
    assert _as_dict(wind.wind_level_days(edge_weather), "level", "days") == {"暴风": 1, "无风": 1}
    assert _as_dict(wind.wind_level_days(edge_weather, unit="m/s"), "level", "days") == {"清风": 1, "无风": 1}


def test_weather_trailing_and_leading_blanks(spark):
    line = "2021 01 01 00   100    50 10100    90    20 -9999 -9999 -9999"
    lines = raw_lines(spark, {"1-2-2021": [line + " ", line + "\t", " " + line, line + "\r", line + " 7"]})
    kept = {r.line_no for r in weather_lines.weather_line_scan(lines).collect()}
    assert kept == {1, 2, 4}
    reasons = {r.line_no: r.reason for r in weather_lines.observation_quarantine(lines).collect()}
    assert reasons == {3: "leading_blank", 5: "field_count"}


def test_weather_measures_missing_and_unreadable(spark):
    lines = raw_lines(spark, {"123456-99999-2021": ["2021 1 2 3 N/A -9999 12a4 1.5e2 7 0 0 0", "2021 1 x 3 1 1 1 1 1 1 1 1"]})
    rows = weather_lines.weather_line_scan(lines).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.station, r.month, r.day, r.air_temp, r.dew_point, r.pressure, r.wind_dir, r.wind_speed) == (
        "123456-99999", 1, 2, None, None, None, None, 7,
    )


def test_empty_input_gives_no_rows(spark):
    lines = score_lines(spark, {"h.txt": ["num name math english"]})
    assert sheets.score_scan(lines).count() == 0
    assert scores.score_distribution(scores.unpivot_scores(sheets.score_scan(lines))).count() == 0
    empty = raw_lines(spark, {})
    assert weather.monthly_temperature(weather_lines.weather_line_scan(empty)).count() == 0


def test_default_course_names_are_configurable(spark):
    lines = score_lines(spark, {"n.txt": ["1 A 50 60", "id name art music", "2 B 70 80"]})
    got = {(r.line_no, r.slot): r.course for r in sheets.score_header_scan(lines, default_courses=("x", "y")).collect()}
    assert got == {(1, 1): "x", (1, 2): "y", (3, 1): "art", (3, 2): "music"}


def test_well_formed_field_count(spark):
    lines = raw_lines(spark, {"f-1-2021": ["a b c", "a b c d", " a b"]})
    assert {r.line_no for r in weather_lines.weather_well_formed(lines, fields=3).collect()} == {1, 3}


def test_headers_carry_over_blocks_without_headers(spark):
    body = {n: f"{n} S{n} {n} {n}" for n in range(1, 30)}
    body[9] = "id name p q"  # header in block 2 (lines 8-11 with blocks of four)
    body[12] = "id name r s"  # header-only block 3 (lines 12-15) ...
    for n in (13, 14, 15):
        body[n] = "id name r s"  # ... made of headers only
    lines = score_lines(spark, {"carry.txt": [body[n] for n in range(1, 30)]})
    got = {r.line_no: r.course for r in sheets.score_header_scan(lines, block_lines=4).where("slot = 1").collect()}
    want = {n: "math" for n in range(1, 9)} | {10: "p", 11: "p"} | {n: "r" for n in range(16, 30)}
    assert got == want
