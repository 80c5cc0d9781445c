"""Weather and score tables with their expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyframe.operators import clipping, quality, scores, weather, wind
from tallyframe.schemas import ISD_HOURLY
from tallyframe.sources import score_lines as sheets
from tests.fixtures import score_lines

UTC = dt.timezone.utc
A, B = ("100001", "99999"), ("100002", "99999")


def _reading(station, date, hour, temp, wind_speed, delay_s, dew=50):
    # made-up readings
    year, month, day = date
    arrived = dt.datetime(year, month, min(day, 28), hour, tzinfo=UTC) + dt.timedelta(seconds=delay_s)
    return (*station, year, month, day, hour, temp, dew, 10100, 90, wind_speed, -9999, -9999, -9999, arrived)


READINGS = [
    _reading(A, (2020, 1, 1), 0, 10, 20, 1800),
    _reading(A, (2020, 1, 1), 6, 30, 60, 90_000),
    _reading(A, (2021, 1, 1), 0, -50, 100, 600),
    _reading(A, (2021, 1, 3), 0, 0, 30, 0, dew=-9999),  # incomplete
    _reading(B, (2021, 1, 1), 0, 70, 0, 3600),
    _reading(B, (2021, 2, 30), 0, 90, 40, 0),  # no such date
    _reading(B, (2021, 2, 1), 0, None, 10, 0),  # incomplete
]
DAY_2020, DAY_2021 = dt.date(2020, 1, 1), dt.date(2021, 1, 1)

WEATHER_ROWS = {
    weather.daily_wind_by_year: [(2020, 1, 1, 2, 40.0), (2021, 1, 1, 2, 50.0), (2021, 2, 30, 1, 40.0)],
    weather.daily_temperature_range: [(1, 1, 4, -5.0, 7.0, 1.5), (2, 30, 1, 9.0, 9.0, 9.0)],
    weather.hourly_temperature_profile: [(1, 0, 3, 1.0), (1, 6, 1, 3.0), (2, 0, 1, 9.0)],
    weather.station_monthly_temperature: [
        (*A, 2020, 1, 2, 2.0), (*A, 2021, 1, 1, -5.0), (*B, 2021, 1, 1, 7.0), (*B, 2021, 2, 1, 9.0),
    ],
    weather.station_daily_summary: [
        (*A, DAY_2020, 2, 1.0, 3.0, 2.0, 4.0), (*A, DAY_2021, 1, -5.0, -5.0, -5.0, 10.0), (*B, DAY_2021, 1, 7.0, 7.0, 7.0, 0.0),
    ],
    wind.station_daily_wind_levels: [(*A, DAY_2020, 4.0, "微风"), (*A, DAY_2021, 10.0, "强风"), (*B, DAY_2021, 0.0, "无风")],
    wind.station_monthly_wind_level_days: [(*A, 2020, 1, "微风", 1), (*A, 2021, 1, "强风", 1), (*B, 2021, 1, "无风", 1)],
    # means of 45 and 40 tenths, taken as they are
    wind.monthly_wind_level_days: [(1, "暴风以上", 1), (2, "暴风以上", 1)],
    quality.observation_completeness: [
        (*A, 2020, 2, 2, 0, 0, 0, 0, 0), (*A, 2021, 2, 1, 0, 1, 0, 0, 0), (*B, 2021, 3, 2, 1, 0, 0, 0, 0),
    ],
    quality.missing_value_profile: [
        ("air_temp", 0, 1, 6), ("dew_point", 1, 0, 6), ("precip_1h", 7, 0, 0), ("precip_6h", 7, 0, 0),
        ("pressure", 0, 0, 7), ("sky_cover", 7, 0, 0), ("wind_dir", 0, 0, 7), ("wind_speed", 0, 0, 7),
    ],
    quality.late_arrivals: [(*A, 4, 1, 90_000), (*B, 2, 0, 3600)],
}


@pytest.mark.parametrize("operator", WEATHER_ROWS, ids=lambda f: f.__name__)
def test_weather_rows(spark, operator):
    got = operator(spark.createDataFrame(READINGS, ISD_HOURLY))
    assert sorted(map(tuple, got.collect())) == WEATHER_ROWS[operator]


def test_gaps_between_readings(spark):
    got = quality.station_observation_gaps(spark.createDataFrame(READINGS, ISD_HOURLY))
    rows = {r.usaf: (r.observed_hours, r.longest_gap_hours, r.gaps_over_day) for r in got.collect()}
    # 366 days less 6 hours lie between the second and third reading of the first station
    assert rows == {"100001": (4, 366 * 24 - 6 - 1, 2), "100002": (2, 31 * 24 - 1, 1)}


def test_clipping_drops_the_outlier_only(spark):
    rows = [_reading(A, (2021, 1, 1 + k), 0, 1000 if k == 20 else 10, 20, 0) for k in range(21)]
    got = clipping.sigma_clipped_monthly_temperature(spark.createDataFrame(rows, ISD_HOURLY)).collect()
    assert [r.avg_temp_c for r in got] == [1.0]


# Made-up score sheets.
SHEETS = {
    "a": ["id name Art Music", "001 Ada 90 80", "001 Ada 90 80", "002 Bo -5 79.5", "003 Cy 110 60"],
    "b": ["id name Art Music", "001 Eve 70 50", "002 Bo 100 100", "002 Bo 100 99"],
}
COURSE_ROWS = {
    scores.course_score_range: [("Art", 7, 555 / 7, 110.0, -5.0), ("Music", 7, 548.5 / 7, 100.0, 50.0)],
    scores.class_course_average: [("a", "Art", 4, 71.25), ("a", "Music", 4, 74.875), ("b", "Art", 3, 90.0), ("b", "Music", 3, 83.0)],
    scores.class_score_distribution: [
        ("a", "Art", "60分以下", 1), ("a", "Art", "90分以上", 3),
        ("a", "Music", "60-79分", 1), ("a", "Music", "60分以下", 1), ("a", "Music", "80-89分", 2),
        ("b", "Art", "60-79分", 1), ("b", "Art", "90分以上", 2), ("b", "Music", "60分以下", 1), ("b", "Music", "90分以上", 2),
    ],
}
STUDENT_ROWS = {
    scores.student_identity_conflicts: [("001", ["Ada", "Eve"], 3, 2)],
    scores.duplicate_student_lines: [("a", "001", "Ada", 2, False, 3), ("b", "002", "Bo", 2, True, 4)],
}


@pytest.mark.parametrize("operator", COURSE_ROWS, ids=lambda f: f.__name__)
def test_course_rows(spark, operator):
    got = operator(sheets.score_header_scan(score_lines(spark, SHEETS)))
    assert sorted(map(tuple, got.collect())) == COURSE_ROWS[operator]


@pytest.mark.parametrize("operator", STUDENT_ROWS, ids=lambda f: f.__name__)
def test_student_rows(spark, operator):
    got = operator(sheets.score_scan(score_lines(spark, SHEETS)))
    assert sorted(map(tuple, got.collect())) == STUDENT_ROWS[operator]


def test_line_through_three_pairs(spark):
    # made-up scores on the line y = 2x + 1
    lines = score_lines(spark, {"c": ["id name Art Music", "1 A 10 21", "2 B 20 41", "3 C 30 61"]})
    (got,) = scores.course_pair_score_fit(sheets.score_sheet_lines(lines)).collect()
    assert (got.course_x, got.course_y, got.n) == ("Art", "Music", 3)
    assert (got.slope, got.intercept, got.r2) == pytest.approx((2, 1, 1))
