"""Odd characters, extreme readings, repeated landings and sparse histories."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tallyframe.operators import models, quality, scores
from tallyframe.operators.clipping import sigma_clipped_monthly_temperature
from tallyframe.sources import score_lines as sheets
from tallyframe.sources.reports import write_report
from tallyframe.schemas import MEASURES
from tests.fixtures import score_lines

OBSERVATION = "usaf string, wban string, year int, month int, day int, hour int, " + ", ".join(f"{c} int" for c in MEASURES) + ", ingested_at timestamp"


def observations(spark, rows):
    """Made-up complete observations from (usaf, date, hour, air_temp, wind_speed)."""
    values = {"dew_point": 10, "pressure": 10100, "wind_dir": 90, "sky_cover": -9999, "precip_1h": -9999, "precip_6h": -9999}
    full = [
        (usaf, "99999", day.year, day.month, day.day, hour, *[{**values, "air_temp": temp, "wind_speed": wind}[c] for c in MEASURES], dt.datetime(2022, 1, 1))
        for usaf, day, hour, temp, wind in rows
    ]
    return spark.createDataFrame(full, OBSERVATION)


@pytest.mark.parametrize("end", ["\u0085", "\u2028", "\u2029"])
def test_a_score_followed_by_a_line_separator_is_no_number(spark, end):
    lines = score_lines(spark, {"s.txt": [f"1 A 50 60{end}", "2 B 70 80"]})
    assert [(r.num, r.math, r.english) for r in sheets.score_scan(lines).collect()] == [("2", 70.0, 80.0)]


def test_report_is_sorted_by_the_task_that_writes_it(spark, scratch):
    path = scratch("sorted-report")
    keys = [f"{k:04d}" for k in range(500)]
    rows = spark.createDataFrame([(k, "1") for k in reversed(keys)], "key string, value string").repartition(7)
    write_report(rows, path)
    assert [r.value.split("\t")[0] for r in spark.read.text(path).collect()] == keys


def test_constant_scores_have_no_fit(spark):
    rows = [("a", "b", 0.1 + 0.2, float(k % 7)) for k in range(3000)] + [("c", "d", float(k % 7), 0.1 + 0.2) for k in range(3000)]
    sheet = spark.createDataFrame(rows, "course1 string, course2 string, score1 double, score2 double").repartition(13)
    assert [(r.course_x, r.n, r.r2) for r in scores.course_pair_score_fit(sheet).collect()] == [("c", 3000, None)]


def test_profile_of_an_empty_table_counts_zero(spark):
    got = quality.missing_value_profile(observations(spark, []))
    assert {(r.coded, r.unreadable, r.present) for r in got.collect()} == {(0, 0, 0)}


def test_extreme_readings_do_not_overflow(spark):
    rows = [("100001", dt.date(2021, 1, 1), h, 2_000_000_000, 20) for h in range(3)]
    got = sigma_clipped_monthly_temperature(observations(spark, rows)).collect()
    assert len(got) == 1 and 200_000_000.0 in got[0].asDict().values()


def test_one_station_is_one_cluster(spark):
    got = models.station_climate_clusters(observations(spark, [("100001", dt.date(2021, 1, 1), 0, 100, 20)])).collect()
    assert [(r.usaf, r.cluster) for r in got] == [("100001", 0)]


def test_stations_with_gaps_get_a_forecast(spark):
    start = dt.date(2021, 1, 1)
    steady = [("100001", start + dt.timedelta(days=d), 0, 100, 20 + 30 * (d % 2)) for d in range(20)]
    sparse = [("100002", start + dt.timedelta(days=d), 0, 100, 20) for d in (0, 5, 9)]
    got = {r.usaf: r for r in models.next_day_wind_level(observations(spark, steady + sparse)).collect()}
    assert got["100001"].forecast_date == dt.date(2021, 1, 21) and not got["100001"].history_filled
    assert got["100002"].forecast_date == dt.date(2021, 1, 11) and got["100002"].history_filled
