"""Quality checks, climate years and missed exams on small tables with rows worked out by hand.

All readings and names are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import quality_control, scores, yearbook
from tallyframe.plans import stations
from tallyframe.sources.score_lines import classify_score_lines
from tests.fixtures import score_lines
from tests.test_stations import observations, rows

FINDING = ("month", "day", "hour", "failed_check")


def temps(*readings):
    """Rows (day, hour, temperature) of January, with a dew point below each of them."""
    return [(1, day, hour, {"air_temp": t, "dew_point": -9999}, 1) for day, hour, t in readings]


def test_single_rows_fail_date_range_and_dew_point(spark):
    table = [
        (2, 30, 0, {}, 1),
        (1, 1, 24, {"pressure": 10901}, 1),
        (1, 2, 0, {"air_temp": 600, "pressure": 8500, "wind_speed": 1150, "wind_dir": 360}, 1),
        (1, 3, 0, {"wind_speed": -1}, 1),
        (1, 4, 0, {"dew_point": 101}, 1),
        (1, 5, 0, {"dew_point": 101, "air_temp": -9999, "wind_dir": None}, 1),
    ]
    got = rows(quality_control.failed_checks(observations(spark, table)), *FINDING)
    assert got == [(1, 1, 24, "date"), (1, 1, 24, "range"), (1, 3, 0, "range"), (1, 4, 0, "dew_point"), (2, 30, 0, "date")]


def test_only_the_latest_rows_count_and_all_of_them(spark):
    table = [(1, 1, 0, {"wind_speed": -1}, 1), (1, 1, 0, {}, 2), (1, 2, 0, {"wind_speed": -1}, 1), (1, 2, 0, {}, 1), (1, 2, 0, {"wind_speed": -2}, 1)]
    assert rows(quality_control.failed_checks(observations(spark, table)), *FINDING) == [(1, 2, 0, "range")]


def test_spikes_need_near_neighbours_on_the_same_side(spark):
    table = temps((1, 0, 0), (1, 3, 101), (1, 6, 0), (2, 0, 0), (2, 1, 100), (2, 2, 0), (3, 0, 0), (3, 1, -101), (3, 2, 1), (4, 0, 0), (4, 4, 200), (4, 5, 0), (5, 0, 0), (5, 1, 150), (5, 2, 300))
    assert rows(quality_control.failed_checks(observations(spark, table)), *FINDING) == [(1, 1, 3, "spike"), (1, 3, 1, "spike")]


def test_a_stuck_sensor_repeats_a_value_for_a_day(spark):
    stuck = [(1, h, 50) for h in (0, 6, 12, 18)] + [(2, 0, 50)]
    too_short = [(3, h, 50) for h in (0, 6, 12, 18, 23)]
    with_a_gap = [(5, h, 50) for h in (0, 6, 12)] + [(5, 19, 50), (6, 0, 50)]
    got = rows(quality_control.failed_checks(observations(spark, temps(*stuck, *too_short, *with_a_gap))), *FINDING)
    assert got == [(1, day, hour, "stuck") for day, hour, _ in stuck]


def test_runs_keep_apart_from_each_other_and_from_spikes(spark):
    stuck = [(d, h, 50) for d in (1, 2) for h in (0, 6, 12, 18)]
    at_once_another = [(d, h, 60) for d in (3, 4) for h in (0, 6, 12, 18)]
    spike_between = [(5, 0, 0), (5, 1, 300), (5, 2, 0), (5, 3, 0)]
    got = rows(quality_control.failed_checks(observations(spark, temps(*stuck, *at_once_another, *spike_between))), *FINDING)
    assert got == [(1, d, h, "stuck") for d, h, _ in stuck + at_once_another] + [(1, 5, 1, "spike")]


def test_missing_keys_and_arrival_times_are_values_of_their_own(spark):
    table = [(1, 1, 0, {"wind_speed": -1}, 1), (1, 1, 0, {}, 2), (1, 2, 0, {}, 1), (1, 2, 0, {"wind_speed": -1}, 2), (1, 3, 0, {"wind_speed": -1}, 3)]
    nulls = observations(spark, table).withColumn("wban", F.lit(None).cast("string"))
    nulls = nulls.withColumn("ingested_at", F.when(F.dayofmonth("ingested_at") > 1, F.col("ingested_at")))
    got = quality_control.failed_checks(nulls)
    assert rows(got, *FINDING) == [(1, 2, 0, "range"), (1, 3, 0, "range")]
    assert rows(quality_control.failed_checks(nulls.where("ingested_at IS NULL")), *FINDING) == [(1, 1, 0, "range")]


def test_findings_and_sound_rows_are_written_and_replaced(spark, scratch):
    tables, target = scratch("tables"), scratch("checked")
    for repeats in (1, 2):
        table = [(1, 1, 0, {"wind_speed": -1}, 1), (1, 2, 0, {}, 1)] + [(1, 2, 0, {"air_temp": 90}, 2)] * repeats
        observations(spark, table).write.mode("overwrite").parquet(os.path.join(tables, "isd_hourly.parquet"))
        found = stations.observation_quality_control(spark, tables, target)
        assert rows(found, *FINDING) == [(1, 1, 0, "range")]
        assert rows(spark.read.parquet(f"{target}/sound"), "day", "air_temp") == [(2, 90)] * repeats


def test_climate_year_of_a_station(spark):
    table = temps((1, 0, -10), (1, 12, -1), (2, 0, -1), (2, 12, 0), (3, 0, 201), (3, 12, 251), (4, 0, 200), (4, 12, 250))
    table += [(1, 1, 12, {"air_temp": -2, "dew_point": -9999}, 2), (2, 30, 0, {"air_temp": 400}, 1)]
    table += [(7, 1, 0, {"air_temp": 100, "wind_speed": 171, "precip_6h": 15}, 1), (7, 1, 6, {"air_temp": 100, "wind_speed": 200, "precip_6h": 4}, 1)]
    (year,) = yearbook.station_climate_yearbook(observations(spark, table)).collect()
    assert year.avg_temp_c == pytest.approx((-0.6 - 0.05 + 22.6 + 22.5 + 10) / 5)
    assert year.asDict() | {"avg_temp_c": 0} == dict(
        usaf="1", wban="2", year=2021, days=5, avg_temp_c=0, min_temp_c=-1.0, max_temp_c=25.1, frost_days=2, ice_days=1,
        summer_days=1, tropical_nights=1, gale_days=1, precipitation_mm=1.9,
    )


def test_a_year_without_gales_and_rain(spark):
    (year,) = yearbook.station_climate_yearbook(observations(spark, temps((1, 0, 5)))).collect()
    assert (year.gale_days, year.precipitation_mm) == (0, None)


def test_missed_exams_name_unusable_lines(spark):
    sheets = {
        "scores/2021/exam1/class_a.txt": ["id name math english", "1 Ada 90 90", "2 Bo 70 70", "2 Bo 70 70"],
        "scores/2021/exam2/class_a.txt": ["1 Ada absent 90", " 2 Bo 70 70", "3 Cy 50 50"],
        "scores/2021/exam3/class_a.txt": ["", "3"],
        "scores/2021/exam4/class_b.txt": ["1 Ada 90 90"],
        "scores/2022/exam1/class_a.txt": ["nobody"],
        "other.txt": ["9 Di 10 10"],
    }
    lines = classify_score_lines(score_lines(spark, sheets))
    got = rows(scores.missed_exams(lines), "year", "class", "exam", "num", "name", "reason")
    assert got == [
        (2021, "a", 1, "3", "Cy", "not_listed"),
        (2021, "a", 2, "1", "Ada", "unusable_line"),
        (2021, "a", 2, "2", "Bo", "unusable_line"),
        (2021, "a", 3, "1", "Ada", "not_listed"),
        (2021, "a", 3, "2", "Bo", "not_listed"),
        (2021, "a", 3, "3", "Cy", "unusable_line"),
    ]


def test_no_rows_give_no_findings(spark):
    nothing = observations(spark, [])
    assert quality_control.failed_checks(nothing).count() == 0
    assert yearbook.station_climate_yearbook(nothing).count() == 0
    assert scores.missed_exams(classify_score_lines(score_lines(spark, {}))).count() == 0
