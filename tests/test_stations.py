"""Station series and landed file comparison on small tables with rows worked out by hand.

All readings and names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tallyframe.operators import dedup, scores, stations
from tallyframe.schemas import ISD_HOURLY
from tallyframe.sources import score_lines as sheets
from tallyframe.sources import weather_lines
from tests.fixtures import raw_lines, score_lines

UTC = dt.timezone.utc
LEVELS = {"clear": "清风", "gale": "大风", "storm": "烈风"}


def at(day: int, hour: int, month: int = 1) -> dt.datetime:
    return dt.datetime(2021, month, day, hour)


def observations(spark, rows):
    """Rows (month, day, hour, changed measures, arrival day) of one station."""
    plain = dict(air_temp=100, dew_point=50, pressure=10100, wind_dir=90, wind_speed=20, sky_cover=-9999, precip_1h=-9999, precip_6h=-9999)
    return spark.createDataFrame(
        [("1", "2", 2021, m, d, h, *(plain | changes).values(), dt.datetime(2021, 6, arrival, tzinfo=UTC)) for m, d, h, changes, arrival in rows],
        ISD_HOURLY,
    )


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_gales_end_after_more_than_six_calm_hours(spark):
    hours = [(1, 0, 171), (1, 6, 220), (1, 13, 180), (2, 20, 170)]
    table = [(1, d, h, {"wind_speed": w}, 1) for d, h, w in hours]
    table += [(1, 1, 13, {"wind_speed": 172}, 2), (1, 1, 14, {"wind_speed": 300, "air_temp": -9999}, 1), (2, 30, 1, {"wind_speed": 300}, 1)]
    got = rows(stations.gale_episodes(observations(spark, table)), "started_at", "ended_at", "gale_hours", "max_wind_ms", "level")
    assert got == [(at(1, 0), at(1, 6), 2, 22.0, LEVELS["storm"]), (at(1, 13), at(1, 13), 1, 17.2, LEVELS["gale"])]


def test_short_gaps_are_filled_and_long_ones_stay_open(spark):
    table = [(1, 1, 0, {"air_temp": 0}, 1), (1, 1, 2, {"air_temp": 30}, 1), (1, 1, 2, {"air_temp": 20}, 2), (1, 1, 9, {"air_temp": -5}, 1), (1, 1, 10, {"air_temp": -9999}, 1)]
    got = rows(stations.hourly_temperature_series(observations(spark, table)), "observed_at", "temp_c", "filled")
    assert got == [(at(1, 0), 0.0, False), (at(1, 1), 1.0, True), (at(1, 2), 2.0, False), (at(1, 9), -0.5, False)]


def test_wind_rose_sectors_and_shares(spark):
    winds = [(0, 0), (14, 20), (15, 20), (345, 20), (360, 20), (361, 20), (90, -3)]
    table = [(1, 1, k, {"wind_dir": d, "wind_speed": s}, 1) for k, (d, s) in enumerate(winds)]
    got = rows(stations.station_wind_rose(observations(spark, table)), "sector", "observations", "share")
    assert got == [("0", 3, 0.6), ("30", 1, 0.2), ("calm", 1, 0.2)]


def test_rain_counts_in_the_month_its_six_hours_began(spark):
    table = [(3, 1, 0, {"precip_6h": 12}, 1), (3, 1, 6, {"precip_6h": -1}, 1), (3, 1, 12, {"precip_6h": 5}, 1), (3, 1, 12, {"precip_6h": 7}, 1), (3, 1, 13, {"precip_6h": 99}, 1), (3, 1, 18, {}, 1)]
    got = rows(stations.station_monthly_precipitation(observations(spark, table)), "year", "month", "readings", "traces", "total_mm")
    assert got == [(2021, 2, 1, 0, 1.2), (2021, 3, 2, 1, 0.7)]


@pytest.mark.parametrize("job", [stations.gale_episodes, stations.hourly_temperature_series, stations.station_wind_rose, stations.station_monthly_precipitation])
def test_no_observations_give_no_rows(spark, job):
    assert job(observations(spark, [])).count() == 0


def test_class_rankings_share_ranks_and_look_back(spark):
    lines = score_lines(
        spark,
        {
            "scores/2021/exam1/class_a.txt": ["id name math english", "1 Ada 90 90", "2 Bo 70 70"],
            "scores/2021/exam3/class_a.txt": ["1 Ada 10 10", "1 Ada 60 60", "2 Bo 60 60", "3 Cy 50 50"],
            "scores/2021/exam03/class_a.txt": ["1 Ada 10 10"],
            "other.txt": ["1 Ada 10 10"],
        },
    )
    got = rows(scores.class_rankings(sheets.score_scan(lines)).fillna(0), "exam", "num", "avg_score", "rank", "students", "previous_rank")
    assert got == [(1, "1", 90.0, 1, 2, 0), (1, "2", 70.0, 2, 2, 0), (3, "1", 60.0, 1, 3, 1), (3, "2", 60.0, 1, 3, 2), (3, "3", 50.0, 3, 3, 0)]


def test_landed_lines_are_new_changed_known_or_rejected(spark):
    line = "2021 01 01 {:02d}   100    50 10100    90    {} -9999 -9999 -9999"
    store = observations(spark, [(1, 1, 0, {}, 1), (1, 1, 0, {"wind_speed": 21}, 2), (1, 1, 1, {}, 1)])
    lines = raw_lines(spark, {"1-2-2021": [line.format(0, 20), line.format(1, 30), line.format(2, 20), "", line.format(0, 21)], "1-3-2021": ["?"]})
    typed, rejected = weather_lines.split_weather_lines(lines, keep_missing_code=True)
    got = rows(dedup.compare_landed(store, dedup.landed_as_store_rows(typed), rejected), "file_name", "lines", "rejected", "added", "known", "changed")
    assert got == [("1-2-2021", 5, 1, 1, 2, 1), ("1-3-2021", 1, 1, 0, 0, 0)]
