"""Pressure tendency, return levels, storms, break points and daily summaries, with rows worked out by hand.

All readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tallyframe.operators import break_points, stations, storms
from tallyframe.sources import station_sketches
from tests.test_stations import at, observations, rows


def test_pressure_is_compared_with_the_reading_nearest_to_three_hours_before(spark):
    readings = [(0, 10000), (1, 10010), (3, 10050), (4, 10080), (5, 10090), (9, 10000), (20, -9999)]
    table = [(1, 1, h, {"pressure": p}, 1) for h, p in readings] + [(1, 1, 4, {"pressure": 10070}, 1), (1, 1, 5, {"pressure": 10040}, 2), (2, 30, 6, {}, 1)]
    got = rows(stations.pressure_tendency(observations(spark, table)), "observed_at", "pressure_hpa", "compared_at")
    # hour 5 has readings two and four hours before: the earlier counts
    assert got[2:] == [(at(1, 3), 1005.0, at(1, 0)), (at(1, 4), 1008.0, at(1, 1)), (at(1, 5), 1004.0, at(1, 1)), (at(1, 9), 1000.0, at(1, 5))]
    changes = {r.observed_at: r.change_hpa for r in stations.pressure_tendency(observations(spark, table)).collect()}
    assert changes[at(1, 0)] is None and changes[at(1, 1)] is None
    assert changes[at(1, 5)] == pytest.approx(3.0) and changes[at(1, 9)] == pytest.approx(-4.0)


def test_return_levels_rise_and_need_two_years(spark):
    one = observations(spark, [(1, 1, h, {"wind_speed": w}, 1) for h, w in ((0, 100), (1, 200))])
    later = one.withColumn("year", one["year"] + 1).withColumn("wind_speed", one["wind_speed"] * 2)
    assert rows(stations.wind_return_levels(one).na.fill(-1.0), "hours", "years", "max_wind_ms", "wind_10y_ms") == [(2, 1, 20.0, -1.0)]
    got = stations.wind_return_levels(one.union(later)).first()
    scale = (40 - 20) / 2 / math.log(2)
    assert got.years == 2 and got.wind_100y_ms == pytest.approx(30 - 0.5772156649 * scale - scale * math.log(-math.log(0.99)))
    same = stations.wind_return_levels(one.union(one.withColumn("year", one["year"] + 1))).first()
    assert (same.wind_10y_ms, same.wind_50y_ms, same.wind_100y_ms) == (20.0, 20.0, 20.0)


def test_gales_join_through_others_and_across_time_blocks(spark):
    hour = lambda h: dt.datetime(2021, 1, 1) + dt.timedelta(hours=h)
    gales = [
        ("100001", "99999", hour(0), hour(100), 20.0), ("100002", "99999", hour(10), hour(12), 25.0), ("100001", "99999", hour(100), hour(110), 21.0),
        ("100003", "99999", hour(111), hour(112), 30.0), ("200001", "99999", hour(50), hour(60), 22.0),
        ("999999", "00001", hour(0), hour(9), 20.0), ("999999", "00002", hour(0), hour(9), 20.0),
    ]
    table = spark.createDataFrame(gales, "usaf string, wban string, started_at timestamp, ended_at timestamp, max_wind_ms double")
    expected = [
        ("00001", hour(0), hour(9), 1, 1, 20.0), ("00002", hour(0), hour(9), 1, 1, 20.0),
        ("10", hour(0), hour(110), 3, 2, 25.0), ("10", hour(111), hour(112), 1, 1, 30.0), ("20", hour(50), hour(60), 1, 1, 22.0),
    ]
    for days in (1, 30):
        assert sorted(map(tuple, storms.regional_storms(table, block_days=days).collect())) == expected


def residual(columns: list[np.ndarray], temps: np.ndarray) -> tuple[float, np.ndarray]:
    design = np.stack(columns, axis=1).astype(float)
    found = np.linalg.lstsq(design, temps, rcond=None)[0]
    return float(((temps - design @ found) ** 2).sum()), found


def test_shift_agrees_with_least_squares():
    random = np.random.default_rng(4)
    calendar = np.delete(np.arange(40) % 12 + 1, [5, 17])
    temps = 10 * np.sin(calendar) + random.normal(0, 0.5, 38) + 1.5 * (np.arange(38) >= 20)
    own = [calendar == m for m in np.unique(calendar)]
    before, _ = residual(own, temps)
    fits = {k: residual([*own, np.arange(38) >= k], temps) for k in range(12, 27)}
    best = min(fits, key=lambda k: fits[k][0])
    place, size, strength = break_points.best_shift(calendar, temps)
    assert place == best == 20
    assert size == pytest.approx(fits[best][1][-1])
    assert strength == pytest.approx((before - fits[best][0]) * (38 - 12 - 1) / fits[best][0])


def test_breaks_divide_a_series(spark):
    months = [("1", "2", 2010 + k // 12, k % 12 + 1, float(k % 12) + (3.0 if k >= 30 else 0.0) + 0.01 * (k * k % 7)) for k in range(60)]
    months += [("3", "4", 2010 + k // 12, k % 12 + 1, 5.0) for k in range(24)] + [("5", "6", 2010, 1, 5.0), ("1", "2", 2010, 13, 99.0)]
    table = spark.createDataFrame(months, "usaf string, wban string, year int, month int, avg_temp_c double")
    got = break_points.station_break_points(table).collect()
    whole = next(r for r in got if r.usaf == "1" and (r.first_month, r.last_month) == (dt.date(2010, 1, 1), dt.date(2014, 12, 1)))
    assert whole.candidate == dt.date(2012, 7, 1) and whole.is_break and whole.shift_c == pytest.approx(3.0, abs=0.05)
    assert {(r.first_month, r.last_month) for r in got if r.usaf == "1"} >= {(dt.date(2010, 1, 1), dt.date(2012, 6, 1)), (dt.date(2012, 7, 1), dt.date(2014, 12, 1))}
    assert [(r.candidate, r.shift_c, r.strength, r.is_break) for r in got if r.usaf == "3"] == [(dt.date(2011, 1, 1), 0.0, 0.0, False)]
    assert not [r for r in got if r.usaf == "5"]
    assert break_points.station_break_points(table.limit(0)).count() == 0


def test_daily_summaries_answer_periods_and_grow(spark, scratch):
    store = scratch("station-summaries")
    first = observations(spark, [(1, 1, 0, {}, 1), (1, 2, 0, {"air_temp": None}, 1), (2, 30, 0, {}, 1)])
    many = spark.range(3000).selectExpr("cast(id as string) as usaf").crossJoin(first.drop("usaf")).select(first.columns)
    station_sketches.add_observations(first, store)
    assert rows(station_sketches.reporting_stations(spark, store), "period", "dates", "stations") == [("2021", 2, 1), ("2021-01", 2, 1), ("all", 2, 1)]
    march = first.withColumn("month", first["month"] + 2)
    for new in (many, march, march):
        station_sketches.add_observations(new, store)
    got = {r.period: (r.dates, r.stations) for r in station_sketches.reporting_stations(spark, store).collect()}
    assert got["2021-03"] == (2, 1) and got["all"][0] == 5  # 30 February became 30 April
    assert got["2021-01"][1] == pytest.approx(3000, rel=0.08)
