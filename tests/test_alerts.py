"""Streams that report ended gales, silent stations and matched lines: timing, corrections, restarts."""

from __future__ import annotations

import datetime as dt

from tallyframe.schemas import ISD_RAW_LINES
from tallyframe.streaming import alerts, matches
from tests.test_streaming import _land, _obs, _t


def _wind(hour: int, wind: int, arrived: dt.datetime | None = None, usaf: str = "100001"):
    # made-up reading; hours count from 1 January 2021
    time = _t(2021, 1, 1) + dt.timedelta(hours=hour)
    return _obs(usaf, time.year, time.month, time.day, time.hour, 10, wind, arrived or time)


def test_gales_are_reported_once_when_they_can_no_longer_change(spark, scratch):
    root = scratch("ended-gales")
    run = lambda: sorted((r.started_at.day, r.started_at.hour, r.ended_at.hour, r.gale_hours, r.max_wind_ms) for r in alerts.ended_gales(spark, f"{root}/in", f"{root}/out", f"{root}/ck", 1).collect())
    correction = _wind(5, 100, _t(2021, 1, 2))
    late = _wind(2, 400, _t(2021, 1, 3, 2, 1))
    _land(spark, [_wind(0, 180), _wind(5, 300), _wind(6, 190)], f"{root}/in")
    assert run() == []
    _land(spark, [correction, late, _wind(60, 20, usaf="100002")], f"{root}/in")
    assert run() == []  # the clock is exactly 54 hours past the last gale hour
    _land(spark, [_wind(61, 250)], f"{root}/in")
    assert run() == [(1, 0, 6, 2, 19.0)]
    _land(spark, [_wind(300, 20)], f"{root}/in")
    assert run() == [(1, 0, 6, 2, 19.0), (3, 13, 13, 1, 25.0)]


def test_silence_is_raised_and_completed(spark, scratch):
    root = scratch("silent-stations")
    run = lambda: sorted((r.usaf, r.last_seen_at.day, r.resumed_at and r.resumed_at.day) for r in alerts.silent_stations(spark, f"{root}/in", f"{root}/out", f"{root}/ck").collect())
    _land(spark, [_wind(0, 0), _wind(0, 0, usaf="100002"), _wind(24, 0)], f"{root}/in")
    assert run() == []  # exactly 24 hours are no silence
    _land(spark, [_wind(25, 0)], f"{root}/in")
    assert run() == [("100002", 1, None)]
    _land(spark, [_wind(72, 0, usaf="100002"), _wind(73, 0), _wind(200, 0)], f"{root}/in")
    assert run() == [("100001", 2, 4), ("100001", 4, 9), ("100002", 1, 4), ("100002", 4, None)]


def test_lines_meet_observations_of_either_order(spark, scratch):
    root = scratch("line-matches")
    text = "2021 01 01 {:02d}    10     0 10100    90    {} -9999 -9999 -9999"
    line = lambda n, hour, wind, day: ("100001-99999-2021", n, text.format(hour, wind), _t(2021, 1, day))
    run = lambda: {r.line_no: r.outcome for r in matches.line_matches(spark, f"{root}/lines", f"{root}/in", f"{root}/out", f"{root}/ck").collect()}
    land = lambda *lines: spark.createDataFrame(list(lines), ISD_RAW_LINES).coalesce(1).write.mode("append").parquet(f"{root}/lines")
    land(line(1, 0, 20, 2), line(2, 1, 20, 2), line(2, 1, 20, 2), line(3, 2, 20, 2), ("100001-99999-2021", 9, "junk", _t(2021, 1, 2)))
    _land(spark, [_wind(0, 20)], f"{root}/in")
    assert run() == {1: "same", 2: "missing", 3: "missing"}
    _land(spark, [_wind(1, 30, _t(2021, 1, 20)), _wind(2, 20, _t(2021, 2, 2))], f"{root}/in")
    land(line(4, 1, 30, 25))
    assert run() == {1: "same", 2: "different", 3: "missing", 4: "same"}


def test_lines_and_observations_wait_only_while_a_partner_can_come(spark, scratch):
    root = scratch("line-matches-waiting")
    text = "2021 01 01 {:02d}    10     0 10100    90    20 -9999 -9999 -9999"
    # made-up lines, one for each of some hours
    land = lambda n, arrived: spark.createDataFrame([("100001-99999-2021", n, text.format(n), arrived)], ISD_RAW_LINES).write.mode("append").parquet(f"{root}/lines")
    run = lambda: {r.line_no: r.outcome for r in matches.line_matches(spark, f"{root}/lines", f"{root}/in", f"{root}/out", f"{root}/ck").collect()}
    waiting = lambda name, batch: spark.read.parquet(f"{root}/out/waiting_{name}/{batch % 2}").count()
    land(1, _t(2021, 1, 2))
    _land(spark, [_wind(0, 20), _wind(1, 20), _wind(2, 20)], f"{root}/in")
    assert run() == {1: "same"}
    assert (waiting("lines", 0), waiting("observations", 0)) == (1, 3)
    land(2, _t(2021, 1, 30))  # answered by an observation of the batch before
    land(3, _t(2021, 3, 1))
    _land(spark, [_wind(3, 20, _t(2021, 2, 25))], f"{root}/in")
    assert run() == {1: "same", 2: "same", 3: "same"}
    assert (waiting("lines", 1), waiting("observations", 1)) == (2, 1)
