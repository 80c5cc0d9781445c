"""Streams over small landing folders: restarts, lateness and upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyframe.operators import dedup, weather
from tallyframe.plans.named import run_named_job
from tallyframe.schemas import ISD_HOURLY, ISD_RAW_LINES
from tallyframe.sources import weather_lines
from tallyframe.streaming import lines as line_streams
from tallyframe.streaming import observations as obs_streams

UTC = dt.timezone.utc


def _obs(usaf, y, m, d, h, temp, wind, arrived, dew=0):
    # made-up observations for the tests
    return (usaf, "99999", y, m, d, h, temp, dew, 10100, 90, wind, -9999, -9999, -9999, arrived)


def _t(*args):
    return dt.datetime(*args, tzinfo=UTC)


BATCH1 = [
    _obs("100001", 2021, 1, 1, 0, 100, 20, _t(2021, 1, 1, 0, 30)),
    _obs("100001", 2021, 1, 1, 3, 50, 40, _t(2021, 1, 1, 3, 20)),
    _obs("100002", 2021, 1, 1, 0, -30, 10, _t(2021, 1, 1, 0, 40), dew=-9999),
]
BATCH2 = [
    _obs("100001", 2021, 1, 2, 0, 70, 30, _t(2021, 1, 2, 0, 10)),
    _obs("100001", 2021, 1, 1, 3, 60, 80, _t(2021, 1, 2, 1, 0)),  # correction of an earlier hour
    _obs("100002", 2021, 1, 1, 6, 10, 0, _t(2021, 1, 3, 7, 0)),  # 49 hours late
]
BATCH3 = [
    _obs("100003", 2021, 2, 1, 0, 0, 250, _t(2021, 2, 1, 0, 5)),
    _obs("100003", 2021, 2, 30, 0, 0, 250, _t(2021, 2, 1, 0, 6)),  # impossible date
]


def _land(spark, rows, landing):
    spark.createDataFrame(rows, ISD_HOURLY).coalesce(1).write.mode("append").parquet(landing)


def test_stream_job_by_name_resumes(spark, scratch):
    root = scratch("stream-by-name")
    for batch, days in ((BATCH1, 1), (BATCH2, 2)):
        _land(spark, batch, f"{root}/landing")
        got = run_named_job(spark, "streaming_daily_wind", f"{root}/landing", f"{root}/out")
        assert got.count() == days


def test_running_means_resume_after_restart(spark, scratch):
    root = scratch("stream-means")
    landing, out, ck = f"{root}/landing", f"{root}/out", f"{root}/ck"
    _land(spark, BATCH1, landing)
    first = {(r.month, r.day): r.avg_wind for r in obs_streams.running_daily_wind(spark, landing, out, ck, 1).collect()}
    assert first == {(1, 1): 30.0}
    _land(spark, BATCH2, landing)
    _land(spark, BATCH3, landing)
    got = {(r.month, r.day): r.avg_wind for r in obs_streams.running_daily_wind(spark, landing, out, ck, 1).collect()}
    everything = spark.createDataFrame(BATCH1 + BATCH2 + BATCH3, ISD_HOURLY)
    want = {(r.month, r.day): r.avg_wind for r in weather.daily_wind(everything).collect()}
    assert got == want


def test_level_days_follow_changing_means(spark, scratch):
    root = scratch("stream-levels")
    landing, out, ck = f"{root}/landing", f"{root}/out", f"{root}/ck"
    _land(spark, BATCH1, landing)
    first = {r.level: r.days for r in obs_streams.running_wind_level_days(spark, landing, out, ck).collect()}
    assert first == {"暴风": 1}  # 1 January: mean 30 tenths
    _land(spark, BATCH2, landing)
    got = {r.level: r.days for r in obs_streams.running_wind_level_days(spark, landing, out, ck).collect()}
    assert got == {"暴风以上": 1, "暴风": 1}  # 1 January moved up to 35, 2 January is 30


def test_lateness_limit_and_side_output(spark, scratch):
    root = scratch("stream-late")
    landing = f"{root}/landing"
    for batch in (BATCH1, BATCH2, BATCH3):
        _land(spark, batch, landing)
    got = obs_streams.daily_wind_with_lateness(spark, landing, f"{root}/out", f"{root}/late", f"{root}/ck", 1)
    rows = {(r.year, r.month, r.day): (r.observations, r.avg_wind) for r in got.collect()}
    assert rows == {(2021, 1, 1): (3, 140 / 3), (2021, 1, 2): (1, 30.0), (2021, 2, 1): (1, 250.0)}
    assert {(r.month, r.day): r.final for r in got.collect()} == {(1, 1): True, (1, 2): True, (2, 1): False}
    late = obs_streams.read_late_observations(spark, f"{root}/late").collect()
    assert [(r.usaf, r.hour) for r in late] == [("100002", 6)]


def test_station_hour_upserts_keep_latest(spark, scratch):
    root = scratch("stream-upsert")
    landing = f"{root}/landing"
    for batch in (BATCH1, BATCH2):
        _land(spark, batch, landing)
    got = obs_streams.station_hour_upserts(spark, landing, f"{root}/table", f"{root}/ck", 1)
    want = dedup.latest_per_station_hour(spark.createDataFrame(BATCH1 + BATCH2, ISD_HOURLY))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    hour3 = got.where((F.col("day") == 1) & (F.col("hour") == 3)).first()
    assert hour3.air_temp == 60


def test_line_stream_resolves_relanded_lines(spark, scratch):
    root = scratch("stream-lines")
    landing = f"{root}/landing"
    good = "2021 01 01 00   100    50 10100    90    20 -9999 -9999 -9999"
    # the same line lands twice: later with a greater, malformed text
    first = [("100001-99999-2021", 1, good, _t(2021, 1, 2)), ("100001-99999-2021", 2, good.replace(" 00 ", " 01 "), _t(2021, 1, 2))]
    second = [("100001-99999-2021", 1, "2021 01 01 00 junk", _t(2021, 1, 3))]
    spark.createDataFrame(first, ISD_RAW_LINES).coalesce(1).write.mode("append").parquet(landing)
    spark.createDataFrame(second, ISD_RAW_LINES).coalesce(1).write.mode("append").parquet(landing)
    got = line_streams.ingest_line_stream(spark, landing, f"{root}/out", f"{root}/q", f"{root}/ck", 1)
    everything = spark.createDataFrame(first + second, ISD_RAW_LINES)
    want = weather_lines.weather_line_scan(everything)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert [r.line_no for r in got.collect()] == [2]


def test_observation_stamped_after_arrival_does_not_drop_on_time_rows(spark, scratch):
    root = scratch("stream-future")
    landing = f"{root}/landing"
    # made-up rows: a clock error stamps one observation five days after it arrived
    first = [_obs("100009", 2021, 3, 6, 0, 10, 50, _t(2021, 3, 1, 0, 30))]
    second = [_obs("100001", 2021, 3, 2, 0, 10, 70, _t(2021, 3, 2, 0, 20))]
    _land(spark, first, landing)
    _land(spark, second, landing)
    got = obs_streams.daily_wind_with_lateness(spark, landing, f"{root}/out", f"{root}/late", f"{root}/ck", 1)
    rows = {(r.month, r.day): (r.observations, r.avg_wind) for r in got.collect()}
    assert rows == {(3, 6): (1, 50.0), (3, 2): (1, 70.0)}
