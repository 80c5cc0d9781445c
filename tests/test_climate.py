"""The hourly store and its climate table, merged landing by landing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyframe.plans import climate
from tallyframe.schemas import ISD_HOURLY
from tallyframe.sources import hourly_store
from tallyframe.sources.tables import load_table
from tests.conftest import data_dir
from tests.fixtures import raw_lines

UTC = dt.timezone.utc
STATION = "100001-99999-2021"


def _line(month: int, hour: int, temp: int, wind: int = 20) -> str:
    # made-up readings
    return f"2021 {month:02d} 01 {hour:02d} {temp:5d}    50 10100    90 {wind:5d} -9999 -9999 -9999"


def _stored(spark):
    # made-up readings: one station-hour twice with equal arrival times, one incomplete
    at = dt.datetime(2021, 1, 1, 1, tzinfo=UTC)
    rest = (-9999, -9999, -9999, at)
    rows = [
        ("100001", "99999", 2021, 1, 1, 0, 100, 50, 10100, 90, 20, *rest),
        ("100001", "99999", 2021, 1, 1, 0, 900, -9999, 10100, 90, 20, *rest),
        ("100002", "99999", 2021, 3, 1, 0, 10, 5, 10100, 90, 30, *rest),
    ]
    return spark.createDataFrame(rows, ISD_HOURLY)


def _landings(spark):
    """Three landings; the last one moves a line from April to May and spoils another."""
    def landed(day, lines):
        return raw_lines(spark, {STATION: lines}, dt.datetime(2021, 6, day, tzinfo=UTC))

    first = landed(1, [_line(4, 0, 200), _line(1, 0, 140)])
    second = raw_lines(spark, {"100003-99999-2021": [_line(2, 0, 70), "junk"]}, dt.datetime(2021, 6, 2, tzinfo=UTC))
    third = landed(3, [_line(5, 0, 210), "2021 01 01 spoilt"])
    return first.unionByName(second).unionByName(third)


def _tables(spark, target):
    """The stored folders as any reader sees them."""
    hours = spark.read.parquet(f"{target}/observations").select("usaf", "month", "hour", "air_temp")
    months = spark.read.parquet(f"{target}/climate").select("usaf", "month", "observations", "avg_temp_c", "avg_wind_ms")
    return sorted(map(tuple, hours.collect())), sorted(map(tuple, months.collect()))


def _merge(spark, target, day=None):
    until = day and dt.datetime(2021, 6, day, tzinfo=UTC)
    return climate.merge_landings(spark, _stored(spark), _landings(spark), target, until)


def test_store_and_climate_follow_each_landing(spark, scratch):
    target = scratch("climate")
    assert _merge(spark, target, 1) == 1
    hours, months = _tables(spark, target)
    assert hours == [("100001", 1, 0, 140), ("100001", 4, 0, 200), ("100002", 3, 0, 10)]
    assert months == [("100001", 1, 1, 14.0, 2.0), ("100001", 4, 1, 20.0, 2.0), ("100002", 3, 1, 1.0, 3.0)]

    assert _merge(spark, target) == 2
    hours, months = _tables(spark, target)
    # April is gone; in January the stored complete reading counts again
    assert hours == [("100001", 1, 0, 100), ("100001", 5, 0, 210), ("100002", 3, 0, 10), ("100003", 2, 0, 70)]
    assert [m[:3] for m in months] == [("100001", 1, 1), ("100001", 5, 1), ("100002", 3, 1), ("100003", 2, 1)]
    rejected = {(r.file_name, r.line_no, r.reason) for r in climate.rejected_lines(spark, target).collect()}
    assert rejected == {(STATION, 2, "field_count"), ("100003-99999-2021", 2, "field_count")}

    at_once = scratch("climate-at-once")
    assert _merge(spark, at_once) == 3
    assert _tables(spark, at_once) == (hours, months)
    assert _merge(spark, target) == 0
    assert _tables(spark, target) == (hours, months)


def test_merge_that_stopped_halfway_is_taken_again(spark, scratch, monkeypatch):
    target = scratch("climate-stop")
    _merge(spark, target, 1)
    with monkeypatch.context() as stop:
        def fail(*_):
            raise RuntimeError("stopped before the climate table")

        stop.setattr(climate, "station_month_climate", fail)
        with pytest.raises(RuntimeError):
            _merge(spark, target)
    assert _merge(spark, target) == 2
    whole = scratch("climate-whole")
    _merge(spark, whole)
    assert _tables(spark, target) == _tables(spark, whole)


def test_empty_landing_table_gives_the_stored_rows(spark, scratch):
    target = scratch("climate-empty")
    assert climate.merge_landings(spark, _stored(spark), _landings(spark).limit(0), target) == 0
    assert [r[1] for r in _tables(spark, target)[0]] == [1, 3]


def _stages(spark, name, write):
    """The number of stages, skipped ones included, of each job that ``write`` starts."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        write()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    return [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(name)]


def test_the_store_is_rebuilt_with_one_shuffle(spark, scratch):
    root = scratch("store-shuffles")
    hourly_store.log_arrivals(load_table(spark, data_dir("sf0.01"), "isd_hourly"), root, 0)
    logged = hourly_store.arrivals(spark, root)
    plan = hourly_store.row_that_counts(logged)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Exchange rangepartitioning(year" in plan
    stages = _stages(spark, "rebuild", lambda: hourly_store.rebuild_months(spark, logged, root, None))
    assert max(stages) == 2


def test_months_are_noted_as_rows_are_written(spark, scratch):
    root, rows = scratch("noted-months"), load_table(spark, data_dir("sf0.01"), "isd_hourly")
    months = hourly_store.months_of(hourly_store.log_arrivals(rows, root, 0))
    assert len(months) == len(set(months)) and set(months) == set(hourly_store.months_of(rows))
    logged = hourly_store.arrivals(spark, root)
    every = _stages(spark, "every-month", lambda: hourly_store.rebuild_months(spark, logged, root, None))
    named = _stages(spark, "named-months", lambda: hourly_store.rebuild_months(spark, logged, root, months))
    # naming the months starts no job that reads them again
    assert sorted(named) == sorted(every)


def test_rows_without_a_month_and_no_rows_are_noted_too(spark, scratch):
    rows = _stored(spark).withColumn("month", F.when(F.col("month") > 1, F.col("month")))
    noted = hourly_store.months_of(hourly_store.log_arrivals(rows, scratch("noted-nulls"), 0))
    assert set(noted) == {(2021, 3), (2021, None)} and len(noted) == 2
    assert hourly_store.months_of(hourly_store.log_arrivals(rows.limit(0), scratch("noted-nothing"), 0)) == []


def test_arrivals_are_logged_without_a_shuffle(spark, scratch):
    rows = load_table(spark, data_dir("sf0.01"), "isd_hourly")
    stages = _stages(spark, "log", lambda: hourly_store.log_arrivals(rows, scratch("log-shuffles"), 0))
    assert stages and set(stages) == {1}


def test_arrivals_are_logged_without_a_sort(spark, scratch, monkeypatch):
    rows = load_table(spark, data_dir("sf0.01"), "isd_hourly")
    months = rows.select("year", "month").distinct().count()
    before = spark.conf.get(hourly_store.OPEN_FILES)
    open_files = []
    write = DataFrameWriter.parquet

    def noted(writer, path, *args, **options):
        open_files.append(int(spark.conf.get(hourly_store.OPEN_FILES)))
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    root = scratch("log-sorts")
    hourly_store.log_arrivals(rows, root, 0)
    # Spark sorts a task's rows by month unless it may keep the files of all months open
    assert min(open_files) >= months
    assert spark.conf.get(hourly_store.OPEN_FILES) == before
    logged = hourly_store.arrivals(spark, root).select(*rows.columns)
    assert logged.exceptAll(rows).isEmpty() and rows.exceptAll(logged).isEmpty()
