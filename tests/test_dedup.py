"""Latest arrival per station-hour: rule checks that allow any tied row."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.operators import weather
from tallyframe.operators.dedup import compare_landed, latest_per_station_hour
from tallyframe.plans.weather import hourly
from tallyframe.schemas import HOUR_KEY, ISD_HOURLY, MEASURES
from tests.conftest import data_dir


def check_latest_rows(observations, result):
    cols = observations.columns
    result = result.select(*cols)
    # one row per key, covering every key
    assert result.count() == observations.select(*HOUR_KEY).distinct().count()
    assert result.groupBy(*HOUR_KEY).count().where("count > 1").count() == 0
    # each row is a whole input row (no measures mixed across rows) ...
    assert result.subtract(observations).count() == 0
    # ... carrying the latest arrival time of its key
    latest = observations.groupBy(*HOUR_KEY).agg(F.max("ingested_at").alias("latest"))
    stale = result.join(latest, HOUR_KEY).where(F.col("ingested_at") != F.col("latest"))
    assert stale.count() == 0


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_latest_per_station_hour(spark, table_set):
    obs = hourly(spark, data_dir(table_set))
    check_latest_rows(obs, latest_per_station_hour(obs))


@pytest.fixture
def small_advisory_size(spark):
    """Shuffled partitions are joined, or split, towards 16 KB."""
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def made_up_observations(spark, rows, station_hour):
    """Observations numbered by their arrival; ``station_hour`` gives the number of each row's station-hour."""
    return spark.range(rows).withColumn("n", station_hour).select(
        (F.col("n") % 7 + 999990).cast("string").alias("usaf"),
        (F.col("n") % 7 + 99990).cast("string").alias("wban"),
        (F.lit(1900) + F.col("n") / 8064).cast("int").alias("year"),
        (F.col("n") / 672 % 12 + 1).cast("int").alias("month"),
        (F.col("n") / 24 % 28 + 1).cast("int").alias("day"),
        (F.col("n") % 24).cast("int").alias("hour"),
        *[F.col("id").cast("int").alias(c) for c in MEASURES],
        F.timestamp_seconds("id").alias("ingested_at"),
    )


def test_a_tasks_share_does_not_depend_on_the_shuffle_partitions(spark, small_advisory_size):
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == 8
    latest = latest_per_station_hour(made_up_observations(spark, 100_000, F.col("id")))
    shares = [r["count"] for r in latest.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 100_000
    assert max(shares) < 100_000 / 16


def test_a_station_hour_with_most_rows_stays_one_row(spark, small_advisory_size):
    observations = made_up_observations(spark, 100_000, F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1))
    check_latest_rows(observations, latest_per_station_hour(observations))


def test_deduplicated_daily_wind_uses_latest_rows(spark):
    obs = hourly(spark, data_dir("odd"))
    latest = latest_per_station_hour(obs)
    got = {(r.month, r.day): r.avg_wind for r in weather.daily_wind(latest).collect()}
    keys = {(r.month, r.day) for r in weather.daily_wind(obs).collect()}
    assert set(got) <= keys and len(got) > 0


def check_upsert(store, landed, result):
    """The rules of an upsert, allowing any stored row on a stored tie."""
    cols = store.columns
    result = result.select(*cols)
    keys = store.select(*HOUR_KEY).union(landed.select(*HOUR_KEY)).distinct()
    assert result.count() == keys.count()
    assert result.groupBy(*HOUR_KEY).count().where("count > 1").count() == 0
    # the winning arrival time per key, and whether a landed line holds it
    newest_store = store.groupBy(*HOUR_KEY).agg(F.max("ingested_at").alias("s_at"))
    newest_landed = landed.groupBy(*HOUR_KEY).agg(F.max("ingested_at").alias("l_at"))
    expect = keys.join(newest_store, HOUR_KEY, "left").join(newest_landed, HOUR_KEY, "left")
    checked = result.join(expect, HOUR_KEY)
    from_landing = F.col("l_at").isNotNull() & (F.col("s_at").isNull() | (F.col("l_at") >= F.col("s_at")))
    winner_at = F.when(from_landing, F.col("l_at")).otherwise(F.col("s_at"))
    assert checked.where(F.col("ingested_at") != winner_at).count() == 0
    # landed winners follow (file_name, line_no); stored winners are whole stored rows
    landed_best = landed.withColumn(
        "rank", F.max(F.struct("ingested_at", "file_name", "line_no")).over(Window.partitionBy(*HOUR_KEY))
    ).where(F.struct("ingested_at", "file_name", "line_no") == F.col("rank")).select(*cols)
    won_by_landing = checked.where(from_landing).select(*cols)
    assert won_by_landing.subtract(landed_best).count() == 0
    won_by_store = checked.where(~from_landing).select(*cols)
    assert won_by_store.subtract(store.select(*cols)).count() == 0


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_observation_upsert_rules(spark, table_set):
    from tallyframe.operators.dedup import landed_as_store_rows, upsert_observations
    from tallyframe.sources.tables import load_table
    from tallyframe.sources.weather_lines import weather_line_scan

    tables = data_dir(table_set)
    store = hourly(spark, tables)
    scanned = weather_line_scan(load_table(spark, tables, "isd_raw_lines"), keep_landed_at=True, keep_missing_code=True)
    landed = landed_as_store_rows(scanned)
    result = upsert_observations(store, landed)
    check_upsert(store, landed, result)
    again = upsert_observations(result, landed)
    assert again.select(*store.columns).exceptAll(result.select(*store.columns)).count() == 0


def test_landed_lines_are_compared_with_repeated_rows_and_nulls(spark):
    # made-up rows: (wban, air_temp) of one hour
    def table(*rows):
        rest = (0, 0, 0, 0, 0, 0, 0, dt.datetime(2021, 1, 2, tzinfo=dt.timezone.utc))
        return spark.createDataFrame([("1", wban, 2021, 1, 1, 0, temp, *rest) for wban, temp in rows], ISD_HOURLY)

    store = table((None, 5), (None, 5), (None, 6), ("9", None), ("7", 5))
    landed = table((None, 5), (None, 5), (None, 7), ("9", None), ("9", 0), ("8", 5)).withColumn("file_name", F.lit("a"))
    rejected = spark.createDataFrame([("a",), ("b",)], "file_name string")
    got = compare_landed(store, landed, rejected).select("file_name", "lines", "rejected", "added", "known", "changed")
    assert sorted(map(tuple, got.collect())) == [("a", 7, 1, 1, 3, 2), ("b", 1, 1, 0, 0, 0)]
    nothing = compare_landed(store.limit(0), landed, rejected).where("file_name = 'a'").first()
    assert (nothing.added, nothing.known, nothing.changed) == (6, 0, 0)
