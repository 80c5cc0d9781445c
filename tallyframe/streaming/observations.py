"""Running aggregates and station-hour upserts over streamed observations.

Observations arrive as Parquet files (the ``isd_hourly`` layout) in a
landing folder, in arrival order. Every job takes the landing folder, an
output folder and a checkpoint folder, runs with an ``availableNow`` trigger
(drain what has landed, then stop; schedule it again for new arrivals) and
returns the current result read back from the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.calendar import is_valid_hour, observation_epoch_seconds
from tallyframe.functions.measures import is_complete
from tallyframe.operators.wind import level_days
from tallyframe.schemas import ABOVE_TOP_LEVEL, ISD_HOURLY, UNCLASSIFIED_LEVEL, WIND_LEVELS
from tallyframe.sources import hourly_store
from tallyframe.streaming.sinks import (
    batch_logger,
    latest_per_key,
    latest_snapshot,
    query_name,
    read_log,
    run_available,
)

LATENESS = "48 hours"
LATENESS_S = 48 * 3600


def observation_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of observations landing as Parquet files under ``landing_dir``."""
    reader = spark.readStream.schema(ISD_HOURLY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir).select(*ISD_HOURLY.fieldNames())


def start_batches(df: DataFrame, name: str, mode: str, checkpoint_dir: str, sink):
    """Start a run that hands each batch of what has landed to ``sink``."""
    return (
        df.writeStream.queryName(query_name(name))
        .outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


# Running means -----------------------------------------------------------------

_SUMS = T.StructType(
    [T.StructField("total", T.LongType()), T.StructField("observations", T.LongType())]
)


def _running_sums(stream: DataFrame, keys: list[str], measure: str) -> DataFrame:
    return (
        stream.where(is_complete())
        .groupBy(*keys)
        .agg(F.sum(measure).alias("total"), F.count(F.lit(1)).alias("observations"))
    )


def _run_running_mean(spark, landing_dir, output_dir, checkpoint_dir, keys, measure, name, files_per_batch):
    stream = observation_stream(spark, landing_dir, files_per_batch)
    query = start_batches(_running_sums(stream, keys, measure), name, "update", checkpoint_dir, batch_logger(output_dir))
    run_available(query)


def _read_running(spark, output_dir, key_fields):
    schema = T.StructType([*key_fields, *_SUMS.fields])
    return latest_per_key(read_log(spark, output_dir, schema), [f.name for f in key_fields])


_MONTH = [T.StructField("month", T.IntegerType())]
_MONTH_DAY = [T.StructField("month", T.IntegerType()), T.StructField("day", T.IntegerType())]


def running_monthly_temperature(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Mean air temperature in °C per month, kept current as observations land.

    The state per month is an integer sum and a count; each batch logs the
    months it changed. Columns: month, avg_temp_c.
    """
    _run_running_mean(spark, landing_dir, output_dir, checkpoint_dir, ["month"], "air_temp", "monthly_temperature", files_per_batch)
    return read_monthly_temperature(spark, output_dir)


def read_monthly_temperature(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current monthly means from a running monthly temperature output."""
    sums = _read_running(spark, output_dir, _MONTH)
    return sums.select("month", (F.col("total") / F.col("observations") / 10).alias("avg_temp_c"))


def running_daily_wind(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Mean wind speed (tenths of m/s) per month and day, kept current as observations land."""
    _run_running_mean(spark, landing_dir, output_dir, checkpoint_dir, ["month", "day"], "wind_speed", "daily_wind", files_per_batch)
    return read_daily_wind(spark, output_dir)


def read_daily_wind(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current (month, day) means from a running daily wind output."""
    sums = _read_running(spark, output_dir, _MONTH_DAY)
    return sums.select("month", "day", (F.col("total") / F.col("observations")).alias("avg_wind"))


# Days per wind level -------------------------------------------------------------

_ALL_LEVELS = [UNCLASSIFIED_LEVEL, *[label for _, label in WIND_LEVELS], ABOVE_TOP_LEVEL]


def running_wind_level_days(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Days per wind level from the running daily means, kept current.

    The streaming state holds one running sum per (month, day), a table
    bounded by the calendar. Each batch receives the complete daily table,
    classifies it and logs a full snapshot of level counts, so a day that
    moves to another level leaves its old one. Columns: level, days.
    """
    stream = observation_stream(spark, landing_dir, files_per_batch)
    daily = _running_sums(stream, ["month", "day"], "wind_speed")
    levels_log = output_dir

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        means = batch.select((F.col("total") / F.col("observations")).alias("avg_wind"))
        counts = level_days(means)
        every = batch.sparkSession.createDataFrame([(lv,) for lv in _ALL_LEVELS], "level string")
        full = every.join(counts, "level", "left").select("level", F.coalesce("days", F.lit(0)).alias("days"))
        full.write.mode("overwrite").parquet(f"{levels_log}/batch_id={batch_id}")

    run_available(start_batches(daily, "wind_level_days", "complete", checkpoint_dir, snapshot))
    return read_wind_level_days(spark, output_dir)


def read_wind_level_days(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current days per wind level from the latest snapshot."""
    schema = T.StructType([T.StructField("level", T.StringType()), T.StructField("days", T.LongType())])
    return latest_snapshot(read_log(spark, output_dir, schema)).where(F.col("days") > 0)


# Daily wind with a lateness limit ----------------------------------------------------


def _with_observation_time(stream: DataFrame) -> DataFrame:
    obs_s = observation_epoch_seconds()
    return stream.where(is_valid_hour()).withColumn("obs_time", F.timestamp_seconds(obs_s))


def is_late():
    """True when a row arrived more than 48 hours after its observation hour."""
    return F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("obs_time")) > LATENESS_S * 1_000_000


def daily_wind_with_lateness(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Mean wind per calendar date, dropping observations over 48 hours late.

    Rows with an impossible date or hour are dropped. A row arriving more
    than 48 hours after its observation hour (UTC) is late: it goes to the
    quarantine output and is not counted. On-time complete rows feed a
    running (count, sum) per date; a date's state is finalised and evicted
    once no on-time row can still arrive for it.

    The watermark follows the earlier of observation and arrival time, 48
    hours behind, and the state is keyed by that day as well as the date. An
    on-time row is never older than that watermark when rows stream in
    arrival order, even if some observation is stamped after its arrival;
    readers add up a date's groups. Columns: year, month, day,
    observations, avg_wind, final (no on-time row can still arrive).
    """
    stream = _with_observation_time(observation_stream(spark, landing_dir, files_per_batch))
    late = is_late()
    event_time = F.least(F.col("obs_time"), F.col("ingested_at"))
    on_time = (
        stream.where(~late & is_complete())
        .withColumn("event_time", event_time)
        .withWatermark("event_time", LATENESS)
        .groupBy(F.window("event_time", "1 day"), "year", "month", "day")
        .agg(F.count(F.lit(1)).alias("observations"), F.sum("wind_speed").alias("total"), F.max("ingested_at").alias("last_arrival"))
        .select(F.col("window.start").alias("event_day"), "year", "month", "day", "observations", "total", "last_arrival")
    )
    late_rows = stream.where(late).select(*ISD_HOURLY.fieldNames())
    q_late = start_batches(late_rows, "late_observations", "append", f"{checkpoint_dir}/late", batch_logger(quarantine_dir))
    q_main = start_batches(on_time, "daily_wind_with_lateness", "update", f"{checkpoint_dir}/daily", batch_logger(output_dir))
    run_available(q_main)
    run_available(q_late)
    return read_daily_wind_with_lateness(spark, output_dir)


def read_daily_wind_with_lateness(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current per-date means of the lateness-limited daily wind output.

    As rows arrive in order, a date is final once a row has arrived more than
    48 hours after its last hour.
    """
    schema = T.StructType(
        [
            T.StructField("event_day", T.TimestampType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("day", T.IntegerType()),
            T.StructField("observations", T.LongType()),
            T.StructField("total", T.LongType()),
            T.StructField("last_arrival", T.TimestampType()),
        ]
    )
    latest = latest_per_key(read_log(spark, output_dir, schema), ["event_day", "year", "month", "day"])
    per_date = latest.groupBy("year", "month", "day").agg(
        F.sum("observations").alias("observations"), F.sum("total").alias("total")
    )
    newest = latest.agg(F.unix_seconds(F.max("last_arrival"))).first()[0]
    return per_date.withColumn("hour", F.lit(23)).select(
        "year", "month", "day", "observations", (F.col("total") / F.col("observations")).alias("avg_wind"),
        (F.lit(newest) > observation_epoch_seconds() + LATENESS_S).alias("final"),
    )


def read_late_observations(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Observations the lateness limit dropped, as they arrived."""
    return read_log(spark, quarantine_dir, ISD_HOURLY).drop("batch_id")


# Station-hour upserts ---------------------------------------------------------------


def station_hour_upserts(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep a station-hour table current: a later arrival replaces the stored row.

    Each batch is logged and the months that it touches are rebuilt, so the
    table under ``table_dir/observations`` has one row per station-hour and
    does not depend on how arrivals were split into batches.
    """
    stream = observation_stream(spark, landing_dir, files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        months = hourly_store.months_of(hourly_store.log_arrivals(batch, table_dir, batch_id))
        hourly_store.rebuild_months(session, hourly_store.arrivals(session, table_dir), table_dir, months)

    run_available(start_batches(stream, "station_hour_upserts", "append", checkpoint_dir, upsert))
    return hourly_store.stored_observations(spark, table_dir)
