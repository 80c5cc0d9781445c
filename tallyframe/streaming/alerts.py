"""Streams that report once something is certain: ended gales and silent stations.

Observations are taken in the order of their arrival, and the latest arrival
is the clock. Each batch writes what it found and the little that later batches
need to know, both under its batch id, so a replayed batch replaces its own
output and results don't depend on how rows are split into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.calendar import is_valid_hour, observation_epoch_seconds
from tallyframe.functions.measures import is_complete
from tallyframe.operators.stations import CALM_HOURS, described_gales, gale_hours
from tallyframe.schemas import STATION_KEY
from tallyframe.streaming.observations import LATENESS_S, observation_stream, start_batches
from tallyframe.streaming.sinks import BATCH_COLUMN, keep_state, latest_per_key, read_log, run_available, state_before, write_batch

SILENCE_S = 24 * 3600
_HOURS = "usaf string, wban string, at long, ingested_at timestamp, wind_speed int"
_GALES = "usaf string, wban string, started_at timestamp, ended_at timestamp, gale_hours long, max_wind_ms double, level string"
_SEEN = "usaf string, wban string, last_seen_at timestamp, alerted boolean"
_SILENCES = "usaf string, wban string, last_seen_at timestamp, resumed_at timestamp"
_CLOCK = "clock timestamp"


def _clock_after(batch: DataFrame, output_dir: str, batch_id: int) -> Column:
    """The latest arrival so far, in microseconds; null without any row."""
    path = f"{output_dir}/clock"
    arrivals = state_before(batch.sparkSession, path, _CLOCK, batch_id).union(batch.select("ingested_at"))
    clock = keep_state(arrivals.agg(F.max("clock").alias("clock")), path, _CLOCK, batch_id)
    return F.lit(clock.select(F.unix_micros("clock")).first()[0])


def _drain(spark: SparkSession, landing_dir: str, checkpoint_dir: str, name: str, step: Callable, files_per_batch: int | None) -> None:
    stream = observation_stream(spark, landing_dir, files_per_batch)
    run_available(start_batches(stream, name, "append", checkpoint_dir, step))


def ended_gales(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Gale episodes from the stream, each once, as soon as no later row can change it.

    Rows that arrive over 48 hours after their observation hour are dropped. An
    episode is over when the clock is more than 54 hours past its last gale
    hour: the 6 hours within which a gale goes on and the 48 hours that an
    observation may take. Kept between batches are only the hours that can
    still change and the gale hours of open episodes. Columns as in
    ``gale_episodes``.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        clock = _clock_after(batch, output_dir, batch_id)
        delay = F.unix_micros("ingested_at") - observation_epoch_seconds() * 1_000_000
        on_time = batch.where(is_valid_hour() & is_complete()).where(delay <= LATENESS_S * 1_000_000)
        new = on_time.select(*STATION_KEY, (observation_epoch_seconds() / 3600).cast("long").alias("at"), "ingested_at", "wind_speed")
        known = state_before(session, f"{output_dir}/open", _HOURS, batch_id).union(new)
        latest = F.max(F.struct("ingested_at", "wind_speed")).alias("latest")
        hours = known.groupBy(*STATION_KEY, "at").agg(latest).select(*STATION_KEY, "at", "latest.*")
        hours = keep_state(hours, f"{output_dir}/hours", _HOURS, batch_id)

        settled = lambda hour, spare: (hour + spare) * 3_600_000_000 + LATENESS_S * 1_000_000 < clock
        gales = gale_hours(hours)
        episodes = gales.groupBy(*STATION_KEY, "episode").agg(F.max("at").alias("last"))
        gales = gales.join(episodes.withColumn("over", settled(F.col("last"), CALM_HOURS)), [*STATION_KEY, "episode"])
        write_batch(described_gales(gales.where("over")), f"{output_dir}/gales", batch_id)
        done = gales.select(*STATION_KEY, "at", "over")
        still = hours.join(done, [*STATION_KEY, "at"], "left").where(~F.coalesce("over", settled(F.col("at"), 0)))
        keep_state(still.select(*hours.columns), f"{output_dir}/open", _HOURS, batch_id)

    _drain(spark, landing_dir, checkpoint_dir, "ended_gales", step, files_per_batch)
    return read_ended_gales(spark, output_dir)


def read_ended_gales(spark: SparkSession, output_dir: str) -> DataFrame:
    """All episodes reported so far."""
    return read_log(spark, f"{output_dir}/gales", _GALES).drop(BATCH_COLUMN)


def silent_stations(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """An alert for each station that sent nothing for over 24 hours, completed when it is back.

    Every row is a sign of life, whatever it holds. Columns: usaf, wban,
    last_seen_at, resumed_at (null while the station is silent). Kept between
    batches is one row per station.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        clock = _clock_after(batch, output_dir, batch_id)
        seen = state_before(session, f"{output_dir}/seen", _SEEN, batch_id)
        day = F.floor(F.unix_seconds("ingested_at") / SILENCE_S)
        spans = batch.groupBy(*STATION_KEY, day.alias("day")).agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
        known = seen.select(*STATION_KEY, F.col("last_seen_at").alias("first"), F.col("last_seen_at").alias("last"), "alerted")
        known = known.unionByName(spans.drop("day").withColumn("alerted", F.lit(False)))
        in_order = Window.partitionBy(*STATION_KEY).orderBy("first", "last")
        rows = known.withColumn("resumed_at", F.lead("first").over(in_order))
        long = lambda since, until: until - F.unix_micros(since) > SILENCE_S * 1_000_000
        back = rows.where(long("last", F.unix_micros("resumed_at")))
        silent = rows.where(F.col("resumed_at").isNull()).withColumn("silent", long("last", clock))
        alerts = back.union(silent.where(F.col("silent") & ~F.col("alerted")).drop("silent"))
        write_batch(alerts.select(*STATION_KEY, F.col("last").alias("last_seen_at"), "resumed_at"), f"{output_dir}/silences", batch_id)
        keep_state(silent.select(*STATION_KEY, F.col("last").alias("last_seen_at"), F.col("silent").alias("alerted")), f"{output_dir}/seen", _SEEN, batch_id)

    _drain(spark, landing_dir, checkpoint_dir, "silent_stations", step, files_per_batch)
    return read_silent_stations(spark, output_dir)


def read_silent_stations(spark: SparkSession, output_dir: str) -> DataFrame:
    """All alerts so far, each as it stands now."""
    return latest_per_key(read_log(spark, f"{output_dir}/silences", _SILENCES), [*STATION_KEY, "last_seen_at"])
