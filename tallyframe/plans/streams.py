"""Stream jobs by name: drain a landing folder into an output folder.

Results, side outputs and the checkpoint lie in folders of the output folder,
so the next run with the same folders resumes where this one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.streaming import alerts, lines, matches, observations


def streaming_monthly_temperature(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Monthly mean temperature, kept current as observations land."""
    return observations.running_monthly_temperature(spark, landing_dir, f"{output_dir}/result", f"{output_dir}/checkpoint")


def streaming_daily_wind(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Daily mean wind, kept current as observations land."""
    return observations.running_daily_wind(spark, landing_dir, f"{output_dir}/result", f"{output_dir}/checkpoint")


def streaming_wind_level_days(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Days per wind level, kept current as observations land."""
    return observations.running_wind_level_days(spark, landing_dir, f"{output_dir}/result", f"{output_dir}/checkpoint")


def streaming_daily_wind_watermark(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Daily mean wind of observations that arrive within 48 hours, with final dates marked."""
    return observations.daily_wind_with_lateness(
        spark, landing_dir, f"{output_dir}/result", f"{output_dir}/late", f"{output_dir}/checkpoint"
    )


def late_observation_quarantine(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Observations that arrive more than 48 hours late; runs the daily wind stream that sets them aside."""
    streaming_daily_wind_watermark(spark, landing_dir, output_dir)
    return observations.read_late_observations(spark, f"{output_dir}/late")


def streaming_station_hour_dedup(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """A stored station-hour table in which later arrivals replace earlier ones."""
    return observations.station_hour_upserts(spark, landing_dir, f"{output_dir}/result", f"{output_dir}/checkpoint")


def streaming_observation_ingest(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Typed observations from landed lines, with rejected lines beside them."""
    return lines.ingest_line_stream(
        spark, landing_dir, f"{output_dir}/result", f"{output_dir}/rejected", f"{output_dir}/checkpoint"
    )


def streaming_gale_episodes(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Gale episodes, each once, as soon as no later observation can change it."""
    return alerts.ended_gales(spark, landing_dir, f"{output_dir}/result", f"{output_dir}/checkpoint")


def streaming_silent_stations(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Alerts for stations that sent nothing for a day, completed when they are back."""
    return alerts.silent_stations(spark, landing_dir, f"{output_dir}/result", f"{output_dir}/checkpoint")


def streaming_line_matches(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Landed lines matched with observations; they land in ``lines`` and ``observations`` of the landing folder."""
    return matches.line_matches(spark, f"{landing_dir}/lines", f"{landing_dir}/observations", f"{output_dir}/result", f"{output_dir}/checkpoint")
