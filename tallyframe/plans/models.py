"""Jobs that fit models or sample the observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import models, sampling
from tallyframe.plans.weather import hourly


def sampled_daily_wind_job(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    """Daily mean wind estimated from a random sample of the complete observations."""
    return sampling.sampled_daily_wind(hourly(spark, tables_dir), fraction)


def station_climate_clusters_job(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Stations grouped by similar monthly temperature and wind profiles (k-means)."""
    return models.station_climate_clusters(hourly(spark, tables_dir), k)


def pressure_imputation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with missing sea-level pressure filled in by a fitted regression."""
    return models.pressure_imputation(hourly(spark, tables_dir))


def next_day_wind_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's predicted wind level for the day after its latest day."""
    return models.next_day_wind_level(hourly(spark, tables_dir))
