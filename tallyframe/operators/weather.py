"""Observation analytics: completeness filter, temperature and wind means.

Means are computed as an exact integer sum over a count, then divided: the
measures are integers in tenths, so the sum is exact at any scale and the
result does not depend on partitioning. All groupings aggregate map-side
before the shuffle, so a station or day holding a large share of rows still
ships one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.calendar import is_valid_hour, observation_date
from tallyframe.functions.measures import is_complete
from tallyframe.schemas import CORE_FIELDS


def mean(column: str) -> Column:
    """Mean of an integer column as exact sum over count."""
    return F.sum(column) / F.count(column)


def complete_observations(observations: DataFrame, required=CORE_FIELDS) -> DataFrame:
    """Rows with none of the required measures null or -9999, unchanged.

    Sky cover and precipitation may be missing. Repeated rows stay repeated;
    dates are not checked.
    """
    return observations.where(is_complete(required))


def monthly_temperature(observations: DataFrame) -> DataFrame:
    """Mean air temperature in °C per calendar month, stations and years pooled.

    Columns: month, avg_temp_c. Every complete observation weighs the same.
    """
    return (
        complete_observations(observations)
        .groupBy("month")
        .agg((mean("air_temp") / 10).alias("avg_temp_c"))
    )


def daily_wind(observations: DataFrame) -> DataFrame:
    """Mean wind speed per month and day in tenths of m/s, years pooled.

    Columns: month, day, avg_wind. Days are taken as written, with no
    calendar check; the unit stays tenths of m/s as the observations carry it.
    """
    return (
        complete_observations(observations)
        .groupBy("month", "day")
        .agg(mean("wind_speed").alias("avg_wind"))
    )


def daily_temperature_range(observations: DataFrame) -> DataFrame:
    """Lowest, highest and mean air temperature in °C per month and day, years pooled.

    Columns: month, day, observations, min_temp_c, max_temp_c, avg_temp_c,
    over complete observations; days as written, like the daily wind means.
    """
    return (
        complete_observations(observations)
        .groupBy("month", "day")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            (F.min("air_temp") / 10).alias("min_temp_c"),
            (F.max("air_temp") / 10).alias("max_temp_c"),
            (mean("air_temp") / 10).alias("avg_temp_c"),
        )
    )


def daily_wind_by_year(observations: DataFrame) -> DataFrame:
    """Mean wind speed per (year, month, day) in tenths of m/s, with counts."""
    return (
        complete_observations(observations)
        .groupBy("year", "month", "day")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            mean("wind_speed").alias("avg_wind"),
        )
    )


def hourly_temperature_profile(observations: DataFrame) -> DataFrame:
    """Mean air temperature in °C per month and hour of day: the daily cycle."""
    return (
        complete_observations(observations)
        .groupBy("month", "hour")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            (mean("air_temp") / 10).alias("avg_temp_c"),
        )
    )


def station_monthly_temperature(observations: DataFrame) -> DataFrame:
    """Mean air temperature in °C per station (usaf, wban), year and month."""
    return (
        complete_observations(observations)
        .groupBy("usaf", "wban", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            (mean("air_temp") / 10).alias("avg_temp_c"),
        )
    )


def dated_complete(observations: DataFrame) -> DataFrame:
    """Complete observations with a valid date and hour, plus a ``date`` column."""
    return (
        complete_observations(observations)
        .where(is_valid_hour())
        .withColumn("date", observation_date())
    )


def station_daily_summary(observations: DataFrame) -> DataFrame:
    """Per station and valid calendar date: count, min/max/mean °C, mean wind m/s."""
    return dated_complete(observations).groupBy("usaf", "wban", "date").agg(
        F.count(F.lit(1)).alias("observations"),
        (F.min("air_temp") / 10).alias("min_temp_c"),
        (F.max("air_temp") / 10).alias("max_temp_c"),
        (mean("air_temp") / 10).alias("avg_temp_c"),
        (mean("wind_speed") / 10).alias("avg_wind_ms"),
    )


def station_daily_wind(observations: DataFrame) -> DataFrame:
    """Per station and valid calendar date, the mean wind speed in m/s."""
    return dated_complete(observations).groupBy("usaf", "wban", "date").agg(
        (mean("wind_speed") / 10).alias("avg_wind_ms")
    )
