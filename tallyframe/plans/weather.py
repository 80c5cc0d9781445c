"""Jobs over the stored hourly observations (``isd_hourly``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import approx, clipping, dedup, quality, weather, wind
from tallyframe.plans.sql_parts import COMPLETE, HOURLY_CTES, OBS_EPOCH_S, VALID_HOUR, wind_level
from tallyframe.schemas import CORE_FIELDS, MEASURES
from tallyframe.sources.tables import load_table


def hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hourly observations (``isd_hourly``)."""
    return load_table(spark, tables_dir, "isd_hourly")


def weather_complete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with all five core measures present; every column unchanged, repeats kept."""
    return weather.complete_observations(hourly(spark, tables_dir))


def monthly_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean air temperature in °C per calendar month over complete observations (month, avg_temp_c)."""
    return weather.monthly_temperature(hourly(spark, tables_dir))


def daily_wind_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wind speed in tenths of m/s per month and day, years and stations pooled (month, day, avg_wind)."""
    return weather.daily_wind(hourly(spark, tables_dir))


def daily_temperature_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, highest and mean air temperature in °C per month and day over complete observations."""
    return weather.daily_temperature_range(hourly(spark, tables_dir))


def daily_wind_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wind speed in tenths of m/s and observation count per calendar date, years kept apart."""
    return weather.daily_wind_by_year(hourly(spark, tables_dir))


def hourly_temperature_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean air temperature in °C and count per month and hour of day: the daily cycle by season."""
    return weather.hourly_temperature_profile(hourly(spark, tables_dir))


def station_monthly_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean air temperature in °C and count per station (usaf, wban), year and month."""
    return weather.station_monthly_temperature(hourly(spark, tables_dir))


def station_daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and valid date: count, lowest, highest and mean °C, and mean wind in m/s."""
    return weather.station_daily_summary(hourly(spark, tables_dir))


def station_daily_wind_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and valid date: mean wind in m/s and its wind level."""
    return wind.station_daily_wind_levels(hourly(spark, tables_dir))


def station_monthly_wind_level_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, year and month: days at each wind level from station daily means in m/s."""
    return wind.station_monthly_wind_level_days(hourly(spark, tables_dir))


def wind_level_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days per wind level, classifying the (month, day) means in tenths of m/s as they are."""
    return wind.wind_level_days(hourly(spark, tables_dir), unit="tenths")


def wind_level_days_ms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days per wind level, classifying the (month, day) means after converting them to m/s."""
    return wind.wind_level_days(hourly(spark, tables_dir), unit="m/s")


def monthly_wind_level_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, days at each wind level (means in tenths, classified as they are)."""
    return wind.monthly_wind_level_days(hourly(spark, tables_dir))


def observation_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: rows, complete rows, and rows missing each core measure."""
    return quality.observation_completeness(hourly(spark, tables_dir))


def missing_value_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure: rows with the missing code, unreadable (null) rows and rows with a value."""
    return quality.missing_value_profile(hourly(spark, tables_dir))


def station_observation_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: observed hours, first and last hour, longest silence and gaps over a day."""
    return quality.station_observation_gaps(hourly(spark, tables_dir))


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: rows, rows arriving over a day late, and the longest delay in seconds."""
    return quality.late_arrivals(hourly(spark, tables_dir))


def station_hour_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One observation per station-hour: the latest arrival."""
    return dedup.latest_per_station_hour(hourly(spark, tables_dir))


def daily_wind_deduplicated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean wind (tenths of m/s) per month and day over the latest arrival per station-hour."""
    return weather.daily_wind(dedup.latest_per_station_hour(hourly(spark, tables_dir)))


def sigma_clipped_monthly_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station-month: readings kept and discarded by iterative 3-sigma clipping, and the clipped mean °C."""
    return clipping.sigma_clipped_monthly_temperature(hourly(spark, tables_dir))


def approx_wind_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: complete-row count and approximate median and 90th percentile of wind speed."""
    return approx.approx_wind_quantiles(hourly(spark, tables_dir))


def approx_distinct_stations_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid calendar date: the approximate number of distinct reporting stations."""
    return approx.approx_distinct_stations_per_day(hourly(spark, tables_dir))


# Reference SQL (DuckDB, tables as views) stating what each job returns ---------



_MEAN = "CAST(sum({c}) AS DOUBLE) / count(*)"

WEATHER_COMPLETE_SQL = f"SELECT * FROM isd_hourly WHERE {COMPLETE}"

MONTHLY_TEMPERATURE_SQL = f"""
SELECT month, {_MEAN.format(c='air_temp')} / 10 AS avg_temp_c
FROM isd_hourly WHERE {COMPLETE} GROUP BY month"""

DAILY_WIND_SQL = f"WITH {HOURLY_CTES} SELECT month, day, avg_wind FROM daily_wind"

DAILY_TEMPERATURE_RANGE_SQL = f"""
SELECT month, day, count(*) AS observations, min(air_temp) / 10 AS min_temp_c, max(air_temp) / 10 AS max_temp_c,
       {_MEAN.format(c='air_temp')} / 10 AS avg_temp_c
FROM isd_hourly WHERE {COMPLETE} GROUP BY month, day"""

DAILY_WIND_BY_YEAR_SQL = f"""
SELECT year, month, day, count(*) AS observations, {_MEAN.format(c='wind_speed')} AS avg_wind
FROM isd_hourly WHERE {COMPLETE} GROUP BY year, month, day"""

HOURLY_TEMPERATURE_PROFILE_SQL = f"""
SELECT month, hour, count(*) AS observations, {_MEAN.format(c='air_temp')} / 10 AS avg_temp_c
FROM isd_hourly WHERE {COMPLETE} GROUP BY month, hour"""

STATION_MONTHLY_TEMPERATURE_SQL = f"""
SELECT usaf, wban, year, month, count(*) AS observations, {_MEAN.format(c='air_temp')} / 10 AS avg_temp_c
FROM isd_hourly WHERE {COMPLETE} GROUP BY usaf, wban, year, month"""

STATION_DAILY_SUMMARY_SQL = f"""
SELECT usaf, wban, make_date(year, month, day) AS date, count(*) AS observations,
       min(air_temp) / 10 AS min_temp_c, max(air_temp) / 10 AS max_temp_c,
       {_MEAN.format(c='air_temp')} / 10 AS avg_temp_c, {_MEAN.format(c='wind_speed')} / 10 AS avg_wind_ms
FROM isd_hourly WHERE {COMPLETE} AND {VALID_HOUR}
GROUP BY usaf, wban, make_date(year, month, day)"""

STATION_DAILY_WIND_LEVELS_SQL = f"""
SELECT usaf, wban, date, avg_wind_ms, {wind_level('avg_wind_ms')} AS level FROM (
  SELECT usaf, wban, make_date(year, month, day) AS date, {_MEAN.format(c='wind_speed')} / 10 AS avg_wind_ms
  FROM isd_hourly WHERE {COMPLETE} AND {VALID_HOUR}
  GROUP BY usaf, wban, make_date(year, month, day))"""

STATION_MONTHLY_WIND_LEVEL_DAYS_SQL = f"""
SELECT usaf, wban, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, level, count(*) AS days
FROM ({STATION_DAILY_WIND_LEVELS_SQL}) GROUP BY 1, 2, 3, 4, 5"""

WIND_LEVEL_DAYS_SQL = f"""
WITH {HOURLY_CTES}
SELECT {wind_level('avg_wind')} AS level, count(*) AS days FROM daily_wind GROUP BY 1"""

WIND_LEVEL_DAYS_MS_SQL = f"""
WITH {HOURLY_CTES}
SELECT {wind_level('avg_wind / 10')} AS level, count(*) AS days FROM daily_wind GROUP BY 1"""

MONTHLY_WIND_LEVEL_DAYS_SQL = f"""
WITH {HOURLY_CTES}
SELECT month, {wind_level('avg_wind')} AS level, count(*) AS days FROM daily_wind GROUP BY 1, 2"""

_MISSING = "({c} IS NULL OR {c} = -9999)"

STATION_OBSERVATION_GAPS_SQL = f"""
WITH hours AS (
  SELECT DISTINCT usaf, wban, {OBS_EPOCH_S} // 3600 AS hour_no FROM isd_hourly WHERE {VALID_HOUR}
), gaps AS (
  SELECT *, hour_no - lag(hour_no) OVER (PARTITION BY usaf, wban ORDER BY hour_no) - 1 AS gap FROM hours
)
SELECT usaf, wban, count(*) AS observed_hours,
       make_timestamp(min(hour_no) * 3600000000) AS first_hour,
       make_timestamp(max(hour_no) * 3600000000) AS last_hour,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap_hours,
       count_if(coalesce(gap > 24, false)) AS gaps_over_day
FROM gaps GROUP BY usaf, wban"""

OBSERVATION_COMPLETENESS_SQL = f"""
SELECT usaf, wban, year, count(*) AS rows, count_if({COMPLETE}) AS complete,
       {', '.join(f"count_if({_MISSING.format(c=c)}) AS missing_{c}" for c in CORE_FIELDS)}
FROM isd_hourly GROUP BY usaf, wban, year"""

MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS measure, count_if({c} = -9999) AS coded, count_if({c} IS NULL) AS unreadable, "
    f"count_if({c} IS NOT NULL AND {c} <> -9999) AS present FROM isd_hourly"
    for c in MEASURES
)

LATE_ARRIVALS_SQL = f"""
SELECT usaf, wban, count(*) AS rows, count_if(delay_us > 86400000000) AS late,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_s
FROM (SELECT usaf, wban, epoch_us(ingested_at) - {OBS_EPOCH_S} * 1000000 AS delay_us
      FROM isd_hourly WHERE {VALID_HOUR})
GROUP BY usaf, wban"""

SIGMA_CLIPPED_MONTHLY_TEMPERATURE_SQL = f"""
WITH RECURSIVE hist AS (
  SELECT usaf, wban, year, month, air_temp AS v, count(*) AS c
  FROM isd_hourly WHERE {COMPLETE} GROUP BY ALL
), rounds(r, usaf, wban, year, month, v, c, kept) AS (
  SELECT 0, usaf, wban, year, month, v, c, true FROM hist
  UNION ALL
  SELECT r + 1, usaf, wban, year, month, v, c,
         kept AND NOT ((n * v - s1) * (n * v - s1) > 9 * (n * s2 - s1 * s1))
  FROM (
    SELECT *,
      CAST(sum(CASE WHEN kept THEN c ELSE 0 END) OVER g AS HUGEINT) AS n,
      CAST(sum(CASE WHEN kept THEN c * v ELSE 0 END) OVER g AS HUGEINT) AS s1,
      CAST(sum(CASE WHEN kept THEN CAST(c AS HUGEINT) * v * v ELSE 0 END) OVER g AS HUGEINT) AS s2
    FROM rounds WHERE r < 40
    WINDOW g AS (PARTITION BY usaf, wban, year, month))
)
SELECT usaf, wban, year, month,
       CAST(sum(CASE WHEN kept THEN c ELSE 0 END) AS BIGINT) AS kept,
       CAST(sum(CASE WHEN kept THEN 0 ELSE c END) AS BIGINT) AS discarded,
       CAST(sum(CASE WHEN kept THEN c * v ELSE 0 END) AS DOUBLE) / sum(CASE WHEN kept THEN c ELSE 0 END) / 10 AS avg_temp_c
FROM rounds WHERE r = 40 GROUP BY usaf, wban, year, month"""
