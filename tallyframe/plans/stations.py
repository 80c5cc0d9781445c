"""Jobs on the series of single stations (``isd_hourly``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import break_points, quality_control, stations, storms, yearbook
from tallyframe.operators.weather import station_monthly_temperature
from tallyframe.plans.sql_parts import COMPLETE, OBS_EPOCH_S, VALID_HOUR, wind_level
from tallyframe.plans.weather import hourly
from tallyframe.session import fresh_dir
from tallyframe.sources import station_sketches


def gale_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gales at each station with start, end, gale hours and strongest wind."""
    return stations.gale_episodes(hourly(spark, tables_dir))


def hourly_temperature_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A regular hourly temperature series per station, short gaps filled and flagged."""
    return stations.hourly_temperature_series(hourly(spark, tables_dir))


def station_wind_rose_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the wind blows from each direction at each wind level, per station."""
    return stations.station_wind_rose(hourly(spark, tables_dir))


def station_monthly_precipitation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total precipitation in mm per station and month, with the readings it rests on."""
    return stations.station_monthly_precipitation(hourly(spark, tables_dir))


def pressure_tendency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pressure reading with its change over the three hours before."""
    return stations.pressure_tendency(hourly(spark, tables_dir))


def wind_return_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station the wind speeds reached once in 10, 50 and 100 years on average."""
    return stations.wind_return_levels(hourly(spark, tables_dir))


def regional_storms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gales of a region's stations that overlap in time, joined into storms."""
    return storms.regional_storms(stations.gale_episodes(hourly(spark, tables_dir)))


def station_break_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a station's temperature level may have shifted, with the size and strength of the shift."""
    return break_points.station_break_points(station_monthly_temperature(hourly(spark, tables_dir)))


def reporting_stations_by_period(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Estimated number of stations that reported in each month and year, from stored daily summaries.

    The observations are merged into the summaries under ``store_dir``; without
    one, a new store in the scratch folder is filled.
    """
    store_dir = store_dir or fresh_dir(spark, "station_summaries")
    station_sketches.add_observations(hourly(spark, tables_dir), store_dir)
    return station_sketches.reporting_stations(spark, store_dir)


def station_climate_yearbook_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's climate year: temperatures, frost, ice and summer days, tropical nights, gales, precipitation."""
    return yearbook.station_climate_yearbook(hourly(spark, tables_dir))


def observation_quality_control(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Impossible and suspicious observations, one row per station-hour and failed check.

    Writes them to ``findings`` under ``target_dir`` and the latest rows of all
    other station-hours to ``sound``; a rerun replaces both. Without a target, a
    new folder in the scratch folder is taken.
    """
    target_dir = target_dir or fresh_dir(spark, "quality_control")
    observations = hourly(spark, tables_dir)
    quality_control.failed_checks(observations).write.mode("overwrite").parquet(f"{target_dir}/findings")
    findings = spark.read.parquet(f"{target_dir}/findings")
    quality_control.sound_observations(observations, findings).write.mode("overwrite").parquet(f"{target_dir}/sound")
    return findings


# Reference SQL (DuckDB, tables as views) stating what each job returns ---------


def _latest(measure: str, condition: str) -> str:
    return f"""
SELECT usaf, wban, {OBS_EPOCH_S} // 3600 AS hour_no, {measure} FROM isd_hourly WHERE {VALID_HOUR} AND {condition}
QUALIFY row_number() OVER (PARTITION BY usaf, wban, year, month, day, hour ORDER BY ingested_at DESC, {measure} DESC) = 1"""


GALE_EPISODES_SQL = f"""
WITH gales AS (SELECT * FROM ({_latest("wind_speed", COMPLETE)}) WHERE wind_speed >= 171),
begun AS (SELECT *, hour_no - lag(hour_no) OVER (PARTITION BY usaf, wban ORDER BY hour_no) <= 6 AS goes_on FROM gales),
numbered AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY usaf, wban ORDER BY hour_no) AS episode FROM begun)
SELECT usaf, wban, to_timestamp(min(hour_no) * 3600) AS started_at, to_timestamp(max(hour_no) * 3600) AS ended_at,
  count(*) AS gale_hours, max(wind_speed) / 10 AS max_wind_ms, {wind_level("max(wind_speed) / 10")} AS level
FROM numbered GROUP BY usaf, wban, episode"""

HOURLY_TEMPERATURE_SERIES_SQL = f"""
WITH readings AS ({_latest("air_temp", "air_temp <> -9999")}),
pairs AS (
  SELECT *, lead(hour_no) OVER w - hour_no AS gap, lead(air_temp) OVER w AS next_temp FROM readings
  WINDOW w AS (PARTITION BY usaf, wban ORDER BY hour_no))
SELECT usaf, wban, to_timestamp(hour_no * 3600) AS observed_at, air_temp / 10 AS temp_c, false AS filled FROM pairs
UNION ALL
SELECT usaf, wban, to_timestamp((hour_no + k) * 3600), (air_temp * (gap - k) + next_temp * k) / gap / 10, true
FROM pairs, range(1, 6) AS steps(k) WHERE gap <= 6 AND k < gap"""

STATION_WIND_ROSE_SQL = f"""
WITH counted AS (
  SELECT usaf, wban, CASE WHEN wind_speed = 0 THEN 'calm' ELSE CAST((wind_dir + 15) // 30 % 12 * 30 AS VARCHAR) END AS sector,
    {wind_level("wind_speed / 10")} AS level, count(*) AS observations
  FROM isd_hourly WHERE {COMPLETE} AND wind_dir BETWEEN 0 AND 360 AND wind_speed >= 0 GROUP BY ALL)
SELECT *, observations / sum(observations) OVER (PARTITION BY usaf, wban) AS share FROM counted"""

STATION_MONTHLY_PRECIPITATION_SQL = f"""
WITH readings AS (
  SELECT *, to_timestamp(hour_no * 3600) - INTERVAL 6 HOUR AS began
  FROM ({_latest("precip_6h", "hour IN (0, 6, 12, 18) AND precip_6h >= -1")}))
SELECT usaf, wban, CAST(year(began) AS INTEGER) AS year, CAST(month(began) AS INTEGER) AS month, count(*) AS readings,
  count(*) FILTER (WHERE precip_6h = -1) AS traces, sum(greatest(precip_6h, 0)) / 10 AS total_mm
FROM readings GROUP BY ALL"""

PRESSURE_TENDENCY_SQL = f"""
WITH readings AS ({_latest("pressure", "pressure <> -9999")}),
pairs AS (
  SELECT a.*, b.hour_no AS then_no, b.pressure AS then_pressure FROM readings a
  LEFT JOIN readings b ON a.usaf = b.usaf AND a.wban = b.wban AND a.hour_no - b.hour_no BETWEEN 2 AND 4
  QUALIFY row_number() OVER (PARTITION BY a.usaf, a.wban, a.hour_no ORDER BY abs(a.hour_no - b.hour_no - 3), b.hour_no) = 1)
SELECT usaf, wban, to_timestamp(hour_no * 3600) AS observed_at, pressure / 10 AS pressure_hpa,
  to_timestamp(then_no * 3600) AS compared_at, pressure / 10 - then_pressure / 10 AS change_hpa
FROM pairs"""

WIND_RETURN_LEVELS_SQL = f"""
WITH yearly AS (
  SELECT usaf, wban, year(to_timestamp(hour_no * 3600)) AS year, count(*) AS hours, max(wind_speed) / 10 AS x
  FROM ({_latest("wind_speed", COMPLETE)}) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY usaf, wban ORDER BY x) AS i, count(*) OVER (PARTITION BY usaf, wban) AS n FROM yearly),
fitted AS (
  SELECT usaf, wban, CAST(sum(hours) AS BIGINT) AS hours, count(*) AS years, max(x) AS max_wind_ms, avg(x) AS l1,
    CASE WHEN count(*) > 1 THEN (2 * sum((i - 1) * x / (n * (n - 1))) - avg(x)) / ln(2) END AS s
  FROM ranked GROUP BY usaf, wban)
SELECT usaf, wban, hours, years, max_wind_ms, l1 - 0.5772156649 * s - s * ln(-ln(0.9)) AS wind_10y_ms,
  l1 - 0.5772156649 * s - s * ln(-ln(0.98)) AS wind_50y_ms, l1 - 0.5772156649 * s - s * ln(-ln(0.99)) AS wind_100y_ms
FROM fitted"""

REGIONAL_STORMS_SQL = f"""
WITH gales AS (SELECT *, CASE WHEN usaf = '999999' THEN wban ELSE substr(usaf, 1, 2) END AS region FROM ({GALE_EPISODES_SQL})),
begun AS (
  SELECT *, started_at <= max(ended_at) OVER (
    PARTITION BY region ORDER BY started_at, ended_at, usaf, wban ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS goes_on FROM gales),
numbered AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY region ORDER BY started_at, ended_at, usaf, wban) AS storm FROM begun)
SELECT region, min(started_at) AS started_at, max(ended_at) AS ended_at, count(*) AS gales,
  count(DISTINCT (usaf, wban)) AS stations, max(max_wind_ms) AS max_wind_ms
FROM numbered GROUP BY region, storm"""

STATION_CLIMATE_YEARBOOK_SQL = f"""
WITH days AS (
  SELECT usaf, wban, CAST(to_timestamp(hour_no * 3600) AS DATE) AS date, min(air_temp) / 10 AS low, max(air_temp) / 10 AS high,
    avg(air_temp) / 10 AS middle
  FROM ({_latest("air_temp", "air_temp <> -9999")}) GROUP BY ALL),
gales AS (
  SELECT usaf, wban, year(to_timestamp(hour_no * 3600)) AS year, count(DISTINCT hour_no // 24) AS gale_days
  FROM ({_latest("wind_speed", COMPLETE)}) WHERE wind_speed >= 171 GROUP BY ALL),
rain AS (SELECT usaf, wban, year, sum(total_mm) AS precipitation_mm FROM ({STATION_MONTHLY_PRECIPITATION_SQL}) GROUP BY ALL),
years AS (
  SELECT usaf, wban, year(date) AS year, count(*) AS days, avg(middle) AS avg_temp_c, min(low) AS min_temp_c, max(high) AS max_temp_c,
    count(*) FILTER (WHERE low < 0) AS frost_days, count(*) FILTER (WHERE high < 0) AS ice_days,
    count(*) FILTER (WHERE high > 25) AS summer_days, count(*) FILTER (WHERE low > 20) AS tropical_nights
  FROM days GROUP BY ALL)
SELECT years.*, coalesce(gale_days, 0) AS gale_days, precipitation_mm
FROM years LEFT JOIN gales USING (usaf, wban, year) LEFT JOIN rain USING (usaf, wban, year)"""

OBSERVATION_QUALITY_CONTROL_SQL = f"""
WITH latest AS (
  SELECT * FROM isd_hourly QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY usaf, wban, year, month, day, hour)),
beside AS (
  SELECT *, hour_no - lag(hour_no) OVER w AS since, lead(hour_no) OVER w - hour_no AS until,
    air_temp - lag(air_temp) OVER w AS rise, air_temp - lead(air_temp) OVER w AS fall
  FROM ({_latest("air_temp", "air_temp <> -9999")}) WINDOW w AS (PARTITION BY usaf, wban ORDER BY hour_no)),
runs AS (
  SELECT *, count(*) FILTER (WHERE (rise = 0 AND since <= 6) IS NOT TRUE) OVER (PARTITION BY usaf, wban ORDER BY hour_no) AS run FROM beside),
series AS (
  SELECT usaf, wban, to_timestamp(hour_no * 3600) AS t, 'spike' AS failed_check FROM beside
  WHERE since <= 3 AND until <= 3 AND ((rise > 100 AND fall > 100) OR (rise < -100 AND fall < -100))
  UNION ALL
  SELECT usaf, wban, to_timestamp(hour_no * 3600), 'stuck' FROM runs
  QUALIFY max(hour_no) OVER (PARTITION BY usaf, wban, run) - min(hour_no) OVER (PARTITION BY usaf, wban, run) >= 24)
SELECT DISTINCT usaf, wban, year, month, day, hour, 'date' AS failed_check FROM latest WHERE NOT {VALID_HOUR}
UNION ALL
SELECT DISTINCT usaf, wban, year, month, day, hour, 'range' FROM latest
WHERE (air_temp <> -9999 AND air_temp NOT BETWEEN -900 AND 600) OR (pressure <> -9999 AND pressure NOT BETWEEN 8500 AND 10900)
  OR (wind_speed <> -9999 AND wind_speed NOT BETWEEN 0 AND 1150) OR (wind_dir <> -9999 AND wind_dir NOT BETWEEN 0 AND 360)
UNION ALL
SELECT DISTINCT usaf, wban, year, month, day, hour, 'dew_point' FROM latest
WHERE air_temp <> -9999 AND dew_point <> -9999 AND dew_point > air_temp
UNION ALL
SELECT usaf, wban, year(t), month(t), day(t), hour(t), failed_check FROM series"""
