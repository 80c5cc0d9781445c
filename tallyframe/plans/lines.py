"""Jobs over landed ISD-Lite text lines (``isd_raw_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import dedup, weather, wind
from tallyframe.plans.sql_parts import WEATHER_LINE_CTES, wind_level
from tallyframe.schemas import MEASURES
from tallyframe.sources import weather_lines
from tallyframe.sources.tables import load_table


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed ISD-Lite lines (``isd_raw_lines``)."""
    return load_table(spark, tables_dir, "isd_raw_lines")


def weather_well_formed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with exactly twelve fields, and their tokens."""
    return weather_lines.weather_well_formed(raw_lines(spark, tables_dir))


def weather_line_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines parsed into typed observations; missing and unreadable measures null."""
    return weather_lines.weather_line_scan(raw_lines(spark, tables_dir))


def observation_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines the scan rejects, with the first failing rule."""
    return weather_lines.observation_quarantine(raw_lines(spark, tables_dir))


def monthly_temperature_from_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean air temperature in °C per month, straight from the landed lines."""
    return weather.monthly_temperature(weather_lines.weather_line_scan(raw_lines(spark, tables_dir)))


def daily_wind_from_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wind speed in tenths of m/s per month and day, straight from the landed lines."""
    return weather.daily_wind(weather_lines.weather_line_scan(raw_lines(spark, tables_dir)))


def wind_level_days_from_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days per wind level from the daily means of the landed lines (tenths, as they are)."""
    scanned = weather_lines.weather_line_scan(raw_lines(spark, tables_dir))
    return wind.wind_level_days(scanned, unit="tenths")


def landed_file_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines rejected, new, changed or already known to the hourly store."""
    typed, rejected = weather_lines.split_weather_lines(raw_lines(spark, tables_dir), keep_missing_code=True)
    store = load_table(spark, tables_dir, "isd_hourly")
    return dedup.compare_landed(store, dedup.landed_as_store_rows(typed), rejected)


# Reference SQL (DuckDB, tables as views) stating what each job returns ---------

WEATHER_LINE_SCAN_SQL = f"WITH {WEATHER_LINE_CTES} SELECT * FROM weather_line_scan"

WEATHER_WELL_FORMED_SQL = f"""
WITH {WEATHER_LINE_CTES}
SELECT file_name, line_no, tokens FROM wl_tok WHERE len(tokens) = 12"""

OBSERVATION_QUARANTINE_SQL = f"""
WITH {WEATHER_LINE_CTES}
SELECT file_name, line_no, landed_at, line, reason FROM wl_cls WHERE reason IS NOT NULL"""

_COMPLETE_SCAN = " AND ".join(
    f"{c} IS NOT NULL" for c in ("air_temp", "dew_point", "pressure", "wind_dir", "wind_speed")
)

MONTHLY_TEMPERATURE_FROM_LINES_SQL = f"""
WITH {WEATHER_LINE_CTES}
SELECT month, CAST(sum(air_temp) AS DOUBLE) / count(*) / 10 AS avg_temp_c
FROM weather_line_scan WHERE {_COMPLETE_SCAN} GROUP BY month"""

DAILY_WIND_FROM_LINES_SQL = f"""
WITH {WEATHER_LINE_CTES}
SELECT month, day, CAST(sum(wind_speed) AS DOUBLE) / count(*) AS avg_wind
FROM weather_line_scan WHERE {_COMPLETE_SCAN} GROUP BY month, day"""

WIND_LEVEL_DAYS_FROM_LINES_SQL = f"""
SELECT {wind_level('avg_wind')} AS level, count(*) AS days FROM ({DAILY_WIND_FROM_LINES_SQL}) GROUP BY 1"""

_SAME_HOUR = " AND ".join(
    ["h.usaf || '-' || h.wban = l.station", *[f"h.{c} = l.{c}" for c in ("year", "month", "day", "hour")]]
)
_SAME_MEASURES = " AND ".join(f"h.{c} IS NOT DISTINCT FROM l.{c}" for c in MEASURES)

LANDED_FILE_COMPARISON_SQL = f"""
WITH {WEATHER_LINE_CTES},
fates AS (
  SELECT file_name, CASE WHEN EXISTS (SELECT 1 FROM isd_hourly h WHERE {_SAME_HOUR} AND {_SAME_MEASURES}) THEN 'known'
    WHEN EXISTS (SELECT 1 FROM isd_hourly h WHERE {_SAME_HOUR}) THEN 'changed' ELSE 'added' END AS fate
  FROM weather_line_coded l
  UNION ALL SELECT file_name, 'rejected' FROM wl_cls WHERE reason IS NOT NULL)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE fate = 'rejected') AS rejected,
  count(*) FILTER (WHERE fate = 'added') AS added, count(*) FILTER (WHERE fate = 'known') AS known,
  count(*) FILTER (WHERE fate = 'changed') AS changed
FROM fates GROUP BY file_name"""
