"""Report jobs: compute a result and write it as one sorted key/value text file.

Each job reads the tables under ``tables_dir``, writes ``key<TAB>value``
lines (UTF-8, LF line ends, ascending by key bytes) as a single file in
``output_dir``, replacing earlier output, and returns the written lines read
back as ``key`` and ``value``. Without ``output_dir`` the report goes to a
new folder under the session's shared checkpoint folder.

Measures are printed as the shortest text of the nearest 32-bit float
(``75.5``, ``95.0``, ``1.0E-4``); counts as plain integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.floats import with_float_text
from tallyframe.operators import scores, weather, wind
from tallyframe.plans import scores as score_jobs
from tallyframe.plans.sql_parts import COMPLETE, HOURLY_CTES, REPORT_CTES, SCORE_CTES, float_text, score_band, wind_level
from tallyframe.plans.weather import hourly
from tallyframe.schemas import TOTAL_BAND, TOTAL_KEY_DEFAULT_SUFFIX, TOTAL_KEY_SUFFIX
from tallyframe.session import fresh_dir
from tallyframe.sources.reports import (
    read_report_folder,
    report_folder_lines,
    report_scan,
    write_report,
)
from tallyframe.sources.tables import load_table


def publish(spark: SparkSession, report: DataFrame, output_dir: str | None, label: str) -> DataFrame:
    """Write ``report`` (key, value) and return the written lines."""
    path = output_dir or fresh_dir(spark, label)
    write_report(report.select("key", "value"), path)
    return read_report_folder(spark, path)


def _measure_report(result: DataFrame, key, measure: str) -> DataFrame:
    keyed = result.select(key.alias("key"), F.col(measure))
    return with_float_text(keyed, measure, "value").select("key", "value")


def _count_report(result: DataFrame, key, count: str) -> DataFrame:
    return result.select(key.alias("key"), F.col(count).cast("string").alias("value"))


# Report rows from result tables --------------------------------------------------
#
# Each builder takes the operator's input rows and returns (key, value) text
# rows; the jobs below read the tables, build the rows and publish them.


def student_average_frame(score_rows: DataFrame) -> DataFrame:
    """``<num> <name>`` → mean of the two scores on the student's last data line."""
    result = scores.student_average(score_rows)
    return _measure_report(result, F.concat_ws(" ", "num", "name"), "avg_score")


def course_average_frame(scores_long: DataFrame) -> DataFrame:
    """Course → mean score."""
    return _measure_report(scores.course_average(scores_long), F.col("course"), "avg_score")


def course_max_frame(scores_long: DataFrame) -> DataFrame:
    """``<course>max`` → highest score, never below 0."""
    key = F.concat(F.col("course"), F.lit("max"))
    return _measure_report(scores.course_max(scores_long), key, "max_score")


def course_min_frame(scores_long: DataFrame) -> DataFrame:
    """``<course>min`` → lowest score, never above 100."""
    key = F.concat(F.col("course"), F.lit("min"))
    return _measure_report(scores.course_min(scores_long), key, "min_score")


def _total_key(course):
    expr = F.concat(course, F.lit(TOTAL_KEY_DEFAULT_SUFFIX))
    for name, suffix in TOTAL_KEY_SUFFIX.items():
        expr = F.when(course == name, F.concat(course, F.lit(suffix))).otherwise(expr)
    return expr


def score_distribution_frame(scores_long: DataFrame) -> DataFrame:
    """``course:band`` → scores in the band, plus one total line per course."""
    result = scores.score_distribution(scores_long)
    course = F.col("course")
    key = F.when(F.col("band") == TOTAL_BAND, _total_key(course)).otherwise(
        F.concat(course, F.lit(":"), F.col("band"))
    )
    return _count_report(result, key, "students")


def monthly_temperature_frame(observations: DataFrame) -> DataFrame:
    """Two-digit month → mean air temperature in °C over complete observations."""
    key = F.format_string("%02d", F.col("month"))
    return _measure_report(weather.monthly_temperature(observations), key, "avg_temp_c")


def daily_wind_report_frame(observations: DataFrame) -> DataFrame:
    """``MM月DD日`` → mean wind speed in tenths of m/s over complete observations."""
    key = F.format_string("%02d月%02d日", F.col("month"), F.col("day"))
    return _measure_report(weather.daily_wind(observations), key, "avg_wind")


def level_days_frame(level_days: DataFrame) -> DataFrame:
    """Wind level → number of days (a ``level``, ``days`` table as report rows)."""
    return _count_report(level_days, F.col("level"), "days")


# Score reports --------------------------------------------------------------


def student_average_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """``<num> <name>`` → mean of the two scores on the student's last data line."""
    report = student_average_frame(score_jobs.score_scan_job(spark, tables_dir))
    return publish(spark, report, output_dir, "student_average_report")


def course_average_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Course (named by the headers) → mean score."""
    report = course_average_frame(score_jobs.score_header_scan_job(spark, tables_dir))
    return publish(spark, report, output_dir, "course_average_report")


def course_max_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """``mathmax`` / ``englishmax`` → highest score by position, never below 0."""
    report = course_max_frame(score_jobs.score_unpivot_job(spark, tables_dir))
    return publish(spark, report, output_dir, "course_max_report")


def course_min_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """``mathmin`` / ``englishmin`` → lowest score by position, never above 100."""
    report = course_min_frame(score_jobs.score_unpivot_job(spark, tables_dir))
    return publish(spark, report, output_dir, "course_min_report")


def score_distribution_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """``course:band`` → scores in the band; per-course total lines too."""
    report = score_distribution_frame(score_jobs.score_unpivot_job(spark, tables_dir))
    return publish(spark, report, output_dir, "score_distribution_report")


# Weather reports ------------------------------------------------------------


def monthly_temperature_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Two-digit month → mean air temperature in °C over complete observations."""
    report = monthly_temperature_frame(hourly(spark, tables_dir))
    return publish(spark, report, output_dir, "monthly_temperature_report")


def daily_wind_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """``MM月DD日`` → mean wind speed in tenths of m/s over complete observations."""
    report = daily_wind_report_frame(hourly(spark, tables_dir))
    return publish(spark, report, output_dir, "daily_wind_report")


def daily_wind_level_days_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Wind level → days, from daily means in tenths, computed in one job."""
    report = level_days_frame(wind.wind_level_days(hourly(spark, tables_dir), unit="tenths"))
    return publish(spark, report, output_dir, "daily_wind_level_days_report")


def wind_level_days_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Wind level → days, read from earlier daily wind reports (``report_lines``)."""
    rows = report_scan(load_table(spark, tables_dir, "report_lines"))
    return publish(spark, level_days_frame(wind.report_level_days(rows)), output_dir, "wind_level_days_report")


def staged_level_days(spark: SparkSession, observations: DataFrame, work_dir: str) -> DataFrame:
    """Write the daily wind report to ``work_dir``, read it back, count days per level."""
    write_report(daily_wind_report_frame(observations), work_dir)
    return wind.report_level_days(report_scan(report_folder_lines(spark, work_dir)))


def staged_wind_level_days(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Days per wind level the two-job way: write the daily wind report, read it back.

    The daily means go through their written text; the shortest float text
    reads back as the same 32-bit float, so the counts equal the direct ones.
    Columns: level, days.
    """
    path = work_dir or fresh_dir(spark, "staged_daily_wind")
    return staged_level_days(spark, hourly(spark, tables_dir), path)


# Report-line jobs -------------------------------------------------------------


def report_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed report lines parsed into key and numeric value."""
    return report_scan(load_table(spark, tables_dir, "report_lines"))


def wind_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed report values with their wind level, values used as written."""
    return wind.report_wind_levels(report_scan_job(spark, tables_dir))


def report_level_days_ms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days per wind level from landed reports, each converted to m/s by its detected unit."""
    return wind.report_level_days_ms(report_scan_job(spark, tables_dir))


def report_unit_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed report file: value statistics and whether it looks like tenths or m/s."""
    return wind.report_unit_profile(report_scan_job(spark, tables_dir))


REPORT_JOBS = {
    "student_average_report": student_average_report,
    "course_average_report": course_average_report,
    "course_max_report": course_max_report,
    "course_min_report": course_min_report,
    "score_distribution_report": score_distribution_report,
    "monthly_temperature_report": monthly_temperature_report,
    "daily_wind_report": daily_wind_report,
    "daily_wind_level_days_report": daily_wind_level_days_report,
    "wind_level_days_report": wind_level_days_report,
}


# Reference SQL (DuckDB, tables as views) stating what each job returns ---------

STUDENT_AVERAGE_REPORT_SQL = f"""
WITH {SCORE_CTES}
SELECT num || ' ' || name AS key, {float_text('(math + english) / 2')} AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY num, name ORDER BY file_name DESC, line_no DESC) AS rn
  FROM score_scan) WHERE rn = 1"""

COURSE_AVERAGE_REPORT_SQL = f"""
WITH {SCORE_CTES}
SELECT course AS key, {float_text('avg(score)')} AS value FROM score_header_scan GROUP BY course"""

COURSE_MAX_REPORT_SQL = f"""
WITH {SCORE_CTES}
SELECT course || 'max' AS key, {float_text('greatest(max(score), 0.0)')} AS value FROM score_unpivot GROUP BY course"""

COURSE_MIN_REPORT_SQL = f"""
WITH {SCORE_CTES}
SELECT course || 'min' AS key, {float_text('least(min(score), 100.0)')} AS value FROM score_unpivot GROUP BY course"""

SCORE_DISTRIBUTION_REPORT_SQL = f"""
WITH {SCORE_CTES}, banded AS (SELECT course, {score_band('score')} AS band FROM score_unpivot)
SELECT course || ':' || band AS key, CAST(count(*) AS VARCHAR) AS value FROM banded GROUP BY course, band
UNION ALL
SELECT course || CASE WHEN course = 'math' THEN '的总人数为：' ELSE '的总人数为' END AS key,
       CAST(count(*) AS VARCHAR) AS value FROM banded GROUP BY course"""

MONTHLY_TEMPERATURE_REPORT_SQL = f"""
SELECT printf('%02d', month) AS key, {float_text('CAST(sum(air_temp) AS DOUBLE) / count(*) / 10')} AS value
FROM isd_hourly WHERE {COMPLETE} GROUP BY month"""

DAILY_WIND_REPORT_SQL = f"""
WITH {HOURLY_CTES}
SELECT printf('%02d月%02d日', month, day) AS key, {float_text('avg_wind')} AS value FROM daily_wind"""

DAILY_WIND_LEVEL_DAYS_REPORT_SQL = f"""
WITH {HOURLY_CTES}
SELECT {wind_level('avg_wind')} AS key, CAST(count(*) AS VARCHAR) AS value FROM daily_wind GROUP BY 1"""

WIND_LEVEL_DAYS_REPORT_SQL = f"""
WITH {REPORT_CTES}
SELECT {wind_level('value')} AS key, CAST(count(*) AS VARCHAR) AS value
FROM report_scan WHERE value IS NOT NULL GROUP BY 1"""

STAGED_WIND_LEVEL_DAYS_SQL = f"""
WITH {HOURLY_CTES}
SELECT {wind_level('avg_wind')} AS level, count(*) AS days FROM daily_wind GROUP BY 1"""

REPORT_SCAN_SQL = f"WITH {REPORT_CTES} SELECT * FROM report_scan"

WIND_LEVELS_SQL = f"WITH {REPORT_CTES} SELECT *, {wind_level('value')} AS level FROM report_scan"
