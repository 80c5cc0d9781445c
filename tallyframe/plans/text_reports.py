"""From a folder of text files to written reports in one call.

The text is read once and kept as Parquet under the session's shared
checkpoint folder; the reports are computed from there. Each report becomes a
folder of its own in ``output_dir`` and replaces an earlier one. The written
lines are returned as report, key and value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import wind
from tallyframe.operators.weather import complete_observations
from tallyframe.plans import reports
from tallyframe.session import fresh_dir
from tallyframe.sources.reports import report_folder_lines, report_scan
from tallyframe.sources.text import land_text_files, read_text_lines
from tallyframe.sources.weather_lines import weather_line_scan


def _together(written: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("report"), "key", "value") for name, df in written.items()])


def level_days_from_report(spark: SparkSession, report_dir: str, output_dir: str) -> DataFrame:
    """Wind level → days, from the folder of a written daily wind report."""
    rows = report_scan(report_folder_lines(spark, report_dir))
    return reports.publish(spark, reports.level_days_frame(wind.report_level_days(rows)), output_dir, "wind_level_days")


def weather_reports_from_text(spark: SparkSession, text_dir: str, output_dir: str) -> DataFrame:
    """Monthly temperature, daily wind and wind level reports from ISD-Lite station files."""
    parsed = fresh_dir(spark, "station-text")
    complete_observations(weather_line_scan(read_text_lines(spark, text_dir, file_name="path"))).write.parquet(parsed)
    rows = spark.read.parquet(parsed)
    temperature, daily = reports.monthly_temperature_frame(rows), reports.daily_wind_report_frame(rows)
    return _together(
        {
            "monthly_temperature": reports.publish(spark, temperature, f"{output_dir}/monthly_temperature", ""),
            "daily_wind": reports.publish(spark, daily, f"{output_dir}/daily_wind", ""),
            "wind_level_days": level_days_from_report(spark, f"{output_dir}/daily_wind", f"{output_dir}/wind_level_days"),
        }
    )


def score_reports_from_text(spark: SparkSession, text_dir: str, output_dir: str) -> DataFrame:
    """Student average and course average, maximum, minimum and distribution reports from score sheets."""
    landed = fresh_dir(spark, "score-text")
    land_text_files(spark, text_dir, landed, "score_lines")
    jobs = {
        "student_average": reports.student_average_report,
        "course_average": reports.course_average_report,
        "course_max": reports.course_max_report,
        "course_min": reports.course_min_report,
        "score_distribution": reports.score_distribution_report,
    }
    return _together({name: job(spark, landed, f"{output_dir}/{name}") for name, job in jobs.items()})
