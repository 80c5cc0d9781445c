"""One-call readers for text files on disk.

Each composes :func:`read_text_lines` with the matching line parser, for
users who start from score sheets, ISD-Lite station files or written
reports rather than from landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.schemas import DEFAULT_COURSES
from tallyframe.sources.reports import report_folder_lines, report_scan
from tallyframe.sources.score_lines import score_header_scan, score_scan
from tallyframe.sources.text import read_text_lines
from tallyframe.sources.weather_lines import weather_line_scan


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Score files as one typed row per data line (scores by position).

    Columns: file_name (full path), line_no, num, name, math, english; the
    file and line number give each row's position.
    """
    return score_scan(read_text_lines(spark, path, file_name="path"))


def read_course_scores(spark: SparkSession, path: str, default: tuple[str, str] = DEFAULT_COURSES) -> DataFrame:
    """Score files as one row per data line and course, courses named by headers."""
    return score_header_scan(read_text_lines(spark, path, file_name="path"), default_courses=default)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """ISD-Lite station files (named ``<usaf>-<wban>-<year>``) as typed observations."""
    return weather_line_scan(read_text_lines(spark, path, file_name="name"))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report folder as key and numeric value, ready for the next job."""
    return report_scan(report_folder_lines(spark, path)).select("key", "value")
