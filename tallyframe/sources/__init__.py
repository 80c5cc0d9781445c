"""Readers: declared-schema table loads and parsers for landed text lines."""

from tallyframe.sources.files import read_course_scores, read_observations, read_report, read_scores
from tallyframe.sources.lines import distinct_lines, materialize
from tallyframe.sources.reports import (
    read_report_folder,
    report_scan,
    write_report,
)
from tallyframe.sources.score_lines import (
    classify_score_lines,
    score_header_scan,
    score_quarantine,
    score_scan,
    score_sheet_lines,
)
from tallyframe.sources.tables import load_table
from tallyframe.sources.weather_lines import (
    classify_weather_lines,
    observation_quarantine,
    weather_line_scan,
    weather_well_formed,
)

__all__ = [
    "classify_score_lines",
    "classify_weather_lines",
    "distinct_lines",
    "load_table",
    "materialize",
    "observation_quarantine",
    "read_course_scores",
    "read_observations",
    "read_report",
    "read_report_folder",
    "read_scores",
    "report_scan",
    "score_header_scan",
    "score_quarantine",
    "score_scan",
    "score_sheet_lines",
    "weather_line_scan",
    "weather_well_formed",
    "write_report",
]
