"""Results do not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.plans import lines, reports, scores, weather
from tests.conftest import data_dir

JOBS = [
    weather.late_arrivals_job,
    weather.station_daily_summary_job,
    weather.station_observation_gaps_job,
    lines.weather_line_scan_job,
    scores.score_header_scan_job,
    reports.wind_levels_job,
]


def _rows(spark, job):
    df = job(spark, data_dir("odd"))
    cols = [
        F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted(map(repr, df.select(*cols).collect()))


@pytest.mark.parametrize("setting, value", [("spark.sql.session.timeZone", "America/New_York"), ("spark.sql.ansi.enabled", "false")])
def test_results_independent_of_setting(spark, setting, value):
    baseline = {job.__name__: _rows(spark, job) for job in JOBS}
    previous = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        changed = {job.__name__: _rows(spark, job) for job in JOBS}
    finally:
        spark.conf.set(setting, previous)
    assert changed == baseline
