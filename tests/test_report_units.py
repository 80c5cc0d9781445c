"""Report unit detection and unit-aware level counts on made-up reports."""

from __future__ import annotations

from tallyframe.operators import wind
from tallyframe.sources.reports import report_scan
from tests.fixtures import score_lines


def test_units_detected_and_levels_agree(spark):
    # made-up reports: the same four days written once in tenths, once in m/s
    days = [("04月01日", 25.0), ("04月02日", 31.0), ("04月03日", 60.0), ("04月04日", 12.0)]
    files = {
        "reports/daily_wind/run_1/part-r-00000": [f"{k}\t{v}" for k, v in days] + ["04月05日\tn/a"],
        "reports/daily_wind/run_2/part-r-00000": [f"{k}\t{v / 10}\r" for k, v in days],
    }
    rows = report_scan(score_lines(spark, files))
    units = {r.file_name.split("/")[2]: r.unit for r in wind.report_unit_profile(rows).collect()}
    assert units == {"run_1": "tenths", "run_2": "m/s"}
    got = {r.level: r.days for r in wind.report_level_days_ms(rows).collect()}
    assert got == {"清风": 6, "和风": 2}


def test_stated_unit_and_unclear_reports(spark):
    # a made-up report that fits calm days in tenths as well as stormy ones in m/s
    lines = [f"04月{day:02d}日\t{value}" for day, value in enumerate((9.0, 10.0, 12.0), 1)]
    rows = report_scan(score_lines(spark, {"reports/daily_wind/run_3/part-r-00000": lines}))
    assert [(r.unit, r.unit_clear) for r in wind.report_unit_profile(rows).collect()] == [("tenths", False)]
    assert wind.report_level_days_ms(rows, unit="m/s").collect() == wind.report_level_days(rows).collect()
