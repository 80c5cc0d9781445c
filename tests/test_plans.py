"""Physical plan shape: pruning and pushdown at the scan, shuffles, no Python."""

from __future__ import annotations

import re

import pytest

from tallyframe.operators.dedup import landed_as_store_rows, upsert_observations
from tallyframe.operators.quality_control import failed_checks
from tallyframe.plans import lines, reports, scores, weather
from tallyframe.sources.tables import load_table
from tallyframe.sources.weather_lines import weather_line_scan
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", text))


def steps_before_shuffles(df, scan: str) -> list[str]:
    """For each such scan, the part of the plan between it and the next shuffle."""
    return [part.split(scan)[0] for part in plan_text(df).split("Exchange ") if scan in part]


EXACT_JOBS = [
    weather.monthly_temperature_job, weather.daily_wind_job, weather.station_daily_summary_job,
    weather.station_hour_dedup_job, weather.late_arrivals_job, weather.missing_value_profile_job,
    lines.weather_line_scan_job, scores.score_header_scan_job,
    scores.student_average_job, scores.score_distribution_job, scores.course_pair_score_fit_job,
    reports.report_scan_job, reports.wind_levels_job,
]


@pytest.mark.parametrize("job", EXACT_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_monthly_temperature_prunes_and_pushes_down(spark):
    text = plan_text(weather.monthly_temperature_job(spark, data_dir("sf0.01")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(schema.replace(":int", "").split(",")) == {"month", "air_temp", "dew_point", "pressure", "wind_dir", "wind_speed"}
    assert "PushedFilters: [IsNotNull(air_temp)" in text
    assert exchanges(text) == 1


@pytest.mark.parametrize(
    "job, count",
    [
        (weather.daily_wind_job, 1),
        (weather.wind_level_days_job, 2),
        (weather.station_hour_dedup_job, 1),
        (scores.student_average_job, 2),
        (scores.score_distribution_job, 2),
    ],
    ids=lambda x: getattr(x, "__name__", str(x)),
)
def test_shuffle_counts(spark, job, count):
    assert exchanges(plan_text(job(spark, data_dir("sf0.01")))) == count


def test_line_scan_splits_each_line_once(spark):
    text = plan_text(lines.weather_line_scan_job(spark, data_dir("sf0.01")))
    assert text.count("split(") == 1


def test_header_windows_are_bounded_by_blocks(spark):
    text = plan_text(scores.score_header_scan_job(spark, data_dir("sf0.01")))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", text)
    assert windows
    for partition, _order in windows:
        # line windows partition by file and block; the carry window runs over block summaries
        assert "file_name" in partition
        assert "block" in partition or "block" in _order


def test_dedup_and_upsert_store_side_hash_aggregate(spark):
    dedup_text = plan_text(weather.station_hour_dedup_job(spark, data_dir("sf0.01")))
    assert "HashAggregate" in dedup_text and "SortAggregate" not in dedup_text
    store = load_table(spark, data_dir("sf0.01"), "isd_hourly")
    raw = load_table(spark, data_dir("sf0.01"), "isd_raw_lines")
    scanned = weather_line_scan(raw, keep_landed_at=True, keep_missing_code=True)
    upsert_text = plan_text(upsert_observations(store, landed_as_store_rows(scanned)))
    assert "max_by(air_temp" in upsert_text and "HashAggregate" in upsert_text


@pytest.mark.parametrize("job", [weather.station_hour_dedup_job, weather.daily_wind_deduplicated_job], ids=lambda j: j.__name__)
def test_dedup_collects_no_keys_before_the_shuffle(spark, job):
    below_the_shuffle = plan_text(job(spark, data_dir("sf0.01"))).split("Exchange ")[-1]
    assert "FileScan" in below_the_shuffle and "Aggregate" not in below_the_shuffle


def test_landed_comparison_collects_no_stored_rows_before_they_meet_the_landing(spark):
    steps = steps_before_shuffles(lines.landed_file_comparison_job(spark, data_dir("sf0.01")), "FileScan parquet [usaf")
    assert steps and not any("Aggregate" in s for s in steps)


def test_quality_checks_sort_no_rows_before_a_shuffle(spark):
    steps = steps_before_shuffles(failed_checks(weather.hourly(spark, data_dir("sf0.01"))), "FileScan")
    assert len(steps) == 2 and not any(re.search("Sort|Aggregate", s) for s in steps)


def test_sigma_clipping_has_no_window_or_driver_loop(spark):
    text = plan_text(weather.sigma_clipped_monthly_temperature_job(spark, data_dir("sf0.01")))
    assert "Window" not in text and exchanges(text) == 2


def _final_plan(df) -> str:
    import contextlib
    import io

    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue().split("Initial Plan")[0]


@pytest.mark.parametrize("job", [scores.score_header_scan_job, scores.student_identity_conflicts_job], ids=lambda j: j.__name__)
def test_score_lines_scanned_once(spark, job):
    final = _final_plan(job(spark, data_dir("sf0.01")))
    assert final.count("Scan parquet") == 1
