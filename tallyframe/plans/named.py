"""Run any job by name with given input and output locations.

``run_named_job(spark, name, input_dir, output_dir)`` reads the tables under
``input_dir``. Report jobs write their sorted key/value text file into
``output_dir``; every other job writes its result there as Parquet
(replacing earlier output). The written result is returned, read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans import climate, incremental, lines, models, reports, scores, stations, streams, text_reports, weather

TABLE_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "weather_complete": weather.weather_complete_job,
    "monthly_temperature": weather.monthly_temperature_job,
    "daily_wind": weather.daily_wind_job,
    "daily_wind_by_year": weather.daily_wind_by_year_job,
    "daily_temperature_range": weather.daily_temperature_range_job,
    "hourly_temperature_profile": weather.hourly_temperature_profile_job,
    "station_monthly_temperature": weather.station_monthly_temperature_job,
    "station_daily_summary": weather.station_daily_summary_job,
    "station_daily_wind_levels": weather.station_daily_wind_levels_job,
    "wind_level_days": weather.wind_level_days_job,
    "station_monthly_wind_level_days": weather.station_monthly_wind_level_days_job,
    "wind_level_days_ms": weather.wind_level_days_ms_job,
    "monthly_wind_level_days": weather.monthly_wind_level_days_job,
    "observation_completeness": weather.observation_completeness_job,
    "missing_value_profile": weather.missing_value_profile_job,
    "late_arrivals": weather.late_arrivals_job,
    "station_observation_gaps": weather.station_observation_gaps_job,
    "station_hour_dedup": weather.station_hour_dedup_job,
    "daily_wind_deduplicated": weather.daily_wind_deduplicated_job,
    "sigma_clipped_monthly_temperature": weather.sigma_clipped_monthly_temperature_job,
    "gale_episodes": stations.gale_episodes_job,
    "hourly_temperature_series": stations.hourly_temperature_series_job,
    "station_wind_rose": stations.station_wind_rose_job,
    "station_monthly_precipitation": stations.station_monthly_precipitation_job,
    "pressure_tendency": stations.pressure_tendency_job,
    "wind_return_levels": stations.wind_return_levels_job,
    "regional_storms": stations.regional_storms_job,
    "station_break_points": stations.station_break_points_job,
    "station_climate_yearbook": stations.station_climate_yearbook_job,
    "approx_wind_quantiles": weather.approx_wind_quantiles_job,
    "approx_distinct_stations_per_day": weather.approx_distinct_stations_per_day_job,
    "weather_well_formed": lines.weather_well_formed_job,
    "weather_line_scan": lines.weather_line_scan_job,
    "observation_quarantine": lines.observation_quarantine_job,
    "monthly_temperature_from_lines": lines.monthly_temperature_from_lines_job,
    "daily_wind_from_lines": lines.daily_wind_from_lines_job,
    "wind_level_days_from_lines": lines.wind_level_days_from_lines_job,
    "landed_file_comparison": lines.landed_file_comparison_job,
    "score_scan": scores.score_scan_job,
    "score_quarantine": scores.score_quarantine_job,
    "score_header_scan": scores.score_header_scan_job,
    "score_unpivot": scores.score_unpivot_job,
    "score_bands": scores.score_bands_job,
    "student_average": scores.student_average_job,
    "course_average": scores.course_average_job,
    "course_max": scores.course_max_job,
    "course_min": scores.course_min_job,
    "score_distribution": scores.score_distribution_job,
    "score_distribution_contiguous": scores.score_distribution_contiguous_job,
    "course_score_range": scores.course_score_range_job,
    "class_course_average": scores.class_course_average_job,
    "class_score_distribution": scores.class_score_distribution_job,
    "student_identity_conflicts": scores.student_identity_conflicts_job,
    "duplicate_student_lines": scores.duplicate_student_lines_job,
    "course_pair_score_fit": scores.course_pair_score_fit_job,
    "class_rankings": scores.class_rankings_job,
    "missed_exams": scores.missed_exams_job,
    "approx_course_quartiles": scores.approx_course_quartiles_job,
    "report_scan": reports.report_scan_job,
    "wind_levels": reports.wind_levels_job,
    "report_unit_profile": reports.report_unit_profile_job,
    "report_level_days_ms": reports.report_level_days_ms_job,
    "staged_wind_level_days": reports.staged_wind_level_days,
    "sampled_daily_wind": models.sampled_daily_wind_job,
    "station_climate_clusters": models.station_climate_clusters_job,
    "pressure_imputation": models.pressure_imputation_job,
    "next_day_wind_level": models.next_day_wind_level_job,
}

# Jobs that manage their own output folder. Text jobs read text files and stream
# jobs a landing folder instead of tables.
TARGET_JOBS: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "observation_upsert": climate.observation_upsert,
    "climate_table_refresh": climate.climate_table_refresh,
    "incremental_observation_load": incremental.incremental_observation_load,
    "score_ingest": incremental.score_ingest,
    "observation_quality_control": stations.observation_quality_control,
    "reporting_stations_by_period": stations.reporting_stations_by_period,
    "weather_reports_from_text": text_reports.weather_reports_from_text,
    "score_reports_from_text": text_reports.score_reports_from_text,
    "level_days_from_report": text_reports.level_days_from_report,
    "streaming_monthly_temperature": streams.streaming_monthly_temperature,
    "streaming_daily_wind": streams.streaming_daily_wind,
    "streaming_wind_level_days": streams.streaming_wind_level_days,
    "streaming_daily_wind_watermark": streams.streaming_daily_wind_watermark,
    "late_observation_quarantine": streams.late_observation_quarantine,
    "streaming_station_hour_dedup": streams.streaming_station_hour_dedup,
    "streaming_observation_ingest": streams.streaming_observation_ingest,
    "streaming_gale_episodes": streams.streaming_gale_episodes,
    "streaming_silent_stations": streams.streaming_silent_stations,
    "streaming_line_matches": streams.streaming_line_matches,
}


def job_names() -> list[str]:
    """All job names ``run_named_job`` accepts."""
    return sorted([*TABLE_JOBS, *reports.REPORT_JOBS, *TARGET_JOBS])


def job_summary(name: str) -> str:
    """First line of the job's docstring."""
    fn = TABLE_JOBS.get(name) or reports.REPORT_JOBS.get(name) or TARGET_JOBS.get(name)
    return (fn.__doc__ or "").strip().split("\n")[0]


def run_named_job(spark: SparkSession, name: str, input_dir: str, output_dir: str) -> DataFrame:
    """Run job ``name`` on the tables in ``input_dir``, writing to ``output_dir``."""
    if name in reports.REPORT_JOBS:
        return reports.REPORT_JOBS[name](spark, input_dir, output_dir)
    if name in TARGET_JOBS:
        return TARGET_JOBS[name](spark, input_dir, output_dir)
    if name in TABLE_JOBS:
        TABLE_JOBS[name](spark, input_dir).write.mode("overwrite").parquet(output_dir)
        return spark.read.parquet(output_dir)
    raise KeyError(f"unknown job {name!r}; known jobs: {', '.join(job_names())}")


# One job per input table, used by run_all_inputs.
SAMPLE_RUN = [
    "student_average_report",
    "daily_wind_report",
    "wind_level_days_report",
    "weather_line_scan",
]


def run_all_inputs(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Run one named job per input table through the dispatcher.

    Returns one row per job: job, output (folder) and rows (written rows,
    counted by Spark from the written output).
    """
    from tallyframe.session import fresh_dir

    root = output_root or fresh_dir(spark, "named_jobs")
    parts = []
    for name in SAMPLE_RUN:
        path = f"{root}/{name}"
        written = run_named_job(spark, name, tables_dir, path)
        parts.append(written.select(F.lit(name).alias("job"), F.lit(path).alias("output")))
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined.groupBy("job", "output").agg(F.count(F.lit(1)).alias("rows"))
