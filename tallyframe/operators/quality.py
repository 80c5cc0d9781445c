"""Data-quality profiles of the observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.calendar import is_valid_hour, observation_epoch_seconds
from tallyframe.functions.measures import is_complete, is_missing
from tallyframe.schemas import CORE_FIELDS, MEASURES, MISSING_CODE


def _count_if(cond):
    return F.count_if(cond)


def observation_completeness(observations: DataFrame) -> DataFrame:
    """Per station and year: rows, complete rows, and missing counts per core measure."""
    return observations.groupBy("usaf", "wban", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(is_complete()).alias("complete"),
        *[_count_if(is_missing(c)).alias(f"missing_{c}") for c in CORE_FIELDS],
    )


def missing_value_profile(observations: DataFrame) -> DataFrame:
    """Per measure: rows with the missing code, unreadable (null) rows, and the rest.

    One pass computes all 24 counts (partial aggregation, one tiny final
    task), then a stack turns them into one row per measure.
    """
    aggs = []
    for c in MEASURES:
        aggs += [
            _count_if(F.col(c) == MISSING_CODE).alias(f"{c}__coded"),
            _count_if(F.col(c).isNull()).alias(f"{c}__unreadable"),
            _count_if(F.col(c).isNotNull() & (F.col(c) != MISSING_CODE)).alias(f"{c}__present"),
        ]
    totals = observations.agg(*aggs)
    args = ", ".join(f"'{c}', `{c}__coded`, `{c}__unreadable`, `{c}__present`" for c in MEASURES)
    return totals.selectExpr(
        f"stack({len(MEASURES)}, {args}) as (measure, coded, unreadable, present)"
    )


def late_arrivals(observations: DataFrame, late_after_s: int = 86400) -> DataFrame:
    """Per station: rows, rows arriving over a day late, and the longest delay.

    Rows with an impossible date or hour are left out. The delay is the
    arrival time minus the observation hour in UTC, in whole seconds rounded
    down.
    """
    obs_us = observation_epoch_seconds() * 1_000_000
    delay_us = F.unix_micros(F.col("ingested_at")) - obs_us
    return (
        observations.where(is_valid_hour())
        .select("usaf", "wban", delay_us.alias("delay_us"))
        .groupBy("usaf", "wban")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(F.col("delay_us") > late_after_s * 1_000_000).alias("late"),
            F.floor(F.max("delay_us") / 1_000_000).cast("long").alias("max_delay_s"),
        )
    )


def station_observation_gaps(observations: DataFrame, long_gap_hours: int = 24) -> DataFrame:
    """Per station: observed hours, first and last hour, longest silence, long gaps.

    Rows with an impossible date or hour are left out, and repeated rows of
    one station-hour count once. A gap is the number of hours between two
    consecutive observed hours with no observation. Columns: usaf, wban,
    observed_hours, first_hour, last_hour (UTC timestamps), longest_gap_hours
    and gaps_over_day (gaps longer than ``long_gap_hours``).

    The distinct station-hours are aggregated map-side first, so a station's
    window afterwards holds at most one row per hour of the covered time
    span, however many copies or resends it sent.
    """
    hours = (
        observations.where(is_valid_hour())
        .select("usaf", "wban", (observation_epoch_seconds() / 3600).cast("long").alias("hour_no"))
        .distinct()
    )
    by_station = Window.partitionBy("usaf", "wban").orderBy("hour_no")
    gaps = hours.withColumn("gap", F.col("hour_no") - F.lag("hour_no").over(by_station) - 1)
    return gaps.groupBy("usaf", "wban").agg(
        F.count(F.lit(1)).alias("observed_hours"),
        F.timestamp_seconds(F.min("hour_no") * 3600).alias("first_hour"),
        F.timestamp_seconds(F.max("hour_no") * 3600).alias("last_hour"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("long").alias("longest_gap_hours"),
        _count_if(F.col("gap") > long_gap_hours).alias("gaps_over_day"),
    )
