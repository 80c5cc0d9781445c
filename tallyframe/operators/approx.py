"""Approximate quantiles and distinct counts with bounded error.

``percentile_approx`` keeps a mergeable quantile sketch per group whose rank
error is at most n / accuracy; ``approx_count_distinct`` is HyperLogLog++.
Both merge map-side, so their cost per group does not grow with its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.calendar import is_valid_hour
from tallyframe.operators.weather import complete_observations

# Rank error bound n / QUANTILE_ACCURACY: 0.01% of a group's rows.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_wind_quantiles(observations: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month: complete-row count and approximate median and 90th percentile of wind speed."""
    q = F.percentile_approx("wind_speed", [0.5, 0.9], accuracy)
    return (
        complete_observations(observations)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_course_quartiles(scores_long: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per course: exact count and approximate lower quartile, median, upper quartile."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return (
        scores_long.groupBy("course")
        .agg(F.count(F.lit(1)).alias("scores"), q.alias("q"))
        .select(
            "course",
            "scores",
            F.col("q")[0].alias("q25"),
            F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"),
        )
    )


def approx_distinct_stations_per_day(observations: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per valid calendar date, the approximate number of distinct reporting stations."""
    station = F.struct("usaf", "wban")
    return (
        observations.where(is_valid_hour())
        .groupBy("year", "month", "day")
        .agg(F.approx_count_distinct(station, rsd).alias("stations"))
    )
