"""Wind levels and days per level.

Daily means are classified with the level edges in m/s after rounding to a
32-bit float. By default a daily mean is classified as computed, in tenths
of m/s, which puts most days at gale force or above; ``unit="m/s"`` divides
by ten first and gives the physically meaningful levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.classify import wind_level
from tallyframe.operators.weather import daily_wind, station_daily_wind

UNITS = ("tenths", "m/s")


def with_wind_level(df: DataFrame, column: str = "avg_wind", target: str = "level") -> DataFrame:
    """Add the wind level of ``column`` (labels per :func:`wind_level`)."""
    return df.withColumn(target, wind_level(F.col(column)))


def _speed(unit: str):
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, not {unit!r}")
    return F.col("avg_wind") if unit == "tenths" else F.col("avg_wind") / 10


def level_days(daily: DataFrame, unit: str = "tenths") -> DataFrame:
    """Days per wind level from a daily mean table (column avg_wind).

    Columns: level, days. Levels with no day are absent.
    """
    return (
        daily.select(wind_level(_speed(unit)).alias("level"))
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("days"))
    )


def wind_level_days(observations: DataFrame, unit: str = "tenths") -> DataFrame:
    """Days per wind level over the (month, day) means of complete observations.

    Both aggregations run in one plan: the second groups the small daily
    table, so it adds one tiny shuffle.
    """
    return level_days(daily_wind(observations), unit)


def monthly_wind_level_days(observations: DataFrame, unit: str = "tenths") -> DataFrame:
    """Per month, days at each wind level. Columns: month, level, days."""
    return (
        daily_wind(observations)
        .select("month", wind_level(_speed(unit)).alias("level"))
        .groupBy("month", "level")
        .agg(F.count(F.lit(1)).alias("days"))
    )


def station_daily_wind_levels(observations: DataFrame) -> DataFrame:
    """Per station and valid date, mean wind in m/s and its wind level."""
    return with_wind_level(station_daily_wind(observations), "avg_wind_ms", "level")


def station_monthly_wind_level_days(observations: DataFrame) -> DataFrame:
    """Per station, year and month: days at each wind level from daily means in m/s.

    Columns: usaf, wban, year, month, level, days. Built on the per-station
    daily table, so the grouping input has one row per station and date.
    """
    daily = station_daily_wind_levels(observations)
    return (
        daily.select("usaf", "wban", F.year("date").alias("year"), F.month("date").alias("month"), "level")
        .groupBy("usaf", "wban", "year", "month", "level")
        .agg(F.count(F.lit(1)).alias("days"))
    )


def report_wind_levels(report_rows: DataFrame) -> DataFrame:
    """Add the wind level of each parsed report value, used as written."""
    return with_wind_level(report_rows, "value", "level")


def report_level_days(report_rows: DataFrame) -> DataFrame:
    """Days per wind level over parsed report rows; null values are skipped.

    Every kept line is one day, even when a key repeats across reports.
    """
    return (
        report_rows.where(F.col("value").isNotNull())
        .select(wind_level(F.col("value")).alias("level"))
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("days"))
    )


# Daily wind means in m/s stay below this value; in tenths of m/s they
# rarely do. A report whose median value reaches it is taken to be in tenths.
TENTHS_MEDIAN_FROM = 8.0
#: Medians in this range fit a stormy report in m/s as well as a calm one in tenths.
UNCLEAR_MEDIANS = (4.0, 16.0)


def report_unit_profile(report_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per report file: value counts, median and maximum, and the likely unit.

    Runs of the daily wind job wrote tenths of m/s or m/s without saying
    which. Daily means in m/s stay in single digits, so a file whose median
    finite, non-negative value is at least ``TENTHS_MEDIAN_FROM`` is guessed
    to be in tenths; ``unit_clear`` is false where the median would fit
    either unit. Columns: file_name, lines, valid, median_value, max_value,
    unit, unit_clear.
    """
    value = F.col("value")
    usable = value.isNotNull() & ~F.isnan(value) & (value >= 0) & (value < float("inf"))
    return (
        report_rows.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(usable, value)).alias("valid"),
            F.percentile_approx(F.when(usable, value), 0.5, accuracy).alias("median_value"),
            F.max(F.when(usable, value)).alias("max_value"),
        )
        .withColumn(
            "unit",
            F.when(F.col("median_value") >= TENTHS_MEDIAN_FROM, "tenths")
            .when(F.col("median_value").isNotNull(), "m/s"),
        )
        .withColumn("unit_clear", ~F.col("median_value").between(*UNCLEAR_MEDIANS))
    )


def report_level_days_ms(report_rows: DataFrame, unit: str | None = None) -> DataFrame:
    """Days per wind level from parsed reports, each report read in its own unit.

    ``unit`` ("tenths" or "m/s") states the unit of all reports. Without it,
    reports guessed to be in tenths (see :func:`report_unit_profile`) are
    divided by ten and the others taken as m/s. Null values are skipped,
    negative and NaN values count under the empty level. Columns: level,
    days. The profile has one row per report file, so joining it back adds
    one small shuffle side.
    """
    if unit not in (None, "tenths", "m/s"):
        raise ValueError(f"unknown unit {unit!r}; use 'tenths' or 'm/s'")
    units = report_unit_profile(report_rows).select("file_name", F.lit(unit).alias("unit") if unit else "unit")
    speed = F.when(F.col("unit") == "tenths", F.col("value") / 10).otherwise(F.col("value"))
    return (
        report_rows.where(F.col("value").isNotNull())
        .join(units, "file_name")
        .select(wind_level(speed).alias("level"))
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("days"))
    )
