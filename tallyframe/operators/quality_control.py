"""Checks of hourly observations for impossible and suspicious values.

Of a station-hour the rows that arrived last count, all of them on a tie. Two
kinds of checks look at them: those of single rows, and those of a station's
temperature readings in order of time. Null and -9999 pass every check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.calendar import is_valid_hour
from tallyframe.functions.measures import is_missing
from tallyframe.operators.dedup import dealt
from tallyframe.operators.stations import temperature_readings
from tallyframe.schemas import HOUR_KEY, STATION_KEY

# Lowest and highest plausible values, in the units of the observations.
PLAUSIBLE = {"air_temp": (-900, 600), "pressure": (8500, 10900), "wind_speed": (0, 1150), "wind_dir": (0, 360)}
SPIKE_TENTHS = 100
SPIKE_HOURS = 3
STUCK_STEP_HOURS = 6
STUCK_HOURS = 24


def latest_rows(observations: DataFrame) -> DataFrame:
    """The rows of each station-hour with its latest arrival, repeats included."""
    last = F.max("ingested_at").over(Window.partitionBy(*HOUR_KEY))
    return dealt(observations, *HOUR_KEY).withColumn("last_arrival", last).where(F.col("ingested_at").eqNullSafe(F.col("last_arrival"))).drop("last_arrival")


def _row_checks() -> Column:
    """The names of the checks that a row fails, null for each one that it passes."""
    outside = F.lit(False)
    for measure, (low, high) in PLAUSIBLE.items():
        outside = outside | (~is_missing(measure) & ~F.col(measure).between(low, high))
    humid = ~is_missing("air_temp") & ~is_missing("dew_point") & (F.col("dew_point") > F.col("air_temp"))
    return F.array(F.when(~is_valid_hour(), "date"), F.when(outside, "range"), F.when(humid, "dew_point"))


def _series_checks(readings: DataFrame) -> DataFrame:
    """Spikes and stuck sensors among a station's temperature readings, one row per finding.

    Only spikes and readings equal to a neighbour are numbered and sorted by run.
    """
    in_order = Window.partitionBy(*STATION_KEY).orderBy("at")
    since, until = F.col("at") - F.col("before.at"), F.col("after.at") - F.col("at")
    rise, fall = F.col("air_temp") - F.col("before.air_temp"), F.col("air_temp") - F.col("after.air_temp")
    beyond = (F.least(rise, fall) > SPIKE_TENTHS) | (F.greatest(rise, fall) < -SPIKE_TENTHS)
    is_spike = beyond & (since <= SPIKE_HOURS) & (until <= SPIKE_HOURS)
    goes_on = F.coalesce((rise == 0) & (since <= STUCK_STEP_HOURS), F.lit(False))
    is_repeated = F.coalesce((fall == 0) & (until <= STUCK_STEP_HOURS), F.lit(False))
    of_run = Window.partitionBy(*STATION_KEY, "run")
    reading = F.struct("at", "air_temp")
    found = (
        dealt(readings, *STATION_KEY)
        .withColumn("before", F.lag(reading).over(in_order))
        .withColumn("after", F.lead(reading).over(in_order))
        .select(*STATION_KEY, "at", is_spike.alias("is_spike"), (~goes_on).cast("long").alias("begins"), (goes_on | is_repeated).alias("in_run"))
        .where("is_spike OR in_run")
        .withColumn("run", F.sum("begins").over(in_order))
        .withColumn("is_stuck", F.max("at").over(of_run) - F.min("at").over(of_run) >= STUCK_HOURS)
    )
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("at") / 24).cast("int"))
    hour = [F.year(date).alias("year"), F.month(date).alias("month"), F.day(date).alias("day"), F.pmod("at", F.lit(24)).cast("int").alias("hour")]
    failed = F.array_compact(F.array(F.when(F.col("is_spike"), "spike"), F.when(F.col("is_stuck"), "stuck")))
    return found.where("is_spike OR is_stuck").select(*STATION_KEY, *hour, F.explode(failed).alias("failed_check"))


def failed_checks(observations: DataFrame) -> DataFrame:
    """One row per station-hour and check that it fails.

    ``date``: no real date, or an hour outside 0 to 23. ``range``: a value
    beyond the limits in ``PLAUSIBLE``. ``dew_point``: above the air
    temperature. ``spike``: a temperature over 10 °C above both neighbouring
    readings or below both, each at most 3 hours away. ``stuck``: part of a
    run of equal temperatures, each at most 6 hours after the one before,
    over 24 hours or more. Columns: usaf, wban, year, month, day, hour,
    failed_check.
    """
    checked = observations.select(*HOUR_KEY, "ingested_at", F.array_compact(_row_checks()).alias("failed"))
    single = latest_rows(checked).select(*HOUR_KEY, F.explode("failed").alias("failed_check"))
    return single.distinct().unionByName(_series_checks(temperature_readings(observations)))


def sound_observations(observations: DataFrame, findings: DataFrame) -> DataFrame:
    """The latest rows of the station-hours without any finding, unchanged."""
    return latest_rows(observations).join(findings.select(*HOUR_KEY), HOUR_KEY, "left_anti").select(*observations.columns)
