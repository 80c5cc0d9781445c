"""Station series: gales, regular temperatures, wind roses, precipitation.

A station is (usaf, wban). Where one station-hour has several readings, the
latest arrival counts. Rows are shuffled before that choice, so no task sorts all
rows that it reads; the windows that follow hold one row per station-hour at most,
and only the columns they need.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.calendar import is_valid_hour, observation_epoch_seconds
from tallyframe.functions.classify import wind_level
from tallyframe.functions.measures import is_complete, is_missing
from tallyframe.operators.dedup import dealt
from tallyframe.schemas import STATION_KEY

GALE_TENTHS = 171
CALM_HOURS = 6
LONGEST_GAP_HOURS = 6
SECTOR_DEGREES = 30
TRACE = -1
TENDENCY_HOURS = 3
EULER_GAMMA = 0.5772156649


def latest_readings(observations: DataFrame, measure: str) -> DataFrame:
    """Per station and hour (hours since 1970, UTC) the latest value of ``measure``, the greatest on a tie."""
    hour = (observation_epoch_seconds() / 3600).cast("long").alias("at")
    last = F.max(F.struct("ingested_at", measure))[measure]
    timed = observations.select(*STATION_KEY, hour, "ingested_at", measure)
    return dealt(timed, *STATION_KEY, "at").groupBy(*STATION_KEY, "at").agg(last.alias(measure))


def temperature_readings(observations: DataFrame) -> DataFrame:
    """Per station and hour with a real date the latest air temperature that is not missing."""
    return latest_readings(observations.where(is_valid_hour() & ~is_missing("air_temp")), "air_temp")


def gale_hours(hours: DataFrame, gale: int = GALE_TENTHS, calm_hours: int = CALM_HOURS) -> DataFrame:
    """The gale hours among a station's latest wind readings, with the number of their ``episode``.

    An episode goes on as long as each gale hour is at most ``calm_hours`` after the one before.
    """
    in_order = Window.partitionBy(*STATION_KEY).orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(in_order) > calm_hours, F.lit(True))
    gales = hours.where(F.col("wind_speed") >= gale).withColumn("begins", begins.cast("int"))
    return gales.withColumn("episode", F.sum("begins").over(in_order)).drop("begins")


def described_gales(hours: DataFrame) -> DataFrame:
    """One row per episode of numbered gale hours."""
    strongest = F.max("wind_speed") / 10
    return (
        hours.groupBy(*STATION_KEY, "episode")
        .agg(
            F.timestamp_seconds(F.min("at") * 3600).alias("started_at"),
            F.timestamp_seconds(F.max("at") * 3600).alias("ended_at"),
            F.count("*").alias("gale_hours"),
            strongest.alias("max_wind_ms"),
            wind_level(strongest).alias("level"),
        )
        .drop("episode")
    )


def complete_wind_hours(observations: DataFrame) -> DataFrame:
    """Per station and hour the wind speed of the latest complete observation with a real date."""
    return latest_readings(observations.where(is_valid_hour() & is_complete()), "wind_speed")


def gale_episodes(observations: DataFrame, gale: int = GALE_TENTHS, calm_hours: int = CALM_HOURS) -> DataFrame:
    """Runs of gale hours at a station, each at most ``calm_hours`` after the one before.

    Complete observations with a real date count; weaker or missing hours in
    between don't end an episode. Columns: usaf, wban, started_at, ended_at,
    gale_hours, max_wind_ms, level.
    """
    return described_gales(gale_hours(complete_wind_hours(observations), gale, calm_hours))


def pressure_tendency(observations: DataFrame, hours_back: int = TENDENCY_HOURS, tolerance: int = 1) -> DataFrame:
    """Each pressure reading with its change over the ``hours_back`` hours before.

    It is compared with the station's reading nearest to that moment, at most
    ``tolerance`` hours from it; of two equally near ones the earlier counts.
    Without one, compared_at and change_hpa are null. Columns: usaf, wban,
    observed_at, pressure_hpa, compared_at, change_hpa.
    """
    readings = latest_readings(observations.where(is_valid_hour() & ~is_missing("pressure")), "pressure")
    by_hour = Window.partitionBy(*STATION_KEY).orderBy("at")
    nearest_first = sorted(range(hours_back - tolerance, hours_back + tolerance + 1), key=lambda k: (abs(k - hours_back), -k))
    earlier = F.coalesce(*[F.max(F.struct("at", "pressure")).over(by_hour.rangeBetween(-k, -k)) for k in nearest_first])
    now = F.col("pressure") / 10
    return readings.withColumn("earlier", earlier).select(
        *STATION_KEY,
        F.timestamp_seconds(F.col("at") * 3600).alias("observed_at"),
        now.alias("pressure_hpa"),
        F.timestamp_seconds(F.col("earlier.at") * 3600).alias("compared_at"),
        (now - F.col("earlier.pressure") / 10).alias("change_hpa"),
    )


def wind_return_levels(observations: DataFrame, years: tuple[int, ...] = (10, 50, 100)) -> DataFrame:
    """Wind speeds that a station reaches once in so many years on average.

    A Gumbel distribution is fitted to the strongest wind of each calendar
    year by L-moments, over complete observations, the latest per hour. With
    one year the levels are null. Columns: usaf, wban, hours, years,
    max_wind_ms and a column wind_<T>y_ms for each T of ``years``.
    """
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("at") / 24).cast("int"))
    yearly = complete_wind_hours(observations).groupBy(*STATION_KEY, F.year(date).alias("year")).agg(F.max("wind_speed").cast("long").alias("top"), F.count("*").alias("hours"))
    place = F.row_number().over(Window.partitionBy(*STATION_KEY).orderBy("top")) - 1
    sums = yearly.withColumn("place", place).groupBy(*STATION_KEY).agg(
        F.sum("hours").alias("hours"), F.count("*").alias("years"), F.max("top").alias("top"), F.sum("top").alias("total"), F.sum(F.col("place") * F.col("top")).alias("weighted")
    )
    n = F.col("years")
    spread = F.when(n > 1, (2 * F.col("weighted") - (n - 1) * F.col("total")) / (n * (n - 1)) / 10 / math.log(2))
    middle = F.col("total") / n / 10 - EULER_GAMMA * spread
    levels = [(middle - spread * math.log(-math.log(1 - 1 / t))).alias(f"wind_{t}y_ms") for t in years]
    return sums.select(*STATION_KEY, "hours", "years", (F.col("top") / 10).alias("max_wind_ms"), *levels)


def hourly_temperature_series(observations: DataFrame, longest_gap: int = LONGEST_GAP_HOURS) -> DataFrame:
    """One temperature per station and hour, short gaps filled on a straight line.

    Hours between two readings at most ``longest_gap`` hours apart are filled
    and flagged; longer gaps stay open. Columns: usaf, wban, observed_at,
    temp_c, filled.
    """
    readings = temperature_readings(observations)
    in_order = Window.partitionBy(*STATION_KEY).orderBy("at")
    gap = F.col("next_at") - F.col("at")
    steps = F.when(gap <= longest_gap, gap).otherwise(1)
    rise = (F.col("next_temp").cast("double") - F.col("air_temp")) * F.col("step") / gap
    return (
        readings.withColumn("next_at", F.lead("at").over(in_order))
        .withColumn("next_temp", F.lead("air_temp").over(in_order))
        .withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), steps - 1)))
        .select(
            *STATION_KEY,
            F.timestamp_seconds((F.col("at") + F.col("step")) * 3600).alias("observed_at"),
            ((F.col("air_temp") + F.when(F.col("step") > 0, rise).otherwise(0)) / 10).alias("temp_c"),
            (F.col("step") > 0).alias("filled"),
        )
    )


def station_wind_rose(observations: DataFrame) -> DataFrame:
    """How often the wind blows from each 30-degree sector at each level, per station.

    Complete observations with a direction of 0 to 360 and no negative speed
    count, repeats included. Columns: usaf, wban, sector (``calm`` or the
    middle of the sector in degrees), level, observations, share.
    """
    blowing = observations.where(is_complete() & F.col("wind_dir").between(0, 360) & (F.col("wind_speed") >= 0))
    nearest = F.floor((F.col("wind_dir") + SECTOR_DEGREES / 2) / SECTOR_DEGREES) * SECTOR_DEGREES % 360
    sector = F.when(F.col("wind_speed") == 0, "calm").otherwise(nearest.cast("string"))
    counts = blowing.groupBy(*STATION_KEY, sector.alias("sector"), wind_level(F.col("wind_speed") / 10).alias("level"))
    of_station = F.sum("observations").over(Window.partitionBy(*STATION_KEY))
    return counts.agg(F.count("*").alias("observations")).withColumn("share", F.col("observations") / of_station)


def station_monthly_precipitation(observations: DataFrame) -> DataFrame:
    """Precipitation in mm per station and month from the six-hour readings of 0, 6, 12 and 18 UTC.

    A reading belongs to the month in which its six hours began. Traces count
    as readings and add nothing. Columns: usaf, wban, year, month, readings,
    traces, total_mm.
    """
    measured = is_valid_hour() & F.col("hour").isin(0, 6, 12, 18) & (F.col("precip_6h") >= TRACE)
    began = F.date_add(F.lit("1970-01-01").cast("date"), F.floor((F.col("at") - 6) / 24).cast("int"))
    return (
        latest_readings(observations.where(measured), "precip_6h")
        .groupBy(*STATION_KEY, F.year(began).alias("year"), F.month(began).alias("month"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("precip_6h") == TRACE).alias("traces"),
            (F.sum(F.greatest("precip_6h", F.lit(0))) / 10).alias("total_mm"),
        )
    )
