"""Climate years of stations: temperatures, special days, gales and precipitation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.stations import GALE_TENTHS, complete_wind_hours, station_monthly_precipitation, temperature_readings
from tallyframe.schemas import STATION_KEY

SUMMER_TENTHS = 250
TROPICAL_TENTHS = 200


def station_climate_yearbook(observations: DataFrame) -> DataFrame:
    """One row per station and year with a temperature reading.

    A day counts if it has a reading, and its low, high and mean come from its
    readings alone; missing days are not estimated. Frost days have a low
    under 0 °C, ice days a high under 0 °C, summer days a high over 25 °C,
    tropical nights a low over 20 °C, gale days an hour of gale. Precipitation
    is null in a year without a measurement. Columns: usaf, wban, year, days,
    avg_temp_c, min_temp_c, max_temp_c, frost_days, ice_days, summer_days,
    tropical_nights, gale_days, precipitation_mm.
    """
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("at") / 24).cast("int")).alias("date")
    year = F.year("date").alias("year")
    by_year = [*STATION_KEY, "year"]
    days = temperature_readings(observations).groupBy(*STATION_KEY, date).agg(
        F.min("air_temp").alias("low"), F.max("air_temp").alias("high"), F.avg("air_temp").alias("middle")
    )
    temperatures = days.groupBy(*STATION_KEY, year).agg(
        F.count("*").alias("days"),
        (F.avg("middle") / 10).alias("avg_temp_c"),
        (F.min("low") / 10).alias("min_temp_c"),
        (F.max("high") / 10).alias("max_temp_c"),
        F.count_if(F.col("low") < 0).alias("frost_days"),
        F.count_if(F.col("high") < 0).alias("ice_days"),
        F.count_if(F.col("high") > SUMMER_TENTHS).alias("summer_days"),
        F.count_if(F.col("low") > TROPICAL_TENTHS).alias("tropical_nights"),
    )
    gales = complete_wind_hours(observations).where(F.col("wind_speed") >= GALE_TENTHS).select(*STATION_KEY, date).distinct()
    gale_days = gales.groupBy(*STATION_KEY, year).agg(F.count("*").alias("gale_days"))
    tenths = F.round(F.col("total_mm") * 10).cast("long")
    rain = station_monthly_precipitation(observations).groupBy(*by_year).agg((F.sum(tenths) / 10).alias("precipitation_mm"))
    return temperatures.join(gale_days, by_year, "left").join(rain, by_year, "left").fillna(0, ["gale_days"])
