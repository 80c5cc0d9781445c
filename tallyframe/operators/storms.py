"""Storms: gales of a region's stations that overlap in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_DAYS = 30
#: Stations known by their WBAN number alone share this USAF code and may lie anywhere.
SHARED_USAF = "999999"
_BLOCK = ["region", "block"]


def region() -> Column:
    """The first two characters of the USAF code; stations without a code of their own are regions of their own."""
    return F.when(F.col("usaf") == SHARED_USAF, F.col("wban")).otherwise(F.substring("usaf", 1, 2))


def _running_max(gales: DataFrame, value: str, name: str, upto: int) -> DataFrame:
    """Add the greatest ``value`` of the region's gales from the first one to the row ``upto`` rows on.

    Each time block is sorted by itself and takes over one value from the
    blocks before it, so a region with very many gales is no burden for one task.
    """
    order = Window.partitionBy(*_BLOCK).orderBy("started_at", "ended_at", "usaf", "wban").rowsBetween(Window.unboundedPreceding, upto)
    before = Window.partitionBy("region").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = gales.groupBy(*_BLOCK).agg(F.max(value).alias("most")).select(*_BLOCK, F.max("most").over(before).alias("carried"))
    return gales.join(blocks, _BLOCK).withColumn(name, F.greatest(F.max(value).over(order), "carried")).drop("carried")


def regional_storms(gales: DataFrame, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Join gale episodes of one region that overlap, directly or through others, into storms.

    One shared hour is enough; a gale that overlaps no other is a storm too.
    Columns: region, started_at, ended_at, gales, stations, max_wind_ms.
    """
    placed = gales.withColumn("region", region()).withColumn("block", F.floor(F.unix_seconds("started_at") / (86400 * block_days)))
    reached = _running_max(placed, "ended_at", "reached", -1)
    opens = F.col("reached").isNull() | (F.col("started_at") > F.col("reached"))
    storms = _running_max(reached.withColumn("opened", F.when(opens, F.col("started_at"))), "opened", "storm", 0)
    return (
        storms.groupBy("region", "storm")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.count("*").alias("gales"),
            F.countDistinct("usaf", "wban").alias("stations"),
            F.max("max_wind_ms").alias("max_wind_ms"),
        )
        .drop("storm")
    )
