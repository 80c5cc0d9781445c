"""Stored daily summaries of which stations reported, small enough to keep for good.

A summary is a HyperLogLog sketch: a few kilobytes however many stations
report. Sketches of any dates merge into an estimate over all of them, so
questions about periods never read the observations again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.calendar import is_valid_hour, observation_date
from tallyframe.session import fresh_dir
from tallyframe.streaming.sinks import stored_or_empty

PRECISION = 12
SUMMARIES = "date date, stations binary, month string"


def daily_sketches(observations: DataFrame, precision: int = PRECISION) -> DataFrame:
    """One row per date with an observation: month (yyyy-MM), date and its sketch of stations."""
    station = F.concat_ws("|", "usaf", "wban")
    dated = observations.where(is_valid_hour()).select(observation_date().alias("date"), station.alias("station"))
    return dated.groupBy("date").agg(F.hll_sketch_agg("station", F.lit(precision)).alias("stations")).withColumn("month", F.date_format("date", "yyyy-MM"))


def add_observations(observations: DataFrame, store_dir: str, precision: int = PRECISION) -> None:
    """Merge new observations into the stored summaries of their dates.

    The summaries of other dates keep their content. Observations that are
    already counted change nothing, so a run that stopped is simply repeated.
    """
    spark = observations.sparkSession
    fresh = fresh_dir(spark, "new-summaries")
    daily_sketches(observations, precision).write.parquet(fresh)
    new = spark.read.parquet(fresh)
    months = [r[0] for r in new.select("month").distinct().collect()]
    stored = stored_or_empty(spark, store_dir, SUMMARIES).where(F.col("month").isin(months)).select(*new.columns)
    merged = fresh_dir(spark, "merged-summaries")
    stored.union(new).groupBy("month", "date").agg(F.hll_union_agg("stations").alias("stations")).write.parquet(merged)
    result = spark.read.parquet(merged).repartition("month")
    result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(store_dir)


def reporting_stations(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimated distinct stations over each month, each year and all dates: period, dates, stations."""
    days = stored_or_empty(spark, store_dir, SUMMARIES)
    periods = F.explode(F.array("month", F.substring("month", 1, 4), F.lit("all"))).alias("period")
    return days.select(periods, "stations").groupBy("period").agg(
        F.count("*").alias("dates"), F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations")
    )
