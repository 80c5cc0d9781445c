"""Merge landed station files into the hourly store and keep its climate table current.

Beside the store's own folders (``tallyframe.sources.hourly_store``) the
target holds ``quarantine`` (rejected lines with reasons, by batch),
``climate`` (station-months, by year and month) and ``_landings``, the ledger
of merged landings. The ledger is written last: after a stop the next call
takes the same landings again and replaces what the first one wrote.

A file that lands again is taken whole, with all its landings, so its newest
batch holds all its lines and replaces its rows of earlier batches.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.measures import is_complete
from tallyframe.operators.dedup import landed_as_store_rows
from tallyframe.plans.sql_parts import COMPLETE, WEATHER_LINE_CTES
from tallyframe.schemas import HOUR_KEY, ISD_HOURLY, MEASURES, STATION_KEY
from tallyframe.session import fresh_dir
from tallyframe.sources import hourly_store as store
from tallyframe.sources.tables import load_table
from tallyframe.sources.weather_lines import split_weather_lines
from tallyframe.streaming.sinks import BATCH_COLUMN, read_log, write_batch

LANDING = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType())])
CLIMATE = T.StructType(
    [
        *[T.StructField(c, T.StringType()) for c in STATION_KEY],
        *[T.StructField(c, T.IntegerType()) for c in store.MONTH],
        T.StructField("observations", T.LongType()),
        T.StructField("avg_temp_c", T.DoubleType()),
        T.StructField("avg_wind_ms", T.DoubleType()),
    ]
)
OWNED = ["file_name", BATCH_COLUMN]


def station_month_climate(observations: DataFrame) -> DataFrame:
    """Per station and month: complete observations, mean temperature in °C and mean wind in m/s."""
    count = F.count("*")
    return (
        observations.where(is_complete())
        .groupBy(*STATION_KEY, *store.MONTH)
        .agg(
            count.alias("observations"),
            (F.sum("air_temp") / count / 10).alias("avg_temp_c"),
            (F.sum("wind_speed") / count / 10).alias("avg_wind_ms"),
        )
    )


def merge_landings(
    spark: SparkSession, stored: DataFrame, raw_lines: DataFrame, target_dir: str, until: datetime | None = None
) -> int:
    """Merge the landings that the target does not hold yet; return their number.

    The first call fills the target from ``stored``. ``until`` leaves later
    landings for another call. Only months with lines of the new landings, or
    with earlier lines of the same files, are written again.
    """
    ledger = read_log(spark, f"{target_dir}/_landings", LANDING)
    landed = raw_lines.where("file_name IS NOT NULL AND line_no IS NOT NULL")
    if until is not None:
        landed = landed.where(F.col("landed_at") <= F.lit(until))
    pending = landed.select(*LANDING.fieldNames()).distinct().join(ledger, LANDING.fieldNames(), "left_anti")
    count = pending.count()
    last = ledger.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        store.log_arrivals(stored, target_dir, 0)
    elif not count:
        return 0
    batch_id = (last or 0) + 1

    files = pending.select("file_name").distinct()
    typed, rejected = split_weather_lines(landed.join(files, "file_name", "left_semi"), keep_missing_code=True)
    store.log_arrivals(landed_as_store_rows(typed), target_dir, batch_id)
    write_batch(rejected, f"{target_dir}/quarantine", batch_id)

    months = None if last is None else _touched_months(spark, ledger, files, target_dir, batch_id)
    newest = ledger.select(*OWNED).unionByName(files.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")))
    _rebuild(spark, newest.groupBy("file_name").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN)), target_dir, months)
    write_batch(pending, f"{target_dir}/_landings", batch_id)
    return count


def _touched_months(spark, ledger: DataFrame, files: DataFrame, target_dir: str, batch_id: int) -> list[tuple[int, int]]:
    """Months of the batch's lines and of the lines that its files had before."""
    logged = store.arrivals(spark, target_dir)
    before = ledger.join(files, "file_name", "left_semi").select(*OWNED).distinct()
    batches = [r[0] for r in before.select(BATCH_COLUMN).distinct().collect()]
    replaced = logged.where(F.col(BATCH_COLUMN).isin(batches)).join(before, OWNED, "left_semi")
    return store.months_of(logged.where(F.col(BATCH_COLUMN) == batch_id).unionByName(replaced))


def _rebuild(spark: SparkSession, newest: DataFrame, target_dir: str, months: store.Months) -> None:
    """Write the observations and the climate of ``months`` anew."""
    logged = store.arrivals(spark, target_dir)
    lines = logged.where("file_name IS NOT NULL").join(newest, OWNED, "left_semi")
    current = logged.where("file_name IS NULL").unionByName(lines.select(*logged.columns))
    store.rebuild_months(spark, current, target_dir, months)

    observations = store.stored_observations(spark, target_dir).where(store.in_months(months))
    path = f"{target_dir}/climate"
    store.replace_months(station_month_climate(observations).hint("rebalance", *store.MONTH), path, months)
    if months is not None:
        present = store.months_of(observations.where(is_complete()))
        store.empty_months(spark, CLIMATE, path, sorted(set(months) - set(present)))


def _merged(spark: SparkSession, tables_dir: str, target_dir: str | None) -> str:
    target = target_dir or fresh_dir(spark, "hourly_store")
    merge_landings(
        spark, load_table(spark, tables_dir, "isd_hourly"), load_table(spark, tables_dir, "isd_raw_lines"), target
    )
    return target


def climate_table_refresh(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge new station files into the hourly store and return its monthly climate table."""
    target = _merged(spark, tables_dir, target_dir)
    return spark.read.schema(CLIMATE).parquet(f"{target}/climate").select(*CLIMATE.fieldNames())


def observation_upsert(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge new station files into the hourly store and return the store."""
    return store.stored_observations(spark, _merged(spark, tables_dir, target_dir))


def rejected_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    """The rejected lines of all merged files, with reasons: each file's newest batch."""
    ledger = read_log(spark, f"{target_dir}/_landings", LANDING)
    newest = ledger.groupBy("file_name").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    logged = spark.read.parquet(f"{target_dir}/quarantine")
    return logged.join(newest, OWNED, "left_semi").drop(BATCH_COLUMN)


# Reference SQL (DuckDB, tables as views): the tables computed from scratch.

_KEPT = f"""
WITH {WEATHER_LINE_CTES},
candidates AS (
  SELECT {", ".join(ISD_HOURLY.fieldNames())}, CAST(NULL AS VARCHAR) AS file_name, 0 AS line_no FROM isd_hourly
  UNION ALL
  SELECT split_part(station, '-', 1), CASE WHEN contains(station, '-') THEN substr(station, instr(station, '-') + 1) ELSE '' END,
    year, month, day, hour, {", ".join(MEASURES)}, landed_at, file_name, line_no
  FROM weather_line_coded),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY {", ".join(HOUR_KEY)}
      ORDER BY ingested_at DESC, file_name DESC NULLS LAST, line_no DESC, coalesce({COMPLETE}, false) DESC,
        air_temp DESC NULLS LAST, wind_speed DESC NULLS LAST) AS place
    FROM candidates) WHERE place = 1)"""

CLIMATE_TABLE_REFRESH_SQL = f"""{_KEPT}
SELECT usaf, wban, year, month, count(*) AS observations,
  CAST(sum(air_temp) AS DOUBLE) / count(*) / 10 AS avg_temp_c, CAST(sum(wind_speed) AS DOUBLE) / count(*) / 10 AS avg_wind_ms
FROM kept WHERE {COMPLETE} GROUP BY usaf, wban, year, month"""
