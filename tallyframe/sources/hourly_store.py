"""The stored hourly table: one row per station-hour, rewritten month by month.

A store folder holds

- ``arrivals``: every row that reached the store, logged by batch and month;
- ``observations``: per station-hour the row that counts, by year and month.

A batch first logs its arrivals, then rebuilds the months it touches from the
log. Both steps replace whole partitions and read none that they write, so a
batch that stopped halfway is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.measures import is_complete
from tallyframe.schemas import HOUR_KEY, ISD_HOURLY, MEASURES
from tallyframe.streaming.sinks import BATCH_COLUMN, read_log

MONTH = ["year", "month"]
#: Files that a task may write side by side; with more months it sorts the rest.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
LINE_ORIGIN = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
_ARRIVALS = T.StructType([*ISD_HOURLY.fields, *LINE_ORIGIN])

#: (year, month) pairs, or None for all months.
Months = list[tuple[int, int]] | None


def _noting_months(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """``rows``, and an observation of their months that fills as they are written."""
    seen = Observation()
    return rows.observe(seen, F.collect_set(F.struct(*MONTH)).alias("months")), seen


def log_arrivals(rows: DataFrame, store_dir: str, batch_id: int) -> Observation:
    """Log one batch of rows; :func:`months_of` takes what it returns.

    ``file_name`` and ``line_no`` are null but for landed lines.

    Each task writes what it reads into the files of its months, all open at
    once, so rows are neither shuffled nor sorted and nothing spills.
    """
    origin = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LINE_ORIGIN]
    logged, seen = _noting_months(rows.select(*ISD_HOURLY.fieldNames(), *origin))
    conf = rows.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "100")
    try:
        writer = logged.write.mode("overwrite").option("compression", "zstd").partitionBy(*MONTH)
        writer.parquet(f"{store_dir}/arrivals/{BATCH_COLUMN}={batch_id}")
    finally:
        conf.set(OPEN_FILES, before)
    return seen


def arrivals(spark: SparkSession, store_dir: str) -> DataFrame:
    """All logged rows with their ``batch_id``."""
    return read_log(spark, f"{store_dir}/arrivals", _ARRIVALS)


def in_months(months: Months) -> Column:
    """True for rows of ``months``; prunes partitions, as it names only their columns."""
    if months is None:
        return F.lit(True)
    by_year: dict[int, list[int]] = {}
    for year, month in months:
        by_year.setdefault(year, []).append(month)
    found = F.lit(False)
    for year, of_year in by_year.items():
        found = found | ((F.col("year") == year) & F.col("month").isin(of_year))
    return found


def months_of(rows: DataFrame | Observation) -> list[tuple[int, int]]:
    """The distinct (year, month) pairs of ``rows``, or those noted as rows were written."""
    if isinstance(rows, Observation):
        return [tuple(m) for m in rows.get["months"]]
    return [tuple(r) for r in rows.select(*MONTH).distinct().collect()]


def row_that_counts(rows: DataFrame) -> DataFrame:
    """Per station-hour, the latest arrival.

    On a tie a landed line beats a stored row, the greatest (file_name,
    line_no) wins among landed lines, and among stored rows a complete one,
    then the greatest air_temp, then the greatest wind_speed.

    The only shuffle gives each task a range of months and stations, so the
    result can be written by month as it is.
    """
    first = ["air_temp", "wind_speed"]
    order = ["ingested_at", "file_name", "line_no", "complete", *first, *[c for c in MEASURES if c not in first]]
    best = F.max(F.struct(*order)).alias("best")
    values = [F.col(f"best.{c}").alias(c) for c in [*MEASURES, "ingested_at"]]
    key = [*MONTH, *[c for c in HOUR_KEY if c not in MONTH]]
    ranked = rows.repartitionByRange(*key).withColumn("complete", F.coalesce(is_complete(), F.lit(False)))
    return ranked.groupBy(*key).agg(best).select(*HOUR_KEY, *values)


def replace_months(table: DataFrame, path: str, months: Months) -> None:
    """Replace the partitions of ``months`` by the rows of ``table``, which has no others."""
    writer = table.write.mode("overwrite").option("compression", "zstd").partitionBy(*MONTH)
    if months is None:
        writer.parquet(path)
        return
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def empty_months(spark: SparkSession, schema: T.StructType, path: str, months: list[tuple[int, int]]) -> None:
    """Leave the partitions of ``months`` without rows; a dynamic overwrite skips those."""
    fields = T.StructType([f for f in schema.fields if f.name not in MONTH])
    for year, month in months:
        spark.createDataFrame([], fields).write.mode("overwrite").parquet(f"{path}/year={year}/month={month}")


def rebuild_months(spark: SparkSession, current: DataFrame, store_dir: str, months: Months) -> None:
    """Write ``observations`` of ``months`` anew from the arrivals that still count."""
    path = f"{store_dir}/observations"
    rebuilt, seen = _noting_months(row_that_counts(current.where(in_months(months))))
    replace_months(rebuilt, path, months)
    if months is not None:
        empty_months(spark, ISD_HOURLY, path, sorted(set(months) - set(months_of(seen))))


def stored_observations(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored table, in the column order of the hourly observations."""
    return spark.read.schema(ISD_HOURLY).parquet(f"{store_dir}/observations").select(*ISD_HOURLY.fieldNames())
