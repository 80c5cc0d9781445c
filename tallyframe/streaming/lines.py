"""Stream landed ISD-Lite lines into typed observations and a quarantine.

Lines arrive as Parquet files (the ``isd_raw_lines`` layout) in a landing
folder. Each micro-batch is parsed with the line scan; typed rows and
rejected lines are logged under the batch id (a replayed batch overwrites
its own partition), and readers resolve each (file_name, line_no) to its
greatest text over all batches, so the result does not depend on batch
sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyframe.schemas import ISD_RAW_LINES
from tallyframe.sources.landed import resolve_landed
from tallyframe.sources.weather_lines import split_weather_lines
from tallyframe.streaming.sinks import query_name, read_log, run_available, write_batch

_TYPED_LOG = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("station", T.StringType()),
        *[T.StructField(c, T.IntegerType()) for c in ("year", "month", "day", "hour")],
        *[
            T.StructField(c, T.IntegerType())
            for c in ("air_temp", "dew_point", "pressure", "wind_dir", "wind_speed", "sky_cover", "precip_1h", "precip_6h")
        ],
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)
_REJECTED_LOG = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def write_parsed_batch(lines: DataFrame, output_dir: str, quarantine_dir: str, batch_id: int) -> None:
    """Parse one batch of landed lines and log typed rows and rejected lines."""
    typed, rejected = split_weather_lines(lines, keep_line=True)
    write_batch(typed, output_dir, batch_id)
    write_batch(rejected, quarantine_dir, batch_id)


def read_parsed(spark: SparkSession, output_dir: str, quarantine_dir: str) -> tuple[DataFrame, DataFrame]:
    """Resolved (typed observations, rejected lines) from the logs."""
    return resolve_landed(
        read_log(spark, output_dir, _TYPED_LOG), read_log(spark, quarantine_dir, _REJECTED_LOG)
    )


def ingest_line_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Drain the landing folder into the logs; return the typed observations."""
    reader = spark.readStream.schema(ISD_RAW_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir).select(*ISD_RAW_LINES.fieldNames())

    def parse(batch: DataFrame, batch_id: int) -> None:
        write_parsed_batch(batch, output_dir, quarantine_dir, batch_id)

    query = (
        stream.writeStream.queryName(query_name("weather_line_ingest"))
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(parse)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_parsed(spark, output_dir, quarantine_dir)[0]
