"""Landed lines matched with streamed observations of the same station-hour.

Both feeds are read by one stream. Each batch joins what is new with what still
waits for a partner, and leaves the rows that can still find one to the next
batch. These wait in files, not in executors' memory, so a batch may hold years
of arrivals.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.dedup import STORE_COLUMNS, landed_as_store_rows
from tallyframe.schemas import HOUR_KEY, ISD_RAW_LINES, MEASURES
from tallyframe.sources.weather_lines import typed_rows
from tallyframe.streaming.observations import observation_stream, start_batches
from tallyframe.streaming.sinks import keep_state, read_log, run_available, state_before, write_batch

WITHIN = "30 days"
#: How far rows may come out of order within their stream.
DISORDER = "1 day"
LINE = ["file_name", "line_no", "line", "landed_at"]
_LINES = "file_name string, line_no long, line string, landed_at timestamp"
_HOURS = "usaf string, wban string, year int, month int, day int, hour int, " + ", ".join(f"{c} int" for c in MEASURES)
_WAITING_LINES = f"{_HOURS}, {_LINES}"
_WAITING_OBSERVATIONS = f"{_HOURS}, ingested_at timestamp"
#: The newest arrival of each feed, in microseconds.
_CLOCKS = "landed_at long, ingested_at long"


def line_matches(
    spark: SparkSession, lines_dir: str, observations_dir: str, output_dir: str, checkpoint_dir: str, within: str = WITHIN, files_per_batch: int | None = None
) -> DataFrame:
    """Whether observations confirm each landed line: (file_name, line_no, line, landed_at, outcome).

    An observation answers a line of the same station and hour if at most
    ``within`` lies between their arrivals, whichever comes first. The outcome
    is ``same`` if one has the line's eight measures, ``different`` if only
    others answer, ``missing`` if none has so far. Lines and observations are
    kept between batches only until no partner can come any more. Every
    distinct row that the line scan can read is a line of its own.
    """
    reader = spark.readStream.schema(ISD_RAW_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    typed = typed_rows(reader.parquet(lines_dir).select(*ISD_RAW_LINES.fieldNames()))
    lines = landed_as_store_rows(typed, ("file_name", "line_no", "line")).withColumnRenamed("ingested_at", "landed_at")
    observations = observation_stream(spark, observations_dir, files_per_batch)
    both = lines.withColumn("landed", F.lit(True)).unionByName(observations.withColumn("landed", F.lit(False)), allowMissingColumns=True)
    reach = F.expr(f"INTERVAL {within}")

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        clocks = state_before(session, f"{output_dir}/clocks", _CLOCKS, batch_id)
        newest = Observation()
        rows = batch.observe(newest, *[F.max(F.unix_micros(c)).alias(c) for c in clocks.columns])
        waiting = state_before(session, f"{output_dir}/waiting_lines", _WAITING_LINES, batch_id)
        known = waiting.unionByName(rows.where("landed").select(*waiting.columns))
        known = keep_state(known, f"{output_dir}/lines", _WAITING_LINES, batch_id)
        arrived = batch.where("NOT landed").select(*STORE_COLUMNS)
        seen = state_before(session, f"{output_dir}/waiting_observations", _WAITING_OBSERVATIONS, batch_id).unionByName(arrived)
        write_batch(_answered(known, seen, reach), f"{output_dir}/answers", batch_id)

        clocks = clocks.union(session.createDataFrame([tuple(newest.get[c] for c in clocks.columns)], _CLOCKS))
        clocks = keep_state(clocks.agg(*[F.max(c).alias(c) for c in clocks.columns]), f"{output_dir}/clocks", _CLOCKS, batch_id)
        last = clocks.first()

        def waits(arrival: str, partners_clock: int | None) -> Column:
            until = F.unix_micros(F.col(arrival) + reach + F.expr(f"INTERVAL {DISORDER}"))
            return F.lit(True) if partners_clock is None else until >= partners_clock

        keep_state(known.where(waits("landed_at", last[1])), f"{output_dir}/waiting_lines", _WAITING_LINES, batch_id)
        keep_state(seen.where(waits("ingested_at", last[0])), f"{output_dir}/waiting_observations", _WAITING_OBSERVATIONS, batch_id)

    run_available(start_batches(both, "line_matches", "append", checkpoint_dir, step))
    return read_line_matches(spark, output_dir)


def _answered(lines: DataFrame, observations: DataFrame, reach: Column) -> DataFrame:
    """Each distinct line once, with ``same``: whether an answer has its measures, null without an answer.

    All steps go by station-hour, so each table is shuffled once.
    """
    seen = observations.select(*[F.col(c).alias(f"seen_{c}") for c in [*HOUR_KEY, *MEASURES]], "ingested_at")
    same_hour = reduce(and_, [F.col(c) == F.col(f"seen_{c}") for c in HOUR_KEY])
    near = (F.col("ingested_at") >= F.col("landed_at") - reach) & (F.col("ingested_at") <= F.col("landed_at") + reach)
    alike = reduce(and_, [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in MEASURES])
    answers = lines.repartition(*HOUR_KEY).distinct().join(seen, same_hour & near, "left")
    same = F.max(F.when(F.col("ingested_at").isNotNull(), alike)).alias("same")
    return answers.groupBy(*HOUR_KEY, *LINE).agg(same).select(*LINE, "same")


def read_line_matches(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every line so far with its outcome as it stands now."""
    answers = read_log(spark, f"{output_dir}/answers", f"{_LINES}, same boolean").groupBy(*LINE).agg(F.max("same").alias("same"))
    outcome = F.when(F.col("same"), "same").when(~F.col("same"), "different").otherwise("missing")
    return answers.select(*LINE, outcome.alias("outcome"))
