"""Incremental, resumable loads of landed lines and score sheets.

``load_landings`` takes the new landings (one file landing at one time),
parses their lines into a typed observation log and a quarantine log, and
records the batch's landings in a ledger. The ledger is written last: a stop
before it leaves the batch unrecorded, and the rerun takes the same batch id
and overwrites that batch's partitions, so no line is lost or written twice. The table is read back resolved, one
row per (file_name, line_no).

``ingest_scores`` writes the typed long score table and its quarantine in
one overwrite, so a rerun replaces rather than appends.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.plans.lines import WEATHER_LINE_SCAN_SQL
from tallyframe.plans.scores import SCORE_HEADER_SCAN_SQL
from tallyframe.session import fresh_dir
from tallyframe.sources import score_lines as sheets
from tallyframe.sources.tables import load_table
from tallyframe.streaming.lines import read_parsed, write_parsed_batch
from tallyframe.streaming.sinks import read_log, write_batch

LANDING_KEY = ["file_name", "landed_at"]
# Ledger rows: one per loaded landing, partitioned by the batch that loaded it.
_LEDGER_FIELDS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def _paths(target_dir: str) -> tuple[str, str, str]:
    return f"{target_dir}/observations", f"{target_dir}/quarantine", f"{target_dir}/_landings"


def _ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Landings already loaded, with the batch that loaded them; empty at first."""
    return read_log(spark, ledger_dir, _LEDGER_FIELDS)


def load_landings(spark: SparkSession, raw_lines: DataFrame, target_dir: str, until: datetime | None = None) -> int:
    """Load all landings that the target does not hold yet; return their number.

    ``until`` leaves landings after that time for a later call. A call loads
    its landings as one batch: the work follows the volume of the new
    landings, and only their span of landing times is read again for it.
    """
    output_dir, quarantine_dir, ledger_dir = _paths(target_dir)
    ledger = _ledger(spark, ledger_dir)
    landed = raw_lines if until is None else raw_lines.where(F.col("landed_at") <= F.lit(until))
    pending = landed.select(*LANDING_KEY).distinct().join(ledger, LANDING_KEY, "left_anti")
    arrival = F.unix_micros("landed_at")
    count, first, last = pending.agg(F.count("*"), F.min(arrival), F.max(arrival)).first()
    if count:
        batch_id = ledger.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
        span = F.col("landed_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
        write_parsed_batch(landed.where(span).join(pending, LANDING_KEY, "left_semi"), output_dir, quarantine_dir, batch_id)
        write_batch(pending, ledger_dir, batch_id)
    return count


def loaded_observations(spark: SparkSession, target_dir: str) -> DataFrame:
    """The typed observation table: one row per landed (file_name, line_no)."""
    output_dir, quarantine_dir, _ = _paths(target_dir)
    return read_parsed(spark, output_dir, quarantine_dir)[0]


def loaded_quarantine(spark: SparkSession, target_dir: str) -> DataFrame:
    """The rejected lines of a landing load, one per landed (file_name, line_no)."""
    output_dir, quarantine_dir, _ = _paths(target_dir)
    return read_parsed(spark, output_dir, quarantine_dir)[1]


def incremental_observation_load(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load all landed lines that the target does not hold yet."""
    target = target_dir or fresh_dir(spark, "observation_load")
    raw = load_table(spark, tables_dir, "isd_raw_lines")
    load_landings(spark, raw, target)
    return loaded_observations(spark, target)


def ingest_scores(spark: SparkSession, score_lines: DataFrame, target_dir: str) -> DataFrame:
    """Write the long score table and the rejected lines; return the table.

    Both are written with overwrite, so a rerun on the same input leaves the
    same table rather than a second copy.
    """
    sheets.score_header_scan(score_lines).write.mode("overwrite").parquet(f"{target_dir}/scores")
    sheets.score_quarantine(score_lines).write.mode("overwrite").parquet(f"{target_dir}/quarantine")
    return spark.read.parquet(f"{target_dir}/scores")


def score_ingest(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load all score sheets into a long score table, with rejected lines beside it."""
    target = target_dir or fresh_dir(spark, "score_ingest")
    return ingest_scores(spark, load_table(spark, tables_dir, "score_lines"), target)


# Reference SQL: after all loads the tables hold exactly the scanned rows.

INCREMENTAL_OBSERVATION_LOAD_SQL = WEATHER_LINE_SCAN_SQL
SCORE_INGEST_SQL = SCORE_HEADER_SCAN_SQL
