"""Batch-keyed result logs written by ``foreachBatch`` and their readers."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

BATCH_COLUMN = "batch_id"


def query_name(job: str) -> str:
    """A name for one run of a stream job, unique among active queries."""
    return f"{job}_{uuid.uuid4().hex[:8]}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``path``.

    The partition is replaced, so replaying a batch is idempotent.
    """
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def batch_logger(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that logs each batch with :func:`write_batch`."""
    def log(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    return log


def stored_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The stored table, or one without rows before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def _kept(path: str, batch_id: int) -> str:
    """Where a batch leaves what the next one needs; two places take turns."""
    return f"{path}/{batch_id % 2}"


def state_before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What the batch before this one left."""
    return stored_or_empty(spark, _kept(path, batch_id - 1), schema)


def keep_state(rows: DataFrame, path: str, schema: str, batch_id: int) -> DataFrame:
    """Leave ``rows`` for the next batch and read them back."""
    rows.write.mode("overwrite").parquet(_kept(path, batch_id))
    return stored_or_empty(rows.sparkSession, _kept(path, batch_id), schema)


def read_log(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All logged rows with their ``batch_id`` column; empty before the first batch."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return stored_or_empty(spark, path, T.StructType([*fields.fields, T.StructField(BATCH_COLUMN, T.LongType())]))


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the values logged by the latest batch."""
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    best = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("best")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"best.{c}").alias(c) for c in values])


def latest_snapshot(log: DataFrame) -> DataFrame:
    """Rows of the latest batch of a log whose every batch is a full snapshot."""
    last = log.agg(F.max(BATCH_COLUMN).alias("last_batch"))
    return (
        log.join(F.broadcast(last), F.col(BATCH_COLUMN) == F.col("last_batch"))
        .drop("last_batch", BATCH_COLUMN)
    )


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; raise its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")
