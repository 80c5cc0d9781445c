"""Load the landed and stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe import schemas

SCHEMAS = {
    "isd_hourly": schemas.ISD_HOURLY,
    "isd_raw_lines": schemas.ISD_RAW_LINES,
    "score_lines": schemas.SCORE_LINES,
    "report_lines": schemas.REPORT_LINES,
}


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema.

    A declared schema skips inference and lets Spark prune columns and push
    filters into the Parquet scan.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)
