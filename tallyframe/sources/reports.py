"""Key/value text reports: parse landed report lines, write and re-read reports.

A report is UTF-8 text, one ``key<TAB>value`` line per result row, sorted by
the key's bytes, in a single file so the next job (or a person) can read it
whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.text import parse_report_number, rtrim_ws
from tallyframe.sources.lines import distinct_lines

REPORT_TEXT = T.StructType([T.StructField("value", T.StringType())])


def _split_key_value(df: DataFrame, text_col: str, keep_empty_key: bool = False) -> DataFrame:
    text = F.col(text_col)
    tab = F.instr(text, "\t")
    rest = text.substr(tab + 1, F.length(text))
    split = (
        df.where(tab > 0)
        .withColumn("key", F.substring_index(text, "\t", 1))
        .withColumn("value_text", F.substring_index(rest, "\t", 1))
    )
    return split if keep_empty_key else split.where(F.col("key") != "")


def report_scan(lines: DataFrame) -> DataFrame:
    """Parse report lines into file_name, line_no, key and a double value.

    Trailing white space (a CR too) is removed; the key is the text before
    the first tab and the value the text after it, up to any second tab.
    Values are signed decimals with optional exponent, NaN or Infinity;
    anything else reads as null. Lines with no tab or an empty key are
    dropped. Keys are kept byte for byte.
    """
    base = distinct_lines(lines).withColumn("text", rtrim_ws(F.col("line")))
    return _split_key_value(base, "text").select(
        "file_name", "line_no", "key", parse_report_number(F.col("value_text")).alias("value")
    )


def write_report(report: DataFrame, path: str) -> None:
    """Write ``key``/``value`` string columns as one sorted text file.

    Any earlier output at ``path`` is replaced. The one task that writes the
    file also sorts it, so the order holds wherever the rows came from.
    """
    (
        report.select(
            F.concat(F.col("key"), F.lit("\t"), F.coalesce(F.col("value"), F.lit(""))).alias("value"), "key"
        )
        .repartition(1)
        .sortWithinPartitions("key")
        .select("value")
        .write.mode("overwrite")
        .option("encoding", "UTF-8")
        .text(path)
    )


def read_report_folder(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written report as ``key`` and ``value`` text.

    An empty key is kept: it is a real result key (the unclassified wind
    level), unlike in landed report lines where it marks a broken line.
    """
    lines = spark.read.schema(REPORT_TEXT).text(path)
    return _split_key_value(lines, "value", keep_empty_key=True).select(
        "key", F.col("value_text").alias("value")
    )


def report_folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """A written report folder as landed lines: file_name, line_no, line.

    ``line_no`` orders lines within a file and is unique; it is not a dense
    line count when a large file is read in several splits.
    """
    lines = spark.read.schema(REPORT_TEXT).text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
