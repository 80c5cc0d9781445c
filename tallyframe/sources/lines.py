"""Line-level helpers shared by the text parsers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_lines(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (file_name, line_no).

    Copies of a line collapse; if copies differ, the greatest text in byte
    order is kept (and, among equal texts, the greatest of ``extra``, such
    as the landing time). The aggregate combines copies map-side before the
    shuffle, so a line landed many times costs one row per task.

    A line is addressed by its file and number, so rows missing either are
    not lines. Stating that filter here also keeps every branch of a plan
    that reads the lines (data lines, headers, per-file extents) identical
    below the shuffle, so Spark scans and shuffles the lines once and reuses
    the exchange.
    """
    extra = extra or []
    best = F.max(F.struct(F.col("line"), *[F.col(c) for c in extra])).alias("best")
    addressed = lines.where(F.col("file_name").isNotNull() & F.col("line_no").isNotNull())
    return addressed.groupBy("file_name", "line_no").agg(best).select(
        "file_name", "line_no", "best.line", *[f"best.{c}" for c in extra]
    )


def materialize(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` computed once per row.

    Filters on a column defined in a plain projection are rewritten by the
    optimizer to repeat its defining expression; for regular-expression
    splits that means one split per predicate. Producing the value through a
    one-element generator keeps a single evaluation.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
