"""Helpers shared by the corpus jobs: table reads, written stages, bounded sides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import fresh_dir

BROADCAST_ROWS = 200_000
FOLDS = 5


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, label: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    The codec zstd takes less room for copies of whole texts.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if it is counted to be small.

    Beyond ``most_rows`` the join is left to the planner, which shuffles it.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def held_out(id_col: str) -> Column:
    """True for the fifth of the ids that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def bounded_sample(rows: DataFrame, id_col: str, most_rows: int) -> DataFrame:
    """About ``most_rows`` rows chosen by a hash of their id; all rows if there are fewer."""
    share = min(1.0, most_rows / max(1, rows.count()))
    return rows if share == 1 else rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30)))


def sample_of_each(rows: DataFrame, group_col: str, id_col: str, most_rows: int) -> DataFrame:
    """About ``most_rows`` rows of each group, chosen by a hash of their id; all rows of smaller groups."""
    sizes = small_side(written(rows.groupBy(F.col(group_col).alias("of")).agg(F.count("*").alias("size")), "group-sizes"))
    chosen = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) * F.col("size") < F.lit(most_rows << 30)
    return rows.join(sizes, F.col(group_col) == F.col("of")).where(chosen).drop("of", "size")
