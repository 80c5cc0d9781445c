"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tables import small_side, table, written

SHARD_BYTES = 64 << 20
SPARE_BITS = 3
ADDRESS_BITS = 128


def addressed(docs: DataFrame, text_col: str, *keys: str) -> DataFrame:
    """A written copy of the rows as (row, bytes, address), where address is a hash as text of 0s and 1s.

    The rows' numbers are hashed too, so that rows that repeat each other can be parted.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), size.alias("bytes"), F.monotonically_increasing_id().alias("number"), *[F.xxhash64(k).alias(f"key_{n}") for n, k in enumerate(keys)])
    hashed = [F.lpad(F.bin(F.xxhash64("number", *[f"key_{n}" for n in range(len(keys))], F.lit(part))), 64, "0") for part in range(ADDRESS_BITS // 64)]
    return written(rows.select("row", "bytes", F.concat(*hashed).alias("address")), "addressed-documents", "zstd")


def shard_directory(rows: DataFrame, limit: int = SHARD_BYTES) -> list[tuple[int, DataFrame]]:
    """The directory: per depth in bits, a table (cell, shard, shard_bytes).

    ``rows`` has the columns address and bytes. Bytes are summed per hash
    prefix. A shard is the shortest prefix whose documents fit ``limit``; only
    prefixes that are still too large are divided by further bits. Only sums
    travel, one row per prefix.
    """
    sized = rows.select("address", "bytes").where(F.col("bytes") <= limit)
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    depth, levels = 0, []
    step = max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS
    while True:
        deeper = min(depth + step, ADDRESS_BITS)
        cells = written(sized.groupBy(F.substring("address", 1, deeper).alias("cell")).agg(F.sum("bytes").alias("bytes")), "shard-cells")
        prefixes = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(depth), F.lit(deeper))).alias("bits")).withColumn("shard", F.expr("substring(cell, 1, bits)"))
        fits = F.col("shard_bytes") <= limit if deeper < ADDRESS_BITS else (F.col("shard_bytes") <= limit) | (F.length("shard") == deeper)
        sums = prefixes.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes")).where(fits)
        found = prefixes.join(sums, "shard").groupBy("cell").agg(F.min_by(F.struct("shard", "shard_bytes"), "bits").alias("found"))
        levels.append((deeper, written(found.select("cell", "found.*"), "shard-directory")))
        crowded = cells.where(F.col("bytes") > limit)
        if deeper == ADDRESS_BITS or crowded.isEmpty():
            return levels
        sized = sized.join(crowded.select(F.col("cell").alias("crowded")), F.substring("address", 1, deeper) == F.col("crowded"), "left_semi")
        depth, step = deeper, SPARE_BITS


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows with two more columns: shard and shard_bytes.

    Every shard's texts fit ``limit`` bytes, repeated rows included. A text
    that alone exceeds it gets a shard of its own, named by its full hash. Null
    texts count 0 bytes. The deal depends on how the input is stored, as rows
    are numbered. An input column named shard or shard_bytes is replaced. An
    empty table gives an empty result.
    """
    names = [c for c in docs.columns if c not in ("shard", "shard_bytes")]
    stored = addressed(docs.select(*names), text_col, id_col, text_col)
    rows = stored.select("row", F.when(F.col("bytes") > limit, F.col("bytes")).alias("alone"), "address")
    shard, size = F.when(F.col("alone").isNotNull(), F.col("address")), F.col("alone")
    for k, (depth, found) in enumerate(shard_directory(stored, limit)):
        found = small_side(found.select(*[F.col(c).alias(f"{c}_{k}") for c in found.columns]))
        rows = rows.join(found, F.col("alone").isNull() & (F.substring("address", 1, depth) == F.col(f"cell_{k}")), "left")
        shard, size = F.coalesce(shard, f"shard_{k}"), F.coalesce(size, f"shard_bytes_{k}")
    return rows.select("row.*", shard.alias("shard"), size.alias("shard_bytes"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with the document's and the shard's bytes."""
    docs = assign_shards(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"), "shard", "shard_bytes")
