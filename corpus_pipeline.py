"""From raw documents to shards of training data.

Documents without a known language go, one document of each group of
near-duplicates stays, documents that hold benchmark items go, the sources are
mixed to their target weights, and the mix is dealt out to shards of bounded
size. Each stage's result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import decontamination, language, mixing, sharding, simhash
from tallyframe.llm.tables import small_side, table, written

#: Least share of a text's letter n-grams that its language must know.
KNOWN_SHARE = 0.1


def numbered(docs: DataFrame) -> DataFrame:
    """A written copy of the rows as (row, doc).

    Stages drop rows by this number, so rows with one doc_id, or none, are told apart.
    """
    return written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents", "zstd")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of all numbered rows but those in ``dropped``; texts are shuffled only if those are many."""
    return rows.join(small_side(written(dropped.select("row"), "dropped-rows")), "row", "left_anti").select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that the corpus teaches."""
    rows = numbered(docs)
    found = language.identify(rows.select("row", "doc.text"), language.trained_on(docs), id_col="row")
    return without(rows, found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("coverage") < KNOWN_SHARE)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose SimHash fingerprints are linked, keep the one with the smallest id, nulls last.

    Of rows with one id, or none, one stays too.
    """
    rows = numbered(docs)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), F.col("row").alias("row"))
    groups = simhash.near_duplicates(rows.select(order.alias("place"), "doc.text"), id_col="place")
    return without(rows, groups.where("place.row != component_id.row").select("place.row"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with a few edits."""
    rows = numbered(docs)
    return without(rows, decontamination.find_leaks(rows.select("row", "doc.text"), table(spark, sf_dir, "benchmark"), id_col="row"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the mix of sources asks for; repeats become repeated rows."""
    return mixing.mixed_rows(docs)


def deal_out_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard and the shard's size."""
    return sharding.assign_shards(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_out_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
