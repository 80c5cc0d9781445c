"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tables import written


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: (node, root).

    ``links`` has two columns a and b of one ordered type. Each round points
    every node's larger neighbours, then its smaller ones, to its smallest
    neighbour, until only stars around the roots remain. Minima are
    aggregated before the shuffle, so a node with very many links is no burden
    for one task. Self-links are ignored; without links the result is empty.
    """
    links = written(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before, now = None, _state(links)
    while before != now:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("at")).agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.where("a != b").distinct()
        root = larger.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("root"))
        smaller = larger.join(root, F.col("a") == F.col("at"))
        links = written(
            smaller.select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").union(root.select("at", "root")).distinct(),
            "links",
        )
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
