"""Mix sources to target weights by hash thresholds, without sorting documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.tables import small_side, table, written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
DRAW_BITS = 36
STEP_BITS = 12


def word_count(text: str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, ceiling: float = 2.0
) -> DataFrame:
    """Target words per source from one row per source (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn and split
    ``share`` times all words. No target exceeds ``ceiling`` times its
    source's size; what that cuts off is shared again by weight. The result is
    the level at which all uncapped sources have the same words per weight.
    The windows run over one row per source.
    """
    every = Window.partitionBy()
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((place - 1) % len(weights) + 1).cast("int"))
    levels = (
        sizes.select("source", "source_size", weight.alias("weight"))
        .withColumn("cap", ceiling * F.col("source_size"))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("capped", F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("sharing", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("budget", share * F.sum("source_size").over(every))
        .withColumn("level", (F.col("budget") - F.coalesce("capped", F.lit(0.0))) / F.col("sharing"))
    )
    level = F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(every)
    return levels.select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("weight") * level, "cap")).alias("target")
    )


def _next_cut(pool: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source, how far along the hash line the gap's words reach.

    ``plan`` has (source, gap, cut): documents from hash ``cut`` on that are no
    larger than the gap are added up by hash bucket; only the bucket in which
    the gap is filled is divided further.
    """
    state = plan.select("source", F.col("gap").alias("most"), F.col("gap").alias("left"), F.col("cut").alias("low"), F.lit(1 << DRAW_BITS).alias("high"))
    for shift in range(DRAW_BITS - STEP_BITS, -1, -STEP_BITS):
        running = Window.partitionBy("source").orderBy("bucket")
        filled = (
            pool.join(small_side(state), pool["pool_source"].eqNullSafe(state["source"]))
            .where("size > 0 and size <= most and draw >= low and draw < high")
            .groupBy("source", F.shiftright("draw", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.first("left").alias("left"))
            .withColumn("upto", F.sum("words").over(running))
            .groupBy("source")
            .agg(
                F.min(F.when(F.col("upto") > F.col("left"), F.col("bucket"))).alias("bucket"),
                F.coalesce(F.max(F.when(F.col("upto") <= F.col("left"), F.col("upto"))), F.lit(0)).alias("spent"),
            )
            .withColumnRenamed("source", "filled_source")
        )
        edge = F.shiftleft("bucket", shift)
        state = written(
            state.join(filled, state["source"].eqNullSafe(filled["filled_source"]), "left").select(
                "source",
                "most",
                (F.col("left") - F.coalesce("spent", F.lit(0))).alias("left"),
                F.coalesce(edge, "high").alias("low"),
                F.coalesce(edge + (1 << shift), "high").alias("high"),
            ),
            "mix-cut",
        )
    return state.select("source", F.col("most").alias("limit"), F.col("low").alias("cut"), F.col("left").alias("gap"))


def _measured(docs: DataFrame, kept: Column, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """What the mix needs to know of each row, beside ``kept``."""
    return docs.select(
        kept,
        F.col(source_col).alias("pool_source"),
        word_count(text_col).alias("size"),
        F.shiftrightunsigned(F.xxhash64(id_col), 64 - DRAW_BITS).alias("draw"),
    )


def _plan(pool: DataFrame, weights: tuple[float, ...], share: float, ceiling: float, rounds: int) -> DataFrame:
    """Per source its target, the whole copies of all documents and the hash thresholds of the rest."""
    sizes = pool.groupBy(F.col("pool_source").alias("source")).agg(F.sum("size").alias("source_size"))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = written(
        source_targets(sizes, weights, share, ceiling)
        .withColumn("base", whole)
        .withColumn("gap", F.col("target") - F.col("base") * F.col("source_size"))
        .withColumn("cut", F.lit(0).cast("long")),
        "mix-plan",
    )
    cuts, state = [], plan
    for _ in range(rounds):
        state = _next_cut(pool, state)
        cuts.append(state.select("source", F.struct("limit", "cut").alias("step")))
    steps = cuts[0]
    for more in cuts[1:]:
        steps = steps.unionByName(more)
    steps = steps.groupBy(F.col("source").alias("step_source")).agg(F.collect_list("step").alias("steps"))
    return written(
        plan.join(steps, plan["source"].eqNullSafe(steps["step_source"]), "left").drop("step_source", "gap", "cut"),
        "mix-steps",
    )


def _copied(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Measured rows with their source's plan and their number of copies."""
    under = F.exists("steps", lambda s: (F.col("size") <= s["limit"]) & (F.col("draw") < s["cut"]))
    copies = F.when(F.col("size") > 0, F.col("base") + F.coalesce(under, F.lit(False)).cast("long")).otherwise(0)
    return rows.join(small_side(plan), rows["pool_source"].eqNullSafe(plan["source"])).withColumn("copies", copies.cast("long"))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    ceiling: int = 2,
    rounds: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often a mix takes each document, so that sources meet their targets.

    Returns one row per input row: the id, size, source_size, target, copies
    and taken (size times copies). Whole copies that the target allows for all
    documents come first; the rest goes to documents whose id hash lies under
    the source's threshold. A document that no longer fits is passed over, and
    the search goes on behind it among smaller ones, ``rounds`` times. The
    choice depends on ids and sizes alone, so reruns agree. Null texts and
    texts without words have size 0 and are never taken; null sources form a
    source of their own; repeated rows are taken alike; an empty table gives
    an empty result.
    """
    pool = written(_measured(docs, F.col(id_col).alias("id"), id_col, text_col, source_col), "mix-pool")
    return _copied(pool, _plan(pool, weights, share, ceiling, rounds)).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def mixed_rows(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    ceiling: int = 2,
    rounds: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The input rows, each as often as ``mix`` takes it.

    Whole rows are carried along, so null and repeated ids are taken like others.
    """
    pool = written(_measured(docs, F.col(id_col).alias("id"), id_col, text_col, source_col), "mix-pool")
    rows = _measured(docs, F.struct("*").alias("row"), id_col, text_col, source_col)
    taken = _copied(rows, _plan(pool, weights, share, ceiling, rounds)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mix(table(spark, tables_dir, "documents"))
