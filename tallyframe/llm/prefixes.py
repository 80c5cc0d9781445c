"""The tree of conversation beginnings, with sums over its subtrees by centroid decomposition."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.tables import small_side, written

ROOT = bytes(16)
#: Most turns under a component's top for one task to decompose it.
COMPONENT_TURNS = 1 << 16
#: Conversation ids that are joined to one text at a time.
IDS_AT_ONCE = 1 << 16


def turn_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's way down the tree: (conv_id, depth, left, node, parent, below, words).

    A node is named by a digest of all turns down to it; ``below`` is the next
    node on the way, null at the end; ``left`` counts the nodes from here to it.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.lit(1).alias("said"), "turn", empty("role"), empty("text"))
    ids = rows.select("conv_id") if conversations is None else rows.select("conv_id").union(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    tops = ids.distinct().select("conv_id", F.lit(0).alias("said"), F.lit(None).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    words = F.when(F.col("said") == 1, F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))).otherwise(0)
    order = Window.partitionBy("conv_id").orderBy("said", F.asc_nulls_first("turn"), "role", "text")
    placed = rows.union(tops).select(
        "conv_id",
        (F.row_number().over(order) - 1).alias("depth"),
        F.unhex(F.md5(F.concat(F.encode("role", "utf-8"), F.lit(b"\xff"), F.encode("text", "utf-8")))).alias("digest"),
        words.cast("long").alias("words"),
    )

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = ROOT
        for batch in batches:
            nodes, parents = [], []
            for depth, digest in zip(batch.column("depth").to_pylist(), batch.column("digest").to_pylist()):
                parent = node if depth else None
                node = hashlib.blake2b(node + digest, digest_size=16).digest() if depth else ROOT
                nodes.append(node)
                parents.append(parent)
            yield pa.record_batch([batch.column("conv_id"), batch.column("depth"), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), batch.column("words")], ["conv_id", "depth", "node", "parent", "words"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    chained = placed.repartition("conv_id").sortWithinPartitions("conv_id", "depth").mapInArrow(chain, f"conv_id {kind}, depth int, node binary, parent binary, words long")
    way = Window.partitionBy("conv_id").orderBy("depth")
    left = F.count("*").over(Window.partitionBy("conv_id")) - F.col("depth")
    return chained.select("*", left.alias("left"), F.lead("node").over(way).alias("below"))


def decomposed(parent: list[int], size: list[int], values: list[list[int]]) -> list[list[int]]:
    """Sums of each list of ``values`` over the subtrees of a tree.

    Node 0 is the top; ``size`` weighs each node's subtree and is used up. The
    tree is split at its centroid, the deepest node with at least half of the
    weight. First the parts below are summed; their totals give the centroid's
    sum, which is added to the nodes on the way from there to the top. Then the
    part above is split likewise.
    """
    children: list[list[int]] = [[] for _ in parent]
    for node, above in enumerate(parent[1:], 1):
        children[above].append(node)
    sums = [[0] * len(parent) for _ in values]
    totals = [[0] * len(parent) for _ in values]
    tasks = [(0, -1)]
    while tasks:
        top, centroid = tasks.pop()
        if centroid < 0:
            heavy = top
            while heavy is not None:
                centroid = heavy
                heavy = next((c for c in children[centroid] if 2 * size[c] >= size[top]), None)
            tasks.append((top, centroid))
            tasks.extend((c, -1) for c in children[centroid])
            continue
        way, above = [centroid], centroid
        while above != top:
            above = parent[above]
            size[above] -= size[centroid]
            way.append(above)
        for own, added, total in zip(values, sums, totals):
            under = own[centroid] + sum(total[c] for c in children[centroid])
            total[top] += under
            for node in way:
                added[node] += under
        if centroid != top:
            children[parent[centroid]].remove(centroid)
            tasks.append((top, -1))
    return sums


def subtree_sums(nodes: DataFrame, paths: DataFrame, values: list[str], most: int = COMPONENT_TURNS) -> DataFrame:
    """``nodes`` with each of the columns ``values`` summed over the node's subtree.

    ``nodes`` (node, parent, conv_id, depth, size, values) is one tree, where
    conv_id names a way of ``paths`` through the node and size weighs its
    subtree. Components of a weight over ``most`` are split at their centroids
    by joins, all in one round; every round at least halves the weights. The
    others fit into a task each and are decomposed there.
    """
    added = [f"{c}_added" for c in values]
    ways = paths.select(F.col("conv_id").alias("by"), F.col("depth").alias("at"), F.col("node").alias("met"), F.col("below").alias("next_top"))
    state = written(nodes.select("*", F.lit(ROOT).alias("top"), *[F.lit(0).cast("long").alias(c) for c in added]), "tree")
    while True:
        weights = state.where("top IS NOT NULL").groupBy("top").agg(F.max("size").alias("weight")).where(F.col("weight") > most)
        middle = F.min_by(F.struct(F.col("node").alias("centroid"), F.col("conv_id").alias("through"), F.col("depth").alias("level"), F.col("size").alias("lost")), F.struct("size", -F.col("depth")))
        heavy = state.join(weights, "top").where(2 * F.col("size") >= F.col("weight"))
        centroids = written(heavy.groupBy(F.col("top").alias("split")).agg(middle.alias("middle")).select("split", "middle.*"), "centroids")
        if centroids.isEmpty():
            break
        parts = state.join(small_side(centroids), F.col("top") == F.col("split"), "left")
        under = (F.col("depth") >= F.col("level")) & (F.col("met") == F.col("centroid"))
        parts = parts.join(ways, (F.col("conv_id") == F.col("by")) & (F.col("level") == F.col("at")), "left").withColumn("under", F.coalesce(under, F.lit(False)))
        parts = written(parts.drop("by", "at", "met"), "tree-parts")
        totals = parts.where("under").groupBy(F.col("split").alias("of")).agg(*[F.sum(c).alias(f"{c}_total") for c in values])
        above = centroids.join(ways, (F.col("through") == F.col("by")) & (F.col("at") <= F.col("level"))).select(F.col("met").alias("passed"), F.col("split").alias("in"))
        passed = F.col("passed").isNotNull()
        totals = small_side(written(totals, "tree-totals"))
        moved = parts.join(totals, F.col("split") == F.col("of"), "left").join(above, (F.col("node") == F.col("passed")) & (F.col("split") == F.col("in")), "left")
        state = written(
            moved.select(
                *[c for c in nodes.columns if c != "size"],
                (F.col("size") - F.when(passed & ~F.col("under"), F.col("lost")).otherwise(0)).alias("size"),
                F.when(F.col("node") == F.col("centroid"), None).when(F.col("under"), F.col("next_top")).otherwise(F.col("top")).alias("top"),
                *[(F.col(a) + F.when(passed, F.col(f"{c}_total")).otherwise(0)).alias(a) for a, c in zip(added, values)],
            ),
            "tree",
        )

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, rows = None, []
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if row[0] != top and rows:
                    yield summed(rows)
                    rows = []
                top = row[0]
                rows.append(row)
        if rows:
            yield summed(rows)

    def summed(rows: list[tuple]) -> pa.RecordBatch:
        _, names, parents, sizes, *own = map(list, zip(*rows))
        place = {node: k for k, node in enumerate(names)}
        sums = decomposed([-1] + [place[p] for p in parents[1:]], sizes, own)
        return pa.record_batch([pa.array(names, pa.binary()), *[pa.array(s, pa.int64()) for s in sums]], ["summed", *values])

    small = state.where("top IS NOT NULL").select("top", "node", "parent", "size", *[F.col(c).cast("long").alias(c) for c in values], "depth")
    small = small.repartition("top").sortWithinPartitions("top", "depth").drop("depth")
    found = small.mapInArrow(decompose, ", ".join(["summed binary", *[f"{c} long" for c in values]]))
    rest = state.drop("top", "size", *values).join(found, F.col("node") == F.col("summed"), "left")
    return rest.select(*[c for c in nodes.columns if c not in ("size", *values)], *[(F.col(a) + F.coalesce(c, F.lit(0))).alias(c) for a, c in zip(added, values)])


def ending_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and joined by commas: (ended, ends_sha256).

    ``ends`` (node, conv_id) is sorted across tasks; each joins its own ids to
    texts, and only these texts meet where a node's digest is made.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []
        for batch in batches:
            done = []
            for at, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (at != node or len(ids) >= IDS_AT_ONCE):
                    done.append((node, ids[0], ",".join(map(str, ids))))
                    ids = []
                node = at
                ids.append(conv)
            yield texts(done)
        if ids:
            yield texts([(node, ids[0], ",".join(map(str, ids)))])

    def texts(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[], [], []]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.string()))], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if at == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = at, hashlib.sha256(ids.encode())
            yield digests(done)
        if node is not None:
            yield digests([(node, state.hexdigest())])

    def digests(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[], []]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.string()))], ["ended", "ends_sha256"])

    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(join, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(digest, "ended binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, component_turns: int = COMPONENT_TURNS) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one on.

    ``turns`` has conv_id, turn, role and text; a conversation's turns are
    taken in order of turn (nulls first), role and text, and null roles and
    texts are empty. ``conversations`` may name conversations in its column
    conv_id, so that those without turns count too. Columns: node and parent
    (digests), conv_id (the smallest that begins so), depth, parent_conv_id,
    n_convs, n_children, n_leaves (in the subtree), saved_tokens (words that
    need not be processed again if each beginning is kept once, over the
    subtree) and ends_sha256 (of the ids of conversations that end here).
    Repeated rows are turns of their own. Rows without conv_id are left out.
    Conversation ids are whole numbers. No conversations, no rows.
    """
    paths = written(turn_paths(turns.withColumn("conv_id", F.col("conv_id").cast("long")), conversations), "conversation-paths")
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("words").alias("words"), F.sum("left").alias("size"),
    )
    nodes = written(nodes, "conversation-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, F.col("node") == F.col("of"), "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))).drop("of")
    own = nodes.select("*", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    sums = written(subtree_sums(own, paths, ["n_leaves", "saved_tokens"], component_turns), "conversation-sums")
    above = sums.select(F.col("node").alias("upper"), F.col("conv_id").alias("parent_conv_id"))
    ends = ending_digests(paths.where("below IS NULL").select("node", "conv_id"))
    return (
        sums.join(above, F.col("parent") == F.col("upper"), "left")
        .join(ends, F.col("node") == F.col("ended"), "left")
        .select(
            "node", "parent", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
