"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.components import components
from tallyframe.llm.tables import table, written

SHINGLE_WORDS = 4
RADIUS = 4
BLOCK = 4096
SEED = 42
HASHES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words))
    digest, n = xxhash.xxh64_intdigest, len(words) - span + 1
    counts = np.zeros(64, np.int64)
    for k in range(0, n, HASHES_AT_ONCE):
        upto = min(n, k + HASHES_AT_ONCE)
        pairs = zip(starts[k:upto].tolist(), ends[k + span - 1 : upto + span - 1].tolist())
        hashes = np.fromiter((digest(line[a:b], SEED) for a, b in pairs), np.uint64, upto - k)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (id, print), the fingerprint as a signed 64-bit number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """Bit masks of which one misses any ``radius`` bit positions.

    Each position gets a non-zero vector of radius + 1 bits; mask v keeps the
    positions whose vector has an odd overlap with v. Any ``radius`` vectors
    leave some v with even overlaps only, so two fingerprints that differ in
    those positions agree under mask v.
    """
    vectors = [1 + k % ((1 << radius + 1) - 1) for k in range(bits)]
    return [sum(1 << k for k, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, 1 << radius + 1)]


def forest(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Links that join the fingerprints of a group as pairs within the radius would, one star per component."""
    while len(prints) > 1:
        root, rest, front = prints[0], prints[1:], [prints[0]]
        while front and len(rest):
            near = np.bitwise_count(rest ^ front.pop()) <= radius
            if near.any():
                yield rest[near], root
                front.extend(rest[near])
                rest = rest[~near]
        prints = rest


def near_links(prints: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints connected by pairs within ``radius`` bits.

    ``prints`` has distinct values in the column print. Groups that agree under
    a mask are searched whole; a group of over ``block`` members is dealt out
    as pairs of blocks, so no task holds more than two blocks of it.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    keys = F.array(*[F.struct(F.lit(k).cast("short").alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("kept")) for k, m in enumerate(masks)])
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    groups = (
        prints.select("print", F.explode(keys).alias("key"))
        .select("print", "key.*")
        .withColumn("members", F.count("*").over(Window.partitionBy("mask", "kept")))
        .where("members > 1")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", other)
        .select("print", F.xxhash64("mask", "kept", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tasks, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            tasks = np.concatenate([tasks, batch.column("task").to_numpy()])
            values = np.concatenate([values, batch.column("print").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(tasks, tasks[-1])) if len(tasks) else 0
            yield from found(tasks[:whole], values[:whole])
            tasks, values = tasks[whole:], values[whole:]
        yield from found(tasks, values)

    def found(tasks: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.flatnonzero(np.diff(tasks)) + 1
        near, roots = [], []
        for group in np.split(values, edges):
            for more, root in forest(group, radius):
                near.append(more)
                roots.append(np.full(len(more), root, np.uint64))
        if near:
            yield pa.record_batch([pa.array(np.concatenate(x).view(np.int64)) for x in (near, roots)], ["a", "b"])

    return groups.repartition("task").sortWithinPartitions("task").mapInArrow(link, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked within ``radius`` bits.

    Returns one row per input row: the id, fingerprint (16 hex digits) and
    component_id, the smallest id of its group. Words are split at ASCII white
    space and A-Z lower-cased. Null texts and texts without words have
    fingerprint zero and are linked like any other; null ids never name a
    group unless it has no other. Exact copies share a fingerprint, so only
    distinct fingerprints are searched and linked.
    """
    prints = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    firsts = written(prints.groupBy("print").agg(F.min("id").alias("first")), "fingerprint-ids")
    roots = written(components(near_links(firsts.select("print"), radius)), "fingerprint-roots")
    groups = firsts.join(roots, firsts["print"] == roots["node"])
    smallest = groups.groupBy(F.col("root").alias("group")).agg(F.min("first").alias("component_id"))
    linked = roots.join(smallest, F.col("root") == F.col("group")).select("node", "component_id")
    named = firsts.join(linked, firsts["print"] == linked["node"], "left").select(F.col("print").alias("of"), F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(named, prints["print"] == named["of"]).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))
