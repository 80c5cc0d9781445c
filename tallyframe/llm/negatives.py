"""Hard negatives for contrastive training, scored by Strassen multiplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.tables import written

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: Negatives score at least this percentage of the positive's score, and at most as much.
LEAST_PERCENT = 80
ANCHOR_TILE = 1024
CANDIDATE_TILE = 4096
#: Candidates whose scores are held at once.
STRIP = 2048
#: Matrices with a side of at most this length are multiplied directly.
LEAF = 32
#: Scaled components beyond this could make a score exceed 64 bits.
LARGEST = 1 << 22
NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices by seven half-size products a level.

    Odd sides are padded with zeros. Sums may wrap around 64 bits on the way;
    the product is exact as long as it fits itself.
    """
    rows, inner, cols = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, cols) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, cols % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :cols]


class Heaps:
    """For each row of scores the best few, higher first, then the smaller id; heaps of different candidates merge."""

    def __init__(self, rows: int, size: int):
        self.scores = np.full((rows, size), NONE, np.int64)
        self.ids = np.zeros((rows, size), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates with ascending ``ids`` in; a score of NONE stands for no candidate."""
        scores, size = scores.copy(), self.scores.shape[1]
        every, found = np.arange(len(scores)), Heaps(len(scores), size)
        for k in range(min(size, scores.shape[1])):
            best = scores.argmax(axis=1)
            found.scores[:, k], found.ids[:, k] = scores[every, best], ids[best]
            scores[every, best] = NONE
        self.merge(found)

    def merge(self, other: Heaps) -> None:
        scores, ids = np.hstack([self.scores, other.scores]), np.hstack([self.ids, other.ids])
        order = np.lexsort([ids, ~scores])[:, : self.scores.shape[1]]
        self.scores, self.ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, place = np.nonzero(self.scores != NONE)
        return row, self.ids[row, place], self.scores[row, place]


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """Usable rows as (row, id, label, x), x in whole numbers."""
    x = F.transform(vector_col, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    sound = F.forall(vector_col, lambda v: v.isNotNull() & (F.abs(v.cast("double")) * scale <= LARGEST))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & sound)
    return usable.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), x.alias("x"))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, short ones padded with zeros."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    result = np.zeros((len(column), width), np.int64)
    result[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return result


def strips(anchors: pa.Table, candidates: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of all anchors against strips of candidates in order of id: (scores, ids, which share the anchor's label).

    An anchor's score with its own row is NONE.
    """
    width = max(int(np.diff(t["x"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (anchors, candidates))
    candidates = candidates.take(pa.array(np.argsort(candidates["id"].to_numpy(), kind="stable")))
    own, mine, labels = matrix(anchors["x"], width), anchors["row"].to_numpy(), anchors["label"].to_numpy()
    for at in range(0, len(candidates), STRIP):
        part = candidates.slice(at, STRIP)
        scores = strassen(own, matrix(part["x"], width).T)
        scores[mine[:, None] == part["row"].to_numpy()] = NONE
        yield scores, part["id"].to_numpy(), labels[:, None] == part["label"].to_numpy()


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = SCALE,
) -> DataFrame:
    """For each anchor and positive the rows of other labels that score almost as high.

    An anchor's positives are its best rows of the same label; a positive's
    negatives are the best rows of other labels that score between
    ``least_percent`` of the positive's score and that score. Scores are exact
    inner products of the components times ``scale``, rounded down; ties go to
    the smaller id. Columns: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    ``anchors`` has the ids to search for, in its column of the same name; each
    is matched against all rows, tile by tile. Rows with a null id, label,
    vector or component, with a component that is not finite, or with one over
    ``LARGEST`` when scaled, take no part. Rows that repeat an id count as rows
    of their own. Vectors of different lengths are padded with zeros. An anchor
    without positives, or a positive without negatives, has no row.
    """
    rows = written(scaled_vectors(vectors, id_col, vector_col, label_col, scale), "scaled-vectors")
    wanted = anchors.select(F.col(id_col).cast("long").alias("id")).distinct()
    chosen = written(rows.join(wanted, "id", "left_semi"), "anchor-vectors")
    tiles, lanes = max(1, -(-chosen.count() // ANCHOR_TILE)), max(1, -(-rows.count() // CANDIDATE_TILE))

    def best_positives(own: pa.Table, others: pa.Table) -> pa.Table:
        best = Heaps(len(own), positives)
        for scores, ids, same in strips(own, others):
            best.add(np.where(same, scores, NONE), ids)
        anchor, found, scores = best.entries()
        return pa.table({"row": own["row"].take(pa.array(anchor)), "positive_id": found, "positive_score": scores})

    def best_negatives(own: pa.Table, others: pa.Table) -> pa.Table:
        among = own["positives"].to_pylist()
        known = np.array([[p["positive_score"] for p in a] + [NONE] * (positives - len(a)) for a in among], np.int64).reshape(-1, positives)
        windows = [Heaps(len(own), negatives) for _ in range(positives)]
        for scores, ids, same in strips(own, others):
            for k, window in enumerate(windows):
                most = known[:, k : k + 1]
                near = ~same & (scores <= most) & (scores >= -(-least_percent * most // 100))
                window.add(np.where(near & (most != NONE), scores, NONE), ids)
        parts = []
        for k, window in enumerate(windows):
            anchor, found, scores = window.entries()
            of = [among[a][k] for a in anchor.tolist()]
            parts.append(pa.table({
                "row": own["row"].take(pa.array(anchor)), "anchor_id": own["id"].take(pa.array(anchor)), "place": np.full(len(anchor), k, np.int32),
                "positive_id": pa.array([p["positive_id"] for p in of], pa.int64()), "negative_id": found,
                "positive_score": pa.array([p["positive_score"] for p in of], pa.int64()), "negative_score": scores,
            }))
        return pa.concat_tables(parts)

    def first(found: DataFrame, most: int, id_name: str, score: str, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), id_name)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    def matched(own: DataFrame, work, schema: str) -> DataFrame:
        return dealt(own, "tile", tiles, "lane", lanes).cogroup(dealt(rows, "lane", lanes, "tile", tiles)).applyInArrow(work, schema)

    found = first(matched(chosen, best_positives, "row long, positive_id long, positive_score long"), positives, "positive_id", "positive_score", "row")
    lists = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives"))
    paired = written(chosen.join(lists, "row"), "anchor-positives")
    schema = "row long, anchor_id long, place int, positive_id long, negative_id long, positive_score long, negative_score long"
    mined = first(matched(paired, best_negatives, schema), negatives, "negative_id", "negative_score", "row", "place")
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def dealt(df: DataFrame, own: str, groups: int, other: str, copies: int):
    """Rows spread evenly over ``groups``, once for each of the other side's groups."""
    spread = df.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int"))
    return spread.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("tile", "lane")
