"""Toxicity scores from a subsequence string-kernel SVM with Nyström landmarks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.batches import only, slabs
from tallyframe.llm.tables import bounded_sample, held_out, table

TRAINING_ROWS = 20_000
INSULTS = 2_000
ORDINARY = 10_000
LANDMARKS = 256
SLOT_BITS = 18
DECAY = 0.6
#: Subsequences of three characters: offsets of the second and third, and their weight.
SUBSEQUENCES = [(a, b, DECAY ** (b - 2)) for b in (2, 3, 4) for a in range(1, b)]
NOTHING = -2.0


def letters_only(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop all bytes but letters, digits and white space, so that marks set into a word don't divide it."""
    kept = (data <= 32) | (data >= 48) & (data <= 57) | (data >= 97) & (data <= 122) | (data >= 128)
    return only(data, offsets, kept)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words; a text's end also ends its last word."""
    blank = data <= 32
    opens = ~blank & np.concatenate([[True], blank[:-1]])
    closes = ~blank & np.concatenate([blank[1:], [True]])
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    opens[inner] = ~blank[inner]
    closes[inner - 1] = ~blank[inner - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def joined_letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop the white space between words of a single character, so that a word spelled out is one word."""
    starts, ends = words_of(data, offsets)
    lead = data[starts]
    width = 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)
    single = ends - starts == width
    left = np.flatnonzero(single[:-1] & single[1:])
    left = left[np.searchsorted(offsets, starts[left], "right") == np.searchsorted(offsets, starts[left + 1], "right")]
    if not len(left):
        return data, offsets
    between = np.zeros(len(data) + 1, np.int8)
    between[ends[left]] = 1
    between[starts[left + 1]] = -1
    return only(data, offsets, np.cumsum(between[:-1], dtype=np.int8) == 0)


def _subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """Per form of subsequence its weight, the places where one lies within a word, and their slots."""
    room = np.zeros(len(data), np.int32)
    lengths = ends - starts
    within = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
    room[within] = np.repeat(ends, lengths) - within
    codes = data.astype(np.uint32)
    first = codes * np.uint32(0x9E3779B1)
    second, third = codes * np.uint32(0x85EBCA77), codes * np.uint32(0xC2B2AE3D)
    for a, b, weight in SUBSEQUENCES:
        at = np.flatnonzero(room > b)
        yield weight, at, (first[at] + second[at + a] + third[at + b]) >> np.uint32(32 - SLOT_BITS)


def _norms(lengths: np.ndarray) -> np.ndarray:
    """The length of a word's feature vector if no subsequence repeats."""
    return np.sqrt(np.maximum(1, sum(weight**2 * np.maximum(0, lengths - b) for _, b, weight in SUBSEQUENCES)))


@dataclass
class ToxicityModel:
    """The SVM's decision function over words and the logistic curve over a text's two highest values.

    The kernel is a sum over shared subsequences, so the weighted sum over all
    landmarks folds into one weight per subsequence.
    """

    weights: np.ndarray
    curve: np.ndarray

    def top_two(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        data, offsets = joined_letters(*letters_only(data, offsets))
        starts, ends = words_of(data, offsets)
        values = np.zeros(len(data), np.float32)
        for weight, at, slots in _subsequences(data, starts, ends):
            values[at] += np.float32(weight) * self.weights[slots]
        total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
        words = (total[ends] - total[starts]) / _norms(ends - starts)
        bounds = np.searchsorted(starts, offsets)
        out = np.full((len(offsets) - 1, 2), NOTHING)
        filled = np.flatnonzero(np.diff(bounds))
        for k in range(2 if len(filled) else 0):
            top = np.maximum.reduceat(words, bounds[:-1][filled])
            out[filled, k] = np.maximum(top, NOTHING)
            owner = np.repeat(top, np.diff(bounds)[filled])
            hits = np.flatnonzero(words == owner)
            _, once = np.unique(np.searchsorted(bounds, hits, "right"), return_index=True)
            words[hits[once]] = -np.inf
        return out

    def score(self, top: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(top @ self.curve[:-1] + self.curve[-1], -30, 30)))


def _joined(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return data, *words_of(data, np.array([0, len(data)]))


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Gap-weighted subsequence kernel between two lists of words, scaled by the lengths of their vectors."""
    data, starts, ends = _joined(landmarks)
    found = list(_subsequences(data, starts, ends))
    used = np.unique(np.concatenate([slots for _, _, slots in found]))
    features = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    for weight, at, slots in found:
        np.add.at(features, (np.searchsorted(used, slots), np.searchsorted(starts, at, "right") - 1), weight)
    features /= _norms(ends - starts)
    place = np.full(1 << SLOT_BITS, len(used), np.int32)
    place[used] = np.arange(len(used))
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for k in range(0, len(words), 500):
        data, starts, ends = _joined(words[k : k + 500])
        for weight, at, slots in _subsequences(data, starts, ends):
            word, first = np.unique(np.searchsorted(starts, at, "right") - 1, return_index=True)
            if len(word):
                out[k + word] += np.float32(weight) * np.add.reduceat(features[place[slots]], first)
        out[k : k + 500] /= _norms(ends - starts)[:, None]
    return out


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Linear SVM with squared hinge loss and balanced classes, by Newton steps.

    The boundary lies at 1: insults should reach 2, ordinary words stay at 0 or
    below. So a word that resembles no landmark counts as ordinary.
    """
    x = x.astype(np.float64)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * len(y) * cost
    w = np.zeros(x.shape[1])
    for _ in range(50):
        active = y * (x @ w - 1) < 1
        xa = x[active] * share[active, None]
        new = np.linalg.solve(xa.T @ x[active] + np.eye(len(w)), xa.T @ (y[active] + 1))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 0.01 * np.eye(len(w)), x.T @ (y - p) - 0.01 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def marked_words(samples: DataFrame) -> DataFrame:
    """Words with the number of different predecessors they have in toxic and in clean texts.

    Counting predecessors and not texts keeps copied passages from counting often.
    """
    words = F.filter(F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\s]", ""), r"\s+"), lambda w: w != "")
    pairs = F.transform(F.col("words"), lambda w, k: F.struct(w.alias("word"), F.coalesce(F.get("words", k - 1), F.lit("")).alias("before")))
    pairs = samples.select("toxic", words.alias("words")).select("toxic", F.explode(pairs).alias("pair")).select("toxic", "pair.*")
    return pairs.where("length(word) > 2").distinct().groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))


def train(samples: DataFrame) -> ToxicityModel:
    """A model from labelled texts (text, toxic).

    Words that toxic texts use far more often than chance allows are the
    positive examples, words of clean texts the negative ones, both bounded in
    number. Half the landmarks come from each. Without any positive example
    every text gets the share of toxic samples as its score.
    """
    samples = samples.where("text is not null and toxic is not null")
    counts = {r["toxic"]: r["n"] for r in samples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    words = marked_words(samples).persist()
    toxic, clean, vocabulary = (int(v or 0) for v in words.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first())
    share = max(1, toxic) / max(2, toxic + clean)
    surprise = F.col("toxic") * F.log(F.col("toxic") / ((F.col("toxic") + F.col("clean")) * share))
    surprise += F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / ((F.col("toxic") + F.col("clean")) * (1 - share)))).otherwise(0.0)
    telling = (F.col("toxic") > F.col("clean")) & (surprise > float(np.log(max(2, vocabulary))) + 3)
    insults = [r[0] for r in words.where(telling).orderBy(F.desc("toxic"), "word").limit(INSULTS).collect()]
    ordinary = words.where((F.col("clean") > 0) & ~telling)
    common = ordinary.orderBy(F.desc("clean"), "word").limit(ORDINARY // 5)
    others = ordinary.orderBy(F.xxhash64("word"), "word").limit(ORDINARY - ORDINARY // 5)
    plain = sorted(r[0] for r in common.union(others).distinct().select("word").collect())
    words.unpersist()
    total = sum(counts.values())
    prior = (counts.get(1, 0) + 0.5) / (total + 1)
    model = ToxicityModel(np.zeros(1 << SLOT_BITS, np.float32), np.array([0, 0, np.log(prior / (1 - prior))]))
    if not insults or not plain:
        return model
    random = np.random.default_rng(1)
    landmarks = insults[: LANDMARKS // 2] + [plain[k] for k in sorted(random.choice(len(plain), min(len(plain), LANDMARKS // 2), replace=False))]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    kept = values > 1e-3 * values.max()
    nystroem = vectors[:, kept] / np.sqrt(values[kept])
    w = fit_svm(kernel(insults + plain, landmarks) @ nystroem, np.array([1.0] * len(insults) + [-1.0] * len(plain)))
    by_landmark = nystroem @ w
    data, starts, ends = _joined(landmarks)
    scaled = by_landmark / _norms(ends - starts)
    for weight, at, slots in _subsequences(data, starts, ends):
        np.add.at(model.weights, slots, weight * scaled[np.searchsorted(starts, at, "right") - 1])
    rows = score_rows(samples.select(F.col("toxic").alias("id"), "text"), model).select("id", "first", "second").toPandas().to_numpy(np.float64)
    model.curve = fit_curve(rows[:, 1:], rows[:, 0])
    return model


def score_rows(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row (id, text): id, score, and the two highest word values first and second."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in slabs(pc.utf8_lower(batch.column("text"))):
                top = model.top_two(data, offsets)
                yield pa.record_batch([batch.column("id").slice(start, stop - start), pa.array(model.score(top)), pa.array(top[:, 0]), pa.array(top[:, 1])], ["id", "score", "first", "second"])

    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double, first double, second double")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of each text, one row per input row: the id, score (0 to 1) and predicted (1 from 0.5 on).

    Only the text counts. Letter case, marks or blanks between all letters of a
    word and one or two inserted or changed letters leave it recognisable. Null and empty
    texts get the score of a text without any notable word.
    """
    rows = score_rows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), model)
    return rows.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def trained_on(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model learned from at most about ``most_rows`` labelled documents outside the held-out fifth."""
    marks = bounded_sample(labels.where(~held_out("doc_id") & F.col("toxic").isNotNull()).select("doc_id", "toxic"), "doc_id", most_rows)
    return train(docs.select("doc_id", "text").join(marks, "doc_id").select("text", "toxic"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document."""
    docs = table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, trained_on(docs, table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
