"""Language identification with bit-sliced Bloom filters over letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.batches import lowered_slabs, sums
from tallyframe.llm.tables import held_out, sample_of_each, table, written

ROWS_PER_LANGUAGE = 5_000
GRAMS_PER_LANGUAGE = 50_000
FILTER_BITS = 18
UNKNOWN = "und"
MULTIPLIERS = (np.uint32(2654435761), np.uint32(2246822519))


def _grams(data: np.ndarray) -> np.ndarray:
    """The four bytes from each position on as one number; letters only, others count as a blank."""
    letters = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 32).astype(np.uint32)
    padded = np.concatenate([letters, np.full(3, 32, np.uint32)])
    n = len(data)
    return letters | padded[1 : n + 1] << 8 | padded[2 : n + 2] << 16 | padded[3 : n + 3] << 24


@dataclass
class LanguageFilters:
    """One Bloom filter per language, stored by slot: a slot's bits tell the languages that use it."""

    languages: list[str]
    slots: np.ndarray

    @staticmethod
    def places(grams: np.ndarray) -> list[np.ndarray]:
        return [(grams * m) >> np.uint32(32 - FILTER_BITS) for m in MULTIPLIERS]

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(grams)
        slots = np.zeros((max(1, (len(languages) + 7) // 8), 1 << FILTER_BITS), np.uint8)
        for k, language in enumerate(languages):
            for place in cls.places(grams[language]):
                slots[k // 8, place] |= np.uint8(1 << k % 8)
        return cls(languages, slots)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text and language, the n-grams in the language's filter less those expected by chance."""
        grams = _grams(data)
        first, second = self.places(grams)
        known = (grams != 0x20202020)
        total = sums(known, offsets)
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        for k in range(len(self.languages)):
            if k % 8 == 0:
                found = self.slots[k // 8][first] & self.slots[k // 8][second] & np.where(known, 255, 0).astype(np.uint8)
            bit = np.uint8(1 << k % 8)
            chance = float(np.mean(self.slots[k // 8] & bit != 0)) ** len(MULTIPLIERS)
            out[:, k] = np.maximum(0, sums(found & bit != 0, offsets) - chance * total) / max(1e-9, 1 - chance)
        return np.concatenate([out, total[:, None]], axis=1)


def train(samples: DataFrame, most_grams: int = GRAMS_PER_LANGUAGE) -> LanguageFilters:
    """Filters from labelled samples (text, lang).

    An n-gram goes into the filter of every language in which it is at least
    half as frequent as in the language that uses it most. Each filter keeps
    its ``most_grams`` most frequent ones, which bounds what reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.array(batch.column("lang").to_pylist(), object)
            for start, stop, data, offsets in lowered_slabs(batch.column("text")):
                grams = _grams(data)
                owner = np.repeat(lang[start:stop], np.diff(offsets))
                for name in set(lang[start:stop]):
                    found, n = np.unique(grams[owner == name], return_counts=True)
                    yield pa.record_batch([pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    counted = samples.select("text", "lang").mapInArrow(count, "lang string, gram long, n long").where(F.col("gram") != 0x20202020)
    counted = written(counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    totals = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    grams = {}
    if totals:
        share = F.col("n") / F.create_map(*[F.lit(x) for kv in totals.items() for x in kv])[F.col("lang")]
        usual = counted.where("n > 1").groupBy("gram").agg(F.max(share).alias("top"))
        for lang in totals:
            own = counted.where((F.col("lang") == lang) & (F.col("n") > 1)).join(usual, "gram").where(share >= F.col("top") / 2)
            rows = own.orderBy(F.desc("n"), "gram").limit(most_grams).select("gram").collect()
            grams[lang] = np.array([r[0] for r in rows], np.uint32)
    return LanguageFilters.build(grams)


def identify(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language per row: id, lang_pred, score and coverage.

    ``score`` is the winner's share of all languages' n-gram counts,
    ``coverage`` the share of the text's n-grams that its filter holds. Null
    texts and texts without a letter get ``und`` and 0; so does every text if
    no language was learned. Ties go to the first language by name.
    """
    languages = filters.languages

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in lowered_slabs(batch.column("text")):
                counts = filters.counts(data, offsets)
                by_language, total = counts[:, :-1], counts[:, -1]
                known = batch.column("lettered").to_numpy(zero_copy_only=False)[start:stop] & bool(languages)
                best = by_language.argmax(axis=1) if languages else np.zeros(stop - start, int)
                top = by_language.max(axis=1) if languages else np.zeros(stop - start)
                share = np.where(known, top / np.maximum(by_language.sum(axis=1), 1e-9), 0)
                names = [languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
                yield pa.record_batch(
                    [batch.column("id").slice(start, stop - start), pa.array(names, pa.string()), pa.array(np.clip(share, 0, 1)), pa.array(np.clip(np.where(known, top / np.maximum(total, 1), 0), 0, 1))],
                    ["id", "lang_pred", "score", "coverage"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double, coverage double").withColumnRenamed("id", id_col)


def trained_on(docs: DataFrame, most_rows: int = ROWS_PER_LANGUAGE) -> LanguageFilters:
    """Filters learned from at most about ``most_rows`` labelled documents of each language outside the held-out fifth."""
    labelled = docs.where(~held_out("doc_id") & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    return train(sample_of_each(labelled, "lang", "doc_id", most_rows))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = table(spark, tables_dir, "documents")
    found = identify(docs, trained_on(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "coverage")
