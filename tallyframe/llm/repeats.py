"""Removal of passages that repeat across documents, by prefix-partitioned suffix trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.batches import slabs
from tallyframe.llm.tables import table, written

WINDOW = 13
#: Lengths in words of the prefixes that may name a group of suffixes.
PREFIXES = (1, 2, 4)
BINS = 4096
#: Most suffixes in a group: what one task holds in memory.
GROUP_SUFFIXES = 1 << 22
CHUNK = 1 << 18
SEED = 11

_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_LETTERS = np.random.default_rng(SEED).integers(0, 1 << 64, 256, np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


_LETTER_POWERS, _LETTER_INVERSES = powers(_BASE, CHUNK), powers(pow(_BASE, -1, 1 << 64), CHUNK)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each word of the texts, and the texts' offsets among the words.

    A code is a polynomial of the word's bytes, taken from running sums, so
    the cost does not depend on how long words are.
    """
    apart = np.ones(len(data) + 1, bool)
    apart[:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    before = np.concatenate([[True], apart[:-1]])
    firsts = np.zeros(len(data) + 1, bool)
    firsts[offsets] = True
    starts = np.flatnonzero(~apart & (before | firsts))
    ends = np.flatnonzero(~before & (apart | firsts))
    sums = np.zeros((2, len(starts)), np.uint64)
    total, scale = np.uint64(0), 1
    for at in range(0, len(data), CHUNK):
        part = data[at : at + CHUNK]
        running = np.empty(len(part) + 1, np.uint64)
        running[0] = 0
        np.cumsum(_LETTERS[part] * (_LETTER_POWERS[: len(part)] * np.uint64(scale)), out=running[1:])
        running += total
        for k, edges in enumerate((starts, ends)):
            low, high = np.searchsorted(edges, [at + k, at + len(part) + k])
            sums[k, low:high] = running[edges[low:high] - at]
        total, scale = running[-1], scale * pow(_BASE, CHUNK, 1 << 64) % (1 << 64)
    back = powers(pow(_BASE, -CHUNK, 1 << 64), len(data) // CHUNK + 1)
    codes = (sums[1] - sums[0]) * _LETTER_INVERSES[starts % CHUNK] * back[starts // CHUNK]
    return mixed(codes), np.searchsorted(starts, offsets)


class Suffixes:
    """The suffixes of some texts that are at least ``window`` words long."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        codes, self.words = word_codes(data, offsets)
        counts = np.maximum(np.diff(self.words) - window + 1, 0)
        self.firsts = np.concatenate([[0], np.cumsum(counts)])
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.start = np.arange(len(self.text)) - self.firsts[self.text]
        self._at = self.words[self.text] + self.start
        step = powers(_STEP, len(codes))
        self._running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * step)])
        self._back = powers(pow(_STEP, -1, 1 << 64), len(codes))[self._at]

    def prefix(self, words: int) -> np.ndarray:
        """A 64-bit code of each suffix's first words."""
        return mixed((self._running[self._at + words] - self._running[self._at]) * self._back)


class Directory:
    """Names the group of each suffix by the shortest prefix whose suffixes fit into memory.

    Prefixes are counted in bins. Light bins are put together to groups; the
    suffixes of a bin that is too heavy are told apart by a longer prefix, at
    last by all words that a repeat must have.
    """

    def __init__(self, counts: dict[int, np.ndarray], most: int):
        self.light = [(k, counts[k] <= most, np.cumsum(counts[k]) // most) for k in PREFIXES if k in counts]
        total = max((int(c.sum()) for c in counts.values()), default=0)
        self.bits = max(1, total // most).bit_length()

    def groups(self, suffixes: Suffixes, whole: np.ndarray) -> np.ndarray:
        found = np.full(len(whole), -1, np.int64)
        for words, fits, group in self.light:
            bins = (suffixes.prefix(words) % np.uint64(BINS)).astype(np.int64)
            found = np.where((found < 0) & fits[bins], group[bins] << 5 | words, found)
        return np.where(found < 0, (whole >> np.uint64(64 - self.bits)).astype(np.int64) << 5, found)


def prefix_counts(rows: DataFrame, window: int) -> dict[int, np.ndarray]:
    """How many suffixes begin with the prefixes of each bin, over all texts."""
    lengths = [k for k in PREFIXES if k < window]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(lengths), BINS), np.int64)
        for batch in batches:
            for _, _, data, offsets in slabs(batch.column("text")):
                suffixes = Suffixes(data, offsets, window)
                for k, words in enumerate(lengths):
                    counts[k] += np.bincount((suffixes.prefix(words) % np.uint64(BINS)).astype(np.int64), minlength=BINS)
        level, place = np.nonzero(counts)
        yield pa.record_batch([pa.array(np.array(lengths, np.int64)[level]), pa.array(place), pa.array(counts[level, place])], ["words", "bin", "suffixes"])

    sums = rows.select("text").mapInArrow(count, "words long, bin long, suffixes long").groupBy("words", "bin").agg(F.sum("suffixes").alias("suffixes"))
    found = {k: np.zeros(BINS, np.int64) for k in lengths}
    for row in sums.collect():
        found[row["words"]][row["bin"]] = row["suffixes"]
    return found


PIECE = "group long, keys binary, gaps binary, ids binary, prints binary, firsts binary"
FOUND = pa.schema([("slab", pa.int64()), ("ids", pa.binary()), ("prints", pa.binary()), ("starts", pa.binary())])
MARKS = pa.schema([("id", pa.int64()), ("print", pa.int32()), ("starts", pa.binary())])


def by_text(group: pa.Table) -> pa.Table:
    """Put what all groups found in a task's texts together: one row per text."""
    ids, prints, starts = (np.frombuffer(b"".join(group[c].to_pylist()), t) for c, t in (("ids", np.int64), ("prints", np.int32), ("starts", np.int32)))
    order = np.lexsort([starts, prints, ids])
    ids, prints, starts = ids[order], prints[order], starts[order]
    edges = np.flatnonzero((np.diff(ids, prepend=~ids[:1]) != 0) | (np.diff(prints, prepend=~prints[:1]) != 0))
    parts = [s.tobytes() for s in np.split(starts, edges[1:])] if len(edges) else []
    return pa.table([pa.array(c, t) for c, t in zip((ids[edges], prints[edges], parts), MARKS.types)], schema=MARKS)


def repeated_windows(docs: DataFrame, window: int, most: int) -> DataFrame:
    """Where windows start that also start in a document with a smaller id: (id, print, starts).

    ``docs`` has the columns id, print and text. Before suffixes leave a task,
    those that repeat within it are settled, so of a passage that very many
    documents share only one document a task is sent on.
    """
    directory = Directory(prefix_counts(docs, window), most)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.argsort(batch.column("id").to_numpy(), kind="stable")))
            for row, stop, data, offsets in slabs(batch.column("text")):
                ids, prints = batch.column("id").to_numpy()[row:stop], batch.column("print").to_numpy()[row:stop]
                suffixes = Suffixes(data, offsets, window)
                whole = suffixes.prefix(window)
                order = np.argsort(whole, kind="stable")
                begins = np.diff(whole[order], prepend=~whole[order[:1]]) != 0
                least = ids[suffixes.text[order[np.flatnonzero(begins)]]][np.cumsum(begins) - 1]
                later = np.zeros(len(whole), bool)
                later[order] = ids[suffixes.text[order]] != least
                group = directory.groups(suffixes, whole)
                group[later] = -1 - int(ids[0]) % 1024
                names, number = np.unique(group, return_inverse=True)
                order = np.argsort(number.astype(np.uint16 if len(names) < 1 << 16 else np.int64), kind="stable")
                rows = []
                for name, places in zip(names.tolist(), np.split(order, np.cumsum(np.bincount(number))[:-1])):
                    gaps = np.diff(places, prepend=0)
                    texts, firsts = (ids, prints), suffixes.firsts.astype(np.uint32)
                    keys = b"" if name < 0 else whole[places].view(np.uint8).reshape(-1, 8)[:, :7].tobytes()
                    small = np.uint16 if gaps.max() < 1 << 16 else np.uint32
                    rows.append((name, keys, bytes([np.dtype(small).itemsize]) + gaps.astype(small).tobytes(), *[x.tobytes() for x in texts], firsts.tobytes()))
                if rows:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["group", "keys", "gaps", "ids", "prints", "firsts"])

    def search(group: pa.Table) -> pa.Table:
        pieces = []
        for row in group.to_pylist():
            places = np.cumsum(np.frombuffer(row["gaps"], {2: np.uint16, 4: np.uint32}[row["gaps"][0]], offset=1), dtype=np.int64)
            pieces.append((np.frombuffer(row["ids"], np.int64), np.frombuffer(row["prints"], np.int32), np.frombuffer(row["firsts"], np.uint32).astype(np.int64), places))
        if group["group"][0].as_py() < 0:
            later = [np.ones(len(p[3]), bool) for p in pieces]
        else:
            keys = np.zeros((sum(len(p[3]) for p in pieces), 8), np.uint8)
            keys[:, :7] = np.frombuffer(b"".join(group["keys"].to_pylist()), np.uint8).reshape(-1, 7)
            later = np.split(beyond_first(keys.view(np.uint64)[:, 0], np.concatenate([p[0][np.searchsorted(p[2], p[3], "right") - 1] for p in pieces])), np.cumsum([len(p[3]) for p in pieces])[:-1])
        rows = []
        for (ids, prints, firsts, places), mask in zip(pieces, later):
            places = places[mask]
            text = np.searchsorted(firsts, places, "right") - 1
            rows.append((int(ids[0]), ids[text].tobytes(), prints[text].tobytes(), (places - firsts[text]).astype(np.int32).tobytes()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), FOUND.types)], schema=FOUND)

    pieces = docs.where("id IS NOT NULL").mapInArrow(send, PIECE)
    found = pieces.groupBy("group").applyInArrow(search, "slab long, ids binary, prints binary, starts binary")
    return found.where(F.length("ids") > 0).groupBy("slab").applyInArrow(by_text, "id long, print int, starts binary")


def beyond_first(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which leaves of a subtree have a leaf with a smaller id under the same node.

    Sorted keys are the leaves in the tree's order; a run of equal keys is an
    inner node as deep as the window is long.
    """
    order = np.argsort(keys, kind="stable")
    begins = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    least = np.minimum.reduceat(ids[order], begins) if len(begins) else ids
    later = np.zeros(len(keys), bool)
    later[order] = ids[order] > np.repeat(least, np.diff(begins, append=len(keys)))
    return later


def covered(starts: list[bytes] | None, words: int, window: int) -> np.ndarray:
    """Marks the words that windows at ``starts`` cover."""
    edges = np.zeros(words + 1, np.int64)
    if starts:
        at = np.frombuffer(b"".join(starts), np.int32)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + window, -1)
    return np.cumsum(edges)[:-1] > 0


def remove_repeats(docs: DataFrame, window: int = WINDOW, group_suffixes: int = GROUP_SUFFIXES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove passages of ``window`` or more words that a document with a smaller id has too.

    Returns one row per input row: the id, n_words, n_removed and kept, the
    words that stay, joined by one blank. Words are split at ASCII white space
    and compared as they are. Windows are judged on the input, so a passage
    stays in the first document that has it. Ids are whole numbers. Null and
    empty texts have no words. Documents without an id keep all their words
    and take none from others; rows that share an id take none from each other.

    Every suffix of a text belongs to a group, named by its first words, that
    one task can hold. There it is known by 56 bits of its first ``window``
    words, so two different passages are taken for one about once in 10**10
    suffixes.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.hash(text_col).alias("print"), F.col(text_col).alias("text"))
    found = written(repeated_windows(rows, window, group_suffixes), "repeated-windows")
    starts = found.groupBy("id", "print").agg(F.collect_set("starts").alias("starts"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, at in zip(batch.column("text"), batch.column("starts")):
                words = (text.as_py() or b"").split()
                gone = covered(at.as_py(), len(words), window) if at.is_valid else None
                sizes.append(len(words))
                removed.append(0 if gone is None else int(gone.sum()))
                kept.append(b" ".join(words if gone is None else [w for w, g in zip(words, gone.tolist()) if not g]))
            yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], ["id", "n_words", "n_removed", "kept"])

    texts = rows.select("id", "print", F.col("text").cast("binary").alias("text")).join(starts, ["id", "print"], "left")
    cleaned = texts.select("id", "text", "starts").mapInArrow(clean, "id long, n_words long, n_removed long, kept binary")
    return cleaned.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that every document keeps once repeated passages are gone, as a count and a digest."""
    kept = remove_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
