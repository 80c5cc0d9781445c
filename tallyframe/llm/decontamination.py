"""Benchmark decontamination: edit distance through random-walk embeddings."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.batches import lowered_slabs, only
from tallyframe.llm.tables import table

SIMILARITY = 0.8
#: Share of copies with as many edits as allowed that the search is set up to find at least.
RECALL = 0.98
STEPS = 14
#: Walks that pass fewer letters than this tell too little; items are not known by them.
LEAST_READ = 7
SAMPLED = 11
#: Sampled steps after which windows that can no longer match are dropped.
SIEVES = (4, 6, 11)
SIEVE_BITS = 20
BLOCK_BYTES = 4 << 20
#: Items with fewer windows than this are found by their pieces instead.
LEAST_WINDOWS = 8
#: Most embeddings, for items with few windows.
MOST_WALKS = 64
WALKS_A_CHANCE = 9
#: Matching windows that make an item a candidate: at least and at most so many.
LEAST_MATCHES, MOST_MATCHES = 2, 3
SEED = 7
#: Pairs of item and place whose edit tables are filled together.
PAIRS_AT_ONCE = 4096
#: Candidates that are gathered before edits are counted; those of similar length are handled together.
GATHERED_PAIRS = 4 * PAIRS_AT_ONCE


def search_plan(recall: float, edit_rate: float, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items with so many ``windows``: how many embeddings to use, and how many windows have to match.

    A walk reads a character every second step on average, so it is not
    disturbed with probability (1 - edit_rate) ** (STEPS / 2). Walks from one
    window share most of their characters: as measured, ``WALKS_A_CHANCE`` more
    of them are worth one more chance. The number of matching windows is taken
    to be Poisson distributed. Of a copy with ``edit_rate`` edits, as many match
    as required with probability ``recall``; the fewest embeddings are used that
    allow to require ``LEAST_MATCHES``.
    """
    hit = min((1 - edit_rate) ** (STEPS / 2), 1 - 1e-9)
    walks = np.arange(1, MOST_WALKS + 1)
    expected = np.multiply.outer(windows, 1 - (1 - hit) ** (1 + (walks - 1) / WALKS_A_CHANCE))
    chance, fewer, required = np.exp(-expected), np.zeros(expected.shape), np.zeros(expected.shape, int)
    for matches in range(1, MOST_MATCHES + 1):
        fewer = fewer + chance
        chance = chance * expected / matches
        required[1 - fewer >= recall] = matches
    enough = required >= LEAST_MATCHES
    count = np.where(enough.any(axis=-1), enough.argmax(axis=-1), MOST_WALKS - 1)
    return count + 1, np.maximum(np.take_along_axis(required, count[:, None], 1)[:, 0], LEAST_MATCHES)


def window_starts(data: np.ndarray) -> np.ndarray:
    """Where words begin; in scripts without blanks between words, where characters begin."""
    blank, after = data <= 32, np.append(data[1:], np.uint8(0))
    unspaced = (data >= 0xE3) & (data <= 0xE9) | (data == 0xE0) & (after >= 0xB8) & (after < 0xBC) | (data == 0xE1) & ((after == 0x80) | (after == 0x81) | (after == 0x9E)) | (data == 0xF0) & (after >= 0xA0)
    return np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]) | unspaced)


def single_spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with one blank for each run of white space."""
    blank = data <= 32
    data = np.where(blank, np.uint8(32), data)
    return only(data, offsets, ~(blank & np.concatenate([[False], blank[:-1]])))


def pieces_of(items: list[tuple[int, str]], similarity: float) -> ahocorasick.Automaton:
    """Finds the pieces of items in bytes read as Latin-1; each has its items and where in them it ends."""
    owners: dict[str, list[tuple[int, int]]] = {}
    for item, text in items:
        count = min(len(text), int((1 - similarity) * len(text) + 1e-9) + 1)
        cuts = [len(text) * k // count for k in range(count + 1)]
        for a, b in zip(cuts, cuts[1:]):
            piece = text[a:b].encode("utf-8", "replace").decode("latin-1")
            owners.setdefault(piece, []).append((item, len(text[:b].encode("utf-8", "replace"))))
    pieces = ahocorasick.Automaton()
    for piece, where in owners.items():
        pieces.add_word(piece, where)
    if owners:
        pieces.make_automaton()
    return pieces


class WalkIndex:
    """Embeds windows of text by random walks and looks them up among the items' windows.

    A walk stays on a character or steps to the next, as a random hash function
    of each step says for the character. After an edit two walks soon meet again, so a
    small edit distance becomes a small Hamming distance between the visited
    characters. Each repetition compares a random sample of the steps. Windows
    begin at words and are short, so that some stay intact between edits; an
    item is a candidate where several of its windows match at about the same place.
    Items too short for that are cut into one piece more than the edits they
    may have, so one piece is always intact.
    """

    def __init__(self, texts: list[str], similarity: float, recall: float):
        random = np.random.default_rng(SEED)
        items = [t.encode("utf-8", "replace") for t in texts]
        text = np.frombuffer(b" ".join(items) + b" " * STEPS, np.uint8)
        begins = np.cumsum([0] + [len(i) + 1 for i in items])
        self.grain, starts = np.array([max(1, len(i) // 8) for i in items]), window_starts(text)
        item = np.searchsorted(begins, starts, "right") - 1
        inside = starts + STEPS // 2 < begins[item + 1]
        windows = np.bincount(item[inside], minlength=len(items))
        walked = windows >= LEAST_WINDOWS
        self.pieces = pieces_of([(k, texts[k]) for k in np.flatnonzero(~walked).tolist()], similarity)
        needed, self.required = search_plan(recall, 1 - similarity, windows)
        needed[~walked] = 0
        count = int(needed.max(initial=0))
        self.moves = random.integers(0, 128, (count, STEPS, 2), dtype=np.uint8) * np.uint8(2) + np.uint8(1)
        self.samples = [np.isin(np.arange(STEPS), np.sort(random.choice(STEPS, SAMPLED, replace=False))) for _ in range(count)]
        self.sieves = np.zeros((count, len(SIEVES), 1 << SIEVE_BITS), bool)
        self.known = []
        for k in range(count):
            own = np.flatnonzero(inside & (needed[item] > k))
            own = own[self._read(k, text, starts[own]) >= LEAST_READ]
            keys, _ = self._walk(k, text, starts[own], fill=True)
            order = np.argsort(keys, kind="stable")
            own = own[order]
            self.known.append((keys[order], item[own], starts[own] - begins[item[own]]))

    def _read(self, k: int, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """How many letters the walks from ``starts`` pass."""
        at = starts
        for factor, shift in self.moves[k]:
            at = at + ((text[at] * factor + shift) >> np.uint8(7))
        return at - starts

    def _walk(self, k: int, text: np.ndarray, starts: np.ndarray, fill: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Keys and starts of the windows; ``text`` goes on for some letters after the last one."""
        at, keys, seen = starts, np.full(len(starts), SEED, np.uint32), 0
        for step, (factor, shift) in enumerate(self.moves[k]):
            chars = text.take(at, mode="clip")
            if self.samples[k][step]:
                keys = (keys ^ chars) * np.uint32(0x9E3779B1)
                seen += 1
                if seen in SIEVES:
                    sieve, place = self.sieves[k][SIEVES.index(seen)], keys >> np.uint32(32 - SIEVE_BITS)
                    if fill:
                        sieve[place] = True
                    else:
                        kept = np.flatnonzero(sieve.take(place, mode="clip"))
                        at, keys, starts, chars = at[kept], keys[kept], starts[kept], chars[kept]
                if seen == SAMPLED:
                    break
            at = at + ((chars * factor + shift) >> np.uint8(7))
        return keys, starts

    def _intact(self, text: np.ndarray) -> np.ndarray:
        """Rows as in ``candidates`` for each place that holds a piece of a short item."""
        if not len(self.pieces):
            return np.zeros((0, 3), np.int64)
        rows = [(item, end + 1 - upto, end) for end, owners in self.pieces.iter(text.tobytes().decode("latin-1")) for item, upto in owners]
        return np.array(rows, np.int64).reshape(-1, 3)

    def candidates(self, text: np.ndarray) -> np.ndarray:
        """Rows (item, place in ``text`` where it would begin, matching window), one per eighth of an item's length."""
        starts, found = window_starts(text), [np.zeros((0, 3), np.int64)]
        padded = np.concatenate([text, np.full(STEPS, 32, np.uint8)])
        for k, (known, items, offsets) in enumerate(self.known):
            keys, where = self._walk(k, padded, starts)
            low, high = np.searchsorted(known, keys, "left"), np.searchsorted(known, keys, "right")
            window = np.repeat(where, high - low)
            rank = np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            match = np.repeat(low, high - low) + rank
            found.append(np.stack([items[match], window - offsets[match], window], axis=1))
        found = np.concatenate([self._supported(np.concatenate(found)), self._intact(text)])
        grain = self.grain[found[:, 0]]
        _, first = np.unique(np.stack([found[:, 0], found[:, 1] // grain], axis=1), axis=0, return_index=True)
        return found[first]

    def _supported(self, found: np.ndarray) -> np.ndarray:
        """Matches from which on enough windows of the same item match at about the same place."""
        item, place, window = found.T
        longest = int((window - place).max(initial=0)) + 1
        length = int(window.max(initial=0)) + longest + 1
        codes = np.unique((item * length + place + longest) * longest + window - place)
        where, offset = np.divmod(codes, longest)
        item, place = np.divmod(where, length)
        last = np.arange(len(item)) + self.required[item] - 1
        near = last < len(item)
        last[~near] = 0
        near &= (item[last] == item) & (place[last] - place <= self.grain[item])
        return np.stack([item, place - longest, place - longest + offset], axis=1)[near]


def fewest_edits(item: str, text: str) -> int:
    """Least number of edits between ``item`` and any part of ``text``.

    The columns of the edit table are kept as bit vectors, so a character of
    the text costs a few operations on whole numbers.
    """
    size = len(item)
    where: dict[str, int] = {}
    for k, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << k
    full, top = (1 << size) - 1, 1 << size - 1
    up, down, edits, best = full, 0, size, size
    for c in text:
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        edits += bool(right & top) - bool(left & top)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
        best = min(best, edits)
    return best


class EditTables:
    """Least edits between items and places of a text, for many pairs at once.

    The same bit vectors as in ``fewest_edits``, in words of 64 bits; each
    operation handles all pairs.
    """

    def __init__(self, items: list[str]):
        codes = [np.frombuffer(i.encode("utf-32-le", "replace"), np.uint32) for i in items]
        known = np.unique(np.concatenate(codes))
        self.kind = np.zeros(0x110000, np.int32)
        self.kind[known] = np.arange(1, len(known) + 1)
        self.codes, self.sizes = codes, np.array([len(c) for c in codes])

    def fewest(self, item: np.ndarray, text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each pair the least edits between ``item`` and any part of text[begin:end], in code points."""
        best = self.sizes[item].copy()
        order = np.lexsort([end - begin, self.sizes[item]])
        for rows in np.split(order, np.arange(PAIRS_AT_ONCE, len(order), PAIRS_AT_ONCE)):
            if len(rows):
                best[rows] = self._fewest(item[rows], text, begin[rows], end[rows])
        return best

    def _fewest(self, item: np.ndarray, text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        one, last = np.uint64(1), np.uint64(63)
        some, own = np.unique(item, return_inverse=True)
        width = int(self.sizes[some].max() + 63) // 64
        kinds, place = np.unique(np.concatenate([self.kind[self.codes[i]] for i in some]), return_inverse=True)
        among = np.zeros(int(self.kind.max()) + 1, np.int64)
        among[kinds] = np.arange(1, len(kinds) + 1)
        masks = np.zeros((width, len(some), len(kinds) + 1), np.uint64)
        of = np.repeat(np.arange(len(some)), self.sizes[some])
        at = np.concatenate([np.arange(n) for n in self.sizes[some]])
        np.bitwise_or.at(masks, (at // 64, of, place + 1), one << (at % 64).astype(np.uint64))
        masks = masks.reshape(width, -1)
        size = self.sizes[item]
        top, shift = (size - 1) // 64, ((size - 1) % 64).astype(np.uint64)
        up, down = np.full((width, len(item)), ~np.uint64(0)), np.zeros((width, len(item)), np.uint64)
        edits, best, base = size.copy(), size.copy(), own * (len(kinds) + 1)
        for step in range(int((end - begin).max())):
            here = begin + step
            inside = here < end
            sign = base + among[self.kind[text[np.minimum(here, len(text) - 1)]]]
            carry = rise = fall = np.zeros(len(item), np.uint64)
            for w in range(width):
                same, u, d = masks[w][sign], up[w], down[w]
                both = same & u
                part = both + u
                total = part + carry
                carry = ((part < u) | (total < part)).astype(np.uint64)
                diagonal = (total ^ u) | same | d
                right, left = d | ~(diagonal | u), u & diagonal
                ends = top == w
                edits += ends * (((right >> shift) & one).astype(np.int64) - ((left >> shift) & one).astype(np.int64))
                right, rise = right << one | rise, right >> last
                left, fall = left << one | fall, left >> last
                up[w], down[w] = left | ~(diagonal | right), right & diagonal
            best = np.where(inside, np.minimum(best, edits), best)
        return best


@dataclass
class Items:
    ids: list
    texts: list[str]


def blocks_of(benchmark: DataFrame, id_col: str, text_col: str, most: int = BLOCK_BYTES) -> Iterator[Items]:
    """The benchmark's distinct texts in blocks of about ``most`` characters, however large it is."""
    plain = F.lower(F.trim(F.regexp_replace(text_col, r"\s+", " ")))
    rows = benchmark.select(F.col(id_col).alias("id"), plain.alias("text")).where(F.length("text") > 0).orderBy("id", "text")
    block, size = Items([], []), 0
    for row in rows.toLocalIterator():
        block.ids.append(row["id"])
        block.texts.append(row["text"])
        size += len(row["text"])
        if size >= most:
            yield block
            block, size = Items([], []), 0
    if block.ids:
        yield block


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark items that documents contain, as whole passages, up to a share of edits.

    Returns one row per document row and item found: (id, item_id, edits,
    similarity), where similarity is 1 - edits / length of the item and at
    least ``similarity``. Letter case and the amount of white space don't
    count. Null and blank texts and items match nothing; repeated documents or
    items are reported each. A benchmark that is large is searched for in
    blocks, one pass over the documents each.
    """
    kinds = docs.select(F.col(id_col).alias("id")).schema["id"].dataType.simpleString(), benchmark.schema[item_id_col].dataType.simpleString()
    schema = f"id {kinds[0]}, item_id {kinds[1]}, edits int, similarity double"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for items in blocks_of(benchmark, item_id_col, item_text_col):
        found = found.unionByName(rows.mapInArrow(_search(items, similarity, recall), schema))
    return found.withColumnsRenamed({"id": id_col, "item_id": "item_id"})


def _search(items: Items, similarity: float, recall: float):
    texts = [t.encode("utf-8", "replace") for t in items.texts]
    item_kind = pa.array(items.ids).type

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, tables = WalkIndex(items.texts, similarity, recall), EditTables(items.texts)
        sizes = np.array([len(t) for t in texts])
        slack = (sizes * (1 - similarity)).astype(np.int64) + 8

        def passages(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
            """Per slab the candidates: (row, item, length of the passage), and all passages' code points."""
            for start, _, data, offsets in lowered_slabs(batch.column("text")):
                data, offsets = single_spaced(data, offsets)
                near = index.candidates(data)
                owner = np.searchsorted(offsets, near[:, 2], "right") - 1
                item, place = near[:, 0], near[:, 1]
                begin, end = np.maximum(offsets[owner], place - slack[item]), np.minimum(offsets[owner + 1], place + sizes[item] + slack[item])
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                begin, end = points[begin], points[np.maximum(begin, end)]
                text = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
                lengths = end - begin
                within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                yield start + owner, item, lengths, text[np.repeat(begin, lengths) + within]

        def matches(waiting: list[tuple[np.ndarray, ...]]) -> Iterator[tuple[int, int, int]]:
            row, item, lengths, text = map(np.concatenate, zip(*waiting))
            ends = np.cumsum(lengths)
            found = tables.fewest(item, text, ends - lengths, ends) if len(text) else tables.sizes[item]
            close = np.flatnonzero(found <= (1 - similarity) * tables.sizes[item] + 1e-9)
            yield from zip(row[close].tolist(), item[close].tolist(), found[close].tolist())

        for batch in batches:
            best: dict[tuple[int, int], int] = {}
            waiting: list[tuple[np.ndarray, ...]] = []
            for part in chain(passages(batch), [None]):
                if part is not None:
                    waiting.append(part)
                if waiting and (part is None or sum(len(w[0]) for w in waiting) >= GATHERED_PAIRS):
                    for row, item, edits in matches(waiting):
                        best[row, item] = min(edits, best.get((row, item), edits))
                    waiting = []
            found = sorted(best.items())
            rows, which = [row for (row, _), _ in found], [item for (_, item), _ in found]
            edits = [n for _, n in found]
            likeness = [1 - n / len(items.texts[item]) for item, n in zip(which, edits)]
            ids = batch.column("id").take(pa.array(rows, pa.int64()))
            yield pa.record_batch([ids, pa.array([items.ids[i] for i in which], item_kind), pa.array(edits, pa.int32()), pa.array(likeness, pa.float64())], ["id", "item_id", "edits", "similarity"])

    return search


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its similarity."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
