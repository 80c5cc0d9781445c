"""License scans: phrases by Aho-Corasick, tagged expressions by shunting-yard."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tables import table

#: Phrases that name a licence, by label; each place where their words follow one another counts.
NAMED = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Phrases of licence notices, by label.
NOTICES = {
    "permission is hereby granted free of charge to any person": "mit",
    "licensed under the mit": "mit",
    "licensed under the apache": "apache",
    "licensed under the gnu": "gpl",
    "licensed under the gpl": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "licensed under cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
#: Starts of licence identifiers in tags, longest first, with their labels.
IDENTIFIERS = {"agpl": "agpl", "apache": "apache", "lgpl": "lgpl", "bsd": "bsd", "gpl": "gpl", "mit": "mit", "mpl": "mpl"}
#: Creative Commons terms: non-commercial, no derivatives and share-alike are labels of their own.
CREATIVE_COMMONS = re.compile(r"cc-by(-(nc|nd|sa))*")
#: Labels that allow reuse with at most attribution.
PERMISSIVE = {"mit", "apache", "bsd", "cc-by", "isc", "zlib", "0bsd", "unlicense", "cc0-1.0", "bsl-1.0", "x11", "ncsa", "postgresql", "python-2.0", "psf-2.0", "upl-1.0", "blueoak-1.0.0", "wtfpl", "curl", "libpng-2.0"}
#: Tag values that name no licence.
UNSTATED = {"none", "noassertion"}
TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
#: How strongly each operator binds.
BINDS = {"or": 1, "and": 2, "with": 3}
#: Bytes of lower-cased words; every other byte separates them.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def label_of(identifier: str) -> str | None:
    """The licence family of an identifier, or the identifier itself in lower case; None if it names no licence."""
    name = identifier.lower().rstrip(".:+-")
    if terms := CREATIVE_COMMONS.match(name):
        return terms[0]
    return next((label for start, label in IDENTIFIERS.items() if name.startswith(start)), None if name in UNSTATED else name or None)


def evaluate(expression: str) -> tuple[set[str], bool] | None:
    """Labels of a licence expression and whether it can be met by permissive licences alone.

    ``or`` needs one side, ``and`` both; ``with`` adds an exception to its left
    side. Text after a complete expression, such as the end of a comment, is
    ignored. None if no expression starts there.
    """
    values: list[tuple[set[str], bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(left)
        else:
            free = left[1] or right[1] if operator == "or" else left[1] and right[1]
            values.append((left[0] | right[0], free))

    operand = True
    for token in TOKEN.findall(expression):
        word = token.lower()
        if operand and word == "(":
            waiting.append(word)
        elif operand and word not in BINDS and word != ")":
            label = label_of(word)
            values.append(({label} if label else set(), label in PERMISSIVE))
            operand = False
        elif not operand and word in BINDS:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[word]:
                apply()
            waiting.append(word)
            operand = True
        elif not operand and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand and waiting and waiting[-1] in BINDS:
        waiting.pop()
    while waiting and values:
        if waiting[-1] == "(":
            waiting.pop()
        elif len(values) > 1:
            apply()
        else:
            break
    return values[0] if values else None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    phrases = ahocorasick.Automaton()
    for phrase in {**NAMED, **NOTICES, TAG: ""}:
        phrases.add_word(f" {phrase} ", phrase)
    phrases.make_automaton()
    return phrases


def scan_text(text: str) -> tuple[int, list[tuple[int, str]], set[str], set[str], bool | None]:
    """Word count, places (first word, phrase) of the named licences, their labels, all labels, and whether tags allow permissive use."""
    words = text.encode("utf-8", "replace").translate(WORD_BYTES).split()
    line = " " + b" ".join(words).decode("utf-8", "replace") + " "
    places, named, labels, free = [], set(), set(), None
    passed, upto, tagged = 0, 0, False
    for end, phrase in _automaton().iter(line):
        if phrase in NAMED:
            passed, upto = passed + line.count(" ", upto, end), end
            places.append((passed - phrase.count(" ") - 1, phrase))
            named.add(NAMED[phrase])
        elif phrase in NOTICES:
            labels.add(NOTICES[phrase])
        else:
            tagged = True
    for tag in set(TAGGED.findall(text)) if tagged else ():
        if (found := evaluate(tag)) is not None:
            labels |= found[0]
            free = found[1] if free is None else free and found[1]
    return len(words), places, named, named | labels, free


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named in each text, one row per input row.

    Columns: the id, n_words, n_base (places that name a licence), first_word
    and last_word (smallest and largest start of such a place, in words from 0,
    else null), base_labels (from those places), labels (also from notices and
    tagged expressions), permissive (whether the tags can be met by permissive
    licences alone; null without a tag) and score, which rises with the amount
    of evidence from 0 towards 1. Null texts count as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n, places, named, labels, free = scan_text(text.as_py() or "")
                starts = [start for start, _ in places]
                rows.append((n, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(named)), ",".join(sorted(labels)), free, 1 - 0.5 ** (len(places) + len(labels))))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.float64())
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.record_batch([batch.column("id"), *[pa.array(c, k) for c, k in zip(columns, kinds)]], names)

    names = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "permissive", "score"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        scan,
        f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, permissive boolean, score double",
    ).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    return scan_licenses(table(spark, tables_dir, "documents"))
