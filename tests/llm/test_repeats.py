"""Repeated passages against a brute-force reading of the same rules."""

from __future__ import annotations

import random

import pytest

from tallyframe.llm import repeats


def by_hand(rows: list[tuple], window: int) -> list[tuple]:
    first: dict[tuple, int] = {}
    texts = [(k, (text or "").encode().split()) for k, text in rows]
    for k, words in texts:
        for at in range(len(words) - window + 1):
            if k is not None:
                part = tuple(words[at : at + window])
                first[part] = min(k, first.get(part, k))
    result = []
    for k, words in texts:
        gone = set()
        for at in range(len(words) - window + 1):
            if k is not None and first[tuple(words[at : at + window])] < k:
                gone.update(range(at, at + window))
        kept = b" ".join(w for n, w in enumerate(words) if n not in gone).decode()
        result.append((k, len(words), len(gone), kept))
    return sorted(result, key=repr)


def cleaned(spark, rows: list[tuple], **options) -> list[tuple]:
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return sorted(map(tuple, repeats.remove_repeats(docs, **options).collect()), key=repr)


@pytest.mark.parametrize("most", [50, 1 << 22])
def test_same_words_go_as_by_hand(spark, most):
    pick = random.Random(5)
    passages = [" ".join(pick.choices("abcdef", k=pick.randint(3, 30))) for _ in range(12)]
    rows = [(k * 3, " \t".join(pick.choices(passages, k=pick.randint(0, 4)) + pick.choices("uvwxyz", k=5))) for k in range(60)]
    rows += [(7, None), (8, ""), (10, " \n "), (None, passages[0] * 2), (None, None), (3, rows[5][1]), (3, rows[5][1])]
    rows += [(k, "the same long passage in very many documents " + str(k)) for k in range(200, 260)]
    rows += [(300, "é ü  x " * 9), (301, "é ü  x " * 9), (302, "a " * 3000), (303, "w" * 70000 + " b" * 9), (304, "w" * 70000 + " b" * 9)]
    assert cleaned(spark, rows, window=6, group_suffixes=most) == by_hand(rows, 6)


def test_empty_table_and_short_texts(spark):
    assert cleaned(spark, []) == []
    assert cleaned(spark, [(1, "one two"), (2, "one two")]) == [(1, 2, 0, "one two"), (2, 2, 0, "one two")]


def test_first_document_keeps_the_passage(spark):
    passage = " ".join(f"word{k}" for k in range(20))
    rows = [(5, f"start {passage} end"), (2, f"{passage} more"), (9, passage)]
    assert cleaned(spark, rows) == [(2, 21, 0, f"{passage} more"), (5, 22, 20, "start end"), (9, 20, 20, "")]
