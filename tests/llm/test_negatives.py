"""Hard negatives against a brute-force search, and exact products."""

from __future__ import annotations

import math

import numpy as np

from tallyframe.llm import negatives

KIND = "vec_id long, embedding array<float>, label int"


def by_hand(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    known = [(k, i, [math.floor(x * 256) for x in v], label) for k, (i, v, label) in enumerate(rows) if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for row, anchor, v, label in known:
        if anchor in anchors:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other == label) for k, i, w, other in known if k != row)
            for score, positive, _ in [s for s in scored if s[2]][:5]:
                near = [s for s in scored if not s[2] and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
                result += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(result)


def test_same_negatives_as_by_hand(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHOR_TILE", 4)
    monkeypatch.setattr(negatives, "CANDIDATE_TILE", 50)
    monkeypatch.setattr(negatives, "STRIP", 17)
    random = np.random.default_rng(2)
    rows = [(k, [float(x) for x in np.float32(random.normal(0.1, 0.3, 35 if k % 50 else 34))], int(random.integers(3))) for k in range(200)]
    rows += [(300 + k, rows[10][1], k % 3) for k in range(20)] + [(20, rows[7][1], 1), (20, rows[7][1], 1)]
    rows += [(400, None, 1), (401, [1.0, None], 1), (410, [float("nan")], 1), (420, [float("inf")], 1), (None, [1.0], 1), (430, [1.0], None), (440, [], 2)]
    anchors = {k for k in range(0, 500, 10)}
    vectors = spark.createDataFrame(rows, KIND).repartition(3)
    found = negatives.hard_negatives(vectors, spark.createDataFrame([(a,) for a in anchors], "vec_id long"))
    assert sorted(map(tuple, found.collect())) == by_hand(rows, anchors)


def test_no_rows(spark):
    empty = spark.createDataFrame([], KIND)
    assert negatives.hard_negatives(empty, empty).collect() == []


def test_strassen_is_exact():
    random = np.random.default_rng(1)
    for shape in ((1, 1, 1), (33, 47, 65), (130, 64, 257), (5, 300, 40)):
        a, b = random.integers(-(1 << 25), 1 << 25, shape[:2]), random.integers(-(1 << 25), 1 << 25, shape[1:])
        assert (negatives.strassen(a, b) == a @ b).all()
