"""The conversation trie against a brute-force reading of the same rules."""

from __future__ import annotations

import hashlib
import random

import pytest

from tallyframe.llm import prefixes

KIND = "conv_id long, turn long, role string, text string"


def by_hand(rows: list[tuple], ids: set[int]) -> list[tuple]:
    said: dict[int, list] = {c: [] for c in ids}
    for conv, turn, role, text in rows:
        said.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    ways = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in said.items()}
    nodes = {way[:d] for way in ways.values() for d in range(len(way) + 1)}
    members = {n: sorted(c for c, way in ways.items() if way[: len(n)] == n) for n in nodes}
    children = {n: [m for m in nodes if len(m) == len(n) + 1 and m[: len(n)] == n] for n in nodes}
    words = lambda n: len(n[-1][1].encode().split()) if n else 0
    result = []
    for n in nodes:
        under = [m for m in nodes if m[: len(n)] == n]
        ends = ",".join(str(c) for c in members[n] if len(ways[c]) == len(n))
        result.append((
            members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]),
            sum(not children[m] for m in under), sum((len(members[m]) - 1) * words(m) for m in under), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(result, key=repr)


@pytest.mark.parametrize("most", [6, 100, 1 << 16])
def test_same_nodes_as_by_hand(spark, most):
    pick = random.Random(3)
    # made-up turns
    rows = [(c, t, pick.choice(["user", "system"]), pick.choice(["hello", "a b  c", "x\ty"])) for c in range(40) for t in range(pick.randint(1, 7))]
    rows += [(50, None, None, None), (50, None, "user", "late"), (50, 3, "user", None), (51, 1, "user", "hello"), (51, 1, "user", "hello")]
    rows += [(100 + c, t, "user", f"same {t}") for c in range(30) for t in range(5)] + [(200, t, "user", f"same {t}") for t in range(60)]
    ids = {c for c, *_ in rows} | {300, 301}
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's")], KIND).repartition(3)
    found = prefixes.conversation_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"), most).drop("node", "parent")
    assert sorted(map(tuple, found.collect()), key=repr) == by_hand(rows, ids)


def test_empty_table(spark):
    assert prefixes.conversation_trie(spark.createDataFrame([], KIND)).collect() == []


def test_centroids_sum_long_and_wide_trees():
    pick = random.Random(1)
    for parent in ([-1, *range(3000)], [-1] + [0] * 3000, [-1] + [pick.randrange(max(0, k - 9), k) for k in range(1, 3000)]):
        values = [pick.randint(0, 9) for _ in parent]
        sums, size = values[:], [1] * len(parent)
        for node in range(len(parent) - 1, 0, -1):
            sums[parent[node]] += sums[node]
            size[parent[node]] += size[node]
        assert prefixes.decomposed(parent, size, [values]) == [sums]
