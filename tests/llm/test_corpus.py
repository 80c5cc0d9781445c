"""Duplicates, leaks, mixing, shards, fingerprints and archives against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import components, decontamination, minhash, mixing, sharding, simhash, warc

WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge", "ha", "lo", "mi") for b in ("rn", "st", "lk", "mp", "x", "t", "nd", "sh")]


def texts(n, words=60, seed=1):
    pick = random.Random(seed)
    return [" ".join(pick.choice(WORDS) for _ in range(words)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(None, None, None), (1, None, "a"), (2, "", "a"), (3, "one", None), (3, "one", None), (4, "long " * 40_000, "b")]
    return spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, source string, size int, shard string")


def test_masks_cover_every_set_of_positions():
    masks = simhash.covering_masks(4)
    pick = random.Random(2)
    for _ in range(3000):
        bits = sum(1 << k for k in pick.sample(range(64), 4))
        assert any(m & bits == 0 for m in masks)


@pytest.mark.parametrize("block", [4096, 8])
def test_links_connect_what_pairs_connect(spark, block):
    pick = random.Random(3)
    centres = [pick.getrandbits(64) for _ in range(4)]
    prints = {c ^ sum(1 << k for k in pick.sample(range(64), pick.randrange(5))) for c in centres for _ in range(40)}
    values = np.array(sorted(prints), np.uint64)
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print long")
    roots = {r.node: r.root for r in components.components(simhash.near_links(rows, 4, block)).collect()}
    parent = list(range(len(values)))

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for k, v in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values ^ v) <= 4):
            parent[top(k)] = top(int(j))
    signed = values.view(np.int64).tolist()
    ours = {}
    for k, v in enumerate(signed):
        ours.setdefault(top(k), set()).add(roots.get(v, v))
    assert all(len(found) == 1 for found in ours.values()) and len({*map(min, ours.values())}) == len(ours)


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.root for r in components.components(links).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_duplicate_groups_of_odd_rows(spark, odd):
    got = sorted(((r.doc_id, r.fingerprint == "0" * 16, r.component_id) for r in simhash.near_duplicates(odd).collect()), key=str)
    assert got == sorted([(None, True, 1), (1, True, 1), (2, True, 1), (3, False, 3), (3, False, 3), (4, False, 4)], key=str)
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i] + [0] * len(text)
        for j, b in enumerate(text, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b))
    return min(row)


def test_fewest_edits_equal_the_full_table():
    pick = random.Random(4)
    for _ in range(300):
        item, text = ("".join(pick.choice("abc") for _ in range(pick.randrange(1, n))) for n in (12, 30))
        assert decontamination.fewest_edits(item, text) == plain_edits(item, text)


def test_edit_tables_filled_together_equal_single_ones():
    pick = random.Random(15)
    items = ["".join(pick.choice("abñ") for _ in range(n)) for n in (1, 5, 63, 64, 65, 128, 200)]
    text = "".join(pick.choice("abñx") for _ in range(400)) + items[-1] + items[3]
    rows = [(k % 7, *sorted(pick.sample(range(len(text) + 1), 2))) for k in range(200)]
    item, begin, end = np.array(rows).T
    got = decontamination.EditTables(items).fewest(item, np.frombuffer(text.encode("utf-32-le"), np.uint32), begin, end)
    assert got.tolist() == [decontamination.fewest_edits(items[k], text[a:b]) for k, a, b in rows]


def test_edited_leaks_are_found_and_clean_texts_left_alone(spark, odd):
    pick = random.Random(5)
    items, around = texts(20, 40, 6), texts(40, 200, 7)
    docs = []
    for k, text in enumerate(around):
        words = items[k % 20].split()
        for place in pick.sample(range(40), 3):
            words[place] = pick.choice(WORDS)
        docs.append((k, text if k >= 20 else f"{text}\n{'  '.join(words).upper()} {text}"))
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, " ")], "item_id long, text string")
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(k, k) for k in range(20)} and all(r.similarity >= 0.8 for r in got)
    assert decontamination.find_leaks(odd, bench).count() == 0
    assert decontamination.find_leaks(odd, bench.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, odd):
    pick = random.Random(8)
    rows = [(k, " ".join(["w"] * pick.randrange(1, 60)), pick.choice(["a", "a", "a", "b", "c", None])) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id")
    for r in got.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 0.01 * r.target and r.most <= 2
    assert sorted(r.taken for r in mixing.mix(odd).collect())[:3] == [0, 0, 0]
    assert mixing.mix(odd.limit(0)).count() == 0


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 20, "b": 280 * 2 / 3, None: 280 / 3})


def test_shards_fit_their_limit(spark, odd):
    docs = spark.createDataFrame([*enumerate(texts(500)), (900, "x" * 9000), (901, None)], "doc_id long, text string")
    got = sharding.assign_shards(docs, 5000).withColumn("bytes", F.coalesce(F.octet_length("text"), F.lit(0)))
    shards = got.groupBy("shard").agg(F.sum("bytes").alias("bytes"), F.max("shard_bytes").alias("told"), F.count("*").alias("n")).collect()
    assert all(s.bytes == s.told and (s.bytes <= 5000 or s.n == 1) for s in shards) and sum(s.n for s in shards) == 502
    assert sharding.assign_shards(odd, 100).count() == odd.count()
    assert sharding.assign_shards(odd.limit(0)).count() == 0


def test_likeness_is_close_to_the_true_one(spark):
    rows, true = [], []
    for k, (a, b) in enumerate(zip(texts(40, 400, 9), texts(40, 400, 10))):
        keep = 10 * k
        both = [a.split(), a.split()[:keep] + b.split()[keep:]]
        one, two = ({tuple(w[j : j + 5]) for j in range(396)} for w in both)
        rows.append((k, *map(" ".join, both)))
        true.append(len(one & two) / len(one | two))
    docs = spark.createDataFrame([*rows, (40, "", ""), (41, "", "one"), (42, "one", "two")], "id long, a string, b string")
    docs = minhash.fingerprint_documents(minhash.fingerprint_documents(docs, text_col="a", name="x"), text_col="b", name="y")
    got = [r[0] for r in docs.orderBy("id").select(minhash.likeness(F.col("x"), F.col("y"))).collect()]
    assert got[40:] == [1.0, 0.0, 0.0]
    assert np.abs(np.array(got[:40]) - true).mean() < 0.05


def test_archives_give_back_every_page(spark, scratch):
    # made-up pages; some payloads contain what looks like a record
    trap = warc.MAGIC + "WARC-Type: response\r\nContent-Length: 5" + warc.BLANK + "hello" + warc.BLANK
    html = {1: "<p>é</p>", 2: None, 3: "a" * 2000, 4: "a" * 2000, 5: f"x{trap}y{trap}", 6: trap + "z" * 1500, 7: "b" * 999, 8: "b" * 999, 9: trap + "z" * 1500}
    pages = spark.createDataFrame([(k, f"http://x/{k}\r\n", v, "c") for k, v in html.items()], "page_id long, url string, html string, digest string")
    path = scratch("warc-test")
    warc.write_pages(pages.coalesce(2), path)
    got = {r.page_id: r for r in warc.read_pages(spark, path).collect()}
    assert set(got) == set(html)
    for k, v in html.items():
        payload = (v or "").encode()
        again = {3: 4, 6: 9}.get(k)
        assert (got[k].payload_bytes, got[k].payload_digest, got[k].refers_to) == (len(payload), hashlib.sha1(payload).hexdigest(), again)
        assert got[k].payload is None if again else bytes(got[k].payload) == payload
    empty = scratch("warc-empty")
    warc.write_pages(pages.limit(0), empty)
    assert warc.read_pages(spark, empty).count() == 0


def test_archives_of_both_versions_are_divided(spark, scratch):
    # made-up records; one payload names the format
    blocks = [b"first", b"about WARC/1.0 and WARC/1.1\r\nfiles", b"", b"last"]
    for version in ("1.0", "1.1"):
        records = [f"WARC/{version}\r\nWARC-Type: resource\r\nContent-Length: {len(b)}\r\n\r\n".encode() + b + b"\r\n\r\n" for b in blocks]
        path = scratch(f"warc-{version}")
        spark.createDataFrame([(b"".join(records).decode(),)], "value string").write.option("lineSep", "\n").text(path)
        got = warc.read_records(spark, path).collect()
        assert sorted(bytes(r.block) for r in got) == sorted(blocks)
        assert all(r.head.startswith("WARC-Type: resource\r\n") for r in got)


def test_leaks_with_edits_spread_over_the_passage_are_found(spark):
    # made-up misspellings: 19 of 100 letters replaced
    pick = random.Random(11)
    items, docs = texts(60, 20, 12), []
    for k, (item, around) in enumerate(zip(items, texts(60, 50, 13))):
        letters = list(item)
        for place in pick.sample(range(len(item)), int(0.19 * len(item))):
            letters[place] = pick.choice("qvyz")
        docs.append((k, f"{around} {''.join(letters)} {around}"))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert len({r.doc_id for r in got if r.doc_id == r.item_id}) >= 59


def test_an_item_at_the_very_end_of_a_text_is_found(spark):
    item = texts(1, 20, 16)[0]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = decontamination.find_leaks(spark.createDataFrame([(1, item), (2, f"x {item}")], "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.edits) for r in got) == [(1, 0), (2, 0)]


def test_short_items_and_items_in_text_without_blanks_are_found(spark):
    pick = random.Random(14)
    signs = lambda n: "".join(chr(pick.randrange(0x4E00, 0x9000)) for _ in range(n))
    items = ["pi is 3.1", "what is a quark", "who wrote it", signs(5), signs(60), "".join(chr(pick.randrange(0xE01, 0xE2F)) for _ in range(50))]
    docs = [(k, f"{signs(40)}{item}{signs(40)}" if k > 2 else f"so {item}, they said") for k, item in enumerate(items)]
    docs.append((1, "so what is a qwark, they said"))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got) == [(0, 0, 0), (1, 1, 0), (1, 1, 1), *((k, k, 0) for k in range(2, 6))]


def test_repeated_rows_are_dealt_to_shards_that_fit(spark):
    rows = [(1, "x" * 100)] * 50 + [(2, "y" * 600)] * 2 + [(k, "z" * 90) for k in range(3, 30)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 500)
    sums = got.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("real"), F.max("shard_bytes").alias("told"), F.count("*").alias("n")).collect()
    assert all(r.real == r.told and (r.told <= 500 or r.n == 1) for r in sums) and sum(r.n for r in sums) == len(rows)


def test_texts_without_blanks_are_compared_by_characters(spark):
    pick = random.Random(15)
    text = "".join(chr(pick.randrange(0x4E00, 0x9000)) for _ in range(800))
    docs = spark.createDataFrame([(text, text[:760] + text[:40])], "a string, b string")
    docs = minhash.fingerprint_documents(minhash.fingerprint_documents(docs, text_col="a", name="x"), text_col="b", name="y")
    assert docs.select(minhash.likeness(F.col("x"), F.col("y"))).first()[0] == pytest.approx(0.9, abs=0.1)
