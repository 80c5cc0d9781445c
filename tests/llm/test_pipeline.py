"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_and_drop_what_they_should(spark, scratch):
    pick = random.Random(1)
    words = {"en": ["thing", "other", "would", "there", "about", "which"], "de": ["nicht", "schon", "werden", "haben", "durch", "zwischen"]}
    text = lambda lang, n=80: " ".join(pick.choice(words[lang]) + str(pick.randrange(50)) for _ in range(n))
    rows = [(k, text(lang), lang, f"s{k % 3}", 0) for k, lang in enumerate(["en", "de"] * 40)]
    leak = text("en", 40)
    rows += [(100, rows[0][1], "en", "s0", 0), (101, "12 34", None, "s1", 0), (102, None, None, None, 0), (103, f"{text('en')} {leak} {text('en')}", "en", "s2", 0)]
    tables = scratch("pipeline-tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns[:5] == columns
    clean = set(range(80))
    assert kept[:3] == [clean | {100, 103}, clean | {103}, clean]
    assert kept[3] == kept[4] and kept[3] <= clean
    assert set(docs.columns) == {*columns, "shard", "shard_bytes"}


def test_one_row_of_a_group_stays_with_null_and_repeated_ids(spark):
    texts = {k: " ".join(f"{k}{n}" for n in range(60)) for k in "abcd"}
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "c"), (7, "d"), (5, "d"), (None, "d")]
    docs = spark.createDataFrame([(i, texts[k], k) for i, k in rows], "doc_id long, text string, source string")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.source, r.doc_id) for r in got.collect()) == [("a", 1), ("b", None), ("c", 1), ("d", 5)]


def test_null_and_repeated_ids_are_mixed_like_others(spark):
    rows = [(None, "one two", "a", 9)] * 3 + [(1, "three four", "a", 9)] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    got = corpus_pipeline.mix_sources(spark, docs, "")
    counts = {r.doc_id: r["count"] for r in got.groupBy("doc_id").count().collect()}
    assert got.columns == docs.columns
    assert 3 <= counts[None] <= 6 and 4 <= counts[1] <= 8 and sum(counts.values()) <= 10.5


def test_rows_are_dropped_one_by_one_where_ids_are_null_or_shared(spark, scratch):
    pick = random.Random(8)
    text = lambda n: " ".join(pick.choice(["river", "mountain", "valley", "forest", "meadow", "harbour"]) + "aeiou"[pick.randrange(5)] for _ in range(n))
    leak, tables = text(30), scratch("leak-tables")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    rows = [(None, f"{text(20)} {leak}", "leak"), (3, leak, "leak"), (3, text(50), "clean"), (None, text(50), "clean"), (4, None, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.drop_benchmark_leaks(spark, docs, tables)
    assert sorted((r.doc_id or 0, r.source) for r in got.collect()) == [(0, "clean"), (3, "clean"), (4, "clean")]

    known = [(k, text(60), "en") for k in range(30)]
    docs = spark.createDataFrame([*known, (1, "12 34", None), (None, text(60), None), (None, "?", None)], "doc_id long, text string, lang string")
    got = corpus_pipeline.keep_known_languages(spark, docs, tables)
    assert got.count() == 31 and got.where("doc_id = 1").count() == 1 and got.where("doc_id IS NULL").count() == 1


def test_rare_languages_are_learned_from_all_their_rows(spark):
    from tallyframe.llm.tables import sample_of_each

    rows = spark.range(5000).selectExpr("id AS doc_id", "IF(id < 7, 'rare', 'common') AS lang")
    sizes = {r.lang: r["count"] for r in sample_of_each(rows, "lang", "doc_id", 100).groupBy("lang").count().collect()}
    assert sizes["rare"] == 7 and 60 < sizes["common"] < 150
