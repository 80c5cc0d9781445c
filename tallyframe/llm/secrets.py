"""Secret scans: known patterns, and Markov models that tell random strings from identifiers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tables import table, written

#: Patterns by kind, in the order in which spans with one start are listed.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
#: Least length of an assigned value.
VALUE_CHARS = 6
VALUED = PATTERNS["assign"].removesuffix("+)") + f"{{{VALUE_CHARS},}})"
#: Stands for characters that a known pattern covers; a token next to one is part of that secret.
COVER = "\x01"
TOKEN = r"(?<![A-Za-z0-9+/_=\x01-])[A-Za-z0-9+/_=-]{20,}+(?!\x01)"
#: Matches whose positions are added up at a time.
BLOCK = 128
#: Random strings that are made as samples, so that a table without known secrets has some too.
MADE_SAMPLES = 2_000
#: Words and identifiers of usual length. Those with digits may be short keys, so no model learns from them.
WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z+/_=-]{6,19}(?![A-Za-z0-9+/_=-])"
KINDS = [*PATTERNS, "random"]
#: Characters the models know; each other one counts as the last place.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SIZE = len(ALPHABET) + 1
#: Log-likelihood ratio per character pair above which a string counts as random.
RATIO = 0.5


def _matches(text: Column, pattern: str) -> Column:
    """A pattern's matches in order, each as ``whole`` with the text ``between`` it and the one before; one more for the rest."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.arrays_zip(F.split(text, pattern, -1).alias("between"), whole.alias("whole"))


def _places(text: Column, kind: str, pattern: str) -> Column:
    """Spans (kind, start, end, value) of a pattern's matches, in code points, leftmost and without overlap.

    The text between the matches and the matches themselves give the
    positions. They are added up in blocks, and then the blocks, so the work
    grows with the number of matches. Only texts with a match are divided.
    """
    no_spans = F.expr("cast(array() as array<struct<kind:int,start:int,end:int,value:string>>)")
    no_blocks = F.expr("cast(array() as array<array<struct<kind:int,start:int,end:int,value:string>>>)")

    def add(done: Column, pair: Column) -> Column:
        begin = done["end"] + F.length(pair["between"])
        end = begin + F.length(pair["whole"])
        span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), begin.alias("start"), end.alias("end"), pair["whole"].alias("value"))
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def join(done: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(s["kind"].alias("kind"), (s["start"] + done["end"]).alias("start"), (s["end"] + done["end"]).alias("end"), s["value"].alias("value")))
        return F.struct((done["end"] + block["end"]).alias("end"), F.concat(done["spans"], F.array(moved)).alias("spans"))

    nothing = lambda spans: F.struct(F.lit(0).alias("end"), spans.alias("spans"))
    pairs = F.filter(_matches(text, pattern), lambda p: p["whole"].isNotNull())
    blocks = F.transform(F.array(pairs), lambda p: F.transform(F.sequence(F.lit(0), F.size(p) - 1, F.lit(BLOCK)), lambda k: F.aggregate(F.slice(p, k + 1, F.lit(BLOCK)), nothing(no_spans), add)))[0]
    return F.when(text.rlike(pattern), F.aggregate(blocks, nothing(no_blocks), join, lambda done: F.flatten(done["spans"])))


def _covered(text: Column, pattern: str) -> Column:
    """The text with every match replaced by as many ``COVER`` characters."""
    hidden = F.transform(_matches(text, pattern), lambda p: F.concat(p["between"], F.when(p["whole"].isNull(), "").otherwise(F.repeat(F.lit(COVER), F.length(p["whole"])))))
    return F.when(text.rlike(pattern), F.array_join(hidden, "")).otherwise(text)


def _spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row the spans of all patterns, and of long tokens that no pattern touches."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    found = [_places(F.col("text"), kind, pattern).alias(kind) for kind, pattern in PATTERNS.items()]
    rows = rows.select("id", *found, F.col("text").alias("open"))
    for pattern in (VALUED, PATTERNS["access"], PATTERNS["hex"]):
        rows = rows.withColumn("open", _covered(F.col("open"), pattern))
    empty = F.expr("cast(array() as array<struct<kind:int,start:int,end:int,value:string>>)")
    long_enough = lambda s: F.length(F.regexp_extract(s["value"], PATTERNS["assign"], 1)) >= VALUE_CHARS
    base = F.concat(F.coalesce(F.filter("assign", long_enough), empty), F.coalesce("access", empty), F.coalesce("hex", empty))
    return rows.select("id", base.alias("base"), F.coalesce(_places(F.col("open"), "random", TOKEN), empty).alias("tokens"))


def _pairs(value: Column) -> Column:
    """The character pairs of a string as numbers."""
    code = lambda k: F.pmod(F.instr(F.lit(ALPHABET), F.substring(value, k, 1)) - 1, F.lit(SIZE))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(value) - 1, F.lit(1))), lambda k: code(k) * SIZE + code(k + 1))


def ordinary_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples (value, is_random) of all texts' words of usual length, assigned values left out.

    Each word counts once, so a line that many texts repeat doesn't outweigh
    the rest of the vocabulary.
    """
    text = F.regexp_replace(text_col, PATTERNS["assign"], " ")
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("value"))
    return words.distinct().select("value", F.lit(False).alias("is_random"))


def random_strings(spark: SparkSession, count: int = MADE_SAMPLES) -> DataFrame:
    """Samples (value, is_random) of random letters and digits."""
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    return spark.range(count).select(F.regexp_replace(F.base64(digest), "[+/=]", "").alias("value"), F.lit(True).alias("is_random"))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair: random strings against identifiers.

    ``samples`` has labelled strings (value, is_random). Both models count
    which character follows which, with one added to each count. Only the two
    tables of counts, of fixed size, reach the driver.
    """
    pairs = samples.select("is_random", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = {(r["is_random"], r["pair"]): r["n"] for r in pairs.groupBy("is_random", "pair").agg(F.count("*").alias("n")).collect()}
    ratios = [0.0] * (SIZE * SIZE)
    for first in range(SIZE):
        row = range(first * SIZE, (first + 1) * SIZE)
        total = {kind: sum(counts.get((kind, p), 0) for p in row) + SIZE for kind in (True, False)}
        for p in row:
            ratios[p] = math.log((counts.get((True, p), 0) + 1) / total[True]) - math.log((counts.get((False, p), 0) + 1) / total[False])
    return ratios


def scan_secrets(docs: DataFrame, samples: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in each text, one row per input row: the id, base and spans.

    ``base`` holds the spans of the known patterns, ``spans`` also those of
    long tokens that the models find more like random strings than like
    identifiers: arrays of (kind, start, end) in code points, end exclusive, by
    start and then by kind. The models learn from ``samples`` (value,
    is_random); without them, from the texts' own long tokens, labelled by
    whether a known pattern covers them, from their words of usual length and
    from random strings made for it.
    Null texts count as empty. Repeated rows are reported each.
    """
    rows = written(_spans(docs, id_col, text_col), "secret-spans")
    if samples is None:
        covered = F.transform("base", lambda s: F.struct(F.regexp_extract(s["value"], r"([A-Za-z0-9+/_=-]+)[^A-Za-z0-9+/_=-]*$", 1).alias("value"), F.lit(True).alias("is_random")))
        free = F.transform(F.filter("tokens", lambda s: ~s["value"].rlike("[0-9]")), lambda s: F.struct(s["value"].alias("value"), F.lit(False).alias("is_random")))
        samples = rows.select(F.explode(F.concat(covered, free)).alias("sample")).select("sample.*").unionByName(ordinary_words(docs, text_col)).unionByName(random_strings(docs.sparkSession))
    ratios = F.split(F.lit(",".join(map(str, train_ratios(samples)))), ",").cast("array<double>")
    score = lambda value: F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.element_at(ratios, (pair + 1).cast("int"))) / F.greatest(F.length(value) - 1, F.lit(1))
    more = F.filter("tokens", lambda s: score(s["value"]) > RATIO)
    plain = lambda spans: F.transform(spans, lambda s: F.struct(F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    in_order = lambda spans: F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"]))
    rows = rows.select("id", in_order(F.col("base")).alias("base"), in_order(F.concat("base", more)).alias("spans"))
    return rows.select(F.col("id").alias(id_col), plain("base").alias("base"), plain("spans").alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    found = scan_secrets(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
