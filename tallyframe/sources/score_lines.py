"""Parse score-sheet lines: ``num name score1 score2`` with optional headers.

After trailing white space is removed, a line is malformed when it is empty,
begins with white space, has under four tokens, or has exactly one numeric
score token. A line whose two score tokens are both non-numeric is a header
naming the two courses of the lines below it; every other line is a data
line. Tokens after the fourth are ignored.

Course names carry forward within a file from the latest header above a data
line (``math`` and ``english`` when there is none). Rather than a window over
whole files, which would put a large file on one task, lines are cut into
fixed-size blocks of line numbers: a window over (file_name, block) finds the
latest header within the block, and a window over the per-block summaries of
a file (one row per block) carries the last header of earlier blocks
forward. Every window partition is bounded by the block size or the number
of blocks, however large a file or however many headers it has, and the
carry joins back on the (file_name, block) partitioning the lines already
have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import is_score_number, rtrim_ws, split_ws, starts_with_ws
from tallyframe.schemas import DEFAULT_COURSES
from tallyframe.sources.lines import distinct_lines, materialize

# Lines per block of the header range join.
BLOCK_LINES = 1 << 16


def classify_score_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``text``, ``tokens``, ``kind`` and ``reason``.

    ``kind`` is header, data or malformed; ``reason`` is the first of empty,
    leading_blank, too_few_tokens and one_score for a malformed line.
    """
    base = materialize(distinct_lines(lines), "text", rtrim_ws(F.col("line")))
    base = materialize(base, "tokens", split_ws(F.col("text")))
    text, tokens = F.col("text"), F.col("tokens")
    n3 = is_score_number(F.get(tokens, 2))
    n4 = is_score_number(F.get(tokens, 3))
    reason = (
        F.when(text == "", "empty")
        .when(starts_with_ws(text), "leading_blank")
        .when(F.size(tokens) < 4, "too_few_tokens")
        .when(n3 != n4, "one_score")
    )
    kind = F.when(reason.isNotNull(), "malformed").when(n3, "data").otherwise("header")
    return base.withColumn("reason", reason).withColumn("kind", kind)


def _data_lines(classified: DataFrame) -> DataFrame:
    tokens = F.col("tokens")
    return classified.where(F.col("kind") == "data").select(
        "file_name",
        "line_no",
        F.get(tokens, 0).alias("num"),
        F.get(tokens, 1).alias("name"),
        F.get(tokens, 2).try_cast("double").alias("math"),
        F.get(tokens, 3).try_cast("double").alias("english"),
    )


def score_scan(lines: DataFrame) -> DataFrame:
    """One typed row per data line: file_name, line_no, num, name, math, english.

    Scores are taken by position (token 3 is math, token 4 english) whatever
    a header says; negative, fractional and above-100 scores are kept.
    """
    return _data_lines(classify_score_lines(lines))


def score_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed lines with their original text and the rejection reason."""
    return (
        classify_score_lines(lines)
        .where(F.col("kind") == "malformed")
        .select("file_name", "line_no", "line", "reason")
    )


def score_sheet_lines(
    lines: DataFrame, block_lines: int = BLOCK_LINES, default_courses: tuple[str, str] = DEFAULT_COURSES
) -> DataFrame:
    """Data lines with the course pair named by the governing header.

    Columns: file_name, line_no, num, name, course1, score1, course2, score2.
    Lines above a file's first header take ``default_courses``.
    """
    classified = classify_score_lines(lines)
    tokens = F.col("tokens")
    size = F.lit(block_lines).cast("long")
    is_header = F.col("kind") == "header"
    rows = classified.where(F.col("kind").isin("data", "header")).select(
        "file_name",
        "line_no",
        F.floor(F.col("line_no") / size).alias("block"),
        F.when(is_header, F.struct(F.get(tokens, 2).alias("c1"), F.get(tokens, 3).alias("c2"))).alias("header"),
        F.when(~is_header, F.struct(
            F.get(tokens, 0).alias("num"),
            F.get(tokens, 1).alias("name"),
            F.get(tokens, 2).try_cast("double").alias("math"),
            F.get(tokens, 3).try_cast("double").alias("english"),
        )).alias("data"),
    )
    # Within a block: the latest header at or above each line.
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = rows.withColumn("block_header", F.last("header", ignorenulls=True).over(in_block))

    # Across blocks: the last header of the nearest earlier block that has one.
    block_last = (
        rows.where(F.col("header").isNotNull())
        .groupBy("file_name", "block")
        .agg(F.max_by("header", "line_no").alias("last_header"))
    )
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        rows.where(F.col("data").isNotNull())
        .select("file_name", "block")
        .distinct()
        .join(block_last, ["file_name", "block"], "full")
        .withColumn("carried", F.last("last_header", ignorenulls=True).over(earlier))
        .select("file_name", "block", "carried")
    )
    first, second = default_courses
    governing = F.coalesce(F.col("block_header"), F.col("carried"))
    return (
        rows.where(F.col("data").isNotNull())
        .join(carry, ["file_name", "block"], "left")
        .select(
            "file_name",
            "line_no",
            F.col("data.num").alias("num"),
            F.col("data.name").alias("name"),
            F.coalesce(governing["c1"], F.lit(first)).alias("course1"),
            F.col("data.math").alias("score1"),
            F.coalesce(governing["c2"], F.lit(second)).alias("course2"),
            F.col("data.english").alias("score2"),
        )
    )


def score_header_scan(
    lines: DataFrame, block_lines: int = BLOCK_LINES, default_courses: tuple[str, str] = DEFAULT_COURSES
) -> DataFrame:
    """One row per data line and course slot, courses named by the headers.

    Columns: file_name, line_no, slot, num, name, course, score. Slot 1
    carries the first course and token 3's score, slot 2 the second course
    and token 4's score. Course names are kept exactly (Math is not math).
    """
    sheet = score_sheet_lines(lines, block_lines, default_courses)
    slots = F.array(
        F.struct(F.lit(1).alias("slot"), F.col("course1").alias("course"), F.col("score1").alias("score")),
        F.struct(F.lit(2).alias("slot"), F.col("course2").alias("course"), F.col("score2").alias("score")),
    )
    return sheet.select("file_name", "line_no", "num", "name", F.inline(slots)).select(
        "file_name", "line_no", "slot", "num", "name", "course", "score"
    )
