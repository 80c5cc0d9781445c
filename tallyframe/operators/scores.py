"""Score analytics: unpivot, bands, averages, extremes, distributions, reviews.

Inputs are the typed tables of :mod:`tallyframe.sources.score_lines`:
``score_scan`` rows (one per data line, scores by position) or
``score_header_scan`` rows (one per data line and course, courses named by
the headers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.classify import score_band
from tallyframe.schemas import DEFAULT_COURSES, TOTAL_BAND


def unpivot_scores(scores: DataFrame, courses=DEFAULT_COURSES) -> DataFrame:
    """Two rows per data line: (course, score) for math and english by position."""
    first, second = courses
    ids = [c for c in scores.columns if c not in ("math", "english")]
    return scores.select(
        *ids,
        F.inline(
            F.array(
                F.struct(F.lit(first).alias("course"), F.col("math").alias("score")),
                F.struct(F.lit(second).alias("course"), F.col("english").alias("score")),
            )
        ),
    )


def with_score_band(scores_long: DataFrame, contiguous: bool = False) -> DataFrame:
    """Add ``band`` to every (course, score) row (rules of :func:`score_band`)."""
    return scores_long.withColumn("band", score_band(F.col("score"), contiguous))


def student_average(scores: DataFrame) -> DataFrame:
    """Per (num, name), the mean of the two scores on the pair's last data line.

    "Last" orders lines by file_name then line_no in byte order. ``max_by``
    merges map-side, so a student listed in every sheet costs one partial row
    per task.
    """
    last = F.max_by(F.struct("math", "english"), F.struct("file_name", "line_no"))
    return (
        scores.groupBy("num", "name")
        .agg(last.alias("last"))
        .select("num", "name", ((F.col("last.math") + F.col("last.english")) / 2).alias("avg_score"))
    )


def course_average(scores_long: DataFrame) -> DataFrame:
    """Mean score per course. Columns: course, avg_score."""
    return scores_long.groupBy("course").agg(F.avg("score").alias("avg_score"))


def course_max(scores_long: DataFrame, floor: float | None = 0) -> DataFrame:
    """Highest score per course, never below ``floor`` (None: the plain maximum)."""
    top = F.max("score")
    if floor is not None:
        top = F.greatest(top, F.lit(float(floor)))
    return scores_long.groupBy("course").agg(top.alias("max_score"))


def course_min(scores_long: DataFrame, cap: float | None = 100) -> DataFrame:
    """Lowest score per course, never above ``cap`` (None: the plain minimum)."""
    low = F.min("score")
    if cap is not None:
        low = F.least(low, F.lit(float(cap)))
    return scores_long.groupBy("course").agg(low.alias("min_score"))


def score_distribution(scores_long: DataFrame, contiguous: bool = False) -> DataFrame:
    """Scores per course and band plus one total row per course.

    Columns: course, band, students; the total rows carry band 总人数. Empty
    bands give no row and there is no grand total. Both grouping levels come
    from one scan and one shuffle (grouping sets).
    """
    banded = with_score_band(scores_long, contiguous)
    return (
        banded.groupingSets([["course", "band"], ["course"]], "course", "band")
        .agg(F.count(F.lit(1)).alias("students"), F.grouping("band").alias("is_total"))
        .select(
            "course",
            F.when(F.col("is_total") == 1, F.lit(TOTAL_BAND)).otherwise(F.col("band")).alias("band"),
            "students",
        )
    )


def course_score_range(scores_long: DataFrame) -> DataFrame:
    """Per course: number of scores, mean, plain highest and lowest score."""
    return scores_long.groupBy("course").agg(
        F.count(F.lit(1)).alias("scores"),
        F.avg("score").alias("avg_score"),
        F.max("score").alias("max_score"),
        F.min("score").alias("min_score"),
    )


def class_course_average(scores_long: DataFrame) -> DataFrame:
    """Per score sheet (file) and course: number of scores and mean score."""
    return scores_long.groupBy("file_name", "course").agg(
        F.count(F.lit(1)).alias("scores"), F.avg("score").alias("avg_score")
    )


def class_score_distribution(scores_long: DataFrame, contiguous: bool = False) -> DataFrame:
    """Per score sheet, course and band: number of scores (no total rows)."""
    return (
        with_score_band(scores_long, contiguous)
        .groupBy("file_name", "course", "band")
        .agg(F.count(F.lit(1)).alias("students"))
    )


def student_identity_conflicts(scores: DataFrame) -> DataFrame:
    """Student numbers seen with two or more names, for data-quality review.

    Columns: num, names (distinct, ascending by bytes), lines, files.
    Distinct pairs are reduced map-side first, so a number shared by many
    classes ships only its distinct names and files.
    """
    by_name = scores.groupBy("num", "name").agg(F.count(F.lit(1)).alias("n"))
    names = by_name.groupBy("num").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.sort_array(F.collect_list("name")).alias("names"),
        F.sum("n").alias("lines"),
    )
    files = (
        scores.select("num", "file_name")
        .distinct()
        .groupBy("num")
        .agg(F.count(F.lit(1)).alias("files"))
    )
    return (
        names.where(F.col("n_names") >= 2)
        .join(files, "num")
        .select("num", "names", "lines", "files")
    )


def duplicate_student_lines(scores: DataFrame) -> DataFrame:
    """Students on two or more data lines of one sheet, and whether scores differ."""
    pair = F.struct("math", "english")
    return (
        scores.groupBy("file_name", "num", "name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            (F.min(pair) != F.max(pair)).alias("conflicting"),
            F.max("line_no").alias("last_line_no"),
        )
        .where(F.col("lines") >= 2)
    )


def course_pair_score_fit(sheet_lines: DataFrame) -> DataFrame:
    """Least-squares line predicting the second course's score from the first's.

    Input: :func:`score_sheet_lines` rows. Per (course_x, course_y) pair with
    at least two lines and non-constant first scores: n, slope, intercept and
    r2 (null when the second score is constant). The regression aggregates
    merge partial moments, so they are stable and need one shuffle.
    """
    x, y = F.col("score1"), F.col("score2")
    return (
        sheet_lines.groupBy(F.col("course1").alias("course_x"), F.col("course2").alias("course_y"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            (F.min(x) < F.max(x)).alias("x_varies"),
            (F.min(y) < F.max(y)).alias("y_varies"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
            F.regr_r2(y, x).alias("r2_fit"),
        )
        .where((F.col("n") >= 2) & F.col("x_varies"))
        .select(
            "course_x",
            "course_y",
            "n",
            "slope",
            "intercept",
            F.when(F.col("y_varies"), F.col("r2_fit")).alias("r2"),
        )
    )


def with_exam(rows: DataFrame) -> DataFrame:
    """Rows of files named ``scores/<year>/exam<k>/class_<id>.txt`` with year, class and exam; others are left out."""
    number = "(0|[1-9][0-9]*)"
    sheet = rf"\Ascores/{number}/exam{number}/class_([^/]+)\.txt\z"
    part = lambda k: F.regexp_extract("file_name", sheet, k)
    named = {"year": part(1).try_cast("int"), "class": part(3), "exam": part(2).try_cast("int")}
    return rows.where(F.col("file_name").rlike(sheet)).withColumns(named).where("year IS NOT NULL AND exam IS NOT NULL")


def class_rankings(scores: DataFrame) -> DataFrame:
    """Rank of every student in each exam of a class, with the rank in the exam before.

    Takes data lines of files named ``scores/<year>/exam<k>/class_<id>.txt``
    and leaves others out. A student's last line in a file counts; equal
    averages share a rank. The exam before is the latest earlier one of the
    same year and class that lists the student. Columns: year, class, exam,
    num, name, avg_score, rank, students, previous_rank.
    """
    exam = ["year", "class", "exam"]
    last = with_exam(
        scores.groupBy("file_name", "num", "name").agg(F.max_by(F.struct("math", "english"), "line_no").alias("last"))
    ).select(*exam, "num", "name", ((F.col("last.math") + F.col("last.english")) / 2).alias("avg_score"))
    of_student = Window.partitionBy("year", "class", "num", "name").orderBy("exam")
    return (
        last.withColumn("rank", F.rank().over(Window.partitionBy(*exam).orderBy(F.desc("avg_score"))).cast("long"))
        .withColumn("students", F.count("*").over(Window.partitionBy(*exam)))
        .withColumn("previous_rank", F.lag("rank").over(of_student))
    )


def missed_exams(classified: DataFrame) -> DataFrame:
    """Students of a class without a result in one of its exams, and why.

    Takes the lines of :func:`tallyframe.sources.score_lines.classify_score_lines`.
    The students of a year and class are those with a data line in any of its
    exams; its exams are all its files, also those without a data line.
    ``reason`` is ``unusable_line`` where another line of the sheet begins with
    the student's number, else ``not_listed``. Columns: year, class, exam, num,
    name, reason.
    """
    tokens = F.col("tokens")
    first = F.when(F.get(tokens, 0) == "", F.get(tokens, 1)).otherwise(F.get(tokens, 0))
    of_class, of_exam = ["year", "class"], ["year", "class", "exam"]
    sheets = with_exam(classified)
    is_data = F.col("kind") == "data"
    results = sheets.where(is_data).select(*of_exam, F.get(tokens, 0).alias("num"), F.get(tokens, 1).alias("name")).distinct()
    unusable = sheets.where(~is_data).select(*of_exam, first.alias("num")).distinct().withColumn("reason", F.lit("unusable_line"))
    students = results.select(*of_class, "num", "name").distinct()
    return (
        students.join(sheets.select(*of_exam).distinct(), of_class)
        .join(results, [*of_exam, "num", "name"], "left_anti")
        .join(unusable, [*of_exam, "num"], "left")
        .select(*of_exam, "num", "name", F.coalesce("reason", F.lit("not_listed")).alias("reason"))
    )
