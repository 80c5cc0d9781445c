"""Jobs over landed score-sheet lines (``score_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import approx, scores
from tallyframe.plans.sql_parts import SCORE_CTES, score_band
from tallyframe.schemas import TOTAL_BAND
from tallyframe.sources import score_lines as sheets
from tallyframe.sources.tables import load_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed score-sheet lines (``score_lines``)."""
    return load_table(spark, tables_dir, "score_lines")


def score_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per data line (num, name, math, english by position)."""
    return sheets.score_scan(lines(spark, tables_dir))


def score_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score-sheet lines that are neither header nor data, with the reason."""
    return sheets.score_quarantine(lines(spark, tables_dir))


def score_header_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per data line and course slot, courses named by the latest header of the file."""
    return sheets.score_header_scan(lines(spark, tables_dir))


def score_unpivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per data line: math and english scores by position."""
    return scores.unpivot_scores(score_scan_job(spark, tables_dir))


def score_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score by position with its band (closed integer bands)."""
    return scores.with_score_band(score_unpivot_job(spark, tables_dir))


def student_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (num, name): mean of the two scores on the student's last data line."""
    return scores.student_average(score_scan_job(spark, tables_dir))


def course_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per course named by the headers."""
    return scores.course_average(score_header_scan_job(spark, tables_dir))


def course_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest score per course by position, never below 0."""
    return scores.course_max(score_unpivot_job(spark, tables_dir))


def course_min_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest score per course by position, never above 100."""
    return scores.course_min(score_unpivot_job(spark, tables_dir))


def score_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores per course and band plus a total per course (closed integer bands)."""
    return scores.score_distribution(score_unpivot_job(spark, tables_dir))


def score_distribution_contiguous_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores per course and band with gap-free band edges, plus totals."""
    return scores.score_distribution(score_unpivot_job(spark, tables_dir), contiguous=True)


def course_score_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per header-named course: number of scores, mean, plain maximum and minimum."""
    return scores.course_score_range(score_header_scan_job(spark, tables_dir))


def class_course_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per score sheet and header-named course: number of scores and mean."""
    return scores.class_course_average(score_header_scan_job(spark, tables_dir))


def class_score_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per score sheet, header-named course and band: number of scores."""
    return scores.class_score_distribution(score_header_scan_job(spark, tables_dir))


def student_identity_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student numbers seen with two or more names, with the names, lines and files."""
    return scores.student_identity_conflicts(score_scan_job(spark, tables_dir))


def duplicate_student_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students on two or more data lines of one sheet, and whether their scores differ."""
    return scores.duplicate_student_lines(score_scan_job(spark, tables_dir))


def course_pair_score_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of the second course's score on the first's, per course pair."""
    return scores.course_pair_score_fit(sheets.score_sheet_lines(lines(spark, tables_dir)))


def missed_exams_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students of each class without a result in an exam, and whether the sheet has an unusable line of theirs."""
    return scores.missed_exams(sheets.classify_score_lines(lines(spark, tables_dir)))


def approx_course_quartiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per header-named course: exact count and approximate quartiles."""
    return approx.approx_course_quartiles(score_header_scan_job(spark, tables_dir))


def class_rankings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every student in each exam of a class, and the rank in the exam before."""
    return scores.class_rankings(score_scan_job(spark, tables_dir))


# Reference SQL (DuckDB, tables as views) stating what each job returns ---------

SCORE_SCAN_SQL = f"WITH {SCORE_CTES} SELECT * FROM score_scan"

SCORE_QUARANTINE_SQL = f"""
WITH {SCORE_CTES} SELECT file_name, line_no, line, reason FROM sl_cls WHERE kind = 'malformed'"""

SCORE_HEADER_SCAN_SQL = f"WITH {SCORE_CTES} SELECT * FROM score_header_scan"

SCORE_UNPIVOT_SQL = f"WITH {SCORE_CTES} SELECT * FROM score_unpivot"

SCORE_BANDS_SQL = f"""
WITH {SCORE_CTES} SELECT *, {score_band('score')} AS band FROM score_unpivot"""

STUDENT_AVERAGE_SQL = f"""
WITH {SCORE_CTES}
SELECT num, name, (math + english) / 2 AS avg_score FROM (
  SELECT *, row_number() OVER (PARTITION BY num, name ORDER BY file_name DESC, line_no DESC) AS rn
  FROM score_scan) WHERE rn = 1"""

COURSE_AVERAGE_SQL = f"""
WITH {SCORE_CTES} SELECT course, avg(score) AS avg_score FROM score_header_scan GROUP BY course"""

COURSE_MAX_SQL = f"""
WITH {SCORE_CTES} SELECT course, greatest(max(score), 0.0) AS max_score FROM score_unpivot GROUP BY course"""

COURSE_MIN_SQL = f"""
WITH {SCORE_CTES} SELECT course, least(min(score), 100.0) AS min_score FROM score_unpivot GROUP BY course"""


def _distribution_sql(contiguous: bool) -> str:
    return f"""
WITH {SCORE_CTES}, banded AS (SELECT course, {score_band('score', contiguous)} AS band FROM score_unpivot)
SELECT course, band, count(*) AS students FROM banded GROUP BY course, band
UNION ALL
SELECT course, '{TOTAL_BAND}' AS band, count(*) AS students FROM banded GROUP BY course"""


SCORE_DISTRIBUTION_SQL = _distribution_sql(False)
SCORE_DISTRIBUTION_CONTIGUOUS_SQL = _distribution_sql(True)

COURSE_SCORE_RANGE_SQL = f"""
WITH {SCORE_CTES}
SELECT course, count(*) AS scores, avg(score) AS avg_score, max(score) AS max_score, min(score) AS min_score
FROM score_header_scan GROUP BY course"""

CLASS_COURSE_AVERAGE_SQL = f"""
WITH {SCORE_CTES}
SELECT file_name, course, count(*) AS scores, avg(score) AS avg_score
FROM score_header_scan GROUP BY file_name, course"""

CLASS_SCORE_DISTRIBUTION_SQL = f"""
WITH {SCORE_CTES}
SELECT file_name, course, {score_band('score')} AS band, count(*) AS students
FROM score_header_scan GROUP BY 1, 2, 3"""

STUDENT_IDENTITY_CONFLICTS_SQL = f"""
WITH {SCORE_CTES}
SELECT num, list_sort(list_distinct(list(name))) AS names, count(*) AS lines, count(DISTINCT file_name) AS files
FROM score_scan GROUP BY num HAVING count(DISTINCT name) >= 2"""

DUPLICATE_STUDENT_LINES_SQL = f"""
WITH {SCORE_CTES}
SELECT file_name, num, name, count(*) AS lines,
       count(DISTINCT (math, english)) > 1 AS conflicting, max(line_no) AS last_line_no
FROM score_scan GROUP BY file_name, num, name HAVING count(*) >= 2"""

COURSE_PAIR_SCORE_FIT_SQL = f"""
WITH {SCORE_CTES}
SELECT course1 AS course_x, course2 AS course_y, count(*) AS n,
       regr_slope(score2, score1) AS slope, regr_intercept(score2, score1) AS intercept,
       CASE WHEN min(score2) < max(score2) THEN regr_r2(score2, score1) END AS r2
FROM score_sheet GROUP BY course1, course2
HAVING count(*) >= 2 AND min(score1) < max(score1)"""

CLASS_RANKINGS_SQL = f"""
WITH {SCORE_CTES},
last_lines AS (
  SELECT *, string_split(file_name, '/') AS parts FROM score_scan
  WHERE regexp_full_match(file_name, 'scores/(0|[1-9][0-9]*)/exam(0|[1-9][0-9]*)/class_[^/]+\\.txt')
  QUALIFY row_number() OVER (PARTITION BY file_name, num, name ORDER BY line_no DESC) = 1),
averages AS (
  SELECT CAST(parts[2] AS INTEGER) AS year, parts[4][7:-5] AS class, CAST(parts[3][5:] AS INTEGER) AS exam,
    num, name, (math + english) / 2 AS avg_score FROM last_lines),
ranked AS (
  SELECT *, 1 + (SELECT count(*) FROM averages b WHERE (b.year, b.class, b.exam) = (a.year, a.class, a.exam)
    AND b.avg_score > a.avg_score) AS rank, count(*) OVER (PARTITION BY year, class, exam) AS students FROM averages a)
SELECT *, lag(rank) OVER (PARTITION BY year, class, num, name ORDER BY exam) AS previous_rank FROM ranked"""

MISSED_EXAMS_SQL = rf"""
WITH {SCORE_CTES},
sheets AS (
  SELECT CAST(string_split(file_name, '/')[2] AS INTEGER) AS year, string_split(file_name, '/')[4][7:-5] AS class,
    CAST(string_split(file_name, '/')[3][5:] AS INTEGER) AS exam, kind, text, tokens FROM sl_cls
  WHERE regexp_full_match(file_name, 'scores/(0|[1-9][0-9]*)/exam(0|[1-9][0-9]*)/class_[^/]+\.txt')),
results AS (SELECT DISTINCT year, class, exam, tokens[1] AS num, tokens[2] AS name FROM sheets WHERE kind = 'data')
SELECT e.*, s.num, s.name, CASE WHEN EXISTS (
    FROM sheets u WHERE u.kind <> 'data' AND (u.year, u.class, u.exam) = (e.year, e.class, e.exam)
    AND regexp_extract(u.text, '^\s*(\S+)', 1) = s.num) THEN 'unusable_line' ELSE 'not_listed' END AS reason
FROM (SELECT DISTINCT year, class, exam FROM sheets) e
JOIN (SELECT DISTINCT year, class, num, name FROM results) s ON (s.year, s.class) = (e.year, e.class)
WHERE NOT EXISTS (FROM results r WHERE (r.year, r.class, r.exam, r.num, r.name) = (e.year, e.class, e.exam, s.num, s.name))"""
