"""Shared pieces of the DuckDB reference SQL kept beside each job.

Each job module carries, as a top-level ``*_SQL`` constant, one SELECT that
states what the job returns, written for DuckDB over the tables registered as
views under their own names. The tests run both and compare. The pieces
below are the parts several statements share: the completeness and calendar
predicates, the line parsers, the wind-level and score-band CASEs and the
shortest float text.
"""

from __future__ import annotations

from tallyframe.schemas import (
    ABOVE_TOP_LEVEL,
    BAND_60_79,
    BAND_80_89,
    BAND_90_UP,
    BAND_BELOW_60,
    CORE_FIELDS,
    MEASURES,
    WIND_LEVELS,
)

COMPLETE = " AND ".join(f"({c} IS NOT NULL AND {c} <> -9999)" for c in CORE_FIELDS)

_LEAP = "((year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0)"
VALID_HOUR = (
    "(year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND hour BETWEEN 0 AND 23 "
    "AND day BETWEEN 1 AND (CASE WHEN month = 2 THEN (CASE WHEN " + _LEAP + " THEN 29 ELSE 28 END) "
    "WHEN month IN (4, 6, 9, 11) THEN 30 ELSE 31 END))"
)
# Seconds since the epoch of the observation hour; use on valid rows only.
OBS_EPOCH_S = "(CAST(make_date(year, month, day) - DATE '1970-01-01' AS BIGINT) * 86400 + hour * 3600)"


def wind_level(expr: str) -> str:
    """DuckDB CASE giving the wind level of ``expr`` (see the Spark builder)."""
    x = f"CAST(CAST({expr} AS FLOAT) AS DOUBLE)"
    parts = [f"CASE WHEN {x} IS NULL OR isnan({x}) OR {x} < 0 THEN ''"]
    parts += [f"WHEN {x} <= {edge} THEN '{label}'" for edge, label in WIND_LEVELS]
    parts.append(f"ELSE '{ABOVE_TOP_LEVEL}' END")
    return " ".join(parts)


def score_band(expr: str, contiguous: bool = False) -> str:
    """DuckDB CASE giving the score band of ``expr`` (see the Spark builder)."""
    if contiguous:
        return (
            f"CASE WHEN {expr} >= 90 THEN '{BAND_90_UP}' WHEN {expr} >= 80 THEN '{BAND_80_89}' "
            f"WHEN {expr} >= 60 THEN '{BAND_60_79}' ELSE '{BAND_BELOW_60}' END"
        )
    return (
        f"CASE WHEN {expr} >= 90 THEN '{BAND_90_UP}' WHEN {expr} BETWEEN 80 AND 89 THEN '{BAND_80_89}' "
        f"WHEN {expr} BETWEEN 60 AND 79 THEN '{BAND_60_79}' ELSE '{BAND_BELOW_60}' END"
    )


def float_text(expr: str) -> str:
    """Java-style shortest text of ``expr`` rounded to a 32-bit float."""
    f = f"CAST({expr} AS FLOAT)"
    d = f"CAST({f} AS DOUBLE)"
    cands = ", ".join(
        f"CASE WHEN TRY_CAST(printf('%.{p}e', {d}) AS FLOAT) = {f} THEN printf('%.{p}e', {d}) END"
        for p in range(9)
    )
    sci = f"coalesce({cands})"
    pat = r"'^(-?)([0-9])(?:\.([0-9]+))?e([+-][0-9]+)$'"
    sign = f"regexp_extract({sci}, {pat}, 1)"
    lead = f"regexp_extract({sci}, {pat}, 2)"
    frac = f"regexp_replace(regexp_extract({sci}, {pat}, 3), '0+$', '')"
    exp = f"CAST(regexp_extract({sci}, {pat}, 4) AS INTEGER)"
    digits = f"({lead} || {frac})"
    n = f"length({digits})"
    plain_pos = (
        f"(substr(rpad({digits}, CAST(greatest({n}, {exp} + 1) AS INTEGER), '0'), 1, {exp} + 1) || '.' || "
        f"CASE WHEN {n} > {exp} + 1 THEN substr({digits}, {exp} + 2) ELSE '0' END)"
    )
    plain_neg = f"('0.' || repeat('0', -{exp} - 1) || {digits})"
    plain = f"({sign} || CASE WHEN {exp} >= 0 THEN {plain_pos} ELSE {plain_neg} END)"
    e_form = f"({sign} || {lead} || '.' || CASE WHEN {frac} = '' THEN '0' ELSE {frac} END || 'E' || CAST({exp} AS VARCHAR))"
    return (
        f"(CASE WHEN {f} IS NULL THEN NULL WHEN isnan({f}) THEN 'NaN' "
        f"WHEN {d} = 'Infinity'::DOUBLE THEN 'Infinity' WHEN {d} = '-Infinity'::DOUBLE THEN '-Infinity' "
        f"WHEN {d} = 0 THEN (CASE WHEN signbit({d}) THEN '-0.0' ELSE '0.0' END) "
        f"WHEN abs({d}) >= 0.001 AND abs({d}) < 10000000 THEN {plain} ELSE {e_form} END)"
    )


_INT = "'[+-]?[0-9]+'"


def int32(token: str) -> str:
    """DuckDB expression: the token as a 32-bit integer, or NULL."""
    return f"(CASE WHEN regexp_full_match(coalesce({token}, ''), {_INT}) THEN TRY_CAST({token} AS INTEGER) END)"


def is_int32(token: str) -> str:
    """DuckDB predicate: the token is a 32-bit integer."""
    return f"({int32(token)} IS NOT NULL)"


_SCORE = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def _is_score(token: str) -> str:
    return f"regexp_full_match(coalesce({token}, ''), {_SCORE})"


# Score sheets: distinct lines, tokens, kind (header / data / malformed) and
# reason; then data lines (score_scan) and data lines with header courses.
SCORE_CTES = rf"""
sl_lines AS (
  SELECT file_name, line_no, max(line) AS line FROM score_lines GROUP BY file_name, line_no
), sl_text AS (
  SELECT *, regexp_replace(line, '\s+$', '') AS text FROM sl_lines
), sl_tok AS (
  SELECT *, regexp_split_to_array(text, '\s+') AS tokens FROM sl_text
), sl_cls AS (
  SELECT *,
    CASE WHEN text = '' THEN 'empty'
         WHEN regexp_matches(text, '^\s') THEN 'leading_blank'
         WHEN len(tokens) < 4 THEN 'too_few_tokens'
         WHEN {_is_score('tokens[3]')} <> {_is_score('tokens[4]')} THEN 'one_score' END AS reason,
    CASE WHEN text = '' OR regexp_matches(text, '^\s') OR len(tokens) < 4
              OR {_is_score('tokens[3]')} <> {_is_score('tokens[4]')} THEN 'malformed'
         WHEN {_is_score('tokens[3]')} THEN 'data' ELSE 'header' END AS kind
  FROM sl_tok
), score_scan AS (
  SELECT file_name, line_no, tokens[1] AS num, tokens[2] AS name,
         CAST(tokens[3] AS DOUBLE) AS math, CAST(tokens[4] AS DOUBLE) AS english
  FROM sl_cls WHERE kind = 'data'
), sl_headers AS (
  SELECT file_name, line_no AS h_line, tokens[3] AS c1, tokens[4] AS c2 FROM sl_cls WHERE kind = 'header'
), score_sheet AS (
  SELECT d.file_name, d.line_no, d.num, d.name,
         coalesce(h.c1, 'math') AS course1, d.math AS score1,
         coalesce(h.c2, 'english') AS course2, d.english AS score2
  FROM score_scan d ASOF LEFT JOIN sl_headers h
    ON d.file_name = h.file_name AND d.line_no > h.h_line
), score_header_scan AS (
  SELECT file_name, line_no, 1 AS slot, num, name, course1 AS course, score1 AS score FROM score_sheet
  UNION ALL
  SELECT file_name, line_no, 2 AS slot, num, name, course2 AS course, score2 AS score FROM score_sheet
), score_unpivot AS (
  SELECT file_name, line_no, num, name, 'math' AS course, math AS score FROM score_scan
  UNION ALL
  SELECT file_name, line_no, num, name, 'english' AS course, english AS score FROM score_scan
)"""

_DATE_OK = " AND ".join(is_int32(f"tokens[{i}]") for i in range(1, 5))
_MEASURE_COLS = ",\n         ".join(
    f"CASE WHEN {int32(f'tokens[{i}]')} <> -9999 THEN {int32(f'tokens[{i}]')} END AS {c}"
    for i, c in enumerate(MEASURES, start=5)
)
_CODED_COLS = ",\n         ".join(
    f"{int32(f'tokens[{i}]')} AS {c}" for i, c in enumerate(MEASURES, start=5)
)

# Landed weather lines: distinct lines (keeping the latest landing of the
# greatest text), reason, the typed scan, and the scan with -9999 kept.
WEATHER_LINE_CTES = rf"""
wl_lines AS (
  SELECT file_name, line_no, line, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY line DESC, landed_at DESC) AS rn
    FROM isd_raw_lines) WHERE rn = 1
), wl_tok AS (
  SELECT *, regexp_split_to_array(regexp_replace(line, '\s+$', ''), '\s+') AS tokens,
         regexp_replace(line, '\s+$', '') AS text
  FROM wl_lines
), wl_cls AS (
  SELECT *,
    CASE WHEN text = '' THEN 'empty'
         WHEN regexp_matches(text, '^\s') THEN 'leading_blank'
         WHEN len(tokens) <> 12 THEN 'field_count'
         WHEN NOT ({_DATE_OK}) THEN 'bad_date' END AS reason
  FROM wl_tok
), weather_line_scan AS (
  SELECT file_name, line_no, regexp_replace(file_name, '-[^-]*$', '') AS station,
         {int32('tokens[1]')} AS year, {int32('tokens[2]')} AS month,
         {int32('tokens[3]')} AS day, {int32('tokens[4]')} AS hour,
         {_MEASURE_COLS}
  FROM wl_cls WHERE reason IS NULL
), weather_line_coded AS (
  SELECT file_name, line_no, landed_at, regexp_replace(file_name, '-[^-]*$', '') AS station,
         {int32('tokens[1]')} AS year, {int32('tokens[2]')} AS month,
         {int32('tokens[3]')} AS day, {int32('tokens[4]')} AS hour,
         {_CODED_COLS}
  FROM wl_cls WHERE reason IS NULL
)"""

_DEC = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# Report lines: key and parsed value per distinct line.
REPORT_CTES = rf"""
rl_lines AS (
  SELECT file_name, line_no, max(line) AS line FROM report_lines GROUP BY file_name, line_no
), rl_text AS (
  SELECT *, regexp_replace(line, '\s+$', '') AS text FROM rl_lines
), rl_kv AS (
  SELECT file_name, line_no, split_part(text, chr(9), 1) AS key, split_part(text, chr(9), 2) AS vt
  FROM rl_text WHERE strpos(text, chr(9)) > 0
), report_scan AS (
  SELECT file_name, line_no, key,
    CASE WHEN regexp_full_match(vt, {_DEC}) THEN TRY_CAST(vt AS DOUBLE)
         WHEN regexp_full_match(vt, '[+-]?NaN') THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(vt, '\+?Infinity') THEN 'Infinity'::DOUBLE
         WHEN vt = '-Infinity' THEN '-Infinity'::DOUBLE END AS value
  FROM rl_kv WHERE key <> ''
)"""

# Complete hourly observations, and daily means over them.
HOURLY_CTES = f"""
complete AS (SELECT * FROM isd_hourly WHERE {COMPLETE}),
daily_wind AS (
  SELECT month, day, CAST(sum(wind_speed) AS DOUBLE) / count(*) AS avg_wind
  FROM complete GROUP BY month, day
)"""
