"""Resumable landing loads and the score ingest rerun."""

from __future__ import annotations

import datetime as dt

from tallyframe.plans import incremental
from tallyframe.sources import score_lines as sheets
from tallyframe.sources import weather_lines
from tests.fixtures import raw_lines, score_lines

UTC = dt.timezone.utc
GOOD = "2021 01 01 00   100    50 10100    90    20 -9999 -9999 -9999"


def _landings(spark):
    # made-up landings; the first file lands again later with a changed line
    first = raw_lines(spark, {"100001-99999-2021": [GOOD, GOOD.replace(" 00 ", " 01 "), "junk"]}, dt.datetime(2021, 1, 2, tzinfo=UTC))
    second = raw_lines(spark, {"100002-99999-2021": [GOOD, " " + GOOD]}, dt.datetime(2021, 1, 3, tzinfo=UTC))
    third = raw_lines(spark, {"100001-99999-2021": [GOOD.replace(" 100 ", " 101 ")]}, dt.datetime(2021, 1, 4, tzinfo=UTC))
    return first.unionByName(second).unionByName(third).unionByName(second)


def test_load_resumes_without_loss_or_duplicates(spark, scratch):
    target = scratch("landing-load")
    lines = _landings(spark)
    assert incremental.load_landings(spark, lines, target, until=dt.datetime(2021, 1, 2, tzinfo=UTC)) == 1
    assert incremental.load_landings(spark, lines, target) == 2
    assert incremental.load_landings(spark, lines, target) == 0
    got = incremental.loaded_observations(spark, target)
    want = weather_lines.weather_line_scan(lines)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    rejected = {(r.file_name, r.line_no): r.reason for r in incremental.loaded_quarantine(spark, target).collect()}
    assert rejected == {("100001-99999-2021", 3): "field_count", ("100002-99999-2021", 2): "leading_blank"}
    assert [r.air_temp for r in got.where("line_no = 1 AND station = '100001-99999'").collect()] == [101]


def test_score_ingest_rerun_replaces(spark, scratch):
    target = scratch("score-ingest")
    lines = score_lines(spark, {"s.txt": ["id name a b", "1 A 50 60", "bad"]})
    incremental.ingest_scores(spark, lines, target)
    again = incremental.ingest_scores(spark, lines, target)
    assert again.count() == 2
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, sheets.score_header_scan(lines).collect()))
