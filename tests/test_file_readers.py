"""One-call file readers over small text files written by the test."""

from __future__ import annotations

import os

from tallyframe.operators import weather
from tallyframe.sources import read_course_scores, read_observations, read_report, read_scores, write_report


def test_readers_over_text_files(spark, scratch):
    root = scratch("file-readers").replace("file:", "")
    # made-up score sheet and station file
    os.makedirs(os.path.join(root, "scores"))
    with open(os.path.join(root, "scores", "class_1.txt"), "w", encoding="utf-8") as fh:
        fh.write("id name art music\r\n1 Ann 90 80\r\n2 Bo 70 x\r\n")
    os.makedirs(os.path.join(root, "isd"))
    with open(os.path.join(root, "isd", "450070-99999-2021"), "w", encoding="utf-8") as fh:
        fh.write("2021 01 01 00   100    50 10100    90    20 -9999 -9999 -9999\n2021 01 01\n")
    scores = read_scores(spark, os.path.join(root, "scores"))
    assert [(r.num, r.math, r.english) for r in scores.collect()] == [("1", 90.0, 80.0)]
    courses = {r.course for r in read_course_scores(spark, os.path.join(root, "scores")).collect()}
    assert courses == {"art", "music"}
    obs = read_observations(spark, os.path.join(root, "isd"))
    assert [(r.station, r.air_temp) for r in obs.collect()] == [("450070-99999", 100)]
    report_dir = os.path.join(root, "report")
    write_report(weather.monthly_temperature(obs).selectExpr("format_string('%02d', month) AS key", "string(avg_temp_c) AS value"), report_dir)
    assert [(r.key, r.value) for r in read_report(spark, report_dir).collect()] == [("01", 10.0)]
