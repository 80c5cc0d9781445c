"""Report files: one sorted UTF-8 file, overwrite, and the staged round trip."""

from __future__ import annotations

import glob
import os

from tallyframe.plans import reports, weather
from tallyframe.sources.reports import read_report_folder, write_report
from tests.conftest import data_dir


def _part_files(path):
    local = path.replace("file:", "")
    return [p for p in glob.glob(os.path.join(local, "*")) if not os.path.basename(p).startswith(("_", "."))]


def test_report_is_one_sorted_file_and_overwrites(spark, scratch):
    path = scratch("report")
    rows = [("b", "2"), ("a", "1"), ("é", "3"), ("Z", "4"), ("", "5"), ("04月02日", "6"), ("4月2日", "7")]
    write_report(spark.createDataFrame(rows, "key string, value string").repartition(3), path)
    files = _part_files(path)
    assert len(files) == 1
    with open(files[0], "rb") as fh:
        data = fh.read()
    lines = data.decode("utf-8").split("\n")
    assert lines[-1] == "" and "\r" not in data.decode("utf-8")
    keys = [ln.split("\t")[0] for ln in lines[:-1]]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    write_report(spark.createDataFrame([("only", "1")], "key string, value string"), path)
    assert [tuple(r) for r in read_report_folder(spark, path).collect()] == [("only", "1")]


def test_staged_level_days_equal_direct(spark):
    tables = data_dir("sf0.01")
    staged = {r.level: r.days for r in reports.staged_wind_level_days(spark, tables).collect()}
    direct = {r.level: r.days for r in weather.wind_level_days_job(spark, tables).collect()}
    assert staged == direct


def test_report_job_returns_written_lines(spark, scratch):
    path = scratch("monthly")
    got = reports.monthly_temperature_report(spark, data_dir("sf0.01"), path)
    assert sorted(r.key for r in got.collect()) == [f"{m:02d}" for m in range(1, 13)]
    with open(_part_files(path)[0], encoding="utf-8") as fh:
        assert len(fh.read().splitlines()) == 12
