"""The named-job runner and the command line."""

from __future__ import annotations

import glob
import os

import pytest

from tallyframe.__main__ import main
from tallyframe.plans.named import job_names, run_named_job
from tests.conftest import data_dir


def test_every_job_has_a_summary():
    from tallyframe.plans.named import job_summary

    assert all(job_summary(name) for name in job_names())


def test_report_job_writes_text_and_table_job_writes_parquet(spark, scratch):
    root = scratch("named")
    tables = data_dir("sf0.01")
    report = run_named_job(spark, "daily_wind_level_days_report", tables, f"{root}/levels")
    assert report.columns == ["key", "value"] and report.count() > 0
    assert glob.glob(os.path.join(root.replace("file:", ""), "levels", "*.txt"))
    table = run_named_job(spark, "monthly_temperature", tables, f"{root}/monthly")
    assert table.columns == ["month", "avg_temp_c"] and table.count() == 12
    assert glob.glob(os.path.join(root.replace("file:", ""), "monthly", "*.parquet"))


def test_unknown_job_is_refused(spark, scratch):
    with pytest.raises(KeyError):
        run_named_job(spark, "no_such_job", data_dir("sf0.01"), scratch("none"))


def test_command_line_runs_a_job(spark, scratch, capsys):
    out = scratch("cli")
    main(["course_max_report", data_dir("sf0.01"), out])
    assert "course_max_report: wrote 2 rows" in capsys.readouterr().out
    main(["--list"])
    assert "daily_wind_report" in capsys.readouterr().out


def test_land_text_files_then_run_a_job(spark, scratch, capsys):
    root = scratch("land").replace("file:", "")
    texts = os.path.join(root, "texts")
    os.makedirs(texts)
    # made-up score sheet
    with open(os.path.join(texts, "class_1.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("num name math english\r\n001 Ann 90 80\r\n002 Bo 70 60\r\n")
    tables = os.path.join(root, "tables")
    main(["land", "score_lines", texts, tables])
    assert "land: wrote 3 lines" in capsys.readouterr().out
    report = run_named_job(spark, "course_average_report", tables, os.path.join(root, "out"))
    assert sorted(map(tuple, report.collect())) == [("english", "70.0"), ("math", "80.0")]
