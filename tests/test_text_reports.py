"""Reports straight from folders of text files. Readings and names are made up for the tests."""

from __future__ import annotations

from tallyframe.plans.named import run_named_job
from tests.fixtures import SCORES_EDGE, WEATHER_EDGE


def _folder(tmp_path, files):
    for name, lines in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(line + "\n" for line in lines), encoding="utf-8")
    return str(tmp_path / "in")


def _lines(folder):
    (part,) = folder.glob("part-*")
    return part.read_text(encoding="utf-8")


def test_station_files_to_reports_and_replaced_on_a_rerun(spark, tmp_path):
    source, out = _folder(tmp_path, WEATHER_EDGE), tmp_path / "out"
    for _ in range(2):
        got = run_named_job(spark, "weather_reports_from_text", source, str(out))
        assert got.count() == 6
    assert _lines(out / "monthly_temperature") == "01\t3.0\n02\t5.5\n"
    assert _lines(out / "daily_wind") == "01月01日\t30.0\n02月01日\t0.0\n"
    assert _lines(out / "wind_level_days") == "无风\t1\n暴风\t1\n"
    again = run_named_job(spark, "level_days_from_report", str(out / "daily_wind"), str(tmp_path / "levels"))
    assert {tuple(r) for r in again.collect()} == {("无风", "1"), ("暴风", "1")}


def test_score_sheets_to_reports(spark, tmp_path):
    source, out = _folder(tmp_path, SCORES_EDGE), tmp_path / "out"
    run_named_job(spark, "score_reports_from_text", source, str(out))
    assert _lines(out / "student_average") == "001 Ada\t89.5\n002 Ada\t79.5\n003 Bo\t59.5\n004 Cy\t84.5\n005 Di\t50.0\n"
    assert _lines(out / "course_max") == "englishmax\t89.0\nmathmax\t100.0\n"


def test_sheets_without_data_lines_give_empty_reports(spark, tmp_path):
    source = _folder(tmp_path, {"a.txt": ["id name math english"]})
    assert run_named_job(spark, "score_reports_from_text", source, str(tmp_path / "out")).count() == 0
