"""Every job with reference SQL returns the same rows as the SQL in DuckDB.

Run over the sf0.01 tables and over the odd tables (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import pytest

from tallyframe.plans import climate, lines, reports, scores, stations, weather
from tests.compare import assert_same
from tests.conftest import data_dir, duck


def _pairs():
    out = []
    for module in (weather, climate, stations, lines, scores, reports):
        for name in dir(module):
            if not name.endswith("_SQL"):
                continue
            base = name[:-4].lower()
            job = getattr(module, base + "_job", None) or getattr(module, base)
            out.append(pytest.param(job, getattr(module, name), id=base))
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    path = data_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("job, sql", PAIRS)
def test_job_matches_reference_sql(spark, tables, job, sql):
    path, con = tables
    got = job(spark, path).toPandas()
    want = con.sql(sql).df()
    assert_same(got, want)


def test_every_job_module_has_sql_for_its_exact_jobs():
    names = {p.id for p in PAIRS}
    assert {"monthly_temperature", "score_header_scan", "daily_wind_report", "weather_line_scan"} <= names
