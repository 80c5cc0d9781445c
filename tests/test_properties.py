"""Property checks: float text round trips, report files round trip."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe.functions import with_float_text
from tallyframe.sources.reports import read_report_folder, write_report

FLOATS = st.floats(width=32, allow_nan=False, allow_infinity=False)


def _significant_digits(text: str) -> int:
    mantissa = text.split("E")[0].lstrip("-").replace(".", "")
    return len(mantissa.strip("0")) or 1


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(FLOATS, min_size=1, max_size=300))
def test_float_text_reads_back_and_is_shortest(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i long, v double")
    for row in with_float_text(df, "v", "t").collect():
        f = np.float32(row.v)
        assert np.float32(float(row.t)) == f
        shortest = np.format_float_scientific(f, unique=True, trim="-").split("e")[0]
        assert _significant_digits(row.t) <= max(len(shortest.lstrip("-").replace(".", "").rstrip("0")), 1)


KEYS = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\t\n\r"), max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(KEYS, st.integers(-10**6, 10**6), min_size=1, max_size=50))
def test_report_file_round_trip(spark, scratch, rows):
    path = scratch("prop-report")
    df = spark.createDataFrame([(k, str(v)) for k, v in rows.items()], "key string, value string")
    write_report(df, path)
    got = [(r.key, r.value) for r in read_report_folder(spark, path).collect()]
    assert sorted(got) == sorted((k, str(v)) for k, v in rows.items())
    assert [k for k, _ in got] == sorted((k for k, _ in got), key=lambda k: k.encode("utf-8"))
