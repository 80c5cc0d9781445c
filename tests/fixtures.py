"""Small hand-built landed tables for edge cases.

Names, numbers and readings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tallyframe.schemas import ISD_RAW_LINES, SCORE_LINES

LANDED = dt.datetime(2021, 5, 1, 12, 0, tzinfo=dt.timezone.utc)


def score_lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCORE_LINES)


def raw_lines(spark, files: dict[str, list[str]], landed_at=LANDED):
    rows = [(name, i + 1, line, landed_at) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, ISD_RAW_LINES)


SCORES_EDGE = {
    "scores/2021/exam1/class_a.txt": [
        "id student math english\r",
        "001 Ada 90 89\r",
        "002 Ada 80 79",
        "003 Bo 60 59",
        "004 Cy 89.5 79.5",
        "005 Di 10 20",
        "005 Di 100 0",
    ]
}

WEATHER_EDGE = {
    "450070-99999-2021": [
        "2021 01 01 00   100    50 10100    90    20 -9999 -9999 -9999",
        "2022 01 01 03   -40   -60 10200     0    40     8 -9999    -1",
        "2021 01 02 00   300 -9999 10100    90    90     1     0     0",
        "2021 02 01 00    55    10 10000   180     0     0     0     0",
        "2021 02 01 03   200    10 10000   180    50     0",
        "2021 02 01",
    ]
}
