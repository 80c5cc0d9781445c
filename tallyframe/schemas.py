"""Declared schemas and the fixed vocabularies of the score and weather jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed and stored tables ---------------------------------------------------

ISD_HOURLY = T.StructType(
    [
        T.StructField("usaf", T.StringType()),
        T.StructField("wban", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("air_temp", T.IntegerType()),
        T.StructField("dew_point", T.IntegerType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("wind_dir", T.IntegerType()),
        T.StructField("wind_speed", T.IntegerType()),
        T.StructField("sky_cover", T.IntegerType()),
        T.StructField("precip_1h", T.IntegerType()),
        T.StructField("precip_6h", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

ISD_RAW_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

SCORE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REPORT_LINES = SCORE_LINES

# Observation fields ---------------------------------------------------------

STATION_KEY = ["usaf", "wban"]
HOUR_KEY = ["usaf", "wban", "year", "month", "day", "hour"]
DATE_FIELDS = ["year", "month", "day", "hour"]

# The eight measures of an ISD-Lite line, in file order.
MEASURES = [
    "air_temp",
    "dew_point",
    "pressure",
    "wind_dir",
    "wind_speed",
    "sky_cover",
    "precip_1h",
    "precip_6h",
]

# An observation is complete when none of these is missing; sky cover and
# precipitation may be missing.
CORE_FIELDS = ["air_temp", "dew_point", "pressure", "wind_dir", "wind_speed"]

# ISD-Lite writes this code for a missing measure.
MISSING_CODE = -9999

# Typed observation parsed from a landed line.
OBSERVATION_COLUMNS = ["file_name", "line_no", "station", *DATE_FIELDS, *MEASURES]

# Score vocabulary -------------------------------------------------------------

# Course names used when a score sheet has no header line.
DEFAULT_COURSES = ("math", "english")

# Score band labels, highest band first.
BAND_90_UP = "90分以上"
BAND_80_89 = "80-89分"
BAND_60_79 = "60-79分"
BAND_BELOW_60 = "60分以下"
SCORE_BANDS = [BAND_90_UP, BAND_80_89, BAND_60_79, BAND_BELOW_60]

# Label of the per-course total row in score distributions.
TOTAL_BAND = "总人数"

# Report keys of the per-course totals; only math's key ends in a
# full-width colon, other courses get none.
TOTAL_KEY_SUFFIX = {"math": "的总人数为："}
TOTAL_KEY_DEFAULT_SUFFIX = "的总人数为"

# Wind levels: (inclusive upper edge in m/s, label). A level excludes its
# lower edge; speeds above the last edge are ABOVE_TOP_LEVEL. These edges are
# not the Beaufort scale: forces 1-2 and 5-6 are merged and the gale edge is
# 21.7 rather than 20.7.
WIND_LEVELS = [
    (0.2, "无风"),
    (3.3, "清风"),
    (5.4, "微风"),
    (7.9, "和风"),
    (13.8, "强风"),
    (17.1, "疾风"),
    (21.7, "大风"),
    (24.4, "烈风"),
    (28.4, "狂风"),
    (32.6, "暴风"),
]
ABOVE_TOP_LEVEL = "暴风以上"
# Negative, NaN and null speeds get this label and are still counted.
UNCLASSIFIED_LEVEL = ""
