"""Score bands and wind levels as CASE expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.schemas import (
    ABOVE_TOP_LEVEL,
    BAND_60_79,
    BAND_80_89,
    BAND_90_UP,
    BAND_BELOW_60,
    UNCLASSIFIED_LEVEL,
    WIND_LEVELS,
)


def score_band(score: Column, contiguous: bool = False) -> Column:
    """Band label of a score; the first matching rule wins.

    By default the middle bands are closed integer ranges (80 to 89, 60 to
    79), so 79.5 and 89.5 fall through to the lowest band. ``contiguous``
    uses gap-free lower edges (>= 90, >= 80, >= 60) instead.
    """
    if contiguous:
        banded = (
            F.when(score >= 90, BAND_90_UP)
            .when(score >= 80, BAND_80_89)
            .when(score >= 60, BAND_60_79)
        )
    else:
        banded = (
            F.when(score >= 90, BAND_90_UP)
            .when(score.between(80, 89), BAND_80_89)
            .when(score.between(60, 79), BAND_60_79)
        )
    return F.when(F.isnan(score), BAND_BELOW_60).otherwise(banded.otherwise(BAND_BELOW_60))


def wind_level(speed: Column) -> Column:
    """Wind level label of a speed, compared after rounding to a 32-bit float.

    The float rounding is deliberate: 0.2, 5.4, 7.9, 13.8, 17.1 and 21.7 round
    up to a float just above the edge and land one level higher, while 3.3,
    24.4, 28.4 and 32.6 do not. Negative, NaN and null speeds are unclassified.
    """
    x = speed.cast("float").cast("double")
    expr = F.when(x.isNull() | F.isnan(x) | (x < 0), F.lit(UNCLASSIFIED_LEVEL))
    for edge, label in WIND_LEVELS:
        expr = expr.when(x <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(ABOVE_TOP_LEVEL))
