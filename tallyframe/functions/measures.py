"""Missing-value tests for ISD-Lite measures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.schemas import CORE_FIELDS, MISSING_CODE


def is_missing(name: str) -> Column:
    """True when the measure is null (unreadable) or carries the missing code."""
    c = F.col(name)
    return c.isNull() | (c == MISSING_CODE)


def is_complete(required=CORE_FIELDS) -> Column:
    """True when none of the required measures is missing."""
    return reduce(
        lambda a, b: a & b,
        [F.col(c).isNotNull() & (F.col(c) != MISSING_CODE) for c in required],
    )
