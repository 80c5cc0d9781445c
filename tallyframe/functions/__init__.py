"""Column-expression builders shared by readers and operators.

Everything here returns a ``Column`` made of Spark's built-in expressions, so
callers stay inside whole-stage code generation with no Python per row.
"""

from tallyframe.functions.calendar import (
    is_valid_hour,
    observation_date,
    observation_epoch_seconds,
)
from tallyframe.functions.classify import score_band, wind_level
from tallyframe.functions.floats import with_float_text
from tallyframe.functions.measures import is_complete, is_missing
from tallyframe.functions.text import (
    int32_or_null,
    is_int32_token,
    is_score_number,
    parse_report_number,
    rtrim_ws,
    split_ws,
    starts_with_ws,
)

__all__ = [
    "with_float_text",
    "int32_or_null",
    "is_complete",
    "is_int32_token",
    "is_missing",
    "is_score_number",
    "is_valid_hour",
    "observation_date",
    "observation_epoch_seconds",
    "parse_report_number",
    "rtrim_ws",
    "score_band",
    "split_ws",
    "starts_with_ws",
    "wind_level",
]
