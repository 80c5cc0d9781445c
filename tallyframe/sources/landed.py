"""Logs of parsed landed lines, resolved to one row per (file_name, line_no).

Loaders that take landed lines in batches (incremental loads, streams) log
each batch's typed rows and rejected lines, both with the line text. A line
can land again later, possibly with other text; the scan keeps the greatest
text of a line, so the resolved table picks, per (file_name, line_no), the
greatest text over all batches (and the latest landing among equal texts),
then returns the typed row or the rejected line that carries it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.schemas import OBSERVATION_COLUMNS

LINE_KEY = ["file_name", "line_no"]


def _winners(observations_log: DataFrame, rejected_log: DataFrame) -> DataFrame:
    candidates = observations_log.select(*LINE_KEY, "line", "landed_at").unionByName(
        rejected_log.select(*LINE_KEY, "line", "landed_at")
    )
    best = F.max(F.struct("line", "landed_at")).alias("best")
    return candidates.groupBy(*LINE_KEY).agg(best).select(*LINE_KEY, "best.line", "best.landed_at")


def resolve_landed(observations_log: DataFrame, rejected_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed observations, rejected lines) with one row per resolved line."""
    winners = _winners(observations_log, rejected_log)
    on = [*LINE_KEY, "line", "landed_at"]
    observations = (
        observations_log.join(winners, on, "left_semi").dropDuplicates(LINE_KEY).select(*OBSERVATION_COLUMNS)
    )
    rejected = (
        rejected_log.join(winners, on, "left_semi")
        .dropDuplicates(LINE_KEY)
        .select(*LINE_KEY, "landed_at", "line", "reason")
    )
    return observations, rejected
