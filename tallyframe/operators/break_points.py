"""Shifts in the temperature level of a station, as after a move or with a new sensor."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.schemas import STATION_KEY

LEAST_MONTHS = 12
STRONG = 12.0
#: Sums of squares closer than this count as equal.
ROUNDING = 1e-9


def best_shift(calendar: np.ndarray, temps: np.ndarray, least: int = LEAST_MONTHS) -> tuple[int, float, float]:
    """Where a shift explains a stretch of months best: (first month after it, size, strength).

    Every calendar month has a level of its own. A shift is one further amount
    from some month on, so its least-squares size follows from what calendar
    months leave unexplained of the temperatures and of the step.
    """
    own = (calendar[:, None] == np.unique(calendar)).astype(float)
    level = own @ np.diag(1 / own.sum(axis=0)) @ own.T
    rest = temps - level @ temps
    steps = np.tri(len(temps))[:, least : len(temps) - least + 1]
    steps = steps - level @ steps
    power, shared = (steps**2).sum(axis=0), steps.T @ rest
    size = np.where(power > ROUNDING, shared / np.maximum(power, ROUNDING), 0.0)
    unexplained = (rest**2).sum()
    after = np.maximum(unexplained - size * shared, 0.0)
    best = int(np.flatnonzero(after <= after.min() + ROUNDING * (1 + unexplained))[0])
    gain, free = unexplained - after[best], len(temps) - own.shape[1] - 1
    if gain <= ROUNDING:
        strength = 0.0
    else:
        strength = gain * free / after[best] if after[best] > ROUNDING else float("inf")
    return best + least, float(size[best]), float(strength)


def stretches(calendar: np.ndarray, temps: np.ndarray, strong: float = STRONG) -> Iterator[tuple[int, int, int, float, float]]:
    """Examine a series and, where it breaks, both of its parts: (first, last, candidate, size, strength)."""
    waiting = [(0, len(temps))]
    while waiting:
        first, end = waiting.pop()
        if end - first < 2 * LEAST_MONTHS:
            continue
        place, size, strength = best_shift(calendar[first:end], temps[first:end])
        yield first, end - 1, first + place, size, strength
        if strength > strong:
            waiting += [(first, first + place), (first + place, end)]


def station_break_points(monthly: DataFrame) -> DataFrame:
    """The most likely shift in each stretch of a station's monthly mean temperatures.

    ``monthly`` has usaf, wban, year, month and avg_temp_c. A stretch of at
    least two years is examined for one shift with a year on either side;
    a strong one is a break and divides the stretch into two, examined
    likewise. Columns: usaf, wban, first_month, last_month, candidate, shift_c,
    strength, is_break. One station's months are all that a task needs at once.
    """
    series = monthly.where(F.col("month").between(1, 12) & F.col("year").between(1, 9999) & F.col("avg_temp_c").isNotNull())

    def examine(station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values(["year", "month"])
        dates = [f"{y:04d}-{m:02d}-01" for y, m in zip(station["year"], station["month"])]
        found = stretches(station["month"].to_numpy(), station["avg_temp_c"].to_numpy())
        rows = [(*station[STATION_KEY].iloc[0], dates[a], dates[b], dates[c], size, strength, strength > STRONG) for a, b, c, size, strength in found]
        return pd.DataFrame(rows, columns=[*STATION_KEY, "first_month", "last_month", "candidate", "shift_c", "strength", "is_break"])

    schema = "usaf string, wban string, first_month string, last_month string, candidate string, shift_c double, strength double, is_break boolean"
    found = series.select(*STATION_KEY, "year", "month", "avg_temp_c").groupBy(*STATION_KEY).applyInPandas(examine, schema)
    months = ["first_month", "last_month", "candidate"]
    return found.withColumns({c: F.col(c).cast("date") for c in months})
