"""Quick estimates from a random sample of observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.weather import complete_observations


def sampled_daily_wind(observations: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Estimated mean wind speed (tenths of m/s) per month and day from a sample.

    Each complete observation is kept independently with probability
    ``fraction`` (a per-partition Bernoulli filter, no shuffle), then the
    sample is grouped like the exact daily means. Columns: month, day,
    sampled (rows in the sample), avg_wind (the estimate) and std_error
    (sample standard deviation over the square root of the sample size;
    null for a single sampled row). With ``fraction=1.0`` the estimate is
    the exact mean.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    rows = complete_observations(observations)
    if fraction < 1:
        rows = rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    return rows.groupBy("month", "day").agg(
        F.count(F.lit(1)).alias("sampled"),
        (F.sum("wind_speed") / F.count("wind_speed")).alias("avg_wind"),
        (F.stddev_samp("wind_speed") / F.sqrt(F.count(F.lit(1)))).alias("std_error"),
    )
