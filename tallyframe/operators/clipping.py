"""Sigma-clipped monthly mean temperature per station.

For each (usaf, wban, year, month), readings more than three population
standard deviations from the mean are discarded, repeatedly, until a round
discards nothing.

Readings are first reduced to a histogram of (air_temp, count) per group:
identical readings are kept or discarded together, so the clipping only
needs the histogram, and a group's histogram is bounded by the resolution of
the measure (0.1 °C over the physical range) rather than by how many
readings the group has. The histogram is aggregated map-side, shuffled once
by group, and the rounds run inside the same task with Spark's higher-order
array functions: each round sums the kept bins, then flags the bins outside
the limit; a group whose round changes nothing stops. There is no driver
loop and no per-round job.

The test |v - m| > k·s is decided exactly in integers: with n readings, sum
S1 and sum of squares S2, it is (n·v - S1)² > k²·(n·S2 - S1²). The sums are
64-bit (an overflow fails the job under ANSI mode rather than skewing it);
the products are taken in 38-digit decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.weather import complete_observations

GROUP = ["usaf", "wban", "year", "month"]
_EXACT = "decimal(38,0)"


def _long(value: int = 0) -> Column:
    return F.lit(value).cast("long")


def _kept_sums(hist: Column, kept: Column) -> Column:
    """struct(n, s1, s2) over the kept bins of a histogram array."""
    bins = F.zip_with(
        hist, kept, lambda b, k: F.struct(F.when(k, b["c"]).otherwise(_long()).alias("c"), b["v"].alias("v"))
    )
    zero = F.struct(_long().alias("n"), _long().alias("s1"), F.lit(0).cast(_EXACT).alias("s2"))
    return F.aggregate(
        bins,
        zero,
        lambda acc, b: F.struct(
            (acc["n"] + b["c"]).alias("n"),
            (acc["s1"] + b["c"] * b["v"]).alias("s1"),
            (acc["s2"] + (b["c"] * b["v"]).cast("decimal(20,0)") * b["v"].cast("decimal(11,0)")).cast(_EXACT).alias("s2"),
        ),
    )


def _clip_round(hist: Column, k2: int):
    def step(state: Column, _round: Column) -> Column:
        kept = state["kept"]

        def flag(_state: Column, sums: Column) -> Column:
            n, s1, s2 = (sums[c].cast(_EXACT) for c in ("n", "s1", "s2"))
            spread = F.lit(k2).cast(_EXACT) * (n * s2 - s1 * s1)

            def keep(b: Column, k: Column) -> Column:
                dev = (sums["n"] * b["v"] - sums["s1"]).cast(_EXACT)
                return k & ~(dev * dev > spread)

            new_kept = F.zip_with(hist, kept, keep)
            return F.struct(new_kept.alias("kept"), (new_kept == kept).alias("done"))

        # The one-element aggregate binds the round's sums once for all bins.
        return F.when(state["done"], state).otherwise(F.aggregate(F.array(_kept_sums(hist, kept)), state, flag))

    return step


def clipped_histograms(observations: DataFrame, k: int = 3) -> DataFrame:
    """Per group: ``hist`` (array of struct(v, c)) and the final ``kept`` flags."""
    hist = (
        complete_observations(observations)
        .groupBy(*GROUP, "air_temp")
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy(*GROUP)
        .agg(F.collect_list(F.struct(F.col("air_temp").cast("long").alias("v"), F.col("c"))).alias("hist"))
    )
    h = F.col("hist")
    start = F.struct(F.transform(h, lambda _: F.lit(True)).alias("kept"), F.lit(False).alias("done"))
    # Every round that changes anything discards at least one bin, so the
    # number of bins bounds the rounds; finished groups skip the rest.
    final = F.aggregate(F.sequence(F.lit(1), F.size(h)), start, _clip_round(h, k * k))
    return hist.select(*GROUP, h, final["kept"].alias("kept"))


def sigma_clipped_monthly_temperature(observations: DataFrame, k: int = 3) -> DataFrame:
    """Per station-month: kept and discarded readings and the clipped mean in °C."""
    clipped = clipped_histograms(observations, k)
    parts = F.zip_with(
        F.col("hist"),
        F.col("kept"),
        lambda b, keep: F.struct(
            F.when(keep, b["c"]).otherwise(_long()).alias("kept"),
            F.when(keep, _long()).otherwise(b["c"]).alias("discarded"),
            F.when(keep, b["c"] * b["v"]).otherwise(_long()).alias("total"),
        ),
    )
    zero = F.struct(_long().alias("kept"), _long().alias("discarded"), _long().alias("total"))
    totals = F.aggregate(
        parts,
        zero,
        lambda acc, p: F.struct(
            (acc["kept"] + p["kept"]).alias("kept"),
            (acc["discarded"] + p["discarded"]).alias("discarded"),
            (acc["total"] + p["total"]).alias("total"),
        ),
    )
    return clipped.select(
        *GROUP,
        totals["kept"].alias("kept"),
        totals["discarded"].alias("discarded"),
        (totals["total"] / totals["kept"] / 10).alias("avg_temp_c"),
    )
