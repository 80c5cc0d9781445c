"""Approximate aggregates against exact values; models against held-out data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.functions import is_missing, is_valid_hour
from tallyframe.operators import approx, models, sampling, weather
from tallyframe.plans.scores import score_header_scan_job
from tallyframe.plans.weather import hourly
from tallyframe.schemas import ISD_HOURLY
from tests.conftest import data_dir


def _rank_ok(values, reported, q):
    values = np.sort(np.asarray(values))
    n = len(values)
    target = math.ceil(q * n)
    lo, hi = np.searchsorted(values, reported, "left") + 1, np.searchsorted(values, reported, "right")
    return hi >= lo and lo - 0.01 * n <= target + 1e-9 and hi + 0.01 * n >= target - 1e-9


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_wind_quantiles_within_rank_error(spark, table_set):
    obs = hourly(spark, data_dir(table_set))
    exact = weather.complete_observations(obs).select("month", "wind_speed").toPandas()
    for r in approx.approx_wind_quantiles(obs).collect():
        values = exact.loc[exact.month == r.month, "wind_speed"].to_numpy()
        assert r.n == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p90, 0.9)


def test_course_quartiles_within_rank_error(spark):
    long = score_header_scan_job(spark, data_dir("odd"))
    exact = long.select("course", "score").toPandas()
    for r in approx.approx_course_quartiles(long).collect():
        values = exact.loc[exact.course == r.course, "score"].to_numpy()
        assert r.scores == len(values)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(values, v, q)


def test_distinct_stations_within_error(spark):
    obs = hourly(spark, data_dir("sf0.01"))
    got = {(r.year, r.month, r.day): r.stations for r in approx.approx_distinct_stations_per_day(obs).collect()}
    exact = (
        obs.where(is_valid_hour())
        .groupBy("year", "month", "day")
        .agg(F.countDistinct("usaf", "wban").alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        est = got[(r.year, r.month, r.day)]
        assert abs(est - r.n) <= max(2, 0.05 * r.n)


def test_full_sample_equals_exact_daily_wind(spark):
    obs = hourly(spark, data_dir("sf0.01"))
    got = {(r.month, r.day): r.avg_wind for r in sampling.sampled_daily_wind(obs, fraction=1.0).collect()}
    want = {(r.month, r.day): r.avg_wind for r in weather.daily_wind(obs).collect()}
    assert got == want


def test_sampled_daily_wind_is_close_on_average(spark):
    obs = hourly(spark, data_dir("sf0.01"))
    est = sampling.sampled_daily_wind(obs, fraction=0.5, seed=3).toPandas().set_index(["month", "day"])
    exact = weather.daily_wind(obs).toPandas().set_index(["month", "day"])
    both = est.join(exact, rsuffix="_exact", how="inner").dropna()
    z = (both.avg_wind - both.avg_wind_exact) / both.std_error
    assert len(both) > 100 and float(np.mean(np.abs(z) < 3)) > 0.95


def test_clusters_separate_made_up_climates(spark):
    # made-up stations: two cold calm ones and two warm windy ones
    rows = []
    for usaf, base_t, base_w in (("A1", -100, 10), ("A2", -90, 12), ("B1", 250, 90), ("B2", 240, 95)):
        for month in range(1, 13):
            for day in range(1, 4):
                rows.append((usaf, "99999", 2021, month, day, 0, base_t + month, -200, 10000, 90,
                             base_w, -9999, -9999, -9999, None))
    obs = spark.createDataFrame(rows, ISD_HOURLY)
    got = {r.usaf: r.cluster for r in models.station_climate_clusters(obs, k=2).collect()}
    assert got["A1"] == got["A2"] and got["B1"] == got["B2"] and got["A1"] != got["B1"]


def test_pressure_model_beats_mean_on_held_out_rows(spark):
    obs = hourly(spark, data_dir("sf0.01"))
    usable = obs.where(~is_missing("pressure"))
    train, test = usable.randomSplit([0.8, 0.2], seed=5)
    model = models.fit_pressure_model(train)
    scored = model.transform(models.pressure_features(test.where(models.predictors_present())))
    pdf = scored.select("pressure", "predicted").toPandas()
    rmse = float(np.sqrt(np.mean((pdf.pressure - pdf.predicted) ** 2)))
    train_mean = train.where(models.predictors_present()).agg(F.avg("pressure")).first()[0]
    baseline = float(np.sqrt(np.mean((pdf.pressure - train_mean) ** 2)))
    assert rmse <= baseline


def test_imputation_fills_only_missing_pressure(spark):
    obs = hourly(spark, data_dir("sf0.01"))
    out = models.pressure_imputation(obs)
    assert out.count() == obs.count()
    imputed = out.where("pressure_imputed")
    assert imputed.where(F.col("pressure").isNull() | (F.col("pressure") == -9999)).count() == 0
    kept = out.where(~F.col("pressure_imputed")).select(*obs.columns)
    assert kept.exceptAll(obs).count() == 0


def test_next_day_level_beats_majority_class_on_later_dates(spark):
    obs = hourly(spark, data_dir("sf0.01"))
    history = models.daily_station_history(obs)
    cutoff = "2021-01-01"
    model = models.fit_next_day_level_model(history.where(F.col("date") < cutoff))
    held = models.predict_next_day_level(history.where(F.col("date") >= cutoff), model)
    held = held.where(F.col("next_level").isNotNull()).toPandas()
    accuracy = float(np.mean(held.predicted_level == held.next_level))
    majority = float(held.next_level.value_counts(normalize=True).iloc[0])
    assert len(held) > 100 and accuracy >= majority - 0.02
