"""Models fitted on the observation table with Spark ML.

Features are built with DataFrame aggregations and windows; fitting and
scoring use Spark ML estimators, which train from partitioned data (k-means
with the k-means|| start, L-BFGS regression, distributed tree learning), so
no step gathers the table on one machine.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.classify import wind_level
from tallyframe.functions.measures import is_missing
from tallyframe.operators.weather import complete_observations, dated_complete, mean
from tallyframe.session import fresh_dir

MONTHS = list(range(1, 13))


# Station climate clusters -----------------------------------------------------------


def station_climate_profiles(observations: DataFrame) -> DataFrame:
    """Per station: mean air temperature (°C) and wind (m/s) for each calendar month.

    Months a station never reported complete rows for take the station's
    overall mean, so every station has a full 24-value profile.
    """
    monthly = complete_observations(observations).groupBy("usaf", "wban", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("air_temp").alias("t_sum"),
        F.sum("wind_speed").alias("w_sum"),
    )
    wide = monthly.groupBy("usaf", "wban").pivot("month", MONTHS).agg(
        (F.first("t_sum") / F.first("n") / 10).alias("temp"),
        (F.first("w_sum") / F.first("n") / 10).alias("wind"),
    )
    totals = monthly.groupBy("usaf", "wban").agg(
        F.sum("n").alias("observations"),
        (F.sum("t_sum") / F.sum("n") / 10).alias("mean_temp_c"),
        (F.sum("w_sum") / F.sum("n") / 10).alias("mean_wind_ms"),
    )
    profile = wide.join(totals, ["usaf", "wban"])
    cols = []
    for m in MONTHS:
        cols.append(F.coalesce(F.col(f"{m}_temp"), F.col("mean_temp_c")).alias(f"temp_{m:02d}"))
        cols.append(F.coalesce(F.col(f"{m}_wind"), F.col("mean_wind_ms")).alias(f"wind_{m:02d}"))
    return profile.select("usaf", "wban", "observations", "mean_temp_c", "mean_wind_ms", *cols)


def station_climate_clusters(observations: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster stations by their standardised monthly temperature and wind profiles.

    Columns: usaf, wban, cluster, observations, mean_temp_c, mean_wind_ms.
    Stations with similar seasonal cycles share a cluster id (0 to k - 1). A
    single station is a cluster of its own.
    """
    profiles = station_climate_profiles(observations)
    features = [c for c in profiles.columns if c.startswith(("temp_", "wind_"))]
    clusters = min(k, profiles.count())
    shown = ["observations", "mean_temp_c", "mean_wind_ms"]
    if clusters < 2:
        return profiles.select("usaf", "wban", F.lit(0).alias("cluster"), *shown)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=clusters, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).select(
        "usaf", "wban", F.col("cluster").cast("int"), *shown
    )


# Pressure imputation ------------------------------------------------------------------

PRESSURE_PREDICTORS = ["air_temp", "dew_point", "wind_speed", "wind_dir"]


def pressure_features(df: DataFrame) -> DataFrame:
    """Add the derived model inputs: seasonal and daily cycles, dew-point spread, wind components."""
    month_angle = 2 * math.pi * (F.col("month") - 1) / 12
    hour_angle = 2 * math.pi * F.col("hour") / 24
    wind_angle = F.radians(F.col("wind_dir"))
    return df.select(
        "*",
        F.sin(month_angle).alias("month_sin"),
        F.cos(month_angle).alias("month_cos"),
        F.sin(hour_angle).alias("hour_sin"),
        F.cos(hour_angle).alias("hour_cos"),
        (F.col("air_temp") - F.col("dew_point")).alias("spread"),
        (F.sin(wind_angle) * F.col("wind_speed")).alias("wind_u"),
        (F.cos(wind_angle) * F.col("wind_speed")).alias("wind_v"),
    )


_PRESSURE_INPUTS = [
    "air_temp", "dew_point", "spread", "wind_speed", "wind_u", "wind_v",
    "month_sin", "month_cos", "hour_sin", "hour_cos",
]


def predictors_present() -> F.Column:
    """True when every measure the pressure model reads is present."""
    cond = F.lit(True)
    for c in PRESSURE_PREDICTORS:
        cond = cond & ~is_missing(c)
    return cond


def fit_pressure_model(observations: DataFrame):
    """Linear model of sea-level pressure (0.1 hPa) on the other measures."""
    train = pressure_features(observations.where(~is_missing("pressure") & predictors_present()))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=_PRESSURE_INPUTS, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="pressure", predictionCol="predicted", regParam=0.01),
        ]
    )
    return pipeline.fit(train.withColumn("pressure", F.col("pressure").cast("double")))


def pressure_imputation(observations: DataFrame, model=None) -> DataFrame:
    """Observations with missing sea-level pressure filled in from a fitted model.

    Rows whose pressure is missing (null or -9999) but whose predictors are
    present get the model's prediction, rounded to whole tenths of hPa, and
    ``pressure_imputed`` true; other rows keep their pressure unchanged.
    Columns: the observation columns plus pressure_imputed.
    """
    model = model or fit_pressure_model(observations)
    cols = observations.columns
    fillable = is_missing("pressure") & predictors_present()
    to_fill = pressure_features(observations.where(fillable))
    filled = (
        model.transform(to_fill)
        .withColumn("pressure", F.round("predicted").cast("int"))
        .select(*cols, F.lit(True).alias("pressure_imputed"))
    )
    kept = observations.where(~fillable).select(*cols, F.lit(False).alias("pressure_imputed"))
    return kept.unionByName(filled)


# Next-day wind level -------------------------------------------------------------------

HISTORY_DAYS = 3


def daily_station_history(observations: DataFrame, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Per station and date: daily means, the previous days' values and tomorrow's level.

    The windows run over per-station daily rows, at most one per calendar
    day, so a station's partition is bounded by the calendar rather than by
    how many observations it sends. Lags are taken only from consecutive
    days; a gap leaves the lag null.
    """
    daily = dated_complete(observations).groupBy("usaf", "wban", "date").agg(
        (mean("wind_speed") / 10).alias("wind_ms"),
        (mean("air_temp") / 10).alias("temp_c"),
        (F.max("wind_speed") / 10).alias("gust_ms"),
    )
    w = Window.partitionBy("usaf", "wban").orderBy("date")
    out = daily
    for lag in range(1, history_days + 1):
        same_run = F.lag("date", lag).over(w) == F.date_sub("date", lag)
        for c in ("wind_ms", "temp_c", "gust_ms"):
            out = out.withColumn(f"{c}_lag{lag}", F.when(same_run, F.lag(c, lag).over(w)))
    tomorrow = F.lead("date", 1).over(w) == F.date_add("date", 1)
    out = out.withColumn("next_wind_ms", F.when(tomorrow, F.lead("wind_ms", 1).over(w)))
    out = out.withColumn("level", wind_level(F.col("wind_ms")))
    return out.withColumn("next_level", F.when(F.col("next_wind_ms").isNotNull(), wind_level(F.col("next_wind_ms"))))


def _history_inputs(history_days: int) -> list[str]:
    cols = ["wind_ms", "temp_c", "gust_ms", "month_sin", "month_cos"]
    for lag in range(1, history_days + 1):
        cols += [f"wind_ms_lag{lag}", f"temp_c_lag{lag}", f"gust_ms_lag{lag}"]
    return cols


def _with_season(df: DataFrame) -> DataFrame:
    angle = 2 * math.pi * (F.month("date") - 1) / 12
    return df.withColumn("month_sin", F.sin(angle)).withColumn("month_cos", F.cos(angle))


def fit_next_day_level_model(history: DataFrame, history_days: int = HISTORY_DAYS, seed: int = 11):
    """Random-forest classifier of tomorrow's wind level from the recent history."""
    inputs = _history_inputs(history_days)
    train = _with_season(history).dropna(subset=[*inputs, "next_level"])
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="next_level", outputCol="label", handleInvalid="keep"),
            VectorAssembler(inputCols=inputs, outputCol="features"),
            RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=6, seed=seed),
        ]
    )
    return pipeline.fit(train)


def predict_next_day_level(history: DataFrame, model, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Predicted level for the day after each station-day with a full history."""
    inputs = _history_inputs(history_days)
    labels = model.stages[0].labels
    scored = model.transform(_with_season(history).dropna(subset=inputs))
    label_of = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    return scored.select(
        "usaf",
        "wban",
        F.date_add("date", 1).alias("forecast_date"),
        "wind_ms",
        "level",
        label_of.alias("predicted_level"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        "next_level",
    )


def next_day_wind_level(observations: DataFrame, history_days: int = HISTORY_DAYS) -> DataFrame:
    """For each station, the predicted wind level of the day after its latest day.

    Columns: usaf, wban, forecast_date, wind_ms (latest daily mean),
    level (its level), predicted_level, confidence, history_filled. Levels are
    in m/s. Every station with a complete observation on a valid date gets a
    forecast: a missing earlier day takes the values of the day after it, and
    history_filled says so.
    """
    fresh = daily_station_history(observations, history_days)
    path = fresh_dir(observations.sparkSession, "daily_history")
    fresh.write.parquet(path)
    history = observations.sparkSession.read.schema(fresh.schema).parquet(path)
    model = fit_next_day_level_model(history, history_days)
    row = F.struct(*history.columns)
    latest = history.groupBy("usaf", "wban").agg(F.max_by(row, "date").alias("row")).select("row.*")
    latest = latest.withColumn("history_filled", F.lit(False))
    for lag in range(1, history_days + 1):
        latest = latest.withColumn("history_filled", F.col("history_filled") | F.col(f"wind_ms_lag{lag}").isNull())
        for c in ("wind_ms", "temp_c", "gust_ms"):
            after = c if lag == 1 else f"{c}_lag{lag - 1}"
            latest = latest.withColumn(f"{c}_lag{lag}", F.coalesce(f"{c}_lag{lag}", after))
    filled = latest.select("usaf", "wban", "history_filled")
    return predict_next_day_level(latest, model, history_days).drop("next_level").join(filled, ["usaf", "wban"])
