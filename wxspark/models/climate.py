"""Spark ML jobs over the observation history.

* :func:`climate_clusters` - k-means on each place's monthly climate profile;
* :func:`temperature_forecast` - a regression from recent daily means to the
  next day's mean temperature, trained on all places at once;
* :func:`impute_missing_measures` - regressors that fill missing wind
  direction and visibility from the other measures of the same row.

Features are built with DataFrame aggregates and windows partitioned by place
over one row per place and day, so no window sees raw rows of a busy place.
Training uses Spark ML estimators, which run distributed over the partitions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxspark.functions.time import utc_day
from wxspark.functions.units import kelvin_to_celsius, ms_to_kmh
from wxspark.operators.stats import TEMP_LIMITS
from wxspark.operators.summary import complete_rows, is_complete

PLACE = ["latitude", "longitude"]
MONTHS = list(range(1, 13))


def monthly_profiles(history: DataFrame) -> DataFrame:
    """Per place: mean temperature, humidity and wind for each calendar month.

    Months without rows take the place's overall mean, so every place has a
    full 36-value profile.
    """
    rows = plausible_rows(history).select(
        *PLACE,
        F.month(utc_day("dt")).alias("_m"),
        kelvin_to_celsius("temp").alias("t"),
        F.col("humidity").alias("h"),
        ms_to_kmh("wind_speed").alias("w"),
    )
    pivoted = rows.groupBy(*PLACE).pivot("_m", MONTHS).agg(F.avg("t").alias("t"), F.avg("h").alias("h"), F.avg("w").alias("w"))
    overall = rows.groupBy(*PLACE).agg(
        F.avg("t").alias("_t"), F.avg("h").alias("_h"), F.avg("w").alias("_w"), F.count(F.lit(1)).alias("n_obs")
    )
    prof = pivoted.join(overall, PLACE)
    filled = [F.coalesce(F.col(f"{m}_{v}"), F.col(f"_{v}")).alias(f"{v}{m:02d}") for v in "thw" for m in MONTHS]
    return prof.select(*PLACE, "n_obs", *filled)


def climate_clusters(history: DataFrame, k: int = 4, seed: int = 17) -> DataFrame:
    """Cluster places into ``k`` climate types from standardised monthly profiles.

    Columns: ``latitude, longitude, cluster, n_obs`` and the place's annual mean
    temperature, humidity and wind.
    """
    prof = monthly_profiles(history)
    features = [f"{v}{m:02d}" for v in "thw" for m in MONTHS]
    n_places = prof.count()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=max(1, min(k, n_places)), seed=seed),
    ])
    model = pipeline.fit(prof)
    out = model.transform(prof)

    def mean_of(v: str):
        return sum(F.col(f"{v}{m:02d}") for m in MONTHS) / F.lit(12.0)

    return out.select(
        *PLACE,
        F.col("cluster").cast("int").alias("cluster"),
        "n_obs",
        mean_of("t").alias("annual_temp_celsius"),
        mean_of("h").alias("annual_humidity"),
        mean_of("w").alias("annual_wind_speed_kmph"),
    )


def plausible_rows(history: DataFrame) -> DataFrame:
    """Complete rows whose temperature is physically plausible in Kelvin.

    Rows an older loader stored in Celsius and sensor glitches would otherwise
    dominate squared-error training.
    """
    return complete_rows(history).filter(F.col("temp").between(*TEMP_LIMITS))


def daily_place_features(history: DataFrame) -> DataFrame:
    """One row per place and UTC day: mean temperature, lagged means and season terms.

    ``target`` is the next calendar day's mean (NULL when that day has no rows).
    """
    daily = (
        plausible_rows(history)
        .select(*PLACE, utc_day("dt").alias("day"), kelvin_to_celsius("temp").alias("t"), "humidity", "pressure")
        .groupBy(*PLACE, "day")
        .agg(F.avg("t").alias("mean_t"), F.avg("humidity").alias("mean_h"), F.avg("pressure").alias("mean_p"))
    )
    w = Window.partitionBy(*PLACE).orderBy("day")
    doy = F.dayofyear("day") * F.lit(2 * math.pi / 365.25)
    nxt = daily.select(*PLACE, F.date_sub("day", 1).alias("day"), F.col("mean_t").alias("target"))
    feats = daily.withColumns({
        "lag1": F.coalesce(F.lag("mean_t", 1).over(w), F.col("mean_t")),
        "lag2": F.coalesce(F.lag("mean_t", 2).over(w), F.lag("mean_t", 1).over(w), F.col("mean_t")),
        "season_sin": F.sin(doy),
        "season_cos": F.cos(doy),
        "abs_lat": F.abs("latitude"),
    })
    return feats.join(nxt, [*PLACE, "day"], "left")


FORECAST_FEATURES = ["mean_t", "lag1", "lag2", "mean_h", "mean_p", "season_sin", "season_cos", "abs_lat"]


def fit_forecaster(features: DataFrame):
    """Fit the next-day regression on rows that have a next-day target."""
    train = features.filter(F.col("target").isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="target", predictionCol="prediction", regParam=0.01),
    ])
    return pipeline.fit(train)


def temperature_forecast(history: DataFrame) -> DataFrame:
    """Each place's predicted mean temperature for the day after its last day."""
    feats = daily_place_features(history)
    model = fit_forecaster(feats)
    last = feats.withColumn(
        "_last", F.max("day").over(Window.partitionBy(*PLACE))
    ).filter(F.col("day") == F.col("_last"))
    return model.transform(last).select(
        *PLACE,
        F.col("day").alias("last_day"),
        F.date_add("day", 1).alias("forecast_day"),
        F.col("mean_t").alias("last_avg_temp_celsius"),
        F.col("prediction").alias("predicted_avg_temp_celsius"),
    )


#: Measures that the imputation learns to fill, and the inputs it learns from.
IMPUTED = ["wind_deg", "visibility"]
IMPUTE_INPUTS = ["temp", "humidity", "pressure", "wind_speed", "clouds_all", "latitude", "longitude", "_hour"]


def _usable(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def _learned_values() -> dict[str, Column]:
    """What the models predict: a direction as sine and cosine, so that 350 and 10 degrees average to north."""
    angle = F.radians("wind_deg")
    return {"_sine": F.sin(angle), "_cosine": F.cos(angle), "_distance": F.col("visibility")}


def _predicted_measures() -> dict[str, Column]:
    direction = F.degrees(F.atan2("_pred_sine", "_pred_cosine"))
    return {
        "wind_deg": F.pmod(direction + F.lit(360.0), F.lit(360.0)),
        "visibility": F.greatest(F.col("_pred_distance"), F.lit(0.0)),
    }


def impute_missing_measures(history: DataFrame, seed: int = 11) -> DataFrame:
    """Fill missing ``wind_deg`` and ``visibility`` with learned predictions.

    Gradient-boosted regressors are trained on complete rows; rows whose measure is
    missing but whose inputs are present get the prediction.  Returns every history row
    with the filled columns, ``imputed`` (the names filled) and ``complete_after``
    (whether the row now counts in the summary).
    """
    base = history.withColumn("_hour", F.floor(F.pmod("dt", F.lit(86400)) / 3600).cast("double"))
    assembler = VectorAssembler(inputCols=IMPUTE_INPUTS, outputCol="_features")
    train = assembler.transform(complete_rows(base).withColumns(_learned_values()))
    inputs_ok = reduce(Column.__and__, map(_usable, IMPUTE_INPUTS))
    need = inputs_ok & ~reduce(Column.__and__, map(_usable, IMPUTED))
    scored = assembler.transform(base.filter(need))
    for target in _learned_values():
        model = GBTRegressor(featuresCol="_features", labelCol=target, predictionCol=f"_pred{target}", maxIter=20, seed=seed)
        scored = model.fit(train).transform(scored)
    predicted = _predicted_measures()
    names = F.array(*[F.when(~_usable(c), F.lit(c)) for c in IMPUTED])
    scored = scored.withColumn("imputed", F.filter(names, lambda x: x.isNotNull()))
    scored = scored.withColumns({c: F.when(_usable(c), F.col(c)).otherwise(predicted[c]) for c in IMPUTED})
    kept = base.filter(~need).withColumn("imputed", F.array().cast("array<string>"))
    columns = [*history.columns, "imputed"]
    result = kept.select(*columns).unionByName(scored.select(*columns))
    return result.withColumn("complete_after", is_complete(result))
