"""Models learned from the observation table with Spark MLlib.

Fitting is distributed: k-means runs over one feature row per station, and
the linear and logistic regressions make passes over all training rows with
tree aggregation of their gradient or normal-equation statistics.  Features
are built with built-in column expressions only, and no row leaves the
executors.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions.fields import is_usable, valid_temperature
from stationlab.layout import MISSING_CODES
from stationlab.session import in_small_parts

MONTHS = tuple(range(1, 13))


def _usable(name: str) -> Column:
    return is_usable(name, MISSING_CODES[name])


def _cyclic(value: Column, period: float, prefix: str) -> list[Column]:
    angle = value * F.lit(2 * math.pi / period)
    return [F.coalesce(F.sin(angle), F.lit(0.0)).alias(f"{prefix}_sin"),
            F.coalesce(F.cos(angle), F.lit(0.0)).alias(f"{prefix}_cos")]


def _with_default(value: Column, usable: Column, name: str) -> list[Column]:
    """A numeric feature (0 where unusable) and a 0/1 column saying it was unusable."""
    return [F.when(usable, value).otherwise(F.lit(0.0)).cast("double").alias(name),
            F.when(usable, F.lit(0.0)).otherwise(F.lit(1.0)).alias(f"{name}_missing")]


def monthly_profiles(df: DataFrame) -> DataFrame:
    """One row per station: mean valid temperature of each calendar month (m1..m12).

    Months a station never reported take the mean of the months it has, so
    every profile is complete; ``n_months`` says how many were observed.
    The pivot lists its twelve values, so it needs no pass to find them.
    """
    rows = df.where(valid_temperature() & F.col("ObservationDate").isNotNull())
    keyed = rows.withColumn("Month", F.month("ObservationDate"))
    pivoted = keyed.groupBy("WeatherStation").pivot("Month", list(MONTHS)).agg(F.avg("AirTemperature"))
    months = [F.col(str(m)) for m in MONTHS]
    observed = sum((F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in months), F.lit(0))
    total = sum((F.coalesce(c, F.lit(0.0)) for c in months), F.lit(0.0))
    mean = total / observed
    return pivoted.select(
        "WeatherStation",
        *[F.coalesce(F.col(str(m)), mean).alias(f"m{m}") for m in MONTHS],
        observed.cast("int").alias("n_months"),
        mean.alias("annual_mean"),
    )


def station_climate_clusters(df: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Stations grouped into ``k`` climate types by k-means over their twelve monthly means.

    Output: station, cluster id, observed months, annual mean, and its
    coldest and warmest monthly means.  With fewer stations than ``k`` every
    station forms its own cluster; a single station is cluster 0.
    """
    # One row per station, reused by the count, the k-means passes and the final assignment.
    profiles = monthly_profiles(df).persist()
    n_stations = profiles.count()
    features = [f"m{m}" for m in MONTHS]
    if n_stations < 2:  # nothing to tell apart
        clustered = profiles.withColumn("prediction", F.lit(0))
    else:
        assembled = VectorAssembler(inputCols=features, outputCol="features").transform(profiles)
        model = KMeans(k=min(k, n_stations), seed=seed, maxIter=max_iter, featuresCol="features").fit(assembled)
        clustered = model.transform(assembled)
    return clustered.select(
        "WeatherStation",
        F.col("prediction").cast("int").alias("cluster"),
        "n_months",
        "annual_mean",
        F.least(*[F.col(c) for c in features]).alias("coldest_month"),
        F.greatest(*[F.col(c) for c in features]).alias("warmest_month"),
    )


# --- air temperature -------------------------------------------------------------

TEMPERATURE_FEATURES = (
    "dew", "dew_missing", "pressure", "pressure_missing", "clim", "clim_missing",
    "doy_sin", "doy_cos", "hour_sin", "hour_cos",
)


def station_month_climate(df: DataFrame) -> DataFrame:
    """Mean valid temperature per station and calendar month (the station's typical value)."""
    rows = df.where(valid_temperature() & F.col("ObservationDate").isNotNull())
    return rows.groupBy("WeatherStation", F.month("ObservationDate").alias("Month")).agg(
        F.avg("AirTemperature").alias("clim")
    )


def temperature_features(df: DataFrame, climate: DataFrame) -> DataFrame:
    """The observation rows with the regression features added.

    The station-month climate is joined on (station, month); adaptive
    execution broadcasts it when it is small, or splits skewed keys.
    """
    keyed = df.withColumn("Month", F.month("ObservationDate"))
    joined = keyed.join(climate, ["WeatherStation", "Month"], "left")
    dew = F.col("DewPoint").cast("double") / F.lit(10.0)
    hour = F.floor(F.col("ObservationHour") / 100) + (F.col("ObservationHour") % 100) / F.lit(60.0)
    return joined.select(
        "*",
        *_with_default(dew, _usable("DewPoint"), "dew"),
        *_with_default(F.col("AtmosphericPressure") - F.lit(1013.0), _usable("AtmosphericPressure"), "pressure"),
        *_with_default(F.col("clim"), F.col("clim").isNotNull(), "clim_f"),
        *_cyclic(F.dayofyear("ObservationDate"), 365.25, "doy"),
        *_cyclic(hour, 24.0, "hour"),
    ).drop("clim").withColumnRenamed("clim_f", "clim").withColumnRenamed("clim_f_missing", "clim_missing")


def fit_temperature_model(train: DataFrame, reg: float = 1e-3) -> tuple[PipelineModel, DataFrame]:
    """A linear model of air temperature fitted on the rows with a valid temperature.

    Returns the fitted pipeline and the station-month climate it uses as a
    feature (computed from the same training rows).
    """
    # One row per station and month, reused by fitting and by every later scoring pass.
    climate = station_month_climate(train).persist()
    rows = temperature_features(train.where(valid_temperature()), climate)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(TEMPERATURE_FEATURES), outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="AirTemperature", regParam=reg, solver="normal"),
    ])
    return pipeline.fit(rows), climate


def impute_temperature(model: PipelineModel, climate: DataFrame, df: DataFrame) -> DataFrame:
    """Every row with its prediction; missing or code temperatures are filled with it."""
    scored = model.transform(temperature_features(df, climate))
    valid = valid_temperature()
    return scored.select(
        "WeatherStation", "WBAN", "ObservationDate", "ObservationHour", "AirTemperature",
        F.col("prediction").alias("predicted_temp"),
        F.when(valid, F.col("AirTemperature")).otherwise(F.col("prediction")).alias("filled_temp"),
        F.when(valid, F.lit(False)).otherwise(F.lit(True)).alias("imputed"),
    )


# --- low visibility ---------------------------------------------------------------

VISIBILITY_FEATURES = (
    "ceiling", "ceiling_missing", "spread", "spread_missing", "pressure", "pressure_missing",
    "wind_sin", "wind_cos", "doy_sin", "doy_cos", "hour_sin", "hour_cos",
)
VISIBILITY_INPUTS = (
    "VisibilityDistance", "SkyCeilingHeight", "AirTemperature", "DewPoint", "AtmosphericPressure",
    "WindDirection", "ObservationDate", "ObservationHour",
)


def visibility_features(df: DataFrame, below: int = 200) -> DataFrame:
    """The observation rows with classifier features and the label (NULL when visibility is unknown)."""
    vis = F.col("VisibilityDistance")
    known = _usable("VisibilityDistance")
    spread_ok = valid_temperature() & _usable("DewPoint")
    wind_ok = _usable("WindDirection")
    wind = F.when(wind_ok, F.col("WindDirection").cast("double"))
    hour = F.floor(F.col("ObservationHour") / 100) + (F.col("ObservationHour") % 100) / F.lit(60.0)
    return df.select(
        "*",
        F.when(known, (vis < F.lit(below)).cast("double")).alias("label"),
        *_with_default(F.col("SkyCeilingHeight") / F.lit(1000.0), _usable("SkyCeilingHeight"), "ceiling"),
        *_with_default(F.col("AirTemperature") - F.col("DewPoint") / F.lit(10.0), spread_ok, "spread"),
        *_with_default(F.col("AtmosphericPressure") - F.lit(1013.0), _usable("AtmosphericPressure"), "pressure"),
        *_cyclic(wind, 360.0, "wind"),
        *_cyclic(F.dayofyear("ObservationDate"), 365.25, "doy"),
        *_cyclic(hour, 24.0, "hour"),
    )


def fit_low_visibility_classifier(train: DataFrame, below: int = 200, reg: float = 1e-3) -> PipelineModel:
    """Logistic regression for visibility under ``below``, classes weighted to balance.

    Rows whose visibility is unknown (NULL or the missing code) do not train.
    Every step of the fit reads all features again, so they are held in small parts.
    """
    rows = visibility_features(train, below).where(F.col("label").isNotNull())
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = stats["n"], stats["pos"] or 0.0
    w_pos = (n - pos) / pos if pos else 1.0
    rows = visibility_features(in_small_parts(train.select(*VISIBILITY_INPUTS), n), below).where(F.col("label").isNotNull())
    weighted = rows.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(w_pos)).otherwise(F.lit(1.0)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(VISIBILITY_FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg, maxIter=100),
    ])
    return pipeline.fit(weighted)


def score_low_visibility(model: PipelineModel, df: DataFrame, below: int = 200) -> DataFrame:
    """Every row with its probability of low visibility and the predicted class."""
    scored = model.transform(visibility_features(df, below))
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "WeatherStation", "WBAN", "ObservationDate", "ObservationHour", "VisibilityDistance",
        F.col("label").cast("int").alias("low_visibility"),
        probability.alias("probability"),
        F.col("prediction").cast("int").alias("predicted"),
    )
