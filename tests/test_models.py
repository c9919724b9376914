"""Models checked on held-out rows and on made-up stations with a known answer."""

import datetime as dt
import math
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from stationlab.layout import OBSERVATION_SCHEMA
from stationlab.operators import models
from stationlab.session import in_small_parts
from tests.support import tables_dir


def split(df, folds=5):
    h = F.pmod(F.xxhash64(*df.columns), F.lit(folds))
    return df.where(h != 0), df.where(h == 0)


def test_imputation_beats_the_spread_on_held_out_rows(spark):
    obs = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "observations.parquet"))
    train, test = split(obs)
    model, climate = models.fit_temperature_model(train)
    scored = models.impute_temperature(model, climate, test)
    assert scored.count() == test.count()
    stats = scored.where(~F.col("imputed")).agg(
        F.sqrt(F.avg((F.col("predicted_temp") - F.col("AirTemperature")) ** 2)).alias("rmse"),
        F.stddev("AirTemperature").alias("sd"),
    ).first()
    assert stats["rmse"] < 0.5 * stats["sd"]
    filled = scored.where(F.col("imputed"))
    assert filled.where(F.col("filled_temp").isNull()).count() == 0
    assert filled.count() == test.where(~((F.col("AirTemperature") > -999) & (F.col("AirTemperature") < 999))
                                        | F.col("AirTemperature").isNull()).count()


def made_up_observations(spark, n=4000):
    """Made-up rows: fog (visibility under 200) whenever the ceiling is low and the air is near saturation."""
    base = {f.name: None for f in OBSERVATION_SCHEMA.fields}
    rows = []
    for i in range(n):
        low_cloud = i % 7 < 2
        humid = i % 5 < 2
        fog = low_cloud and humid
        temp = 10.0 + (i % 13)
        dew = (temp - (0.5 if humid else 8.0)) * 10
        rows.append(base | {
            "WeatherStation": f"{i % 9:06d}", "WBAN": "99999", "ObservationDate": dt.date(1961, 1 + i % 12, 1 + i % 28),
            "ObservationHour": (i % 24) * 100, "SkyCeilingHeight": 150 if low_cloud else 9000,
            "AirTemperature": temp, "DewPoint": dew, "AtmosphericPressure": 1010.0 + i % 7,
            "WindDirection": (i * 37) % 360 + 1, "VisibilityDistance": 100 if fog else 12000 + i % 50,
        })
    # A few odd rows: unknown visibility, missing codes, no date.
    rows.append(base | {"WeatherStation": "", "WBAN": "", "VisibilityDistance": 999999, "AirTemperature": 999.9})
    rows.append(base | {"WeatherStation": "000001", "WBAN": "99999", "VisibilityDistance": None, "DewPoint": 9999.0})
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def test_classifier_learns_a_planted_signal(spark):
    obs = made_up_observations(spark)
    train, test = split(obs)
    model = models.fit_low_visibility_classifier(train)
    scored = model.transform(models.visibility_features(test).where(F.col("label").isNotNull()))
    assert BinaryClassificationEvaluator(labelCol="label").evaluate(scored) > 0.9
    out = models.score_low_visibility(model, obs)
    assert out.count() == obs.count()
    assert out.where(F.col("probability").isNull()).count() == 0
    assert out.where(F.col("low_visibility").isNull()).count() == 2


def test_clusters_separate_warm_and_cold_stations(spark):
    base = {f.name: None for f in OBSERVATION_SCHEMA.fields}
    rows = []
    # Made-up stations: three warm ones and three cold ones with a seasonal swing.
    for s in range(6):
        offset = 25.0 if s < 3 else -5.0
        for m in range(1, 13):
            for d in (1, 15):
                rows.append(base | {"WeatherStation": f"S{s}", "WBAN": "99999", "ObservationDate": dt.date(1962, m, d),
                                    "AirTemperature": offset + 8 * math.sin(m / 12 * 2 * math.pi) + s * 0.1})
    rows.append(base | {"WeatherStation": "S0", "WBAN": "99999", "ObservationDate": None, "AirTemperature": 999.9})
    out = {r.WeatherStation: r for r in models.station_climate_clusters(spark.createDataFrame(rows, OBSERVATION_SCHEMA), k=2).collect()}
    assert set(out) == {f"S{s}" for s in range(6)}
    assert len({out[f"S{s}"].cluster for s in range(3)}) == 1
    assert len({out[f"S{s}"].cluster for s in range(3, 6)}) == 1
    assert out["S0"].cluster != out["S3"].cluster
    assert all(r.n_months == 12 for r in out.values())


def test_profiles_fill_unobserved_months(spark):
    base = {f.name: None for f in OBSERVATION_SCHEMA.fields}
    rows = [base | {"WeatherStation": "A", "WBAN": "1", "ObservationDate": dt.date(1960, 1, 1), "AirTemperature": 2.0},
            base | {"WeatherStation": "A", "WBAN": "1", "ObservationDate": dt.date(1960, 7, 1), "AirTemperature": 20.0}]
    row = models.monthly_profiles(spark.createDataFrame(rows, OBSERVATION_SCHEMA)).first()
    assert row.m1 == 2.0 and row.m7 == 20.0 and row.m3 == 11.0 and row.n_months == 2


def test_climate_clusters_have_the_same_columns_for_few_stations(spark):
    rows = [(s, dt.date(1961, m, 1), float(t + m)) for s, t in (("A", 0), ("B", 10), ("C", 20)) for m in range(1, 13)]
    df = spark.createDataFrame(rows, "WeatherStation string, ObservationDate date, AirTemperature double")
    for stations in ([], ["A"], ["A", "B", "C"]):
        found = models.station_climate_clusters(df.where(F.col("WeatherStation").isin(stations)))
        assert found.columns == ["WeatherStation", "cluster", "n_months", "annual_mean", "coldest_month", "warmest_month"]
        assert len({r.cluster for r in found.collect()}) == len(stations)


def test_large_splits_are_dealt_in_small_parts(spark):
    rows = spark.range(0, 1000, 1, 2)
    assert in_small_parts(rows, 1000, 100).rdd.getNumPartitions() == 10
    assert in_small_parts(rows, 1000, 600) is rows
