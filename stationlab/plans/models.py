"""Model jobs over the observation table: climate clusters, temperature imputation, low-visibility scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import models
from stationlab.sources.tables import load_table


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "observations")


def station_climate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations grouped into four climate types by their monthly temperature profiles."""
    return models.station_climate_clusters(_observations(spark, tables_dir))


def temperature_imputation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation with a predicted temperature; missing and code temperatures filled."""
    observations = _observations(spark, tables_dir)
    model, climate = models.fit_temperature_model(observations)
    return models.impute_temperature(model, climate, observations)


def low_visibility_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation scored with its probability of visibility under 200."""
    observations = _observations(spark, tables_dir)
    model = models.fit_low_visibility_classifier(observations)
    return models.score_low_visibility(model, observations)
