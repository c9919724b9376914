"""Climate series over many sites: the world's mean anomaly, and series corrected for sudden shifts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.fields import valid_temperature
from stationlab.operators.nearby import SITE, median_nearby, placed, with_nearby
from stationlab.session import written


def month_start() -> Column:
    return F.trunc("ObservationDate", "month").alias("month")


def global_anomaly(df: DataFrame, cell_degrees: int = 5, least_years: int = 10) -> DataFrame:
    """The world's mean temperature anomaly per month, each region counted by its area.

    A site's anomaly is its monthly mean less its average for that calendar
    month, given at least ``least_years`` such means.  Sites are averaged within
    cells of ``cell_degrees``, and cells weighted by the cosine of their central
    latitude, so many sites in one region count no more than a single one.
    """
    row, column = (F.floor(F.col(c) / cell_degrees).alias(name) for c, name in (("Latitude", "row"), ("Longitude", "column")))
    monthly = (
        placed(df)
        .where(valid_temperature() & (F.col("Latitude") < 90))
        .groupBy("WeatherStation", "WBAN", row, column, month_start())
        .agg(F.avg("AirTemperature").alias("mean"))
    )
    usual = Window.partitionBy("WeatherStation", "WBAN", "row", "column", F.month("month"))
    anomalies = monthly.select(
        "month", "row", "column", (F.col("mean") - F.avg("mean").over(usual)).alias("anomaly"), F.count("mean").over(usual).alias("years")
    ).where(F.col("years") >= least_years)
    cells = anomalies.groupBy("month", "row", "column").agg(F.count("anomaly").alias("sites"), F.avg("anomaly").alias("anomaly"))
    weight = F.cos(F.radians((F.col("row") + 0.5) * cell_degrees))
    return cells.groupBy("month").agg(
        F.sum("sites").alias("n_sites"),
        F.count("anomaly").alias("n_cells"),
        (F.sum(F.col("anomaly") * weight) / F.sum(weight)).alias("anomaly"),
    )


def find_shifts(series: np.ndarray, least_months: int, threshold: float, least_shift: float) -> list[tuple[int, float]]:
    """Where a series changes its level, as (first position after the change, test statistic).

    The standard normal homogeneity test finds the clearest change; both sides
    are then searched again.
    """
    found, open_parts = [], [(0, len(series))]
    while open_parts:
        start, end = open_parts.pop()
        part, n = series[start:end], end - start
        if n < 2 * least_months or np.ptp(part) < 1e-9:
            continue
        z = (part - part.mean()) / part.std(ddof=1)
        k = np.arange(least_months, n - least_months + 1)
        before = np.cumsum(z)[k - 1]
        statistic = before**2 / k + before**2 / (n - k)  # z sums to zero, so both sides have the same sum
        best = int(np.argmax(statistic))
        middle = start + int(k[best])
        if statistic[best] > threshold and abs(series[start:middle].mean() - series[middle:end].mean()) >= least_shift:
            found.append((middle, float(statistic[best])))
            open_parts += [(start, middle), (middle, end)]
    return sorted(found)


def correct_shifts(least_months: int, threshold: float, least_shift: float):
    """A function from a site's months to the same months with their correction and any shift that starts there."""

    def correct(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month", ignore_index=True)
        compared = np.flatnonzero(rows["difference"].notna())
        series = rows["difference"].to_numpy(float)[compared]
        shifts = find_shifts(series, least_months, threshold, least_shift)
        edges = [0, *(place for place, _ in shifts), len(series)]
        levels = [series[a:b].mean() for a, b in zip(edges, edges[1:])] if len(series) else [0.0]
        starts = [compared[place] for place, _ in shifts]
        part = np.searchsorted(starts, np.arange(len(rows)), "right")
        rows["correction"] = levels[-1] - np.array(levels)[part]
        rows["shift"], rows["statistic"] = np.nan, np.nan
        rows.loc[starts, "shift"] = np.diff(levels)
        rows.loc[starts, "statistic"] = [s for _, s in shifts]
        return rows.drop(columns="difference")

    return correct


def homogenize(
    df: DataFrame,
    radius_km: float = 1500.0,
    least_neighbours: int = 2,
    least_months: int = 12,
    threshold: float = 12.0,
    least_shift: float = 0.5,
) -> DataFrame:
    """Monthly temperatures of each site, corrected for sudden shifts that its neighbours don't share.

    A month's anomaly is compared with the median anomaly of all sites within
    ``radius_km``, given at least ``least_neighbours``.  Weather moves a whole
    region and leaves this difference unchanged; a new instrument or place
    shifts it.  Each stretch between shifts is moved to the level of the last one.  A shift needs
    ``least_months`` compared months on both sides, a test statistic over ``threshold`` and
    a size of ``least_shift`` degrees: a neighbour's own shift moves the median a little.

    Returns one row per site and month: ``temperature``, ``n_neighbours``, ``correction``
    and ``corrected``; ``shift`` and ``statistic`` are set in the first month
    after a shift.  A site is a station and WBAN at the place where it reported
    most.  Sites without a place, or with too few neighbours, get no correction.
    A task holds the months of one site at a time.
    """
    key = ("WeatherStation", "WBAN")
    valid = df.where(F.col("ObservationDate").isNotNull() & valid_temperature())
    monthly = valid.groupBy(*key, month_start()).agg(F.avg("AirTemperature").alias("temperature"))
    usual = Window.partitionBy(*key, F.month("month"))
    monthly = written(monthly.withColumn("anomaly", F.col("temperature") - F.avg("temperature").over(usual)), "monthly-means")
    counts = placed(valid).groupBy(*SITE).count()
    place = F.max_by(F.struct("Latitude", "Longitude"), F.struct("count", "Latitude", "Longitude")).alias("place")
    sites = counts.groupBy(*key).agg(place).select(*key, "place.*")
    anomalies = monthly.join(sites, [*key]).select(*SITE, F.col("month").alias("time"), F.col("anomaly").alias("value"))
    around = with_nearby(anomalies, radius_km, "year", median_nearby).select(
        *key, F.col("time").alias("month"), "n_neighbours", F.col("around").alias("reference")
    )
    compared = monthly.join(around, [*key, "month"], "left").select(
        *key,
        "month",
        "temperature",
        F.coalesce("n_neighbours", F.lit(0)).cast("long").alias("n_neighbours"),
        F.when(F.col("n_neighbours") >= least_neighbours, F.col("anomaly") - F.col("reference")).alias("difference"),
    )
    schema = "WeatherStation string, WBAN string, month date, temperature double, n_neighbours long, correction double, shift double, statistic double"
    corrected = compared.groupBy(*key).applyInPandas(correct_shifts(least_months, threshold, least_shift), schema)
    return corrected.select(
        *key, "month", "temperature", "n_neighbours", "correction",
        (F.col("temperature") + F.col("correction")).alias("corrected"), "shift", "statistic",
    )
