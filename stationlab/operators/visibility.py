"""Low-visibility analytics.

A row is low-visibility when ``VisibilityDistance < below``; 200 itself,
NULL and the 999999 code never are.  Station groups use the station id as
exact text and ignore WBAN (so every site under the placeholder id 999999
merges) unless the operator says it works per site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.fields import day_number, year_of
from stationlab.operators.filters import low_visibility

# Visibility bands: label, lowest and highest value (both inclusive).
VISIBILITY_BANDS = (
    ("0-199", 0, 199),
    ("200-999", 200, 999),
    ("1000-4999", 1000, 4999),
    ("5000-9999", 5000, 9999),
)
VISIBILITY_TOP_BAND = "10000+"
VISIBILITY_MISSING = 999999


def low_visibility_counts(df: DataFrame, below: int = 200) -> DataFrame:
    """Rows per station, visibility distance and year (a NULL year is its own group)."""
    return (
        low_visibility(df, below)
        .groupBy("WeatherStation", "VisibilityDistance", year_of().alias("Year"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def low_visibility_top(df: DataFrame, below: int = 200, k: int = 10) -> DataFrame:
    """The first ``k`` groups of ``low_visibility_counts``, latest year first.

    Ties on the year break by station and then distance, so the answer is
    deterministic.  ``orderBy`` directly followed by ``limit`` plans as a
    top-k (``TakeOrderedAndProject``): each task keeps only its best ``k``.
    """
    counts = low_visibility_counts(df, below)
    return counts.orderBy(
        F.col("Year").desc_nulls_last(), F.col("WeatherStation").asc(), F.col("VisibilityDistance").asc()
    ).limit(k)


def low_visibility_days(df: DataFrame, below: int = 200) -> DataFrame:
    """Distinct days with a low-visibility row, per station and year."""
    days = low_visibility(df, below).where(F.col("ObservationDate").isNotNull())
    return days.groupBy("WeatherStation", year_of().alias("Year")).agg(
        F.count_distinct("ObservationDate").alias("n_days")
    )


def low_visibility_counts_by_site(df: DataFrame, below: int = 200) -> DataFrame:
    """Rows and distinct days per site (station id and WBAN together) and year."""
    return (
        low_visibility(df, below)
        .groupBy("WeatherStation", "WBAN", year_of().alias("Year"))
        .agg(F.count(F.lit(1)).alias("count"), F.count_distinct("ObservationDate").alias("n_days"))
    )


def low_visibility_station_rank(df: DataFrame, below: int = 200, k: int = 10) -> DataFrame:
    """Stations ranked within each year by low-visibility days (dense rank, ties kept), ranks up to ``k``.

    The ranking window runs over the per-station totals, one row per station
    and year, never over raw observations.
    """
    days = low_visibility_days(df, below)
    w = Window.partitionBy("Year").orderBy(F.col("n_days").desc())
    ranked = days.withColumn("rank", F.dense_rank().over(w))
    return ranked.where(F.col("rank") <= k).select("Year", "WeatherStation", "n_days", "rank")


def consecutive_low_visibility_runs(df: DataFrame, below: int = 200) -> DataFrame:
    """Maximal runs of consecutive calendar days with low visibility, per station.

    Days are first reduced to one row per station and day, so the window
    partition of a station holds at most one row per calendar day however
    many observations it has.  Consecutive days share ``day - row_number``.
    """
    days = (
        low_visibility(df, below)
        .where(F.col("ObservationDate").isNotNull())
        .select("WeatherStation", "ObservationDate")
        .distinct()
    )
    w = Window.partitionBy("WeatherStation").orderBy("ObservationDate")
    islands = days.withColumn("island", day_number() - F.row_number().over(w))
    return islands.groupBy("WeatherStation", "island").agg(
        F.min("ObservationDate").alias("run_start"),
        F.max("ObservationDate").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
    ).drop("island")


def visibility_histogram(df: DataFrame) -> DataFrame:
    """Rows per visibility band, with NULL and the missing code as bands of their own."""
    v = F.col("VisibilityDistance")
    band = F.when(v.isNull(), F.lit("null")).when(v == F.lit(VISIBILITY_MISSING), F.lit("missing"))
    # Bands are contiguous, so each needs only its upper bound once the lower ones are taken.
    for label, _lo, hi in VISIBILITY_BANDS:
        band = band.when(v <= F.lit(hi), F.lit(label))
    band = band.otherwise(F.lit(VISIBILITY_TOP_BAND))
    counts = df.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_rows"))
    # The window runs over the handful of band totals, not over observations.
    total = F.sum("n_rows").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("share", F.col("n_rows") / total)


# Sky-ceiling bands in metres: label and highest value (inclusive), in order;
# 22000 means no ceiling and 99999 is the missing code.
CEILING_BANDS = (("0-299", 299), ("300-999", 999), ("1000-2999", 2999), ("3000-21999", 21999))
CEILING_UNLIMITED = 22000
CEILING_MISSING = 99999


def visibility_by_ceiling(df: DataFrame, below: int = 200) -> DataFrame:
    """Per sky-ceiling band: rows with a known visibility, low-visibility rows among them, and their share.

    Relates fog to low cloud.  Visibility is known when it is neither NULL
    nor the 999999 code.
    """
    c = F.col("SkyCeilingHeight")
    band = F.when(c.isNull(), F.lit("null")).when(c == F.lit(CEILING_MISSING), F.lit("missing"))
    band = band.when(c == F.lit(CEILING_UNLIMITED), F.lit("unlimited"))
    for label, hi in CEILING_BANDS:
        band = band.when(c <= F.lit(hi), F.lit(label))
    band = band.otherwise(F.lit("other"))
    v = F.col("VisibilityDistance")
    known = df.where(v.isNotNull() & (v != F.lit(VISIBILITY_MISSING)))
    counts = known.groupBy(band.alias("ceiling_band")).agg(
        F.count(F.lit(1)).alias("n_known"), F.count(F.when(v < F.lit(below), F.lit(1))).alias("n_low")
    )
    return counts.withColumn("share_low", F.col("n_low") / F.col("n_known"))


def low_cloud_fog_days(df: DataFrame, below: int = 200, ceiling_below: int = 300) -> DataFrame:
    """Per station and year: days with low visibility, and days with it under a low ceiling.

    A fog day has an observation with visibility under ``below`` and a sky
    ceiling under ``ceiling_below`` at the same time (the ceiling's missing
    code 99999 and its "unlimited" 22000 are never low).  Days are reduced
    to one row per station and day before they are counted.
    """
    c = F.col("SkyCeilingHeight")
    rows = low_visibility(df, below).where(F.col("ObservationDate").isNotNull())
    daily = rows.groupBy("WeatherStation", year_of().alias("Year"), "ObservationDate").agg(
        F.max(F.coalesce(c < F.lit(ceiling_below), F.lit(False))).alias("fog")
    )
    return daily.groupBy("WeatherStation", "Year").agg(
        F.count(F.lit(1)).alias("low_visibility_days"),
        F.count(F.when(F.col("fog"), F.lit(1))).alias("fog_days"),
    )
