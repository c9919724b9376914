"""Checks that mark observations whose temperature cannot be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.fields import day_number, is_usable, valid_temperature
from stationlab.layout import MISSING_CODES
from stationlab.session import written

TIME = ("WeatherStation", "WBAN", "ObservationDate", "ObservationHour")
FLAGS = ("dew_point_above", "conflict", "spike")
BLOCK_MINUTES = 32 * 24 * 60  # a window holds the times of about a month of one site


def tenths(c: str) -> Column:
    """A temperature in degrees as whole tenths, so that comparisons are exact."""
    return F.round(F.col(c) * 10).cast("int")


def is_clock_time(c: str = "ObservationHour") -> Column:
    """True for a real time of day written as HHMM."""
    return F.col(c).between(0, 2359) & (F.col(c) % 100 < 60)


def doubtful_times(df: DataFrame, within: int, jump: int) -> DataFrame:
    """Times of a site with different temperatures ('conflict'), or one far from those just before and after ('spike').

    Repeats of a time merge before the shuffle.  The times of a site are then cut
    into blocks of about a month; those within ``within`` minutes of a block's
    edge are also in the block beyond it, so no window holds a site's whole series.
    """
    times = (
        df.where(valid_temperature() & F.col("ObservationDate").isNotNull() & is_clock_time())
        .groupBy(*TIME)
        .agg(F.min(tenths("AirTemperature")).alias("low"), F.max(tenths("AirTemperature")).alias("high"))
    )
    minute = day_number().cast("long") * 1440 + F.floor(F.col("ObservationHour") / 100) * 60 + F.col("ObservationHour") % 100
    times = written(times.withColumn("minute", minute), "times")
    conflicts = times.where("low < high").select(*TIME, F.lit(True).alias("conflict"), F.lit(False).alias("spike"))

    own = F.floor(F.col("minute") / BLOCK_MINUTES)
    reached = F.array_distinct(F.array(*[F.floor((F.col("minute") + d) / BLOCK_MINUTES) for d in (0, -within, within)]))
    series = Window.partitionBy("WeatherStation", "WBAN", "block").orderBy("minute")
    around = [(step(F.struct("minute", "low")).over(series)).alias(name) for name, step in (("before", F.lag), ("after", F.lead))]
    rises = [F.col("low") - F.col(f"{name}.low") for name in ("before", "after")]
    is_close = (F.col("minute") - F.col("before.minute") <= within) & (F.col("after.minute") - F.col("minute") <= within)
    spikes = (
        times.where("low = high")
        .withColumn("block", F.explode(reached))
        .select("*", *around)
        .where((F.col("block") == own) & is_close & ((F.least(*rises) > jump) | (F.greatest(*rises) < -jump)))
        .select(*TIME, F.lit(False).alias("conflict"), F.lit(True).alias("spike"))
    )
    return written(conflicts.union(spikes), "doubtful-times")


def flag_temperatures(df: DataFrame, within: int = 180, jump: float = 10.0) -> DataFrame:
    """Every row of ``df`` with three flags that tell why its air temperature is doubtful.

    ``dew_point_above``: the dew point is higher than the temperature, which is
    impossible.  ``conflict``: another row of the same site and time has a
    different temperature.  ``spike``: the site's temperatures just before and
    just after, each at most ``within`` minutes away, are both over ``jump``
    degrees lower or both over ``jump`` degrees higher.  Rows without a valid temperature
    have no flag; rows without a date or a real time can only have the first.
    """
    doubtful = doubtful_times(df, within, round(jump * 10))
    is_valid = F.coalesce(valid_temperature(), F.lit(False))
    dew = is_usable("DewPoint", MISSING_CODES["DewPoint"]) & (F.col("DewPoint").cast("double") > F.round(F.col("AirTemperature") * 10))
    return df.join(doubtful, list(TIME), "left").select(
        *[df[c] for c in df.columns],
        (is_valid & F.coalesce(dew, F.lit(False))).alias("dew_point_above"),
        *[(is_valid & F.coalesce(F.col(c), F.lit(False))).alias(c) for c in ("conflict", "spike")],
    )
