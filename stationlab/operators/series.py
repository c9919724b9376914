"""Operators over the time series of each station site (station id and WBAN).

Rows are reduced to one per site and day, month or clock time before any window,
so a window never holds more than a site's calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.fields import is_usable, valid_temperature, year_of
from stationlab.layout import MISSING_CODES

SITE = ("WeatherStation", "WBAN")


def _dated_valid(df: DataFrame) -> DataFrame:
    return df.where(F.col("ObservationDate").isNotNull() & valid_temperature())


def daily_temperature_gap_fill(df: DataFrame, max_gap: int = 5) -> DataFrame:
    """A daily temperature series per site from its first to its last day, short gaps interpolated.

    Each observed day brings the days up to the next observed one.  In a gap of
    at most ``max_gap`` days they lie on the straight line between both
    ('filled'); in a longer one they are NULL ('missing').
    """
    daily = _dated_valid(df).groupBy(*SITE, "ObservationDate").agg(F.avg("AirTemperature").alias("mean"))
    ahead = Window.partitionBy(*SITE).orderBy("ObservationDate")
    spans = daily.withColumn("next", F.lead(F.struct("ObservationDate", "mean")).over(ahead))
    gap = F.datediff("next.ObservationDate", "ObservationDate")
    steps = F.explode(F.sequence(F.lit(0), F.coalesce(gap - 1, F.lit(0))))
    line = F.col("mean") + (F.col("next.mean") - F.col("mean")) * F.col("step") / gap
    is_short = gap - 1 <= max_gap
    return spans.withColumn("step", steps).select(
        *SITE,
        F.date_add("ObservationDate", F.col("step")).alias("ObservationDate"),
        F.when(F.col("step") == 0, F.col("mean")).when(is_short, line).alias("temperature"),
        F.when(F.col("step") == 0, "observed").when(is_short, "filled").otherwise("missing").alias("source"),
    )


def temperature_series_breaks(df: DataFrame, least_months: int = 12) -> DataFrame:
    """The month where each site's temperature shifts most, by the standard normal homogeneity test.

    The series are monthly means less the site's usual value for that calendar
    month.  Running sums give the mean before and after every month in one
    pass.  At least ``least_months`` months stand on either side.  Sites with a
    shorter or a constant series are left out.
    """
    month = F.trunc("ObservationDate", "month")
    monthly = _dated_valid(df).groupBy(*SITE, month.alias("month")).agg(F.avg("AirTemperature").alias("mean"))
    site, calendar = Window.partitionBy(*SITE), Window.partitionBy(*SITE, F.month("month"))
    so_far = site.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    anomalies = monthly.select(*SITE, "month", (F.col("mean") - F.avg("mean").over(calendar)).alias("anomaly"))
    x, n, k = F.col("anomaly"), F.col("n"), F.col("k")
    scored = (
        anomalies.select(
            "*",
            F.count(x).over(site).alias("n"),
            F.avg(x).over(site).alias("centre"),
            F.stddev_samp(x).over(site).alias("spread"),
            (F.min(x).over(site) < F.max(x).over(site)).alias("varies"),
            F.sum(x).over(so_far).alias("before"),
            F.sum(x).over(site).alias("all"),
            F.count(x).over(so_far).alias("k"),
            F.lead("month").over(site.orderBy("month")).alias("break_month"),
        )
        .where(F.col("varies") & (k >= least_months) & (k <= n - least_months))
        .withColumn("low", F.col("before") / k)
        .withColumn("high", (F.col("all") - F.col("before")) / (n - k))
    )
    z_low, z_high = ((F.col(c) - F.col("centre")) / F.col("spread") for c in ("low", "high"))
    statistic = k * z_low * z_low + (n - k) * z_high * z_high
    best = F.max_by(F.struct("n", "break_month", "statistic", (F.col("high") - F.col("low")).alias("shift")), F.struct("statistic", -k))
    return (
        scored.withColumn("statistic", statistic)
        .groupBy(*SITE)
        .agg(best.alias("best"))
        .select(*SITE, F.col("best.n").alias("n_months"), "best.break_month", "best.statistic", "best.shift")
    )


def decade_temperature_change(df: DataFrame, first: int = 1950, second: int = 1960) -> DataFrame:
    """Change of each site's mean temperature between two decades per calendar month, with Welch's t.

    One aggregate: counts, means and variances of both decades are partial states
    that merge, so rows are never gathered by site.
    """
    decades, temp = {f"{d}s": year_of().between(d, d + 9) for d in (first, second)}, F.col("AirTemperature")
    held = {name: F.when(inside, temp) for name, inside in decades.items()}
    stats = [
        f(value).alias(f"{label}_{name}")
        for label, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp), ("low", F.min), ("high", F.max))
        for name, value in held.items()
    ]
    found = _dated_valid(df).where(year_of().between(first, second + 9)).groupBy(*SITE, F.month("ObservationDate").alias("Month")).agg(*stats)
    a, b = decades
    change = F.col(f"mean_{b}") - F.col(f"mean_{a}")
    error = F.sqrt(F.col(f"var_{a}") / F.col(f"n_{a}") + F.col(f"var_{b}") / F.col(f"n_{b}"))
    varies = (F.col(f"low_{a}") < F.col(f"high_{a}")) & (F.col(f"low_{b}") < F.col(f"high_{b}"))
    return found.where((F.col(f"n_{a}") > 0) & (F.col(f"n_{b}") > 0)).select(
        *SITE, "Month", f"n_{a}", f"n_{b}", f"mean_{a}", f"mean_{b}", change.alias("change"), F.when(varies, change / error).alias("t")
    )


def pressure_before_fog(df: DataFrame, below: int = 200) -> DataFrame:
    """For each low-visibility time of a site, its pressure then and the last one known before.

    An as-of join of the series with itself.  Rows are first reduced to one per
    site and clock time.  Windows then run over one site and year; what was
    known at the end of earlier years comes from a table of one row per site and
    year.  So no task has to hold the whole series of a busy site.
    """
    pressure = F.when(is_usable("AtmosphericPressure", MISSING_CODES["AtmosphericPressure"]), F.col("AtmosphericPressure"))
    time = ("ObservationDate", "ObservationHour")
    times = (
        df.where(F.col("ObservationDate").isNotNull() & F.col("ObservationHour").isNotNull())
        .groupBy(*SITE, *time)
        .agg(F.min(pressure).alias("pressure"), F.max(F.coalesce(F.col("VisibilityDistance") < below, F.lit(False))).alias("is_fog"))
        .withColumn("year", year_of())
    )
    known = F.when(F.col("pressure").isNotNull(), F.struct(*time, "pressure"))
    earlier = Window.partitionBy(*SITE, "year").orderBy(*time).rowsBetween(Window.unboundedPreceding, -1)
    years = times.groupBy(*SITE, "year").agg(F.max(known).alias("latest"))
    years_before = Window.partitionBy(*SITE).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    carried = years.select(*SITE, "year", F.last("latest", ignorenulls=True).over(years_before).alias("carried"))
    return (
        times.withColumn("known", F.last(known, ignorenulls=True).over(earlier))
        .where("is_fog")
        .join(carried, [*SITE, "year"])
        .withColumn("known", F.coalesce("known", "carried"))
        .select(
            *SITE,
            *time,
            F.col("pressure").alias("fog_pressure"),
            F.col("known.pressure").alias("pressure_before"),
            F.col("known.ObservationDate").alias("pressure_date"),
            F.col("known.ObservationHour").alias("pressure_hour"),
            (F.col("pressure") - F.col("known.pressure")).alias("change"),
        )
    )
