"""Air-temperature statistics.

A valid temperature is a non-NULL ``AirTemperature`` strictly between -999
and 999, so the 999.9 code is screened out.  ``Year`` is the year of
``ObservationDate`` as an int.  Every statistic is one hash aggregate: a
partial aggregate in each scan task and one shuffle of the partial states, so
a station or year holding a third of all rows costs no more than any other.

Exact medians use ``percentile_disc``, whose per-group state is a map from
distinct value to count.  Temperatures are tenths of a degree read from five
characters, so that map has a fixed upper size however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.fields import day_number, hour_of_day, valid_temperature, year_of
from stationlab.operators.filters import in_month

# Rank accuracy of the approximate percentiles: the rank error is at most n / accuracy.
MEDIAN_ACCURACY = 10_000


def exact_median(column: str) -> Column:
    """The ceil(n/2)-th smallest non-NULL value of ``column`` (a member of the group)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")


def approx_median(column: str | Column, accuracy: int = MEDIAN_ACCURACY) -> Column:
    """A group member whose rank is within n / accuracy of the median rank."""
    return F.percentile_approx(column, 0.5, accuracy)


def _valid_temp() -> Column:
    return F.when(valid_temperature(), F.col("AirTemperature"))


def _month_rows(df: DataFrame, month: int) -> DataFrame:
    """Every ``month`` row, with ``temp`` NULL unless the temperature is valid."""
    return in_month(df, month).select(
        "WeatherStation", year_of().alias("Year"), _valid_temp().alias("temp")
    )


def _valid_month_rows(df: DataFrame, month: int) -> DataFrame:
    """Only the ``month`` rows with a valid temperature.

    The screen compares the bare column with literals, so it reaches the
    Parquet reader as pushed filters.
    """
    return in_month(df, month).where(valid_temperature()).select(
        "WeatherStation", year_of().alias("Year"), F.col("AirTemperature").alias("temp")
    )


def month_count(df: DataFrame, month: int = 2) -> DataFrame:
    """All rows of calendar ``month`` per year, codes and NULL temperatures included."""
    return in_month(df, month).groupBy(year_of().alias("Year")).agg(F.count(F.lit(1)).alias("cnt"))


def month_avg(df: DataFrame, month: int = 2) -> DataFrame:
    """Mean valid temperature of ``month`` per year; years without one are absent."""
    rows = _valid_month_rows(df, month)
    return rows.groupBy("Year").agg(F.avg("temp").alias("AvgTemp"))


def month_stddev(df: DataFrame, month: int = 2) -> DataFrame:
    """Sample standard deviation of valid ``month`` temperatures per year (NULL for one value)."""
    rows = _valid_month_rows(df, month)
    return rows.groupBy("Year").agg(F.stddev_samp("temp").alias("sd"))


def station_month_stddev(df: DataFrame, month: int = 2) -> DataFrame:
    """Sample standard deviation of valid ``month`` temperatures per year and station."""
    rows = _valid_month_rows(df, month)
    return rows.groupBy("Year", F.col("WeatherStation").alias("Station_id")).agg(
        F.stddev_samp("temp").alias("sd_st")
    )


def station_month_avg(df: DataFrame, month: int = 2) -> DataFrame:
    """Mean valid ``month`` temperature per year and station."""
    rows = _valid_month_rows(df, month)
    return rows.groupBy("Year", F.col("WeatherStation").alias("Station_id")).agg(F.avg("temp").alias("AvgTemp"))


def month_median(df: DataFrame, month: int = 2) -> DataFrame:
    """Exact median (ceil(n/2)-th smallest) of valid ``month`` temperatures per year."""
    rows = _valid_month_rows(df, month)
    return rows.groupBy("Year").agg(exact_median("temp").alias("MedianAirTemp"))


def month_median_approx(df: DataFrame, month: int = 2, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median of valid ``month`` temperatures per year (rank error at most n / accuracy)."""
    rows = _valid_month_rows(df, month)
    return rows.groupBy("Year").agg(approx_median("temp", accuracy).alias("MedianAirTemp"))


def summary_aggregates(temp: str = "temp") -> list[Column]:
    """Record count and mean, exact median and sample deviation of the non-NULL ``temp`` values."""
    return [
        F.count(F.lit(1)).alias("cnt"),
        F.avg(temp).alias("AvgTemp"),
        exact_median(temp).alias("MedianAirTemp"),
        F.stddev_samp(temp).alias("sd"),
    ]


def month_summary(df: DataFrame, month: int = 2) -> DataFrame:
    """Count, mean, median and deviation of ``month`` per year in one pass.

    Every month row counts; the statistics see only valid temperatures, so a
    year with rows but no valid value appears with NULL statistics.
    """
    return _month_rows(df, month).groupBy("Year").agg(*summary_aggregates())


def monthly_summary_grid(df: DataFrame) -> DataFrame:
    """``month_summary`` for every year and month at once."""
    rows = df.where(F.col("ObservationDate").isNotNull()).select(
        year_of().alias("Year"), F.month("ObservationDate").alias("Month"), _valid_temp().alias("temp")
    )
    return rows.groupBy("Year", "Month").agg(*summary_aggregates())


def month_avg_year_change(df: DataFrame, month: int = 2) -> DataFrame:
    """Yearly ``month`` mean with the previous calendar year's mean and the change.

    The previous value is taken only from the year just before; a gap gives
    NULL.  The window runs over one row per year.
    """
    yearly = month_avg(df, month)
    w = Window.partitionBy(F.lit(0)).orderBy("Year")
    prev_year = F.lag("Year").over(w)
    prev_avg = F.when(prev_year == F.col("Year") - 1, F.lag("AvgTemp").over(w))
    return yearly.select("Year", "AvgTemp", prev_avg.alias("prev_avg")).withColumn(
        "change", F.col("AvgTemp") - F.col("prev_avg")
    )


def daily_station_median(df: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median temperature per date and station over all rows, codes included."""
    return df.groupBy("ObservationDate", "WeatherStation").agg(
        approx_median("AirTemperature", accuracy).alias("MedianAirTemp")
    )


def daily_station_median_exact(df: DataFrame) -> DataFrame:
    """Exact median temperature per date and station over all rows, codes included."""
    return df.groupBy("ObservationDate", "WeatherStation").agg(exact_median("AirTemperature").alias("MedianAirTemp"))


def _valid_dated(df: DataFrame) -> DataFrame:
    return df.where(valid_temperature() & F.col("ObservationDate").isNotNull())


def daily_station_temperature(df: DataFrame) -> DataFrame:
    """Count, minimum, maximum and mean of valid temperatures per station and day."""
    t = F.col("AirTemperature")
    return _valid_dated(df).groupBy("WeatherStation", "ObservationDate").agg(
        F.count(t).alias("n_obs"), F.min(t).alias("min_temp"), F.max(t).alias("max_temp"), F.avg(t).alias("mean_temp")
    )


def hourly_station_temperature(df: DataFrame) -> DataFrame:
    """Mean valid temperature per station, day and clock hour (1351 and 1300 share hour 13)."""
    rows = _valid_dated(df).where(F.col("ObservationHour").isNotNull())
    return rows.groupBy("WeatherStation", "ObservationDate", hour_of_day().alias("hour")).agg(
        F.count("AirTemperature").alias("n_obs"), F.avg("AirTemperature").alias("mean_temp")
    )


def hourly_observation_profile(df: DataFrame) -> DataFrame:
    """Rows, valid temperatures and their mean per clock hour (NULL hour its own group)."""
    temp = _valid_temp()
    return df.groupBy(hour_of_day().alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(temp).alias("n_valid_temp"), F.avg(temp).alias("avg_temp")
    )


def monthly_climatology(df: DataFrame) -> DataFrame:
    """Per station and calendar month over all years: count, mean, deviation and years seen."""
    rows = _valid_dated(df).select(
        "WeatherStation", F.month("ObservationDate").alias("Month"), year_of().alias("Year"), "AirTemperature"
    )
    t = F.col("AirTemperature")
    return rows.groupBy("WeatherStation", "Month").agg(
        F.count(t).alias("n_obs"),
        F.avg(t).alias("mean_temp"),
        F.stddev_samp(t).alias("sd_temp"),
        F.count_distinct("Year").alias("n_years"),
    )


def frost_days_per_year(df: DataFrame) -> DataFrame:
    """Days with a valid temperature below zero, and days with any valid temperature, per station and year.

    Rows are first reduced to one per station and day (a partial aggregate
    in the scan stage), then counted per year.
    """
    daily = _valid_dated(df).groupBy("WeatherStation", year_of().alias("Year"), "ObservationDate").agg(
        F.min("AirTemperature").alias("low")
    )
    return daily.groupBy("WeatherStation", "Year").agg(
        F.count(F.when(F.col("low") < 0.0, F.lit(1))).alias("frost_days"),
        F.count(F.lit(1)).alias("temp_days"),
    )


def temperature_anomalies(df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Observations at least ``threshold`` sample deviations from their station-month climate.

    The climate table (one row per station and calendar month) is joined
    back to the observations.  It is small next to them, so adaptive query
    execution broadcasts it once its measured size is known; if it is not
    small, the sort-merge join has its skewed keys split by AQE.
    """
    rows = _valid_dated(df).select(
        "WeatherStation", "ObservationDate", "ObservationHour", "AirTemperature",
        F.month("ObservationDate").alias("Month"),
    )
    clim = rows.groupBy("WeatherStation", "Month").agg(
        F.avg("AirTemperature").alias("clim_mean"), F.stddev_samp("AirTemperature").alias("clim_sd")
    ).where(F.col("clim_sd").isNotNull() & (F.col("clim_sd") > 0))
    joined = rows.join(clim, ["WeatherStation", "Month"])
    deviation = F.col("AirTemperature") - F.col("clim_mean")
    return joined.where(F.abs(deviation) >= F.lit(threshold) * F.col("clim_sd")).select(
        "WeatherStation", "ObservationDate", "ObservationHour", "AirTemperature", "clim_mean", "clim_sd",
        (deviation / F.col("clim_sd")).alias("z"),
    )


def temperature_trend_per_station(df: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares slope of annual mean temperature against year, per station (degrees per year)."""
    annual = _valid_dated(df).groupBy("WeatherStation", year_of().alias("Year")).agg(
        F.avg("AirTemperature").alias("annual_mean")
    )
    trend = annual.groupBy("WeatherStation").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope("annual_mean", F.col("Year").cast("double")).alias("slope"),
        F.avg("annual_mean").alias("mean_temp"),
    )
    return trend.where(F.col("n_years") >= min_years)


def moving_average_temperature(df: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day average of the daily mean valid temperature, per station.

    The window runs over daily means (at most one row per station and day),
    with a range frame over day numbers so missing days are not counted.
    """
    daily = _valid_dated(df).groupBy("WeatherStation", "ObservationDate").agg(
        F.avg("AirTemperature").alias("daily_mean")
    )
    w = Window.partitionBy("WeatherStation").orderBy(day_number()).rangeBetween(-(days - 1), 0)
    return daily.select(
        "WeatherStation",
        "ObservationDate",
        "daily_mean",
        F.avg("daily_mean").over(w).alias("avg_7d"),
        F.count("daily_mean").over(w).cast("int").alias("n_days"),
    )


def year_extremes_topk(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest valid temperatures of each year, repeated observations counted once.

    Ranking every distinct observation would shuffle the whole table.
    Instead:

    1. the ``k`` highest distinct temperature values of each year, from
       (year, value) pairs (a partial aggregate keeps at most one row per
       year and value per task, and values are tenths of a degree), give
       each year a floor;
    2. the floors (one row per calendar year) are broadcast and only rows at
       or above their year's floor go on, since the ``k`` best distinct
       observations all lie there;
    3. those few rows are made distinct (copies collapse inside each task)
       and ranked with ``row_number <= k``, which Spark applies inside each
       task before the shuffle by year.
    """
    rows = _valid_dated(df).select(
        year_of().alias("Year"), "WeatherStation", "ObservationDate", "ObservationHour", "AirTemperature"
    )
    values = rows.select("Year", "AirTemperature").distinct()
    by_value = Window.partitionBy("Year").orderBy(F.col("AirTemperature").desc())
    floors = (
        values.withColumn("r", F.row_number().over(by_value))
        .where(F.col("r") <= k)
        .groupBy("Year")
        .agg(F.min("AirTemperature").alias("floor"))
    )
    candidates = (
        rows.join(F.broadcast(floors), "Year")
        .where(F.col("AirTemperature") >= F.col("floor"))
        .drop("floor")
        .distinct()
    )
    w = Window.partitionBy("Year").orderBy(
        F.col("AirTemperature").desc(),
        F.col("WeatherStation").asc(),
        F.col("ObservationDate").asc(),
        F.col("ObservationHour").asc_nulls_last(),
    )
    top = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("Year", "rank", "WeatherStation", "ObservationDate", "ObservationHour", "AirTemperature")


def station_temperature_quantiles_approx(df: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of valid temperatures per station."""
    q = F.percentile_approx("AirTemperature", [0.1, 0.5, 0.9], accuracy)
    stats = df.where(valid_temperature()).groupBy("WeatherStation").agg(
        F.count("AirTemperature").alias("n_obs"), q.alias("q")
    )
    return stats.select(
        "WeatherStation", "n_obs", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


# Dew point is stored in tenths of a degree; this brings it to degrees.
DEW_POINT_DIVISOR = 10.0
DEW_POINT_MISSING = 9999.0
# Air within this many degrees of its dew point is taken as near saturation (fog-prone).
SATURATION_SPREAD = 1.0


def dew_point_depression_profile(df: DataFrame) -> DataFrame:
    """Per station and calendar month: mean air temperature minus dew point, and the near-saturated share.

    Only rows with a valid temperature and a dew point other than its
    missing code count.  A small depression means moist air, the usual
    precursor of fog and low visibility.
    """
    dew = F.col("DewPoint")
    usable = valid_temperature() & dew.isNotNull() & (dew != F.lit(DEW_POINT_MISSING)) & F.col("ObservationDate").isNotNull()
    depression = F.col("AirTemperature") - dew.cast("double") / F.lit(DEW_POINT_DIVISOR)
    rows = df.where(usable).select("WeatherStation", F.month("ObservationDate").alias("Month"), depression.alias("d"))
    return rows.groupBy("WeatherStation", "Month").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("d").alias("mean_depression"),
        (F.count(F.when(F.col("d") <= F.lit(SATURATION_SPREAD), F.lit(1))) / F.count(F.lit(1))).alias("share_saturated"),
    )
