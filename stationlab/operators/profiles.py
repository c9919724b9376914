"""Data-quality and inventory profiles of the observation table.

Each profile is a single scan and a single hash aggregate.  Where a profile
reports on several columns at once, the columns are turned into rows inside
the scan stage (``inline`` of an array of structs), so the table is read
once rather than once per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.fields import is_usable, valid_temperature, year_of
from stationlab.layout import MISSING_CODES, OBSERVATION_COLUMNS, QUALITY_CODE_COLUMNS

# Compass sectors of 45 degrees, clockwise from north.
COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
WIND_MISSING = 999
PRESSURE_MISSING = 9999.9


def sentinel_profile(df: DataFrame, codes: Mapping[str, float] = MISSING_CODES) -> DataFrame:
    """Per measure: all rows, NULL values, missing-code values and real values."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name, code in codes.items():
        c = F.col(name)
        aggs.append(F.count(F.when(c.isNull(), F.lit(1))).alias(f"{name}__null"))
        aggs.append(F.count(F.when(c == F.lit(code).cast(df.schema[name].dataType), F.lit(1))).alias(f"{name}__code"))
    totals = df.agg(*aggs)
    per_measure = F.array(
        *[
            F.struct(
                F.lit(name).alias("measure"),
                F.col("n_rows"),
                F.col(f"{name}__null").alias("n_null"),
                F.col(f"{name}__code").alias("n_missing_code"),
                (F.col("n_rows") - F.col(f"{name}__null") - F.col(f"{name}__code")).alias("n_real"),
            )
            for name in codes
        ]
    )
    return totals.select(F.inline(per_measure))


def quality_code_distribution(df: DataFrame, code_columns: Sequence[str] = QUALITY_CODE_COLUMNS) -> DataFrame:
    """Rows per quality-code column and code value (NULL is a value of its own)."""
    pairs = F.array(
        *[F.struct(F.lit(name).alias("code_column"), F.col(name).cast("int").alias("code")) for name in code_columns]
    )
    return df.select(F.inline(pairs)).groupBy("code_column", "code").agg(F.count(F.lit(1)).alias("n_rows"))


def station_inventory(df: DataFrame) -> DataFrame:
    """Per site (station id and WBAN): rows, first and last day, distinct days."""
    d = F.col("ObservationDate")
    return df.groupBy("WeatherStation", "WBAN").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count_distinct(d).alias("n_days"),
    )


def station_id_collisions(df: DataFrame) -> DataFrame:
    """Station ids used with two or more WBAN values, with their rows and distinct locations."""
    stats = df.groupBy("WeatherStation").agg(
        F.count_distinct("WBAN").alias("n_wban"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("Latitude", "Longitude").alias("n_locations"),
    )
    return stats.where(F.col("n_wban") >= 2)


def station_year_completeness(df: DataFrame) -> DataFrame:
    """Per station and year: days with any row, days with a valid temperature, and day coverage.

    Rows are reduced to one per station and day first (partially, inside each
    scan task), then the days are counted per year.
    """
    daily = df.where(F.col("ObservationDate").isNotNull()).groupBy(
        "WeatherStation", year_of().alias("Year"), "ObservationDate"
    ).agg(F.max(valid_temperature()).alias("has_temp"))
    yearly = daily.groupBy("WeatherStation", "Year").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(F.col("has_temp"), F.lit(1))).alias("n_temp_days"),
    )
    days_in_year = F.dayofyear(F.make_date(F.col("Year"), F.lit(12), F.lit(31)))
    return yearly.withColumn("days_in_year", days_in_year).withColumn(
        "coverage", F.col("n_days") / F.col("days_in_year")
    )


def distinct_stations_approx(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct sites per year (HyperLogLog++, relative error ``rsd``) and exact rows."""
    site = F.struct("WeatherStation", "WBAN")
    return df.where(F.col("ObservationDate").isNotNull()).groupBy(year_of().alias("Year")).agg(
        F.approx_count_distinct(site, rsd).alias("n_sites"), F.count(F.lit(1)).alias("n_rows")
    )


def wind_direction_rose(df: DataFrame) -> DataFrame:
    """Rows per eight-point compass sector, leaving out NULL and the 999 code."""
    wd = F.col("WindDirection")
    rows = df.where(wd.isNotNull() & (wd != F.lit(WIND_MISSING)))
    index = F.floor(F.pmod(wd + F.lit(22.5), F.lit(360.0)) / F.lit(45.0)).cast("int")
    sector = F.element_at(F.array(*[F.lit(s) for s in COMPASS_SECTORS]), index + 1)
    counts = rows.groupBy(sector.alias("sector")).agg(F.count(F.lit(1)).alias("n_rows"))
    # The window runs over the eight sector totals.
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(F.lit(0))))


def pressure_monthly_mean(df: DataFrame) -> DataFrame:
    """Mean usable pressure (non-NULL, not 9999.9) per station, year and month."""
    rows = df.where(F.col("ObservationDate").isNotNull() & is_usable("AtmosphericPressure", PRESSURE_MISSING))
    return rows.groupBy(
        "WeatherStation", year_of().alias("Year"), F.month("ObservationDate").alias("Month")
    ).agg(F.count(F.lit(1)).alias("n_obs"), F.avg("AtmosphericPressure").alias("mean_pressure"))


def year_month_rollup(df: DataFrame) -> DataFrame:
    """Rows and valid temperatures by year and month, yearly subtotals and a grand total.

    One ``rollup`` pass.  Undated rows count only in the grand total.
    """
    rolled = df.rollup(year_of().alias("Year"), F.month("ObservationDate").alias("Month")).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("cnt"),
        F.count(F.when(valid_temperature(), F.lit(1))).alias("temp_cnt"),
    )
    level = F.when(F.col("gid") == 0, F.lit("month")).when(F.col("gid") == 1, F.lit("year")).otherwise(F.lit("all"))
    kept = rolled.where((F.col("gid") == 3) | F.col("Year").isNotNull())
    return kept.select(level.alias("level"), "Year", "Month", "cnt", "temp_cnt")


def observation_gaps(df: DataFrame, min_gap: int = 30) -> DataFrame:
    """Stretches of at least ``min_gap`` days between consecutive observed days of a site.

    The window runs over distinct observed days, at most one row per site
    and calendar day.
    """
    days = df.where(F.col("ObservationDate").isNotNull()).select("WeatherStation", "WBAN", "ObservationDate").distinct()
    w = Window.partitionBy("WeatherStation", "WBAN").orderBy("ObservationDate")
    paired = days.select(
        "WeatherStation", "WBAN",
        F.lag("ObservationDate").over(w).alias("gap_start"),
        F.col("ObservationDate").alias("gap_end"),
    )
    gaps = paired.withColumn("gap_days", F.datediff("gap_end", "gap_start"))
    return gaps.where(F.col("gap_days") >= min_gap)


def preview_rows(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows under a total order (all columns ascending, NULL first, by default).

    ``orderBy`` followed by ``limit`` is a top-k: no task sorts more than it keeps.
    """
    cols = list(order_by) if order_by is not None else [c for c in OBSERVATION_COLUMNS if c in df.columns]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def dedupe(df: DataFrame) -> DataFrame:
    """Each distinct row once (NULL equals NULL); a hash aggregate over all columns.

    Rows are dealt by their content first.  A task then holds the distinct rows
    of one shuffle partition, not those of an input split, which can be ten
    million in a well-compressed table.
    """
    return df.repartition(*[F.col(f"`{c}`") for c in df.columns]).distinct()


def station_site_moves(df: DataFrame, codes: Mapping[str, float] = MISSING_CODES) -> DataFrame:
    """Sites (station id and WBAN) seen at more than one position, with each position's date span.

    A position is (Latitude, Longitude, Elevation) with both coordinates
    present and not their missing codes; an elevation equal to its code
    counts as unknown.  Rows are first reduced to one per site and position,
    so the window that counts a site's positions holds only those.
    """
    elev = F.col("Elevation")
    placed = df.where(
        is_usable("Latitude", codes["Latitude"]) & is_usable("Longitude", codes["Longitude"])
    ).withColumn("Elevation", F.when(elev != F.lit(int(codes["Elevation"])), elev))
    positions = placed.groupBy("WeatherStation", "WBAN", "Latitude", "Longitude", "Elevation").agg(
        F.min("ObservationDate").alias("first_date"),
        F.max("ObservationDate").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    per_site = Window.partitionBy("WeatherStation", "WBAN")
    counted = positions.withColumn("n_positions", F.count(F.lit(1)).over(per_site))
    return counted.where(F.col("n_positions") >= 2)
