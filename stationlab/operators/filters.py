"""Row filters over the observation table.

Each filter compares bare columns with literals where it can, so Catalyst
pushes it into the Parquet scan (row-group skipping) instead of evaluating
it after the read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.functions.fields import valid_temperature
from stationlab.layout import MISSING_CODES


def low_visibility(df: DataFrame, below: int = 200) -> DataFrame:
    """Rows whose visibility is strictly under ``below`` (NULL and the 999999 code never are)."""
    return df.where(F.col("VisibilityDistance") < F.lit(below))


def in_month(df: DataFrame, month: int = 2, date_col: str = "ObservationDate") -> DataFrame:
    """Rows whose (non-NULL) date falls in calendar ``month`` of any year.

    On a dataset partitioned by ``Month`` the filter uses that column, so only
    the month's folders are read.
    """
    if "Month" in df.columns:
        return df.where(F.col("Month") == F.lit(month))
    return df.where(F.month(F.col(date_col)) == F.lit(month))


def with_valid_temperature(df: DataFrame) -> DataFrame:
    """Rows with a real air temperature (strictly between -999 and 999)."""
    return df.where(valid_temperature())


def mask_missing(df: DataFrame, codes: Mapping[str, float] = MISSING_CODES) -> DataFrame:
    """Each measure equal to its missing-value code becomes NULL; all else is unchanged."""
    cols = []
    for name in df.columns:
        if name in codes:
            c = F.col(name)
            cols.append(F.when(c == F.lit(codes[name]).cast(df.schema[name].dataType), None).otherwise(c).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def covered_days(ranges: DataFrame, start_col: str = "start_date", end_col: str = "end_date") -> DataFrame:
    """The distinct calendar days covered by half-open date ranges (empty ranges cover none)."""
    nonempty = ranges.where(F.col(start_col) < F.col(end_col))
    day = F.explode(F.sequence(F.col(start_col), F.date_sub(F.col(end_col), 1)))
    return nonempty.select(day.alias("day")).distinct()


def in_date_ranges(
    df: DataFrame,
    ranges: DataFrame,
    date_col: str = "ObservationDate",
    start_col: str = "start_date",
    end_col: str = "end_date",
) -> DataFrame:
    """Rows whose date lies in at least one [start, end) range, each row once.

    The ranges become the set of distinct days they cover, so overlapping or
    repeated ranges cannot repeat a row and the test is an equi semi-join on
    the date.  The covered span is also applied as a plain range predicate,
    which Parquet pushes down.  Adaptive execution measures the day list and
    broadcasts it if it is small.
    """
    days = covered_days(ranges, start_col, end_col)
    stats = days.agg(F.count("*").alias("n"), F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if stats["n"] == 0:
        return df.where(F.lit(False))
    d = F.col(date_col)
    bounded = df.where((d >= F.lit(stats["lo"])) & (d <= F.lit(stats["hi"])))
    return bounded.join(days, bounded[date_col] == days["day"], "left_semi")
