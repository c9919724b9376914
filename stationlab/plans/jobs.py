"""Entry points that take input and output paths: ingest, reports and partition replacement.

These are the jobs a scheduler submits.  Paths are any Hadoop URIs; nothing
here names a particular bucket or folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions.fields import valid_temperature, year_of
from stationlab.layout import OBSERVATION_COLUMNS, OBSERVATION_LAYOUT, OBSERVATION_SCHEMA, FieldSpec
from stationlab.operators.decode import decode
from stationlab.plans.archive import DECODE_OBSERVATIONS_SQL
from stationlab.operators.temperature import (
    daily_station_median,
    month_summary,
    station_month_stddev,
    summary_aggregates,
)
from stationlab.operators import visibility
from stationlab.plans.storage import register_view
from stationlab.session import scratch_path, spread, written
from stationlab.sources.files import path_exists, read_records, read_table, write_table
from stationlab.sources.tables import load_table, table_path

# Output layouts of the ingest job, by folder name.
ALL_LAYOUTS = ("parquet", "csv", "json", "csv-lz4", "csv-single")
CSV_AND_PARQUET = ("parquet", "csv")


def save_layout(df: DataFrame, path: str, layout: str, mode: str = "errorifexists") -> None:
    """Save a table in one of the ingest layouts (see ``ALL_LAYOUTS``)."""
    if layout == "parquet":
        write_table(df, path, "parquet", mode=mode)
    elif layout == "csv":
        write_table(df, path, "csv", mode=mode)
    elif layout == "json":
        write_table(df, path, "json", mode=mode)
    elif layout == "csv-lz4":
        write_table(df, path, "csv", mode=mode, compression="lz4")
    elif layout == "csv-single":
        write_table(df, path, "csv", mode=mode, single_file=True)
    else:
        raise ValueError(f"unknown layout {layout!r}")


def ingest_lines(
    lines: DataFrame,
    dest: str,
    layouts: Sequence[str] = ALL_LAYOUTS,
    mode: str = "errorifexists",
    layout: Sequence[FieldSpec] = OBSERVATION_LAYOUT,
) -> dict[str, str]:
    """Decode archive lines and save the table in each of ``layouts`` under ``dest``.

    The text is parsed once: Parquet is written first and every other layout
    is copied from it (a columnar scan, no re-decoding).  If any of the folders
    exists, nothing is written, unless ``mode="overwrite"``; an overwriting rerun
    after a stop replaces partial folders with complete ones.
    """
    paths = {name: f"{dest.rstrip('/')}/{name}" for name in layouts}
    if mode != "overwrite":
        present = [path for path in paths.values() if path_exists(lines.sparkSession, path)]
        if present:
            raise FileExistsError(f"already there: {', '.join(present)}")
    decoded = decode(spread(lines), layout)
    if "parquet" in paths:
        save_layout(decoded, paths["parquet"], "parquet", mode)
        decoded = lines.sparkSession.read.parquet(paths["parquet"])
    for name, path in paths.items():
        if name != "parquet":
            # One task writes the single file; it reads the Parquet copy itself instead of larger shuffled rows.
            copied = decoded.coalesce(1) if name == "csv-single" and "parquet" in paths else decoded
            save_layout(copied, path, name, mode)
    return paths


def ingest(
    spark: SparkSession,
    source: str | Sequence[str],
    dest: str,
    layouts: Sequence[str] = ALL_LAYOUTS,
    mode: str = "errorifexists",
    layout: Sequence[FieldSpec] = OBSERVATION_LAYOUT,
) -> dict[str, str]:
    """Decode a decade's archive text files at ``source`` into the chosen layouts under ``dest``."""
    return ingest_lines(read_records(spark, source), dest, layouts, mode, layout)


def read_layout(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """One saved layout read back with the 19 canonical columns and types."""
    fmt = "parquet" if layout == "parquet" else "json" if layout == "json" else "csv"
    return read_table(spark, path, fmt, schema=OBSERVATION_SCHEMA)


def write_decade(decoded: DataFrame, dataset: str, decade: str) -> None:
    """Replace one ``Decade`` partition of a dataset, leaving every other decade untouched.

    Replacing that partition is what the caller asks for: its folder is
    overwritten, also when the new archive has no rows, and nothing outside it
    changes.
    """
    write_table(decoded.select(*OBSERVATION_COLUMNS), f"{dataset.rstrip('/')}/Decade={decade}", "parquet", mode="overwrite")


def ingest_partition_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A decade-partitioned dataset holding the 1960s observations, then the 1950s archive ingested twice."""
    dataset = scratch_path(spark, "by-decade")
    write_decade(load_table(spark, tables_dir, "observations"), dataset, "1960s")
    lines = spread(load_table(spark, tables_dir, "archive_lines"))
    for _ in range(2):
        write_decade(decode(lines), dataset, "1950s")
    return spark.read.parquet(dataset).select(*OBSERVATION_COLUMNS, F.col("Decade").cast("string"))


def decade_month_summary(spark: SparkSession, dataset: str, decade: str, month: int = 2) -> DataFrame:
    """``month_summary`` of one decade of a Decade-partitioned dataset, reading only that decade's folder."""
    rows = spark.read.parquet(dataset).where(F.col("Decade") == F.lit(decade))
    return month_summary(rows, month)


def decade_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The February summary of the 1950s, read from a dataset holding both decades as partitions."""
    dataset = scratch_path(spark, "by-decade")
    write_decade(load_table(spark, tables_dir, "observations"), dataset, "1960s")
    write_decade(decode(spread(load_table(spark, tables_dir, "archive_lines"))), dataset, "1950s")
    return decade_month_summary(spark, dataset, "1950s")


DECADE_PARTITION_SUMMARY_SQL = (
    "WITH decoded AS ("
    + DECODE_OBSERVATIONS_SQL
    + """),
feb AS (SELECT CAST(year(ObservationDate) AS INTEGER) AS Year,
               CASE WHEN AirTemperature > -999 AND AirTemperature < 999 THEN AirTemperature END AS t
        FROM decoded WHERE month(ObservationDate) = 2)
SELECT Year, count(*) AS cnt, avg(t) AS AvgTemp, quantile_disc(t, 0.5) AS MedianAirTemp, stddev_samp(t) AS sd
FROM feb GROUP BY Year
"""
)


INGEST_PARTITION_REPLACE_SQL = (
    "WITH decoded AS ("
    + DECODE_OBSERVATIONS_SQL
    + ") SELECT *, '1960s' AS Decade FROM observations UNION ALL SELECT *, '1950s' FROM decoded"
)


def low_visibility_report(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    below: int = 200,
    k: int = 10,
    mode: str = "errorifexists",
) -> DataFrame:
    """The ``k`` latest low-visibility groups of a decade's Parquet dataset, saved to ``dest`` if given.

    An existing ``dest`` is replaced only with ``mode="overwrite"``.
    """
    top = visibility.low_visibility_top(spark.read.parquet(source), below, k)
    if dest is not None:
        write_table(top, dest, "parquet", mode=mode)
        return spark.read.parquet(dest)
    return top


def low_visibility_top_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The low-visibility report over the observation dataset, saved and read back."""
    return low_visibility_report(
        spark, table_path(tables_dir, "observations"), scratch_path(spark, "low-vis-top"), mode="overwrite"
    )


LOW_VISIBILITY_TOP_JOB_SQL = """
SELECT * FROM (
  SELECT WeatherStation, VisibilityDistance, CAST(year(ObservationDate) AS INTEGER) AS Year, count(*) AS count
  FROM observations WHERE VisibilityDistance < 200 GROUP BY ALL)
ORDER BY Year DESC NULLS LAST, WeatherStation, VisibilityDistance
LIMIT 10
"""

# One scan answers all questions about a year.  A missing temperature counts as
# a record, but not in the mean or deviation.
YEARLY_STATISTICS = """
SELECT Year, count(*) AS cnt, count(known) AS n_known, avg(known) AS AvgTemp, stddev_samp(known) AS sd
FROM (
  SELECT year(ObservationDate) AS Year, CASE WHEN abs(AirTemperature) < 999 THEN AirTemperature END AS known
  FROM {view}
  WHERE month(ObservationDate) = {month}
)
GROUP BY ALL
"""


def february_statistics(
    spark: SparkSession,
    source: str,
    dest: str,
    month: int = 2,
    view: str = "observations_month",
    mode: str = "errorifexists",
) -> dict[str, DataFrame]:
    """Count, mean, deviation, per-station deviation and daily station median of ``month``.

    The observations are registered as a view and queried in SQL.  Count,
    mean, median and deviation are saved as Parquet under ``dest`` (earlier
    results there are replaced only with ``mode="overwrite"``); the
    per-station deviation is returned for display only.
    """
    register_view(spark.read.parquet(source), view)
    observations = spark.table(view)
    yearly = written(spark.sql(YEARLY_STATISTICS.format(view=view, month=month)), "yearly")
    known = yearly.where("n_known > 0")
    results = {
        "count": yearly.select("Year", "cnt"),
        "avg": known.select("Year", "AvgTemp"),
        "median": daily_station_median(observations),
        "stddev": known.select("Year", "sd"),
    }
    saved = {}
    for name, df in results.items():
        path = f"{dest.rstrip('/')}/{name}"
        write_table(df, path, "parquet", mode=mode)
        saved[name] = spark.read.parquet(path)
    saved["station_stddev"] = station_month_stddev(observations, month)
    return saved


def february_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The February statistics job, its results stacked into one table with a ``metric`` column."""
    saved = february_statistics(
        spark, table_path(tables_dir, "observations"), scratch_path(spark, "february"), mode="overwrite"
    )
    null_date = F.lit(None).cast("date")
    null_station = F.lit(None).cast("string")
    null_year = F.lit(None).cast("int")
    parts = [
        saved["count"].select(F.lit("count").alias("metric"), "Year", null_station.alias("WeatherStation"),
                              null_date.alias("ObservationDate"), F.col("cnt").cast("double").alias("value")),
        saved["avg"].select(F.lit("avg"), "Year", null_station, null_date, F.col("AvgTemp")),
        saved["stddev"].select(F.lit("stddev"), "Year", null_station, null_date, F.col("sd")),
        saved["station_stddev"].select(F.lit("station_stddev"), "Year", F.col("Station_id"), null_date, F.col("sd_st")),
        saved["median"].select(F.lit("median"), null_year, "WeatherStation", "ObservationDate", "MedianAirTemp"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


FEBRUARY_STATISTICS_JOB_SQL = """
WITH feb AS (SELECT * FROM observations WHERE month(ObservationDate) = 2),
v AS (SELECT * FROM feb WHERE AirTemperature > -999 AND AirTemperature < 999)
SELECT 'count' AS metric, CAST(year(ObservationDate) AS INTEGER) AS Year, CAST(NULL AS VARCHAR) AS WeatherStation,
       CAST(NULL AS DATE) AS ObservationDate, CAST(count(*) AS DOUBLE) AS value
FROM feb GROUP BY year(ObservationDate)
UNION ALL SELECT 'avg', CAST(year(ObservationDate) AS INTEGER), NULL, NULL, avg(AirTemperature)
FROM v GROUP BY year(ObservationDate)
UNION ALL SELECT 'stddev', CAST(year(ObservationDate) AS INTEGER), NULL, NULL, stddev_samp(AirTemperature)
FROM v GROUP BY year(ObservationDate)
UNION ALL SELECT 'station_stddev', CAST(year(ObservationDate) AS INTEGER), WeatherStation, NULL,
                 stddev_samp(AirTemperature)
FROM v GROUP BY year(ObservationDate), WeatherStation
UNION ALL SELECT 'median', NULL, WeatherStation, ObservationDate, quantile_disc(AirTemperature, 0.5)
FROM observations GROUP BY WeatherStation, ObservationDate
"""


def in_own_month(df: DataFrame, month: int = 2, date_col: str = "ObservationDate") -> DataFrame:
    """Rows dated from the first day of ``month`` of their own year to the first day of the next month.

    The test has the same size whatever years the dates span.
    """
    date = F.col(date_col)
    start = F.make_date(F.year(date), F.lit(month), F.lit(1))
    return df.where((date >= start) & (date <= F.last_day(start)))


def february_report(
    spark: SparkSession, source: str, dest: str, month: int = 2, mode: str = "errorifexists"
) -> dict[str, str]:
    """Save the per-year ``month`` summary and the per-station means as Parquet under ``dest``.

    Earlier results there are replaced only with ``mode="overwrite"``.
    """
    rows = in_own_month(spark.read.parquet(source), month)
    valid = F.when(valid_temperature(), F.col("AirTemperature"))
    keyed = rows.select("WeatherStation", year_of().alias("Year"), valid.alias("temp"))
    summary = keyed.groupBy("Year").agg(*summary_aggregates())
    station_means = keyed.where(F.col("temp").isNotNull()).groupBy("Year", "WeatherStation").agg(
        F.avg("temp").alias("AvgTemp")
    )
    paths = {"summary": f"{dest.rstrip('/')}/summary", "station_means": f"{dest.rstrip('/')}/station_means"}
    write_table(summary, paths["summary"], "parquet", mode=mode)
    write_table(station_means, paths["station_means"], "parquet", mode=mode)
    return paths


def february_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The February report over the observation dataset: the saved summary table, read back."""
    paths = february_report(
        spark, table_path(tables_dir, "observations"), scratch_path(spark, "february-report"), mode="overwrite"
    )
    return spark.read.parquet(paths["summary"])


FEBRUARY_REPORT_JOB_SQL = """
SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, count(*) AS cnt,
       avg(t) AS AvgTemp, quantile_disc(t, 0.5) AS MedianAirTemp, stddev_samp(t) AS sd
FROM (SELECT ObservationDate,
             CASE WHEN AirTemperature > -999 AND AirTemperature < 999 THEN AirTemperature END AS t
      FROM observations WHERE month(ObservationDate) = 2)
GROUP BY ALL
"""

