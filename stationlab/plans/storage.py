"""Storage jobs: saving the observation table in each layout and reading it back.

Each round trip writes to a new folder under the session's shared
checkpoint folder and returns the rows read back, lazily; the folder is left
in place for the returned DataFrame to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stationlab.layout import DECLARED_SCHEMA, MISSING_CODES, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from stationlab.operators.conform import conform
from stationlab.operators.filters import in_date_ranges, mask_missing as mask
from stationlab.operators.temperature import month_count, month_summary
from stationlab.session import scratch_path
from stationlab.sources.files import read_table, write_table
from stationlab.sources.tables import load_table, table_path

# Round trips ask for at least this many part files, so a reader that lost
# a row per part (a header mismatch) would show.
ROUNDTRIP_PARTS = 4

# JSON repeats every column name in every row; plain files take about ten times the space.
TEXT_COMPRESSION = "gzip"


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "observations").select(*OBSERVATION_COLUMNS)


_ALL_OBSERVATIONS_SQL = "SELECT * FROM observations"


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations saved as headerless multi-part CSV and read back with the canonical schema."""
    path = scratch_path(spark, "csv")
    write_table(_observations(spark, tables_dir), path, "csv", min_parts=ROUNDTRIP_PARTS)
    return read_table(spark, path, "csv", schema=OBSERVATION_SCHEMA)


CSV_ROUNDTRIP_SQL = _ALL_OBSERVATIONS_SQL


def csv_lz4_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations saved as LZ4-compressed headerless CSV (``.lz4`` parts) and read back."""
    path = scratch_path(spark, "csv-lz4")
    write_table(_observations(spark, tables_dir), path, "csv", compression="lz4", min_parts=ROUNDTRIP_PARTS)
    return read_table(spark, path, "csv", schema=OBSERVATION_SCHEMA)


CSV_LZ4_ROUNDTRIP_SQL = _ALL_OBSERVATIONS_SQL


def csv_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations saved as CSV in exactly one part file and read back."""
    path = scratch_path(spark, "csv-single")
    write_table(_observations(spark, tables_dir).coalesce(1), path, "csv", single_file=True)
    return read_table(spark, path, "csv", schema=OBSERVATION_SCHEMA)


CSV_SINGLE_FILE_SQL = _ALL_OBSERVATIONS_SQL


def json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations saved as JSON lines and read back with the canonical schema."""
    path = scratch_path(spark, "json")
    write_table(_observations(spark, tables_dir), path, "json", compression=TEXT_COMPRESSION, min_parts=ROUNDTRIP_PARTS)
    return read_table(spark, path, "json", schema=OBSERVATION_SCHEMA)


JSON_ROUNDTRIP_SQL = _ALL_OBSERVATIONS_SQL


def json_conform_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON lines read with an inferred schema, then conformed by name to the canonical one."""
    path = scratch_path(spark, "json-inferred")
    write_table(_observations(spark, tables_dir), path, "json", compression=TEXT_COMPRESSION, min_parts=ROUNDTRIP_PARTS)
    return conform(read_table(spark, path, "json"), OBSERVATION_SCHEMA)


JSON_CONFORM_INFERRED_SQL = _ALL_OBSERVATIONS_SQL


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations saved as Parquet and read back with the files' own schema."""
    path = scratch_path(spark, "parquet")
    write_table(_observations(spark, tables_dir), path, "parquet")
    return read_table(spark, path, "parquet")


PARQUET_ROUNDTRIP_SQL = _ALL_OBSERVATIONS_SQL


def save_copies(df: DataFrame, root: str, mode: str = "errorifexists") -> dict[str, str]:
    """Save headerless multi-part CSV, JSON lines and Parquet copies of a table under ``root``; text is compressed."""
    paths = {fmt: f"{root}/{fmt}" for fmt in ("csv", "json", "parquet")}
    for fmt, path in paths.items():
        text = {"compression": TEXT_COMPRESSION, "min_parts": ROUNDTRIP_PARTS} if fmt != "parquet" else {}
        write_table(df, path, fmt, mode=mode, **text)
    return paths


def read_copies(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The saved copies read back with the canonical schema, tagged with their format."""
    parts = []
    for fmt, path in paths.items():
        df = read_table(spark, path, fmt, schema=OBSERVATION_SCHEMA)
        parts.append(df.select(F.lit(fmt).alias("format"), *OBSERVATION_COLUMNS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_back(spark: SparkSession, source: str, dest: str, mode: str = "errorifexists") -> DataFrame:
    """Copy the Parquet observations at ``source`` to ``dest`` as CSV, JSON and Parquet, and read the copies."""
    return read_copies(spark, save_copies(spark.read.parquet(source), dest.rstrip("/"), mode))


def readback_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV, JSON and Parquet copies of the observations read back, one tagged row per row read."""
    return read_back(spark, table_path(tables_dir, "observations"), scratch_path(spark, "copies"))


READBACK_FORMATS_SQL = """
SELECT 'csv' AS format, * FROM observations
UNION ALL SELECT 'json', * FROM observations
UNION ALL SELECT 'parquet', * FROM observations
"""


def write_partitioned(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    max_records_per_file: int | None = None,
    rebalance: bool = True,
):
    """Save observations partitioned by ``Year`` and ``Month`` of the date (one folder per value pair).

    Undated rows land in the default (NULL) partition.  Each write task
    sorts its rows by the partition columns and writes one file per folder
    it touches; month filters on the result read only their folders.

    ``rebalance`` shuffles rows by (Year, Month) with a rebalance hint first:
    adaptive execution then splits large months over several tasks and merges
    small ones, so files come out near the advisory partition size instead of
    one small file per task and month.  Input that already runs in date order
    can do without.
    """
    d = F.col("ObservationDate")
    keyed = df.withColumn("Year", F.year(d)).withColumn("Month", F.month(d))
    if rebalance:
        keyed = keyed.hint("rebalance", "Year", "Month")
    write_table(keyed, path, "parquet", mode=mode, partition_by=("Year", "Month"),
                max_records_per_file=max_records_per_file)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """A dataset saved by ``write_partitioned``: the 19 columns plus int ``Year`` and ``Month``."""
    df = spark.read.parquet(path)
    return df.select(*OBSERVATION_COLUMNS, F.col("Year").cast("int"), F.col("Month").cast("int"))


def partitioned_layout_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations saved partitioned by year and month and read back with both columns."""
    path = scratch_path(spark, "by-month")
    write_partitioned(_observations(spark, tables_dir), path)
    return read_partitioned(spark, path)


PARTITIONED_LAYOUT_WRITE_SQL = """
SELECT *, CAST(year(ObservationDate) AS INTEGER) AS Year, CAST(month(ObservationDate) AS INTEGER) AS Month
FROM observations
"""


def save_result(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Save a result table as Parquet; an existing result is replaced only when ``overwrite`` is set."""
    write_table(df, path, "parquet", mode="overwrite" if overwrite else "errorifexists")


def result_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A January count saved, then replaced in place by the February count.

    A second save without ``overwrite`` is refused before any data is
    computed; the replacing save leaves only the new result.
    """
    observations = _observations(spark, tables_dir)
    path = scratch_path(spark, "result")
    save_result(month_count(observations, 1), path)
    try:
        save_result(month_count(observations, 2), path)
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"saving over {path} without overwrite should have failed")
    save_result(month_count(observations, 2), path, overwrite=True)
    return spark.read.parquet(path)


RESULT_OVERWRITE_SQL = """
SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, count(*) AS cnt
FROM observations WHERE month(ObservationDate) = 2 GROUP BY ALL
"""


def conform_declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations under the declared schema (32-bit floats for five columns)."""
    return conform(_observations(spark, tables_dir), DECLARED_SCHEMA)


CONFORM_DECLARED_SCHEMA_SQL = """
SELECT WeatherStation, WBAN, ObservationDate, ObservationHour, CAST(Latitude AS FLOAT) AS Latitude,
       CAST(Longitude AS FLOAT) AS Longitude, Elevation, WindDirection, WDQualityCode, SkyCeilingHeight,
       SCQualityCode, VisibilityDistance, VDQualityCode, CAST(AirTemperature AS FLOAT) AS AirTemperature,
       CAST(ATQualityCode AS FLOAT) AS ATQualityCode, DewPoint, DPQualityCode,
       CAST(AtmosphericPressure AS FLOAT) AS AtmosphericPressure, APQualityCode
FROM observations
"""


def mask_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with every missing-value code replaced by NULL."""
    return mask(_observations(spark, tables_dir), MISSING_CODES)


MASK_MISSING_SQL = """
SELECT WeatherStation, WBAN, ObservationDate, ObservationHour,
       nullif(Latitude, 99.999) AS Latitude, nullif(Longitude, 999.999) AS Longitude,
       nullif(Elevation, 9999) AS Elevation, nullif(WindDirection, 999) AS WindDirection, WDQualityCode,
       nullif(SkyCeilingHeight, 99999) AS SkyCeilingHeight, SCQualityCode,
       nullif(VisibilityDistance, 999999) AS VisibilityDistance, VDQualityCode,
       nullif(AirTemperature, 999.9) AS AirTemperature, ATQualityCode, nullif(DewPoint, 9999) AS DewPoint,
       DPQualityCode, nullif(AtmosphericPressure, 9999.9) AS AtmosphericPressure, APQualityCode
FROM observations
"""


def date_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations dated inside any of the named ranges of ``date_ranges``, each once."""
    ranges = load_table(spark, tables_dir, "date_ranges")
    return in_date_ranges(_observations(spark, tables_dir), ranges)


DATE_RANGE_FILTER_SQL = """
SELECT * FROM observations o
WHERE EXISTS (SELECT 1 FROM date_ranges r
              WHERE o.ObservationDate >= r.start_date AND o.ObservationDate < r.end_date)
"""


# The February count per year in Spark SQL over a registered view, grouping by a select alias.
FEBRUARY_COUNT_OVER_VIEW = """
SELECT year(ObservationDate) AS Year, count(*) AS cnt
FROM {view}
WHERE month(ObservationDate) = 2
GROUP BY Year
"""


def register_view(df: DataFrame, name: str) -> str:
    """Register ``df`` under a session-scoped view name and return the name."""
    df.createOrReplaceTempView(name)
    return name


def sql_view(spark: SparkSession, tables_dir: str, view: str = "observations_view") -> DataFrame:
    """The February count per year answered in SQL over a named view of the observations."""
    register_view(_observations(spark, tables_dir), view)
    return spark.sql(FEBRUARY_COUNT_OVER_VIEW.format(view=view))


SQL_VIEW_SQL = RESULT_OVERWRITE_SQL


def month_summary_partitioned(spark: SparkSession, tables_dir: str, month: int = 2) -> DataFrame:
    """The month summary answered from the Year/Month-partitioned layout, reading only that month's folders.

    ``month(date) = m`` cannot be pushed into a Parquet scan, so over a flat
    table every row group is read; over the partitioned layout the filter
    on ``Month`` prunes whole folders before any file is opened.
    """
    path = scratch_path(spark, "by-month")
    write_partitioned(_observations(spark, tables_dir), path)
    return month_summary(read_partitioned(spark, path), month)


MONTH_SUMMARY_PARTITIONED_SQL = """
SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, count(*) AS cnt,
       avg(t) AS AvgTemp, quantile_disc(t, 0.5) AS MedianAirTemp, stddev_samp(t) AS sd
FROM (SELECT ObservationDate,
             CASE WHEN AirTemperature > -999 AND AirTemperature < 999 THEN AirTemperature END AS t
      FROM observations WHERE month(ObservationDate) = 2)
GROUP BY ALL
"""
