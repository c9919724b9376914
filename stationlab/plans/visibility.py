"""Low-visibility jobs over the observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import visibility as vis
from stationlab.sources.tables import load_table


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "observations")


def low_visibility_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with visibility under 200 per station, distance and year."""
    return vis.low_visibility_counts(_observations(spark, tables_dir))


LOW_VISIBILITY_COUNTS_SQL = """
SELECT WeatherStation, VisibilityDistance, CAST(year(ObservationDate) AS INTEGER) AS Year, count(*) AS count
FROM observations
WHERE VisibilityDistance < 200
GROUP BY ALL
"""


def low_visibility_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten latest (by year) low-visibility groups."""
    return vis.low_visibility_top(_observations(spark, tables_dir))


LOW_VISIBILITY_TOP_SQL = """
SELECT * FROM (
  SELECT WeatherStation, VisibilityDistance, CAST(year(ObservationDate) AS INTEGER) AS Year, count(*) AS count
  FROM observations WHERE VisibilityDistance < 200 GROUP BY ALL)
ORDER BY Year DESC NULLS LAST, WeatherStation, VisibilityDistance
LIMIT 10
"""


def low_visibility_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct low-visibility days per station and year."""
    return vis.low_visibility_days(_observations(spark, tables_dir))


LOW_VISIBILITY_DAYS_SQL = """
SELECT WeatherStation, CAST(year(ObservationDate) AS INTEGER) AS Year, count(DISTINCT ObservationDate) AS n_days
FROM observations
WHERE VisibilityDistance < 200 AND ObservationDate IS NOT NULL
GROUP BY ALL
"""


def low_visibility_counts_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-visibility rows and days per site (station id and WBAN) and year."""
    return vis.low_visibility_counts_by_site(_observations(spark, tables_dir))


LOW_VISIBILITY_COUNTS_BY_SITE_SQL = """
SELECT WeatherStation, WBAN, CAST(year(ObservationDate) AS INTEGER) AS Year,
       count(*) AS count, count(DISTINCT ObservationDate) AS n_days
FROM observations
WHERE VisibilityDistance < 200
GROUP BY ALL
"""


def low_visibility_station_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten dense ranks of stations by low-visibility days, per year."""
    return vis.low_visibility_station_rank(_observations(spark, tables_dir))


LOW_VISIBILITY_STATION_RANK_SQL = """
SELECT * FROM (
  SELECT Year, WeatherStation, n_days,
         CAST(dense_rank() OVER (PARTITION BY Year ORDER BY n_days DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, WeatherStation,
               count(DISTINCT ObservationDate) AS n_days
        FROM observations
        WHERE VisibilityDistance < 200 AND ObservationDate IS NOT NULL
        GROUP BY ALL))
WHERE rank <= 10
"""


def consecutive_low_visibility_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive low-visibility days per station."""
    return vis.consecutive_low_visibility_runs(_observations(spark, tables_dir))


CONSECUTIVE_LOW_VISIBILITY_RUNS_SQL = """
WITH days AS (
  SELECT DISTINCT WeatherStation, ObservationDate FROM observations
  WHERE VisibilityDistance < 200 AND ObservationDate IS NOT NULL),
islands AS (
  SELECT WeatherStation, ObservationDate,
         ObservationDate - CAST(row_number() OVER (PARTITION BY WeatherStation ORDER BY ObservationDate) AS INTEGER) AS grp
  FROM days)
SELECT WeatherStation, min(ObservationDate) AS run_start, max(ObservationDate) AS run_end,
       CAST(count(*) AS INTEGER) AS n_days
FROM islands GROUP BY WeatherStation, grp
"""


def visibility_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per visibility band."""
    return vis.visibility_histogram(_observations(spark, tables_dir))


VISIBILITY_HISTOGRAM_SQL = """
SELECT band, count(*) AS n_rows, count(*) / (SELECT count(*) FROM observations) AS share
FROM (SELECT CASE WHEN VisibilityDistance IS NULL THEN 'null'
                  WHEN VisibilityDistance = 999999 THEN 'missing'
                  WHEN VisibilityDistance <= 199 THEN '0-199'
                  WHEN VisibilityDistance <= 999 THEN '200-999'
                  WHEN VisibilityDistance <= 4999 THEN '1000-4999'
                  WHEN VisibilityDistance <= 9999 THEN '5000-9999'
                  ELSE '10000+' END AS band
      FROM observations)
GROUP BY band
"""


def visibility_by_ceiling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-visibility share per sky-ceiling band."""
    return vis.visibility_by_ceiling(_observations(spark, tables_dir))


VISIBILITY_BY_CEILING_SQL = """
SELECT ceiling_band, count(*) AS n_known, count(*) FILTER (WHERE VisibilityDistance < 200) AS n_low,
       count(*) FILTER (WHERE VisibilityDistance < 200) / count(*) AS share_low
FROM (SELECT VisibilityDistance,
             CASE WHEN SkyCeilingHeight IS NULL THEN 'null'
                  WHEN SkyCeilingHeight = 99999 THEN 'missing'
                  WHEN SkyCeilingHeight = 22000 THEN 'unlimited'
                  WHEN SkyCeilingHeight <= 299 THEN '0-299'
                  WHEN SkyCeilingHeight <= 999 THEN '300-999'
                  WHEN SkyCeilingHeight <= 2999 THEN '1000-2999'
                  WHEN SkyCeilingHeight <= 21999 THEN '3000-21999'
                  ELSE 'other' END AS ceiling_band
      FROM observations WHERE VisibilityDistance IS NOT NULL AND VisibilityDistance <> 999999)
GROUP BY ceiling_band
"""


def low_cloud_fog_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-visibility days and fog days (low visibility under a low ceiling) per station and year."""
    return vis.low_cloud_fog_days(_observations(spark, tables_dir))


LOW_CLOUD_FOG_DAYS_SQL = """
SELECT WeatherStation, CAST(year(ObservationDate) AS INTEGER) AS Year,
       count(DISTINCT ObservationDate) AS low_visibility_days,
       count(DISTINCT CASE WHEN SkyCeilingHeight < 300 THEN ObservationDate END) AS fog_days
FROM observations
WHERE VisibilityDistance < 200 AND ObservationDate IS NOT NULL
GROUP BY ALL
"""
