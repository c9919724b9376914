"""Inventory and data-quality jobs over the observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import profiles
from stationlab.sources.tables import load_table


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "observations")


def sentinel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, missing-code and real values per measure."""
    return profiles.sentinel_profile(_observations(spark, tables_dir))


SENTINEL_PROFILE_SQL = """
WITH m AS (
  SELECT 'Latitude' AS measure, Latitude IS NULL AS is_null, Latitude = 99.999 AS is_code FROM observations
  UNION ALL SELECT 'Longitude', Longitude IS NULL, Longitude = 999.999 FROM observations
  UNION ALL SELECT 'Elevation', Elevation IS NULL, Elevation = 9999 FROM observations
  UNION ALL SELECT 'WindDirection', WindDirection IS NULL, WindDirection = 999 FROM observations
  UNION ALL SELECT 'SkyCeilingHeight', SkyCeilingHeight IS NULL, SkyCeilingHeight = 99999 FROM observations
  UNION ALL SELECT 'VisibilityDistance', VisibilityDistance IS NULL, VisibilityDistance = 999999 FROM observations
  UNION ALL SELECT 'AirTemperature', AirTemperature IS NULL, AirTemperature = 999.9 FROM observations
  UNION ALL SELECT 'DewPoint', DewPoint IS NULL, DewPoint = 9999 FROM observations
  UNION ALL SELECT 'AtmosphericPressure', AtmosphericPressure IS NULL, AtmosphericPressure = 9999.9 FROM observations)
SELECT measure, count(*) AS n_rows, count(*) FILTER (WHERE is_null) AS n_null,
       count(*) FILTER (WHERE is_code) AS n_missing_code,
       count(*) FILTER (WHERE NOT is_null AND NOT is_code) AS n_real
FROM m GROUP BY measure
"""


def quality_code_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per quality-code column and value."""
    return profiles.quality_code_distribution(_observations(spark, tables_dir))


QUALITY_CODE_DISTRIBUTION_SQL = """
SELECT code_column, code, count(*) AS n_rows FROM (
  SELECT 'WDQualityCode' AS code_column, WDQualityCode AS code FROM observations
  UNION ALL SELECT 'SCQualityCode', SCQualityCode FROM observations
  UNION ALL SELECT 'VDQualityCode', VDQualityCode FROM observations
  UNION ALL SELECT 'ATQualityCode', ATQualityCode FROM observations
  UNION ALL SELECT 'DPQualityCode', DPQualityCode FROM observations
  UNION ALL SELECT 'APQualityCode', APQualityCode FROM observations)
GROUP BY ALL
"""


def station_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, first and last day and distinct days per site."""
    return profiles.station_inventory(_observations(spark, tables_dir))


STATION_INVENTORY_SQL = """
SELECT WeatherStation, WBAN, count(*) AS n_rows, min(ObservationDate) AS first_date,
       max(ObservationDate) AS last_date, count(DISTINCT ObservationDate) AS n_days
FROM observations GROUP BY ALL
"""


def station_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids used by more than one WBAN."""
    return profiles.station_id_collisions(_observations(spark, tables_dir))


STATION_ID_COLLISIONS_SQL = """
SELECT WeatherStation, count(DISTINCT WBAN) AS n_wban, count(*) AS n_rows,
       count(DISTINCT CASE WHEN Latitude IS NOT NULL AND Longitude IS NOT NULL
                           THEN (Latitude, Longitude) END) AS n_locations
FROM observations GROUP BY WeatherStation HAVING count(DISTINCT WBAN) >= 2
"""


def station_year_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed days and valid-temperature days per station and year."""
    return profiles.station_year_completeness(_observations(spark, tables_dir))


STATION_YEAR_COMPLETENESS_SQL = """
SELECT WeatherStation, CAST(year(ObservationDate) AS INTEGER) AS Year,
       count(DISTINCT ObservationDate) AS n_days,
       count(DISTINCT CASE WHEN AirTemperature > -999 AND AirTemperature < 999 THEN ObservationDate END)
         AS n_temp_days,
       CAST(dayofyear(make_date(year(ObservationDate), 12, 31)) AS INTEGER) AS days_in_year,
       count(DISTINCT ObservationDate) / dayofyear(make_date(year(ObservationDate), 12, 31)) AS coverage
FROM observations WHERE ObservationDate IS NOT NULL
GROUP BY WeatherStation, year(ObservationDate)
"""


def distinct_stations_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting sites per year."""
    return profiles.distinct_stations_approx(_observations(spark, tables_dir))


def wind_direction_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per compass sector of wind direction."""
    return profiles.wind_direction_rose(_observations(spark, tables_dir))


WIND_DIRECTION_ROSE_SQL = """
WITH w AS (SELECT CAST(floor(((WindDirection + 22.5) % 360) / 45) AS INTEGER) AS idx
           FROM observations WHERE WindDirection IS NOT NULL AND WindDirection <> 999)
SELECT ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][idx + 1] AS sector, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM w) AS share
FROM w GROUP BY idx
"""


def pressure_monthly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean usable pressure per station, year and month."""
    return profiles.pressure_monthly_mean(_observations(spark, tables_dir))


PRESSURE_MONTHLY_MEAN_SQL = """
SELECT WeatherStation, CAST(year(ObservationDate) AS INTEGER) AS Year, CAST(month(ObservationDate) AS INTEGER) AS Month,
       count(*) AS n_obs, avg(AtmosphericPressure) AS mean_pressure
FROM observations
WHERE ObservationDate IS NOT NULL AND AtmosphericPressure IS NOT NULL AND AtmosphericPressure <> 9999.9
GROUP BY ALL
"""


def year_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and valid-temperature counts by year and month with subtotals and total."""
    return profiles.year_month_rollup(_observations(spark, tables_dir))


YEAR_MONTH_ROLLUP_SQL = """
WITH o AS (SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, CAST(month(ObservationDate) AS INTEGER) AS Month,
                  (AirTemperature > -999 AND AirTemperature < 999) AS ok FROM observations)
SELECT 'month' AS level, Year, Month, count(*) AS cnt, count(*) FILTER (WHERE ok) AS temp_cnt
FROM o WHERE Year IS NOT NULL GROUP BY Year, Month
UNION ALL
SELECT 'year', Year, NULL, count(*), count(*) FILTER (WHERE ok) FROM o WHERE Year IS NOT NULL GROUP BY Year
UNION ALL
SELECT 'all', NULL, NULL, count(*), count(*) FILTER (WHERE ok) FROM o
"""


def observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps of 30 days or more in each site's record."""
    return profiles.observation_gaps(_observations(spark, tables_dir))


OBSERVATION_GAPS_SQL = """
WITH d AS (SELECT DISTINCT WeatherStation, WBAN, ObservationDate FROM observations WHERE ObservationDate IS NOT NULL),
p AS (SELECT WeatherStation, WBAN,
             lag(ObservationDate) OVER (PARTITION BY WeatherStation, WBAN ORDER BY ObservationDate) AS gap_start,
             ObservationDate AS gap_end FROM d)
SELECT WeatherStation, WBAN, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS gap_days
FROM p WHERE gap_end - gap_start >= 30
"""


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten rows under a total order."""
    return profiles.preview_rows(_observations(spark, tables_dir))


PREVIEW_ROWS_SQL = """
SELECT * FROM observations
ORDER BY WeatherStation COLLATE "C" NULLS FIRST, WBAN COLLATE "C" NULLS FIRST, ObservationDate NULLS FIRST,
  ObservationHour NULLS FIRST, Latitude NULLS FIRST, Longitude NULLS FIRST, Elevation NULLS FIRST,
  WindDirection NULLS FIRST, WDQualityCode NULLS FIRST, SkyCeilingHeight NULLS FIRST, SCQualityCode NULLS FIRST,
  VisibilityDistance NULLS FIRST, VDQualityCode NULLS FIRST, AirTemperature NULLS FIRST, ATQualityCode NULLS FIRST,
  DewPoint NULLS FIRST, DPQualityCode NULLS FIRST, AtmosphericPressure NULLS FIRST, APQualityCode NULLS FIRST
LIMIT 10
"""


def dedupe_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct observation row once."""
    return profiles.dedupe(_observations(spark, tables_dir))


DEDUPE_OBSERVATIONS_SQL = "SELECT DISTINCT * FROM observations"


def station_site_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites seen at more than one position, with the date span of each position."""
    return profiles.station_site_moves(_observations(spark, tables_dir))


STATION_SITE_MOVES_SQL = """
WITH p AS (
  SELECT WeatherStation, WBAN, Latitude, Longitude, CASE WHEN Elevation <> 9999 THEN Elevation END AS Elevation,
         ObservationDate
  FROM observations
  WHERE Latitude IS NOT NULL AND Latitude <> 99.999 AND Longitude IS NOT NULL AND Longitude <> 999.999),
g AS (
  SELECT WeatherStation, WBAN, Latitude, Longitude, Elevation, min(ObservationDate) AS first_date,
         max(ObservationDate) AS last_date, count(*) AS n_rows
  FROM p GROUP BY ALL)
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY WeatherStation, WBAN) AS n_positions FROM g)
WHERE n_positions >= 2
"""
