"""Air-temperature jobs over the observation table (February unless stated)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import temperature as temp
from stationlab.session import scratch_path
from stationlab.sources.files import write_table
from stationlab.sources.tables import load_table

FEBRUARY = 2


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "observations")


# Valid February rows, shared by the SQL statements below.
_FEB_VALID = """
  FROM observations
  WHERE month(ObservationDate) = 2 AND AirTemperature > -999 AND AirTemperature < 999
"""


def month_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """February rows per year."""
    return temp.month_count(_observations(spark, tables_dir), FEBRUARY)


MONTH_COUNT_SQL = """
SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, count(*) AS cnt
FROM observations WHERE month(ObservationDate) = 2 GROUP BY ALL
"""


def month_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid February temperature per year."""
    return temp.month_avg(_observations(spark, tables_dir), FEBRUARY)


MONTH_AVG_SQL = (
    "SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, avg(AirTemperature) AS AvgTemp"
    + _FEB_VALID
    + "GROUP BY ALL"
)


def month_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample deviation of valid February temperatures per year."""
    return temp.month_stddev(_observations(spark, tables_dir), FEBRUARY)


MONTH_STDDEV_SQL = (
    "SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, stddev_samp(AirTemperature) AS sd"
    + _FEB_VALID
    + "GROUP BY ALL"
)


def station_month_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample deviation of valid February temperatures per year and station."""
    return temp.station_month_stddev(_observations(spark, tables_dir), FEBRUARY)


STATION_MONTH_STDDEV_SQL = (
    "SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, WeatherStation AS Station_id,"
    " stddev_samp(AirTemperature) AS sd_st" + _FEB_VALID + "GROUP BY ALL"
)


def station_month_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid February temperature per year and station."""
    return temp.station_month_avg(_observations(spark, tables_dir), FEBRUARY)


STATION_MONTH_AVG_SQL = (
    "SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, WeatherStation AS Station_id,"
    " avg(AirTemperature) AS AvgTemp" + _FEB_VALID + "GROUP BY ALL"
)


def month_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of valid February temperatures per year."""
    return temp.month_median(_observations(spark, tables_dir), FEBRUARY)


MONTH_MEDIAN_SQL = (
    "SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, quantile_disc(AirTemperature, 0.5) AS MedianAirTemp"
    + _FEB_VALID
    + "GROUP BY ALL"
)


def month_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of valid February temperatures per year."""
    return temp.month_median_approx(_observations(spark, tables_dir), FEBRUARY)


def save_month_summary(observations: DataFrame, dest: str, month: int = FEBRUARY) -> DataFrame:
    """Save the summary of ``month`` as Parquet, replacing an earlier one at ``dest``, and read it back."""
    write_table(temp.month_summary(observations, month), dest, "parquet", mode="overwrite")
    return observations.sparkSession.read.parquet(dest)


def month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """February count, mean, median and deviation per year in one saved table."""
    return save_month_summary(_observations(spark, tables_dir), scratch_path(spark, "month-summary"))


MONTH_SUMMARY_SQL = """
SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, count(*) AS cnt,
       avg(t) AS AvgTemp, quantile_disc(t, 0.5) AS MedianAirTemp, stddev_samp(t) AS sd
FROM (SELECT ObservationDate,
             CASE WHEN AirTemperature > -999 AND AirTemperature < 999 THEN AirTemperature END AS t
      FROM observations WHERE month(ObservationDate) = 2)
GROUP BY ALL
"""


def monthly_summary_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, median and deviation for every year and month."""
    return temp.monthly_summary_grid(_observations(spark, tables_dir))


MONTHLY_SUMMARY_GRID_SQL = """
SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, CAST(month(ObservationDate) AS INTEGER) AS Month,
       count(*) AS cnt, avg(t) AS AvgTemp, quantile_disc(t, 0.5) AS MedianAirTemp, stddev_samp(t) AS sd
FROM (SELECT ObservationDate,
             CASE WHEN AirTemperature > -999 AND AirTemperature < 999 THEN AirTemperature END AS t
      FROM observations WHERE ObservationDate IS NOT NULL)
GROUP BY ALL
"""


def month_avg_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """February mean per year with the previous year's mean and the change."""
    return temp.month_avg_year_change(_observations(spark, tables_dir), FEBRUARY)


MONTH_AVG_YEAR_CHANGE_SQL = (
    "WITH y AS (SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, avg(AirTemperature) AS AvgTemp"
    + _FEB_VALID
    + """GROUP BY ALL)
SELECT y.Year, y.AvgTemp, p.AvgTemp AS prev_avg, y.AvgTemp - p.AvgTemp AS change
FROM y LEFT JOIN y AS p ON p.Year = y.Year - 1
"""
)


def daily_station_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median temperature per day and station, codes included."""
    return temp.daily_station_median(_observations(spark, tables_dir))


def daily_station_median_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median temperature per day and station, codes included."""
    return temp.daily_station_median_exact(_observations(spark, tables_dir))


DAILY_STATION_MEDIAN_EXACT_SQL = """
SELECT ObservationDate, WeatherStation, quantile_disc(AirTemperature, 0.5) AS MedianAirTemp
FROM observations GROUP BY ALL
"""

# Valid, dated rows, shared by the SQL statements below.
_VALID_DATED = """
  FROM observations
  WHERE ObservationDate IS NOT NULL AND AirTemperature > -999 AND AirTemperature < 999
"""


def daily_station_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily minimum, maximum and mean valid temperature per station."""
    return temp.daily_station_temperature(_observations(spark, tables_dir))


DAILY_STATION_TEMPERATURE_SQL = (
    "SELECT WeatherStation, ObservationDate, count(*) AS n_obs, min(AirTemperature) AS min_temp,"
    " max(AirTemperature) AS max_temp, avg(AirTemperature) AS mean_temp" + _VALID_DATED + "GROUP BY ALL"
)


def hourly_station_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid temperature per station, day and clock hour."""
    return temp.hourly_station_temperature(_observations(spark, tables_dir))


HOURLY_STATION_TEMPERATURE_SQL = (
    "SELECT WeatherStation, ObservationDate, CAST(floor(ObservationHour / 100) AS INTEGER) AS hour,"
    " count(*) AS n_obs, avg(AirTemperature) AS mean_temp"
    + _VALID_DATED
    + "AND ObservationHour IS NOT NULL GROUP BY ALL"
)


def hourly_observation_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean valid temperature per clock hour."""
    return temp.hourly_observation_profile(_observations(spark, tables_dir))


HOURLY_OBSERVATION_PROFILE_SQL = """
SELECT CAST(floor(ObservationHour / 100) AS INTEGER) AS hour, count(*) AS n_rows,
       count(t) AS n_valid_temp, avg(t) AS avg_temp
FROM (SELECT ObservationHour,
             CASE WHEN AirTemperature > -999 AND AirTemperature < 999 THEN AirTemperature END AS t
      FROM observations)
GROUP BY ALL
"""


def monthly_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-term temperature climate per station and calendar month."""
    return temp.monthly_climatology(_observations(spark, tables_dir))


MONTHLY_CLIMATOLOGY_SQL = (
    "SELECT WeatherStation, CAST(month(ObservationDate) AS INTEGER) AS Month, count(*) AS n_obs,"
    " avg(AirTemperature) AS mean_temp, stddev_samp(AirTemperature) AS sd_temp,"
    " count(DISTINCT year(ObservationDate)) AS n_years" + _VALID_DATED + "GROUP BY ALL"
)


def frost_days_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frost days and days with a valid temperature per station and year."""
    return temp.frost_days_per_year(_observations(spark, tables_dir))


FROST_DAYS_PER_YEAR_SQL = (
    "SELECT WeatherStation, CAST(year(ObservationDate) AS INTEGER) AS Year,"
    " count(DISTINCT CASE WHEN AirTemperature < 0 THEN ObservationDate END) AS frost_days,"
    " count(DISTINCT ObservationDate) AS temp_days" + _VALID_DATED + "GROUP BY ALL"
)


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations three or more deviations from their station-month climate."""
    return temp.temperature_anomalies(_observations(spark, tables_dir))


TEMPERATURE_ANOMALIES_SQL = (
    "WITH v AS (SELECT WeatherStation, ObservationDate, ObservationHour, AirTemperature,"
    " month(ObservationDate) AS Month"
    + _VALID_DATED
    + """),
c AS (SELECT WeatherStation, Month, avg(AirTemperature) AS clim_mean, stddev_samp(AirTemperature) AS clim_sd
      FROM v GROUP BY ALL)
SELECT v.WeatherStation, v.ObservationDate, v.ObservationHour, v.AirTemperature, c.clim_mean, c.clim_sd,
       (v.AirTemperature - c.clim_mean) / c.clim_sd AS z
FROM v JOIN c USING (WeatherStation, Month)
WHERE c.clim_sd > 0 AND abs(v.AirTemperature - c.clim_mean) >= 3 * c.clim_sd
"""
)


def temperature_trend_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of annual mean temperature per station."""
    return temp.temperature_trend_per_station(_observations(spark, tables_dir))


TEMPERATURE_TREND_PER_STATION_SQL = (
    "WITH a AS (SELECT WeatherStation, year(ObservationDate) AS Year, avg(AirTemperature) AS m"
    + _VALID_DATED
    + """GROUP BY ALL)
SELECT WeatherStation, count(*) AS n_years, regr_slope(m, Year) AS slope, avg(m) AS mean_temp
FROM a GROUP BY WeatherStation HAVING count(*) >= 3
"""
)


def moving_average_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing average of daily mean temperature per station."""
    return temp.moving_average_temperature(_observations(spark, tables_dir))


MOVING_AVERAGE_TEMPERATURE_SQL = (
    "WITH d AS (SELECT WeatherStation, ObservationDate, avg(AirTemperature) AS daily_mean"
    + _VALID_DATED
    + """GROUP BY ALL)
SELECT WeatherStation, ObservationDate, daily_mean,
       avg(daily_mean) OVER w AS avg_7d, CAST(count(daily_mean) OVER w AS INTEGER) AS n_days
FROM d
WINDOW w AS (PARTITION BY WeatherStation ORDER BY ObservationDate
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""
)


def year_extremes_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten highest valid temperatures of each year with where and when."""
    return temp.year_extremes_topk(_observations(spark, tables_dir))


YEAR_EXTREMES_TOPK_SQL = (
    "WITH c AS (SELECT DISTINCT CAST(year(ObservationDate) AS INTEGER) AS Year, WeatherStation, ObservationDate,"
    " ObservationHour, AirTemperature"
    + _VALID_DATED
    + """),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Year ORDER BY AirTemperature DESC, WeatherStation,
             ObservationDate, ObservationHour NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT Year, rank, WeatherStation, ObservationDate, ObservationHour, AirTemperature FROM r WHERE rank <= 10
"""
)


def station_temperature_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of valid temperature per station."""
    return temp.station_temperature_quantiles_approx(_observations(spark, tables_dir))


def dew_point_depression_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean dew-point depression and near-saturated share per station and calendar month."""
    return temp.dew_point_depression_profile(_observations(spark, tables_dir))


DEW_POINT_DEPRESSION_PROFILE_SQL = """
SELECT WeatherStation, CAST(month(ObservationDate) AS INTEGER) AS Month, count(*) AS n_obs,
       avg(AirTemperature - CAST(DewPoint AS DOUBLE) / 10) AS mean_depression,
       count(*) FILTER (WHERE AirTemperature - CAST(DewPoint AS DOUBLE) / 10 <= 1.0) / count(*) AS share_saturated
FROM observations
WHERE AirTemperature > -999 AND AirTemperature < 999 AND DewPoint IS NOT NULL AND DewPoint <> 9999
  AND ObservationDate IS NOT NULL
GROUP BY ALL
"""
