"""Jobs over the time series of station sites, and over sites near each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import nearby, series
from stationlab.operators.decode import decode
from stationlab.session import spread
from stationlab.sources.tables import load_table


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "observations")


def daily_temperature_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily temperature series per site without missing days; gaps of up to five days are interpolated."""
    return series.daily_temperature_gap_fill(_observations(spark, tables_dir))


DAILY_TEMPERATURE_GAP_FILL_SQL = """
WITH m AS (
  SELECT WeatherStation, WBAN, ObservationDate AS d, avg(AirTemperature) AS t FROM observations
  WHERE ObservationDate IS NOT NULL AND AirTemperature > -999 AND AirTemperature < 999 GROUP BY ALL),
days AS (
  SELECT WeatherStation, WBAN, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM m GROUP BY WeatherStation, WBAN),
around AS (
  SELECT days.WeatherStation, days.WBAN, days.d, m.t, m.d AS known,
    last_value(m.d IGNORE NULLS) OVER w AS d0, last_value(m.t IGNORE NULLS) OVER w AS t0,
    first_value(m.d IGNORE NULLS) OVER v AS d1, first_value(m.t IGNORE NULLS) OVER v AS t1
  FROM days LEFT JOIN m ON days.WeatherStation = m.WeatherStation AND days.WBAN = m.WBAN AND days.d = m.d
  WINDOW w AS (PARTITION BY days.WeatherStation, days.WBAN ORDER BY days.d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         v AS (PARTITION BY days.WeatherStation, days.WBAN ORDER BY days.d ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT WeatherStation, WBAN, d AS ObservationDate,
  CASE WHEN known IS NOT NULL THEN t WHEN d1 - d0 <= 6 THEN t0 + (t1 - t0) * (d - d0) / (d1 - d0) END AS temperature,
  CASE WHEN known IS NOT NULL THEN 'observed' WHEN d1 - d0 <= 6 THEN 'filled' ELSE 'missing' END AS source
FROM around
"""


def temperature_series_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month of the largest shift in each site's monthly temperatures."""
    return series.temperature_series_breaks(_observations(spark, tables_dir))


TEMPERATURE_SERIES_BREAKS_SQL = """
WITH m AS (
  SELECT WeatherStation, WBAN, date_trunc('month', ObservationDate) AS mon, avg(AirTemperature) AS t FROM observations
  WHERE ObservationDate IS NOT NULL AND AirTemperature > -999 AND AirTemperature < 999 GROUP BY ALL),
a AS (SELECT *, t - avg(t) OVER (PARTITION BY WeatherStation, WBAN, month(mon)) AS x FROM m),
s AS (
  SELECT WeatherStation, WBAN, list(x ORDER BY mon) AS xs, list(mon ORDER BY mon) AS mons, count(*) AS n, avg(x) AS c, stddev_samp(x) AS sd
  FROM a GROUP BY ALL HAVING count(*) >= 24 AND min(x) < max(x)),
k AS (SELECT *, unnest(range(12, n - 11)) AS k FROM s),
b AS (SELECT *, list_avg(xs[1:k]) AS lo, list_avg(xs[k + 1:n]) AS hi FROM k),
r AS (SELECT *, k * ((lo - c) / sd) ^ 2 + (n - k) * ((hi - c) / sd) ^ 2 AS stat FROM b)
SELECT WeatherStation, WBAN, n AS n_months, CAST(mons[k + 1] AS DATE) AS break_month, stat AS statistic, hi - lo AS shift
FROM r QUALIFY row_number() OVER (PARTITION BY WeatherStation, WBAN ORDER BY stat DESC, k) = 1
"""


def decade_temperature_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each site's monthly temperatures from the 1950s archive to the 1960s observations."""
    columns = ("WeatherStation", "WBAN", "ObservationDate", "AirTemperature")
    fifties = decode(spread(load_table(spark, tables_dir, "archive_lines"))).select(*columns)
    return series.decade_temperature_change(fifties.unionByName(_observations(spark, tables_dir).select(*columns)))


DECADE_TEMPERATURE_CHANGE_SQL = """
WITH lines AS (
  SELECT substr(line, 5, 6) AS WeatherStation, substr(line, 11, 5) AS WBAN, substr(line, 16, 8) AS d, trim(substr(line, 88, 5)) AS t
  FROM archive_lines WHERE rtrim(line) <> ''),
every AS (
  SELECT WeatherStation, WBAN, CASE WHEN regexp_full_match(d, '[0-9]{8}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN CAST(t AS BIGINT) / 10 END AS t FROM lines
  UNION ALL SELECT WeatherStation, WBAN, ObservationDate, AirTemperature FROM observations),
g AS (
  SELECT WeatherStation, WBAN, CAST(month(d) AS INTEGER) AS Month, year(d) // 10 AS decade, count(*) AS n, avg(t) AS m, var_samp(t) AS v, min(t) < max(t) AS varies
  FROM every WHERE t > -999 AND t < 999 AND year(d) BETWEEN 1950 AND 1969 GROUP BY ALL)
SELECT a.WeatherStation, a.WBAN, a.Month, a.n AS n_1950s, b.n AS n_1960s, a.m AS mean_1950s, b.m AS mean_1960s, b.m - a.m AS change,
  CASE WHEN a.varies AND b.varies THEN (b.m - a.m) / sqrt(a.v / a.n + b.v / b.n) END AS t
FROM g a JOIN g b ON a.WeatherStation = b.WeatherStation AND a.WBAN = b.WBAN AND a.Month = b.Month AND a.decade = 195 AND b.decade = 196
"""


def pressure_before_fog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last pressure known before each low-visibility time of a site, and the change since."""
    return series.pressure_before_fog(_observations(spark, tables_dir))


PRESSURE_BEFORE_FOG_SQL = """
WITH times AS (
  SELECT WeatherStation, WBAN, ObservationDate AS d, ObservationHour AS h,
    min(AtmosphericPressure) FILTER (AtmosphericPressure <> 9999.9) AS p, coalesce(bool_or(VisibilityDistance < 200), false) AS fog
  FROM observations WHERE ObservationDate IS NOT NULL AND ObservationHour IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT f.WeatherStation, f.WBAN, f.d, f.h, f.p, b.p AS bp, b.d AS bd, b.h AS bh,
    row_number() OVER (PARTITION BY f.WeatherStation, f.WBAN, f.d, f.h ORDER BY b.d DESC, b.h DESC) AS nth
  FROM times f LEFT JOIN times b
    ON f.WeatherStation = b.WeatherStation AND f.WBAN = b.WBAN AND b.p IS NOT NULL AND (b.d < f.d OR b.d = f.d AND b.h < f.h)
  WHERE f.fog)
SELECT WeatherStation, WBAN, d AS ObservationDate, h AS ObservationHour, p AS fog_pressure, bp AS pressure_before,
  bd AS pressure_date, bh AS pressure_hour, p - bp AS change
FROM ranked WHERE nth = 1
"""


def neighbour_temperature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's daily mean temperature against all sites within 500 km on the same day."""
    return nearby.neighbour_temperature_check(_observations(spark, tables_dir))


NEIGHBOUR_TEMPERATURE_CHECK_SQL = """
WITH daily AS (
  SELECT WeatherStation, WBAN, Latitude, Longitude, ObservationDate, avg(AirTemperature) AS t FROM observations
  WHERE ObservationDate IS NOT NULL AND AirTemperature > -999 AND AirTemperature < 999
    AND Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180 GROUP BY ALL)
SELECT a.WeatherStation, a.WBAN, a.Latitude, a.Longitude, a.ObservationDate, a.t AS daily_mean,
  count(*) AS n_neighbours, avg(b.t) AS neighbour_mean, a.t - avg(b.t) AS difference
FROM daily a JOIN daily b ON a.ObservationDate = b.ObservationDate AND (a.WeatherStation <> b.WeatherStation OR a.WBAN <> b.WBAN)
  AND 2 * 6371 * asin(least(1, sqrt(sin(radians(b.Latitude - a.Latitude) / 2) ^ 2 +
    cos(radians(a.Latitude)) * cos(radians(b.Latitude)) * sin(radians(b.Longitude - a.Longitude) / 2) ^ 2))) <= 500
GROUP BY a.WeatherStation, a.WBAN, a.Latitude, a.Longitude, a.ObservationDate, a.t
"""


def fog_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-visibility days of sites within 200 km joined into events, with their span and size."""
    return nearby.fog_events(_observations(spark, tables_dir))
