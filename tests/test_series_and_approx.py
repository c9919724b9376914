"""Jobs checked against brute force: late lines in small blocks, range filters, approximate answers."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlab.operators.archive import late_lines
from stationlab.operators.filters import in_date_ranges
from stationlab.operators.profiles import distinct_stations_approx
from stationlab.operators.temperature import month_median_approx, station_temperature_quantiles_approx
from stationlab.functions.fields import valid_temperature
from tests.support import tables_dir

D = dt.date


def brute_late(rows):
    out = set()
    for f in {r[0] for r in rows}:
        latest = None
        for _, no, day in sorted((r for r in rows if r[0] == f), key=lambda r: r[1]):
            if day is None:
                continue
            if latest is not None and latest > day:
                out.add((f, no, day, latest, (latest - day).days))
            latest = day if latest is None or day > latest else latest
    return out


def test_late_lines_across_blocks_match_brute_force(spark):
    lines = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "archive_lines.parquet"))
    got = {tuple(r) for r in late_lines(lines, block=97).collect()}
    pdf = lines.toPandas()
    dated = []
    for f, no, line in zip(pdf.source_file, pdf.line_no, pdf.line):
        text = line[15:23]
        day = None
        if line.strip() and len(text) == 8 and text.isdigit():
            try:
                day = dt.datetime.strptime(text, "%Y%m%d").date()
            except ValueError:
                day = None
        if line.strip():
            dated.append((f, int(no), day))
    assert got == brute_late(dated)
    assert got == {tuple(r) for r in late_lines(lines).collect()}


def test_late_lines_on_made_up_files(spark):
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
                           T.StructField("line", T.StringType())])

    def line(day):
        return "0000" + "123456" + "12345" + day + "x" * 80

    # Made-up files: b has a late line right after a block edge, a bad date and a blank line.
    rows = [("a", 1, line("19500105")), ("a", 2, line("19500103")), ("a", 3, line("19500106")),
            ("b", 1, line("19500301")), ("b", 2, line("19500230")), ("b", 3, ""), ("b", 4, line("19500201")),
            ("b", 5, line("19500302")), ("b", 6, line("19500301"))]
    got = {tuple(r) for r in late_lines(spark.createDataFrame(rows, schema), block=2).collect()}
    assert got == {("a", 2, D(1950, 1, 3), D(1950, 1, 5), 2), ("b", 4, D(1950, 2, 1), D(1950, 3, 1), 28),
                   ("b", 6, D(1950, 3, 1), D(1950, 3, 2), 1)}


def test_date_ranges_overlapping_repeated_and_empty(spark):
    obs_schema = T.StructType([T.StructField("ObservationDate", T.DateType()), T.StructField("k", T.IntegerType())])
    obs = spark.createDataFrame(
        [(D(1961, 2, 1), 1), (D(1961, 2, 1), 1), (D(1961, 3, 1), 2), (D(1961, 12, 31), 3), (None, 4),
         (D(1966, 5, 10), 5), (D(1962, 2, 28), 6)], obs_schema)
    ranges = spark.createDataFrame(
        [(1, "feb 61", D(1961, 2, 1), D(1961, 3, 1)), (2, "feb 61 again", D(1961, 2, 1), D(1961, 3, 1)),
         (3, "winter", D(1961, 12, 1), D(1962, 3, 1)), (4, "empty", D(1966, 5, 10), D(1966, 5, 10))],
        "range_id long, label string, start_date date, end_date date")
    got = sorted(r.k for r in in_date_ranges(obs, ranges).collect())
    assert got == [1, 1, 3, 6]
    assert sorted(r.k for r in in_date_ranges(obs, ranges).collect()) == [1, 1, 3, 6]


def within_rank(values, got, q, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo, hi = max(1, target - slack), min(n, target + slack)
    return got in values[lo - 1 : hi]


def test_approximate_quantiles_stay_within_their_rank_error(spark):
    obs = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "observations.parquet"))
    valid = obs.where(valid_temperature()).select("WeatherStation", "AirTemperature").toPandas()
    for r in station_temperature_quantiles_approx(obs).collect():
        vals = valid[valid.WeatherStation == r.WeatherStation].AirTemperature.tolist()
        assert r.n_obs == len(vals)
        slack = math.ceil(len(vals) / 100)
        assert within_rank(vals, r.p10, 0.1, slack)
        assert within_rank(vals, r.p50, 0.5, slack)
        assert within_rank(vals, r.p90, 0.9, slack)
    feb = obs.where((F.month("ObservationDate") == 2) & valid_temperature())
    by_year = feb.select(F.year("ObservationDate").alias("Year"), "AirTemperature").toPandas()
    for r in month_median_approx(obs).collect():
        vals = by_year[by_year.Year == r.Year].AirTemperature.tolist()
        assert within_rank(vals, r.MedianAirTemp, 0.5, math.ceil(len(vals) / 1000))


def test_distinct_sites_within_ten_percent(spark):
    obs = spark.read.parquet(os.path.join(tables_dir("odd"), "observations.parquet"))
    exact = obs.where(F.col("ObservationDate").isNotNull()).groupBy(F.year("ObservationDate").alias("Year")).agg(
        F.count_distinct("WeatherStation", "WBAN").alias("exact"), F.count(F.lit(1)).alias("rows"))
    got = distinct_stations_approx(obs).join(exact, "Year").collect()
    assert got
    for r in got:
        assert abs(r.n_sites - r.exact) <= 0.1 * r.exact
        assert r.n_rows == r.rows


def test_site_moves_on_made_up_rows(spark):
    from stationlab.layout import OBSERVATION_SCHEMA
    from stationlab.operators.profiles import station_site_moves

    base = {f.name: None for f in OBSERVATION_SCHEMA.fields}

    def row(site, day, lat, lon, elev):
        return base | {"WeatherStation": site, "WBAN": "11111", "ObservationDate": day,
                       "Latitude": lat, "Longitude": lon, "Elevation": elev}

    # Made-up sites: A moves once, B only has a missing-code position besides its own, C stays put.
    rows = [row("A", D(1960, 1, 1), 10.0, 20.0, 5), row("A", D(1960, 6, 1), 10.0, 20.0, 5),
            row("A", D(1961, 1, 1), 10.5, 20.0, 5), row("A", None, 10.5, 20.0, 5),
            row("B", D(1960, 1, 1), 1.0, 2.0, 9999), row("B", D(1960, 2, 1), 99.999, 2.0, 3),
            row("B", D(1960, 3, 1), 1.0, 2.0, None), row("C", D(1960, 1, 1), 3.0, 4.0, 7)]
    got = {(r.WeatherStation, r.Latitude, r.first_date, r.last_date, r.n_rows, r.n_positions)
           for r in station_site_moves(spark.createDataFrame(rows, OBSERVATION_SCHEMA)).collect()}
    assert got == {("A", 10.0, D(1960, 1, 1), D(1960, 6, 1), 2, 2), ("A", 10.5, D(1961, 1, 1), D(1961, 1, 1), 2, 2)}


def test_year_extremes_with_copies_and_ties_match_brute_force(spark):
    from stationlab.layout import OBSERVATION_SCHEMA
    from stationlab.operators.temperature import year_extremes_topk

    base = {f.name: None for f in OBSERVATION_SCHEMA.fields}

    def row(site, day, hour, t):
        return base | {"WeatherStation": site, "WBAN": "1", "ObservationDate": day, "ObservationHour": hour,
                       "AirTemperature": t}

    # Made-up year: one hot reading copied many times, ties on the fourth value, codes and an undated row.
    rows = [row("A", D(1960, 7, 1), 1200, 40.0)] * 50
    rows += [row(s, D(1960, 7, d), h, 30.0) for s in ("B", "C") for d in (1, 2) for h in (None, 600)]
    rows += [row("D", D(1960, 8, 1), 100, 35.5), row("E", D(1960, 8, 2), 100, 20.0), row("E", D(1960, 8, 3), 100, 999.9),
             row("F", None, 100, 50.0), row("G", D(1961, 1, 1), 0, -3.0), row("G", D(1961, 1, 1), 0, -3.0)]
    k = 4
    got = [tuple(r) for r in year_extremes_topk(spark.createDataFrame(rows, OBSERVATION_SCHEMA), k).collect()]
    candidates = {(r["ObservationDate"].year, r["WeatherStation"], r["ObservationDate"], r["ObservationHour"],
                   r["AirTemperature"]) for r in rows
                  if r["ObservationDate"] is not None and -999 < r["AirTemperature"] < 999}
    want = []
    for year in sorted({c[0] for c in candidates}):
        ordered = sorted((c for c in candidates if c[0] == year),
                         key=lambda c: (-c[4], c[1], c[2], c[3] is None, c[3] or 0))
        want += [(year, i + 1, c[1], c[2], c[3], c[4]) for i, c in enumerate(ordered[:k])]
    assert sorted(got) == sorted(want)


def test_daily_median_stays_within_its_rank_error(spark):
    from stationlab.operators.temperature import daily_station_median

    obs = spark.read.parquet(os.path.join(tables_dir("odd"), "observations.parquet"))
    groups = {}
    for r in obs.select("ObservationDate", "WeatherStation", "AirTemperature").collect():
        values = groups.setdefault((r.ObservationDate, r.WeatherStation), [])
        if r.AirTemperature is not None:
            values.append(r.AirTemperature)
    got = daily_station_median(obs).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.ObservationDate, r.WeatherStation)]
        if not values:
            assert r.MedianAirTemp is None
        else:
            assert within_rank(values, r.MedianAirTemp, 0.5, math.ceil(len(values) / 1000))
