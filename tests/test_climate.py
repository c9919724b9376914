"""Quality flags, layout fit and corrected series on small made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from stationlab.operators.climate import find_shifts, global_anomaly, homogenize
from stationlab.operators.quality import flag_temperatures

CLIMATE = "WeatherStation string, WBAN string, Latitude double, Longitude double, ObservationDate date, AirTemperature double"


def test_flags_match_brute_force(spark):
    rng, day, rows = random.Random(3), dt.date(1961, 1, 31), []
    for i in range(3000):
        date = rng.choice([day + dt.timedelta(rng.randint(0, 40))] * 30 + [None])
        hour = rng.choice([rng.randint(0, 23) * 100 + rng.choice([0, 30, 59])] * 30 + [None, 2400, 1275, -1])
        temp = rng.choice([5.0, 5.1, 16.0, 15.0, 15.1, -6.0, 999.9, None])
        rows.append((i, f"{i % 2:06}", rng.choice("ab"), date, hour, temp, rng.choice([49.0, 51.0, 9999.0, -70.0, None])))
    schema = "n int, WeatherStation string, WBAN string, ObservationDate date, ObservationHour int, AirTemperature double, DewPoint float"

    def valid(t):
        return t is not None and abs(t) < 999

    def minute(r):
        return r[3].toordinal() * 1440 + r[4] // 100 * 60 + r[4] % 100

    series = {}
    for r in rows:
        if valid(r[5]) and r[3] and r[4] is not None and 0 <= r[4] < 2400 and r[4] % 100 < 60:
            series.setdefault(r[1:3], {}).setdefault(minute(r), set()).add(round(r[5] * 10))
    want = {}
    for r in rows:
        conflict = spike = False
        times = series.get(r[1:3], {})
        if valid(r[5]) and r[3] and r[4] is not None and 0 <= r[4] < 2400 and r[4] % 100 < 60:
            now, own = minute(r), times[minute(r)]
            conflict = len(own) > 1
            single = [m for m, held in times.items() if len(held) == 1]
            before, after = max((m for m in single if m < now), default=None), min((m for m in single if m > now), default=None)
            if not conflict and before and after and now - before <= 180 and after - now <= 180:
                a, b = (min(own) - min(times[m]) for m in (before, after))
                spike = min(a, b) > 100 or max(a, b) < -100
        want[r[0]] = (valid(r[5]) and r[6] not in (None, 9999.0) and r[6] > round(r[5] * 10), conflict, spike)
    got = {r.n: tuple(r)[-3:] for r in flag_temperatures(spark.createDataFrame(rows, schema)).collect()}
    assert got == want
    assert all(sum(flags[i] for flags in want.values()) > 20 for i in range(3))


def test_crowded_region_counts_once(spark):
    sites = [(f"{i:06}", 11.0, 1.0 + i / 10, 5.0) for i in range(9)] + [("lonely", -12.0, 100.0, -5.0)]
    rows = [(s, "1", lat, lon, dt.date(1950 + y, 7, 1), rise * (y == 9)) for s, lat, lon, rise in sites for y in range(10)]
    last = global_anomaly(spark.createDataFrame(rows, CLIMATE)).where("month = '1959-07-01'").first()
    assert (last.n_sites, last.n_cells) == (10, 2)
    assert last.anomaly == pytest.approx(0, abs=1e-9)


def test_only_shifts_of_one_site_are_corrected(spark):
    """All sites share the weather and a jump in 1955; one also has a new instrument from 1953."""
    rng, rows = np.random.default_rng(4), []
    months = [dt.date(1950 + m // 12, m % 12 + 1, 1) for m in range(120)]
    weather = rng.normal(0, 3, 120) + np.where(np.arange(120) >= 60, 4, 0)
    for site in range(6):
        own = weather + rng.normal(0, 0.3, 120) - (2.5 if site == 0 else 0) * (np.arange(120) < 36)
        rows += [(f"{site:06}", "1", 50.0 + site, 7.0, m, float(t)) for m, t in zip(months, own)]
    rows += [("far", "1", -50.0, 7.0, m, float(t)) for m, t in zip(months, weather)] + [("nowhere", "1", None, None, months[0], 1.0)]
    out = homogenize(spark.createDataFrame(rows, CLIMATE)).cache()
    assert out.count() == len(rows)
    shifts = out.where("shift IS NOT NULL").collect()
    assert [(r.WeatherStation, r.month) for r in shifts] == [("000000", dt.date(1953, 1, 1))]
    assert shifts[0]["shift"] == pytest.approx(2.5, abs=0.3)
    moved = out.where(F.col("correction") != 0)
    assert {r.WeatherStation for r in moved.collect()} == {"000000"} and moved.count() == 36
    assert out.where("WeatherStation IN ('far', 'nowhere') AND n_neighbours = 0 AND corrected = temperature").count() == 121


def test_two_shifts_in_one_series():
    series = np.repeat([0.0, 3.0, 1.0], 40) + np.random.default_rng(1).normal(0, 0.2, 120)
    assert [place for place, _ in find_shifts(series, 12, 12.0, 0.5)] == [40, 80]
    assert find_shifts(np.zeros(100), 12, 12.0, 0.5) == find_shifts(np.empty(0), 12, 12.0, 0.5) == []
