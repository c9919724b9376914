"""Sites near each other, fog events and the history of all decades against brute force on small made-up rows."""

import collections
import datetime as dt
import math
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from stationlab.layout import OBSERVATION_LAYOUT, OBSERVATION_SCHEMA
from stationlab.operators import nearby
from stationlab.plans import history
from tests.support import tables_dir

SCHEMA = "WeatherStation string, WBAN string, Latitude double, Longitude double, ObservationDate date, AirTemperature double, VisibilityDistance int"
START = dt.date(1963, 1, 1)


def km(a, b):
    """Great-circle distance from the angle between two vectors."""
    x, y = ([math.cos(math.radians(p[0])) * math.cos(math.radians(p[1])), math.cos(math.radians(p[0])) * math.sin(math.radians(p[1])), math.sin(math.radians(p[0]))] for p in (a, b))
    return 6371 * 2 * math.asin(min(1, math.dist(x, y) / 2))


@pytest.fixture(scope="module")
def rows():
    """Sites around the date line, the poles and a dense town, some without a place or a date."""
    rng, places = random.Random(5), []
    for lat, lon, spread in ((0, 180, 3), (89, 0, 3), (-88.5, 90, 3), (51, 7, 0.5), (10, 20, 12)):
        for _ in range(12):
            at = max(-90.0, min(90.0, lat + rng.uniform(-spread, spread)))
            places.append((round(at, 3), round((lon + rng.uniform(-spread, spread) * (60 if abs(lat) > 80 else 1) + 180) % 360 - 180, 3)))
    places += [(90.0, 5.0), (90.0, -170.0), (0.0, 180.0), (0.0, -180.0), (99.999, 999.999), (None, 3.0)]
    sites = [(f"{i // 2:06}", str(i % 3), *p) for i, p in enumerate(places)]
    out = []
    for site in sites:
        for _ in range(14):
            day = START + dt.timedelta(rng.randint(0, 25))
            out.append((*site, rng.choice([day] * 9 + [None]), rng.choice([rng.uniform(-9, 9), 999.9, None, 3.0]), rng.choice([100, 199, 200, 999999, None])))
    return out + out[:20]


def on_globe(r):
    return r[4] is not None and r[2] is not None and -90 <= r[2] <= 90 and -180 <= r[3] <= 180


def test_neighbours(spark, rows):
    held = collections.defaultdict(list)
    for r in rows:
        if on_globe(r) and r[5] is not None and -999 < r[5] < 999:
            held[r[:5]].append(r[5])
    daily = {k: sum(v) / len(v) for k, v in held.items()}
    want = {}
    for a, mean in daily.items():
        near = [m for b, m in daily.items() if a[4] == b[4] and a[:2] != b[:2] and km(a[2:4], b[2:4]) <= 500]
        if near:
            want[a] = (mean, len(near), sum(near) / len(near), mean - sum(near) / len(near))
    checked = nearby.neighbour_temperature_check(spark.createDataFrame(rows, SCHEMA))
    got = {tuple(r)[:5]: tuple(r)[5:] for r in checked.collect()}
    assert len(want) > 200 and got.keys() == want.keys()
    assert all(g == pytest.approx(want[k]) for k, g in got.items())
    assert "Join" not in checked._jdf.queryExecution().executedPlan().toString()  # pairs of sites would outgrow the days


def test_median_of_nearby_values(spark, rows):
    held = {r[:5]: r[5] for r in rows if on_globe(r) and r[5] is not None}
    want = {}
    for a, value in held.items():
        near = [v for b, v in held.items() if a[4] == b[4] and a[:2] != b[:2] and km(a[2:4], b[2:4]) <= 900]
        if near:
            want[a] = (value, len(near), statistics.median(near))
    values = spark.createDataFrame([(*k, v) for k, v in held.items()], "WeatherStation string, WBAN string, Latitude double, Longitude double, time date, value double")
    around = nearby.with_nearby(values, 900, "year", nearby.median_nearby)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in around.collect()}
    assert len(want) > 200 and got.keys() == want.keys()
    assert all(g == pytest.approx(want[k]) for k, g in got.items())
    assert "Join" not in around._jdf.queryExecution().executedPlan().toString()  # pairs of sites would outgrow the values


@pytest.mark.parametrize("radius", [200, 900])
def test_fog_events(spark, rows, radius):
    days = sorted({(r[4], *r[:4]) for r in rows if on_globe(r) and r[6] is not None and r[6] < 200})
    event = list(range(len(days)))
    for i, a in enumerate(days):
        for j, b in enumerate(days[:i]):
            if abs((a[0] - b[0]).days) <= 1 and km(a[3:], b[3:]) <= radius and event[i] != event[j]:
                low, high = sorted((event[i], event[j]))
                event = [low if e == high else e for e in event]
    groups = collections.defaultdict(list)
    for e, day in zip(event, days):
        groups[e].append(day)
    want = {(*g[0], g[-1][0], len({d[1:] for d in g}), len(g)) for g in groups.values()}
    got = nearby.fog_events(spark.createDataFrame(rows, SCHEMA), radius).collect()
    assert len(got) == len(want) > 5 and set(map(tuple, got)) == want


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearby.fog_events(empty).count() == nearby.neighbour_temperature_check(empty).count() == 0


def test_history_of_two_layouts(spark, tmp_path):
    """Two made-up archives with their own layouts, and observations that repeat one of their rows."""

    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    layout = "field_no long, name string, start_pos int, width int, kind string, divisor int, missing_value double"
    old = table("old-layout", [(2, "WBAN", 7, 5, "string", None, None), (1, "WeatherStation", 1, 6, "string", None, None), (3, "ObservationDate", 12, 8, "date", None, None), (4, "WindSpeed", 20, 4, "double", 10, 999.9)], layout)
    new = table("new-layout", [(1, "WeatherStation", 1, 6, "string", None, None), (2, "WBAN", 7, 5, "string", None, None), (3, "ObservationDate", 12, 8, "date", None, None), (4, "AirTemperature", 20, 5, "double", 10, 999.9)], layout)
    lines_old = table("old", [("00000100002194901020015",), ("00000100002194901029999",), ("   ",), ("00000100002194913020015",)], "line string")
    lines_new = table("new", [("0000010000219610102+0123",), ("0000010000219610102+9999",), ("0000010000219610102+0123",)], "line string")
    columns = {spec.name: spec.kind for spec in OBSERVATION_LAYOUT}
    held = spark.createDataFrame([("000001", "00002", dt.date(1961, 1, 2), 12.3), ("000001", "00002", None, 1.0)], "WeatherStation string, WBAN string, ObservationDate date, AirTemperature double")
    held.select("*", *[F.lit(None).cast(kind).alias(c) for c, kind in columns.items() if c not in held.columns]).write.parquet(f"{tmp_path}/held")
    history.save_history(spark, [(lines_old, old), (lines_new, new)], (f"{tmp_path}/held", new), f"{tmp_path}/all", f"{tmp_path}/undated")
    got = spark.read.parquet(f"{tmp_path}/all").select("ObservationDate", "AirTemperature", "WindSpeed", "Decade").collect()
    assert {tuple(r) for r in got} == {
        (dt.date(1949, 1, 2), None, 1.5, 1940), (dt.date(1949, 1, 2), None, None, 1940),
        (dt.date(1961, 1, 2), 12.3, None, 1960), (dt.date(1961, 1, 2), None, None, 1960),
    } and len(got) == 4
    assert spark.read.parquet(f"{tmp_path}/undated").count() == 2


def test_history_of_one_month_is_written_by_several_tasks(spark, tmp_path):
    """Made-up observations of a single day, far more than a task should write."""
    one = {"string": F.col("id").cast("string"), "date": F.lit("1961-02-03").cast("date")}
    rows = spark.range(0, 40000, 1, 4)
    rows.select(*[one.get(c.dataType.typeName(), F.col("id") % 90).cast(c.dataType).alias(c.name) for c in OBSERVATION_SCHEMA]).write.parquet(f"{tmp_path}/held")
    layout = os.path.join(tables_dir("sf0.001"), "record_layout.parquet")
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10KB"}
    for key, size in sizes.items():
        spark.conf.set(key, size)
    try:
        history.save_history(spark, [], (f"{tmp_path}/held", layout), f"{tmp_path}/all", f"{tmp_path}/undated")
    finally:
        for key in sizes:
            spark.conf.unset(key)
    assert len(list((tmp_path / "all" / "Decade=1960").glob("part-*"))) > 1
    assert spark.read.parquet(f"{tmp_path}/all").count() == 40000
