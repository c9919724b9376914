"""Ten observations that tell apart the readings of each question."""

import datetime as dt

import pytest

from stationlab.layout import OBSERVATION_SCHEMA
from stationlab.operators import temperature as temp
from stationlab.operators import visibility as vis

D = dt.date
# Made-up observations: station, date, visibility, air temperature.
TEN = [
    ("010010", D(1960, 1, 31), 100, 5.0),
    ("010010", D(1960, 2, 1), 100, 1.0),
    ("010010", D(1960, 2, 1), 100, 2.0),
    ("010010", D(1960, 2, 1), 199, 3.0),
    ("010010", D(1960, 2, 1), 200, 4.0),
    ("010010", D(1960, 2, 29), 999999, 999.9),
    ("080010", D(1960, 2, 29), 0, -5.0),
    ("080010", D(1960, 3, 1), None, 7.0),
    ("080010", D(1961, 2, 10), 50, None),
    ("080010", D(1962, 2, 10), 5000, 6.0),
]


@pytest.fixture(scope="module")
def ten(spark):
    rows = [
        {f.name: None for f in OBSERVATION_SCHEMA.fields}
        | {"WeatherStation": s, "WBAN": "99999", "ObservationDate": d, "VisibilityDistance": v, "AirTemperature": t}
        for s, d, v, t in TEN
    ]
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def rows(df):
    return sorted(
        (tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()),
        key=lambda r: tuple((v is None, v) for v in r),
    )


def test_low_visibility_counts(ten):
    assert rows(vis.low_visibility_counts(ten)) == [
        ("010010", 100, 1960, 3), ("010010", 199, 1960, 1), ("080010", 0, 1960, 1), ("080010", 50, 1961, 1)
    ]


def test_month_count_avg_stddev(ten):
    assert rows(temp.month_count(ten)) == [(1960, 6), (1961, 1), (1962, 1)]
    assert rows(temp.month_avg(ten)) == [(1960, 1.0), (1962, 6.0)]
    assert rows(temp.month_stddev(ten)) == [(1960, 3.535534), (1962, None)]


def test_station_stddev_and_avg(ten):
    assert rows(temp.station_month_stddev(ten)) == [(1960, "010010", 1.290994), (1960, "080010", None), (1962, "080010", None)]
    assert rows(temp.station_month_avg(ten)) == [(1960, "010010", 2.5), (1960, "080010", -5.0), (1962, "080010", 6.0)]


def test_daily_median_has_no_filter(ten):
    got = {(r[0], r[1]): r[2] for r in rows(temp.daily_station_median(ten))}
    assert len(got) == 7
    assert got[(D(1960, 2, 1), "010010")] == 2.0
    assert got[(D(1960, 2, 29), "010010")] == 999.9
    assert got[(D(1961, 2, 10), "080010")] is None
    assert rows(temp.daily_station_median_exact(ten)) == rows(temp.daily_station_median(ten))


def test_low_visibility_days(ten):
    assert rows(vis.low_visibility_days(ten)) == [("010010", 1960, 2), ("080010", 1960, 1), ("080010", 1961, 1)]


def test_month_median_is_a_member(ten):
    assert rows(temp.month_median(ten)) == [(1960, 2.0), (1962, 6.0)]


def test_month_summary(ten):
    assert rows(temp.month_summary(ten)) == [
        (1960, 6, 1.0, 2.0, 3.535534), (1961, 1, None, None, None), (1962, 1, 6.0, 6.0, None)
    ]


def test_low_visibility_top_orders_ties(ten):
    assert rows(vis.low_visibility_top(ten, k=2)) == [("010010", 100, 1960, 3), ("080010", 50, 1961, 1)]
    ordered = vis.low_visibility_top(ten, k=10).collect()
    assert [r.Year for r in ordered] == [1961, 1960, 1960, 1960]
