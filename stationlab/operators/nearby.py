"""Operators that relate station sites to the sites around them.

Sites are joined through cubes of space, not through degrees.  A site's place on
the globe is a point in three dimensions, and sites within a given distance lie
in the same cube or in one that touches it.  So the 180th meridian and the
poles need no special treatment, and no site is compared with far ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions.fields import valid_temperature
from stationlab.operators.components import connected_components
from stationlab.operators.filters import low_visibility
from stationlab.session import written

EARTH_RADIUS_KM = 6371.0
SITE = ("WeatherStation", "WBAN", "Latitude", "Longitude")
TILE_RADII = 4  # the edge of a tile; in larger ones more sites meet in vain, smaller ones send a site to more of them
PAIRS_AT_ONCE = 4_000_000


def chord(radius_km: float) -> float:
    """The straight line through the globe between two places ``radius_km`` apart on its surface."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)


def point(lat: Column, lon: Column) -> list[Column]:
    """A place as x, y and z in km from the centre of the globe."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [x * EARTH_RADIUS_KM for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def cube(size_km: float) -> Column:
    """The cube of space that a site lies in."""
    places = point(F.col("Latitude"), F.col("Longitude"))
    return F.struct(*[F.floor(p / size_km).alias(axis) for p, axis in zip(places, "xyz")])


def cubes_around(own: Column, reach: int) -> Column:
    """The cubes at most ``reach`` away along each axis, the site's own one included."""
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    return F.flatten(F.flatten(F.transform(steps, lambda i: F.transform(steps, lambda j: F.transform(
        steps, lambda k: F.struct((own["x"] + i).alias("x"), (own["y"] + j).alias("y"), (own["z"] + k).alias("z"))
    )))))


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the sites of two aliased tables (haversine formula)."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(f"{t}.{c}") for t in (a, b) for c in ("Latitude", "Longitude"))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def placed(df: DataFrame) -> DataFrame:
    """Dated rows with a position on the globe; the codes for a missing position lie outside it."""
    return df.where(
        F.col("ObservationDate").isNotNull() & F.col("Latitude").between(-90, 90) & F.col("Longitude").between(-180, 180)
    )


def tiles_in_reach(reach_km: float, size_km: float) -> Column:
    """The tiles of space, cubes of ``size_km``, that hold places at most ``reach_km`` from a site along each axis."""
    x, y, z = (
        F.sequence(F.floor((p - reach_km) / size_km), F.floor((p + reach_km) / size_km)) for p in point(F.col("Latitude"), F.col("Longitude"))
    )
    return F.flatten(F.flatten(F.transform(x, lambda i: F.transform(y, lambda j: F.transform(
        z, lambda k: F.struct(i.alias("x"), j.alias("y"), k.alias("z"))
    )))))


def mean_nearby(near: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The mean of all nearby values: one row per row of ``near`` (sites by sites), one column per column of ``values``."""
    known = ~np.isnan(values)
    return (near @ np.where(known, values, 0.0)) / (near @ known.astype(float))


def median_nearby(near: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The median of all nearby values, laid out like ``mean_nearby``."""
    by_time = np.ascontiguousarray(values.T)
    out, time = np.full((len(near), len(by_time)), np.nan), np.arange(len(by_time))
    for i, close in enumerate(near):
        held = np.sort(by_time[:, np.flatnonzero(close)], axis=1)  # NaN comes last
        if held.size:
            n = (~np.isnan(held)).sum(axis=1)
            out[i] = (held[time, (n - 1) // 2] + held[time, n // 2]) / 2
    return out


def compare_tile(reach_km: float, summary: Callable[[np.ndarray, np.ndarray], np.ndarray]):
    """A function from the series in reach of one tile to the values of the tile's own sites beside those nearby."""

    def compare(series: pa.Table) -> pa.Table:
        places = np.column_stack([series[axis].to_numpy() for axis in "xyz"])
        # A site without a station id or WBAN can't be told from another one by it.
        ids = [series[c].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() for c in SITE[:2]]
        times, at = np.unique(pc.list_flatten(series["times"]).to_numpy(), return_inverse=True)
        values = np.full((len(places), len(times)), np.nan)
        values[np.repeat(np.arange(len(places)), pc.list_value_length(series["times"]).to_numpy()), at] = pc.list_flatten(series["values"]).to_numpy()
        known = (~np.isnan(values)).astype(float)
        own, found = np.flatnonzero(series["own"].to_numpy()), []
        step = max(1, PAIRS_AT_ONCE // len(places))
        for part in (own[i : i + step] for i in range(0, len(own), step)):
            distance = sum((p[part, None] - p) ** 2 for p in places.T)
            different = [(c[part, None] != c) & (c[part, None] >= 0) & (c >= 0) for c in ids]
            near = (distance <= reach_km**2) & (different[0] | different[1])
            n = near @ known
            site, time = np.nonzero((n > 0) & (known[part] > 0))
            if len(site):
                found.append((part[site], time, n[site, time], summary(near, values)[site, time]))
        site, time, n, around = map(np.concatenate, zip(*found)) if found else (np.zeros(0, int),) * 4
        columns = [series[c].take(pa.array(site)) for c in SITE]
        columns += [pa.array(times[time], pa.date32()), pa.array(values[site, time]), pa.array(n, pa.int64(), safe=False), pa.array(around, pa.float64())]
        return pa.table(columns, names=[*SITE, "time", "value", "n_neighbours", "around"])

    return compare


def with_nearby(
    values: DataFrame, radius_km: float, period: str, summary: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> DataFrame:
    """Each site's ``value`` at a ``time`` beside the number and the ``summary`` of all others nearby at that time.

    ``values`` holds each site (see ``SITE``) and time once.  Nearby are the sites at most ``radius_km``
    away that differ in station or WBAN.  Values without any are left out.

    Space is cut into tiles.  A site's values of one ``period`` ("quarter", "year") travel as one row to each of the
    few tiles in its reach, and a task compares the sites of one tile and period.  So
    what is shuffled and held grows with the values, not with the pairs of sites.
    """
    reach = chord(radius_km) * (1 + 1e-12)
    size = TILE_RADII * max(reach, 1.0)
    series = (
        values.groupBy(*SITE, F.trunc("time", period).alias("period"))
        .agg(F.collect_list(F.struct("time", "value")).alias("held"))
        .select(*SITE, "period", F.col("held.time").alias("times"), F.col("held.value").alias("values"))
    )
    places = [p.alias(axis) for p, axis in zip(point(F.col("Latitude"), F.col("Longitude")), "xyz")]
    sent = series.select("*", *places, cube(size).alias("home"), F.explode(tiles_in_reach(reach, size)).alias("tile"))
    schema = "WeatherStation string, WBAN string, Latitude double, Longitude double, time date, value double, n_neighbours long, around double"
    return sent.withColumn("own", F.col("home") == F.col("tile")).drop("home").groupBy("tile", "period").applyInArrow(compare_tile(reach, summary), schema)


def neighbour_temperature_check(df: DataFrame, radius_km: float = 500.0) -> DataFrame:
    """Each site's daily mean temperature beside the mean of all sites nearby on the same day.

    Neighbours count equally, whatever the number of their observations.  Days
    without any neighbour are left out.
    """
    daily = placed(df).where(valid_temperature()).groupBy(*SITE, F.col("ObservationDate").alias("time")).agg(F.avg("AirTemperature").alias("value"))
    return with_nearby(daily, radius_km, "quarter", mean_nearby).select(
        *SITE,
        F.col("time").alias("ObservationDate"),
        F.col("value").alias("daily_mean"),
        "n_neighbours",
        F.col("around").alias("neighbour_mean"),
        (F.col("value") - F.col("around")).alias("difference"),
    )


def fog_events(df: DataFrame, radius_km: float = 200.0, below: int = 200) -> DataFrame:
    """Low-visibility days of nearby sites joined into events.

    Two fog days belong together if they are at most a day and ``radius_km``
    apart, directly or through others.  Cubes are so small that all their
    sites are close to each other, so the fog days of one cube and date are one
    node.  Only nodes of different cubes are tested site by site, and each
    pair of nodes gives one link, however many of their sites are close.
    """
    size = chord(radius_km) / math.sqrt(3) * (1 - 1e-9)
    days = placed(low_visibility(df, below)).select(F.struct(*SITE).alias("site"), cube(size).alias("cube"), "ObservationDate").distinct()
    nodes = written(days.select("cube", "ObservationDate").distinct().withColumn("node", F.monotonically_increasing_id()), "fog-nodes")
    days = written(days.join(nodes, ["cube", "ObservationDate"]), "fog-days")

    def link(a: str, b: str) -> Column:
        return F.struct(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).alias("link")

    # The same cube on the next day.
    later = nodes.select("cube", F.date_sub("ObservationDate", 1).alias("ObservationDate"), F.col("node").alias("next"))
    same = nodes.join(later, ["cube", "ObservationDate"]).select(link("node", "next"))
    # Close sites of different cubes on the same day or the next.  Sites are paired once, not once a day.
    sites = days.select("site.*", "cube").distinct()
    around = sites.withColumn("near", F.explode(cubes_around(F.col("cube"), 2))).where("near != cube")
    pairs = (
        sites.alias("a")
        .join(around.alias("b"), F.col("a.cube") == F.col("b.near"))
        .where(distance_km("a", "b") <= radius_km)
        .select(*[F.struct(*[F.col(f"{t}.{c}") for c in SITE]).alias(name) for t, name in (("a", "site"), ("b", "other"))])
    )
    near = days.select("site", "node", F.explode(F.array("ObservationDate", F.date_add("ObservationDate", 1))).alias("ObservationDate"))
    others = days.select(F.col("site").alias("other"), "ObservationDate", F.col("node").alias("next"))
    close = near.join(pairs, "site").join(others, ["other", "ObservationDate"]).select(link("node", "next"))
    roots = connected_components(same.union(close).select("link.id", "link.to"))
    first = F.min(F.struct("ObservationDate", "site"))
    return (
        days.join(roots, days["node"] == roots["id"], "left")
        .groupBy(F.coalesce("root", "node").alias("event"))
        .agg(
            first.alias("first"),
            F.max("ObservationDate").alias("last_date"),
            F.count_distinct("site").alias("n_sites"),
            F.count(F.lit(1)).alias("n_fog_days"),
        )
        .select(F.col("first.ObservationDate").alias("first_date"), "first.site.*", "last_date", "n_sites", "n_fog_days")
    )
