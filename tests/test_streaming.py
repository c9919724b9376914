"""Streams stopped and restarted midway give the batch answer, with nothing lost or repeated."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stationlab.layout import OBSERVATION_SCHEMA
from stationlab.operators import temperature as temp
from stationlab.operators import visibility as vis
from stationlab.operators.decode import decode
from stationlab.streaming import (
    latest_rows,
    month_summary_from_counts,
    start_archive_ingest,
    start_daily_station_stats,
    start_line_dedupe,
    start_low_visibility_counts,
    start_month_summary,
)
from stationlab.streaming.aggregates import latest_conditions, rows_at_latest_times, start_latest_conditions
from stationlab.streaming.ingest import ARCHIVE_LINE_SCHEMA, SEEN_LINES_STORE
from tests.support import assert_same_rows, spark_rows, tables_dir

D = dt.date


def observation_rows():
    """Made-up observations in two deliveries; the second repeats a row and brings a late one."""
    base = {f.name: None for f in OBSERVATION_SCHEMA.fields}

    def row(station, day, vis_m, t):
        return base | {"WeatherStation": station, "WBAN": "99999", "ObservationDate": day,
                       "ObservationHour": 1200, "VisibilityDistance": vis_m, "AirTemperature": t}

    first = [row("A", D(1961, 2, 1), 100, 1.0), row("A", D(1961, 2, 2), 150, 2.5), row("B", D(1961, 2, 3), 200, 999.9),
             row("B", None, 50, None), row("", D(1962, 2, 1), 10, -3.0)]
    second = [row("A", D(1961, 2, 1), 100, 1.0), row("A", D(1961, 1, 20), 100, 4.0), row("B", D(1962, 2, 5), 0, 7.5),
              row("C", D(1962, 2, 6), 999999, 0.0), row("C", D(1962, 2, 6), None, -0.5)]
    return first, second


def run_twice(spark, starter, deliveries, **kw):
    root = tempfile.mkdtemp(prefix="stationlab-stream-")
    for rows in deliveries:
        spark.createDataFrame(rows, OBSERVATION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
        starter(spark, f"{root}/in", f"{root}/out", f"{root}/ck", **kw).awaitTermination()
    return f"{root}/out"


def test_low_visibility_counts_survive_a_restart(spark):
    first, second = observation_rows()
    out = run_twice(spark, start_low_visibility_counts, [first, second], max_files_per_trigger=1)
    batch = vis.low_visibility_counts(spark.createDataFrame(first + second, OBSERVATION_SCHEMA))
    assert_same_rows(spark_rows(latest_rows(spark, out)), spark_rows(batch))


def test_month_summary_survives_a_restart(spark):
    first, second = observation_rows()
    out = run_twice(spark, start_month_summary, [first, second])
    got = month_summary_from_counts(latest_rows(spark, out))
    want = temp.month_summary(spark.createDataFrame(first + second, OBSERVATION_SCHEMA))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_month_summary_from_counts_on_real_rows(spark):
    obs = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "observations.parquet"))
    from stationlab.functions.fields import valid_temperature, year_of
    counts = obs.where(F.month("ObservationDate") == 2).groupBy(
        year_of().alias("Year"), F.when(valid_temperature(), F.col("AirTemperature")).alias("temp")
    ).agg(F.count(F.lit(1)).alias("n"))
    assert_same_rows(spark_rows(month_summary_from_counts(counts)), spark_rows(temp.month_summary(obs)))


def test_daily_stats_close_days_after_the_lateness_allowance(spark):
    first, second = observation_rows()
    third = [r | {"ObservationDate": D(1962, 3, 1)} for r in second[:1]]
    out = run_twice(spark, start_daily_station_stats, [first, second, third], lateness="2 days")
    got = {(r.WeatherStation, r.ObservationDate): r for r in spark.read.parquet(out).collect()}
    # 1961-01-20 arrives after the watermark passed it, so it is dropped.
    assert ("A", D(1961, 1, 20)) not in got
    assert got[("A", D(1961, 2, 1))].n_rows == 1
    assert got[("B", D(1961, 2, 3))].n_obs == 0
    assert got[("B", D(1962, 2, 5))].mean_temp == 7.5
    assert all(day < D(1962, 2, 28) for _, day in got)


def test_archive_ingest_and_line_dedupe_resume(spark):
    lines = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "archive_lines.parquet"))
    middle = lines.agg(F.max("line_no")).first()[0] // 2
    halves = [lines.where(F.col("line_no") <= middle), lines.where(F.col("line_no") > middle)]
    root = tempfile.mkdtemp(prefix="stationlab-stream-")
    for half in halves:
        half.select("line").write.mode("append").text(f"{root}/text")
        half.write.mode("append").parquet(f"{root}/rows")
        start_archive_ingest(spark, f"{root}/text", f"{root}/decoded", f"{root}/ck1").awaitTermination()
        start_line_dedupe(spark, f"{root}/rows", f"{root}/distinct", f"{root}/ck2").awaitTermination()
    # Plain state files end in .delta; the disk-based store writes archives.
    state = [name for _, _, names in os.walk(f"{root}/ck2/state") for name in names]
    assert any(name.endswith(".zip") for name in state) and not any(name.endswith(".delta") for name in state)
    decoded = spark.read.schema(OBSERVATION_SCHEMA).parquet(f"{root}/decoded")
    assert_same_rows(spark_rows(decoded), spark_rows(decode(lines)))
    distinct = spark.read.schema(ARCHIVE_LINE_SCHEMA).parquet(f"{root}/distinct")
    nonblank = lines.where(F.rtrim("line") != "")
    assert distinct.count() == nonblank.select("line").distinct().count()
    assert distinct.select("line").distinct().count() == distinct.count()
    assert distinct.join(nonblank, ["line", "source_file", "line_no"], "left_anti").count() == 0


def test_continuous_ingest_picks_up_files_as_they_arrive(spark):
    lines = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "archive_lines.parquet"))
    middle = lines.agg(F.max("line_no")).first()[0] // 2
    root = tempfile.mkdtemp(prefix="stationlab-stream-")
    lines.where(F.col("line_no") <= middle).select("line").write.text(f"{root}/text")
    query = start_archive_ingest(spark, f"{root}/text", f"{root}/decoded", f"{root}/ck",
                                 available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        lines.where(F.col("line_no") > middle).select("line").write.mode("append").text(f"{root}/text")
        query.processAllAvailable()
    finally:
        query.stop()
    decoded = spark.read.schema(OBSERVATION_SCHEMA).parquet(f"{root}/decoded")
    assert_same_rows(spark_rows(decoded), spark_rows(decode(lines)))


def test_continuous_low_visibility_counts(spark):
    first, second = observation_rows()
    root = tempfile.mkdtemp(prefix="stationlab-stream-")
    spark.createDataFrame(first, OBSERVATION_SCHEMA).coalesce(1).write.parquet(f"{root}/in")
    query = start_low_visibility_counts(spark, f"{root}/in", f"{root}/out", f"{root}/ck",
                                        available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        spark.createDataFrame(second, OBSERVATION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
        query.processAllAvailable()
    finally:
        query.stop()
    batch = vis.low_visibility_counts(spark.createDataFrame(first + second, OBSERVATION_SCHEMA))
    assert_same_rows(spark_rows(latest_rows(spark, f"{root}/out")), spark_rows(batch))


def test_running_result_stays_bounded_and_belongs_to_its_checkpoint(spark):
    first, second = observation_rows()
    out = run_twice(spark, start_low_visibility_counts, [first, second] * 3)
    assert sorted(os.listdir(out)) == ["current-0", "current-1", "owner"]
    batch = vis.low_visibility_counts(spark.createDataFrame((first + second) * 3, OBSERVATION_SCHEMA))
    assert_same_rows(spark_rows(latest_rows(spark, out)), spark_rows(batch))
    with pytest.raises(ValueError):
        start_low_visibility_counts(spark, out.replace("/out", "/in"), out, out.replace("/out", "/other"))


def test_equal_temperatures_have_no_deviation(spark):
    counts = spark.createDataFrame([(1961, 25.3, 5), (1961, None, 2), (1962, None, 1)], "Year int, temp double, n long")
    rows = {r.Year: r for r in month_summary_from_counts(counts).collect()}
    assert (rows[1961].cnt, rows[1961].AvgTemp, rows[1961].sd) == (7, 25.3, 0.0)
    assert (rows[1962].cnt, rows[1962].AvgTemp, rows[1962].sd) == (1, None, None)


def test_low_visibility_counts_keep_their_state_in_the_result_only(spark):
    out = run_twice(spark, start_low_visibility_counts, observation_rows())
    assert not os.path.exists(out.replace("/out", "/ck/state"))


def test_latest_conditions_keep_their_state_in_the_result_only(spark):
    first, second = observation_rows()
    out = run_twice(spark, start_latest_conditions, [second, first, second])
    assert not os.path.exists(out.replace("/out", "/ck/state"))
    got = {r.WeatherStation: r for r in latest_conditions(latest_rows(spark, out)).collect()}
    assert (got["A"].last_date, got["A"].AirTemperature, got["A"].VisibilityDistance) == (D(1961, 2, 2), 2.5, 150)
    assert (got["B"].last_date, got["B"].AirTemperature, got["B"].VisibilityDistance) == (D(1962, 2, 5), 7.5, 0)
    # Two rows share the latest time: the lower temperature counts, and neither has a known visibility.
    assert (got["C"].AirTemperature, got["C"].VisibilityDistance) == (-0.5, None)


def test_latest_conditions_compare_few_rows_whole(spark):
    # Made-up times at two sites, one without a WBAN number; temperatures and visibilities are held negated.
    early = [("A", wban, D(1950, 1, 1 + i), 0, -1.0, -1) for wban in ("1", None) for i in range(20)]
    latest = [("A", "1", D(1961, 2, 1), 2300, 4.0, None), ("A", "1", D(1961, 2, 1), 2300, 3.0, None),
              ("A", "1", D(1961, 2, 2), -1, None, None), ("A", "1", D(1961, 1, 31), 2359, None, -9),
              ("A", None, D(1961, 2, 1), 0, None, -5), ("A", None, D(1960, 2, 1), 0, 2.0, None)]
    schema = "WeatherStation string, WBAN string, date date, hour int, temperature double, visibility int"
    kept = rows_at_latest_times(spark.createDataFrame(early + latest, schema))
    assert_same_rows(spark_rows(kept), spark_rows(spark.createDataFrame(latest, schema)))
    assert "Sort" not in kept._jdf.queryExecution().executedPlan().toString()


def test_month_summary_keeps_its_state_in_the_result_only(spark):
    out = run_twice(spark, start_month_summary, observation_rows())
    assert not os.path.exists(out.replace("/out", "/ck/state"))


def test_line_dedupe_looks_each_line_up_once(spark):
    root = tempfile.mkdtemp(prefix="stationlab-stream-")
    rows = spark.range(1000).selectExpr("'a' source_file", "id line_no", "string(id) line")
    rows.write.parquet(f"{root}/in")
    settings = {key: spark.conf.get(key, None) for key in SEEN_LINES_STORE}
    query = start_line_dedupe(spark, f"{root}/in", f"{root}/out", f"{root}/ck")
    query.awaitTermination()
    assert {key: spark.conf.get(key, None) for key in SEEN_LINES_STORE} == settings
    assert query.lastProgress["stateOperators"][0]["customMetrics"]["rocksdbGetCount"] == 1000
