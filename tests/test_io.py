"""Sources and sinks: part files, compression, save modes, NULL against '' and schema conforming."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from stationlab.layout import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from stationlab.plans import jobs
from stationlab.plans.storage import csv_single_file, json_conform_inferred, json_roundtrip, read_copies, read_partitioned, save_copies, write_partitioned
from stationlab.plans.temperature import save_month_summary
from stationlab.sources.files import read_records, read_table, write_table
from tests.support import tables_dir


@pytest.fixture(scope="module")
def obs(spark):
    return spark.read.parquet(os.path.join(tables_dir("sf0.001"), "observations.parquet")).select(*OBSERVATION_COLUMNS)


def fresh():
    return tempfile.mkdtemp(prefix="stationlab-io-")


def same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0 and a.count() == b.count()


def data_files(path):
    return [p for p in glob.glob(os.path.join(path, "part-*"))]


def test_csv_keeps_every_row_of_every_part(spark, obs):
    path = os.path.join(fresh(), "csv")
    write_table(obs, path, "csv", min_parts=4)
    assert len(data_files(path)) >= 4
    assert same_multiset(read_table(spark, path, "csv", schema=OBSERVATION_SCHEMA), obs)


def test_csv_keeps_empty_strings_apart_from_null(spark):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType())])
    # Made-up values: an empty string, a NULL, a comma and quotes.
    df = spark.createDataFrame([("", 1), (None, 2), ("x,y", None), ('"q"', 3)], schema)
    path = os.path.join(fresh(), "csv")
    write_table(df, path, "csv")
    assert same_multiset(read_table(spark, path, "csv", schema=schema), df)


def test_lz4_parts_carry_the_suffix(spark, obs):
    path = os.path.join(fresh(), "lz4")
    write_table(obs, path, "csv", compression="lz4", min_parts=2)
    files = data_files(path)
    assert files and all(f.endswith(".lz4") for f in files)
    assert same_multiset(read_table(spark, path, "csv", schema=OBSERVATION_SCHEMA), obs)


def test_single_file(spark, obs):
    path = os.path.join(fresh(), "one")
    write_table(obs.repartition(3), path, "csv", single_file=True)
    assert len(data_files(path)) == 1
    assert same_multiset(read_table(spark, path, "csv", schema=OBSERVATION_SCHEMA), obs)


def test_save_modes(spark, obs):
    path = os.path.join(fresh(), "p")
    write_table(obs.limit(5), path, "parquet")
    with pytest.raises(AnalysisException):
        write_table(obs, path, "parquet")
    write_table(obs, path, "parquet", mode="overwrite")
    assert spark.read.parquet(path).count() == obs.count()


def test_parquet_keeps_schema_and_bits(spark, obs):
    path = os.path.join(fresh(), "p")
    write_table(obs, path, "parquet")
    back = read_table(spark, path, "parquet")
    assert back.schema == obs.schema
    assert same_multiset(back, obs)


def test_json_roundtrip_with_schema(spark, obs):
    path = os.path.join(fresh(), "j")
    write_table(obs, path, "json")
    assert same_multiset(read_table(spark, path, "json", schema=OBSERVATION_SCHEMA), obs)


def test_text_copies_are_compressed(spark, obs):
    root = fresh()
    paths = save_copies(obs, root)
    for fmt in ("csv", "json"):
        parts = glob.glob(f"{paths[fmt]}/part-*")
        assert len(parts) > 1 and all(p.endswith(f".{fmt}.gz") for p in parts)
    assert same_multiset(read_copies(spark, paths).where("format = 'json'").drop("format"), obs)


@pytest.mark.parametrize("job", [json_conform_inferred, json_roundtrip])
def test_json_is_saved_compressed(spark, job):
    files = job(spark, tables_dir("sf0.001")).inputFiles()
    assert files and all(f.endswith(".json.gz") for f in files)


def test_text_reader_keeps_lines_whole(spark):
    root = fresh()
    # Made-up archive text: commas, trailing text, non-ASCII, blank and space-only lines.
    text = ["0000a,b,c  tail", "", "    ", "  lead and trail  ", "é,ü"]
    with open(os.path.join(root, "part.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(text) + "\n")
    got = sorted(r.line for r in read_records(spark, root).collect())
    assert got == sorted(["0000a,b,c  tail", "  lead and trail  ", "é,ü"])


def test_partitioned_layout_prunes_months(spark, obs):
    path = os.path.join(fresh(), "bym")
    write_partitioned(obs, path)
    back = read_partitioned(spark, path)
    assert same_multiset(back.select(*OBSERVATION_COLUMNS), obs)
    feb = back.where(F.col("Month") == 2)
    plan = feb._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Month" in plan
    assert feb.count() == obs.where(F.month("ObservationDate") == 2).count()


def test_month_statistics_prune_the_partitioned_layout(spark, obs):
    from stationlab.operators.temperature import month_summary

    path = os.path.join(fresh(), "bym")
    write_partitioned(obs, path)
    partitioned = read_partitioned(spark, path)
    summary = month_summary(partitioned, 2)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Month" in plan and "(Month#" in plan
    assert sorted(map(tuple, summary.collect())) == sorted(map(tuple, month_summary(obs, 2).collect()))


def test_scratch_paths_are_new_folders_under_the_checkpoint_root(spark):
    from stationlab.session import checkpoint_root, scratch_path

    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root + "/stationlab/x-") and b.startswith(root + "/stationlab/x-")
    assert not os.path.exists(a.removeprefix("file:"))


def test_rebalanced_partitioned_write_keeps_every_row(spark, obs):
    path = os.path.join(fresh(), "bym-rebalanced")
    write_partitioned(obs.repartition(5), path, rebalance=True)
    assert same_multiset(read_partitioned(spark, path).select(*OBSERVATION_COLUMNS), obs)


def test_decade_summary_reads_only_its_decade(spark, obs):
    from stationlab.operators.temperature import month_summary
    from stationlab.plans.jobs import decade_month_summary, write_decade

    path = os.path.join(fresh(), "by-decade")
    write_decade(obs, path, "1960s")
    write_decade(obs.limit(10), path, "1950s")
    summary = decade_month_summary(spark, path, "1960s")
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Decade" in plan
    assert sorted(map(tuple, summary.collect())) == sorted(map(tuple, month_summary(obs, 2).collect()))


def test_undated_rows_keep_their_own_partition(spark):
    import datetime as dt

    base = {f.name: None for f in OBSERVATION_SCHEMA.fields}
    # Made-up rows: two dated, one undated with an empty station id.
    rows = [base | {"WeatherStation": "A", "WBAN": "1", "ObservationDate": dt.date(1961, 2, 3)},
            base | {"WeatherStation": "A", "WBAN": "1", "ObservationDate": dt.date(1961, 3, 3)},
            base | {"WeatherStation": "", "WBAN": "", "ObservationDate": None}]
    df = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    path = os.path.join(fresh(), "bym")
    write_partitioned(df, path)
    assert "Year=__HIVE_DEFAULT_PARTITION__" in os.listdir(path)
    assert sorted(os.listdir(os.path.join(path, "Year=1961"))) == ["Month=2", "Month=3"]
    back = read_partitioned(spark, path)
    undated = back.where(F.col("ObservationDate").isNull()).collect()
    assert len(undated) == 1 and undated[0].Year is None and undated[0].Month is None
    assert undated[0].WeatherStation == ""
    assert same_multiset(back.select(*OBSERVATION_COLUMNS), df)


def test_spread_only_widens_narrow_inputs(spark):
    from stationlab.session import spread

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    wide = spark.range(1000).repartition(cores * 2)
    assert spread(narrow).rdd.getNumPartitions() == cores
    assert spread(wide) is wide
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(100))


def test_csv_layouts_keep_spaces_and_refused_ingest_writes_nothing(spark):
    rows = [{f.name: None for f in OBSERVATION_SCHEMA.fields} | {"WeatherStation": s, "WBAN": ""} for s in (" 1234", "12  ", "      ")]
    df = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    for layout in ("csv", "csv-lz4", "csv-single"):
        path = os.path.join(fresh(), layout)
        jobs.save_layout(df, path, layout)
        assert sorted(r.WeatherStation for r in jobs.read_layout(spark, path, layout).collect()) == ["      ", " 1234", "12  "]
    dest = fresh()
    jobs.save_layout(df, f"{dest}/csv-single", "csv-single")
    with pytest.raises(FileExistsError):
        jobs.ingest_lines(spark.createDataFrame([("x",)], "line string"), dest)
    assert os.listdir(dest) == ["csv-single"]


def test_february_report_survives_far_dates_and_summary_replaces_the_old_one(spark):
    base = {f.name: None for f in OBSERVATION_SCHEMA.fields} | {"WeatherStation": "A", "WBAN": ""}
    days = [dt.date(1960, 2, 29), dt.date(1960, 3, 1), dt.date(9999, 2, 3)]
    df = spark.createDataFrame([base | {"ObservationDate": d, "AirTemperature": 1.5} for d in days], OBSERVATION_SCHEMA)
    source, dest = fresh() + "/obs", fresh() + "/report"
    df.write.parquet(source)
    paths = jobs.february_report(spark, source, dest)
    assert sorted((r.Year, r.cnt) for r in spark.read.parquet(paths["summary"]).collect()) == [(1960, 1), (9999, 1)]
    save_month_summary(df, dest + "/again")
    assert [r.Year for r in save_month_summary(df.where("year(ObservationDate) = 1960"), dest + "/again").collect()] == [1960]


def test_empty_archive_empties_its_decade_and_months_get_few_files(spark, obs):
    path = os.path.join(fresh(), "decades")
    jobs.write_decade(obs.limit(20), path, "1950s")
    jobs.write_decade(obs.limit(30), path, "1960s")
    jobs.write_decade(obs.limit(0), path, "1950s")
    assert [(r.Decade, r["count"]) for r in spark.read.parquet(path).groupBy("Decade").count().collect()] == [("1960s", 30)]
    by_month = os.path.join(fresh(), "by-month")
    write_partitioned(obs.repartition(16), by_month)
    folders = glob.glob(f"{by_month}/Year=*/Month=*")
    assert len(glob.glob(f"{by_month}/Year=*/Month=*/part-*")) <= 2 * len(folders)


def stages_of_jobs(spark, group):
    tracker = spark.sparkContext.statusTracker()
    return [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(group)]


def test_single_file_copy_of_a_saved_table_is_not_shuffled(spark, tmp_path):
    lines = spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism).selectExpr("repeat('1', 105) line")
    spark.sparkContext.setJobGroup("single-copy", "")
    try:
        paths = jobs.ingest_lines(lines, str(tmp_path), ("parquet", "csv-single"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert set(stages_of_jobs(spark, "single-copy")) == {1}
    assert len(glob.glob(f"{paths['csv-single']}/part-*")) == 1
    assert jobs.read_layout(spark, paths["csv-single"], "csv-single").count() == 1000


def test_single_file_round_trip_is_not_shuffled(spark, sf001):
    spark.sparkContext.setJobGroup("single-trip", "")
    try:
        rows = csv_single_file(spark, sf001)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert set(stages_of_jobs(spark, "single-trip")) == {1}
    assert len(rows.inputFiles()) == 1
