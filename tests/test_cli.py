"""The command line runs the path-taking jobs against the session it is given."""

import os
import tempfile

import pytest

from stationlab.__main__ import build_parser, run
from tests.support import tables_dir


def test_cli_ingest_then_reports(spark):
    root = tempfile.mkdtemp(prefix="stationlab-cli-")
    lines = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "archive_lines.parquet"))
    lines.select("line").write.text(f"{root}/raw")
    paths = run(["ingest", f"{root}/raw", f"{root}/decoded", "--layouts", "parquet,csv"], spark)
    assert set(paths) == {"parquet", "csv"}
    assert spark.read.parquet(paths["parquet"]).count() == lines.where("rtrim(line) <> ''").count()
    with pytest.raises(Exception):
        run(["ingest", f"{root}/raw", f"{root}/decoded", "--layouts", "parquet"], spark)
    run(["ingest", f"{root}/raw", f"{root}/decoded", "--layouts", "parquet", "--overwrite"], spark)
    report = run(["february-report", paths["parquet"], f"{root}/feb"], spark)
    assert spark.read.parquet(report["summary"]).count() > 0
    stats = run(["february-statistics", paths["parquet"], f"{root}/stats"], spark)
    assert set(stats) == {"count", "avg", "median", "stddev"}
    run(["low-visibility-report", paths["parquet"], f"{root}/lowvis"], spark)
    assert spark.read.parquet(f"{root}/lowvis").count() <= 10


def test_cli_rejects_an_unknown_job():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["nonsense"])
