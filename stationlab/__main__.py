"""Command line for the path-taking jobs, for ``spark-submit`` or ``python -m stationlab``.

Examples::

    spark-submit --py-files stationlab.zip stationlab/__main__.py ingest s3a://b/raw/1950s/ s3a://b/decoded/1950s
    python -m stationlab february-report s3a://b/decoded/1950s/parquet s3a://b/reports/feb --overwrite
    python -m stationlab low-visibility-report s3a://b/decoded/1960s/parquet s3a://b/reports/lowvis

Cluster settings (master, memory, ``spark.checkpoint.dir``) come from the
submit command or the cluster's defaults, not from here.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stationlab.plans import database, jobs, storage


def _mode(args: argparse.Namespace) -> str:
    return "overwrite" if args.overwrite else "errorifexists"


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stationlab", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("ingest", help="decode archive text into CSV, JSON, LZ4 CSV, Parquet and single-file CSV")
    p.add_argument("source", nargs="+", help="archive text files or folders")
    p.add_argument("dest", help="folder that receives one subfolder per layout")
    p.add_argument("--layouts", default=",".join(jobs.ALL_LAYOUTS), help="comma-separated layouts to write")
    p.add_argument("--overwrite", action="store_true", help="replace outputs that already exist")

    p = sub.add_parser("february-statistics", help="month count, mean, deviation and daily station median")
    p.add_argument("source", help="decoded Parquet dataset")
    p.add_argument("dest", help="folder for the saved results")
    p.add_argument("--month", type=int, default=2)
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("february-report", help="month summary per year and per-station means")
    p.add_argument("source")
    p.add_argument("dest")
    p.add_argument("--month", type=int, default=2)
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("low-visibility-report", help="the latest low-visibility groups")
    p.add_argument("source")
    p.add_argument("dest")
    p.add_argument("--below", type=int, default=200)
    p.add_argument("--top", type=int, default=10)
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("load-database", help="replace a database table's rows with the observations")
    p.add_argument("source", help="decoded Parquet dataset")
    p.add_argument("url", help="JDBC URL; user and password come from the environment")
    p.add_argument("table")
    p.add_argument("--overwrite", action="store_true", required=True, help="confirms that the table's rows go")

    p = sub.add_parser("read-back", help="copy the observations to CSV, JSON and Parquet and count the rows read back")
    p.add_argument("source", help="decoded Parquet dataset")
    p.add_argument("dest", help="folder that receives one subfolder per format")
    p.add_argument("--overwrite", action="store_true")
    return parser


def run(argv: Sequence[str], spark: SparkSession | None = None) -> dict[str, str]:
    """Run one job; returns the output paths (or the table) it wrote."""
    args = build_parser().parse_args(list(argv))
    spark = spark or SparkSession.builder.appName(f"stationlab-{args.job}").getOrCreate()
    if args.job == "ingest":
        layouts = tuple(name.strip() for name in args.layouts.split(",") if name.strip())
        return jobs.ingest(spark, args.source, args.dest, layouts=layouts, mode=_mode(args))
    if args.job == "february-statistics":
        saved = jobs.february_statistics(spark, args.source, args.dest, month=args.month, mode=_mode(args))
        saved["station_stddev"].show(20, truncate=False)
        return {name: f"{args.dest.rstrip('/')}/{name}" for name in saved if name != "station_stddev"}
    if args.job == "february-report":
        return jobs.february_report(spark, args.source, args.dest, month=args.month, mode=_mode(args))
    if args.job == "low-visibility-report":
        jobs.low_visibility_report(spark, args.source, args.dest, args.below, args.top, mode=_mode(args)).show()
        return {"report": args.dest}
    if args.job == "read-back":
        storage.read_back(spark, args.source, args.dest, mode=_mode(args)).groupBy("format").count().show()
        return {"copies": args.dest}
    database.load_observations(spark, args.source, args.url, args.table)
    return {"table": args.table}


def main() -> None:
    for name, path in run(sys.argv[1:]).items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
