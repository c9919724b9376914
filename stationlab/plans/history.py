"""One observation table from all decades, whatever the layout of their archives."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions.fields import year_of
from stationlab.layout import OBSERVATION_COLUMNS
from stationlab.operators.decode import decode, layout_from_table
from stationlab.operators.filters import mask_missing
from stationlab.operators.profiles import dedupe
from stationlab.session import scratch_path, spread
from stationlab.sources.tables import load_table, table_path

HISTORY_COLUMNS = (*OBSERVATION_COLUMNS, "WindSpeed")


def masked(df: DataFrame, layout: DataFrame) -> DataFrame:
    """``df`` with the missing-value codes of a layout table turned to NULL."""
    return mask_missing(df, {spec.name: spec.missing for spec in layout_from_table(layout) if spec.missing is not None})


def save_history(
    spark: SparkSession,
    archives: Sequence[tuple[str, str]],
    observations: tuple[str, str],
    history_path: str,
    undated_path: str,
    mode: str = "errorifexists",
) -> None:
    """Save the observations of all decades as Parquet, partitioned by ``Decade``, and rows without a date apart.

    ``archives`` are pairs of paths: a table of archive lines and its layout
    table.  ``observations`` is a table decoded before, with the layout it came
    from.  Columns that a source lacks are NULL.  Each distinct dated row is kept
    once; rows without a date keep their repeats, for someone to look at.
    """
    read = spark.read.parquet
    sources = [masked(decode(spread(read(lines)), layout_from_table(read(layout))), read(layout)) for lines, layout in archives]
    sources.append(masked(read(observations[0]), read(observations[1])))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    every = every.select(*[c for c in HISTORY_COLUMNS if c in every.columns], *[F.lit(None).cast("double").alias(c) for c in HISTORY_COLUMNS if c not in every.columns])
    decade = (F.floor(year_of() / 10) * 10).cast("int")
    dated = dedupe(every.where(F.col("ObservationDate").isNotNull())).withColumn("Decade", decade)
    # Rows of a decade are in many tasks by now.  Rebalanced, they are written as files of a fair size, however many a decade has.
    dated.hint("rebalance", "Decade").write.mode(mode).partitionBy("Decade").parquet(history_path)
    every.where(F.col("ObservationDate").isNull()).write.mode(mode).parquet(undated_path)


def observation_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archives of the 1940s and 1950s and the 1960s observations as one table without codes and repeats."""
    root = scratch_path(spark, "history")
    archives = [("archive_lines", "record_layout"), ("archive_lines_1940s", "record_layout_1940s")]
    save_history(
        spark,
        [tuple(table_path(tables_dir, t) for t in pair) for pair in archives],
        (table_path(tables_dir, "observations"), table_path(tables_dir, "record_layout")),
        f"{root}/observations",
        f"{root}/undated",
    )
    return spark.read.parquet(f"{root}/observations").select(*HISTORY_COLUMNS, "Decade")
