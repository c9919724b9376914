"""Jobs that load tables into a database over JDBC and read them back.

The database is named by a JDBC URL; user and password come from the
environment (see ``stationlab.sources.jdbc``).  A replacing load truncates
the table and inserts, so its definition (column types, keys, grants) is
kept.  Spark truncates only when the database dialect says truncation is
safe (MySQL-compatible servers such as MariaDB are reached with a
``jdbc:mysql:`` URL for that reason); otherwise it drops and recreates the
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stationlab.layout import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from stationlab.operators.conform import conform
from stationlab.sources.files import read_records
from stationlab.sources.jdbc import read_jdbc, write_jdbc


def load_observations(
    spark: SparkSession,
    source: str,
    url: str,
    table: str,
    num_partitions: int | None = 8,
    **options: str,
) -> DataFrame:
    """Replace the rows of a database table with the observation dataset at ``source`` and read them back.

    ``num_partitions`` caps the concurrent insert connections.  The rows read
    back are conformed to the canonical 19 columns and types, since the
    database may store them in its own types.
    """
    observations = spark.read.parquet(source).select(*OBSERVATION_COLUMNS)
    write_jdbc(observations, url, table, mode="overwrite", truncate=True, num_partitions=num_partitions, **options)
    return conform(read_jdbc(spark, url, table, **options), OBSERVATION_SCHEMA)


def stage_raw_lines(
    spark: SparkSession,
    source: str | Sequence[str],
    url: str,
    table: str,
    num_partitions: int | None = 8,
    **options: str,
) -> DataFrame:
    """Stage the undecoded, non-blank archive lines of ``source`` in a database table and read them back.

    Each line is stored whole in one ``line`` column (commas, trailing text
    and non-ASCII characters kept); the table's earlier rows are replaced.
    """
    lines = read_records(spark, source)
    write_jdbc(lines.select("line"), url, table, mode="overwrite", truncate=True, num_partitions=num_partitions,
               **options)
    return read_jdbc(spark, url, table, **options).select("line")
