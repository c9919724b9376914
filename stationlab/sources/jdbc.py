"""JDBC source and sink for the observation table.

Credentials are never part of the code: they are read from environment
variables whose names the caller chooses (by default ``STATIONLAB_JDBC_USER``
and ``STATIONLAB_JDBC_PASSWORD``).  A replacing write truncates the table and
inserts, so the table's own definition (column types, constraints, grants)
is kept; Spark only truncates where the database dialect says it is safe and
otherwise drops and recreates the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

USER_ENV = "STATIONLAB_JDBC_USER"
PASSWORD_ENV = "STATIONLAB_JDBC_PASSWORD"


def _credentials(user_env: str, password_env: str) -> dict[str, str]:
    found = {}
    if os.environ.get(user_env):
        found["user"] = os.environ[user_env]
    if os.environ.get(password_env):
        found["password"] = os.environ[password_env]
    return found


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    user_env: str = USER_ENV,
    password_env: str = PASSWORD_ENV,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """A database table as a DataFrame.

    Without ``partition_column`` the read runs over one connection; with it
    and its bounds, Spark opens ``num_partitions`` connections, each reading
    one stride of the column.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in _credentials(user_env, password_env).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.options(**options).load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    truncate: bool = True,
    user_env: str = USER_ENV,
    password_env: str = PASSWORD_ENV,
    num_partitions: int | None = None,
    batch_size: int = 10000,
    **options: str,
) -> None:
    """Write a DataFrame to a database table; by default replace its rows, keep its definition.

    Each partition inserts over its own connection; ``num_partitions`` caps
    the number of concurrent connections so the database is not overrun.
    """
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", truncate)
        .option("batchsize", batch_size)
    )
    if num_partitions is not None:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in _credentials(user_env, password_env).items():
        writer = writer.option(key, value)
    writer.options(**options).save()
