"""File sources and sinks for archive text and the observation table.

Every path is a Hadoop URI (local, HDFS or an object store such as ``s3a://``).
Writers never overwrite by accident: the default save mode fails when the
target exists, and ``mode="overwrite"`` must be asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlab.functions.fields import is_blank

FORMATS = ("csv", "json", "parquet", "text")
LINE_FEED = "\n"

# What the CSV reader takes for NULL.  Spark writes NULL as an unquoted empty
# field and '' as a quoted empty one ("").  Its reader would take both for
# NULL, because both are compared with the null marker after parsing; with a
# marker that never occurs in text, an unquoted empty field still reads as
# NULL while "" reads back as ''.
CSV_READ_NULL_MARKER = "\u0000"

# A CSV file is split into records at every line end, also at one inside a
# quoted string.  So line ends are written as two characters that begin with
# this control character, and turned back on reading.  Text without it, such
# as any other program's CSV, is not changed.
ESCAPE = "\x1b"
ESCAPED = {ESCAPE: ESCAPE + "e", "\n": ESCAPE + "n", "\r": ESCAPE + "r"}


def _with_strings(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``df`` with texts replaced, one after the other, in its string columns."""
    changed = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            value = F.col(f"`{field.name}`")
            for old, new in pairs:
                value = F.replace(value, F.lit(old), F.lit(new))
            changed[field.name] = value
    return df.withColumns(changed) if changed else df


def read_records(spark: SparkSession, paths: str | Sequence[str], keep_blank: bool = False) -> DataFrame:
    """Archive text files as one ``line`` string per record.

    Only a line feed ends a record: the text reader never splits one at a comma
    or a carriage return and keeps every character, including text after the
    positional part.  Lines that are
    empty or only spaces are dropped unless ``keep_blank`` is set.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths, lineSep=LINE_FEED).withColumnRenamed("value", "line")
    return lines if keep_blank else lines.where(~is_blank("line"))


def read_table(
    spark: SparkSession,
    path: str | Sequence[str],
    fmt: str,
    schema: T.StructType | None = None,
    header: bool = False,
    **options: str,
) -> DataFrame:
    """Read a CSV, JSON or Parquet dataset.

    CSV is read with a declared schema, bound by position, and the same
    ``header`` setting it was written with (default: no header line); NULL
    and '' stay apart (see ``CSV_READ_NULL_MARKER``).  JSON
    binds a given schema by name, or infers one.  Parquet trusts the schema in
    its files; a ``schema`` given for Parquet is applied by casting afterwards.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}")
    reader = spark.read.options(**options)
    if fmt == "csv":
        if schema is None:
            raise ValueError("CSV needs a declared schema")
        reader = reader.option("nullValue", options.get("nullValue", CSV_READ_NULL_MARKER))
        rows = reader.schema(schema).option("header", header).csv(path)
        return _with_strings(rows, [(new, old) for old, new in reversed(ESCAPED.items())])
    if fmt == "json":
        return (reader.schema(schema) if schema is not None else reader).json(path)
    if fmt == "text":
        return reader.text(path)
    df = reader.parquet(path) if isinstance(path, str) else reader.parquet(*path)
    if schema is not None:
        from stationlab.operators.conform import conform

        df = conform(df, schema)
    return df


def write_table(
    df: DataFrame,
    path: str,
    fmt: str,
    mode: str = "errorifexists",
    compression: str | None = None,
    header: bool = False,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
    max_records_per_file: int | None = None,
    min_parts: int | None = None,
    **options: str,
) -> None:
    """Save a table as CSV, JSON lines, Parquet or text.

    ``single_file`` writes exactly one part file.  It shuffles every row into
    one task for the write only (``repartition(1)``), so the scan and the
    decoding upstream keep their parallelism.  A table that is only read from
    Parquet is better passed as ``df.coalesce(1)``: the task then reads the
    compact columns itself, a fraction of the shuffled rows.

    ``min_parts`` asks for at least that many part files.  Input that
    already arrives in that many splits (any large table) is written as it
    is; only a smaller input is spread round-robin over ``min_parts`` tasks.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}")
    if single_file:
        df = df if df.rdd.getNumPartitions() == 1 else df.repartition(1)
    elif min_parts is not None and df.rdd.getNumPartitions() < min_parts:
        df = df.repartition(min_parts)
    if fmt == "csv":
        df = _with_strings(df, list(ESCAPED.items()))
    writer = df.write.mode(mode).options(**options)
    if compression is not None:
        writer = writer.option("compression", compression)
    if fmt == "csv":
        # Spark's writer would strip spaces at both ends of a string.
        for side in ("ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace"):
            writer = writer.option(side, options.get(side, False))
        writer = writer.option("header", header)
    if max_records_per_file is not None:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any file system Spark can read."""
    try:
        spark.read.text(path).schema
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def convert(
    spark: SparkSession,
    src: str,
    dst: str,
    src_fmt: str,
    dst_fmt: str,
    schema: T.StructType | None = None,
    header: bool = False,
    mode: str = "errorifexists",
    compression: str | None = "none",
) -> None:
    """Copy a dataset into another format, uncompressed by default.

    The target is replaced only with ``mode="overwrite"``; by default an
    existing target makes the copy fail.  A pure scan-and-write: no shuffle,
    one write task per input split.
    """
    df = read_table(spark, src, src_fmt, schema=schema, header=header)
    write_table(df, dst, dst_fmt, mode=mode, compression=compression)
