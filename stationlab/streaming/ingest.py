"""Streaming ingest of archive text and streaming removal of repeated lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationlab.functions.fields import is_blank
from stationlab.layout import OBSERVATION_LAYOUT, FieldSpec
from stationlab.operators.decode import decode
from stationlab.sources.files import LINE_FEED

ARCHIVE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Seen lines are kept on disk, and not counted: a count costs a second look-up for each new line.
SEEN_LINES_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_archive_ingest(
    spark: SparkSession,
    source_dir: str,
    dest: str,
    checkpoint: str,
    layout: Sequence[FieldSpec] = OBSERVATION_LAYOUT,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Decode archive text files as they arrive in ``source_dir`` and append the rows to Parquet at ``dest``.

    The file source records each file it has planned in the checkpoint and
    the Parquet sink records each committed batch in its own log, so every
    file is decoded into the dataset exactly once across stops and restarts.
    ``available_now`` processes what is there and stops; otherwise the query
    keeps polling every ``interval``.
    """
    reader = spark.readStream.format("text").option("lineSep", LINE_FEED)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(source_dir).withColumnRenamed("value", "line")
    writer = (
        decode(lines, layout)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", dest)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def start_line_dedupe(
    spark: SparkSession,
    source_dir: str,
    dest: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the first copy of every distinct line text arriving as archive-line Parquet files.

    Blank lines are dropped.  The seen texts live in the state store (keyed by
    the exact text, hash-partitioned over the shuffle partitions) and are
    restored from the checkpoint on restart, so a line seen before a stop is
    not written again after it.  That state grows with the archive, so this
    stream always uses the RocksDB state store, which keeps it on disk rather
    than in executor memory; other streams of the session keep their own.
    """
    reader = spark.readStream.schema(ARCHIVE_LINE_SCHEMA).format("parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(source_dir).where(~is_blank(F.col("line")))
    writer = (
        lines.dropDuplicates(["line"])
        .select("line", "source_file", "line_no")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", dest)
        .outputMode("append")
    )
    before = {key: spark.conf.get(key, None) for key in SEEN_LINES_STORE}
    for key, value in SEEN_LINES_STORE.items():
        spark.conf.set(key, value)
    try:
        return _trigger(writer, available_now, interval).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
