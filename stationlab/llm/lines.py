"""Dropping lines that many documents share, such as banners and licence notes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.session import written

SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """128-bit key of a line without outer white space and in lower case; NULL for a blank line."""
    norm = F.btrim(F.translate(line, UPPER, LOWER), F.lit(SPACES))
    return F.when(norm != "", F.struct(F.xxhash64(norm).alias("a"), F.xxhash64(F.lit(1), norm).alias("b")))


def frequent_lines(docs: DataFrame, text_col: str = "text", min_docs: int = 10) -> DataFrame:
    """Keys of the lines that at least ``min_docs`` rows of ``docs`` hold, one row each.

    A line repeated inside one document counts once.  Counts are summed inside
    each task before the shuffle, so a line that every document holds is cheap.
    """
    keys = F.array_distinct(F.transform(split_lines(F.col(text_col)), line_key))
    return (
        docs.select(F.explode(keys).alias("key"))
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_docs"))
        .where(F.col("n_docs") >= min_docs)
    )


def drop_frequent_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 10,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove every line held by ``min_docs`` documents or more, in all of them.

    Returns one row per document: the id, ``kept_text`` (other lines in their
    order, joined by newlines; '' if none is left), ``n_lines`` before dropping
    and ``n_dropped``.  Blank lines are never dropped.  Null texts count as
    empty.  Columns named in ``carry`` come back in a struct ``carried``; others
    are ignored.  Ids should be unique; rows that share an id, or have none,
    are separate documents that drop the same lines.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit(None)
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), carried.alias("carried"))
    # A saved table has a known size, so Spark broadcasts the keys only while they are few.
    frequent = written(frequent_lines(own, "text", min_docs).select("key"), "frequent-lines")
    keys = F.array_distinct(F.transform(split_lines(F.col("text")), line_key))
    drops = (
        own.select("id", F.explode(keys).alias("key"))
        .join(frequent, "key")
        .groupBy("id")
        .agg(F.collect_set("key").alias("drop"))
    )
    joined = own.join(drops.withColumnRenamed("id", "drop_id"), F.col("id").eqNullSafe(F.col("drop_id")), "left")
    lines = split_lines(F.col("text"))
    kept = F.when(F.col("drop").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.coalesce(F.array_contains("drop", line_key(x)), F.lit(False)))
    )
    return joined.select("id", "carried", lines.alias("lines"), kept.alias("kept")).select(
        F.col("id").alias(id_col),
        F.array_join("kept", "\n").alias("kept_text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        *(["carried"] if carry else []),
    )
