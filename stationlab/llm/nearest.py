"""Exact top-k search by integer inner product, with score histograms.

Every query is scored against every vector, block by block.  A first pass
counts scores in wide buckets; summed over all blocks, the counts show which
bucket holds each query's k-th score.  Further passes look into that bucket
with narrower ones until it holds a single score.  A last pass returns what
reaches it, and ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.vectors import blocks, is_usable, map_tiles, matrices, numbers
from stationlab.session import written

WIDTHS = (4096, 64, 1)


def scores(query, other, scale: float) -> np.ndarray:
    """Inner products of two blocks after ``floor(scale * x)``; a vector with itself gets -inf.

    Single precision is used only where every partial sum is an exact integer
    in it, else double precision, which is exact up to 2**53.
    """
    a, b = (np.floor(scale * x) for x in matrices(query, other))
    if a.shape[1] * np.abs(a).max() * np.abs(b).max() < 2**24:
        a, b = a.astype(np.float32), b.astype(np.float32)
    found = a @ b.T
    found[numbers(query.ids)[:, None] == numbers(other.ids)] = -np.inf
    return found


def floors(query) -> np.ndarray:
    """The lowest score that each query of a block still looks for."""
    found = np.full(len(query.ids) // 8, -np.inf)
    for entry in query.floors if query.floors is not None else ():
        found[entry["slot"]] = entry["floor"]
    return found


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 256.0,
    block_rows: int = 8192,
    query_rows: int = 2048,
) -> DataFrame:
    """The ``k`` vectors with the highest scores for each query, all if there are fewer.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``.  A vector is
    never a result of the query with its own id.  Vectors that are null, empty
    or hold null or non-finite components take no part, nor do rows without an
    id; shorter vectors count as extended by zeros.  Each block sends at most
    ``k`` entries per query and pass, since scores below a block's own k-th
    cannot be among the k best overall.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.lit(1).alias("weight"), F.col(vector_col).alias("vector"))
        return rows.where(F.col("id").isNotNull() & is_usable(F.col("vector")))

    (asked, n_asked), (base, n_base) = blocks(usable(queries), query_rows), blocks(usable(vectors), block_rows)

    def every_pair(side: str) -> str:
        return f"sequence(0, {(n_base if side == 'left' else n_asked) - 1})"

    def counts(width: int):
        def count(query, other) -> pd.DataFrame:
            found = scores(query, other, scale)
            top = np.partition(found, -k, axis=1)[:, -k:] if found.shape[1] > k else found
            slots, at = np.nonzero((top >= floors(query)[:, None]) & (top > -np.inf))
            bucket = np.floor(top[slots, at].astype(np.float64) / width).astype(np.int64)
            held = pd.DataFrame({"block": query.block, "slot": slots, "bucket": bucket})
            return held.groupby(["block", "slot", "bucket"]).size().rename("n").reset_index()

        return count

    def hits(query, other) -> pd.DataFrame:
        found, ids = scores(query, other, scale), numbers(other.ids)
        slots, at = np.nonzero((found >= floors(query)[:, None]) & (found > -np.inf))
        score = found[slots, at].astype(np.int64)
        held = pd.DataFrame({"query_id": numbers(query.ids)[slots], "id": ids[at], "score": score})
        held = held.sort_values(["query_id", "score", "id"], ascending=[True, False, True])
        return held[held.groupby("query_id").cumcount() < k]

    looking = asked.withColumn("floors", F.lit(None).cast("array<struct<slot: long, floor: long>>"))
    for width in WIDTHS:
        downwards = Window.partitionBy("block", "slot").orderBy(F.desc("bucket"))
        kth = (
            map_tiles(looking, base, every_pair, counts(width), "block long, slot long, bucket long, n long")
            .groupBy("block", "slot", "bucket")
            .agg(F.sum("n").alias("n"))
            .withColumn("reached", F.sum("n").over(downwards) >= k)
            .groupBy("block", "slot")
            .agg(F.coalesce(F.max(F.when(F.col("reached"), F.col("bucket"))), F.min("bucket")).alias("bucket"))
            .groupBy("block")
            .agg(F.collect_list(F.struct("slot", (F.col("bucket") * width).alias("floor"))).alias("floors"))
        )
        looking = written(asked.join(kth, "block", "left"), "floors")
    found = map_tiles(looking, base, every_pair, hits, "query_id long, id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
