"""Near-duplicate embeddings: every pair of vectors with a cosine over a threshold.

Vectors are rounded to 8-bit integers, and blocks of them are multiplied.  The
length of what rounding took from a vector bounds the error of its products,
so only pairs whose rounded cosine comes near the threshold are computed again
in double precision.  No pair over the threshold can be missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.components import roots
from stationlab.llm.vectors import blocks, is_usable, map_tiles, matrices, numbers
from stationlab.operators.components import connected_components
from stationlab.session import written

STRIP = 1024  # rows of a tile multiplied at a time


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scale and the length of the rounding error, for each unit vector."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - small * scale[:, None], axis=1)
    return small, scale, error


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors with an inner product of at least ``threshold``.

    With x = x' + e and y = y' + f, x.y - x'.y' = e.y + x'.f, which is at most
    |e| + (1 + |e|) |f|.
    """
    (qa, sa, ea), (qb, sb, eb) = quantise(a), quantise(b)
    # Products of 8-bit integers sum exactly in single precision up to 1,000 components;
    # beyond that, and for the scales, this margin covers its rounding.
    margin = 1e-5 + a.shape[1] * 1e-7
    right = qb.astype(np.float32).T
    found = []
    for at in range(0, len(a), STRIP):
        rows = slice(at, at + STRIP)
        rounded = (qa[rows].astype(np.float32) @ right) * sb.astype(np.float32)
        # The largest error of the right side serves all of it here and is made exact below.
        least = (threshold - ea[rows] - (1 + ea[rows]) * eb.max() - margin) / sa[rows]
        i, j = np.nonzero(rounded >= least.astype(np.float32)[:, None])
        i += at
        for part in range(0, len(i), 1 << 18):
            x, y = i[part : part + (1 << 18)], j[part : part + (1 << 18)]
            sure = np.einsum("nd,nd->n", a[x], b[y]) >= threshold
            found.append((x[sure], y[sure]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def link_similar(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    block_rows: int = 4096,
) -> DataFrame:
    """Links between vectors whose cosine is at least ``threshold``, and the groups they form.

    Returns a row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, itself included)
    and ``kept`` (true for that smallest one).  Vectors that are null, empty, all
    zeros or hold null or non-finite components link with nothing.  Shorter
    vectors count as extended by zeros.  Rows without an id come back alone,
    with a null component.

    Equal vectors are compared once and counted as often as they occur.  A tile
    returns how many links each vector has in it and one link to the smallest
    vector of its group there, never the pairs themselves.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    links_at_all = (
        F.col("id").isNotNull() & is_usable(F.col("vector")) & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    )
    key = F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))
    keyed = rows.where(links_at_all).withColumn("key", key)
    distinct = written(
        keyed.groupBy("key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector")),
        "distinct-vectors",
    )
    packed, n_blocks = blocks(distinct.select("id", "weight", "vector"), block_rows)

    def link(left, right) -> pd.DataFrame:
        a, b = matrices(left, right)
        a, b = (x / np.linalg.norm(x / np.abs(x).max(axis=1)[:, None], axis=1)[:, None] / np.abs(x).max(axis=1)[:, None] for x in (a, b))
        i, j = close_pairs(a, b, threshold)
        ids, weights = (np.concatenate([numbers(getattr(s, c)) for s in (left, right)]) for c in ("ids", "weights"))
        if left.block == right.block:
            i, j = i[i < j], j[i < j]
        order = np.argsort(ids, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        j = j + (0 if left.block == right.block else len(a))
        n_links = np.bincount(i, weights[j], len(ids)) + np.bincount(j, weights[i], len(ids))
        root = ids[order][roots(place[i], place[j], len(ids))[place]]
        linked = np.flatnonzero(n_links)
        return pd.DataFrame({"id": ids[linked], "n_links": n_links[linked].astype(np.int64), "to": root[linked]})

    def half(side: str) -> str:
        return f"sequence(block, {n_blocks - 1}L)" if side == "left" else "sequence(0L, block)"

    tiles = written(map_tiles(packed, packed, half, link, "id long, n_links long, to long"), "vector-links")
    n_links = tiles.groupBy("id").agg(F.sum("n_links").alias("n"))
    groups = written(
        distinct.select("key", "id", "weight")
        .join(n_links, "id", "left")
        .join(connected_components(tiles.select("id", "to")), "id", "left")
        .select(
            "key",
            (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        ),
        "vector-groups",
    )
    alone = F.coalesce(F.col("component_id"), F.col("id"))
    return (
        rows.withColumn("key", F.when(links_at_all, key))
        .join(groups, "key", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            alone.alias("component_id"),
            F.coalesce(alone == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
