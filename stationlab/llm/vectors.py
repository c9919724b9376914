"""Blocks of vectors, so that tasks multiply matrices instead of comparing rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlab.session import written


def is_usable(vector: Column) -> Column:
    """True for a vector that has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def blocks(rows: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Pack ``id``, ``weight`` and ``vector`` into saved blocks of about ``block_rows`` vectors.

    Returns a table with a row per block and the number of blocks.  The row
    holds ``block`` (its number from 0), ``dim``, ``ids`` and ``weights`` (64-bit
    integers) and ``data`` (the matrix, in the precision of the column).
    Shorter vectors are extended by zeros.
    """
    kind = "<f4" if rows.schema["vector"].dataType.elementType == T.FloatType() else "<f8"

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [x for x in batches if len(x)]
        if held:
            own = pd.concat(held)
            dim = int(own["vector"].map(len).max())
            data = np.zeros((len(own), dim), kind)
            for row, vector in zip(data, own["vector"]):
                row[: len(vector)] = vector
            ids, weights = (own[c].to_numpy("<i8").tobytes() for c in ("id", "weight"))
            number = TaskContext.get().partitionId()
            yield pd.DataFrame({"block": [number], "dim": dim, "ids": ids, "weights": weights, "data": data.tobytes()})

    parts = max(1, -(-rows.count() // block_rows))
    schema = "block long, dim int, ids binary, weights binary, data binary"
    return written(rows.repartition(parts).mapInPandas(pack, schema), "blocks"), parts


def numbers(packed: bytes) -> np.ndarray:
    """Packed ids or weights."""
    return np.frombuffer(packed, "<i8")


def matrices(a, b) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of two block rows in double precision, over the components both have."""
    found = []
    for row in (a, b):
        size = len(row.ids) // 8
        data = np.frombuffer(row.data, f"<f{len(row.data) // (size * row.dim)}").reshape(size, row.dim)
        found.append(data[:, : min(a.dim, b.dim)].astype(np.float64))
    return found[0], found[1]


def map_tiles(left: DataFrame, right: DataFrame, pairs: Callable[[str], str], function: Callable, schema: str) -> DataFrame:
    """Apply ``function(left block, right block)`` to pairs of blocks, one pair to a task at a time.

    ``pairs("left")`` and ``pairs("right")`` are SQL expressions for the numbers
    of the blocks on the other side that a ``block`` of this side must meet.
    """

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        sides = [next(tile[tile.is_left == x].itertuples(index=False), None) for x in (True, False)]
        if None in sides:  # a block number that got no vectors
            return pd.DataFrame({field.split()[0]: [] for field in schema.split(", ")})
        return function(*sides)

    def side(df: DataFrame, own: str) -> DataFrame:
        met = df.withColumn("other", F.explode(F.expr(pairs(own))))
        at = ("block", "other") if own == "left" else ("other", "block")
        return met.select(
            F.col(at[0]).cast("long").alias("tile_left"),
            F.col(at[1]).cast("long").alias("tile_right"),
            F.lit(own == "left").alias("is_left"),
            *df.columns,
        )

    both = side(left, "left").unionByName(side(right, "right"), allowMissingColumns=True)
    return both.groupBy("tile_left", "tile_right").applyInPandas(run, schema)
