"""Whitening of vectors along their leading principal components.

The covariance matrix is never formed.  All work on it is products XᵀXQ of the
centred vectors with a few columns, summed over saved blocks of vectors.  The
leading eigenvectors come from Chebyshev-filtered subspace iteration: a
polynomial of the covariance, built by its three-term recurrence, keeps the
unwanted part of the spectrum small and lets the wanted part grow.  After each
filter the columns are made orthonormal (QR) and turned towards the
eigenvectors (Rayleigh-Ritz), until the residuals show that they have arrived.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.vectors import blocks, is_usable, numbers

BLOCK_ROWS = 8192
GROWTH = 1e8  # most that one filter lets the first eigenvector outgrow the unwanted ones
CERTIFIED = 1e-13  # residual norm of an eigenvector, as a share of the largest eigenvalue
NEGLIGIBLE = 1e-12  # a component with less than this share of the largest eigenvalue has no direction
MOST_FILTERS = 200
OUTPUT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


class Centred:
    """Saved blocks of whole-number vectors, seen as deviations from their mean."""

    def __init__(self, saved: DataFrame):
        self.saved, self.dim = saved, saved.agg(F.max("dim")).first()[0] or 0
        self.n, self.totals = 0, np.zeros(self.dim, np.int64)
        if self.dim:
            found = self.summed(lambda x: np.append(x.sum(axis=0), len(x)), "long", centred=False)
            self.n, self.totals = int(found[-1]), found[:-1].astype(np.int64)

    def read(self, row) -> np.ndarray:
        """The whole numbers of a block; shorter vectors go on with zeros."""
        own = np.frombuffer(row.data, "<f8").reshape(-1, row.dim).astype(np.int64)
        return np.pad(own, ((0, 0), (0, self.dim - row.dim)))

    def deviations(self, whole: np.ndarray) -> np.ndarray:
        """n times the deviation from the mean, exactly."""
        return whole * self.n - self.totals

    def summed(self, function: Callable[[np.ndarray], np.ndarray], kind: str = "double", centred: bool = True) -> np.ndarray:
        """The sum over all blocks of a small array; only that sum leaves Spark."""

        def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = 0
            for batch in batches:
                for row in batch.itertuples(index=False):
                    whole = self.read(row)
                    total = total + function(self.deviations(whole) / self.n if centred else whole)
            if np.ndim(total):
                yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

        parts = self.saved.select("dim", "data").mapInPandas(work, f"place long, value {kind}")
        rows = parts.groupBy("place").agg(F.sum("value").alias("value")).collect()
        out = np.zeros(len(rows), np.int64 if kind == "long" else np.float64)
        for place, value in rows:
            out[place] = value
        return out

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "saved"}


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], dim: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors (columns) of a covariance.

    ``multiply`` gives the covariance times a matrix of columns.  More columns than
    wanted are carried along, so that the last wanted one is well apart from
    the spectrum that the filter damps.
    """
    columns = np.linalg.qr(np.random.default_rng(1).normal(size=(dim, min(dim, 4 * wanted))))[0]
    before = np.inf
    for _ in range(MOST_FILTERS):
        # Rayleigh-Ritz: the best eigenvectors that the columns span.
        product = multiply(columns)
        small = columns.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        columns, product = columns @ turn, product @ turn
        residual = np.linalg.norm(product - columns * values, axis=0)[:wanted].max()
        # Once certified, go on while a filter still helps: the rest is rounding.
        if values[0] <= 0 or residual <= CERTIFIED * values[0] and residual > before / 4 or columns.shape[1] == dim:
            return values[:wanted], columns[:, :wanted]
        before = residual
        # The recurrence maps [0, low] to [-1, 1], where Chebyshev polynomials stay small.
        low = max(values[-1], NEGLIGIBLE * values[0])
        degree = max(1, int(np.log(2 * GROWTH) / np.arccosh(max(2 * values[0] / low - 1, 1.0001))))
        last, now = columns, product * (2 / low) - columns
        for _ in range(min(degree, 20) - 1):
            last, now = now, 2 * (multiply(now) * (2 / low) - now) - last
        columns = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    raise ArithmeticError("the eigenvectors did not settle")


def whiten(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    components: int = 8,
    scale: int = 1024,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Coordinates of all vectors along their leading principal components, each with a variance of one.

    An entry c counts as the whole number floor(scale * c), so means are exact.
    Returns a row per vector and component: the id, ``component`` (from 1, by
    falling variance), ``n`` (vectors), ``deviation`` (squared length of n times the
    vector's deviation from the mean, exact; NULL beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``
    (one value for all rows: how far the covariance of ``whitened`` is from the
    identity at most).

    Vectors that are null or empty or hold null or non-finite entries are left
    out.  Shorter vectors go on with zeros.  Directions without variance give no
    component, so equal vectors, or a single one, give no rows.  Ids may be null
    or repeated.  Other columns are ignored.
    """
    whole = F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale).cast("double"))
    rows = vectors.where(is_usable(F.col(vector_col))).select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("id"), F.col(id_col).isNotNull().cast("long").alias("weight"), whole.alias("vector")
    )
    saved, _ = blocks(rows, block_rows)
    data = Centred(saved)
    dim, n = data.dim, data.n
    values, directions, trace = np.zeros(0), np.zeros((dim, 0)), 1.0
    if n:
        trace = float(data.summed(lambda x: np.array([np.square(x).sum()]))[0]) / n
        values, directions = leading_eigenvectors(
            lambda q: data.summed(lambda x: x.T @ (x @ q)).reshape(dim, -1) / n, dim, min(dim, components)
        )
        kept = values > NEGLIGIBLE * max(values[0], 0)
        values, directions = values[kept], directions[:, kept]
    project, k = directions / np.sqrt(values), len(values)
    error = 0.0
    if k:
        found = data.summed(lambda x: np.vstack([(x @ project).T @ (x @ project), (x @ project).sum(axis=0)])).reshape(k + 1, k) / n
        error = float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                exact = data.deviations(data.read(row))
                ids = pd.array(numbers(row.ids), dtype="Int64")
                ids[numbers(row.weights) == 0] = pd.NA
                fits = np.square(exact.astype(np.float64)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                squares = pd.array(np.square(exact).sum(axis=1), dtype="Int64")
                squares[~fits] = pd.NA
                yield pd.DataFrame(
                    {
                        id_col: ids.repeat(k),
                        "component": np.tile(np.arange(1, k + 1), len(ids)),
                        "n": n,
                        "deviation": squares.repeat(k),
                        "whitened": (exact / n @ project).ravel(),
                        "explained": np.tile(values / trace, len(ids)),
                        "identity_error": error,
                    }
                )

    return saved.mapInPandas(place, f"`{id_col}` long, {OUTPUT}")
