"""A bounded sample of labelled documents, and small logistic models fitted to it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def sample(labels: DataFrame, id_col: str, label_col: str, most: int) -> DataFrame:
    """At most ``most`` rows with a label of 0 or 1, as ``sample_id`` and ``label``, chosen by a hash of the id."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    return (
        known.select(F.col(id_col).alias("sample_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("sample_id"), "label")
        .limit(most)
    )


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights that minimise the mean logistic loss with a small ridge, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - y) / len(y) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
