"""A quality score for texts, learned by comparing good documents with bad ones.

Each pair of a good and a bad document is a match that the good one won.  The
Bradley-Terry model gives every document a strength, here a weighted sum of
features of its text, and the logistic loss on the differences of features
fits the weights.  A quantile of the strengths then separates good from bad.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.llm.labels import fit_logistic, sample, sigmoid

UPPER, LOWER, DIGITS = slice(65, 91), slice(97, 123), slice(48, 58)
PLAIN = [ord(c) for c in " \n\t.,;:'\"-()?"]


def features(text: str | None) -> np.ndarray:
    """Shares and sizes that describe a whole text; an empty text gives zeros."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return np.zeros(16)
    counts, words = np.bincount(data, minlength=256), text.split()
    upper, lower, digits = (counts[x].sum() for x in (UPPER, LOWER, DIGITS))
    ascii_chars = counts[:128].sum()
    symbols = ascii_chars - upper - lower - digits - counts[PLAIN].sum()
    n = max(1, len(words))
    shares = np.array(
        [
            upper / max(1, upper + lower),
            symbols / len(data),
            digits / len(data),
            sum(map(eq, words, words[1:])) / n,
            1 - len(set(words)) / n,
            len(data) / n / 20,
            counts[10] / n,
        ]
    )
    # Small shares matter more than large ones, so each also comes on a steep scale that levels off.
    return np.concatenate([shares, 1 - np.exp(-20 * shares), [np.log(len(data)), np.log(n)]])


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float
    cut: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.spread @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1; ``cut`` where the strength equals the threshold."""
        return sigmoid(self.strength(x) - self.threshold + np.log(self.cut / (1 - self.cut)))


def fit(x: np.ndarray, label: np.ndarray, cut: float = 0.3, pairs: int = 200_000, seed: int = 11) -> QualityModel:
    """Fit strengths to preference pairs drawn from documents labelled 1 (good) and 0 (bad).

    The threshold is the quantile of the strengths that the share of bad
    documents gives.  With one label only, every document gets that label.
    """
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    good, bad = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    if not len(good) or not len(bad):
        return QualityModel(mean, spread, np.zeros(x.shape[1]), -1.0 if len(good) else 1.0, cut)
    rng, z = np.random.default_rng(seed), (x - mean) / spread
    difference = z[rng.choice(good, pairs)] - z[rng.choice(bad, pairs)]
    weights = fit_logistic(difference, np.ones(pairs))
    return QualityModel(mean, spread, weights, float(np.quantile(z @ weights, len(bad) / len(label))), cut)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    cut: float = 0.3,
    most: int = 20_000,
) -> QualityModel:
    """Learn from at most ``most`` labelled documents; only their features reach the driver.

    Where no document has a label, the model counts every text as good.
    """
    chosen = F.broadcast(sample(labels, id_col, label_col, most))  # at most ``most`` short rows
    described = F.pandas_udf(lambda texts: pd.Series([features(t) for t in texts]), "array<double>")
    rows = (
        docs.select(F.col(id_col).alias("sample_id"), F.col(text_col).alias("sample_text"))
        .join(chosen, "sample_id")
        .select("sample_id", "label", described("sample_text").alias("x"))
        .toPandas()
        .sort_values("sample_id")
    )
    if rows.empty:
        return fit(features(None)[None], np.ones(1), cut)
    return fit(np.stack(rows["x"].to_numpy()), rows["label"].to_numpy(), cut)


def score(text: Column, model: QualityModel) -> Column:
    """Quality of each whole text, 0 to 1; null and empty texts are scored like any other."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([features(t) for t in texts])) if len(texts) else [], dtype=float)

    return scored(text)
