"""Packing tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths).  Pieces are placed from long to short.  Each goes to
the open sequence it fits best: the one whose remaining capacities, as shares
of the whole, have the smallest norm once the piece is in (``norm``), or the
largest weighted dot product with what the piece needs (``dot``).
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.byte_bpe import codec, little_endian
from stationlab.session import written

PIECES = "array<struct<piece int, start long, length long, ids_crc32 long>>"


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence; the defaults for documents and cost never bind before tokens do."""

    tokens: int = 2048
    documents: int = 2048
    cost: int = 2048 * 2048

    def needs(self, length: int) -> np.ndarray:
        """What a piece takes, as shares of the three capacities."""
        return np.array([length / self.tokens, 1 / self.documents, length * length / self.cost])


def cut_points(n: int, most: int) -> list[int]:
    """Starts of the pieces of ``n`` tokens: all of ``most`` tokens but the first, which takes the rest."""
    first = n % most or min(n, most)
    return [0, *range(first, n, most)]


def pieces(docs: DataFrame, rank_file: bytes, id_col: str, text_col: str, most: int, end_id: int = 0) -> DataFrame:
    """Tokenise each text, end it with ``end_id`` and cut it into pieces of at most ``most`` tokens.

    Returns id, ``piece``, ``start``, ``length`` and ``ids_crc32`` (checksum
    of the piece's ids as little-endian unsigned 32-bit integers).  A null or
    empty text gives one piece that holds only ``end_id``.
    """

    @F.pandas_udf(PIECES)
    def cut(texts: pd.Series) -> pd.Series:
        own, out = codec(rank_file), []
        for text in texts:
            ids = own.encode(text or "")
            ids.append(end_id)
            data, starts = memoryview(little_endian(ids)), cut_points(len(ids), most)
            ends = [*starts[1:], len(ids)]
            out.append([(i, a, b - a, zlib.crc32(data[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(starts, ends))])
        return pd.Series(out, dtype=object)

    return docs.select(F.col(id_col), F.explode(cut(F.col(text_col))).alias("p")).select(id_col, "p.*")


def best_fit(lengths: np.ndarray, capacity: Capacity, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` must run from long to short."""
    n = len(lengths)
    bins, offsets = np.empty(n, np.int64), np.empty(n, np.int64)
    left = np.empty((n, 3))  # what the open sequences have left
    number, filled, opened, total = np.empty(n, np.int64), np.empty(n, np.int64), 0, 0
    shortest = capacity.needs(int(lengths[-1])) if n else None
    slack = 1e-12
    for i, length in enumerate(lengths.tolist()):
        need = capacity.needs(length)
        rest = left[:opened] - need
        fits = np.flatnonzero((rest >= -slack).all(axis=1))
        if len(fits):
            rest = rest[fits]
            value = -np.square(rest).sum(axis=1) if rule == "norm" else left[fits] @ need
            at = fits[value.argmax()]
        else:
            at, opened = opened, opened + 1
            left[at], number[at], filled[at] = 1.0, total, 0
            total += 1
        bins[i], offsets[i] = number[at], filled[at]
        left[at] -= need
        filled[at] += length
        if (left[at] < shortest - slack).any():  # nothing fits any more: the last open one takes its place
            opened -= 1
            left[at], number[at], filled[at] = left[opened], number[opened], filled[opened]
    return bins, offsets


def pack(
    items: DataFrame,
    capacity: Capacity | None = None,
    length_col: str = "length",
    rule: str = "norm",
    group_rows: int = 4096,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the place of the piece in its sequence, without gaps).

    Pieces are dealt at random into groups of about ``group_rows``, each packed
    by one task.  A group leaves at most a few sequences partly filled, so
    grouping costs well under a percent.
    Lengths must be at least 1 and fit the capacity; other rows raise an error.
    """
    capacity = capacity or Capacity()
    size = items.count()
    groups = max(1, -(-size // group_rows))
    schema = items.schema.simpleString()[len("struct<") : -1].replace(":", " ")

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="packing_group").sort_values(length_col, ascending=False, kind="stable")
        lengths = rows[length_col].to_numpy()
        if len(lengths) and (lengths[-1] < 1 or (capacity.needs(int(lengths[0])) > 1).any()):
            raise ValueError("a piece is empty or longer than a sequence may be")
        bins, offsets = best_fit(lengths, capacity, rule)
        return rows.assign(sequence_id=bins * groups + key[0], offset=offsets)

    dealt = items.withColumn("packing_group", F.floor(F.rand(7) * groups).cast("int"))
    return dealt.groupBy("packing_group").applyInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame,
    rank_file: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: Capacity | None = None,
    rule: str = "norm",
) -> DataFrame:
    """Tokenise documents and pack them into sequences.

    Returns a row per piece with the columns of ``pieces`` and ``pack``.  Only
    documents longer than a sequence are cut.  Other columns are ignored; null
    ids are kept.  The texts are read and tokenised once: the short table of
    pieces is saved before it is packed, which also keeps the random groups
    the same when a lost task runs again.
    """
    capacity = capacity or Capacity()
    cut = written(pieces(docs, rank_file, id_col, text_col, capacity.tokens), "pieces")
    return pack(cut, capacity, rule=rule)
