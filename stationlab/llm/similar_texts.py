"""Near-duplicate texts: pairs whose sets of five-word shingles have a Jaccard similarity over a threshold.

Candidates come from a chosen-path join.  A set is sketched by min-hashes, so
two sets agree in each position with the probability of their similarity.  A
run starts with all sets in one bucket and splits it by a few positions drawn
at random: sets that share the value go on together.  On average one copy of a
pair at the threshold survives each split.  Buckets of up to about two thousand
sets are compared pair by pair.  In larger ones, near copies of the first set
are linked to it and leave, and the others are split again.  Independent runs
make it unlikely that a pair is missed in all of them.

Candidates only tell which texts belong to the same class.  Within each class,
every pair is then compared once by its full sets, so links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.components import roots
from stationlab.llm.hashing import Spans, mix
from stationlab.operators.components import connected_components
from stationlab.session import written

WORDS = 5
POSITIONS = 64  # min-hashes in a sketch
FIRST_SPLITS, MOST_SPLITS = 2, 6
MISSED = 0.00004  # highest probability that a pair at the threshold shares no bucket in any run
SMALL_BUCKET = 2048  # sets compared with each other, which costs less than to split the bucket again and again
# In a larger bucket, sets this close to its first set leave, and sets that may be similar to one
# that left are linked to the first set.  Jaccard distances obey the triangle inequality, so a set
# similar to one that left is no further than 0.2 + 0.2 from the first; the rest is sampling error.
LEAVES, LINKED = 0.8 * POSITIONS, 0.45 * POSITIONS
PART = 1 << 17  # words hashed at a time
BLOCK_ROWS = 1024  # texts of a class compared with each other by one task
FACTORS = np.random.default_rng(5).integers(0, 1 << 63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
DRAWS = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64))
ONE_BY_ONE = 32  # in buckets up to this size, pairs are compared for all buckets of a batch at once
SETS_AT_ONCE = 512  # sets whose first paths are drawn together


def runs_needed(splits: int, missed: float) -> int:
    """Runs after which a pair at the threshold is lost with a probability of at most ``missed``.

    In each split, every position is drawn and shared by the pair with a
    probability of one in POSITIONS, whatever the threshold.  A run loses the
    pair if no copy of it outlives all splits.
    """
    lost = 0.0
    for _ in range(splits):
        lost = (1 - (1 - lost) / POSITIONS) ** POSITIONS
    return int(np.ceil(np.log(missed) / np.log(lost)))


# Sets made of frequent shingles stay in large buckets up to the last split.
RUNS = runs_needed(MOST_SPLITS, MISSED)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five lower-case words; of all words together if there are fewer."""
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    found, size = [], min(WORDS, len(words))
    for at in range(0, len(words) - size + 1, PART):
        data = np.frombuffer((" ".join(words[at : at + PART + size - 1]) + " ").encode(), np.uint8)
        ends = np.flatnonzero(data == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])
        found.append(Spans(data).hash(starts[: len(starts) - size + 1], ends[size - 1 :]))
    return np.unique(np.concatenate(found))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """For each position, 16 bits of the smallest hash under that position's own order."""
    low = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        np.minimum(low, (hashes[at : at + 4096, None] * FACTORS).min(axis=0), out=low)
    return (mix(low) >> np.uint64(48)).astype("<u2")


def split_paths(paths: np.ndarray, sketches: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Split each set's bucket by positions drawn for that bucket: rows and their new paths."""
    chance = np.uint64(min(1.0, 1 / (threshold * POSITIONS)) * (2**64 - 2048))
    rows, at = np.nonzero(mix(paths[:, None] ^ DRAWS) < chance)
    return rows, mix(mix(paths[rows] + DRAWS[at]) ^ sketches[rows, at].astype(np.uint64))


def unpack(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), "<u2").reshape(-1, POSITIONS)


def close_groups(sketches: np.ndarray, least: float) -> np.ndarray:
    """For each sketch the smallest row number it is joined with by sketches that agree in ``least`` positions."""
    agree = np.zeros((len(sketches), len(sketches)), np.uint8)
    for values in np.ascontiguousarray(sketches.T):
        agree += values[:, None] == values
    return roots(*np.nonzero(np.triu(agree >= least, 1)), len(sketches))


def compare_buckets(threshold: float):
    """A function over rows sorted by path and id that links the sets of each bucket whose sketches are close."""
    # Four standard deviations below the threshold, so that hardly any true pair is lost.
    least = POSITIONS * threshold - 4 * np.sqrt(POSITIONS * threshold * (1 - threshold))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            last = rows["path"].to_numpy() == rows["path"].iloc[-1] if len(rows) else np.empty(0, bool)
            rest = rows[last]  # its bucket may go on in the next batch
            yield links(rows[~last])
        if rest is not None:
            yield links(rest)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        path, ids, found = rows["path"].to_numpy(), rows["id"].to_numpy(), [np.empty((2, 0), np.int64)]
        sketches = unpack(rows["sketch"]) if len(rows) else None
        edges = np.concatenate([[0], np.flatnonzero(path[1:] != path[:-1]) + 1, [len(path)]])
        for low, high in zip(edges[:-1], edges[1:]):
            if high - low > ONE_BY_ONE:
                found.append(np.stack([np.arange(high - low), close_groups(sketches[low:high], least)]) + low)
        near = np.repeat(np.diff(edges) <= ONE_BY_ONE, np.diff(edges))
        for step in range(1, ONE_BY_ONE):
            i = np.flatnonzero(near[step:] & (path[step:] == path[:-step]))
            if not len(i):
                break
            i = i[(sketches[i] == sketches[i + step]).sum(axis=1) >= least]
            found.append(np.stack([i, i + step]))
        # One link from each set to the smallest one it is joined with, not all pairs.
        joined = pd.DataFrame({"id": ids, "to": ids[roots(*np.concatenate(found, axis=1), len(ids))]})
        return joined[joined["id"] != joined["to"]].drop_duplicates()

    return compare


def candidate_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Links (``id``, ``to``) that join all sets that may be similar; ``sets`` has ``id`` and ``sketch``."""

    @F.pandas_udf("array<long>")
    def first_paths(sketches: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(sketches), SETS_AT_ONCE):
            values = unpack(sketches.iloc[at : at + SETS_AT_ONCE])
            paths = np.tile(mix(np.arange(100, 100 + RUNS, dtype=np.uint64)), len(values))
            rows = np.repeat(np.arange(len(values)), RUNS)
            for _ in range(FIRST_SPLITS):
                kept, paths = split_paths(paths, values[rows], threshold)
                rows = rows[kept]
            out += np.split(paths.view(np.int64), np.searchsorted(rows, np.arange(1, len(values))))
        return pd.Series(out, dtype=object)

    @F.pandas_udf("array<long>")
    def next_paths(paths: pd.Series, sketches: pd.Series) -> pd.Series:
        rows, new = split_paths(paths.to_numpy(np.int64).view(np.uint64), unpack(sketches), threshold)
        return pd.Series(np.split(new.view(np.int64), np.searchsorted(rows, np.arange(1, len(paths)))), dtype=object)

    @F.pandas_udf("int")
    def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series((unpack(a) == unpack(b)).sum(axis=1), dtype="int32")

    found = []
    placed = written(sets.select("id", F.explode(first_paths("sketch")).alias("path")), "paths")
    for splits in range(FIRST_SPLITS, MOST_SPLITS + 1):
        sizes = placed.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low")).where("n > 1")
        shared = written(placed.join(written(sizes, "buckets"), "path"), "shared-paths")
        small = shared.where(F.col("n") <= SMALL_BUCKET).select("path", "id").join(sets, "id")
        found.append(
            small.repartition("path").sortWithinPartitions("path", "id").mapInPandas(compare_buckets(threshold), "id long, to long")
        )
        # A group of near copies shares many buckets with the same first set, and meets it once.
        large = shared.where(F.col("n") > SMALL_BUCKET).select("path", "id", "low")
        if large.isEmpty():
            break
        first = sets.select(F.col("id").alias("low"), F.col("sketch").alias("low_sketch"))
        met = written(
            large.select("id", "low")
            .distinct()
            .join(sets, "id")
            .join(first, "low")
            .select("id", "low", agreement("sketch", "low_sketch").alias("agree")),
            "first-sets",
        )
        # Sets that still share a large bucket after the last split agree in many positions: one class.
        least = 0 if splits == MOST_SPLITS else LINKED
        found.append(met.where(F.col("agree") >= least).select("id", F.col("low").alias("to")))
        if splits < MOST_SPLITS:
            stay = met.where(F.col("agree") < LEAVES).select("id", "low")
            again = large.join(stay, ["id", "low"]).join(sets, "id")
            placed = written(again.select("id", F.explode(next_paths("path", "sketch")).alias("path")), "paths")
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def similar_pairs(sets: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers i < j of all sets of hashes with a Jaccard similarity of at least ``threshold``."""
    sizes = np.array([len(s) for s in sets], np.float64)
    rows = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1  # hashes of one set only can't be shared
    rows, value = rows[count[value] > 1], value[count[value] > 1]
    order = np.argsort(value, kind="stable")
    rows, column = rows[order], column[value[order]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [at, at + 4096]))
        held = np.zeros((len(sets), 4096), np.float32)
        held[rows[part], column[part] - at] = 1
        shared += held @ held.T
    return np.nonzero(np.triu(shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-3, 1))


def link_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8
) -> DataFrame:
    """Links between texts whose word shingles have a Jaccard similarity of at least ``threshold``.

    Returns a row per document: the id, ``n_links`` (other documents linked
    directly), ``class_id`` (smallest id reachable by links, itself included) and
    ``kept`` (true for that smallest one).  Texts are compared in lower case and
    whatever the white space between words.  Texts without a word, null or
    empty, link with nothing.  Rows without an id come back alone, with a null
    class.  Rows that repeat an id and its text count as documents of their own
    and get the same result.  Other columns are ignored.

    Texts with equal sets are compared once and counted as often as they occur.
    A class of any size is cut into blocks, so no task holds all of it.
    """

    @F.pandas_udf("struct<n: long, a: long, b: long, sketch: binary>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            own = shingles(text)
            a, b = (int(x.sum(dtype=np.uint64).view(np.int64)) for x in (own, mix(own ^ FACTORS[0])))
            out.append((len(own), a, b, sketch(own).tobytes()))
        return pd.DataFrame(out, columns=["n", "a", "b", "sketch"])

    @F.pandas_udf("binary")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t).tobytes() for t in texts], dtype=object)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id")
        ids, weights, blocks = (rows[c].to_numpy() for c in ("id", "weight", "block"))
        order = np.argsort(ids)
        ids, weights, blocks = ids[order], weights[order], blocks[order]
        i, j = similar_pairs([np.frombuffer(x, np.uint64) for x in rows["hashes"].iloc[order]], threshold)
        if blocks.min() != blocks.max():  # pairs of one block are compared where it meets itself
            i, j = i[blocks[i] != blocks[j]], j[blocks[i] != blocks[j]]
        n_links = np.bincount(i, weights[j], len(ids)) + np.bincount(j, weights[i], len(ids))
        linked = np.flatnonzero(n_links)
        root = ids[roots(i, j, len(ids))]
        return pd.DataFrame({"id": ids[linked], "n_links": n_links[linked].astype(np.int64), "to": root[linked]})

    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = written(own.select("id", describe("text").alias("set")).select("id", "set.*"), "sketches")
    usable = described.where("id is not null and n > 0")
    sets = written(
        usable.groupBy("n", "a", "b").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("sketch").alias("sketch")),
        "text-sets",
    )
    classes = connected_components(candidate_links(sets.select("id", "sketch"), threshold))
    members = written(
        classes.union(classes.select("root", "root").distinct()).join(sets.select("id", "weight"), "id"), "candidates"
    )
    sizes = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    met = (
        members.join(written(sizes, "class-sizes"), "root")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    tiles = written(
        own.join(members.select("id"), "id")
        .select("id", hashes("text").alias("hashes"))
        .join(met, "id")
        .groupBy("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .applyInPandas(compare, "id long, n_links long, to long"),
        "text-links",
    )
    groups = written(
        sets.drop("sketch")
        .join(tiles.groupBy("id").agg(F.sum("n_links").alias("links")), "id", "left")
        .join(connected_components(tiles.select("id", "to")), "id", "left")
        .select("n", "a", "b", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("root", "id").alias("class_id")),
        "text-groups",
    )
    class_id = F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id"))
    return described.drop("sketch").join(groups, ["n", "a", "b"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        class_id.alias("class_id"),
        F.coalesce(class_id == F.col("id"), F.lit(True)).alias("kept"),
    )
