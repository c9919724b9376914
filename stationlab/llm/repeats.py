"""Removing long byte strings that already occurred earlier in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.hashing import Spans
from stationlab.llm.run_index import RunLengthIndex
from stationlab.session import written

ANCHOR = 20  # bytes of the strings that place a window
PART = 1 << 20  # windows of a text handled at a time
PLACE = np.uint64((1 << 21) - 1)
PLACED = ("id", "tie", "start")  # the order of the corpus


def segments(data: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut the windows of ``size`` bytes into segments that share an anchor.

    The anchor of a window is the short string in it with the smallest hash,
    the leftmost of equals, so equal windows have equal anchors wherever they
    occur.  Yields start, number of windows, hash of the anchor and hash of all
    bytes of each segment, for one part of the text at a time.
    """
    for at in range(0, len(data) - size + 1, PART):
        spans = Spans(data[at : at + PART + size - 1])
        hashes = spans.windows(ANCHOR)
        lowest, width = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
        wide = size - ANCHOR + 1
        while width * 2 <= wide:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        n = len(hashes) - wide + 1
        place = (np.minimum(lowest[:n], lowest[wide - width : wide - width + n]) & PLACE).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
        ends = np.append(starts[1:], n)
        yield starts + at, ends - starts, hashes[place[starts]], spans.hash(starts, ends + size - 1)


def text_segments(size: int):
    """A function from ``id``, ``tie`` and ``text`` to the segments of each text.

    A segment that repeats an earlier one of the same text is known to be
    repeated; neighbours of that kind come out as one row.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty((7, 0), np.int64)]
            for number, tie, text in zip(batch["id"], batch["tie"], batch["text"]):
                parts = list(segments(np.frombuffer((text or "").encode(), np.uint8), size))
                if not parts:
                    continue
                start, windows, anchor, content = (np.concatenate(x) for x in zip(*parts))
                _, first = np.unique(content, return_index=True)
                is_known = np.ones(len(start), bool)
                is_known[first] = False
                # Lengths of runs of known segments go to the first of each run.
                head = np.flatnonzero(np.diff(is_known, prepend=False) | ~is_known)
                windows = np.add.reduceat(windows, head)
                columns = (np.full(len(head), number), np.full(len(head), tie), start[head], windows, anchor[head], content[head], is_known[head])
                found.append(np.stack([c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int64) for c in columns]))
            rows = pd.DataFrame(np.concatenate(found, axis=1).T, columns=["id", "tie", "start", "windows", "anchor", "content", "known"])
            yield rows.astype({"known": bool})

    return cut


def slices(size: int):
    """A function from texts and the places wanted in them to the bytes at these places."""

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for number, tie, text, places in zip(batch["id"], batch["tie"], batch["text"], batch["places"]):
                data = text.encode()
                out += [(number, tie, p["start"], p["anchor"], p["busy"], data[p["start"] : p["start"] + p["windows"] + size - 1]) for p in places]
            yield pd.DataFrame(out, columns=["id", "tie", "start", "anchor", "busy", "bytes"])

    return take


def window_rows(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """A row for each window of some byte slices, with its hash."""
    lengths = rows["bytes"].map(len).to_numpy(np.int64)
    ends = np.cumsum(lengths)
    counts = lengths - size + 1
    row = np.repeat(np.arange(len(rows)), counts)
    step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (ends - lengths)[row] + step
    hashes = Spans(np.frombuffer(b"".join(rows["bytes"]), np.uint8)).hash(at, at + size)
    places = {"id": rows["id"].to_numpy()[row], "tie": rows["tie"].to_numpy()[row], "start": rows["start"].to_numpy()[row] + step}
    return pd.DataFrame({"hash": hashes.view(np.int64), **places})


def repeated_windows(size: int):
    """A function that finds, among the slices of some anchors, the windows that occur earlier."""

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        # Earlier in the index is earlier in the corpus; rows of one document that is listed twice count once.
        rows = rows.sort_values(list(PLACED)).drop_duplicates(list(PLACED))
        index = RunLengthIndex(list(rows["bytes"]))
        later = index.repeats(size)
        opens = np.flatnonzero(np.diff(later, prepend=-2) != 1)  # neighbouring windows come out as one row
        slot = np.searchsorted(index.ends, later[opens])
        offset = later[opens] - np.concatenate([[0], index.ends + 1])[slot]
        return pd.DataFrame(
            {
                "id": rows["id"].to_numpy()[slot],
                "tie": rows["tie"].to_numpy()[slot],
                "start": rows["start"].to_numpy()[slot] + offset,
                "windows": np.diff(np.append(opens, len(later))),
            }
        )

    return find


def drop_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 100,
    busy_anchor: int = 10_000,
    group_rows: int = 8_000,
) -> DataFrame:
    """Remove every byte covered by a string of ``size`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same
    one.  Strings are judged on the input and may overlap; none crosses
    documents.  Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the other bytes, as binary: a cut may fall
    inside a character).  Null texts count as empty.
    Documents without an id are returned whole.  Texts that share an id are
    documents of their own, in the order of a hash; a row repeated with id and
    text is one document listed twice, so neither row counts as earlier.

    Segments of windows are compared by their anchor.  Anchors that occur once
    leave first.  Equal segments need no text: all but the first are repeated,
    and the first is found by an aggregate, so a passage that stands in every
    document gathers in no task.  Where an anchor has different segments, one of
    each goes into a run-length index, many anchors to an index, which finds
    their long matches.  The windows of an anchor with more than ``busy_anchor``
    different segments are dealt out one by one instead.
    """
    text = F.col(text_col)
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("tie"), text.alias("text"))
    cut = written(
        own.where("id is not null").mapInPandas(
            text_segments(size), "id long, tie long, start long, windows long, anchor long, content long, known boolean"
        ),
        "segments",
    )
    place = F.struct(*PLACED)
    new = cut.where("not known")
    anchors = (
        new.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("differs"))
        .where("n > 1")
        .drop("n")
    )
    shared = written(new.drop("known").join(anchors, "anchor"), "shared-anchors")
    first = shared.groupBy("anchor", "content").agg(F.min(place).alias("first"))
    marked = written(
        shared.join(first, ["anchor", "content"])
        .withColumn("known", F.col("first") != place)
        .where("known or differs")
        .drop("content", "differs", "first"),
        "marked-segments",
    )
    open_segments = marked.where("not known")
    busy = open_segments.groupBy("anchor").count().where(F.col("count") > busy_anchor).select("anchor", F.lit(True).alias("busy"))
    places = (
        open_segments.join(written(busy, "busy-anchors"), "anchor", "left")
        .groupBy("id", "tie")
        .agg(F.collect_set(F.struct("start", "windows", "anchor", F.coalesce("busy", F.lit(False)).alias("busy"))).alias("places"))
    )
    taken = written(
        own.join(places, ["id", "tie"]).mapInPandas(slices(size), "id long, tie long, start long, anchor long, busy boolean, bytes binary"),
        "segment-bytes",
    )
    groups = max(1, -(-open_segments.count() // group_rows))
    few = (
        taken.where("not busy")
        .groupBy(F.pmod("anchor", F.lit(groups)).alias("part"))
        .applyInPandas(repeated_windows(size), "id long, tie long, start long, windows long")
    )
    one_by_one = taken.where("busy").mapInPandas(
        lambda batches: (window_rows(b, size) for b in batches if len(b)), "hash long, id long, tie long, start long"
    )
    firsts = one_by_one.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    many = one_by_one.join(firsts, "hash").where(F.col("first") != place).select(*PLACED, F.lit(1).cast("long").alias("windows"))
    repeats = (
        cut.where("known").select(*PLACED, "windows").union(marked.where("known").select(*PLACED, "windows")).union(few).union(many)
        .groupBy("id", "tie")
        .agg(F.collect_set(F.struct("start", "windows")).alias("repeats"))
    )

    @F.pandas_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    def remove(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, repeats):
            data = np.frombuffer((text or "").encode(), np.uint8)
            depth = np.zeros(len(data) + 1, np.int32)
            for r in found if found is not None else ():
                depth[r["start"]] += 1
                depth[r["start"] + r["windows"] + size - 1] -= 1
            gone = np.cumsum(depth)[:-1] > 0
            n_spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
            out.append((len(data), int(gone.sum()), n_spans, data[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return own.join(repeats, ["id", "tie"], "left").select(F.col("id").alias(id_col), remove("text", "repeats").alias("r")).select(id_col, "r.*")
