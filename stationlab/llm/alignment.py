"""Aligning the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes.  For a batch of texts, each token
start is matched with the other side's last token that starts no later in the
same text, which is the token that covers it.  Both directions together give
all overlaps.  Where two overlapping tokens end at the same byte, both sides
are cut; the tokens between two cuts form a group, and all tokens of a group's
one side are linked with all of its other side.

No token of either side goes on after a word into the next space.  So texts are
cut there, and a word that occurs many times in a batch is aligned once.

A corpus-wide count tells how many texts link a pair of ids.  Each block of
texts sends its distinct pairs once, however many texts or places hold them,
and gets their counts back.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm import byte_bpe, pieces
from stationlab.session import written

BLOCK_CHARS = 1 << 21  # texts of about so many characters are aligned at once
JOINED_CHARS = 1800  # short words are encoded together
# A word and the white space before it.  It ends before a space that follows another character.
WORD = re.compile(r"\s*+\S++(?:[^\S ]\s*+\S++)*+(?:[^\S ]\s*+)?|\s++")
PAST_WORD = re.compile(rb"[^ ] ")
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
TEXT_ROW = "block long, id long, n_a long, n_b long, n_groups long, n_links long, groups string, pair_numbers binary, pair_times binary"
PAIR_ROW = "a array<int>, b array<int>, n array<int>"


class Aligner:
    """Tokenises words on both sides."""

    def __init__(self, rank_file: bytes, model: bytes):
        self.a, self.b = byte_bpe.codec(rank_file), pieces.codec(model)
        library = self.b.library
        if not any(map(library.is_byte, range(len(library)))) or any(PAST_WORD.search(x) for x in self.b.piece_bytes):
            raise ValueError("the model must spell unknown characters in bytes and start a piece at each word")
        top = max(self.a.token_bytes) + 1
        self.a_sizes = np.array([len(self.a.token_bytes.get(i, b"")) for i in range(top)], np.int64)
        self.b_sizes = np.array(list(map(len, self.b.piece_bytes)), np.int64)
        # An id with what follows it in the listing: a comma, or the end of its side of the group.
        self.listed = [f"{i}{mark}" for n, end in ((top, "|"), (len(self.b_sizes), ";")) for i in range(n) for mark in (",", end)]

    def words(self, text: str | None) -> list[str]:
        """The words of a text with the spaces before them; none if the pieces would spell other bytes."""
        if not text or self.b.normalizer.normalize(text)[0].replace(pieces.SPACE, " ") != f" {text}":
            return []
        return WORD.findall(f" {text}")

    def tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words on both sides."""
        a, b = [], []
        # A word with white space at its end is the last of its text and is encoded alone.
        ends = np.cumsum([len(w) for w in words]) // JOINED_CHARS * 2
        for _, part in itertools.groupby(zip(words, ends.tolist()), lambda x: x[0] if x[0][-1].isspace() else x[1]):
            text = "".join([w for w, _ in part])
            a.append(np.array(self.a.encode(text), np.int64))
            b.append(self.b.segmenter.encode(text.replace(" ", pieces.SPACE), return_type="numpy"))
        return tuple(np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64) for x in (a, b))


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Pairs of overlapping tokens, as row numbers ``a`` and ``b``; some are listed twice.

    Both frames have ``text``, ``start``, ``end`` and are sorted by start.
    """
    a, b = a.assign(a=np.arange(len(a))), b.assign(b=np.arange(len(b)))
    covered = [
        pd.merge_asof(a[["text", "start", "a"]], b[["text", "start", "b"]], on="start", by="text"),
        pd.merge_asof(b[["text", "start", "b"]], a[["text", "start", "a"]], on="start", by="text"),
    ]
    return pd.concat([x[["a", "b"]] for x in covered], ignore_index=True)


def distinct(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group, and how often each occurs there; groups must ascend."""
    keys = np.sort(groups << 32 | ids, kind="stable")
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] >> 32, keys[first] & 0xFFFFFFFF, np.diff(first, append=len(keys))


def align_words(aligner: Aligner, words: list[str]) -> tuple[pd.DataFrame, list[str], pd.DataFrame]:
    """Counts and listing of each word, and the pairs of ids that its groups link, with how often they do."""
    ids = aligner.tokens(words)
    word_ends = np.cumsum([len(w.encode()) for w in words])
    frames = []
    for own, sizes in zip(ids, (aligner.a_sizes, aligner.b_sizes)):
        ends = np.cumsum(sizes[own])  # the same on both sides, over all words
        frames.append(pd.DataFrame({"text": np.searchsorted(word_ends, ends), "start": ends - sizes[own], "end": ends}))
    met = overlaps(*frames)
    a_rows, b_rows = met["a"].to_numpy(), met["b"].to_numpy()
    even = frames[0]["end"].to_numpy()[a_rows] == frames[1]["end"].to_numpy()[b_rows]
    closes, groups = [], []
    for rows, own in zip((a_rows, b_rows), ids):
        last = np.zeros(len(own), bool)
        last[rows[even]] = True
        closes.append(last)
        groups.append(np.cumsum(last) - last)
    per_group = [np.bincount(g) for g in groups]
    word_of = frames[0]["text"].to_numpy()[closes[0]]
    links = np.zeros(len(words), np.int64)
    np.add.at(links, word_of, per_group[0] * per_group[1])
    n_a, n_b = (np.bincount(f["text"], minlength=len(words)) for f in frames)
    counts = pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(word_of, minlength=len(words)), "n_links": links})

    # The listing has a group's A ids, then its B ids.
    order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    before = [np.append(0, np.cumsum(x)) for x in per_group]
    order[np.arange(len(ids[0])) + before[1][groups[0]]] = 2 * ids[0] + closes[0]
    order[np.arange(len(ids[1])) + before[0][groups[1] + 1]] = 2 * (len(aligner.a_sizes) + ids[1]) + closes[1]
    marks, cuts = list(map(aligner.listed.__getitem__, order.tolist())), [0, *np.cumsum(n_a + n_b).tolist()]
    listing = ["".join(marks[i:j]) for i, j in zip(cuts, cuts[1:])]

    # Pairs of distinct ids, so that a long group that repeats few ids stays small.
    (group_a, a, times_a), (group_b, b, times_b) = (distinct(g, i) for g, i in zip(groups, ids))
    width = np.bincount(group_b, minlength=len(word_of))
    left = np.repeat(np.arange(len(a)), width[group_a])
    right = ranges((np.cumsum(width) - width)[group_a], width[group_a])
    pairs = pd.DataFrame({"word": word_of[group_a[left]], "pair": a[left] << 32 | b[right], "times": times_a[left] * times_b[right]})
    return counts, listing, pairs


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` numbers from ``starts[i]`` on, for all i in turn."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def align_block(aligner: Aligner, texts: list[str | None], digest: bool) -> tuple[pd.DataFrame, tuple]:
    """A row per text, and the block's distinct pairs of ids with the number of its texts that link them."""
    n = len(texts)
    held = list(map(aligner.words, texts))
    n_words = list(map(len, held))
    numbers: dict[str, int] = {}  # pandas would take words for equal up to a zero byte
    word = np.fromiter((numbers.setdefault(w, len(numbers)) for w in itertools.chain.from_iterable(held)), np.int64)
    words = list(numbers)
    counts, listing, pairs = align_words(aligner, words)
    text_of = np.repeat(np.arange(n), n_words)
    rows = pd.DataFrame({c: sums(text_of, counts[c].to_numpy()[word], n) for c in COUNTS})
    groups, at = [], 0
    for size in n_words:
        text = "".join(map(listing.__getitem__, word[at : at + size].tolist()))[:-1]
        groups.append(hashlib.sha256(text.encode()).hexdigest() if digest and text else text)
        at += size

    # Words of each text, then pairs of each text; all as one number each, text first.
    own, at = pd.factorize(text_of * max(len(words), 1) + word)[::-1]
    repeats, text_of, word = np.bincount(at, minlength=len(own)), own // max(len(words), 1), own % max(len(words), 1)
    number, known = pd.factorize(pairs["pair"].to_numpy())
    width = np.bincount(pairs["word"], minlength=len(words))
    one = np.repeat(np.arange(len(own)), width[word])
    other = ranges((np.cumsum(width) - width)[word], width[word])
    at, own = pd.factorize(text_of[one] * max(len(known), 1) + number[other])
    times = sums(at, repeats[one] * pairs["times"].to_numpy()[other], len(own))
    order = np.argsort(own, kind="stable")
    text_of, number, times = own[order] // max(len(known), 1), own[order] % max(len(known), 1), times[order]
    cuts = np.searchsorted(text_of, np.arange(n + 1)).tolist()
    small, times = number.astype("<u2" if len(known) <= 1 << 16 else "<u4"), times.astype("<i8")
    for name, data in (("pair_numbers", small), ("pair_times", times)):
        rows[name] = [data[i:j].tobytes() for i, j in zip(cuts, cuts[1:])]
    rows["groups"] = groups
    return rows, (known >> 32, known & 0xFFFFFFFF, np.bincount(number, minlength=len(known)))


def sums(at: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Exact sums of whole numbers by place."""
    if len(values) and float(values.max()) * len(values) < 2**53:
        return np.bincount(at, values, n).astype(np.int64)
    out = np.zeros(n, np.int64)
    np.add.at(out, at, values)
    return out


def align(
    docs: DataFrame, rank_file: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text", digest: bool = False
) -> DataFrame:
    """Groups and links between the tokens of two tokenizers, for every text.

    Side A encodes a space and the text with a byte-level rank file, side B the
    text with a SentencePiece model that puts the space there itself.  Returns
    a row per document: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (pairs of tokens in one group), ``n_best`` (links whose pair of
    ids is linked in as many documents as any pair with that A id), ``count_sum``
    (that number of documents, summed over the links) and ``groups`` (decimal ids
    as ``a1,a2|b1;a3|b2,b3``; with ``digest``, the SHA-256 of that).

    Null and empty texts have no tokens, nor have texts whose pieces spell
    other bytes, such as those that hold U+2581: zeros and an empty string.
    Repeated rows and ids count as documents of their own.  Ids may be null.
    Other columns are ignored.
    """

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, block = Aligner(rank_file, model), TaskContext.get().partitionId() << 32
        for batch in batches:
            chars = batch["text"].str.len().fillna(0).cumsum()
            for _, part in batch.groupby(chars // BLOCK_CHARS):
                rows, (a, b, n) = align_block(aligner, part["text"].tolist(), digest)
                yield rows.assign(block=block, id=part["id"].astype("Int64").to_numpy())
                yield pd.DataFrame({"block": [block], "a": [a], "b": [b], "n": [n]})
                block += 1

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [x.split()[0] for x in f"{TEXT_ROW}, {PAIR_ROW}".split(", ")]
        for batch in batches:
            yield batch.assign(**{c: None for c in columns if c not in batch})[columns]

    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = written(own.mapInPandas(lambda x: complete(work(x)), f"{TEXT_ROW}, {PAIR_ROW}"), "aligned")
    linked = (
        blocks.where("a is not null")
        .select("block", F.posexplode(F.arrays_zip("a", "b", "n")).alias("number", "pair"))
        .select("block", "number", "pair.*")
    )
    counts = written(linked.groupBy("a", "b").agg(F.sum("n").alias("count")), "pair-counts")
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    known = (
        linked.join(counts.join(most, "a"), ["a", "b"])
        .select(F.col("block").alias("own_block"), "number", "count", (F.col("count") == F.col("most")).alias("best"))
    )

    def add_counts(texts: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values("number")
        count, best, out = pairs["count"].to_numpy(), pairs["best"].to_numpy(bool), []
        for numbers, times in zip(texts["pair_numbers"], texts["pair_times"]):
            times = np.frombuffer(times, "<i8")
            at = np.frombuffer(numbers, f"<u{len(numbers) // max(len(times), 1) or 2}")
            out.append((int(times[best[at]].sum()), int((times * count[at]).sum())))
        texts[["n_best", "count_sum"]] = np.array(out, np.int64).reshape(-1, 2)
        return texts[["id", *COUNTS, "n_best", "count_sum", "groups"]]

    schema = f"id long, {', '.join(f'{c} long' for c in COUNTS)}, n_best long, count_sum long, groups string"
    done = (
        blocks.where("a is null")
        .select(*[x.split()[0] for x in TEXT_ROW.split(", ")])
        .groupBy("block")
        .cogroup(known.groupBy("own_block"))
        .applyInPandas(add_counts, schema)
    )
    return done.withColumnRenamed("id", id_col)
