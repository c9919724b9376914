"""Byte-level BPE encoding and decoding of whole texts with a public rank file.

A text longer than a leaf is cut in halves, which are encoded on their own and
then joined: a window around the cut is encoded again, and grows until the
tokens outside it are final.  There are two proofs of that:

- The window ends where no match of the split pattern can go on, such as between
  a word and white space.  Each match is encoded on its own.
- The window ends inside a long run of letters or of white space, and the two
  tokens that meet there stay as they are when encoded together.  A sequence of
  tokens is the encoding of a run if that holds for each pair of neighbours.

So the work at a cut is small even in texts that are one endless run.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The pattern the rank files were made with: each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1 << 11
# Places that no match of the pattern spans, whatever stands around them.
BETWEEN_MATCHES = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
RUN_CHARS = 512  # a window that is one run of at least this length may end inside it


class Codec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, rank_file: bytes):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
        """Token ids of ``text``, the same for every ``leaf_chars``."""
        if len(text) <= leaf_chars:
            return self.encoding.encode_ordinary(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left, leaf_chars), right, self.encode(right, leaf_chars))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Ids of ``left + right`` from the ids of both."""
        window = 64
        while True:
            before, after = left[-window:], right[:window]
            keep, start = self.last_end(before, left_ids, window >= len(left))
            skip, end = self.first_end(after, right_ids, window >= len(right))
            if keep is not None and skip is not None:
                middle = self.encoding.encode_ordinary(before[start:] + after[:end])
                own_left, own_right = left_ids[:keep], right_ids[skip:]
                if self.meet(own_left, middle, start, before) and self.meet(middle, own_right, end, after):
                    return own_left + middle + own_right
            window *= 2

    def last_end(self, text: str, ids: list[int], whole: bool) -> tuple[int | None, int]:
        """Where the window may start in ``text``, the end of the left side: ids before that place, and the place."""
        at = max((m.start() for m in BETWEEN_MATCHES.finditer(text)), default=None)
        if at is None:
            if whole:
                return 0, 0
            if not is_run(text):
                return None, 0
            at = len(text) // 2
        over, count, size = len(text[at:].encode()), 0, 0
        while size < over:
            count += 1
            size += len(self.token_bytes[ids[-count]])
        rest = text.encode()[-size:] if size else b""
        if size > over and rest[0] & 0xC0 == 0x80:  # the token starts inside a character
            return None, 0
        return len(ids) - count, len(text) - len(rest.decode())

    def first_end(self, text: str, ids: list[int], whole: bool) -> tuple[int | None, int]:
        """Where the window may end in ``text``, the start of the right side: ids up to that place, and the place."""
        first = BETWEEN_MATCHES.search(text, 1)
        at = first.start() if first else None
        if at is None:
            if whole:
                return len(ids), len(text)
            if not is_run(text):
                return None, 0
            at = len(text) // 2
        data = text.encode()
        over, count, size = len(text[:at].encode()), 0, 0
        while size < over:
            size += len(self.token_bytes[ids[count]])
            count += 1
        if size < len(data) and data[size] & 0xC0 == 0x80:
            return None, 0
        return count, len(data[:size].decode())

    def meet(self, left_ids: list[int], right_ids: list[int], at: int, text: str) -> bool:
        """Whether both sides are final where they meet, at a place in ``text``."""
        if not left_ids or not right_ids or BETWEEN_MATCHES.match(text, at):
            return True
        pair = [left_ids[-1], right_ids[0]]
        return self.encoding._encode_single_piece(self.decode(pair)) == pair

    def decode(self, ids) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


def is_run(text: str) -> bool:
    """Whether all of ``text`` lies in one match of the pattern that is longer than any token."""
    return len(text) >= RUN_CHARS and (text.isalpha() or WHITE_SPACE.fullmatch(text) is not None)


@lru_cache(maxsize=4)
def codec(rank_file: bytes) -> Codec:
    """The codec of a rank file, built once per worker process."""
    return Codec(rank_file)


def read_ranks(path: str) -> bytes:
    """The content of a rank file, to be sent to the executors with the functions below."""
    with open(path, "rb") as f:
        return f.read()


def encoder(rank_file: bytes) -> Callable[[Column | str], Column]:
    """A function from a text column to its ids, as little-endian unsigned 32-bit integers.

    Null and empty texts give no ids (an empty value, not NULL).
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        own = codec(rank_file)
        return pd.Series([little_endian(own.encode(t or "")) for t in texts], dtype=object)

    return encode


def decoder(rank_file: bytes) -> Callable[[Column | str], Column]:
    """A function from encoded ids back to the bytes of the text; NULL gives an empty value."""

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        own = codec(rank_file)
        return pd.Series([own.decode(memoryview(x or b"").cast("I")) for x in ids], dtype=object)

    return decode


def little_endian(ids: list[int]) -> bytes:
    import sys

    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()
