"""A run-length index of many short byte strings, and the long matches among them.

The Burrows-Wheeler transform lists the byte before each suffix, with suffixes
in alphabetical order.  In repetitive text it consists of few runs of equal
bytes.  Inside a run, a suffix matches its neighbour for exactly one byte less
than the suffix that starts a byte earlier.  So match lengths are worked out at
the ends of runs only and then streamed along the text.
"""

from __future__ import annotations

import numpy as np

END = 255  # follows each string; never part of UTF-8


class RunLengthIndex:
    def __init__(self, strings: list[bytes]):
        lengths = np.array([len(s) + 1 for s in strings], np.int64)
        self.text = np.frombuffer(b"".join(s + bytes([END]) for s in strings), np.uint8)
        self.ends = np.cumsum(lengths) - 1
        self.sort_suffixes(int(lengths.max(initial=1)))
        self.find_runs()

    def find_runs(self) -> None:
        """Sample where runs of the transform end, as text positions in order.

        ``neighbour`` is the suffix before each one in alphabetical order.  Suffixes
        equal to the sorted depth have no fixed order; where it changes between
        two neighbours, the run ends too.
        """
        self.neighbour = np.empty(len(self.text), np.int64)
        self.neighbour[self.suffixes] = np.concatenate([[-1], self.suffixes[:-1]])
        before, other = np.roll(self.text, 1), self.text[np.maximum(self.neighbour - 1, 0)]
        goes_on = (before == other) & (self.neighbour == np.roll(self.neighbour, 1) + 1)
        # Strings are separate, so what stands before the first byte of one never continues a run.
        self.samples = np.flatnonzero(~goes_on | (before == END) | (self.neighbour < 1))

    def sort_suffixes(self, depth: int) -> None:
        """Order the suffixes by their first ``depth`` bytes, doubling the compared length each time."""
        n = len(self.text)
        eight = np.lib.stride_tricks.sliding_window_view(np.append(self.text, np.zeros(7, np.uint8)), 8)
        key, size, self.ranks = np.ascontiguousarray(eight).view(">u8").ravel().astype(np.uint64), 8, []
        while True:
            self.suffixes = np.argsort(key, kind="stable")
            ordered = key[self.suffixes]
            rank = np.empty(n + 1, np.int64)
            rank[self.suffixes] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
            rank[n] = 0
            self.ranks.append((size, rank.astype(np.int32)))
            if size >= depth or rank.max() == n:
                return
            following = np.zeros(n, np.int64)
            following[: max(0, n - size)] = rank[size:n]
            key, size = rank[:n] * (n + 1) + following, size * 2

    def common_length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` share, within their strings."""
        n, total = len(self.text), np.zeros(len(a), np.int64)
        for size, rank in reversed(self.ranks):
            x, y = np.minimum(a + total, n), np.minimum(b + total, n)
            total += size * ((rank[x] == rank[y]) & (x < n) & (y < n))
        same = np.ones(len(a), bool)
        for _ in range(7):
            x, y = np.minimum(a + total, n - 1), np.minimum(b + total, n - 1)
            same &= self.text[x] == self.text[y]
            total += same
        left = [self.ends[np.searchsorted(self.ends, x)] - x for x in (a, b)]
        return np.minimum(total, np.minimum(*left))

    def matching_lengths(self) -> np.ndarray:
        """For each text position, how long its suffix matches the one before it in alphabetical order."""
        at_ends = self.common_length(self.samples, np.maximum(self.neighbour[self.samples], 0))
        at_ends[self.neighbour[self.samples] < 0] = 0
        run = np.searchsorted(self.samples, np.arange(len(self.text)), "right") - 1
        return at_ends[run] - (np.arange(len(self.text)) - self.samples[run])

    def repeats(self, size: int) -> np.ndarray:
        """Text positions whose next ``size`` bytes also start at an earlier position."""
        matches = self.matching_lengths()[self.suffixes] >= size
        opens = np.flatnonzero(~matches)  # each opens a group of suffixes that begin with the same ``size`` bytes
        first = np.minimum.reduceat(self.suffixes, opens) if len(opens) else self.suffixes[:0]
        earliest = np.repeat(first, np.diff(np.append(opens, len(matches))))
        return np.sort(self.suffixes[self.suffixes != earliest])
