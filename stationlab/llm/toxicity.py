"""A toxicity score for texts from a learned lexicon, found also where words are misspelled.

The lexicon holds whole words and word stems that are typical of documents
labelled toxic, and others that are typical only where a text repeats them.  Its
entries form a trie.  A Levenshtein automaton over that trie reads a word once
and tells which entry it is within one edit of, if any.
The words around a find tell abuse from quotation: quotation marks near it and
other finds near it are counted apart, and a logistic model weighs the counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.llm.labels import fit_logistic, sample, sigmoid

WORD = re.compile(r"[^\W\d_]+")
QUOTES = re.compile(r"[\"“”„«»‹›]")
STEM_LENGTHS = (4, 5, 6, 7)
LONGEST = 24  # entries are shorter
DECISIVE = LONGEST + 1  # characters after which only a stem can still match
REPEATS = (1, 2, 3)  # how often a term has to stand in a text to be typical of toxic ones
FEATURES = 9
WINDOW = 60  # characters on either side of a find
FUZZY_LENGTH = 5  # stems and shorter words must match exactly; the words of a stem are entries too


class Automaton:
    """Deterministic Levenshtein automaton over a trie, built as far as the words read need it.

    A state is the set of trie nodes reachable with the fewest edits each.
    Words are read column by column, all at once.
    """

    def __init__(self, entries: list[tuple[str, bool]]):
        """``entries``: (text, whether it is a stem that any ending may follow)."""
        self.children: list[dict[str, int]] = [{}]
        self.entry_at: dict[int, tuple[int, bool, bool]] = {}  # number, stem, may have an edit
        for number, (text, is_stem) in enumerate(entries):
            node = 0
            for char in text:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                node = self.children[node][char]
            first, stem, fuzzy = self.entry_at.get(node, (number, False, False))
            self.entry_at[node] = (first, stem or is_stem, fuzzy or (len(text) >= FUZZY_LENGTH and not is_stem))
        letters = sorted({c for text, _ in entries for c in text})
        self.letters = [None, *letters]  # 0 stands for any other character
        self.codes = np.zeros(0x110000, np.uint16)
        self.codes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.found: list[tuple[int, int]] = []  # entry and edits if the word ends here, or (-1, 0)
        self.table = np.empty((0, len(self.letters)), np.int32)
        self.state({})  # number 0: no entry can match any more
        self.start = self.state({0: 0})

    def state(self, nodes: dict[int, int]) -> int:
        """The number of a state, after skipping characters of entries where edits are left."""
        full = dict(nodes)
        for node, edits in nodes.items():
            if edits == 0:
                for child in self.children[node].values():
                    full.setdefault(child, 1)
        key = frozenset(full.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            ends = [(edits, *self.entry_at[node]) for node, edits in key if node in self.entry_at]
            edits, number = min(((edits, n) for edits, n, _, fuzzy in ends if edits == 0 or fuzzy), default=(0, -1))
            self.found.append((number, edits))
            if len(self.states) > len(self.table):
                more = np.full((max(64, len(self.table)), len(self.letters)), -1, np.int32)
                self.table = np.concatenate([self.table, more])
        return self.numbers[key]

    def step(self, state: int, code: int) -> int:
        char, reached = self.letters[code], {}

        def reach(node: int, edits: int) -> None:
            if edits <= 1 and edits < reached.get(node, 2):
                reached[node] = edits

        for node, edits in self.states[state]:
            if edits == 0 and node in self.entry_at and self.entry_at[node][1]:
                reach(node, edits)  # a stem takes any ending
            reach(node, edits + 1)  # a character too many
            for letter, child in self.children[node].items():
                reach(child, edits + (letter != char))
        return self.state(reached)

    def read(self, words: list[str]) -> np.ndarray:
        """For each word, the entry it matches (-1 for none) and the number of edits."""
        if not words:
            return np.empty((0, 2), np.int64)
        chars = np.array([w[:DECISIVE] for w in words], f"U{DECISIVE}").view(np.uint32).reshape(-1, DECISIVE)
        state = np.full(len(words), self.start, np.int32)
        for column in range(DECISIVE):
            live = np.flatnonzero((chars[:, column] != 0) & (state != 0))
            if not len(live):
                break
            codes = self.codes[chars[live, column]]
            unknown = self.table[state[live], codes] < 0
            for s, c in set(zip(state[live][unknown].tolist(), codes[unknown].tolist())):
                target = self.step(s, c)
                self.table[s, c] = target
            state[live] = self.table[state[live], codes]
        return np.array(self.found)[state]


@dataclass
class ToxicityModel:
    entries: list[tuple[str, bool]]
    repeated: list[tuple[str, bool]] = field(default_factory=list)  # entries that count by how often a text holds them
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    ordinary: frozenset[str] = frozenset()  # words that are near an entry but no misspelling of it

    def __post_init__(self):
        self.clear()

    def __getstate__(self):
        return self.entries, self.repeated, self.weights, self.ordinary

    def __setstate__(self, state):
        self.entries, self.repeated, self.weights, self.ordinary = state
        self.clear()

    def clear(self):
        self.automaton, self.clean, self.hits, self.weak = None, set(), {}, {}

    def learn_words(self, words: Set[str]) -> None:
        """Sort words not seen before into those that match an entry and those that don't."""
        if self.automaton is None:
            self.automaton = Automaton(self.entries + self.repeated)
        if len(self.clean) > 1_000_000:
            self.clean = set()
        new = [w for w in words - self.clean if w not in self.hits and w not in self.weak]
        entry, edits = self.automaton.read(new).T if new else ((), ())
        for word, e, n in zip(new, entry, edits):
            if e >= len(self.entries):
                self.weak[word] = int(e)
            elif e >= 0 and not (n and word in self.ordinary):
                self.hits[word] = int(n)
        self.clean.update(new)

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Counts of finds in each whole text: exact and misspelled, quoted or not, and clustered.

        The last two are the count of the repeated entry found most often, and the
        length of such texts, since long ones hold it more often by chance.
        """
        out = np.zeros((len(texts), FEATURES))
        out[:, 0] = 1
        for row, text in zip(out, texts):
            lower = (text or "").lower()
            found = Counter(WORD.findall(lower))
            words = found.keys()
            self.learn_words(words)
            weak = Counter()
            for word in words & self.weak.keys():
                weak[self.weak[word]] += found[word]
            if weak:
                row[7:] = np.log1p([max(weak.values()), found.total()])
            hits = words & self.hits.keys()
            if not hits:
                continue
            places = [(m.start(), m.end(), self.hits[m[0]]) for m in WORD.finditer(lower) if m[0] in hits]
            last = -WINDOW - 1
            for start, end, edits in places:
                before, after = lower[max(0, start - WINDOW) : start], lower[end : end + WINDOW]
                quoted = bool(QUOTES.search(before) and QUOTES.search(after))
                row[1 + edits + 2 * quoted] += 1
                row[5] += start - last <= WINDOW
                last = end
            row[6] = not all(edits for _, _, edits in places)
        out[:, 1:6] = np.log1p(out[:, 1:6])
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        return sigmoid(self.features(texts) @ self.weights)


def typical_entries(
    labelled: DataFrame, least_docs: int = 4, least_ratio: float = 20.0
) -> tuple[list[tuple[str, bool]], list[tuple[str, bool]]]:
    """The fewest words and stems that explain the documents labelled toxic.

    ``labelled`` has ``text`` and ``label``.  A candidate is a term that stands
    once, twice or three times in a text.  That is so in at least
    ``least_docs`` toxic documents, in a share of them ``least_ratio`` times that
    of the others.  The one that explains most toxic documents enters first,
    then the one that adds most to it, and so on, so words that only happen to
    stand in the same documents stay out.  Whole words in a twentieth of all
    toxic texts enter in any case.  So do the words that begin with a chosen
    stem and are typical of toxic documents, however rare: a stem has to match
    exactly, and only a whole word is found when its first letters are
    misspelled.  Equal texts count once.  The candidates, their places and the
    words of the chosen stems reach the driver; the labelled sample bounds them.

    Returns the entries that tell by standing in a text at all, and those that
    have to be repeated.
    """
    labelled = labelled.dropDuplicates(["text", "label"])

    def words_of(text: str | None) -> set[str]:
        return {w for w in WORD.findall((text or "").lower()) if 4 <= len(w) < LONGEST}

    def terms_of(text: str | None) -> set[str]:
        """Terms after the number of times they stand in the text at least; whole words end in a dollar sign."""
        counts = Counter()
        for word, n in Counter(WORD.findall((text or "").lower())).items():
            if len(word) >= 4:
                for term in (*([word + "$"] if len(word) < LONGEST else []), *(word[:k] for k in STEM_LENGTHS if len(word) > k)):
                    counts[term] += n
        return {f"{least}{term}" for term, n in counts.items() for least in REPEATS if n >= least}

    terms = F.pandas_udf(lambda texts: pd.Series([list(terms_of(t)) for t in texts], dtype=object), "array<string>")
    totals = {r.label: max(1, r["count"]) for r in labelled.groupBy("label").count().collect()}
    clean_docs = totals.get(0, 1)
    ratio = F.col("toxic") / totals.get(1, 1) / ((F.col("clean") + 0.25) / clean_docs)

    def counted(terms: Column) -> DataFrame:
        each = labelled.select("label", F.explode(terms).alias("term")).groupBy("term")
        return each.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))

    found = (
        counted(terms("text"))
        .where((F.col("toxic") >= least_docs) & (ratio >= least_ratio))
        .collect()
    )
    clean = {r.term: r.clean for r in found}
    known = F.pandas_udf(
        lambda texts: pd.Series([list(terms_of(t) & clean.keys()) for t in texts], dtype=object), "array<string>"
    )
    explains: dict[str, set[int]] = {term: set() for term in clean}
    for number, row in enumerate(labelled.where("label = 1").select(known("text").alias("terms")).collect()):
        for term in row.terms:
            explains[term].add(number)
    common = [t[1:-1] for t in sorted(explains) if t[0] == "1" and t.endswith("$") and len(explains[t]) >= max(least_docs, totals.get(1, 1) / 20)]
    kept: list[tuple[str, bool]] = []
    repeated: list[tuple[str, bool]] = []
    least_gain = max(least_docs, totals.get(1, 1) / 250)
    while explains := {t: docs for t, docs in explains.items() if len(docs) - 5 * clean[t] >= least_gain}:
        # Of terms that explain the same documents, the longest is the most specific.
        best = max(explains, key=lambda t: (len(explains[t]) - 5 * clean[t], -int(t[0]), len(t), t))
        new = explains.pop(best)
        (kept if best[0] == "1" else repeated).append((best[1:].rstrip("$"), not best.endswith("$")))
        for docs in explains.values():
            docs -= new
    stems = {text for text, is_stem in kept if is_stem}

    def has_stem(word: str) -> bool:
        return len(word) >= FUZZY_LENGTH and any(word[:n] in stems for n in STEM_LENGTHS)

    forms = F.pandas_udf(
        lambda texts: pd.Series([[w for w in words_of(t) if has_stem(w)] for t in texts], dtype=object), "array<string>"
    )
    typical = (F.col("toxic") > 0) & ((F.col("clean") == 0) | (ratio >= least_ratio))
    behind = [r.term for r in counted(forms("text")).where(typical).orderBy("term").collect()] if stems else []
    entries = list(dict.fromkeys(kept + [(t, False) for t in common + behind]))
    return entries, [entry for entry in dict.fromkeys(repeated) if entry not in entries]


def ordinary_words(labelled: DataFrame, model: ToxicityModel, least_docs: int = 4, most_ratio: float = 4.0) -> frozenset[str]:
    """Words one edit from an entry that are words of their own, as "where" may be.

    They stand in at least ``least_docs`` documents that are not toxic, and in
    a share of the toxic ones under ``most_ratio`` times as high.
    """

    @F.pandas_udf("array<string>")
    def near(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            words = set(WORD.findall((text or "").lower()))
            model.learn_words(words)
            out.append(["", *(w for w in words if model.hits.get(w))])  # the empty word counts the documents
        return pd.Series(out, dtype=object)

    words = labelled.dropDuplicates(["text", "label"]).select("label", F.explode(near("text")).alias("word")).groupBy("word")
    counts = {r.word: (r.toxic, r.clean) for r in words.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).collect()}
    toxic_docs, clean_docs = counts.pop("", (0, 0))
    return frozenset(w for w, (t, c) in counts.items() if c >= least_docs and t * clean_docs < most_ratio * c * toxic_docs)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most: int = 8_000,
) -> ToxicityModel:
    """Learn the lexicon and the weights from at most ``most`` labelled documents.

    Only the lexicon, the ordinary words near it and a few counts per document reach the driver.  Where no
    document has a label, the model gives every text a score of 0.5.
    """
    chosen = F.broadcast(sample(labels, id_col, label_col, most))  # at most ``most`` short rows
    own = docs.select(F.col(id_col).alias("sample_id"), F.col(text_col).alias("text")).join(chosen, "sample_id")
    model = ToxicityModel(*typical_entries(own))
    model = ToxicityModel(model.entries, model.repeated, ordinary=ordinary_words(own, model))
    counted = F.pandas_udf(lambda texts: pd.Series(list(model.features(list(texts)))), "array<double>")
    rows = own.select("sample_id", "label", counted("text").alias("x")).toPandas().sort_values("sample_id")
    if rows.empty:
        return ToxicityModel([])
    weights = fit_logistic(np.stack(rows["x"].to_numpy()), rows["label"].to_numpy(), ridge=1e-4)
    return ToxicityModel(model.entries, model.repeated, weights, model.ordinary)


def score(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of each whole text, 0 to 1; null and empty texts are scored as texts without finds."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(list(texts)), dtype=float)

    return scored(text)
