"""Finding credentials in texts by patterns and by how random their characters look.

Three patterns find most of them.  Other strings are judged by two Markov
models of characters, one of random strings and one of ordinary identifiers:
each pair of neighbouring characters adds the logarithm of how much likelier it
is in the first than in the second.  All of it is DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run shorter than the least length can't hold a longer match, so the length is part of the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
ASSIGN_CHARS = 6
# Strings that the character models judge: long, with a digit, on their own.  Whole base64 strings
# come first, then the parts between + and /, as a random string may also end a path.
CANDIDATES = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+={0,2}+",
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
)
IDENTIFIER = r"[A-Za-z0-9][A-Za-z0-9+/=_-]{5,}+"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_-+/="
# Share of each model that is even over all characters.  Assigned credentials may all be of one kind,
# say lower-case hex, and other random strings must still look random.
EVEN = {True: 0.5, False: 0.1}
SELDOM = 1000  # a character seen less often says little about the next one
SPAN = "array<struct<start: int, kind_no: int, end: int, kind: string>>"
KINDS = ("assign", "access", "hex", "random")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, however often a function inside refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each number in an array, what ``step`` has made of 0 and all numbers before it."""
    start = F.struct(F.lit(0).alias("now"), F.array().cast("array<int>").alias("seen"))
    return F.aggregate(
        values,
        start,
        lambda a, x: F.struct(step(a["now"], x).alias("now"), F.concat(a["seen"], F.array(a["now"])).alias("seen")),
        lambda a: a["seen"],
    )


def spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as spans in code points; with ``least``, those whose group is so long.

    The lengths of the matches and of the pieces between them give the positions.
    """
    sizes = {
        "found": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        "between": F.split(text, pattern, -1),
        "values": F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
    }

    def located(x: Column) -> Column:
        steps = F.zip_with(F.slice(x["between"], F.lit(1), F.size(x["found"])), x["found"], lambda a, b: a + b)
        return once(F.struct(x["found"].alias("found"), x["between"].alias("between"), x["values"].alias("values"), running(steps, lambda a, b: a + b).alias("at")), listing)

    def listing(x: Column) -> Column:
        def span(size: Column, i: Column) -> Column:
            start = F.get(x["at"], i) + F.get(x["between"], i)
            return F.struct(
                start.alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), (start + size).alias("end"), F.lit(kind).alias("kind")
            )

        every = F.transform(x["found"], span)
        return F.filter(every, lambda _, i: F.get(x["values"], i) >= least) if least else every

    measured = F.struct(*[F.transform(parts, F.length).alias(name) for name, parts in sizes.items()])
    return F.when(text.rlike(pattern), once(measured, located)).otherwise(F.array().cast(SPAN))


def pattern_spans(text: Column) -> Column:
    """Spans found by the three patterns, by start and then kind."""
    every = F.concat(
        spans(text, ASSIGN, "assign", group=1, least=ASSIGN_CHARS), spans(text, ACCESS, "access"), spans(text, HEX, "hex")
    )
    return F.array_sort(every)


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples for training: ``value`` and ``is_random``.

    Values assigned to a credential are the random strings; the identifiers,
    words, numbers and paths of all documents are the ordinary ones.
    """
    text = F.col(text_col)
    rest = F.regexp_replace(text, ASSIGN, " ")
    return docs.select(
        F.explode(
            F.concat(
                F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(1)), lambda x: F.struct(x.alias("value"), F.lit(True).alias("is_random"))),
                F.transform(F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0)), lambda x: F.struct(x.alias("value"), F.lit(False).alias("is_random"))),
            )
        ).alias("s")
    ).select("s.*")


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters of ALPHABET, from ``value`` and ``is_random``.

    Only the counts of pairs leave Spark, at most one per pair of characters
    and label.  With no samples of a label its model is even over all pairs,
    which is what random strings look like.
    """
    n = len(ALPHABET)
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring(F.col("value"), i, F.lit(2))))
    counts = (
        samples.where(F.length("value") >= 2)
        .groupBy("is_random", "value")
        .count()
        .select("is_random", "count", pair.alias("pair"))
        .where(F.col("pair").rlike("^[A-Za-z0-9+/=_-]{2}$"))
        .groupBy("is_random", "pair")
        .agg(F.sum("count").alias("n"))
        .collect()
    )
    logs = {}
    for label in (True, False):
        seen = [[0.0] * n for _ in range(n)]
        for row in counts:
            if row.is_random == label:
                seen[ALPHABET.index(row.pair[0])][ALPHABET.index(row.pair[1])] += row.n
        # After a character seldom seen, the next one is as likely as anywhere.
        total = sum(map(sum, seen)) + n
        anywhere = [(sum(column) + 1) / total for column in zip(*seen)]
        logs[label] = [
            math.log((1 - EVEN[label]) * (x + SELDOM * p) / (sum(line) + SELDOM) + EVEN[label] / n)
            for line in seen
            for x, p in zip(line, anywhere)
        ]
    return [a - b for a, b in zip(logs[True], logs[False])]


def randomness(value: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio per pair of characters; over 0, the value looks random."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")

    def place(i: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1)))

    steps = F.sequence(F.lit(1), F.length(value) - 1)
    summed = F.aggregate(steps, F.lit(0.0), lambda a, i: a + F.get(table, (place(i) - 1) * len(ALPHABET) + place(i + 1) - 1))
    return summed / (F.length(value) - 1)


def find_secrets(docs: DataFrame, model: list[float], text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``secret_spans``: array of (start, kind_no, end, kind), sorted, in code points, end exclusive.

    Spans found by the patterns all stay.  A long string with a digit is added
    as kind ``random`` if its mean ratio reaches ``threshold`` and no span found
    before overlaps it.  A null or empty text has no spans.  All columns of ``docs``
    are kept; one that is already called ``secret_spans`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def with_new(x: Column) -> Column:
        """All spans by start, without candidates that overlap another span or don't look random."""

        def stays(span: Column, i: Column) -> Column:
            value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
            # Candidates don't overlap each other, so what starts inside one is a span found before.
            free = (F.get(x["reach"], i) <= span["start"]) & (F.coalesce(F.get(x["every"], i + 1)["start"], span["end"]) >= span["end"])
            return F.when(span["old"], True).when(free, randomness(value, model) >= threshold).otherwise(False)

        return F.filter(x["every"], stays)

    def marked(found: Column, old: bool) -> Column:
        return F.transform(found, lambda x: F.struct(x["start"], x["kind_no"], x["end"], x["kind"], F.lit(old).alias("old")))

    found = docs.withColumn("secret_spans", pattern_spans(text))
    for pattern in CANDIDATES:
        every = F.array_sort(F.concat(marked(F.col("secret_spans"), True), marked(spans(text, pattern, "random"), False)))
        kept = once(every, lambda e: once(F.struct(e.alias("every"), running(F.transform(e, lambda x: F.when(x["old"], x["end"]).otherwise(0)), F.greatest).alias("reach")), with_new))
        found = found.withColumn("secret_spans", F.transform(kept, lambda x: F.struct(x["start"], x["kind_no"], x["end"], x["kind"])))
    return found


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping ones, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, x: Column) -> Column:
        fresh = x["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, x["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], x["end"]).alias("at"),
            F.when(fresh, F.concat(done["out"], between, F.lit(mark))).otherwise(done["out"]).alias("out"),
        )

    rest = F.aggregate(found, start, step, lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, rest).otherwise(text)


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
