"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns them
with the same columns, changed or fewer; the last returns packed pieces.
``run`` saves every stage, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm import lines, packing, quality, secrets, similar_texts
from stationlab.llm.jobs import rank_file
from stationlab.session import written
from stationlab.sources import load_table

GOOD_ENOUGH = 0.3


def with_text(changed: DataFrame, text: Column, columns: Sequence[str]) -> DataFrame:
    """Documents with a new text, and ``n_chars`` counted again; ``carried`` holds their other columns."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return changed.select(*[new.get(c, F.col(f"carried.`{c}`")).alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality.train(docs, load_table(spark, tables_dir, "labels"), cut=GOOD_ENOUGH)
    return docs.where(quality.score(F.col("text"), model) >= GOOD_ENOUGH)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that ten or more documents hold."""
    kept = lines.drop_frequent_lines(docs, min_docs=10, carry=[c for c in docs.columns if c != "text"])
    return with_text(kept, F.col("kept_text"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of similar ones; rows that share an id stay or go together."""
    copies = similar_texts.link_similar(docs, threshold=0.8).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = secrets.find_secrets(docs.select("text", others.alias("carried")), secrets.train(secrets.labelled_strings(docs)))
    return with_text(found, secrets.redact(F.col("text"), F.col("secret_spans")), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, rank_file("byte_bpe_50k.tiktoken", None))


STAGES = [
    ("quality", keep_good),
    ("shared lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a dataset folder."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
