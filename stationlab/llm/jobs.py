"""The operators of this package applied to the tables of a dataset folder.

Each job is a function of (spark, tables_dir) that returns a short row per
document or vector, with digests where the full result would be long texts.
Tokenizer files are read from the folder ``tokenizer_dir``, by default the one
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm import (
    alignment,
    byte_bpe,
    lines,
    nearest,
    packing,
    pieces,
    quality,
    repeats,
    secrets,
    similar_texts,
    similar_vectors,
    toxicity,
    whitening,
)
from stationlab.llm.labels import fold
from stationlab.sources import load_table


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def rank_file(name: str, tokenizer_dir: str | None) -> bytes:
    return byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def piece_model(tokenizer_dir: str | None) -> bytes:
    return pieces.read_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def scored(docs: DataFrame, score: Column, held_out: Column, cut: float) -> DataFrame:
    """A score per document, whether its label was held out of training, and the class the score gives."""
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= cut).cast("int")
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of training."""
    docs, labels = (load_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 5) == 0
    model = quality.train(docs, labels.where(~held_out), cut=0.3)
    return scored(docs, quality.score(F.col("text"), model), held_out, 0.3)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = load_table(spark, tables_dir, "embeddings")
    return nearest.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per pattern, a digest of their places, and all places."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs)))
    spans = F.col("secret_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter(spans, lambda x: x["kind"] != "random")
    return found.select("doc_id", "secret_spans").select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        digest(secrets.listed(by_pattern)).alias("base_sha256"),
        secrets.listed(spans).alias("spans"),
    )


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    ranks = rank_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encode, decode = byte_bpe.encoder(ranks), byte_bpe.decoder(ranks)
    ids = encode(F.col("text"))
    coded = load_table(spark, tables_dir, "documents").select("doc_id", ids.alias("ids"), decode(ids).alias("decoded"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return similar_vectors.link_similar(load_table(spark, tables_dir, "embeddings"), threshold=0.9)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, a row per piece."""
    docs = load_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, rank_file("byte_bpe_50k.tiktoken", tokenizer_dir)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from each document because 100 bytes around them occur earlier, and a digest of the rest."""
    return repeats.drop_repeats(load_table(spark, tables_dir, "documents"), size=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of training."""
    docs, labels = (load_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.train(docs, labels.where(~held_out))
    return scored(docs, toxicity.score(F.col("text"), model), held_out, 0.7)


def without_frequent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from each document because ten or more documents hold them, and a digest of the rest."""
    docs = load_table(spark, tables_dir, "documents")
    return lines.drop_frequent_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", digest(F.col("kept_text")).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and classes of documents that share four fifths of their five-word shingles."""
    return similar_texts.link_similar(load_table(spark, tables_dir, "documents"), threshold=0.8)


def piece_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count and digest of each document's SentencePiece ids, of the text decoded from them, and of the bytes each stands for."""
    encode = pieces.encoder(piece_model(tokenizer_dir), and_back=True)
    coded = load_table(spark, tables_dir, "documents").select("doc_id", encode(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        digest(F.col("coded.decoded")).alias("decoded_sha256"),
        F.sha2("coded.places", 256).alias("places_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight leading principal components, scaled to a variance of one."""
    return whitening.whiten(load_table(spark, tables_dir, "embeddings"), components=8)


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover each other in every document: counts, links and a digest of the groups."""
    ranks, model = rank_file("byte_bpe_50k.tiktoken", tokenizer_dir), piece_model(tokenizer_dir)
    docs = load_table(spark, tables_dir, "documents")
    return alignment.align(docs, ranks, model, digest=True).withColumnRenamed("groups", "groups_sha256")
