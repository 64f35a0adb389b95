"""Runnable queries over the text and embedding tables: each takes a SparkSession and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.landed import read_table
from . import (
    divergence,
    language,
    mixing,
    neighbours,
    packing,
    personal_data,
    quality,
    secrets,
    text_copies,
    tokens,
    toxicity,
    vector_copies,
)

TOXIC = 0.3
GOOD = 0.3


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; one row per piece of a document."""
    pieces = tokens.token_pieces(read_table(spark, root, "documents"), word_tokenizer())
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(digests)


def word_tokenizer() -> str:
    """The word-end BPE among the tokenizer files that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents' sources to weights 3, 1, 2 in turn; one row per document with the words taken."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", "source", F.monotonically_increasing_id().alias("row_id")
    )
    return mixing.mix_sources(docs).documents.drop("row_id")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find secrets in all documents; counts per kind, a digest of the pattern spans and all spans."""
    found = secrets.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *(secrets.count_of(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secrets.span_text(base), 256).alias("base_sha256"),
        secrets.span_text(F.col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50, among all others."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 50 = 0"), vectors)


def near_copies_of_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Link all vectors with a cosine of 0.95 or more and keep the first of each group."""
    return vector_copies.near_copies(read_table(spark, root, "embeddings"))


def near_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-copies of every document, and the one of each class to keep."""
    return text_copies.near_copy_classes(read_table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw the held-out quarter's labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, read_table(spark, root, "labels").where(~held_out))
    score = F.col("toxicity")
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= TOXIC).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality with a model that never saw the held-out fifth's labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train(docs, read_table(spark, root, "labels").where(~held_out))
    score = F.col("quality")
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= GOOD).cast("int").alias("predicted")
    )


def divergence_of_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ from each other in their words, and by which terms."""
    return divergence.source_divergence(read_table(spark, root, "documents"))


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data in all documents; pattern counts per kind, a digest of the pattern spans and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn(docs))
    base = F.filter("personal_data", lambda s: s["by_pattern"])
    return found.select(
        "doc_id",
        *(personal_data.count_of(kind).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(personal_data.span_text(base), 256).alias("base_sha256"),
        personal_data.span_text(F.col("personal_data")).alias("spans"),
    )


def languages_of_texts(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page (page_id) and every document (doc_id), whose source stands for a host."""
    docs = read_table(spark, root, "documents")
    pages = language.page_evidence(read_table(spark, root, "pages")).withColumn("doc_id", F.lit(None).cast("long"))
    texts = docs.select("doc_id", "text", F.concat(F.lit("source "), F.col("source")).alias("host"))
    return language.identify(pages.unionByName(texts, allowMissingColumns=True), language.train(docs))
