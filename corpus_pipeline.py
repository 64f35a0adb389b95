"""Turn raw documents into packed training sequences, stage by stage.

Each stage is written as a table before the next one reads it, so a lost
executor or a failed stage never repeats earlier ones. A stage's own
intermediate tables are removed when the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm import mixing, packing, personal_data, text_copies, tokens, toxicity
from fxmart.llm.queries import TOXIC, word_tokenizer
from fxmart.plans.intermediate import Intermediates, Stored, materialize
from fxmart.sources.landed import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_made: list[Intermediates] = []


def stage(function: Stage) -> Stage:
    """Remove the earlier stages' intermediate tables before this one runs, unless its ``docs`` still read them.

    A stage's result is lazy and reads its intermediate tables, so it has to be
    written before the next stage is called.
    """

    @wraps(function)
    def clean_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for tables in _made:
            tables.remove(unless_read_by=docs)
        _made[:] = [tables for tables in _made if tables.folders]
        with Intermediates(spark, keep=True) as tables:
            _made.append(tables)
            return function(spark, docs, sf_dir)

    return clean_stage


@stage
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model trained on all labels doesn't call toxic."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model).where(F.col("toxicity") < TOXIC).select(*COLUMNS)


@stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, the one with the least doc_id; ids can be null or repeated."""
    numbered = materialize(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered")
    classes = text_copies.near_copy_classes(numbered.select(F.col("row_id").alias("doc_id"), "text"))
    of_row = numbered.select("row_id", "doc_id").join(classes.select(F.col("doc_id").alias("row_id"), "class_id"), "row_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    kept = of_row.groupBy("class_id").agg(F.min_by("row_id", order).alias("row_id"))
    return numbered.join(kept, "row_id", "left_semi").select(*COLUMNS)


@stage
def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = personal_data.mask_personal_data(docs, personal_data.learn(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


@stage
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources' words in their target shares; documents can be repeated or taken in part."""
    numbered = materialize(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered")
    mixed = mixing.mixed_documents(numbered, mixing.mix_sources(numbered))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


@stage
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 4096 tokens; one row per piece, with its place and token ids.

    ``packing.sequences`` joins the rows to the sequences themselves.
    """
    pieces = tokens.token_pieces(docs, word_tokenizer())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; only the last result stays on disk."""
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, apply in STAGES:
        with Intermediates(spark, keep=True) as tables:
            result = apply(spark, docs, sf_dir)
        stored = Stored(result, name.replace(" ", "-"))
        tables.remove()
        if before:
            before.discard()
        docs, before = stored.rows, stored
    return docs
