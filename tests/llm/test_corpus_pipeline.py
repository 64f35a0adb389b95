"""Stages of the corpus pipeline on small rows that the tests make up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fxmart.llm import packing, tokens
from fxmart.plans import intermediate

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_near_copies_with_null_and_repeated_ids(spark):
    same, other = "one text that stands here twice", "quite another text without any id"
    rows = [(7, same), (7, same), (None, other), (None, None), (3, "a third text that shares its id"), (3, "but not these words")]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(rows[1:], key=str)


def test_packing_gives_the_sequences(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    docs = spark.createDataFrame([(1, "some words", "en", "a", 10), (1, "others", "en", "a", 6)], SCHEMA)
    packed = corpus_pipeline.pack(spark, docs, "")
    encoder = tokens.TextEncoder(corpus_pipeline.word_tokenizer())
    found = b"".join(bytes(r["ids"]) for r in packing.sequences(packed).collect())
    assert len(found) == sum(len(encoder.encode(t)) + 4 for t in ("some words", "others"))


def folders(spark) -> set[str]:
    """The intermediate and result folders there are now."""
    path = f"{intermediate.shared_folder(spark)}/fxmart"
    return set(os.listdir(path)) if os.path.isdir(path) else set()


def test_only_the_last_result_stays(spark, sf001, monkeypatch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    seen = []

    def watched(name, apply):
        def watch(*args):
            seen.append((name, len(folders(spark) - before)))
            return apply(*args)

        return name, watch

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    before = folders(spark)
    packed = corpus_pipeline.run(spark, sf001)
    assert seen == [(name, int(i > 0)) for i, (name, _) in enumerate(corpus_pipeline.STAGES)]
    assert len(folders(spark) - before) == 1
    assert packed.agg(F.min("length")).first()[0] > 0


def test_a_stage_removes_the_tables_of_the_one_before(spark):
    docs = spark.createDataFrame([(i, f"text number {i}", "en", "a", 0) for i in range(9)], SCHEMA)
    before = folders(spark)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    unwritten = corpus_pipeline.hide_personal_data(spark, kept, "")
    assert unwritten.count() == 9  # still reads the tables of both stages
    corpus_pipeline.hide_personal_data(spark, docs, "")
    assert not folders(spark) - before
