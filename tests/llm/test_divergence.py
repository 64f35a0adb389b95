"""Source divergence against its reference SQL and on texts that the tests make up."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

from fxmart.llm import divergence

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def same_as_sql(found, documents: pd.DataFrame) -> pd.DataFrame:
    assert found.columns == COLUMNS
    con = duckdb.connect()
    con.register("documents", documents)
    right = con.sql(divergence.SOURCE_DIVERGENCE_SQL).df().sort_values(COLUMNS).reset_index(drop=True)
    rows = found.toPandas().sort_values(COLUMNS).reset_index(drop=True)
    pd.testing.assert_frame_equal(rows, right, check_dtype=False)
    return rows


def test_documents_equal_sql(spark, sf001):
    path = os.path.join(sf001, "documents.parquet")
    documents = pd.read_parquet(path)
    assert len(same_as_sql(divergence.source_divergence(spark.read.parquet(path)), documents)) > 1000


def test_odd_rows_and_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_ENTRIES", 7)
    monkeypatch.setattr(divergence, "TILE_SOURCES", 2)
    monkeypatch.setattr(divergence, "TERMS_AT_ONCE", 5)
    texts = ["one two Two É é", "three\u0000ONE one2two", None, "", "two été " * 500]
    sources = ["a", "b", None, "", "c", "d"]
    rows = [(i, texts[i % 5], sources[i % 6], ["en", None, "de"][i % 7 % 3], "x", 1) for i in range(200)]
    rows += [(i, "rare words here", "only", "fr", "x", 1) for i in range(3)] + [(9, None, "other", "fr", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, term string, n int").repartition(5)
    found = same_as_sql(divergence.source_divergence(docs), docs.toPandas())
    # French has no common term, but two sources.
    assert found.loc[found["lang"] == "fr", ["source", "item", "value"]].values.tolist() == [["only", "other", 0], ["other", "only", 0]]
    assert divergence.source_divergence(docs.where("false")).count() == 0
