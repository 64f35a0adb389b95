"""Quality scores from rules, on texts that the tests make up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fxmart.llm import quality

SCHEMA = "doc_id long, text string, quality string, log_words int"


def text_of(seed: int) -> str:
    """Sentences of invented words; every third text is a list of signs instead."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("aeioubdklmnrst", k=draw.randint(2, 9))) for _ in range(60)]
    return " ".join(w + "##" for w in words) if seed % 3 == 0 else ". ".join(" ".join(words[i : i + 9]) for i in range(0, 60, 9))


def test_rules_are_learned_from_labels(spark):
    odd = [None, "", " \n ", "x", "é" * 100_000, text_of(1) + "\u0000\U0001f600"]
    texts = [text_of(i) for i in range(300)] + odd
    docs = spark.createDataFrame([(i, t, "input", 1) for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None)], "doc_id long, quality int")
    model = quality.train(docs, labels, trees=6)
    scored = quality.score(docs.union(docs.where("doc_id = 7")), model)
    assert scored.columns == ["doc_id", "text", "log_words", "quality"]
    rows = scored.toPandas()
    assert len(rows) == 307 and rows["quality"].between(0, 1).all() and (rows["log_words"] == 1).all()
    found = rows.drop_duplicates().set_index("doc_id")["quality"]
    assert all((found[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert found[300] == found[301] and len(rows.drop_duplicates()) == 306
    assert 0 < len(model.rules) < 40 and " if " in str(model.rules[0])
    assert quality.score(docs.where("false"), model).count() == 0


def test_labels_of_one_kind_give_one_score(spark):
    docs = spark.createDataFrame([(i, text_of(i)) for i in range(9)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int")
    for known, share in ((labels, 0.95), (labels.where("false"), 0.5)):
        rows = quality.score(docs, quality.train(docs, known)).select(F.round("quality", 3)).distinct().collect()
        assert [r[0] for r in rows] == [share]


def test_tree_paths():
    printed = """RandomForestClassificationModel: numTrees=1
  Tree 0 (weight 1.0):
    If (feature 0 <= 3.5)
     If (feature 0 <= 1.5)
      Predict: 0.0
     Else (feature 0 > 1.5)
      Predict: 1.0
    Else (feature 0 > 3.5)
     Predict: 1.0
"""
    low, lower, above, high = (quality.Bound("a", up, t) for up, t in ((False, 3.5), (False, 1.5), (True, 1.5), (True, 3.5)))
    assert quality.tree_paths(printed, ["a"]) == {(low,), (lower,), (low, above), (high,)}
