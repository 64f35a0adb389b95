"""Repetitions against a plain search of every period, on words that the tests draw."""

from __future__ import annotations

import random

import numpy as np

from fxmart.llm import repetitions


def runs_by_brute_force(words: list[int], least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def drawn(draw: random.Random) -> list[int]:
    words = draw.choices(range(draw.choice([1, 2, 3, 9])), k=draw.randrange(90))
    unit = words[: draw.randint(1, 20)]
    return words[: draw.randrange(90)] + unit * draw.randrange(9) + words[: draw.randrange(90)]


def test_runs_equal_brute_force(monkeypatch):
    draw = random.Random(3)
    for turn in range(400):
        monkeypatch.setattr(repetitions, "POINTS_AT_ONCE", draw.choice([5, 1_000_000]))
        texts, least = [drawn(draw) for _ in range(draw.randint(1, 4))], draw.choice([4, 12])
        found = repetitions.find_runs([np.array(t, np.int64) for t in texts], least)
        assert [list(map(tuple, f.tolist())) for f in found] == [runs_by_brute_force(t, least) for t in texts], turn


def test_common_words_equal_counting():
    draw = random.Random(4)
    for _ in range(50):
        words = np.array([*drawn(draw), *drawn(draw), 99], np.int64)
        a, b = np.array([(i, j) for i in range(len(words)) for j in range(0, len(words), 7) if i != j]).reshape(-1, 2).T
        right = repetitions.agreeing(words, np.minimum(a, b), np.maximum(a, b), len(words))
        assert (repetitions.CommonWords(words).count(a, b) == right).all()


def test_texts_keep_one_period(spark):
    texts = [
        "see " + "la lo li " * 5 + "end",
        "x\t" * 50_000,
        "no repeats in this text at all",
        None,
        "",
        "  é " * 12,
        "\u0000 \U0001f600 " * 20,
    ]
    rows = [(i, t, "old", 1) for i, t in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, _extra int")
    found = repetitions.find_repetitions(docs).orderBy("doc_id").collect()
    assert found[0].__fields__ == ["doc_id", "text", "_extra", "runs", "collapsed"]
    assert [r["collapsed"] for r in found] == [
        "see la lo li end", "x", texts[2], "", "", "  é", "\u0000 \U0001f600", "see la lo li end",
    ]
    assert [tuple(r) for r in found[0]["runs"]] == [(1, 15, 3)] and [tuple(r) for r in found[1]["runs"]] == [(0, 50_000, 1)]
    assert repetitions.find_repetitions(docs.where("false")).count() == 0


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a " * 12 + "b c " * 9), (2, "a b")], "doc_id long, text string")
    long, none = repetitions.repetition_digests(repetitions.find_repetitions(docs)).orderBy("doc_id").collect()
    assert tuple(long)[1:6] == (2, 12, 18, 2, 9000)
    assert tuple(none)[1:6] == (0, None, None, None, None) and none["runs_sha256"] and none["collapsed_sha256"]
