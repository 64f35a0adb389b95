"""Find secrets by pattern and by comparing character Markov models of random and ordinary strings."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.intermediate import materialize

# What each kind of secret looks like, and the least length of what must be in it.
ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
RANDOM = r"[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"[A-Za-z_]{8,}"
SYMBOLS = 128
SAMPLE_DOCS = 20_000
LEAST_RATIO = 8.0


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches: start and end in code points, the match and one of its groups.

    The text between matches gives their places: each starts where the texts
    and matches before it end.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        found.alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    none = F.expr("cast(array() as array<struct<start:int,end:int,match:string,value:string>>)")

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        row = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(row)).alias("spans"))

    placed = F.aggregate(
        F.filter(parts, lambda p: p["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        place,
        lambda state: state["spans"],
    )
    return F.when(F.size(found) > 0, placed).otherwise(none)


def spans_of(kind: str, rank: int, found: Column) -> Column:
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(rank).alias("rank"),
            m["end"].alias("end"),
            F.lit(kind).alias("kind"),
            m["value"].alias("value"),
        ),
    )


def pattern_secrets(text: Column) -> Column:
    """Spans (start, rank, end, kind, value) of assigned secrets, access keys and long hex runs, in text order.

    An assigned value under six characters isn't a secret, and what its match
    covers isn't searched again. Access keys and hex runs are whole runs.
    """
    assigned = F.filter(matches(text, ASSIGN, 1), lambda m: F.length(m["value"]) >= 6)
    return F.array_sort(
        F.concat(
            spans_of("assign", 0, assigned),
            spans_of("access", 1, matches(text, ACCESS)),
            spans_of("hex", 2, matches(text, HEX)),
        )
    )


def pairs_of(value: Column) -> Column:
    """Codes of a string's adjacent characters; characters beyond ASCII share one code.

    The string is cut into characters once, so the work grows with its length alone.
    """
    codes = F.transform(F.split(value, ""), lambda c: F.least(F.ascii(c), F.lit(SYMBOLS - 1)))
    pairs = F.greatest(F.size(codes) - 1, F.lit(0))
    return F.zip_with(F.slice(codes, 1, pairs), F.slice(codes, 2, pairs), lambda a, b: a * SYMBOLS + b)


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of every character pair, from labelled strings (value, is_secret).

    Both models give each next character its share of what followed the
    character before it, with half a count added to every possible pair.
    """
    pairs = samples.where(F.length("value") > 1).select("is_secret", F.explode(pairs_of(F.col("value"))).alias("pair"))
    counts = {True: [0.5] * SYMBOLS**2, False: [0.5] * SYMBOLS**2}
    for row in pairs.groupBy("is_secret", "pair").count().collect():
        counts[row["is_secret"]][row["pair"]] += row["count"]
    if sum(counts[True]) == SYMBOLS**2 / 2:
        return [0.0] * SYMBOLS**2
    shares = {}
    for label, table in counts.items():
        totals = [sum(table[a * SYMBOLS : (a + 1) * SYMBOLS]) for a in range(SYMBOLS)]
        shares[label] = [math.log(n / totals[i // SYMBOLS]) for i, n in enumerate(table)]
    return [a - b for a, b in zip(shares[True], shares[False], strict=True)]


def log_ratio(value: Column, weights: Column) -> Column:
    """How much likelier a string is under the model of random strings, in nats."""
    return F.aggregate(pairs_of(value), F.lit(0.0), lambda total, pair: total + F.get(weights, pair))


def labelled_strings(docs: DataFrame, found: DataFrame, n_docs: int, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Strings to train on: what the patterns found, and the long plain words of about ``sample_docs`` documents."""
    share = min(1.0, sample_docs / max(n_docs, 1))
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    words = chosen.select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("value"))
    secrets = found.select(F.explode("secrets.value").alias("value"))
    return secrets.withColumn("is_secret", F.lit(True)).union(words.withColumn("is_secret", F.lit(False)))


def find_secrets(docs: DataFrame, least_ratio: float = LEAST_RATIO, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """One row per document (doc_id, text) with its ``secrets``: start, end, kind and value of each span.

    Three patterns give the kinds assign, access and hex. A further string of
    20 or more characters is a ``random`` secret if a Markov model of the
    secrets found by pattern explains it better than one of ordinary words, by
    ``least_ratio`` nats or more, and no other span overlaps it. Places count
    code points, the end exclusive. Null and empty texts have no secrets;
    repeated rows are kept; other columns are dropped. Where no pattern matches
    anywhere, there is nothing to learn from and no string counts as random.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = materialize(
        docs.select("doc_id", pattern_secrets(text).alias("secrets"), matches(text, RANDOM).alias("strings")), "secrets"
    )
    weights = train(labelled_strings(docs, found, found.count(), sample_docs))
    table = F.lit(np.array(weights))

    def is_random(m: Column) -> Column:
        free = ~F.exists("secrets", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
        return free & (log_ratio(m["value"], table) >= least_ratio)

    random = spans_of("random", 3, F.filter("strings", is_random))
    return found.select("doc_id", F.array_sort(F.concat("secrets", random)).alias("secrets"))


def span_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind))
