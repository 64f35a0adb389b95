"""Score texts for quality by a short list of weighted rules over statistics of the text."""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import add, and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.intermediate import materialize

SAMPLE_DOCS = 20_000
TREES = 24
DEPTH = 3
PENALTY = 0.002
Measured = dict[str, Column]
BRANCH = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def statistics(text: Column) -> Measured:
    """What the rules can look at: lengths, and shares of kinds of characters, words and lines. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    def share(part: Column, whole: Column) -> Column:
        return part / F.greatest(whole, F.lit(1.0))

    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    lines = F.filter(F.split(text, r"\R"), lambda x: F.trim(x) != "")
    chars = F.length(text).cast("double")
    n_words, n_lines = F.size(words).cast("double"), F.size(lines).cast("double")
    letters = F.length(F.regexp_replace(text, r"\P{L}+", "")).cast("double")
    return {
        "log_words": F.log1p(n_words),
        "word_length": share(chars, n_words),
        "letters": share(letters, chars),
        "capitals": share(count(r"\p{Lu}"), letters),
        "digits": share(count(r"\p{N}"), chars),
        "marks": share(count(r"[.,;:?!'\"()-]"), chars),
        "symbols": share(count(r"[^\p{L}\p{M}\p{N}\s.,;:?!'\"()-]"), chars),
        "sentence_ends": share(count(r"[.?!](?=\s|$)"), n_words),
        "different_words": share(F.size(F.array_distinct(words)).cast("double"), n_words),
        "words_per_line": share(n_words, n_lines),
        "different_lines": share(F.size(F.array_distinct(lines)).cast("double"), n_lines),
    }


class Bound(NamedTuple):
    """One condition of a rule: a statistic is above a threshold, or at most as high."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, found: Measured) -> Column:
        value = found[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


class Rule(NamedTuple):
    """Bounds that must all hold, and what that adds to the log-odds of good quality."""

    bounds: tuple[Bound, ...]
    weight: float = 0.0

    def holds(self, found: Measured) -> Column:
        return reduce(and_, (bound.holds(found) for bound in self.bounds))

    def __str__(self) -> str:
        return f"{self.weight:+.2f} if " + " and ".join(
            f"{b.statistic} {'>' if b.above else '<='} {b.threshold:.3g}" for b in self.bounds
        )


class QualityModel(NamedTuple):
    """The log-odds of good quality before any rule, and the rules that change them."""

    base: float
    rules: tuple[Rule, ...] = ()

    def probability(self, found: Measured) -> Column:
        """One Spark expression over the statistics; no Python runs where texts are scored."""
        weights = (F.when(rule.holds(found), rule.weight).otherwise(0.0) for rule in self.rules)
        return 1 / (1 + F.exp(-reduce(add, weights, F.lit(self.base))))


def tree_paths(printed: str, names: list[str]) -> set[tuple[Bound, ...]]:
    """The way to every node of printed decision trees, as bounds on statistics.

    Of several bounds on the same side of a statistic only the last, tightest
    one is kept.
    """
    found, path = set(), []
    for indent, feature, sign, threshold in BRANCH.findall(printed):
        depth = len(indent) - 4
        path[depth:] = [Bound(names[int(feature)], sign == ">", float(threshold))]
        tightest = {(b.statistic, b.above): b for b in path}
        found.add(tuple(sorted(tightest.values())))
    return found


def train(
    docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, trees: int = TREES, penalty: float = PENALTY
) -> QualityModel:
    """Fit on documents (doc_id, text) with a label (doc_id, quality: 1 good, 0 bad).

    At most about ``sample_docs`` labelled documents are used. Shallow trees
    propose rules; a logistic regression whose penalty sets most weights to zero
    keeps those that matter together. Rows without a label are left out; one
    with several labels counts once for each. Without labels of both kinds, all
    texts get the share of good ones.
    """
    labels = labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).cast("double").alias("label"))
    share = min(1.0, sample_docs / max(labels.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000))
    chosen = F.broadcast(labels.where(draw < share * 1_000_000))  # about sample_docs rows of two numbers
    measured = statistics(F.col("text"))
    names = list(measured)
    sample = materialize(
        docs.select("doc_id", "text").join(chosen, "doc_id").select("label", *(c.alias(n) for n, c in measured.items())),
        "quality-sample",
    )
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        return QualityModel(math.log((good + 0.5) / (bad + 0.5)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=DEPTH, subsamplingRate=0.5, featureSubsetStrategy="onethird", seed=5)
    grown = forest.fit(sample.select("label", array_to_vector(F.array(*names)).alias("features")))
    rules = [Rule(bounds) for bounds in sorted(tree_paths(grown.toDebugString, names))]
    row = {n: F.col(n) for n in names}
    held = sample.select("label", array_to_vector(F.array(*(r.holds(row).cast("double") for r in rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100, tol=1e-4)
    fitted = lasso.fit(materialize(held, "quality-rules"))
    weighted = (Rule(r.bounds, float(w)) for r, w in zip(rules, fitted.coefficients, strict=True))
    return QualityModel(float(fitted.intercept), tuple(r for r in weighted if r.weight))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds the probability that each whole ``text`` is of good quality (``quality``).

    Null texts count as empty. Equal texts get equal scores; repeated rows and
    an empty table stay as they are. All rows and columns are kept; a column
    quality of the input is replaced.
    """
    # Columns of their own, so that Spark computes each statistic once and not once for every rule.
    measured = {f"_quality_{n}": c for n, c in statistics(F.col("text")).items()}
    found = {n: F.col(f"_quality_{n}") for n in statistics(F.lit(""))}
    scored = docs.drop("quality").withColumns(measured).withColumn("quality", model.probability(found))
    return scored.drop(*measured)
