"""Score texts for toxicity by their highest-scoring passages of words."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.intermediate import materialize
from .batches import keep_text_batches_small

WORD = re.compile(r"\w+")
STEMS = (8, 7, 6, 5, 4)
PRIOR = 1.0
DOUBT = 2.0
LEAST_TEXTS = 3
DRIFT = 0.3
SAMPLE_DOCS = 20_000
REMEMBERED_WORDS = 100_000
TERMS_AT_ONCE = 200_000


class ToxicityModel:
    """Word log-odds and the calibration that turns a text's best passages into a probability.

    ``terms`` holds the log-odds of whole words and of stems (marked by a final
    ``*``); a word without its own takes that of its longest known stem, and a
    word of no known stem is neutral.
    """

    def __init__(self, terms: dict[str, float]):
        self.terms = terms
        self.decay, self.scale = 1.0, 1.0
        self.slope, self.intercept = 1.0, 0.0
        self._known: dict[str, float] = {}

    def word_score(self, word: str) -> float:
        score = self.terms.get(word)
        for n in STEMS:
            if score is not None:
                break
            score = self.terms.get(word[:n] + "*") if len(word) >= n else None
        score = -DRIFT if score is None else score
        if len(self._known) < REMEMBERED_WORDS:
            self._known[word] = score
        return score

    def passages(self, text: str) -> tuple[list[tuple[float, int, int]], int]:
        """All maximal-scoring runs of words (score, first and end word), and the number of words.

        One pass over the words. A run is joined to earlier ones while that
        raises its score, so the runs don't overlap and none can be extended.
        """
        words = WORD.findall(text.lower())
        scores = list(map(self._known.get, words))
        if None in scores:
            scores = [self.word_score(w) if s is None else s for w, s in zip(words, scores, strict=True)]
        values = np.array(scores, np.float64)
        sums = np.concatenate([[0.0], np.cumsum(values)])
        found: list[list] = []  # first word, end, total before, total after
        for i in np.flatnonzero(values > 0).tolist():
            run = [i, i + 1, sums[i], sums[i + 1]]
            while True:
                at = len(found) - 1
                while at >= 0 and found[at][2] >= run[2]:
                    at -= 1
                if at < 0 or found[at][3] >= run[3]:
                    found.append(run)
                    break
                run = [found[at][0], run[1], found[at][2], run[3]]
                del found[at:]
        return [(after - before, first, end) for first, end, before, after in found], len(words)

    def significant(self, text: str) -> list[tuple[float, int, int, float]]:
        """Passages (score, first and end word, evidence) that a clean text of this length would rarely have.

        The best passage of a clean text follows an extreme-value law: one of
        score s or more turns up in n words with an expected number of
        ``scale * n * exp(-decay * s)``. Evidence is minus its logarithm.
        """
        runs, n_words = self.passages(text)
        limit = math.log(self.scale * max(n_words, 1))
        return [(s, first, end, self.decay * s - limit) for s, first, end in runs if self.decay * s > limit]

    def evidence(self, text: str) -> float:
        return sum(e for *_, e in self.significant(text))

    def probability(self, evidence: float) -> float:
        """Grows with the logarithm of the evidence, so that a text with more of it always scores higher."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * math.log1p(evidence) + self.intercept))))

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The probability that a text is toxic, and its significant passages."""
        found = self.significant(text)
        return self.probability(sum(e for *_, e in found)), [(first, end, s) for s, first, end, _ in found]

    def best(self, text: str) -> tuple[float, int]:
        """The score of the best passage, and the number of words."""
        runs, n_words = self.passages(text)
        return max([s for s, _, _ in runs], default=0.0), n_words

    def fit_chance(self, best: np.ndarray, n_words: np.ndarray) -> None:
        """Fit the extreme-value law on the best passages of clean texts."""
        if len(best) > 1:
            spread = max(float(np.std(best)), 0.25)
            self.decay = math.pi / (spread * math.sqrt(6))
            self.scale = float(1 / np.mean(n_words * np.exp(-self.decay * best)))

    def fit_odds(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the odds that a text with some evidence is toxic."""
        weights = np.zeros(2)
        design = np.column_stack([np.log1p(evidence), np.ones(len(evidence))])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
            slope = design.T @ (toxic - p) - 0.01 * weights
            bend = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
            weights = weights + np.clip(np.linalg.solve(bend, slope), -5, 5)
        self.slope, self.intercept = max(0.0, float(weights[0])), float(weights[1])


def term_scores(counts: list[tuple[str, int, int]], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Log-odds per term from the numbers of toxic and clean texts that have it.

    Each class's count gets a Dirichlet prior of ``PRIOR`` texts, shared out
    between the classes as they are in all texts. Log-odds are drawn towards 0
    by ``DOUBT`` standard errors, so chance differences count for nothing.
    Every score is lowered by a small drift, so that neutral words end a passage.
    """
    base = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    scores = {}
    for term, toxic, clean in counts:
        toxic, clean = toxic + PRIOR * base, clean + PRIOR * (1 - base)
        odds = math.log(toxic / clean) - math.log(base / (1 - base))
        sure = max(0.0, abs(odds) - DOUBT * math.sqrt(1 / toxic + 1 / clean))
        scores[term] = math.copysign(sure, odds) - DRIFT
    return scores


def terms_of(text: str) -> set[str]:
    """A text's different words, and their stems marked by a final ``*``."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n}


def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per term: the numbers of toxic and clean texts that have it, in parts of about ``TERMS_AT_ONCE`` terms."""
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}

    def counted() -> pd.DataFrame:
        terms = list(counts[True].keys() | counts[False].keys())
        columns = {name: [counts[label][t] for t in terms] for name, label in (("toxic", True), ("clean", False))}
        return pd.DataFrame({"term": terms} | columns)

    for batch in batches:
        for text, toxic in batch[["text", "toxic"]].itertuples(index=False):
            counts[toxic].update(terms_of(text))
            if len(counts[True]) + len(counts[False]) > TERMS_AT_ONCE:
                yield counted()
                counts = {True: Counter(), False: Counter()}
    if counts[True] or counts[False]:
        yield counted()


def best_passages(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """The score of each ``text``'s best passage (``best``) and its number of words (``n_words``); texts without words are left out.

    The function that scores also drops rows. Spark would run a scoring column
    twice to filter by it, in two Python workers for each task.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([shared.value.best(t) for t in batch["text"]], columns=["best", "n_words"])
            yield rows[rows["n_words"] > 0]

    return texts.select("text").mapInPandas(best, "best double, n_words long")


def calibrate(model: ToxicityModel, held: DataFrame) -> None:
    """Fit chance and odds on texts (text, toxic) that the word scores haven't seen.

    The texts are scored where they lie; the driver gets three numbers for each.
    """
    spark = held.sparkSession
    clean = best_passages(held.where("not toxic"), model).toPandas()
    model.fit_chance(clean["best"].to_numpy(), clean["n_words"].to_numpy())
    fitted = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([fitted.value.evidence(t) for t in texts], dtype=float)

    known = held.select(evidence("text").alias("evidence"), F.col("toxic").cast("double").alias("toxic")).toPandas()
    model.fit_odds(known["evidence"].to_numpy(), known["toxic"].to_numpy())


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit on documents (doc_id, text) with a label (doc_id, toxic).

    At most about ``sample_docs`` labelled documents are used. Three quarters
    give the word scores, the rest the calibration. Documents without a text or
    label are left out; one with several labels or rows counts once for each.
    Without labels of both kinds, every text gets the same probability.
    """
    keep_text_batches_small(docs.sparkSession)
    labels = labels.where("toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    share = min(1.0, sample_docs / max(labels.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    chosen = labels.where(draw < share * 1_000_000).distinct()
    fit = F.pmod(F.xxhash64("doc_id"), F.lit(4)) > 0
    texts = docs.where("text is not null").join(F.broadcast(chosen), "doc_id")
    sample = materialize(texts.select("text", "toxic", fit.alias("fit")), "labelled")
    totals = dict(sample.where("fit").groupBy("toxic").count().collect())
    n_toxic, n_clean = totals.get(True, 0), totals.get(False, 0)
    counts = (
        sample.where("fit")
        .select("text", "toxic")
        .mapInPandas(count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS)
    )
    model = ToxicityModel(term_scores(counts.collect(), n_toxic, n_clean))
    calibrate(model, sample.where("not fit").select("text", "toxic"))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds the probability that each whole ``text`` is toxic (``toxicity``), and the ``passages`` that speak for it.

    Passages are runs of words (first word, end, score) too high-scoring to
    turn up by chance in a clean text of that length. Null and empty texts have
    none and get the probability of a text without evidence. Equal texts get
    equal scores, and an empty table stays empty. All rows and
    columns are kept; columns toxicity and passages of the input are replaced.
    """
    keep_text_batches_small(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<toxicity:double,passages:array<struct<first:int,end:int,score:double>>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        rows = [model.judge(text or "") for text in texts]
        return pd.DataFrame(rows, columns=["toxicity", "passages"])

    judged = docs.drop("toxicity", "passages").withColumn("_judged", judge("text"))
    return judged.select("*", "_judged.toxicity", "_judged.passages").drop("_judged")
