"""Tell the language of texts and web pages by weighing all evidence: words, mark-up, address and host."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.intermediate import materialize

BUCKETS = 1 << 16
SAMPLE_DOCS = 20_000
# Letter triples overlap and follow each other, so a long text counts as this many independent ones at most.
MOST_TRIPLES = 100
PRIOR_ROWS = 5.0
HIDDEN = r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"


def triples(text: str) -> np.ndarray:
    """The bucket of every three bytes in a row of the lower-cased text."""
    signs = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    joined = signs[:-2] << np.uint32(16) | signs[1:-1] << np.uint32(8) | signs[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(16)


class TextModel:
    """Log-probabilities of letter triples in each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + 0.1
        self.weights = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T.astype(np.float32)

    def likelihoods(self, text: str) -> list[float]:
        """The log-likelihood of a text in each language; 0 for each where there is no text."""
        found = triples(text)
        if not text:
            return [0.0] * len(self.languages)
        total = self.weights[found].sum(axis=0, dtype=np.float64)
        return (total / len(found) * min(len(found) / 3, MOST_TRIPLES)).tolist()


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> TextModel:
    """Fit the text model on about ``sample_docs`` of the documents (text, lang) with a known language."""
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    share = min(1.0, sample_docs / max(labelled.count(), 1))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in batch.itertuples(index=False):
                known = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                known += np.bincount(triples(text), minlength=BUCKETS)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})

    rows = sample.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").sum("n").collect()
    languages = sorted({r[0] for r in rows})
    counts = np.zeros((len(languages), BUCKETS))
    for lang, bucket, n in rows:
        counts[languages.index(lang), bucket] = n
    return TextModel(languages, counts)


def page_evidence(pages: DataFrame) -> DataFrame:
    """page_id, the page's visible text, its declared language, and the suffix and host of its address."""
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1)), F.lit(""))
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-zA-Z]+)", 1)
    return pages.select(
        "page_id",
        F.regexp_replace("html", HIDDEN, " ").alias("text"),
        F.nullif(F.lower(declared), F.lit("")).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"),
        host.alias("host"),
    )


def _share(total: Column, own: Column, n: Column, prior: Column) -> Column:
    """A group's share of a language without the row itself, drawn towards the prior."""
    return (F.greatest(total - own, F.lit(0.0)) + PRIOR_ROWS * prior) / (n - 1 + PRIOR_ROWS)


def identify(rows: DataFrame, model: TextModel) -> DataFrame:
    """Adds ``language`` and ``confidence`` to rows of text, declared, suffix and host; drops those four.

    Each language's probability combines the text's likelihood, how often pages
    that declare the same language are in it, and how common it is on the same
    host. A host's shares are smoothed by those of its address suffix, and these
    by those of all rows. The groups' shares come from the texts alone, leave
    the row itself out, and are counted over all rows. Missing evidence (null)
    is neutral; without any, the commonest language is named. All other columns
    are kept.
    """
    languages, n = model.languages, len(model.languages)
    if not languages:
        unknown = F.lit(None).cast("string")
        named = rows.withColumn("language", unknown).withColumn("confidence", F.lit(0.0))
        return named.drop("text", "declared", "suffix", "host")
    shared = rows.sparkSession.sparkContext.broadcast(model)
    likelihood = F.pandas_udf(lambda texts: pd.Series([shared.value.likelihoods(t or "") for t in texts]), "array<double>")
    kept = [c for c in rows.columns if c not in ("text", "declared", "suffix", "host")]
    seen = rows.select(F.struct(*kept).alias("row"), "declared", "suffix", "host", likelihood("text").alias("fit"))
    weights = F.transform("fit", lambda x: F.exp(x - F.array_max("fit")))
    total = F.aggregate("weights", F.lit(0.0), lambda a, b: a + b)
    texts = seen.withColumn("weights", weights).withColumn("own", F.transform("weights", lambda x: x / total))
    texts = materialize(texts.drop("weights"), "language")
    sums = [F.coalesce(F.sum(F.get("own", F.lit(i))), F.lit(0.0)) for i in range(n)]
    all_rows = texts.agg(F.count("*"), *sums).first()
    everywhere = [(x + 1) / (all_rows[0] + n) for x in all_rows[1:]]
    found = texts
    for key in ("declared", "suffix", "host"):
        groups = texts.where(F.col(key).isNotNull()).groupBy(key)
        found = found.join(groups.agg(F.count("*").alias(f"{key}_n"), F.array(*sums).alias(f"{key}_sums")), key, "left")

    def share(key: str, i: int, prior: Column) -> Column:
        counted = _share(F.get(f"{key}_sums", F.lit(i)), F.get("own", F.lit(i)), F.col(f"{key}_n"), prior)
        return F.coalesce(counted, prior)

    scores = []
    for i, common in enumerate(everywhere):
        host = share("host", i, share("suffix", i, F.lit(common)))
        score = F.get("fit", F.lit(i)) + F.log(host) + F.log(share("declared", i, F.lit(common))) - math.log(common)
        scores.append(F.struct(score.alias("score"), F.lit(languages[i]).alias("language")))
    judged = found.select("row", F.array(*scores).alias("scores")).withColumn("best", F.array_max("scores"))
    mass = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s["score"] - F.col("best.score")))
    return judged.select("row.*", F.col("best.language").alias("language"), (1 / mass).alias("confidence"))
