"""Compare how the sources of a language use its words, by sums over all of its common terms."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.intermediate import materialize
from .batches import keep_text_batches_small

# Terms are runs of letters and of characters beyond ASCII; only A-Z are put in lower case.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
LEAST_DOCS = 10
TOP_TERMS = 10
TERMS_AT_ONCE = 300_000
BLOCK_ENTRIES = 200_000
TILE_SOURCES = 256
PAIR_SCHEMA = "lang string, source string, item string, value long"


def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per lang, source and term: occurrences and documents, in parts; a null term stands for each group itself."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> pd.DataFrame:
        parts = [pd.DataFrame([(*group, None, 0, 0) for group in groups], columns=["lang", "source", "term", "n", "docs"])]
        for (lang, source), (n, docs) in groups.items():
            if n:
                found = pd.DataFrame({"term": list(n), "n": list(n.values()), "docs": [docs[t] for t in n]})
                parts.append(found.assign(lang=lang, source=source))
        return pd.concat(parts)

    held = 0
    for batch in batches:
        for lang, source, text in batch.itertuples(index=False):
            n, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            before = len(n)
            terms = text.translate(TERM_BYTES).split()
            n.update(terms)
            docs.update(set(terms))
            held += len(n) - before
            if held > TERMS_AT_ONCE:
                yield counted()
                groups, held = {}, 0
    if groups:
        yield counted()


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def compare_sources(entries: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """The differences of the tile's sources from all others, summed over the terms of one block.

    ``entries`` holds the shares ``p`` of terms that a source uses, ``sources``
    the share ``unused`` that each source gives to any other term. A source's
    terms are looked up in an index by term, and what they add to each peer is
    put straight into one array with a place for every peer. All unused terms
    together are settled by counting.
    """
    names, unused = sources["source"].to_numpy(), sources["unused"].to_numpy(np.int64)
    entries = entries.sort_values("term_id", kind="stable")
    owner = pd.Index(sources["source_id"]).get_indexer(entries["source_id"])
    term, terms = pd.factorize(entries["term_id"])
    share = entries["p"].to_numpy(np.int64)
    first = np.searchsorted(term, np.arange(len(terms) + 1))
    used = np.bincount(owner, minlength=len(names))
    # Equal shares of a source act alike against a term that the other side doesn't use.
    alike = entries.assign(owner=owner).groupby(["owner", "p"]).size().reset_index(name="times")
    alike_owner, alike_share, times = (alike[c].to_numpy(np.int64) for c in ("owner", "p", "times"))
    found = [pd.DataFrame({"source": names[:0], "item": names[:0], "value": unused[:0]})]
    for me in np.flatnonzero(sources["here"].to_numpy(bool)):
        mine = np.flatnonzero(owner == me)
        start, length = first[term[mine]], np.diff(first)[term[mine]]
        at = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
        peer, own, theirs = owner[at], np.repeat(share[mine], length), share[at]
        both_unused = difference(unused[me], unused)
        total = (len(terms) - used[me] - used) * both_unused
        np.add.at(total, alike_owner, times * difference(unused[me], alike_share))
        for p, n in zip(alike_share[alike_owner == me], times[alike_owner == me], strict=True):
            total += n * difference(p, unused)
        shared = difference(own, theirs) - difference(own, unused[peer]) - difference(unused[me], theirs)
        np.add.at(total, peer, shared + both_unused[peer])
        found.append(pd.DataFrame({"source": names[me], "item": names, "value": total})[names != names[me]])
    return pd.concat(found).assign(lang=sources["lang"].iloc[0])[["lang", "source", "item", "value"]]


def ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank")
    )


def share_of(n: str, total: str, terms: str):
    """The smoothed share of a count in billionths, in exact arithmetic."""
    return F.expr(f"1 + (1000000000BD * ({n} + 2)) div (cast({total} as decimal(20, 0)) + 2 * {terms})")


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others, and by which terms, for documents (lang, source, text).

    A language's terms are those in ``least_docs`` of its documents or more.
    Shares p and q of a term differ by (p - q)^2 / (p + q), rounded down. Rows
    with ``part`` 'pair' give the sum over all terms for every other source of
    the language (``item``), most different first; rows with 'term' the
    ``top_terms`` terms that the source uses more than its language does. Equal
    values are ranked by item. Null texts, languages and sources count as empty
    ones. Repeated rows are documents of their own. A language without terms
    still gives its pairs, with value 0; an empty table gives an empty result.
    """
    keep_text_batches_small(docs.sparkSession)
    plain = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = materialize(
        plain.withColumn("text", F.col("text").cast("binary"))
        .mapInPandas(count_terms, "lang string, source string, term binary, n long, docs long")
        .groupBy("lang", "source", F.col("term").cast("string").alias("term"))
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
        "term-counts",
    )
    common = materialize(
        counted.where("term is not null")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= least_docs)
        .withColumn("term_id", F.monotonically_increasing_id()),
        "common-terms",
    )
    kept = materialize(counted.join(common.drop("docs"), ["lang", "term"]).drop("docs"), "kept-terms")
    langs = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sources = (
        counted.where("term is null")
        .select("lang", "source")
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
    )
    sources = materialize(sources.withColumn("source_id", F.monotonically_increasing_id()), "sources")
    entries = materialize(
        kept.join(sources, ["lang", "source"]).select(
            "lang",
            "source",
            "source_id",
            "term",
            "term_id",
            share_of("n", "total", "terms").alias("p"),
            share_of("lang_n", "lang_total", "terms").alias("q"),
        ),
        "term-shares",
    )
    # Terms are dealt into blocks, and the sources of a language into tiles, so no task holds all of either.
    blocks = max(1, math.ceil(entries.count() / BLOCK_ENTRIES))
    tiles = sources.groupBy("lang").agg(F.ceil(F.count("*") / TILE_SOURCES).cast("int").alias("tiles"))
    every_tile = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    dealt = entries.join(tiles, "lang").select(
        "lang", "source_id", "term_id", "p", F.pmod(F.xxhash64("term_id"), F.lit(blocks)).cast("int").alias("block"), every_tile
    )
    unused = F.when(F.col("terms") > 0, share_of("0", "total", "terms")).otherwise(1)
    in_tiles = sources.join(tiles, "lang").select(
        "lang", "source", "source_id", unused.alias("unused"), F.pmod(F.xxhash64("source"), "tiles").cast("int").alias("of"), every_tile
    )
    peers = in_tiles.select(
        "lang", "source", "source_id", "unused", (F.col("of") == F.col("tile")).alias("here"), "tile",
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    key = ("lang", "block", "tile")
    in_blocks = dealt.groupBy(*key).cogroup(peers.groupBy(*key)).applyInPandas(compare_sources, PAIR_SCHEMA)
    pairs = in_blocks.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    value = F.expr("(p - q) * (p - q) div (p + q)")
    telling = ranked(entries.where("p > q").select("lang", "source", F.col("term").alias("item"), value.alias("value")), "term")
    return ranked(pairs, "pair").union(telling.where(F.col("rank") <= top_terms))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
common AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
langs AS (SELECT lang, count(*) AS v, sum(n) AS total FROM common GROUP BY lang),
sources AS (SELECT DISTINCT lang, source FROM docs),
used AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN common USING (lang, term) GROUP BY ALL),
totals AS (SELECT lang, source, sum(n) AS total FROM used GROUP BY ALL),
shares AS (
    SELECT s.lang, s.source, c.term, coalesce(u.n, 0) AS n,
           1 + 1000000000::HUGEINT * (coalesce(u.n, 0) + 2) // (coalesce(t.total, 0) + 2 * l.v) AS p,
           1 + 1000000000::HUGEINT * (c.n + 2) // (l.total + 2 * l.v) AS q
    FROM sources s JOIN common c USING (lang) JOIN langs l USING (lang)
    LEFT JOIN totals t ON t.lang = s.lang AND t.source = s.source
    LEFT JOIN used u ON u.lang = s.lang AND u.source = s.source AND u.term = c.term
),
sums AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
),
placed AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM placed WHERE part = 'pair' OR rank <= 10"""
