"""Mix sources to target sizes by drawing fixed-length blocks of their words."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.intermediate import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
BUCKET_ROWS = 50_000


def share_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; a source stops at ``most`` times its size and the others share the excess."""
    targets = [0.0] * len(sizes)
    sharing = {i for i, size in enumerate(sizes) if size > 0}
    left = min(total, most * sum(sizes))
    while sharing:
        per_weight = left / sum(weights[i] for i in sharing)
        over = {i for i in sharing if per_weight * weights[i] >= most * sizes[i]}
        for i in over or sharing:
            targets[i] = most * sizes[i] if over else per_weight * weights[i]
            left -= targets[i]
        sharing = sharing - over if over else set()
    return targets


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit scrambling of numbers, different for each key."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def permuted(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """Where a keyed pseudorandom permutation of 0..count-1 sends each index.

    A four-round Feistel network permutes the next even power of two; indices
    that land beyond ``count`` are sent on until they fall inside.
    """
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    moving = np.arange(len(out))
    while len(moving):
        left, right = out[moving] >> half, out[moving] & mask
        for turn in range(4):
            left, right = right, left ^ (_mixed(right, key * 4 + turn) & mask)
        out[moving] = (left << half) | right
        moving = moving[out[moving] >= count]
    return out.astype(np.int64)


def word_streams(docs: DataFrame) -> DataFrame:
    """Each document's place in its source's stream of words: row_id, doc_id, source, size, first.

    The running sums are taken within small buckets of a source and then over
    the buckets, so no task has to hold a whole source. The order in a stream
    is pseudorandom and depends on the document ids alone.
    """
    sized = materialize(
        docs.select(
            "row_id",
            "doc_id",
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    buckets = max(1, math.ceil(sized.count() / BUCKET_ROWS))
    dealt = sized.withColumn("order", F.xxhash64("doc_id", "size")).withColumn(
        "bucket", F.pmod(F.shiftright("order", 20), F.lit(buckets))
    )
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        dealt.groupBy("source", "bucket")
        .agg(F.sum("size").alias("words"))
        .select(
            F.col("source").alias("base_source"),
            F.col("bucket").alias("base_bucket"),
            F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"),
        )
    )
    earlier = (
        Window.partitionBy("source", "bucket")
        .orderBy("order", "doc_id", "row_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inside = dealt.withColumn("inside", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("base_source")) & (F.col("bucket") == F.col("base_bucket"))
    placed = inside.join(bases, same)
    return materialize(
        placed.select("row_id", "doc_id", "source", "size", (F.col("base") + F.col("inside")).alias("first")), "streams"
    )


def source_plan(
    streams: DataFrame, weights: tuple[float, ...], share: float, most: float, block_words: int
) -> pd.DataFrame:
    """One row per source, in code point order and null last, with its target and number of blocks.

    This is the mix's configuration, so it is read by the driver.
    """
    totals = streams.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows = sorted(((r["source"], r["size"]) for r in totals), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size in rows]
    cycle = [weights[i % len(weights)] for i in range(len(rows))]
    plan = pd.DataFrame({"number": range(len(rows)), "source": [s for s, _ in rows], "source_size": sizes})
    plan["target"] = share_targets(sizes, cycle, share * sum(sizes), most)
    words = [math.floor(t + 1e-6) for t in plan["target"]]
    plan["blocks"] = [-(-size // block_words) for size in sizes]
    plan["whole"] = [w // size if size else 0 for w, size in zip(words, sizes, strict=True)]
    plan["rest"] = [w % size if size else 0 for w, size in zip(words, sizes, strict=True)]
    plan["slots"] = plan["whole"] * plan["blocks"] + -(-plan["rest"] // block_words)
    return plan


def draw_slots(streams: DataFrame, plan: pd.DataFrame, block_words: int, seed: int) -> DataFrame:
    """The mix's slots: shard, number (of the source), turn, block and the words taken from it.

    Each output shard draws its count of slots per source from a multinomial
    over the targets. A source's slots are numbered through the shards; what
    its draws lack at the end comes in one last shard, and slots beyond its
    target are left out. Slot numbers go through the source's own permutation
    of its blocks, another one each time the source is used up.
    """
    spark = streams.sparkSession
    total = int(plan["slots"].sum())
    shards = max(1, -(-total // SHARD_BLOCKS))
    wanted = plan["slots"].to_numpy(np.int64)
    chances = wanted / max(total, 1)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                count = min(SHARD_BLOCKS, total - int(shard) * SHARD_BLOCKS)
                drawn = np.random.default_rng([seed, int(shard)]).multinomial(count, chances) if count else 0 * wanted
                yield pd.DataFrame({"shard": shard, "number": np.arange(len(wanted)), "n": drawn})

    draws = spark.range(shards).mapInPandas(draw, "shard long, number int, n long")
    limits = spark.createDataFrame(
        [(int(i), int(n)) for i, n in enumerate(wanted)], "number int, slots long"
    )
    lacking = (
        draws.groupBy("number")
        .agg(F.sum("n").alias("n"))
        .join(limits, "number")
        .select(F.lit(shards).cast("long").alias("shard"), "number", F.greatest(F.col("slots") - F.col("n"), F.lit(0)))
    )
    earlier = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    runs = draws.union(lacking).withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    sources = plan[["blocks", "whole", "rest", "slots"]].astype("int64").to_dict("records")

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in batch.itertuples():
                source = sources[run.number]
                blocks, slots = source["blocks"], source["slots"]
                k = np.arange(run.start, min(run.start + run.n, slots))
                if not len(k):
                    continue
                turn = k // blocks
                place = k % blocks
                block = np.full(len(k), blocks - 1)
                take = np.full(len(k), block_words)
                for now in np.unique(turn).tolist():
                    # A turn that doesn't use up the source draws from its full blocks; the last, shorter one comes last.
                    count = blocks if now < source["whole"] else blocks - 1
                    mine = (turn == now) & (place < count)
                    key = seed * 1_000_003 + run.number * 31 + now
                    block[mine] = permuted(place[mine], count, key)
                last = (k == slots - 1) & (turn >= source["whole"])
                take[last] = (source["rest"] - 1) % block_words + 1
                yield pd.DataFrame(
                    {"shard": run.shard, "number": run.number, "turn": turn, "block": block, "take": take}
                )

    return runs.mapInPandas(expand, "shard long, number int, turn int, block long, take long")


class Mix:
    """A mix of documents: ``documents`` (one row each, with words taken) and ``passages`` (the words themselves)."""

    def __init__(self, documents: DataFrame, passages: DataFrame):
        self.documents = documents
        self.passages = passages


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 17,
) -> Mix:
    """Mix the sources of ``docs`` (row_id, doc_id, text, source) to target numbers of words.

    Sources in code point order, null last, get the ``weights`` in turn and
    share ``share`` times all words; none gets more than ``most`` times its own.
    Texts are laid end to end per source and cut into blocks of ``block_words``;
    the blocks drawn make up the mix, so a document can be taken in part or
    repeatedly, but never more than ``most`` times, rounded up. ``row_id`` must
    tell rows apart. Null and empty texts have no words and are never taken.
    The same rows and seed give the same mix. An empty table gives an empty mix.
    """
    streams = word_streams(docs)
    plan = source_plan(streams, weights, share, most, block_words)
    # Written first, so that the join below knows how many there are and doesn't broadcast them.
    slots = materialize(draw_slots(streams, plan, block_words, seed), "slots")
    config = streams.sparkSession.createDataFrame(
        [(r.number, r.source, int(r.source_size), float(r.target)) for r in plan.itertuples()],
        "number int, of_source string, source_size long, target double",
    )
    known = streams.join(config, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    length = F.lit(block_words)
    parts = known.where("size > 0").select(
        "row_id",
        "number",
        "first",
        "size",
        F.explode(F.sequence(F.floor(F.col("first") / length), F.floor((F.col("first") + F.col("size") - 1) / length))).alias(
            "block"
        ),
    )
    start = F.greatest(F.col("first"), F.col("block") * length)
    end = F.least(F.col("first") + F.col("size"), F.col("block") * length + F.col("take"))
    passages = materialize(
        parts.join(slots, ["number", "block"])
        .select("row_id", "shard", "turn", (start - F.col("first")).alias("from"), (end - F.col("first")).alias("to"))
        .where(F.col("to") > F.col("from")),
        "passages",
    )
    taken = passages.groupBy("row_id").agg(F.sum(F.col("to") - F.col("from")).alias("taken"))
    documents = known.join(taken, "row_id", "left").select(
        "row_id", "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
    return Mix(documents, passages)


def taken_text(text: str, spans: list) -> str:
    """The words of a text that ``spans`` (from, to) take, with the white space between them."""
    words = [m.span() for m in re.finditer(WORD, text)]
    merged: list[list[int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    if merged == [[0, len(words)]]:
        return text
    return "\n".join(text[words[first][0] : words[last - 1][1]] for first, last in merged)


def mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """The documents of a mix: for each time one is taken, a row with the words taken that time.

    Rows keep their columns. A document taken in part keeps only those words.
    """
    spans = mix.passages.groupBy("row_id", "turn").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    cut = F.udf(lambda text, spans: taken_text(text, [tuple(s) for s in spans]), "string", useArrow=True)
    columns = [cut("text", "spans").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "row_id"]
    return docs.join(spans, "row_id").select(*columns)
