"""Near-copies of texts: candidates by order MinHash, verified by banded alignment of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.intermediate import materialize
from .batches import keep_text_batches_small
from .components import connected_components
from .words import scramble, word_hashes

# Short shingles survive scattered edits: with one word in five replaced, 30 sketches still find 97 % of the pairs.
SHINGLE = 3
SKETCHES = 30
SIMILARITY = 0.8
PAIRS_AT_ONCE = 64
TILE_TEXTS = 1_000
WORD_BINS = 256


def shingles(words: np.ndarray, k: int = SHINGLE) -> np.ndarray:
    """Hashes of every ``k`` words in a row, each labelled with how often it occurred before."""
    n = max(1, len(words) - k + 1)
    hashes = np.zeros(n, np.uint64)
    for i in range(min(k, len(words))):
        hashes = scramble(hashes * np.uint64(31) + words[i : i + n])
    order = np.argsort(hashes, kind="stable")
    runs = hashes[order]
    first = np.concatenate([[True], runs[1:] != runs[:-1]])
    if not first.all():
        at = np.arange(n)
        seen = np.empty(n, np.uint64)
        seen[order] = at - np.maximum.accumulate(np.where(first, at, 0))
        # First occurrences keep their hash, so that a text with a repeat still meets its copies without one.
        hashes = np.where(seen > 0, scramble(hashes + seen * np.uint64(0x9E3779B97F4A7C15)), hashes)
    return hashes


def order_sketches(hashes: np.ndarray, count: int = SKETCHES) -> np.ndarray:
    """For each of ``count`` random orders of shingles: the two least ones, kept in the order of the text."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    pairs = np.empty((count, 2), np.int64)
    for i, factor in enumerate(factors):
        ranks = hashes * factor
        ranks ^= ranks >> np.uint64(29)
        ranks *= factor
        one = ranks.argmin()
        ranks[one] = np.uint64(0xFFFFFFFFFFFFFFFF)
        pairs[i] = one, ranks.argmin()
    pairs.sort(axis=1)
    ordered = hashes[pairs[:, 0]] * np.uint64(3) + hashes[pairs[:, 1]]
    return scramble(ordered + np.arange(count, dtype=np.uint64))


def sketched(docs: DataFrame) -> DataFrame:
    """doc_id, digest of the words, their number, the sketches, and the words as 16-bit hashes.

    Two different words share a 16-bit hash once in 65,536 times, which changes
    an alignment too little to matter.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = []
                for key, text in batch.iloc[start : start + 1000].itertuples(index=False):
                    words = word_hashes(text or "")
                    if not len(words):
                        rows.append((key, None, 0, None, b""))
                        continue
                    order = scramble(words + np.arange(len(words), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                    digest = f"{int(order.sum()):x}-{int(np.bitwise_xor.reduce(order)):x}-{len(words)}"
                    found = order_sketches(shingles(words)).view(np.int64)
                    rows.append((key, digest, len(words), found, words.astype(np.uint16).tobytes()))
                yield pd.DataFrame(rows, columns=["doc_id", "digest", "n_words", "sketches", "words"])

    keep_text_batches_small(docs.sparkSession)
    return docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, digest string, n_words int, sketches array<long>, words binary"
    )


def _banded(a: list[np.ndarray], b: list[np.ndarray], band: int) -> np.ndarray:
    """Edit distances of many pairs at once, right where they are at most ``band``, else larger than it."""
    len_a, len_b = (np.array([len(x) for x in side]) for side in (a, b))
    rows, width = int(len_a.max()), 2 * band + 1
    left = np.full((rows, len(a)), -1, np.int32)
    right = np.full((len(a), rows + 2 * band + 1), -2, np.int32)
    for i, (x, y) in enumerate(zip(a, b, strict=True)):
        left[: len(x), i] = x
        y = y[: rows + band]
        right[i, band : band + len(y)] = y
    shift = np.arange(width, dtype=np.int32)
    # Cell k of row i stands for the first i words of a against the first i + k - band words of b.
    cost = np.broadcast_to(np.where(shift >= band, shift - band, 1 << 20), (len(a), width)).astype(np.int32)
    found = np.full(len(a), 1 << 20)
    for i in range(rows + 1):
        done = np.flatnonzero(len_a == i)
        if len(done):
            place = len_b[done] - i + band
            held = (place >= 0) & (place < width)
            found[done[held]] = cost[done[held], place[held]]
        if i == rows:
            break
        step = cost + (right[:, i : i + width] != left[i][:, None])
        np.minimum(step[:, :-1], cost[:, 1:] + 1, out=step[:, :-1])
        cost = np.minimum.accumulate(step - shift, axis=1) + shift
        if i < band:
            cost[:, : band - i - 1] = 1 << 20
    return found


def edit_distances(a: list[np.ndarray], b: list[np.ndarray], most: np.ndarray) -> np.ndarray:
    """Edit distances of word sequences; where one is above ``most``, some number above it.

    Common starts and ends are cut off. Pairs whose words alone differ too much
    stop there. The others are aligned in a narrow band, and in one four times
    as wide while the distance doesn't fit.
    """
    out = np.zeros(len(a), np.int64)
    todo = []
    for i, (x, y) in enumerate(zip(a, b, strict=True)):
        n = min(len(x), len(y))
        differ = np.flatnonzero(x[:n] != y[:n])
        start = int(differ[0]) if len(differ) else n
        x, y, n = x[start:], y[start:], n - start
        differ = np.flatnonzero(x[len(x) - n :][::-1] != y[len(y) - n :][::-1])
        end = int(differ[0]) if len(differ) else n
        a[i], b[i] = x[: len(x) - end], y[: len(y) - end]
        longer = max(len(a[i]), len(b[i]))
        words, side = np.unique(np.concatenate([a[i], b[i]]), return_inverse=True)
        in_a = np.bincount(side[: len(a[i])], minlength=len(words))
        in_b = np.bincount(side[len(a[i]) :], minlength=len(words))
        out[i] = longer - np.minimum(in_a, in_b).sum()
        if len(a[i]) and len(b[i]) and out[i] <= most[i]:
            todo.append(i)
    band = 8
    while todo:
        todo.sort(key=lambda i: len(a[i]))
        wider = []
        for first in range(0, len(todo), PAIRS_AT_ONCE):
            part = todo[first : first + PAIRS_AT_ONCE]
            for i, distance in zip(part, _banded([a[i] for i in part], [b[i] for i in part], band), strict=True):
                out[i] = distance if distance <= band else max(band + 1, out[i])
                if distance > band and band < most[i]:
                    wider.append(i)
        todo, band = wider, band * 4
    return out


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of ids whose words align with at most a share of 1 - ``similarity`` edits."""
    side = texts.select("doc_id", "words")
    both = pairs.join(side.toDF("a", "words_a"), "a").join(side.toDF("b", "words_b"), "b")

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.iloc[start : start + 1024]
                a, b = ([np.frombuffer(w, np.uint16) for w in part[c]] for c in ("words_a", "words_b"))
                longer = np.array([max(len(x), len(y)) for x, y in zip(a, b, strict=True)])
                most = np.floor((1 - similarity) * longer + 1e-9)
                yield part.loc[edit_distances(a, b, most) <= most, ["a", "b"]]

    return both.select("a", "b", "words_a", "words_b").mapInPandas(align, "a long, b long")


def joining_links(
    words: list[np.ndarray], sketches: np.ndarray, root: np.ndarray, left: np.ndarray, right: np.ndarray, at: int, similarity: float
) -> list[tuple[int, int]]:
    """Links that join the classes ``root`` of texts: each pair of ``left`` and ``right`` is aligned or already in one class.

    Pairs that share a sketch before number ``at`` are left to that sketch's
    group. Pairs whose words, counted in bins, differ by more than the edits
    allowed can't link and aren't aligned.
    """
    root = root.copy()
    length = np.array([len(x) for x in words])
    counts = np.stack([np.bincount(x % WORD_BINS, minlength=WORD_BINS) for x in words]).astype(np.int32)
    links = []
    for i in left:
        others = right[root[right] != root[i]]
        others = others[~(sketches[others, :at] == sketches[i, :at]).any(axis=1)]
        most = np.floor((1 - similarity) * np.maximum(length[i], length[others]) + 1e-9)
        able = np.maximum(length[i], length[others]) - np.minimum(counts[i], counts[others]).sum(axis=1) <= most
        others, most = others[able], most[able]
        while len(others):
            part, limit = others[:PAIRS_AT_ONCE], most[:PAIRS_AT_ONCE]
            near = edit_distances([words[i]] * len(part), [words[j] for j in part], limit) <= limit
            for j in part[near]:
                if root[j] != root[i]:
                    links.append((i, j))
                    root[root == root[j]] = root[i]
            apart = root[others] != root[i]
            apart[:PAIRS_AT_ONCE] = False
            others, most = others[apart], most[apart]
        right = right[right != i]
    return links


def _links_inside(members: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float, tile_texts: int) -> DataFrame:
    """Links (a, b) between texts of one sketch group that are in different classes so far.

    ``members`` (doc_id, sketch) haven't been aligned with each other. Large
    groups are cut into blocks, and each pair of blocks is compared on its own.
    """
    placed = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "sketch", F.coalesce("component", "doc_id").alias("component")
    )
    split = placed.groupBy("sketch").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.ceil(F.count("*") / tile_texts).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = placed.join(split.where("least < most").select("sketch", "blocks"), "sketch").select(
        "doc_id", "sketch", "component", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")
    )
    tiles = dealt.select(
        "doc_id", "sketch", "component", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, block = rows["doc_id"].to_numpy(), rows["block"].to_numpy()
        left, right = (np.flatnonzero(block == rows[side].iloc[0]) for side in ("low", "high"))
        words = [np.frombuffer(w, np.uint16) for w in rows["words"]]
        sketches = np.stack(rows["sketches"].to_list())
        at = int((sketches[0] == rows["sketch"].iloc[0]).argmax())
        links = joining_links(words, sketches, rows["component"].to_numpy(), left, right, at, similarity)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    return (
        tiles.join(texts.select("doc_id", "words", "sketches"), "doc_id")
        .groupBy("sketch", "low", "high")
        .applyInPandas(compare, "a long, b long")
    )


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY, tile_texts: int = TILE_TEXTS) -> DataFrame:
    """One row per document (doc_id, text): its class_id, the least doc_id of its near-copies, and whether it is ``kept``.

    Texts are compared by their words in lower case. Documents with the same
    words are one text. Texts that share an order sketch, two of the least
    three-word shingles in the same order, are candidates, and link if an
    alignment edits at most a share of 1 - ``similarity`` of the longer one's
    words. In each group of equal sketches every text is first aligned with the
    one that shares most sketches with others, often their original. Texts that
    are still in different classes are then aligned with each other, in tiles of
    ``tile_texts``, so every candidate pair is aligned or already joined.
    Classes are the connected groups. Texts without words, null ones included,
    are each a class of their own. doc_id must be unique.
    """
    texts = materialize(sketched(docs), "sketches")
    same = materialize(texts.where("n_words > 0").groupBy("digest").agg(F.min("doc_id").alias("first")), "same-words")
    distinct = texts.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    entries = distinct.select("doc_id", F.explode("sketches").alias("sketch"))
    sizes = entries.groupBy("sketch").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(entries.join(sizes, "sketch"), "shared-sketches")
    ranked = shared.join(shared.groupBy("doc_id").agg(F.sum("size").alias("met")), "doc_id")
    centres = ranked.groupBy("sketch").agg(F.max_by("doc_id", F.struct("met", "doc_id")).alias("centre"))
    near = materialize(
        shared.join(centres, "sketch").select("doc_id", "sketch", "centre").where("doc_id <> centre"),
        "sketch-groups",
    )
    candidates = near.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
    groups = connected_components(verified(candidates, distinct, similarity))
    more = materialize(_links_inside(near.select("doc_id", "sketch"), groups, distinct, similarity, tile_texts), "links-inside")
    if not more.isEmpty():
        groups = connected_components(groups.union(more))
    of_text = same.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("class_id")
    )
    found = texts.select("doc_id", "digest").join(of_text, "digest", "left")
    class_id = F.coalesce("class_id", "doc_id")
    return found.select("doc_id", class_id.alias("class_id"), (class_id == F.col("doc_id")).alias("kept"))
