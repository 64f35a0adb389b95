"""Approximate nearest neighbours with a forest of sorted hash prefixes."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .vectors import cosines, matrix, unit, usable_vectors

TREES = 32
HASH_BITS = 24
BLOCK_ROWS = 16_384
QUERY_ROWS = 2_048
CANDIDATE_SHARE = 0.55
LEAST_CANDIDATES = 2_048


class PrefixForest:
    """Sorted arrays of long hashes, one per tree, over a block of unit vectors.

    A hash has a bit for each of a tree's random planes, telling the side a
    vector lies on; near vectors tend to share long prefixes.
    """

    def __init__(self, rows: np.ndarray, trees: int = TREES, bits: int = HASH_BITS, seed: int = 5):
        self.planes = np.random.default_rng(seed).normal(size=(rows.shape[1], trees * bits)).astype(np.float32)
        self.trees, self.bits = trees, bits
        hashes = self.hashes(rows)
        self.order = [np.argsort(hashes[:, t], kind="stable") for t in range(trees)]
        self.sorted = [hashes[self.order[t], t] for t in range(trees)]
        self.n_rows = len(rows)

    def hashes(self, rows: np.ndarray) -> np.ndarray:
        sides = (rows.astype(np.float32) @ self.planes > 0).reshape(len(rows), self.trees, self.bits)
        return sides @ (1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64))

    def ranges(self, hashes: np.ndarray) -> np.ndarray:
        """For each depth, tree and query: where the rows sharing that many leading bits begin and end."""
        found = np.zeros((self.bits + 1, self.trees, len(hashes), 2), np.int64)
        for depth in range(self.bits + 1):
            below = self.bits - depth
            low = hashes >> below << below
            for t in range(self.trees):
                found[depth, t, :, 0] = np.searchsorted(self.sorted[t], low[:, t], "left")
                found[depth, t, :, 1] = np.searchsorted(self.sorted[t], low[:, t] + (1 << below), "left")
        return found

    def candidates(self, ranges: np.ndarray, wanted: int) -> np.ndarray:
        """Rows that share the longest prefixes with one query, ``wanted`` or more where there are as many.

        All trees start at their longest match and ascend together, a bit at a
        time; a range is always taken whole.
        """
        seen = np.zeros(self.n_rows, bool)
        widths = (ranges[..., 1] - ranges[..., 0]).sum(axis=1)
        depth = int(np.flatnonzero(widths >= min(wanted, self.n_rows))[-1])
        for level in range(depth, -1, -1):
            for t in range(self.trees):
                start, end = ranges[level, t]
                seen[self.order[t][start:end]] = True
            if seen.sum() >= min(wanted, self.n_rows):
                break
        return np.flatnonzero(seen)


def nearest(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 5,
    share: float = CANDIDATE_SHARE,
    block_rows: int = BLOCK_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank, vec_id and score, by largest cosine.

    Both tables have vec_id and embedding. Every row is indexed, in blocks of
    about ``block_rows`` with a forest each, and every block is searched for
    every query: at least ``share`` of the rows of a block and 2048 rows, those
    that share the longest hash prefixes, are scored exactly. Ties go to the smaller
    vec_id. A query never finds the row with its own id. Null, zero and
    non-finite vectors neither search nor are found, and vectors of different
    lengths don't meet. Repeated ids among the queries count once per row.
    """
    rows, queries = usable_vectors(rows), usable_vectors(queries)
    blocks = max(1, math.ceil(rows.count() / block_rows))
    chunks = max(1, math.ceil(queries.count() / query_rows))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    chunk = F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int")
    every_chunk, every_block = F.sequence(F.lit(0), F.lit(chunks - 1)), F.sequence(F.lit(0), F.lit(blocks - 1))
    dealt_rows = rows.withColumn("block", block).withColumn("chunk", F.explode(every_chunk))
    dealt_queries = queries.withColumn("chunk", chunk).withColumn("block", F.explode(every_block))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if asked.empty or held.empty:
            return pd.DataFrame(columns=columns).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
        vectors, ids = matrix(held["vector"]), held["vec_id"].to_numpy()
        units = unit(vectors).astype(np.float32)
        forest = PrefixForest(units)
        wanted_vectors = matrix(asked["vector"])
        wanted_units = unit(wanted_vectors).astype(np.float32)
        found = []
        for start in range(0, len(asked), 256):
            ranges = forest.ranges(forest.hashes(wanted_units[start : start + 256]))
            for i, query_id in enumerate(asked["vec_id"].iloc[start : start + 256], start):
                near = forest.candidates(ranges[:, :, i - start], max(k + 1, LEAST_CANDIDATES, math.ceil(share * len(ids))))
                near = near[ids[near] != query_id]
                rough = units[near] @ wanted_units[i]
                if len(near) > k:
                    near = near[rough >= np.partition(rough, -k)[-k] - 1e-5]
                exact = cosines(vectors[near], wanted_vectors[i : i + 1]) if len(near) else np.zeros(0)
                best = np.lexsort((ids[near], -exact))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": exact[best]}))
        return pd.concat(found)[columns]

    key = ["dimensions", "block", "chunk"]
    found = (
        dealt_queries.groupBy(*key)
        .cogroup(dealt_rows.groupBy(*key))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
