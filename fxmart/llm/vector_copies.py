"""Exact near-copy links between vectors, by tiles whose dimensions are compared most telling first."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.intermediate import materialize
from .components import connected_components
from .vectors import cosines, matrix, unit, usable_vectors

THRESHOLD = 0.95
BLOCK_ROWS = 8_192
STRIP_ROWS = 1_024
PAIRS_AT_ONCE = 50_000


def principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Orthogonal axes of all unit vectors, the most telling first, from the sum of their outer products."""

    def outer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            if len(batch):
                rows = unit(matrix(batch["vector"]))
                total += rows.T @ rows
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    sums = vectors.select("vector").mapInPandas(outer, "i int, j int, value double").groupBy("i", "j").sum("value")
    total = np.zeros((dimensions, dimensions))
    for i, j, value in sums.collect():
        total[i, j] = value
    return np.linalg.eigh(total)[1][:, ::-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of ``a`` and ``b`` with a cosine of ``threshold`` or more; none is missed.

    The leading quarter of the dimensions is multiplied first. What the rest
    can add is at most the product of the rest's lengths; pairs that can't reach
    the threshold stop there, the others go on to half and then all dimensions.
    """
    turned_a, turned_b = (unit(x) @ axes for x in (a, b))
    cuts = sorted({max(1, a.shape[1] // 4), max(1, a.shape[1] // 2)})
    rest_a, rest_b = ([np.sqrt((x[:, cut:] ** 2).sum(axis=1)) for cut in cuts] for x in (turned_a, turned_b))
    lead_a, lead_b = (x[:, : cuts[0]].astype(np.float32) for x in (turned_a, turned_b))
    low = np.float32(threshold - 1e-5)
    for start in range(0, len(a), STRIP_ROWS):
        strip = slice(start, start + STRIP_ROWS)
        reach = lead_a[strip] @ lead_b.T
        reach += np.outer(rest_a[0][strip], rest_b[0]).astype(np.float32)
        i, j = np.nonzero(reach >= low)
        i += start
        for first in range(0, len(i), PAIRS_AT_ONCE):
            x, y = i[first : first + PAIRS_AT_ONCE], j[first : first + PAIRS_AT_ONCE]
            lead = (turned_a[x, : cuts[-1]] * turned_b[y, : cuts[-1]]).sum(axis=1)
            able = lead + rest_a[-1][x] * rest_b[-1][y] >= low
            x, y = x[able], y[able]
            linked = cosines(a[x], b[y]) >= threshold
            yield x[linked], y[linked]


def roots(n: int, pairs: list[tuple[np.ndarray, np.ndarray]], root: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` rows reaches through the pairs, starting from ``root``."""
    while True:
        before = root.copy()
        for x, y in pairs:
            least = np.minimum(root[x], root[y])
            np.minimum.at(root, root[x], least)
            np.minimum.at(root, root[y], least)
        root = root[root]
        if (root == before).all():
            return root


def near_copies(
    table: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Link all vectors (vec_id, embedding) with a cosine of ``threshold`` or more.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links) and kept (whether that is its own).
    Equal vectors are compared as one. The rest are compared in tiles of blocks;
    a tile returns counts and the links that hold its groups together, never its
    pairs. Null, zero and non-finite vectors have no links and are kept, and
    vectors of different lengths don't link. vec_id must be unique.
    """
    usable = materialize(usable_vectors(table), "vectors")
    classes = materialize(
        usable.groupBy("dimensions", "vector").agg(F.min("vec_id").alias("class"), F.count("*").alias("copies")), "classes"
    )
    tiles = None
    for dimensions, n in classes.groupBy("dimensions").count().collect():
        part = classes.where(F.col("dimensions") == dimensions)
        found = _compare(part, n, principal_axes(part, dimensions), threshold, block_rows)
        tiles = found if tiles is None else tiles.union(found)
    ids = table.select("vec_id")
    if tiles is None:
        return ids.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    tiles = materialize(tiles, "tiles")
    links = tiles.where("other is null").groupBy("class").agg(F.sum("links").alias("links"))
    groups = connected_components(tiles.where("other is not null").select("class", "other"))
    of_class = (
        classes.join(links, "class", "left")
        .join(groups.withColumnRenamed("node", "class"), "class", "left")
        .select(
            "dimensions",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class").alias("component_id"),
        )
    )
    of_vector = usable.join(of_class, ["dimensions", "vector"]).select("vec_id", "n_links", "component_id")
    return ids.join(of_vector, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def _compare(classes: DataFrame, n: int, axes: np.ndarray, threshold: float, block_rows: int) -> DataFrame:
    """Per tile: class and links (vectors linked in it), or class and other (the smallest class of its group there)."""
    blocks = max(1, math.ceil(n / block_rows))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        rows = rows.sort_values("class", ignore_index=True)
        ids, copies = rows["class"].to_numpy(), rows["copies"].to_numpy()
        vectors = matrix(rows["vector"])
        left = np.flatnonzero(rows["block"] == low)
        right = np.flatnonzero(rows["block"] == high)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for x, y in linked_pairs(vectors[left], vectors[right], axes, threshold):
            x, y = left[x], right[y]
            if low == high:
                x, y = x[x < y], y[x < y]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            root = roots(len(ids), [(x, y)], root)
        linked, moved = np.flatnonzero(links), np.flatnonzero(root != np.arange(len(ids)))
        return pd.concat(
            [
                pd.DataFrame({"class": ids[linked], "other": pd.array([None] * len(linked), "Int64"), "links": links[linked]}),
                pd.DataFrame({"class": ids[moved], "other": pd.array(ids[root[moved]], "Int64"), "links": 0}),
            ]
        )

    block = F.pmod(F.xxhash64("class"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = classes.withColumn("block", block).withColumn("with", other)
    return (
        dealt.select("class", "copies", "vector", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
        .groupBy("low", "high")
        .applyInPandas(compare, "class long, other long, links long")
    )
