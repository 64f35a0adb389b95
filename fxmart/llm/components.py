"""Connected components of links between rows, by repeated grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.intermediate import Stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node near it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    near = both.join(least, "node").where("other > node")
    return near.select(F.col("other").alias("high"), F.least("node", "least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.union(least).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked to, through any others) for every linked node but those.

    ``links`` has two columns of comparable ids in any order; links to itself
    and repeated links don't matter. Two grouping steps take turns until
    nothing changes, a number of times that grows with the logarithm of the
    nodes. Every step combines before its shuffle, so one node may have any
    number of links. Nothing is gathered in one place.
    """
    pairs = links.toDF("a", "b").where("a <> b")
    found = Stored(pairs.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while (now := _state(found.rows)) != before:
        before = now
        last, found = found, Stored(_small_star(_large_star(found.rows)), "links")
        last.discard()
    return found.rows.select(F.col("high").alias("node"), F.col("low").alias("component"))
