"""Exact ranks and nearest-rank percentiles without a global sort in one task.

``count_smaller`` gives every row the number of rows with a strictly smaller
value. Values are first collapsed to (value, count) so a value held by a third
of all rows is a single row; the distinct values are then cut into ranges by
approximate quantiles, each range is ordered by its own task, and range
offsets come from a small table of range totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _range_index(col, bounds: list) -> F.Column:
    """Index of the first bound >= value (bounds sorted ascending)."""
    expr = F.lit(len(bounds))
    for i in range(len(bounds) - 1, -1, -1):
        expr = F.when(col <= F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return expr


def count_smaller(df: DataFrame, value_col: str, out_col: str = "n_smaller", ranges: int = 32) -> DataFrame:
    """Add ``out_col``: the number of rows of ``df`` whose ``value_col`` is strictly smaller.

    NULL values get NULL. Exact; the cut points only balance the work.
    """
    values = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_v", F.col(value_col).cast("double"))
    )
    probs = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(b for b in values.approxQuantile("_v", probs, 0.01) if b is not None))
    ranged = values.withColumn("_range", _range_index(F.col("_v"), bounds))
    totals = ranged.groupBy("_range").agg(F.sum("_n").alias("_total"))
    starts = totals.select(
        "_range",
        (F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")).alias("_start"),
    )
    within = Window.partitionBy("_range").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    ranks = ranged.join(F.broadcast(starts), "_range").select(
        value_col,
        (F.col("_start") + F.coalesce(F.sum("_n").over(within), F.lit(0))).alias(out_col),
    )
    return df.join(ranks, value_col, "left")


def nearest_rank(counts: DataFrame, group_cols: list[str], value_col: str, count_col: str, q: float) -> DataFrame:
    """Per group, the smallest value v with at least q of the group's weight at or below v.

    ``counts`` holds one row per (group, value) with its weight, so a group's
    window only orders its distinct values.
    """
    w = Window.partitionBy(*group_cols).orderBy(value_col)
    cum = F.sum(count_col).over(w.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum(count_col).over(Window.partitionBy(*group_cols))
    scaled = int(round(q * 1_000_000))
    marked = counts.select(*group_cols, value_col, (cum * 1_000_000 >= total * scaled).alias("_reached"))
    return marked.where("_reached").groupBy(*group_cols).agg(F.min(value_col).alias(value_col))
