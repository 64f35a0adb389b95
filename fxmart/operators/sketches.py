"""Approximate summaries for reports at scale: distinct counts, quantiles, heavy hitters, samples.

Each summary is a mergeable sketch built by partial aggregation, so a hot key
is summarised map-side and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from .staging import is_sale

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(typed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month and raw country text: exact line count and HyperLogLog customer estimate."""
    lines = typed.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    return lines.groupBy(month_start(F.col("invoice_date")).alias("month"), "country").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def approx_price_quantiles(typed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product: exact sale-line count and sketched median and 90th-percentile prices."""
    lines = typed.where(F.col("price").isNotNull() & (F.col("quantity") > 0) & is_sale(F.col("invoice_id")))
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return lines.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q")).select(
        "stock_code",
        "n_lines",
        F.col("_q")[0].cast("decimal(12,2)").alias("p50_price"),
        F.col("_q")[1].cast("decimal(12,2)").alias("p90_price"),
    )


def count_min_sketch(keys: DataFrame, key_col: str, depth: int, width: int) -> DataFrame:
    """Count-min sketch as a table (row, cell, count): ``depth`` hash rows of ``width`` cells."""
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    hashed = keys.select(key_col, rows).select(
        "row", F.pmod(F.xxhash64(F.col(key_col), F.col("row")), F.lit(width)).alias("cell")
    )
    return hashed.groupBy("row", "cell").agg(F.count(F.lit(1)).alias("count"))


def heavy_hitter_stock_codes(
    typed: DataFrame,
    report_share: float = 0.001,
    depth: int = 8,
    width: int = 1 << 16,
) -> DataFrame:
    """Stock codes carrying at least ``report_share`` of all lines, by count-min estimate.

    The sketch never under-counts; with ``width`` cells per row its expected
    excess is N / width and the minimum over ``depth`` rows bounds the excess
    by 0.0001 N with overwhelming probability, so codes under 0.0009 N are not
    reported. Candidates are the distinct codes, each estimated from its cells.
    """
    codes = typed.select("stock_code")
    n_lines = codes.count()
    sketch = count_min_sketch(codes, "stock_code", depth, width)
    candidates = codes.distinct().select(
        "stock_code", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    ).withColumn("cell", F.pmod(F.xxhash64(F.col("stock_code"), F.col("row")), F.lit(width)))
    estimates = candidates.join(F.broadcast(sketch), ["row", "cell"]).groupBy("stock_code").agg(
        F.min("count").alias("est_lines")
    )
    threshold = report_share * n_lines
    return estimates.where(F.col("est_lines") >= F.lit(threshold)).select(
        "stock_code",
        "est_lines",
        (F.col("est_lines") / F.lit(max(n_lines, 1))).cast("double").alias("share"),
    )


def stratified_line_sample(rows: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample: each row kept independently with chance ``fraction``.

    The draw is a hash of the row's cells, the seed and a copy number that
    tells repeated rows apart. The same rows, fraction and seed give the same
    sample, whatever files and partitions they lie in, and every stratum (such
    as a country) is sampled at the same rate.
    """
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    each = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    draw = F.pmod(F.xxhash64(*rows.columns, "_copy", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return each.where(draw < F.lit(fraction)).select(*rows.columns)
