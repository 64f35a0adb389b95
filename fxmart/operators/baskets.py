"""Frequent product sets of sales invoices (market-basket analysis).

Baskets are the distinct product codes of each sales invoice. Sets are grown
code by code: a set can only be frequent if all its subsets are. The baskets
are kept as bits in blocks of fixed size, so a task's memory doesn't grow with
their number. The sets found so far are few enough for the driver: their number
depends on the minimum support, not on the number of invoices.
"""

from __future__ import annotations

import math
from decimal import Decimal
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.intermediate import Intermediates, materialize
from .staging import is_sale

DEFAULT_MIN_SUPPORT = 0.01
# Baskets in a block of bits, and those marked at once.
BLOCK_BASKETS = 1 << 16
STEP_BASKETS = 1 << 12


def baskets(typed: DataFrame) -> DataFrame:
    """One row per sales invoice with the set of its product codes (codes starting with a digit, quantity > 0)."""
    lines = typed.where(
        is_sale(F.col("invoice_id")) & F.col("stock_code").rlike(r"^[0-9]") & (F.col("quantity") > 0)
    )
    return lines.groupBy("invoice_id").agg(F.collect_set("stock_code").alias("items"))


def frequent_itemsets(typed: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT, partitions: int | None = None) -> DataFrame:
    """Every set of codes contained in at least ``min_support`` of the non-empty baskets.

    ``partitions`` is the number of tasks that count; by default Spark decides.
    """
    spark = typed.sparkSession
    with Intermediates(spark):
        carts = materialize(baskets(typed), "baskets")
        n_baskets = carts.count()
        least = max(math.ceil(Decimal(str(min_support)) * n_baskets), 1)
        singles = carts.select(F.explode("items").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
        counts = {r["code"]: r["n"] for r in singles.where(F.col("n") >= least).collect()}
        codes = sorted(counts)
        found = {(i,): counts[code] for i, code in enumerate(codes)}
        if codes:
            marks = _stored_marks(carts, codes, partitions)
            level = list(found)
            while level := _grown(level):
                level = _count_sets(marks, level, len(codes), least)
                found |= level
    rows = [([codes[i] for i in items], len(items), n, n / n_baskets) for items, n in found.items()]
    return spark.createDataFrame(rows, "items array<string>, size int, n_invoices bigint, support double")


def _stored_marks(carts: DataFrame, codes: list[str], partitions: int | None = None) -> DataFrame:
    """The baskets' bits, one block to a file: a task that counts reads a few blocks, however many baskets there are."""
    return materialize(_basket_marks(carts, codes, partitions), "basket-marks", maxRecordsPerFile=1)


def _basket_marks(carts: DataFrame, codes: list[str], partitions: int | None) -> DataFrame:
    """The baskets as bits: per block of baskets, one row of bits for each frequent code."""
    place = {code: i for i, code in enumerate(codes)}

    def mark(batches):
        def block():
            bits = np.zeros((len(codes), BLOCK_BASKETS), dtype=bool)
            bits[np.concatenate(items), np.concatenate(columns)] = True
            return pa.RecordBatch.from_pydict({"bits": [np.packbits(bits, axis=1).tobytes()]})

        items, columns, n = [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, STEP_BASKETS):
                part = batch.column("items").slice(start, STEP_BASKETS)
                if n + len(part) > BLOCK_BASKETS:
                    yield block()
                    items, columns, n = [], [], 0
                at = np.array([place.get(code, -1) for code in part.flatten().to_pylist()], dtype=np.int64)
                cart = pc.list_parent_indices(part).to_numpy() + n
                items.append(at[at >= 0])
                columns.append(cart[at >= 0])
                n += len(part)
        if n:
            yield block()

    spread = carts.repartition(partitions) if partitions else carts
    return spread.mapInArrow(mark, "bits binary")


def _grown(level) -> list[tuple[int, ...]]:
    """The sets one larger whose subsets of this size are all in ``level``."""
    known, by_start = set(level), {}
    for items in sorted(level):
        by_start.setdefault(items[:-1], []).append(items[-1])
    pairs = ((*start, a, b) for start, ends in by_start.items() for a, b in combinations(ends, 2))
    return [s for s in pairs if all(s[:i] + s[i + 1 :] in known for i in range(len(s) - 2))]


def _count_sets(marks: DataFrame, sets: list[tuple[int, ...]], n_codes: int, least: int) -> dict[tuple[int, ...], int]:
    """The sets in at least ``least`` baskets, with their number of baskets."""
    shared = marks.sparkSession.sparkContext.broadcast(sets)

    def count(batches):
        total = np.zeros(len(shared.value), dtype=np.int64)
        for batch in batches:
            for cell in batch.column("bits"):
                bits = np.frombuffer(cell.as_buffer(), dtype=np.uint64).reshape(n_codes, -1)
                at = 0
                # Sets that differ in their last code alone are counted together.
                for start, group in groupby(shared.value, key=lambda s: s[:-1]):
                    ends = [s[-1] for s in group]
                    both = bits[ends] & np.bitwise_and.reduce(bits[list(start)], axis=0)
                    total[at : at + len(ends)] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
                    at += len(ends)
        (seen,) = total.nonzero()
        yield pa.RecordBatch.from_pydict({"item_set": seen, "n": total[seen]})

    counted = marks.mapInArrow(count, "item_set bigint, n bigint").groupBy("item_set").agg(F.sum("n").alias("n"))
    frequent = {sets[r["item_set"]]: r["n"] for r in counted.where(F.col("n") >= least).collect()}
    shared.unpersist()
    return frequent


def frequent_item_pairs(sets: DataFrame) -> DataFrame:
    """The pairs among frequent item sets, with confidence and lift.

    ``sets`` is read three times, so store it first.
    """
    singles = sets.where(F.col("size") == 1).select(F.col("items")[0].alias("code"), "n_invoices", "support")
    pairs = sets.where(F.col("size") == 2).select(
        F.col("items")[0].alias("item_a"),
        F.col("items")[1].alias("item_b"),
        "n_invoices",
        "support",
    )
    a = singles.select(F.col("code").alias("item_a"), F.col("n_invoices").alias("_na"), F.col("support").alias("_sa"))
    b = singles.select(F.col("code").alias("item_b"), F.col("n_invoices").alias("_nb"), F.col("support").alias("_sb"))
    joined = pairs.join(a, "item_a").join(b, "item_b")
    return joined.select(
        "item_a",
        "item_b",
        "n_invoices",
        "support",
        (F.col("n_invoices") / F.col("_na")).cast("double").alias("confidence_ab"),
        (F.col("n_invoices") / F.col("_nb")).cast("double").alias("confidence_ba"),
        (F.col("support") / (F.col("_sa") * F.col("_sb"))).cast("double").alias("lift"),
    )


# Reference SQL (DuckDB dialect): pair counts by a self-join of basket items,
# an independent check of the block-wise result on small tables.
def _typed_cte() -> str:
    from .staging import TYPED_LINES_CTE

    return TYPED_LINES_CTE


FREQUENT_ITEM_PAIRS_SQL = f"""WITH {_typed_cte()},
b AS (
    SELECT DISTINCT invoice_id, stock_code FROM typed_lines
    WHERE invoice_id IS NOT NULL AND left(invoice_id, 1) NOT IN ('C', 'A')
      AND regexp_matches(stock_code, '^[0-9]') AND quantity > 0
),
total AS (SELECT count(DISTINCT invoice_id) AS n FROM b),
items AS (SELECT stock_code, count(*) AS c FROM b GROUP BY 1),
pairs AS (
    SELECT x.stock_code AS item_a, y.stock_code AS item_b, count(*) AS n_invoices
    FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.stock_code < y.stock_code
    GROUP BY 1, 2
)
SELECT p.item_a, p.item_b, p.n_invoices, p.n_invoices / t.n AS support,
       p.n_invoices / ia.c AS confidence_ab, p.n_invoices / ib.c AS confidence_ba,
       (p.n_invoices / t.n) / ((ia.c / t.n) * (ib.c / t.n)) AS lift
FROM pairs p CROSS JOIN total t
JOIN items ia ON ia.stock_code = p.item_a JOIN items ib ON ib.stock_code = p.item_b
WHERE p.n_invoices >= 0.01 * t.n"""
