"""Approximate operators meet their error bounds against exact answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from fxmart.operators import baskets, sketches, staging
from fxmart.plans import jobs
from fxmart.sources import landed


def test_distinct_customers_within_bounds(spark, sf001):
    typed = staging.typed_invoice_lines(landed.invoice_lines(spark, sf001))
    approx = sketches.approx_distinct_customers(typed)
    exact = (
        typed.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy(F.trunc(F.to_date("invoice_date"), "month").alias("month"), "country")
        .agg(F.countDistinct("customer_id").alias("exact"))
    )
    rows = approx.join(exact, ["month", "country"], "full").collect()
    assert rows
    for r in rows:
        assert abs(r.approx_customers - r.exact) <= max(2, 0.1 * r.exact)


def test_price_quantiles_rank_bounds(spark, sf001):
    typed = staging.typed_invoice_lines(landed.invoice_lines(spark, sf001))
    out = {r.stock_code: r for r in sketches.approx_price_quantiles(typed).collect()}
    sales = typed.where(F.col("price").isNotNull() & (F.col("quantity") > 0) & staging.is_sale(F.col("invoice_id")))
    prices = defaultdict(list)
    for r in sales.select("stock_code", "price").collect():
        prices[r.stock_code].append(r.price)
    assert set(out) == set(prices)
    for code, values in prices.items():
        n = len(values)
        for q, v in ((0.5, out[code].p50_price), (0.9, out[code].p90_price)):
            assert v in values
            assert sum(1 for x in values if x < v) <= (q + 0.01) * n
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n


def test_heavy_hitters_bounds(spark, sf001):
    typed = staging.typed_invoice_lines(landed.invoice_lines(spark, sf001))
    counts = Counter(r.stock_code for r in typed.select("stock_code").collect())
    n = sum(counts.values())
    out = {r.stock_code: r.est_lines for r in sketches.heavy_hitter_stock_codes(typed).collect()}
    for code, c in counts.items():
        if c >= 0.001 * n:
            assert code in out
        if c < 0.0009 * n:
            assert code not in out
    for code, est in out.items():
        assert counts[code] <= est <= counts[code] + 0.0001 * n


def test_sample_is_repeatable_and_stratified(spark, sf001):
    first = jobs.stratified_line_sample(spark, sf001, 0.2, 11)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        again = jobs.stratified_line_sample(spark, sf001, 0.2, 11)
        assert Counter(map(tuple, first.collect())) == Counter(map(tuple, again.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    typed = jobs.typed_invoice_lines(spark, sf001)
    sizes = Counter(r.country for r in typed.select("country").collect())
    picked = Counter(r.country for r in first.select("country").collect())
    for country, n in sizes.items():
        assert abs(picked[country] - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1


def test_sample_keeps_repeated_rows_independently(spark):
    # Made-up rows: one line repeated many times.
    rows = spark.range(4000).select(F.lit("same").alias("text"))
    kept = sketches.stratified_line_sample(rows, 0.5, 3).count()
    assert 1700 < kept < 2300


def test_itemsets_match_brute_force(spark):
    # Made-up baskets of product codes, with a repeated invoice line and a return.
    raw = [
        ("1", ["10", "20", "30"]),
        ("2", ["10", "20"]),
        ("3", ["10", "30", "40"]),
        ("4", ["20", "30"]),
        ("5", ["10", "20", "30", "40"]),
        ("6", ["10", "10", "20"]),
        ("C7", ["10", "20"]),
    ]
    rows = [(inv, code, 1) for inv, codes in raw for code in codes]
    typed = spark.createDataFrame(rows, "invoice_id string, stock_code string, quantity int")
    got = {tuple(r.items): r.n_invoices for r in baskets.frequent_itemsets(typed, 0.5).collect()}
    sales = [set(codes) for inv, codes in raw if not inv.startswith("C")]
    want = {}
    items = sorted(set().union(*sales))
    for size in range(1, len(items) + 1):
        for combo in combinations(items, size):
            n = sum(1 for b in sales if set(combo) <= b)
            if n >= 0.5 * len(sales):
                want[combo] = n
    assert got == want
    pairs = {(r.item_a, r.item_b): r for r in baskets.frequent_item_pairs(baskets.frequent_itemsets(typed, 0.5)).collect()}
    assert set(pairs) == {k for k in want if len(k) == 2}
    p = pairs[("10", "20")]
    assert math.isclose(p.confidence_ab, 4 / 5) and math.isclose(p.lift, (4 / 6) / ((5 / 6) * (5 / 6)))


def test_itemsets_of_many_blocks_and_exact_support(spark, monkeypatch):
    # 0.07 * 100 is a little more than 7 in floating point. Made-up baskets of product codes.
    monkeypatch.setattr(baskets, "BLOCK_BASKETS", 64)
    monkeypatch.setattr(baskets, "STEP_BASKETS", 16)
    rows = [(str(i), code, 1) for i in range(100) for code in (["10", "20", "30"] if i and i % 14 == 0 else ["10"])]
    rows = [row for row in rows if row[:2] != ("14", "30")] + [("1", "30", 1)]
    typed = spark.createDataFrame(rows, "invoice_id string, stock_code string, quantity int").coalesce(1)
    got = {tuple(r["items"]): r["n_invoices"] for r in baskets.frequent_itemsets(typed, 0.07, partitions=1).collect()}
    counts = Counter()
    for i in {r[0] for r in rows}:
        codes = sorted(r[1] for r in rows if r[0] == i)
        counts.update(c for size in (1, 2, 3) for c in combinations(codes, size))
    assert got == {c: n for c, n in counts.items() if n >= 7}
    assert ("10", "20") in got and ("10", "20", "30") not in got


def test_a_counting_task_can_read_a_single_block_of_baskets(spark, monkeypatch):
    # Made-up baskets of one product code, all written by one task.
    monkeypatch.setattr(baskets, "BLOCK_BASKETS", 64)
    monkeypatch.setattr(baskets, "STEP_BASKETS", 16)
    carts = spark.range(200).select(F.array(F.lit("10")).alias("items")).coalesce(1)
    marks = baskets._stored_marks(carts, ["10"])
    assert marks.count() == len(marks.inputFiles()) == 4
