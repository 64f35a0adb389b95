"""The stored daily revenue equals a rebuild after loads in any order, corrected files, late rates and stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fxmart.plans import daily_revenue, loads, reports
from fxmart.plans.warehouse import Warehouse
from fxmart.sources.landed import COUNTRY_SCHEMA, INVOICE_SCHEMA, REPLY_SCHEMA

from .oracle import normalise


def line(day, number, invoice_day, code="A1", quantity="2"):
    name = f"transactions/2010/2010-01-{day:02}__transactions_000.gz"
    return (str(number), code, "MUG", quantity, f"2010-01-{invoice_day:02} 09:00:00", "2.50", None, "France", name, None)


def reply(spark, *days, rate="1.1"):
    return spark.createDataFrame(
        [(f"2010-01-{d:02}", f'{{"base":"GBP","date":"2010-01-{d:02}","rates":{{"EUR":{rate}}}}}', 200, None) for d in days], REPLY_SCHEMA
    )


@pytest.fixture()
def countries(spark):
    return spark.createDataFrame([("FRANCE", "Euro", "EUR", "978", "2")], COUNTRY_SCHEMA)


def check(warehouse):
    """The stored rows, which must equal those built from all stored facts."""
    report = reports.multi_currency_report(*(warehouse.read(t) for t in ("fact_transaction", "dim_date", "dim_fx_rate")), None, None)
    rebuilt = daily_revenue.product_revenue(report).select(*daily_revenue.COLUMNS)
    stored = normalise(tuple(r) for r in daily_revenue.stored_revenue(warehouse).collect())
    assert stored == normalise(tuple(r) for r in rebuilt.collect())
    return {(r.invoice_date.day, r.stock_code): (r.n_lines, r.units, str(r.total_local_price)) for r in daily_revenue.stored_revenue(warehouse).collect()}


def test_revenue_follows_every_load(spark, countries, scratch, monkeypatch):
    """Made-up lines: the file of the 8th also holds a line of the 5th and one without a code."""
    warehouse = Warehouse(spark, f"{scratch}/wh")
    first = [line(8, 1, 8), line(8, 2, 5), line(8, 3, 8, None), line(8, 4, 8, quantity=None)]
    second = [line(9, 5, 9), line(9, 6, 8)]
    lines = spark.createDataFrame(first + second, INVOICE_SCHEMA)

    def load(rows, replies, day):
        daily_revenue.load_days(spark, warehouse, rows, countries, replies, f"2010-01-{day:02}", f"2010-01-{day:02}")

    load(lines, reply(spark, 5, 8), 9)
    assert check(warehouse) == {(8, "A1"): (1, 2, "5.50")}
    load(lines, reply(spark, 5, 8), 8)
    whole = {(5, "A1"): (1, 2, "5.50"), (8, "A1"): (3, 4, "11.00"), (8, None): (1, 2, "5.50")}
    assert check(warehouse) == whole
    load(lines, reply(spark, 5, 8), 8)
    assert check(warehouse) == whole
    # The rate of the 9th comes late, and that of the 8th is corrected.
    load(lines, reply(spark, 5, 8, 9, rate="2"), 9)
    assert check(warehouse)[9, "A1"] == (1, 2, "10.00")
    load(lines, reply(spark, 5, 8, 9, rate="2"), 8)
    assert check(warehouse)[8, "A1"] == (3, 4, "20.00")
    # A corrected file no longer holds the line of the 5th; the load stops before it renews the revenue.
    corrected = spark.createDataFrame([line(8, 1, 8), *second], INVOICE_SCHEMA)
    with monkeypatch.context() as stopped:
        stopped.setattr(daily_revenue, "renew", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load(corrected, reply(spark, 5, 8, 9, rate="2"), 8)
    load(corrected, reply(spark, 5, 8, 9, rate="2"), 8)
    assert check(warehouse) == {(8, "A1"): (2, 4, "20.00"), (9, "A1"): (1, 2, "10.00")}
    assert loads.stored_facts(warehouse, "2010-01-08", "2010-01-09").where(F.col("fx_rate_id").isNull()).count() == 0
