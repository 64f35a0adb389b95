"""Typing rules of landed invoice lines, on small rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from fxmart.operators import staging
from fxmart.sources.landed import INVOICE_SCHEMA

FILE = "transactions/2010/2010-01-08__transactions_000.gz"
LANDED = dt.datetime(2010, 1, 9, 2, 0, 0)


def line(**cells):
    base = dict(
        invoice_id="1001",
        stock_code="A1",
        description="MUG",
        quantity="3",
        invoice_date="2010-01-08 10:30:00",
        price="1.00",
        customer_id="12437.0",
        country="France",
        file_name=FILE,
        landed_at=LANDED,
    )
    base.update(cells)
    return Row(**base)


@pytest.fixture()
def lines(spark):
    rows = [
        line(),
        line(description="   "),  # blank -> NULL
        line(description="\t"),
        line(description=" a "),  # kept untrimmed
        line(quantity=" 3 "),  # surrounding white space allowed for quantity
        line(quantity="1O"),
        line(quantity="2.0"),
        line(price="1,23"),
        line(price="£4.95"),
        line(price="2.555"),
        line(price="0.001"),
        line(invoice_date="24/04/2011 13:12"),
        line(invoice_date="2011-06-26T11:56:00"),
        line(invoice_date="2011-06-26 11:56"),
        line(invoice_date="2011-02-30 10:00:00"),
        line(customer_id="13085.0"),
        line(customer_id="12020.5"),
        line(customer_id="N/A"),
        line(customer_id="", quantity="", price=""),
        line(quantity="12x", price="N/A", invoice_date="x", customer_id="?"),
        line(description='FRAME 7" WIDE, OAK\nsecond line'),
    ]
    return spark.createDataFrame(rows, INVOICE_SCHEMA)


def test_valid_and_bad_lines_partition_the_input(lines):
    typed = staging.typed_invoice_lines(lines)
    bad = staging.quarantine_bad_lines(lines)
    assert typed.count() + bad.count() == lines.count()
    assert bad.count() == 8


def test_blank_cells_become_null_and_text_is_untrimmed(lines):
    descriptions = [r.description for r in staging.typed_invoice_lines(lines).collect()]
    assert descriptions.count(None) == 2
    assert " a " in descriptions
    assert 'FRAME 7" WIDE, OAK\nsecond line' in descriptions


def test_parse_rules(lines):
    typed = staging.typed_invoice_lines(lines).collect()
    prices = {r.price for r in typed}
    assert Decimal("2.56") in prices and Decimal("0.00") in prices
    stamps = {r.invoice_date for r in typed}
    assert dt.datetime(2011, 6, 26, 11, 56) in stamps
    customers = {r.customer_id for r in typed}
    assert 13085 in customers and 12021 in customers and None in customers
    assert all(r.run_date == dt.date(2010, 1, 8) for r in typed)
    assert 3 in {r.quantity for r in typed}


def test_bad_columns_are_named_in_order(lines):
    bad = {r.bad_columns for r in staging.quarantine_bad_lines(lines).collect()}
    assert "quantity,price,invoice_date,customer_id" in bad
    assert {"quantity", "price", "invoice_date", "customer_id"} <= bad


def test_date_range_is_half_open(spark):
    rows = [
        line(invoice_date="2010-01-31 23:59:59"),
        line(invoice_date="2010-02-01 00:00:00"),
        line(invoice_date="2010-01-01 00:00:00"),
    ]
    typed = staging.typed_invoice_lines(spark.createDataFrame(rows, INVOICE_SCHEMA))
    kept = staging.lines_in_date_range(typed, "2010-01-01", "2010-02-01").collect()
    assert sorted(r.invoice_date.day for r in kept) == [1, 31]


def test_duplicates_only_within_one_file(spark):
    other = "transactions/2010/2010-01-08__transactions_001.gz"
    rows = [line(), line(), line(file_name=other), line(description="MUG ")]
    report = staging.duplicate_lines_report(spark.createDataFrame(rows, INVOICE_SCHEMA)).collect()
    assert [(r.file_name, r.n_copies) for r in report] == [(FILE, 2)]


def test_oversize_counts_bytes_not_characters(spark):
    accented = "É" * 200  # 200 characters, 400 bytes
    rows = [line(description=accented), line(description="x" * 255)]
    lines = spark.createDataFrame(rows, INVOICE_SCHEMA)
    out = staging.oversize_text(lines, "invoice_lines").collect()
    assert [(r.n_chars, r.n_bytes, r.n_rows) for r in out] == [(200, 400, 1)]
