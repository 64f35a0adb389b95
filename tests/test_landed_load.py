"""Loading from landed files alone: odd cells, bad lines, over-long text, missing files and repeated loads."""

from __future__ import annotations

import csv
import gzip
import os

import pytest
from pyspark.sql import functions as F

from fxmart.plans import loads
from fxmart.plans.warehouse import Warehouse
from fxmart.sources.landed import COUNTRY_COLUMNS, INVOICE_TEXT_COLUMNS

from .oracle import normalise

LONG = "é" * 150  # 150 characters, 300 bytes
ODD_TEXTS = ['FRAME 7" WIDE, OAK', "two\nlines", "old\r\nlines", "  outer spaces ", "back\\slash", '"', LONG]


def write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    opened = gzip.open(path, "wt", encoding="utf-8", newline="") if path.endswith(".gz") else open(path, "w", encoding="utf-8", newline="")
    with opened as handle:
        writer = csv.writer(handle, lineterminator="\n")
        writer.writerow(header)
        writer.writerows(rows)


@pytest.fixture()
def landing(scratch):
    """Made-up files of two days; the day between them has no file."""
    root = f"{scratch}/landing"
    lines = [[str(i), "A1", text, "2", "2010-01-08 09:15:00", "2.50", "13085.0", "France"] for i, text in enumerate(ODD_TEXTS)]
    lines.append(["90", "A1", "   ", "2", "2010-01-08 09:15:00", "2.50", "", "Nowhere"])
    lines.append(["91", "A1", "MUG", "two", "2010-01-08 09:15:00", "free", "", "France"])
    write_csv(f"{root}/transactions/2010/2010-01-08__transactions_000.gz", INVOICE_TEXT_COLUMNS, lines)
    late = [["92", "B2", "PAD", "1", "2010-01-08 10:00:00", "1.00", "", "France"]]
    write_csv(f"{root}/transactions/2010/2010-01-10__transactions_000.gz", INVOICE_TEXT_COLUMNS, late)
    write_csv(f"{root}/countries/country_currency.gz", COUNTRY_COLUMNS, [["FRANCE", "Euro", "EUR", "978", "2"]])
    write_csv(f"{root}/fx_rates/2010/2010-01-08__fx_rates.csv", ["exchange", "base", "rates", "date", "file_date"], [["EUR", "GBP", "1.1", "2010-01-08", "2010-01-08"]])
    return root


def test_landed_files_load_whole_and_twice_alike(spark, landing, scratch):
    warehouse = Warehouse(spark, f"{scratch}/wh")
    facts = {r.invoice_id: r for r in loads.load_landed_files(spark, warehouse, landing, "2010-01-08", "2010-01-10").collect()}
    assert [facts[str(i)].description for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert facts["90"].description is None and facts["90"].country_id is None
    assert facts["92"].fx_rate_id == facts["0"].fx_rate_id is not None
    (bad,) = warehouse.read("quarantine").collect()
    assert (bad.invoice_id, bad.bad_columns) == ("91", "quantity,price")
    (long,) = warehouse.read("oversize_text").collect()
    assert (long.column_name, long.value, long.n_bytes, long.n_chars, long.n_rows) == ("description", LONG, 300, 150, 1)
    checks = {(r.table_name, r.run_date.day): (r.n_rows, r.status) for r in warehouse.read("load_checks").collect()}
    assert checks["fact_transaction", 8] == (8, "passed")
    assert checks["fact_transaction", 9] == checks["dim_fx_rate", 10] == (0, "skipped")
    assert not os.listdir(f"{scratch}/wh/_staging")

    names = ("dim_country", "dim_date", "dim_fx_rate", "fact_transaction", "quarantine", "oversize_text", "load_checks")
    before = {n: normalise(tuple(r) for r in warehouse.read(n).drop("extracted_at").collect()) for n in names}
    loads.load_landed_files(spark, warehouse, landing, "2010-01-08", "2010-01-10")
    assert before == {n: normalise(tuple(r) for r in warehouse.read(n).drop("extracted_at").collect()) for n in names}


def test_a_file_without_lines_fails_its_check(spark, landing, scratch):
    write_csv(f"{landing}/transactions/2010/2010-01-09__transactions_000.gz", INVOICE_TEXT_COLUMNS, [])
    with pytest.raises(RuntimeError, match="fact_transaction@2010-01-09"):
        loads.load_landed_files(spark, Warehouse(spark, f"{scratch}/wh"), landing, "2010-01-08", "2010-01-10")


def test_inserts_go_by_column_name_with_defaults(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/wh")
    rows = spark.createDataFrame([("FRANCE", 7)], "entity string, id int")
    warehouse.insert("dim_country", rows)
    (row,) = warehouse.insert("dim_country", rows.withColumn("id", F.lit(8))).where("id = 8").collect()
    assert row.entity == "FRANCE" and row.currency is None and row.extracted_at is not None
    assert warehouse.read("dim_country").count() == 2
    with pytest.raises(ValueError, match="capital"):
        warehouse.insert("dim_country", rows.withColumn("capital", F.lit("Paris")))
