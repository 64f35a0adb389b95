"""Star-schema rules: country numbering, calendar keys, exact money and repeatable fact ids."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fxmart.functions.money import convert_total, convert_unit, line_total
from fxmart.operators import model, rates
from fxmart.plans.star import build_star, load_star
from fxmart.sources.landed import COUNTRY_SCHEMA, INVOICE_SCHEMA, REPLY_SCHEMA

COUNTRIES = [
    ("ANTARCTICA", "No universal currency", "", "", ""),
    ("FRANCE", "Euro", "EUR", "978", "2"),
    ("JAPAN", "Yen", "JPY", "392", "0"),
    ("SWITZERLAND", "Swiss Franc", "CHF", "756", "2"),
    ("SWITZERLAND", "WIR Euro", "CHE", "947", "2"),
    ("UNITED KINGDOM", "Pound Sterling", "GBP", "826", "2"),
    ("TARNHOLM ", "Tarn Crown", "TNC", "008", " "),
    ("TARNHOLM ", "Tarn Crown", "TNC", "008", " "),
]
REPLY = '{"base":"GBP","rates":{"GBP":1.0,"EUR":1.125,"JPY":148.1234567891,"CHF":1.65},"date":"2010-01-08"}'


def lines_frame(spark, rows):
    full = []
    for invoice, code, qty, when, price, customer, country in rows:
        day = when[:10]
        full.append(
            (invoice, code, "ITEM", qty, when, price, customer, country,
             f"transactions/{day[:4]}/{day}__transactions_000.gz", dt.datetime(2010, 1, 11))
        )
    return spark.createDataFrame(full, INVOICE_SCHEMA)


@pytest.fixture()
def star(spark):
    lines = lines_frame(
        spark,
        [
            ("1001", "A1", "12", "2010-01-08 09:15:00", "2.55", "13085.0", "United Kingdom"),
            ("1002", "B2", "3", "2010-01-08 10:30:00", "1.00", "12437.0", "France"),
            ("1002", "B2", "3", "2010-01-08 10:30:00", "1.00", "12437.0", "France"),
            ("1003", "C3", "1", "2010-01-08 11:00:00", "4.25", "", "EIRE"),
            ("1004", "D4", "2", "2010-01-08 12:00:00", "10.00", "12377.0", "Switzerland"),
            ("C1005", "B2", "-1", "2010-01-10 14:00:00", "1.00", "12437.0", "France"),
            ("1006", "E5", "10", "2010-01-10 14:00:00", "0.85", "12763.0", "Japan"),
            ("1007", "F6", "1", "2010-01-10 15:45:00", "0.001", "   ", "Antarctica"),
        ],
    )
    countries = spark.createDataFrame(COUNTRIES, COUNTRY_SCHEMA)
    replies = spark.createDataFrame(
        [(d, REPLY, 200, dt.datetime(2010, 1, 11)) for d in ("2010-01-08", "2010-01-09", "2010-01-10")],
        REPLY_SCHEMA,
    )
    return build_star(lines, countries, replies)


def test_country_ids_follow_sorted_rows_and_keep_repeats(star):
    rows = star.dim_country.orderBy("id").collect()
    assert [r.id for r in rows] == list(range(1, 9))
    assert rows[-1].entity == "UNITED KINGDOM"
    tarnholm = [r for r in rows if r.entity == "TARNHOLM "]
    assert [r.id for r in tarnholm] == [6, 7] and tarnholm[0].numeric_code == 8 and tarnholm[0].minor_unit is None
    antarctica = rows[0]
    assert antarctica.alpha_code is None and antarctica.numeric_code is None


def test_bad_country_code_fails_the_load(spark):
    bad = spark.createDataFrame([("X", "Y", "XYZW", "1", "2")], COUNTRY_SCHEMA)
    with pytest.raises(Exception):
        model.dim_country(bad).collect()
    bad_code = spark.createDataFrame([("X", "Y", "XYZ", "N.A.", "2")], COUNTRY_SCHEMA)
    with pytest.raises(Exception):
        model.dim_country(bad_code).collect()


def test_facts_double_for_two_currencies_and_keep_misses(star):
    facts = star.fact.collect()
    assert len(facts) == 9
    assert len({r.id for r in facts}) == 9
    assert sum(1 for r in facts if r.country_id is None) == 1
    assert sum(1 for r in facts if r.fx_rate_id is None) == 3


def test_report_prices(star):
    from fxmart.plans.reports import multi_currency_report

    report = multi_currency_report(star.fact, star.dim_date, star.dim_fx_rate, "2010-01-01", "2010-02-01").collect()
    got = sorted((r.local_currency, str(r.local_unit_price), str(r.total_base_price), str(r.total_local_price)) for r in report)
    assert got == sorted(
        [
            ("GBP", "2.55", "30.60", "30.60"),
            ("EUR", "1.13", "3.00", "3.38"),
            ("EUR", "1.13", "3.00", "3.38"),
            ("CHF", "16.50", "20.00", "33.00"),
            ("EUR", "1.13", "-1.00", "-1.13"),
            ("JPY", "125.90", "8.50", "1259.05"),
        ]
    )


def test_calendar_keys(spark):
    lines = lines_frame(spark, [("1", "A", "1", "2010-01-03 10:00:00", "1.00", "", "France")])
    from fxmart.operators.staging import typed_invoice_lines

    row = model.dim_date(typed_invoice_lines(lines)).collect()[0]
    assert (row.id, row.week, row.year, row.week_day, row.hour, row.day) == (1262512800, 53, 2010, 0, 10, 3)


def test_calendar_key_ignores_session_zone(spark):
    lines = lines_frame(spark, [("1", "A", "1", "2010-03-14 02:30:00", "1.00", "", "France")])
    from fxmart.operators.staging import typed_invoice_lines

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = model.dim_date(typed_invoice_lines(lines)).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.id == 1268533800


def test_money_is_rounded_once(spark):
    df = spark.createDataFrame([(Decimal("0.01"), Decimal("0.4999999999"), 1)], "p decimal(12,2), r decimal(18,10), q int")
    row = df.select(
        convert_total(F.col("p"), F.col("q"), F.col("r")).alias("t"),
        convert_unit(F.col("p"), F.col("r")).alias("u"),
        line_total(F.col("p"), F.col("q")).alias("b"),
    ).collect()[0]
    assert (str(row.t), str(row.u), str(row.b)) == ("0.00", "0.00", "0.01")


def test_fact_ids_do_not_depend_on_partitioning(spark, sf001):
    star = load_star(spark, sf001)
    first = {(r.id, r.invoice_id, r.stock_code) for r in star.fact.select("id", "invoice_id", "stock_code").collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = load_star(spark, sf001).fact.select("id", "invoice_id", "stock_code").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == {(r.id, r.invoice_id, r.stock_code) for r in again}
    assert len(first) == len(again)


def test_rate_rows_are_unique_per_code_and_day(spark, sf001):
    from fxmart.sources import landed

    dim = rates.dim_fx_rate(landed.fx_replies(spark, sf001))
    assert dim.count() == dim.select("exchange", "file_date").distinct().count()
    assert dim.count() == dim.select("id").distinct().count()


def test_error_replies_are_rejected_and_rates_rounded(spark):
    replies = spark.createDataFrame(
        [
            ("2010-01-04", '{"error":"x"}', 503, dt.datetime(2010, 1, 5)),
            ("2010-01-04", '{"base":"GBP","rates":{"AAA":1.61234567895},"date":"2010-01-04"}', 200, dt.datetime(2010, 1, 5)),
            ("2010-01-05", "not json", None, dt.datetime(2010, 1, 6)),
        ],
        REPLY_SCHEMA,
    )
    rows = rates.flatten_fx_replies(replies).collect()
    assert [(r.exchange, str(r.rates), r.file_date) for r in rows] == [("AAA", "1.6123456790", dt.date(2010, 1, 4))]


def test_later_fetch_wins_and_ties_go_to_smaller_body(spark):
    a = '{"base":"GBP","rates":{"AAA":1.5},"date":"2010-01-04"}'
    b = '{"base":"GBP","rates":{"AAA":2.5},"date":"2010-01-04"}'
    t = dt.datetime(2010, 1, 5)
    replies = spark.createDataFrame(
        [("2010-01-04", b, 200, t), ("2010-01-04", a, 200, t), ("2010-01-04", '{"error":"late"}', 429, t + dt.timedelta(hours=1))],
        REPLY_SCHEMA,
    )
    rows = rates.dim_fx_rate(replies).collect()
    assert [str(r.rates) for r in rows] == ["1.5000000000"]


def test_as_of_rates_fill_weekends(spark):
    def reply(day, quote, value):
        return (day, f'{{"base":"GBP","rates":{{"AAA":{value}}},"date":"{quote}"}}', 200, dt.datetime(2011, 12, 1))

    replies = spark.createDataFrame(
        [reply("2011-12-02", "2011-12-02", 1.1), reply("2011-12-05", "2011-12-05", 1.2)], REPLY_SCHEMA
    )
    as_of = rates.fx_rates_as_of(rates.flatten_fx_replies(replies)).orderBy("day").collect()
    assert [r.day.day for r in as_of] == [2, 3, 4, 5, 6, 7, 8, 9]
    assert [r.stale_days for r in as_of][:4] == [0, 1, 2, 0]
    ranges = rates.rate_validity_ranges(rates.fx_rates_as_of(rates.flatten_fx_replies(replies))).collect()
    assert len(ranges) == 2


def test_missing_table_raises(spark, scratch):
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{scratch}/absent.parquet").collect()
