"""Checks on closed books: restated months, files against the report, refunds' currency effects, rate coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import epoch_seconds, month_start
from ..functions.money import convert_total, line_total, money_sum
from ..functions.parsing import text_day
from ..operators import model, rates, staging

MONEY = "decimal(38,2)"
CLOSE_DAY = 4


def fx_rate_coverage(replies: DataFrame, countries: DataFrame, dim_rates: DataFrame) -> DataFrame:
    """Per currency and month: how many of the requested days have a rate.

    Currencies are those of the country list and those ever quoted. A month
    without any rate for a currency keeps its row, with a coverage of 0.
    """
    days = replies.select(text_day(F.col("requested_for")).alias("day")).where("day is not null").distinct()
    requested = days.groupBy(month_start(F.col("day")).alias("month")).agg(F.count("day").alias("n_requested"))
    listed = countries.select(F.col("alpha_code").alias("exchange"))
    currencies = listed.union(dim_rates.select("exchange")).where("exchange is not null").distinct()
    rated = dim_rates.groupBy("exchange", month_start(F.to_date("file_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_with_rate")
    )
    # Currencies times months: bounded by the calendar, whatever the number of sales.
    found = currencies.crossJoin(requested).join(rated, ["exchange", "month"], "left")
    n = F.coalesce("n_with_rate", F.lit(0).cast("bigint"))
    return found.select("exchange", "month", "n_requested", n.alias("n_with_rate"), (n / F.col("n_requested")).alias("coverage"))


def _closed_at(day: Column, close_day: int) -> Column:
    """When the month of ``day`` closes: midnight of a day of the following month."""
    return F.date_add(F.add_months(month_start(day), 1), close_day - 1).cast("timestamp_ntz")


def _monthly_revenue(typed: DataFrame, countries: DataFrame, dim_rates: DataFrame, suffix: str) -> DataFrame:
    rated = model.fx_rate_lookup(model.country_lookup(typed, countries), dim_rates).where("fx_rate_id is not null")
    price, quantity = F.col("price"), F.col("quantity")
    return rated.groupBy(
        month_start(F.to_date("invoice_date")).alias("month"), F.col("alpha_code").alias("local_currency")
    ).agg(
        F.count(F.lit(1)).alias(f"n_lines_{suffix}"),
        money_sum(line_total(price, quantity)).alias(f"base_{suffix}"),
        money_sum(convert_total(price, quantity, F.col("rate"))).alias(f"local_{suffix}"),
    )


def month_close_restatements(
    typed: DataFrame, countries: DataFrame, replies: DataFrame, close_day: int = CLOSE_DAY
) -> DataFrame:
    """Each month's revenue per currency as known at its close, as known now, and the change.

    Closed figures use the lines landed and the replies fetched by midnight of
    ``close_day`` in the following month. Missing figures count as 0.
    """
    in_time = typed.where(F.col("landed_at") <= _closed_at(F.to_date("invoice_date"), close_day))
    known = replies.where(F.col("fetched_at") <= _closed_at(text_day(F.col("requested_for")), close_day))
    closed = _monthly_revenue(in_time, countries, rates.dim_fx_rate(known), "closed")
    now = _monthly_revenue(typed, countries, rates.dim_fx_rate(replies), "now")
    figures = ["n_lines_closed", "base_closed", "local_closed", "n_lines_now", "base_now", "local_now"]
    zero = {c: F.lit(0).cast("bigint" if c.startswith("n_") else MONEY) for c in figures}
    both = closed.join(now, ["month", "local_currency"], "full").select(
        "month", "local_currency", *(F.coalesce(c, zero[c]).alias(c) for c in figures)
    )
    return both.select(
        "*",
        (F.col("base_now") - F.col("base_closed")).cast(MONEY).alias("base_change"),
        (F.col("local_now") - F.col("local_closed")).cast(MONEY).alias("local_change"),
    )


def reconcile_files_with_report(lines: DataFrame, countries: DataFrame, dim_rates: DataFrame) -> DataFrame:
    """Per landed file: its raw, quarantined and typed lines, and how far its facts got, in lines and in GBP.

    A line of a country listed twice is one typed line and two facts.
    """
    staged = staging.stage_invoice_lines(lines)
    bad = F.col("bad_quantity") | F.col("bad_price") | F.col("bad_invoice_date") | F.col("bad_customer_id")
    amount = line_total(F.col("price"), F.col("quantity"))

    def total(which: Column) -> Column:
        return F.coalesce(money_sum(F.when(which, amount)), F.lit(0).cast(MONEY))

    files = staged.groupBy("file_name", "run_date").agg(
        F.count(F.lit(1)).alias("n_raw"), F.count_if(bad).alias("n_bad"), total(~bad).alias("base_typed")
    )
    typed = staged.where(~bad).select(*staging.TYPED_COLUMNS)
    facts = model.fx_rate_lookup(model.country_lookup(typed, countries), dim_rates)
    reached = {
        "no_country": F.col("country_id").isNull(),
        "no_rate": F.col("country_id").isNotNull() & F.col("fx_rate_id").isNull(),
        "reported": F.col("fx_rate_id").isNotNull(),
    }
    per_file = facts.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_facts"),
        *(F.count_if(which).alias(f"n_{name}") for name, which in reached.items()),
        *(total(which).alias(f"base_{name}") for name, which in reached.items()),
    )
    counts = ["n_facts", *(f"n_{name}" for name in reached)]
    sums = [f"base_{name}" for name in reached]
    return files.join(per_file, "file_name", "left").select(
        "file_name",
        "run_date",
        "n_raw",
        "n_bad",
        (F.col("n_raw") - F.col("n_bad")).alias("n_typed"),
        *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts),
        "base_typed",
        *(F.coalesce(c, F.lit(0).cast(MONEY)).alias(c) for c in sums),
    )


def refund_currency_effects(typed: DataFrame, countries: DataFrame, dim_rates: DataFrame) -> DataFrame:
    """What each refund costs or saves in the customer's currency because the rate moved since the sale.

    A refund's sale is the same customer's latest earlier purchase of the
    product in the same currency. Without one, the sale's columns are null.
    """
    rated = model.fx_rate_lookup(model.country_lookup(typed, countries), dim_rates).where(
        "fx_rate_id is not null and customer_id is not null and stock_code is not null"
    )
    is_refund = F.col("invoice_id").startswith("C") & (F.col("quantity") < 0) & F.col("price").isNotNull()
    sold = staging.is_sale(F.col("invoice_id")) & (F.col("quantity") > 0)
    purchases = Window.partitionBy("customer_id", "stock_code", "alpha_code").orderBy("second")
    before = purchases.rangeBetween(Window.unboundedPreceding, -1)
    sale = F.when(sold, F.struct(F.to_date("invoice_date").alias("day"), F.col("rate")))
    matched = (
        rated.where(is_refund | sold)
        .withColumn("second", epoch_seconds(F.col("invoice_date")))
        .withColumn("sale", F.last(sale, ignorenulls=True).over(before))
        .where(is_refund)
    )
    price, quantity = F.col("price"), F.col("quantity")
    refund_local = convert_total(price, quantity, F.col("rate"))
    at_sale_rate = convert_total(price, quantity, F.col("sale.rate"))
    return matched.select(
        "invoice_id",
        "stock_code",
        "customer_id",
        "invoice_date",
        F.col("alpha_code").alias("local_currency"),
        "quantity",
        "price",
        F.col("rate").alias("refund_rate"),
        refund_local.alias("refund_local"),
        F.col("sale.day").alias("sale_date"),
        F.col("sale.rate").alias("sale_rate"),
        at_sale_rate.alias("local_at_sale_rate"),
        (refund_local - at_sale_rate).cast(MONEY).alias("fx_effect"),
    )


# Reference SQL (DuckDB dialect) over the landed tables.
FX_RATE_COVERAGE_SQL = f"""WITH {model.STAR_CTE},
days AS (SELECT DISTINCT CAST(requested_for AS DATE) AS day FROM fx_replies),
months AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_requested FROM days GROUP BY 1),
codes AS (SELECT alpha_code AS exchange FROM dim_country WHERE alpha_code IS NOT NULL UNION SELECT exchange FROM dim_fx_rate)
SELECT c.exchange, m.month, m.n_requested, count(f.id) AS n_with_rate, count(f.id) / m.n_requested AS coverage
FROM codes c CROSS JOIN months m
LEFT JOIN dim_fx_rate f ON f.exchange = c.exchange AND CAST(date_trunc('month', f.file_date) AS DATE) = m.month
GROUP BY 1, 2, 3"""

_MONTHLY = """SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, local_currency, count(*) AS n,
       sum(total_base_price) AS base, sum(total_local_price) AS local FROM report_all GROUP BY 1, 2"""
_CLOSE = "date_trunc('month', {day}) + INTERVAL 1 MONTH + INTERVAL 3 DAY"
_CLOSED_STAR = model.STAR_CTE.replace(
    "FROM invoice_lines",
    "FROM (SELECT * FROM invoice_lines WHERE landed_at <= "
    + _CLOSE.format(day="TRY_CAST(invoice_date AS TIMESTAMP)")
    + ") AS invoice_lines",
).replace(
    "FROM fx_replies",
    "FROM (SELECT * FROM fx_replies WHERE fetched_at <= "
    + _CLOSE.format(day="CAST(requested_for AS TIMESTAMP)")
    + ") AS fx_replies",
)
MONTH_CLOSE_RESTATEMENTS_SQL = f"""
SELECT month, local_currency, coalesce(c.n, 0) AS n_lines_closed, coalesce(c.base, 0) AS base_closed,
       coalesce(c.local, 0) AS local_closed, coalesce(n.n, 0) AS n_lines_now, coalesce(n.base, 0) AS base_now,
       coalesce(n.local, 0) AS local_now, coalesce(n.base, 0) - coalesce(c.base, 0) AS base_change,
       coalesce(n.local, 0) - coalesce(c.local, 0) AS local_change
FROM (WITH {_CLOSED_STAR} {_MONTHLY}) c FULL JOIN (WITH {model.STAR_CTE} {_MONTHLY}) n USING (month, local_currency)"""

RECONCILE_FILES_WITH_REPORT_SQL = f"""WITH {model.STAR_CTE},
raw AS (SELECT file_name, count(*) AS n_raw FROM invoice_lines GROUP BY 1),
typed AS (SELECT file_name, count(*) AS n_typed, sum(price * quantity) AS base_typed FROM typed_lines GROUP BY 1),
facts AS (
    SELECT file_name, count(*) AS n_facts, count(*) FILTER (WHERE country_id IS NULL) AS n_no_country,
           count(*) FILTER (WHERE country_id IS NOT NULL AND fx_rate_id IS NULL) AS n_no_rate,
           count(fx_rate_id) AS n_reported,
           sum(price * quantity) FILTER (WHERE country_id IS NULL) AS base_no_country,
           sum(price * quantity) FILTER (WHERE country_id IS NOT NULL AND fx_rate_id IS NULL) AS base_no_rate,
           sum(price * quantity) FILTER (WHERE fx_rate_id IS NOT NULL) AS base_reported
    FROM fx_rate_lookup GROUP BY 1
)
SELECT file_name, TRY_CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})__', 1) AS DATE) AS run_date,
       n_raw, n_raw - coalesce(n_typed, 0) AS n_bad, coalesce(n_typed, 0) AS n_typed, coalesce(n_facts, 0) AS n_facts,
       coalesce(n_no_country, 0) AS n_no_country, coalesce(n_no_rate, 0) AS n_no_rate,
       coalesce(n_reported, 0) AS n_reported, coalesce(base_typed, 0) AS base_typed,
       coalesce(base_no_country, 0) AS base_no_country, coalesce(base_no_rate, 0) AS base_no_rate,
       coalesce(base_reported, 0) AS base_reported
FROM raw LEFT JOIN typed USING (file_name) LEFT JOIN facts USING (file_name)"""

REFUND_CURRENCY_EFFECTS_SQL = f"""WITH {model.STAR_CTE},
refunds AS (
    SELECT * FROM report_all WHERE invoice_id LIKE 'C%' AND unit_quantity < 0 AND customer_id IS NOT NULL
       AND stock_code IS NOT NULL AND base_unit_price IS NOT NULL
),
sales AS (
    SELECT DISTINCT customer_id, stock_code, local_currency, invoice_time, local_exchange_rate AS sale_rate
    FROM report_all WHERE unit_quantity > 0 AND left(invoice_id, 1) NOT IN ('C', 'A')
),
matched AS (
    SELECT r.*, s.invoice_time AS sale_time, s.sale_rate,
           CAST(round(CAST(r.total_base_price AS DECIMAL(19,2)) * s.sale_rate, 2) AS DECIMAL(29,2)) AS at_sale_rate
    FROM refunds r ASOF LEFT JOIN sales s
      ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.local_currency = r.local_currency
     AND r.invoice_time > s.invoice_time
)
SELECT invoice_id, stock_code, customer_id, invoice_time AS invoice_date, local_currency, unit_quantity AS quantity,
       base_unit_price AS price, local_exchange_rate AS refund_rate, total_local_price AS refund_local,
       CAST(sale_time AS DATE) AS sale_date, sale_rate, at_sale_rate AS local_at_sale_rate,
       total_local_price - at_sale_rate AS fx_effect
FROM matched"""
