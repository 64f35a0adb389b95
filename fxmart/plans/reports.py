"""The multi-currency report and the revenue reports built on it.

The report prices each fact in GBP and in its local currency. Its joins are
inner: a fact without a calendar row or without a rate is left out. The rate
dimension is bounded by days x currencies and is broadcast after a size check;
the calendar dimension grows with distinct invoice seconds, so it is filtered
to the report's range and joined by the planner's choice, never forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import BASE_CURRENCY
from ..functions.calendar import month_start
from ..functions.money import convert_total, convert_unit, line_total, money_sum

REPORT_COLUMNS = [
    "transaction_id",
    "invoice_date",
    "stock_code",
    "description",
    "base_currency",
    "local_currency",
    "local_exchange_rate",
    "unit_quantity",
    "base_unit_price",
    "local_unit_price",
    "total_base_price",
    "total_local_price",
]


def _range_filter(col, start, end):
    conds = []
    if start is not None:
        conds.append(col >= F.lit(start).cast("date").cast("timestamp_ntz"))
    if end is not None:
        conds.append(col < F.lit(end).cast("date").cast("timestamp_ntz"))
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def priced_facts(fact: DataFrame, dim_date: DataFrame | None, dim_fx_rate: DataFrame, start=None, end=None) -> DataFrame:
    """Facts in [start, end) joined to their calendar row and their rate row.

    ``dim_date=None`` states that the calendar was built from the same typed
    lines as the facts, so every non-NULL date_id has its row and the join is
    replaced by a NULL check. The result keeps the fact, calendar and rate
    columns needed downstream (``fx_date`` is the rate's quote day).
    """
    facts = fact.where(_range_filter(F.col("invoice_date"), start, end) & F.col("fx_rate_id").isNotNull())
    if dim_date is None:
        dated = facts.where(F.col("date_id").isNotNull()).withColumn("_day", F.to_date("invoice_date"))
    else:
        dates = dim_date.where(_range_filter(F.col("date_time"), start, end)).select(
            F.col("id").alias("date_id"), F.to_date("date_time").alias("_day")
        )
        dated = facts.join(dates, "date_id")
    rates = dim_fx_rate.select(
            F.col("id").alias("fx_rate_id"),
            F.col("exchange"),
            F.col("rates"),
            F.to_date("date").alias("fx_date"),
        )
    return dated.join(rates, "fx_rate_id")


def report_columns(priced: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The report's columns, followed by any ``extra`` priced-fact columns.

    Facts built without surrogate ids (for whole-span aggregates, which never
    read them) give a report without ``transaction_id``.
    """
    price, qty, rate = F.col("price"), F.col("quantity"), F.col("rates")
    ident = [F.col("id").alias("transaction_id")] if "id" in priced.columns else []
    return priced.select(
        *ident,
        F.col("_day").alias("invoice_date"),
        "stock_code",
        "description",
        F.lit(BASE_CURRENCY).alias("base_currency"),
        F.col("exchange").alias("local_currency"),
        F.col("rates").alias("local_exchange_rate"),
        F.col("quantity").alias("unit_quantity"),
        F.col("price").alias("base_unit_price"),
        convert_unit(price, rate).alias("local_unit_price"),
        line_total(price, qty).alias("total_base_price"),
        convert_total(price, qty, rate).alias("total_local_price"),
        *extra,
    )


def multi_currency_report(fact: DataFrame, dim_date: DataFrame | None, dim_fx_rate: DataFrame, start="2010-01-01", end="2010-02-01") -> DataFrame:
    """Each fact with start <= invoice_date < end, in GBP and in local currency."""
    return report_columns(priced_facts(fact, dim_date, dim_fx_rate, start, end))


def stored_report(warehouse, start="2010-01-01", end="2010-02-01") -> DataFrame:
    """The multi-currency report served from the stored star schema.

    Invoice times do not follow run days (late lines), so the run days whose
    lines fall in [start, end) are read from the small coverage table and
    semi-joined on the fact's partition column: Spark prunes every other
    run-day partition at run time (dynamic partition pruning).
    """
    covered = (
        warehouse.read("run_day_coverage")
        .where(
            (F.col("invoice_day") >= F.lit(start).cast("date")) & (F.col("invoice_day") < F.lit(end).cast("date"))
        )
        .select("run_date")
        .distinct()
    )
    facts = warehouse.read("fact_transaction").join(covered, "run_date", "left_semi")
    return multi_currency_report(facts, warehouse.read("dim_date"), warehouse.read("dim_fx_rate"), start, end)


def revenue_over_time(report: DataFrame) -> DataFrame:
    """Revenue per calendar month and local currency, in GBP and local currency."""
    return report.groupBy(month_start(F.col("invoice_date")).alias("month"), "local_currency").agg(
        F.count(F.lit(1)).alias("n_lines"),
        money_sum("total_base_price").alias("total_base_price"),
        money_sum("total_local_price").alias("total_local_price"),
    )


def month_over_month_growth(revenue: DataFrame) -> DataFrame:
    """Growth of GBP revenue against the immediately preceding calendar month of the same currency."""
    prev = revenue.select(
        F.add_months("month", 1).alias("month"),
        "local_currency",
        F.col("total_base_price").alias("prev_base"),
    )
    joined = revenue.select("month", "local_currency", "total_base_price").join(
        prev, ["month", "local_currency"], "left"
    )
    return joined.withColumn(
        "growth",
        F.when(
            F.col("prev_base").isNotNull() & (F.col("prev_base") != 0),
            F.col("total_base_price").cast("double") / F.col("prev_base").cast("double") - 1.0,
        ),
    )


def invoice_currency_totals(report_with_ids: DataFrame) -> DataFrame:
    """Per invoice and local currency: first day, lines and totals."""
    return report_with_ids.groupBy("invoice_id", "local_currency").agg(
        F.min("invoice_date").alias("invoice_day"),
        F.count(F.lit(1)).alias("n_lines"),
        money_sum("total_base_price").alias("total_base_price"),
        money_sum("total_local_price").alias("total_local_price"),
    )


def currency_exposure(report: DataFrame) -> DataFrame:
    """Per year and local currency: GBP revenue and its share of the year's total."""
    per = report.groupBy(F.year("invoice_date").alias("year"), "local_currency").agg(
        F.count(F.lit(1)).alias("n_lines"),
        money_sum("total_base_price").alias("total_base_price"),
        money_sum("total_local_price").alias("total_local_price"),
    )
    year_total = F.sum("total_base_price").over(Window.partitionBy("year"))
    return per.select(
        "year",
        "local_currency",
        "n_lines",
        "total_base_price",
        F.when(year_total != 0, F.col("total_base_price").cast("double") / year_total.cast("double")).alias(
            "base_share"
        ),
        "total_local_price",
    )


def weekend_rate_usage(priced_report: DataFrame) -> DataFrame:
    """Per month: priced lines that used a rate quoted before their invoice day."""
    stale = F.col("fx_date") < F.col("invoice_date")
    per = priced_report.groupBy(month_start(F.col("invoice_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(stale, 1)).alias("n_stale"),
        F.coalesce(money_sum(F.when(stale, F.col("total_base_price"))), F.lit(0).cast("decimal(38,2)")).alias(
            "stale_base_amount"
        ),
    )
    return per.select(
        "month",
        "n_lines",
        "n_stale",
        (F.col("n_stale") / F.col("n_lines")).cast("double").alias("stale_share"),
        "stale_base_amount",
    )


def running_revenue_ytd(report: DataFrame) -> DataFrame:
    """Daily revenue per local currency with year-to-date running totals."""
    daily = report.groupBy("local_currency", F.col("invoice_date").alias("day")).agg(
        money_sum("total_base_price").alias("day_base"),
        money_sum("total_local_price").alias("day_local"),
    )
    w = (
        Window.partitionBy("local_currency", F.year("day"))
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily.select(
        "local_currency",
        "day",
        "day_base",
        "day_local",
        F.sum("day_base").over(w).cast("decimal(38,2)").alias("ytd_base"),
        F.sum("day_local").over(w).cast("decimal(38,2)").alias("ytd_local"),
    )


def cross_currency_report(report: DataFrame, dim_fx_rate: DataFrame, target: str = "CCU") -> DataFrame:
    """Report lines restated in one target currency through GBP, at the target's rate on each day."""
    target_rates = dim_fx_rate.where(F.col("exchange") == F.lit(target)).select(
            F.to_date("file_date").alias("invoice_date"), F.col("rates").alias("target_rate")
        )
    joined = report.join(target_rates, "invoice_date")
    return joined.select(
        "transaction_id",
        "invoice_date",
        "local_currency",
        "total_base_price",
        "total_local_price",
        F.lit(target).alias("target_currency"),
        "target_rate",
        convert_total(F.col("base_unit_price"), F.col("unit_quantity"), F.col("target_rate")).alias(
            "total_target_price"
        ),
    )


def constant_currency_revenue(report: DataFrame, dim_fx_rate: DataFrame, reference_day: str = "2010-01-04") -> DataFrame:
    """Monthly local revenue at actual rates and at one reference day's rates."""
    ref = dim_fx_rate.where(F.to_date("file_date") == F.lit(reference_day).cast("date")).select(
            F.col("exchange").alias("local_currency"), F.col("rates").alias("ref_rate")
        )
    rows = report.join(ref, "local_currency", "left").withColumn(
        "_constant",
        convert_total(F.col("base_unit_price"), F.col("unit_quantity"), F.col("ref_rate")),
    )
    per = rows.groupBy(month_start(F.col("invoice_date")).alias("month"), "local_currency").agg(
        money_sum("total_local_price").alias("actual_local"),
        F.max("ref_rate").alias("ref_rate"),
        money_sum("_constant").alias("_constant_sum"),
    )
    constant = F.when(F.col("ref_rate").isNotNull(), F.col("_constant_sum")).cast("decimal(38,2)")
    return per.select(
        "month",
        "local_currency",
        "actual_local",
        "ref_rate",
        constant.alias("constant_local"),
        (F.col("actual_local") - constant).cast("decimal(38,2)").alias("fx_effect"),
    )


def revenue_by_country_month(fact: DataFrame, dim_country: DataFrame, dim_fx_rate: DataFrame) -> DataFrame:
    """Monthly sales per destination entity and currency, with local revenue of the priced facts.

    A fact is priced when the report holds it: it has a rate row and a
    calendar row (the calendar is built from the same lines, so a non-NULL
    date_id suffices). Both dimensions are bounded and broadcast, so the facts
    are aggregated without any shuffle join.
    """
    countries = dim_country.select(F.col("id").alias("country_id"), "entity", "alpha_code")
    rates = dim_fx_rate.select(F.col("id").alias("fx_rate_id"), F.col("rates").alias("_rate"))
    facts = fact.join(countries, "country_id", "left").join(rates, "fx_rate_id", "left")
    priced = F.col("_rate").isNotNull() & F.col("date_id").isNotNull()
    local = F.when(priced, convert_total(F.col("price"), F.col("quantity"), F.col("_rate")))
    return facts.groupBy(month_start(F.col("invoice_date")).alias("month"), "entity", "alpha_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("invoice_id").alias("n_invoices"),
        F.countDistinct("customer_id").alias("n_customers"),
        money_sum(line_total(F.col("price"), F.col("quantity"))).alias("base_revenue"),
        money_sum(local).alias("local_revenue"),
    )


# Reference SQL (DuckDB dialect) over the landed tables.
def _star_cte() -> str:
    from ..operators.model import STAR_CTE

    return STAR_CTE


REPORT_SELECT = """transaction_id, invoice_date, stock_code, description, base_currency, local_currency,
       local_exchange_rate, unit_quantity, base_unit_price, local_unit_price, total_base_price, total_local_price"""

MULTI_CURRENCY_REPORT_SQL = f"""WITH {_star_cte()}
SELECT {REPORT_SELECT}
FROM report_all
WHERE invoice_time >= TIMESTAMP '2010-01-01 00:00:00' AND invoice_time < TIMESTAMP '2010-02-01 00:00:00'"""

REVENUE_OVER_TIME_SQL = f"""WITH {_star_cte()}
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, local_currency, count(*) AS n_lines,
       CAST(sum(total_base_price) AS DECIMAL(38,2)) AS total_base_price,
       CAST(sum(total_local_price) AS DECIMAL(38,2)) AS total_local_price
FROM report_all GROUP BY 1, 2"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""WITH {_star_cte()},
rev AS (
    SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, local_currency,
           CAST(sum(total_base_price) AS DECIMAL(38,2)) AS total_base_price
    FROM report_all GROUP BY 1, 2
)
SELECT r.month, r.local_currency, r.total_base_price, p.total_base_price AS prev_base,
       CASE WHEN p.total_base_price IS NOT NULL AND p.total_base_price <> 0
            THEN CAST(r.total_base_price AS DOUBLE) / CAST(p.total_base_price AS DOUBLE) - 1 END AS growth
FROM rev r LEFT JOIN rev p
  ON p.local_currency = r.local_currency AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = r.month"""

INVOICE_CURRENCY_TOTALS_SQL = f"""WITH {_star_cte()}
SELECT invoice_id, local_currency, min(invoice_date) AS invoice_day, count(*) AS n_lines,
       CAST(sum(total_base_price) AS DECIMAL(38,2)) AS total_base_price,
       CAST(sum(total_local_price) AS DECIMAL(38,2)) AS total_local_price
FROM report_all GROUP BY 1, 2"""

CURRENCY_EXPOSURE_SQL = f"""WITH {_star_cte()},
per AS (
    SELECT CAST(year(invoice_date) AS INTEGER) AS year, local_currency, count(*) AS n_lines,
           CAST(sum(total_base_price) AS DECIMAL(38,2)) AS total_base_price,
           CAST(sum(total_local_price) AS DECIMAL(38,2)) AS total_local_price
    FROM report_all GROUP BY 1, 2
)
SELECT year, local_currency, n_lines, total_base_price,
       CASE WHEN sum(total_base_price) OVER (PARTITION BY year) <> 0
            THEN CAST(total_base_price AS DOUBLE) / CAST(sum(total_base_price) OVER (PARTITION BY year) AS DOUBLE) END
            AS base_share,
       total_local_price
FROM per"""

WEEKEND_RATE_USAGE_SQL = f"""WITH {_star_cte()}
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS n_lines,
       count(*) FILTER (WHERE CAST(fx_date AS DATE) < invoice_date) AS n_stale,
       CAST(count(*) FILTER (WHERE CAST(fx_date AS DATE) < invoice_date) AS DOUBLE) / count(*) AS stale_share,
       CAST(coalesce(sum(total_base_price) FILTER (WHERE CAST(fx_date AS DATE) < invoice_date), 0) AS DECIMAL(38,2))
           AS stale_base_amount
FROM report_all GROUP BY 1"""

RUNNING_REVENUE_YTD_SQL = f"""WITH {_star_cte()},
daily AS (
    SELECT local_currency, invoice_date AS day,
           CAST(sum(total_base_price) AS DECIMAL(38,2)) AS day_base,
           CAST(sum(total_local_price) AS DECIMAL(38,2)) AS day_local
    FROM report_all GROUP BY 1, 2
)
SELECT local_currency, day, day_base, day_local,
       CAST(sum(day_base) OVER w AS DECIMAL(38,2)) AS ytd_base,
       CAST(sum(day_local) OVER w AS DECIMAL(38,2)) AS ytd_local
FROM daily
WINDOW w AS (PARTITION BY local_currency, year(day) ORDER BY day ROWS UNBOUNDED PRECEDING)"""

CROSS_CURRENCY_REPORT_SQL = f"""WITH {_star_cte()}
SELECT r.transaction_id, r.invoice_date, r.local_currency, r.total_base_price, r.total_local_price,
       'CCU' AS target_currency, t.rates AS target_rate,
       CAST(round(CAST(r.base_unit_price * r.unit_quantity AS DECIMAL(19,2)) * t.rates, 2) AS DECIMAL(29,2))
           AS total_target_price
FROM report_all r JOIN dim_fx_rate t ON t.exchange = 'CCU' AND CAST(t.file_date AS DATE) = r.invoice_date
WHERE r.invoice_time >= TIMESTAMP '2010-01-01 00:00:00' AND r.invoice_time < TIMESTAMP '2010-02-01 00:00:00'"""

CONSTANT_CURRENCY_REVENUE_SQL = f"""WITH {_star_cte()},
ref AS (SELECT exchange, rates AS ref_rate FROM dim_fx_rate WHERE CAST(file_date AS DATE) = DATE '2010-01-04'),
per AS (
    SELECT CAST(date_trunc('month', r.invoice_date) AS DATE) AS month, r.local_currency,
           CAST(sum(r.total_local_price) AS DECIMAL(38,2)) AS actual_local, max(f.ref_rate) AS ref_rate,
           CAST(sum(round(CAST(r.base_unit_price * r.unit_quantity AS DECIMAL(19,2)) * f.ref_rate, 2)) AS DECIMAL(38,2))
               AS constant_sum
    FROM report_all r LEFT JOIN ref f ON f.exchange = r.local_currency
    GROUP BY 1, 2
)
SELECT month, local_currency, actual_local, ref_rate,
       CASE WHEN ref_rate IS NOT NULL THEN constant_sum END AS constant_local,
       CAST(actual_local - CASE WHEN ref_rate IS NOT NULL THEN constant_sum END AS DECIMAL(38,2)) AS fx_effect
FROM per"""

REVENUE_BY_COUNTRY_MONTH_SQL = f"""WITH {_star_cte()},
priced AS (SELECT transaction_id, total_local_price FROM report_all)
SELECT CAST(date_trunc('month', f.invoice_date) AS DATE) AS month, c.entity, c.alpha_code,
       count(*) AS n_lines, count(DISTINCT f.invoice_id) AS n_invoices, count(DISTINCT f.customer_id) AS n_customers,
       CAST(sum(f.price * f.quantity) AS DECIMAL(38,2)) AS base_revenue,
       CAST(sum(p.total_local_price) AS DECIMAL(38,2)) AS local_revenue
FROM fact f LEFT JOIN dim_country c ON c.id = f.country_id LEFT JOIN priced p ON p.transaction_id = f.id
GROUP BY 1, 2, 3"""
