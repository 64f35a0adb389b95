"""Sales analytics over typed invoice lines: customers, products, invoices and calendars.

All inputs are the valid typed lines. Aggregations combine map-side before
they shuffle, so a customer or product that holds a large share of all lines
costs one partial row per task. Where a per-key order is needed (usual price,
usual description, medians), lines are first collapsed to (key, value, count)
so the window orders distinct values, never raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import epoch_seconds, month_start, week_day
from ..functions.money import line_total, money_sum
from ..plans.intermediate import materialize
from .ranking import count_smaller, nearest_rank
from .staging import is_sale



def _amount() -> Column:
    return line_total(F.col("price"), F.col("quantity"))


def customer_summary(typed: DataFrame) -> DataFrame:
    """One row per known customer: invoices, lines, first/last purchase, net revenue, countries."""
    return typed.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.countDistinct("invoice_id").alias("n_invoices"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        money_sum(_amount()).alias("net_revenue"),
        F.countDistinct("country").alias("n_countries"),
    )


def rfm_segments(typed: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1-5) per customer with a sale line.

    A score is ``1 + floor(5 p)`` capped at 5, where p is the share of scored
    customers with a strictly smaller metric (none are smaller than a missing one); ranks come from
    :func:`count_smaller`, so no single task sorts all customers.
    """
    sale = is_sale(F.col("invoice_id"))
    # One pass over the lines: unknown customers form their own group, which
    # only contributes to the reference day (the latest invoice time of all lines).
    per = materialize(
        typed.groupBy("customer_id").agg(
            F.max("invoice_date").alias("_last_time"),
            F.max(F.when(sale, F.to_date("invoice_date"))).alias("_last_sale_day"),
            F.countDistinct(F.when(sale, F.col("invoice_id"))).alias("frequency"),
            money_sum(_amount()).alias("monetary"),
            F.max(sale.cast("int")).alias("_has_sale"),
        ),
        "rfm-customers",
    )
    last_time = per.agg(F.max("_last_time")).first()[0]
    reference_day = F.date_add(F.lit(last_time).cast("date"), 1)
    buyers = (
        per.where(F.col("customer_id").isNotNull() & (F.col("_has_sale") == 1))
        .withColumn("recency_days", F.datediff(reference_day, F.col("_last_sale_day")))
        .withColumn("_neg_recency", -F.col("recency_days"))
    )
    n_buyers = buyers.count()
    ranked = count_smaller(count_smaller(count_smaller(buyers, "_neg_recency", "_r"), "frequency", "_f"), "monetary", "_m")

    def score(col: str) -> Column:
        return F.least(F.lit(5), F.lit(1) + F.floor(F.coalesce(col, F.lit(0)) * 5 / F.lit(max(n_buyers, 1)))).cast("int")

    return ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r").alias("r_score"),
        score("_f").alias("f_score"),
        score("_m").alias("m_score"),
    ).withColumn(
        "segment",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")),
    )


def customer_country_changes(typed: DataFrame) -> DataFrame:
    """Customers whose lines name more than one country text, with the first and last one."""
    lines = typed.where(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
    per_country = lines.groupBy("customer_id", "country").agg(
        F.min("invoice_date").alias("_first"), F.max("invoice_date").alias("_last")
    )
    first_key = F.struct(F.col("_first"), F.col("country"))
    last_key = F.struct((-epoch_seconds(F.col("_last"))).alias("_neg"), F.col("country"))
    grouped = per_country.groupBy("customer_id").agg(
        F.array_sort(F.collect_list("country")).alias("countries"),
        F.min(F.when(F.col("_first").isNotNull(), first_key)).alias("_f"),
        F.min(F.when(F.col("_last").isNotNull(), last_key)).alias("_l"),
    )
    return grouped.where(F.size("countries") >= 2).select(
        "customer_id",
        "countries",
        F.size("countries").alias("n_countries"),
        F.col("_f.country").alias("first_country"),
        F.col("_l.country").alias("last_country"),
    )


def cohort_retention(typed: DataFrame) -> DataFrame:
    """Customers by month of first sale, and the share active in each later month."""
    sales = typed.where(
        is_sale(F.col("invoice_id")) & F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()
    )
    active = sales.select("customer_id", month_start(F.col("invoice_date")).alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohorts, "customer_id").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    counts = joined.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.select(
        "cohort_month",
        "months_since",
        size.alias("cohort_size"),
        "active_customers",
    ).withColumn("retention", F.col("active_customers").cast("double") / F.col("cohort_size").cast("double"))


def _product_sales(typed: DataFrame) -> DataFrame:
    return typed.where(
        F.col("invoice_date").isNotNull()
        & is_sale(F.col("invoice_id"))
        & (F.col("quantity") > 0)
        & F.col("stock_code").rlike(r"^[0-9]")
    )


def top_products_by_month(typed: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by GBP sales revenue in each month."""
    per = _product_sales(typed).groupBy(month_start(F.col("invoice_date")).alias("month"), "stock_code").agg(
        money_sum(_amount()).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.countDistinct("invoice_id").alias("n_invoices"),
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last(), F.col("stock_code").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("month", "rank", "stock_code", "revenue", "units", "n_invoices")
    )


def stock_code_catalog(typed: DataFrame) -> DataFrame:
    """One row per stock code: usual description, variants, lines, first/last sale, prices."""
    per = typed.groupBy("stock_code").agg(
        F.countDistinct("description").alias("n_descriptions"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min("invoice_date").alias("first_seen"),
        F.max("invoice_date").alias("last_seen"),
        F.countDistinct("price").alias("n_prices"),
    )
    texts = (
        typed.where(F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    usual = texts.groupBy("stock_code").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("description"))).alias("_u")
    )
    # Lines without a code form a row of their own, which keeps its description.
    usual = usual.withColumnRenamed("stock_code", "_code")
    return per.join(usual, F.col("stock_code").eqNullSafe(F.col("_code")), "left").select(
        "stock_code",
        F.col("_u.description").alias("description"),
        "n_descriptions",
        "n_lines",
        "first_seen",
        "last_seen",
        "n_prices",
    )


def stock_price_history(typed: DataFrame) -> DataFrame:
    """Each product's usual daily price as periods; a new period starts when it changes."""
    sales = typed.where(
        F.col("invoice_date").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("price") > 0)
        & is_sale(F.col("invoice_id"))
    )
    per_price = sales.groupBy("stock_code", F.to_date("invoice_date").alias("day"), "price").agg(
        F.count(F.lit(1)).alias("_n")
    )
    day_price = per_price.groupBy("stock_code", "day").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("price"))).alias("_p")
    ).select("stock_code", "day", F.col("_p.price").alias("price"))
    w = Window.partitionBy("stock_code").orderBy("day")
    marked = day_price.withColumn(
        "_new", F.when(F.lag("price").over(w) == F.col("price"), 0).otherwise(1)
    ).withColumn("_period", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("stock_code", "_period").agg(
        F.min("day").alias("valid_from"),
        F.max("day").alias("valid_to"),
        F.first("price").alias("price"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
    ).drop("_period")


def basket_size_stats(typed: DataFrame) -> DataFrame:
    """Per month, lines per sales invoice: count, mean, nearest-rank median and p90, max."""
    invoices = (
        typed.where(is_sale(F.col("invoice_id")))
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("size"), F.min("invoice_date").alias("_first"))
        .select(month_start(F.col("_first")).alias("month"), F.col("size").cast("int").alias("size"))
    )
    sizes = invoices.groupBy("month", "size").agg(F.count(F.lit(1)).alias("_n"))
    stats = sizes.groupBy("month").agg(
        F.sum("_n").alias("n_invoices"),
        (F.sum(F.col("size") * F.col("_n")) / F.sum("_n")).cast("double").alias("mean_lines"),
        F.max("size").alias("max_lines"),
    )
    median = nearest_rank(sizes, ["month"], "size", "_n", 0.5).toDF("_median_month", "median_lines")
    p90 = nearest_rank(sizes, ["month"], "size", "_n", 0.9).toDF("_p90_month", "p90_lines")
    return (
        stats.join(median, F.col("month").eqNullSafe(F.col("_median_month")), "left")
        .join(p90, F.col("month").eqNullSafe(F.col("_p90_month")), "left")
        .select("month", "n_invoices", "mean_lines", "median_lines", "p90_lines", "max_lines")
    )


def daily_kpis(typed: DataFrame) -> DataFrame:
    """Per invoice day: lines, invoices, cancellations, customers, units and GBP revenue."""
    lines = typed.where(F.col("invoice_date").isNotNull())
    return lines.groupBy(F.to_date("invoice_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("invoice_id").alias("n_invoices"),
        F.countDistinct(F.when(F.col("invoice_id").startswith("C"), F.col("invoice_id"))).alias("n_cancellations"),
        F.countDistinct("customer_id").alias("n_customers"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum(_amount()).alias("base_revenue"),
    )


def invoice_totals(typed: DataFrame) -> DataFrame:
    """One row per invoice: lines, first time, customer, GBP total, kind and run days."""
    kind = (
        F.when(F.col("invoice_id").startswith("C"), F.lit("cancellation"))
        .when(F.col("invoice_id").startswith("A"), F.lit("adjustment"))
        .otherwise(F.lit("sale"))
    )
    return typed.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("customer_id").alias("customer_id"),
        money_sum(_amount()).alias("base_total"),
        F.countDistinct("run_date").alias("n_run_days"),
    ).select(
        "invoice_id",
        "n_lines",
        "first_invoice_date",
        "customer_id",
        "base_total",
        kind.alias("kind"),
        "n_run_days",
    )


def returns_by_month(typed: DataFrame) -> DataFrame:
    """Monthly cancellations against sales in GBP, with the return rate."""
    lines = typed.where(F.col("invoice_date").isNotNull())
    sale = is_sale(F.col("invoice_id")) & (F.col("quantity") > 0)
    cancel = F.col("invoice_id").startswith("C")
    zero = F.lit(0).cast("decimal(38,2)")
    per = lines.groupBy(month_start(F.col("invoice_date")).alias("month")).agg(
        F.count(F.when(sale, 1)).alias("sales_lines"),
        F.coalesce(money_sum(F.when(sale, _amount())), zero).alias("sales_amount"),
        F.count(F.when(cancel, 1)).alias("cancel_lines"),
        F.coalesce(money_sum(F.when(cancel, _amount())), zero).alias("cancel_amount"),
    )
    return per.withColumn(
        "return_rate",
        F.when(
            F.col("sales_amount") != 0,
            -F.col("cancel_amount").cast("double") / F.col("sales_amount").cast("double"),
        ),
    )


def hourly_sales_profile(typed: DataFrame) -> DataFrame:
    """Sales by weekday (Sunday 0) and hour of day."""
    lines = typed.where(F.col("invoice_date").isNotNull())
    return lines.groupBy(
        week_day(F.col("invoice_date")).alias("week_day"),
        F.hour("invoice_date").cast("smallint").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("invoice_id").alias("n_invoices"),
        money_sum(_amount()).alias("base_revenue"),
    )


def price_outlier_lines(typed: DataFrame, factor: int = 3) -> DataFrame:
    """Sale lines priced above ``factor`` times, or below 1/``factor`` of, the code's median price."""
    sales = typed.where(
        (F.col("price") > 0)
        & (F.col("quantity") > 0)
        & is_sale(F.col("invoice_id"))
        & F.col("stock_code").rlike(r"^[0-9]")
    )
    counts = sales.groupBy("stock_code", "price").agg(F.count(F.lit(1)).alias("_n"))
    ref = nearest_rank(counts, ["stock_code"], "price", "_n", 0.5).withColumnRenamed("price", "ref_price")
    flagged = sales.join(ref, "stock_code").where(
        (F.col("price") > F.col("ref_price") * factor) | (F.col("price") * factor < F.col("ref_price"))
    )
    return flagged.select(
        "invoice_id",
        "stock_code",
        "invoice_date",
        "run_date",
        "price",
        "ref_price",
        (F.col("price").cast("double") / F.col("ref_price").cast("double")).alias("ratio"),
    )


# Reference SQL (DuckDB dialect) over the landed tables.
def _typed_cte() -> str:
    from .staging import TYPED_LINES_CTE

    return TYPED_LINES_CTE


SALE_SQL = "(invoice_id IS NOT NULL AND left(invoice_id, 1) NOT IN ('C', 'A'))"

CUSTOMER_SUMMARY_SQL = f"""WITH {_typed_cte()}
SELECT customer_id, count(DISTINCT invoice_id) AS n_invoices, count(*) AS n_lines,
       min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       CAST(sum(price * quantity) AS DECIMAL(38,2)) AS net_revenue, count(DISTINCT country) AS n_countries
FROM typed_lines WHERE customer_id IS NOT NULL GROUP BY customer_id"""

RFM_SEGMENTS_SQL = f"""WITH {_typed_cte()},
per AS (
    SELECT customer_id,
           max(CASE WHEN {SALE_SQL} THEN CAST(invoice_date AS DATE) END) AS last_sale_day,
           count(DISTINCT CASE WHEN {SALE_SQL} THEN invoice_id END) AS frequency,
           CAST(sum(price * quantity) AS DECIMAL(38,2)) AS monetary,
           bool_or({SALE_SQL}) AS has_sale
    FROM typed_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
),
buyers AS (
    SELECT customer_id, frequency, monetary,
           CAST((SELECT CAST(max(invoice_date) AS DATE) + 1 FROM typed_lines) - last_sale_day AS INTEGER) AS recency_days
    FROM per WHERE has_sale
),
ranked AS (
    SELECT *, rank() OVER (ORDER BY -recency_days) - 1 AS r_less, rank() OVER (ORDER BY frequency) - 1 AS f_less,
           rank() OVER (ORDER BY monetary) - 1 AS m_less, count(*) OVER () AS n
    FROM buyers
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(least(5, 1 + floor(r_less * 5 / n)) AS INTEGER) AS r_score,
       CAST(least(5, 1 + floor(f_less * 5 / n)) AS INTEGER) AS f_score,
       CAST(least(5, 1 + floor(m_less * 5 / n)) AS INTEGER) AS m_score,
       CAST(CAST(least(5, 1 + floor(r_less * 5 / n)) AS INTEGER) AS VARCHAR)
           || CAST(CAST(least(5, 1 + floor(f_less * 5 / n)) AS INTEGER) AS VARCHAR)
           || CAST(CAST(least(5, 1 + floor(m_less * 5 / n)) AS INTEGER) AS VARCHAR) AS segment
FROM ranked"""

CUSTOMER_COUNTRY_CHANGES_SQL = f"""WITH {_typed_cte()},
lines AS (SELECT * FROM typed_lines WHERE customer_id IS NOT NULL AND country IS NOT NULL),
firsts AS (
    SELECT customer_id, country AS first_country FROM (
        SELECT customer_id, country, row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date ASC NULLS LAST, country ASC) AS k
        FROM lines) WHERE k = 1
),
lasts AS (
    SELECT customer_id, country AS last_country FROM (
        SELECT customer_id, country, row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date DESC NULLS LAST, country ASC) AS k
        FROM lines) WHERE k = 1
),
sets AS (
    SELECT customer_id, list_sort(list(DISTINCT country)) AS countries FROM lines GROUP BY customer_id
)
SELECT s.customer_id, s.countries, CAST(len(s.countries) AS INTEGER) AS n_countries, f.first_country, l.last_country
FROM sets s JOIN firsts f USING (customer_id) JOIN lasts l USING (customer_id)
WHERE len(s.countries) >= 2"""

COHORT_RETENTION_SQL = f"""WITH {_typed_cte()},
active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
    FROM typed_lines WHERE {SALE_SQL} AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
counts AS (
    SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM active a JOIN cohorts c USING (customer_id) GROUP BY 1, 2
)
SELECT cohort_month, months_since,
       max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size,
       active_customers,
       CAST(active_customers AS DOUBLE)
           / max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS retention
FROM counts"""

TOP_PRODUCTS_BY_MONTH_SQL = f"""WITH {_typed_cte()},
per AS (
    SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, stock_code,
           CAST(sum(price * quantity) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
           count(DISTINCT invoice_id) AS n_invoices
    FROM typed_lines
    WHERE invoice_date IS NOT NULL AND {SALE_SQL} AND quantity > 0 AND regexp_matches(stock_code, '^[0-9]')
    GROUP BY 1, 2
)
SELECT month, rank, stock_code, revenue, units, n_invoices FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, stock_code ASC) AS INTEGER) AS rank
    FROM per) WHERE rank <= 10"""

STOCK_CODE_CATALOG_SQL = f"""WITH {_typed_cte()},
per AS (
    SELECT stock_code, count(DISTINCT description) AS n_descriptions, count(*) AS n_lines,
           min(invoice_date) AS first_seen, max(invoice_date) AS last_seen, count(DISTINCT price) AS n_prices
    FROM typed_lines GROUP BY stock_code
),
usual AS (
    SELECT stock_code, description FROM (
        SELECT stock_code, description,
               row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description ASC) AS k
        FROM typed_lines WHERE description IS NOT NULL GROUP BY stock_code, description) WHERE k = 1
)
SELECT p.stock_code, u.description, p.n_descriptions, p.n_lines, p.first_seen, p.last_seen, p.n_prices
FROM per p LEFT JOIN usual u ON u.stock_code IS NOT DISTINCT FROM p.stock_code"""

STOCK_PRICE_HISTORY_SQL = f"""WITH {_typed_cte()},
day_price AS (
    SELECT stock_code, day, price FROM (
        SELECT stock_code, CAST(invoice_date AS DATE) AS day, price,
               row_number() OVER (PARTITION BY stock_code, CAST(invoice_date AS DATE) ORDER BY count(*) DESC, price ASC) AS k
        FROM typed_lines
        WHERE invoice_date IS NOT NULL AND quantity > 0 AND price > 0 AND {SALE_SQL}
        GROUP BY stock_code, CAST(invoice_date AS DATE), price) WHERE k = 1
),
marked AS (
    SELECT *, CASE WHEN lag(price) OVER (PARTITION BY stock_code ORDER BY day) = price THEN 0 ELSE 1 END AS new_period
    FROM day_price
),
periods AS (
    SELECT *, sum(new_period) OVER (PARTITION BY stock_code ORDER BY day ROWS UNBOUNDED PRECEDING) AS period FROM marked
)
SELECT stock_code, min(day) AS valid_from, max(day) AS valid_to, any_value(price) AS price,
       CAST(count(*) AS INTEGER) AS n_days
FROM periods GROUP BY stock_code, period"""

BASKET_SIZE_STATS_SQL = f"""WITH {_typed_cte()},
invoices AS (
    SELECT CAST(date_trunc('month', min(invoice_date)) AS DATE) AS month, CAST(count(*) AS INTEGER) AS size
    FROM typed_lines WHERE {SALE_SQL} GROUP BY invoice_id
),
ordered AS (
    SELECT month, size, row_number() OVER (PARTITION BY month ORDER BY size) AS k, count(*) OVER (PARTITION BY month) AS n
    FROM invoices
)
SELECT month, any_value(n) AS n_invoices, avg(size) AS mean_lines,
       min(size) FILTER (WHERE k * 100 >= n * 50) AS median_lines,
       min(size) FILTER (WHERE k * 100 >= n * 90) AS p90_lines,
       max(size) AS max_lines
FROM ordered GROUP BY month"""

DAILY_KPIS_SQL = f"""WITH {_typed_cte()}
SELECT CAST(invoice_date AS DATE) AS day, count(*) AS n_lines, count(DISTINCT invoice_id) AS n_invoices,
       count(DISTINCT CASE WHEN left(invoice_id, 1) = 'C' THEN invoice_id END) AS n_cancellations,
       count(DISTINCT customer_id) AS n_customers, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(price * quantity) AS DECIMAL(38,2)) AS base_revenue
FROM typed_lines WHERE invoice_date IS NOT NULL GROUP BY 1"""

INVOICE_TOTALS_SQL = f"""WITH {_typed_cte()}
SELECT invoice_id, count(*) AS n_lines, min(invoice_date) AS first_invoice_date, max(customer_id) AS customer_id,
       CAST(sum(price * quantity) AS DECIMAL(38,2)) AS base_total,
       CASE WHEN left(invoice_id, 1) = 'C' THEN 'cancellation' WHEN left(invoice_id, 1) = 'A' THEN 'adjustment'
            ELSE 'sale' END AS kind,
       count(DISTINCT run_date) AS n_run_days
FROM typed_lines GROUP BY invoice_id"""

RETURNS_BY_MONTH_SQL = f"""WITH {_typed_cte()},
per AS (
    SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
           count(*) FILTER (WHERE {SALE_SQL} AND quantity > 0) AS sales_lines,
           CAST(coalesce(sum(price * quantity) FILTER (WHERE {SALE_SQL} AND quantity > 0), 0) AS DECIMAL(38,2)) AS sales_amount,
           count(*) FILTER (WHERE left(invoice_id, 1) = 'C') AS cancel_lines,
           CAST(coalesce(sum(price * quantity) FILTER (WHERE left(invoice_id, 1) = 'C'), 0) AS DECIMAL(38,2)) AS cancel_amount
    FROM typed_lines WHERE invoice_date IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN sales_amount <> 0 THEN -CAST(cancel_amount AS DOUBLE) / CAST(sales_amount AS DOUBLE) END AS return_rate
FROM per"""

HOURLY_SALES_PROFILE_SQL = f"""WITH {_typed_cte()}
SELECT CAST(dayofweek(invoice_date) AS SMALLINT) AS week_day, CAST(hour(invoice_date) AS SMALLINT) AS hour,
       count(*) AS n_lines, count(DISTINCT invoice_id) AS n_invoices,
       CAST(sum(price * quantity) AS DECIMAL(38,2)) AS base_revenue
FROM typed_lines WHERE invoice_date IS NOT NULL GROUP BY 1, 2"""

PRICE_OUTLIER_LINES_SQL = f"""WITH {_typed_cte()},
sales AS (
    SELECT * FROM typed_lines
    WHERE price > 0 AND quantity > 0 AND {SALE_SQL} AND regexp_matches(stock_code, '^[0-9]')
),
ordered AS (
    SELECT stock_code, price, row_number() OVER (PARTITION BY stock_code ORDER BY price) AS k,
           count(*) OVER (PARTITION BY stock_code) AS n
    FROM sales
),
ref AS (SELECT stock_code, min(price) FILTER (WHERE k * 2 >= n) AS ref_price FROM ordered GROUP BY 1)
SELECT s.invoice_id, s.stock_code, s.invoice_date, s.run_date, s.price, r.ref_price,
       CAST(s.price AS DOUBLE) / CAST(r.ref_price AS DOUBLE) AS ratio
FROM sales s JOIN ref r USING (stock_code)
WHERE s.price > r.ref_price * 3 OR s.price * 3 < r.ref_price"""
