"""The star schema: dim_country, dim_date, dim_fx_rate lookups and fact_transaction.

Dimensions that are bounded by reference data (the country list, the rate
replies) are broadcast after their size is checked; the fact side is never
shuffled for a lookup. Surrogate keys are computed, not drawn from a sequence,
so reloading a day reproduces the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import epoch_seconds, iso_week, week_day
from ..functions.parsing import parse_code
from ..functions.text import blank_to_null
from ..sources.landed import COUNTRY_COLUMNS

COUNTRY_DIM_COLUMNS = ["id", "entity", "currency", "alpha_code", "numeric_code", "minor_unit"]
DATE_DIM_COLUMNS = ["id", "date_time", "date", "hour", "day", "week", "month", "year", "week_day", "run_date"]
FACT_COLUMNS = [
    "id",
    "country_id",
    "customer_id",
    "date_id",
    "fx_rate_id",
    "invoice_id",
    "invoice_date",
    "stock_code",
    "description",
    "quantity",
    "price",
    "run_date",
]
LOOKUP_COLUMNS = ["invoice_id", "stock_code", "invoice_date", "run_date", "country", "country_id", "alpha_code"]



def _checked_code(col: Column, name: str) -> Column:
    parsed = parse_code(col, "smallint")
    return F.when(col.isNull(), F.lit(None).cast("smallint")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"country list: bad {name} '"), col, F.lit("'"))).cast("smallint")
    )


def dim_country(countries: DataFrame) -> DataFrame:
    """Typed, numbered country and currency list; a bad code or long currency code fails the load.

    Identical rows stay separate and take consecutive ids. The list is small
    reference data, so numbering it with one un-partitioned window is bounded.
    """
    cells = countries.select(*[blank_to_null(F.col(c)).alias(c) for c in COUNTRY_COLUMNS])
    alpha = F.col("alpha_code")
    typed = cells.select(
        "entity",
        "currency",
        F.when(F.char_length(alpha) > 3, F.raise_error(F.concat(F.lit("country list: bad alpha_code '"), alpha, F.lit("'"))).cast("string"))
        .otherwise(alpha)
        .alias("alpha_code"),
        _checked_code(F.col("numeric_code"), "numeric_code").alias("numeric_code"),
        _checked_code(F.col("minor_unit"), "minor_unit").alias("minor_unit"),
    )
    order = [F.asc_nulls_last(c) for c in ("entity", "alpha_code", "currency", "numeric_code", "minor_unit")]
    return typed.withColumn("id", F.row_number().over(Window.orderBy(*order)).cast("bigint")).select(
        *COUNTRY_DIM_COLUMNS
    )


def dim_date(typed: DataFrame) -> DataFrame:
    """One calendar row per distinct invoice timestamp, keyed by epoch seconds.

    run_date is the earliest run day that carried the timestamp. The group-by
    combines map-side, so a timestamp repeated by millions of lines costs one
    row per task before the shuffle.
    """
    ts = F.col("date_time")
    stamps = (
        typed.where(F.col("invoice_date").isNotNull())
        .groupBy(F.col("invoice_date").alias("date_time"))
        .agg(F.min("run_date").alias("run_date"))
    )
    return stamps.select(
        epoch_seconds(ts).alias("id"),
        ts,
        F.to_date(ts).alias("date"),
        F.hour(ts).cast("smallint").alias("hour"),
        F.dayofmonth(ts).cast("smallint").alias("day"),
        iso_week(ts).alias("week"),
        F.month(ts).cast("smallint").alias("month"),
        F.year(ts).cast("smallint").alias("year"),
        week_day(ts).alias("week_day"),
        "run_date",
    )


def country_lookup(typed: DataFrame, countries: DataFrame) -> DataFrame:
    """Attach country_id and alpha_code; the line's country is upper-cased, never trimmed.

    Lines that match no entity keep NULL ids; an entity with two currencies
    yields two rows. All typed columns are kept; callers project.
    """
    dim = countries.select(F.col("id").alias("country_id"), "entity", "alpha_code")
    return typed.join(dim, F.upper(typed["country"]) == dim["entity"], "left").drop("entity")


def fx_rate_lookup(looked_up: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach fx_rate_id and rate for the line's currency on its invoice day (not its run day).

    NULL codes never match; base is not part of the key, so GBP lines need a
    GBP quote too. (exchange, file_date) is unique, so the row count is kept.
    """
    dim = rates.select(
        F.col("id").alias("fx_rate_id"),
        F.col("exchange"),
        F.to_date("file_date").alias("_rate_day"),
        F.col("rates").alias("rate"),
    )
    cond = (looked_up["alpha_code"] == dim["exchange"]) & (F.to_date(looked_up["invoice_date"]) == dim["_rate_day"])
    return looked_up.join(dim, cond, "left").drop("exchange", "_rate_day")


# Fact ids: run day number times this factor plus the row's rank within the day.
FACT_ID_FACTOR = 1 << 40
# Columns that rank facts within a run day, and the numeric columns that bucket them.
FACT_ORDER = [
    "country_id",
    "customer_id",
    "date_id",
    "fx_rate_id",
    "invoice_id",
    "invoice_date",
    "stock_code",
    "description",
    "quantity",
    "price",
]
FACT_BUCKET_COLUMNS = ["date_id", "quantity", "_cents", "customer_id"]


def row_bucket(numeric_cols: list[str], buckets: int) -> Column:
    """Spread rows over ``buckets`` with modular arithmetic on their numeric columns.

    Plain integer arithmetic keeps the bucket reproducible by any SQL engine.
    """
    total = F.lit(0).cast("bigint")
    for weight, name in zip((1, 31, 37, 41, 43, 47), numeric_cols):
        term = F.coalesce(F.col(name).cast("bigint"), F.lit(0).cast("bigint"))
        total = total + F.pmod(term, F.lit(buckets).cast("bigint")) * weight
    return F.pmod(total, F.lit(buckets).cast("bigint")).cast("int")


def number_within_day(
    df: DataFrame,
    day_col: str,
    order_cols: list[str],
    bucket_cols: list[str],
    buckets: int = 64,
    id_col: str = "id",
) -> DataFrame:
    """Give rows a repeatable unique bigint: ``unix_date(day) * 2^40 + rank within the day``.

    A day is split into ``buckets`` by :func:`row_bucket`; each (day, bucket)
    is ranked by ``order_cols`` in its own task and offset by the sizes of the
    buckets before it (a days x buckets table, broadcast). Ids depend only on
    the day's rows, never on partitioning or on other days, and no day is
    sorted by a single task. Identical rows take consecutive ids.
    """
    keyed = df.withColumn("_bucket", row_bucket(bucket_cols, buckets))
    sizes = keyed.groupBy(day_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(day_col).orderBy("_bucket")
    offsets = sizes.select(day_col, "_bucket", (F.sum("_n").over(before) - F.col("_n")).alias("_offset"))
    # At most one row per (day, bucket): bounded by the calendar times the bucket count.
    offsets = offsets.toDF("_day", "_in_bucket", "_offset")
    # No bucket is NULL; a plain comparison would first compute each row's bucket to check that.
    same = F.col(day_col).eqNullSafe(F.col("_day")) & F.col("_bucket").eqNullSafe(F.col("_in_bucket"))
    ranked = keyed.join(F.broadcast(offsets), same).withColumn(
        "_rank",
        F.row_number().over(
            Window.partitionBy(day_col, "_bucket").orderBy(*[F.asc_nulls_last(c) for c in order_cols])
        ),
    )
    ident = F.coalesce(F.unix_date(F.col(day_col)), F.lit(-1)).cast("bigint") * FACT_ID_FACTOR + F.col("_offset") + F.col("_rank") - 1
    return ranked.withColumn(id_col, ident).drop("_bucket", "_in_bucket", "_day", "_offset", "_rank")


def fact_rows(typed: DataFrame, countries: DataFrame, rates: DataFrame) -> DataFrame:
    """Fact rows without ids: typed lines with country, date and rate keys resolved."""
    looked = fx_rate_lookup(country_lookup(typed, countries), rates)
    return looked.select(
        "country_id",
        "customer_id",
        epoch_seconds(F.col("invoice_date")).alias("date_id"),
        "fx_rate_id",
        "invoice_id",
        "invoice_date",
        "stock_code",
        "description",
        "quantity",
        "price",
        "run_date",
    )


def number_fact_rows(rows: DataFrame, buckets: int = 64) -> DataFrame:
    """Give fact rows their ids (see :func:`number_within_day`)."""
    keyed = rows.withColumn("_cents", (F.col("price") * 100).cast("bigint"))
    return number_within_day(keyed, "run_date", FACT_ORDER, FACT_BUCKET_COLUMNS, buckets).select(*FACT_COLUMNS)


def fact_transaction(typed: DataFrame, countries: DataFrame, rates: DataFrame, buckets: int = 64) -> DataFrame:
    """Typed lines with country, date and rate keys; unmatched and repeated lines are kept."""
    return number_fact_rows(fact_rows(typed, countries, rates), buckets)


# Reference SQL (DuckDB dialect); composed with the typed-line and reply CTEs.
COUNTRY_CTE = r"""
country_cells AS (
    SELECT
        CASE WHEN regexp_full_match(entity, '[ \t\n\r\f\x0B]*') THEN NULL ELSE entity END AS entity,
        CASE WHEN regexp_full_match(currency, '[ \t\n\r\f\x0B]*') THEN NULL ELSE currency END AS currency,
        CASE WHEN regexp_full_match(alpha_code, '[ \t\n\r\f\x0B]*') THEN NULL ELSE alpha_code END AS alpha_code,
        CAST(CASE WHEN regexp_full_match(numeric_code, '[ \t\n\r\f\x0B]*') THEN NULL ELSE trim(numeric_code) END AS SMALLINT) AS numeric_code,
        CAST(CASE WHEN regexp_full_match(minor_unit, '[ \t\n\r\f\x0B]*') THEN NULL ELSE trim(minor_unit) END AS SMALLINT) AS minor_unit
    FROM country_currency
),
dim_country AS (
    SELECT row_number() OVER (ORDER BY entity NULLS LAST, alpha_code NULLS LAST, currency NULLS LAST,
                                       numeric_code NULLS LAST, minor_unit NULLS LAST) AS id,
           entity, currency, alpha_code, numeric_code, minor_unit
    FROM country_cells
)"""

STAR_CTE_TAIL = r"""
dim_date AS (
    SELECT CAST(epoch(invoice_date) AS BIGINT) AS id, invoice_date AS date_time, CAST(invoice_date AS DATE) AS date,
           CAST(hour(invoice_date) AS SMALLINT) AS hour, CAST(day(invoice_date) AS SMALLINT) AS day,
           CAST(weekofyear(invoice_date) AS SMALLINT) AS week, CAST(month(invoice_date) AS SMALLINT) AS month,
           CAST(year(invoice_date) AS SMALLINT) AS year, CAST(dayofweek(invoice_date) AS SMALLINT) AS week_day,
           min(run_date) AS run_date
    FROM typed_lines WHERE invoice_date IS NOT NULL
    GROUP BY invoice_date
),
country_lookup AS (
    SELECT t.*, c.id AS country_id, c.alpha_code
    FROM typed_lines t LEFT JOIN dim_country c ON c.entity = upper(t.country)
),
fx_rate_lookup AS (
    SELECT l.*, f.id AS fx_rate_id, f.rates AS rate
    FROM country_lookup l LEFT JOIN dim_fx_rate f
      ON f.exchange = l.alpha_code AND CAST(f.file_date AS DATE) = CAST(l.invoice_date AS DATE)
),
fact_rows AS (
    SELECT country_id, customer_id, CAST(epoch(invoice_date) AS BIGINT) AS date_id, fx_rate_id, invoice_id,
           invoice_date, stock_code, description, quantity, price, run_date,
           ((((coalesce(CAST(epoch(invoice_date) AS BIGINT), 0) % 64) + 64) % 64)
            + (((coalesce(CAST(quantity AS BIGINT), 0) % 64) + 64) % 64) * 31
            + (((coalesce(CAST(price * 100 AS BIGINT), 0) % 64) + 64) % 64) * 37
            + (((coalesce(customer_id, 0) % 64) + 64) % 64) * 41) % 64 AS bucket
    FROM fx_rate_lookup
),
bucket_offsets AS (
    SELECT run_date, bucket, sum(n) OVER (PARTITION BY run_date ORDER BY bucket) - n AS offset_rows
    FROM (SELECT run_date, bucket, count(*) AS n FROM fact_rows GROUP BY 1, 2)
),
fact AS (
    SELECT CAST(r.run_date - DATE '1970-01-01' AS BIGINT) * 1099511627776 + o.offset_rows
               + row_number() OVER (PARTITION BY r.run_date, r.bucket ORDER BY
                   country_id NULLS LAST, customer_id NULLS LAST, date_id NULLS LAST, fx_rate_id NULLS LAST,
                   invoice_id NULLS LAST, invoice_date NULLS LAST, stock_code NULLS LAST, description NULLS LAST,
                   quantity NULLS LAST, price NULLS LAST) - 1 AS id,
           country_id, customer_id, date_id, fx_rate_id, invoice_id, invoice_date, stock_code, description,
           quantity, price, r.run_date
    FROM fact_rows r JOIN bucket_offsets o ON o.run_date = r.run_date AND o.bucket = r.bucket
),
report_all AS (
    SELECT t.id AS transaction_id, CAST(d.date_time AS DATE) AS invoice_date, t.stock_code, t.description,
           'GBP' AS base_currency, f.exchange AS local_currency, f.rates AS local_exchange_rate,
           t.quantity AS unit_quantity, t.price AS base_unit_price,
           CAST(round(t.price * f.rates, 2) AS DECIMAL(22,2)) AS local_unit_price,
           CAST(t.price * t.quantity AS DECIMAL(23,2)) AS total_base_price,
           CAST(round(CAST(t.price * t.quantity AS DECIMAL(19,2)) * f.rates, 2) AS DECIMAL(29,2)) AS total_local_price,
           t.invoice_id, t.invoice_date AS invoice_time, f.date AS fx_date, t.customer_id, t.country_id
    FROM fact t JOIN dim_date d ON d.id = t.date_id JOIN dim_fx_rate f ON f.id = t.fx_rate_id
)"""


def _star_sql() -> str:
    from .rates import REPLIES_CTE
    from .staging import TYPED_LINES_CTE

    return f"{COUNTRY_CTE},{REPLIES_CTE},{TYPED_LINES_CTE},{STAR_CTE_TAIL}"


# Every CTE of the star schema, in dependency order.
STAR_CTE = _star_sql()

DIM_COUNTRY_SQL = f"WITH {COUNTRY_CTE}\nSELECT * FROM dim_country"
DIM_DATE_SQL = f"WITH {STAR_CTE}\nSELECT * FROM dim_date"
COUNTRY_LOOKUP_SQL = f"""WITH {STAR_CTE}
SELECT invoice_id, stock_code, invoice_date, run_date, country, country_id, alpha_code FROM country_lookup"""
FX_RATE_LOOKUP_SQL = f"""WITH {STAR_CTE}
SELECT invoice_id, stock_code, invoice_date, run_date, country, country_id, alpha_code, fx_rate_id, rate
FROM fx_rate_lookup"""
FACT_TRANSACTION_SQL = f"WITH {STAR_CTE}\nSELECT * FROM fact"
