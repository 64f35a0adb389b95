"""Typing of landed invoice lines, quarantine of bad lines and staging reports.

A landed line is valid when every non-NULL cell parses; blank cells are NULL
and valid. Valid lines feed the star schema; the rest go to quarantine with
the names of the failing columns. Both outputs come from one projection, so a
single scan feeds them and they partition the input exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parsing
from ..functions.money import line_total, money_sum
from ..functions.text import blank_to_null, utf8_bytes
from ..sources.landed import INVOICE_COLUMNS, INVOICE_TEXT_COLUMNS, with_run_date

TYPED_COLUMNS = [
    "invoice_id",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
    "run_date",
    "file_name",
    "landed_at",
]
QUARANTINE_COLUMNS = [
    "file_name",
    "run_date",
    "invoice_id",
    "stock_code",
    "quantity",
    "price",
    "invoice_date",
    "customer_id",
    "bad_columns",
]
# Parsed columns, in the order failures are named.
PARSED_COLUMNS = ["quantity", "price", "invoice_date", "customer_id"]
# Sales exclude cancellations ('C...') and bad-debt adjustments ('A...').
NON_SALE_PREFIXES = "CA"


def stage_invoice_lines(raw: DataFrame) -> DataFrame:
    """Blank cells to NULL, parse every typed cell and flag failures.

    Output keeps the text cells (``*_text``), the typed values and one boolean
    per parsed column (``bad_<column>``); extra input columns pass through.
    Lines that have their run_date already keep it.

    The typed values come out of a generator, because filters on plain columns
    would be pushed below their definition and parse the text again for each use.
    """
    extra = [c for c in raw.columns if c not in (*INVOICE_COLUMNS, "run_date")]
    text = {c: blank_to_null(F.col(c)) for c in INVOICE_TEXT_COLUMNS}
    staged = with_run_date(raw).select(
        *[text[c].alias(c) for c in ("invoice_id", "stock_code", "description", "country")],
        *[text[c].alias(f"{c}_text") for c in PARSED_COLUMNS],
        F.col("file_name"),
        F.col("landed_at"),
        F.col("run_date"),
        *extra,
    )
    return staged.select(
        "*",
        F.inline(F.array(F.struct(*[parsed_expr(c).alias(c) for c in PARSED_COLUMNS]))),
    ).select(
        "*",
        *[(F.col(f"{c}_text").isNotNull() & F.col(c).isNull()).alias(f"bad_{c}") for c in PARSED_COLUMNS],
    )


def parsed_expr(column: str):
    source = F.col(f"{column}_text")
    if column == "quantity":
        return parsing.parse_int(source)
    if column == "price":
        return parsing.parse_decimal(source, 12, 2)
    if column == "invoice_date":
        return parsing.parse_timestamp(source)
    return parsing.parse_whole_number(source)


def _any_bad():
    return F.col("bad_quantity") | F.col("bad_price") | F.col("bad_invoice_date") | F.col("bad_customer_id")


def typed_invoice_lines(raw: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Valid landed lines with typed cells, repeats kept.

    With ``keep_extra`` any additional input columns (such as a line reference)
    follow the typed columns.
    """
    staged = stage_invoice_lines(raw)
    extra = [c for c in raw.columns if c not in (*INVOICE_COLUMNS, "run_date")] if keep_extra else []
    return staged.where(~_any_bad()).select(*TYPED_COLUMNS, *extra)


def quarantine_bad_lines(raw: DataFrame) -> DataFrame:
    """Landed lines that cannot be typed, with the failing columns named in order."""
    staged = stage_invoice_lines(raw)
    bad_columns = F.concat_ws(",", *[F.when(F.col(f"bad_{c}"), F.lit(c)) for c in PARSED_COLUMNS])
    return staged.where(_any_bad()).select(
        "file_name",
        "run_date",
        "invoice_id",
        "stock_code",
        F.col("quantity_text").alias("quantity"),
        F.col("price_text").alias("price"),
        F.col("invoice_date_text").alias("invoice_date"),
        F.col("customer_id_text").alias("customer_id"),
        bad_columns.alias("bad_columns"),
    )


def is_sale(invoice_id):
    """Sale invoices start with neither 'C' nor 'A'."""
    first = F.substring(invoice_id, 1, 1)
    return invoice_id.isNotNull() & ~first.isin(*list(NON_SALE_PREFIXES))


def lines_in_date_range(typed: DataFrame, start, end) -> DataFrame:
    """Typed lines with start <= invoice_date < end (dates mean midnight)."""
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.lit(end).cast("date").cast("timestamp_ntz")
    return typed.where((F.col("invoice_date") >= lo) & (F.col("invoice_date") < hi))


DISTINCT_LINE_KEY = [
    "run_date",
    "invoice_id",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]


def distinct_typed_lines(typed: DataFrame) -> DataFrame:
    """One row per distinct typed line within each run day, with its number of copies.

    Grouping uses partial aggregation, so a heavily repeated line is combined
    map-side before the shuffle.
    """
    return typed.groupBy(*DISTINCT_LINE_KEY).agg(F.count(F.lit(1)).alias("n_copies"))


def duplicate_lines_report(raw: DataFrame) -> DataFrame:
    """Raw rows that occur more than once in the same landed file, with their copy count."""
    grouped = raw.groupBy(*INVOICE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)
    return grouped.select(
        "file_name",
        "invoice_id",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        "price",
        "customer_id",
        "country",
        "n_copies",
    )


def late_lines_report(typed: DataFrame) -> DataFrame:
    """Lines whose invoice day differs from their file's run day, per (run_date, invoice_day)."""
    lines = typed.where(F.col("invoice_date").isNotNull()).withColumn(
        "invoice_day", F.to_date("invoice_date")
    )
    return (
        lines.where(F.col("invoice_day") != F.col("run_date"))
        .groupBy("run_date", "invoice_day")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("invoice_id").alias("n_invoices"),
            money_sum(line_total(F.col("price"), F.col("quantity"))).alias("base_amount"),
        )
        .select(
            "run_date",
            "invoice_day",
            F.datediff("run_date", "invoice_day").alias("days_late"),
            "n_lines",
            "n_invoices",
            "base_amount",
        )
    )


# Column size limits of the typed tables, in UTF-8 bytes.
TEXT_LIMITS = {
    "invoice_lines": {"description": 255, "invoice_id": 50, "stock_code": 50},
    "country_currency": {"entity": 100, "currency": 100, "alpha_code": 3},
}


def oversize_text(table: DataFrame, table_name: str, limits: dict[str, int] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct text values over their column's byte limit, with byte/char lengths and row counts.

    One pass over the table; rows without such a value end there. ``by`` names
    columns, such as the run day, to count apart; they come last in the result.
    """
    limits = limits if limits is not None else TEXT_LIMITS[table_name]
    over = [
        F.when(utf8_bytes(F.col(c)) > limit, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, limit in limits.items()
    ]
    cells = table.select(*by, F.explode(F.array_compact(F.array(*over))).alias("cell"))
    return (
        cells.groupBy(F.lit(table_name).alias("table_name"), "cell.column_name", "cell.value", *by)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "table_name",
            "column_name",
            "value",
            utf8_bytes(F.col("value")).alias("n_bytes"),
            F.char_length("value").alias("n_chars"),
            "n_rows",
            *by,
        )
    )


def oversize_descriptions(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Too-long text cells of both landed text tables."""
    return oversize_text(lines, "invoice_lines").unionByName(oversize_text(countries, "country_currency"))


# Reference SQL (DuckDB dialect) over the landed tables registered as views
# invoice_lines, country_currency and fx_replies. Tests compare each query with it.
SQL_BLANK = r"[ \t\n\r\f\x0B]"
SQL_TS = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2})?"

TYPED_LINES_CTE = rf"""
blanked AS (
    SELECT
        CASE WHEN regexp_full_match(invoice_id, '{SQL_BLANK}*') THEN NULL ELSE invoice_id END AS invoice_id,
        CASE WHEN regexp_full_match(stock_code, '{SQL_BLANK}*') THEN NULL ELSE stock_code END AS stock_code,
        CASE WHEN regexp_full_match(description, '{SQL_BLANK}*') THEN NULL ELSE description END AS description,
        CASE WHEN regexp_full_match(quantity, '{SQL_BLANK}*') THEN NULL ELSE quantity END AS quantity_text,
        CASE WHEN regexp_full_match(invoice_date, '{SQL_BLANK}*') THEN NULL ELSE invoice_date END AS invoice_date_text,
        CASE WHEN regexp_full_match(price, '{SQL_BLANK}*') THEN NULL ELSE price END AS price_text,
        CASE WHEN regexp_full_match(customer_id, '{SQL_BLANK}*') THEN NULL ELSE customer_id END AS customer_id_text,
        CASE WHEN regexp_full_match(country, '{SQL_BLANK}*') THEN NULL ELSE country END AS country,
        file_name,
        landed_at,
        TRY_CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})__', 1) AS DATE) AS run_date
    FROM invoice_lines
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(quantity_text, '{SQL_BLANK}*-?[0-9]+{SQL_BLANK}*')
             THEN TRY_CAST(regexp_extract(quantity_text, '-?[0-9]+') AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(price_text, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(price_text AS DECIMAL(12,2)) END AS price,
        CASE WHEN regexp_full_match(invoice_date_text, '{SQL_TS}')
             THEN TRY_CAST(regexp_extract(invoice_date_text, '{SQL_TS}', 1) || ' '
                  || regexp_extract(invoice_date_text, '{SQL_TS}', 2)
                  || CASE WHEN regexp_extract(invoice_date_text, '{SQL_TS}', 3) = '' THEN ':00'
                          ELSE regexp_extract(invoice_date_text, '{SQL_TS}', 3) END AS TIMESTAMP) END AS invoice_date,
        CASE WHEN regexp_full_match(customer_id_text, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(TRY_CAST(customer_id_text AS DECIMAL(38,0)) AS BIGINT) END AS customer_id
    FROM blanked
),
flagged AS (
    SELECT *,
        quantity_text IS NOT NULL AND quantity IS NULL AS bad_quantity,
        price_text IS NOT NULL AND price IS NULL AS bad_price,
        invoice_date_text IS NOT NULL AND invoice_date IS NULL AS bad_invoice_date,
        customer_id_text IS NOT NULL AND customer_id IS NULL AS bad_customer_id
    FROM parsed
),
typed_lines AS (
    SELECT invoice_id, stock_code, description, quantity, invoice_date, price, customer_id, country,
           run_date, file_name, landed_at
    FROM flagged
    WHERE NOT (bad_quantity OR bad_price OR bad_invoice_date OR bad_customer_id)
)"""

TYPED_INVOICE_LINES_SQL = f"WITH {TYPED_LINES_CTE}\nSELECT * FROM typed_lines"

QUARANTINE_BAD_LINES_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT file_name, run_date, invoice_id, stock_code,
       quantity_text AS quantity, price_text AS price, invoice_date_text AS invoice_date,
       customer_id_text AS customer_id,
       concat_ws(',', CASE WHEN bad_quantity THEN 'quantity' END, CASE WHEN bad_price THEN 'price' END,
                 CASE WHEN bad_invoice_date THEN 'invoice_date' END,
                 CASE WHEN bad_customer_id THEN 'customer_id' END) AS bad_columns
FROM flagged
WHERE bad_quantity OR bad_price OR bad_invoice_date OR bad_customer_id"""

LINES_IN_DATE_RANGE_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT * FROM typed_lines
WHERE invoice_date >= TIMESTAMP '2010-01-01 00:00:00' AND invoice_date < TIMESTAMP '2010-02-01 00:00:00'"""

DISTINCT_TYPED_LINES_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT run_date, invoice_id, stock_code, description, quantity, invoice_date, price, customer_id, country,
       count(*) AS n_copies
FROM typed_lines
GROUP BY ALL"""

DUPLICATE_LINES_REPORT_SQL = """
SELECT file_name, invoice_id, stock_code, description, quantity, invoice_date, price, customer_id, country,
       count(*) AS n_copies
FROM invoice_lines
GROUP BY file_name, invoice_id, stock_code, description, quantity, invoice_date, price, customer_id, country,
         landed_at
HAVING count(*) > 1"""

LATE_LINES_REPORT_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT run_date, CAST(invoice_date AS DATE) AS invoice_day,
       CAST(run_date - CAST(invoice_date AS DATE) AS INTEGER) AS days_late,
       count(*) AS n_lines, count(DISTINCT invoice_id) AS n_invoices,
       CAST(sum(price * quantity) AS DECIMAL(38,2)) AS base_amount
FROM typed_lines
WHERE invoice_date IS NOT NULL AND CAST(invoice_date AS DATE) <> run_date
GROUP BY 1, 2, 3"""

SCAN_DAILY_FILES_SQL = """
SELECT *, TRY_CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})__', 1) AS DATE) AS run_date
FROM invoice_lines
WHERE TRY_CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})__', 1) AS DATE)
      BETWEEN DATE '2010-12-01' AND DATE '2010-12-14'"""

OVERSIZE_DESCRIPTIONS_SQL = """
WITH cells AS (
    SELECT 'invoice_lines' AS table_name, 'description' AS column_name, description AS value, 255 AS max_bytes FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', 'invoice_id', invoice_id, 50 FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', 'stock_code', stock_code, 50 FROM invoice_lines
    UNION ALL SELECT 'country_currency', 'entity', entity, 100 FROM country_currency
    UNION ALL SELECT 'country_currency', 'currency', currency, 100 FROM country_currency
    UNION ALL SELECT 'country_currency', 'alpha_code', alpha_code, 3 FROM country_currency
)
SELECT table_name, column_name, value, CAST(octet_length(encode(value)) AS INTEGER) AS n_bytes,
       CAST(length(value) AS INTEGER) AS n_chars, count(*) AS n_rows
FROM cells
WHERE octet_length(encode(value)) > max_bytes
GROUP BY 1, 2, 3"""
