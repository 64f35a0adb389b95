"""Load checks and data-quality reports over the star schema.

Checks are computed as DataFrames (one row per table and day, or per check)
so they can be stored, joined and asserted on like any other table; a load
fails by raising on a ``failed`` row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import SPAN_END, SPAN_START
from ..functions.money import line_total, money_sum
from ..functions.parsing import text_day
from ..plans.intermediate import materialize
from .rates import parse_replies

STAR_TABLES = ["dim_country", "dim_date", "dim_fx_rate", "fact_transaction"]


def calendar(first_day=SPAN_START, last_day=SPAN_END, spark=None, like: DataFrame | None = None) -> DataFrame:
    """One row per calendar day of [first_day, last_day] as ``run_date``."""
    source = like.sparkSession if like is not None else spark
    return source.range(1).select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("run_date")
    )


def unmatched_countries(looked_up: DataFrame) -> DataFrame:
    """Country texts of valid lines that match no entity, with counts and GBP amounts."""
    misses = looked_up.where(F.col("country_id").isNull())
    return misses.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("invoice_id").alias("n_invoices"),
        money_sum(line_total(F.col("price"), F.col("quantity"))).alias("base_amount"),
        F.min("invoice_date").alias("first_invoice"),
        F.max("invoice_date").alias("last_invoice"),
    )


def missing_rates_report(rated: DataFrame, dim_fx_rate: DataFrame) -> DataFrame:
    """Matched lines without a rate, per (alpha_code, invoice_day), with the reason."""
    missing = rated.where(F.col("country_id").isNotNull() & F.col("fx_rate_id").isNull())
    per = missing.groupBy("alpha_code", F.to_date("invoice_date").alias("invoice_day")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    quoted = dim_fx_rate.select(F.col("exchange").alias("alpha_code")).distinct().withColumn("_quoted", F.lit(True))
    replied = dim_fx_rate.select(F.to_date("file_date").alias("invoice_day")).distinct().withColumn("_replied", F.lit(True))
    joined = per.join(quoted, "alpha_code", "left").join(replied, "invoice_day", "left")
    reason = (
        F.when(F.col("alpha_code").isNull(), F.lit("no_code"))
        .when(F.col("_quoted").isNull(), F.lit("never_quoted"))
        .when(F.col("_replied").isNull(), F.lit("no_reply"))
        .otherwise(F.lit("not_in_reply"))
    )
    return joined.select("alpha_code", "invoice_day", "n_lines", reason.alias("reason"))


def multi_currency_entities(dim_country: DataFrame, typed: DataFrame) -> DataFrame:
    """Entities listed more than once, with their codes and the extra facts they cause."""
    multi = dim_country.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("alpha_code")).alias("codes"),
    ).where(F.col("n_rows") > 1)
    lines = typed.groupBy(F.upper("country").alias("entity")).agg(F.count(F.lit(1)).alias("n_lines"))
    joined = multi.join(lines, "entity", "left").withColumn("n_lines", F.coalesce("n_lines", F.lit(0).cast("bigint")))
    return joined.select(
        "entity",
        "n_rows",
        "codes",
        "n_lines",
        (F.col("n_lines") * (F.col("n_rows") - 1)).alias("extra_facts"),
    )


def input_presence_by_day(lines: DataFrame, replies: DataFrame, first_day=SPAN_START, last_day=SPAN_END) -> DataFrame:
    """Per calendar day: landed transaction files and lines, first landing, rate replies."""
    files = (
        lines.withColumn("run_date", text_day(F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})__", 1)))
        .groupBy("run_date")
        .agg(
            F.countDistinct("file_name").alias("n_files"),
            F.count(F.lit(1)).alias("n_lines"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )
    answers = (
        parse_replies(replies)
        .groupBy(text_day(F.col("requested_for")).alias("run_date"))
        .agg(F.max(F.col("counts").cast("int")).alias("_good"), F.count(F.lit(1)).alias("n_replies"))
    )
    days = calendar(first_day, last_day, like=lines)
    return days.join(files, "run_date", "left").join(answers, "run_date", "left").select(
        "run_date",
        F.coalesce("n_files", F.lit(0).cast("bigint")).alias("n_files"),
        F.coalesce("n_lines", F.lit(0).cast("bigint")).alias("n_lines"),
        "first_landed_at",
        F.coalesce(F.col("_good") == 1, F.lit(False)).alias("has_rate_reply"),
        F.coalesce("n_replies", F.lit(0).cast("bigint")).alias("n_replies"),
    )


def load_checks(
    presence: DataFrame,
    typed: DataFrame,
    dim_country: DataFrame,
    dim_fx_rate: DataFrame,
    fact: DataFrame,
) -> DataFrame:
    """Per star table and run day: rows loaded, and passed / failed / skipped by source presence.

    ``presence`` is :func:`input_presence_by_day` restricted to the checked days.
    """
    n_countries = dim_country.count()
    rates_per_day = dim_fx_rate.groupBy(F.to_date("file_date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    facts_per_day = fact.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_rows"))
    stamps_per_day = (
        typed.where(F.col("invoice_date").isNotNull())
        .groupBy("run_date")
        .agg(F.countDistinct("invoice_date").alias("n_rows"))
    )
    days = presence.select("run_date", (F.col("n_files") > 0).alias("_files"), F.col("has_rate_reply"))
    parts = [
        days.select(
            F.lit("dim_country").alias("table_name"),
            "run_date",
            F.lit(True).alias("source_present"),
            F.lit(n_countries).cast("bigint").alias("n_rows"),
        ),
        days.join(stamps_per_day, "run_date", "left").select(
            F.lit("dim_date").alias("table_name"), "run_date", F.col("_files").alias("source_present"), "n_rows"
        ),
        days.join(rates_per_day, "run_date", "left").select(
            F.lit("dim_fx_rate").alias("table_name"), "run_date", F.col("has_rate_reply").alias("source_present"), "n_rows"
        ),
        days.join(facts_per_day, "run_date", "left").select(
            F.lit("fact_transaction").alias("table_name"), "run_date", F.col("_files").alias("source_present"), "n_rows"
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    n = F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint"))
    status = F.when(~F.col("source_present"), F.lit("skipped")).when(n > 0, F.lit("passed")).otherwise(F.lit("failed"))
    return out.select("table_name", "run_date", "source_present", n.alias("n_rows"), status.alias("status"))


def check_keys(dim_country: DataFrame, dim_date: DataFrame, dim_fx_rate: DataFrame, fact: DataFrame) -> DataFrame:
    """Duplicate keys, NULL references and orphan references of the star schema (nine rows).

    The facts are read once, into the number of facts per combination of references.
    """
    references = ["date_id", "country_id", "fx_rate_id"]
    fact = materialize(fact.groupBy(*references).agg(F.count(F.lit(1)).alias("_n")), "references")
    dim_date = materialize(dim_date.select("id"), "date-ids")

    def repeated(df: DataFrame, key: list[str]) -> DataFrame:
        return (
            df.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_bad"))
        )

    def orphans(ref_col: str, dim: DataFrame) -> DataFrame:
        keys = dim.select(F.col("id").alias(ref_col)).distinct()
        refs = fact.where(F.col(ref_col).isNotNull()).groupBy(ref_col).agg(F.sum("_n").alias("_n"))
        return refs.join(keys, ref_col, "left_anti").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_bad")
        )

    nulls = fact.agg(
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_n"))), F.lit(0)).alias(c) for c in references]
    )
    rows = [
        repeated(dim_country, ["entity"]).select(F.lit("dim_country").alias("table_name"), F.lit("repeated_entity").alias("check_name"), "n_bad"),
        repeated(dim_date, ["id"]).select(F.lit("dim_date").alias("table_name"), F.lit("duplicate_id").alias("check_name"), "n_bad"),
        repeated(dim_fx_rate, ["exchange", "file_date"]).select(F.lit("dim_fx_rate").alias("table_name"), F.lit("duplicate_key").alias("check_name"), "n_bad"),
        nulls.select(F.lit("fact_transaction").alias("table_name"), F.lit("null_date_id").alias("check_name"), F.col("date_id").alias("n_bad")),
        nulls.select(F.lit("fact_transaction").alias("table_name"), F.lit("null_country_id").alias("check_name"), F.col("country_id").alias("n_bad")),
        nulls.select(F.lit("fact_transaction").alias("table_name"), F.lit("null_fx_rate_id").alias("check_name"), F.col("fx_rate_id").alias("n_bad")),
        orphans("date_id", dim_date).select(F.lit("fact_transaction").alias("table_name"), F.lit("orphan_date_id").alias("check_name"), "n_bad"),
        orphans("country_id", dim_country).select(F.lit("fact_transaction").alias("table_name"), F.lit("orphan_country_id").alias("check_name"), "n_bad"),
        orphans("fx_rate_id", dim_fx_rate).select(F.lit("fact_transaction").alias("table_name"), F.lit("orphan_fx_rate_id").alias("check_name"), "n_bad"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("table_name", "check_name", F.col("n_bad").cast("bigint").alias("n_bad"))


def failed_checks(checks: DataFrame) -> DataFrame:
    return checks.where(F.col("status") == "failed")


def raise_on_failure(checks: DataFrame, what: str = "load") -> None:
    """Raise when any check row failed (reads only the failed rows, at most a few)."""
    bad = failed_checks(checks).limit(20).collect()
    if bad:
        detail = ", ".join(f"{r['table_name']}@{r['run_date']}" for r in bad)
        raise RuntimeError(f"{what} failed row-count checks: {detail}")


# Reference SQL (DuckDB dialect) over the landed tables.
def _star_cte() -> str:
    from .model import STAR_CTE

    return STAR_CTE


UNMATCHED_COUNTRIES_SQL = f"""WITH {_star_cte()}
SELECT country, count(*) AS n_lines, count(DISTINCT invoice_id) AS n_invoices,
       CAST(sum(price * quantity) AS DECIMAL(38,2)) AS base_amount,
       min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice
FROM country_lookup WHERE country_id IS NULL GROUP BY country"""

MISSING_RATES_REPORT_SQL = f"""WITH {_star_cte()},
per AS (
    SELECT alpha_code, CAST(invoice_date AS DATE) AS invoice_day, count(*) AS n_lines
    FROM fx_rate_lookup WHERE country_id IS NOT NULL AND fx_rate_id IS NULL GROUP BY 1, 2
)
SELECT alpha_code, invoice_day, n_lines,
       CASE WHEN alpha_code IS NULL THEN 'no_code'
            WHEN NOT EXISTS (SELECT 1 FROM dim_fx_rate f WHERE f.exchange = per.alpha_code) THEN 'never_quoted'
            WHEN NOT EXISTS (SELECT 1 FROM dim_fx_rate f WHERE CAST(f.file_date AS DATE) = per.invoice_day) THEN 'no_reply'
            ELSE 'not_in_reply' END AS reason
FROM per"""

MULTI_CURRENCY_ENTITIES_SQL = f"""WITH {_star_cte()},
multi AS (
    SELECT entity, count(*) AS n_rows, list_sort(list(DISTINCT alpha_code) FILTER (WHERE alpha_code IS NOT NULL)) AS codes
    FROM dim_country GROUP BY entity HAVING count(*) > 1
),
lines AS (SELECT upper(country) AS entity, count(*) AS n_lines FROM typed_lines GROUP BY 1)
SELECT m.entity, m.n_rows, m.codes, coalesce(l.n_lines, 0) AS n_lines,
       coalesce(l.n_lines, 0) * (m.n_rows - 1) AS extra_facts
FROM multi m LEFT JOIN lines l USING (entity)"""

INPUT_PRESENCE_BY_DAY_SQL = f"""WITH {_star_cte()},
days AS (SELECT CAST(unnest(generate_series(DATE '2009-12-01', DATE '2011-12-09', INTERVAL 1 DAY)) AS DATE) AS run_date),
files AS (
    SELECT TRY_CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})__', 1) AS DATE) AS run_date,
           count(DISTINCT file_name) AS n_files, count(*) AS n_lines, min(landed_at) AS first_landed_at
    FROM invoice_lines GROUP BY 1
),
answers AS (
    SELECT TRY_CAST(requested_for AS DATE) AS run_date, bool_or(counts) AS good, count(*) AS n_replies
    FROM replies GROUP BY 1
)
SELECT d.run_date, coalesce(f.n_files, 0) AS n_files, coalesce(f.n_lines, 0) AS n_lines, f.first_landed_at,
       coalesce(a.good, false) AS has_rate_reply, coalesce(a.n_replies, 0) AS n_replies
FROM days d LEFT JOIN files f USING (run_date) LEFT JOIN answers a USING (run_date)"""

LOAD_CHECKS_SQL = f"""WITH {_star_cte()},
days AS (SELECT CAST(unnest(generate_series(DATE '2009-12-01', DATE '2011-12-09', INTERVAL 1 DAY)) AS DATE) AS run_date),
files AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})__', 1) AS DATE) AS run_date
    FROM invoice_lines
),
good AS (SELECT DISTINCT TRY_CAST(requested_for AS DATE) AS run_date FROM replies WHERE counts),
checks AS (
    SELECT 'dim_country' AS table_name, d.run_date, true AS source_present,
           (SELECT count(*) FROM dim_country) AS n_rows FROM days d
    UNION ALL
    SELECT 'dim_date', d.run_date, d.run_date IN (SELECT run_date FROM files),
           (SELECT count(DISTINCT invoice_date) FROM typed_lines t WHERE t.run_date = d.run_date) FROM days d
    UNION ALL
    SELECT 'dim_fx_rate', d.run_date, d.run_date IN (SELECT run_date FROM good),
           (SELECT count(*) FROM dim_fx_rate f WHERE CAST(f.file_date AS DATE) = d.run_date) FROM days d
    UNION ALL
    SELECT 'fact_transaction', d.run_date, d.run_date IN (SELECT run_date FROM files),
           (SELECT count(*) FROM fact_rows r WHERE r.run_date = d.run_date) FROM days d
)
SELECT table_name, run_date, source_present, n_rows,
       CASE WHEN NOT source_present THEN 'skipped' WHEN n_rows > 0 THEN 'passed' ELSE 'failed' END AS status
FROM checks"""

CHECK_KEYS_SQL = f"""WITH {_star_cte()}
SELECT 'dim_country' AS table_name, 'repeated_entity' AS check_name,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_country GROUP BY entity HAVING count(*) > 1)) AS n_bad
UNION ALL SELECT 'dim_date', 'duplicate_id',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_date GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'dim_fx_rate', 'duplicate_key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_fx_rate GROUP BY exchange, file_date HAVING count(*) > 1))
UNION ALL SELECT 'fact_transaction', 'null_date_id', (SELECT count(*) FROM fact WHERE date_id IS NULL)
UNION ALL SELECT 'fact_transaction', 'null_country_id', (SELECT count(*) FROM fact WHERE country_id IS NULL)
UNION ALL SELECT 'fact_transaction', 'null_fx_rate_id', (SELECT count(*) FROM fact WHERE fx_rate_id IS NULL)
UNION ALL SELECT 'fact_transaction', 'orphan_date_id',
       (SELECT count(*) FROM fact WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT id FROM dim_date))
UNION ALL SELECT 'fact_transaction', 'orphan_country_id',
       (SELECT count(*) FROM fact WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT id FROM dim_country))
UNION ALL SELECT 'fact_transaction', 'orphan_fx_rate_id',
       (SELECT count(*) FROM fact WHERE fx_rate_id IS NOT NULL AND fx_rate_id NOT IN (SELECT id FROM dim_fx_rate))"""
