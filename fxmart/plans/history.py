"""History of loads: what each past load of a run day wrote, by what had landed when it started."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import text_day
from ..operators import model, rates, staging
from ..operators.model import STAR_CTE
from .intermediate import materialize

COUNTS = ["n_lines", "n_seconds", "n_facts", "n_rates"]


def _arrivals(lines: DataFrame, dim_country: DataFrame, replies: DataFrame) -> DataFrame:
    """What each landing added to its run day: lines, new invoice seconds, facts, and the rates of its reply.

    The landed text is parsed once, into counts per landing, second and country.
    """
    bad = F.greatest(*[F.col(f"bad_{c}") for c in staging.PARSED_COLUMNS])
    groups = materialize(
        staging.stage_invoice_lines(lines)
        .where("run_date is not null and landed_at is not null")
        .groupBy("run_date", "landed_at", F.when(~bad, F.col("invoice_date")).alias("invoice_date"), "country", bad.alias("bad"))
        .agg(F.count(F.lit(1)).alias("n")),
        "landed-groups",
    )
    by_landing = ["run_date", F.col("landed_at").alias("at")]
    typed = groups.where("not bad")
    first_seen = typed.where("invoice_date is not null").groupBy("run_date", "invoice_date").agg(F.min("landed_at").alias("landed_at"))
    matches = typed.groupBy("run_date", "landed_at", "country").agg(F.sum("n").alias("n"))
    answers = rates.parse_replies(replies).where(F.col("counts") & F.col("fetched_at").isNotNull())
    parts = [
        groups.groupBy(*by_landing).agg(F.sum("n").alias("n_lines")),
        first_seen.groupBy(*by_landing).agg(F.count(F.lit(1)).alias("n_seconds")),
        model.country_lookup(matches, dim_country).groupBy(*by_landing).agg(F.sum("n").alias("n_facts")),
        answers.groupBy(text_day(F.col("requested_for")).alias("run_date"), F.col("fetched_at").alias("at"))
        .agg(F.min_by(F.size("reply.rates"), "body").cast("bigint").alias("n_rates"))
        .where("run_date is not null"),
    ]
    arrivals = parts[0]
    for part in parts[1:]:
        arrivals = arrivals.unionByName(part, allowMissingColumns=True)
    return arrivals


def load_history(runs: DataFrame, lines: DataFrame, countries: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per successful load and table it wrote, with its load time and row count.

    A load sees what had landed for its run day when it started. The counts are
    running sums over the day's landings, with the loads placed among them, so
    no load is joined with its lines. Runs of the same day and start are one load.
    """
    dim_country = model.dim_country(countries)
    n_countries = dim_country.count()
    loads = runs.where("state = 'success'").select(F.col("run_day").alias("run_date"), F.col("started_at").alias("at")).distinct()
    placed = _arrivals(lines, dim_country, replies).unionByName(loads.withColumn("is_load", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("run_date").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = placed.select(
        "run_date",
        "at",
        "is_load",
        *[F.sum(c).over(so_far).alias(c) for c in COUNTS[:3]],
        F.last("n_rates", ignorenulls=True).over(so_far).alias("n_rates"),
    ).where("is_load")

    def table(name: str, written, n_rows):
        rows = F.coalesce(n_rows, F.lit(0)).cast("bigint")
        return F.when(written, F.struct(F.lit(name).alias("table_name"), rows.alias("n_rows")))

    has_lines = F.col("n_lines") > 0
    tables = F.array(
        table("dim_country", F.lit(True), F.lit(n_countries)),
        table("dim_date", has_lines, F.col("n_seconds")),
        table("dim_fx_rate", F.col("n_rates").isNotNull(), F.col("n_rates")),
        table("fact_transaction", has_lines, F.col("n_facts")),
    )
    written = seen.select("run_date", F.col("at").alias("extracted_at"), F.inline(F.array_compact(tables)))
    latest = F.max("extracted_at").over(Window.partitionBy("table_name", "run_date"))
    return written.select(
        "table_name", "run_date", "extracted_at", "n_rows", F.col("extracted_at").eqNullSafe(latest).alias("is_current")
    )


# Reference SQL (DuckDB dialect): every load joined with all that it sees.
LOAD_HISTORY_SQL = f"""WITH {STAR_CTE},
runs AS (SELECT DISTINCT run_day, started_at FROM load_runs WHERE state = 'success'),
landed AS (
    SELECT TRY_CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})__', 1) AS DATE) AS run_date, landed_at
    FROM invoice_lines
),
with_lines AS (SELECT DISTINCT r.* FROM runs r JOIN landed l ON l.run_date = r.run_day AND l.landed_at <= r.started_at),
last_reply AS (
    SELECT r.run_day, r.started_at, arg_max(p.body, (p.fetched_at, -p.place)) AS body
    FROM runs r JOIN (SELECT *, row_number() OVER (ORDER BY body) AS place FROM replies WHERE counts) p
      ON TRY_CAST(p.requested_for AS DATE) = r.run_day AND p.fetched_at <= r.started_at
    GROUP BY 1, 2
),
written AS (
    SELECT 'dim_country' AS table_name, run_day, started_at, (SELECT count(*) FROM dim_country) AS n_rows FROM runs
    UNION ALL
    SELECT 'dim_date', w.run_day, w.started_at, count(DISTINCT t.invoice_date)
    FROM with_lines w LEFT JOIN typed_lines t ON t.run_date = w.run_day AND t.landed_at <= w.started_at GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'fact_transaction', w.run_day, w.started_at, count(l.run_date)
    FROM with_lines w LEFT JOIN country_lookup l ON l.run_date = w.run_day AND l.landed_at <= w.started_at GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'dim_fx_rate', run_day, started_at, len(json_keys(body, '$.rates')) FROM last_reply
)
SELECT table_name, run_day AS run_date, started_at AS extracted_at, CAST(n_rows AS BIGINT) AS n_rows,
       started_at IS NOT DISTINCT FROM max(started_at) OVER (PARTITION BY table_name, run_day) AS is_current
FROM written"""
