"""Facts whose rate changed after their file landed, because a rate reply came late.

The reply chosen for a requested day can change over time: a late or retried
reply fetched after a transaction file landed replaces the rate that file was
loaded with. Each reply version is valid from its fetch time until the next
version's; a line's rate at load is the version valid at its file's landing
time. The version table is bounded by the number of replies times currencies,
so the as-of lookup is a broadcast hash join on (code, day) with a time range
condition, never a shuffle of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import text_day
from .rates import RATE_TYPE, parse_replies



def reply_versions(replies: DataFrame) -> DataFrame:
    """Per requested day and code: the chosen rate valid in [valid_from, valid_to).

    At each distinct fetch time of a counting reply, the chosen reply is the
    one fetched last so far; equal fetch times go to the body sorting first.
    """
    counting = parse_replies(replies).where(F.col("counts"))
    per_time = counting.groupBy("requested_for", "fetched_at").agg(F.min("body").alias("body"))
    w = Window.partitionBy("requested_for").orderBy("fetched_at")
    versions = per_time.withColumn("valid_to", F.lead("fetched_at").over(w))
    parsed = versions.withColumn("reply", F.from_json("body", "struct<rates:map<string,decimal(18,10)>>"))
    return parsed.select(
        text_day(F.col("requested_for")).alias("file_day"),
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        F.explode("reply.rates").alias("exchange", "rate"),
    ).select("exchange", "file_day", "valid_from", "valid_to", F.col("rate").cast(RATE_TYPE).alias("rate"))


def rates_at_landing(rated: DataFrame, replies: DataFrame) -> DataFrame:
    """Add ``rate_at_load``: the rate the line's file would have been loaded with."""
    versions = reply_versions(replies).alias("v")
    lines = rated.withColumn("_invoice_day", F.to_date("invoice_date")).alias("l")
    cond = (
        (F.col("l.alpha_code") == F.col("v.exchange"))
        & (F.col("l._invoice_day") == F.col("v.file_day"))
        & (F.col("v.valid_from") <= F.col("l.landed_at"))
        & (F.col("v.valid_to").isNull() | (F.col("l.landed_at") < F.col("v.valid_to")))
    )
    return lines.join(versions, cond, "left").select("l.*", F.col("v.rate").alias("rate_at_load")).drop(
        "_invoice_day"
    )


def late_rate_changes(rated: DataFrame, replies: DataFrame) -> DataFrame:
    """Rows whose rate at load differs from the final rate (NULL differs from a value)."""
    both = rates_at_landing(rated, replies)
    return both.where(~F.col("rate_at_load").eqNullSafe(F.col("rate"))).select(
        "run_date",
        "invoice_id",
        "stock_code",
        "invoice_date",
        "alpha_code",
        "rate_at_load",
        F.col("rate").alias("rate_now"),
    )


# Reference SQL (DuckDB dialect) over the landed tables.
def _star_cte() -> str:
    from .model import STAR_CTE

    return STAR_CTE


LATE_RATE_CHANGES_SQL = rf"""WITH {_star_cte()},
per_time AS (SELECT requested_for, fetched_at, min(body) AS body FROM replies WHERE counts GROUP BY 1, 2),
versions AS (
    SELECT requested_for, fetched_at AS valid_from,
           lead(fetched_at) OVER (PARTITION BY requested_for ORDER BY fetched_at) AS valid_to, body
    FROM per_time
),
version_rates AS (
    SELECT CAST(requested_for AS DATE) AS file_day, valid_from, valid_to,
           unnest(regexp_extract_all(regexp_extract(body, '"rates"\s*:\s*\{{([^}}]*)\}}', 1), '"([^"]*)"\s*:', 1)) AS exchange,
           unnest(regexp_extract_all(regexp_extract(body, '"rates"\s*:\s*\{{([^}}]*)\}}', 1), ':\s*([^,\s]+)', 1)) AS rate_text
    FROM versions
),
at_load AS (
    SELECT l.*, TRY_CAST(v.rate_text AS DECIMAL(18,10)) AS rate_at_load
    FROM fx_rate_lookup l LEFT JOIN version_rates v
      ON v.exchange = l.alpha_code AND v.file_day = CAST(l.invoice_date AS DATE)
     AND v.valid_from <= l.landed_at AND (v.valid_to IS NULL OR l.landed_at < v.valid_to)
)
SELECT run_date, invoice_id, stock_code, invoice_date, alpha_code, rate_at_load, rate AS rate_now
FROM at_load WHERE rate_at_load IS DISTINCT FROM rate"""
