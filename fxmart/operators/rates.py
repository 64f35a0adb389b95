"""Exchange-rate replies: flattening, reply choice, the rate dimension and rate analytics.

The rate service answers one request per day with a GBP-based JSON document.
Its tables are bounded by (days x currencies), never by invoice volume, so
windows partitioned by currency or by requested day stay small; still, every
window here is partitioned, never global.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import SPAN_END
from ..functions.calendar import day_midnight, month_start
from ..functions.parsing import text_day

# Reply body: rates are parsed straight into decimal(18,10) by the JSON reader,
# which rounds the exact decimal text half up (no floating-point detour).
REPLY_BODY_SCHEMA = "struct<base:string,date:string,rates:map<string,decimal(18,10)>>"
RATE_TYPE = "decimal(18,10)"


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add ``reply`` (the parsed body) and ``counts`` (a JSON object with a non-null rates object)."""
    parsed = F.from_json(F.col("body"), REPLY_BODY_SCHEMA)
    return replies.withColumn("reply", parsed).withColumn(
        "counts", F.coalesce(F.col("reply.rates").isNotNull(), F.lit(False))
    )


def flatten_fx_replies(replies: DataFrame) -> DataFrame:
    """One row per quoted currency of every counting reply; repeats stay repeated."""
    parsed = parse_replies(replies).where(F.col("counts"))
    return parsed.select(
        F.col("reply.base").alias("base"),
        F.col("reply.date").alias("quote_text"),
        F.col("requested_for"),
        F.col("fetched_at"),
        F.explode("reply.rates").alias("exchange", "rates"),
    ).select(
        "exchange",
        "base",
        F.col("rates").cast(RATE_TYPE).alias("rates"),
        text_day(F.col("quote_text")).alias("quote_day"),
        text_day(F.col("requested_for")).alias("file_date"),
        "fetched_at",
    )


def chosen_replies(replies: DataFrame) -> DataFrame:
    """The reply used for each requested day: the counting reply fetched last.

    Exact repeats are equivalent; equal fetch times with different bodies go
    to the body that sorts first by code point.
    """
    parsed = parse_replies(replies).where(F.col("counts"))
    w = Window.partitionBy("requested_for").orderBy(F.col("fetched_at").desc(), F.col("body").asc())
    return (
        parsed.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
        .withColumn("file_date", text_day(F.col("requested_for")))
    )


def _rate_rows(chosen: DataFrame) -> DataFrame:
    """Explode chosen replies; position in code order makes a stable per-day key."""
    entries = F.array_sort(F.map_entries("reply.rates"))
    return chosen.select(
        "file_date",
        F.col("reply.base").alias("base"),
        text_day(F.col("reply.date")).alias("quote_day"),
        F.explode(entries).alias("entry"),
    ).select(
        "file_date",
        "base",
        "quote_day",
        F.col("entry.key").alias("exchange"),
        F.col("entry.value").cast(RATE_TYPE).alias("rates"),
    )


def rate_id(exchange: Column, requested_day: Column) -> Column:
    """A 60-bit id made of the currency and the requested day alone."""
    digest = F.md5(F.concat_ws("|", exchange, requested_day.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def dim_fx_rate(replies: DataFrame) -> DataFrame:
    """One GBP-based rate per currency and requested day, from the chosen replies.

    The id depends on the currency and the requested day alone, so a later
    reply with more or other currencies never changes the ids that stored facts
    refer to.
    """
    return numbered_rates(fx_rate_landing_rows(replies))


def numbered_rates(rows: DataFrame) -> DataFrame:
    """``dim_fx_rate`` from rows of the per-day rate files."""
    return rows.select(
        rate_id(F.col("exchange"), F.col("file_date")).alias("id"),
        "exchange",
        "base",
        "rates",
        day_midnight(F.col("date")).alias("date"),
        day_midnight(F.col("file_date")).alias("file_date"),
    )


def fx_rate_landing_rows(replies: DataFrame) -> DataFrame:
    """Rows of the per-day rate CSV files: dim_fx_rate without id, dates as days."""
    rows = _rate_rows(chosen_replies(replies))
    return rows.select(
        "exchange",
        "base",
        "rates",
        F.col("quote_day").alias("date"),
        "file_date",
    )


def quotes(flat: DataFrame) -> DataFrame:
    """One rate per (exchange, quote_day): the latest fetch wins, ties go to the smaller rate."""
    w = Window.partitionBy("exchange", "quote_day").orderBy(F.col("fetched_at").desc(), F.col("rates").asc())
    return (
        flat.where(F.col("quote_day").isNotNull())
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .select("exchange", "quote_day", "rates", "fetched_at")
    )


def fx_rates_as_of(flat: DataFrame, span_end=SPAN_END) -> DataFrame:
    """Every day from each currency's first quote through ``span_end`` with the latest quote on or before it.

    Each quote covers the days up to the day before the next quote, or to the
    span's end; ``explode(sequence(...))`` fills them without any calendar join.
    """
    end = F.lit(span_end).cast("date")
    q = quotes(flat).where(F.col("quote_day") <= end)
    w = Window.partitionBy("exchange").orderBy("quote_day")
    covered = q.withColumn(
        "_last", F.coalesce(F.date_sub(F.lead("quote_day").over(w), 1), end)
    )
    return covered.select(
        "exchange",
        F.explode(F.sequence(F.col("quote_day"), F.col("_last"))).alias("day"),
        "quote_day",
        "rates",
    ).select(
        "exchange",
        "day",
        "quote_day",
        "rates",
        F.datediff("day", "quote_day").alias("stale_days"),
    )


def rate_validity_ranges(as_of: DataFrame) -> DataFrame:
    """Merge consecutive as-of days of one currency while the rate stays the same."""
    w = Window.partitionBy("exchange").orderBy("day")
    marked = as_of.withColumn(
        "_new",
        F.when(F.lag("rates").over(w).eqNullSafe(F.col("rates")), 0).otherwise(1),
    ).withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("exchange", "_run").agg(
        F.min("day").alias("valid_from"),
        F.max("day").alias("valid_to"),
        F.first("rates").alias("rates"),
        F.min("quote_day").alias("quote_day"),
    ).drop("_run")


def fx_quote_gaps(dim_rates: DataFrame) -> DataFrame:
    """Maximal runs of days without a rate row, between a currency's first and last row."""
    days = dim_rates.select("exchange", F.to_date("file_date").alias("day")).distinct()
    w = Window.partitionBy("exchange").orderBy("day")
    nxt = days.withColumn("_next", F.lead("day").over(w))
    return nxt.where(F.datediff("_next", "day") > 1).select(
        "exchange",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "day") - 1).alias("gap_days"),
    )


def fx_daily_changes(flat: DataFrame) -> DataFrame:
    """Quote-to-quote change of each currency, one row per quote day."""
    q = quotes(flat)
    w = Window.partitionBy("exchange").orderBy("quote_day")
    return q.select(
        "exchange",
        "quote_day",
        F.col("rates").alias("rate"),
        F.lag("quote_day").over(w).alias("prev_quote_day"),
        F.lag("rates").over(w).alias("prev_rate"),
    ).withColumn(
        "pct_change",
        F.when(
            F.col("prev_rate").isNotNull(),
            F.col("rate").cast("double") / F.col("prev_rate").cast("double") - 1.0,
        ),
    )


def _log_return(rate: Column, prev: Column) -> Column:
    return F.log(rate.cast("double") / prev.cast("double"))


def fx_volatility_monthly(changes: DataFrame) -> DataFrame:
    """Monthly rate level and sample volatility of log returns per currency."""
    return changes.groupBy("exchange", month_start(F.col("quote_day")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.avg(F.col("rate").cast("double")).alias("mean_rate"),
        F.stddev_samp(
            F.when(F.col("prev_rate").isNotNull(), _log_return(F.col("rate"), F.col("prev_rate")))
        ).alias("log_vol"),
    )


def fx_rate_anomalies(changes: DataFrame, baseline: int = 60, min_baseline: int = 20, threshold: float = 3.0) -> DataFrame:
    """Quotes whose log return exceeds ``threshold`` sample deviations of the previous returns."""
    returns = changes.where(F.col("prev_rate").isNotNull()).withColumn(
        "log_return", _log_return(F.col("rate"), F.col("prev_rate"))
    )
    w = Window.partitionBy("exchange").orderBy("quote_day").rowsBetween(-baseline, -1)
    scored = returns.select(
        "exchange",
        "quote_day",
        "log_return",
        F.stddev_samp("log_return").over(w).alias("baseline_sd"),
        F.count("log_return").over(w).cast("int").alias("n_baseline"),
    )
    return scored.where(
        (F.col("n_baseline") >= min_baseline)
        & (F.col("baseline_sd") > 0)
        & (F.abs("log_return") > threshold * F.col("baseline_sd"))
    ).withColumn("z", F.col("log_return") / F.col("baseline_sd"))


def fx_rate_prediction_errors(changes: DataFrame) -> DataFrame:
    """How well the previous quote predicts the next one, per currency."""
    rows = changes.where(F.col("prev_rate").isNotNull())
    err = F.abs(F.col("rate").cast("double") - F.col("prev_rate").cast("double"))
    return rows.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mae"),
        F.avg(err / F.col("rate").cast("double")).alias("mape"),
        F.max(F.abs("pct_change")).alias("max_abs_pct"),
    )


def fx_reply_audit(replies: DataFrame) -> DataFrame:
    """Per requested day: replies, errors, exact repeats and the chosen reply's facts."""
    parsed = parse_replies(replies)
    per_day = parsed.groupBy("requested_for").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count(F.when(~F.col("counts"), 1)).alias("n_errors"),
    )
    distinct_rows = (
        replies.groupBy("requested_for", "body", "status", "fetched_at")
        .agg(F.lit(1).alias("_one"))
        .groupBy("requested_for")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    chosen = chosen_replies(replies).select(
        "requested_for",
        F.col("fetched_at").alias("chosen_fetched_at"),
        text_day(F.col("reply.date")).alias("quote_day"),
        F.size("reply.rates").alias("n_currencies"),
    )
    return (
        per_day.join(distinct_rows, "requested_for")
        .join(chosen, "requested_for", "left")
        .select(
            text_day(F.col("requested_for")).alias("requested_for"),
            "n_replies",
            "n_errors",
            (F.col("n_replies") - F.col("n_distinct")).alias("n_exact_repeats"),
            "chosen_fetched_at",
            "quote_day",
            "n_currencies",
            F.datediff(F.to_date("chosen_fetched_at"), text_day(F.col("requested_for"))).alias("days_late"),
        )
    )


def merge_latest_rates(current: DataFrame | None, flat_batch: DataFrame) -> DataFrame:
    """Merge a batch of flattened replies into the current-rates table (one row per exchange).

    The kept quote has the greatest quote_day, then the latest fetched_at, then
    the smaller rate; first_seen is the smallest quote_day ever seen. The merge
    is associative and commutative, so any batching of the replies gives the
    same table, and no currency is ever deleted.
    """
    batch = flat_batch.where(F.col("quote_day").isNotNull()).select(
        "exchange", "quote_day", "rates", "fetched_at", F.col("quote_day").alias("first_seen")
    )
    both = batch if current is None else current.select(*batch.columns).unionByName(batch)
    w = Window.partitionBy("exchange").orderBy(
        F.col("quote_day").desc(), F.col("fetched_at").desc(), F.col("rates").asc()
    )
    first = Window.partitionBy("exchange")
    return (
        both.withColumn("_first", F.min("first_seen").over(first))
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .select("exchange", "quote_day", "rates", "fetched_at", F.col("_first").alias("first_seen"))
    )


# Reference SQL (DuckDB dialect) over the view fx_replies. Rate values are cut
# from the body text with a regular expression so that no digit passes
# through a floating-point number.
REPLIES_CTE = r"""
replies AS (
    SELECT requested_for, body, status, fetched_at,
           CASE WHEN json_valid(body)
                THEN coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT', false)
                ELSE false END AS counts
    FROM fx_replies
),
flat_text AS (
    SELECT requested_for, fetched_at, body,
           json_extract_string(body, '$.base') AS base,
           json_extract_string(body, '$.date') AS quote_text,
           regexp_extract(body, '"rates"\s*:\s*\{([^}]*)\}', 1) AS inner_text
    FROM replies
    WHERE counts
),
flat AS (
    SELECT requested_for, fetched_at, body, base, quote_text,
           unnest(regexp_extract_all(inner_text, '"([^"]*)"\s*:', 1)) AS exchange,
           unnest(regexp_extract_all(inner_text, ':\s*([^,\s]+)', 1)) AS rate_text
    FROM flat_text
),
flat_typed AS (
    SELECT exchange, base, TRY_CAST(rate_text AS DECIMAL(18,10)) AS rates,
           TRY_CAST(quote_text AS DATE) AS quote_day, TRY_CAST(requested_for AS DATE) AS file_date,
           fetched_at, body, requested_for
    FROM flat
),
chosen AS (
    SELECT requested_for, body
    FROM (SELECT requested_for, body,
                 row_number() OVER (PARTITION BY requested_for ORDER BY fetched_at DESC, body ASC) AS pick
          FROM replies WHERE counts)
    WHERE pick = 1
),
chosen_flat AS (
    SELECT requested_for,
           json_extract_string(body, '$.base') AS base,
           TRY_CAST(json_extract_string(body, '$.date') AS DATE) AS quote_day,
           unnest(regexp_extract_all(regexp_extract(body, '"rates"\s*:\s*\{([^}]*)\}', 1), '"([^"]*)"\s*:', 1)) AS exchange,
           unnest(regexp_extract_all(regexp_extract(body, '"rates"\s*:\s*\{([^}]*)\}', 1), ':\s*([^,\s]+)', 1)) AS rate_text
    FROM chosen
),
dim_fx_rate AS (
    SELECT CAST('0x' || substr(md5(exchange || '|' || requested_for), 1, 15) AS BIGINT) AS id,
           exchange, base, TRY_CAST(rate_text AS DECIMAL(18,10)) AS rates,
           CAST(quote_day AS TIMESTAMP) AS date, CAST(CAST(requested_for AS DATE) AS TIMESTAMP) AS file_date
    FROM chosen_flat
),
quotes AS (
    SELECT exchange, quote_day, rates, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY exchange, quote_day ORDER BY fetched_at DESC, rates ASC) AS pick
          FROM flat_typed WHERE quote_day IS NOT NULL)
    WHERE pick = 1
),
changes AS (
    SELECT exchange, quote_day, rates AS rate,
           lag(quote_day) OVER (PARTITION BY exchange ORDER BY quote_day) AS prev_quote_day,
           lag(rates) OVER (PARTITION BY exchange ORDER BY quote_day) AS prev_rate
    FROM quotes
)"""

FLATTEN_FX_REPLIES_SQL = f"""WITH {REPLIES_CTE}
SELECT exchange, base, rates, quote_day, file_date, fetched_at FROM flat_typed"""

DIM_FX_RATE_SQL = f"WITH {REPLIES_CTE}\nSELECT * FROM dim_fx_rate"

FX_RATE_LANDING_SQL = f"""WITH {REPLIES_CTE}
SELECT exchange, base, rates, CAST(date AS DATE) AS date, CAST(file_date AS DATE) AS file_date FROM dim_fx_rate"""

FX_RATES_AS_OF_SQL = f"""WITH {REPLIES_CTE},
spans AS (
    SELECT exchange, quote_day, rates,
           coalesce(lead(quote_day) OVER (PARTITION BY exchange ORDER BY quote_day) - 1, DATE '2011-12-09') AS last_day
    FROM quotes WHERE quote_day <= DATE '2011-12-09'
)
SELECT exchange, CAST(d.day AS DATE) AS day, quote_day, rates,
       CAST(CAST(d.day AS DATE) - quote_day AS INTEGER) AS stale_days
FROM spans, LATERAL (SELECT unnest(generate_series(quote_day, last_day, INTERVAL 1 DAY)) AS day) d"""

RATE_VALIDITY_RANGES_SQL = f"""WITH {REPLIES_CTE},
spans AS (
    SELECT exchange, quote_day, rates,
           coalesce(lead(quote_day) OVER (PARTITION BY exchange ORDER BY quote_day) - 1, DATE '2011-12-09') AS last_day
    FROM quotes WHERE quote_day <= DATE '2011-12-09'
),
as_of AS (
    SELECT exchange, CAST(d.day AS DATE) AS day, quote_day, rates
    FROM spans, LATERAL (SELECT unnest(generate_series(quote_day, last_day, INTERVAL 1 DAY)) AS day) d
),
lagged AS (
    SELECT *, CASE WHEN lag(rates) OVER (PARTITION BY exchange ORDER BY day) IS NOT DISTINCT FROM rates
                   THEN 0 ELSE 1 END AS new_run
    FROM as_of
),
marked AS (
    SELECT *, sum(new_run) OVER (PARTITION BY exchange ORDER BY day ROWS UNBOUNDED PRECEDING) AS run
    FROM lagged
)
SELECT exchange, min(day) AS valid_from, max(day) AS valid_to, any_value(rates) AS rates, min(quote_day) AS quote_day
FROM marked GROUP BY exchange, run"""

FX_QUOTE_GAPS_SQL = f"""WITH {REPLIES_CTE},
days AS (SELECT DISTINCT exchange, CAST(file_date AS DATE) AS day FROM dim_fx_rate),
nxt AS (SELECT exchange, day, lead(day) OVER (PARTITION BY exchange ORDER BY day) AS next_day FROM days)
SELECT exchange, day + 1 AS gap_start, next_day - 1 AS gap_end, CAST(next_day - day - 1 AS INTEGER) AS gap_days
FROM nxt WHERE next_day - day > 1"""

FX_DAILY_CHANGES_SQL = f"""WITH {REPLIES_CTE}
SELECT exchange, quote_day, rate, prev_quote_day, prev_rate,
       CASE WHEN prev_rate IS NOT NULL THEN CAST(rate AS DOUBLE) / CAST(prev_rate AS DOUBLE) - 1 END AS pct_change
FROM changes"""

FX_VOLATILITY_MONTHLY_SQL = f"""WITH {REPLIES_CTE}
SELECT exchange, CAST(date_trunc('month', quote_day) AS DATE) AS month, count(*) AS n_quotes,
       min(rate) AS min_rate, max(rate) AS max_rate, avg(CAST(rate AS DOUBLE)) AS mean_rate,
       stddev_samp(CASE WHEN prev_rate IS NOT NULL THEN ln(CAST(rate AS DOUBLE) / CAST(prev_rate AS DOUBLE)) END) AS log_vol
FROM changes GROUP BY 1, 2"""

FX_RATE_ANOMALIES_SQL = f"""WITH {REPLIES_CTE},
returns AS (
    SELECT exchange, quote_day, ln(CAST(rate AS DOUBLE) / CAST(prev_rate AS DOUBLE)) AS log_return
    FROM changes WHERE prev_rate IS NOT NULL
),
scored AS (
    SELECT exchange, quote_day, log_return,
           stddev_samp(log_return) OVER w AS baseline_sd,
           CAST(count(log_return) OVER w AS INTEGER) AS n_baseline
    FROM returns
    WINDOW w AS (PARTITION BY exchange ORDER BY quote_day ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT exchange, quote_day, log_return, baseline_sd, n_baseline, log_return / baseline_sd AS z
FROM scored WHERE n_baseline >= 20 AND baseline_sd > 0 AND abs(log_return) > 3 * baseline_sd"""

FX_RATE_PREDICTION_ERRORS_SQL = f"""WITH {REPLIES_CTE}
SELECT exchange, count(*) AS n,
       avg(abs(CAST(rate AS DOUBLE) - CAST(prev_rate AS DOUBLE))) AS mae,
       avg(abs(CAST(rate AS DOUBLE) - CAST(prev_rate AS DOUBLE)) / CAST(rate AS DOUBLE)) AS mape,
       max(abs(CAST(rate AS DOUBLE) / CAST(prev_rate AS DOUBLE) - 1)) AS max_abs_pct
FROM changes WHERE prev_rate IS NOT NULL GROUP BY 1"""

FX_REPLY_AUDIT_SQL = f"""WITH {REPLIES_CTE},
per_day AS (
    SELECT requested_for, count(*) AS n_replies, count(*) FILTER (WHERE NOT counts) AS n_errors
    FROM replies GROUP BY 1
),
distinct_rows AS (
    SELECT requested_for, count(*) AS n_distinct
    FROM (SELECT DISTINCT requested_for, body, status, fetched_at FROM fx_replies) GROUP BY 1
),
picked AS (
    SELECT requested_for, fetched_at, body
    FROM (SELECT *, row_number() OVER (PARTITION BY requested_for ORDER BY fetched_at DESC, body ASC) AS pick
          FROM replies WHERE counts)
    WHERE pick = 1
)
SELECT CAST(p.requested_for AS DATE) AS requested_for, p.n_replies, p.n_errors,
       p.n_replies - d.n_distinct AS n_exact_repeats,
       c.fetched_at AS chosen_fetched_at,
       TRY_CAST(json_extract_string(c.body, '$.date') AS DATE) AS quote_day,
       CAST(CASE WHEN c.body IS NOT NULL THEN len(json_keys(c.body, '$.rates')) END AS INTEGER) AS n_currencies,
       CAST(CAST(c.fetched_at AS DATE) - CAST(p.requested_for AS DATE) AS INTEGER) AS days_late
FROM per_day p JOIN distinct_rows d USING (requested_for) LEFT JOIN picked c USING (requested_for)"""

UPSERT_LATEST_RATES_SQL = f"""WITH {REPLIES_CTE},
ranked AS (
    SELECT exchange, quote_day, rates, fetched_at,
           min(quote_day) OVER (PARTITION BY exchange) AS first_seen,
           row_number() OVER (PARTITION BY exchange ORDER BY quote_day DESC, fetched_at DESC, rates ASC) AS pick
    FROM flat_typed WHERE quote_day IS NOT NULL
)
SELECT exchange, quote_day, rates, fetched_at, first_seen FROM ranked WHERE pick = 1"""
