"""Loading run days into the warehouse: one day, a backfill range, or reloads.

A load of run days [first, last]:

1. stages the raw lines of those days (all shards) with blank cells as NULL,
   written once under a staging folder that cuts the lineage;
2. writes the day's unparseable lines to ``quarantine``, and text cells over their
   column's limit, which are loaded whole, to ``oversize_text``;
3. replaces ``dim_country`` from the country list (kept when the list is absent);
4. replaces the ``dim_fx_rate`` partitions of its days, and stores the rates of the
   lines' other invoice days where no load has stored them yet;
5. replaces the ``dim_date`` partitions: each new invoice second goes to the
   earliest run day that carried it, earlier partitions win;
6. replaces the ``fact_transaction`` partitions, using all stored rates so late
   lines take the rate of their own invoice day;
7. checks row counts per table and day, raising on a failed check, and drops
   the staging data once the checks pass.

A daily load is a load of one day; a backfill is one load of a range, and the
two give the same partitions because ids and keys only depend on each day's
own rows. Re-running any load replaces the same partitions with the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import SPAN_END, SPAN_START
from ..functions.parsing import text_day
from ..operators import model, quality, rates, staging
from ..sources import files, landed
from . import landing
from .intermediate import Stored, materialize
from .warehouse import Warehouse, remove_own_folder, stamp


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def load_days(
    spark: SparkSession,
    warehouse: Warehouse,
    lines: DataFrame,
    countries: DataFrame | None,
    replies: DataFrame,
    first_day=None,
    last_day=None,
    loaded_at: dt.datetime | None = None,
    buckets: int = 64,
    check: bool = True,
    days: list | None = None,
    presence: DataFrame | None = None,
) -> DataFrame:
    """Load the run days [first_day, last_day], or the given ``days``; returns their load checks.

    ``replies`` holds stored replies of the rate service or rows of the per-day
    rate files. ``presence`` tells which inputs each day has; by default the
    lines and the stored replies tell.
    """
    if days is not None:
        chosen = sorted({_day(d) for d in days})
        first, last = chosen[0], chosen[-1]
        selected = F.col("run_date").isin([F.lit(d) for d in chosen])
    else:
        first, last = _day(first_day), _day(last_day)
        selected = F.col("run_date").between(F.lit(first), F.lit(last))
    loaded_at = loaded_at or _now()
    warehouse.ensure_all()

    # 1. stage the days' raw lines once; every later step reads the staged copy.
    staging_path = f"{warehouse.root}/_staging/{first.isoformat()}_{last.isoformat()}_{uuid.uuid4().hex[:10]}"
    lines = lines.where(landed.files_of_days(first, last))
    day_lines = landed.with_run_date(lines).where(selected)
    staging.stage_invoice_lines(day_lines).write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    failed = F.col("bad_quantity") | F.col("bad_price") | F.col("bad_invoice_date") | F.col("bad_customer_id")
    typed = staged.where(~failed).select(*staging.TYPED_COLUMNS)

    # 2. quarantine
    quarantined = staged.where(failed).select(
        "file_name",
        "invoice_id",
        "stock_code",
        F.col("quantity_text").alias("quantity"),
        F.col("price_text").alias("price"),
        F.col("invoice_date_text").alias("invoice_date"),
        F.col("customer_id_text").alias("customer_id"),
        F.concat_ws(",", *[F.when(F.col(f"bad_{c}"), F.lit(c)) for c in staging.PARSED_COLUMNS]).alias(
            "bad_columns"
        ),
        "run_date",
    )
    warehouse.replace_days("quarantine", stamp(quarantined, loaded_at), selected)
    too_long = staging.oversize_text(staged, "invoice_lines", by=("run_date",))
    warehouse.replace_days("oversize_text", stamp(too_long, loaded_at), selected)

    # 3. countries: replaced when the list is present, kept otherwise.
    if countries is not None:
        listed = model.dim_country(countries)
        _renumber_countries(warehouse, listed, ~selected)
        warehouse.replace("dim_country", stamp(listed, loaded_at))
        warehouse.replace("oversize_country_text", stamp(staging.oversize_text(countries, "country_currency"), loaded_at))
    dim_country = warehouse.read("dim_country")

    # 4. the requested days' rates, and those of the lines' other invoice days where none are
    #    stored. The invoice days of each run day are kept; reports prune run days by them.
    coverage = Stored(
        typed.groupBy("run_date", F.to_date("invoice_date").alias("invoice_day")).agg(F.count(F.lit(1)).alias("n_lines")),
        "coverage",
    )
    invoice_days = {r[0] for r in coverage.rows.where("invoice_day is not null").select("invoice_day").distinct().collect()}
    missing = sorted(invoice_days.difference(warehouse.stored_days("dim_fx_rate")))
    rated = selected | F.col("run_date").isin([F.lit(d) for d in missing]) if missing else selected
    _replace_rates(warehouse, replies, rated, loaded_at)
    dim_fx_rate = warehouse.read("dim_fx_rate")

    # 5. calendar rows: each second belongs to the earliest run day that carried it
    _load_dates(spark, warehouse, typed, selected, staging_path, loaded_at)

    # 6. facts, with the rates now stored for every invoice day
    facts = model.fact_transaction(typed, dim_country, dim_fx_rate, buckets)
    warehouse.replace_days("fact_transaction", stamp(facts, loaded_at), selected, ["id"])
    warehouse.replace_days("run_day_coverage", stamp(coverage.rows, loaded_at), selected, ["invoice_day"])
    coverage.discard()

    # 7. checks (stored with the load), then clean up the staging data
    if presence is None:
        presence = quality.input_presence_by_day(
            landed.with_run_date(lines).where(selected).drop("run_date"), replies, first, last
        )
    checks = day_checks(warehouse, presence.where(selected), staged, selected)
    warehouse.replace_days("load_checks", stamp(checks, loaded_at), selected, ["table_name"])
    stored = warehouse.read("load_checks").where(selected)
    if check:
        quality.raise_on_failure(stored, f"load of {first}..{last}")
    remove_own_folder(spark, staging_path)
    return stored.select("table_name", "run_date", "source_present", "n_rows", "status")


def _renumber_countries(warehouse: Warehouse, listed: DataFrame, kept_days: Column) -> None:
    """Point the facts of other run days at the new ids of their countries.

    Countries are numbered in sorted order, so an added or removed one moves
    those after it. Facts of a country no longer listed lose their country.
    """
    entry = [c for c in listed.columns if c != "id"]
    copy = F.row_number().over(Window.partitionBy(*entry).orderBy("id")).alias("copy")
    old = warehouse.read("dim_country").select("id", *entry, copy).alias("old")
    new = listed.select("id", *entry, copy).alias("new")
    same = reduce(and_, (F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in [*entry, "copy"]))
    pairs = old.join(new, same, "left").select(F.col("old.id").alias("old_id"), F.col("new.id").alias("new_id"))
    moved = materialize(pairs.where(~F.col("old_id").eqNullSafe(F.col("new_id"))), "moved-countries")
    if moved.isEmpty():
        return
    facts = warehouse.read("fact_transaction").where(kept_days)
    affected = facts.join(moved, F.col("country_id") == F.col("old_id"), "left_semi").select("run_date").distinct()
    days = F.col("run_date").isin([r[0] for r in affected.collect()])
    current = F.when(F.col("old_id").isNull(), F.col("country_id")).otherwise(F.col("new_id"))
    renumbered = facts.where(days).join(moved, F.col("country_id") == F.col("old_id"), "left")
    rows = materialize(renumbered.withColumn("country_id", current).drop("old_id", "new_id"), "renumbered-facts")
    warehouse.replace_days("fact_transaction", rows, days, ["id"])


def _load_dates(spark: SparkSession, warehouse: Warehouse, typed: DataFrame, selected, staging_path: str, loaded_at) -> None:
    """Replace the loaded days' dim_date partitions.

    A second already held by an earlier day outside this load stays there; a
    second this load's days now hold earlier than a later day outside the load
    (a shard landing late) is released from that later partition, which is
    staged and rewritten because a table cannot be overwritten while read.
    """
    stamps = model.dim_date(typed)
    others = warehouse.read("dim_date").where(~selected).select("id", F.col("run_date").alias("_other"))
    with_other = stamps.join(others, "id", "left")
    owned = with_other.where(F.col("_other").isNull() | (F.col("_other") > F.col("run_date"))).drop("_other")
    warehouse.replace_days("dim_date", stamp(owned, loaded_at), selected, ["id"])
    released = with_other.where(F.col("_other") > F.col("run_date")).select("id", F.col("_other").alias("run_date"))
    if released.isEmpty():
        return
    days = F.col("run_date").isin([r[0] for r in released.select("run_date").distinct().collect()])
    later = warehouse.read("dim_date").where(days)
    kept = later.join(released.select("id"), "id", "left_anti")
    fixed_path = f"{staging_path}/dim_date_released"
    kept.write.mode("overwrite").parquet(fixed_path)
    warehouse.replace_days("dim_date", spark.read.schema(kept.schema).parquet(fixed_path), days, ["id"])


def day_checks(warehouse: Warehouse, presence: DataFrame, staged: DataFrame, selected: Column) -> DataFrame:
    """Load checks of the loaded run days against the stored tables."""
    typed = staged.where(
        ~(F.col("bad_quantity") | F.col("bad_price") | F.col("bad_invoice_date") | F.col("bad_customer_id"))
    )
    return quality.load_checks(
        presence,
        typed,
        warehouse.read("dim_country"),
        warehouse.read("dim_fx_rate").where(selected),
        warehouse.read("fact_transaction").where(selected),
    )


def daily_load(spark, warehouse: Warehouse, lines, countries, replies, run_day, loaded_at=None, buckets: int = 64) -> DataFrame:
    """Load one run day end to end and return its stored fact rows."""
    load_days(spark, warehouse, lines, countries, replies, run_day, run_day, loaded_at, buckets)
    return facts_of_run_date(warehouse, run_day)


def backfill(spark, warehouse: Warehouse, lines, countries, replies, first_day=SPAN_START, last_day=SPAN_END, loaded_at=None, buckets: int = 64) -> DataFrame:
    """Load a whole range of run days in one job and return the range's stored fact rows."""
    load_days(spark, warehouse, lines, countries, replies, first_day, last_day, loaded_at, buckets)
    return stored_facts(warehouse, first_day, last_day)


def load_landed_files(
    spark: SparkSession, warehouse: Warehouse, landing_root: str, first_day=SPAN_START, last_day=SPAN_END, loaded_at=None, buckets: int = 64
) -> DataFrame:
    """Load run days from the files below ``landing_root`` alone and return their stored fact rows.

    Reads the gzipped CSV shards of each day, the country list and the per-day
    rate files. The shards are parsed once, into the staging data. A day
    without a file is skipped; a file without lines fails its row-count check.
    """
    lines = files.read_transaction_files(spark, landing_root, first_day, last_day)
    rated = spark.createDataFrame([(d,) for d in landing.landed_rate_days(spark, landing_root)], "run_date date")
    presence = files.input_presence(spark, landing_root, first_day, last_day).join(
        rated.withColumn("has_rate_reply", F.lit(True)), "run_date", "left"
    )
    load_days(
        spark,
        warehouse,
        lines,
        files.read_country_file(spark, landing_root),
        landing.read_landed_fx_rates(spark, landing_root),
        first_day,
        last_day,
        loaded_at,
        buckets,
        presence=presence.na.fill(False, ["has_rate_reply"]),
    )
    return stored_facts(warehouse, first_day, last_day)


FACT_OUTPUT = model.FACT_COLUMNS


def stored_facts(warehouse: Warehouse, first_day, last_day) -> DataFrame:
    """Stored fact rows of run days [first_day, last_day] (partition-pruned read)."""
    facts = warehouse.read("fact_transaction")
    return facts.where(F.col("run_date").between(F.lit(_day(first_day)), F.lit(_day(last_day)))).select(*FACT_OUTPUT)


def facts_of_run_date(warehouse: Warehouse, run_day) -> DataFrame:
    """The fact rows one load wrote: the run-day partition, never the load's wall-clock time."""
    return stored_facts(warehouse, run_day, run_day)


def _replace_rates(warehouse: Warehouse, replies: DataFrame, days: Column, loaded_at) -> None:
    """Replace the rates of the requested days that ``days`` selects by ``run_date``."""
    if "body" in replies.columns:
        asked = replies.withColumn("run_date", text_day(F.col("requested_for"))).where(days).drop("run_date")
        new_rates = rates.dim_fx_rate(asked)
    else:
        new_rates = rates.numbered_rates(replies)
    new_rates = new_rates.withColumn("run_date", F.to_date("file_date")).where(days)
    warehouse.replace_days("dim_fx_rate", stamp(new_rates, loaded_at), days, ["exchange"])


def load_rates(warehouse: Warehouse, replies: DataFrame, first_day=None, last_day=None, loaded_at=None, days=None) -> None:
    """Replace the dim_fx_rate partitions of the requested days [first_day, last_day], or of ``days``."""
    day = F.col("run_date")
    if days is not None:
        selected = day.isin([F.lit(_day(d)) for d in days])
    else:
        selected = day.between(F.lit(_day(first_day)), F.lit(_day(last_day)))
    _replace_rates(warehouse, replies, selected, loaded_at or _now())


def restage_countries(warehouse: Warehouse, countries: DataFrame | None) -> DataFrame:
    """Replace the staged text copy of the country list; an absent list leaves it empty."""
    from ..functions.text import blank_to_null
    from ..sources.landed import COUNTRY_COLUMNS, COUNTRY_SCHEMA

    spark = warehouse.spark
    path = warehouse.path("staging_country")
    rows = (
        spark.createDataFrame([], COUNTRY_SCHEMA)
        if countries is None
        else countries.select(*[blank_to_null(F.col(c)).alias(c) for c in COUNTRY_COLUMNS])
    )
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(COUNTRY_SCHEMA).parquet(path)


def load_from_sql(spark: SparkSession, warehouse: Warehouse, target: str, sql: str, truncate: bool = False) -> DataFrame:
    """Run caller-supplied SQL and insert its rows into ``target``; ``truncate`` empties it first."""
    return warehouse.insert(target, spark.sql(sql), truncate)


# Reference SQL (DuckDB dialect) over the landed tables.
def _star_cte() -> str:
    return model.STAR_CTE


DAILY_LOAD_SQL = f"WITH {_star_cte()}\nSELECT * FROM fact WHERE run_date = DATE '2010-12-08'"
BACKFILL_SQL = f"WITH {_star_cte()}\nSELECT * FROM fact"
RESTAGE_COUNTRIES_SQL = r"""
SELECT CASE WHEN regexp_full_match(entity, '[ \t\n\r\f\x0B]*') THEN NULL ELSE entity END AS entity,
       CASE WHEN regexp_full_match(currency, '[ \t\n\r\f\x0B]*') THEN NULL ELSE currency END AS currency,
       CASE WHEN regexp_full_match(alpha_code, '[ \t\n\r\f\x0B]*') THEN NULL ELSE alpha_code END AS alpha_code,
       CASE WHEN regexp_full_match(numeric_code, '[ \t\n\r\f\x0B]*') THEN NULL ELSE numeric_code END AS numeric_code,
       CASE WHEN regexp_full_match(minor_unit, '[ \t\n\r\f\x0B]*') THEN NULL ELSE minor_unit END AS minor_unit
FROM country_currency"""
FILE_TOTALS_SQL = """
SELECT file_name, count(*) AS n_lines, min(landed_at) AS landed_at
FROM invoice_lines
GROUP BY file_name"""


def changed_rate_days(warehouse: Warehouse, replies: DataFrame) -> DataFrame:
    """Stored requested days whose rate rows differ from those of the reply chosen now."""
    stored = warehouse.read("dim_fx_rate").select("exchange", "file_date", "rates", "date", "base")
    stored_days = stored.select("file_date").distinct()
    current = (
        rates.dim_fx_rate(replies)
        .select("exchange", "file_date", "rates", "date", "base")
        .join(stored_days, "file_date", "left_semi")
    )
    key = ["exchange", "file_date"]
    both = stored.alias("s").join(current.alias("c"), key, "full")
    differs = ~(
        F.col("s.rates").eqNullSafe(F.col("c.rates"))
        & F.col("s.date").eqNullSafe(F.col("c.date"))
        & F.col("s.base").eqNullSafe(F.col("c.base"))
    )
    return both.where(differs).select(F.to_date("file_date").alias("run_date")).distinct()


def restate_after_late_rates(
    spark: SparkSession,
    warehouse: Warehouse,
    lines: DataFrame,
    countries: DataFrame | None,
    replies: DataFrame,
    changes: DataFrame,
    loaded_at=None,
) -> list[dt.date]:
    """Replace the rates of requested days whose chosen reply changed, then reload the run days
    whose facts took another rate (``changes`` is the output of ``late_rate_changes``).

    Returns the reloaded run days. Both day lists are bounded by the calendar.
    """
    rate_days = [r[0] for r in changed_rate_days(warehouse, replies).collect()]
    if rate_days:
        load_rates(warehouse, replies, loaded_at=loaded_at, days=rate_days)
    run_days = sorted(r[0] for r in changes.select("run_date").distinct().collect())
    if run_days:
        load_days(spark, warehouse, lines, countries, replies, days=run_days, loaded_at=loaded_at)
    return run_days
