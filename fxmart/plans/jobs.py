"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

Every job reads the landed tables under ``root`` (``invoice_lines``,
``country_currency``, ``fx_replies``), builds what it needs lazily and returns
a DataFrame; nothing is collected. Parameters default to the values used by
the daily reports.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import SPAN_END, SPAN_START
from ..operators import baskets, model, modelling, quality, rates, restatement, sales, sketches, staging
from ..sources import landed
from . import closing, current_rates, daily_revenue, history, landing, loads, reports
from .intermediate import fresh_folder, materialize
from .star import build_star, load_star
from .warehouse import Warehouse

REPORT_START = "2010-01-01"
REPORT_END = "2010-02-01"
SCAN_FIRST_DAY = "2010-12-01"
SCAN_LAST_DAY = "2010-12-14"


def _typed(spark: SparkSession, root: str) -> DataFrame:
    return staging.typed_invoice_lines(landed.invoice_lines(spark, root))


def _flat(spark: SparkSession, root: str) -> DataFrame:
    return rates.flatten_fx_replies(landed.fx_replies(spark, root))


# --- staging -----------------------------------------------------------------


def typed_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    return staging.quarantine_bad_lines(landed.invoice_lines(spark, root))


def scan_daily_files(spark: SparkSession, root: str, first_day=SCAN_FIRST_DAY, last_day=SCAN_LAST_DAY) -> DataFrame:
    return landed.scan_daily_files(landed.invoice_lines(spark, root), first_day, last_day)


def lines_in_date_range(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return staging.lines_in_date_range(_typed(spark, root), start, end)


def distinct_typed_lines(spark: SparkSession, root: str) -> DataFrame:
    return staging.distinct_typed_lines(_typed(spark, root))


def duplicate_lines_report(spark: SparkSession, root: str) -> DataFrame:
    return staging.duplicate_lines_report(landed.invoice_lines(spark, root))


def late_lines_report(spark: SparkSession, root: str) -> DataFrame:
    return staging.late_lines_report(_typed(spark, root))


def oversize_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return staging.oversize_descriptions(landed.invoice_lines(spark, root), landed.country_currency(spark, root))


# --- rates -------------------------------------------------------------------


def flatten_fx_replies(spark: SparkSession, root: str) -> DataFrame:
    return _flat(spark, root)


def dim_fx_rate(spark: SparkSession, root: str) -> DataFrame:
    return rates.dim_fx_rate(landed.fx_replies(spark, root))


def fx_rates_as_of(spark: SparkSession, root: str) -> DataFrame:
    return rates.fx_rates_as_of(_flat(spark, root))


def rate_validity_ranges(spark: SparkSession, root: str) -> DataFrame:
    return rates.rate_validity_ranges(rates.fx_rates_as_of(_flat(spark, root)))


def fx_quote_gaps(spark: SparkSession, root: str) -> DataFrame:
    return rates.fx_quote_gaps(rates.dim_fx_rate(landed.fx_replies(spark, root)))


def fx_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    return rates.fx_daily_changes(_flat(spark, root))


def fx_volatility_monthly(spark: SparkSession, root: str) -> DataFrame:
    return rates.fx_volatility_monthly(rates.fx_daily_changes(_flat(spark, root)))


def fx_rate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return rates.fx_rate_anomalies(rates.fx_daily_changes(_flat(spark, root)))


def fx_rate_prediction_errors(spark: SparkSession, root: str) -> DataFrame:
    return rates.fx_rate_prediction_errors(rates.fx_daily_changes(_flat(spark, root)))


def fx_reply_audit(spark: SparkSession, root: str) -> DataFrame:
    return rates.fx_reply_audit(landed.fx_replies(spark, root))


# --- star schema ---------------------------------------------------------------


def dim_country(spark: SparkSession, root: str) -> DataFrame:
    return model.dim_country(landed.country_currency(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return model.dim_date(_typed(spark, root))


def fact_transaction(spark: SparkSession, root: str) -> DataFrame:
    return load_star(spark, root).fact


def country_lookup(spark: SparkSession, root: str) -> DataFrame:
    countries = model.dim_country(landed.country_currency(spark, root))
    return model.country_lookup(_typed(spark, root), countries).select(*model.LOOKUP_COLUMNS)


def fx_rate_lookup(spark: SparkSession, root: str) -> DataFrame:
    countries = model.dim_country(landed.country_currency(spark, root))
    dim_rates = rates.dim_fx_rate(landed.fx_replies(spark, root))
    looked = model.country_lookup(_typed(spark, root), countries)
    return model.fx_rate_lookup(looked, dim_rates).select(*model.LOOKUP_COLUMNS, "fx_rate_id", "rate")


# --- reports -------------------------------------------------------------------


def _star_for_range(spark: SparkSession, root: str, start, end):
    """Star restricted to the run days that hold lines of [start, end).

    Fact ids are numbered per run day, so keeping whole run days reproduces the
    ids of the full fact table while skipping every other day's numbering.
    """
    lines = landed.invoice_lines(spark, root)
    typed = staging.typed_invoice_lines(lines)
    if start is not None or end is not None:
        days = staging.lines_in_date_range(typed, start or "0001-01-01", end or "9999-12-31")
        # At most one row per day of the calendar: sent to every task, so the lines stay where they are.
        run_days = F.broadcast(days.select("run_date").distinct())
        lines = landed.with_run_date(lines).join(run_days, "run_date", "left_semi").drop("run_date")
    return build_star(lines, landed.country_currency(spark, root), landed.fx_replies(spark, root))


def multi_currency_report(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The report over the landed tables.

    The calendar is built from the same typed lines as the facts, so every
    non-NULL date_id has its calendar row and the calendar join reduces to a
    NULL check (no second aggregation of the lines).
    """
    star = _star_for_range(spark, root, start, end)
    return reports.multi_currency_report(star.fact, None, star.dim_fx_rate, start, end)


def _priced_all(spark: SparkSession, root: str):
    """Every priced fact of the whole span; aggregates need no surrogate ids."""
    star = load_star(spark, root)
    return star, reports.priced_facts(star.fact_rows, None, star.dim_fx_rate)


def revenue_over_time(spark: SparkSession, root: str) -> DataFrame:
    _, priced = _priced_all(spark, root)
    return reports.revenue_over_time(reports.report_columns(priced))


def month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.month_over_month_growth(materialize(revenue_over_time(spark, root), "monthly-revenue"))


def invoice_currency_totals(spark: SparkSession, root: str) -> DataFrame:
    _, priced = _priced_all(spark, root)
    return reports.invoice_currency_totals(reports.report_columns(priced, ("invoice_id",)))


def currency_exposure(spark: SparkSession, root: str) -> DataFrame:
    _, priced = _priced_all(spark, root)
    return reports.currency_exposure(reports.report_columns(priced))


def weekend_rate_usage(spark: SparkSession, root: str) -> DataFrame:
    _, priced = _priced_all(spark, root)
    return reports.weekend_rate_usage(reports.report_columns(priced, ("fx_date",)))


def running_revenue_ytd(spark: SparkSession, root: str) -> DataFrame:
    _, priced = _priced_all(spark, root)
    return reports.running_revenue_ytd(reports.report_columns(priced))


def cross_currency_report(spark: SparkSession, root: str, target="CCU", start=REPORT_START, end=REPORT_END) -> DataFrame:
    star = _star_for_range(spark, root, start, end)
    report = reports.multi_currency_report(star.fact, None, star.dim_fx_rate, start, end)
    return reports.cross_currency_report(report, star.dim_fx_rate, target)


def constant_currency_revenue(spark: SparkSession, root: str, reference_day="2010-01-04") -> DataFrame:
    star, priced = _priced_all(spark, root)
    return reports.constant_currency_revenue(reports.report_columns(priced), star.dim_fx_rate, reference_day)


def revenue_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    star = load_star(spark, root)
    return reports.revenue_by_country_month(star.fact_rows, star.dim_country, star.dim_fx_rate)


def _dimensions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return dim_country(spark, root), dim_fx_rate(spark, root)


def fx_rate_coverage(spark: SparkSession, root: str) -> DataFrame:
    return closing.fx_rate_coverage(landed.fx_replies(spark, root), *_dimensions(spark, root))


def month_close_restatements(spark: SparkSession, root: str, close_day: int = closing.CLOSE_DAY) -> DataFrame:
    countries, replies = dim_country(spark, root), landed.fx_replies(spark, root)
    return closing.month_close_restatements(_typed(spark, root), countries, replies, close_day)


def reconcile_files_with_report(spark: SparkSession, root: str) -> DataFrame:
    return closing.reconcile_files_with_report(landed.invoice_lines(spark, root), *_dimensions(spark, root))


def refund_currency_effects(spark: SparkSession, root: str) -> DataFrame:
    return closing.refund_currency_effects(_typed(spark, root), *_dimensions(spark, root))


# --- sales analytics -------------------------------------------------------------


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_summary(_typed(spark, root))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return sales.rfm_segments(_typed(spark, root))


def customer_country_changes(spark: SparkSession, root: str) -> DataFrame:
    return sales.customer_country_changes(_typed(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return sales.cohort_retention(_typed(spark, root))


def top_products_by_month(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products_by_month(_typed(spark, root))


def stock_code_catalog(spark: SparkSession, root: str) -> DataFrame:
    return sales.stock_code_catalog(_typed(spark, root))


def stock_price_history(spark: SparkSession, root: str) -> DataFrame:
    return sales.stock_price_history(_typed(spark, root))


def basket_size_stats(spark: SparkSession, root: str) -> DataFrame:
    return sales.basket_size_stats(_typed(spark, root))


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return sales.daily_kpis(_typed(spark, root))


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales.invoice_totals(_typed(spark, root))


def returns_by_month(spark: SparkSession, root: str) -> DataFrame:
    return sales.returns_by_month(_typed(spark, root))


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    return sales.hourly_sales_profile(_typed(spark, root))


def price_outlier_lines(spark: SparkSession, root: str) -> DataFrame:
    return sales.price_outlier_lines(_typed(spark, root))


# --- quality ---------------------------------------------------------------------


def unmatched_countries(spark: SparkSession, root: str) -> DataFrame:
    countries = model.dim_country(landed.country_currency(spark, root))
    return quality.unmatched_countries(model.country_lookup(_typed(spark, root), countries))


def missing_rates_report(spark: SparkSession, root: str) -> DataFrame:
    countries = model.dim_country(landed.country_currency(spark, root))
    dim_rates = rates.dim_fx_rate(landed.fx_replies(spark, root))
    rated = model.fx_rate_lookup(model.country_lookup(_typed(spark, root), countries), dim_rates)
    return quality.missing_rates_report(rated, dim_rates)


def multi_currency_entities(spark: SparkSession, root: str) -> DataFrame:
    countries = model.dim_country(landed.country_currency(spark, root))
    return quality.multi_currency_entities(countries, _typed(spark, root))


def input_presence_by_day(spark: SparkSession, root: str) -> DataFrame:
    return quality.input_presence_by_day(landed.invoice_lines(spark, root), landed.fx_replies(spark, root))


def load_checks(spark: SparkSession, root: str) -> DataFrame:
    star = load_star(spark, root)
    presence = quality.input_presence_by_day(star.lines, star.replies)
    return quality.load_checks(presence, star.typed, star.dim_country, star.dim_fx_rate, star.fact_rows)


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    star = load_star(spark, root)
    # The checks read only the fact's references, never its surrogate ids.
    return quality.check_keys(star.dim_country, star.dim_date, star.dim_fx_rate, star.fact_rows)


# --- loads into a warehouse -------------------------------------------------------

DAILY_RUN_DAY = "2010-12-08"


def _landed(spark: SparkSession, root: str):
    return landed.invoice_lines(spark, root), landed.country_currency(spark, root), landed.fx_replies(spark, root)


def _fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, fresh_folder(spark, purpose))


def daily_load(spark: SparkSession, root: str, run_day=DAILY_RUN_DAY) -> DataFrame:
    return loads.daily_load(spark, _fresh_warehouse(spark, "daily-load"), *_landed(spark, root), run_day)


def facts_of_run_date(spark: SparkSession, root: str, run_day=DAILY_RUN_DAY) -> DataFrame:
    warehouse = _fresh_warehouse(spark, "facts-of-day")
    loads.daily_load(spark, warehouse, *_landed(spark, root), run_day)
    return loads.facts_of_run_date(warehouse, run_day)


def backfill(spark: SparkSession, root: str, first_day=SPAN_START, last_day=SPAN_END) -> DataFrame:
    lines, countries, replies = _landed(spark, root)
    warehouse = _fresh_warehouse(spark, "backfill")
    return loads.backfill(spark, warehouse, lines, countries, replies, first_day, last_day)


def warehouse_multi_currency_report(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Store the star schema of the whole span, then serve the report from the stored tables alone."""
    warehouse = _fresh_warehouse(spark, "stored-report")
    loads.backfill(spark, warehouse, *_landed(spark, root))
    return reports.stored_report(warehouse, start, end)


def daily_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole span, keeping the revenue table in step, and return that table."""
    warehouse = _fresh_warehouse(spark, "daily-revenue")
    daily_revenue.load_days(spark, warehouse, *_landed(spark, root), SPAN_START, SPAN_END)
    return daily_revenue.stored_revenue(warehouse)


def load_history(spark: SparkSession, root: str) -> DataFrame:
    return history.load_history(landed.read_table(spark, root, "load_runs"), *_landed(spark, root))


def restage_countries(spark: SparkSession, root: str) -> DataFrame:
    warehouse = _fresh_warehouse(spark, "restage")
    return loads.restage_countries(warehouse, landed.country_currency(spark, root))


def load_from_sql(spark: SparkSession, root: str, sql: str = loads.FILE_TOTALS_SQL, target: str = "file_totals") -> DataFrame:
    for name, frame in zip(("invoice_lines", "country_currency", "fx_replies"), _landed(spark, root)):
        frame.createOrReplaceTempView(name)
    warehouse = _fresh_warehouse(spark, "sql-load")
    return loads.load_from_sql(spark, warehouse, target, sql, truncate=True)


def fx_rate_landing(spark: SparkSession, root: str) -> DataFrame:
    folder = fresh_folder(spark, "fx-landing")
    landing.land_fx_rates(spark, landed.fx_replies(spark, root), folder)
    return landing.read_landed_fx_rates(spark, folder)


def reload_days_after_late_rates(spark: SparkSession, root: str) -> DataFrame:
    countries = model.dim_country(landed.country_currency(spark, root))
    replies = landed.fx_replies(spark, root)
    dim_rates = rates.dim_fx_rate(replies)
    rated = model.fx_rate_lookup(model.country_lookup(_typed(spark, root), countries), dim_rates)
    changes = materialize(restatement.late_rate_changes(rated, replies), "late-rates")
    warehouse = _fresh_warehouse(spark, "restatement")
    loads.restate_after_late_rates(spark, warehouse, *_landed(spark, root), changes)
    return changes


def upsert_latest_rates(spark: SparkSession, root: str) -> DataFrame:
    folder = fresh_folder(spark, "latest-rates")
    return current_rates.replay(spark, folder, _flat(spark, root))


# --- sketches, baskets and models ----------------------------------------------------


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_customers(_typed(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_price_quantiles(_typed(spark, root))


def heavy_hitter_stock_codes(spark: SparkSession, root: str) -> DataFrame:
    return sketches.heavy_hitter_stock_codes(_typed(spark, root))


def stratified_line_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return sketches.stratified_line_sample(_typed(spark, root), fraction, seed)


def frequent_item_pairs(spark: SparkSession, root: str, min_support: float = baskets.DEFAULT_MIN_SUPPORT) -> DataFrame:
    sets = materialize(baskets.frequent_itemsets(_typed(spark, root), min_support), "item-sets")
    return baskets.frequent_item_pairs(sets)


def frequent_itemsets(spark: SparkSession, root: str, min_support: float = baskets.DEFAULT_MIN_SUPPORT) -> DataFrame:
    return baskets.frequent_itemsets(_typed(spark, root), min_support)


def customer_segments_kmeans(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    return modelling.customer_segments_kmeans(_typed(spark, root), k)


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    last_day = _typed(spark, root).agg(F.max(F.to_date("invoice_date"))).first()[0]
    return modelling.revenue_forecast(materialize(revenue_over_time(spark, root), "monthly-revenue"), last_day)
