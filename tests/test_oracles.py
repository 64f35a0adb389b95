"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from fxmart.operators import baskets, model, quality, rates, restatement, sales, staging
from fxmart.plans import closing, daily_revenue, history, jobs, loads, reports

from .oracle import assert_matches, duck

CASES = {
    "typed_invoice_lines": (jobs.typed_invoice_lines, staging.TYPED_INVOICE_LINES_SQL),
    "quarantine_bad_lines": (jobs.quarantine_bad_lines, staging.QUARANTINE_BAD_LINES_SQL),
    "scan_daily_files": (jobs.scan_daily_files, staging.SCAN_DAILY_FILES_SQL),
    "lines_in_date_range": (jobs.lines_in_date_range, staging.LINES_IN_DATE_RANGE_SQL),
    "distinct_typed_lines": (jobs.distinct_typed_lines, staging.DISTINCT_TYPED_LINES_SQL),
    "duplicate_lines_report": (jobs.duplicate_lines_report, staging.DUPLICATE_LINES_REPORT_SQL),
    "late_lines_report": (jobs.late_lines_report, staging.LATE_LINES_REPORT_SQL),
    "oversize_descriptions": (jobs.oversize_descriptions, staging.OVERSIZE_DESCRIPTIONS_SQL),
    "flatten_fx_replies": (jobs.flatten_fx_replies, rates.FLATTEN_FX_REPLIES_SQL),
    "dim_fx_rate": (jobs.dim_fx_rate, rates.DIM_FX_RATE_SQL),
    "fx_rates_as_of": (jobs.fx_rates_as_of, rates.FX_RATES_AS_OF_SQL),
    "rate_validity_ranges": (jobs.rate_validity_ranges, rates.RATE_VALIDITY_RANGES_SQL),
    "fx_quote_gaps": (jobs.fx_quote_gaps, rates.FX_QUOTE_GAPS_SQL),
    "fx_daily_changes": (jobs.fx_daily_changes, rates.FX_DAILY_CHANGES_SQL),
    "fx_volatility_monthly": (jobs.fx_volatility_monthly, rates.FX_VOLATILITY_MONTHLY_SQL),
    "fx_rate_anomalies": (jobs.fx_rate_anomalies, rates.FX_RATE_ANOMALIES_SQL),
    "fx_rate_prediction_errors": (jobs.fx_rate_prediction_errors, rates.FX_RATE_PREDICTION_ERRORS_SQL),
    "fx_reply_audit": (jobs.fx_reply_audit, rates.FX_REPLY_AUDIT_SQL),
    "fx_rate_landing": (jobs.fx_rate_landing, rates.FX_RATE_LANDING_SQL),
    "upsert_latest_rates": (jobs.upsert_latest_rates, rates.UPSERT_LATEST_RATES_SQL),
    "dim_country": (jobs.dim_country, model.DIM_COUNTRY_SQL),
    "dim_date": (jobs.dim_date, model.DIM_DATE_SQL),
    "fact_transaction": (jobs.fact_transaction, model.FACT_TRANSACTION_SQL),
    "country_lookup": (jobs.country_lookup, model.COUNTRY_LOOKUP_SQL),
    "fx_rate_lookup": (jobs.fx_rate_lookup, model.FX_RATE_LOOKUP_SQL),
    "multi_currency_report": (jobs.multi_currency_report, reports.MULTI_CURRENCY_REPORT_SQL),
    "revenue_over_time": (jobs.revenue_over_time, reports.REVENUE_OVER_TIME_SQL),
    "month_over_month_growth": (jobs.month_over_month_growth, reports.MONTH_OVER_MONTH_GROWTH_SQL),
    "invoice_currency_totals": (jobs.invoice_currency_totals, reports.INVOICE_CURRENCY_TOTALS_SQL),
    "currency_exposure": (jobs.currency_exposure, reports.CURRENCY_EXPOSURE_SQL),
    "weekend_rate_usage": (jobs.weekend_rate_usage, reports.WEEKEND_RATE_USAGE_SQL),
    "running_revenue_ytd": (jobs.running_revenue_ytd, reports.RUNNING_REVENUE_YTD_SQL),
    "cross_currency_report": (jobs.cross_currency_report, reports.CROSS_CURRENCY_REPORT_SQL),
    "constant_currency_revenue": (jobs.constant_currency_revenue, reports.CONSTANT_CURRENCY_REVENUE_SQL),
    "revenue_by_country_month": (jobs.revenue_by_country_month, reports.REVENUE_BY_COUNTRY_MONTH_SQL),
    "customer_summary": (jobs.customer_summary, sales.CUSTOMER_SUMMARY_SQL),
    "rfm_segments": (jobs.rfm_segments, sales.RFM_SEGMENTS_SQL),
    "customer_country_changes": (jobs.customer_country_changes, sales.CUSTOMER_COUNTRY_CHANGES_SQL),
    "cohort_retention": (jobs.cohort_retention, sales.COHORT_RETENTION_SQL),
    "top_products_by_month": (jobs.top_products_by_month, sales.TOP_PRODUCTS_BY_MONTH_SQL),
    "stock_code_catalog": (jobs.stock_code_catalog, sales.STOCK_CODE_CATALOG_SQL),
    "stock_price_history": (jobs.stock_price_history, sales.STOCK_PRICE_HISTORY_SQL),
    "basket_size_stats": (jobs.basket_size_stats, sales.BASKET_SIZE_STATS_SQL),
    "daily_kpis": (jobs.daily_kpis, sales.DAILY_KPIS_SQL),
    "invoice_totals": (jobs.invoice_totals, sales.INVOICE_TOTALS_SQL),
    "returns_by_month": (jobs.returns_by_month, sales.RETURNS_BY_MONTH_SQL),
    "hourly_sales_profile": (jobs.hourly_sales_profile, sales.HOURLY_SALES_PROFILE_SQL),
    "price_outlier_lines": (jobs.price_outlier_lines, sales.PRICE_OUTLIER_LINES_SQL),
    "unmatched_countries": (jobs.unmatched_countries, quality.UNMATCHED_COUNTRIES_SQL),
    "missing_rates_report": (jobs.missing_rates_report, quality.MISSING_RATES_REPORT_SQL),
    "multi_currency_entities": (jobs.multi_currency_entities, quality.MULTI_CURRENCY_ENTITIES_SQL),
    "input_presence_by_day": (jobs.input_presence_by_day, quality.INPUT_PRESENCE_BY_DAY_SQL),
    "load_checks": (jobs.load_checks, quality.LOAD_CHECKS_SQL),
    "check_keys": (jobs.check_keys, quality.CHECK_KEYS_SQL),
    "daily_load": (jobs.daily_load, loads.DAILY_LOAD_SQL),
    "facts_of_run_date": (jobs.facts_of_run_date, loads.DAILY_LOAD_SQL),
    "daily_product_revenue": (jobs.daily_product_revenue, daily_revenue.DAILY_PRODUCT_REVENUE_SQL),
    "load_history": (jobs.load_history, history.LOAD_HISTORY_SQL),
    "restage_countries": (jobs.restage_countries, loads.RESTAGE_COUNTRIES_SQL),
    "load_from_sql": (jobs.load_from_sql, loads.FILE_TOTALS_SQL),
    "reload_days_after_late_rates": (jobs.reload_days_after_late_rates, restatement.LATE_RATE_CHANGES_SQL),
    "frequent_item_pairs": (jobs.frequent_item_pairs, baskets.FREQUENT_ITEM_PAIRS_SQL),
    "fx_rate_coverage": (jobs.fx_rate_coverage, closing.FX_RATE_COVERAGE_SQL),
    "month_close_restatements": (jobs.month_close_restatements, closing.MONTH_CLOSE_RESTATEMENTS_SQL),
    "reconcile_files_with_report": (jobs.reconcile_files_with_report, closing.RECONCILE_FILES_WITH_REPORT_SQL),
    "refund_currency_effects": (jobs.refund_currency_effects, closing.REFUND_CURRENCY_EFFECTS_SQL),
    "warehouse_multi_currency_report": (jobs.warehouse_multi_currency_report, reports.MULTI_CURRENCY_REPORT_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    assert_matches(job(spark, sf001), con, sql)


def test_odd_tables(spark, data_dir):
    """The copy with nulls, repeats and repeated keys: the star and its report."""
    import os

    odd = os.path.join(data_dir, "..", "odd") if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    c = duck(odd)
    for name in ("typed_invoice_lines", "quarantine_bad_lines", "dim_country", "dim_fx_rate", "fact_transaction", "load_history"):
        job, sql = CASES[name]
        assert_matches(job(spark, odd), c, sql)
