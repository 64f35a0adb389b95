"""Stored revenue per invoice day, product and currency, kept in step with the loads.

Report users read this small table instead of the facts. A load renews only the
invoice days that its old or new lines, or its rates, touch. Those days are
noted in the warehouse before the load starts, so a load that is stopped and
run again still renews the days that its replaced lines once fell on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import money_sum
from ..operators.model import STAR_CTE
from . import loads, reports
from .warehouse import Warehouse, stamp

TABLE = "daily_product_revenue"
COLUMNS = ["invoice_date", "stock_code", "local_currency", "n_lines", "units", "total_base_price", "total_local_price"]
TO_RENEW = "revenue_days_to_renew"


def product_revenue(report: DataFrame) -> DataFrame:
    """Report rows summed per invoice day, stock code and currency; a NULL code is a product of its own."""
    return report.groupBy("invoice_date", "stock_code", "local_currency").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("unit_quantity").alias("units"),
        money_sum("total_base_price").alias("total_base_price"),
        money_sum("total_local_price").alias("total_local_price"),
    )


def _one_of(column: Column, days: Iterable[dt.date]) -> Column:
    return column.isin([F.lit(d) for d in days])


def renew(warehouse: Warehouse, days: Iterable[dt.date], loaded_at: dt.datetime | None = None) -> None:
    """Rebuild these invoice days from the stored facts; days without report rows are emptied."""
    days = sorted(set(days))
    if not days:
        return
    covering = warehouse.read("run_day_coverage").where(_one_of(F.col("invoice_day"), days)).select("run_date").distinct()
    facts = warehouse.read("fact_transaction").join(covering, "run_date", "left_semi")
    touched = facts.where(_one_of(F.to_date("invoice_date"), days))
    report = reports.multi_currency_report(
        touched, warehouse.read("dim_date"), warehouse.read("dim_fx_rate"), days[0], days[-1] + dt.timedelta(days=1)
    )
    rows = stamp(product_revenue(report), loaded_at or dt.datetime.now().replace(microsecond=0))
    warehouse.replace_days(TABLE, rows, _one_of(F.col("invoice_date"), days), ["stock_code", "local_currency"])


def _invoice_days(warehouse: Warehouse, run_days: Iterable[dt.date]) -> set[dt.date]:
    covered = warehouse.read("run_day_coverage").where(_one_of(F.col("run_date"), run_days) & F.col("invoice_day").isNotNull())
    return {r[0] for r in covered.select("invoice_day").distinct().collect()}


def load_days(
    spark: SparkSession,
    warehouse: Warehouse,
    lines: DataFrame,
    countries: DataFrame | None,
    replies: DataFrame,
    first_day,
    last_day,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Load the run days [first_day, last_day] and renew the revenue they touch; returns the load checks."""
    first, last = dt.date.fromisoformat(str(first_day)), dt.date.fromisoformat(str(last_day))
    run_days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    before = _invoice_days(warehouse, run_days).union(run_days)
    noted = warehouse.insert(TO_RENEW, spark.createDataFrame([(d,) for d in sorted(before)], "invoice_date date"))
    checks = loads.load_days(spark, warehouse, lines, countries, replies, first, last, loaded_at)
    touched = {r[0] for r in noted.distinct().collect()} | _invoice_days(warehouse, run_days)
    renew(warehouse, touched, loaded_at)
    warehouse.insert(TO_RENEW, spark.createDataFrame([], "invoice_date date"), truncate=True)
    return checks


def stored_revenue(warehouse: Warehouse) -> DataFrame:
    """The stored table, as report users read it."""
    return warehouse.read(TABLE).select(*COLUMNS)


# Reference SQL (DuckDB dialect) over the landed tables.
DAILY_PRODUCT_REVENUE_SQL = f"""WITH {STAR_CTE}
SELECT invoice_date, stock_code, local_currency, count(*) AS n_lines, CAST(sum(unit_quantity) AS BIGINT) AS units,
       CAST(sum(total_base_price) AS DECIMAL(38,2)) AS total_base_price,
       CAST(sum(total_local_price) AS DECIMAL(38,2)) AS total_local_price
FROM report_all GROUP BY ALL"""
