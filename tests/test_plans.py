"""Physical plans: no Python in the hot path, broadcast lookups, pruned columns."""

from __future__ import annotations

import pytest

from fxmart.plans import jobs
from fxmart.sources import landed


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["typed_invoice_lines", "fact_transaction", "multi_currency_report", "revenue_over_time", "customer_summary", "dim_fx_rate"],
)
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lookups_are_broadcast_without_shuffling_lines(spark, sf001):
    plan = plan_of(jobs.fx_rate_lookup(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.daily_kpis(spark, sf001))
    schemas = [part.split(">", 1)[0] for part in plan.split("ReadSchema: struct<")[1:]]
    lines = [s for s in schemas if s.startswith("invoice_id")]
    assert lines and all("description" not in s and "country" not in s for s in lines)


def test_invoice_times_are_parsed_once(spark, sf001):
    assert plan_of(jobs.revenue_over_time(spark, sf001)).count("[ T][0-9]{2}") == 1


@pytest.mark.parametrize("name", ["check_keys", "month_over_month_growth", "revenue_forecast", "customer_segments_kmeans"])
def test_lines_are_not_read_again_for_each_use(spark, sf001, name):
    assert "invoice_lines.parquet" not in plan_of(getattr(jobs, name)(spark, sf001))


def test_one_task_reads_few_files_of_lines(spark, sf001, scratch):
    landed.invoice_lines(spark, sf001).repartition(60).write.parquet(f"{scratch}/invoice_lines.parquet")
    assert landed.invoice_lines(spark, scratch).rdd.getNumPartitions() >= 15


def test_lines_are_not_shuffled_to_find_the_reports_days(spark, sf001):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        plan = plan_of(jobs._star_for_range(spark, sf001, "2010-01-01", "2010-02-01").lines)
    finally:
        spark.conf.set(setting, usual)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
