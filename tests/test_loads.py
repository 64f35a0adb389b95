"""Loads into a warehouse: repeatable, day-by-day equal to a backfill, checks per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fxmart.plans import loads
from fxmart.plans.star import build_star, load_star
from fxmart.plans.warehouse import Warehouse
from fxmart.sources import landed

from .oracle import normalise

FIRST, LAST = dt.date(2010, 12, 1), dt.date(2010, 12, 7)


def _inputs(spark, root):
    return landed.invoice_lines(spark, root), landed.country_currency(spark, root), landed.fx_replies(spark, root)


def _tables(warehouse):
    out = {}
    for name in ("dim_country", "dim_date", "dim_fx_rate", "fact_transaction", "quarantine", "load_checks"):
        frame = warehouse.read(name).drop("extracted_at")
        out[name] = normalise(tuple(r) for r in frame.collect())
    return out


def test_backfill_equals_day_by_day_and_reruns_change_nothing(spark, sf001, scratch):
    lines, countries, replies = _inputs(spark, sf001)
    one_job = Warehouse(spark, f"{scratch}/backfill")
    loads.load_days(spark, one_job, lines, countries, replies, FIRST, LAST)
    daily = Warehouse(spark, f"{scratch}/daily")
    day = FIRST
    while day <= LAST:
        loads.load_days(spark, daily, lines, countries, replies, day, day)
        day += dt.timedelta(days=1)
    assert _tables(one_job) == _tables(daily)
    before = _tables(daily)
    loads.load_days(spark, daily, lines, countries, replies, FIRST + dt.timedelta(days=2), FIRST + dt.timedelta(days=2))
    assert _tables(daily) == before


def test_loaded_facts_equal_the_fact_table(spark, sf001, scratch):
    lines, countries, replies = _inputs(spark, sf001)
    warehouse = Warehouse(spark, f"{scratch}/wh")
    # The first day's late lines need rates of days before it, which the load stores itself.
    facts = loads.backfill(spark, warehouse, lines, countries, replies, FIRST, LAST)
    expected = load_star(spark, sf001).fact.where(F.col("run_date").between(F.lit(FIRST), F.lit(LAST)))
    assert normalise(tuple(r) for r in facts.collect()) == normalise(tuple(r) for r in expected.collect())


def test_one_day_is_priced_in_an_empty_warehouse(spark, sf001, scratch):
    """One made-up line is dated after its own file."""
    lines, countries, replies = _inputs(spark, sf001)
    day = dt.date(2010, 12, 6)
    early = landed.scan_daily_files(lines, day, day).drop("run_date").where("invoice_date like '2010-12-06%'").limit(1)
    lines = lines.union(early.withColumn("invoice_date", F.lit("2010-12-08 10:00:00")))
    facts = loads.daily_load(spark, Warehouse(spark, f"{scratch}/wh"), lines, countries, replies, day)
    star = build_star(lines, countries, replies)
    expected = star.fact.where(F.col("run_date") == F.lit(day))
    assert normalise(tuple(r) for r in facts.collect()) == normalise(tuple(r) for r in expected.collect())
    assert facts.where("fx_rate_id is not null and invoice_date > '2010-12-07'").count() > 0


def test_checks_skip_days_without_files(spark, sf001, scratch):
    lines, countries, replies = _inputs(spark, sf001)
    warehouse = Warehouse(spark, f"{scratch}/checks")
    checks = loads.load_days(spark, warehouse, lines, countries, replies, FIRST, LAST).collect()
    assert len(checks) == 4 * 7
    statuses = {r.status for r in checks}
    assert statuses <= {"passed", "skipped"}
    present = {r.run_date for r in landed.with_run_date(lines).select("run_date").distinct().collect()}
    for r in checks:
        if r.table_name == "fact_transaction":
            assert (r.status == "skipped") == (r.run_date not in present)


def test_load_of_a_day_set_equals_a_range(spark, sf001, scratch):
    lines, countries, replies = _inputs(spark, sf001)
    ranged = Warehouse(spark, f"{scratch}/ranged")
    loads.load_days(spark, ranged, lines, countries, replies, FIRST, LAST)
    listed = Warehouse(spark, f"{scratch}/listed")
    # Earlier days first: late lines take the rates of days loaded before them.
    days = [FIRST + dt.timedelta(days=i) for i in (2, 0, 1, 6, 4, 3, 5)]
    loads.load_days(spark, listed, lines, countries, replies, days=days[:3])
    loads.load_days(spark, listed, lines, countries, replies, days=days[3:])
    assert _tables(ranged)["fact_transaction"] == _tables(listed)["fact_transaction"]
    assert _tables(ranged)["dim_date"] == _tables(listed)["dim_date"]


def test_restage_empties_when_the_list_is_missing(spark, sf001, scratch):
    warehouse = Warehouse(spark, f"{scratch}/restage")
    assert loads.restage_countries(warehouse, landed.country_currency(spark, sf001)).count() > 0
    assert loads.restage_countries(warehouse, None).count() == 0


def test_load_from_sql_appends_or_replaces(spark, sf001, scratch):
    landed.invoice_lines(spark, sf001).createOrReplaceTempView("invoice_lines")
    warehouse = Warehouse(spark, f"{scratch}/sql")
    sql = "SELECT file_name, count(*) AS n FROM invoice_lines GROUP BY file_name"
    first = loads.load_from_sql(spark, warehouse, "t", sql, truncate=True).count()
    assert loads.load_from_sql(spark, warehouse, "t", sql).count() == 2 * first
    assert loads.load_from_sql(spark, warehouse, "t", sql, truncate=True).count() == first


def test_restating_days_after_late_rates_matches_a_fresh_load(spark, sf001, scratch):
    from fxmart.operators import model, rates, restatement, staging

    lines, countries, replies = _inputs(spark, sf001)
    last = FIRST + dt.timedelta(days=3)
    # Load each day as it was loaded when its file landed: only replies fetched by then.
    warehouse = Warehouse(spark, f"{scratch}/as-landed")
    landings = {
        r.run_date: r.landed_at
        for r in landed.scan_daily_files(lines, FIRST, last).groupBy("run_date").agg(F.max("landed_at").alias("landed_at")).collect()
    }
    for day in sorted(landings):
        known = replies.where(F.col("fetched_at") <= F.lit(landings[day]))
        loads.load_rates(warehouse, known, FIRST - dt.timedelta(days=7), day)
        loads.load_days(spark, warehouse, lines, countries, known, day, day, check=False)
    typed = staging.typed_invoice_lines(landed.scan_daily_files(lines, FIRST, last).drop("run_date"))
    rated = model.fx_rate_lookup(model.country_lookup(typed, model.dim_country(countries)), rates.dim_fx_rate(replies))
    changes = restatement.late_rate_changes(rated, replies)
    loads.restate_after_late_rates(spark, warehouse, lines, countries, replies, changes)
    fresh = Warehouse(spark, f"{scratch}/fresh")
    loads.load_rates(fresh, replies, FIRST - dt.timedelta(days=7), last)
    loads.load_days(spark, fresh, lines, countries, replies, FIRST, last)
    assert _tables(warehouse)["fact_transaction"] == _tables(fresh)["fact_transaction"]


def test_stored_report_prunes_run_days_and_matches(spark, sf001, scratch):
    from fxmart.plans import jobs, reports

    lines, countries, replies = _inputs(spark, sf001)
    warehouse = Warehouse(spark, f"{scratch}/report")
    loads.load_days(spark, warehouse, lines, countries, replies, "2009-12-01", "2010-02-10")
    stored = reports.stored_report(warehouse, "2010-01-01", "2010-02-01")
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower() or "PartitionFilters: [isnotnull(run_date" in plan
    expected = jobs.multi_currency_report(spark, sf001, "2010-01-01", "2010-02-01")
    assert normalise(tuple(r) for r in stored.collect()) == normalise(tuple(r) for r in expected.collect())


def _named_facts(warehouse, days):
    """Stored facts with the names that their ids stand for."""
    facts = warehouse.read("fact_transaction").where(days).alias("f")
    countries = warehouse.read("dim_country").select(F.col("id").alias("country_id"), "entity", "alpha_code")
    rates = warehouse.read("dim_fx_rate").select(F.col("id").alias("fx_rate_id"), "exchange", "rates")
    named = facts.join(countries, "country_id", "left").join(rates, "fx_rate_id", "left")
    return normalise(tuple(r) for r in named.select("run_date", "invoice_id", "stock_code", "entity", "alpha_code", "exchange", "rates").collect())


def test_stored_facts_keep_their_countries_and_rates_after_a_reload(spark, sf001, scratch):
    """A made-up entity and currency, both first in their order, arrive between two loads."""
    lines, countries, replies = _inputs(spark, sf001)
    warehouse = Warehouse(spark, f"{scratch}/reload")
    loads.load_days(spark, warehouse, lines, countries, replies, FIRST, LAST)
    others = F.col("run_date") != F.lit(LAST)
    before = _named_facts(warehouse, others)
    added = countries.union(spark.createDataFrame([("AAA LAND", "Aaa", "AAA", "1", "2")], countries.schema))
    late = replies.withColumn("body", F.regexp_replace("body", r'"rates":\s*\{', '"rates":{"AAA":1.5,'))
    loads.load_rates(warehouse, late, FIRST, LAST)
    loads.load_days(spark, warehouse, lines, added, late, LAST, LAST)
    assert warehouse.read("dim_fx_rate").where("exchange = 'AAA'").count() > 0
    assert _named_facts(warehouse, others) == before


def test_a_day_that_becomes_empty_is_emptied(spark, sf001, scratch):
    lines, countries, replies = _inputs(spark, sf001)
    warehouse = Warehouse(spark, f"{scratch}/emptied")
    loads.load_days(spark, warehouse, lines, countries, replies, FIRST, LAST)
    first = warehouse.read("fact_transaction").agg(F.min("run_date")).first()[0]
    day = F.col("run_date") == F.lit(first)
    n_other = warehouse.read("fact_transaction").where(~day).count()
    loads.load_days(spark, warehouse, lines.where("false"), countries, replies, first, first, check=False)
    assert warehouse.read("fact_transaction").where(day).count() == warehouse.read("quarantine").where(day).count() == 0
    assert warehouse.read("fact_transaction").where(~day).count() == n_other


def test_files_of_many_days_are_written_by_several_tasks(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    days = spark.range(40).select(F.date_add(F.lit(FIRST), F.col("id").cast("int")).alias("run_date"))
    rows = days.select("run_date", F.col("run_date").alias("invoice_day"), F.lit(1).cast("long").alias("n_lines"))
    warehouse.replace_days("run_day_coverage", rows, F.lit(True))
    files = warehouse.read("run_day_coverage").inputFiles()
    assert len(files) == 40 and len({name.rsplit("/", 1)[1][:10] for name in files}) > 1
