"""Physical plans: raw rows spread before they are sorted, pushed filters, no Python."""

from __future__ import annotations

import os

from stratus.operators import daily, hourly
from stratus.plans import daily_jobs
from stratus.sources.tables import TableSource, stored


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_losing_rows_are_dropped_before_the_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(daily.daily_table(hourly.hourly_layer(TableSource(spark, sf0001).raw())))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    before_dedup = plan[plan.rindex("Exchange hashpartitioning") :]
    # Where raw rows are read, nothing sorts them; losing rows are dropped before the daily summary's shuffle.
    assert "Scan" in before_dedup and "WindowGroupLimit" not in before_dedup and "Sort" not in before_dedup, plan
    assert "WindowGroupLimit" in plan[plan.index("Exchange hashpartitioning") : plan.rindex("Exchange hashpartitioning")], plan
    assert "Window" in plan and "HashAggregate" in plan
    assert "SortAggregate" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_null_filters_reach_the_scan(spark, sf0001):
    df = hourly.hourly_layer(TableSource(spark, sf0001).raw())
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(time), IsNotNull(temperature_2m), IsNotNull(relative_humidity_2m)" in plan, plan


def test_as_of_cut_reaches_the_scan(spark, sf0001):
    plan = _plan(daily_jobs.gold_daily_as_of(spark, sf0001))
    assert "LessThanOrEqual(ingested_at" in plan, plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    landed = spark.read.parquet(os.path.join(sf0001, "landed_forecasts.parquet"))
    from stratus.plans import landing_jobs

    plan = _plan(landing_jobs.landing_manifest(spark, sf0001, ds="2025-10-01"))
    assert "body" not in plan.split("ReadSchema:")[1].split("\n")[0], plan
    assert landed.count() > 0


def test_a_join_with_few_stored_rows_leaves_the_other_side_in_place(spark):
    many = spark.range(10_000_000)
    few = stored(many.where("id % 4000000 = 1"))
    assert "Exchange hashpartitioning" not in _plan(many.join(few, "id", "left_semi"))
    assert sorted(r.id for r in few.collect()) == [1, 4_000_001, 8_000_001]
