"""Tasks that read raw rows only pass them on: sorting or counting them there would hold whole files in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratus.operators import hourly
from stratus.plans import raw_audits
from tests.rows import at, raw

READING = ("norvale", 1.0, 2.0, "2026-06-25T00:00", 20.0, 50.0, at("01:00"), "f1")


def where_read(df: DataFrame) -> str:
    """The part of the plan below the first exchange."""
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange ")[2]


def test_readings_are_spread_before_they_are_ranked(spark):
    plan = where_read(hourly.hourly_layer(raw(spark, [READING])))
    assert "Scan" in plan and "Sort" not in plan and "WindowGroupLimit" not in plan


def test_rows_are_spread_before_equal_ones_are_counted(spark, scratch_dir):
    raw(spark, [READING, READING]).write.parquet(f"{scratch_dir}/raw_weather_hourly.parquet")
    found = raw_audits.bronze_exact_duplicates(spark, scratch_dir)
    plan = where_read(found)
    assert "Scan" in plan and "Aggregate" not in plan
    assert [r.copies for r in found.collect()] == [2]
