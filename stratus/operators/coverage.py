"""Coverage and freshness reports over the hourly layer and the daily table.

Every report is a chain of hash aggregates whose partial step runs before the
shuffle, so a city that carries a large share of the rows still sends only one
partial row per task. Per-group collections are bounded by the 24 hours of a
day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import times

EXPECTED_HOURS = 24


def incomplete_days(daily: DataFrame) -> DataFrame:
    """Daily rows whose reading count is not the expected 24."""
    return daily.where(F.col("record_count") != F.lit(EXPECTED_HOURS)).select(
        "city", "weather_date", "latitude", "longitude", "record_count"
    )


def coordinate_drift(hourly: DataFrame) -> DataFrame:
    """City-days with more than one (latitude, longitude) pair, NULL a value."""
    pairs = hourly.groupBy("city", "weather_date", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    per_day = pairs.groupBy("city", "weather_date").agg(
        F.count(F.lit(1)).alias("coordinate_pairs"),
        F.sum("n").alias("row_count"),
    )
    return per_day.where(F.col("coordinate_pairs") > 1).select(
        "city", "weather_date", F.col("coordinate_pairs").cast("long"), F.col("row_count").cast("long")
    )


def city_coverage(daily: DataFrame) -> DataFrame:
    """Per city: date range, distinct and complete days, readings, daily rows."""
    per_date = daily.groupBy("city", "weather_date").agg(
        F.sum("record_count").alias("readings"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_date.groupBy("city").agg(
        F.min("weather_date").alias("first_date"),
        F.max("weather_date").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("days"),
        F.count_if(F.col("readings") == F.lit(EXPECTED_HOURS)).cast("long").alias("complete_days"),
        F.sum("readings").cast("long").alias("readings"),
        F.sum("rows").cast("long").alias("daily_rows"),
    )


def hourly_gaps(hourly: DataFrame) -> DataFrame:
    """City-days (coordinates ignored) with fewer than 24 distinct hours."""
    per_day = hourly.groupBy("city", "weather_date").agg(F.collect_set("weather_hour").alias("hours"))
    all_hours = F.sequence(F.lit(0).cast("long"), F.lit(EXPECTED_HOURS - 1).cast("long"))
    return per_day.where(F.size("hours") < EXPECTED_HOURS).select(
        "city",
        "weather_date",
        F.size("hours").cast("long").alias("present_hours"),
        F.array_except(all_hours, F.col("hours")).alias("missing_hours"),
    )


def freshness(sites: DataFrame, hourly: DataFrame, as_of: Column) -> DataFrame:
    """Per site: latest load and day among its hourly rows, and staleness."""
    latest = hourly.groupBy("city").agg(
        F.max("ingested_at").alias("last_ingested_at"),
        F.max("weather_date").alias("last_weather_date"),
    )
    joined = sites.select("site_id", "name").join(latest, sites["name"] == latest["city"], "left")
    return joined.select(
        "site_id",
        "name",
        "last_ingested_at",
        "last_weather_date",
        F.when(F.col("last_ingested_at").isNotNull(), times.hours_between(as_of, F.col("last_ingested_at"))).alias(
            "hours_stale"
        ),
    )
