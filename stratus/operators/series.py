"""Hourly readings as time series: per city without gaps, and all sites on one UTC clock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.daily import exact_mean

OFFSET_PATTERN = r"^[+-][0-9]{2}:[0-9]{2}\z"


def wall_clock_minutes(recorded_at: Column) -> Column:
    """Minutes from 1970-01-01T00:00 on the same clock."""
    return F.unix_date(F.to_date(recorded_at)) * F.lit(1440).cast("long") + F.hour(recorded_at) * 60 + F.minute(recorded_at)


def regular_series(layer: DataFrame) -> DataFrame:
    """Every full hour between a city's first and last reading, interpolated where none was read.

    Each reading gives the hours from its own up to the city's next reading, so the
    window holds one row per reading and the hours in between are made after it.
    """
    city = Window.partitionBy("city").orderBy("minute")
    readings = layer.select(
        "city",
        wall_clock_minutes(F.col("recorded_at")).alias("minute"),
        *(F.col(c).alias(c) for c in ("temperature_celsius", "relative_humidity_pct")),
    )
    following = F.struct("minute", "temperature_celsius", "relative_humidity_pct")
    spans = readings.withColumn("next", F.lead(following).over(city)).select(
        "*",
        F.ceil(F.col("minute") / 60).alias("first"),
        F.coalesce(F.ceil(F.col("next.minute") / 60) - 1, F.floor(F.col("minute") / 60)).alias("last"),
    )
    hours = spans.where("first <= last").withColumn("hour", F.explode(F.sequence("first", "last")))
    passed = F.col("hour") * 60 - F.col("minute")
    gap = F.col("next.minute") - F.col("minute")

    def value(name: str) -> Column:
        between = F.col(name) + (F.col(f"next.{name}") - F.col(name)) * passed / gap
        return F.round(F.when(passed == 0, F.col(name)).otherwise(between), 6).alias(name)

    return hours.select(
        "city",
        full_hour(F.col("hour")).alias("recorded_at"),
        value("temperature_celsius"),
        value("relative_humidity_pct"),
        F.when(passed == 0, F.lit(0)).otherwise(gap).cast("long").alias("gap_minutes"),
    )


def network_hours(layer: DataFrame, sites: DataFrame) -> DataFrame:
    """Per UTC hour: sites reporting, their mean temperature, and the hottest and coldest site.

    Only sites with a fixed offset such as `+05:30` can be placed on the UTC clock.
    """
    zones = sites.groupBy(F.col("name").alias("city")).agg(F.min_by("timezone", "site_id").alias("zone"))
    parts = F.substring("zone", 2, 2).cast("int") * 60 + F.substring("zone", 5, 2).cast("int")
    offsets = zones.where(F.col("zone").rlike(OFFSET_PATTERN)).select(
        "city", F.when(F.col("zone").startswith("-"), -parts).otherwise(parts).alias("offset")
    )
    minute = wall_clock_minutes(F.col("recorded_at")) - F.col("offset")
    t = F.col("temperature_celsius")
    found = layer.join(offsets, "city").groupBy(F.timestamp_seconds(F.floor(minute / 60) * 3600).alias("utc_hour")).agg(
        F.count_distinct("city").alias("site_count"),
        exact_mean(t).alias("mean_temp_celsius"),
        F.min(F.struct((-t).alias("t"), "city")).alias("hot"),
        F.min(F.struct(t.alias("t"), "city")).alias("cold"),
    )
    return found.select(
        "utc_hour",
        "site_count",
        "mean_temp_celsius",
        F.col("hot.city").alias("hottest_city"),
        (-F.col("hot.t")).alias("max_temp_celsius"),
        F.col("cold.city").alias("coldest_city"),
        F.col("cold.t").alias("min_temp_celsius"),
    )


def full_hour(hour: Column) -> Column:
    """The wall-clock time of an hour counted from 1970-01-01T00:00."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=hour.cast("int"))


def outages(layer: DataFrame) -> DataFrame:
    """Each city's unbroken stretches of hours without a reading, between its first and its last."""
    hour = F.unix_date("weather_date").cast("long") * 24 + F.col("weather_hour")
    covered = layer.select("city", hour.alias("hour")).distinct()
    following = F.lead("hour").over(Window.partitionBy("city").orderBy("hour"))
    gaps = covered.withColumn("missing_hours", following - F.col("hour") - 1).where("missing_hours > 0")
    first, last = F.col("hour") + 1, F.col("hour") + F.col("missing_hours")
    return gaps.select("city", full_hour(first).alias("first_missing"), full_hour(last).alias("last_missing"), "missing_hours")
