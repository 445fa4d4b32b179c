"""The daily table: per city, weather date and coordinates.

Minimum and maximum are unrounded. The mean is the exact arithmetic mean of the
readings as written, with up to twelve decimals each, rounded to two decimals with
halves away from zero. Readings are summed as decimals. A group that holds NaN or
an infinite reading has the floating-point mean of such values, and a reading too
large for the decimal type fails the job rather than being rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus import schemas

GROUP_KEYS = ["city", "weather_date", "latitude", "longitude"]

_EXACT = "decimal(28,12)"
_LIMIT = 1e16  # what the decimal type holds before the point


def exact_mean(x: Column, digits: int = 2) -> Column:
    """The mean of `x` rounded to `digits` decimals, halves away from zero."""
    unbounded = F.isnan(x) | (F.abs(x) == float("inf"))
    too_large = F.raise_error(F.concat(F.lit("reading too large to average exactly: "), x.cast("string")))
    exact = F.when(unbounded, F.lit(0)).when(F.abs(x) < _LIMIT, x).otherwise(too_large.cast("double")).cast(_EXACT)
    mean = F.round(F.sum(exact) / F.count(x), digits).cast("double")
    return F.when(F.count_if(unbounded) > 0, F.avg(x)).when(F.count(x) > 0, mean)


def daily_table(hourly: DataFrame) -> DataFrame:
    """Roll the hourly layer up per (city, weather_date, latitude, longitude)."""
    t, h = F.col("temperature_celsius"), F.col("relative_humidity_pct")
    agg = hourly.groupBy(*GROUP_KEYS).agg(
        F.min(t).alias("min_temp_celsius"),
        F.max(t).alias("max_temp_celsius"),
        exact_mean(t).alias("avg_temp_celsius"),
        F.min(h).alias("min_humidity_pct"),
        F.max(h).alias("max_humidity_pct"),
        exact_mean(h).alias("avg_humidity_pct"),
        F.count(F.lit(1)).cast("long").alias("record_count"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return agg.select(*schemas.DAILY_COLUMNS)


def daily_means(table: DataFrame) -> DataFrame:
    """Each city's mean temperature per day; a day split over several coordinates is weighted by readings."""
    weighted = F.col("avg_temp_celsius").cast("decimal(14,2)") * F.col("record_count").cast("decimal(8,0)")
    mean = F.sum(weighted).cast("decimal(22,2)") / F.sum("record_count").cast("decimal(10,0)")
    return table.groupBy("city", "weather_date").agg(F.round(mean, 2).cast("double").alias("mean_temp_celsius"))


def temperature_anomalies(table: DataFrame, days: int = 30, deviations: int = 3) -> DataFrame:
    """City-days against the mean of the city's days in the calendar span before them.

    The window runs over one row per city and day.
    """
    per_day = daily_means(table)
    before = Window.partitionBy("city").orderBy(F.unix_date("weather_date")).rangeBetween(-days, -1)
    compared = per_day.select(
        "*",
        F.count("mean_temp_celsius").over(before).alias("trailing_days"),
        F.round(F.avg("mean_temp_celsius").over(before), 6).alias("trailing_mean"),
        F.round(F.stddev_samp("mean_temp_celsius").over(before), 6).alias("trailing_stddev"),
    )
    away = F.abs(F.col("mean_temp_celsius") - F.col("trailing_mean"))
    return compared.withColumn("is_anomaly", away > deviations * F.col("trailing_stddev"))


def restatements(old: DataFrame, new: DataFrame, with_load_time: bool = False) -> DataFrame:
    """Daily rows that differ between two states of the table; a later load time alone counts only if asked for."""
    figures = [c for c in schemas.DAILY_COLUMNS if c not in GROUP_KEYS and (with_load_time or c != "last_ingested_at")]
    both = old.withColumn("state", F.lit("old")).unionByName(new.withColumn("state", F.lit("new")))
    states = [F.max(F.when(F.col("state") == s, F.struct(*figures))).alias(s) for s in ("old", "new")]
    differing = both.groupBy(*GROUP_KEYS).agg(*states).where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    shown = ("avg_temp_celsius", "avg_humidity_pct", "record_count")
    return differing.select(
        "city", "weather_date", "latitude", "longitude", change.alias("change"),
        *(F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in shown for s in ("old", "new")),
    )
