"""Jobs over the daily table and the coverage reports derived from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import times
from stratus.operators import coverage, daily, hourly, ordering, series
from stratus.plans.hourly_jobs import HOURLY_LAYER_SQL
from stratus.sources.tables import TableSource, Warehouse, warehouse_over

DAILY_TABLE = "daily_weather"


def daily_from_raw(raw: DataFrame) -> DataFrame:
    """The daily table computed from raw rows through the hourly layer."""
    return daily.daily_table(hourly.hourly_layer(raw))


def gold_daily(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the daily table in full and return it as written."""
    wh = warehouse_over(spark, source_dir, "gold_daily", warehouse)
    wh.overwrite(daily_from_raw(wh.raw()), DAILY_TABLE)
    return wh.read(DAILY_TABLE, schemas.DAILY_SCHEMA)


def gold_daily_as_of(
    spark: SparkSession, source_dir: str, as_of: dt.datetime | str = "2026-01-15 00:00:00+00:00"
) -> DataFrame:
    """The daily table as it stood at `as_of`: only rows ingested by then count.

    The cut is a filter on `ingested_at` below the dedup, so later loads never
    influence a winner; Parquet skips row groups past the cut.
    """
    raw = TableSource(spark, source_dir).raw()
    cut = F.lit(times.utc_moment(as_of))
    return daily_from_raw(raw.where(F.col("ingested_at") <= cut))


def gold_newest_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole daily table, newest date first, with each row's position."""
    table = daily_from_raw(TableSource(spark, source_dir).raw())
    order = [
        F.col("weather_date").desc_nulls_last(),
        F.col("city").asc_nulls_last(),
        F.col("latitude").asc_nulls_last(),
        F.col("longitude").asc_nulls_last(),
    ]
    return ordering.with_position(table, order).select(*schemas.DAILY_COLUMNS, ordering.POSITION)


def completeness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily rows without the expected 24 readings (a warning)."""
    table = daily_from_raw(TableSource(spark, source_dir).raw())
    return coverage.incomplete_days(table)


def coordinate_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """City-days whose hourly rows carry more than one coordinate pair."""
    return coverage.coordinate_drift(hourly.hourly_layer(TableSource(spark, source_dir).raw()))


def city_coverage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city: dates covered, complete days, readings and split days."""
    return coverage.city_coverage(daily_from_raw(TableSource(spark, source_dir).raw()))


def hourly_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing local hours of each city-day with fewer than 24."""
    return coverage.hourly_gaps(hourly.hourly_layer(TableSource(spark, source_dir).raw()))


def freshness_report(
    spark: SparkSession, source_dir: str, as_of: dt.datetime | str = "2026-06-01 00:00:00+00:00"
) -> DataFrame:
    """Per configured site: last load, last day covered, and hours stale at `as_of`."""
    src = TableSource(spark, source_dir)
    cut = F.lit(times.utc_moment(as_of))
    return coverage.freshness(src.sites(), hourly.hourly_layer(src.raw()), cut)


def daily_temperature_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """City-days whose mean temperature is more than three standard deviations off the 30 days before."""
    return daily.temperature_anomalies(daily_from_raw(TableSource(spark, source_dir).raw()))


def daily_restatements(
    spark: SparkSession, source_dir: str, since: dt.datetime | str | None = None, until: dt.datetime | str | None = None
) -> DataFrame:
    """Daily figures that loads after `since` and up to `until` added, changed or withdrew.

    `until` defaults to the latest load, and `since` to 60 days before `until`.
    """
    raw = TableSource(spark, source_dir).raw()
    if until is None:
        newest = F.timestamp_micros(F.lit(raw.agg(F.unix_micros(F.max("ingested_at"))).first()[0]).cast("long"))
    else:
        newest = F.lit(times.utc_moment(until))
    before = newest - F.expr("INTERVAL '1440' HOUR") if since is None else F.lit(times.utc_moment(since))
    # Only days with loads between the two moments can differ.
    loaded = (F.col("ingested_at") > before) & (F.col("ingested_at") <= newest)
    touched = hourly.of_days(raw, hourly.days_of(raw.where(loaded)))
    old, new = (daily_from_raw(touched.where(F.col("ingested_at") <= moment)) for moment in (before, newest))
    return daily.restatements(old, new)


def regular_hourly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """An unbroken hourly series per city, with missing hours interpolated and marked."""
    return series.regular_series(hourly.hourly_layer(TableSource(spark, source_dir).raw()))


def network_hours_utc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC hour: how many sites report, their mean temperature, the hottest and the coldest."""
    src = TableSource(spark, source_dir)
    return series.network_hours(hourly.hourly_layer(src.raw()), src.sites())


# Reference SQL (DuckDB). The mean is stated as the exact decimal mean rounded
# half away from zero, computed on readings scaled to millionths.


def _mean_sql(x: str) -> str:
    s = f"sum(CAST(round({x} * 1000000) AS BIGINT))"
    n = f"count({x})"
    return f"sign({s}) * ((2 * abs({s}) + {n} * 10000) // (2 * {n} * 10000)) / 100.0"


GOLD_DAILY_SQL = f"""
SELECT city, weather_date, latitude, longitude,
       min(temperature_celsius) AS min_temp_celsius, max(temperature_celsius) AS max_temp_celsius,
       {_mean_sql("temperature_celsius")} AS avg_temp_celsius,
       min(relative_humidity_pct) AS min_humidity_pct, max(relative_humidity_pct) AS max_humidity_pct,
       {_mean_sql("relative_humidity_pct")} AS avg_humidity_pct,
       count(*) AS record_count, max(ingested_at) AS last_ingested_at
FROM ({HOURLY_LAYER_SQL}) h
GROUP BY city, weather_date, latitude, longitude
"""

GOLD_NEWEST_FIRST_SQL = f"""
SELECT *, row_number() OVER (ORDER BY weather_date DESC NULLS LAST, city ASC NULLS LAST,
                                      latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS position
FROM ({GOLD_DAILY_SQL}) g
"""

COMPLETENESS_CHECK_SQL = f"""
SELECT city, weather_date, latitude, longitude, record_count
FROM ({GOLD_DAILY_SQL}) g WHERE record_count <> 24
"""

COORDINATE_DRIFT_SQL = f"""
SELECT city, weather_date, count(*) AS coordinate_pairs, sum(n) AS row_count
FROM (SELECT city, weather_date, latitude, longitude, count(*) AS n
      FROM ({HOURLY_LAYER_SQL}) h GROUP BY ALL) p
GROUP BY city, weather_date HAVING count(*) > 1
"""

CITY_COVERAGE_SUMMARY_SQL = f"""
SELECT city, min(weather_date) AS first_date, max(weather_date) AS last_date,
       count(*) AS days, count(*) FILTER (WHERE readings = 24) AS complete_days,
       sum(readings) AS readings, sum(rows) AS daily_rows
FROM (SELECT city, weather_date, sum(record_count) AS readings, count(*) AS rows
      FROM ({GOLD_DAILY_SQL}) g GROUP BY city, weather_date) d
GROUP BY city
"""

HOURLY_GAPS_SQL = f"""
SELECT city, weather_date, count(DISTINCT weather_hour) AS present_hours,
       list_filter(range(0, 24), lambda x: NOT list_contains(list(weather_hour), x)) AS missing_hours
FROM ({HOURLY_LAYER_SQL}) h
GROUP BY city, weather_date
HAVING count(DISTINCT weather_hour) < 24
"""

FRESHNESS_REPORT_SQL = f"""
SELECT s.site_id, s.name, l.last_ingested_at, l.last_weather_date,
       (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00:00') - epoch_us(l.last_ingested_at)) / 3600000000.0 AS hours_stale
FROM weather_sites s
LEFT JOIN (SELECT city, max(ingested_at) AS last_ingested_at, max(weather_date) AS last_weather_date
           FROM ({HOURLY_LAYER_SQL}) h GROUP BY city) l ON s.name = l.city
"""

GOLD_DAILY_AS_OF_SQL = GOLD_DAILY_SQL.replace(
    "FROM raw_weather_hourly",
    "FROM (SELECT * FROM raw_weather_hourly WHERE ingested_at <= TIMESTAMPTZ '2026-01-15 00:00:00+00:00') rw",
)
