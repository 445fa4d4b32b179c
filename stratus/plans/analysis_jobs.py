"""Jobs that look across loads, months and sites: outages, history, baselines, drift and matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import climate, daily, drift, hourly, landing, matching, series
from stratus.plans.daily_jobs import GOLD_DAILY_SQL, daily_from_raw
from stratus.plans.hourly_jobs import CANDIDATES_SQL, HOURLY_LAYER_SQL
from stratus.sources.tables import TableSource, Warehouse, ensure_checkpoint_dir, warehouse_over

HISTORY_TABLE = "reading_history"
SUMMARY_TABLE = "load_summaries"


def outage_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each city's unbroken stretches of local hours without a reading."""
    return series.outages(hourly.hourly_layer(TableSource(spark, source_dir).raw()))


def monthly_climate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather figures per city and month, with totals per city, per month and overall."""
    return climate.monthly_report(daily_from_raw(TableSource(spark, source_dir).raw()))


def reading_history(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every version of each hourly reading with the span in which it was current, kept as a table."""
    wh = warehouse_over(spark, source_dir, "reading_history", warehouse)
    wh.overwrite(hourly.reading_versions(wh.raw()), HISTORY_TABLE)
    return wh.read(HISTORY_TABLE)


def document_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every field that landed documents contain, by type, with how often and since when."""
    return landing.document_fields(TableSource(spark, source_dir).landed())


def seasonal_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each city's normal temperature by time of year and time of day."""
    return climate.seasonal_baseline(hourly.hourly_layer(TableSource(spark, source_dir).raw()))


def temperature_change_points(spark: SparkSession, source_dir: str, penalty: float = climate.PENALTY) -> DataFrame:
    """The stretches of days over which each city's mean temperature kept one level."""
    return climate.level_shifts(daily.daily_means(daily_from_raw(TableSource(spark, source_dir).raw())), penalty)


def reading_drift(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Each load date's readings against those of the 30 days before, from stored summaries."""
    wh = warehouse_over(spark, source_dir, "reading_drift", warehouse)
    wh.overwrite(drift.load_summaries(wh.raw()), SUMMARY_TABLE)
    return drift.reading_drift(wh.read(SUMMARY_TABLE))


def misplaced_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed documents whose coordinates fit another site better than their own, or that have none."""
    ensure_checkpoint_dir(spark)
    src = TableSource(spark, source_dir)
    return matching.misplaced(landing.reported_places(src.landed()), src.sites())


def newest_file_at_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every load, the newest file that had landed for its city by then."""
    src = TableSource(spark, source_dir)
    loads = src.raw().select("city", "source_file", "ingested_at").distinct()
    return matching.newest_file_before(loads, src.landed().select("city", "source_file", "landed_at"))


# Reference SQL (DuckDB).

OUTAGE_EPISODES_SQL = f"""
SELECT city, held + INTERVAL 1 HOUR AS first_missing, later - INTERVAL 1 HOUR AS last_missing,
       date_diff('hour', held, later) - 1 AS missing_hours
FROM (SELECT city, held, lead(held) OVER (PARTITION BY city ORDER BY held) AS later
      FROM (SELECT DISTINCT city, date_trunc('hour', recorded_at) AS held FROM ({HOURLY_LAYER_SQL}) h) d) g
WHERE date_diff('hour', held, later) > 1
"""

_EXACT_MEAN_SQL = "CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100"

MONTHLY_CLIMATE_REPORT_SQL = f"""
WITH g AS (SELECT *, CAST(date_trunc('month', weather_date) AS DATE) AS month,
             CAST(round(avg_temp_celsius * 100) AS HUGEINT) * record_count AS t,
             CAST(round(avg_humidity_pct * 100) AS HUGEINT) * record_count AS h FROM ({GOLD_DAILY_SQL}) d),
days AS (SELECT city, month, weather_date, sum(record_count) AS n, min(min_temp_celsius) AS lo, max(max_temp_celsius) AS hi,
           sum(t) AS t, sum(h) AS h FROM g GROUP BY ALL),
sums AS (SELECT ['city_month', 'city', 'month', 'total'][grouping(city, month) + 1] AS level, city, month,
           CAST(sum(n) AS BIGINT) AS n, count(*) AS day_count, count(*) FILTER (WHERE n = 24) AS complete_day_count,
           min(lo) AS lo, max(hi) AS hi, arg_max(weather_date, (hi, -epoch(weather_date))) AS hottest_date,
           sum(t) AS t, sum(h) AS h
         FROM days GROUP BY GROUPING SETS ((city, month), (city), (month), ()))
SELECT level, city, month, n AS reading_count, day_count, complete_day_count, lo AS min_temp_celsius,
       hi AS max_temp_celsius, hottest_date,
       {_EXACT_MEAN_SQL.replace("(s)", "(t)")} AS mean_temp_celsius, {_EXACT_MEAN_SQL.replace("(s)", "(h)")} AS mean_humidity_pct
FROM sums WHERE n > 0
"""

READING_HISTORY_SQL = f"""
WITH w AS (SELECT *, row_number() OVER (PARTITION BY city, time, ingested_at ORDER BY source_file DESC NULLS LAST,
             temperature_2m DESC NULLS LAST, relative_humidity_2m DESC NULLS LAST, latitude DESC NULLS LAST,
             longitude DESC NULLS LAST) AS place FROM ({CANDIDATES_SQL}) c),
v AS (SELECT *, (temperature_2m, relative_humidity_2m, latitude, longitude) AS held,
        lag((temperature_2m, relative_humidity_2m, latitude, longitude)) OVER (PARTITION BY city, time ORDER BY ingested_at) AS before
      FROM w WHERE place = 1)
SELECT city, recorded_at, row_number() OVER t AS version, temperature_2m AS temperature_celsius,
       relative_humidity_2m AS relative_humidity_pct, latitude, longitude, ingested_at AS valid_from, lead(ingested_at) OVER t AS valid_to
FROM v WHERE held IS DISTINCT FROM before WINDOW t AS (PARTITION BY city, time ORDER BY ingested_at)
"""

NEWEST_FILE_AT_LOAD_SQL = """
SELECT l.city, l.source_file, l.ingested_at, f.source_file AS newest_file, f.landed_at AS newest_landed_at,
       (epoch_us(l.ingested_at) - epoch_us(f.landed_at)) / 3600000000.0 AS source_age_hours
FROM (SELECT DISTINCT city, source_file, ingested_at FROM raw_weather_hourly) l
ASOF LEFT JOIN (SELECT city, landed_at, max(source_file) AS source_file FROM landed_forecasts GROUP BY ALL) f
  ON l.city = f.city AND l.ingested_at >= f.landed_at
"""

_KM_SQL = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians(d.latitude - s.latitude) / 2), 2)
  + cos(radians(d.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(d.longitude - s.longitude) / 2), 2))))"""

MISPLACED_DOCUMENTS_SQL = f"""
WITH d AS (SELECT source_file, city, CAST(json_extract(o, '$.latitude') AS DOUBLE) AS latitude,
             CAST(json_extract(o, '$.longitude') AS DOUBLE) AS longitude
           FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS o FROM landed_forecasts) v
           WHERE json_type(o) = 'OBJECT' AND json_type(o, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             AND json_type(o, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')),
p AS (SELECT d.latitude, d.longitude, arg_min((s.site_id, s.name), (round({_KM_SQL}, 9), s.site_id)) AS near, min({_KM_SQL}) AS km
      FROM (SELECT DISTINCT latitude, longitude FROM d) d, weather_sites s GROUP BY ALL),
o AS (SELECT d.source_file, arg_min({_KM_SQL}, s.site_id) AS own_km FROM d JOIN weather_sites s ON s.name = d.city GROUP BY ALL)
SELECT source_file, city, latitude, longitude, near[1] AS nearest_site_id, near[2] AS nearest_name, km AS nearest_km, own_km
FROM d JOIN p USING (latitude, longitude) LEFT JOIN o USING (source_file)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (own_km IS NULL OR own_km - km > 0.001)
"""
