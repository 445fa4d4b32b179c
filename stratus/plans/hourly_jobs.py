"""Jobs over the raw hourly table and the hourly layer built from it.

Each job takes the session and the folder holding the input tables and
returns a DataFrame; parameters have defaults so every job runs as is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import times
from stratus.operators import hourly, ordering
from stratus.sources.tables import TableSource, Warehouse, warehouse_over

HOURLY_VIEW = "hourly_weather"
TIME_QUARANTINE = "hourly_time_quarantine"


def silver_hourly(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The hourly layer over the whole raw table, published as a view.

    Complete rows with malformed time text are written to the time quarantine
    of the warehouse before the layer is published.
    """
    wh = warehouse_over(spark, source_dir, "silver_hourly", warehouse)
    raw = wh.raw()
    wh.append(hourly.malformed_time_rows(raw), TIME_QUARANTINE, load_id="hourly_layer", schema=schemas.RAW_SCHEMA)
    return wh.publish_view(hourly.hourly_layer(raw), HOURLY_VIEW)


def incomplete_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows the hourly layer drops for a missing time or reading."""
    raw = TableSource(spark, source_dir).raw()
    missing = F.array_compact(
        F.array(
            *[F.when(F.col(c).isNull(), F.lit(c)) for c in ("time", "temperature_2m", "relative_humidity_2m")]
        )
    )
    return raw.where(~hourly.is_complete()).withColumn("missing", missing)


def superseded_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete, well-formed raw rows that lose to a later reading."""
    return hourly.superseded_rows(TableSource(spark, source_dir).raw())


def bad_time_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct malformed time texts with how many rows, files and cities carry them."""
    raw = TableSource(spark, source_dir).raw()
    bad = raw.where(F.col("time").isNotNull() & times.parse_wall_clock("time").isNull())
    return bad.groupBy("time").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.count_distinct("city").alias("city_count"),
    )


def reading_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """City-hours whose values changed between loads, with the size of the change.

    Two hash aggregates: per distinct value pair, then per city-hour, so no
    group's rows are ever collected in one place.
    """
    raw = TableSource(spark, source_dir).raw()
    rows = hourly.with_recorded_at(hourly.complete_rows(raw)).where(F.col("recorded_at").isNotNull())
    pairs = rows.groupBy("city", "time", "temperature_2m", "relative_humidity_2m").agg(
        F.first("recorded_at").alias("recorded_at"),
        F.count(F.lit(1)).alias("n"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    per_hour = pairs.groupBy("city", "time").agg(
        F.first("recorded_at").alias("recorded_at"),
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
        (F.max("temperature_2m") - F.min("temperature_2m")).alias("temp_spread"),
        (F.max("relative_humidity_2m") - F.min("relative_humidity_2m")).alias("humidity_spread"),
    )
    return per_hour.where(F.col("distinct_values") >= 2).select(
        "city",
        "recorded_at",
        F.col("row_count").cast("long"),
        F.col("distinct_values").cast("long"),
        "first_ingested_at",
        "last_ingested_at",
        "temp_spread",
        "humidity_spread",
    )


def hourly_for_date_range(
    spark: SparkSession,
    source_dir: str,
    start: dt.date | str = "2025-10-01",
    end: dt.date | str = "2025-12-31",
) -> DataFrame:
    """The hourly layer of weather dates start..end, inclusive."""
    return hourly.hourly_for_dates(TableSource(spark, source_dir).raw(), start, end)


def late_arrivals(spark: SparkSession, source_dir: str, lag_days: int = 2) -> DataFrame:
    """Hourly rows whose winning load came more than `lag_days` after their day."""
    layer = hourly.hourly_layer(TableSource(spark, source_dir).raw())
    lag = F.datediff(times.utc_date("ingested_at"), F.col("weather_date"))
    return layer.withColumn("lag_days", lag.cast("int")).where(F.col("lag_days") > F.lit(lag_days))


def preview_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten hourly-layer rows in (city, recorded_at) order."""
    layer = hourly.hourly_layer(TableSource(spark, source_dir).raw())
    return ordering.first_rows(layer, [F.col("city").asc_nulls_first(), F.col("recorded_at").asc_nulls_first()])


def preview_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten raw rows in the order of all eight columns, NULLs first."""
    raw = TableSource(spark, source_dir).raw()
    return ordering.first_rows(raw, [F.col(c).asc_nulls_first() for c in schemas.RAW_COLUMNS])


# Reference SQL (DuckDB) stating what the jobs above return, over views named
# after the input tables.

CANDIDATES_SQL = """
SELECT *, try_strptime(time, '%Y-%m-%dT%H:%M') AS recorded_at
FROM raw_weather_hourly
WHERE time IS NOT NULL AND temperature_2m IS NOT NULL AND relative_humidity_2m IS NOT NULL
  AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
  AND try_strptime(time, '%Y-%m-%dT%H:%M') IS NOT NULL
"""

RANKED_SQL = f"""
SELECT *, row_number() OVER (
    PARTITION BY city, time
    ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
             temperature_2m DESC NULLS LAST, relative_humidity_2m DESC NULLS LAST,
             latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn,
  max(ingested_at) OVER (PARTITION BY city, time) AS winner_ingested_at
FROM ({CANDIDATES_SQL}) c
"""

HOURLY_LAYER_SQL = f"""
SELECT city, latitude, longitude, recorded_at,
       temperature_2m AS temperature_celsius, relative_humidity_2m AS relative_humidity_pct,
       ingested_at, source_file, CAST(recorded_at AS DATE) AS weather_date,
       CAST(hour(recorded_at) AS BIGINT) AS weather_hour
FROM ({RANKED_SQL}) r WHERE rn = 1
"""

INCOMPLETE_READINGS_SQL = """
SELECT *, list_filter([CASE WHEN time IS NULL THEN 'time' END,
                       CASE WHEN temperature_2m IS NULL THEN 'temperature_2m' END,
                       CASE WHEN relative_humidity_2m IS NULL THEN 'relative_humidity_2m' END],
                      lambda x: x IS NOT NULL) AS missing
FROM raw_weather_hourly
WHERE time IS NULL OR temperature_2m IS NULL OR relative_humidity_2m IS NULL
"""

SUPERSEDED_READINGS_SQL = f"""
SELECT city, latitude, longitude, time, temperature_2m, relative_humidity_2m, ingested_at,
       source_file, winner_ingested_at
FROM ({RANKED_SQL}) r WHERE rn > 1
"""

BAD_TIME_STRINGS_SQL = """
SELECT time, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       count(DISTINCT city) AS city_count
FROM raw_weather_hourly
WHERE time IS NOT NULL
  AND NOT (regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
           AND try_strptime(time, '%Y-%m-%dT%H:%M') IS NOT NULL)
GROUP BY time
"""

READING_REVISIONS_SQL = f"""
SELECT city, min(recorded_at) AS recorded_at, count(*) AS row_count,
       count(DISTINCT (temperature_2m, relative_humidity_2m)) AS distinct_values,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       max(temperature_2m) - min(temperature_2m) AS temp_spread,
       max(relative_humidity_2m) - min(relative_humidity_2m) AS humidity_spread
FROM ({CANDIDATES_SQL}) c
GROUP BY city, time
HAVING count(DISTINCT (temperature_2m, relative_humidity_2m)) >= 2
"""

HOURLY_FOR_DATE_RANGE_SQL = f"""
SELECT * FROM ({HOURLY_LAYER_SQL}) h
WHERE weather_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
"""

LATE_ARRIVALS_SQL = f"""
SELECT *, CAST(date_diff('day', weather_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS INTEGER) AS lag_days
FROM ({HOURLY_LAYER_SQL}) h
WHERE date_diff('day', weather_date, CAST(timezone('UTC', ingested_at) AS DATE)) > 2
"""

PREVIEW_HOURLY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY city ASC NULLS FIRST, recorded_at ASC NULLS FIRST) AS position
FROM ({HOURLY_LAYER_SQL}) h
ORDER BY city ASC NULLS FIRST, recorded_at ASC NULLS FIRST
LIMIT 10
"""

PREVIEW_RAW_SQL = """
SELECT *, row_number() OVER (ORDER BY city ASC NULLS FIRST, latitude ASC NULLS FIRST,
    longitude ASC NULLS FIRST, time ASC NULLS FIRST, temperature_2m ASC NULLS FIRST,
    relative_humidity_2m ASC NULLS FIRST, ingested_at ASC NULLS FIRST,
    source_file ASC NULLS FIRST) AS position
FROM raw_weather_hourly
ORDER BY position
LIMIT 10
"""
