"""Audits of the append-only raw hourly table: duplicates, loads, lineage, nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import paths, times
from stratus.operators import hourly
from stratus.sources.tables import TableSource


def bronze_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows equal in all eight columns (NULL equal to NULL) seen more than once.

    Hardly any row has an equal one, so rows are spread before they are counted: tasks that counted
    what they read would hold whole files in memory.
    """
    raw = TableSource(spark, source_dir).raw().repartition("source_file", "ingested_at", "time")
    counts = raw.groupBy(*schemas.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1).select(*schemas.RAW_COLUMNS, F.col("copies").cast("long"))


def bronze_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written per file per load: all rows, complete rows, distinct hours.

    The distinct hour count is a second aggregate over (file, load, time), so
    neither level collects a group's values.
    """
    raw = TableSource(spark, source_dir).raw()
    per_time = raw.groupBy("source_file", "ingested_at", "time").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(hourly.is_complete()).alias("c"),
    )
    per_load = per_time.groupBy("source_file", "ingested_at").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.sum("c").cast("long").alias("complete_rows"),
        F.count("time").cast("long").alias("hour_count"),
    )
    return per_load


def source_file_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loaded file: the city, batch date and stamp in its path, and its loads."""
    raw = TableSource(spark, source_dir).raw()
    per_load = raw.groupBy("source_file", "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_load.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("load_count"),
        F.sum("n").cast("long").alias("row_count"),
        F.min("ingested_at").alias("first_ingested_at"),
    )
    p = F.col("source_file")
    city, date, stamp = paths.path_city(p), paths.path_execution_date(p), paths.path_stamp(p)
    whole = city.isNotNull() & date.isNotNull() & stamp.isNotNull()
    return per_file.select(
        "source_file",
        F.when(whole, city).alias("dir_city"),
        F.when(whole, date).alias("execution_date"),
        F.when(whole, stamp).alias("landed_stamp"),
        "load_count",
        "row_count",
        "first_ingested_at",
    )


def bronze_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC ingestion day and raw column: total rows and NULL rows.

    One aggregate pass counts the NULLs of every column; `unpivot` turns the
    per-day row into one row per column.
    """
    raw = TableSource(spark, source_dir).raw()
    per_day = raw.groupBy(times.utc_date("ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in schemas.RAW_COLUMNS],
    )
    rows = per_day.unpivot(["ingest_date", "total_rows"], schemas.RAW_COLUMNS, "column_name", "null_rows")
    return rows.select("ingest_date", "column_name", "total_rows", "null_rows")


# Reference SQL (DuckDB).

BRONZE_EXACT_DUPLICATES_SQL = """
SELECT city, latitude, longitude, time, temperature_2m, relative_humidity_2m, ingested_at, source_file,
       count(*) AS copies
FROM raw_weather_hourly GROUP BY ALL HAVING count(*) > 1
"""

BRONZE_LOAD_COUNTS_SQL = """
SELECT source_file, ingested_at, count(*) AS row_count,
       count(*) FILTER (WHERE time IS NOT NULL AND temperature_2m IS NOT NULL AND relative_humidity_2m IS NOT NULL)
         AS complete_rows,
       count(DISTINCT time) AS hour_count
FROM raw_weather_hourly GROUP BY source_file, ingested_at
"""

SOURCE_FILE_LINEAGE_SQL = """
WITH f AS (
  SELECT source_file, count(DISTINCT ingested_at) AS load_count, count(*) AS row_count,
         min(ingested_at) AS first_ingested_at
  FROM raw_weather_hourly GROUP BY source_file),
p AS (
  SELECT *, regexp_extract(source_file, '/weather/raw/([^/]+)/([^/]*)/weather_([^/]*)\\.json$', ['c', 'd', 's']) AS m
  FROM f),
q AS (
  SELECT *, CASE WHEN m.c <> '' AND regexp_full_match(m.d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(m.d AS DATE) END AS d,
            CASE WHEN regexp_full_match(m.s, '[0-9]{8}T[0-9]{6}')
                 THEN timezone('UTC', try_strptime(m.s, '%Y%m%dT%H%M%S')) END AS s
  FROM p)
SELECT source_file,
       CASE WHEN d IS NOT NULL AND s IS NOT NULL THEN m.c END AS dir_city,
       CASE WHEN d IS NOT NULL AND s IS NOT NULL THEN d END AS execution_date,
       CASE WHEN d IS NOT NULL AND s IS NOT NULL THEN s END AS landed_stamp,
       load_count, row_count, first_ingested_at
FROM q
"""

BRONZE_NULL_PROFILE_SQL = """
WITH r AS (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date FROM raw_weather_hourly)
SELECT ingest_date, column_name, total_rows, null_rows FROM (
  SELECT ingest_date, count(*) AS total_rows,
         count(*) FILTER (WHERE city IS NULL) AS city,
         count(*) FILTER (WHERE latitude IS NULL) AS latitude,
         count(*) FILTER (WHERE longitude IS NULL) AS longitude,
         count(*) FILTER (WHERE time IS NULL) AS time,
         count(*) FILTER (WHERE temperature_2m IS NULL) AS temperature_2m,
         count(*) FILTER (WHERE relative_humidity_2m IS NULL) AS relative_humidity_2m,
         count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at,
         count(*) FILTER (WHERE source_file IS NULL) AS source_file
  FROM r GROUP BY ingest_date)
UNPIVOT (null_rows FOR column_name IN (city, latitude, longitude, time, temperature_2m,
                                       relative_humidity_2m, ingested_at, source_file))
"""
