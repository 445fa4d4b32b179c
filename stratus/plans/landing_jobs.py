"""Jobs over the landing store: classification, flattening and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import times
from stratus.operators import landing
from stratus.sources.tables import TableSource, Warehouse

LANDING_QUARANTINE = "landing_quarantine"
FILE_STATUSES = "landing_file_statuses"

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("execution_date", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def latest_batch_date(landed: DataFrame) -> str | None:
    """The most recent batch date that has landed files (one scalar)."""
    row = landed.agg(F.max("execution_date").alias("ds")).first()
    return row["ds"] if row else None


def batch_date_range(landed: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Least and greatest valid batch dates of the landing store."""
    d = times.parse_iso_date(F.col("execution_date"))
    row = landed.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def locations_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The configured locations exactly as stored; repeated names stay."""
    return TableSource(spark, source_dir).sites().select("site_id", "name", "latitude", "longitude")


def validate_landing_files(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Classify every landed file and write unloadable ones to the quarantine."""
    wh = warehouse or Warehouse.for_session(spark, "validate_landing_files")
    inspected = landing.inspect_documents(TableSource(spark, source_dir).landed())
    # Stored once without the documents' values, so that none is parsed for each result.
    wh.overwrite(inspected.select("source_file", "city", "execution_date", "status", "hour_count"), FILE_STATUSES)
    statuses = wh.read(FILE_STATUSES)
    wh.append(landing.bad_files(statuses), LANDING_QUARANTINE, load_id="validation", schema=QUARANTINE_SCHEMA)
    return statuses.select("source_file", "status", "hour_count")


def flatten_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per forecast hour of every loadable landed file, any city or date."""
    src = TableSource(spark, source_dir)
    return landing.flatten(landing.inspect_documents(src.landed()), src.sites())


def landing_manifest(spark: SparkSession, source_dir: str, ds: str | None = None) -> DataFrame:
    """Files landed for batch date `ds` (default: the latest), bodies unread."""
    landed = TableSource(spark, source_dir).landed()
    ds = ds or latest_batch_date(landed)
    return landed.where(F.col("execution_date") == F.lit(ds)).select("source_file", "city", "landed_at")


def missing_locations(spark: SparkSession, source_dir: str, ds: str | None = None) -> DataFrame:
    """Configured sites with no landed file for `ds`; bad files count as present."""
    src = TableSource(spark, source_dir)
    landed = src.landed()
    ds = ds or latest_batch_date(landed)
    present = landed.where(F.col("execution_date") == F.lit(ds)).select(F.col("city").alias("_city"))
    sites = src.sites()
    return sites.join(present, sites["name"] == F.col("_city"), "left_anti").select("site_id", "name")


def missing_location_days(
    spark: SparkSession,
    source_dir: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Every configured site and batch date in start..end with no landed file.

    The calendar is generated per site (a sequence of dates, not a join), then
    anti-joined with the distinct (city, batch date) pairs that landed.
    """
    src = TableSource(spark, source_dir)
    landed = src.landed()
    if start is None or end is None:
        lo, hi = batch_date_range(landed)
        start, end = start or lo, end or hi
    if start is None or end is None or str(start) > str(end):
        return src.sites().select("site_id", "name", F.lit(None).cast("date").alias("execution_date")).limit(0)
    days = src.sites().select(
        "site_id",
        "name",
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("execution_date"),
    )
    present = landed.select(F.col("city").alias("_city"), F.col("execution_date").alias("_ds")).distinct()
    cond = (F.col("name") == F.col("_city")) & (F.date_format("execution_date", "yyyy-MM-dd") == F.col("_ds"))
    return days.join(present, cond, "left_anti")


def unknown_city_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files under a folder that names no configured site."""
    src = TableSource(spark, source_dir)
    return landing.unknown_city(src.landed(), src.sites()).select("source_file", "city", "execution_date", "landed_at")


def coordinate_fallbacks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loadable files of configured sites whose document lacks or nulls a coordinate."""
    src = TableSource(spark, source_dir)
    files = landing.configured_only(src.landed(), src.sites())
    inspected = landing.inspect_documents(files).where(F.col("status").isin("no_data", "ragged", "ok"))
    resolved = landing.resolve_coordinates(inspected, src.sites())
    return resolved.where((F.col("latitude_from") != "body") | (F.col("longitude_from") != "body")).select(
        "source_file", "city", "latitude", "longitude", "latitude_from", "longitude_from"
    )


def landing_reruns(spark: SparkSession, source_dir: str) -> DataFrame:
    """City and batch dates landed more than once, and whether content changed.

    Bodies are compared through their SHA-256 digests, so the shuffle carries
    32 bytes per file instead of the document.
    """
    landed = TableSource(spark, source_dir).landed()
    grouped = landed.groupBy("city", "execution_date").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.count_distinct(F.sha2("body", 256)).alias("distinct_bodies"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return grouped.where(F.col("file_count") > 1).select(
        "city",
        "execution_date",
        F.col("file_count").cast("long"),
        F.col("distinct_bodies").cast("long"),
        "first_landed_at",
        "last_landed_at",
    )


def backfilled_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loadable files whose forecast day differs from the batch date they sit under."""
    inspected = landing.inspect_documents(TableSource(spark, source_dir).landed())
    first = F.get(F.col("times"), 0)
    prefix = F.substring(first, 1, 10)
    forecast_date = times.parse_iso_date(prefix)
    out = inspected.where(F.col("times").isNotNull()).select(
        "source_file",
        "city",
        "execution_date",
        forecast_date.alias("forecast_date"),
        prefix.alias("_prefix"),
    )
    out = out.where(F.col("forecast_date").isNotNull() & (F.col("_prefix") != F.col("execution_date")))
    days = F.datediff(F.col("forecast_date"), times.parse_iso_date(F.col("execution_date")))
    return out.select("source_file", "city", "execution_date", "forecast_date", days.cast("int").alias("days_behind"))


def envelope_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid-object files whose envelope city or batch date disagrees with the folder."""
    inspected = landing.inspect_documents(TableSource(spark, source_dir).landed()).where(F.col("is_object"))
    differs = ~F.col("metadata_city").eqNullSafe(F.col("city")) | ~F.col("metadata_execution_date").eqNullSafe(
        F.col("execution_date")
    )
    return inspected.where(differs).select(
        "source_file", "city", "execution_date", "metadata_city", "metadata_execution_date"
    )


def landing_bronze_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loadable files of configured sites: hours expected against raw rows and loads."""
    src = TableSource(spark, source_dir)
    files = landing.inspect_documents(landing.configured_only(src.landed(), src.sites()))
    files = files.where(F.col("status").isin("no_data", "ragged", "ok")).select(
        "source_file", F.when(F.col("times").isNotNull(), F.size("times")).otherwise(0).cast("long").alias("expected_rows")
    )
    per_load = src.raw().groupBy("source_file", "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_load.groupBy(F.col("source_file").alias("_file")).agg(
        F.sum("n").alias("raw_rows"), F.count(F.lit(1)).alias("raw_loads")
    )
    joined = files.join(per_file, F.col("source_file") == F.col("_file"), "left")
    raw_rows = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long")
    raw_loads = F.coalesce(F.col("raw_loads"), F.lit(0)).cast("long")
    return joined.select(
        "source_file",
        "expected_rows",
        raw_rows.alias("raw_rows"),
        raw_loads.alias("raw_loads"),
        (raw_rows != F.col("expected_rows") * raw_loads).alias("mismatch"),
    )


# Reference SQL (DuckDB) stating what the jobs above return.

CLASSIFIED_SQL = """
SELECT *,
  CASE WHEN blank THEN 'empty'
       WHEN NOT valid THEN 'invalid_json'
       WHEN top <> 'OBJECT' THEN 'not_object'
       WHEN (h IS NOT NULL AND h <> 'OBJECT') OR (tm IS NOT NULL AND tm <> 'ARRAY')
            OR (coalesce(n, 0) > 0 AND ((tt IS NOT NULL AND tt <> 'ARRAY') OR (ht IS NOT NULL AND ht <> 'ARRAY')))
         THEN 'null_container'
       WHEN h IS NULL OR tm IS NULL OR n = 0 THEN 'no_data'
       WHEN tt IS NULL OR ht IS NULL OR nt <> n OR nh <> n THEN 'ragged'
       ELSE 'ok' END AS status
FROM (
  SELECT *,
    json_array_length(CASE WHEN tm = 'ARRAY' THEN ob END, '$.hourly.time') AS n,
    json_array_length(CASE WHEN tt = 'ARRAY' THEN ob END, '$.hourly.temperature_2m') AS nt,
    json_array_length(CASE WHEN ht = 'ARRAY' THEN ob END, '$.hourly.relative_humidity_2m') AS nh
  FROM (
    SELECT *,
      json_type(jb) AS top,
      json_type(ob, '$.hourly') AS h,
      json_type(ob, '$.hourly.time') AS tm,
      json_type(ob, '$.hourly.temperature_2m') AS tt,
      json_type(ob, '$.hourly.relative_humidity_2m') AS ht,
      json_type(ob, '$.latitude') AS lat_t,
      json_type(ob, '$.longitude') AS lon_t
    FROM (
      SELECT *, coalesce(json_type(jb) = 'OBJECT', false) AS obj,
             CASE WHEN json_type(jb) = 'OBJECT' THEN jb END AS ob
      FROM (
        SELECT *, regexp_full_match(body, '[ \\t\\n\\r\\f\\v]*') AS blank,
               coalesce(json_valid(body), false) AS valid,
               CASE WHEN coalesce(json_valid(body), false) THEN body END AS jb
        FROM landed_forecasts) a) b) c) d
"""

VALIDATE_LANDING_FILES_SQL = f"""
SELECT source_file, status, CASE WHEN status IN ('ragged', 'ok') THEN n END AS hour_count
FROM ({CLASSIFIED_SQL}) k
"""

CONFIGURED_SQL = """
SELECT name, arg_min(latitude, site_id) AS clat, arg_min(longitude, site_id) AS clon
FROM weather_sites GROUP BY name
"""

RESOLVED_SQL = f"""
SELECT k.*,
  CASE WHEN lat_t IS NULL THEN 'configured' WHEN lat_t = 'NULL' THEN 'null' ELSE 'body' END AS latitude_from,
  CASE WHEN lon_t IS NULL THEN 'configured' WHEN lon_t = 'NULL' THEN 'null' ELSE 'body' END AS longitude_from,
  CASE WHEN lat_t IS NULL THEN s.clat WHEN lat_t = 'NULL' THEN NULL
       ELSE TRY_CAST(json_extract_string(ob, '$.latitude') AS DOUBLE) END AS latitude,
  CASE WHEN lon_t IS NULL THEN s.clon WHEN lon_t = 'NULL' THEN NULL
       ELSE TRY_CAST(json_extract_string(ob, '$.longitude') AS DOUBLE) END AS longitude
FROM ({CLASSIFIED_SQL}) k LEFT JOIN ({CONFIGURED_SQL}) s ON k.city = s.name
WHERE k.status IN ('no_data', 'ragged', 'ok')
"""

FLATTEN_HOURLY_SQL = f"""
SELECT source_file, city, execution_date, CAST(i AS BIGINT) AS position,
  json_extract_string(ob, '$.hourly.time[' || i || ']') AS time,
  TRY_CAST(json_extract_string(ob, '$.hourly.temperature_2m[' || i || ']') AS DOUBLE) AS temperature_2m,
  TRY_CAST(json_extract_string(ob, '$.hourly.relative_humidity_2m[' || i || ']') AS DOUBLE) AS relative_humidity_2m,
  latitude, longitude
FROM (SELECT *, unnest(range(CAST(coalesce(n, 0) AS BIGINT))) AS i FROM ({RESOLVED_SQL}) r) e
"""

LOCATIONS_TABLE_SQL = "SELECT site_id, name, latitude, longitude FROM weather_sites"

LANDING_MANIFEST_SQL = """
SELECT source_file, city, landed_at FROM landed_forecasts
WHERE execution_date = (SELECT max(execution_date) FROM landed_forecasts)
"""

MISSING_LOCATIONS_SQL = """
SELECT site_id, name FROM weather_sites
WHERE name NOT IN (SELECT city FROM landed_forecasts
                   WHERE execution_date = (SELECT max(execution_date) FROM landed_forecasts))
"""

MISSING_LOCATION_DAYS_SQL = """
WITH r AS (SELECT min(TRY_CAST(execution_date AS DATE)) AS lo, max(TRY_CAST(execution_date AS DATE)) AS hi
           FROM landed_forecasts),
     d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS execution_date FROM r)
SELECT s.site_id, s.name, d.execution_date FROM weather_sites s, d
WHERE NOT EXISTS (SELECT 1 FROM landed_forecasts l
                  WHERE l.city = s.name AND l.execution_date = strftime(d.execution_date, '%Y-%m-%d'))
"""

UNKNOWN_CITY_FILES_SQL = """
SELECT source_file, city, execution_date, landed_at FROM landed_forecasts
WHERE city NOT IN (SELECT name FROM weather_sites)
"""

COORDINATE_FALLBACKS_SQL = f"""
SELECT source_file, city, latitude, longitude, latitude_from, longitude_from
FROM ({RESOLVED_SQL}) r
WHERE city IN (SELECT name FROM weather_sites) AND (latitude_from <> 'body' OR longitude_from <> 'body')
"""

LANDING_RERUNS_SQL = """
SELECT city, execution_date, count(*) AS file_count, count(DISTINCT body) AS distinct_bodies,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landed_forecasts GROUP BY city, execution_date HAVING count(*) > 1
"""

BACKFILLED_FILES_SQL = f"""
SELECT source_file, city, execution_date, forecast_date,
       CAST(date_diff('day', TRY_CAST(execution_date AS DATE), forecast_date) AS INTEGER) AS days_behind
FROM (SELECT *, CASE WHEN regexp_full_match(substr(t0, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN TRY_CAST(substr(t0, 1, 10) AS DATE) END AS forecast_date
      FROM (SELECT *, json_extract_string(ob, '$.hourly.time[0]') AS t0
            FROM ({CLASSIFIED_SQL}) k WHERE status IN ('no_data', 'ragged', 'ok') AND n > 0) a) b
WHERE forecast_date IS NOT NULL AND substr(t0, 1, 10) <> execution_date
"""

ENVELOPE_MISMATCH_SQL = f"""
SELECT source_file, city, execution_date, metadata_city, metadata_execution_date
FROM (SELECT *,
        CASE WHEN json_type(ob, '$._metadata.city') = 'VARCHAR' THEN json_extract_string(ob, '$._metadata.city') END AS metadata_city,
        CASE WHEN json_type(ob, '$._metadata.execution_date') = 'VARCHAR'
             THEN json_extract_string(ob, '$._metadata.execution_date') END AS metadata_execution_date
      FROM ({CLASSIFIED_SQL}) k WHERE obj) m
WHERE metadata_city IS DISTINCT FROM city OR metadata_execution_date IS DISTINCT FROM execution_date
"""

LANDING_BRONZE_RECONCILIATION_SQL = f"""
SELECT f.source_file, f.expected_rows, coalesce(r.raw_rows, 0) AS raw_rows, coalesce(r.raw_loads, 0) AS raw_loads,
       coalesce(r.raw_rows, 0) <> f.expected_rows * coalesce(r.raw_loads, 0) AS mismatch
FROM (SELECT source_file, CAST(coalesce(n, 0) AS BIGINT) AS expected_rows FROM ({CLASSIFIED_SQL}) k
      WHERE status IN ('no_data', 'ragged', 'ok') AND city IN (SELECT name FROM weather_sites)) f
LEFT JOIN (SELECT source_file, count(*) AS raw_rows, count(DISTINCT ingested_at) AS raw_loads
           FROM raw_weather_hourly GROUP BY source_file) r ON f.source_file = r.source_file
"""


def site_grid_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast grid cells of each site; more than one means that its cell moved."""
    src = TableSource(spark, source_dir)
    return landing.grid_cells(src.landed(), src.sites())
