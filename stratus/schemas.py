"""Fixed schemas and column orders of every layer.

The raw table is declared once and never evolves; the hourly and daily layers
are defined by their projections and listed here so that every job returns the
same columns in the same order.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS = [
    "city",
    "latitude",
    "longitude",
    "time",
    "temperature_2m",
    "relative_humidity_2m",
    "ingested_at",
    "source_file",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("time", T.StringType()),
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("relative_humidity_2m", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

HOURLY_COLUMNS = [
    "city",
    "latitude",
    "longitude",
    "recorded_at",
    "temperature_celsius",
    "relative_humidity_pct",
    "ingested_at",
    "source_file",
    "weather_date",
    "weather_hour",
]

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("temperature_celsius", T.DoubleType()),
        T.StructField("relative_humidity_pct", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("weather_date", T.DateType()),
        T.StructField("weather_hour", T.LongType()),
    ]
)

DAILY_COLUMNS = [
    "city",
    "weather_date",
    "latitude",
    "longitude",
    "min_temp_celsius",
    "max_temp_celsius",
    "avg_temp_celsius",
    "min_humidity_pct",
    "max_humidity_pct",
    "avg_humidity_pct",
    "record_count",
    "last_ingested_at",
]

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("weather_date", T.DateType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("min_temp_celsius", T.DoubleType()),
        T.StructField("max_temp_celsius", T.DoubleType()),
        T.StructField("avg_temp_celsius", T.DoubleType()),
        T.StructField("min_humidity_pct", T.DoubleType()),
        T.StructField("max_humidity_pct", T.DoubleType()),
        T.StructField("avg_humidity_pct", T.DoubleType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("last_ingested_at", T.TimestampType()),
    ]
)

LANDED_COLUMNS = ["source_file", "city", "execution_date", "landed_at", "size_bytes", "body"]

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("execution_date", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

SITE_COLUMNS = ["site_id", "name", "latitude", "longitude", "timezone", "elevation_m", "added_at"]

SITE_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

# Landed-file statuses. The first four make a file unloadable.
BAD_STATUSES = ["empty", "invalid_json", "not_object", "null_container"]
LOADABLE_STATUSES = ["no_data", "ragged", "ok"]
