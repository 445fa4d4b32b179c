"""Builders for small hand-made tables used by the tests."""

from __future__ import annotations

import datetime as dt

from stratus import schemas

UTC = dt.timezone.utc


def at(hhmm: str, day: str = "2026-06-25") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{hhmm}:00").replace(tzinfo=UTC)


def raw(spark, rows):
    """Raw hourly rows: (city, lat, lon, time, temp, hum, ingested_at, source_file)."""
    return spark.createDataFrame(rows, schemas.RAW_SCHEMA)


def sites(spark, names_coords):
    data = [
        (i + 1, n, lat, lon, None, None, at("00:00", "2024-01-01"))
        for i, (n, lat, lon) in enumerate(names_coords)
    ]
    return spark.createDataFrame(data, schemas.SITE_SCHEMA)


def landed(spark, rows):
    """Landed files: (source_file, city, execution_date, body)."""
    data = [(f, c, d, at("00:05", d), len(b.encode("utf-8")), b) for f, c, d, b in rows]
    return spark.createDataFrame(data, schemas.LANDED_SCHEMA)
