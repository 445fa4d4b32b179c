"""Ingest jobs: build requests, fetch forecasts, land them, report what landed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stratus.plans.load_jobs import LANDING_STORE
from stratus.sources import forecasts
from stratus.sources.tables import TableSource, Warehouse


def build_requests(spark: SparkSession, source_dir: str, base_url: str = forecasts.FORECAST_URL) -> DataFrame:
    """One forecast request URL per configured site."""
    sites = TableSource(spark, source_dir).sites()
    return forecasts.build_requests(sites, base_url).select("site_id", "name", "request_url")


def fetch_forecasts(
    spark: SparkSession,
    source_dir: str,
    transport: forecasts.Transport = forecasts.http_transport,
    base_url: str = forecasts.FORECAST_URL,
    concurrency: int | None = None,
    pauses: Sequence[float] = forecasts.RETRY_PAUSES_S,
) -> DataFrame:
    """Fetch every site's forecast in parallel; fails if a request fails even after the pauses.

    The responses are materialised once (checkpointed) so that later actions
    on the result never call the service again.
    """
    requests = forecasts.build_requests(TableSource(spark, source_dir).sites(), base_url)
    return forecasts.fetch(requests, transport, concurrency=concurrency, pauses=pauses).checkpoint(eager=True)


def land_raw_json(
    spark: SparkSession,
    source_dir: str,
    transport: forecasts.Transport = forecasts.http_transport,
    ds: str | None = None,
    warehouse: Warehouse | None = None,
    base_url: str = forecasts.FORECAST_URL,
) -> DataFrame:
    """Fetch and land every site's forecast under its city and batch-date folder.

    Returns the landed files of `ds` as the landing store holds them.
    """
    ds = ds or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")
    wh = warehouse or Warehouse.for_session(spark, "land_raw_json")
    responses = fetch_forecasts(spark, source_dir, transport, base_url)
    return forecasts.land(responses, wh.path(LANDING_STORE), ds, base_url)


def ingest_forecasts(
    spark: SparkSession,
    source_dir: str,
    transport: forecasts.Transport = forecasts.http_transport,
    ds: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Fetch and land today's forecast for every site; returns the landing manifest."""
    landed = land_raw_json(spark, source_dir, transport, ds=ds, warehouse=warehouse)
    return landed.select("source_file", "city", "execution_date", "landed_at")


BUILD_REQUESTS_SQL = """
SELECT site_id, name,
       'https://forecast.example.net/v1/forecast?latitude=' || CAST(latitude AS VARCHAR)
       || '&longitude=' || CAST(longitude AS VARCHAR)
       || '&hourly=temperature_2m%2Crelative_humidity_2m&forecast_days=1&timezone=auto' AS request_url
FROM weather_sites
"""
