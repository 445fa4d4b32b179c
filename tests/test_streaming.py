"""Streaming jobs: several micro-batches, restarts, and equality with the batch layers."""

from __future__ import annotations

import os
from stratus.streaming import jobs as streaming_jobs
from stratus.sources.tables import Warehouse


def _split_raw(spark, folder: str, target: str, parts: int = 4) -> None:
    raw = spark.read.parquet(os.path.join(folder, "raw_weather_hourly.parquet"))
    raw.repartition(parts).write.parquet(target)


def test_landing_stream_restart_adds_nothing(spark, sf0001, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    first = streaming_jobs.stream_landing_to_bronze(spark, sf0001, warehouse=wh).count()
    second = streaming_jobs.stream_landing_to_bronze(spark, sf0001, warehouse=wh).count()
    assert first > 0 and first == second
