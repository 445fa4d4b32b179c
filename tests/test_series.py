"""Gap-free series, the UTC network view and restated daily figures, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from stratus import schemas
from stratus.operators import hourly
from stratus.operators.series import network_hours, regular_series
from stratus.plans import daily_jobs
from tests.rows import UTC, at, raw


def _row(city, time, temp, loaded="01:00", lat=1.0):
    return (city, lat, 2.0, f"2026-06-25T{time}", temp, 50.0, at(loaded), "f")


def test_missing_hours_are_interpolated(spark):
    rows = [_row("a", "00:00", 10.0), _row("a", "00:30", 13.0), _row("a", "03:00", 18.0), _row(None, "05:30", 1.0), _row("b", "04:00", 7.0)]
    got = regular_series(hourly.hourly_layer(raw(spark, rows))).orderBy("city", "recorded_at").collect()
    assert [(r.city, r.recorded_at.hour, r.temperature_celsius, r.gap_minutes) for r in got] == [
        ("a", 0, 10.0, 0), ("a", 1, 14.0, 150), ("a", 2, 16.0, 150), ("a", 3, 18.0, 0), ("b", 4, 7.0, 0),
    ]


def test_local_readings_on_the_utc_clock(spark):
    zones = [(1, "a", "+05:30"), (2, "b", "-01:00"), (3, "c", None), (4, "a", "+00:00"), (5, "d", "+05:30")]
    sites = spark.createDataFrame([(i, n, 0.0, 0.0, z, None, at("00:00")) for i, n, z in zones], schemas.SITE_SCHEMA)
    rows = [_row("a", "07:00", 20.0), _row("b", "00:00", 15.25), _row("c", "01:00", 99.0), _row("d", "07:00", 20.0), _row("x", "01:00", 99.0)]
    got = network_hours(hourly.hourly_layer(raw(spark, rows)), sites)
    assert got.selectExpr("unix_seconds(utc_hour)", "* except (utc_hour)").collect() == [
        (int(dt.datetime(2026, 6, 25, 1, tzinfo=UTC).timestamp()), 3, 18.42, "a", 20.0, "b", 15.25)
    ]


def test_restated_days(spark, scratch_dir):
    rows = [
        _row("same", "00:00", 10.0), _row("same", "00:00", 10.0, "03:00"),
        _row("changed", "00:00", 10.0), _row("changed", "00:00", 11.0, "03:00"),
        _row("moved", "00:00", 10.0), _row("moved", "00:00", 10.0, "03:00", lat=5.0),
        _row(None, "00:00", 10.0, "03:00"),
    ]
    raw(spark, rows).write.parquet(f"{scratch_dir}/raw_weather_hourly.parquet")
    got = daily_jobs.daily_restatements(spark, scratch_dir, since="2026-06-25 02:00:00")
    assert {(r.city, r.latitude, r.change, r.old_avg_temp_celsius, r.new_avg_temp_celsius) for r in got.collect()} == {
        ("changed", 1.0, "changed", 10.0, 11.0), ("moved", 1.0, "removed", 10.0, None),
        ("moved", 5.0, "added", None, 10.0), (None, 1.0, "added", None, 10.0),
    }
    # 60 days before the latest load there was nothing, so the four rows of today's table are new.
    assert {r.change for r in daily_jobs.daily_restatements(spark, scratch_dir).collect()} == {"added"}
    assert daily_jobs.daily_restatements(spark, scratch_dir).count() == 4
