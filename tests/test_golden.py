"""Hand-worked Bronze -> hourly -> daily case, checks and the gate (readings made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from stratus.operators import daily, hourly
from stratus.plans.daily_jobs import DAILY_TABLE
from tests.rows import at, raw, sites

GOLDEN = [
    ("norvale", 17.375, 78.5, "2026-06-25T00:00", 24.0, 80.0, at("00:01"), "f1"),
    ("norvale", 17.375, 78.5, "2026-06-25T00:00", 25.0, 82.0, at("06:00"), "f2"),
    ("norvale", 17.375, 78.5, "2026-06-25T01:00", 23.5, 85.0, at("00:01"), "f1"),
    ("norvale", 17.375, 78.5, "2026-06-25T01:00", None, 86.0, at("06:00"), "f2"),
    ("norvale", 17.375, 78.5, "2026-06-25T02:00", 22.0, 90.0, at("00:01"), "f1"),
    ("norvale", 17.375, 78.5, None, 21.0, 91.0, at("00:01"), "f1"),
    ("tarnwick", 19.125, 72.875, "2026-06-25T23:00", 28.0, 75.0, at("00:01"), "f3"),
    ("tarnwick", 19.0, 72.875, "2026-06-25T22:00", 29.0, 70.0, at("06:00"), "f4"),
    ("tarnwick", 19.125, 72.875, "2026-06-26T00:00", 27.0, None, at("00:01"), "f3"),
    ("quillport", 13.0, 77.625, "2026-06-25T00:00", 20.0, 60.0, at("00:01"), "f5"),
    ("quillport", 13.0, 77.625, "2026-06-25T00:00", 21.0, 61.0, at("00:01"), "f6"),
    ("pune", 18.5, 73.875, "2026-06-25T00:00", 26.0, 65.0, at("00:01"), "f7"),
    ("pune", 18.5, 73.875, "2026-06-25T01:00", 26.01, 66.0, at("00:01"), "f7"),
]
SITES = [("norvale", 11.38, 64.48), ("quillport", 14.97, 63.59), ("tarnwick", 21.08, 58.88)]


def test_hourly_keeps_latest_complete_rows(spark):
    layer = hourly.hourly_layer(raw(spark, GOLDEN))
    kept = sorted((r.city, r.source_file, r.temperature_celsius) for r in layer.collect())
    assert kept == sorted(
        [
            ("norvale", "f2", 25.0),
            ("norvale", "f1", 23.5),
            ("norvale", "f1", 22.0),
            ("tarnwick", "f3", 28.0),
            ("tarnwick", "f4", 29.0),
            ("quillport", "f6", 21.0),
            ("pune", "f7", 26.0),
            ("pune", "f7", 26.01),
        ]
    )
    row = layer.where("city = 'norvale' AND weather_hour = 2").first()
    assert row.recorded_at == dt.datetime(2026, 6, 25, 2, 0)
    assert row.weather_date == dt.date(2026, 6, 25)


def test_daily_rollup_values(spark):
    table = daily.daily_table(hourly.hourly_layer(raw(spark, GOLDEN)))
    got = {(r.city, r.latitude): r for r in table.collect()}
    assert len(got) == 5
    h = got[("norvale", 17.375)]
    assert (h.min_temp_celsius, h.max_temp_celsius, h.avg_temp_celsius) == (22.0, 25.0, 23.5)
    assert (h.min_humidity_pct, h.max_humidity_pct, h.avg_humidity_pct, h.record_count) == (82.0, 90.0, 85.67, 3)
    assert h.last_ingested_at.replace(tzinfo=None) == dt.datetime(2026, 6, 25, 6, 0)
    assert got[("tarnwick", 19.0)].record_count == 1 and got[("tarnwick", 19.125)].record_count == 1
    p = got[("pune", 18.5)]
    assert (p.avg_temp_celsius, p.avg_humidity_pct, p.record_count) == (26.01, 65.5, 2)


def test_half_way_means_round_away_from_zero(spark):
    rows = [
        ("c", 1.0, 1.0, f"2026-01-01T0{i}:00", t, 50.0, at("00:01"), "f") for i, t in enumerate([1.0, 1.01])
    ] + [("n", 1.0, 1.0, f"2026-01-01T0{i}:00", t, 50.0, at("00:01"), "f") for i, t in enumerate([-1.0, -1.01])]
    table = daily.daily_table(hourly.hourly_layer(raw(spark, rows)))
    means = {r.city: r.avg_temp_celsius for r in table.collect()}
    assert means == {"c": 1.01, "n": -1.01}


def test_malformed_times_are_quarantined(spark):
    rows = [
        ("c", 1.0, 1.0, t, 1.0, 1.0, at("00:01"), "f")
        for t in ["2026-02-30T01:00", "2026-01-01T24:00", " 2026-01-01T01:00", "2026-01-01T01:00:00",
                  "２０２６-01-01T01:00", "2026-1-1T1:00", "2026-01-01T01:00\n", "2026-01-01T01:00"]
    ]
    df = raw(spark, rows)
    assert hourly.hourly_layer(df).count() == 1
    assert hourly.malformed_time_rows(df).count() == 7
