"""Temperature anomalies and grid cells, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from stratus.operators import daily, landing
from tests import rows


def test_anomalies_use_the_calendar_days_before(spark):
    day = dt.date(2026, 3, 1)
    data = [("a", day + dt.timedelta(k), t, n) for k, t, n in [(0, 10.0, 24), (1, 12.0, 24), (2, 20.0, 18), (2, 12.0, 6), (32, 5.0, 24)]]
    table = spark.createDataFrame(data, "city string, weather_date date, avg_temp_celsius double, record_count long")
    found = {(r.weather_date - day).days: tuple(r)[2:] for r in daily.temperature_anomalies(table).collect()}
    assert found == {
        0: (10.0, 0, None, None, None),
        1: (12.0, 1, 10.0, None, None),
        2: (18.0, 2, 11.0, 1.414214, True),
        32: (5.0, 1, 18.0, None, None),
    }


def test_cells_come_from_numbers_only(spark):
    bodies = [
        '{"latitude": 21.5, "longitude": 3}', '{"latitude": 21.50, "longitude": 3.0}', '{"latitude": 1, "latitude": 21.625, "longitude": 3}',
        '{"latitude": "21.5", "longitude": 3}', '{"latitude": null, "longitude": 3}', '{"longitude": 3}', '[21.5, 3]', '{"latitude": 21.5', "",
    ]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    landed = rows.landed(spark, [(f"f{k}", "a", f"2026-06-0{k + 1}", b) for k, b in enumerate(bodies)])
    found = landing.grid_cells(landed, rows.sites(spark, [("a", 1.0, 2.0), ("b", 1.0, 2.0)]))
    assert sorted(tuple(r)[:5] + (r.site_cells,) for r in found.collect()) == [(1, "a", 21.5, 3.0, 2, 2), (1, "a", 21.625, 3.0, 1, 2)]
