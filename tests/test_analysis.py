"""Outages, matching, baselines, level shifts and drift, on rows worked out by hand or against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from stratus.operators import climate, drift, hourly, landing, matching, series
from tests.rows import at, landed, raw, sites

DAY = dt.date(2026, 6, 25)


def reading(city: str | None, time: str, temp: float = 20.0, loaded: str = "01:00", file: str = "f", hum: float = 50.0, lat: float | None = 1.0):
    return (city, lat, 2.0, time, temp, hum, at(loaded), file)


def test_outages_run_over_midnight_and_whole_days(spark):
    times = ["2026-06-25T21:00", "2026-06-25T22:30", "2026-06-26T02:00", "2026-06-26T03:59", "2026-06-29T03:00"]
    rows = [reading("norvale", t) for t in times] + [reading(None, "2026-06-25T01:00"), reading(None, "2026-06-25T03:00"), reading("whole", times[0])]
    found = series.outages(hourly.hourly_layer(raw(spark, rows))).orderBy("first_missing").collect()
    hour = lambda text: dt.datetime.fromisoformat(text)
    assert [tuple(r) for r in found] == [
        (None, hour("2026-06-25T02:00"), hour("2026-06-25T02:00"), 1),
        ("norvale", hour("2026-06-25T23:00"), hour("2026-06-26T01:00"), 3),
        ("norvale", hour("2026-06-26T04:00"), hour("2026-06-29T02:00"), 71),
    ]


def test_values_that_come_back_are_a_new_version(spark):
    loads = [("01:00", 20.0, None), ("02:00", 20.0, None), ("03:00", 21.0, None), ("04:00", 20.0, None), ("05:00", 20.0, 1.0)]
    rows = [reading("norvale", "2026-06-25T00:00", temp, loaded, lat=lat) for loaded, temp, lat in loads]
    rows += [reading("norvale", "2026-06-25T00:00", 99.0, "03:00", file="e"), reading("norvale", "2026-06-25T00:00", None, "06:00")]
    found = hourly.reading_versions(raw(spark, rows)).orderBy("version").collect()
    utc = lambda moment: moment and moment.astimezone(dt.timezone.utc).strftime("%H:%M")
    assert [(r.version, r.temperature_celsius, r.latitude, utc(r.valid_from), utc(r.valid_to)) for r in found] == [
        (1, 20.0, None, "01:00", "03:00"), (2, 21.0, None, "03:00", "04:00"), (3, 20.0, None, "04:00", "05:00"), (4, 20.0, 1.0, "05:00", None),
    ]


def test_newest_file_before_each_load(spark):
    """Ties, a file landed at the very moment, months without files, and loads before the first file."""
    moments = {"early": "2026-01-01", "same": "2026-02-03", "late": "2026-05-09"}
    loads = [("norvale", name, at("12:00", day)) for name, day in moments.items()] + [(None, "none", at("12:00"))]
    files = [("norvale", "a", at("12:00", "2026-02-03")), ("norvale", "b", at("12:00", "2026-02-03")), ("norvale", "c", at("12:01", "2026-05-09"))]
    found = matching.newest_file_before(
        spark.createDataFrame(loads, "city string, source_file string, ingested_at timestamp"),
        spark.createDataFrame(files, "city string, source_file string, landed_at timestamp"),
    )
    assert {r.source_file: (r.newest_file, r.source_age_hours) for r in found.collect()} == {
        "early": (None, None), "same": ("b", 0.0), "late": ("b", 95 * 24.0), "none": (None, None),
    }


def test_nearest_sites_equal_comparing_all(spark):
    rng = random.Random(6)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)] + [(0.0, 180.0), (10.0, -180.0), (90.0, 5.0), (-90.0, 0.0)]
    names = [(f"site{n}", rng.uniform(-60, 75), rng.uniform(-180, 180)) for n in range(40)] + [("edge", 0.0, -179.9), ("twin", 0.0, -179.9)]

    def km(a, b):
        (p, q), (r, s) = [[math.radians(v) for v in x] for x in (a, b)]
        return 12742 * math.asin(min(1, math.sqrt(math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2)))

    documents = spark.createDataFrame([(str(n), "edge", *place) for n, place in enumerate(places)], "source_file string, city string, latitude double, longitude double")
    found = {int(r.source_file): r for r in matching.misplaced(documents, sites(spark, names)).collect()}
    for n, place in enumerate(places):
        nearest, site_id = min((round(km(place, s[1:]), 9), k + 1) for k, s in enumerate(names))
        own = km(place, names[40][1:])
        assert (n in found) == (own - nearest > 0.001)
        if n in found:
            assert found[n].nearest_site_id == site_id and found[n].nearest_km == pytest.approx(nearest) and found[n].own_km == pytest.approx(own)
    assert matching.misplaced(documents.limit(0), sites(spark, names)).count() == 0


def test_fields_of_documents(spark):
    """Made-up documents: a repeated key, odd keys, nested arrays, and texts that aren't one JSON value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # as reading the landed files does
    bodies = ['{"a": 1, "a": [1, null, [true]], "b c.d": {}}', ' {"a": "x"}', "[]", "7", "", '{"a": 1} x', "{"]
    rows = [(f"f{n}", "norvale", f"2026-06-2{n}", body) for n, body in enumerate(bodies)]
    found = {(r.path, r.json_type): (r.document_count, r.value_count) for r in landing.document_fields(landed(spark, rows)).collect()}
    assert found == {
        ("$", "object"): (2, 2), ("$", "array"): (1, 1), ("$", "number"): (1, 1), ("$.a", "array"): (1, 1), ("$.a", "string"): (1, 1),
        ("$.a[]", "number"): (1, 1), ("$.a[]", "null"): (1, 1), ("$.a[]", "array"): (1, 1), ("$.a[][]", "boolean"): (1, 1), ("$.b c.d", "object"): (1, 1),
    }


def test_baselines_equal_least_squares(spark):
    rng = random.Random(2)
    days = [DAY + dt.timedelta(days=3 * n) for n in range(60)]
    rows = {"norvale": [(d, rng.randrange(24), rng.gauss(10, 5)) for d in days for _ in range(5)], "one hour": [(d, 12, 1.0) for d in days],
            "few days": [(d, h, 1.0 * h) for d in days[:29] for h in range(24)]}
    layer = spark.createDataFrame([(city, *row) for city, own in rows.items() for row in [*own, (DAY, 3, -999.0)]],
                                  "city string, weather_date date, weather_hour long, temperature_celsius double")
    found = climate.seasonal_baseline(layer).collect()
    assert [r.city for r in found] == ["norvale"]
    year = np.array([2 * math.pi * (d - dt.date(1970, 1, 1)).days / 365.25 for d, _, _ in rows["norvale"]])
    day = np.array([2 * math.pi * h / 24 for _, h, _ in rows["norvale"]])
    a, y = np.column_stack([np.ones(300), np.cos(year), np.sin(year), np.cos(day), np.sin(day)]), np.array([t for *_, t in rows["norvale"]])
    expected, rest, *_ = np.linalg.lstsq(a, y)
    assert tuple(found[0])[1:] == pytest.approx((300, *expected, math.sqrt(rest[0] / 295)))


def test_series_are_cut_where_it_costs_least():
    rng = random.Random(5)
    for _ in range(60):
        x = np.array([float(rng.choice([0, 0, 3, 9])) for _ in range(rng.randint(1, 9))])
        ways = []
        for cuts in itertools.product([False, True], repeat=len(x) - 1):
            starts = [0, *(k + 1 for k, cut in enumerate(cuts) if cut)]
            parts = [x[a:b] for a, b in zip(starts, [*starts[1:], len(x)])]
            ways.append((round(sum(((p - p.mean()) ** 2).sum() + 8 for p in parts), 6), len(starts), starts))
        assert climate.segment_starts(x, 8.0) == min(ways)[2]


def test_planted_shift_is_found_on_its_day(spark):
    days = [("norvale", DAY + dt.timedelta(days=n), 10.0 if n < 40 else 16.0) for n in range(90)] + [(None, DAY, 4.0)]
    found = climate.level_shifts(spark.createDataFrame(days, "city string, weather_date date, mean_temp_celsius double")).orderBy("start_date", "city").collect()
    later = DAY + dt.timedelta(days=40)
    assert [(r.city, r.start_date, r.day_count, r.level_celsius, r.shift_celsius) for r in found] == [
        (None, DAY, 1, 4.0, None), ("norvale", DAY, 40, 10.0, None), ("norvale", later, 50, 16.0, 6.0),
    ]


def test_drift_is_measured_within_the_stated_error(spark):
    rng = random.Random(1)
    rows = [("norvale", 1.0, 2.0, "t", rng.gauss(day / 5, 3), None if day else 40.0, at("12:00", str(DAY + dt.timedelta(days=day))), "f")
            for day in [0, 1, 2, 30, 31, 40] for _ in range(4000)]
    values = defaultdict(list)
    for row in rows:
        values[row[6].date()].append(row[4])
    found = {(r.load_date, r.metric): r for r in drift.reading_drift(drift.load_summaries(raw(spark, rows))).collect()}
    assert len(found) == 7 and found[DAY, "relative_humidity_2m"].p50 == 40.0
    for day, own in values.items():
        r = found[day, "temperature_2m"]
        before = [v for other, vs in values.items() if 1 <= (day - other).days <= 30 for v in vs]
        assert (r.value_count, r.trailing_count) == (len(own), len(before))
        for among, prefix in ((own, ""), (before, "trailing_")):
            for name, q in drift.QUANTILES.items():
                value = r[prefix + name]
                assert (value is None) == (not among)
                if among:
                    assert value in among and sum(v < value for v in among) / len(among) <= q + 0.01
                    assert sum(v <= value for v in among) / len(among) >= q - 0.01
