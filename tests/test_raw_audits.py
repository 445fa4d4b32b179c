"""Audits of the raw table on a few hand-worked readings."""

from __future__ import annotations

from stratus.operators import hourly
from tests.rows import at, raw


def test_every_losing_reading_is_listed_with_its_winner(spark):
    def reading(city, temp, loaded, file="a", hum=50.0, time="2026-06-25T01:00"):
        return (city, 1.0, 2.0, time, temp, hum, at(loaded), file)

    rows = [
        reading("X", 10.0, "01:00"), reading("X", 11.0, "02:00"), reading("X", None, "03:00"),  # incomplete: neither wins nor loses
        reading("Y", 10.0, "01:00", "a"), reading("Y", 9.0, "01:00", "b"),  # a tie goes to the greater file
        reading("Z", 5.0, "01:00"), reading("Z", 5.0, "01:00"),  # of equal winners, one is listed
        reading(None, 1.0, "01:00"), reading(None, 2.0, "04:00"),
        reading("X", 1.0, "01:00", time="2026-06-25 01:00"), reading("W", 1.0, "01:00"),
    ]
    found = hourly.superseded_rows(raw(spark, rows)).selectExpr(
        "city", "temperature_2m", "source_file", "date_format(winner_ingested_at, 'HH:mm')"
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("X", 10.0, "a", "02:00"), ("Y", 10.0, "a", "01:00"), ("Z", 5.0, "a", "01:00"), (None, 1.0, "a", "04:00")], key=str
    )
