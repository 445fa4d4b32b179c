"""The hourly layer: clean, type and deduplicate raw hourly rows.

Order of work (filter first, then dedup): rows with a NULL time, temperature
or humidity are dropped; rows whose time text is not a valid minute-precision
wall-clock time are quarantined; of the rest, the latest reading per city and
raw time text wins as a whole row.

Physical shape: rows are first spread by `(city, weather_date, time)`, then ranked, so
what a task sorts depends on the number of partitions and not on how many rows one
small compressed file holds. `weather_date` is a function of the time text, so it never
splits a dedup group. A hot city spreads over all its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import times

DEDUP_KEYS = ["city", "time"]
_RANK = "_rank"


def winner_order() -> list[Column]:
    """Latest load first; ties to the greater file, then greater values."""
    return [
        F.col("ingested_at").desc(),
        F.col("source_file").desc(),
        F.col("temperature_2m").desc(),
        F.col("relative_humidity_2m").desc(),
        F.col("latitude").desc(),
        F.col("longitude").desc(),
    ]


def is_complete() -> Column:
    """Time and both readings present; a NULL city does not matter."""
    return F.col("time").isNotNull() & F.col("temperature_2m").isNotNull() & F.col("relative_humidity_2m").isNotNull()


def complete_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with time and both readings present."""
    return raw.where(is_complete())


def with_recorded_at(df: DataFrame) -> DataFrame:
    """Parse the raw time once; later columns derive from this one value."""
    return df.withColumn("recorded_at", times.parse_wall_clock("time"))


def malformed_time_rows(raw: DataFrame) -> DataFrame:
    """Complete raw rows whose time text is malformed: the quarantine."""
    return with_recorded_at(complete_rows(raw)).where(F.col("recorded_at").isNull()).select(*schemas.RAW_COLUMNS)


def candidate_rows(raw: DataFrame) -> DataFrame:
    """Complete rows with a well-formed time, keyed for the dedup."""
    parsed = with_recorded_at(complete_rows(raw)).where(F.col("recorded_at").isNotNull())
    return parsed.withColumn("weather_date", F.to_date("recorded_at"))


def ranked_rows(raw: DataFrame) -> DataFrame:
    """Candidate rows with their rank within the (city, time) group, 1 = winner."""
    key = ["city", "weather_date", "time"]
    w = Window.partitionBy(*key).orderBy(*winner_order())
    return candidate_rows(raw).repartition(*key).withColumn(_RANK, F.row_number().over(w))


def to_hourly_columns(df: DataFrame) -> DataFrame:
    """Rename, type and project the ten hourly-layer columns."""
    return df.select(
        "city",
        "latitude",
        "longitude",
        "recorded_at",
        F.col("temperature_2m").cast("double").alias("temperature_celsius"),
        F.col("relative_humidity_2m").cast("double").alias("relative_humidity_pct"),
        "ingested_at",
        "source_file",
        "weather_date",
        F.hour("recorded_at").cast("long").alias("weather_hour"),
    )


def hourly_layer(raw: DataFrame) -> DataFrame:
    """The latest complete, well-formed reading per city and raw time text."""
    return to_hourly_columns(ranked_rows(raw).where(F.col(_RANK) == 1))


def superseded_rows(raw: DataFrame) -> DataFrame:
    """Complete, well-formed rows that lose the dedup, with the winner's load time.

    Every row of a group but one copy of its winner is listed.
    """
    w = Window.partitionBy("city", "weather_date", "time")
    ranked = ranked_rows(raw).withColumn("winner_ingested_at", F.max("ingested_at").over(w))
    return ranked.where(F.col(_RANK) > 1).select(*schemas.RAW_COLUMNS, "winner_ingested_at")


def hourly_for_dates(raw: DataFrame, start, end) -> DataFrame:
    """The hourly layer restricted to weather dates in [start, end].

    All raw rows of one (city, time) share a weather date, so rows outside the
    range cannot change a winner inside it. The date range is first applied as
    a range on the time text, which Parquet can skip row groups with, and then
    exactly on the parsed date.
    """
    start_s, end_s = str(start), str(end)
    narrowed = raw.where((F.col("time") >= F.lit(start_s)) & (F.col("time") < F.lit(end_s + "U")))
    out = hourly_layer(narrowed)
    return out.where(F.col("weather_date").between(F.lit(start_s).cast("date"), F.lit(end_s).cast("date")))


def days_of(raw: DataFrame) -> DataFrame:
    """The cities' days that raw rows can change: city and day, as the text that times start with."""
    return candidate_rows(raw).select("city", F.substring("time", 1, 10).alias("day")).distinct()


def of_days(raw: DataFrame, days: DataFrame) -> DataFrame:
    """The raw rows of some cities' days, as `days_of` lists them."""
    same = F.col("city").eqNullSafe(F.col("_city")) & (F.substring("time", 1, 10) == F.col("_day"))
    return raw.join(days.select(F.col("city").alias("_city"), F.col("day").alias("_day")), same, "left_semi")


def reading_versions(raw: DataFrame) -> DataFrame:
    """Every version of each city's hourly reading, with the time from which and until which it was current.

    At any moment the latest load's winner is current. So the winner of each load time is found first, then
    neighbours with equal values become one version.
    """
    key, values = ["city", "weather_date", "time"], ["temperature_2m", "relative_humidity_2m", "latitude", "longitude"]
    winner = F.max(F.struct("source_file", *values)).alias("winner")
    winners = candidate_rows(raw).groupBy(*key, "recorded_at", "ingested_at").agg(winner)
    in_time = Window.partitionBy(*key).orderBy("ingested_at")
    current = F.struct(*(F.col(f"winner.{c}") for c in values))
    marked = winners.withColumn("current", current).withColumn("before", F.lag("current").over(in_time))
    starts = marked.where(~F.col("current").eqNullSafe(F.col("before")))
    return starts.select(
        "city", "recorded_at", F.row_number().over(in_time).cast("long").alias("version"),
        F.col("current.temperature_2m").cast("double").alias("temperature_celsius"),
        F.col("current.relative_humidity_2m").cast("double").alias("relative_humidity_pct"),
        "current.latitude", "current.longitude",
        F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(in_time).alias("valid_to"),
    )
