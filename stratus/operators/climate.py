"""Longer views of the readings: monthly figures, seasonal baselines, and dates on which a city's level shifts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = {0: "city_month", 1: "city", 2: "month", 3: "total"}  # by Spark's grouping id of (city, month)

YEAR_DAYS = 365.25
LEAST_DAYS = 30
TERMS = ["level", "year_cos", "year_sin", "day_cos", "day_sin"]
LEAST_SPREAD = 1e-9  # below this share of the greatest eigenvalue, the readings don't determine all coefficients

PENALTY = 100.0


def monthly_report(table: DataFrame) -> DataFrame:
    """Figures per city and month with totals per city, per month and overall, in one pass over the daily table.

    A day that is split over several coordinates counts once. Means are weighted by readings.
    """
    readings = F.col("record_count").cast("decimal(8,0)")

    def weighted(mean: str) -> Column:
        return F.sum(F.col(mean).cast("decimal(14,2)") * readings).alias(mean)

    days = table.groupBy("city", "weather_date").agg(
        F.sum("record_count").alias("readings"),
        F.min("min_temp_celsius").alias("coldest"),
        F.max("max_temp_celsius").alias("hottest"),
        weighted("avg_temp_celsius"),
        weighted("avg_humidity_pct"),
    )
    days = days.withColumn("month", F.trunc("weather_date", "month"))

    def mean(total: str) -> Column:
        exact = F.sum(total).cast("decimal(28,2)") / F.sum("readings").cast("decimal(16,0)")
        return F.round(exact, 2).cast("double")

    city, month = F.col("city"), F.col("month")
    latest_last = F.struct("hottest", (-F.unix_date("weather_date")).alias("day"))
    found = days.groupingSets([[city, month], [city], [month], []], city, month).agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.sum("readings").alias("reading_count"),
        F.count("*").alias("day_count"),
        F.count_if(F.col("readings") == 24).alias("complete_day_count"),
        F.min("coldest").alias("min_temp_celsius"),
        F.max(latest_last).alias("hottest_day"),
        mean("avg_temp_celsius").alias("mean_temp_celsius"),
        mean("avg_humidity_pct").alias("mean_humidity_pct"),
    )
    level = F.create_map(*(F.lit(x) for pair in LEVELS.items() for x in pair))[F.col("grouping")]
    return found.select(
        level.alias("level"), "city", "month", "reading_count", "day_count", "complete_day_count", "min_temp_celsius",
        F.col("hottest_day.hottest").alias("max_temp_celsius"),
        F.date_from_unix_date(-F.col("hottest_day.day")).alias("hottest_date"),
        "mean_temp_celsius", "mean_humidity_pct",
    )


def seasonal_baseline(layer: DataFrame) -> DataFrame:
    """Each city's normal temperature as a yearly and a daily wave around a level, by least squares.

    The sums that least squares needs are added up per city and day, then per city, so only one small
    row per city is solved. Cities with readings on too few days, or at too few times to tell the waves
    apart, have no row. Sentinels below absolute zero don't count.
    """
    year = F.unix_date("weather_date") * (2 * math.pi / YEAR_DAYS)
    day = F.col("weather_hour") * (2 * math.pi / 24)
    terms = [F.lit(1.0), F.cos(year), F.sin(year), F.cos(day), F.sin(day), F.col("temperature_celsius")]
    sums = {f"s{i}{j}": terms[i] * terms[j] for i in range(6) for j in range(i, 6)}
    readings = layer.where("temperature_celsius >= -273.15")
    by_day = readings.groupBy("city", "weather_date").agg(*(F.sum(x).alias(name) for name, x in sums.items()))
    by_city = by_day.groupBy("city").agg(F.count("*").alias("days"), *(F.sum(name).alias(name) for name in sums))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                products = np.array([[getattr(row, f"s{min(i, j)}{max(i, j)}") for j in range(6)] for i in range(6)])
                spread = np.linalg.eigvalsh(products[:5, :5])
                if spread[0] <= LEAST_SPREAD * spread[-1] or products[0, 0] <= 5:
                    continue
                found = np.linalg.solve(products[:5, :5], products[:5, 5])
                left = products[5, 5] - found @ products[:5, 5]
                rows.append((row.city, round(products[0, 0]), *found, math.sqrt(max(left, 0) / (products[0, 0] - 5))))
            yield pd.DataFrame(rows, columns=["city", "reading_count", *TERMS, "residual_stddev"])

    schema = "city string, reading_count bigint, " + ", ".join(f"{term} double" for term in [*TERMS, "residual_stddev"])
    return by_city.where(F.col("days") >= LEAST_DAYS).mapInPandas(solve, schema)


def segment_starts(x: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series so that squared distances from the segments' means plus a penalty for each are least.

    From the last day back, the best way to cut all days from each one on is found from the sums of
    the days before. Among equal totals fewer segments win, then earlier starts.
    """
    n = len(x)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x - x.mean(), (x - x.mean()) ** 2))
    least, segments, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        inside = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(inside, 0) + penalty + least[ends]
        close = np.flatnonzero(total <= total.min() + 1e-9 * max(1.0, abs(total.min())))
        best = close[np.argmin(segments[ends[close]])]
        least[start], segments[start], following[start] = total[best], segments[ends[best]] + 1, ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def level_shifts(days: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Each city's stretches of days at one level, from its daily mean temperatures.

    A city's series has one number per day, so the calendar bounds what one task holds.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("weather_date")
        x = series["mean_temp_celsius"].to_numpy(float)
        starts = np.array(segment_starts(x, penalty))
        ends = np.append(starts[1:], len(x))
        levels = np.array([x[a:b].mean() for a, b in zip(starts, ends)])
        dates = series["weather_date"].to_numpy()
        found = {"city": series["city"].iloc[0], "start_date": dates[starts], "end_date": dates[ends - 1], "day_count": ends - starts}
        return pd.DataFrame(found | {"level_celsius": levels, "shift_celsius": np.diff(levels, prepend=np.nan)})

    schema = "city string, start_date date, end_date date, day_count bigint, level_celsius double, shift_celsius double"
    found = days.select("city", "weather_date", "mean_temp_celsius").groupBy("city").applyInPandas(cut, schema)
    return found.withColumn("shift_celsius", F.nanvl("shift_celsius", F.lit(None).cast("double")))
