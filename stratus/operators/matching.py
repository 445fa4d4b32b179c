"""Matching by time and by place: the newest file before each load, and the site nearest to each document."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

EARTH_RADIUS_KM = 6371.0
LEAST_GAIN_KM = 0.001
FIRST_CELL, LARGEST_CELL = 1 / 64, 2.0  # edges of cubes, in radii of the sphere; no two places are more than 2 apart


def newest_file_before(loads: DataFrame, files: DataFrame) -> DataFrame:
    """Add to each load the newest file that had landed for its city by then, if any.

    Loads and files are put in order of time together, and each city's newest file so far is carried on. That happens
    month by month, so a city with many loads isn't one task's work; one row per month hands on what came before.
    """
    file = F.struct("landed_at", "source_file")
    events = (
        loads.select("city", "source_file", "ingested_at", F.col("ingested_at").alias("moment"), F.lit(None).cast("struct<landed_at:timestamp,source_file:string>").alias("file"))
        .unionByName(files.select("city", F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("timestamp").alias("ingested_at"), F.col("landed_at").alias("moment"), file.alias("file")))
        .withColumn("month", F.trunc("moment", "month"))
    )
    months = events.where("city is not null").groupBy("city", "month").agg(F.max("file").alias("newest"))
    earlier = Window.partitionBy("city").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("city", "month", F.max("newest").over(earlier).alias("before"))
    # A range takes in whatever has the same moment.
    so_far = Window.partitionBy("city", "month").orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = events.withColumn("newest", F.max("file").over(so_far)).where("ingested_at is not null")
    found = carried.join(months, ["city", "month"], "left")
    newest = F.when(F.col("city").isNotNull(), F.coalesce("newest", "before"))
    found = found.select("city", "source_file", "ingested_at", newest.alias("newest"))
    age = (F.unix_micros("ingested_at") - F.unix_micros("newest.landed_at")) / 3_600_000_000
    return found.select(
        "city", "source_file", "ingested_at", F.col("newest.source_file").alias("newest_file"),
        F.col("newest.landed_at").alias("newest_landed_at"), age.alias("source_age_hours"),
    )


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_a - lon_b) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def _cube(latitude: str, longitude: str, edge: float) -> list[Column]:
    """The cube around a place on the sphere; places that are near each other are so in space too, at any meridian."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.floor(v / edge) for v in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_sites(places: DataFrame, sites: DataFrame) -> DataFrame:
    """The nearest site of each (latitude, longitude); ties go to the least site_id.

    Places look in their own cube and those around it. A site found within one edge is surely the nearest; all
    other places look again with cubes twice as large.
    """
    found, edge = [], FIRST_CELL
    left = places.select("latitude", "longitude").distinct().checkpoint()
    while edge <= LARGEST_CELL and not (found and left.isEmpty()):
        held = sites.select(
            F.col("site_id").alias("nearest_site_id"), F.col("name").alias("nearest_name"), F.col("latitude").alias("_lat"),
            F.col("longitude").alias("_lon"), *(c.alias(n) for c, n in zip(_cube("latitude", "longitude", edge), "xyz")),
        )
        around = left
        for axis, cell in zip("xyz", _cube("latitude", "longitude", edge)):
            around = around.withColumn(axis, F.explode(F.array(cell - 1, cell, cell + 1)))
        km = distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
        best = around.join(held, ["x", "y", "z"]).groupBy("latitude", "longitude").agg(
            F.min(F.struct(km.alias("nearest_km"), "nearest_site_id", "nearest_name")).alias("nearest")
        )
        # The straight line through the sphere decides what an edge reaches.
        reach = 2 * F.sin(F.col("nearest.nearest_km") / (2 * EARTH_RADIUS_KM)) <= edge
        best = best.where(reach if edge < LARGEST_CELL else F.lit(True)).select("latitude", "longitude", "nearest.*").checkpoint()
        found.append(best)
        left = left.join(best, ["latitude", "longitude"], "left_anti").checkpoint()
        edge *= 2
    return reduce(DataFrame.unionByName, found)


def misplaced(documents: DataFrame, sites: DataFrame) -> DataFrame:
    """Documents without a site of their own, or with another site nearer to their coordinates.

    `documents` has source_file, city, latitude and longitude.
    """
    first = sites.groupBy(F.col("name").alias("city")).agg(F.min_by(F.struct("latitude", "longitude"), "site_id").alias("own"))
    own_km = distance_km(F.col("latitude"), F.col("longitude"), F.col("own.latitude"), F.col("own.longitude"))
    found = documents.join(nearest_sites(documents, sites), ["latitude", "longitude"]).join(first, "city", "left").withColumn("own_km", own_km)
    better = F.col("own").isNull() | (F.col("own_km") - F.col("nearest_km") > LEAST_GAIN_KM)
    return found.where(better).select(
        "source_file", "city", "latitude", "longitude", "nearest_site_id", "nearest_name", "nearest_km", "own_km"
    )
