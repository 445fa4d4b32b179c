"""Landed forecast documents: classify, resolve coordinates, flatten.

A document is parsed once; its status, hour count, arrays and coordinate
states are all read from that one VARIANT. Statuses, first that applies:

* `empty`: blank body;
* `invalid_json`: not exactly one valid JSON value;
* `not_object`: valid JSON that is not an object;
* `null_container`: `hourly` or `hourly.time` present but null or of the
  wrong type, or a metric array null or not an array while `time` is
  non-empty;
* `no_data`: `hourly` absent, `time` absent or empty (error responses);
* `ragged`: a metric array absent or of another length than `time`;
* `ok`.

The first four make a file unloadable. The envelope (`_metadata`) is never
consulted here: a load trusts the folder a file sits in.

Flattening joins documents to the site list per file, before the explode, so
the join moves one row per file rather than one per hour. The site side is one
row per name and is small; Catalyst broadcasts it when its estimated size is
under the broadcast threshold and otherwise uses a sort-merge join, where
adaptive execution splits a hot city's partition.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus import schemas
from stratus.functions import documents as J

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
FIELD_COLUMNS = ["path", "json_type", "document_count", "value_count", "first_landed_at", "last_landed_at"]


def inspect_documents(landed: DataFrame) -> DataFrame:
    """Landed rows (without body) plus status, hour_count and extracted values.

    Work is staged so each expensive expression runs once per document: parse
    and validity; then one extraction per JSON node; then the node kinds and
    arrays; then the status. A stage whose outputs are used several times is
    not merged into the next one, because its expressions are not cheap.
    """
    keep = [c for c in landed.columns if c != "body"]
    body = F.col("body")
    parsed = landed.select(
        *keep,
        J.is_blank(body).alias("_blank"),
        J.is_object_text(body).alias("_object_text"),
        J.parse_body(body).alias("_v"),
        body,
    ).select(*keep, "_blank", "_object_text", "_v", J.is_single_json_value(body, F.col("_v")).alias("_valid"))

    v = F.col("_v")
    nodes = parsed.select(
        *keep,
        "_blank",
        "_valid",
        (F.col("_valid") & F.col("_object_text")).alias("is_object"),
        J.field(v, "$.hourly").alias("_hourly"),
        J.field(v, "$.hourly.time").alias("_time"),
        J.field(v, "$.hourly.temperature_2m").alias("_temp"),
        J.field(v, "$.hourly.relative_humidity_2m").alias("_hum"),
        J.field(v, "$.latitude").alias("_lat"),
        J.field(v, "$.longitude").alias("_lon"),
        J.field(v, "$._metadata.city").alias("_meta_city"),
        J.field(v, "$._metadata.execution_date").alias("_meta_date"),
    )

    kinds = nodes.select(
        *keep,
        "_blank",
        "_valid",
        "is_object",
        J.node_kind(F.col("_hourly")).alias("_hourly_kind"),
        J.node_kind(F.col("_time")).alias("_time_kind"),
        J.node_kind(F.col("_temp")).alias("_temp_kind"),
        J.node_kind(F.col("_hum")).alias("_hum_kind"),
        J.string_array(F.col("_time")).alias("_times"),
        J.double_array(F.col("_temp")).alias("_temps"),
        J.double_array(F.col("_hum")).alias("_hums"),
        J.node_kind(F.col("_lat")).alias("_lat_kind"),
        J.node_kind(F.col("_lon")).alias("_lon_kind"),
        J.double_value(F.col("_lat"), "$").alias("body_latitude"),
        J.double_value(F.col("_lon"), "$").alias("body_longitude"),
        J.string_value(F.col("_meta_city")).alias("metadata_city"),
        J.string_value(F.col("_meta_date")).alias("metadata_execution_date"),
    )

    hk, tk = F.col("_hourly_kind"), F.col("_time_kind")
    times, temps, hums = F.col("_times"), F.col("_temps"), F.col("_hums")
    n = F.size(times)
    hourly_broken = (hk == J.JSON_NULL) | (hk == J.OTHER)
    time_broken = (tk != J.ABSENT) & times.isNull()
    nonempty = times.isNotNull() & (n > 0)

    def metric_broken(kind: str, values: Column) -> Column:
        return (F.col(kind) != J.ABSENT) & values.isNull()

    any_metric_broken = nonempty & (metric_broken("_temp_kind", temps) | metric_broken("_hum_kind", hums))
    no_data = (hk == J.ABSENT) | (tk == J.ABSENT) | (n == 0)
    ragged = (
        (F.col("_temp_kind") == J.ABSENT)
        | (F.col("_hum_kind") == J.ABSENT)
        | F.coalesce((F.size(temps) != n) | (F.size(hums) != n), F.lit(True))
    )
    status = (
        F.when(F.col("_blank"), F.lit("empty"))
        .when(~F.col("_valid"), F.lit("invalid_json"))
        .when(~F.col("is_object"), F.lit("not_object"))
        .when(hourly_broken | time_broken | any_metric_broken, F.lit("null_container"))
        .when(no_data, F.lit("no_data"))
        .when(ragged, F.lit("ragged"))
        .otherwise(F.lit("ok"))
    )
    with_status = kinds.withColumn("status", status)

    def coord_state(kind: str) -> Column:
        k = F.col(kind)
        return F.when(k == J.ABSENT, F.lit("configured")).when(k == J.JSON_NULL, F.lit("null")).otherwise(F.lit("body"))

    loadable = F.col("status").isin(*schemas.LOADABLE_STATUSES)
    outputs = [
        *[F.col(c) for c in keep],
        F.col("status"),
        F.when(F.col("status").isin("ragged", "ok"), n.cast("long")).alias("hour_count"),
        F.when(loadable, times).alias("times"),
        F.when(loadable, temps).alias("temperatures"),
        F.when(loadable, hums).alias("humidities"),
        F.when(loadable, coord_state("_lat_kind")).alias("latitude_from"),
        F.when(loadable, coord_state("_lon_kind")).alias("longitude_from"),
        F.col("body_latitude"),
        F.col("body_longitude"),
        F.col("is_object"),
        F.col("metadata_city"),
        F.col("metadata_execution_date"),
    ]
    # A one-row generator ends the inspection: filters written on its outputs
    # cannot be pushed below it, so they never re-run the parse per predicate.
    return with_status.select(F.inline(F.array(F.struct(*outputs))))


def classify(landed: DataFrame) -> DataFrame:
    """One row per landed file: source_file, status, hour_count."""
    return inspect_documents(landed).select("source_file", "status", "hour_count")


def bad_files(inspected: DataFrame) -> DataFrame:
    """Unloadable files with the reason, for the quarantine."""
    return inspected.where(F.col("status").isin(*schemas.BAD_STATUSES)).select(
        "source_file", "city", "execution_date", F.col("status").alias("reason")
    )


def site_coordinates(sites: DataFrame) -> DataFrame:
    """One configured coordinate pair per site name (lowest site_id wins)."""
    return sites.groupBy("name").agg(
        F.min_by(F.struct("latitude", "longitude"), "site_id").alias("_configured")
    ).select(
        F.col("name").alias("_site_name"),
        F.col("_configured.latitude").alias("configured_latitude"),
        F.col("_configured.longitude").alias("configured_longitude"),
    )


def resolve_coordinates(inspected: DataFrame, sites: DataFrame) -> DataFrame:
    """Stored coordinates: the body's if the key is present (null stays NULL), else configured."""
    joined = inspected.join(site_coordinates(sites), F.col("city") == F.col("_site_name"), "left")

    def pick(key: str) -> Column:
        state = F.col(f"{key}_from")
        return (
            F.when(state == "body", F.col(f"body_{key}"))
            .when(state == "configured", F.col(f"configured_{key}"))
            .otherwise(F.lit(None).cast("double"))
        )

    return joined.withColumn("latitude", pick("latitude")).withColumn("longitude", pick("longitude"))


def flatten(inspected: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per element of hourly.time of every loadable file.

    Metrics are taken by position: NULL when the array is absent, shorter or
    holds a null there; surplus elements are ignored.
    """
    resolved = resolve_coordinates(inspected.where(F.col("times").isNotNull()), sites)
    exploded = resolved.select(
        "source_file",
        "city",
        "execution_date",
        "latitude",
        "longitude",
        "temperatures",
        "humidities",
        F.posexplode("times").alias("position", "time"),
    )
    return exploded.select(
        "source_file",
        "city",
        "execution_date",
        F.col("position").cast("long").alias("position"),
        "time",
        F.get(F.col("temperatures"), F.col("position")).alias("temperature_2m"),
        F.get(F.col("humidities"), F.col("position")).alias("relative_humidity_2m"),
        "latitude",
        "longitude",
    )


def configured_only(landed: DataFrame, sites: DataFrame) -> DataFrame:
    """Landed files whose folder city exactly equals a configured site name."""
    names = sites.select(F.col("name").alias("_site_name")).distinct()
    return landed.join(names, F.col("city") == F.col("_site_name"), "left_semi")


def unknown_city(landed: DataFrame, sites: DataFrame) -> DataFrame:
    """Landed files whose folder city equals no configured site name."""
    names = sites.select(F.col("name").alias("_site_name")).distinct()
    return landed.join(names, F.col("city") == F.col("_site_name"), "left_anti")


def to_raw_rows(flat: DataFrame, ingested_at: Column) -> DataFrame:
    """Flattened rows in the raw table's columns, stamped with one load time."""
    return flat.select(
        "city",
        "latitude",
        "longitude",
        "time",
        "temperature_2m",
        "relative_humidity_2m",
        ingested_at.cast("timestamp").alias("ingested_at"),
        "source_file",
    )


def grid_cells(landed: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site, the service grid cells that its documents report as numbers, and how often."""
    body, parsed = F.col("body"), F.col("_v")
    files = configured_only(landed, sites).select("city", "landed_at", "body", J.parse_body(body).alias("_v"))
    usable = J.is_single_json_value(body, parsed) & J.is_object_text(body)
    cell = F.struct(
        usable.alias("usable"),
        J.number(J.field(parsed, "$.latitude")).alias("latitude"),
        J.number(J.field(parsed, "$.longitude")).alias("longitude"),
    )
    # The one-row generator keeps the filter below it from parsing documents again.
    found = files.select("city", "landed_at", F.inline(F.array(cell)))
    cells = (
        found.where("usable and latitude is not null and longitude is not null")
        .groupBy("city", "latitude", "longitude")
        .agg(
            F.count(F.lit(1)).alias("document_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    named = sites.select("site_id", F.col("name").alias("city"))
    return named.join(cells, "city").select(
        "site_id", *cells.columns, F.count(F.lit(1)).over(Window.partitionBy("site_id")).alias("site_cells")
    )


def valid_documents(landed: DataFrame) -> DataFrame:
    """Landed files whose body is exactly one valid JSON value."""
    return landed.where(J.is_single_json_value(F.col("body"), J.parse_body(F.col("body"))))


def json_fields(document: object) -> Counter:
    """How often each path with each type of value occurs in a decoded document."""
    found, open_values = Counter(), [("$", document)]
    while open_values:
        path, value = open_values.pop()
        found[path, JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            open_values += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", element) for element in value]
    return found


def document_fields(landed: DataFrame) -> DataFrame:
    """Every path and type of value in valid documents: in how many documents, how often, and from when to when.

    Each batch of documents is summed up where it is read, so only its different fields are shuffled.
    """

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple[str, str], list] = {}
            for body, landed_at in zip(batch["body"], batch["landed_at"]):
                for field, count in json_fields(json.loads(body)).items():
                    row = found.setdefault(field, [0, 0, landed_at, landed_at])
                    row[:] = row[0] + 1, row[1] + count, min(row[2], landed_at), max(row[3], landed_at)
            yield pd.DataFrame([(*field, *row) for field, row in found.items()], columns=FIELD_COLUMNS)

    kinds = "path string, json_type string, document_count bigint, value_count bigint, first_landed_at timestamp, last_landed_at timestamp"
    parts = valid_documents(landed).select("body", "landed_at").mapInPandas(profile, kinds)
    return parts.groupBy("path", "json_type").agg(
        F.sum("document_count").alias("document_count"), F.sum("value_count").alias("value_count"),
        F.min("first_landed_at").alias("first_landed_at"), F.max("last_landed_at").alias("last_landed_at"),
    )


def reported_places(landed: DataFrame) -> DataFrame:
    """The coordinates of documents that are JSON objects with both as numbers on the globe."""
    parsed = F.col("_v")
    place = F.struct(
        J.is_object_text(F.col("body")).alias("usable"),
        J.number(J.field(parsed, "$.latitude")).alias("latitude"),
        J.number(J.field(parsed, "$.longitude")).alias("longitude"),
    )
    rows = valid_documents(landed).select("source_file", "city", "body", J.parse_body(F.col("body")).alias("_v"))
    found = rows.select("source_file", "city", F.inline(F.array(place)))
    return found.where("usable and latitude between -90 and 90 and longitude between -180 and 180").drop("usable")
