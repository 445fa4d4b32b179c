"""Find damaged records of web archive replicas by comparing hash trees.

An archive file is a row of records at byte offsets. Record hashes are combined
over ranges of offsets, these over wider ranges, and so on up to one root per file.
Replicas are compared from the roots down. Only ranges whose hashes differ are
looked into, so intact files cost one comparison each.

Records come as file, offset, record id and content, one table per replica. A null
content counts as damage unless both replicas have it. A record held twice at one
offset counts as such, and both replicas must hold it twice. Files that only one
replica has are reported record by record. Other columns are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.staging import staged

RANGE_BYTES = 1 << 18
FANOUT = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """The lowest level: a hash for each record's place."""
    one = F.coalesce(F.sha2(F.col("content").cast("binary"), 256), F.lit("-"))
    return records.groupBy("file", F.col("offset").alias("place")).agg(
        F.min("record_id").alias("record_id"), F.array_join(F.array_sort(F.collect_list(one)), ",").alias("hash")
    )


def combined(level: DataFrame, width: int) -> DataFrame:
    """The next level: one hash for each range of `width` places, from its parts in order."""
    parts = F.array_sort(F.collect_list(F.struct("place", "hash")))
    line = F.array_join(F.transform(parts, lambda p: F.concat(p["place"].cast("string"), F.lit(":"), p["hash"])), ";")
    wider = F.floor(F.col("place") / width).alias("place")
    return level.groupBy("file", wider).agg(F.sha2(line.cast("binary"), 256).alias("hash"))


def hash_trees(records: DataFrame, height: int, range_bytes: int = RANGE_BYTES) -> list[DataFrame]:
    """All levels, from records to file roots."""
    levels = [staged(record_hashes(records))]
    for k in range(height):
        levels.append(staged(combined(levels[-1], range_bytes if k == 0 else FANOUT)))
    return levels


def tree_height(*replicas: DataFrame, range_bytes: int = RANGE_BYTES) -> int:
    """Levels above the records until one range spans the longest file."""
    longest = max(r.agg(F.max("offset")).first()[0] or 0 for r in replicas)
    height, span = 1, range_bytes
    while span <= longest:
        height, span = height + 1, span * FANOUT
    return height


def differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Places whose hashes differ or that one side lacks."""
    a = left.select("file", "place", F.col("hash").alias("left_hash"), *(["record_id"] if "record_id" in left.columns else []))
    b = right.select("file", "place", F.col("hash").alias("right_hash"), *([F.col("record_id").alias("other_id")] if "record_id" in right.columns else []))
    return a.join(b, ["file", "place"], "full").where("not (left_hash <=> right_hash)")


def damaged_records(original: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record that the replica has altered, lost or added."""
    height = tree_height(original, replica, range_bytes=range_bytes)
    trees = [hash_trees(r, height, range_bytes) for r in (original, replica)]
    found = differing(trees[0][-1], trees[1][-1])
    for k in range(height - 1, -1, -1):
        open_ranges = found.select("file", F.col("place").alias("above"))
        width = range_bytes if k == 0 else FANOUT
        inside = [
            t[k].withColumn("above", F.floor(F.col("place") / width)).join(open_ranges, ["file", "above"], "left_semi") for t in trees
        ]
        found = differing(*inside)
    status = F.when(F.col("right_hash").isNull(), "missing").when(F.col("left_hash").isNull(), "extra").otherwise("altered")
    return found.select(
        "file", F.col("place").alias("offset"), F.coalesce("record_id", "other_id").alias("record_id"),
        status.alias("status"), "left_hash", "right_hash",
    )
