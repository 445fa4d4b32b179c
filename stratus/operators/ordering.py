"""Ordered outputs: top-k previews and whole-table positions.

`first_rows` is a top-k (each task keeps its best k, one task merges them), so
it never sorts the whole input. `with_position` numbers every row of a table in
a total order without moving all rows into one task: the table is range
partitioned and sorted, checkpointed so that its partitions are fixed, and each
row's position is its partition's offset plus its index within the partition.
The offsets come from one count per partition, a table as small as the number
of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.sources.tables import ensure_checkpoint_dir

POSITION = "position"


def first_rows(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """The first `k` rows in `order`, with position 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(POSITION, F.row_number().over(Window.orderBy(*order)).cast("long"))


def with_position(df: DataFrame, order: list[Column]) -> DataFrame:
    """Every row of `df` with its 1-based place in `order` (a total order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(POSITION, (F.col("_offset") + local + 1).cast("long"))
    return out.drop("_pid", "_mid", "_offset")
