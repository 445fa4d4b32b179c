"""Tables that last between runs, and exact daily means, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from stratus.functions import times
from stratus.operators import daily
from stratus.sources.tables import  Warehouse
from tests.rows import at, landed, raw, sites


@pytest.mark.parametrize(
    ("readings", "mean"),
    [
        ([1284047.45, 1006236.52], 1145141.99),
        ([26.0804214, 26.6295786], 26.36),
        ([1.0049999999], 1.0),
        ([-0.005], -0.01),
        ([float("inf"), 1.0], float("inf")),
    ],
)
def test_means_are_exact(spark, readings, mean):
    df = spark.createDataFrame([(r,) for r in readings], "x double")
    assert df.agg(daily.exact_mean(df.x)).first()[0] == mean


def test_stamps_in_the_repeated_autumn_hour(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        moment = spark.range(1).select(times.file_stamp(times.F.timestamp_seconds(times.F.lit(1762065000))))
        assert moment.first()[0] == "20251102T063000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_failed_write_keeps_the_old_table(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.overwrite(spark.range(3), "numbers")
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made up"))).alias("id"))
    with pytest.raises(Exception, match="made up"):
        wh.overwrite(broken, "numbers")
    assert wh.read("numbers").count() == 3
    wh.overwrite(spark.range(5), "numbers")
    assert wh.read("numbers").count() == 5


def test_interrupted_change_leaves_each_partition_old_or_new(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, scratch_dir)
    rows = [(1, "a"), (2, "b"), (3, "c")]
    wh.overwrite_partitions(spark.createDataFrame(rows, "n long, day string"), "days", "day")
    table, changed = wh.table("days"), []
    run = type(spark).sql

    def crash_at_the_second(session, text, *args, **kwargs):
        changed.extend([text] if "SET LOCATION" in text else [])
        if len(changed) == 2:
            raise RuntimeError("made up")
        return run(session, text, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "sql", crash_at_the_second)
        with pytest.raises(RuntimeError):
            wh.overwrite_partitions(wh.read("days").withColumn("n", F.col("n") * 10), "days", "day")
    assert sorted(map(tuple, spark.table(table).select("n", "day").collect())) == [(2, "b"), (3, "c"), (10, "a")]
    wh.overwrite_partitions(wh.read("days").where("day = 'b'").withColumn("n", F.lit(7)), "days", "day", ["b", "c"])
    expected = [(7, "b"), (10, "a")]
    assert sorted(map(tuple, spark.table(table).select("n", "day").collect())) == expected
    # A new session's catalog starts empty and learns the table from its folders.
    spark.sql(f"DROP TABLE {table}")
    assert Warehouse(spark, scratch_dir).read("days").where("day in ('b', 'c')").count() == 1
