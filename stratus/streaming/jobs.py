"""Streaming jobs: landing store to raw table, raw table to hourly and daily tables.

Each job reads an append-only folder of Parquet files as a file stream and
applies every micro-batch with `foreachBatch`. The source offsets live in a
checkpoint, and every micro-batch writes only partitions named after its batch
id (raw loads) or rewrites whole date partitions to a result that does not
depend on how often it is applied (hourly and daily tables). A restart after a
failure therefore replays at most the unfinished batch and produces the same
tables. No watermark is used: late rows of any age are applied.

`trigger(availableNow=True)` processes everything available, then stops.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus import schemas
from stratus.functions import paths
from stratus.operators import hourly, landing
from stratus.plans import incremental
from stratus.plans.hourly_jobs import TIME_QUARANTINE
from stratus.plans.landing_jobs import LANDING_QUARANTINE, QUARANTINE_SCHEMA
from stratus.sources.forecasts import stream_landing_store
from stratus.sources.tables import LOAD_ID, RAW_TABLE, TableSource, Warehouse, hadoop_path

STREAM_PREFIX = "stream-"

FILES_PER_BATCH = 1_000  # bounds a first run over a large table; later batches take the rest
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
DOCUMENTS_PER_BATCH = 100_000  # landed documents hold a day each, and every batch writes the days it touches anew


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """A file stream over a folder of Parquet files, or over one Parquet file.

    A single file is streamed through its folder with a file-name filter, so
    the folder stays the stream's base path.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def _run(stream: DataFrame, apply, checkpoint: str, name: str) -> None:
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batch_load_id(batch_id: int) -> str:
    return f"{STREAM_PREFIX}{batch_id:012d}"


def landing_to_raw(
    spark: SparkSession,
    landed_path: str,
    sites: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> None:
    """Append each new landed file's hourly rows to the raw table, exactly once."""
    sites = sites.select("site_id", "name", "latitude", "longitude").persist(StorageLevel.MEMORY_AND_DISK)

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_id = _batch_load_id(batch_id)
        files = landing.configured_only(batch, sites)
        inspected = landing.inspect_documents(files).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            wh.append(landing.bad_files(inspected), LANDING_QUARANTINE, load_id, schema=QUARANTINE_SCHEMA)
            batch_time = dt.datetime.now(dt.timezone.utc)
            rows = landing.to_raw_rows(landing.flatten(inspected, sites), F.lit(batch_time))
            wh.append(rows, RAW_TABLE, load_id, schema=schemas.RAW_SCHEMA)
        finally:
            inspected.unpersist()

    try:
        _run(read_stream(spark, landed_path, schemas.LANDED_SCHEMA, max_files_per_trigger), apply, checkpoint, "landing_to_raw")
    finally:
        sites.unpersist()


def raw_to_hourly(
    spark: SparkSession,
    raw_path: str,
    wh: Warehouse,
    checkpoint: str,
    with_daily: bool = False,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> None:
    """Upsert each micro-batch's winners into the stored hourly table.

    Read are the raw table at `raw_path` and the loads that the warehouse adds to it.

    With `with_daily`, the daily rows of every weather date the batch touched
    are recomputed from the stored hourly table in the same micro-batch.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            wh.append(hourly.malformed_time_rows(batch), TIME_QUARANTINE, _batch_load_id(batch_id), schema=schemas.RAW_SCHEMA)
            dates = incremental.merge_hourly(wh, batch)
            if with_daily:
                incremental.refresh_daily(wh, dates)
        finally:
            batch.unpersist()

    name = "raw_to_daily" if with_daily else "raw_to_hourly"
    fs, own = hadoop_path(spark, wh.path(RAW_TABLE))
    fs.mkdirs(own)
    sources = [read_stream(spark, path, schemas.RAW_SCHEMA, max_files_per_trigger) for path in (raw_path, wh.path(RAW_TABLE))]
    _run(sources[0].unionByName(sources[1].select(*schemas.RAW_COLUMNS)), apply, checkpoint, name)


def follow_landing_store(
    spark: SparkSession, root: str, sites: DataFrame, wh: Warehouse, files_per_batch: int = DOCUMENTS_PER_BATCH
) -> DataFrame:
    """Load all files that have landed below `root` since the last run, and bring every table up to date.

    Call it again whenever files have arrived. A reading counts from the moment its file landed, so the
    file that landed last wins, however late it is loaded. Returns the daily table.
    """
    sites = sites.persist(StorageLevel.MEMORY_AND_DISK)

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_id = f"landed-{batch_id:012d}"
        inspected = landing.inspect_documents(landing.configured_only(batch, sites)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            wh.append(landing.bad_files(inspected), LANDING_QUARANTINE, load_id, schema=QUARANTINE_SCHEMA)
            rows = landing.to_raw_rows(landing.flatten(inspected, sites), paths.path_stamp(F.col("source_file")))
            wh.append(rows, RAW_TABLE, load_id, schema=schemas.RAW_SCHEMA)
        finally:
            inspected.unpersist()
        loaded = wh.read_loads(RAW_TABLE, [load_id], schemas.RAW_SCHEMA)
        incremental.refresh_daily(wh, incremental.merge_hourly(wh, loaded))
        for table in (incremental.HOURLY_TABLE, incremental.DAILY_TABLE):
            incremental.mark_merged(wh, table, [load_id])

    # Spark looks up each new file again, by default in a task of its own.
    listing_tasks = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        stream = stream_landing_store(spark, root, files_per_batch)
        _run(stream, apply, f"{wh.root}/_checkpoints/follow_landing_store", "follow_landing_store")
    finally:
        spark.conf.set(LISTING_TASKS, listing_tasks)
        sites.unpersist()
    return incremental.read_daily(wh).select(*schemas.DAILY_COLUMNS)


def stream_landing_to_bronze(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the landing table into the raw table; returns the rows the stream appended."""
    src = TableSource(spark, source_dir)
    wh = warehouse or Warehouse.for_session(spark, "stream_landing_to_bronze")
    landing_to_raw(spark, src.path("landed_forecasts"), src.sites(), wh, f"{wh.root}/_checkpoints/landing_to_raw")
    stream_rows = spark.table(wh.table(RAW_TABLE)).where(F.col(LOAD_ID).startswith(STREAM_PREFIX))
    return stream_rows.select(*schemas.RAW_COLUMNS)


def stream_silver_latest(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the raw table into the stored hourly table; returns that table."""
    src = TableSource(spark, source_dir)
    wh = warehouse or Warehouse.for_session(spark, "stream_silver_latest")
    raw_to_hourly(spark, src.path(RAW_TABLE), wh, f"{wh.root}/_checkpoints/raw_to_hourly")
    return incremental.read_hourly(wh).select(*schemas.HOURLY_COLUMNS)


def stream_gold_daily(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the raw table into the stored hourly and daily tables; returns the daily table."""
    src = TableSource(spark, source_dir)
    wh = warehouse or Warehouse.for_session(spark, "stream_gold_daily")
    raw_to_hourly(spark, src.path(RAW_TABLE), wh, f"{wh.root}/_checkpoints/raw_to_daily", with_daily=True)
    return incremental.read_daily(wh).select(*schemas.DAILY_COLUMNS)
