"""Reading the input tables and keeping the tables that jobs write.

`TableSource` reads `{name}.parquet` tables from a folder with their declared
schemas. `Warehouse` keeps the tables of the jobs in a database of Spark's catalog,
so SQL and other tools find them by name:

* an append-only table (the raw hourly table, quarantines, check reports) has one
  partition per load. A load shows once it is written to its end;
* a table replaced in full is written to a new folder, then the catalog points to it;
* partitions are replaced the same way, one after the other, so every partition can
  be read throughout, old or new;
* a table may sit on top of a read-only base table (for example the raw table
  that earlier loads produced elsewhere); reads return base rows plus the rows
  appended here.

Replaced folders stay until their owner removes them. A catalog that ends with its
session (Spark's default) learns the tables again from their folders.

The root comes from the session: `spark.stratus.warehouse.dir` if set, else a folder
under the shared `spark.checkpoint.dir`. Only in local mode, with neither set,
is a fresh temporary folder taken.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus import schemas

RAW_TABLE = "raw_weather_hourly"
LOAD_ID = "load_id"
WAREHOUSE_DIR = "spark.stratus.warehouse.dir"
LASTING_DATABASE = "stratus"
DONE = "_SUCCESS"  # Spark writes this file last
FULL, PART = "-full", "-part"

DECLARED_SCHEMAS: dict[str, T.StructType] = {
    RAW_TABLE: schemas.RAW_SCHEMA,
    "landed_forecasts": schemas.LANDED_SCHEMA,
    "weather_sites": schemas.SITE_SCHEMA,
}


class TableSource:
    """Input tables stored as `{folder}/{name}.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = DECLARED_SCHEMAS.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        if schema is not None:
            df = df.select(*[f.name for f in schema.fields])
        return df

    def raw(self) -> DataFrame:
        """The raw hourly table, with the loads of the session's lasting warehouse."""
        lasting = Warehouse.lasting(self.spark)
        return raw_over(lasting, self.folder).raw() if lasting else self.read(RAW_TABLE)

    def landed(self) -> DataFrame:
        # A repeated key is valid JSON; its last value counts.
        self.spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        return self.read("landed_forecasts")

    def sites(self) -> DataFrame:
        return self.read("weather_sites")


def shared_dir(spark: SparkSession) -> str:
    """A folder every executor can reach, taken from the session settings."""
    conf = spark.conf
    for key in (WAREHOUSE_DIR, "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        local = tempfile.mkdtemp(prefix="stratus-")
        spark.sparkContext.setCheckpointDir(os.path.join(local, "checkpoints"))
        return local
    raise RuntimeError(f"set spark.checkpoint.dir (or {WAREHOUSE_DIR}) to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure `DataFrame.checkpoint()` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to a new shared folder and read back.

    Unlike a checkpoint's, their real size is known, so a join with a few of them needn't shuffle the other side.
    """
    path = f"{shared_dir(df.sparkSession)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system that holds `path`, and the path as that system takes it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def in_quotes(text: str) -> str:
    """The text as a literal of Spark SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class Warehouse:
    """Tables maintained by jobs: a database of the session's catalog, with its files under one root folder."""

    spark: SparkSession
    root: str
    bases: dict[str, str] = field(default_factory=dict)
    database: str = ""

    def __post_init__(self) -> None:
        self.database = self.database or f"{LASTING_DATABASE}_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"

    @classmethod
    def for_session(cls, spark: SparkSession, run_name: str | None = None, bases: dict[str, str] | None = None) -> "Warehouse":
        """The warehouse in the session's `spark.stratus.warehouse.dir`, which all jobs and runs share.

        Without that setting nothing is meant to last: a job with a `run_name` then
        works in a new folder of its own under the shared checkpoint folder.
        """
        lasting = cls.lasting(spark, bases)
        if lasting:
            return lasting
        root = shared_dir(spark) + "/warehouse"
        if run_name:
            root = f"{root}/{run_name}-{uuid.uuid4().hex[:12]}"
        return cls(spark, root, dict(bases or {}))

    @classmethod
    def lasting(cls, spark: SparkSession, bases: dict[str, str] | None = None) -> "Warehouse | None":
        """The warehouse that the session names, if it names one."""
        folder = spark.conf.get(WAREHOUSE_DIR, None)
        return cls(spark, folder.rstrip("/") + "/warehouse", dict(bases or {}), LASTING_DATABASE) if folder else None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        """The table's full name in SQL."""
        return f"{self.database}.{name}"

    def _exists(self, path: str) -> bool:
        fs, jpath = hadoop_path(self.spark, path)
        return fs.exists(jpath)

    def _folders(self, path: str) -> list[str]:
        """Names of the folders in `path`, in order."""
        fs, jpath = hadoop_path(self.spark, path)
        found = [f.getPath().getName() for f in fs.listStatus(jpath) if f.isDirectory()] if fs.exists(jpath) else []
        return sorted(name for name in found if not name.startswith(("_", ".")))

    def _home(self, name: str) -> str:
        """The folder of the table's loads: below the last write that replaced them all, if there was one."""
        done = [f for f in self._folders(self.path(name)) if f.endswith(FULL) and self._exists(f"{self.path(name)}/{f}/{DONE}")]
        return f"{self.path(name)}/{done[-1]}" if done else self.path(name)

    def _has_base(self, name: str) -> bool:
        return name in self.bases and self._exists(self.bases[name]) and self._home(name) == self.path(name)

    def _in_catalog(self, name: str) -> bool:
        """Whether the table is there; a table that the catalog has forgotten is registered from its folders."""
        if self.spark.catalog.tableExists(self.table(name)):
            return True
        home = self._home(name)
        loads = {f: f"{home}/{f}" for f in self._folders(home) if f.startswith(f"{LOAD_ID}=") and self._exists(f"{home}/{f}/{DONE}")}
        if loads:
            self.create_if_absent(name, self.spark.read.parquet(next(iter(loads.values()))).schema)
            self._point(name, loads)
        written = [f"{self.path(name)}/{f}" for f in self._folders(self.path(name)) if f.endswith((FULL, PART))]
        written = [f for f in written if f >= home and self._exists(f"{f}/{DONE}") and not (loads and f == home)]
        for folder in written:
            self._show(name, folder)
        return bool(loads or written)

    def _create(self, name: str, schema: T.StructType, partition_by: list[str], location: str | None = None) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {in_quotes(self.root)}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parted = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        place = in_quotes(location or self.path(name))
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table(name)} ({columns}) USING parquet {parted} LOCATION {place}")

    def _point(self, name: str, places: dict[str, str], only_these: bool = False) -> None:
        """Let partitions, named like their folders (`key=value`), be read from these places."""

        def spec(partition: str) -> str:
            key, value = partition.split("=", 1)
            return f"PARTITION ({key} = {in_quotes(value)})"

        known = {row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.table(name)}").collect()}
        for partition in sorted(known & places.keys()):
            self.spark.sql(f"ALTER TABLE {self.table(name)} {spec(partition)} SET LOCATION {in_quotes(places[partition])}")
        new = [f"{spec(p)} LOCATION {in_quotes(places[p])}" for p in sorted(places.keys() - known)]
        if new:
            self.spark.sql(f"ALTER TABLE {self.table(name)} ADD IF NOT EXISTS {' '.join(new)}")
        if only_these and known - places.keys():
            gone = ", ".join(spec(p) for p in sorted(known - places.keys()))
            self.spark.sql(f"ALTER TABLE {self.table(name)} DROP IF EXISTS {gone}")

    def _show(self, name: str, folder: str) -> None:
        """Let the catalog point to a folder written to its end: the whole table, or some of its partitions."""
        parts = self._folders(folder)
        keys = [parts[0].split("=", 1)[0]] if parts else []
        if not self.spark.catalog.tableExists(self.table(name)):
            self._create(name, self.spark.read.parquet(folder).schema, keys, None if keys else folder)
        elif not keys and folder.endswith(FULL):
            self.spark.sql(f"ALTER TABLE {self.table(name)} SET LOCATION {in_quotes(folder)}")
        if keys:
            self._point(name, {p: f"{folder}/{p}" for p in parts}, only_these=folder.endswith(FULL))

    def exists(self, name: str) -> bool:
        return self._has_base(name) or self._in_catalog(name)

    def loads(self, name: str) -> list[str]:
        """Ids of the loads committed to an append-only table here."""
        if not self._in_catalog(name):
            return []
        return [row[0].split("=", 1)[1] for row in self.spark.sql(f"SHOW PARTITIONS {self.table(name)}").collect()]

    def read_loads(self, name: str, load_ids: list[str], schema: T.StructType) -> DataFrame:
        """The rows of some loads only."""
        own = self.spark.table(self.table(name))
        return own.where(F.col(LOAD_ID).isin(load_ids)).select(*[f.name for f in schema.fields])

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Base rows plus rows written here; empty with `schema` if neither exists."""
        parts: list[DataFrame] = []
        if self._has_base(name):
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            parts.append(reader.parquet(self.bases[name]))
        if self._in_catalog(name):
            parts.append(self.spark.table(self.table(name)).drop(LOAD_ID))
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"table {name} does not exist under {self.root}")
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        if schema is not None:
            out = out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return out

    def raw(self) -> DataFrame:
        """The raw hourly table."""
        return self.read(RAW_TABLE, schemas.RAW_SCHEMA)

    def create_if_absent(self, name: str, schema: T.StructType) -> None:
        """Create an empty append-only table with a fixed schema."""
        if not self.spark.catalog.tableExists(self.table(name)):
            self._create(name, T.StructType(schema.fields + [T.StructField(LOAD_ID, T.StringType())]), [LOAD_ID])

    def append(self, df: DataFrame, name: str, load_id: str, schema: T.StructType | None = None) -> None:
        """Commit one load as its own partition; rerunning a load replaces it."""
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        df = df.drop(LOAD_ID)
        if not self._in_catalog(name):
            self.create_if_absent(name, df.schema)
        target = f"{self._home(name)}/{LOAD_ID}={load_id}"
        _with_mark(df).mode("overwrite").parquet(target)
        self._point(name, {f"{LOAD_ID}={load_id}": target})

    def replace_loads(self, df: DataFrame, name: str, load_id: str, schema: T.StructType) -> None:
        """Put one load in the place of all earlier ones and of the base table; `df` may read the table itself."""
        self._in_catalog(name)
        self.create_if_absent(name, schema)
        folder = f"{self.path(name)}/{self._next_folder(name)}{FULL}"
        _with_mark(df.select(*[f.name for f in schema.fields])).parquet(f"{folder}/{LOAD_ID}={load_id}")
        fs, done = hadoop_path(self.spark, f"{folder}/{DONE}")
        fs.create(done).close()
        self._show(name, folder)

    def _next_folder(self, name: str) -> str:
        written = [f for f in self._folders(self.path(name)) if f.endswith((FULL, PART))]
        number = int(written[-1].split("-")[0]) + 1 if written else 1
        return f"{number:012d}-{uuid.uuid4().hex[:8]}"

    def append_loads(self, df: DataFrame, name: str, schema: T.StructType) -> None:
        """Commit several new loads at once: every value of `load_id` is one, and a large one may take several tasks."""
        if not self._in_catalog(name):
            self.create_if_absent(name, schema)
        self._write(df.select(*[f.name for f in schema.fields], LOAD_ID), name, [LOAD_ID], PART)

    def _write(self, df: DataFrame, name: str, partition_by: list[str], kind: str, emptied: Iterable[str] = ()) -> None:
        folder = f"{self.path(name)}/{self._next_folder(name)}{kind}"
        if partition_by:
            # Few files for each partition, while a large one still gets several tasks.
            _with_mark(df.hint("rebalance", *map(F.col, partition_by))).partitionBy(*partition_by).parquet(folder)
        else:
            _with_mark(df).parquet(folder)
        for partition in emptied:
            fs, empty = hadoop_path(self.spark, f"{folder}/{partition}")
            fs.mkdirs(empty)
        self._show(name, folder)

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Replace a table in full; `df` may read the table itself."""
        self._in_catalog(name)
        self._write(df, name, partition_by or [], FULL)

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: str, values: Iterable = ()) -> None:
        """Replace only the partitions of `values` and those that `df` holds rows for; `df` may read the table itself."""
        emptied = [f"{partition_by}={value}" for value in values]
        self._write(df, name, [partition_by], PART if self._in_catalog(name) else FULL, emptied)

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Publish a lazy layer under a name; `refresh_view` makes it show files added later."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def refresh_view(self, name: str) -> None:
        """List the files below a published view again, if this session has one of that name."""
        if self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)


def raw_over(warehouse: Warehouse, source_dir: str) -> Warehouse:
    """The warehouse, with a raw table that continues the one in `source_dir`."""
    warehouse.bases.setdefault(RAW_TABLE, TableSource(warehouse.spark, source_dir).path(RAW_TABLE))
    return warehouse


def warehouse_over(spark: SparkSession, source_dir: str, run_name: str, warehouse: Warehouse | None = None) -> Warehouse:
    """The given warehouse or the session's, with a raw table that continues the one in `source_dir`."""
    return raw_over(warehouse or Warehouse.for_session(spark, run_name), source_dir)


def _with_mark(df: DataFrame) -> DataFrameWriter:
    """A writer that marks its folder when everything is written."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
