"""Tables kept between the steps of one job, in the cluster's shared checkpoint folder.

A staged table is computed once, survives lost executors and cuts the lineage
of what is built on it. Files stay until the folder's owner cleans it, because
a returned DataFrame may still read them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_local_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`.

    Where it is unset, a local session gets a temporary folder and a cluster an
    error, since executors can't see each other's disks.
    """
    folder = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR} to a folder that the driver and all executors share")
        application = spark.sparkContext.applicationId
        folder = _local_folders.setdefault(application, "file://" + tempfile.mkdtemp(prefix="stratus-llm-"))
    return folder.rstrip("/")


def staged(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet to a new path in the shared folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
