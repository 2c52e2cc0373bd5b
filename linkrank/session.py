"""Where a job may keep durable intermediate data.

Iterative jobs cut their lineage and jobs without a caller-given target write
scratch tables.  Both must live on storage every executor can reach, so the
folder comes from the session's ``spark.checkpoint.dir``.  Only a local-mode
session without that setting gets a private temporary folder, because there
the driver and all executors share one machine.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Folders that ``stored`` wrote in this process: the only ones that ``discard`` deletes.
_written: set[str] = set()


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """Root folder for checkpoints and scratch tables, shared by all executors."""
    configured = _configured_dir(spark)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="linkrank-")
        spark.conf.set(CHECKPOINT_CONF, local)
        return local
    raise ValueError(
        f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return the checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of DataFrames that nothing refers to any more.

    Spark does so when the JVM's garbage collector finds such DataFrames.  With a large heap that
    can take longer than a job of many rounds, whose files then fill the disks.  Python's collector
    goes first, since RDDs that it has not found yet still hold on to theirs.
    """
    gc.collect()
    spark._jvm.System.gc()


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` on it in full."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, files.makeQualified(location)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path for a table or stream checkpoint named ``name``."""
    root = shared_dir(spark)
    path = f"{root}/tables/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in root:
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh table under the shared folder and read back.

    Cuts the lineage of iterative jobs like a checkpoint, and tells Spark the table's size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    _written.add(path.rsplit("/", 1)[1])
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the files of a table that ``stored`` wrote and that nothing reads any more.

    Other tables are left alone.
    """
    for folder in {f.rsplit("/", 1)[0] for f in df.inputFiles()}:
        name = folder.rsplit("/", 1)[1]
        if name in _written:
            files, path = hadoop_path(df.sparkSession, folder)
            files.delete(path, True)
            _written.remove(name)
