"""Shared working folders for jobs that write and read back their own output.

On a cluster every executor must see the same folder, so the folder comes
from the session's `spark.checkpoint.dir`, which names shared storage. Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        configured = tempfile.mkdtemp(prefix="quire-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path `<checkpoint dir>/<name>-<unique>`."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """`(FileSystem, Path)` of a path, for existence checks, listing and renames.

    PySpark has no file-system API of its own, so this goes through the JVM's
    Hadoop `FileSystem`, which works for every store Spark can read.
    """
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def numbered(spark: SparkSession, path: str, key: str, complete: bool = True) -> list[int]:
    """The numbers of the `<key>=<number>` folders under `path` in order, by default only of those whose write completed."""
    fs, p = hadoop_path(spark, path)
    found = []
    for status in fs.listStatus(p) if fs.exists(p) else []:
        name = status.getPath().getName()
        if name.startswith(f"{key}=") and (not complete or fs.exists(status.getPath().suffix("/_SUCCESS"))):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the session's shared folder and read back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
