"""Session-level helpers: the shared work folder and staged tables.

Stage tables and exports go under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster). Only when the
session leaves it unset, as in local tests, is a fresh local folder chosen.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a fresh local one only if none is configured and Spark runs locally.

    Raises ValueError on a cluster without one: executors would write to disks that no other machine sees.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="windrose-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's outputs."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that it names."""
    system, target = file_system(spark, path)
    return system.exists(target)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: the lineage is cut and the
    result survives the loss of any executor."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return ``df`` itself.

    Meant for persisted frames: the write and later reads share the cached rows.
    """
    df.write.mode("errorifexists").parquet(path)
    return df
