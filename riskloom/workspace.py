"""Shared scratch space for materialised tables and saved models.

Jobs cut long lineage by writing a table to the folder named by the session's
``spark.checkpoint.dir`` (a shared, reliable file system on a cluster) and
reading it back, so a lost executor never forces a recomputation from the raw
input. Only a local session with no such setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) so intermediate tables survive executor loss")
        root = tempfile.mkdtemp(prefix="riskloom-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one table."""
    return f"{checkpoint_root(spark)}/riskloom/tmp/{name}-{uuid.uuid4().hex[:12]}"


def artifact_path(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the checkpoint root for saved models and outputs."""
    clean = [p.strip("/").replace(os.sep, "_") for p in parts]
    return "/".join([checkpoint_root(spark), "riskloom", "artifacts", *clean])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch folder and read it back.

    This cuts lineage (reliable, unlike a local checkpoint) and keeps later
    aggregates from re-running the windows and shuffles that produced ``df``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def open_parquet(file: str) -> pq.ParquetFile:
    """One of a table's ``inputFiles()`` in the shared folder, for a task that reads it by itself."""
    # Hadoop's name for the store is not Arrow's.
    store, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
    return pq.ParquetFile(path, filesystem=store)
