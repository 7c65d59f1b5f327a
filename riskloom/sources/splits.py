"""Training and test splits on disk, partitioned by split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.features import prepared_schema


def write_splits(prepared: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write features, label and row_id to ``path/split=train|test`` as Parquet."""
    prepared.write.mode(mode).partitionBy("split").parquet(path)


def read_splits(spark: SparkSession, path: str, features, split: str | None = None) -> DataFrame:
    """Read the splits back with a declared schema; ``split`` prunes partitions."""
    df = spark.read.schema(prepared_schema(features)).parquet(path)
    if split is not None:
        df = df.where(F.col("split") == split)
    return df
