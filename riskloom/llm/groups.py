"""Dealing out groups whose rows must all meet, whatever their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet_in_parts(rows: DataFrame, keys: list[str], node: str, size: int) -> DataFrame:
    """``rows`` with part_a, part_b and own_part, repeated so that any two rows of a group meet.

    A group of at most ``size`` rows is a single part. A larger one is cut into parts
    by the hash of ``node``, and each pair of parts becomes a cell (part_a, part_b):
    two rows of different parts meet in exactly one cell, rows of the same part
    also meet in the cell where both numbers are their own.
    """
    parts = rows.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > size) \
        .select(*keys, F.ceil(F.col("n") / size).cast("int").alias("parts"))
    own = F.coalesce(F.pmod(F.xxhash64(node), F.col("parts")).cast("int"), F.lit(0))
    others = F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1)
    return (rows.join(parts, keys, "left").withColumn("own_part", own)
            .withColumn("other", F.explode(others))
            .withColumn("part_a", F.least("own_part", "other")).withColumn("part_b", F.greatest("own_part", "other"))
            .drop("parts", "other"))
