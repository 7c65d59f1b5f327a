"""Connected components of a link table, and of links held in one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the smallest item it is linked with, directly or not."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        moved = label.copy()
        np.minimum.at(moved, left, low)
        np.minimum.at(moved, right, low)
        moved = moved[moved]
        if np.array_equal(moved, label):
            return label
        label = moved


def _large_star(links: DataFrame) -> DataFrame:
    """Links each larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    return (both.where(F.col("low") > F.col("high")).join(least, "high")
            .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where(F.col("low") > F.col("least")) \
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionAll(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, whose two columns hold node ids.

    The component is the smallest id reachable. Links are rewired towards their
    smallest neighbours until nothing changes, which takes about as many rounds as the
    logarithm of the longest chain. A node with very many links is only ever
    aggregated or joined with one row, so its links can be split over tasks. Null
    ids and links of a node with itself add nothing. Each round is checkpointed, so
    a lost executor costs one round at most.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")) \
        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint()
    state = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        links.select("low", "low").distinct())
