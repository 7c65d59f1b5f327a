"""Near-duplicate vectors by an exact metric range join.

Unit vectors with a cosine of at least ``threshold`` lie within a fixed distance r.
Pivots partition the vectors into cells by their nearest pivot. By the triangle
inequality, a vector can have neighbours in another pivot's cell only if it lies within r
of the plane between the two pivots; it is then sent to that cell as a visitor.
Each cell is joined on its own. The pivots only steer the work, they never
decide about a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components, local_components
from riskloom.llm.groups import meet_in_parts

ROUNDING = 1e-6
ROWS_AT_ONCE = 512


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as unit rows of doubles."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def visited_cells(vectors: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's home cell, and which cells of smaller number it visits (a boolean matrix)."""
    squared = 2 - 2 * vectors @ pivots.T
    home = squared.argmin(axis=1)
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    near = squared - squared[np.arange(len(home)), home][:, None] <= 2 * reach * between + ROUNDING
    return home, near & (np.arange(len(pivots)) < home[:, None])


def join_cell(vectors: np.ndarray, copies: np.ndarray, resident: np.ndarray, part: np.ndarray,
              across: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of links of each vector and the smallest position it is linked to in this cell.

    Two visitors are left to the cells where they live. ``across`` compares only
    vectors of different parts. Vectors count as often as they have copies.
    """
    n = len(vectors)
    links, root = np.zeros(n), np.arange(n)
    for at in range(0, n, ROWS_AT_ONCE):
        rows = slice(at, min(n, at + ROWS_AT_ONCE))
        near = vectors[rows] @ vectors.T >= threshold
        near &= np.arange(n) > np.arange(n)[rows, None]
        near &= resident | resident[rows, None]
        if across:
            near &= part != part[rows, None]
        i, j = np.nonzero(near)
        i += at
        links += np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)
        root = local_components(n, np.concatenate([i, np.arange(n)]), np.concatenate([j, root]))
    return links, root


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, pivots: int = 16,
                           cell_size: int = 2000) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors are compared when their labels are equal and not null, and linked when their
    cosine, in double precision, is at least ``threshold``. A vector that is null, empty, zero or
    holds a null or non-finite number links with nothing, nor do vectors of different length.
    n_links counts the other rows linked directly, component_id is the smallest
    vec_id reachable, and kept marks the row that has it. Equal vectors are joined
    once and counted with their number; a repeated row counts as another vector.
    ``pivots`` vectors, those with the smallest hashes, are the pivots. Other
    columns are ignored; an empty table gives an empty result.
    """
    number = F.col("embedding")
    usable = F.col("label").isNotNull() & F.exists(number, lambda x: x != 0) & F.forall(
        number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    key = F.when(usable, F.struct(F.xxhash64("label", "embedding").alias("hi"),
                                  F.xxhash64(F.lit(1), "label", "embedding").alias("lo")))
    given = vectors.schema["embedding"].dataType.simpleString()
    kind = given if given == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind), F.col("label")) \
        .select("*", key.alias("key"))
    distinct = rows.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")).checkpoint()
    chosen = distinct.orderBy(F.xxhash64("node"), "node").limit(pivots).select("embedding").collect()
    by_length: dict[int, list] = {}
    for r in chosen:
        by_length.setdefault(len(r.embedding), []).append(r.embedding)
    centres = {k: _matrix(pa.array(v)) for k, v in by_length.items()}
    reach = math.sqrt(2 - 2 * threshold)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.compute.list_value_length(batch.column("embedding")).to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                own = centres.get(int(length))
                if own is None:
                    home, visits = np.zeros(len(part), int), [[]] * len(part)
                else:
                    home, near = visited_cells(_matrix(part.column("embedding")), own, reach)
                    visits = [np.flatnonzero(row).tolist() for row in near]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(home.astype(np.int32)), pa.array(visits, pa.list_(pa.int32()))],
                    [*part.schema.names, "home", "visits"])

    label = distinct.schema["label"].dataType.simpleString()
    dealt = distinct.select("node", "copies", "label", "embedding").mapInArrow(
        deal, f"node long, copies long, label {label}, embedding {kind}, home int, visits array<int>")
    members = dealt.select("node", "copies", "label", "embedding", F.size("embedding").alias("length"), "home",
                           F.explode(F.array_append("visits", F.col("home"))).alias("cell"))
    keys = ["label", "length", "cell"]
    cells = meet_in_parts(members, keys, "node", cell_size)

    def join(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("node")
        column = {c: table.column(c).to_numpy() for c in ("node", "copies", "own_part", "home", "cell", "part_a", "part_b")}
        links, root = join_cell(
            _matrix(table.column("embedding").combine_chunks()), column["copies"], column["home"] == column["cell"],
            column["own_part"], column["part_a"][0] != column["part_b"][0], threshold)
        found = np.flatnonzero(links)
        return pa.table({"node": column["node"][found], "links": links[found].astype(np.int64),
                         "root": column["node"][root[found]]})

    links = cells.groupBy(*keys, "part_a", "part_b").applyInArrow(join, "node long, links long, root long").checkpoint()
    components = connected_components(links.select("node", "root"))
    groups = (distinct.select("key", "node", "copies")
              .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(components, "node", "left")
              .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    return rows.select("vec_id", "key").join(groups, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
