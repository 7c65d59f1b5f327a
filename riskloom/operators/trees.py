"""Tree ensembles as plain tables of nodes.

A node table can be cut: the first 100 trees of a forest or booster are the ensemble that 100 trees
would have given, and a deep forest holds the shallower ones. One fit thus
scores many settings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.workspace import materialize, open_parquet

NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, value array<double>, rows long"
SLICE_NODES = 300_000      # about how many nodes a task packs for scoring at once
SLICE_SCHEMA = ("slice int, roots array<int>, feature array<short>, left array<int>, item array<int>, thresholds array<double>, "
                "values array<array<double>>")


@dataclass
class Trees:
    """Nodes of all trees, tree by tree.

    A row goes to the node ``left``, counted within its tree, if its feature is at most ``threshold``, and to the
    next one otherwise; a leaf has feature -1. ``value`` has a column for each class. ``rows`` is the
    number of training rows that reached the node.
    """

    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(np.append(True, self.tree[1:] != self.tree[:-1]))

    def totals(self, x: np.ndarray, after: Sequence[int], depth: int | None = None, min_split: int = 0) -> Iterator[np.ndarray]:
        """For each number of trees in ``after`` (ascending), the sum of their values for the rows of ``x``.

        ``depth`` and ``min_split`` give the sums as if trees had not grown deeper and nodes of
        fewer rows had not been split.
        """
        total, done, roots = np.zeros((len(x), self.value.shape[1])), 0, self.roots
        for stop in after:
            for root in roots[done:stop]:
                total += self.value[self._reached(x, int(root), depth, min_split)]
            done = stop
            yield total.copy()

    def _reached(self, x: np.ndarray, root: int, depth: int | None, min_split: int) -> np.ndarray:
        node, going, level = np.full(len(x), root), np.arange(len(x)), 0
        while len(going) and (depth is None or level < depth):
            at = node[going]
            inner = (self.feature[at] >= 0) & (self.rows[at] >= min_split)
            going, at = going[inner], at[inner]
            node[going] = root + self.left[at] + (x[going, self.feature[at]] > self.threshold[at])
            level += 1
        return node

    def cut(self, trees: int, depth: int | None = None, min_split: int = 0) -> Trees:
        """The ensemble of the first ``trees`` trees, not deeper than ``depth``, without splits of fewer than
        ``min_split`` rows."""
        kept = Trees(*(column[:np.searchsorted(self.tree, trees)] for column in vars(self).values()))
        closed = kept.rows < min_split
        if depth is not None:
            begin = np.repeat(kept.roots, np.diff(np.append(kept.roots, len(kept.tree))))
            at = kept.roots
            for _ in range(depth):
                at = at[kept.feature[at] >= 0]
                at = np.concatenate((begin[at] + kept.left[at], begin[at] + kept.left[at] + 1))
            closed[at] = True
        kept.feature = np.where(closed, -1, kept.feature)
        return kept

    def to_arrow(self) -> pa.Table:
        """A table with the columns of NODE_SCHEMA."""
        width = self.value.shape[1]
        begin = np.repeat(self.roots, np.diff(np.append(self.roots, len(self.tree))))
        value = pa.ListArray.from_arrays(np.arange(len(self.tree) + 1, dtype=np.int32) * width, self.value.reshape(-1))
        columns = [self.tree, np.arange(len(self.tree)) - begin, self.feature]
        return pa.table([*(pa.array(c, pa.int32()) for c in columns), pa.array(self.threshold, pa.float64()),
                         pa.array(self.left, pa.int32()), value, pa.array(self.rows, pa.int64())],
                        ["tree", "node", "feature", "threshold", "left", "value", "rows"])

    @staticmethod
    def of(nodes: DataFrame | pa.Table) -> Trees:
        """The trees of a table with the columns of NODE_SCHEMA."""
        table = nodes if isinstance(nodes, pa.Table) else nodes.toArrow()
        table = table.sort_by([("tree", "ascending"), ("node", "ascending")]).combine_chunks()
        columns = {c: table[c].to_numpy() for c in ("tree", "feature", "threshold", "left", "rows")}
        value = table["value"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        return Trees(value=value, **columns)


@dataclass
class ScoringTrees:
    """Successive trees reduced to what scoring needs, about 10 bytes a node.

    Equal thresholds and equal values are kept once: ``item`` is the place of an inner node's threshold in
    ``thresholds`` and of a leaf's value in ``values``.
    """

    roots: np.ndarray
    feature: np.ndarray
    left: np.ndarray
    item: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(trees: Trees) -> ScoringTrees:
        inner, item = trees.feature >= 0, np.empty(len(trees.feature), np.int32)
        thresholds, item[inner] = np.unique(trees.threshold[inner], return_inverse=True)
        values, places = np.unique(trees.value[~inner], axis=0, return_inverse=True)
        item[~inner] = places.reshape(-1)
        return ScoringTrees(trees.roots, trees.feature.astype(np.int16), trees.left.astype(np.int32), item, thresholds, values)

    def to_arrow(self, position: int) -> pa.Table:
        """A row with the columns of SLICE_SCHEMA."""
        columns = [[position], *([c] for c in (self.roots, self.feature, self.left, self.item, self.thresholds)), [list(self.values)]]
        types = [pa.int32(), *map(pa.list_, (pa.int32(), pa.int16(), pa.int32(), pa.int32(), pa.float64(), pa.list_(pa.float64())))]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["slice", *vars(self)])

    def add_to(self, total: np.ndarray, x: np.ndarray) -> None:
        """Add the values of the leaves that the rows of ``x`` reach."""
        for root in self.roots:
            node, going = np.full(len(x), root), np.arange(len(x))
            while len(going):
                at = node[going]
                inner = self.feature[at] >= 0
                going, at = going[inner], at[inner]
                node[going] = root + self.left[at] + (x[going, self.feature[at]] > self.thresholds[self.item[at]])
            total += self.values[self.item[node]]


def pack_for_scoring(nodes: DataFrame) -> list[str]:
    """The files to which tasks write all trees of a node table, packed for scoring in slices of about SLICE_NODES nodes."""
    count, last = nodes.agg(F.count("*"), F.max("tree")).first()
    step = math.ceil((last + 1) / math.ceil(count / SLICE_NODES))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        return ScoringTrees.of(Trees.of(table)).to_arrow(key[0].as_py())

    slices = nodes.groupBy(F.floor(F.col("tree") / step).cast("int").alias("slice")).applyInArrow(pack, SLICE_SCHEMA)
    return materialize(slices, "scoring-trees").inputFiles()


def read_packed(files: list[str]) -> list[ScoringTrees]:
    """The slices of packed trees in order. Tasks read them from the shared folder, so no model passes through the driver."""
    slices = []
    for file in files:
        for batch in open_parquet(file).iter_batches(batch_size=1):
            position, *lists, values = (c[0].values if pa.types.is_list(c.type) else c[0].as_py() for c in batch.columns)
            slices.append((position, ScoringTrees(*(c.to_numpy() for c in lists), values.flatten().to_numpy().reshape(len(values), -1))))
    return [trees for _, trees in sorted(slices, key=lambda s: s[0])]
