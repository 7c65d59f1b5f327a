"""Random forests and boosted trees for several classes, many of them grown at once.

Spark bins the training rows to one byte a feature and writes them to the shared folder, dealt at random into blocks.
Tasks read the blocks from there, and each grows one booster or some trees of a forest. This suits searches and
cross-validation, which need hundreds of fits of the same rows: no fit waits for the stages of another.

* Forest: every tree sees a bootstrap sample and tries a random choice of features at each node; its leaves
  hold the shares of the classes.
* Booster: each round adds one tree whose leaves hold a value for every class (softmax gradients).

Every model learns from all rows. Up to ``BLOCK_ROWS`` they are one block, which all trees learn from. Beyond, successive
trees take turns with the blocks, so that a task holds one block at a time and no row is left out: a forest is bagged
from random parts of the rows, and a booster corrects on each block what all its earlier trees leave wrong there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.trees import NODE_SCHEMA, Trees
from riskloom.workspace import open_parquet, scratch_path

BLOCK_ROWS = 200_000         # about how many rows a tree learns from, more if there are fewer trees than blocks
EDGE_ROWS = 20_000           # rows from which the limits of the bins are taken
BINS = 32
SAMPLE_PARTS = 1_000_000     # a sample is made of some of so many classes of hash values
FOREST_TREES = 20            # trees of a forest that one task grows


@dataclass(frozen=True)
class TreeSettings:
    """How to grow one ensemble."""

    trees: int
    boosted: bool
    depth: int
    rate: float = 0.1                # share of a tree's correction that a booster takes
    leaves: int | None = None        # limit of leaves in a tree
    leaf_rows: int = 1               # fewest rows in a leaf
    leaf_curve: float = 0.5          # a booster's leaf has at least this curvature of the loss, which falls as rows are learned
    balanced: bool = False           # weight rows by class: n / (classes * rows of the class)
    without_fold: int | None = None  # leave out the rows of this fold
    seed: int = 42
    first_tree: int = 0              # of a forest whose trees are grown by several tasks


@dataclass(frozen=True)
class BinnedRows:
    """Training rows with a byte for each feature, in blocks that tasks read."""

    blocks: list[tuple[str, ...]]    # the files of each block
    edges: np.ndarray
    counts: dict[int, np.ndarray]    # rows of each class by fold
    turn: int                        # successive trees that learn from one block

    def block_of(self, tree: int) -> tuple[str, ...]:
        return self.blocks[tree // self.turn % len(self.blocks)]


@lru_cache(maxsize=1)
def read_block(files: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``codes[feature, row]``, label and fold of a block's rows."""
    # Sorted, so that sums of floating-point numbers do not depend on how the rows were written.
    table = pa.concat_tables(open_parquet(f).read() for f in files) \
        .sort_by([(c, "ascending") for c in ("row_id", "codes", "label", "fold")])
    codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8).reshape(len(table), -1).T.copy()
    return codes, table["label"].to_numpy(), table["fold"].to_numpy()


def _sampled(rows: DataFrame, total: int, limit: int, salt: int) -> DataFrame:
    """All rows, or about ``limit`` of them chosen by row_id."""
    if total <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64("row_id", F.lit(salt)), F.lit(SAMPLE_PARTS)) < limit * SAMPLE_PARTS // total)


def matrix(column: pa.Array) -> np.ndarray:
    """An array of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bin_rows(rows: DataFrame, trees: int, classes: int, block_rows: int = BLOCK_ROWS) -> BinnedRows:
    """The rows (row_id, features, label and perhaps fold), binned so that ``trees`` successive trees see all of them."""
    fold = F.col("fold") if "fold" in rows.columns else F.lit(-1)
    rows = rows.select("row_id", vector_to_array("features").alias("x"), F.col("label").cast("int").alias("label"),
                       fold.cast("int").alias("fold"))
    counts: dict[int, np.ndarray] = {}
    for of, label, count in rows.groupBy("fold", "label").count().collect():
        counts.setdefault(of, np.zeros(classes, np.int64))[label] = count
    total = int(sum(c.sum() for c in counts.values()))
    seen = matrix(_sampled(rows, total, EDGE_ROWS, 1).select("x").toArrow()["x"].combine_chunks())
    edges = np.quantile(seen, np.arange(1, BINS) / BINS, axis=0, method="lower").T.copy()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column(1))
                codes = np.stack([np.searchsorted(e, v) for e, v in zip(edges, x.T)], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(bytes, codes), pa.binary()), *batch.columns[2:]],
                                                 ["row_id", "codes", "label", "fold"])

    blocks = max(1, min(math.ceil(total / block_rows), trees))
    path = scratch_path(rows.sparkSession, "binned-rows")
    rows.mapInArrow(code, "row_id long, codes binary, label int, fold int") \
        .withColumn("block", F.pmod(F.xxhash64("row_id", F.lit(2)), F.lit(blocks)).cast("int")) \
        .repartition(blocks, "block").write.partitionBy("block").parquet(path)
    files = sorted(rows.sparkSession.read.parquet(path).inputFiles())
    return BinnedRows([tuple(same) for _, same in groupby(files, lambda f: f.rsplit("/", 1)[0])], edges, counts, max(1, trees // blocks))


def _sums(codes: np.ndarray, chosen: np.ndarray | None, rows: np.ndarray, node: np.ndarray, nodes: int,
          values: list[np.ndarray]) -> np.ndarray:
    """Sums of ``values`` over the rows of a node up to each bin: ``[value, feature, node, bin]``.

    ``chosen`` lists the features that each node tries, all of them if it is None."""
    width = len(codes) if chosen is None else chosen.shape[1]
    sums = np.empty((len(values), width, nodes * BINS))
    values = [v[rows] for v in values]
    begin = node * BINS
    for k in range(width):
        slot = begin + (codes[k, rows] if chosen is None else codes[chosen[node, k], rows])
        for total, value in zip(sums, values):
            total[k] = np.bincount(slot, value, nodes * BINS)
    return np.cumsum(sums.reshape(len(values), width, nodes, BINS), axis=3)


def _gains(sums: np.ndarray, boosted: bool, settings: TreeSettings) -> np.ndarray:
    """What a split of each node after each bin gains, ``[node, feature * bin]``; sums are those of the weight, of
    the pulls of all classes but the last and, where leaves need several rows, of the rows."""
    weight, *pulls = sums
    rows = pulls.pop() if settings.leaf_rows > 1 else None
    smooth, least = (1.0, settings.leaf_curve) if boosted else (1e-12, 1e-9)
    # The pulls of all classes on a row add up to nothing in a booster, and to its weight in a forest.
    pulls.append((0 if boosted else weight) - sum(pulls))
    beyond = weight[..., -1:] - weight
    low, high, whole = (sum(x * x for x in side) for side in zip(*((p, p[..., -1:] - p, p[..., -1:]) for p in pulls)))
    gain = low / (weight + smooth) + high / (beyond + smooth) - whole / (weight[..., -1:] + smooth)
    gain[np.minimum(weight, beyond) <= least] = 0
    if rows is not None:
        gain[np.minimum(rows, rows[..., -1:] - rows) < settings.leaf_rows] = 0
    return gain.transpose(1, 0, 2).reshape(gain.shape[1], -1)


def grow_tree(codes: np.ndarray, weight: np.ndarray, count: np.ndarray, pulls: np.ndarray, settings: TreeSettings,
              random: np.random.Generator) -> tuple[np.ndarray, ...]:
    """One tree, grown level by level: (feature, bin, left, tally) of its nodes, and the leaf of each row.

    The tally of a node has its rows and the sum of their pulls for each class.
    """
    boosted, tried = settings.boosted, max(1, round(len(codes) ** 0.5))
    leaf, values = np.zeros(codes.shape[1], np.int64), [weight, *pulls[:-1]] + [count] * (settings.leaf_rows > 1)
    rows = np.flatnonzero(count)
    node, nodes, leaves, above = np.zeros(len(rows), np.int64), np.zeros(1, np.int64), 1, None
    feature, cut, left = np.array([-1]), np.array([0]), np.array([-1])
    tally = np.array([[v.sum()] for v in (count, *pulls)])
    for _ in range(settings.depth):
        chosen = None if boosted else np.argsort(random.random((len(nodes), len(codes))), axis=1)[:, :tried]
        if above is None or not boosted:
            sums = _sums(codes, chosen, rows, node, len(nodes), values)
        else:
            # Of two nodes with one parent, the smaller is summed up and the other is what is left of the parent.
            small = np.bincount(node, minlength=len(nodes)).reshape(-1, 2).argmin(axis=1)
            own = node % 2 == small[node // 2]
            part = _sums(codes, None, rows[own], node[own] // 2, len(small), values)
            sums = np.empty((*above.shape[:2], len(nodes), BINS))
            sums[:, :, 2 * np.arange(len(small)) + small] = part
            sums[:, :, 2 * np.arange(len(small)) + 1 - small] = above - part
        gain = _gains(sums, boosted, settings)
        best = gain.argmax(axis=1)
        won = gain[np.arange(len(best)), best]
        split = won > 1e-9
        if settings.leaves is not None and leaves + split.sum() > settings.leaves:
            split[np.argsort(-won, kind="stable")[settings.leaves - leaves:]] = False
        new = int(split.sum())
        if not new:
            break
        leaves += new
        by, at = best // BINS, best % BINS
        by = by if chosen is None else chosen[np.arange(len(by)), by]
        feature[nodes[split]], cut[nodes[split]], left[nodes[split]] = by[split], at[split], len(feature) + 2 * np.arange(new)
        rows, node = rows[split[node]], node[split[node]]
        node = 2 * (np.cumsum(split) - 1)[node] + (codes[by[node], rows] > at[node])
        nodes, above = len(feature) + np.arange(2 * new), sums[:, :, split]
        leaf[rows] = nodes[node]
        feature, cut, left = (np.append(c, np.full(2 * new, v)) for c, v in ((feature, -1), (cut, 0), (left, -1)))
        fresh = np.stack([np.bincount(node, v[rows], 2 * new) for v in (count, *pulls)])
        tally = np.append(tally, fresh, axis=1)
        # Nodes that cannot be split any more are left alone: those of one class, or pairs with little left to learn.
        if boosted:
            goes_on = np.repeat(np.bincount(node, weight[rows], 2 * new).reshape(-1, 2).max(axis=1) >= 2 * settings.leaf_curve, 2)
            above = above[:, :, goes_on[::2]]
        else:
            goes_on = np.count_nonzero(fresh[1:] > 1e-9, axis=0) > 1
        rows, node = rows[goes_on[node]], node[goes_on[node]]
        node, nodes = (np.cumsum(goes_on) - 1)[node], nodes[goes_on]
        if not len(nodes):
            break
    return feature, cut, left, tally, leaf


def _leaf(codes: np.ndarray, feature: np.ndarray, cut: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The leaf of a tree that each row reaches."""
    leaf, going = np.zeros(codes.shape[1], np.int64), np.arange(codes.shape[1])
    while len(going):
        at = leaf[going]
        inner = feature[at] >= 0
        going, at = going[inner], at[inner]
        leaf[going] = left[at] + (codes[feature[at], going] > cut[at])
    return leaf


def grow(data: BinnedRows, settings: TreeSettings, classes: int) -> Trees:
    """A booster, or the trees of a forest from ``first_tree`` on."""
    share = sum((c for fold, c in data.counts.items() if fold != settings.without_fold), np.zeros(classes, np.int64))
    total = int(share.sum())
    by_class = total / (np.count_nonzero(share) * np.maximum(share, 1)) if settings.balanced else np.ones(classes)
    parts = []

    def add(feature: np.ndarray, cut: np.ndarray, left: np.ndarray, value: np.ndarray, rows: np.ndarray) -> None:
        threshold = np.where(feature >= 0, data.edges[feature, np.minimum(cut, BINS - 2)], 0)
        parts.append((np.full(len(feature), settings.first_tree + len(parts)), feature, threshold, left, value, rows))

    if settings.boosted:
        # The first tree is a single leaf with the classes' shares.
        start = np.log(np.maximum(by_class * share, 0.5) / total)
        add(np.array([-1]), np.array([0]), np.array([-1]), start[None], np.array([total]))
    block, grown = None, []
    for k in range(settings.first_tree, settings.first_tree + settings.trees):
        random = np.random.default_rng((settings.seed, k))
        if block != data.block_of(k):
            block = data.block_of(k)
            codes, label, fold = read_block(block)
            if settings.without_fold is not None:
                kept = fold != settings.without_fold
                codes, label = codes[:, kept], label[kept]
            weight, wanted, once = by_class[label], np.eye(classes)[label].T, np.ones(len(label))
            if settings.boosted:
                score = np.repeat(start[:, None], len(label), axis=1)
                for *tree, value in grown:
                    score += value[_leaf(codes, *tree)].T
        if settings.boosted:
            p = np.exp(score - score.max(axis=0))
            p /= p.sum(axis=0)
            pulls, curve = (wanted - p) * weight, p * (1 - p) * weight
            feature, cut, left, tally, leaf = grow_tree(codes, curve.mean(axis=0), once, pulls, settings, random)
            curves = np.stack([np.bincount(leaf, c, len(feature)) for c in curve], axis=1)
            value = settings.rate * tally[1:].T / (curves + 1)
            score += value[leaf].T
            grown.append((feature, cut, left, value))
        else:
            drawn = np.bincount(random.integers(0, len(label), len(label)), minlength=len(label)).astype(float)
            feature, cut, left, tally, _ = grow_tree(codes, weight * drawn, drawn, wanted * weight * drawn, settings, random)
            value = (tally[1:] / tally[1:].sum(axis=0)).T
        add(feature, cut, left, value, np.rint(tally[0]).astype(np.int64))
    return Trees(*(np.concatenate(c) for c in zip(*parts)))


def fit_ensembles(rows: DataFrame, settings: Sequence[TreeSettings], classes: int = 3, fewest: int | None = None,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The node tables of one ensemble for each of ``settings``, whose position is in the column ``model``.

    The first ``fewest`` trees of each learn from all rows; by default these are as many as the smallest ensemble has."""
    spark = rows.sparkSession
    data = bin_rows(rows, fewest or min(s.trees for s in settings), classes, block_rows)
    work = []
    for model, s in enumerate(settings):
        step = s.trees if s.boosted else FOREST_TREES
        work += [(model, replace(s, first_tree=k, trees=min(step, s.trees - k))) for k in range(0, s.trees, step)]
    work.sort(key=lambda w: -w[1].boosted * w[1].trees * w[1].depth)  # the longest fits first

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column(0).to_pylist():
                model, s = work[k]
                nodes = grow(data, s, classes).to_arrow()
                yield from nodes.add_column(0, "model", pa.array(np.full(len(nodes), model), pa.int32())).to_batches()

    return spark.range(len(work), numPartitions=len(work)).mapInArrow(fit, f"model int, {NODE_SCHEMA}")
