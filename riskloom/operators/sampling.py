"""Stratified splits, folds and class weights with exact class quotas.

Ranks within a class are computed without a window over the whole class (which
would run each class in a single task): rows are grouped by (class, prefix of
the ordering key); a small table of group sizes gives each group its offset,
and only a group's own rows are sorted. For the split, only the one boundary
group per class needs ranking at all. Results depend on the seed and the rows,
never on partitioning.
"""

from __future__ import annotations

import heapq
import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK_KEY = "_rank_key"
PREFIX = "_rank_prefix"

# Aim for about this many rows per (class, prefix) group on large inputs.
ROWS_PER_GROUP = 500_000
MIN_PREFIX_BITS = 4
MAX_PREFIX_BITS = 16


def _prefix_bits(n: int) -> int:
    want = max(1, math.ceil(n / ROWS_PER_GROUP))
    return min(MAX_PREFIX_BITS, max(MIN_PREFIX_BITS, math.ceil(math.log2(want)) if want > 1 else 0))


def _with_hash_key(df: DataFrame, seed: int, bits: int, id_col: str) -> DataFrame:
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    return df.withColumns({RANK_KEY: F.shiftrightunsigned(h, 1),
                           PREFIX: F.shiftrightunsigned(h, 64 - bits)})


def _with_order_key(df: DataFrame, order: str, bits: int) -> DataFrame:
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    lo = lo or 0
    width = max(1, math.ceil(((hi or 0) - lo + 1) / (1 << bits)))
    return df.withColumns({RANK_KEY: F.col(order),
                           PREFIX: F.expr(f"(`{order}` - {lo}) div {width}")})


def class_counts(df: DataFrame, label: str) -> dict:
    rows = df.groupBy(label).count().collect()
    return {r[label]: r["count"] for r in rows}


def test_quotas(counts: dict, test_size: float) -> dict:
    """Test rows per class: floor or ceil of its share, total ceil(test_size * n),
    extra rows to the largest fractional parts (ties to the smaller label)."""
    frac = Fraction(str(test_size))
    n = sum(counts.values())
    total = math.ceil(frac * n)
    base = {c: math.floor(frac * k) for c, k in counts.items()}
    rest = sorted(counts, key=lambda c: (-(frac * counts[c] - base[c]), c))
    for c in rest[: total - sum(base.values())]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str = "label", test_size: float = 0.2,
                     seed: int = 42, id_col: str = "row_id", split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train'/'test') with exact class quotas of the test share.

    Labels must be non-null (callers check and refuse unknown labels first).
    """
    counts_by_class = class_counts(df, label)
    if None in counts_by_class:
        raise ValueError(f"{counts_by_class[None]} rows have no label; refusing to split")
    n = sum(counts_by_class.values())
    bits = _prefix_bits(n)
    keyed = _with_hash_key(df, seed, bits, id_col)
    groups = keyed.groupBy(label, PREFIX).count().collect()
    quotas = test_quotas(counts_by_class, test_size)

    # Per class: prefixes below the boundary are all test, above all train; the
    # boundary prefix contributes its first `need` rows in key order.
    boundary, need = {}, {}
    by_class = {}
    for r in groups:
        by_class.setdefault(r[label], []).append((r[PREFIX], r["count"]))
    for c, items in by_class.items():
        items.sort()
        left = quotas[c]
        boundary[c], need[c] = -1, 0
        for p, k in items:
            if left <= 0:
                break
            if k >= left:
                boundary[c], need[c] = p, left
                left = 0
                break
            left -= k
            boundary[c] = p + 1
            need[c] = 0
    bound = _class_map(label, boundary, "long")
    take = _class_map(label, need, "long")

    decided = (keyed.where(F.col(PREFIX) != bound)
               .withColumn(split_col, F.when(F.col(PREFIX) < bound, "test").otherwise("train")))
    edge = keyed.where(F.col(PREFIX) == bound)
    w = Window.partitionBy(label).orderBy(RANK_KEY, id_col)
    edge = edge.withColumn(split_col, F.when(F.row_number().over(w) <= take, "test").otherwise("train"))
    return decided.unionByName(edge).drop(RANK_KEY, PREFIX)


def _class_map(label: str, mapping: dict, dtype: str):
    expr = None
    for c, v in mapping.items():
        cond = F.col(label) == F.lit(c)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return (expr.otherwise(F.lit(None)) if expr is not None else F.lit(None)).cast(dtype)


def class_ranks(df: DataFrame, label: str = "label", seed: int | None = 42,
                id_col: str = "row_id", rank_col: str = "_class_rank") -> DataFrame:
    """Add the 0-based rank of each row within its class, by seeded hash
    (``seed``) or by ``id_col`` order (``seed=None``), plus ``_class_size``."""
    n = df.count()
    bits = _prefix_bits(n)
    keyed = (_with_hash_key(df, seed, bits, id_col) if seed is not None
             else _with_order_key(df, id_col, bits))
    sizes = keyed.groupBy(label, PREFIX).count()
    before = Window.partitionBy(label).orderBy(PREFIX).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(label)
    offsets = sizes.select(label, PREFIX,
                           F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"),
                           F.sum("count").over(whole).alias("_class_size"))
    # Bounded: classes x 2^MAX_PREFIX_BITS rows.
    joined = keyed.join(F.broadcast(offsets), [label, PREFIX], "left")
    w = Window.partitionBy(label, PREFIX).orderBy(RANK_KEY, id_col)
    ranked = joined.withColumn(rank_col, F.col("_offset") + F.row_number().over(w) - 1)
    return ranked.drop(RANK_KEY, PREFIX, "_offset")


def stratified_folds(df: DataFrame, label: str = "label", k: int = 5, seed: int | None = 42,
                     id_col: str = "row_id", fold_col: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..k-1; per class the fold sizes differ by at most one.

    With a seed the class's rows are dealt round-robin in seeded-hash order
    (shuffled folds); with ``seed=None`` each fold is a contiguous block of the
    class's rows in ``id_col`` order (unshuffled folds).
    """
    ranked = class_ranks(df, label, seed, id_col)
    if seed is not None:
        fold = (F.col("_class_rank") % k)
    else:
        fold = F.floor(F.col("_class_rank") * k / F.col("_class_size"))
    return ranked.withColumn(fold_col, fold.cast("int")).drop("_class_rank", "_class_size")


GROUP_BUCKETS = 1 << 14


def group_folds(df: DataFrame, group: str, k: int = 5, seed: int = 42, fold_col: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..k-1 so that all rows of a ``group`` lie in one fold, and folds are about equally large.

    Groups are hashed to GROUP_BUCKETS buckets. The largest bucket goes to the emptiest fold first, so one huge
    group fills a fold while the others share the rest. Fails if there are fewer buckets in use than folds.
    Null groups count as one.
    """
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), F.col(group)), F.lit(GROUP_BUCKETS)).cast("int"))
    sizes = keyed.groupBy("_bucket").count().collect()
    if len(sizes) < k:
        raise ValueError(f"{len(sizes)} groups cannot fill {k} folds")
    held, fold_of = [(0, fold) for fold in range(k)], []
    for size, bucket in sorted((-r["count"], r["_bucket"]) for r in sizes):
        rows, fold = heapq.heappop(held)
        heapq.heappush(held, (rows - size, fold))
        fold_of.append((bucket, fold))
    # Bounded: one row per bucket.
    folds = df.sparkSession.createDataFrame(fold_of, f"_bucket int, `{fold_col}` int")
    return keyed.join(F.broadcast(folds), "_bucket").drop("_bucket")


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights: n / (classes present x rows of the class)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.select(
        label, "rows",
        (F.sum("rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("rows")))
        .alias("weight"))


def with_class_weights(df: DataFrame, label: str = "label", weight_col: str = "weight") -> DataFrame:
    """Attach balanced class weights as a column (a literal lookup of the few classes)."""
    counts = class_counts(df, label)
    n, k = sum(counts.values()), len(counts)
    return df.withColumn(weight_col, _class_map(label, {c: n / (k * m) for c, m in counts.items()},
                                                "double"))
