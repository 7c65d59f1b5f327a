"""Neighbour fills over an ordered table, without one-task windows.

A forward fill per key (the customer) and a backward fill over the whole table
both need the rows in ``order``. A plain ``Window.partitionBy(key)`` would put a
hot key (a placeholder customer can hold a large share of all rows) into one task,
and an unpartitioned window puts the whole table there. Instead the rows are cut
into contiguous ``order`` ranges ("buckets"):

* inside a bucket, both fills are ordinary windows (one shuffle by bucket);
* across buckets, a value is carried by small per-(key, bucket) and per-bucket
  summary tables. The per-key carries are unioned into the data as leading rows,
  and the backward carry (one row per bucket, a proven bound) is broadcast.

Ties in ``order`` must be copies of one row, which is what makes any order among
them give the same result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.workspace import materialize

BUCKET = "_fill_bucket"
CARRY = "_fill_carry"

# Rows per bucket on large inputs; small inputs still get several buckets per
# shuffle partition so the work spreads over all cores.
ROWS_PER_BUCKET = 1_000_000
BUCKETS_PER_PARTITION = 4


def _bucket_plan(df: DataFrame, order: str, rows_per_bucket: int):
    """Where each range but the first begins: quantiles of ``order``, so that ranges hold
    about as many rows each, however the positions are spread. None for an empty table."""
    n = df.count()
    if not n:
        return None
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(parts * BUCKETS_PER_PARTITION, math.ceil(n / rows_per_bucket))
    cuts = df.agg(F.percentile_approx(order, [k / n_buckets for k in range(1, n_buckets)], 10 * n_buckets)).first()[0]
    return sorted(set(cuts or ()))


def _bucket(order: str, cuts: list):
    """The number of cuts at or below a position, found in two steps of about sqrt(n) comparisons."""
    if not cuts:
        return F.lit(0)
    step = math.isqrt(len(cuts)) + 1
    blocks = [cuts[i:i + step] for i in range(0, len(cuts), step)]
    passed = lambda bounds: F.size(F.filter(bounds, lambda b: b <= F.col(order)))
    block = passed(F.array(*[F.lit(b[0]) for b in blocks]))
    inner = F.get(F.array(*[F.array(*map(F.lit, b)) for b in blocks]), block - 1)
    return F.when(block == 0, 0).otherwise((block - 1) * step + passed(inner))


def _last_seen(c: str, order: str):
    """The latest non-null value of a group (``max_by`` skips NULL orderings and,
    unlike a max over structs, runs as a hash aggregate)."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def _first_seen(c: str, order: str):
    """The earliest non-null value of a group."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def _key_carries(data: DataFrame, cols, key: str, order: str, or_later: bool) -> DataFrame:
    """Per (key, bucket): the key's last value before the bucket, for each column
    whose first rows in the bucket are gaps. One row per such (key, bucket).

    With ``or_later`` a key without an earlier value gives its first value, which is
    then the nearest later one."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            _last_seen(c, order).alias(f"_last{i}"),
            F.min(F.when(F.col(c).isNull(), F.col(order))).alias(f"_gap{i}"),
            F.min(F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_val{i}"),
        ]
        if or_later:
            aggs.append(_first_seen(c, order).alias(f"_first{i}"))
    summary = data.groupBy(key, BUCKET).agg(*aggs)
    by_key = Window.partitionBy(key).orderBy(BUCKET)
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    anywhere = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = []
    for i, c in enumerate(cols):
        gap, val = F.col(f"_gap{i}"), F.col(f"_val{i}")
        leading_gap = gap.isNotNull() & (val.isNull() | (gap < val))
        prior = F.last(F.col(f"_last{i}"), ignorenulls=True).over(before)
        if or_later:
            prior = F.coalesce(prior, F.first(F.col(f"_first{i}"), ignorenulls=True).over(anywhere))
        carried.append(F.when(leading_gap, prior).alias(c))
    out = summary.select(key, BUCKET, *carried)
    any_carry = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        any_carry = any_carry | F.col(c).isNotNull()
    return out.where(any_carry)


def fill_neighbours(df: DataFrame, cols, key: str | None = "Customer_ID",
                    order: str = "row_id", forward: bool = True, backward: bool = True,
                    rows_per_bucket: int = ROWS_PER_BUCKET, within_key: bool = False) -> DataFrame:
    """Fill gaps in ``cols`` from neighbouring rows in ``order``.

    ``forward``: a gap takes the nearest earlier value of the same ``key``
    (or of the whole table when ``key`` is None). ``backward``: a gap still left
    takes the nearest later value in the whole table, whatever its key. Gaps
    after the last value stay NULL. All columns share one shuffle and one sort.

    ``within_key``: both fills stay within the key, so a key without any value keeps its gaps.
    """
    if within_key and (key is None or not (forward and backward)):
        raise ValueError("filling within a key needs the key and both directions")
    backward = backward and not within_key
    cols = list(cols)
    if not cols or not (forward or backward):
        return df
    names = df.columns
    plan = _bucket_plan(df, order, rows_per_bucket)
    if plan is None:
        return df
    data = df.withColumn(BUCKET, _bucket(order, plan))

    if forward and key is not None:
        carries = _key_carries(data, cols, key, order, within_key)
        data = (data.withColumn(CARRY, F.lit(False))
                .unionByName(carries.withColumn(CARRY, F.lit(True)), allowMissingColumns=True))
    data = data.repartition(BUCKET)

    if forward:
        parts = [BUCKET] + ([key] if key is not None else [])
        w = (Window.partitionBy(*parts)
             .orderBy(*([F.col(CARRY).desc()] if key is not None else []), F.col(order))
             .rowsBetween(Window.unboundedPreceding, 0))
        if key is not None:
            # A row without a key is nobody's neighbour: it keeps its own value.
            data = data.select(*[F.when(F.col(key).isNull(), F.col(c))
                                 .otherwise(F.last(c, ignorenulls=True).over(w)).alias(c)
                                 if c in cols else c for c in data.columns])
            data = data.where(~F.col(CARRY)).drop(CARRY)
        else:
            data = data.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols else c
                                 for c in data.columns])
        if key is None and not backward:
            data = _global_forward_carry(data, cols, order)
            return data.select(*names)

    if not backward:
        return data.select(*names)

    w = (Window.partitionBy(BUCKET).orderBy(F.col(order).desc())
         .rowsBetween(Window.unboundedPreceding, 0))
    data = data.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols else c
                         for c in data.columns])
    data = materialize(data, "fill")

    # Per bucket, its first value after the in-bucket fills; a bucket's gaps
    # take the first value of the nearest later bucket that has one.
    heads = data.groupBy(BUCKET).agg(*[_first_seen(c, order).alias(c) for c in cols])
    later = Window.orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = heads.select(BUCKET, *[F.last(F.col(c), ignorenulls=True).over(later)
                                   .alias(f"_next_{c}") for c in cols])
    # One row per bucket: bounded by rows / rows_per_bucket + a few per partition.
    out = data.join(F.broadcast(carry), BUCKET, "left")
    return out.select(*[F.coalesce(F.col(c), F.col(f"_next_{c}")).alias(c) if c in cols else c
                        for c in names])


def _global_forward_carry(data: DataFrame, cols, order: str) -> DataFrame:
    """Forward carry across buckets for a keyless forward fill."""
    data = materialize(data, "ffill")
    tails = data.groupBy(BUCKET).agg(*[_last_seen(c, order).alias(c) for c in cols])
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(BUCKET, *[F.last(F.col(c), ignorenulls=True).over(earlier)
                                   .alias(f"_prev_{c}") for c in cols])
    out = data.join(F.broadcast(carry), BUCKET, "left")
    return out.select(*[F.coalesce(F.col(c), F.col(f"_prev_{c}")).alias(c) if c in cols else c
                        for c in data.columns if c != BUCKET] + [F.col(BUCKET)])


def forward_fill(df: DataFrame, cols, key: str = "Customer_ID", order: str = "row_id") -> DataFrame:
    """Each gap takes the nearest earlier value of the same key."""
    return fill_neighbours(df, cols, key=key, order=order, forward=True, backward=False)


def backward_fill(df: DataFrame, cols, order: str = "row_id") -> DataFrame:
    """Each gap takes the nearest later value in the whole table."""
    return fill_neighbours(df, cols, key=None, order=order, forward=False, backward=True)
