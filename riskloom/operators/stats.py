"""Statistics that fitted steps learn: quantiles, fences, medians, group medians.

Every statistic is one aggregate job over all requested columns at once; only the
resulting numbers (or a size-checked table of group statistics) reach the driver.
Exact quantiles interpolate linearly between order statistics and are ranked across
tasks; the approximate variants are cheaper and state their rank error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.75)
FENCE_K = 1.5

# Group statistics are applied as a literal lookup when there are at most this many
# groups; beyond it they are joined back with a shuffle join.
MAX_LOOKUP_GROUPS = 10_000

# percentile_approx accuracy; rank error is at most 1 / accuracy of the count.
APPROX_ACCURACY = 10_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_quantiles(df: DataFrame, columns: dict, probs) -> dict:
    """{name: [q(p) for p in probs]} for each named column expression.

    Linear interpolation between order statistics; NULLs are ignored and a column
    without values gives a list of None. Distinct values are ranked across tasks
    (see :func:`distributed_quantiles`), so no task gathers a column.
    """
    return distributed_quantiles(df, columns, probs) if columns else {}


# Half the width, in shares of the rows, of the brackets within which exact quantiles are looked for, and the
# accuracy of the sketch that sets their ends. The sketch may be wrong by a fifth of that width.
BRACKET = 0.005
BRACKET_ACCURACY = 1_000


def _brackets(df: DataFrame, names: list[str], probs) -> dict:
    """{name: [(low, high), ...]}: ranges of values that hold the quantiles, from highest to lowest."""
    probes = [x for p in sorted(probs, reverse=True) for x in (max(0.0, p - BRACKET), min(1.0, p + BRACKET))]
    row = df.agg(*[F.count(n).alias(f"n_{n}") for n in names],
                 *[F.percentile_approx(n, probes, BRACKET_ACCURACY).alias(n) for n in names]).first()
    out = {}
    for n in names:
        ends = row[n] or []
        # A bracket reaches at least two ranks to either side; few rows lie in one bracket altogether.
        few = row[f"n_{n}"] * (BRACKET - 1 / BRACKET_ACCURACY) < 2
        out[n] = [(-math.inf, math.inf)] if few else [
            (-math.inf if probes[k] == 0 else ends[k], math.inf if probes[k + 1] == 1 else ends[k + 1]) for k in range(0, len(ends), 2)]
    return out


def _collapsed(value: Column, brackets) -> Column:
    """(v, gap): a value within a bracket as it is, and all values between two brackets as the end of the lower
    one, with gap = 1 to come after it."""
    def pair(v: Column, gap: int) -> Column:
        return F.struct(v.cast("double").alias("v"), F.lit(gap).alias("gap"))

    out = None
    for low, high in brackets:
        above = value > F.lit(high)
        out = F.when(above, pair(F.lit(high), 1)) if out is None else out.when(above, pair(F.lit(high), 1))
        out = out.when(value >= F.lit(low), pair(value, 0))
    return out.otherwise(pair(F.lit(-math.inf), 1))


def distributed_quantiles(df: DataFrame, columns: dict, probs, group=None) -> dict:
    """Exact quantiles without gathering a column in one task.

    1. A sketch brackets every wanted rank between two values, about a hundredth of the rows apart.
    2. Count rows per (column, distinct value). All values between two brackets are one, so the partial
       aggregation leaves little more than the brackets' values for the shuffle.
    3. Range-partition those counts by (column, value). The partitions' totals tell which
       of them hold the wanted ranks (two per probability); a partition holds one column's
       values, or the end of one and the beginning of the next.
    4. Rank the values of those partitions only, bring the wanted ones back and interpolate.

    With ``group`` the ranks are taken per (column, group value), without brackets, and the result
    is ``{name: {group_value: [...]}}``; a hot group is spread like any column.
    """
    from pyspark.sql import Window

    probs = [float(p) for p in probs]
    names = list(columns)
    g = _col(group) if group is not None else F.lit(None).cast("string")
    df = df.select(g.alias("g"), *[_col(e).cast("double").alias(f"v{i}") for i, e in enumerate(columns.values())])
    held = [f"v{i}" for i in range(len(names))]
    brackets = _brackets(df, held, probs) if group is None else dict.fromkeys(held, [(-math.inf, math.inf)])
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.struct(F.lit(i).alias("i"), F.col("g")).alias("c"),
                 F.when(F.col(v).isNotNull(), _collapsed(F.col(v), brackets[v])).alias("x")) for i, v in enumerate(held)])))
    if group is not None:
        pairs = pairs.where(F.col("c.g").isNotNull())
    counts = pairs.where(F.col("x").isNotNull()).select("c", "x.v", "x.gap").groupBy("c", "v", "gap").agg(F.count(F.lit(1)).alias("k"))
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = counts.repartitionByRange(parts, "c", "v", "gap").withColumn("p", F.spark_partition_id())
    from riskloom.workspace import materialize
    ranged = materialize(ranged, "quantile-ranks")
    totals = ranged.groupBy("c", "p").agg(F.sum("k").alias("t")).collect()
    sizes = {}
    for r in totals:
        key = (r["c"]["i"], r["c"]["g"])
        sizes[key] = sizes.get(key, 0) + r["t"]
    if not sizes:
        return {n: ({} if group is not None else [None] * len(probs)) for n in names}
    wanted = {key: {rank for p in probs for rank in _ranks(n, p)} for key, n in sizes.items()}
    passed, targets = dict.fromkeys(sizes, 0), []
    for r in sorted(totals, key=lambda r: r["p"]):
        key = (r["c"]["i"], r["c"]["g"])
        held = sorted(w for w in wanted[key] if passed[key] < w <= passed[key] + r["t"])
        if held:
            targets.append((key, r["p"], passed[key], held))
        passed[key] += r["t"]
    targets = df.sparkSession.createDataFrame(targets, "c struct<i:int,g:string>, p int, off long, wanted array<long>")
    local = Window.partitionBy("c", "p").orderBy("v", "gap").rowsBetween(Window.unboundedPreceding, 0)
    # At most two rows for each probability, column and group.
    ranked = (ranged.join(F.broadcast(targets), ["c", "p"])
              .withColumn("hi", F.col("off") + F.sum("k").over(local))
              .withColumn("lo", F.col("hi") - F.col("k") + 1))
    hits = ranked.where(F.exists("wanted", lambda x: (x >= F.col("lo")) & (x <= F.col("hi")))) \
        .select("c", "v", "gap", "lo", "hi").collect()
    if any(r["gap"] for r in hits):
        raise RuntimeError("a quantile lies outside the bracket that the sketch gave")
    by_key = {}
    for r in hits:
        by_key.setdefault((r["c"]["i"], r["c"]["g"]), []).append((r["lo"], r["hi"], r["v"]))
    if group is not None:
        out = {name: {} for name in names}
        for (i, gv), n in sizes.items():
            out[names[i]][gv] = _interpolate(sorted(by_key.get((i, gv), [])), n, probs, names[i])
        return out
    out = {}
    for i, name in enumerate(names):
        n = sizes.get((i, None))
        out[name] = ([None] * len(probs) if not n
                     else _interpolate(sorted(by_key.get((i, None), [])), n, probs, name))
    return out


def _ranks(n: int, p: float) -> tuple[int, int]:
    """The two ranks, from 1, between which quantile ``p`` of ``n`` values lies."""
    below = math.floor((n - 1) * p + 1)
    return below, min(below + 1, n)


def _interpolate(rows, n, probs, name):
    """Linear quantiles from the (lo, hi, value) rank ranges covering the wanted positions."""
    def at(pos):
        for lo, hi, v in rows:
            if lo <= pos <= hi:
                return v
        raise RuntimeError(f"rank {pos} of {name} not found")

    res = []
    for p in probs:
        f, after = _ranks(n, p)
        a, b = at(f), at(after)
        res.append(a if a == b else a + ((n - 1) * p + 1 - f) * (b - a))
    return res


def approx_quantiles(df: DataFrame, columns: dict, probs, accuracy: int = APPROX_ACCURACY) -> dict:
    """Like :func:`exact_quantiles` with ``percentile_approx``: each answer is a
    value of the column within ``1/accuracy`` of the count in rank."""
    if not columns:
        return {}
    probs = [float(p) for p in probs]
    row = df.agg(*[F.percentile_approx(_col(e), probs, accuracy).alias(n)
                   for n, e in columns.items()]).first()
    return {n: ([float(v) for v in row[n]] if row[n] is not None else [None] * len(probs))
            for n in columns}


def upper_fence(q1, q3, k: float = FENCE_K):
    """Q3 + k (Q3 - Q1); None when the column has no values."""
    if q1 is None or q3 is None:
        return None
    return q3 + k * (q3 - q1)


def iqr_fences(df: DataFrame, columns: dict, exact: bool = True) -> dict:
    """{name: (q1, q3, fence)} for each column, in one aggregate job."""
    qs = (exact_quantiles if exact else approx_quantiles)(df, columns, QUARTILES)
    return {n: (q[0], q[1], upper_fence(q[0], q[1])) for n, q in qs.items()}


def medians(df: DataFrame, columns: dict) -> dict:
    return {n: q[0] for n, q in exact_quantiles(df, columns, [0.5]).items()}


def group_medians(df: DataFrame, group, columns: dict, max_groups: int | None = None):
    """Median of each column per non-null group value.

    Returns ``{name: {group_value: median}}`` when the number of groups is within
    ``max_groups`` (by default MAX_LOOKUP_GROUPS), ranked across tasks by :func:`distributed_quantiles`, so a group with a
    large share of the rows is not merged in one task. More groups come back as a
    DataFrame (``_group`` plus one column per name) for a join.
    """
    max_groups = MAX_LOOKUP_GROUPS if max_groups is None else max_groups
    g = _col(group).alias("_group")
    narrow = df.select(g, *[_col(e).alias(n) for n, e in columns.items()]).where(F.col("_group").isNotNull())
    if narrow.select("_group").distinct().limit(max_groups + 1).count() > max_groups:
        return narrow.groupBy("_group").agg(*[F.median(n).alias(n) for n in columns])
    res = distributed_quantiles(narrow, {n: F.col(n) for n in columns}, [0.5], group="_group")
    return {n: {gv: q[0] for gv, q in res[n].items()} for n in columns}


def lookup(key, mapping: dict) -> Column:
    """Value of ``key`` in a small literal table; NULL for absent or NULL keys."""
    items = [(k, v) for k, v in mapping.items() if k is not None and v is not None]
    if not items:
        return F.lit(None).cast("double")
    pairs = []
    for k, v in sorted(items):
        pairs += [F.lit(k), F.lit(float(v))]
    return F.try_element_at(F.create_map(*pairs), _col(key))


def fill_from_groups(df: DataFrame, group, fitted, columns) -> DataFrame:
    """Fill NULLs in ``columns`` with their group's statistic.

    ``fitted`` is what :func:`group_medians` returned: a literal lookup, or a
    table to join back when there were too many groups to inline.
    """
    columns = list(columns)
    if isinstance(fitted, dict):
        return df.withColumns({c: F.coalesce(F.col(c), lookup(group, fitted[c])) for c in columns})
    stats = fitted.select(F.col("_group"), *[F.col(c).alias(f"_gstat_{c}") for c in columns])
    joined = df.withColumn("_group", _col(group)).join(stats, "_group", "left")
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_gstat_{c}")).alias(c) if c in columns
                           else F.col(c) for c in df.columns])
