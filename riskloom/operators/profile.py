"""Table profiling: summaries, counts, quantiles, fences, correlations, histograms,
densities and box-plot statistics, as long tables.

Each profile is one multi-column aggregate (partial aggregation map-side, one
small final merge) whose single row is reshaped into a long table inside Spark
with ``inline``; counting by value unpivots the columns and aggregates by
(column, value). Profiles that need a fitted limit (fences, whiskers, bins)
take two passes and bring only the limits to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.text import parse_number, present
from riskloom.operators import stats


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _columns(columns) -> dict:
    if isinstance(columns, dict):
        return {n: _col(e) for n, e in columns.items()}
    return {c: F.col(c) for c in columns}


def _long(row_df: DataFrame, structs) -> DataFrame:
    return row_df.select(F.inline(F.array(*structs)))


def _unpivot(df: DataFrame, columns: dict, value_type: str = "string") -> DataFrame:
    pairs = [F.struct(F.lit(n).alias("column_name"), e.cast(value_type).alias("value"))
             for n, e in columns.items()]
    return df.select(F.inline(F.array(*pairs)))


def describe_numeric(df: DataFrame, columns) -> DataFrame:
    """Per column: count, mean, sample deviation, min, quartiles, max (NULLs ignored).

    Moments and extremes are one aggregate; the exact quartiles come from
    :func:`stats.exact_quantiles`, which ranks distinct values across tasks on
    large inputs."""
    cols = _columns(columns)
    x = {n: e.cast("double") for n, e in cols.items()}
    q = stats.exact_quantiles(df, x, [0.25, 0.5, 0.75])
    aggs = []
    for i, (n, e) in enumerate(x.items()):
        aggs += [F.count(e).alias(f"c{i}"), F.avg(e).alias(f"a{i}"),
                 F.stddev_samp(e).alias(f"s{i}"), F.min(e).alias(f"lo{i}"), F.max(e).alias(f"hi{i}")]
    row = df.agg(*aggs)
    structs = [F.struct(
        F.lit(n).alias("column_name"), F.col(f"c{i}").alias("count"),
        F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
        F.lit(q[n][0]).cast("double").alias("p25"), F.lit(q[n][1]).cast("double").alias("p50"),
        F.lit(q[n][2]).cast("double").alias("p75"), F.col(f"hi{i}").alias("max"))
        for i, n in enumerate(cols)]
    return _long(row, structs)


def value_counts(df: DataFrame, columns, keep_missing: bool = True) -> DataFrame:
    """(column_name, value, count) for every column and distinct value.

    Values are compared as text; NULL (missing) is one value when ``keep_missing``.
    """
    pairs = _unpivot(df, _columns(columns))
    if not keep_missing:
        pairs = pairs.where(F.col("value").isNotNull())
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def _every_column(summary: DataFrame, columns: dict, zeros) -> DataFrame:
    """The summary with a row for each column, with zeros where an empty table gave none."""
    names = summary.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    # One row per column on both sides.
    return names.join(F.broadcast(summary), "column_name", "left").fillna(0, subset=list(zeros)).select(summary.columns)


def describe_categorical(df: DataFrame, columns) -> DataFrame:
    """Per column: present values, distinct present values, the most frequent
    present value (ties to the smallest) and its frequency."""
    counts = value_counts(df, columns)
    seen = F.col("value").isNotNull()
    return _every_column(counts.groupBy("column_name").agg(
        F.sum(F.when(seen, F.col("count")).otherwise(F.lit(0))).cast("long").alias("count"),
        F.count("value").alias("unique"),
        F.min_by(F.col("value"), F.when(seen, F.struct(-F.col("count"), F.col("value")))).alias("top"),
        F.coalesce(F.max(F.when(seen, F.col("count"))), F.lit(0)).cast("long").alias("freq"),
    ), _columns(columns), ["count", "unique", "freq"])


def profile_columns(df: DataFrame, columns) -> DataFrame:
    """Per column: position, rows, missing cells (NULL or an NA token) and distinct
    present values compared exactly as text."""
    cols = _columns(columns)
    # A digest of 16 bytes stands for each value in the shuffle.
    digests = {n: F.unhex(F.md5(present(e.cast("string")))) for n, e in cols.items()}
    counts = _unpivot(df, digests, "binary").groupBy("column_name", "value").count()
    positions = F.create_map(*[x for i, n in enumerate(cols) for x in (F.lit(n), F.lit(i + 1))])
    return _every_column(counts.groupBy("column_name").agg(
        F.sum("count").cast("long").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(F.lit(0))).cast("long")
        .alias("missing_count"),
        F.count("value").alias("distinct_count"),
    ), cols, ["row_count", "missing_count", "distinct_count"]).select("column_name", F.element_at(positions, F.col("column_name")).cast("int").alias("position"),
             "row_count", "missing_count", "distinct_count")


def column_type_audit(df: DataFrame, columns) -> DataFrame:
    """Per column: the type that an inferring reader would give it, its present values that are
    numbers and that are not, and the most frequent of the latter (ties to the smallest).

    One stray value such as ``'34_'`` makes such a reader take a whole number column for
    text. Numbers are counted as one group before the shuffle, which carries only the junk."""
    cols = {n: present(e.cast("string")) for n, e in _columns(columns).items()}
    pairs = _unpivot(df, cols).withColumn("is_number", parse_number("value").isNotNull())
    counts = pairs.groupBy("column_name", "is_number", F.when(~F.col("is_number"), F.col("value")).alias("other")) \
        .agg(F.count(F.lit(1)).alias("n"))
    junk = F.col("other").isNotNull()
    out = counts.groupBy("column_name").agg(
        F.sum(F.when(F.col("is_number"), F.col("n")).otherwise(0)).alias("number_count"),
        F.sum(F.when(junk, F.col("n")).otherwise(0)).alias("other_count"),
        F.min_by("other", F.when(junk, F.struct(-F.col("n"), F.col("other")))).alias("top_other"),
        F.coalesce(F.max(F.when(junk, F.col("n"))), F.lit(0)).alias("top_other_count"))
    return out.select("column_name", F.when(F.col("other_count") == 0, "numeric").otherwise("text").alias("inferred_type"),
                      "number_count", "other_count", "top_other", "top_other_count")


# Sketches of distinct values have 2^14 registers: a standard error of 0.8 %, and exact up to some 1,500 values.
SKETCH_BITS = 14


def approx_distinct(df: DataFrame, columns) -> DataFrame:
    """Distinct present values per column, estimated by a sketch and never above the row count.

    Every task keeps one sketch per column."""
    cols = {n: present(e.cast("string")) for n, e in _columns(columns).items()}
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("value", SKETCH_BITS))
    return _every_column(_unpivot(df, cols).groupBy("column_name").agg(
        F.least(estimate, F.count("value")).alias("approx_distinct")), cols, ["approx_distinct"])


def value_frequencies(df: DataFrame, columns) -> DataFrame:
    """(column_name, value, frequency, share) over present values."""
    cols = {n: present(e) for n, e in _columns(columns).items()}
    counts = value_counts(df, cols, keep_missing=False)
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))
    # One row per profiled column.
    joined = counts.join(F.broadcast(totals), "column_name")
    return joined.select("column_name", "value", F.col("count").alias("frequency"),
                         (F.col("count") / F.col("_total")).alias("share"))


def token_counts(df: DataFrame, tokens: Column, name: str = "token") -> DataFrame:
    """Frequency of every element of an array column over the table."""
    return (df.select(F.explode(tokens).alias(name)).groupBy(name)
            .agg(F.count(F.lit(1)).alias("frequency")))


def count_checks(df: DataFrame, checks: dict) -> DataFrame:
    """(check_name, row_count) for named predicates; NULL never matches."""
    row = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"k{i}")
                   for i, p in enumerate(checks.values())])
    return _long(row, [F.struct(F.lit(n).alias("check_name"), F.col(f"k{i}").cast("long").alias("row_count"))
                       for i, n in enumerate(checks)])


def duplicate_counts(df: DataFrame, variants: dict) -> DataFrame:
    """One row: ``rows`` and, per named column list, rows minus distinct rows over
    those columns (NULL equals NULL)."""
    parts = [df.agg(F.count(F.lit(1)).alias("v")).select(F.lit("rows").alias("k"), "v")]
    for name, cols in variants.items():
        extra = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
                 .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v")))
        parts.append(extra.select(F.lit(name).alias("k"), "v"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.max(F.when(F.col("k") == n, F.col("v"))).cast("long").alias(n)
                       for n in ["rows", *variants]])


def nested_duplicate_counts(df: DataFrame, id_cols) -> DataFrame:
    """One row: ``rows``, ``duplicate_rows`` over all columns and
    ``duplicate_rows_without_ids`` over all columns but ``id_cols``.

    Rows are told apart by 128-bit keys of their identifiers and of the rest, so only keys and counts are shuffled.
    Copies are counted where they are read; a record that is sent very often leaves a task once. Within a group of
    equal rests, rows minus distinct identifiers are the full duplicates. NULL equals NULL throughout."""
    def key(columns) -> list[Column]:
        parts = [p for c in columns for p in (F.col(c).isNull(), F.col(c))]
        return [F.xxhash64(*parts), F.xxhash64(F.lit(1), *parts)]

    rest = [c for c in df.columns if c not in id_cols]
    keys = df.select(*[k.alias(n) for n, k in zip(("r1", "r2", "i1", "i2"), key(rest) + key(id_cols))])
    full = keys.groupBy("r1", "r2", "i1", "i2").agg(F.count(F.lit(1)).alias("k"))
    groups = full.groupBy("r1", "r2").agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("d"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("n") - F.col("d")), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows_without_ids"))


def column_quantiles(df: DataFrame, columns, probs, exact: bool = True,
                     accuracy: int = stats.APPROX_ACCURACY) -> DataFrame:
    """(column_name, probability, quantile) for every column and probability."""
    cols = {n: e.cast("double") for n, e in _columns(columns).items()}
    probs = [float(p) for p in probs]
    q = (stats.exact_quantiles(df, cols, probs) if exact
         else stats.approx_quantiles(df, cols, probs, accuracy))
    rows = [F.struct(F.lit(n).alias("column_name"), F.lit(p).alias("probability"),
                     F.lit(q[n][j]).cast("double").alias("quantile"))
            for n in cols for j, p in enumerate(probs)]
    return df.sparkSession.range(1).select(F.inline(F.array(*rows)))


def iqr_fence_table(df: DataFrame, columns, exact: bool = True) -> DataFrame:
    """(column_name, q1, q3, upper_fence, rows_above): Q3 + 1.5 IQR and the rows
    strictly above it."""
    cols = _columns(columns)
    fences = stats.iqr_fences(df, {n: e.cast("double") for n, e in cols.items()}, exact)
    row = df.agg(*[F.count_if(e.cast("double") > F.lit(fences[n][2])).alias(f"k{i}")
                   if fences[n][2] is not None else F.lit(0).alias(f"k{i}")
                   for i, (n, e) in enumerate(cols.items())])
    structs = [F.struct(F.lit(n).alias("column_name"),
                        F.lit(fences[n][0]).cast("double").alias("q1"),
                        F.lit(fences[n][1]).cast("double").alias("q3"),
                        F.lit(fences[n][2]).cast("double").alias("upper_fence"),
                        F.col(f"k{i}").cast("long").alias("rows_above"))
               for i, n in enumerate(cols)]
    return _long(row, structs)


def _pair_moments(x: np.ndarray) -> dict[str, np.ndarray]:
    """Moments of every pair of columns of ``x`` over the rows that hold both.

    Entry [i, j] of ``mean``, ``square``, ``low`` and ``high`` is of column i where column j is present;
    ``product`` and ``square`` are sums of deviations from those means. NaN is missing."""
    held = ~np.isnan(x)
    seen = held.astype(float)
    centre = np.where(held, x, 0.0).sum(0) / np.maximum(1.0, seen.sum(0))
    z = np.where(held, x - centre, 0.0)
    n = seen.T @ seen
    total, rows = z.T @ seen, np.maximum(1.0, n)
    bounds = [[extreme.reduce(x[held[:, j]], axis=0, initial=start) for j in range(x.shape[1])]
              for extreme, start in ((np.fmin, np.inf), (np.fmax, -np.inf))]
    return {"n": n, "mean": np.where(n > 0, centre[:, None] + total / rows, 0.0),
            "square": (z * z).T @ seen - total ** 2 / rows, "product": z.T @ z - total * total.T / rows,
            "low": np.array(bounds[0]).T, "high": np.array(bounds[1]).T}


def _merged_moments(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The moments of two sets of rows taken together."""
    n = a["n"] + b["n"]
    rows, apart = np.maximum(1.0, n), b["mean"] - a["mean"]
    weight = a["n"] * b["n"] / rows
    return {"n": n, "mean": a["mean"] + apart * b["n"] / rows, "square": a["square"] + b["square"] + weight * apart ** 2,
            "product": a["product"] + b["product"] + weight * apart * apart.T,
            "low": np.minimum(a["low"], b["low"]), "high": np.maximum(a["high"], b["high"])}


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """(column_a, column_b, correlation): Pearson over pairwise-complete rows, NULL
    for fewer than two rows or a constant column; all ordered pairs.

    Every task reduces its rows to the moments of each pair by matrix products and sends one small row
    for a pair, whatever the row count."""
    cols = {n: e.cast("double") for n, e in _columns(columns).items()}
    names = list(cols)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = None
        for batch in batches:
            if batch.num_rows:
                part = _pair_moments(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
                m = part if m is None else _merged_moments(m, part)
        if m is not None:
            i, j = np.triu_indices(len(names))
            yield pa.RecordBatch.from_pydict({
                "i": i, "j": j, "n": m["n"][i, j], "x": m["mean"][i, j], "y": m["mean"][j, i],
                "xx": m["square"][i, j], "yy": m["square"][j, i], "xy": m["product"][i, j],
                "x_low": m["low"][i, j], "x_high": m["high"][i, j], "y_low": m["low"][j, i], "y_high": m["high"][j, i]})

    fields = ["i long", "j long", *[f"{c} double" for c in ("n", "x", "y", "xx", "yy", "xy", "x_low", "x_high", "y_low", "y_high")]]
    parts = df.select(*[e.alias(f"_c{i}") for i, e in enumerate(cols.values())]).mapInArrow(moments, ", ".join(fields))
    # One row for each task in a window.
    pair = Window.partitionBy("i", "j")
    off = {c: F.col(c) - F.try_divide(F.sum(F.col("n") * F.col(c)).over(pair), F.sum("n").over(pair)) for c in "xy"}
    n, dx, dy = F.col("n"), F.col("dx"), F.col("dy")
    sums = parts.withColumns({"dx": off["x"], "dy": off["y"]}).groupBy("i", "j").agg(
        F.sum("n").alias("n"), F.sum(F.col("xx") + n * dx * dx).alias("xx"), F.sum(F.col("yy") + n * dy * dy).alias("yy"),
        F.sum(F.col("xy") + n * dx * dy).alias("xy"),
        (F.min("x_low") < F.max("x_high")).alias("x_varies"), (F.min("y_low") < F.max("y_high")).alias("y_varies"))
    value = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.col("xy") / F.sqrt(F.col("xx") * F.col("yy")))
    both = F.array(F.struct(F.col("i").alias("a"), F.col("j").alias("b")),
                   F.struct(F.col("j").alias("a"), F.col("i").alias("b")))
    ok = (F.col("n") >= 2) & F.col("x_varies") & F.col("y_varies")
    labelled = sums.select(F.when(ok, value).alias("correlation"), F.explode(F.array_distinct(both)).alias("p"))
    lookup = F.array(*[F.lit(n) for n in names])
    return labelled.select(F.get(lookup, F.col("p.a").cast("int")).alias("column_a"),
                           F.get(lookup, F.col("p.b").cast("int")).alias("column_b"), "correlation")


def histogram(df: DataFrame, columns) -> DataFrame:
    """Equal-width bins per column, width the smaller of Sturges and Freedman-Diaconis
    (Sturges when the IQR is 0). (column_name, bin_index, lower, upper, row_count)."""
    cols = {n: e.cast("double") for n, e in _columns(columns).items()}
    aggs = []
    for i, e in enumerate(cols.values()):
        aggs += [F.count(e).alias(f"n{i}"), F.min(e).alias(f"lo{i}"), F.max(e).alias(f"hi{i}")]
    st = df.agg(*aggs).first()
    quartiles = stats.exact_quantiles(df, cols, [0.25, 0.75])
    plan = {}
    for i, n in enumerate(cols):
        count, lo, hi, q = st[f"n{i}"], st[f"lo{i}"], st[f"hi{i}"], quartiles[n]
        if not count:
            continue
        r = hi - lo
        sturges = r / (math.log2(count) + 1)
        iqr = q[1] - q[0]
        width = min(sturges, 2 * iqr * count ** (-1 / 3)) if iqr > 0 else sturges
        k = max(1, math.ceil(r / width)) if width > 0 else 1
        plan[n] = (lo, hi, k)
    if not plan:
        return df.sparkSession.createDataFrame(
            [], "column_name string, bin_index int, lower double, upper double, row_count bigint")
    bins = []
    for n, (lo, hi, k) in plan.items():
        e = cols[n]
        idx = F.least(F.floor((e - F.lit(lo)) * F.lit(k) / F.lit(hi - lo)) + 1, F.lit(k)) \
            if hi > lo else F.lit(1)
        bins.append(F.struct(F.lit(n).alias("column_name"), F.when(e.isNotNull(), idx).alias("bin")))
    counts = (df.select(F.inline(F.array(*bins))).where(F.col("bin").isNotNull())
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("row_count")))
    spark = df.sparkSession
    grid = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"),
                 F.lit(k).alias("k")) for n, (lo, hi, k) in plan.items()])))
    grid = grid.select("column_name", "lo", "hi", "k",
                       F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    out = grid.join(counts, ["column_name", "bin"], "left")
    step = (F.col("hi") - F.col("lo")) / F.col("k")
    return out.select(
        "column_name", F.col("bin").cast("int").alias("bin_index"),
        (F.col("lo") + (F.col("bin") - 1) * step).alias("lower"),
        F.when(F.col("bin") == F.col("k"), F.col("hi"))
        .otherwise(F.col("lo") + F.col("bin") * step).alias("upper"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"))


# Terms of the series by which a cell of values acts on the density. Values lie at most half a bandwidth from
# the middle of their cell, so what is left out is below 1e-15 of a value's own peak.
DENSITY_TERMS = 20


def kernel_density(df: DataFrame, value: Column, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an equally spaced grid from min to max, with
    Scott's bandwidth s * n^(-1/5). (point_index, x, density).

    A fast Gauss transform: values are grouped into cells one bandwidth wide, and each task sends the
    moments of its cells. Hermite polynomials turn these into the density at each grid point, without an
    exponential for each value and point. There are about n^(1/5) cells per standard deviation."""
    x = value.cast("double")
    st = df.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"),
                F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    if not n or s is None or s == 0:
        return df.sparkSession.createDataFrame([], "point_index int, x double, density double")
    h = s * n ** (-1 / 5)
    scaled = df.select(((x - F.lit(lo)) / F.lit(h)).alias("u")).where(F.col("u").isNotNull()) \
        .select(F.floor("u").alias("cell"), (F.col("u") - F.floor("u") - 0.5).alias("t"))
    powers = [F.lit(1.0)]
    while len(powers) < DENSITY_TERMS:
        powers.append(powers[-1] * F.col("t"))
    cells = np.array([tuple(r) for r in scaled.groupBy("cell").agg(*[F.sum(p).alias(f"m{k}") for k, p in enumerate(powers)])
                     .orderBy("cell").collect()])
    grid = np.array([lo + (hi - lo) * i / (points - 1) for i in range(points)])
    away = (grid[:, None] - lo) / h - cells[:, 0] - 0.5
    before, hermite, factor, total = np.zeros_like(away), np.exp(-0.5 * away * away), 1.0, 0.0
    for k in range(DENSITY_TERMS):
        total = total + hermite @ cells[:, k + 1] / factor
        before, hermite, factor = hermite, away * hermite - k * before, factor * (k + 1)
    density = np.maximum(total, 0) / (n * h * math.sqrt(2 * math.pi))
    rows = [(i + 1, float(g), float(d)) for i, (g, d) in enumerate(zip(grid, density))]
    return df.sparkSession.createDataFrame(rows, "point_index int, x double, density double")


def box_stats(df: DataFrame, columns) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR of the box on
    both sides, and the counts beyond them."""
    cols = {n: e.cast("double") for n, e in _columns(columns).items()}
    q = stats.exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    aggs, limits = [], {}
    for i, (n, e) in enumerate(cols.items()):
        q1, med, q3 = q[n]
        if q1 is None:
            aggs += [F.lit(None).cast("double").alias(f"lw{i}"), F.lit(None).cast("double").alias(f"uw{i}"),
                     F.lit(0).alias(f"b{i}"), F.lit(0).alias(f"a{i}")]
            continue
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        limits[n] = (lo, hi)
        aggs += [F.min(F.when(e >= F.lit(lo), e)).alias(f"lw{i}"),
                 F.max(F.when(e <= F.lit(hi), e)).alias(f"uw{i}"),
                 F.count_if(e < F.lit(lo)).alias(f"b{i}"), F.count_if(e > F.lit(hi)).alias(f"a{i}")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(n).alias("column_name"),
                        F.lit(q[n][0]).cast("double").alias("q1"),
                        F.lit(q[n][1]).cast("double").alias("median"),
                        F.lit(q[n][2]).cast("double").alias("q3"),
                        F.col(f"lw{i}").alias("lower_whisker"), F.col(f"uw{i}").alias("upper_whisker"),
                        F.col(f"b{i}").cast("long").alias("below"), F.col(f"a{i}").cast("long").alias("above"))
               for i, n in enumerate(cols)]
    return _long(row, structs)


def top_rows(df: DataFrame, order_by, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` with a 1-based rank (a top-k report)."""
    top = df.orderBy(*order_by).limit(k)
    # The window sees at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
