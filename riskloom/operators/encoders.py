"""Fitted encoders: category vocabularies, one-hot and multi-hot flags, z-scores.

Fitting reads only vocabularies or per-column statistics back to the driver
(size-checked); applying is a pure projection, so it runs the same on a batch
table and on a stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import flag_name

# A vocabulary larger than this is not a category: refuse to one-hot it.
MAX_VOCABULARY = 1000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fit_vocabulary(df: DataFrame, expr, is_array: bool = False, max_size: int = MAX_VOCABULARY):
    """Distinct non-null values (of a scalar or array column), sorted by code point."""
    values = F.explode(_col(expr)) if is_array else _col(expr)
    rows = (df.select(values.alias("v")).where(F.col("v").isNotNull()).distinct()
            .limit(max_size + 1).collect())
    if len(rows) > max_size:
        raise ValueError(f"more than {max_size} distinct categories; not a categorical column")
    return sorted(r["v"] for r in rows)


def one_hot(expr, categories, prefix: str, drop_first: bool = True) -> dict:
    """{prefix + category: 0/1 int} for sorted categories, without the first when ``drop_first``."""
    cats = list(categories)[1:] if drop_first else list(categories)
    c = _col(expr)
    return {f"{prefix}{v}": F.coalesce((c == F.lit(v)).cast("int"), F.lit(0))
            for v in cats}


def multi_hot(expr, vocabulary, prefix: str) -> dict:
    """{prefix_X: 0/1 int}: 1 when some token of the array column has flag name X."""
    by_flag = {}
    for v in vocabulary:
        by_flag.setdefault(flag_name(v), []).append(v)
    c = _col(expr)
    out = {}
    for flag, values in sorted(by_flag.items()):
        hit = reduce(Column.__or__, [F.array_contains(c, v) for v in values])
        out[f"{prefix}{flag}"] = F.coalesce(hit.cast("int"), F.lit(0))
    return out


def fit_standardizer(df: DataFrame, columns) -> dict:
    """{column: (mean, population deviation or 1 when 0)} over non-null values."""
    columns = list(columns)
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        mean, sd = row[f"m{i}"], row[f"s{i}"]
        out[c] = (mean, 1.0 if (sd is None or sd == 0.0) else sd)
    return out


def standardize(df: DataFrame, fitted: dict) -> DataFrame:
    """z = (x - mean) / deviation for each fitted column; NULL stays NULL."""
    return df.withColumns({
        c: ((F.col(c).cast("double") - F.lit(m)) / F.lit(s)) if m is not None
        else F.col(c).cast("double")
        for c, (m, s) in fitted.items()
    })


def unstandardize(df: DataFrame, fitted: dict) -> DataFrame:
    return df.withColumns({c: F.col(c) * F.lit(s) + F.lit(m)
                           for c, (m, s) in fitted.items() if m is not None})
