"""Quantiles, folds of groups and profiles where rows are few, equal or absent."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.profile import (
    describe_categorical, kernel_density, nested_duplicate_counts, profile_columns,
)
from riskloom.operators.sampling import group_folds
from riskloom.operators.stats import exact_quantiles
from riskloom.plans.running_profile import running_profile, save_summaries


def test_quantiles_are_exact_for_every_shape_of_column(spark):
    rng, n = np.random.default_rng(1), 30_000
    columns = {"even": rng.normal(size=n), "ties": rng.integers(0, 4, n).astype(float), "one": np.full(n, 7.0),
               "heavy": np.where(rng.random(n) < 0.5, 3.0, rng.pareto(0.5, n)), "ends": np.where(np.arange(n) < n // 4, -np.inf, np.inf)}
    columns["few"] = np.where(np.arange(n) < 5, np.arange(n), np.nan)
    columns["none"] = np.full(n, np.nan)
    rows = spark.createDataFrame(list(zip(*(c.tolist() for c in columns.values()))), ", ".join(f"{c} double" for c in columns))
    rows = rows.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) for c in columns])
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(rows, {c: F.col(c) for c in columns}, probs)
    for name, values in columns.items():
        values = values[~np.isnan(values)]
        if name == "ends":
            assert got[name][0] == -np.inf and got[name][-1] == np.inf
        else:
            assert got[name] == (pytest.approx(np.quantile(values, probs).tolist(), rel=1e-12) if len(values) else [None] * len(probs))


def test_groups_stay_in_one_fold_and_folds_are_balanced(spark):
    rows = spark.range(9_000).select("id", F.when(F.col("id") < 3_000, "placeholder").otherwise(F.concat(F.lit("c"), F.col("id") % 800)).alias("who"))
    folded = group_folds(rows, "who", 5)
    assert folded.groupBy("who").agg(F.count_distinct("fold").alias("k")).where("k > 1").isEmpty()
    sizes = {r["fold"]: r["count"] for r in folded.groupBy("fold").count().collect()}
    assert sorted(sizes) == list(range(5)) and max(sizes.values()) == 3_000 and min(sizes.values()) > 1_450
    assert sorted(map(tuple, folded.collect())) == sorted(map(tuple, group_folds(rows.repartition(7), "who", 5).collect()))
    with pytest.raises(ValueError):
        group_folds(rows.where("id < 3000"), "who", 5)


def test_profiles_of_an_empty_table_have_a_row_for_each_column(spark):
    empty = spark.createDataFrame([], "a string, b string")
    assert sorted(map(tuple, describe_categorical(empty, ["a", "b"]).collect())) == [("a", 0, 0, None, 0), ("b", 0, 0, None, 0)]
    assert sorted(map(tuple, profile_columns(empty, ["a", "b"]).collect())) == [("a", 1, 0, 0, 0), ("b", 2, 0, 0, 0)]


def test_density_equals_the_sum_over_all_values(spark):
    values = np.concatenate((np.random.default_rng(3).gamma(2, 900, 3000), np.full(500, 1234.5), [90_000.0]))
    got = kernel_density(spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double"), F.col("v")).toPandas()
    h = values.std(ddof=1) * len(values) ** -0.2
    z = (got.x.to_numpy()[:, None] - values) / h
    direct = np.exp(-0.5 * z * z).sum(axis=1) / (len(values) * h * np.sqrt(2 * np.pi))
    assert len(got) == 200 and np.abs(got.density - direct).max() < 1e-12 * direct.max()


def test_running_profile_counts_what_has_been_delivered(spark, tmp_path):
    """Deliveries saved one after another, one of them empty, give the counts of all rows up to each."""
    rows = spark.range(20_000).select((F.col("id") % 3 + 1).cast("int").alias("delivery"), (F.col("id") % 900).cast("string").alias("few"),
                                      F.when(F.col("id") % 4 > 0, F.col("id").cast("string")).alias("many"))
    rows = rows.withColumn("delivery", F.when(F.col("delivery") == 3, 4).otherwise(F.col("delivery")))
    folder = str(tmp_path / "summaries")
    for delivery in (4, 1, 2):
        save_summaries(rows.where(F.col("delivery") == delivery), ["few", "many"], folder)
    got = {(r.delivery, r.column_name): r[2:] for r in running_profile(spark, ["few", "many"], 4, folder).collect()}
    for delivery in range(1, 5):
        seen = rows.where(F.col("delivery") <= delivery)
        for column in ("few", "many"):
            n, held, distinct = seen.agg(F.count("*"), F.count(column), F.count_distinct(column)).first()
            assert got[delivery, column][:2] == (n, n - held)
            assert abs(got[delivery, column][2] - distinct) <= distinct * (0.02 if distinct <= 1000 else 0.05)
    assert len(got) == 8


def test_duplicates_with_missing_cells(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, None, "a"), (1, "a", None), (2, "a", None), (3, "", None)], "id int, x string, y string")
    assert tuple(nested_duplicate_counts(rows, ["id"]).first()) == (5, 1, 2)
