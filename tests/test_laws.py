"""Laws the jobs must keep on whole tables: exact quotas, balanced folds, stated
error bounds of the approximate profiles, and model behaviour."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.plans import jobs
from riskloom.sources.records import RAW_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    from tests.conftest import data_root
    return os.path.join(data_root(), request.param)


def test_split_quotas(spark, data_dir):
    out = jobs.stratified_split(spark, data_dir).toPandas()
    raw = jobs.records(spark, data_dir).count()
    assert len(out) == raw
    n = len(out)
    test = out[out.split == "test"]
    assert len(test) == math.ceil(0.2 * n)
    for c, grp in out.groupby("label"):
        t = (grp.split == "test").sum()
        assert math.floor(0.2 * len(grp)) <= t <= math.ceil(0.2 * len(grp))
    again = jobs.stratified_split(spark, data_dir).toPandas()
    key = ["row_id", "label", "split"]
    assert sorted(map(tuple, again[key].values)) == sorted(map(tuple, out[key].values))


def test_folds_balanced(spark, data_dir):
    out = jobs.stratified_folds(spark, data_dir).toPandas()
    assert len(out) == jobs.records(spark, data_dir).count()
    assert set(out.fold) <= set(range(5))
    for _, grp in out.groupby("label"):
        sizes = grp.fold.value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1


def test_approx_quantiles_within_rank_bound(spark, data_dir):
    approx = jobs.approx_column_quantiles(spark, data_dir).toPandas()
    values = jobs.records(spark, data_dir).select(
        *[e.alias(n) for n, e in jobs.parsed_numeric().items()]).toPandas()
    for name, grp in approx.groupby("column_name"):
        v = values[name].dropna().to_numpy()
        n = len(v)
        prev = -np.inf
        for p, q in sorted(zip(grp["probability"], grp["quantile"])):
            assert q in set(v)
            assert (v <= q).sum() >= (p - 0.01) * n and (v >= q).sum() >= (1 - p - 0.01) * n
            assert q >= prev
            prev = q


def test_approx_fences_use_reported_quartiles(spark, data_dir):
    out = jobs.approx_iqr_upper_fences(spark, data_dir).toPandas()
    for r in out.itertuples():
        assert math.isclose(r.upper_fence, r.q3 + 1.5 * (r.q3 - r.q1))


def test_approx_distinct_error(spark, data_dir):
    approx = {r["column_name"]: r["approx_distinct"] for r in jobs.approx_distinct_counts(spark, data_dir).collect()}
    exact = {r["column_name"]: r["distinct_count"] for r in jobs.profile_raw_records(spark, data_dir).collect()}
    rows = jobs.records(spark, data_dir).count()
    assert set(approx) == set(RAW_COLUMNS)
    for c, e in exact.items():
        tol = 0.02 if e <= 1000 else 0.05
        assert abs(approx[c] - e) <= tol * max(e, 1) + 1e-9, (c, approx[c], e)
        assert approx[c] <= rows


def test_histogram_and_density(spark, data_dir):
    hist = jobs.histogram_bins(spark, data_dir).toPandas()
    counts = jobs.records(spark, data_dir).agg(
        F.count(jobs.parse_number("Annual_Income")).alias("Annual_Income"),
        F.count(jobs.parse_number("Interest_Rate")).alias("Interest_Rate")).first().asDict()
    for name, grp in hist.groupby("column_name"):
        assert grp.row_count.sum() == counts[name]
        assert list(grp.sort_values("bin_index").bin_index) == list(range(1, len(grp) + 1))
    kde = jobs.kernel_density(spark, data_dir).toPandas()
    assert len(kde) == 200 and (kde.density >= 0).all()
    area = np.trapezoid(kde.sort_values("x").density, kde.sort_values("x").x)
    assert 0.5 < area <= 1.0001


def test_no_python_udf_in_cleaning_plan(spark, data_dir):
    plan = jobs.repair_numeric_exploratory(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
