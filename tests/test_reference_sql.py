"""Each job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import duckdb
import pytest

from riskloom.plans import jobs
from riskloom.plans.reference_sql import all_reference_sql
from tests.compare import assert_same

TABLES = ("credit_records", "score_requests", "model_predictions", "tuning_grid")
STATEMENTS = all_reference_sql()


def duckdb_result(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).df()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    from tests.conftest import data_root
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = duckdb_result(data_dir, STATEMENTS[name])
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    assert_same(actual, expected[list(actual.columns)] if set(actual.columns) == set(expected.columns)
                else expected, rel=1e-9, abs_=1e-7)
