"""Cells, bodies, columns and tables at the edge of what the jobs accept."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.text import parse_number
from riskloom.operators.encoders import one_hot
from riskloom.operators.fill import BUCKET, _bucket, _bucket_plan
from riskloom.operators import profile, stats
from riskloom.plans import jobs
from riskloom.plans import repair as rp
from riskloom.sources.requests import decode_requests


def test_a_number_followed_by_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("23\n",), ("23",), ("2.5e1",)], "x string")
    assert [r[0] for r in df.select(parse_number("x")).collect()] == [None, 23.0, 25.0]


def test_a_body_is_one_whole_object(spark):
    # Made-up request bodies.
    bodies = ['{"Age": 30}', ' {"Age": "31"}\n', '{"Age": 1, "Age": 32}', '{"Age": 30} trailing', '{"Age": 30} {"Age": 31}',
              '{"Age": 30},{"Age": 31}', '[{"Age": 30}]', '{"Age": 3', "", None]
    df = spark.createDataFrame([(i, "application/json", b) for i, b in enumerate(bodies)],
                               "request_id long, content_type string, body string")
    got = {r.request_id: (r.Age, r.error) for r in decode_requests(df).collect()}
    assert [got[i] for i in range(3)] == [(30.0, None), (31.0, None), (32.0, None)]
    assert all(got[i] == (None, "malformed body") for i in range(3, len(bodies)))


def test_categories_keep_flags_of_their_own():
    assert list(one_hot("x", ["A", "B C", "B_C"], "Occ_")) == ["Occ_B C", "Occ_B_C"]


def test_ranges_hold_even_shares_despite_a_gap(spark):
    df = spark.range(1000).select(F.when(F.col("id") == 999, 10 ** 12).otherwise(F.col("id")).alias("row_id"))
    sizes = [r["count"] for r in df.withColumn(BUCKET, _bucket("row_id", _bucket_plan(df, "row_id", 100)))
             .groupBy(BUCKET).count().collect()]
    assert max(sizes) < 3 * 1000 / len(sizes)


@pytest.fixture
def delivery(spark, sf0001, tmp_path):
    """A small delivery as folders of part files, which later files can join."""
    rows = spark.read.parquet(os.path.join(sf0001, "credit_records.parquet")).orderBy("row_id").limit(300)
    rows.repartition(2).write.parquet(f"{tmp_path}/credit_records.parquet")
    return str(tmp_path), rows


def test_cleaning_follows_new_files(spark, delivery):
    folder, rows = delivery
    before = jobs.clean_credit_records(spark, folder).count()
    more = rows.limit(50).withColumn("row_id", F.col("row_id") + 10 ** 9)
    more.write.mode("append").parquet(f"{folder}/credit_records.parquet")
    assert jobs.clean_credit_records(spark, folder).count() == before + 50


@pytest.mark.parametrize("groups", [10_000, 3], ids=["few groups", "more groups than a text holds"])
def test_saved_repair_state_repairs_new_records(spark, delivery, monkeypatch, groups):
    monkeypatch.setattr(stats, "MAX_LOOKUP_GROUPS", groups)
    folder, rows = delivery
    fitted, state = rp.repair_training(rows, ["Annual_Income", "Num_Credit_Inquiries"])
    reloaded = rp.RepairState.from_json(state.to_json())
    again, _ = rp.repair_training(rows, ["Annual_Income", "Num_Credit_Inquiries"], state=reloaded)
    assert sorted(map(tuple, fitted.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_columns_without_values(spark, delivery):
    _, rows = delivery
    empty = rows.withColumn("Num_Credit_Inquiries", F.lit(None).cast("string"))
    out, _ = rp.repair_exploratory(empty, ["Num_Credit_Inquiries"])
    assert {r.Num_Credit_Inquiries for r in out.collect()} == {0.0}
    bare = rows.withColumn("Interest_Rate", F.lit("NA"))
    audit = {r.column_name: r for r in rp.outlier_audit(*rp.repair_training(bare, ["Interest_Rate"])).collect()}
    assert audit["Interest_Rate"].upper_fence is None and audit["Interest_Rate"].rows_above == 0


def test_correlation_of_sparse_and_constant_columns(spark):
    """Pairs are taken over the rows that hold both, even if a column is constant only there."""
    rows = [(1e9 + 1, 2.0, 0.1, 5.0), (1e9 + 2, 4.5, 0.1, None), (1e9 + 3, 5.5, 0.1, 5.0), (None, 1.0, 0.1, 7.0), (1e9 + 5, None, 0.1, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").withColumn("e", F.lit(None).cast("double"))
    for parts in (1, 3, 8):
        got = {(r.column_a, r.column_b): r.correlation for r in
               profile.correlation_matrix(df.repartition(parts), df.columns).collect()}
        assert len(got) == 25
        assert got["a", "b"] == got["b", "a"] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.5, 5.5])[0, 1])
        assert got["b", "d"] == pytest.approx(np.corrcoef([2, 5.5, 1], [5, 5, 7])[0, 1])
        assert [got[p] for p in (("a", "a"), ("a", "d"), ("c", "c"), ("a", "c"), ("e", "e"), ("a", "e"))] == [1.0] + [None] * 5
