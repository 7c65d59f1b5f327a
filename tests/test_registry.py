"""Saved model versions: what is in use, and what new data and new requests change."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from riskloom.operators.models import ModelConfig
from riskloom.plans import jobs
from riskloom.plans import training as T


@pytest.fixture(scope="module")
def data_dir(sf0001, tmp_path_factory):
    """A copy of the tables whose requests are a folder, so that more can arrive."""
    folder = tmp_path_factory.mktemp("tables")
    for name in ("credit_records", "model_predictions", "tuning_grid"):
        shutil.copy(f"{sf0001}/{name}.parquet", folder)
    (folder / "score_requests.parquet").mkdir()
    shutil.copy(f"{sf0001}/score_requests.parquet", folder / "score_requests.parquet" / "part-1.parquet")
    return str(folder)


def test_new_requests_are_scored_with_the_same_winner(spark, data_dir):
    """One row per request stays in the stream's sink, also when a retry comes in a later file."""
    prepared, registry = jobs.ensure_prepared(spark, data_dir), jobs.model_registry(spark, data_dir, "winner")
    config = ModelConfig("rfc", 5, 4)
    registry.use(T.publish(prepared, registry, T.fit(T.training_table(prepared), config), config, {}))
    before = {r.request_id: r for r in jobs.score_request_stream(spark, data_dir).collect()}
    requests = spark.read.parquet(f"{data_dir}/score_requests.parquet")
    again = requests.orderBy("request_id").limit(20).withColumn("n", F.explode(F.array(F.lit(0), F.lit(10 ** 9))))
    again.withColumn("request_id", F.col("request_id") + F.col("n")).drop("n").coalesce(1).write.mode("append").parquet(f"{data_dir}/score_requests.parquet")
    after = jobs.score_request_stream(spark, data_dir).collect()
    assert len(after) == len({r.request_id for r in after}) > len(before)
    assert all(before[r.request_id] == r for r in after if r.request_id in before)
    batch = {r.request_id: r.response for r in jobs.score_request_batch(spark, data_dir).collect()}
    assert batch == {r.request_id: r.response for r in after}


def test_publishing_tuning_runs_twice_changes_nothing(spark, data_dir):
    first = jobs.publish_model_versions(spark, data_dir).collect()
    assert [r.version for r in first] == list(range(1, len(first) + 1)) and first[0].promoted
    assert [r.run_id for r in first] == sorted(r.run_id for r in first)
    current = [r for r in first if r.is_current]
    assert len(current) == 1 and current[0].cv_f1_macro == max(r.cv_f1_macro for r in first)
    assert jobs.publish_model_versions(spark, data_dir).collect() == first
