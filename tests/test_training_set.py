"""Laws of the prepared training set and of its written splits."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.plans import jobs


@pytest.fixture(scope="module")
def data_dir():
    from tests.conftest import data_root
    return os.path.join(data_root(), "sf0.01")


def test_prepared_set_laws(spark, data_dir):
    prepared = jobs.ensure_prepared(spark, data_dir)
    feats = prepared.features
    assert len(feats) == 47
    out = jobs.prepare_training_set(spark, data_dir).toPandas()
    encoded = jobs.encode_credit_features(spark, data_dir).toPandas()
    assert len(out) == len(encoded)
    train = out[out.split == "train"]
    for c in feats:
        assert abs(train[c].mean()) < 1e-9
        sd = train[c].std(ddof=0)
        assert abs(sd - 1) < 1e-9 or sd < 1e-12
    merged = out.merge(encoded.drop_duplicates("row_id"), on="row_id", suffixes=("", "_enc"))
    for c in feats:
        mean, sd = prepared.scaler[c]
        back = merged[c] * sd + mean
        assert np.allclose(back, merged[c + "_enc"].astype(float), rtol=1e-9, atol=1e-9)
    assert (merged.label == merged.label_enc).all()


def test_split_files_read_back_exactly(spark, data_dir):
    prepared = jobs.ensure_prepared(spark, data_dir)
    written = spark.read.parquet(prepared.splits_path)
    again = prepared.split()
    cols = ["row_id", "split", "label", *prepared.features]
    assert written.select(*cols).exceptAll(again.select(*cols)).count() == 0
    assert again.select(*cols).exceptAll(written.select(*cols)).count() == 0
    train = jobs.export_and_reload_splits(spark, data_dir)
    assert train.where(F.col("split") != "train").count() == 0
    assert train.count() + prepared.split("test").count() == written.count()


def test_loan_lists_are_split_once(spark):
    """The count and the flags of all loan names come from one pass over the text."""
    from riskloom.plans.clean import derive_categorical
    raw = spark.createDataFrame([(1, "Auto Loan, and Payday Loan\t", "Doctor", "Good", "High_spent_Small_value_payments")],
                                "row_id long, Type_of_Loan string, Occupation string, Credit_Mix string, Payment_Behaviour string")
    out = derive_categorical(raw, ["Auto Loan", "Payday Loan", "Student Loan"])
    assert out.select("Loan_Count", "Loan_Auto_Loan", "Loan_Payday_Loan", "Loan_Student_Loan").first() == (2, 1, 1, 0)
    assert out._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_assembled_rows_are_not_cached(spark, sf0001):
    """Vectors of all training rows would fill the executors' storage."""
    from riskloom.plans.training import training_table
    level = training_table(jobs.ensure_prepared(spark, sf0001)).storageLevel
    assert not (level.useMemory or level.useDisk)
