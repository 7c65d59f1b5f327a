"""Drift of incoming requests and of the answers given to them, and repair of single requests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators.fill import fill_neighbours
from riskloom.plans import jobs
from riskloom.plans import repair as rp
from riskloom.sources.requests import decode_requests


def test_fill_within_a_key(spark):
    rows = [(1, "A", None), (2, "B", 5.0), (3, "A", None), (4, "A", 7.0), (5, "A", None), (6, "C", None),
            (7, "A", 8.0), (8, "B", None), (8, "B", None)]
    df = spark.createDataFrame(rows, "row_id long, k string, v double")
    for size in (1, 3, 100):
        out = fill_neighbours(df, ["v"], key="k", rows_per_bucket=size, within_key=True)
        got = sorted((r.row_id, r.v) for r in out.collect() if r.k != "C")
        assert got == [(1, 7.0), (2, 5.0), (3, 7.0), (4, 7.0), (5, 7.0), (7, 8.0), (8, 5.0), (8, 5.0)]
        assert [r.v for r in out.where("k = 'C'").collect()] == [None]


def _requests(spark, bodies):
    rows = [(i, "application/json", b) for i, b in enumerate(bodies)]
    return decode_requests(spark.createDataFrame(rows, "request_id long, content_type string, body string"))


def test_requests_are_repaired_by_the_saved_state(spark):
    state = rp.RepairState(
        fences={"Annual_Income": [1.0, 2.0, 90_000.0], "Monthly_Inhand_Salary": [1.0, 2.0, 9000.0], "Interest_Rate": [1.0, 2.0, 30.0],
                "Num_of_Loan": [1.0, 2.0, 9.0], "Num_of_Delayed_Payment": [1.0, 2.0, 28.0], "Num_Credit_Inquiries": [1.0, 2.0, 15.0]},
        medians={"Age": 33.0, "Num_Credit_Card": 5.0, "Interest_Rate": 13.0, "Delay_from_due_date": 18.0,
                 "Changed_Credit_Limit": 9.5, "Credit_History_Age_Months": 220.0},
        group_medians={"Annual_Income": {"Lawyer": 40_000.0, "_______": 35_000.0}, "Monthly_Inhand_Salary": {"Lawyer": 3000.0}})
    state = rp.RepairState.from_json(state.to_json())
    # Made-up requests: one too young, one absurd, one without anything.
    decoded = _requests(spark, ['{"Age": 12, "Num_Credit_Card": 12, "Occupation": "Lawyer", "Annual_Income": 95000}',
                                '{"Age": 40, "Num_Credit_Card": 40, "Interest_Rate": 31, "Num_of_Loan": -3, "Monthly_Inhand_Salary": 1e6}',
                                '{"Age": null, "Occupation": "Astronaut", "Changed_Credit_Limit": -2}'])
    out = {r.request_id: r for r in rp.repair_single_rows(decoded, state, F.col("Occupation"), ["request_id"]).collect()}
    assert (out[0].Age, out[0].Num_Credit_Card, out[0].Annual_Income, out[0].Monthly_Inhand_Salary) == (33, 11, 40_000, 3000)
    assert (out[1].Num_Credit_Card, out[1].Interest_Rate, out[1].Num_of_Loan, out[1].Monthly_Inhand_Salary) == (5, 13, 0, 9000)
    assert (out[2].Age, out[2].Annual_Income, out[2].Changed_Credit_Limit, out[2].Num_Bank_Accounts) == (33, None, 0, None)
    with pytest.raises(ValueError, match="no group medians"):
        rp.repair_single_rows(decoded, rp.RepairState(state.fences, {}, state.medians, {}), F.col("Occupation"))


def test_request_repair_job_uses_the_records(spark, sf001):
    repaired = jobs.repair_requests_with_fitted_state(spark, sf001)
    age = jobs.repair_age(spark, sf001)
    parsed = jobs.parse_score_requests(spark, sf001).where("error is null")
    assert repaired.count() == parsed.count()
    assert repaired.where("Age is null or Age < 18 or Num_Credit_Card > 11 or Num_of_Loan < 0").count() == 0
    assert age.where("Age is null").count() == 0
