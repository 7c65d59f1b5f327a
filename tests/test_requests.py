"""Request decoding, validation and featurisation against a row-by-row Python statement."""

from __future__ import annotations

import math
import os

import pytest

from riskloom.plans import jobs
from tests import request_model as rm


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def requests(request, spark):
    from tests.conftest import data_root
    d = os.path.join(data_root(), request.param)
    rows = jobs.requests_table(spark, d).dropDuplicates(["request_id"]).collect()
    return d, {r["request_id"]: rm.decode(r["content_type"], r["body"]) for r in rows}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return list(a) == list(b)
    return a == b


def test_parse_matches_python(spark, requests):
    d, expected = requests
    got = {r["request_id"]: r for r in jobs.parse_score_requests(spark, d).collect()}
    assert set(got) == set(expected)
    bad = []
    for rid, (err, fields, _) in expected.items():
        row = got[rid]
        if row["error"] != err:
            bad.append((rid, "error", row["error"], err))
            continue
        for k, v in fields.items():
            if not _same(row[k], v):
                bad.append((rid, k, row[k], v))
    assert not bad, bad[:5]


def test_validate_matches_python(spark, requests):
    d, expected = requests
    got = {r["request_id"]: r for r in jobs.validate_score_requests(spark, d).collect()}
    want = {rid: rm.violations(f) for rid, (err, f, _) in expected.items() if err is None}
    assert set(got) == set(want)
    bad = [(rid, got[rid]["violations"], v) for rid, v in want.items() if list(got[rid]["violations"]) != v]
    assert not bad, bad[:5]
    assert all(got[rid]["is_valid"] == (not v) for rid, v in want.items())


def test_featurize_matches_python(spark, requests):
    d, expected = requests
    got = {r["request_id"]: r.asDict() for r in jobs.featurize_requests(spark, d).collect()}
    want = {rid: rm.features(f, keys) for rid, (err, f, keys) in expected.items() if err is None}
    assert set(got) == set(want)
    bad = [(rid, k, got[rid][k], v) for rid, feats in want.items() for k, v in feats.items()
           if not (got[rid][k] is None and v is None) and not _same(got[rid][k], v)]
    assert not bad, bad[:5]


def test_form_codes_match_python(spark, requests):
    d, expected = requests
    got = {r["request_id"]: r.asDict() for r in jobs.featurize_requests_form_codes(spark, d).collect()}
    want = {rid: rm.form_features(f, keys) for rid, (err, f, keys) in expected.items() if err is None}
    assert set(got) == set(want)
    bad = [(rid, k, got[rid][k], v) for rid, feats in want.items() for k, v in feats.items()
           if not (got[rid][k] is None and v is None) and not _same(got[rid][k], v)]
    assert not bad, bad[:5]


def test_responses_round_trip(spark, requests):
    import json
    d, _ = requests
    for r in jobs.format_score_responses(spark, d).collect():
        doc = json.loads(r["response"])
        assert set(doc) == {"credit_score_prediction", "class_index", "probabilities"}
        assert doc["credit_score_prediction"] == r["credit_score_prediction"]
        assert doc["class_index"] == r["class_index"]
        assert doc["probabilities"] == (list(r["probabilities"]) if r["probabilities"] is not None else None)
