"""Property checks on generated inputs (all made up for the tests)."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions.text import NA_TOKENS, parse_number, present
from riskloom.operators import profile

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
ALPHABET = "0123456789+-.eE_dfx NaN"


def python_number(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    return float(text)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=8), st.sampled_from(NA_TOKENS)),
                min_size=200, max_size=200))
def test_parse_number_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["n"] for r in df.select("i", parse_number(present("v")).alias("n")).collect()}
    for i, v in enumerate(values):
        want = python_number(v)
        assert (got[i] is None and want is None) or (
            got[i] is not None and want is not None and (got[i] == want or math.isclose(got[i], want))), (v, got[i])


def test_categorical_top_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("NA",), (None,), ("c",)], "v string")
    row = profile.describe_categorical(df, {"v": present("v")}).first()
    assert (row["count"], row["unique"], row["top"], row["freq"]) == (5, 3, "a", 2)
    empty = spark.createDataFrame([(None,), ("NA",)], "v string")
    row = profile.describe_categorical(empty, {"v": present("v")}).first()
    assert (row["count"], row["unique"], row["top"], row["freq"]) == (0, 0, None, 0)


def test_histogram_of_constant_column_is_one_bin(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "v double")
    rows = profile.histogram(df, {"v": F.col("v")}).collect()
    assert [(r["bin_index"], r["lower"], r["upper"], r["row_count"]) for r in rows] == [(1, 5.0, 5.0, 2)]
