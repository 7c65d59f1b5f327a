"""Edge cases of the operators on small rows built here, including odd ones.

All inputs in this file, dirty text included, are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskloom.functions import encoding as enc
from riskloom.functions import text as tx
from riskloom.operators import columns as cols
from riskloom.operators import evaluation as ev
from riskloom.operators import stats
from riskloom.operators.encoders import fit_standardizer, standardize
from riskloom.operators.fill import fill_neighbours
from riskloom.plans.training import pick_winner


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def apply(spark, values, expr, dtype="string"):
    rows = one_col(spark, values, dtype).select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_parse_number(spark):
    got = apply(spark, ["23", "23_", "-500", "_", "1e3", "1d", "1_000", "NaN", None, " 5", "+.5",
                        "-9999999999999999999999999"], tx.parse_number)
    assert got == [23.0, None, -500.0, None, 1000.0, None, None, None, None, None, 0.5, -1e25]


def test_digits_to_number(spark):
    assert apply(spark, ["8_", "-3", "7.0", None, "NA", "__"], tx.digits_to_number) == [8.0, 3.0, 70.0, None, None, None]


def test_history_months(spark):
    got = apply(spark, ["22 Years and 1 Months", "1 Year and 0 Month", "5 Years", None,
                        "3 years and 2 months", "x 2 Years  and 3 Months y"], tx.history_months)
    assert got == [265, 12, None, None, None, 27]


def test_leftmost_choice(spark):
    got = apply(spark, ["Low_spent_Large_value_payments", "#junk#", None],
                lambda c: tx.leftmost_choice(c, ("High_spent", "Low_spent")))
    assert got == ["Low_spent", "Unknown", "Unknown"]
    got = apply(spark, ["Low_spent_Large_value_payments", "Small_Large"],
                lambda c: tx.leftmost_choice(c, ("Small", "Medium", "Large")))
    assert got == ["Large", "Small"]


def test_loan_tokens_and_pieces(spark):
    got = apply(spark, ["Auto Loan, and Auto Loan", None, "Personal Loan and Student Loan", "\tA ,", "NA"],
                tx.loan_tokens)
    assert [list(x) for x in got] == [["Auto Loan", "Auto Loan"], [], ["Personal Loan", "Student Loan"], ["A"], []]
    pieces = apply(spark, ["Auto Loan, and Auto Loan"], tx.raw_loan_pieces)[0]
    assert list(pieces) == ["Auto Loan", "", "Auto Loan"]


def test_codes(spark):
    assert apply(spark, [" Yes ", "No", "Not Mentioned", None], enc.min_payment_code) == [1.0, 0.0, 0.5, 0.5]
    assert apply(spark, ["January", "February", "December", "x", "june"], enc.month_index) == [0.0, 1.0, 11.0, 1.0, 1.0]
    assert apply(spark, ["Poor", "Standard", "Good", "good"], enc.label_code) == [0, 1, 2, None]
    assert apply(spark, [0, 1, 2, 7], enc.class_name, "int") == ["Poor", "Standard", "Good", "Unknown"]


def test_mask_and_clip(spark):
    assert apply(spark, [17.0, 18.0, 100.0, 101.0, None], lambda c: cols.mask_range(c, 18, 100), "double") == \
        [None, 18.0, 100.0, None, None]
    assert apply(spark, [None, -1.0, 5.0], lambda c: cols.clip(c, 0.0), "double") == [None, 0.0, 5.0]


def test_quartiles_and_fence(spark):
    df = one_col(spark, [1.0, 2.0, 4.0, 10.0], "double")
    q = stats.exact_quantiles(df, {"v": F.col("v")}, [0.25, 0.5, 0.75])["v"]
    assert q == [1.75, 3.0, 5.5]
    assert stats.upper_fence(q[0], q[2]) == 11.125


def test_fill_whole_table_and_per_customer(spark):
    # Keys A, B, A, B, C, A in row order with one known value per key pattern.
    rows = [(1, "A", None), (2, "B", 7.0), (3, "A", 1.0), (4, "B", None), (5, "C", None), (6, "A", None)]
    df = spark.createDataFrame(rows, "row_id long, k string, v double")
    both = fill_neighbours(df, ["v"], key="k").orderBy("row_id").collect()
    assert [r["v"] for r in both] == [7.0, 7.0, 1.0, 7.0, 1.0, 1.0]
    fwd = fill_neighbours(df, ["v"], key="k", backward=False).orderBy("row_id").collect()
    assert [r["v"] for r in fwd] == [None, 7.0, 1.0, 7.0, None, 1.0]


def test_fill_across_many_buckets_matches_python(spark):
    # Made-up rows: a hot key holding a third of all rows, copies of rows, gaps everywhere.
    import random
    rnd = random.Random(7)
    rows = []
    for rid in range(3000):
        key = "HOT" if rid % 3 == 0 else f"K{rnd.randrange(200)}"
        val = None if rnd.random() < 0.6 else float(rnd.randrange(100))
        rows.append((rid, key, val))
        if rid % 97 == 0:
            rows.append((rid, key, val))
    df = spark.createDataFrame(rows, "row_id long, k string, v double")
    got = {r["row_id"]: r["v"] for r in fill_neighbours(df, ["v"], key="k", rows_per_bucket=50).collect()}
    ordered = sorted(rows)
    last = {}
    ff = []
    for rid, k, v in ordered:
        if v is not None:
            last[k] = v
        ff.append((rid, last.get(k)))
    out = {}
    nxt = None
    for rid, v in reversed(ff):
        if v is not None:
            nxt = v
        out[rid] = v if v is not None else nxt
    assert got == out


def test_group_median_fill(spark):
    df = spark.createDataFrame([(1, "X", 1.0), (2, "X", 4.0), (3, "X", None), (4, "Y", None), (5, None, None)],
                               "i int, g string, v double")
    fitted = stats.group_medians(df, "g", {"v": F.col("v")})
    out = stats.fill_from_groups(df, "g", fitted, ["v"]).orderBy("i").collect()
    assert [r["v"] for r in out] == [1.0, 4.0, 2.5, None, None]


def test_standardize(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = standardize(df, fit_standardizer(df, ["a", "b"])).collect()
    assert [round(r["a"], 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r["b"] for r in out] == [0.0, 0.0, 0.0]


def test_macro_metrics(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1), (2, 1), (2, 0)], "t int, p int")
    m = ev.classification_metrics(df.withColumn("g", F.lit(1)), ["g"], "t", "p").first()
    assert m["accuracy"] == 0.5
    assert math.isclose(m["precision_macro"], 1 / 3)
    assert m["recall_macro"] == 0.5
    assert math.isclose(m["f1_macro"], 0.388889, abs_tol=1e-6)
    assert m["f1_micro"] == m["accuracy"]


def test_pick_winner():
    assert pick_winner({"rfc": 0.7, "xgb": 0.7}) == "rfc"
    assert pick_winner({"xgb": 0.6, "lgbm": 0.61}) == "lgbm"


def test_align_and_select(spark):
    df = spark.createDataFrame([(1, "x", None)], "a int, s string, n double")
    assert cols.select_by_type(df, "number").columns == ["a", "n"]
    out = cols.align_features(df, ["n", "zz", "a"]).first()
    assert out.asDict() == {"n": None, "zz": 0, "a": 1}
    info = {r["column_name"]: (r["non_null"], r["rows"]) for r in cols.table_info(df).collect()}
    assert info == {"a": (1, 1), "s": (1, 1), "n": (0, 1)}


def test_unknown_label_fails(spark):
    from riskloom.plans.features import UnknownLabelError, encode_label
    df = spark.createDataFrame([("Poor",), ("good",), (None,)], "Credit_Score string")
    with pytest.raises(UnknownLabelError, match="2 rows"):
        encode_label(df)


def test_distributed_quantiles_equal_percentile(spark):
    import random
    rnd = random.Random(3)
    # Made-up values: heavy ties, a constant column, an empty column and extremes.
    rows = [(float(rnd.choice([1, 2, 2, 3, 1000])), float(rnd.gauss(0, 1)), 5.0, None) for _ in range(2000)]
    rows += [(1e25, -1e25, 5.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    cols = {n: F.col(n) for n in "abcd"}
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    row = df.agg(*[F.percentile(n, probs).alias(n) for n in "abcd"]).first()
    exact = {n: row[n] or [None] * len(probs) for n in "abcd"}
    dist = stats.exact_quantiles(df, cols, probs)
    for n in "abcd":
        for x, y in zip(exact[n], dist[n]):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12), (n, exact[n], dist[n])


def test_distributed_group_medians_equal_buffer(spark):
    import random
    rnd = random.Random(5)
    # Made-up groups: one holds most rows, one has only NULL values, keys can be NULL.
    rows = [("hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None]), float(rnd.randrange(50)), None)
            for _ in range(3000)]
    rows += [("empty", None, None)]
    df = spark.createDataFrame(rows, "g string, v double, w double")
    cols = {"v": F.col("v"), "w": F.col("w")}
    rows = df.where("g is not null").groupBy("g").agg(F.median("v").alias("v"), F.median("w").alias("w")).collect()
    buf = {n: {r.g: r[n] for r in rows if r[n] is not None} for n in "vw"}
    dist = stats.group_medians(df, "g", cols)
    assert buf == dist


def test_read_raw_csv(spark, tmp_path):
    from riskloom.sources.records import RAW_COLUMNS, read_raw_csv
    # Made-up record: quoted commas in the loan list and spelled-out missing values.
    header = ",".join(RAW_COLUMNS)
    values = ["7", "R7", "C_1", "May", "NA", "34_", "x", "_______", "1.5", "", "1", "2", "3", "4",
              '"Auto Loan, and Payday Loan"', "5", "6", "7.5", "8.0", "Good", "9.5", "10.5",
              "1 Years and 2 Months", "Yes", "11.5", "nan", "High_spent_Small_value_payments", "12.5", "Poor"]
    path = tmp_path / "records.csv"
    path.write_text(header + "\n" + ",".join(values) + "\n")
    row = read_raw_csv(spark, str(path)).first().asDict()
    assert row["row_id"] == 7 and row["Name"] is None and row["Monthly_Inhand_Salary"] is None
    assert row["Type_of_Loan"] == "Auto Loan, and Payday Loan"
    assert row["Amount_invested_monthly"] is None and row["Age"] == "34_"


def test_rows_without_key_keep_their_value(spark):
    rows = [(1, "A", 3.0), (2, None, None), (3, None, 9.0), (4, "A", None)]
    df = spark.createDataFrame(rows, "row_id long, k string, v double")
    fwd = fill_neighbours(df, ["v"], key="k", backward=False).orderBy("row_id").collect()
    assert [r["v"] for r in fwd] == [3.0, None, 9.0, 3.0]
