import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from riskloom.llm.exact_dedup import exact_duplicates


def expected(rows):
    """The rule stated document by document."""
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc))
    out = {}
    for letters, members in groups.items():
        keep = min(members)[1]
        for _, doc in members:
            out[doc] = (keep, len(members), doc == keep, hashlib.sha256(letters.encode()).hexdigest())
    return out


def made_up_rows():
    pick = random.Random(5)
    parts = ["a", "b", " ", "\t", "\n", "\x0b", "\x0c", "\r", "\x1f", " ", "é", "😀"]
    rows = [(i, "".join(pick.choice(parts) for _ in range(pick.randint(0, 5)))) for i in range(-400, 1200)]
    return rows + [(5000, None), (5001, ""), (5002, "x y" * 100_000), (5003, "xy" * 100_000),
                   (2 ** 63 - 1, "edge"), (-2 ** 63, "edge"), (6000, " edge")]


def result(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


def test_matches_the_rule_stated_document_by_document(spark):
    rows = made_up_rows()
    # Extra columns whose names the operator uses itself.
    df = spark.createDataFrame([(d, t, 1, "a") for d, t in rows], "doc_id long, text string, hi int, letters string")
    assert result(exact_duplicates(df)) == expected(rows)


def test_texts_with_clashing_keys_stay_apart(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    clashing = exact_duplicates(df, key=lambda text: F.struct(F.lit(1).alias("hi"), (F.length(text) % 2).alias("lo")))
    assert result(clashing) == expected(rows)


def test_repeated_rows_rows_without_an_id_and_an_empty_table(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a  "), (None, "b")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_duplicates(df).collect())
    assert got == [(0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert exact_duplicates(df.limit(0)).count() == 0
