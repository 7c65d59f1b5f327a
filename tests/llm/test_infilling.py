import random
import re
from hashlib import sha256

from riskloom.llm.infilling import fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc, text, rate=50, suffix_first=80, seed=42):
    """The rule stated over code points."""
    text = text or ""
    units = UNIT.findall(text)
    drawn = sha256(f"{seed}:{doc}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_rows():
    pick = random.Random(9)
    parts = ["a", "bc", " ", "\t", "\n", "\r\x0c", "\x0b", "\x08", "\x0e", "\x1f", "!", "\x7f", "\xa0", "é", "€", "😀", "<", "<S", "P>", "\x00"]
    rows = [(i, "".join(pick.choice(parts) for _ in range(pick.randint(0, 60)))) for i in range(3000)]
    return rows + [(9000, None), (9001, ""), (9002, " "), (9003, "word " * 100_000), (9004, "é" * 200_000), (-5, "a <M> b c d")]


def test_matches_the_rule_stated_over_code_points(spark):
    rows = made_up_rows()
    # Extra columns whose names the operator uses itself.
    df = spark.createDataFrame([(d, t, 1, "a") for d, t in rows], "doc_id long, text string, n int, output string")
    for options in ({}, {"rate": 100, "suffix_first": 30, "seed": 7}):
        got = {r[0]: tuple(r[1:]) for r in fill_in_middle(df, **options).collect()}
        assert got == {doc: expected(doc, text, **options) for doc, text in rows}


def test_texts_can_be_restored(spark):
    rows = made_up_rows()
    cut = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"), rate=100)
    assert dict(cut.select("doc_id", restored(cut.output, cut.form)).collect()) == {d: t or "" for d, t in rows}


def test_repeated_rows_rows_without_an_id_and_an_empty_table(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None)], "doc_id long, text string")
    got = fill_in_middle(df, rate=100).collect()
    assert len(got) == 4 and got[0] == got[1] and got[2].n == 3 and got[3].output == ""
    assert fill_in_middle(df.limit(0)).count() == 0
