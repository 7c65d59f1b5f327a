import random
import re

from pyspark.sql import functions as F

from riskloom.llm import personal_data
from riskloom.llm.personal_data import find_personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def base(text):
    """The fixed forms, found with plain patterns one text at a time."""
    found = []
    for k, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), k, m.end(), kind))
    return ",".join(f"{kind}:{a}:{z}" for a, _, z, kind in sorted(found))


def test_base_matches_plain_patterns(spark):
    # Invented fragments that combine to addresses, numbers and near misses.
    parts = ["a", "b@c.d", "_", "é", "1", "22", "333", ".", "-", " ", "+1", "@", "4111111111111111", "1.2.3.4", "😀", "("]
    pick = random.Random(3)
    rows = [(i, "".join(pick.choice(parts) for _ in range(pick.randint(0, 40)))) for i in range(1500)]
    rows += [(9000, None), (9001, ""), (9002, "12 7x " * 3000), (9003, "a" * 200_000), (9004, "7" * 100_000)]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_card int")
    got = {r.doc_id: r for r in find_personal_data(df).collect()}
    assert {i: r.base for i, r in got.items()} == {i: base(t) for i, t in rows}
    assert all(r.n_ip == r.base.count("ip:") and set(r.base.split(",")) <= set(r.spans.split(",")) for r in got.values())


def test_trusted_context_finds_what_has_no_known_form(spark):
    """Made-up numbers: most follow "card number" and have the form of a card, one does not."""
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "30000000000004", "6011000000000004",
             "4012888888881881", "5105105105105100", "4222222222222"]
    rows = [(i, f"My card number {c} is lost") for i, c in enumerate(cards)]
    rows += [(50, "My card number 41x1-22x2-33 is lost"), (51, "See page number 41x1-22x2-99 there")]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[50].base == "" and got[50].spans == "card:15:27" and got[50].n_card == 0
    assert got[51].spans == "" and got[0].spans == got[0].base == "card:15:31"


def test_seeds_of_every_form_teach_their_context(spark):
    """Made-up data: phones and cards in groups, emails without digits, each followed by punctuation."""
    rows = [(i, f"Please call me at +49 30 5550 {i}17, thanks") for i in range(10, 18)]
    rows += [(20 + i, f"Ann, my email is {name}@example.org.") for i, name in enumerate(("ada", "bob", "cyd", "dan", "eve"))]
    rows += [(30 + i, f"1 2x Card no: {c}!") for i, c in enumerate(("4111 1111 1111 1111", "5500 0055 5555 5559", "6011 0000 0000 0004"))]
    rows += [(50, "Please call me at extension-seven, thanks"), (51, "Well, my email is (fay[at]example)."), (52, "Lost 7x1: card no: 41x1-22x2, 9")]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].spans for i in (50, 51, 52)] == ["phone:18:33", "email:19:33", "card:19:28"]
    assert all(got[i].spans == got[i].base != "" for i, _ in rows[:-3])


def test_ordinary_words_in_a_trusted_context_are_no_personal_data(spark):
    """Made-up data: places and times follow the words that numbers follow."""
    rows = [(i, f"Please call me at +49 30 5550 {i}17, thanks") for i in range(10, 22)]
    rows += [(50, "Please call me at school"), (51, "Please call me at l'école, thanks"), (52, "Please call me at 030 5550 17!")]
    rows += [(53, "Please call me at " + "x1" * 100 + " soon"), (54, "Please call me at a-1")]
    got = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(50, 55)] == ["", "", "phone:18:29", "phone:18:218", "phone:18:21"]


def test_common_word_pairs_are_not_counted_in_all_texts(spark, monkeypatch):
    """Made-up data: a few addresses follow "to the" by chance, numbers follow "card number"."""
    rows = [(i, f"We went to the town {i}") for i in range(400)] + [(1000 + i, f"card number {i}") for i in range(4)]
    source = spark.createDataFrame(rows, "doc_id long, text string").withColumn("version", F.xxhash64("text"))
    pairs = spark.createDataFrame([("to", "the", i) for i in range(3)] + [("card", "number", i) for i in range(4)], "a string, b string, token long")
    seeds = pairs.select(personal_data.pattern_of(F.col("a"), F.col("b")).alias("pattern"), "token", F.lit(1).alias("n"))
    counted, count = [], personal_data.pattern_counts
    monkeypatch.setattr(personal_data, "pattern_counts", lambda texts, patterns: counted.append(patterns.count()) or count(texts, patterns))
    patterns, found = personal_data.pattern_places(source, seeds, 3)
    assert counted == [2, 1] and patterns.count() == 1
    assert sorted(r.doc_id for r in found.collect()) == [1000, 1001, 1002, 1003]


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a@b.c"), (1, "a@b.c"), (1, "x"), (None, "a@b.c")], "doc_id long, text string")
    assert sorted(r.spans for r in find_personal_data(df).collect()) == ["", "email:0:5", "email:0:5", "email:0:5"]
    assert find_personal_data(df.limit(0)).count() == 0
