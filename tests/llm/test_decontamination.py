import random

from riskloom.llm.decontamination import benchmark_matches, best_distance, normalise, without_benchmark

SCHEMA = "doc_id long, text string, item_id int"


def edits(pattern, text):
    """Fewest edits to some part of the text, by the full table."""
    above = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
        above = row
    return min(above)


def test_distance_matches_the_full_table():
    pick = random.Random(1)
    for _ in range(300):
        pattern = "".join(pick.choice("abc") for _ in range(pick.randint(1, 90)))
        text = "".join(pick.choice("abc") for _ in range(pick.randint(0, 60)))
        assert best_distance(pattern, text) == edits(pattern, text)


def test_finds_exactly_the_passages_within_the_budget(spark):
    pick = random.Random(2)
    letters = "abcdefghijklm nopqrstuvwxyz "
    items = [(i, "".join(pick.choice(letters) for _ in range(pick.randint(60, 120)))) for i in range(8)]
    docs = []
    for d in range(60):
        text = list(items[d % 8][1].upper() if d % 3 else items[d % 8][1])
        for _ in range(d % 10):
            at = pick.randrange(len(text))
            text[at:at + 1] = pick.choice([[], ["#"], [text[at], "#"]])
        docs.append((d, " ".join(["é" * pick.randint(0, 50), "".join(text), "tail\n"]), 0))
    docs += [(100, None, 0), (101, "", 0), (102, "x" * 300_000, 0)]
    df = spark.createDataFrame(docs, SCHEMA)
    bench = spark.createDataFrame(items + [(50, None), (51, ""), (52, "short"), items[0]], "item_id long, text string")
    expected = {}
    for d, text, _ in docs[:60]:
        for i, item in items:
            distance = edits(normalise(item), normalise(text))
            if distance <= int(len(normalise(item)) * 0.1):
                expected[d, i] = distance
    for block in (10_000_000, 100):
        got = {(r.doc_id, r.item_id): r.distance for r in benchmark_matches(df, bench, block_chars=block).collect()}
        assert got == expected and 20 < len(got) < 60
        clean = {r.doc_id for r in without_benchmark(df, bench, block_chars=block).collect()}
        assert clean == {d for d, _, _ in docs} - {d for d, _ in expected}


def test_copy_with_two_words_replaced(spark):
    # A made-up passage of 100 characters, and a copy with two words of five letters changed.
    passage = "the quick brown fox jumps over the lazy dog while seven small birds sing songs in an old green tree."
    copy = passage.replace("quick", "hazel").replace("seven", "forty")
    docs = spark.createDataFrame([(1, f"before {copy} after", 0)], SCHEMA)
    bench = spark.createDataFrame([(7, passage)], "item_id long, text string")
    assert len(passage) == 100 and best_distance(passage, copy) > 7
    assert [r.item_id for r in benchmark_matches(docs, bench).collect()] == [7]


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(docs, bench).count() == 0
    some = spark.createDataFrame([(1, "text", 0)], SCHEMA)
    assert benchmark_matches(some, bench).count() == 0 and without_benchmark(some, bench).count() == 1
