import random

from riskloom.llm.mixing import mix_to_targets

WORDS = {d: [f"{d}{i}" for i in range(40)] for d in ("north", "south", "west")}
SCHEMA = "doc_id long, text string, tokens int, rate string"


def corpus(seed=1):
    pick = random.Random(seed)
    rows = []
    for i in range(400):
        domain = pick.choice(["north"] * 6 + ["south", "west"])
        rows.append((i, " ".join(pick.choice(WORDS[domain]) for _ in range(pick.randint(5, 80))), domain))
    return rows


def test_expected_totals_match_the_targets(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t, _ in rows], SCHEMA)
    labelled = spark.createDataFrame([(i, d) for i, _, d in rows if i % 3 == 0] + [(1, None), (2, "east")], "doc_id long, domain string")
    got = {r.doc_id: r for r in mix_to_targets(docs, labelled, {"north": 1, "south": 2, "west": 1}).collect()}
    assert all(max(got[i].posterior, key=got[i].posterior.get) == d for i, _, d in rows)
    assert all(got[i].tokens == len(t.split()) and got[i].rate >= 0 for i, t, _ in rows)
    total = sum(r.tokens for r in got.values())
    for domain, share in (("north", 0.25), ("south", 0.5), ("west", 0.25)):
        assert abs(sum(r.rate * r.tokens * r.posterior[domain] for r in got.values()) - share * total) < 1e-3 * total


def test_a_domain_without_a_share_is_not_drawn(spark):
    rows = corpus(2)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t, _ in rows], SCHEMA)
    labelled = spark.createDataFrame([(i, d) for i, _, d in rows], "doc_id long, domain string")
    got = {r.doc_id: r.rate for r in mix_to_targets(docs, labelled, {"north": 1, "south": 1, "west": 0}).collect()}
    assert max(got[i] for i, _, d in rows if d == "west") < 1e-6 < min(got[i] for i, _, d in rows if d != "west")


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, 0, "x"), (2, " ", 0, "x"), (3, "a b", 0, "x"), (3, "a b", 0, "x")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, domain string")
    got = {r.doc_id: r for r in mix_to_targets(docs, none, {"a": 1, "b": 1}).collect()}
    assert {i: r.tokens for i, r in got.items()} == {1: 0, 2: 0, 3: 4} and all(r.rate >= 0 for r in got.values())
    assert mix_to_targets(docs.limit(0), none, {"a": 1, "b": 1}).count() == 0
