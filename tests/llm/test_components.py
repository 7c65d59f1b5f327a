import random

from riskloom.llm.components import connected_components
from tests.llm.test_simhash import components


def test_chains_stars_and_odd_links(spark):
    pick = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, 500 + i) for i in range(1, 80)]
    links += [(pick.randrange(1000, 1200), pick.randrange(1000, 1200)) for _ in range(120)]
    df = spark.createDataFrame(links + [(7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    true = components({n for pair in links for n in pair}, links)
    lone = {n for n in true if all(a == b for a, b in links if n in (a, b))}
    assert got == {n: c for n, c in true.items() if n not in lone}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
