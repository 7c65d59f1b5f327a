import math

import numpy as np

from riskloom.llm.embedding_dedup import near_duplicate_vectors
from tests.llm.test_simhash import components

SCHEMA = "vec_id long, embedding array<float>, label int, node int"


def brute_force(rows):
    def usable(v, label):
        return label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    units = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, label, _ in rows if usable(v, label)}
    label = {i: l for i, _, l, _ in rows}
    ids = sorted(units)
    linked = [(a, b) for a in ids for b in ids if a < b and label[a] == label[b]
              and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.93]
    degree = {i: sum(i in pair for pair in linked) for i in label}
    return degree, components(list(label), linked)


def test_matches_brute_force(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(12, 8))
    rows = [(int(i), (centres[i % 12] + pick.normal(size=8) * 0.25).astype("f4").tolist(), int(i % 3), 0) for i in range(240)]
    rows += [(1000 + i, rows[0][1], 0, 0) for i in range(9)]  # copies
    rows += [(2000, [x * 2 for x in rows[0][1]], 0, 0), (2001, rows[0][1], None, 0), (2002, None, 0, 0), (2003, [], 0, 0),
             (2004, [0.0] * 8, 0, 0), (2005, [float("nan")] * 8, 0, 0), (2006, [float("inf")] + [1.0] * 7, 0, 0),
             (2007, [None] + [1.0] * 7, 0, 0), (2008, [1.0, 2.0], 0, 0), (2009, [1.0, 2.0], 0, 0)]
    degree, component = brute_force(rows)
    for pivots, size in ((16, 2000), (3, 15), (0, 7)):
        got = {r.vec_id: r for r in near_duplicate_vectors(
            spark.createDataFrame(rows, SCHEMA), pivots=pivots, cell_size=size).collect()}
        assert {i: r.n_links for i, r in got.items()} == degree
        assert {i: r.component_id for i, r in got.items()} == component
        assert all(r.kept == (i == component[i]) for i, r in got.items())


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
