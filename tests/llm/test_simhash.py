import random
import re

import numpy as np
import xxhash

from riskloom.llm.simhash import close_pairs, fingerprint_links, near_duplicates


def fingerprint(text):
    """The definition, shingle by shingle and bit by bit."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_documents_match_brute_force(spark):
    pick = random.Random(5)
    words = ["alpha", "Beta", "gamma", "délta", "eps ilon", "zeta", "ETA", "theta", "iota", "Kappa"]
    base = [pick.choice(words) + str(pick.randrange(50)) for _ in range(300)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "One"), (5, "a b c d"), (6, "word " * 50_000)]
    for i in range(60):
        copy = list(base)
        for _ in range(i % 12):
            copy[pick.randrange(300)] = "changed"
        rows.append((100 + i, "  ".join(copy)))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    got = {r.doc_id: r for r in near_duplicates(df).collect()}
    prints = {i: fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    ids = sorted(prints)
    linked = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in got.items()} == components(ids, linked)
    assert len(linked) > 30


def test_blocks_find_exactly_the_close_pairs():
    pick = np.random.default_rng(1)
    bits = pick.integers(0, 1 << 63, 300, dtype=np.uint64)
    for k in range(150, 300):
        bits[k] = bits[k - 150] ^ np.uint64(sum(1 << int(b) for b in pick.choice(64, pick.integers(0, 8), False)))
    for groups in (1, 5):
        group = np.sort(pick.integers(0, groups, 300))
        i, j = close_pairs(group, bits, 4)
        assert set(zip(i.tolist(), j.tolist())) == {
            (a, b) for a in range(300) for b in range(a + 1, 300)
            if group[a] == group[b] and (int(bits[a]) ^ int(bits[b])).bit_count() <= 4}


def test_split_groups_lose_no_link(spark):
    """Fingerprints that share most bits, with groups split into parts of ten."""
    pick = random.Random(2)
    prints = list({sum(1 << b for b in pick.sample(range(60), 3)) for _ in range(150)})
    df = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    linked = [tuple(r) for r in fingerprint_links(df, 4, group_size=10).collect()]
    near = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert components(range(len(prints)), linked) == components(range(len(prints)), near)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
