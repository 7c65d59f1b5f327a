from collections import defaultdict

from riskloom.llm.line_dedup import drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"
SHARED = "This line is long enough to count and is shared by many."


def expected(rows, min_docs=5):
    """The rule stated line by line."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_matches_the_rule_stated_line_by_line(spark):
    rows = [(i, f"own line {i}\n{SHARED}\n  {SHARED.upper()}\t\n") for i in range(6)]
    rows += [(i, f"É{SHARED}\n\nshort\r\n{SHARED if i == 10 else ''}") for i in range(10, 15)]
    rows += [(20, None), (21, ""), (22, "\n\n"), (23, "é" * 39 + "É"), (24, "x" * 200_000), (25, "\x0b" + SHARED)]
    rows += [(30 + i, "Only four documents hold this line, so it stays everywhere.") for i in range(4)]
    # Extra columns whose names the operator uses itself.
    df = spark.createDataFrame([(d, t, 1, "a") for d, t in rows], "doc_id long, text string, docs int, kept string")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in drop_repeated_lines(df).collect()}
    assert got == expected(rows)


def test_rows_without_an_id_keep_their_lines(spark):
    df = spark.createDataFrame([(None, SHARED)] + [(i, SHARED) for i in range(6)], "doc_id long, text string")
    got = {r.doc_id: r.kept for r in drop_repeated_lines(df).collect()}
    assert got[None] == SHARED and got[5] == SHARED and got[0] == ""


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
