import numpy as np

from riskloom.llm.token_lengths import document_lengths


def test_documents_across_blocks(spark, tmp_path):
    pick = np.random.default_rng(0)
    files = {"a.bin": [5, 0, 3, 0, 0, 40, 1], "b.bin": [0], "c.bin": [100], "d.bin": [], "e.bin": pick.integers(0, 30, 200).tolist()}
    for name, lengths in files.items():
        ids = [x for n in lengths for x in [*pick.integers(0, 9, n), 9]]
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    (tmp_path / "open.bin").write_bytes(np.array([1, 9, 2, 3], "<u2").tobytes() + b"\x01")
    (tmp_path / "notes.txt").write_text("not tokens")
    for block in (7, 1_000_000):
        rows = document_lengths(spark, f"file://{tmp_path}", separator=9, block_tokens=block).collect()
        got = {}
        for r in sorted(rows, key=lambda r: r.document):
            name = r.file.rsplit("/", 1)[1]
            assert r.document == len(got.get(name, []))
            assert r.first_token == sum(got.get(name, [])) + r.document
            got.setdefault(name, []).append(r.n_tokens)
        assert got == {k: v for k, v in files.items() if v} | {"open.bin": [1, 2]}
