import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from riskloom.llm.collocations import RANGE_BITS, collocations, count_phrases, pack_ascending, unpack_ascending


def expected(rows, longest=3, min_count=10, absorbed=50, top=2000):
    """The rule stated phrase by phrase."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                f.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    known = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    out = []
    for (lang, *words), a in known.items():
        if any(lang == other and len(longer) > len(words) and 100 * b >= absorbed * a
               and any(longer[i:i + len(words)] == words for i in range(len(longer)))
               for (other, *longer), b in known.items()):
            continue
        cuts = [(1_000_000 * a * a // (f[(lang, *words[:k])] * f[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, " ".join(words), a, f[(lang, *words[:k])], f[(lang, *words[k:])], n[lang], score))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    for r in out:
        ranks[r[0]] += 1
        if ranks[r[0]] <= top:
            yield (r[0], ranks[r[0]], *r[1:])


def made_up_rows():
    pick = random.Random(11)
    words = ["new", "York", "city", "of", "the", "THE", "a", "É", "é", " ", "\x1f", "😀", "x", "\x00"]
    gaps = [" "] * 8 + ["\t", "  ", ". ", ",", "\n", "\x0b", "!", "?\r", " ; "]

    def text():
        return "".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randint(0, 60)))
    rows = [(pick.choice(["en", "de", None]), text()) for _ in range(400)]
    return rows + [("en", None), ("en", ""), ("fr", " ... "), ("es", "solo una vez"), ("de", "rot blau " * 20_000)]


def test_matches_the_rule_stated_phrase_by_phrase(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(1, *r, 3) for r in rows], "f int, lang string, text string, score int")
    for options in ({}, {"longest": 4, "min_count": 5, "absorbed": 30, "top": 40}):
        got = sorted(map(tuple, collocations(df, index_words=1000, **options).collect()))
        assert got == list(expected(rows, **options)) and got


def test_phrases_of_any_length_are_counted():
    pick = np.random.default_rng(2)
    words = np.concatenate(([0], pick.integers(0, 4, 3000), [0]))
    for length, (places, counts) in enumerate(count_phrases(words, 6), 1):
        wanted = Counter(tuple(w) for w in np.lib.stride_tricks.sliding_window_view(words, length) if all(w))
        assert {tuple(words[p:p + length]): c for p, c in zip(places, counts)} == wanted


def test_products_beyond_64_bits_are_exact(spark):
    times = 4_000_000  # 1,000,000 * a * a takes 64 bits
    rows = [("en", "ab cd, " * times), ("en", "ab. " * 7)]
    got = [tuple(r) for r in collocations(spark.createDataFrame(rows, "lang string, text string")).collect()]
    assert got == [("en", 1, "ab cd", times, times + 7, times, 2 * times + 7, 1_000_000 * times // (times + 7))]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_hash_values_take_less_than_three_bytes_in_the_shuffle():
    values = np.sort(np.random.default_rng(5).integers(0, 1 << RANGE_BITS, 50_000).astype(np.uint32))
    packed = pack_ascending(values)
    assert np.array_equal(unpack_ascending(packed), values)
    assert len(pa.compress(packed, "lz4_raw", asbytes=True)) < 3 * len(values)
    assert len(unpack_ascending(pack_ascending(values[:0]))) == 0
