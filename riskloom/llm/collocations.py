"""Phrases whose words belong together, found by counting all phrases of a corpus.

Every task indexes the words it reads: two orders of all places in its texts, by the words that follow
and by the words that precede, each with the neighbouring word of every place (a bidirectional
Burrows-Wheeler index). A phrase is an interval in both orders. Intervals are extended by a word
at either end, all of a length at once, which gives every phrase up to the longest length with its
count. Counts are then summed over the tasks, and phrases are scored by how much more often
their parts meet than stand alone.

Most phrases of a corpus occur once or twice. So that these need not be shuffled as text, a first pass counts
hash values of phrases, in two to three bytes each, and keeps a bitmap of fixed size of the frequent ones.
Phrases outside it cannot be frequent; those inside are counted as they are, so a clash of hash values
changes no result. Both passes send the phrases of a range of hash values together, which takes less than a row for each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The words that one index holds; only a piece of text that is longer makes it larger.
INDEX_WORDS = 1_000_000
# Long texts are read in parts of about this many bytes.
PART_BYTES = 1 << 24
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
NORMAL = bytes.maketrans(SEPARATORS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * len(SEPARATORS) + b" abcdefghijklmnopqrstuvwxyz")
# Size of the bitmap of frequent phrases: 32 MB, at any size of the corpus.
FILTER_BITS = 28
# Text for which one task counts hash values, and the bits that tell the values of its range apart.
BYTES_PER_RANGE = 1 << 25
RANGE_BITS = 28
# Phrases are counted in smaller ranges, by so many bits more.
COUNT_BITS = 2
GAP = 0  # stands between pieces of text, where no phrase goes on


def _ascending(numbers: np.ndarray) -> np.ndarray:
    """Where the numbers stand in ascending order, equal ones as they come."""
    bits = len(numbers).bit_length()
    return np.sort(numbers << bits | np.arange(len(numbers))) & ((1 << bits) - 1)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


class _Order:
    """The places of a sequence of words, sorted by the next ``depth`` words.

    ``rows`` lists the rows of this order by the word before their place, which ``words`` has.
    """

    def __init__(self, words: np.ndarray, depth: int):
        before = np.roll(words, 1)
        self.places = _ascending(words)
        self.rows = _ascending(before[self.places])
        for _ in range(depth - 1):  # sorted by one more word: the one before, then the rank of what follows it
            self.places = (self.places[self.rows] - 1) % len(words)
            self.rows = _ascending(before[self.places])
        self.words = before[self.places[self.rows]]


def _extend(order: _Order, start: np.ndarray, other: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """All phrases that are one word longer than the given ones, as (start, other, count).

    ``start`` and ``other`` say where the intervals of the phrases begin in ``order`` and in the
    opposite order. The new word comes before the phrase in the reading direction of ``order``.
    """
    by_start = np.argsort(start)
    start, other, count = start[by_start], other[by_start], count[by_start]
    phrase = np.full(len(order.rows), -1)
    phrase[np.repeat(start - _starts(count), count) + np.arange(count.sum())] = np.repeat(np.arange(len(start)), count)
    phrase = phrase[order.rows]
    # Rows of one phrase with the same word before them are the interval of the longer phrase.
    first = np.flatnonzero(np.append(True, (phrase[1:] != phrase[:-1]) | (order.words[1:] != order.words[:-1])))
    longer = np.diff(np.append(first, len(phrase)))
    first, longer = first[phrase[first] >= 0], longer[phrase[first] >= 0]
    phrase = phrase[first]
    # In the opposite order, the longer phrases divide the old interval by their new word.
    smaller = np.empty(len(first), np.int64)
    grouped = _ascending(phrase)
    smaller[grouped] = _starts(longer[grouped])
    others = other[phrase] + smaller - _starts(count)[phrase]
    real = order.words[first] != GAP
    return first[real], others[real], longer[real]


def count_phrases(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: a place of every different phrase, and how often it occurs.

    ``words`` holds numbers from 1 on, and a GAP at both ends and between pieces of text.
    """
    ahead, behind = _Order(words, longest), _Order(words[::-1], longest)
    count = np.bincount(words)
    forward = backward = _starts(count)[1:]
    count = count[1:]
    for length in range(1, longest + 1):
        yield ahead.places[forward], count
        if length == longest:
            return
        if length % 2:
            backward, forward, count = _extend(behind, backward, forward, count)
        else:
            forward, backward, count = _extend(ahead, forward, backward, count)


class _Shard:
    """Texts of one task as the numbers of their words. Each language has numbers of its own."""

    def __init__(self) -> None:
        self.numbers: dict[str, dict[bytes, int]] = {}
        self.totals: Counter[str] = Counter()
        self.known, self.size, self.pieces = 0, 0, [np.zeros(1, np.int64)]

    def add(self, lang: str, text: bytes) -> None:
        numbers = self.numbers.setdefault(lang, {b"\n": GAP})
        words = [w for w in text.replace(b"\n", b" \n ").split(b" ") if w]
        for new in dict.fromkeys(w for w in words if w not in numbers):
            self.known += 1
            numbers[new] = self.known
        self.pieces.append(np.fromiter(map(numbers.__getitem__, [*words, b"\n"]), np.int64, len(words) + 1))
        self.totals[lang] += int(np.count_nonzero(self.pieces[-1]))
        self.size += len(words)

    def phrases(self, longest: int) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """For each length, all phrases as (word numbers at each place, count, hash value)."""
        text = np.concatenate(self.pieces)
        keys = np.zeros(self.known + 1, np.uint64)
        for lang, numbers in self.numbers.items():
            seed = xxhash.xxh32_intdigest(lang)
            for word, number in numbers.items():
                keys[number] = xxhash.xxh3_64_intdigest(word, seed)
        for length, (place, count) in enumerate(count_phrases(text, longest), 1):
            words = [text[place + k] for k in range(length)]
            mixed = np.zeros(len(place), np.uint64)
            for word in words:
                mixed = (mixed ^ keys[word]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(32)
            yield words, count, mixed * np.uint64(0x9E3779B97F4A7C15)

    def names(self) -> tuple[pa.Array, pa.Array]:
        """The word and the language of each number."""
        names, langs = np.empty(self.known + 1, object), np.empty(self.known + 1, object)
        for lang, numbers in self.numbers.items():
            for name, number in numbers.items():
                names[number], langs[number] = name, lang
        return pa.array(names, pa.binary()).cast(pa.string()), pa.array(langs, pa.string())


def _shards(batches: Iterator[pa.RecordBatch], index_words: int) -> Iterator[_Shard]:
    """The texts of (lang, text) in shards of about ``index_words`` words."""
    shard = _Shard()
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            text, at = (text.as_py() or b"").translate(NORMAL), 0
            while at < len(text):
                end = text.find(b"\n", at + PART_BYTES) + 1 or len(text)  # a part ends where a piece does
                shard.add(lang.as_py(), text[at:end])
                at = end
                if shard.size >= index_words:
                    yield shard
                    shard = _Shard()
    if shard.size:
        yield shard


def pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers, all first bytes before all second ones and so on.

    The upper bytes of small numbers are zeros, which the shuffle compresses once they stand together."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(-1)


def pack_ascending(numbers: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as their differences, which are small if there are many."""
    return pack(np.diff(numbers, prepend=np.uint32(0)))


def unpack_ascending(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed), dtype=np.uint32)


def frequent_hashes(texts: DataFrame, bits: int, longest: int, min_count: int, index_words: int) -> np.ndarray:
    """A bitmap over the first FILTER_BITS bits of hash values, set where a phrase can occur ``min_count`` times.

    The first ``bits`` bits name the range of a value."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The range of hash values, its first bits, and the next RANGE_BITS bits of each value in it."""
        for shard in _shards(batches, index_words):
            found = np.sort(np.concatenate([np.repeat(h, np.minimum(count, min_count)) for _, count, h in shard.phrases(longest)]))
            part = (found >> np.uint64(64 - bits)).astype(np.int32)
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            values = (found >> np.uint64(64 - RANGE_BITS - bits)).astype(np.uint32) & np.uint32((1 << RANGE_BITS) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[first]), pa.array([pack_ascending(v) for v in np.split(values, first[1:])], pa.binary())], ["part", "hashes"])

    def mark(part: pa.Table) -> pa.Table:
        values = np.sort(np.concatenate([unpack_ascending(h) for h in part["hashes"].to_pylist()]))
        often = values[min_count - 1:][values[min_count - 1:] == values[:len(values) - min_count + 1]]
        marks = np.zeros(1 << FILTER_BITS - bits, bool)
        marks[often >> np.uint32(RANGE_BITS - FILTER_BITS + bits)] = True
        return pa.table({"part": part["part"][:1], "marks": pa.array([np.packbits(marks).tobytes()])})

    marked = texts.mapInArrow(deal, "part int, hashes binary").groupBy("part").applyInArrow(mark, "part int, marks binary")
    bitmap = np.zeros((1 << bits, 1 << FILTER_BITS - bits - 3), np.uint8)
    for row in marked.toLocalIterator():
        bitmap[row.part] = np.frombuffer(row.marks, np.uint8)
    return bitmap.reshape(-1)


def phrase_counts(documents: DataFrame, longest: int = 3, min_count: int = 10, index_words: int = INDEX_WORDS) -> DataFrame:
    """(lang, phrase, words, f) of every phrase of up to ``longest`` words that occurs ``min_count`` times in (lang, text).

    The empty phrase, of no words, has the number of all words of its language.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.col("text").cast("string").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((size // BYTES_PER_RANGE).bit_length(), 1), FILTER_BITS - 8)
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_hashes(texts, bits, longest, min_count, index_words))
    columns = ["lang", "part", "phrases", "counts"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phrases of one language and range of hash values, a line for each, and how often they occur."""
        for shard in _shards(batches, index_words):
            names, langs = shard.names()
            langs = langs.dictionary_encode()
            none = len(shard.totals)
            yield pa.RecordBatch.from_arrays([pa.array(list(shard.totals)), pa.array([-1] * none, pa.int32()), pa.array([""] * none),
                                              pa.array([pack(np.array([n])) for n in shard.totals.values()])], columns)
            for words, count, hashes in shard.phrases(longest):
                bit = hashes >> np.uint64(64 - FILTER_BITS)
                kept = np.flatnonzero(frequent.value[bit >> np.uint64(3)] << (bit & np.uint64(7)).astype(np.uint8) & 0x80)
                if not len(kept):
                    continue
                part = (hashes[kept] >> np.uint64(64 - bits - COUNT_BITS)).astype(np.int64)
                lang = langs.indices.to_numpy(zero_copy_only=False)[words[0][kept]].astype(np.int64)
                group = lang << 32 | part
                order = np.argsort(group, kind="stable")
                kept, group = kept[order], group[order]
                first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
                phrases = pc.binary_join_element_wise(*[names.take(pa.array(w[kept])) for w in words], " ")
                lines = pa.ListArray.from_arrays(pa.array(np.append(first, len(kept)), pa.int32()), phrases)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(group[first] >> 32)), pa.array((group[first] & 0xFFFFFFFF).astype(np.int32)),
                     pc.binary_join(lines, "\n"), pa.array([pack(c) for c in np.split(count[kept], first[1:])])], columns)

    def total(key: tuple, found: pa.Table) -> pa.Table:
        phrases = pc.split_pattern(found["phrases"], "\n").combine_chunks().flatten()
        counts = np.concatenate([unpack(c) for c in found["counts"].to_pylist()]).astype(np.int64)
        summed = pa.table({"phrase": phrases, "f": counts}).group_by("phrase").aggregate([("f", "sum")])
        if key[1].as_py() >= 0:
            summed = summed.filter(pc.greater_equal(summed["f_sum"], min_count))
        phrase = summed["phrase"]
        words = pc.if_else(pc.equal(phrase, ""), 0, pc.add(pc.count_substring(phrase, " "), 1)).cast(pa.int32())
        return pa.table({"lang": pa.repeat(key[0], len(summed)), "phrase": phrase, "words": words, "f": summed["f_sum"]})

    return texts.mapInArrow(count, "lang string, part int, phrases string, counts binary").groupBy("lang", "part") \
        .applyInArrow(total, "lang string, phrase string, words int, f long")


def collocations(documents: DataFrame, longest: int = 3, min_count: int = 10, absorbed: int = 50,
                 top: int = 2000, index_words: int = INDEX_WORDS) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A-Z count as a-z; phrases of two to ``longest`` words do not go past ``.,;:!?`` and line breaks. A phrase
    that occurs ``a`` times, at least ``min_count``, is cut in two parts with l and r occurrences.
    Its score is 1,000,000 * a * a / (l * r), rounded down, for the cut that gives the lowest
    one (the first of such cuts). n is the number of all words of the language. Phrases are left out if a longer one
    holds them in at least ``absorbed`` per cent of cases. Equal scores are ordered by a, then by phrase.

    Rows without a language form the language ``und``; null and empty texts add nothing; repeated rows
    count again; other columns are ignored; an empty table gives an empty result.
    """
    counts = phrase_counts(documents, longest, min_count, index_words).checkpoint()
    words = F.split("phrase", " ", -1)

    def cut(k: Column) -> Column:
        left, right = F.slice(words, F.lit(1), k), F.slice(words, k + 1, F.col("words"))
        return F.array(*[F.struct(k.alias("k"), F.lit(side).alias("side"), F.array_join(part, " ").alias("part"),
                                  (F.size(part) == F.col("words") - 1).alias("inner"))
                         for side, part in (("l", left), ("r", right))])

    candidates = counts.where(F.col("words") > 1).withColumnRenamed("f", "a")
    parts = candidates.select("lang", "phrase", "words", "a", F.inline(F.flatten(
        F.transform(F.sequence(F.lit(1), F.col("words") - 1), cut))))
    found = parts.join(counts.select("lang", F.col("phrase").alias("part"), "f"), ["lang", "part"])
    cuts = found.groupBy("lang", "phrase", "a", "k").agg(
        *[F.max(F.when(F.col("side") == side, F.col("f"))).alias(side) for side in "lr"])
    score = F.expr("cast(1000000 as decimal(7, 0)) * (cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)))"
                   " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # Whatever holds a phrase holds it in a phrase one word longer, which is at least as frequent.
    inside = parts.where(F.col("inner") & (F.col("words") > 2)).groupBy("lang", F.col("part").alias("phrase")) \
        .agg(F.max("a").alias("longer"))
    left = lowest.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where(F.col("words") == 0).select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
