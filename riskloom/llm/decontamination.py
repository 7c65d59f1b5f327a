"""Benchmark passages in training documents, by pigeonhole edit matching.

A passage may be copied with up to ``budget`` edits. Cut into budget + 2 pieces, at
least two pieces must then be copied unchanged, and edits shift them against each other by no more
than the budget. Such pairs of exact hits lead to every possible copy and are rare by
chance. Each is verified with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalise(text: str | None) -> str:
    """Lower case, white space as single spaces: differences that never count as edits."""
    return " ".join((text or "").lower().split())


def best_distance(pattern: str, text: str, masks: dict[str, int] | None = None) -> int:
    """Fewest edits that turn ``pattern`` into some part of ``text``."""
    masks = letter_masks(pattern) if masks is None else masks
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    rise, fall, score = full, 0, len(pattern)
    best = score
    for letter in text:
        match = masks.get(letter, 0) | fall
        same = (((match & rise) + rise) ^ rise) | match
        up, down = fall | (full & ~(same | rise)), rise & same
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            if score < best:
                best = score
        up, down = (up << 1) & full, (down << 1) & full
        rise, fall = down | (full & ~(same | up)), up & same
    return best


def letter_masks(pattern: str) -> dict[str, int]:
    """For each letter, the positions where the pattern has it, as bits."""
    masks: dict[str, int] = {}
    for i, letter in enumerate(pattern):
        masks[letter] = masks.get(letter, 0) | 1 << i
    return masks


class PassageMatcher:
    """Finds the given (item_id, normalised text) passages in documents."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = [(item, text, int(len(text) * edit_share), letter_masks(text)) for item, text in items]
        self.pieces = ahocorasick.Automaton()
        where: dict[str, list[tuple[int, int, int]]] = {}
        for n, (_, text, budget, _) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 2) for k in range(budget + 3)]
            for k, (a, z) in enumerate(zip(cuts, cuts[1:])):
                where.setdefault(text[a:z], []).append((n, z - 1, k))
        for number, piece in enumerate(where):
            self.pieces.add_word(piece, number)
        if where:
            self.pieces.make_automaton()
        # The places of piece i are those from first[i], count[i] in number.
        self.passage, self.offset, self.part = np.array([p for ps in where.values() for p in ps], np.int64).reshape(-1, 3).T
        self.count = np.array([len(ps) for ps in where.values()], np.int64)
        self.first = np.cumsum(self.count) - self.count
        self.budgets = np.array([budget for _, _, budget, _ in self.items], np.int64)

    def candidates(self, document: str) -> dict[int, list[int]]:
        """For each passage, in order, where it may begin: two of its pieces agree on it within the budget."""
        hits = np.fromiter(chain.from_iterable(self.pieces.iter(document)), np.int64).reshape(-1, 2)
        ends, pieces = hits[:, 0], hits[:, 1]
        count = self.count[pieces]
        place = np.arange(count.sum()) + np.repeat(self.first[pieces] - np.cumsum(count) + count, count)
        passage, begin, part = self.passage[place], np.repeat(ends, count) - self.offset[place], self.part[place]
        order = np.lexsort((begin, passage))
        passage, begin, part = passage[order], begin[order], part[order]
        pair = (passage[1:] == passage[:-1]) & (part[1:] != part[:-1]) & (np.diff(begin) <= self.budgets[passage[1:]])
        found: dict[int, list[int]] = {}
        for n, at in zip(passage[1:][pair].tolist(), begin[1:][pair].tolist()):
            found.setdefault(n, []).append(at)
        return found

    def matches(self, document: str) -> Iterator[tuple[int, int]]:
        """(item_id, distance) of each passage that the normalised document holds."""
        if not self.items:
            return
        for n, begins in self.candidates(document).items():
            item, text, budget, masks = self.items[n]
            best, window = budget + 1, None
            for begin in [*begins, None]:
                # Windows that overlap are searched as one.
                if window and (begin is None or begin - budget > window[1]):
                    best = min(best, best_distance(text, document[max(0, window[0]):window[1]], masks))
                    window = None
                if best == 0 or begin is None:
                    break
                window = (window[0] if window else begin - budget, begin + len(text) + budget)
            if best <= budget:
                yield item, best


def _blocks(benchmark: DataFrame, min_chars: int, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().toLocalIterator():
        text = normalise(row[1])
        if len(text) >= min_chars:
            block.append((row[0], text))
            size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    yield block


def passages_in(text: Column, block: Broadcast, edit_share: float) -> Column:
    """The (item_id, distance) of each passage of a block that a text holds."""
    matchers: list[PassageMatcher] = []  # built once in each task

    def search(texts: pa.Array) -> pa.Array:
        if not matchers:
            matchers.append(PassageMatcher(block.value, edit_share))
        return pa.array([[{"item_id": i, "distance": d} for i, d in matchers[0].matches(normalise(t.as_py()))]
                         for t in texts], pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int64())])))

    return F.arrow_udf(search, "array<struct<item_id:long,distance:long>>")(text)


def _searches(documents: DataFrame, benchmark: DataFrame, edit_share: float, min_chars: int,
              block_chars: int) -> Iterator[Column]:
    for block in _blocks(benchmark, min_chars, block_chars):
        shared = documents.sparkSession.sparkContext.broadcast(block)
        yield passages_in(F.col("text").cast("string"), shared, edit_share)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.1,
                      min_chars: int = 40, block_chars: int = 10_000_000) -> DataFrame:
    """(doc_id, item_id, distance) for each benchmark passage that a document holds.

    A passage of n characters may differ by ``edit_share`` of n inserted, dropped or changed
    characters; case and white space do not count. Documents are searched whole.
    Passages under ``min_chars`` characters, null and empty ones among them, are too
    short to tell a copy from chance and are not searched. The benchmark is taken in
    blocks of about ``block_chars`` characters, each sent to all tasks, so it may be of any
    size. Documents without text match nothing; repeated rows and items that share
    an id give one row with the smallest distance. Without matches the result is empty.
    """
    found = [documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.inline(search))
             for search in _searches(documents, benchmark, edit_share, min_chars, block_chars)]
    return reduce(DataFrame.unionAll, found).groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.1,
                      min_chars: int = 40, block_chars: int = 10_000_000) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark passage, by the same rules."""
    for search in _searches(documents, benchmark, edit_share, min_chars, block_chars):
        documents = documents.where(F.size(search) == 0)
    return documents
