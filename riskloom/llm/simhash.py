"""Near-duplicate documents by SimHash, compared in bit-sliced blocks.

Every document gets a 64-bit fingerprint. Two fingerprints within ``max_bits``
bits agree entirely in some of the pieces their bits are cut into, so each
fingerprint is dealt out under every choice of agreeing pieces, and only those that share
such a key are compared. Within a task, the sorted fingerprints are stored as bit
planes: word ``w`` of plane ``b`` holds bit ``b`` of 64 fingerprints. One fingerprint is
compared with 64 others at once by adding up plane differences in carry-save counters,
and a word is abandoned as soon as all its distances exceed the radius.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components, local_components
from riskloom.llm.groups import meet_in_parts
from riskloom.llm.text import WORD_PATTERN

SEED = 42
BITS = 64
WORDS = re.compile(WORD_PATTERN.encode())
UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SHINGLES_AT_ONCE = 1 << 16
# Fingerprints of one key that a task compares with each other; larger groups are split.
GROUP = 20_000


def simhash(text: str | None, words: int = 4) -> int:
    """The 64-bit fingerprint: a bit is set if over half the shingle hashes have it."""
    tokens = WORDS.findall((text or "").encode("utf-8", "surrogatepass").translate(UPPER_TO_LOWER))
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[words - 1:] if len(tokens) >= words else ends[-1:]
    starts, total = starts[: len(last)], np.zeros(BITS, np.int64)
    for at in range(0, len(last), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[part].tolist(), last[part].tolist())], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(last), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint): the fingerprint's bits as a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t.as_py(), words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(hashed, "doc_id long, fingerprint long")


def piece_masks(max_bits: int, spare: int = 1) -> list[int]:
    """Masks such that any two fingerprints within ``max_bits`` agree under one.

    The bits are cut into ``max_bits + 1 + spare`` pieces, of which at least
    ``1 + spare`` agree; each choice of that many pieces is a mask.
    """
    edges = np.linspace(0, BITS, max_bits + 2 + spare).astype(int)
    pieces = [sum(1 << b for b in range(a, z)) for a, z in zip(edges, edges[1:])]
    return [sum(choice) for choice in combinations(pieces, 1 + spare)]


def close_pairs(group: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of fingerprints in the same group within ``max_bits`` bits.

    ``group`` is sorted; ``bits`` holds the fingerprints as unsigned 64-bit numbers.
    """
    n = len(bits)
    words = -(-n // 64)
    padded = np.zeros(words * 64, np.uint64)
    padded[:n] = bits
    octets = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    lanes = np.ascontiguousarray(octets.T).reshape(BITS * words, 64)
    planes = np.ascontiguousarray(np.packbits(lanes, axis=1, bitorder="little")).view("<u8").reshape(BITS, words)
    # Each fingerprint meets the words that hold later members of its group.
    end = np.searchsorted(group, group, side="right")
    first = (np.arange(n) + 1) // 64
    count = np.where(end > np.arange(n) + 1, (end - 1) // 64 - first + 1, 0)
    found_i, found_j = [], []
    for rows in np.array_split(np.arange(n), max(1, int(count.sum()) // 2_000_000)):
        i = np.repeat(rows, count[rows])
        word = np.arange(len(i)) - np.repeat(np.cumsum(count[rows]) - count[rows], count[rows]) + first[i]
        # Lanes before i + 1 or from the group's end on count as too far from the start.
        low = np.clip(i + 1 - word * 64, 0, 63).astype(np.uint64)
        high = np.clip(end[i] - word * 64, 1, 64).astype(np.uint64)
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        over = ~((full << low) & (full >> (np.uint64(64) - high)))
        counters = [np.zeros(len(i), np.uint64) for _ in range(max_bits.bit_length())]
        for b in range(BITS):
            carry = planes[b][word] ^ (np.uint64(0) - ((bits[i] >> np.uint64(b)) & np.uint64(1)))
            for k, held in enumerate(counters):
                counters[k], carry = held ^ carry, held & carry
            over |= carry
            if b % 8 == 7:
                alive = (over | _above(counters, max_bits)) != full
                i, word, over = i[alive], word[alive], over[alive]
                counters = [c[alive] for c in counters]
        near = ~(over | _above(counters, max_bits))
        lanes = np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, lane = np.nonzero(lanes)
        found_i.append(i[at])
        found_j.append(word[at] * 64 + lane)
    return np.concatenate(found_i), np.concatenate(found_j)


def _above(counters: list[np.ndarray], limit: int) -> np.ndarray:
    """Lanes whose counter, given as binary digits, exceeds ``limit``."""
    above, equal = np.uint64(0), np.uint64(0xFFFFFFFFFFFFFFFF)
    for k in reversed(range(len(counters))):
        if limit >> k & 1:
            equal = equal & counters[k]
        else:
            above = above | (equal & counters[k])
            equal = equal & ~counters[k]
    return above | np.zeros(len(counters[0]), np.uint64)


def fingerprint_links(distinct: DataFrame, max_bits: int, group_size: int = GROUP) -> DataFrame:
    """Links (a, b) that connect all ``distinct`` (node, fingerprint) within ``max_bits`` bits.

    The links of a group are reduced to a spanning star for each of its clusters, so their number
    follows the fingerprints, not the pairs. Groups above ``group_size`` are
    split into parts, and every two parts are compared by a task of their own.
    """
    masks = piece_masks(max_bits)
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits"))
        for i, m in enumerate(masks)]))
    dealt = distinct.select("node", "fingerprint", keys.alias("key")).select("node", "fingerprint", "key.*")
    cells = meet_in_parts(dealt, ["mask", "bits"], "node", group_size)
    cell = F.xxhash64("mask", "bits", "part_a", "part_b").alias("cell")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of a cell that the next batch may continue
        for batch in _with_end(batches):
            if batch is not None:
                rows = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
                held = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            if held is None or not len(held[0]):
                continue
            cut = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1]))
            group, node, bits = (x[:cut] for x in held)
            held = [x[cut:] for x in held]
            if cut:
                i, j = close_pairs(group, bits.view(np.uint64), max_bits)
                root = local_components(cut, i, j)
                linked = np.flatnonzero(root != np.arange(cut))
                yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    return (cells.select(cell, "node", "fingerprint").repartition("cell")
            .sortWithinPartitions("cell").mapInArrow(links, "a long, b long"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(documents: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id reachable over links. Texts of fewer words than a
    shingle are one shingle; null, empty and blank texts have the fingerprint zero and are
    linked like any other. Equal fingerprints are compared once. Repeated rows stay
    and get the same values; a row without a doc_id gets the component of its fingerprint. Other
    columns are ignored; an empty table gives an empty result.
    """
    prints = fingerprints(documents, words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where(F.col("node").isNotNull())
    components = connected_components(fingerprint_links(distinct, max_bits))
    groups = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
