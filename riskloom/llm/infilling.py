"""Training texts for infilling: documents cut in three and put together in another order.

A model that sees the beginning and the end of a text before its middle learns to fill gaps. Texts are
cut between words, wherever in the text that is. The places are found eight bytes at a
time: UTF-8 is read as 64-bit words in which arithmetic marks the bytes that end a unit of
text, the marks of each word are counted, and a unit is then looked up in the running count.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _every_byte(value: int) -> np.uint64:
    return np.uint64(value * 0x0101010101010101)


TOP, REST, SPACE = _every_byte(0x80), _every_byte(0x7F), _every_byte(0x20)
# Added to a byte below 128, these reach the top bit from tab and from the byte after carriage return on.
FROM_TAB, AFTER_RETURN = _every_byte(0x80 - 0x09), _every_byte(0x80 - 0x0E)


def mark_unit_ends(text: bytes) -> np.ndarray:
    """The text as 64-bit words in which only the top bit of each byte that ends a unit is set.

    A unit is a word with the white space before it, or the white space at the end of the text.
    """
    padded = np.full(len(text) // 8 * 8 + 8, 0x20, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    words = padded.view("<u8")
    low = words & REST
    blank = ~(((low ^ SPACE) + REST) & (~(low + FROM_TAB) | (low + AFTER_RETURN)) | words) & TOP
    followed = blank >> np.uint64(8)
    followed[:-1] |= blank[1:] << np.uint64(56)
    ends = ~blank & followed & TOP
    if text and text[-1:] in b" \t\n\x0b\x0c\r":
        ends[(len(text) - 1) // 8] |= np.uint64(0x80 << (len(text) - 1) % 8 * 8)
    return ends


def end_of_unit(ends: np.ndarray, running: np.ndarray, k: int) -> int:
    """The number of bytes in the first ``k`` units; ``running`` counts the marks up to each word."""
    if k == 0:
        return 0
    word = int(np.searchsorted(running, k))
    bits = int(ends[word])
    for _ in range(k - 1 - (int(running[word - 1]) if word else 0)):
        bits &= bits - 1
    return word * 8 + (bits & -bits).bit_length() // 8


def rearranged(doc_id: int | None, text: bytes, rate: int, suffix_first: int, seed: int) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of one text; see :func:`fill_in_middle`."""
    ends = mark_unit_ends(text)
    running = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
    n = int(running[-1])
    drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
    if not text or chosen % 100 >= rate or any(m in text for m in (prefix_mark, suffix_mark, middle_mark)):
        return n, "plain", None, None, text
    start, stop = (end_of_unit(ends, running, k) for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if order % 100 < suffix_first:
        form, output = "spm", b"".join((suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle))
    else:
        form, output = "psm", b"".join((prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle))
    return n, form, len(prefix.decode()), len(middle.decode()), output


def fill_in_middle(documents: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Per document: doc_id, n, form, prefix_chars, middle_chars and output.

    ``rate`` per cent of the texts are cut at two of their ``n`` units, drawn from ``seed`` and doc_id.
    Of these, ``suffix_first`` per cent have the form ``spm`` (suffix, prefix, middle) and the others
    ``psm``. A text stays as it is, with the form ``plain`` and no lengths, if it is not drawn, is null
    or empty (output empty), or contains one of the marks. Lengths are code points. Rows without
    a doc_id share one draw, repeated rows give repeated results, other columns are ignored and an
    empty table gives an empty result.
    """
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *rearranged(doc, text or b"", rate, suffix_first, seed))
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary") \
        .withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged to ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2)))) \
        .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))).otherwise(output)
