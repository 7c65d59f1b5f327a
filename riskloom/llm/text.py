"""Column helpers for text, shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space and the control characters from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII texts, which need no care for other
    letters, take the faster general function."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def fingerprint(text: Column) -> Column:
    """A 128-bit key of a string: two 64-bit hashes with different seeds."""
    return F.struct(F.xxhash64(text).alias("hi"), F.xxhash64(F.lit(1), text).alias("lo"))
