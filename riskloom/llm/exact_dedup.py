"""Exact duplicates: texts that are the same but for their white space.

Texts are grouped by a 128-bit key of their letters and, within a key, compared byte by byte, so two
texts whose keys happen to be equal stay apart. Each task first merges the copies it
reads; a text that very many documents share thus leaves it only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text import fingerprint

# Document ids lie within this range around zero.
ID_RANGE = 2 ** 64


def letters(text: Column) -> Column:
    """A text without space and the control characters from tab to carriage return; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def text_groups(rows: DataFrame) -> DataFrame:
    """(hi, lo, text_sha256, keep_id, group_size) of each distinct text of (doc_id, letters, chars, hi, lo)."""
    # "Most characters, then smallest id" as one number, which an aggregate can keep up to date in place.
    best = F.max(F.expr(f"cast(chars as decimal(10, 0)) * {ID_RANGE} - cast(doc_id as decimal(19, 0))"))
    groups = rows.groupBy("hi", "lo", "letters").agg(best.alias("best"), F.count("*").alias("group_size"))
    return groups.select("hi", "lo", F.sha2("letters", 256).alias("text_sha256"), F.expr(
        f"cast(((best + {ID_RANGE // 2}) div {ID_RANGE}) * cast({ID_RANGE} as decimal(20, 0)) - best as long)").alias("keep_id"), "group_size")


def exact_duplicates(documents: DataFrame, key=fingerprint) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256.

    Documents are equal if their texts are, white space aside. Of equal ones, that with the most code
    points in its text stays, then the smallest doc_id; ``keep_id`` names it. Null, empty and
    blank texts are equal to each other. Rows are counted one by one, so repeated rows count
    again and share their fate. A row without a doc_id stays only if no row of its group has
    one. Other columns are ignored; an empty table gives an empty result.

    ``key`` gives the (hi, lo) by which texts are grouped; texts with clashing keys are told apart.
    """
    text = F.col("text").cast("string")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), letters(text).alias("letters"),
                            F.coalesce(F.char_length(text), F.lit(0)).alias("chars")) \
        .select("*", key(F.col("letters")).alias("key")).select("doc_id", "letters", "chars", "key.hi", "key.lo")
    members = rows.select("doc_id", "hi", "lo", F.sha2("letters", 256).alias("text_sha256"))
    return members.join(text_groups(rows), ["hi", "lo", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
