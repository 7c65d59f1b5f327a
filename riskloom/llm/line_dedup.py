"""Removal of lines that many documents repeat, over levelled sorted runs.

The corpus's line keys are kept as runs: tables of (key, number of documents,
largest document id), sorted by key. Every batch of documents adds a run of its own
at the first level; when a level holds ``fanout`` runs they are merged into one run
of the next level, so an index of any age consists of a few runs. Documents are
then merge-joined with the runs and keep the lines that these do not know as
repeated and kept elsewhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.text import WHITE_SPACE, ascii_lower, fingerprint
from riskloom.workspace import checkpoint_root

RUN_SCHEMA = "hi long, lo long, docs long, keeper long"


def line_key(line: Column) -> Column:
    """What two lines are compared by: stripped at both ends, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """An index of line keys in ``folder``, grown batch by batch."""

    def __init__(self, spark: SparkSession, folder: str, min_chars: int = 40, fanout: int = 4):
        self.spark, self.folder, self.min_chars, self.fanout = spark, folder, min_chars, fanout
        self.levels: list[list[str]] = [[]]

    def _keys(self, documents: DataFrame) -> DataFrame:
        """Each document's distinct keys of at least ``min_chars`` code points."""
        keys = F.transform(lines_of(F.col("text")), line_key)
        long = F.filter(keys, lambda k: F.char_length(k) >= self.min_chars)
        return documents.select("doc_id", F.explode(F.array_distinct(F.transform(long, fingerprint))).alias("key")) \
            .select("key.hi", "key.lo", "doc_id")

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level={level}/{uuid.uuid4().hex}"
        run.sortWithinPartitions("hi", "lo").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        """The given runs as one; a single run needs no merge."""
        runs = self.spark.read.schema(RUN_SCHEMA).parquet(*paths)
        return runs if len(paths) == 1 else runs.groupBy("hi", "lo").agg(
            F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def add(self, documents: DataFrame) -> None:
        """Record the lines of a batch (doc_id, text), then compact full levels."""
        self._write(self._keys(documents).groupBy("hi", "lo").agg(
            F.count("*").alias("docs"), F.max("doc_id").alias("keeper")), 0)
        level = 0
        while level < len(self.levels) and len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1

    def repeats(self, documents: DataFrame, min_docs: int = 5) -> DataFrame:
        """(doc_id, repeats): the keys of a document's lines that are kept elsewhere."""
        paths = [p for level in self.levels for p in level]
        repeated = self._merged(paths).where(F.col("docs") >= min_docs)
        return (self._keys(documents).join(repeated, ["hi", "lo"]).where(F.col("doc_id") != F.col("keeper"))
                .groupBy("doc_id").agg(F.collect_set(F.struct("hi", "lo")).alias("repeats")))


def lines_left(lines: Column, repeats: Column) -> Column:
    """The lines whose key is not among ``repeats``; all of them if that is null."""
    return F.when(repeats.isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains(repeats, fingerprint(line_key(x)))))


def find_repeats(documents: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """(doc_id, repeats) for the documents that lose lines; see :func:`drop_repeated_lines`."""
    spark = documents.sparkSession
    runs = LineRuns(spark, f"{checkpoint_root(spark)}/line-runs-{uuid.uuid4().hex}", min_chars, fanout=batches)
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    for batch in range(batches):
        runs.add(documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    return runs.repeats(documents, min_docs)


def drop_repeated_lines(documents: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        batches: int = 4) -> DataFrame:
    """Per document: doc_id, n_lines, n_dropped and the text ``kept``.

    Lines whose key has at least ``min_chars`` code points and occurs in at least
    ``min_docs`` documents stay only in the largest doc_id that holds them; every
    occurrence within that document stays. All other lines stay. A null text counts
    as an empty one. Rows are counted as documents, so a row that is repeated whole
    counts again, and copies under one doc_id are treated alike. Rows without a
    doc_id keep all their lines. Other columns are ignored. An empty table
    gives an empty result.
    """
    repeats = find_repeats(documents, min_chars, min_docs, batches)
    lines = lines_of(F.col("text").cast("string"))
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), lines.alias("lines"))
            .join(repeats, "doc_id", "left")
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    lines_left(F.col("lines"), F.col("repeats")).alias("left"))
            .select("doc_id", "n_lines", (F.col("n_lines") - F.size("left")).alias("n_dropped"),
                    F.array_join("left", "\n").alias("kept")))
