"""Document lengths in flat token files that have no index.

Such a file is nothing but token ids, documents being ended by a separator id. The
files are cut into blocks that tasks read on their own. Each block is searched for separators
in one vectorised comparison; a running maximum over the blocks' last separators then
tells where the document began that a block's first separator ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def document_lengths(spark: SparkSession, folder: str, separator: int, width: int = 2,
                     block_tokens: int = 4_000_000) -> DataFrame:
    """(file, document, first_token, n_tokens) for every document in the ``*.bin`` files of a folder.

    Ids are little-endian unsigned integers of ``width`` bytes. Documents are numbered from 0
    in file order, and the separator is not counted. Adjacent separators enclose an
    empty document; tokens after the last one are a document too. Empty files have none, and
    bytes that do not fill a token at a file's end are ignored. Blocks hold
    ``block_tokens`` tokens whatever the size of the file.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder) \
        .select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("tokens")).where("tokens > 0")
    blocks = files.select("file", "tokens", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("start"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, tokens, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = pafs.FileSystem.from_uri(file)
                count = min(block_tokens, tokens - start)
                with store.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(count * width, start * width), f"<u{width}")
                ends = np.flatnonzero(ids == separator) + start
                if start + count == tokens and ids[-1] != separator:
                    ends = np.append(ends, tokens)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([start]), pa.array([ends], pa.list_(pa.int64()))], ["file", "start", "ends"])

    found = blocks.repartition(F.col("file"), F.col("start")).mapInArrow(
        search, "file string, start long, ends array<long>").checkpoint()
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    joints = found.select("file", "start", F.size("ends").alias("n"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last")) \
        .select("file", "start", F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"),
                F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"))
    starts = F.transform(F.array_insert(F.col("ends"), 1, F.col("previous")), lambda x: x + 1)
    return found.join(joints, ["file", "start"]).select(
        "file", "documents", F.posexplode(F.arrays_zip(starts.alias("first_token"), F.col("ends").alias("end")))) \
        .where(F.col("col.end").isNotNull()).select(
            "file", (F.col("documents") + F.col("pos")).alias("document"), F.col("col.first_token").alias("first_token"),
            (F.col("col.end") - F.col("col.first_token")).alias("n_tokens"))
