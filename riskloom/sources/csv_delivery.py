"""Records delivered as CSV, which carries no record positions, numbered in file order.

A quoted field may hold line breaks, so where a record begins depends on all quotes before it.
Spark's own reader therefore takes such a file in one task. Here the file is read as lines, in as many
splits as it has, and a split learns two things from the ones before it: whether it begins inside
quotes and how many records they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.text import present
from riskloom.sources.records import RAW_COLUMNS

FIELDS = RAW_COLUMNS[1:]


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(position, record): the text of each CSV record but the headers, numbered from 0 without gaps.

    ``path`` is a file or a folder of files, which follow each other by name; each begins with a header.
    Quotes within quoted fields are doubled. Blank lines between records are no records.
    """
    split = ["file", "block"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    # A split is a bounded piece of a file.
    so_far = Window.partitionBy(*split).orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    blank = F.col("value").isin("", "\r")
    lines = lines.withColumn("before", F.sum("quotes").over(so_far) - F.col("quotes")).withColumn("blank", blank)

    # One row for each split.
    splits = lines.groupBy(*split).agg(
        F.sum("quotes").alias("quotes"),
        *[F.count_if((F.col("before") % 2 == odd) & ~F.col("blank")).alias(f"starts{odd}") for odd in (0, 1)])
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    starts = F.when(F.col("open") == 0, F.col("starts0")).otherwise(F.col("starts1"))
    in_order = Window.orderBy(*split)
    splits = splits.select(*split, "open", F.dense_rank().over(Window.orderBy("file")).alias("headers"),
                           (F.sum(starts).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - starts).alias("offset"))
    splits = splits.withColumn("header", F.min("offset").over(Window.partitionBy("file")))

    inside = (F.col("before") + F.col("open")) % 2 == 1
    placed = lines.join(F.broadcast(splits), split).withColumn("inside", inside).where(F.col("inside") | ~F.col("blank"))
    placed = placed.withColumn("record", F.col("offset") + F.count_if(~F.col("inside")).over(so_far) - 1) \
        .where(F.col("record") != F.col("header")).withColumn("position", F.col("record") - F.col("headers"))
    whole = ~F.col("inside") & (F.col("quotes") % 2 == 0)
    parts = F.transform(F.array_sort(F.collect_list(F.struct("block", "line", "value"))), lambda p: p["value"])
    return placed.where(whole).select("position", F.col("value").alias("record")).unionAll(
        placed.where(~whole).groupBy("position").agg(F.array_join(parts, "\n").alias("record")))


def read_csv_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Delivered records with their ``file_position``, spelled-out missing values as NULL.

    A record has an index column, which is ignored, and then the fields of a delivered record in
    their order. All fields are read as text and nothing is trimmed.
    """
    schema = ", ".join(f"`{c}` string" for c in ("index", *FIELDS))
    options = {"escape": '"', "multiLine": "true", "lineSep": "\n", "maxCharsPerColumn": "-1"}
    fields = csv_records(spark, path).select(
        F.col("position").alias("file_position"),
        F.from_csv(F.regexp_replace("record", "\r\\z", ""), F.lit(schema), options).alias("r"))
    return fields.select("file_position", *[present(F.col(f"r.{c}")).alias(c) for c in FIELDS])
