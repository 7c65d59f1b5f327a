"""A profile that is kept up to date delivery by delivery.

Each delivery leaves a summary: rows, missing cells and a sketch of the distinct values of every column. Sketches can be
merged, so the profile of everything delivered so far needs the summaries alone, a few
kilobytes a column, and no earlier delivery is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.text import present
from riskloom.operators.profile import SKETCH_BITS

SUMMARY = "column_name string, rows long, missing long, sketch binary, delivery int"


def save_summaries(records: DataFrame, columns, folder: str) -> None:
    """Write a summary of each ``delivery`` in ``records`` to a folder of its own."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), present(F.col(c).cast("string")).alias("value")) for c in columns])
    records.select("delivery", F.inline(cells)).groupBy("delivery", "column_name").agg(
        F.count("*").alias("rows"), F.count_if(F.col("value").isNull()).alias("missing"),
        F.hll_sketch_agg("value", SKETCH_BITS).alias("sketch")).repartition(1, "delivery") \
        .write.mode("append").partitionBy("delivery").parquet(folder)


def running_profile(spark: SparkSession, columns, deliveries: int, folder: str) -> DataFrame:
    """(delivery, column_name, rows_to_date, missing_to_date, distinct_to_date) from saved summaries.

    Deliveries are numbered from 1; one that brought nothing repeats the profile before it."""
    saved = spark.read.schema(SUMMARY).parquet(folder).withColumnsRenamed({"delivery": "of", "column_name": "name"})
    steps = spark.range(1, deliveries + 1).select(F.col("id").cast("int").alias("delivery"), F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    # Deliveries x deliveries x columns rows, whatever was delivered.
    merged = steps.join(saved, (F.col("name") == F.col("column_name")) & (F.col("of") <= F.col("delivery")), "left") \
        .groupBy("delivery", "column_name").agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_to_date"), F.coalesce(F.sum("missing"), F.lit(0)).alias("missing_to_date"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("estimate"))
    # An estimate may fall by a trifle when sketches are merged; a count to date does not.
    so_far = Window.partitionBy("column_name").orderBy("delivery")
    distinct = F.max(F.least("estimate", F.col("rows_to_date") - F.col("missing_to_date"))).over(so_far)
    return merged.select("delivery", "column_name", "rows_to_date", "missing_to_date", distinct.alias("distinct_to_date"))
