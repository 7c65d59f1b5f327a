"""The training corpus from raw documents, in five stages.

Toxic documents go first, then lines that many documents repeat, near-duplicates and
documents that hold benchmark passages; what is left gets the rates at which to draw it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import without_benchmark
from riskloom.llm.jobs import LANGUAGE_TARGETS, table
from riskloom.llm.line_dedup import find_repeats, lines_left, lines_of
from riskloom.llm.mixing import mix_to_targets
from riskloom.llm.simhash import near_duplicates
from riskloom.llm.toxicity import fit_toxicity, toxicity_of
from riskloom.workspace import checkpoint_root


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not are dropped."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity_of(F.col("text"), model)["score"] < 0.5)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that five or more documents share stay in one of them only; no document is dropped."""
    repeats = find_repeats(docs).select(F.col("doc_id"), F.col("repeats").alias("_repeats"))
    text = F.when(F.col("_repeats").isNull(), F.col("text")).otherwise(
        F.array_join(lines_left(lines_of(F.col("text")), F.col("_repeats")), "\n"))
    left = docs.join(repeats, "doc_id", "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("_repeats").isNull(), F.col("n_chars"))
                               .otherwise(F.char_length("text")).cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates only the document with the smallest id stays."""
    copies = near_duplicates(docs, words=4, max_bits=4).where(F.col("doc_id") != F.col("component_id"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage are dropped."""
    return without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def set_mixing_rates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its ``rate``, the expected number of copies to train on.

    The rates give the languages their target shares. Documents never to be drawn are dropped.
    Documents without a doc_id are kept and share one rate, like all rows of one doc_id.
    """
    reviewed = docs.join(table(spark, sf_dir, "labels").select("doc_id"), "doc_id", "left_semi") \
        .select("doc_id", F.col("lang").alias("domain"))
    rates = mix_to_targets(docs, reviewed, LANGUAGE_TARGETS).select(F.col("doc_id").alias("_rated"), "rate")
    return docs.join(rates, F.col("doc_id").eqNullSafe(F.col("_rated"))).where(F.col("rate") > 0).drop("_rated")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("mixing", set_mixing_rates),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each is written as Parquet and read by the next."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
