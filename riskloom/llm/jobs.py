"""Corpus jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``pages``. The jobs apply the operators of this package to whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.collocations import collocations
from riskloom.llm.decontamination import benchmark_matches
from riskloom.llm.embedding_dedup import near_duplicate_vectors
from riskloom.llm.exact_dedup import exact_duplicates
from riskloom.llm.html_text import extract_pages
from riskloom.llm.infilling import fill_in_middle, restored
from riskloom.llm.line_dedup import drop_repeated_lines
from riskloom.llm.mixing import mix_to_targets
from riskloom.llm.personal_data import find_personal_data
from riskloom.llm.simhash import near_duplicates
from riskloom.llm.toxicity import fit_toxicity, score_toxicity
from riskloom.sources.records import table_path

# Shares of all tokens in the mixed corpus, by language.
LANGUAGE_TARGETS = {"de": 0.2, "en": 0.4, "es": 0.2, "fr": 0.2}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def reviewed_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, domain): the language of the documents that reviewers have labelled."""
    return table(spark, data_dir, "documents").select("doc_id", F.col("lang").alias("domain")) \
        .join(table(spark, data_dir, "labels").select("doc_id"), "doc_id", "left_semi")


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate at which to draw each document for the target shares of languages."""
    return mix_to_targets(table(spark, data_dir, "documents"), reviewed_languages(spark, data_dir), LANGUAGE_TARGETS)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that five or more documents share."""
    return drop_repeated_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of the same label with a cosine of 0.93 or more, grouped."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, with its most offensive sentence."""
    documents = table(spark, data_dir, "documents")
    return score_toxicity(documents, fit_toxicity(documents, table(spark, data_dir, "labels")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark passages that documents hold."""
    return benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = find_personal_data(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("base", 256).alias("base_sha256"), "spans")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles give nearly the same fingerprint."""
    return near_duplicates(table(spark, data_dir, "documents"), words=4, max_bits=4)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(table(spark, data_dir, "pages"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are the same text but for white space, and which of them stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was rearranged for infilling, with digests of the result and of the text rebuilt from it."""
    texts = fill_in_middle(table(spark, data_dir, "documents"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(table(spark, data_dir, "documents"))
