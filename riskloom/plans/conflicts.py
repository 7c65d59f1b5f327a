"""Facts that a customer's monthly records should agree on, and the months that do not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import parse_number, present
from riskloom.plans.repair import OCCUPATION_SENTINEL

TEXT_FACTS = ("Occupation", "SSN", "Type_of_Loan")
NUMBER_FACTS = ("Annual_Income", "Num_of_Loan")


def _compared_by(fact: str):
    """What two months' values of a fact are compared by; null if the value is missing."""
    if fact in NUMBER_FACTS:
        number = parse_number(present(fact))
        return F.when(number == 0, 0.0).otherwise(number).cast("string")
    value = present(fact)
    return F.when(value != OCCUPATION_SENTINEL, value) if fact == "Occupation" else value


def fact_conflicts(records: DataFrame) -> DataFrame:
    """One row per record and fact whose value is not the customer's usual one.

    The usual value is the one on most of the customer's records, ties to the one found first.
    Missing values neither count nor conflict, and records sent again count once. Only the
    unusual values are joined back, each by customer, fact and value, so a customer with very many
    records is spread over its values.
    """
    facts = F.array(*[F.struct(F.lit(f).alias("fact"), _compared_by(f).alias("key"), F.col(f).alias("value"))
                      for f in TEXT_FACTS + NUMBER_FACTS])
    values = records.select("Customer_ID", "row_id", "Month", *TEXT_FACTS, *NUMBER_FACTS).dropDuplicates(["row_id"]) \
        .select("Customer_ID", "row_id", "Month", F.inline(facts)).where(F.col("key").isNotNull())
    counts = values.groupBy("Customer_ID", "fact", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first"), F.min_by("value", "row_id").alias("text"))
    usual = counts.groupBy("Customer_ID", "fact").agg(
        F.min_by(F.struct("key", "text", "n"), F.struct(-F.col("n"), F.col("first"))).alias("usual"))
    unusual = counts.join(usual, ["Customer_ID", "fact"]).where(F.col("key") != F.col("usual.key")) \
        .select("Customer_ID", "fact", "key", F.col("usual.text").alias("usual_value"), F.col("usual.n").alias("usual_records"))
    return values.join(unusual, ["Customer_ID", "fact", "key"]).select(
        "Customer_ID", "row_id", "Month", "fact", "value", "usual_value", "usual_records")
