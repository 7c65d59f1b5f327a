"""Cleaning of delivered records: categorical derivations and the full clean job."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import leftmost_choice, loan_tokens, present, replace_sentinel
from riskloom.operators.encoders import fit_vocabulary, multi_hot
from riskloom.plans.repair import NUMERIC_COLUMNS, RepairState, repair_training

SPENDING_LEVELS = ("High_spent", "Low_spent")
PAYMENT_SIZES = ("Small", "Medium", "Large")
LOAN_PREFIX = "Loan_"
OCCUPATION_PREFIX = "Occ_"

# The loan types a delivery spells, in sorted order.
LOAN_TYPES = (
    "Auto Loan", "Credit-Builder Loan", "Debt Consolidation Loan", "Home Equity Loan",
    "Mortgage Loan", "Not Specified", "Payday Loan", "Personal Loan", "Student Loan",
)


LOANS = "_loans"


def with_loans(raw: DataFrame) -> DataFrame:
    """The records with their loan names as an array, split once for the count and all flags."""
    return raw.withColumn(LOANS, loan_tokens("Type_of_Loan"))


def categorical_columns(loans_vocab) -> dict:
    """Expressions for the derived categorical fields of a raw record (see :func:`with_loans`)."""
    tokens = F.col(LOANS)
    return {
        "Occupation": replace_sentinel("Occupation", "_______"),
        "Credit_Mix": replace_sentinel("Credit_Mix", "_"),
        "Spending_Level": leftmost_choice(present("Payment_Behaviour"), SPENDING_LEVELS),
        "Payment_Size": leftmost_choice(present("Payment_Behaviour"), PAYMENT_SIZES),
        "Loan_Count": F.size(tokens).cast("int"),
        **multi_hot(tokens, loans_vocab, LOAN_PREFIX),
    }


def fit_loan_vocabulary(raw: DataFrame):
    """The loan names of all records; equal lists are split once."""
    return fit_vocabulary(raw.select("Type_of_Loan").distinct(), loan_tokens("Type_of_Loan"), is_array=True)


def derive_categorical(raw: DataFrame, loans_vocab=None) -> DataFrame:
    """row_id plus cleaned occupation and credit mix, spending level, payment size,
    loan count and one flag per loan type of the vocabulary (learned when not given)."""
    vocab = loans_vocab if loans_vocab is not None else fit_loan_vocabulary(raw)
    return with_loans(raw).select("row_id", *[e.alias(n) for n, e in categorical_columns(vocab).items()])


@dataclass
class CleaningState:
    """Everything a clean run learned: repair statistics and the loan vocabulary."""

    repair: RepairState = field(default_factory=RepairState)
    loan_vocabulary: list = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps({"repair": json.loads(self.repair.to_json()),
                           "loan_vocabulary": self.loan_vocabulary}, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "CleaningState":
        d = json.loads(text)
        return cls(RepairState(**d["repair"]), d["loan_vocabulary"])


def clean(raw: DataFrame, state: CleaningState | None = None):
    """Typed, repaired records; no row is dropped. Returns ``(cleaned, state)``.

    Numbers follow the training repair recipe, categories are derived, text
    kept for encoding is copied (missing spellings as NULL) and identifiers,
    personal data and consumed text are dropped. ``raw`` may hold missing values as delivered.
    """
    vocab = state.loan_vocabulary if state else fit_loan_vocabulary(raw)
    derived = categorical_columns(vocab)
    flags = [n for n in derived if n.startswith(LOAN_PREFIX) and n != "Loan_Count"]
    prepared = with_loans(raw).withColumn("Customer_ID", present("Customer_ID")).select(
        "*",
        *[e.alias(f"_d_{n}") for n, e in derived.items()],
        present("Month").alias("_t_Month"),
        present("Payment_of_Min_Amount").alias("_t_Payment_of_Min_Amount"),
        present("Credit_Score").alias("_t_Credit_Score"),
    )
    keep = ([f"_d_{n}" for n in derived]
            + ["_t_Month", "_t_Payment_of_Min_Amount", "_t_Credit_Score"])
    repaired, rstate = repair_training(prepared, keep=keep, state=state.repair if state else None)
    out = repaired.select(
        "row_id",
        F.col("_t_Month").alias("Month"),
        F.col("_d_Occupation").alias("Occupation"),
        *NUMERIC_COLUMNS,
        F.col("_d_Credit_Mix").alias("Credit_Mix"),
        F.col("_t_Payment_of_Min_Amount").alias("Payment_of_Min_Amount"),
        F.col("_t_Credit_Score").alias("Credit_Score"),
        F.col("_d_Spending_Level").alias("Spending_Level"),
        F.col("_d_Payment_Size").alias("Payment_Size"),
        F.col("_d_Loan_Count").alias("Loan_Count"),
        *[F.col(f"_d_{n}").alias(n) for n in flags],
    )
    return out, CleaningState(rstate, list(vocab))
