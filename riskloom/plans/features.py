"""Model features: the 47 ordered features and the integer label, and the
prepared training set (split, standardised, written)."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.encoding import (
    credit_mix_code, label_code, min_payment_code, month_index, payment_size_code,
    spending_level_code,
)
from riskloom.functions.text import flag_name
from riskloom.operators.encoders import fit_standardizer, fit_vocabulary, one_hot, standardize
from riskloom.operators.sampling import stratified_split
from riskloom.plans.clean import LOAN_PREFIX, LOAN_TYPES, OCCUPATION_PREFIX

SCALAR_FEATURES = (
    "Month", "Age", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts",
    "Num_Credit_Card", "Interest_Rate", "Num_of_Loan", "Delay_from_due_date",
    "Num_of_Delayed_Payment", "Changed_Credit_Limit", "Num_Credit_Inquiries",
    "Credit_Mix", "Outstanding_Debt", "Credit_Utilization_Ratio",
    "Payment_of_Min_Amount", "Total_EMI_per_month", "Amount_invested_monthly",
    "Monthly_Balance", "Credit_History_Age_Months", "Spending_Level",
    "Payment_Size", "Loan_Count",
)

# Occupations a form may send; the alphabetically first job title (Accountant)
# is the dropped one-hot category.
OCCUPATIONS = (
    "Architect", "Developer", "Doctor", "Engineer", "Entrepreneur", "Journalist",
    "Lawyer", "Manager", "Mechanic", "Media_Manager", "Musician", "Scientist",
    "Teacher", "Unknown", "Writer",
)

LOAN_FEATURES = tuple(LOAN_PREFIX + flag_name(t) for t in LOAN_TYPES)
OCCUPATION_FEATURES = tuple(OCCUPATION_PREFIX + o for o in OCCUPATIONS)
FEATURES = SCALAR_FEATURES + LOAN_FEATURES + OCCUPATION_FEATURES


class UnknownLabelError(ValueError):
    """Raised when a record's credit score is not Poor, Standard or Good."""


def check_labels(df: DataFrame, label: str = "label") -> None:
    """Fail before any split when some label is unknown (one cheap aggregate)."""
    bad = df.agg(F.count_if(F.col(label).isNull())).first()[0]
    if bad:
        raise UnknownLabelError(
            f"{bad} rows have a credit score other than Poor, Standard or Good")


def encode_label(df: DataFrame, source: str = "Credit_Score", label: str = "label",
                 check: bool = True) -> DataFrame:
    out = df.withColumn(label, label_code(source))
    if check:
        check_labels(out, label)
    return out


@dataclass
class FeatureSpec:
    """The encoder vocabularies a training run used, in feature order."""

    occupation_categories: list
    loan_features: list

    @property
    def features(self) -> list:
        occ = [OCCUPATION_PREFIX + o for o in self.occupation_categories[1:]]
        return list(SCALAR_FEATURES) + list(self.loan_features) + occ

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @classmethod
    def from_json(cls, text: str) -> "FeatureSpec":
        return cls(**json.loads(text))


def fit_feature_spec(cleaned: DataFrame) -> FeatureSpec:
    cats = fit_vocabulary(cleaned, "Occupation")
    loans = sorted(c for c in cleaned.columns if c.startswith(LOAN_PREFIX) and c != "Loan_Count")
    return FeatureSpec(cats, loans)


def encode_features(cleaned: DataFrame, spec: FeatureSpec | None = None, check: bool = True):
    """47 ordered features plus the integer label; returns ``(encoded, spec)``."""
    spec = spec or fit_feature_spec(cleaned)
    scalars = {c: F.col(c).cast("double") for c in SCALAR_FEATURES}
    scalars.update({
        "Month": month_index("Month"),
        "Credit_Mix": credit_mix_code("Credit_Mix"),
        "Payment_of_Min_Amount": min_payment_code("Payment_of_Min_Amount"),
        "Spending_Level": spending_level_code("Spending_Level"),
        "Payment_Size": payment_size_code("Payment_Size"),
    })
    occ = one_hot("Occupation", spec.occupation_categories, OCCUPATION_PREFIX, drop_first=True)
    loans = {c: F.col(c).cast("int") for c in spec.loan_features}
    out = cleaned.select(
        "row_id",
        *[e.alias(n) for n, e in scalars.items()],
        *[e.alias(n) for n, e in loans.items()],
        *[e.alias(n) for n, e in occ.items()],
        label_code("Credit_Score").alias("label"),
    )
    if check:
        check_labels(out)
    return out, spec


def prepare_training_set(encoded: DataFrame, spec: FeatureSpec, test_size: float = 0.2,
                         seed: int = 42):
    """Split by class (exact quotas), standardise every feature with the training
    rows' mean and population deviation. Returns ``(prepared, scaler)``."""
    split = stratified_split(encoded, "label", test_size, seed)
    features = spec.features
    split = split.select("row_id", "split", "label", *[F.col(c).cast("double") for c in features])
    scaler = fit_standardizer(split.where(F.col("split") == "train"), features)
    return standardize(split, scaler), scaler


def prepared_schema(features) -> T.StructType:
    return T.StructType(
        [T.StructField("row_id", T.LongType()), T.StructField("label", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in features]
        + [T.StructField("split", T.StringType())]
    )
