"""Scoring requests: validation, featurisation, prediction and responses.

Everything here is a projection of the request rows (no shuffle besides the
retry de-duplication), so the same plan scores a table or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.encoding import (
    FORM_CREDIT_MIX_CODES, FORM_MIN_PAYMENT_CODES, FORM_PAYMENT_SIZE_RULES,
    FORM_SPENDING_RULES, MONTHS, class_name, code_of, contains_code, credit_mix_code,
    min_payment_code, month_index, payment_size_code, spending_level_code,
)
from riskloom.functions.text import leftmost_choice
from riskloom.operators.encoders import standardize
from riskloom.operators.models import assemble, predict
from riskloom.plans.clean import LOAN_TYPES, PAYMENT_SIZES, SPENDING_LEVELS
from riskloom.plans.features import FEATURES, LOAN_FEATURES, OCCUPATIONS, SCALAR_FEATURES
from riskloom.sources.requests import NUMBER_FIELDS, decode_requests
from riskloom.workspace import materialize

MISSING_VALUE = "missing value"

# Form rules: inclusive ranges of numeric fields; fields not listed must be >= 0,
# and the unbounded ones only need a number.
FORM_RANGES = {
    "Age": (18, 100), "Num_Bank_Accounts": (0, 10), "Num_Credit_Card": (0, 12),
    "Credit_Utilization_Ratio": (0, 100),
}
UNBOUNDED_FIELDS = ("Monthly_Balance", "Changed_Credit_Limit")
CREDIT_MIXES = ("Good", "Standard", "Bad")
MIN_PAYMENTS = ("No", "Yes", "Not Mentioned")
BEHAVIOUR_PATTERN = r"^(High|Low)_spent_(Small|Medium|Large)_value_payments\z"


def _absent(name: str) -> Column:
    return ~F.array_contains(F.col("_present"), F.lit(name))


def violations(decoded: DataFrame) -> Column:
    """Sorted names of the form fields whose values break the form's rules."""
    checks = {
        "Month": F.col("Month").isin(*MONTHS),
        "Occupation": F.col("Occupation").isin(*OCCUPATIONS),
        "Credit_Mix": F.col("Credit_Mix").isin(*CREDIT_MIXES),
        "Payment_of_Min_Amount": F.col("Payment_of_Min_Amount").isin(*MIN_PAYMENTS),
        "Payment_Behaviour": (F.col("Payment_Behaviour").rlike(BEHAVIOUR_PATTERN)
                              | (F.col("Payment_Behaviour") == "Unknown")),
        "Type_of_Loan": F.col("Type_of_Loan").isNull()
        | F.forall(F.col("Type_of_Loan"), lambda t: F.coalesce(t.isin(*LOAN_TYPES), F.lit(False))),
    }
    for name in NUMBER_FIELDS:
        c = F.col(name)
        if name in FORM_RANGES:
            lo, hi = FORM_RANGES[name]
            checks[name] = (c >= lo) & (c <= hi)
        elif name in UNBOUNDED_FIELDS:
            checks[name] = c.isNotNull()
        else:
            checks[name] = c >= 0
    failed = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in sorted(checks.items())]
    return F.array_compact(F.array(*failed))


def validate(decoded: DataFrame) -> DataFrame:
    ok = decoded.where(F.col("error").isNull())
    v = violations(ok)
    return ok.select("request_id", v.alias("violations"), (F.size(v) == 0).alias("is_valid"))


def _number_feature(name: str) -> Column:
    return F.when(_absent(name), F.lit(0.0)).otherwise(F.col(name))


def feature_columns(encoding: str = "training") -> dict:
    """The 47 unscaled features of a decoded request, in order.

    ``training`` uses the training pipeline's codes; ``form`` reproduces the
    original input form's codes (which differ for credit mix, minimum payment,
    spending level, payment size, loan flags and an absent occupation).
    """
    behaviour = F.coalesce(F.col("Payment_Behaviour"), F.lit(""))
    loans = F.coalesce(F.col("Type_of_Loan"), F.array().cast("array<string>"))
    out = {name: _number_feature(name) for name in SCALAR_FEATURES if name in NUMBER_FIELDS}
    out["Month"] = month_index("Month")
    out["Loan_Count"] = F.size(loans).cast("double")
    if encoding == "training":
        out["Credit_Mix"] = credit_mix_code("Credit_Mix")
        out["Payment_of_Min_Amount"] = min_payment_code("Payment_of_Min_Amount")
        out["Spending_Level"] = spending_level_code(leftmost_choice(behaviour, SPENDING_LEVELS))
        out["Payment_Size"] = payment_size_code(leftmost_choice(behaviour, PAYMENT_SIZES))
        normalised = F.transform(loans, lambda t: F.translate(t, " -", "__"))
        flags = {f: F.coalesce(F.array_contains(normalised, F.lit(f[len("Loan_"):])).cast("int"),
                               F.lit(0))
                 for f in LOAN_FEATURES}
        occupation = F.col("Occupation")
    elif encoding == "form":
        out["Credit_Mix"] = code_of("Credit_Mix", FORM_CREDIT_MIX_CODES, 1).cast("double")
        out["Payment_of_Min_Amount"] = code_of("Payment_of_Min_Amount", FORM_MIN_PAYMENT_CODES, 2).cast("double")
        out["Spending_Level"] = contains_code(behaviour, FORM_SPENDING_RULES, -1).cast("double")
        out["Payment_Size"] = contains_code(behaviour, FORM_PAYMENT_SIZE_RULES, -1).cast("double")
        flags = {f: F.coalesce(F.array_contains(loans, F.lit(f[len("Loan_"):].replace("_", " ")))
                               .cast("int"), F.lit(0))
                 for f in LOAN_FEATURES}
        occupation = F.when(_absent("Occupation"), F.lit("Unknown")).otherwise(F.col("Occupation"))
    else:
        raise ValueError(f"unknown encoding {encoding!r}; expected 'training' or 'form'")
    occ = {f"Occ_{o}": F.coalesce((occupation == F.lit(o)).cast("int"), F.lit(0)) for o in OCCUPATIONS}
    ordered = {name: out[name] for name in SCALAR_FEATURES}
    ordered.update(flags)
    ordered.update(occ)
    return ordered


def featurize(decoded: DataFrame, encoding: str = "training") -> DataFrame:
    ok = decoded.where(F.col("error").isNull())
    return ok.select("request_id", *[e.alias(n) for n, e in feature_columns(encoding).items()])


def response_json(name: Column, index: Column, probs: Column) -> Column:
    """The endpoint's JSON object; a missing value is written as JSON null, not left out."""
    return F.to_json(F.struct(name.alias("credit_score_prediction"), index.alias("class_index"),
                              probs.alias("probabilities")), {"ignoreNullFields": "false"})


def score_decoded(decoded: DataFrame, model, scaler: dict, features=FEATURES, keep=()) -> DataFrame:
    """Score decoded requests: featurise, scale, predict, format.

    Rows with a parse error or a NULL feature are not scored; their ``error``
    says why. ``violations`` never stops scoring. ``keep`` names further columns to carry along.
    """
    feats = feature_columns("training")
    staged = decoded.select(
        "request_id", *keep, "error",
        F.when(F.col("error").isNull(), violations(decoded)).alias("violations"),
        *[F.when(F.col("error").isNull(), e).alias(n) for n, e in feats.items()])
    any_null = F.lit(False)
    for n in features:
        any_null = any_null | F.col(n).isNull()
    staged = staged.withColumn(
        "error", F.when(F.col("error").isNotNull(), F.col("error"))
        .when(any_null, F.lit(MISSING_VALUE)))
    good = staged.where(F.col("error").isNull())
    bad = staged.where(F.col("error").isNotNull())
    scaled = standardize(good, {c: scaler[c] for c in features})
    scored = predict(model, assemble(scaled, features))
    scored = scored.select(
        "request_id", *keep, "error", "violations",
        class_name(F.col("class_index")).alias("credit_score_prediction"),
        "class_index", "probabilities")
    failed = bad.select("request_id", *keep, "error", "violations",
                        F.lit(None).cast("string").alias("credit_score_prediction"),
                        F.lit(None).cast("int").alias("class_index"),
                        F.lit(None).cast("array<double>").alias("probabilities"))
    out = scored.unionByName(failed)
    return out.withColumn("response", F.when(
        F.col("class_index").isNotNull(),
        response_json(F.col("credit_score_prediction"), F.col("class_index"), F.col("probabilities"))))


def score_requests(requests: DataFrame, model, scaler: dict, features=FEATURES, keep=()) -> DataFrame:
    """One scored row per distinct request_id (retried deliveries count once).

    The decoded requests are written first: decoding and featurising as one expression is more
    code than Spark compiles, and every feature would decode the body again."""
    decoded = decode_requests(requests.dropDuplicates(["request_id"]), ("request_id", *keep))
    return score_decoded(materialize(decoded, "decoded"), model, scaler, features, keep)


def check_feature_order(spec_features) -> None:
    if list(spec_features) != list(FEATURES):
        raise ValueError("the saved model was trained on other features than requests carry: "
                         f"{[f for f in spec_features if f not in FEATURES]}")
