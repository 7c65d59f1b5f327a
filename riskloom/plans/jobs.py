"""Job entry points: each reads the delivered tables from ``data_dir`` and
returns a DataFrame. They compose the operators and plans of this package and
are what a scheduler (or ``spark-submit`` wrapper) calls.

Jobs that write (cleaned tables, splits, reports, models) put their output in
the shared folder of ``spark.checkpoint.dir`` under a key derived from the records
and the library's code, and reuse a complete earlier output of both. Models in use are
kept by :mod:`riskloom.sources.registry` and outlive new data and new code.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import replace
from functools import lru_cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.encoding import CLASS_NAMES, MONTHS, class_name
from riskloom.functions.text import (
    digits_to_number, history_months, loan_tokens, parse_number, present, raw_loan_pieces,
)
from riskloom.operators import profile, stats
from riskloom.operators.encoders import fit_standardizer, fit_vocabulary, one_hot, standardize
from riskloom.operators.evaluation import (
    classification_metrics, classification_report as report_rows, confusion_matrix as cm_rows,
    cv_summary, labelled_predictions, METRIC_COLUMNS,
)
from riskloom.operators.fill import fill_neighbours
from riskloom.operators.sampling import class_weights as class_weight_table
from riskloom.operators.sampling import stratified_folds as fold_rows
from riskloom.operators.sampling import stratified_split as split_rows
from riskloom.plans import repair as rp
from riskloom.plans.clean import clean as clean_records
from riskloom.plans.clean import derive_categorical
from riskloom.plans.features import encode_features, encode_label
from riskloom.sources.records import (
    CATEGORICAL_COLUMNS, RAW_COLUMNS, load_records, read_raw, spread, table_path,
)
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.requests import parse_requests
from riskloom.workspace import artifact_path, materialize

PARSED_TEXT_COLUMNS = (
    "Age", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
    "Interest_Rate", "Num_of_Loan", "Delay_from_due_date", "Changed_Credit_Limit",
    "Num_Credit_Inquiries", "Outstanding_Debt", "Credit_Utilization_Ratio",
    "Total_EMI_per_month", "Amount_invested_monthly", "Monthly_Balance",
)
FENCED_COLUMNS = (
    "Annual_Income", "Monthly_Inhand_Salary", "Num_Credit_Card", "Interest_Rate",
    "Num_of_Loan", "Num_of_Delayed_Payment", "Num_Credit_Inquiries", "Changed_Credit_Limit",
)
PROFILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
FREQUENCY_COLUMNS = ("Occupation", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour",
                     "Credit_Score")


# ---------------------------------------------------------------- inputs

def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_records(spark, table_path(data_dir, "credit_records"))


def predictions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(data_dir, "model_predictions")))


def requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(data_dir, "score_requests")))


def grid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "tuning_grid"))


def parsed_numeric() -> dict:
    """The 17 numeric fields as numbers, before any repair."""
    cols = {c: parse_number(c) for c in PARSED_TEXT_COLUMNS}
    cols["Num_of_Delayed_Payment"] = digits_to_number("Num_of_Delayed_Payment")
    cols["Credit_History_Age_Months"] = history_months("Credit_History_Age").cast("double")
    return cols


@lru_cache
def code_key() -> str:
    """Identity of the code that results depend on."""
    ident = hashlib.sha1()
    for package in ("functions", "operators", "plans", "sources"):
        for module in sorted(resources.files(f"riskloom.{package}").iterdir(), key=lambda m: m.name):
            if module.name.endswith(".py"):
                ident.update(module.read_bytes())
    return ident.hexdigest()


def data_key(spark: SparkSession, data_dir: str) -> str:
    """Identity of the delivered records (path, size and modification time of every file) and of the code,
    so that no result outlives what it was made from."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "credit_records"))
    fs, found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), [code_key()]
    listing = fs.listFiles(path, True) if fs.exists(path) else None
    while listing is not None and listing.hasNext():
        st = listing.next()
        found.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def model_registry(spark: SparkSession, data_dir: str, name: str) -> ModelRegistry:
    """The model versions kept for the tables in ``data_dir``, whatever is delivered there later."""
    return ModelRegistry(spark, artifact_path(spark, "registry", hashlib.sha1(data_dir.encode()).hexdigest()[:16], name))


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return artifact_path(spark, data_key(spark, data_dir), name)


def _done(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# ---------------------------------------------------------------- reading and parsing

def read_raw_records(spark, data_dir):
    return read_raw(spark, table_path(data_dir, "credit_records"))


def first_records_in_file_order(spark, data_dir):
    return records(spark, data_dir).orderBy("row_id").limit(5)


def parse_numeric_text(spark, data_dir):
    cols = parsed_numeric()
    return records(spark, data_dir).select("row_id", *[cols[c].alias(c) for c in PARSED_TEXT_COLUMNS])


def parse_delayed_payment_digits(spark, data_dir):
    return records(spark, data_dir).select(
        "row_id", digits_to_number("Num_of_Delayed_Payment").alias("Num_of_Delayed_Payment"))


def credit_history_months(spark, data_dir):
    return records(spark, data_dir).select(
        "row_id", history_months("Credit_History_Age").alias("Credit_History_Age_Months"))


def loan_list_tokens(spark, data_dir):
    t = loan_tokens("Type_of_Loan")
    return records(spark, data_dir).select("row_id", t.alias("loans"), F.size(t).cast("int").alias("loan_count"))


def ordinal_encodings(spark, data_dir):
    from riskloom.functions.encoding import (
        credit_mix_code, min_payment_code, month_index, payment_size_code, spending_level_code,
    )
    from riskloom.functions.text import leftmost_choice
    from riskloom.plans.clean import PAYMENT_SIZES, SPENDING_LEVELS
    behaviour = F.col("Payment_Behaviour")
    return records(spark, data_dir).select(
        "row_id", month_index("Month").alias("Month"), credit_mix_code("Credit_Mix").alias("Credit_Mix"),
        min_payment_code("Payment_of_Min_Amount").alias("Payment_of_Min_Amount"),
        spending_level_code(leftmost_choice(behaviour, SPENDING_LEVELS)).alias("Spending_Level"),
        payment_size_code(leftmost_choice(behaviour, PAYMENT_SIZES)).alias("Payment_Size"))


def encode_credit_label(spark, data_dir):
    return encode_label(records(spark, data_dir)).select("row_id", "label")


def occupation_one_hot(spark, data_dir):
    from riskloom.functions.text import replace_sentinel
    df = records(spark, data_dir).select("row_id", replace_sentinel("Occupation", "_______").alias("occ"))
    cats = fit_vocabulary(df, "occ")
    flags = one_hot("occ", cats, "Occ_", drop_first=True)
    return df.select("row_id", *[e.alias(n) for n, e in flags.items()])


# ---------------------------------------------------------------- masks, fills, fences

def mask_implausible_values(spark, data_dir):
    p = parsed_numeric()
    return records(spark, data_dir).select(
        "row_id", F.when(p["Age"].between(18, 100), p["Age"]).alias("Age"),
        F.when(p["Annual_Income"] <= 300000, p["Annual_Income"]).alias("Annual_Income"),
        F.when(p["Num_Credit_Card"] <= 12, p["Num_Credit_Card"]).alias("Num_Credit_Card"))


FLOORED_COLUMNS = ("Delay_from_due_date", "Num_of_Loan", "Num_Credit_Inquiries", "Outstanding_Debt",
                   "Amount_invested_monthly", "Monthly_Balance", "Changed_Credit_Limit")


def floor_negative_amounts(spark, data_dir):
    p = parsed_numeric()
    return records(spark, data_dir).select(
        "row_id", *[F.when(p[c] < 0, F.lit(0.0)).otherwise(p[c]).alias(c) for c in FLOORED_COLUMNS])


def _age_and_salary(spark, data_dir):
    p = parsed_numeric()
    return records(spark, data_dir).select(
        "row_id", "Customer_ID", F.when(p["Age"].between(18, 100), p["Age"]).alias("Age"),
        p["Monthly_Inhand_Salary"].alias("Monthly_Inhand_Salary"))


def customer_forward_fill(spark, data_dir):
    df = _age_and_salary(spark, data_dir)
    out = fill_neighbours(df, ["Age", "Monthly_Inhand_Salary"], key="Customer_ID", backward=False)
    return out.select("row_id", "Age", "Monthly_Inhand_Salary")


def forward_then_backward_fill(spark, data_dir):
    df = _age_and_salary(spark, data_dir)
    out = fill_neighbours(df, ["Age", "Monthly_Inhand_Salary"], key="Customer_ID", backward=True)
    return out.select("row_id", "Age", "Monthly_Inhand_Salary")


def median_fill(spark, data_dir):
    p = parsed_numeric()
    hist = p["Credit_History_Age_Months"]
    df = records(spark, data_dir).select(
        "row_id", F.when(p["Age"].between(18, 100), p["Age"]).alias("Age"),
        F.when(hist < 0, F.lit(0.0)).otherwise(hist).alias("Credit_History_Age_Months"))
    m = stats.medians(df, {"Age": F.col("Age"), "Credit_History_Age_Months": F.col("Credit_History_Age_Months")})
    return df.select("row_id", *[(F.coalesce(F.col(c), F.lit(m[c])) if m[c] is not None else F.col(c)).alias(c)
                                 for c in ("Age", "Credit_History_Age_Months")])


def occupation_median_fill(spark, data_dir):
    p = parsed_numeric()
    df = records(spark, data_dir).select(
        "row_id", present("Occupation").alias("_occ"),
        F.when(p["Annual_Income"] <= 300000, p["Annual_Income"]).alias("Annual_Income"))
    fitted = stats.group_medians(df, "_occ", {"Annual_Income": F.col("Annual_Income")})
    return stats.fill_from_groups(df, "_occ", fitted, ["Annual_Income"]).select("row_id", "Annual_Income")


def _interest_rate_fence(df):
    return stats.iqr_fences(df, {"r": F.col("Interest_Rate")})["r"][2]


def _interest_rates(spark, data_dir):
    return records(spark, data_dir).select("row_id", parse_number("Interest_Rate").alias("Interest_Rate"))


def mask_outliers_above_fence(spark, data_dir):
    df = _interest_rates(spark, data_dir)
    fence = _interest_rate_fence(df)
    if fence is None:
        return df
    return df.select("row_id", F.when(F.col("Interest_Rate") <= fence, F.col("Interest_Rate")).alias("Interest_Rate"))


def outlier_rows(spark, data_dir):
    df = _interest_rates(spark, data_dir)
    fence = _interest_rate_fence(df)
    return df.where(F.col("Interest_Rate") > F.lit(fence)).select(
        "row_id", "Interest_Rate", F.lit(fence).cast("double").alias("upper_fence"))


def zero_outliers_inquiries(spark, data_dir):
    out, _ = rp.repair_exploratory(records(spark, data_dir), ["Num_Credit_Inquiries"])
    return out


def _repair_job(columns):
    def job(spark, data_dir):
        out, state = rp.repair_training(records(spark, data_dir), columns)
        # Kept to repair new records with the same fences and medians.
        _save_text(spark, output_dir(spark, data_dir, f"repair_state_{'_'.join(columns)}"), state.to_json())
        return out
    return job


repair_age = _repair_job(["Age"])
repair_annual_income = _repair_job(["Annual_Income"])
repair_monthly_salary = _repair_job(["Monthly_Inhand_Salary"])
repair_credit_inquiries = _repair_job(["Num_Credit_Inquiries"])
repair_interest_rate = _repair_job(["Interest_Rate"])
repair_credit_card_count = _repair_job(["Num_Credit_Card"])
repair_loan_count = _repair_job(["Num_of_Loan"])
repair_delayed_payments = _repair_job(["Num_of_Delayed_Payment"])
repair_changed_credit_limit = _repair_job(["Changed_Credit_Limit"])
repair_credit_history = _repair_job(["Credit_History_Age_Months"])
repair_delay_days = _repair_job(["Delay_from_due_date"])
repair_zero_filled_amounts = _repair_job(["Outstanding_Debt", "Amount_invested_monthly", "Monthly_Balance"])
for _name, _fn in list(globals().items()):
    if _name.startswith("repair_") and callable(_fn) and _fn.__name__ == "job":
        _fn.__name__ = _name
        _fn.__doc__ = f"{_name.replace('_', ' ').capitalize()} with the training repair recipe."


def repair_numeric_columns(spark, data_dir):
    """All seventeen numeric fields with the training recipe; saves the fitted
    state and reports the rows still above each fence."""
    out, state = rp.repair_training(records(spark, data_dir))
    _save_text(spark, output_dir(spark, data_dir, "repair_state"), state.to_json())
    rp.outlier_audit(out, state).write.mode("overwrite").json(output_dir(spark, data_dir, "repair_audit"))
    return out


def repair_numeric_within_customers(spark, data_dir):
    """All seventeen numeric fields; no customer's value is written into another's records."""
    out, state = rp.repair_within_customers(records(spark, data_dir))
    _save_text(spark, output_dir(spark, data_dir, "repair_state_within_customers"), state.to_json())
    return out


def _repair_state(spark, data_dir):
    """The fences and medians fitted on the records, read back from where a repair saved them."""
    path = output_dir(spark, data_dir, "repair_state")
    if not _done(spark, path):
        _, state = rp.repair_training(records(spark, data_dir))
        _save_text(spark, path, state.to_json())
    return rp.RepairState.from_json(spark.read.text(path, wholetext=True).first()[0])


def repair_requests_with_fitted_state(spark, data_dir):
    """Numbers of incomplete or absurd requests, repaired with what the records taught."""
    from riskloom.sources.requests import decode_requests
    decoded = decode_requests(requests_table(spark, data_dir).dropDuplicates(["request_id"]))
    occupation = F.when(F.col("Occupation") == "Unknown", rp.OCCUPATION_SENTINEL).otherwise(F.col("Occupation"))
    return rp.repair_single_rows(decoded.where(F.col("error").isNull()), _repair_state(spark, data_dir), occupation,
                                 keep=["request_id"])


def repair_numeric_exploratory(spark, data_dir):
    out, _ = rp.repair_exploratory(records(spark, data_dir))
    return out


def outlier_audit(spark, data_dir):
    out, state = rp.repair_training(records(spark, data_dir))
    return rp.outlier_audit(out, state)


# ---------------------------------------------------------------- cleaning and features

def raw_table_info(spark, data_dir):
    """Type, position and non-null count of every delivered column, with the row
    count: the first look at a delivery before any profiling."""
    from riskloom.operators.columns import table_info
    return table_info(read_raw(spark, table_path(data_dir, "credit_records")))


def derive_categorical_fields(spark, data_dir):
    return derive_categorical(records(spark, data_dir))


def _save_text(spark, path, text):
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def clean_credit_records(spark, data_dir):
    """Cleaned records, written to the shared output folder and read back."""
    path = output_dir(spark, data_dir, "cleaned")
    if not _done(spark, path):
        cleaned, state = clean_records(records(spark, data_dir))
        cleaned.write.mode("overwrite").parquet(path)
        _save_text(spark, output_dir(spark, data_dir, "cleaning_state"), state.to_json())
        rp.outlier_audit(spark.read.parquet(path), state.repair).write.mode("overwrite") \
            .json(output_dir(spark, data_dir, "cleaning_audit"))
    return spark.read.parquet(path)


def post_clean_quality_report(spark, data_dir):
    cleaned = clean_credit_records(spark, data_dir).drop("row_id")
    numeric = [f.name for f in cleaned.schema.fields if f.dataType.typeName() in ("double", "integer", "long")]
    text = [f.name for f in cleaned.schema.fields if f.name not in numeric]
    num = profile.describe_numeric(cleaned, numeric)
    cat = profile.describe_categorical(cleaned, text)
    missing = profile.count_checks(cleaned, {c: F.col(c).isNull() for c in cleaned.columns}) \
        .select(F.col("check_name").alias("column_name"), F.col("row_count").alias("missing"))
    num = num.select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
                     F.lit(None).cast("long").alias("unique"), F.lit(None).cast("string").alias("top"),
                     F.lit(None).cast("long").alias("freq"))
    cat = cat.select("column_name", "count", *[F.lit(None).cast("double").alias(c)
                                               for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
                     "unique", "top", "freq")
    # One row per column on each side.
    return missing.join(num.unionByName(cat), "column_name").select(
        "column_name", "missing", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
        "unique", "top", "freq")


def encode_credit_features(spark, data_dir):
    """The 47 features and label; the occupation and loan vocabularies are kept
    for scoring."""
    encoded, spec = encode_features(clean_credit_records(spark, data_dir))
    _save_text(spark, output_dir(spark, data_dir, "feature_spec"), spec.to_json())
    return encoded


def standardize_columns(spark, data_dir):
    p = parsed_numeric()
    cols = ("Num_Bank_Accounts", "Credit_Utilization_Ratio", "Total_EMI_per_month")
    df = records(spark, data_dir).select("row_id", *[p[c].alias(c) for c in cols])
    fitted = fit_standardizer(df, cols)
    _save_text(spark, output_dir(spark, data_dir, "standardize_columns"),
               json.dumps({c: list(v) for c, v in fitted.items()}))
    return standardize(df, fitted)


def stratified_split(spark, data_dir):
    df = encode_label(records(spark, data_dir)).select("row_id", "label")
    return split_rows(df, "label", 0.2, 42).select("row_id", "label", "split")


def stratified_folds(spark, data_dir):
    df = encode_label(records(spark, data_dir)).select("row_id", "label")
    return fold_rows(df, "label", 5, 42).select("row_id", "label", "fold")


def class_weights(spark, data_dir):
    df = encode_label(records(spark, data_dir)).select("label")
    names = F.create_map(*[x for i, n in enumerate(CLASS_NAMES) for x in (F.lit(i), F.lit(n))])
    return class_weight_table(df, "label").select(
        "label", F.element_at(names, F.col("label")).alias("Credit_Score"), "rows", "weight")


# ---------------------------------------------------------------- profiling

def profile_raw_records(spark, data_dir):
    return profile.profile_columns(records(spark, data_dir), list(RAW_COLUMNS))


def running_profile_by_delivery(spark, data_dir):
    """The profile after each monthly delivery; records without a known month make up a thirteenth.

    Summaries that are already saved are not made again."""
    from riskloom.plans.running_profile import running_profile, save_summaries
    folder = output_dir(spark, data_dir, "delivery_summaries")
    if not _done(spark, folder):
        months = F.array(*[F.lit(m.lower()) for m in MONTHS])
        place = F.coalesce(F.nullif(F.array_position(months, F.lower("Month")), F.lit(0)), F.lit(len(MONTHS) + 1))
        save_summaries(records(spark, data_dir).withColumn("delivery", place.cast("int")), RAW_COLUMNS, folder)
    return running_profile(spark, RAW_COLUMNS, len(MONTHS) + 1, folder)


def column_type_audit(spark, data_dir):
    """Columns that junk makes look like text although they hold numbers."""
    return profile.column_type_audit(records(spark, data_dir), list(RAW_COLUMNS))


def customer_fact_conflicts(spark, data_dir):
    """Months in which a fact differs from the customer's usual one: is a neighbour's value safe to copy?"""
    from riskloom.plans.conflicts import fact_conflicts
    return fact_conflicts(records(spark, data_dir))


def approx_distinct_counts(spark, data_dir):
    return profile.approx_distinct(records(spark, data_dir), list(RAW_COLUMNS))


def describe_numeric(spark, data_dir):
    return profile.describe_numeric(records(spark, data_dir), parsed_numeric())


def describe_categorical(spark, data_dir):
    return profile.describe_categorical(records(spark, data_dir),
                                        {c: present(c) for c in CATEGORICAL_COLUMNS})


def value_frequencies(spark, data_dir):
    return profile.value_frequencies(records(spark, data_dir), list(FREQUENCY_COLUMNS))


def loan_token_counts(spark, data_dir):
    df = records(spark, data_dir).where(present("Type_of_Loan").isNotNull())
    return profile.token_counts(df, raw_loan_pieces("Type_of_Loan"), "loan_type")


IMPLAUSIBLE_CHECKS = {
    "age_below_18": ("Age", lambda c: c < 18), "age_above_100": ("Age", lambda c: c > 100),
    "income_above_300000": ("Annual_Income", lambda c: c > 300000),
    "cards_above_12": ("Num_Credit_Card", lambda c: c > 12),
    "rate_above_100": ("Interest_Rate", lambda c: c > 100),
    "delay_negative": ("Delay_from_due_date", lambda c: c < 0),
    "loans_negative": ("Num_of_Loan", lambda c: c < 0),
    "debt_negative": ("Outstanding_Debt", lambda c: c < 0),
    "balance_negative": ("Monthly_Balance", lambda c: c < 0),
}


def count_implausible_rows(spark, data_dir):
    p = parsed_numeric()
    return profile.count_checks(records(spark, data_dir),
                                {n: test(p[c]) for n, (c, test) in IMPLAUSIBLE_CHECKS.items()})


def duplicate_record_count(spark, data_dir):
    """Repeated records over all columns and over all but the identifiers, from one grouping."""
    return profile.nested_duplicate_counts(records(spark, data_dir), ("row_id", "ID"))


def column_quantiles(spark, data_dir):
    return profile.column_quantiles(records(spark, data_dir), parsed_numeric(), PROFILE_PROBS)


def approx_column_quantiles(spark, data_dir):
    return profile.column_quantiles(records(spark, data_dir), parsed_numeric(), PROFILE_PROBS, exact=False)


def _fenced():
    p = parsed_numeric()
    return {c: p[c] for c in FENCED_COLUMNS}


def iqr_upper_fences(spark, data_dir):
    return profile.iqr_fence_table(records(spark, data_dir), _fenced())


def approx_iqr_upper_fences(spark, data_dir):
    return profile.iqr_fence_table(records(spark, data_dir), _fenced(), exact=False)


def correlation_matrix(spark, data_dir):
    return profile.correlation_matrix(records(spark, data_dir), parsed_numeric())


def histogram_bins(spark, data_dir):
    p = parsed_numeric()
    return profile.histogram(records(spark, data_dir),
                             {"Annual_Income": p["Annual_Income"], "Interest_Rate": p["Interest_Rate"]})


def kernel_density(spark, data_dir):
    income = parse_number("Annual_Income")
    df = records(spark, data_dir).select(income.alias("x")).where(F.col("x") <= 300000)
    return profile.kernel_density(df, F.col("x"))


def box_plot_stats(spark, data_dir):
    return profile.box_stats(records(spark, data_dir), parsed_numeric())


def records_outside_age_range(spark, data_dir):
    age = parse_number("Age")
    return records(spark, data_dir).select(
        "row_id", "Customer_ID", F.col("Age").alias("Age_text"), age.alias("Age")
    ).where((F.col("Age") < 18) | (F.col("Age") > 100))


def top_outlier_incomes(spark, data_dir):
    df = records(spark, data_dir).select(
        "row_id", parse_number("Age").alias("Age"), F.col("Occupation"),
        parse_number("Annual_Income").alias("Annual_Income"))
    fence = stats.iqr_fences(df, {"i": F.col("Annual_Income")})["i"][2]
    above = df.where(F.col("Annual_Income") > F.lit(fence))
    return profile.top_rows(above, [F.col("Annual_Income").desc(), F.col("row_id")], 10) \
        .select(F.col("rank").cast("int"), "row_id", "Age", "Occupation", "Annual_Income")


def top_distinct_values(spark, data_dir):
    values = records(spark, data_dir).select(parse_number("Interest_Rate").alias("value")).distinct()
    return profile.top_rows(values, [F.col("value").desc_nulls_last()], 10) \
        .select(F.col("rank").cast("int"), "value")


# ---------------------------------------------------------------- stored predictions

def _labelled(spark, data_dir):
    return labelled_predictions(predictions_table(spark, data_dir), records(spark, data_dir))


def attach_predictions(spark, data_dir):
    df = _labelled(spark, data_dir)
    return df.select("prediction_id", "run_id", "model_family", "fold", "row_id",
                     F.col("true_class").cast("int").alias("True_Class"),
                     F.col("class_index").cast("int").alias("Predicted_Class"),
                     (F.col("true_class") == F.col("class_index")).alias("Is_Correct"))


def correct_examples_per_class(spark, data_dir):
    from pyspark.sql import Window
    test = _labelled(spark, data_dir).where((F.col("split") == "test") & F.col("true_class").isNotNull())
    keys = ["run_id", "model_family", "true_class"]
    counts = test.groupBy(*keys).agg(
        F.count_if(F.col("class_index") == F.col("true_class")).cast("long").alias("correct_count"))
    # Top three per group: Spark applies the row_number limit before the shuffle
    # (a partial group limit), so no group is gathered whole.
    w = Window.partitionBy(*keys).orderBy("row_id", "prediction_id")
    firsts = (test.where(F.col("class_index") == F.col("true_class"))
              .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 3)
              .groupBy(*keys).agg(F.array_sort(F.collect_list("row_id")).alias("example_row_ids")))
    out = counts.join(firsts, keys, "left")
    return out.select("run_id", "model_family", F.col("true_class").cast("int"), "correct_count",
                      F.coalesce(F.col("example_row_ids"), F.array().cast("array<bigint>"))
                      .alias("example_row_ids"))


def poor_risk_misses(spark, data_dir):
    df = _labelled(spark, data_dir)
    poor = F.col("true_class") == 0
    out = df.groupBy("run_id", "model_family", "split").agg(
        F.count_if(poor).cast("long").alias("poor_total"),
        F.count_if(poor & (F.col("class_index") == 1)).cast("long").alias("as_standard"),
        F.count_if(poor & (F.col("class_index") == 2)).cast("long").alias("as_good"))
    return out.withColumn("miss_rate", F.try_divide((F.col("as_standard") + F.col("as_good")).cast("double"),
                                                    F.col("poor_total").cast("double")))


def _matched(spark, data_dir):
    return _labelled(spark, data_dir).where(F.col("true_class").isNotNull())


def confusion_matrix(spark, data_dir):
    out = cm_rows(_matched(spark, data_dir), ["run_id", "model_family", "split"], "true_class", "class_index")
    return out.select("run_id", "model_family", "split", F.col("true_class").cast("int"),
                      F.col("predicted_class").cast("int"), "count")


def classification_report(spark, data_dir):
    return report_rows(_matched(spark, data_dir), ["run_id", "model_family", "split"],
                       "true_class", "class_index")


def classification_metrics_by_fold(spark, data_dir):
    return classification_metrics(_matched(spark, data_dir), ["run_id", "model_family", "fold"],
                                  "true_class", "class_index")


def cv_summary_report(spark, data_dir):
    """Report per run, family and metric; one report folder per model family."""
    out = materialize(cv_summary(classification_metrics_by_fold(spark, data_dir), ["run_id", "model_family"]), "cv-summary")
    out.write.mode("overwrite").partitionBy("model_family").option("header", True) \
        .csv(output_dir(spark, data_dir, "cv_summary_report"))
    return out


def _selected_candidates(spark, data_dir):
    """Best family per run by cross-validated macro-F1 (absent family: -1; ties rfc, xgb, lgbm)."""
    summary = cv_summary(classification_metrics_by_fold(spark, data_dir), ["run_id", "model_family"])
    scores = summary.where(F.col("Metric") == "F1 Macro").select("run_id", "model_family", "cv_mean")
    preds = predictions_table(spark, data_dir)
    runs = preds.select("run_id").distinct()
    families = F.array(*[F.struct(F.lit(f).alias("model_family"), F.lit(i).alias("priority"))
                         for i, f in enumerate(("rfc", "xgb", "lgbm"))])
    grid = runs.select("run_id", F.inline(families))
    scored = grid.join(scores, ["run_id", "model_family"], "left") \
        .withColumn("score", F.coalesce(F.col("cv_mean"), F.lit(-1.0)))
    best = scored.groupBy("run_id").agg(F.min_by(F.struct("model_family", "score"),
                                                 F.struct(-F.col("score"), F.col("priority"))).alias("b"))
    best = best.select("run_id", F.col("b.model_family").alias("best_family"), F.col("b.score").alias("best_score"))
    cands = preds.groupBy("run_id", "model_family").agg(F.min("candidate_id").alias("best_candidate_id"))
    out = best.join(cands, (best.run_id == cands.run_id) & (best.best_family == cands.model_family), "left") \
        .select(best.run_id, "best_family", "best_score", "best_candidate_id")
    grid_rows = grid_table(spark, data_dir).select(
        F.col("candidate_id").alias("best_candidate_id"), F.col("n_estimators").cast("int"),
        F.col("max_depth").cast("int"))
    return materialize(out.join(grid_rows, "best_candidate_id", "left").select(
        "run_id", "best_family", "best_score", "best_candidate_id", "n_estimators", "max_depth"), "selected")


def _publish_runs(spark, data_dir, selected):
    """Fit the winner of each run that has none yet, in order of run_id, and publish it as a version.

    A version comes into use if it is the first or scores higher than the one in use."""
    from riskloom.operators.models import config_from_row, describe
    from riskloom.plans import training as T
    registry = model_registry(spark, data_dir, "tuning_runs")
    known = registry.versions()
    published = {(m["run_id"], m["config"]["candidate_id"], m["cv_f1_macro"]) for m in known.values()}
    # Bounded: one row per tuning run.
    new = [r for r in selected.where((F.col("best_score") >= 0) & F.col("best_candidate_id").isNotNull()).orderBy("run_id").collect()
           if (r.run_id, r.best_candidate_id, r.best_score) not in published]
    if new:
        prepared = ensure_prepared(spark, data_dir)
        grid = {r["candidate_id"]: r for r in grid_table(spark, data_dir).collect()}
        configs = [config_from_row(grid[r.best_candidate_id]) for r in new]
        models = T.fit_all(T.training_table(prepared), configs)
        best = known[registry.current()]["cv_f1_macro"] if known else -1.0
        for run, config, model in zip(new, configs, models):
            promoted = run.best_score > best
            best = max(best, run.best_score)
            version = T.publish(prepared, registry, model, config, {
                "run_id": run.run_id, "cv_f1_macro": run.best_score, "promoted": promoted, "settings": describe(config)})
            if promoted:
                registry.use(version)
    return registry


def select_best_model(spark, data_dir):
    """The model family that each tuning run selects; the chosen models are fitted and saved as versions.

    Fails if no run has a model to save."""
    selected = _selected_candidates(spark, data_dir)
    if not _publish_runs(spark, data_dir, selected).versions():
        raise RuntimeError("no tuning run has predictions to select a model from; nothing saved")
    return selected


def publish_model_versions(spark, data_dir):
    """The winners of all tuning runs as numbered model versions, with the one in use.

    The version in use also scores the holdout, as a check that it can be loaded."""
    from riskloom.operators.models import assemble, predict
    registry = _publish_runs(spark, data_dir, _selected_candidates(spark, data_dir))
    current, (model, _, spec, _) = registry.current(), registry.load()
    holdout = predict(model, assemble(ensure_prepared(spark, data_dir).split("test"), spec.features))
    holdout.select("row_id", "class_index", "probabilities").write.mode("overwrite") \
        .parquet(output_dir(spark, data_dir, "current_version_holdout"))
    rows = [(v, m["run_id"], m["config"]["family"], m["config"]["candidate_id"], m["cv_f1_macro"], m["promoted"], v == current)
            for v, m in sorted(registry.versions().items())]
    return spark.createDataFrame(rows, "version int, run_id string, model_family string, candidate_id bigint, "
                                       "cv_f1_macro double, promoted boolean, is_current boolean")


def format_score_responses(spark, data_dir):
    from riskloom.plans.scoring import response_json
    preds = predictions_table(spark, data_dir).dropDuplicates(["prediction_id"])
    name = class_name(F.col("class_index"))
    out = preds.select("prediction_id", name.alias("credit_score_prediction"),
                       F.col("class_index").cast("int"), "probabilities")
    out = out.withColumn("response", response_json(F.col("credit_score_prediction"), F.col("class_index"),
                                                   F.col("probabilities")))
    out = materialize(out, "responses")
    out.select("response").write.mode("overwrite").text(output_dir(spark, data_dir, "score_responses"))
    return out


# ---------------------------------------------------------------- scoring requests

def _set_aside(df, path):
    """Write the requests that could not be read, with the reason."""
    df.where(F.col("error").isNotNull()).select("request_id", "error").write.mode("overwrite").json(path)


def parse_score_requests(spark, data_dir):
    """Typed form fields per distinct request; unreadable requests are set aside with the reason."""
    out = materialize(parse_requests(requests_table(spark, data_dir)), "requests")
    _set_aside(out, output_dir(spark, data_dir, "rejected_requests"))
    return out


def validate_score_requests(spark, data_dir):
    from riskloom.plans.scoring import validate
    from riskloom.sources.requests import decode_requests
    return validate(decode_requests(requests_table(spark, data_dir).dropDuplicates(["request_id"])))


def _featurize_job(encoding):
    def job(spark, data_dir):
        from riskloom.plans.scoring import featurize
        from riskloom.sources.requests import decode_requests
        decoded = decode_requests(requests_table(spark, data_dir).dropDuplicates(["request_id"]))
        return featurize(decoded, encoding)
    return job


featurize_requests = _featurize_job("training")
featurize_requests.__name__ = "featurize_requests"
featurize_requests_form_codes = _featurize_job("form")
featurize_requests_form_codes.__name__ = "featurize_requests_form_codes"


# ---------------------------------------------------------------- training and models

def ensure_prepared(spark, data_dir):
    """The prepared training set of this input, written once and reused."""
    from riskloom.plans import training as T
    root = output_dir(spark, data_dir, "prepared")
    if not T.prepared_exists(spark, root):
        T.write_prepared(clean_credit_records(spark, data_dir), root)
    return T.load_prepared(spark, root)


def prepare_training_set(spark, data_dir):
    """Cleaned, encoded, split and standardised rows, read back from the written splits."""
    prepared = ensure_prepared(spark, data_dir)
    return prepared.split().select("row_id", "split", "label", *prepared.features)


def export_and_reload_splits(spark, data_dir):
    """The training split read back (partition-pruned) from the folder partitioned by split."""
    prepared = ensure_prepared(spark, data_dir)
    return prepared.split("train").select("row_id", "split", "label")


def _train_job(name, config_name):
    def job(spark, data_dir):
        from riskloom.plans import training as T
        config = getattr(T, config_name)
        prepared = ensure_prepared(spark, data_dir)
        model, preds = T.fit_and_predict(prepared, config)
        T.save_model(prepared, model, output_dir(spark, data_dir, f"models/{name}"), config)
        return preds
    job.__name__ = name
    return job


train_random_forest = _train_job("train_random_forest", "DEFAULT_FOREST")
train_boosted_depthwise = _train_job("train_boosted_depthwise", "DEFAULT_DEPTHWISE")
train_boosted_leafbound = _train_job("train_boosted_leafbound", "DEFAULT_LEAFBOUND")


def _forest_fold_metrics(spark, data_dir):
    """Fold metrics of the default forest, computed once per input and reused."""
    from riskloom.plans import training as T
    path = output_dir(spark, data_dir, "cv/default_forest")
    if not _done(spark, path):
        T.cv_fold_metrics(ensure_prepared(spark, data_dir), T.DEFAULT_FOREST) \
            .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _default_forest(spark, data_dir):
    """The default forest fitted on all training rows: the saved one of
    ``train_random_forest`` when present (same seed and data give the same model)."""
    from riskloom.plans import training as T
    from riskloom.sources.models import bundle_exists, load_bundle
    path = output_dir(spark, data_dir, "models/train_random_forest")
    prepared = ensure_prepared(spark, data_dir)
    if bundle_exists(spark, path):
        return load_bundle(spark, path)[0]
    model = T.fit(T.training_table(prepared), T.DEFAULT_FOREST)
    T.save_model(prepared, model, path, T.DEFAULT_FOREST)
    return model


def cross_validate(spark, data_dir):
    """Default forest over five shuffled stratified folds of the training rows."""
    metrics = _forest_fold_metrics(spark, data_dir)
    return metrics.select(F.col("fold").cast("int"), *METRIC_COLUMNS).orderBy("fold")


def evaluate_model(spark, data_dir):
    """Five-metric report of the default forest; written as the family's report."""
    from riskloom.plans import training as T
    prepared = ensure_prepared(spark, data_dir)
    report, _, _ = T.evaluate(prepared, T.DEFAULT_FOREST, model=_default_forest(spark, data_dir),
                              cv=_forest_fold_metrics(spark, data_dir))
    report.write.mode("overwrite").option("header", True).csv(output_dir(spark, data_dir, "reports/rfc"))
    rows = {r["Metric"]: r for r in report.collect()}
    _save_text(spark, output_dir(spark, data_dir, "metrics/rfc"), json.dumps({
        "test_accuracy": rows["Accuracy"]["test"], "cv_mean_accuracy": rows["Accuracy"]["cv_mean"],
        "test_f1_macro": rows["F1 Macro"]["test"], "cv_mean_f1_macro": rows["F1 Macro"]["cv_mean"]}))
    return report


def deploy_selected_model(spark, data_dir):
    """Fit the candidate that the stored tuning runs selected and put it in use for scoring.

    A step of its own, for when no search has saved a winner: scoring only ever loads."""
    from riskloom.operators.models import config_from_row
    from riskloom.plans import training as T
    chosen = _selected_candidates(spark, data_dir).orderBy(F.col("best_score").desc(), "run_id").first()
    if chosen is None or chosen["best_candidate_id"] is None:
        raise RuntimeError("no stored tuning run names a candidate to deploy")
    config = config_from_row(grid_table(spark, data_dir).where(F.col("candidate_id") == chosen["best_candidate_id"]).first())
    prepared, registry = ensure_prepared(spark, data_dir), model_registry(spark, data_dir, "winner")
    model = T.fit(T.training_table(prepared), config)
    registry.use(T.publish(prepared, registry, model, config, {"selected_by": chosen["run_id"]}))


def saved_winner(spark, data_dir):
    """The winning model in use with its scaler, feature spec and metadata; fails if there is none."""
    return model_registry(spark, data_dir, "winner").load()


def predict_with_model(spark, data_dir):
    """Every cleaned and encoded record scored by the saved winner."""
    from riskloom.operators.models import assemble, predict
    model, scaler, spec, _ = saved_winner(spark, data_dir)
    prepared = ensure_prepared(spark, data_dir)
    rows = assemble(prepared.split(), spec.features)
    out = predict(model, rows)
    return out.select("row_id", class_name(F.col("class_index")).alias("credit_score_prediction"),
                      "class_index", "probabilities")


def score_request_batch(spark, data_dir):
    """Requests decoded, validated, featurised, scaled and scored; responses written as JSON lines."""
    from riskloom.plans.scoring import check_feature_order, score_requests
    model, scaler, spec, _ = saved_winner(spark, data_dir)
    check_feature_order(spec.features)
    out = materialize(score_requests(requests_table(spark, data_dir), model, scaler, spec.features), "scored-requests")
    out.select("response").where(F.col("response").isNotNull()).write.mode("overwrite") \
        .text(output_dir(spark, data_dir, "request_responses"))
    _set_aside(out, output_dir(spark, data_dir, "rejected_scored_requests"))
    return out


def request_feature_drift(spark, data_dir):
    """How far the features of incoming requests lie from those of the training records."""
    from riskloom.plans.monitoring import feature_drift
    from riskloom.sources.requests import decode_requests
    decoded = decode_requests(requests_table(spark, data_dir).dropDuplicates(["request_id"]))
    return feature_drift(encode_credit_features(spark, data_dir), materialize(decoded, "decoded"))


def scored_class_shares_by_day(spark, data_dir):
    """Class shares and errors of the requests of each day, scored by the saved winner."""
    from riskloom.plans.monitoring import class_shares_by_day
    from riskloom.plans.scoring import check_feature_order, score_requests
    model, scaler, spec, _ = saved_winner(spark, data_dir)
    check_feature_order(spec.features)
    return class_shares_by_day(score_requests(requests_table(spark, data_dir), model, scaler, spec.features, ["received_at"]))


def score_request_stream(spark, data_dir):
    """The request table consumed as a stream with checkpointed progress.

    All files of the table are read, whatever their names, and files added later continue the
    stream. Another model starts a stream of its own, so results never mix models."""
    from riskloom.plans.scoring import check_feature_order
    from riskloom.streaming.scoring import score_stream
    model, scaler, spec, meta = saved_winner(spark, data_dir)
    check_feature_order(spec.features)
    source = table_path(data_dir, "score_requests")
    version = hashlib.sha1(json.dumps([meta, scaler, source], sort_keys=True).encode()).hexdigest()[:16]
    base = artifact_path(spark, "request_stream", version)
    out = score_stream(spark, source, spark.read.parquet(source).schema, model, scaler, f"{base}/sink", f"{base}/checkpoint")
    _set_aside(out, output_dir(spark, data_dir, "rejected_streamed_requests"))
    return out


def grid_search(spark, data_dir):
    """Every tuning-grid candidate scored by mean macro-F1 over five unshuffled
    stratified folds of the training rows; the best of each family is marked,
    refitted on all training rows and saved with its parameters."""
    from riskloom.plans import training as T
    prepared = ensure_prepared(spark, data_dir)
    configs = T.grid_configs(grid_table(spark, data_dir))
    scores = T.search(prepared, configs, store=output_dir(spark, data_dir, "grid_scores"))
    best = T.best_per_family(configs, scores)
    chosen = [c for c, _ in best.values()]
    for config, model in zip(chosen, T.fit_all(T.training_table(prepared), chosen)):
        T.save_model(prepared, model, output_dir(spark, data_dir, f"models/best_{config.family}"), config)
    rows = [(c.candidate_id, c.family, s, best[c.family][0].candidate_id == c.candidate_id)
            for c, s in zip(configs, scores)]
    return spark.createDataFrame(rows, "candidate_id bigint, model_family string, mean_f1_macro double, "
                                       "is_best boolean")


def tune_and_select_model(spark, data_dir):
    """Search each family's grid, refit its best, evaluate it (shuffled CV and
    holdout), keep the family with the best cross-validated macro-F1, save it,
    reload it and re-evaluate it."""
    from riskloom.plans import training as T
    prepared = ensure_prepared(spark, data_dir)
    configs = T.grid_configs(grid_table(spark, data_dir))
    best = T.best_per_family(configs, T.search(prepared, configs, store=output_dir(spark, data_dir, "grid_scores")))
    chosen = [c for c, _ in best.values()]
    results = {}
    for config, model in zip(chosen, T.fit_all(T.training_table(prepared), chosen)):
        report, cv, _ = T.evaluate(prepared, config, model)
        report = report.collect()
        spark.createDataFrame(report).write.mode("overwrite").option("header", True) \
            .csv(output_dir(spark, data_dir, f"reports/tuned_{config.family}"))
        _save_text(spark, output_dir(spark, data_dir, f"best_parameters/{config.family}"), json.dumps(config.to_dict()))
        results[config.family] = (config, model, {r["Metric"]: r for r in report}, cv)
    winner = T.pick_winner({f: v[2]["F1 Macro"]["cv_mean"] for f, v in results.items()})
    config, model, report, cv = results[winner]
    registry = model_registry(spark, data_dir, "winner")
    registry.use(T.publish(prepared, registry, model, config, {"selected_by": "tune_and_select_model"}))
    again = {r["Metric"]: r for r in T.evaluate(prepared, config, registry.load()[0], cv=cv)[0].collect()}
    if again != report:
        raise RuntimeError("the saved winner predicts differently from the fitted one")
    rows = [(f, c.candidate_id, r["Accuracy"]["cv_mean"], r["F1 Macro"]["cv_mean"], r["Accuracy"]["test"], r["F1 Macro"]["test"], f == winner)
            for f, (c, _, r, _) in results.items()]
    return spark.createDataFrame(rows, "model_family string, best_candidate_id bigint, "
                                       "cv_mean_accuracy double, cv_mean_f1_macro double, "
                                       "test_accuracy double, test_f1_macro double, is_winner boolean")


def compare_untuned_models(spark, data_dir):
    """Cross-validated and holdout quality of the three families with their starting settings.

    The leaf-bounded family weights rows by class. Precision, recall and F1 by class and the confusion
    matrix of each family's holdout are written as reports."""
    from riskloom.operators.models import assemble, predict
    from riskloom.plans import training as T
    prepared = ensure_prepared(spark, data_dir)
    configs = [T.DEFAULT_FOREST, T.DEFAULT_DEPTHWISE, replace(T.DEFAULT_LEAFBOUND, class_weight="balanced")]
    test, rows = assemble(prepared.split("test"), prepared.features), []
    for config, model in zip(configs, T.fit_all(T.training_table(prepared), configs)):
        report = {r["Metric"]: r for r in T.evaluate(prepared, config, model)[0].collect()}
        holdout = materialize(predict(model, test).select(F.lit(config.family).alias("model_family"), "label", "class_index"), "holdout")
        for name, table in (("class_report", report_rows(holdout, ["model_family"], "label", "class_index")),
                            ("confusion_matrix", cm_rows(holdout, ["model_family"], "label", "class_index"))):
            table.write.mode("overwrite").option("header", True).csv(output_dir(spark, data_dir, f"untuned/{config.family}/{name}"))
        accuracy, f1 = report["Accuracy"], report["F1 Macro"]
        rows.append((config.family, accuracy["cv_mean"], accuracy["cv_std"], f1["cv_mean"], f1["cv_std"], accuracy["test"], f1["test"]))
    return spark.createDataFrame(rows, "model_family string, cv_mean_accuracy double, cv_std_accuracy double, cv_mean_f1_macro double, "
                                       "cv_std_f1_macro double, test_accuracy double, test_f1_macro double")


def evaluate_on_unseen_customers(spark, data_dir):
    """Quality of the default forest on customers that it has never seen, by fold."""
    from riskloom.plans import training as T
    encoded = encode_credit_features(spark, data_dir)
    # Rows of one row_id are copies and have one customer.
    customers = records(spark, data_dir).groupBy("row_id").agg(F.min("Customer_ID").alias("Customer_ID"))
    return T.unseen_group_quality(encoded.join(customers, "row_id"), "Customer_ID", T.DEFAULT_FOREST)
