"""Scoring requests: one JSON object of form fields per request body."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import NUMBER_PATTERN, strip

JSON_CONTENT_TYPE = "application/json"

TEXT_FIELDS = ("Month", "Occupation", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour")
LIST_FIELDS = ("Type_of_Loan",)
NUMBER_FIELDS = (
    "Age", "Num_Bank_Accounts", "Num_Credit_Card", "Credit_Utilization_Ratio",
    "Annual_Income", "Monthly_Inhand_Salary", "Outstanding_Debt", "Total_EMI_per_month",
    "Amount_invested_monthly", "Interest_Rate", "Num_of_Loan", "Delay_from_due_date",
    "Num_of_Delayed_Payment", "Num_Credit_Inquiries", "Credit_History_Age_Months",
    "Monthly_Balance", "Changed_Credit_Limit",
)
FORM_FIELDS = TEXT_FIELDS + LIST_FIELDS + NUMBER_FIELDS

UNSUPPORTED = "unsupported content type"
MALFORMED = "malformed body"

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _field(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "variant")


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def _number(v: Column) -> Column:
    kind = _type_of(v)
    as_text = strip(F.try_variant_get(v, "$", "string"))
    numeric = kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")
    return (F.when(numeric, F.try_variant_get(v, "$", "double"))
            .when((kind == "STRING") & as_text.rlike(NUMBER_PATTERN), as_text.try_cast("double")))


def _text(v: Column) -> Column:
    return F.when(_type_of(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _string_list(v: Column) -> Column:
    kind = _type_of(v)
    return F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"),
                  F.try_variant_get(v, "$", "array<string>"))


@contextmanager
def _repeated_keys_allowed(spark):
    """Expressions analysed inside accept JSON objects that repeat a key; the last value counts."""
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def decode_requests(requests: DataFrame, keep=("request_id",)) -> DataFrame:
    """Typed form fields of each request, with ``error`` set when it cannot be read.

    A request is read when its content type is exactly ``application/json`` and
    its body is one JSON object. Numbers may arrive as JSON numbers or as text
    holding a decimal number; text fields must be JSON strings; ``Type_of_Loan``
    must be an array of strings. Anything else gives NULL for that field.
    ``_present`` lists the keys the object carries, so callers can tell an
    absent field from a NULL one.
    """
    # As an array element followed by an end mark, a body with text after its object does not parse.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(', "end"]')))
    ended = F.try_variant_get(whole, "$[1]", "string") == "end"
    doc = F.when(ended & F.try_variant_get(whole, "$[2]", "variant").isNull(), F.try_variant_get(whole, "$[0]", "variant"))
    is_object = _type_of(doc).startswith("OBJECT")
    error = (F.when(F.col("content_type").isNull() | (F.col("content_type") != JSON_CONTENT_TYPE),
                    F.lit(UNSUPPORTED))
             .when(~F.coalesce(is_object, F.lit(False)), F.lit(MALFORMED)))
    with _repeated_keys_allowed(requests.sparkSession):
        staged = requests.select(*keep, error.alias("error"), doc.alias("_doc"),
                                 F.json_object_keys("body").alias("_keys"))
    ok = F.col("error").isNull()
    fields = {}
    for name in TEXT_FIELDS:
        fields[name] = F.when(ok, _text(_field(F.col("_doc"), name)))
    for name in LIST_FIELDS:
        fields[name] = F.when(ok, _string_list(_field(F.col("_doc"), name)))
    for name in NUMBER_FIELDS:
        fields[name] = F.when(ok, _number(_field(F.col("_doc"), name)))
    present = F.when(ok, F.coalesce(F.col("_keys"), F.array().cast("array<string>")))
    return staged.select(*keep, "error", *[e.alias(n) for n, e in fields.items()],
                         present.alias("_present"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id with ``error`` and the typed fields."""
    distinct = requests.dropDuplicates(["request_id"])
    return decode_requests(distinct).drop("_present")
