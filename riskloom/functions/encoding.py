"""Fixed code tables that turn categories into model numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import strip

MONTHS = (
    "January", "February", "March", "April", "May", "June", "July",
    "August", "September", "October", "November", "December",
)

# Class index of each credit score, and back.
LABEL_CODES = {"Poor": 0, "Standard": 1, "Good": 2}
CLASS_NAMES = ("Poor", "Standard", "Good")

# Codes used by the training features.
CREDIT_MIX_CODES = {"Bad": 0, "Standard": 2, "Good": 3}          # else 1
MIN_PAYMENT_CODES = {"Yes": 1.0, "No": 0.0}                      # else 0.5
SPENDING_LEVEL_CODES = {"Low_spent": 0, "High_spent": 2}         # else 1
PAYMENT_SIZE_CODES = {"Small": 0, "Medium": 2, "Large": 3}       # else 1

# Codes used by the original input form, which differ from training's.
FORM_CREDIT_MIX_CODES = {"Bad": 0, "Good": 2}                    # else 1
FORM_MIN_PAYMENT_CODES = {"No": 0, "Yes": 1}                     # else 2
FORM_SPENDING_RULES = (("High_spent", 1), ("Low_spent", 0))      # first hit, else -1
FORM_PAYMENT_SIZE_RULES = (("Large", 2), ("Medium", 1), ("Small", 0))  # first hit, else -1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_of(c, mapping: dict, default=None) -> Column:
    """Exact, case-sensitive lookup in a small fixed table; anything else is ``default``."""
    c = _col(c)
    expr = None
    for key, code in mapping.items():
        expr = (F.when(c == key, F.lit(code)) if expr is None
                else expr.when(c == key, F.lit(code)))
    return expr.otherwise(F.lit(default))


def month_index(c) -> Column:
    """January 0 ... December 11; anything else 1."""
    return code_of(c, {m: i for i, m in enumerate(MONTHS)}, 1).cast("double")


def credit_mix_code(c) -> Column:
    return code_of(c, CREDIT_MIX_CODES, 1).cast("double")


def min_payment_code(c) -> Column:
    """After stripping: Yes 1, No 0, anything else 0.5."""
    return code_of(strip(_col(c)), MIN_PAYMENT_CODES, 0.5).cast("double")


def spending_level_code(level) -> Column:
    return code_of(level, SPENDING_LEVEL_CODES, 1).cast("double")


def payment_size_code(size) -> Column:
    return code_of(size, PAYMENT_SIZE_CODES, 1).cast("double")


def label_code(c) -> Column:
    """Poor 0, Standard 1, Good 2; anything else NULL (callers refuse NULL labels)."""
    return code_of(c, LABEL_CODES, None).cast("int")


def class_name(c) -> Column:
    """Class index back to its name; anything else is ``'Unknown'``."""
    return code_of(c, {i: n for i, n in enumerate(CLASS_NAMES)}, "Unknown")


def contains_code(c, rules, default) -> Column:
    """Code of the first rule whose text occurs in the value; rule order decides."""
    c = _col(c)
    expr = None
    for text, code in rules:
        cond = c.contains(text)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default))
