"""Parsing of dirty text cells into numbers, lists and categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that a spreadsheet export uses for an empty cell; a cell equal to one
# of them (whole value, case-sensitive) counts as missing.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A plain decimal number: optional sign, digits with optional fraction, optional
# exponent, nothing around it.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# "N Years and M Months", singular or plural, case-sensitive.
HISTORY_PATTERN = r"([0-9]+)\s+Years?\s+and\s+([0-9]+)\s+Months?"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c) -> Column:
    """The cell, or NULL when it is NULL or spells a missing value."""
    c = _col(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def is_missing(c) -> Column:
    """True when the cell is NULL or an NA token."""
    return present(c).isNull()


def parse_number(c) -> Column:
    """Text to double; anything but a plain decimal number becomes NULL.

    ``'23_'``, ``'1d'``, ``'1_000'`` and ``'__10000__'`` are NULL; the guard keeps
    Spark's own cast from accepting suffixes such as ``d`` or ``f``.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def digits_to_number(c) -> Column:
    """Delete every non-digit and read the rest as a whole number (``'-3'`` -> 3, ``'7.0'`` -> 70)."""
    digits = F.regexp_replace(present(c), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("double"))


def history_months(c) -> Column:
    """``'22 Years and 1 Months'`` -> 265 (bigint); no match gives NULL."""
    c = present(c)
    years = F.regexp_extract(c, HISTORY_PATTERN, 1).try_cast("long")
    months = F.regexp_extract(c, HISTORY_PATTERN, 2).try_cast("long")
    return F.try_add(F.try_multiply(years, F.lit(12)), months)


def strip(c) -> Column:
    """Remove white space from both ends (``trim`` alone leaves tabs and newlines)."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def loan_tokens(c) -> Column:
    """Loan list text to an array of names, keeping order and repeats.

    ``' and '`` becomes ``', '``, the text is split at commas, each piece is
    stripped and empty pieces are dropped; a missing cell gives ``[]``.
    """
    pieces = F.split(F.replace(present(c), F.lit(" and "), F.lit(", ")), ",")
    stripped = F.transform(pieces, strip)
    kept = F.filter(stripped, lambda p: p != "")
    return F.coalesce(kept, F.array().cast("array<string>"))


def raw_loan_pieces(c) -> Column:
    """Loan list pieces as an exploratory count sees them: stripped of spaces and
    commas only, empty pieces kept; NULL for a missing cell."""
    pieces = F.split(F.replace(present(c), F.lit(" and "), F.lit(", ")), ",")
    return F.transform(pieces, lambda p: F.regexp_replace(p, r"\A[ ,]+|[ ,]+\z", ""))


def leftmost_choice(c, choices, default="Unknown") -> Column:
    """The leftmost of ``choices`` occurring in the text, else ``default``."""
    pattern = "(" + "|".join(choices) + ")"
    found = F.regexp_extract(_col(c), pattern, 1)
    return F.coalesce(F.nullif(found, F.lit("")), F.lit(default))


def replace_sentinel(c, token, default="Unknown") -> Column:
    """``default`` when the cell equals ``token`` or is missing, else the cell."""
    v = present(c)
    return F.when(v.isNull() | (v == token), F.lit(default)).otherwise(v)


def flag_name(name: str) -> str:
    """Column-name form of a category: spaces and hyphens become underscores."""
    return name.replace(" ", "_").replace("-", "_")
