"""Column-level table operators: selection by type, ranges, clipping, constant
fills, feature alignment and a schema summary. All are projections or filters
that Catalyst pushes down and fuses with neighbouring steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Identifiers, personal data and text consumed by the derived fields.
IDENTIFIER_COLUMNS = ("ID", "Customer_ID", "Name", "SSN", "Type_of_Loan", "Payment_Behaviour",
                      "Credit_History_Age", "Loan_Unknown")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Numeric (``'number'``) or text (``'object'``) columns of a table."""
    if kind not in ("number", "object"):
        raise ValueError("kind must be 'number' or 'object'")
    want_numeric = kind == "number"
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) == want_numeric
            and (want_numeric or isinstance(f.dataType, T.StringType))]
    return df.select(*cols)


def drop_identifiers(df: DataFrame, cols=IDENTIFIER_COLUMNS) -> DataFrame:
    """Drop the named columns; names the table lacks are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def in_range(c, lo=None, hi=None) -> Column:
    c = _col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def filter_range(df: DataFrame, col, lo=None, hi=None, outside: bool = False) -> DataFrame:
    """Rows inside (or strictly outside) [lo, hi]; NULL matches neither."""
    cond = in_range(col, lo, hi)
    return df.where(~cond if outside else cond)


def mask_range(c, lo=None, hi=None) -> Column:
    """Values outside [lo, hi] become NULL; the row stays."""
    return F.when(in_range(c, lo, hi), _col(c))


def clip(c, lo=None, hi=None) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (unlike ``greatest``/``least``)."""
    c = _col(c)
    out = c
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(out)
    return out


def fill_constant(c, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def align_features(df: DataFrame, names, fill=0, keep=()) -> DataFrame:
    """Columns in ``names`` order; absent ones are added as ``fill``, extras dropped.
    Existing NULLs are kept."""
    present = set(df.columns)
    return df.select(*keep, *[F.col(n) if n in present else F.lit(fill).alias(n) for n in names])


def table_info(df: DataFrame) -> DataFrame:
    """Per column: position, type and non-null count, with the table's row count."""
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null"), F.col("_rows").alias("rows"))
               for i, f in enumerate(fields)]
    return row.select(F.inline(F.array(*structs)))
