"""The delivered monthly customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.text import present

# Column order of a delivered record; every field but row_id arrives as text.
RAW_COLUMNS = (
    "row_id", "ID", "Customer_ID", "Month", "Name", "Age", "SSN", "Occupation",
    "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts",
    "Num_Credit_Card", "Interest_Rate", "Num_of_Loan", "Type_of_Loan",
    "Delay_from_due_date", "Num_of_Delayed_Payment", "Changed_Credit_Limit",
    "Num_Credit_Inquiries", "Credit_Mix", "Outstanding_Debt",
    "Credit_Utilization_Ratio", "Credit_History_Age", "Payment_of_Min_Amount",
    "Total_EMI_per_month", "Amount_invested_monthly", "Payment_Behaviour",
    "Monthly_Balance", "Credit_Score",
)

RAW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[1:]]
)

# Text columns summarised as categories by the profiling jobs.
CATEGORICAL_COLUMNS = (
    "Customer_ID", "Month", "Name", "SSN", "Occupation", "Type_of_Loan",
    "Credit_Mix", "Credit_History_Age", "Payment_of_Min_Amount",
    "Payment_Behaviour", "Credit_Score",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session has cores.

    A small delivery written as one Parquet row group is read by a single task,
    which then parses every row alone. Large deliveries have many splits and
    are left untouched (no extra shuffle)."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def load_records(spark: SparkSession, path: str) -> DataFrame:
    """The records exactly as delivered, read with the declared all-text schema."""
    return spread(spark.read.schema(RAW_SCHEMA).parquet(path))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Records with spelled-out missing values turned into NULL.

    Nothing is trimmed, no row is dropped and ``row_id`` keeps the file order
    that the neighbour fills rely on.
    """
    df = load_records(spark, path)
    return df.select("row_id", *[present(c).alias(c) for c in RAW_COLUMNS[1:]])


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """The same records from a CSV export with a header and quoted commas.

    The CSV carries an explicit ``row_id`` column holding the file position.
    """
    df = (spark.read.option("header", True).option("escape", '"')
          .option("mode", "PERMISSIVE").schema(RAW_SCHEMA).csv(path))
    return df.select(F.col("row_id"), *[present(c).alias(c) for c in RAW_COLUMNS[1:]])
