"""Filter rows against a threshold computed from another DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_minimum(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the column's ``minimum``, which is null if there are no non-null values."""
    return df.agg(F.min(column).alias("minimum"))


def filter_above_minimum(
    df: DataFrame, column: str, reference_df: DataFrame, reference_column: str
) -> DataFrame:
    """Return rows strictly above the minimum of ``reference_column``, adding that value as ``threshold``.

    Returns no rows if ``reference_df`` is empty. Spark evaluates the scalar subquery first and pushes the
    result down to the scan of ``df``.
    """
    threshold = compute_minimum(reference_df, reference_column).scalar()
    return df.filter(F.col(column) > threshold).withColumn("threshold", threshold)
