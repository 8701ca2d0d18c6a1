"""Utilities for estimating and measuring DataFrame size."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

_FIELD_BYTES = 8
_VARIABLE_WIDTH_TYPES = StringType | BinaryType | ArrayType | MapType | StructType
# By default, Spark does not use a file split size smaller than this.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the in-memory size, which compressed file sizes do not reflect. Scans ``df`` once."""
    return collect_observed_metrics(df, total=F.sum(row_size_bytes(df)))["total"] or 0


def row_size_bytes(df: DataFrame) -> Column:
    """Return an expression for the in-memory size of each row."""
    size = F.lit(_FIELD_BYTES * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            size += F.coalesce(F.octet_length(df[field.name].cast("string")), F.lit(0))
    return size


def collect_observed_metrics(df: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Compute the named ``aggregates`` over all rows in a single stage, without a shuffle."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(column.alias(name) for name, column in aggregates.items())
    )
    observed_df.write.format("noop").mode("overwrite").save()
    return observation.get


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split across all cores. Use before expensive parsing.

    A few megabytes of compressed text can take minutes in a single task. Larger inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        not df.isStreaming and estimate_size_bytes(df) < parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism) if is_small else df
