"""DataFrames generated in code rather than read from storage."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def generate_sequence(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Generate a ``seq`` column of integers from ``start`` (inclusive) to ``end`` (exclusive) on the executors."""
    return spark.range(start, end).toDF("seq")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows.

    Converting through Arrow produces a relation of known size that can be read without a Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
