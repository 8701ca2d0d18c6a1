"""Assign gapless row numbers without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.scratch import materialize
from quayside.sources.generated import literal_table

# monotonically_increasing_id stores a zero-based row counter in these low bits and the partition ID above them.
_COUNTER_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Prepend row numbers starting at ``first``, in ascending ``order_by`` order. Ties get distinct numbers.

    Each range partition is sorted and numbered independently, then offset by the row count of the preceding
    partitions. Range boundaries are sampled, so the data is materialized once and both steps read that copy.
    """
    # Including the input partition ID lets a large group of tied rows span several range partitions.
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*order_by, "_origin")
    sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.select(*df.columns, F.monotonically_increasing_id().alias("_place"))
    )
    indexed_df = indexed_df.withColumn("_range", F.shiftright("_place", _COUNTER_BITS))

    row_counts = dict(sorted(indexed_df.groupBy("_range").count().collect()))
    starts = accumulate(row_counts.values(), initial=first)
    offsets = [
        (index, start - (index << _COUNTER_BITS))
        for index, start in zip(row_counts, starts, strict=False)
    ]
    offsets_df = literal_table(df.sparkSession, offsets, "_range bigint, _shift bigint")
    return lookup_join(indexed_df, offsets_df, ["_range"]).select(
        (F.col("_place") + F.col("_shift")).alias(output_col), *df.columns
    )


def continue_row_numbers(
    df: DataFrame, order_by: Sequence[str], existing_df: DataFrame, output_col: str
) -> DataFrame:
    """Number rows starting after the maximum ``output_col`` in ``existing_df``, or from 1 if there is none."""
    max_row_number = existing_df.agg(F.coalesce(F.max(output_col), F.lit(0))).first()[0]
    return add_row_numbers(df, order_by, output_col, max_row_number + 1)
