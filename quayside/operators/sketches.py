"""Approximate aggregations using sketches whose size does not grow with the input."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.scratch import materialize_with_sum
from quayside.sinks.days import PARTITION_DAY

# 2^14 registers take at most 16 KB and have a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
_BUCKETS_PER_FREQUENT_VALUE = 32


def build_daily_distinct_sketches(
    df: DataFrame, day: Column, value: Column
) -> DataFrame:
    """Return each day's ``record_count`` and a mergeable HyperLogLog ``sketch`` of its values. Nulls are ignored."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    sketch = F.hll_sketch_agg(F.xxhash64(value), DISTINCT_SKETCH_BITS)
    return (
        df.filter(day.isNotNull() & value.isNotNull())
        .groupBy(day.alias(PARTITION_DAY))
        .agg(F.count("*").alias("record_count"), sketch.alias("sketch"))
    )


def estimate_rolling_distinct(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct counts per day and over a rolling window of ``days``, using only the daily sketches."""
    exploded_df = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    is_same_day = F.col("age") == 0
    return (
        exploded_df.groupBy(
            F.date_add(PARTITION_DAY, F.col("age")).alias(PARTITION_DAY)
        )
        .agg(
            F.sum(F.when(is_same_day, F.col("record_count"))).alias("record_count"),
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_same_day, F.col("sketch")))
            ).alias("day_distinct"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trailing_distinct"),
        )
        .filter(F.col("record_count").isNotNull())
    )


def approx_quantiles(
    value: Column, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Return an aggregate that picks, for each probability, an input value within ``rank_error`` of that rank."""
    # Merging the summaries of many tasks can double the error bound of each one.
    return F.percentile_approx(value, list(probabilities), math.ceil(4 / rank_error))


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values that make up at least ``min_share`` of the non-null rows, with ``count`` and ``total_count``.

    The first pass counts a fixed number of hash buckets. A frequent value can only be in a frequent bucket,
    and there are at most ``1 / min_share`` of those. The second pass counts only the values in those buckets,
    which avoids shuffling most of the long tail without missing any frequent value.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"A share lies above 0 and at most at 1, unlike {min_share}.")
    values_df = df.select(column).filter(F.col(column).isNotNull())
    bucket = F.pmod(
        F.xxhash64(column), F.lit(math.ceil(_BUCKETS_PER_FREQUENT_VALUE / min_share))
    )
    bucket_counts_df, total = materialize_with_sum(
        values_df.groupBy(bucket.alias("bucket")).count(), F.col("count")
    )
    is_frequent = F.col("count") >= min_share * total
    frequent_buckets = [
        row.bucket for row in bucket_counts_df.filter(is_frequent).collect()
    ]
    value_counts_df = (
        values_df.filter(bucket.isin(frequent_buckets)).groupBy(column).count()
    )
    return value_counts_df.filter(is_frequent).withColumn(
        "total_count", F.lit(total).cast("bigint")
    )
