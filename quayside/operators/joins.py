"""Joins to lookup tables with one or a few rows per key, handling data skew and tables too large to broadcast."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.sizing import estimate_size_bytes, measure_size_bytes
from quayside.session import get_broadcast_threshold, get_shuffle_partitions

# Sampling only affects how keys are distributed across tasks; every row is still joined.
HOT_KEY_SAMPLE_FRACTION = 0.01
IN_SAMPLE = "_in_sample"


class LookupTable:
    """The lookup side of a join, reusable across joins.

    Spark broadcasts a table whose files are small, regardless of its in-memory size. Such a table is therefore
    measured, and broadcast only if it fits ``spark.sql.autoBroadcastJoinThreshold``. For all other tables, adaptive
    query execution picks the strategy from the actual shuffle sizes, and hot keys are salted.
    Pass ``size`` in bytes if the table has already been measured.
    """

    def __init__(
        self, lookup_df: DataFrame, join_keys: Sequence[str], size: int | None = None
    ) -> None:
        threshold = get_broadcast_threshold(lookup_df.sparkSession)
        estimate_fits = estimate_size_bytes(lookup_df) <= threshold
        self._is_small = (
            estimate_fits
            and (measure_size_bytes(lookup_df) if size is None else size) <= threshold
        )
        self._table = (
            lookup_df.hint("broadcast" if self._is_small else "merge")
            if estimate_fits
            else lookup_df
        )
        self._keys = list(join_keys)

    def join(
        self, df: DataFrame, how: str = "left", sample: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the table using a ``left``, ``inner``, ``left_semi`` or ``left_anti`` join.

        The columns of ``df`` come first. Null keys never match; wrap keys in a struct for a null-safe join.
        A stream cannot be sampled for hot keys, so join its micro-batches if the table may be large.
        Passing a key ``sample`` from :func:`distinct_with_sample` avoids an extra scan of ``df``.
        """
        if self._is_small or df.isStreaming:
            joined_df = df.join(self._table, self._keys, how)
        else:
            joined_df = _salted_join(df, self._table, self._keys, how, sample)
        return joined_df.select(
            *df.columns, *(name for name in joined_df.columns if name not in df.columns)
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    size: int | None = None,
) -> DataFrame:
    """Join ``df`` to a single-use :class:`LookupTable`."""
    return LookupTable(lookup_df, join_keys, size).join(df, how)


def distinct_with_sample(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``columns`` and a sample of full rows for hot key detection, in one pass.

    The ``IN_SAMPLE`` column flags the sampled rows. In the remaining rows, all other columns are null.
    """
    # Emit sampled rows twice so sampling cannot affect the distinct values. A row ID keeps identical sampled rows
    # from being deduplicated.
    flags = F.when(
        F.rand(seed=0) < HOT_KEY_SAMPLE_FRACTION, F.lit([False, True])
    ).otherwise(F.lit([False]))
    indexed_df = df.withColumn("_number", F.monotonically_increasing_id())
    sample_columns = [
        F.when(F.col(IN_SAMPLE), F.col(c)).alias(c)
        for c in indexed_df.columns
        if c not in columns
    ]
    flagged_df = indexed_df.withColumn(IN_SAMPLE, F.explode(flags))
    return (
        flagged_df.select(*columns, IN_SAMPLE, *sample_columns)
        .distinct()
        .drop("_number")
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null predicate matching rows whose key would fill over half an average shuffle partition."""
    key_hash = F.xxhash64(*keys)
    return key_hash.isin(
        [
            hash_value
            for hashes in _find_hot_keys(df, key_hash).values()
            for hash_value in hashes
        ]
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    sample: DataFrame | None,
) -> DataFrame:
    """Join with hot keys salted across several tasks, replicating their lookup rows for each salt value."""
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(lookup_df.schema[key].dataType) for key in keys)
    )
    hot_keys = _find_hot_keys(df, key_hash, sample)
    if not hot_keys:
        return df.join(lookup_df, keys, how)
    num_salts = F.coalesce(
        *(F.when(key_hash.isin(hashes), count) for count, hashes in hot_keys.items()),
        F.lit(1)
    )

    # The row hash spreads a key concentrated in one partition, and the partition ID spreads identical rows. Unlike
    # a random salt, both are deterministic across task retries.
    hash_columns = [
        name
        for name, data_type in df.dtypes
        if "map<" not in data_type and "variant" not in data_type
    ]
    left_df = df.withColumn(
        "_salt",
        F.pmod(
            F.hash(*hash_columns).cast("bigint") + F.spark_partition_id(), num_salts
        ),
    )
    right_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return left_df.join(right_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(
    df: DataFrame, key_hash: Column, sample: DataFrame | None = None
) -> dict[int, list[int]]:
    """Return hot key hashes, grouped by the number of salt values they need (a power of two).

    A key is hot if it would fill over half an average shuffle partition. There are therefore fewer hot keys than
    twice the number of shuffle partitions, regardless of input size.
    """
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    hash_col = key_hash.alias("key_hash")
    hash_df = (
        df.select(hash_col).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        if sample is None
        else sample.select(hash_col)
    )
    counts = dict(
        hash_df.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )
    total = counts.pop(None, 0)
    hot_keys: dict[int, list[int]] = {}
    for hash_value, count in counts.items():
        if count * max_hot_keys > total:
            hot_keys.setdefault(
                2 ** math.ceil(math.log2(count * max_hot_keys / total)), []
            ).append(hash_value)
    return hot_keys
