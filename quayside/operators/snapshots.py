"""Read full snapshots of a slowly changing table as key-value maps.

Snapshots are rows of ``snapshot_ts``, ``lookup_key`` and ``lookup_value``. Rows with the same timestamp form
one snapshot. Its map excludes null keys, and drops duplicate keys entirely because their value is ambiguous.
A key missing from a map is treated as absent, even if an earlier map contained it.
A snapshot must be published to its source atomically and be immutable afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.scratch import materialize_split
from quayside.sinks.quarantine import Quarantine

ENTRY_KEY = ["snapshot_ts", "lookup_key"]


def count_rows_per_key(snapshots: DataFrame) -> DataFrame:
    """Return the row count per snapshot and non-null key, as ``copies``."""
    return (
        snapshots.filter(F.col("lookup_key").isNotNull())
        .groupBy(ENTRY_KEY)
        .agg(F.count("*").alias("copies"))
    )


def build_snapshot_maps(
    snapshots: DataFrame,
    quarantine: Quarantine | None = None,
    load_id: str | None = None,
    order: Sequence[str] = ENTRY_KEY,
) -> DataFrame:
    """Build each snapshot's map entries in one aggregation. Duplicate keys are written to ``quarantine``, if given.

    The aggregation sorts by time and key in the given ``order``, so a window with that ordering needs no extra sort.
    """
    keyed_df = snapshots.filter(F.col("lookup_key").isNotNull())
    counts_df = keyed_df.groupBy(*order).agg(
        F.count("*").alias("copies"), F.max("lookup_value").alias("lookup_value")
    )
    if quarantine is None:
        return counts_df.filter(F.col("copies") == 1).drop("copies")
    duplicates_df, entries_df = materialize_split(counts_df, F.col("copies") > 1)
    quarantine.put(duplicates_df.drop("lookup_value"), load_id)
    return entries_df.drop("copies")


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot. Its timestamp is resolved eagerly, so later snapshots do not change the result."""
    latest_micros = snapshots.agg(F.unix_micros(F.max("snapshot_ts"))).first()[0]
    return snapshots.filter(
        F.col("snapshot_ts") == F.timestamp_micros(F.lit(latest_micros).cast("bigint"))
    )


def check_keys(snapshots: DataFrame) -> DataFrame:
    """Count null, duplicate and conflicting keys per snapshot. A snapshot is valid if it has no duplicate keys."""
    row_count = F.col("copies")
    value = F.col("lookup_value")
    has_conflict = (F.min(value) != F.max(value)) | (
        F.bool_or(value.isNull()) & F.bool_or(value.isNotNull())
    )
    key_stats_df = snapshots.groupBy(ENTRY_KEY).agg(
        F.count("*").alias("copies"), has_conflict.alias("conflicting")
    )
    has_key = F.col("lookup_key").isNotNull()
    return (
        key_stats_df.groupBy("snapshot_ts")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(has_key, 0).otherwise(row_count)).alias("null_key_rows"),
            F.count_if(has_key).alias("key_count"),
            F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
            F.count_if(has_key & F.col("conflicting")).alias("conflicting_keys"),
        )
        .withColumn("is_valid", F.col("repeated_keys") == 0)
    )
