"""Maintain a current-state lookup table from successive snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.snapshots import build_snapshot_maps
from quayside.scratch import scratch_scope
from quayside.sinks.quarantine import Quarantine
from quayside.sinks.tables import Table

CURRENT_SCHEMA = (
    "lookup_key string, lookup_value string, first_seen timestamp, last_seen timestamp, is_deleted boolean, "
    "merged_through timestamp"
)


def merge_snapshots(snapshots: DataFrame, table: Table, duplicates: Quarantine) -> None:
    """Upsert snapshots newer than the table's high-water mark, soft-deleting keys missing from the latest one.

    A soft-deleted key keeps its last value and is reactivated if it reappears. Previously merged snapshots
    are skipped, and the table is replaced only after the merged result is fully written.
    """
    current = table.create(CURRENT_SCHEMA).read()
    high_water_mark = _get_max_epoch_micros(current, "merged_through")
    if high_water_mark is not None:
        snapshots = snapshots.filter(
            F.col("snapshot_ts") > F.timestamp_micros(F.lit(high_water_mark))
        )
    max_micros = _get_max_epoch_micros(snapshots, "snapshot_ts")
    if max_micros is None:
        return
    max_ts = F.timestamp_micros(F.lit(max_micros))
    with scratch_scope():
        maps = build_snapshot_maps(
            snapshots.filter(F.col("snapshot_ts") <= max_ts),
            duplicates,
            f"through-{max_micros}",
        )
        updates = maps.withColumn("first_seen", F.col("snapshot_ts")).withColumnRenamed(
            "snapshot_ts", "last_seen"
        )
        combined = current.select(updates.columns).unionByName(updates)
        merged = combined.groupBy("lookup_key").agg(
            F.max_by("lookup_value", "last_seen").alias("lookup_value"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        table.replace(
            merged.withColumns(
                {"is_deleted": F.col("last_seen") < max_ts, "merged_through": max_ts}
            )
        )


def _get_max_epoch_micros(df: DataFrame, column: str) -> int | None:
    return df.agg(F.unix_micros(F.max(column))).first()[0]
