"""Build validity intervals (SCD Type 2) and a change feed from full snapshots.

The window functions run over map entries, so each key has at most one row per snapshot. A single shuffle by key
serves both the map aggregation and the windows. Hot keys are pre-aggregated before that shuffle to avoid skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import has_hot_key, lookup_join
from quayside.operators.snapshots import build_snapshot_maps
from quayside.operators.timeline import with_previous_value
from quayside.scratch import materialize


def build_validity_intervals(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which a key's value is unchanged.

    ``valid_to`` is the timestamp of the first snapshot after the run, or null if the run is still current. A key
    that is deleted and later reinserted starts a new run, even if its value is the same.
    """
    entries_df = lookup_join(
        _partition_entries_by_key(snapshots),
        _next_snapshot_times(snapshots),
        ["snapshot_ts"],
    )
    window = Window.partitionBy("lookup_key").orderBy("snapshot_ts")
    ts = F.col("snapshot_ts")
    value = F.col("lookup_value")
    position = F.col("position")
    same_run_as_prev = (F.lag("next_ts").over(window) == ts) & F.lag(value).over(
        window
    ).eqNullSafe(value)
    same_run_as_next = (F.lead(ts).over(window) == F.col("next_ts")) & F.lead(
        value
    ).over(window).eqNullSafe(value)
    boundaries_df = entries_df.withColumns(
        {
            "starts_run": ~same_run_as_prev.eqNullSafe(True),
            "ends_run": ~same_run_as_next.eqNullSafe(True),
            "position": F.row_number().over(window),
        }
    ).filter(F.col("starts_run") | F.col("ends_run"))

    def value_at_run_end(column: Column) -> Column:
        return F.when(F.col("ends_run"), column).otherwise(F.lead(column).over(window))

    return (
        boundaries_df.withColumns(
            {
                "valid_to": value_at_run_end(F.col("next_ts")),
                "snapshot_count": (value_at_run_end(position) - position + 1).cast(
                    "bigint"
                ),
            }
        )
        .filter("starts_run")
        .select(
            "lookup_key",
            ts.alias("valid_from"),
            "valid_to",
            "lookup_value",
            "snapshot_count",
        )
    )


def build_change_feed(snapshots: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshot maps, starting from an empty map."""
    window = Window.partitionBy("lookup_key").orderBy("valid_from")
    value = F.col("lookup_value")
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    is_update = F.lag(valid_to).over(window).eqNullSafe(valid_from)
    is_deleted = ~F.lead(valid_from).over(window).eqNullSafe(valid_to)
    upsert_event = F.struct(
        valid_from.alias("snapshot_ts"),
        F.when(is_update, "update").otherwise("insert").alias("change_kind"),
        F.when(is_update, F.lag(value).over(window)).alias("old_value"),
        value.alias("new_value"),
    )
    delete_event = F.struct(
        valid_to.alias("snapshot_ts"),
        F.lit("delete").alias("change_kind"),
        value.alias("old_value"),
        F.lit(None).cast("string").alias("new_value"),
    )
    return (
        build_validity_intervals(snapshots)
        .select(
            "lookup_key",
            F.array_compact(
                F.array(upsert_event, F.when(is_deleted, delete_event))
            ).alias("changes"),
        )
        .select("lookup_key", F.inline("changes"))
        .select("snapshot_ts", "lookup_key", "change_kind", "old_value", "new_value")
    )


def _partition_entries_by_key(snapshots: DataFrame) -> DataFrame:
    """Return the map entries of all snapshots, partitioned by key and sorted by time within each key."""
    keyed_df = snapshots.select("snapshot_ts", "lookup_key", "lookup_value").filter(
        F.col("lookup_key").isNotNull()
    )
    is_hot_key = has_hot_key(keyed_df, ["lookup_key"])
    preaggregated_df = keyed_df.filter(~is_hot_key).unionByName(
        build_snapshot_maps(keyed_df.filter(is_hot_key))
    )
    return build_snapshot_maps(
        preaggregated_df.repartition("lookup_key"), order=["lookup_key", "snapshot_ts"]
    )


def _next_snapshot_times(snapshots: DataFrame) -> DataFrame:
    """Return the ``next_ts`` of every snapshot except the last.

    The result is materialized. Otherwise Spark would estimate its size from the snapshots and treat it as a
    large table in joins.
    """
    timestamps_df = snapshots.select(F.col("snapshot_ts").alias("next_ts")).distinct()
    return materialize(
        with_previous_value(
            timestamps_df, [], "next_ts", F.col("next_ts"), "snapshot_ts"
        )
    )
