"""Lookup quality jobs: miss rates, cache staleness and backfilling of misses."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import window_index, window_start
from quayside.operators.deliveries import deduplicate_messages
from quayside.operators.enrichment import choose_snapshots, with_windows
from quayside.operators.history import build_change_feed
from quayside.operators.joins import lookup_join
from quayside.operators.snapshots import (
    ENTRY_KEY,
    count_rows_per_key,
    build_snapshot_maps,
)
from quayside.operators.timeline import AsOfIndex
from quayside.scratch import materialize


def compute_miss_rates(
    messages: DataFrame, snapshots: DataFrame, window: timedelta, refresh: timedelta
) -> DataFrame:
    """Compute the miss rate per window, with counts of hits and of misses caused by duplicate snapshot keys.

    Messages are pre-aggregated by window and key, so a hot key contributes only one row per window to the join.
    """
    windowed = with_windows(messages, F.col("publish_ts"), window, refresh)
    snapshot_index = choose_snapshots(windowed, snapshots, refresh)
    message_counts = windowed.groupBy(
        "window_start", "refresh_start", F.col("body").alias("lookup_key")
    ).count()
    key_counts = count_rows_per_key(snapshot_index.pick_from(snapshots, "snapshot_ts"))
    joined = lookup_join(message_counts, snapshot_index.rows, ["refresh_start"]).join(
        key_counts, ENTRY_KEY, "left"
    )
    rows_per_key = F.col("copies")
    count = F.col("count")
    per_window = joined.groupBy("window_start", "snapshot_ts").agg(
        F.sum(count).alias("message_count"),
        F.sum(F.when(rows_per_key == 1, count).otherwise(0)).alias("hit_count"),
        F.sum(F.when(rows_per_key > 1, count).otherwise(0)).alias("repeated_key_count"),
    )
    miss_count = F.col("message_count") - F.col("hit_count")
    return per_window.withColumn("miss_rate", miss_count / F.col("message_count"))


def compute_staleness_by_period(
    messages: DataFrame, snapshots: DataFrame, periods_s: Sequence[int]
) -> DataFrame:
    """Count the messages that would get a stale cached value, for each cache refresh period.

    The cache holds the value as of the start of the message's epoch-aligned period. A miss is distinct from
    a null value. A cache is only stale between a change and the next refresh, so messages are joined to the
    change feed, which is far smaller than the snapshots. Each message joins only to changes with the same key
    and time bucket, where the bucket size is the least common multiple of the periods.
    """
    periods = [timedelta(seconds=seconds) for seconds in periods_s]
    cycle = timedelta(seconds=math.lcm(*periods_s))
    publish_ts = F.col("publish_ts")
    change_ts = F.col("snapshot_ts")
    lookups = messages.withColumns(
        {"lookup_key": F.col("body"), "cycle": window_index(publish_ts, cycle)}
    )
    changes = _find_changes_missed_by_caches(snapshots, periods, cycle)
    is_effective = (publish_ts >= change_ts) & F.coalesce(
        publish_ts < F.col("next_change"), F.lit(True)
    )
    matched = lookup_join(lookups, changes, ["lookup_key", "cycle"], "inner").filter(
        is_effective
    )

    is_stale = [
        F.col("missed")[index] & (window_start(publish_ts, period) < change_ts)
        for index, period in enumerate(periods)
    ]
    totals = matched.agg(F.array(*map(F.count_if, is_stale)).alias("stale_count"))
    per_period = totals.select(
        F.inline(F.arrays_zip(F.lit(list(periods_s)).alias("period_s"), "stale_count"))
    )
    message_count = F.lit(messages.count()).cast("bigint")
    return per_period.select(
        "period_s", message_count.alias("message_count"), "stale_count"
    )


def backfill_lookup_misses(messages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return messages whose key was missing at publish time, backfilled with the next available value, if any.

    The window runs over the distinct (key, snapshot) pairs unioned with the snapshot map entries. Each key
    therefore has at most two rows per snapshot, regardless of how many messages reference it.
    """
    keyed = (
        deduplicate_messages(messages)
        .filter(F.col("body").isNotNull())
        .drop("delivered_ts")
    )
    lookups = AsOfIndex(
        materialize(keyed), F.col("publish_ts"), snapshots, "snapshot_ts"
    ).matched_rows()
    distinct_lookups = lookups.select("body", "snapshot_ts").distinct()
    load_ts = F.col("snapshot_ts")
    entries = build_snapshot_maps(snapshots).select(
        F.col("lookup_key").alias("body"),
        load_ts,
        F.struct(load_ts.alias("repaired_ts"), "lookup_value").alias("entry"),
    )
    latest_first = Window.partitionBy("body").orderBy(load_ts.desc_nulls_last())
    is_hit = F.coalesce(F.col("next_entry.repaired_ts") == load_ts, F.lit(False))
    misses = (
        distinct_lookups.unionByName(entries, allowMissingColumns=True)
        .withColumn("next_entry", F.last("entry", ignorenulls=True).over(latest_first))
        .filter(F.col("entry").isNull() & ~is_hit)
    )
    join_key = F.struct("body", load_ts).alias("question")
    filled = lookup_join(
        lookups.select("*", join_key),
        misses.select(join_key, "next_entry.*"),
        ["question"],
        "inner",
    )
    return filled.drop("question", "snapshot_ts")


def _find_changes_missed_by_caches(
    snapshots: DataFrame, periods: Sequence[timedelta], cycle: timedelta
) -> DataFrame:
    """Return each change with the key's ``next_change`` timestamp and one ``missed`` flag per refresh period.

    A cache misses a change if the new value differs from the value cached at the start of the period.
    """
    change_ts = F.col("snapshot_ts")
    change_kind = F.col("change_kind")
    before = F.when(
        change_kind != "insert", F.struct(F.col("old_value").alias("value"))
    )
    after = F.when(change_kind != "delete", F.struct(F.col("new_value").alias("value")))

    def is_missed(period: timedelta) -> Column:
        refresh_ts = window_start(change_ts, period)
        period_window = Window.partitionBy("lookup_key", refresh_ts).orderBy(change_ts)
        return (
            ~F.first(F.when(change_ts == refresh_ts, after).otherwise(before))
            .over(period_window)
            .eqNullSafe(after)
        )

    return build_change_feed(snapshots).select(
        "lookup_key",
        window_index(change_ts, cycle).alias("cycle"),
        change_ts,
        F.lead(change_ts)
        .over(Window.partitionBy("lookup_key").orderBy(change_ts))
        .alias("next_change"),
        F.array(*map(is_missed, periods)).alias("missed"),
    )
