"""Enrich messages from key-value lookup maps, using ``body`` as the join key.

The ``enrich`` functions differ in which snapshot a message is joined to. Each returns exactly one row per message
and adds ``matched`` and ``lookup_value``. Keys must match exactly, and a key with a null value is still a match.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import printed_pair
from quayside.functions.times import window_end, window_last_instant, window_start
from quayside.operators.joins import LookupTable
from quayside.operators.snapshots import get_latest_snapshot, build_snapshot_maps
from quayside.operators.timeline import AsOfIndex, TimestampedRows
from quayside.sinks.quarantine import Quarantine


class KeyValueMap:
    """A lookup table from unique ``lookup_key`` to ``lookup_value``, reusable across batches.

    If ``scope`` is given, those columns become part of the join key and must also exist in the messages.
    """

    def __init__(self, entries: DataFrame, scope: Sequence[str] = ()) -> None:
        lookup_df = entries.select(
            *scope,
            F.col("lookup_key").alias("body"),
            F.lit(True).alias("matched"),
            "lookup_value"
        )
        self._answers = LookupTable(lookup_df, [*scope, "body"])

    def enrich(self, messages: DataFrame, sample: DataFrame | None = None) -> DataFrame:
        """Left join messages to the map. Passing a ``sample`` of them avoids an extra scan to detect hot keys."""
        return self._answers.join(messages, sample=sample).withColumn(
            "matched", F.col("matched").isNotNull()
        )


def with_enriched_text(messages: DataFrame) -> DataFrame:
    """Add an ``enriched`` column formatted as ``<body>, <value>`` for plain-text consumers."""
    return messages.withColumn(
        "enriched", printed_pair(F.col("body"), ", ", F.col("lookup_value"))
    )


def enrich_from_latest(
    messages: DataFrame, snapshots: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Enrich all messages from the latest snapshot of the lookup table."""
    return KeyValueMap(
        build_snapshot_maps(get_latest_snapshot(snapshots), quarantine)
    ).enrich(messages)


def enrich_as_of(
    messages: DataFrame,
    snapshots: DataFrame,
    event_time: Column,
    quarantine: Quarantine | None = None,
    load_id: str | None = None,
    refresh: timedelta | None = None,
) -> DataFrame:
    """Enrich each message from the latest snapshot at or before ``event_time`` and add its ``snapshot_ts``.

    ``refresh``, the typical interval between snapshots, is only a search hint. Older snapshots are still found.
    """
    index = AsOfIndex(
        messages,
        event_time,
        snapshots,
        "snapshot_ts",
        sampled=["body"],
        spacing=refresh,
    )
    entries_df = build_snapshot_maps(index.history_in_use(), quarantine, load_id)
    return KeyValueMap(entries_df, ["snapshot_ts"]).enrich(
        index.matched_rows(), index.matched_sample()
    )


def enrich_by_window(
    messages: DataFrame,
    snapshots: DataFrame,
    window_duration: timedelta,
    refresh: timedelta,
    quarantine: Quarantine | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Enrich each message from the snapshot for its ``publish_ts`` window; see :func:`choose_snapshots`."""
    windowed_df = with_windows(messages, F.col("publish_ts"), window_duration, refresh)
    snapshot_times = choose_snapshots(windowed_df, snapshots, refresh)
    entries_df = build_snapshot_maps(
        snapshot_times.pick_from(snapshots, "snapshot_ts"), quarantine, load_id
    )
    period_entries_df = entries_df.withColumn(
        "refresh_start", window_start(F.col("snapshot_ts"), refresh)
    )
    return KeyValueMap(period_entries_df, ["refresh_start"]).enrich(windowed_df)


def with_windows(
    df: DataFrame, event_time: Column, window_duration: timedelta, refresh: timedelta
) -> DataFrame:
    """Add ``window_start`` and the ``refresh_start`` of the period containing the window's last instant."""
    return df.withColumns(
        {
            "window_start": window_start(event_time, window_duration),
            "refresh_start": window_start(
                window_last_instant(event_time, window_duration), refresh
            ),
        }
    )


def choose_snapshots(
    windowed_df: DataFrame, snapshots: DataFrame, refresh: timedelta
) -> TimestampedRows:
    """Return the ``snapshot_ts`` to use for each ``refresh_start`` in ``windowed_df``.

    All messages in a window use the latest snapshot of the refresh period in which the window ends, so the
    snapshot may be newer than a message. If that period has no snapshot, there is no fallback to another period.
    """
    periods = TimestampedRows.store(
        windowed_df.select("refresh_start").distinct(), F.array("refresh_start")
    )
    snapshot_ts = F.col("snapshot_ts")
    latest_df = (
        snapshots.filter(
            (snapshot_ts >= periods.first)
            & (snapshot_ts < window_end(periods.last, refresh))
        )
        .groupBy(window_start(snapshot_ts, refresh).alias("refresh_start"))
        .agg(F.max(snapshot_ts).alias("snapshot_ts"))
    )
    return TimestampedRows.store(
        latest_df.join(periods.rows, "refresh_start", "left_semi"), F.array(snapshot_ts)
    )
