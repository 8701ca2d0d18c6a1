"""Sessionize viewing records by ``play_id``, starting a new session when the inactivity gap exceeds a limit."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import duration_micros, window_index

SESSION_COLUMNS = [
    "play_id",
    "session_start",
    "session_end",
    "record_count",
    "has_stop",
]


def build_partial_sessions(records: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate deduplicated, timestamped records into one partial session per play and tumbling window.

    Each window is ``max_gap`` long, so its records always share a session and a plain aggregation is enough. Even a
    play with billions of records produces only one row per window for :func:`merge_sessions` to sort.
    """
    return (
        records.groupBy("play_id", window_index(F.col("date_time"), max_gap))
        .agg(
            F.min("date_time").alias("session_start"),
            F.max("date_time").alias("session_end"),
            F.count("*").alias("record_count"),
            F.bool_or(F.col("play_event").eqNullSafe("stop")).alias("has_stop"),
        )
        .select(SESSION_COLUMNS)
    )


def merge_sessions(sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge a play's full or partial sessions that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy("play_id").orderBy("session_start", "session_end")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.unix_micros("session_start") - F.unix_micros(
        max_prev_end
    ) > duration_micros(max_gap)
    return (
        sessions.withColumn("after_break", is_new_session)
        .withColumn("session_no", F.count_if("after_break").over(window))
        .groupBy("play_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("record_count").alias("record_count"),
            F.bool_or("has_stop").alias("has_stop"),
        )
        .select(SESSION_COLUMNS)
    )
