"""Streaming sessionization of play records, merging viewing sessions when a late record closes the gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import shift_timestamp, window_index
from quayside.operators.intervals import interval_bucket, overlapping_buckets
from quayside.operators.joins import lookup_join
from quayside.operators.sessions import (
    SESSION_COLUMNS,
    merge_sessions,
    build_partial_sessions,
)
from quayside.operators.timeline import TimestampedRows
from quayside.scratch import materialize
from quayside.sinks.days import (
    cluster_by_partition,
    in_partitions,
    get_partition_values,
)
from quayside.sinks.tables import Table
from quayside.sources.plays import PLAY_COLUMNS, PLAY_RECORD_KEY
from quayside.streaming.runner import StreamRunConfig
from quayside.streaming.running_table import IncrementalTable

PERIOD = "period"
SLOT = "slot"


def track_sessions(
    plays: DataFrame,
    sessions: Table,
    dedup_table: Table,
    run: StreamRunConfig,
    gap: timedelta = timedelta(minutes=30),
    period: timedelta = timedelta(hours=3),
) -> StreamingQuery:
    """Maintain one row per session, open or closed, in ``sessions``. Inactivity longer than ``gap`` ends a session.

    ``dedup_table`` stores the distinct records, so duplicates are dropped however late they arrive. It is partitioned
    by ``period``, which must not change between runs. ``sessions`` is partitioned by ``slot``, the interval bucket of
    the periods a session spans. Even for a late record, a micro-batch scans only that record's period and the slots
    that could contain a nearby session, and overwrites only the slots in which a session changes.
    """
    dedup_table.create_for_loads(f"{PLAY_COLUMNS}, {PERIOD} bigint", [PERIOD])
    target = IncrementalTable(sessions, SLOT)

    def with_slot(df: DataFrame) -> DataFrame:
        first_period, last_period = (
            window_index(F.col(name), period)
            for name in ("session_start", "session_end")
        )
        return df.withColumn(SLOT, interval_bucket(first_period, last_period))

    def upsert_sessions(batch: DataFrame, load_id: str) -> None:
        partials = materialize(
            with_slot(
                build_partial_sessions(
                    _deduplicate_batch(batch, dedup_table, period, load_id), gap
                )
            )
        )
        existing = target.read_like(partials)
        candidates = materialize(
            _find_candidate_sessions(existing, partials, gap, period)
        )
        merged = materialize(
            with_slot(merge_sessions(candidates.unionByName(partials), gap))
        )
        slots = get_partition_values(candidates.unionByName(merged), SLOT)
        unchanged = existing.filter(in_partitions(SLOT, slots)).join(
            candidates, ["play_id", "session_start"], "left_anti"
        )
        target.rewrite(unchanged.unionByName(merged), load_id, slots)

    return run.start(plays, upsert_sessions)


def _deduplicate_batch(
    batch: DataFrame, dedup_table: Table, period: timedelta, load_id: str
) -> DataFrame:
    """Return the distinct records not seen in earlier batches, persisting them so a replay gets the same result."""
    records = (
        batch.dropna(subset=["play_id", "date_time"]).select(PLAY_RECORD_KEY).distinct()
    )
    ts = F.col("date_time")
    incoming = TimestampedRows.store(
        records.withColumn(PERIOD, window_index(ts, period)), F.array(ts)
    )
    in_range = in_partitions(
        PERIOD, get_partition_values(incoming.rows, PERIOD)
    ) & ts.between(incoming.first, incoming.last)
    new_records = incoming.rows.subtract(
        dedup_table.read().filter(in_range).select(incoming.rows.columns)
    )
    dedup_table.append_once(
        cluster_by_partition(new_records, PERIOD), load_id, [PERIOD]
    )
    return dedup_table.read_load(load_id)


def _find_candidate_sessions(
    existing: DataFrame, partials: DataFrame, gap: timedelta, period: timedelta
) -> DataFrame:
    """Return the existing sessions within ``gap`` of a new partial session of the same play.

    The result may also include sessions that lie between two such partial sessions.
    """
    start = shift_timestamp(F.col("session_start"), -gap)
    end = shift_timestamp(F.col("session_end"), gap)
    periods = F.explode(
        F.sequence(window_index(start, period), window_index(end, period))
    ).alias(PERIOD)
    pruned = existing.filter(
        in_partitions(
            SLOT,
            overlapping_buckets(get_partition_values(partials.select(periods), PERIOD)),
        )
    )
    bounds = partials.groupBy("play_id").agg(
        F.min(start).alias("reach_start"), F.max(end).alias("reach_end")
    )
    overlaps = (F.col("session_end") >= F.col("reach_start")) & (
        F.col("session_start") <= F.col("reach_end")
    )
    return (
        lookup_join(pruned, bounds, ["play_id"], "inner")
        .filter(overlaps)
        .select(*SESSION_COLUMNS, SLOT)
    )
