"""Streaming jobs that enrich messages from a changing lookup table.

The three jobs differ in which version of the table a message is joined to:

* :func:`enrich_by_window_snapshot`: the snapshot that closes the message's window. Messages are buffered until then.
* :func:`enrich_by_delivery_time`: the latest snapshot as of the message's delivery time.
* :func:`enrich_from_cached_lookup`: the result of the last cache refresh. This is the only job that needs no stored
  snapshots, and the only one that may produce different results when the same input is reprocessed.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import window_end, window_start
from quayside.operators.enrichment import (
    KeyValueMap,
    enrich_as_of,
    enrich_by_window,
    with_enriched_text,
)
from quayside.operators.snapshots import get_latest_snapshot, build_snapshot_maps
from quayside.scratch import ScratchScope
from quayside.sinks.quarantine import Quarantine
from quayside.sinks.tables import Table
from quayside.sources.lookup_query import LookupQuery
from quayside.sources.streams import with_heartbeat
from quayside.streaming.runner import StreamRunConfig
from quayside.streaming.running_table import IncrementalTable

# Default message window duration and lookup refresh period.
MESSAGE_WINDOW = timedelta(seconds=20)
REFRESH_PERIOD = timedelta(seconds=10)

Clock = Callable[[], datetime]


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class LookupConfig:
    """A lookup ``query``, its refresh period, and the quarantine for duplicate keys."""

    query: LookupQuery
    repeats: Quarantine
    refresh: timedelta = REFRESH_PERIOD


def enrich_by_window_snapshot(
    messages: DataFrame,
    lookup: LookupConfig,
    output: Table,
    buffer_table: Table,
    run: StreamRunConfig,
    window: timedelta = MESSAGE_WINDOW,
    max_wait: timedelta = timedelta(minutes=5),
    clock: Clock = wall_clock,
) -> StreamingQuery:
    """Enrich each message from the last snapshot of the refresh period in which its window ends.

    Messages stay in ``buffer_table`` until the lookup has a snapshot at or after the window end, or until
    ``max_wait`` has elapsed since the window end. They are emitted even if no new messages arrive.
    """
    buffer = IncrementalTable(buffer_table)

    def emit_ready_messages(batch: DataFrame, load_id: str) -> None:
        pending = buffer.read_like(batch).unionByName(batch)
        if output.exists() and pending.isEmpty():
            return
        snapshots = lookup.query.snapshots(output.spark)
        watermark = _snapshot_watermark(snapshots, clock() - max_wait)
        ready = pending.filter(window_end(F.col("publish_ts"), window) <= watermark)
        enriched = enrich_by_window(
            ready, snapshots, window, lookup.refresh, lookup.repeats, load_id
        )
        output.append_once(with_enriched_text(enriched), load_id)

        # Derive the remaining buffer from the written output, which is stable across replays, unlike the watermark.
        last_emitted_window = (
            output.read_load(load_id).agg(F.max("window_start")).scalar()
        )
        is_window_open = F.coalesce(
            window_start(F.col("publish_ts"), window) > last_emitted_window, F.lit(True)
        )
        buffer.rewrite(pending.filter(is_window_open), load_id)

    return run.start(with_heartbeat(messages), emit_ready_messages)


def enrich_by_delivery_time(
    messages: DataFrame, lookup: LookupConfig, output: Table, run: StreamRunConfig
) -> StreamingQuery:
    """Enrich each message from the latest snapshot at or before its ``delivered_ts``.

    The query is rerun for every micro-batch, so new snapshots are picked up without a restart. A long-running
    job is throttled to one micro-batch per refresh period to limit the load on the lookup source.
    """

    def enrich_batch(batch: DataFrame, load_id: str) -> None:
        snapshots = lookup.query.snapshots(output.spark)
        enriched = enrich_as_of(
            batch,
            snapshots,
            F.col("delivered_ts"),
            lookup.repeats,
            load_id,
            lookup.refresh,
        )
        output.append_once(with_enriched_text(enriched), load_id)

    throttled_run = (
        run if run.every is None else replace(run, every=max(run.every, lookup.refresh))
    )
    return throttled_run.start(messages, enrich_batch)


def enrich_from_cached_lookup(
    messages: DataFrame,
    lookup: LookupConfig,
    output: Table,
    run: StreamRunConfig,
    clock: Clock = wall_clock,
) -> StreamingQuery:
    """Enrich messages from a live table that is queried at most once per refresh period.

    Each row's ``lookup_read_ts`` records when the lookup table was read.
    """
    cache = _LookupCache(lookup, clock)
    return run.start(
        messages,
        lambda batch, load_id: output.append_once(
            cache.enrich(batch, load_id), load_id
        ),
    )


def _snapshot_watermark(snapshots: DataFrame, min_ts: datetime) -> Column:
    """Return the timestamp up to which no more snapshots are expected, no earlier than ``min_ts``."""
    max_micros = (
        snapshots.filter(F.col("snapshot_ts") > min_ts)
        .agg(F.unix_micros(F.max("snapshot_ts")))
        .first()[0]
    )
    return (
        F.lit(min_ts) if max_micros is None else F.timestamp_micros(F.lit(max_micros))
    )


class _LookupCache:
    """Caches the result of a lookup query with a TTL of one refresh period."""

    def __init__(self, lookup: LookupConfig, clock: Clock) -> None:
        self._lookup = lookup
        self._clock = clock
        self._scratch = ScratchScope()
        self._map: KeyValueMap | None = None
        self._read_at = datetime.min.replace(tzinfo=UTC)

    def enrich(self, batch: DataFrame, load_id: str) -> DataFrame:
        now = self._clock()
        if now - self._read_at >= self._lookup.refresh:
            self._reload(now, load_id)
        return with_enriched_text(self._map.enrich(batch)).withColumn(
            "lookup_read_ts", F.lit(self._read_at)
        )

    def _reload(self, now: datetime, load_id: str) -> None:
        query = self._lookup.query
        quarantine = self._lookup.repeats
        self._scratch.release()
        with self._scratch.active():
            snapshots = query.snapshots(quarantine.table.spark, read_at=F.lit(now))
            latest_snapshot = (
                get_latest_snapshot(snapshots) if query.taken_at else snapshots
            )
            self._map = KeyValueMap(
                build_snapshot_maps(latest_snapshot, quarantine, load_id)
            )
        self._read_at = now
