"""Jobs that publish a lookup table as one key-value map per clock tick and enrich messages from those maps."""

import json
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from quayside.functions.times import duration_micros, window_index
from quayside.operators.enrichment import KeyValueMap, with_enriched_text, with_windows
from quayside.operators.joins import IN_SAMPLE, distinct_with_sample
from quayside.operators.snapshots import build_snapshot_maps
from quayside.operators.timeline import TimestampedRows
from quayside.scratch import materialize_observed
from quayside.session import parquet_timestamp_statistics
from quayside.sinks.quarantine import Quarantine
from quayside.sinks.tables import Table
from quayside.sources.generated import literal_table
from quayside.sources.lookup_query import LookupQuery, as_snapshots
from quayside.sources.streams import TickClock, normalize_messages
from quayside.streaming.lookups import MESSAGE_WINDOW
from quayside.streaming.runner import BatchHandler, StreamRunConfig
from quayside.streaming.running_table import IncrementalTable

_MAP_SCHEMA = "tick bigint, tick_ts timestamp, lookup_key string, lookup_value string"
_MESSAGE_COLUMNS = ["body", "publish_ts"]
_TICK_HOUR = "tick_hour"
_HOUR = timedelta(hours=1)
_POLL_SECONDS = 0.02


def run_on_ticks(
    spark: SparkSession, clock: TickClock, checkpoint: str, handler: BatchHandler
) -> None:
    """Call ``handler`` on each micro-batch of ticks once its last tick is due, until the clock has no more ticks.

    Overdue ticks, for example after downtime, are processed immediately.
    """

    def process_when_due(batch: DataFrame, load_id: str) -> list[int]:
        if ticks := _collect_ticks(batch):
            clock.wait(clock.time_of(ticks[-1]))
            handler(batch, load_id)
        return ticks

    _run_until_idle(clock.stream(spark), checkpoint, process_when_due, idle_batches=1)


def publish_map_per_tick(
    query: LookupQuery,
    clock: TickClock,
    maps: Table,
    quarantine: Quarantine,
    checkpoint: str,
) -> None:
    """Write the full lookup map for every tick, resuming from the first unpublished tick.

    Each tick uses the latest snapshot at or before its timestamp. If the source has no snapshot history, it uses
    the source's current rows when the tick is due. A query failure fails the job.
    """
    reader = _MapReader(query, clock, quarantine)

    def publish_maps(batch: DataFrame, load_id: str) -> list[int]:
        if ticks := _collect_ticks(batch):
            maps.append_once(reader.maps_of(ticks, load_id), load_id)
        return ticks

    _run_until_idle(clock.stream(maps.spark), checkpoint, publish_maps, idle_batches=1)


def enrich_from_live_table(
    messages: DataFrame,
    query: LookupQuery,
    clock: TickClock,
    output: Table,
    quarantine: Quarantine,
    checkpoint: str,
    window: timedelta = MESSAGE_WINDOW,
) -> None:
    """Enrich a stream of ``value`` and ``timestamp`` rows from a table without history, until the last clock tick.

    Messages and ticks share one stream, and ticks must be aligned to multiples of their period. Each tick runs the
    query and writes its map to ``<output>_maps``, where it is retained for late messages. A message uses the map of
    the last tick in its window and is buffered in ``<output>_held`` until that map exists. Messages with a null
    timestamp or from before the clock starts get no match. Restarts never drop or duplicate rows or alter stored maps.
    """
    spark = output.spark
    reader = _MapReader(query, clock, quarantine)
    if timedelta(seconds=clock.start.timestamp()) % clock.period:
        raise ValueError("The clock must start on a multiple of its period.")
    maps = Table(spark, f"{output.name}_maps")
    buffer = IncrementalTable(Table(spark, f"{output.name}_held"))
    maps.create_for_loads(f"{_MAP_SCHEMA}, {_TICK_HOUR} bigint", [_TICK_HOUR])
    tick_ts = F.col("tick_ts")

    def publish_and_enrich(batch: DataFrame, load_id: str) -> list[int]:
        pending = _PendingBatch(
            batch,
            buffer.read_like(batch.select(_MESSAGE_COLUMNS)),
            window,
            clock.period,
        )
        if ticks := pending.ticks:
            new_maps = reader.maps_of(ticks, load_id).withColumn(
                _TICK_HOUR, window_index(tick_ts, _HOUR)
            )
            with parquet_timestamp_statistics(new_maps.sparkSession):
                maps.append_once(new_maps, load_id, [_TICK_HOUR])
        if not ticks and output.exists() and not pending.has_arrivals:
            return ticks
        now = clock.time_of(ticks[-1] if ticks else clock.count - 1)
        is_early = F.coalesce(tick_ts > now, F.lit(False))
        if pending.has_due(now) or not output.exists():
            required = TimestampedRows.store(
                pending.asked.filter(~is_early), F.array(tick_ts)
            )
            in_range = F.col(_TICK_HOUR).between(
                window_index(required.first, _HOUR), window_index(required.last, _HOUR)
            )
            lookup_map = KeyValueMap(
                required.pick_from(maps.read().filter(in_range), "tick_ts"), ["tick_ts"]
            )
            enriched = lookup_map.enrich(
                pending.messages.filter(~is_early), pending.sample.filter(~is_early)
            )
            output.append_once(with_enriched_text(enriched), load_id)
        early_messages = pending.messages.filter(is_early).select(_MESSAGE_COLUMNS)
        if pending.has_early(now):
            buffer.rewrite(early_messages, load_id)
        elif pending.has_held:
            buffer.rewrite(early_messages.limit(0), load_id)
        return ticks

    stream = normalize_messages(messages).unionByName(
        clock.stream(spark), allowMissingColumns=True
    )
    # After a restart, the first micro-batch may be a replay, which reads no new messages.
    _run_until_idle(stream, checkpoint, publish_and_enrich, idle_batches=2)


def _collect_ticks(batch: DataFrame) -> list[int]:
    return sorted(row.tick for row in batch.select("tick").dropna().collect())


def _run_until_idle(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, str], list[int]],
    idle_batches: int,
) -> None:
    """Run a stream until ``idle_batches`` micro-batches have had no ticks. ``handler`` returns each batch's ticks."""
    idle_count = 0

    def process_batch(batch: DataFrame, load_id: str) -> None:
        nonlocal idle_count
        ticks = handler(batch, load_id)
        idle_count += not ticks

    streaming_query = StreamRunConfig(checkpoint, every=timedelta(0)).start(
        stream, process_batch
    )
    try:
        while idle_count < idle_batches and not streaming_query.awaitTermination(
            _POLL_SECONDS
        ):
            continue
    finally:
        streaming_query.stop()


class _PendingBatch:
    """The buffered and new ``messages`` of a micro-batch, with statistics computed in a single pass.

    The pass collects the ``ticks``, the required ``tick_ts`` values (``asked``), and a ``sample`` to detect hot keys.
    """

    def __init__(
        self,
        batch: DataFrame,
        buffered: DataFrame,
        window: timedelta,
        period: timedelta,
    ) -> None:
        is_message = F.col("tick").isNull()
        incoming = batch.select(
            *_MESSAGE_COLUMNS, "tick", is_message.alias("is_arrival")
        )
        df = with_windows(
            buffered.unionByName(incoming, allowMissingColumns=True),
            F.col("publish_ts"),
            window,
            period,
        )
        df = df.withColumnRenamed("refresh_start", "tick_ts")
        summary, self._noted = materialize_observed(
            distinct_with_sample(
                df.drop("publish_ts", "window_start"), ["tick", "is_arrival", "tick_ts"]
            ),
            ticks=F.to_json(F.collect_set("tick")),
            has_arrivals=F.bool_or("is_arrival"),
            has_held=F.bool_or(F.isnull("is_arrival")),
            has_untimed=F.bool_or(is_message & F.isnull("tick_ts")),
            first=F.unix_micros(F.min("tick_ts")),
            last=F.unix_micros(F.max("tick_ts")),
        )
        self.ticks: list[int] = sorted(json.loads(self._noted["ticks"]))
        self.has_arrivals = bool(self._noted["has_arrivals"])
        self.has_held = bool(self._noted["has_held"])
        self.messages = df.filter(is_message).drop("tick", "is_arrival")
        self.asked = summary.filter(is_message & ~F.col(IN_SAMPLE)).select("tick_ts")
        self.sample = summary.filter(is_message & F.col(IN_SAMPLE))

    def has_due(self, now: datetime) -> bool:
        """Return whether any message can be emitted without waiting for a tick after ``now``."""
        min_ts = self._noted["first"]
        return bool(self._noted["has_untimed"]) or (
            min_ts is not None and min_ts <= TimestampType().toInternal(now)
        )

    def has_early(self, now: datetime) -> bool:
        """Return whether any message must wait for a tick after ``now``."""
        max_ts = self._noted["last"]
        return max_ts is not None and max_ts > TimestampType().toInternal(now)


class _MapReader:
    """Reads the lookup maps for consecutive micro-batches of ticks."""

    def __init__(
        self, query: LookupQuery, clock: TickClock, quarantine: Quarantine
    ) -> None:
        self._query = query
        self._clock = clock
        self._repeats = quarantine
        self._spark = quarantine.table.spark
        self._last_taken: datetime | None = None

    def maps_of(self, ticks: list[int], load_id: str) -> DataFrame:
        """Return the map entries for each tick, blocking until the last tick is due."""
        times = [self._clock.time_of(tick) for tick in ticks]
        snapshots, snapshot_times = (
            self._from_history(times)
            if self._query.taken_at
            else self._from_live_table(times)
        )
        # The broadcast is small: one row per tick in the micro-batch.
        tick_df = literal_table(
            self._spark,
            zip(ticks, times, snapshot_times, strict=True),
            "tick bigint, tick_ts timestamp, snapshot_ts timestamp",
        )
        entries = build_snapshot_maps(snapshots, self._repeats, load_id).join(
            F.broadcast(tick_df), "snapshot_ts"
        )
        return entries.select("tick", "tick_ts", "lookup_key", "lookup_value")

    def _from_live_table(
        self, times: list[datetime]
    ) -> tuple[DataFrame, list[datetime]]:
        snapshots = []
        for ts in times:
            self._clock.wait(ts)
            snapshots.append(
                as_snapshots(
                    self._query.run(self._spark),
                    F.lit(ts),
                    self._query.key,
                    self._query.value,
                )
            )
        return reduce(DataFrame.union, snapshots), times

    def _from_history(
        self, times: list[datetime]
    ) -> tuple[DataFrame, list[datetime | None]]:
        """Find the latest snapshot as of each tick in one aggregation, skipping those superseded in earlier batches."""
        self._clock.wait(times[-1])
        snapshots = self._query.snapshots(self._spark)
        ts = F.col("snapshot_ts")
        candidates = snapshots.filter(
            ts.between(self._last_taken, times[-1])
            if self._last_taken
            else ts <= times[-1]
        )
        elapsed = F.unix_micros(ts) - F.unix_micros(F.lit(times[0]))
        tick_index = F.greatest(
            F.ceil(elapsed / duration_micros(self._clock.period)), F.lit(0)
        )
        latest = dict(
            zip(
                *candidates.groupBy(tick_index)
                .agg(F.max(ts))
                .toArrow()
                .to_pydict()
                .values(),
                strict=True,
            )
        )
        snapshot_times = []
        for index in range(len(times)):
            self._last_taken = latest.get(index, self._last_taken)
            snapshot_times.append(self._last_taken)
        return (
            candidates.filter(ts.isin(list(set(snapshot_times) - {None}))),
            snapshot_times,
        )
