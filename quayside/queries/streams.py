"""Queries that run a stream to completion and return its stored output."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import window_start
from quayside.operators.transport import RecordedTransport
from quayside.plans.compaction import archive_completed_days
from quayside.queries.lookup_history import MAP_ENTRIES_SQL, SNAPSHOT_TIMES_SQL
from quayside.queries.services import MESSAGE_SQL
from quayside.queries.sql_parts import iso_text_sql, window_start_sql
from quayside.scratch import materialize
from quayside.sinks.tables import LOAD_ID
from quayside.sources.datasets import read_dataset
from quayside.sources.lookup_query import LookupQuery
from quayside.sources.streams import TickClock, dataset_stream
from quayside.streaming.ingestion import append_by_publish_date
from quayside.streaming.lookups import REFRESH_PERIOD, LookupConfig
from quayside.streaming.reloads import publish_map_per_tick, run_on_ticks
from quayside.streaming.runner import StreamRunConfig
from quayside.streaming.service import ServiceSinks, enrich_requests, retry_dead_letters
from quayside.workspace import Workspace


def build_event_time_lookup(
    workspace: Workspace, snapshots_df: DataFrame
) -> LookupConfig:
    """Build the ``event_id`` to ``event_ts`` lookup, backed by a query over ``lookup_snapshots`` rows."""
    sql = f"SELECT snapshot_ts, event_id, event_ts FROM {workspace.view('lookup_snapshots', snapshots_df)}"
    query = LookupQuery(sql, key="event_id", value="event_ts", taken_at="snapshot_ts")
    return LookupConfig(query, workspace.quarantine("repeated_keys"), REFRESH_PERIOD)


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivered messages into a table unchanged and return its rows."""
    workspace = Workspace(spark)
    table = workspace.table("messages")
    run_config = StreamRunConfig(workspace.path("checkpoint"))
    run_config.start(
        dataset_stream(spark, data_dir, "topic_messages"), table.append_once
    ).awaitTermination()
    return table.read().drop(LOAD_ID)


EVENTS_BY_PUBLICATION_DAY_SQL = f"""
SELECT message_id AS event_id, body AS message, {iso_text_sql("publish_ts")} AS event_ts,
       publish_ts::DATE AS partition_day
FROM topic_messages
"""


def seal_streamed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into daily partitions, archive every partition, and return the archived events."""
    workspace = Workspace(spark)
    streamed_table = workspace.table("streamed_events")
    archive_table = workspace.table("sealed_events")
    messages_df = dataset_stream(spark, data_dir, "topic_messages")
    append_by_publish_date(
        messages_df, streamed_table, StreamRunConfig(workspace.path("checkpoint"))
    ).awaitTermination()
    archive_completed_days(streamed_table, archive_table)
    return archive_table.read()


OUTCOMES_AFTER_RETRY_SQL = f"""
SELECT request_id, requested_ts, url, {MESSAGE_SQL} AS message, status_code
FROM (SELECT *, unnest([1, 2]) AS attempt FROM service_requests) LEFT JOIN service_replies USING (url, attempt)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY status_code IS NULL, attempt) = 1
"""


def service_replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome after retrying the stream's dead letters once."""
    workspace = Workspace(spark)
    sinks = ServiceSinks(
        workspace.table("calls"),
        workspace.table("replies"),
        workspace.table("dead_letters"),
    )
    transport = RecordedTransport(read_dataset(spark, data_dir, "service_replies"))
    requests_df = dataset_stream(spark, data_dir, "service_requests")
    enrich_requests(
        requests_df, transport, sinks, StreamRunConfig(workspace.path("checkpoint"))
    ).awaitTermination()
    retry_dead_letters(transport, sinks)
    return sinks.replies.read().drop(LOAD_ID).unionByName(sinks.unanswered())


REQUESTS_PER_TICK_SQL = f"""
WITH minutes AS (SELECT {window_start_sql("requested_ts", 60)} AS tick_ts FROM service_requests),
ticks AS (SELECT unnest(generate_series(min(tick_ts), max(tick_ts), INTERVAL 1 MINUTE)) AS tick_ts FROM minutes)
SELECT row_number() OVER (ORDER BY ticks.tick_ts) - 1 AS tick, ticks.tick_ts,
       count(minutes.tick_ts) AS request_count
FROM ticks LEFT JOIN minutes ON minutes.tick_ts = ticks.tick_ts GROUP BY ticks.tick_ts
"""


def stream_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one tick per minute from the first request to the last, each with its request count.

    The backlog is processed in micro-batches that each cover four hours.
    """
    workspace = Workspace(spark)
    period = timedelta(minutes=1)
    table = workspace.table("ticks").create_for_loads(
        "tick bigint, tick_ts timestamp, request_count bigint"
    )
    tick_ts = window_start(F.col("requested_ts"), period).alias("tick_ts")
    requests_df = read_dataset(spark, data_dir, "service_requests")
    counts_df = materialize(
        requests_df.groupBy(tick_ts).agg(F.count("*").alias("request_count"))
    )
    first_ts, last_ts = counts_df.agg(
        F.unix_seconds(F.min("tick_ts")), F.unix_seconds(F.max("tick_ts"))
    ).first()

    def write_batch(ticks_df: DataFrame, load_id: str) -> None:
        table.append_once(
            ticks_df.join(counts_df, "tick_ts", "left").fillna(0), load_id
        )

    if first_ts is not None:
        tick_count = timedelta(seconds=last_ts - first_ts) // period + 1
        clock = TickClock(
            datetime.fromtimestamp(first_ts, UTC),
            period,
            tick_count,
            ticks_per_batch=240,
        )
        run_on_ticks(spark, clock, workspace.path("checkpoint"), write_batch)
    return table.read().drop(LOAD_ID)


MAP_PER_TICK_SQL = f"""
WITH ticks AS (
    SELECT tick, TIMESTAMPTZ '2018-11-24 23:50:10Z' + to_seconds(10 * tick) AS tick_ts FROM range(120) t(tick))
SELECT tick, tick_ts, lookup_key, lookup_value
FROM ticks
ASOF JOIN ({SNAPSHOT_TIMES_SQL}) ON tick_ts >= snapshot_ts
JOIN ({MAP_ENTRIES_SQL}) USING (snapshot_ts)
"""


def lookup_reload_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup map for each of 120 ticks at ten-second intervals from 2018-11-24 23:50:10 UTC."""
    workspace = Workspace(spark)
    maps_table = workspace.table("maps")
    lookup = build_event_time_lookup(
        workspace, read_dataset(spark, data_dir, "lookup_snapshots")
    )
    start = datetime(2018, 11, 24, 23, 50, 10, tzinfo=UTC)
    clock = TickClock(start, lookup.refresh, count=120, ticks_per_batch=60)
    publish_map_per_tick(
        lookup.query, clock, maps_table, lookup.repeats, workspace.path("checkpoint")
    )
    return maps_table.read().drop(LOAD_ID)
