"""Queries that enrich ``topic_messages`` from ``lookup_snapshots`` and measure enrichment quality."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.enrichment import (
    KeyValueMap,
    enrich_as_of,
    enrich_by_window,
    enrich_from_latest,
    with_enriched_text,
)
from quayside.plans.event_tables import build_event_lookup
from quayside.plans.lookup_quality import (
    compute_miss_rates,
    backfill_lookup_misses,
    compute_staleness_by_period,
)
from quayside.queries.events import LATEST_EVENT_PER_ID_SQL
from quayside.queries.lookup_history import MAP_ENTRIES_SQL, SNAPSHOT_TIMES_SQL
from quayside.queries.sql_parts import format_key_value_sql, window_start_sql
from quayside.sources.datasets import read_dataset, read_snapshots
from quayside.sources.lookup_query import key_values
from quayside.streaming.lookups import MESSAGE_WINDOW, REFRESH_PERIOD
from quayside.workspace import Workspace

ENRICHED_TEXT_SQL = format_key_value_sql("body", ", ", "lookup_value")


def window_matches_sql(window_s: int) -> str:
    """Build SQL that assigns each message to a window and left-joins it to that window's lookup snapshot."""
    window_max_ts = (
        f"(window_start + INTERVAL {window_s} SECOND - INTERVAL 1 MICROSECOND)"
    )
    return f"""
    WITH windowed AS (
        SELECT *, {window_start_sql("publish_ts", window_s)} AS window_start,
               {window_start_sql(window_max_ts, 10)} AS refresh_start
        FROM topic_messages),
    chosen AS (
        SELECT {window_start_sql("snapshot_ts", 10)} AS refresh_start, max(snapshot_ts) AS snapshot_ts
        FROM lookup_snapshots GROUP BY refresh_start)
    SELECT windowed.*, chosen.snapshot_ts, lookup_key IS NOT NULL AS matched, lookup_value
    FROM windowed
    LEFT JOIN chosen USING (refresh_start)
    LEFT JOIN ({MAP_ENTRIES_SQL}) maps ON maps.snapshot_ts = chosen.snapshot_ts AND lookup_key = body
    """


def as_of_matches_sql(time_col: str) -> str:
    """Build SQL that left-joins each message to the latest lookup snapshot as of ``time_col``."""
    return f"""
    SELECT message_id, {time_col}, body, times.snapshot_ts, lookup_key IS NOT NULL AS matched, lookup_value,
           {ENRICHED_TEXT_SQL} AS enriched
    FROM topic_messages
    ASOF LEFT JOIN ({SNAPSHOT_TIMES_SQL}) times ON {time_col} >= times.snapshot_ts
    LEFT JOIN ({MAP_ENTRIES_SQL}) maps ON maps.snapshot_ts = times.snapshot_ts AND lookup_key = body
    """


MESSAGES_WITH_LATEST_EVENT_SQL = f"""
SELECT message_id, body, event_id IS NOT NULL AS matched, message AS lookup_value,
       {ENRICHED_TEXT_SQL} AS enriched
FROM topic_messages LEFT JOIN ({LATEST_EVENT_PER_ID_SQL}) ON body = event_id::VARCHAR
"""


def lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message with the text of the latest event whose id matches the message body."""
    workspace = Workspace(spark)
    table = workspace.table("event_lookup")
    build_event_lookup(
        read_dataset(spark, data_dir, "event_rows"), table, workspace.quarantine()
    )
    latest_events = KeyValueMap(
        key_values(table.read(), key="event_id", value="message")
    )
    messages = read_dataset(spark, data_dir, "topic_messages").select(
        "message_id", "body"
    )
    return with_enriched_text(latest_events.enrich(messages))


MESSAGES_WITH_CURRENT_VALUE_SQL = f"""
WITH newest AS (
    SELECT * FROM ({MAP_ENTRIES_SQL}) WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM lookup_snapshots))
SELECT message_id, body, lookup_key IS NOT NULL AS matched, lookup_value, {ENRICHED_TEXT_SQL} AS enriched
FROM topic_messages LEFT JOIN newest ON lookup_key = body
"""


def batch_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message from the latest snapshot."""
    messages, snapshots = _read_messages_and_snapshots(spark, data_dir)
    quarantine = Workspace(spark).quarantine("repeated_keys")
    return with_enriched_text(
        enrich_from_latest(messages.select("message_id", "body"), snapshots, quarantine)
    )


MESSAGES_AS_OF_PUBLISH_TIME_SQL = as_of_matches_sql("publish_ts")


def lookup_enrich_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message from the latest snapshot at or before its publish time (as-of join)."""
    messages, snapshots = _read_messages_and_snapshots(spark, data_dir)
    published_messages = messages.select("message_id", "publish_ts", "body")
    return with_enriched_text(
        enrich_as_of(published_messages, snapshots, F.col("publish_ts"))
    )


MESSAGES_WITH_WINDOW_VALUE_SQL = f"""
SELECT message_id, body, window_start, matched, lookup_value, {ENRICHED_TEXT_SQL} AS enriched
FROM ({window_matches_sql(20)})
"""


def snapshot_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message from the snapshot for the last refresh period of its 20-second window."""
    enriched = enrich_by_window(
        *_read_messages_and_snapshots(spark, data_dir), MESSAGE_WINDOW, REFRESH_PERIOD
    )
    return with_enriched_text(
        enriched.select("message_id", "body", "window_start", "matched", "lookup_value")
    )


MESSAGES_WITH_UNALIGNED_WINDOW_VALUE_SQL = f"""
SELECT message_id, body, window_start, refresh_start, matched, lookup_value FROM ({window_matches_sql(25)})
"""


def snapshot_join_uneven_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot join with 25-second windows, which do not align with the 10-second refresh period."""
    messages, snapshots = _read_messages_and_snapshots(spark, data_dir)
    quarantine = Workspace(spark).quarantine("repeated_keys")
    enriched = enrich_by_window(
        messages, snapshots, timedelta(seconds=25), REFRESH_PERIOD, quarantine
    )
    return enriched.select(
        "message_id", "body", "window_start", "refresh_start", "matched", "lookup_value"
    )


MISS_RATES_SQL = f"""
WITH repeated AS (
    SELECT snapshot_ts, event_id AS body, true AS is_repeated
    FROM lookup_snapshots GROUP BY snapshot_ts, event_id HAVING count(*) > 1)
SELECT window_start, snapshot_ts, count(*) AS message_count, count(*) FILTER (matched) AS hit_count,
       count(is_repeated) AS repeated_key_count, (message_count - hit_count) / message_count AS miss_rate
FROM ({window_matches_sql(20)}) LEFT JOIN repeated USING (snapshot_ts, body)
GROUP BY window_start, snapshot_ts
"""


def lookup_miss_rate_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lookup hit count and miss rate per 20-second window."""
    return compute_miss_rates(
        *_read_messages_and_snapshots(spark, data_dir), MESSAGE_WINDOW, REFRESH_PERIOD
    )


STALE_LOOKUPS_SQL = f"""
WITH maps AS ({MAP_ENTRIES_SQL}), times AS ({SNAPSHOT_TIMES_SQL}),
asked AS (
    SELECT *, {window_start_sql("publish_ts", "period_s")} AS reloaded_at
    FROM (SELECT unnest([10, 30, 60, 300]) AS period_s)
    LEFT JOIN (SELECT *, unnest([10, 30, 60, 300]) AS period_s FROM topic_messages) USING (period_s))
SELECT period_s, count(publish_ts) AS message_count,
       count(*) FILTER (fresh.lookup_key IS DISTINCT FROM cached.lookup_key
                        OR fresh.lookup_value IS DISTINCT FROM cached.lookup_value) AS stale_count
FROM asked
ASOF LEFT JOIN times at_publish ON publish_ts >= at_publish.snapshot_ts
ASOF LEFT JOIN times at_reload ON reloaded_at >= at_reload.snapshot_ts
LEFT JOIN maps fresh ON fresh.snapshot_ts = at_publish.snapshot_ts AND fresh.lookup_key = body
LEFT JOIN maps cached ON cached.snapshot_ts = at_reload.snapshot_ts AND cached.lookup_key = body
GROUP BY period_s
"""


def lookup_refresh_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lookups that would be stale with a refresh period of 10, 30, 60 or 300 seconds."""
    return compute_staleness_by_period(
        *_read_messages_and_snapshots(spark, data_dir), periods_s=[10, 30, 60, 300]
    )


FIRST_DELIVERIES_SQL = """
SELECT * FROM topic_messages QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY delivered_ts) = 1
"""

BACKFILLED_MISSES_SQL = f"""
WITH maps AS ({MAP_ENTRIES_SQL}),
missed AS (
    SELECT message_id, body, publish_ts
    FROM ({FIRST_DELIVERIES_SQL})
    ASOF LEFT JOIN ({SNAPSHOT_TIMES_SQL}) times ON publish_ts >= times.snapshot_ts
    ANTI JOIN maps ON maps.snapshot_ts = times.snapshot_ts AND lookup_key = body
    WHERE body IS NOT NULL)
SELECT message_id, body, publish_ts, snapshot_ts AS repaired_ts, lookup_value
FROM missed ASOF LEFT JOIN maps ON lookup_key = body AND publish_ts < snapshot_ts
"""


def repair_missed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each lookup miss from the first later snapshot that contains its key."""
    return backfill_lookup_misses(*_read_messages_and_snapshots(spark, data_dir))


def _read_messages_and_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "topic_messages"), read_snapshots(
        spark, data_dir
    )
