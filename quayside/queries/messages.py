"""Queries on ``topic_messages``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import window_end, window_start
from quayside.operators.numbering import continue_row_numbers
from quayside.operators.thresholds import filter_above_minimum, compute_minimum
from quayside.plans.event_tables import fan_out_messages, reconcile_message_sinks
from quayside.queries.sql_parts import iso_text_sql, window_start_sql
from quayside.sinks.cell_store import CellStore
from quayside.sources.datasets import read_dataset
from quayside.workspace import Workspace

MIN_PUBLISH_TIME_SQL = "SELECT min(publish_ts) AS minimum FROM topic_messages"


def global_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest message publish time."""
    return compute_minimum(
        read_dataset(spark, data_dir, "topic_messages"), "publish_ts"
    )


MESSAGES_AFTER_FIRST_SNAPSHOT_SQL = """
SELECT *, (SELECT min(snapshot_ts) FROM lookup_snapshots) AS threshold
FROM topic_messages WHERE publish_ts > (SELECT min(snapshot_ts) FROM lookup_snapshots)
"""


def filter_above_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages published after the earliest lookup snapshot."""
    messages = read_dataset(spark, data_dir, "topic_messages")
    return filter_above_minimum(
        messages,
        "publish_ts",
        read_dataset(spark, data_dir, "lookup_snapshots"),
        "snapshot_ts",
    )


MESSAGE_WINDOWS_SQL = f"""
SELECT message_id, publish_ts, {window_start_sql("publish_ts", 20)} AS window_start,
       window_start + INTERVAL 20 SECOND AS window_end
FROM topic_messages
"""


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each delivery to a 20-second tumbling window by publish time."""
    publish_ts = F.col("publish_ts")
    window_size = timedelta(seconds=20)
    return read_dataset(spark, data_dir, "topic_messages").select(
        "message_id",
        publish_ts,
        window_start(publish_ts, window_size).alias("window_start"),
        window_end(publish_ts, window_size).alias("window_end"),
    )


NUMBERED_MESSAGES_SQL = """
SELECT (SELECT coalesce(max(event_id), 0) FROM event_rows)
           + row_number() OVER (ORDER BY publish_ts, message_id, delivered_ts) AS event_id,
       message_id, publish_ts, delivered_ts
FROM topic_messages
"""


def number_appended_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless ids to all deliveries in publish order, continuing from the event table's maximum id."""
    messages = read_dataset(spark, data_dir, "topic_messages").drop("body")
    events = read_dataset(spark, data_dir, "event_rows")
    return continue_row_numbers(
        messages, ["publish_ts", "message_id", "delivered_ts"], events, "event_id"
    )


MESSAGE_SINK_RECONCILIATION_SQL = f"""
SELECT body AS message, count(*) AS table_rows, max({iso_text_sql("publish_ts")}) AS last_event_ts,
       first('value_' || message_id ORDER BY publish_ts DESC, 'value_' || message_id DESC)
           FILTER (body <> '') AS cell_text
FROM topic_messages GROUP BY body
"""


def fanout_table_and_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out all messages to an event table and a cell store, then reconcile the two sinks by message body."""
    workspace = Workspace(spark)
    table = workspace.table("events").create(
        "event_ts string, message string, event_id bigint"
    )
    store = CellStore(workspace.table("cells"))
    fan_out_messages(read_dataset(spark, data_dir, "topic_messages"), table, store)
    return reconcile_message_sinks(table, store)
