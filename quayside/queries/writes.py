"""Queries that write a dataset using each supported write strategy and read back the result."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import url_host
from quayside.operators.backlog import split_into_batches
from quayside.queries.sql_parts import window_start_sql
from quayside.sinks import days
from quayside.sinks.fanout import fan_out
from quayside.sinks.files import write_parquet_files
from quayside.sources.datasets import read_dataset
from quayside.sources.files import read_parquet
from quayside.workspace import Workspace

ALL_PLAYS_SQL = "SELECT * FROM play_records"


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the play records using the schema embedded in their Parquet files."""
    return read_parquet(spark, f"{data_dir}/play_records.parquet")


ALL_MESSAGES_SQL = "SELECT * FROM topic_messages"


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the messages to Parquet files with microsecond timestamps."""
    output_dir = Workspace(spark).path("messages")
    write_parquet_files(read_dataset(spark, data_dir, "topic_messages"), output_dir)
    return read_parquet(spark, output_dir)


ALL_EVENTS_SQL = "SELECT * FROM event_rows"


def append_create_if_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the event rows in two batches, creating the table on the first write."""
    table = Workspace(spark).table("events")
    for batch_df in split_into_batches(
        read_dataset(spark, data_dir, "event_rows"), "event_id"
    ):
        table.append(batch_df)
    return table.read()


EVENTS_IN_TABLE_ORDER_SQL = (
    "SELECT event_ts, NULL::VARCHAR AS origin, message, event_id FROM event_rows"
)


def append_create_never(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append event rows by column name to an existing table with a different column order and an extra column."""
    table = (
        Workspace(spark)
        .table("events")
        .create("event_ts string, origin string, message string, event_id bigint")
    )
    table.append_existing(read_dataset(spark, data_dir, "event_rows"))
    return table.read()


MESSAGES_BY_WINDOW_DAY_SQL = f"""
SELECT *, ({window_start_sql("publish_ts", 7 * 60)} + INTERVAL 7 MINUTE - INTERVAL 1 MICROSECOND)::DATE
              AS partition_day
FROM topic_messages
"""


def append_routed_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each message to the partition for the day its 7-minute window ends."""
    table = Workspace(spark).table("messages")
    messages_df = read_dataset(spark, data_dir, "topic_messages")
    days.append_by_window_day(
        table, messages_df, F.col("publish_ts"), timedelta(minutes=7)
    )
    return table.read()


EVENTS_IN_NAMED_DAY_SQL = """
SELECT *, DATE '2018-11-18' AS partition_day, 'events$20181118' AS destination FROM event_rows
"""


def append_named_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all event rows to the 2018-11-18 partition."""
    table = Workspace(spark).table("events")
    days.append_to_day(
        table, read_dataset(spark, data_dir, "event_rows"), date(2018, 11, 18)
    )
    return days.read_with_destination(table)


EVENTS_BY_LOAD_DAY_SQL = "SELECT *, DATE '2018-11-29' AS ingestion_day FROM event_rows"


def append_ingestion_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all event rows by ingestion date, using a load time just after midnight UTC on 2018-11-29."""
    table = Workspace(spark).table("events")
    load_time = datetime(2018, 11, 29, 0, 5, tzinfo=UTC)
    days.append_by_load_day(
        table, read_dataset(spark, data_dir, "event_rows"), load_time
    )
    return table.read()


PLAYS_BY_EVENT_DAY_SQL = "SELECT *, date_time::DATE AS partition_day FROM play_records"


def write_day_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the play records partitioned by event date."""
    table = Workspace(spark).table("plays")
    days.append_by_event_day(
        table, read_dataset(spark, data_dir, "play_records"), F.col("date_time")
    )
    return table.read()


PLAYS_WITH_ONE_DAY_DEDUPLICATED_SQL = f"""
WITH plays AS ({PLAYS_BY_EVENT_DAY_SQL})
SELECT * FROM plays WHERE partition_day IS DISTINCT FROM DATE '2018-11-25'
UNION ALL
SELECT DISTINCT * FROM plays WHERE partition_day = DATE '2018-11-25'
"""


def overwrite_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the play records by day, then overwrite the 2018-11-25 partition with its deduplicated rows."""
    table = Workspace(spark).table("plays")
    day = date(2018, 11, 25)
    days.append_by_event_day(
        table, read_dataset(spark, data_dir, "play_records"), F.col("date_time")
    )
    days.overwrite_day_partitions(
        table, table.read().filter(F.col(days.PARTITION_DAY) == day).distinct(), [day]
    )
    return table.read()


REQUESTS_WITH_HOSTS_SQL = """
SELECT request_id, requested_ts,
       coalesce(translate(regexp_extract(url, '^[hH][tT][tT][pP][sS]?://([^/:?#]*)', 1),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host
FROM service_requests
"""


def write_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write request timestamps to a table and hosts to Parquet files, then join the two outputs."""
    workspace = Workspace(spark)
    table = workspace.table("request_times")
    hosts_dir = workspace.path("request_hosts")
    fan_out(
        read_dataset(spark, data_dir, "service_requests"),
        lambda df: table.append(df.select("request_id", "requested_ts")),
        lambda df: write_parquet_files(
            df.select("request_id", url_host(df.url).alias("host")), hosts_dir
        ),
    )
    return table.read().join(read_parquet(spark, hosts_dir), "request_id", "full")
