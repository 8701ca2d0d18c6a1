"""Archived datasets used by the built-in queries, stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.files import read_parquet
from quayside.sources.lookup_query import as_snapshots

DATASET_SCHEMAS = {
    "topic_messages": "message_id bigint, body string, publish_ts timestamp, delivered_ts timestamp",
    "lookup_snapshots": "snapshot_ts timestamp, event_id string, event_ts string",
    "event_rows": "event_id bigint, message string, event_ts string",
    "landed_files": (
        "file_id bigint, uri string, file_kind string, landed_ts timestamp, write_mode string, "
        "target_day date, schema_name string"
    ),
    "play_records": "file_id bigint, play_id string, date_time timestamp, play_event string",
    "csv_lines": "file_id bigint, line_no bigint, line string",
    "schema_files": "schema_name string, schema_json string",
    "station_feeds": "line_id bigint, fetched_ts timestamp, line string",
    "text_lines": "line_id bigint, file_name string, line string",
    "cell_puts": (
        "row_key binary, cell_family string, qualifier string, cell_value binary, cell_version bigint, "
        "received_ts timestamp"
    ),
    "cell_deletes": "row_key binary, delete_version bigint, received_ts timestamp",
    "service_requests": "request_id bigint, requested_ts timestamp, url string",
    "service_replies": (
        "url string, attempt int, status_code int, reply_body string, redirect_url string, latency_ms int"
    ),
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from an archive directory using its declared schema."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", DATASET_SCHEMAS[name])


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived snapshots of the ``event_id`` to ``event_ts`` lookup, formatted for the snapshot operators."""
    snapshots_df = read_dataset(spark, data_dir, "lookup_snapshots")
    return as_snapshots(
        snapshots_df, F.col("snapshot_ts"), key="event_id", value="event_ts"
    )
