"""Queries that generate, route and aggregate event rows."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.stamping import event_columns
from quayside.plans.event_tables import build_event_lookup, load_sequence, route_events
from quayside.queries.sql_parts import window_start_sql
from quayside.sinks.days import read_with_destination
from quayside.sources.datasets import read_dataset
from quayside.sources.generated import generate_sequence
from quayside.sources.lookup_query import LookupQuery
from quayside.workspace import Workspace

EVENT_POSITIONS_SQL = "SELECT row_number() OVER () - 1 AS seq FROM event_rows"


def source_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate consecutive integers starting at 0, one per event row."""
    return generate_sequence(
        spark, 0, read_dataset(spark, data_dir, "event_rows").count()
    )


def sequence_to_named_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two sequences, each the size of ``event_rows``, into the 2018-11-18 partition on later load dates."""
    row_count = read_dataset(spark, data_dir, "event_rows").count()
    table = Workspace(spark).table("event_log")
    day = date(2018, 11, 18)
    load_sequence(
        0, row_count, table, day, load_time=datetime(2018, 11, 19, 10, tzinfo=UTC)
    )
    load_sequence(
        row_count,
        2 * row_count,
        table,
        day,
        load_time=datetime(2018, 11, 20, 10, tzinfo=UTC),
    )
    return read_with_destination(table)


def stamp_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each text line to an event row with a load time on 2018-11-18."""
    event_cols = event_columns(
        F.col("line_id"),
        F.col("line"),
        load_time=datetime(2018, 11, 18, 10, tzinfo=UTC),
    )
    return read_dataset(spark, data_dir, "text_lines").select("line_id", *event_cols)


TIMESTAMPED_EVENTS_SQL = r"""
SELECT *, TRY_CAST(event_ts AS TIMESTAMPTZ) AS event_time
FROM event_rows
WHERE regexp_full_match(
          event_ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
  AND event_time IS NOT NULL
"""

EVENTS_BY_WINDOW_DAY_SQL = f"""
SELECT event_id, message, event_ts,
       ({window_start_sql("event_time", 7 * 3600)} + INTERVAL 7 HOUR - INTERVAL 1 MICROSECOND)::DATE
           AS partition_day,
       'event_log$' || strftime(partition_day, '%Y%m%d') AS destination
FROM ({TIMESTAMPED_EVENTS_SQL})
"""


def route_rows_by_window_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each event to a day partition by the max timestamp of its 7-hour window and return the event log."""
    workspace = Workspace(spark)
    table = workspace.table("event_log")
    route_events(
        read_dataset(spark, data_dir, "event_rows"),
        table,
        timedelta(hours=7),
        workspace.quarantine(),
    )
    return read_with_destination(table)


LATEST_EVENT_PER_ID_SQL = f"""
SELECT event_id, event_time, message, count(*) OVER (PARTITION BY event_id) AS row_count
FROM ({TIMESTAMPED_EVENTS_SQL})
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time DESC, message DESC NULLS LAST) = 1
"""


def event_rows_to_unique_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events into a lookup table, keeping the latest event per id."""
    workspace = Workspace(spark)
    table = workspace.table("event_lookup")
    build_event_lookup(
        read_dataset(spark, data_dir, "event_rows"), table, workspace.quarantine()
    )
    return table.read()


EVENT_KEY_VALUES_SQL = """
SELECT event_id::VARCHAR AS lookup_key, event_ts AS lookup_value FROM event_rows WHERE event_id IS NOT NULL
"""


def query_to_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query event ids and timestamps with SQL and return them as string key-value pairs."""
    events_view = Workspace(spark).view(
        "event_rows", read_dataset(spark, data_dir, "event_rows")
    )
    query = LookupQuery(
        f"SELECT event_id, event_ts FROM {events_view}",
        key="event_id",
        value="event_ts",
    )
    return query.key_values(spark)


EVENTS_PER_ID_SQL = """
SELECT event_id, count(*) AS row_count, max(event_ts) AS event_ts FROM event_rows GROUP BY event_id
"""


def source_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a custom SQL query that returns the event count and maximum timestamp string per id."""
    events_view = Workspace(spark).view(
        "event_rows", read_dataset(spark, data_dir, "event_rows")
    )
    sql = f"SELECT event_id, count(*) AS row_count, max(event_ts) AS event_ts FROM {events_view} GROUP BY ALL"
    return LookupQuery(sql, key="event_id", value="event_ts").run(spark)
