"""Jobs that load the append-only event tables and build a lookup table from them."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import parse_iso
from quayside.operators.cells import rows_to_puts
from quayside.operators.stamping import EVENT_SCHEMA, event_columns, messages_as_events
from quayside.sinks.cell_store import CellStore
from quayside.sinks.days import append_by_window_day, append_to_day
from quayside.sinks.fanout import fan_out
from quayside.sinks.quarantine import Quarantine
from quayside.sinks.tables import Table
from quayside.sources.files import Paths, read_lines
from quayside.sources.generated import generate_sequence

# Qualifier and value prefix of the cell that stores the latest message for each key.
MESSAGE_QUALIFIER = "qualifier"
MESSAGE_VALUE_PREFIX = "value_"


def load_text_files(source: Paths, table: Table, load_time: datetime) -> None:
    """Append one timestamped event row per line of text, creating the table if it does not exist."""
    line = F.col("line")
    events = read_lines(table.spark, source).select(
        event_columns(line, line, load_time)
    )
    table.create(EVENT_SCHEMA).append_existing(events)


def load_sequence(
    start: int,
    end: int,
    table: Table,
    day: date,
    load_time: datetime,
    message: str = "test",
) -> None:
    """Append a timestamped event row for each ``seq`` in ``[start, end)``.

    All rows are written to the ``day`` partition, regardless of the load date.
    """
    sequence = generate_sequence(table.spark, start, end)
    append_to_day(
        table,
        sequence.select("seq", *event_columns(F.col("seq"), F.lit(message), load_time)),
        day,
    )


def route_events(
    events: DataFrame, table: Table, window: timedelta, rejects: Quarantine
) -> None:
    """Append each event to the partition for its window's end date. Quarantine events without a valid timestamp."""
    valid_events = rejects.screen(events, _timestamp_reject_reason())
    append_by_window_day(table, valid_events, parse_iso(F.col("event_ts")), window)


def build_event_lookup(events: DataFrame, table: Table, rejects: Quarantine) -> None:
    """Overwrite ``table`` with the latest event and the event count for each ``event_id``.

    Timestamps are compared after applying their UTC offsets. Ties are broken by the greatest message.
    """
    accepted = rejects.screen(
        events,
        F.when(F.col("event_id").isNull(), "no_id").otherwise(
            _timestamp_reject_reason()
        ),
    )
    candidate = F.struct(parse_iso(F.col("event_ts")).alias("event_time"), "message")
    latest = accepted.groupBy("event_id").agg(
        F.max(candidate).alias("newest"), F.count("*").alias("row_count")
    )
    table.replace(latest.select("event_id", "newest.*", "row_count"))


def fan_out_messages(messages: DataFrame, table: Table, store: CellStore) -> None:
    """Append every message to an existing table and upsert it into a cell store, keyed by body.

    The store serves the latest message per body. If the table is missing, the job fails before writing anything.
    """
    table.require()
    value = F.concat(F.lit(MESSAGE_VALUE_PREFIX), F.col("message_id").cast("string"))
    fan_out(
        messages.select("message_id", "body", "publish_ts"),
        lambda df: table.append_existing(messages_as_events(df)),
        lambda df: store.put(
            rows_to_puts(
                df, F.col("body"), F.col("publish_ts"), {MESSAGE_QUALIFIER: value}
            )
        ),
    )


def reconcile_message_sinks(table: Table, store: CellStore) -> DataFrame:
    """Return the table row count, latest event time and current cell value for each ``message`` of a fan-out."""
    per_message = table.read().groupBy("message")
    table_stats = per_message.agg(
        F.count("*").alias("table_rows"), F.max("event_ts").alias("last_event_ts")
    )
    store_cells = store.read_text(MESSAGE_QUALIFIER).select(
        F.col("row_key").alias("message"), "cell_text"
    )
    return table_stats.join(store_cells, "message", "left")


def _timestamp_reject_reason() -> Column:
    event_ts = F.col("event_ts")
    return F.when(event_ts.isNull(), "no_time").when(
        parse_iso(event_ts).isNull(), "bad_time"
    )
