"""Build rows in the three-column event schema that loads use to record the data they process."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import iso_text

# The event row schema and the exclusive upper bound for generated event IDs.
EVENT_SCHEMA = "event_id bigint, message string, event_ts string"
EVENT_ID_RANGE = 1000


def event_columns(
    row_key: Column, message: Column, load_time: datetime
) -> list[Column]:
    """Return columns for a pseudo-random ``event_id`` below 1000, the ``message`` and the load time as a string.

    The ID is a hash of ``row_key`` and the load time rather than a random number, so a retried task
    writes the same rows. IDs are not unique.
    """
    event_ts = iso_text(F.lit(load_time))
    event_id = F.pmod(F.xxhash64(row_key, event_ts), F.lit(EVENT_ID_RANGE))
    return [
        event_id.alias("event_id"),
        message.alias("message"),
        event_ts.alias("event_ts"),
    ]


def messages_as_events(messages: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one event row per delivery, with its publish time as ``event_ts``, followed by any ``extra_columns``."""
    return messages.select(
        F.col("message_id").alias("event_id"),
        F.col("body").alias("message"),
        iso_text(F.col("publish_ts")).alias("event_ts"),
        *extra_columns,
    )
