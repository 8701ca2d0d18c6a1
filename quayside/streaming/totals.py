"""Streaming jobs that maintain running counts and latest values.

Each table always has one row per key and is hash-partitioned into ``num_buckets`` buckets. A micro-batch overwrites
only the affected buckets. Choose the bucket count for the table's eventual size; it must not change later.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.json_values import json_boolean, json_integer, json_string
from quayside.functions.times import window_index
from quayside.operators.deliveries import window_counts
from quayside.operators.station_feed import station_field, explode_stations
from quayside.operators.words import merge_word_counts, count_words
from quayside.sinks.quarantine import Quarantine
from quayside.sinks.tables import Table
from quayside.sources.streams import line_stream
from quayside.streaming.runner import StreamRunConfig
from quayside.streaming.running_table import IncrementalTable

BUCKET = "bucket"
WINDOW_GROUP = "window_group"
WINDOWS_PER_GROUP = 15


def count_streaming_words(
    folder: str, table: Table, run: StreamRunConfig, num_buckets: int = 16
) -> StreamingQuery:
    """Maintain running word counts for the text files that arrive in ``folder``. Each file is read only once."""
    target = IncrementalTable(table, BUCKET)

    def sum_counts(counts: DataFrame) -> DataFrame:
        return merge_word_counts(counts).withColumn(
            BUCKET, _hash_bucket("word", num_buckets)
        )

    def upsert_counts(lines: DataFrame, load_id: str) -> None:
        target.merge(sum_counts(count_words(lines)), sum_counts, load_id)

    return run.start(line_stream(table.spark, folder), upsert_counts)


def count_messages_per_window(
    messages: DataFrame,
    table: Table,
    run: StreamRunConfig,
    window: timedelta = timedelta(seconds=20),
    num_buckets: int = 8,
) -> StreamingQuery:
    """Maintain total and late delivery counts per window and message body.

    Each partition holds one hash bucket of bodies for a few adjacent windows, so a late message rewrites only one.
    """
    target = IncrementalTable(table, WINDOW_GROUP)
    group = window_index(
        F.col("window_start"), window * WINDOWS_PER_GROUP
    ) * num_buckets + _hash_bucket("body", num_buckets)

    def upsert_counts(batch: DataFrame, load_id: str) -> None:
        target.merge(
            window_counts(batch, window).withColumn(WINDOW_GROUP, group),
            _sum_window_counts,
            load_id,
        )

    return run.start(messages, upsert_counts)


def track_latest_readings(
    lines: DataFrame,
    table: Table,
    rejects: Quarantine,
    run: StreamRunConfig,
    num_buckets: int = 16,
) -> StreamingQuery:
    """Maintain each station's latest reading and reading count. Late data never overwrites a newer reading."""
    target = IncrementalTable(table, BUCKET)

    def merge_readings(readings: DataFrame) -> DataFrame:
        return _merge_station_readings(readings).withColumn(
            BUCKET, _hash_bucket("station_id", num_buckets)
        )

    def upsert_readings(batch: DataFrame, load_id: str) -> None:
        readings = explode_stations(
            batch.select("fetched_ts", "line_id", "line"),
            json_string(station_field("id")).alias("station_id"),
            json_integer(station_field("bikes")).alias("bikes"),
            json_boolean(station_field("ok")).alias("is_ok"),
            F.lit(1).cast("bigint").alias("reading_count"),
            rejects=rejects,
            load_id=load_id,
        )
        target.merge(
            merge_readings(readings.filter(F.col("station_id").isNotNull())),
            merge_readings,
            load_id,
        )

    return run.start(lines, upsert_readings)


def _hash_bucket(key_col: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(num_buckets))


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "window_end", "body", WINDOW_GROUP).agg(
        F.sum("message_count").alias("message_count"),
        F.sum("late_count").alias("late_count"),
    )


def _merge_station_readings(readings: DataFrame) -> DataFrame:
    latest_reading = F.max(
        F.struct("fetched_ts", "line_id", "station_pos", "bikes", "is_ok")
    ).alias("newest")
    merged = readings.groupBy("station_id").agg(
        latest_reading, F.sum("reading_count").alias("reading_count")
    )
    return merged.select("station_id", "newest.*", "reading_count")
