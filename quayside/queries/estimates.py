"""Approximate and forecasting queries. Their tests check error bounds instead of exact results."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import utc_date
from quayside.operators.deliveries import lag_per_minute
from quayside.operators.key_filter import build_bloom_filter, probe_bloom_filter
from quayside.operators.sketches import (
    build_daily_distinct_sketches,
    find_frequent_values,
    estimate_rolling_distinct,
)
from quayside.operators.uploads import join_to_uploads, select_uploads
from quayside.operators.words import line_length_quantiles
from quayside.plans.bike_forecast import forecast_bikes
from quayside.plans.volume_forecast import DayRange, forecast_volume
from quayside.sources.datasets import read_dataset
from quayside.workspace import Workspace


def approx_distinct_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct play counts from stored daily sketches."""
    table = Workspace(spark).table("daily_play_sketches")
    plays = read_dataset(spark, data_dir, "play_records")
    table.replace(
        build_daily_distinct_sketches(
            plays, utc_date(F.col("date_time")), F.col("play_id")
        )
    )
    estimates = estimate_rolling_distinct(table.read(), days=7)
    return estimates.withColumnsRenamed(
        {"day_distinct": "day_plays", "trailing_distinct": "week_plays"}
    )


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p25, p50, p90, p99 and p99.9 line lengths."""
    return line_length_quantiles(
        read_dataset(spark, data_dir, "text_lines"), [250, 500, 900, 990, 999]
    )


def approx_hot_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: bodies that make up at least 0.15% of messages, enough to overload a lookup or a cell."""
    hot_keys = find_frequent_values(
        read_dataset(spark, data_dir, "topic_messages"), "body", min_share=0.0015
    )
    return hot_keys.withColumnRenamed("count", "estimated_count")


def approx_delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message delivery lag quantiles per minute."""
    return lag_per_minute(read_dataset(spark, data_dir, "topic_messages"))


def approx_lookup_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which message bodies may be lookup keys, using a stored Bloom filter of all snapshot keys."""
    table = Workspace(spark).table("lookup_key_filter")
    table.replace(
        build_bloom_filter(
            read_dataset(spark, data_dir, "lookup_snapshots"), F.col("event_id")
        )
    )
    messages = read_dataset(spark, data_dir, "topic_messages").filter(
        F.col("body").isNotNull()
    )
    body_counts = messages.groupBy("body").agg(F.count("*").alias("message_count"))
    return probe_bloom_filter(body_counts, F.col("body"), table.read())


def forecast_hourly_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly record counts for 2018-11-26 to 28, training on the prior 11 days."""
    workspace = Workspace(spark)
    append_uploads = select_uploads(
        read_dataset(spark, data_dir, "landed_files"), "avro", "append"
    )
    return forecast_volume(
        join_to_uploads(read_dataset(spark, data_dir, "play_records"), append_uploads),
        training=DayRange(date(2018, 11, 15), date(2018, 11, 25)),
        horizon=DayRange(date(2018, 11, 26), date(2018, 11, 28)),
        model=workspace.table("volume_model"),
        scores=workspace.table("volume_scores"),
    )


def forecast_station_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast bike counts per station from 2018-11-25 12:00 UTC, training on earlier readings."""
    workspace = Workspace(spark)
    return forecast_bikes(
        read_dataset(spark, data_dir, "station_feeds"),
        cutoff=datetime(2018, 11, 25, 12, tzinfo=UTC),
        model=workspace.table("bike_model"),
        scores=workspace.table("bike_scores"),
    )
