"""Deduplication and delivery metrics for topic messages, which may arrive late or more than once."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import window_end, window_start
from quayside.operators.sketches import approx_quantiles

LAG_PERCENTILES = [50, 95, 99]


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``, keeping the earliest delivery."""
    earliest = F.min(F.struct("delivered_ts", "publish_ts", "body")).alias("first")
    deduplicated_df = messages.groupBy("message_id").agg(earliest)
    return deduplicated_df.select(
        "message_id", "first.body", "first.publish_ts", "first.delivered_ts"
    )


def window_counts(messages: DataFrame, window: timedelta) -> DataFrame:
    """Count total and late deliveries per publish-time window and body. Late means at or after the window end."""
    start = window_start(F.col("publish_ts"), window)
    end = window_end(F.col("publish_ts"), window)
    return messages.groupBy(
        start.alias("window_start"), end.alias("window_end"), "body"
    ).agg(
        F.count("*").alias("message_count"),
        F.count_if(F.col("delivered_ts") >= end).alias("late_count"),
    )


def lag_per_minute(messages: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Compute the exact maximum and approximate percentiles of delivery lag per minute of publish time."""
    lag = F.unix_micros("delivered_ts") - F.unix_micros("publish_ts")
    minute = window_start(F.col("publish_ts"), timedelta(minutes=1))
    summary = messages.groupBy(minute.alias("minute_start")).agg(
        F.count("*").alias("message_count"),
        F.max(lag).alias("max_lag_us"),
        approx_quantiles(
            lag, [percent / 100 for percent in LAG_PERCENTILES], rank_error
        ).alias("lags"),
    )
    percentiles = {
        f"p{percent}_lag_us": F.get("lags", index)
        for index, percent in enumerate(LAG_PERCENTILES)
    }
    return summary.withColumns(percentiles).drop("lags")
