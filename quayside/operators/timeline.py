"""As-of joins and previous-value lookups that avoid sorting or scanning the full history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import shift_timestamp, window_index, window_start
from quayside.operators.joins import (
    IN_SAMPLE,
    LookupTable,
    distinct_with_sample,
    lookup_join,
)
from quayside.operators.sizing import row_size_bytes
from quayside.scratch import materialize_observed
from quayside.session import sql_setting

_SEARCH_BUCKET_SIZE = timedelta(minutes=1)
_RECENT_LOOKBACK = timedelta(hours=1)


@dataclass(frozen=True)
class TimestampedRows:
    """Materialized ``rows`` with timestamp arrays (``instants``) and their literal bounds, ``first`` and ``last``."""

    rows: DataFrame
    instants: Column
    first: Column
    last: Column
    rows_bytes: int
    instants_bytes: int

    @classmethod
    def store(cls, df: DataFrame, timestamps: Column) -> TimestampedRows:
        """Materialize ``df``, collecting size metrics and the range of its ``timestamps`` arrays in the same pass."""
        materialized, metrics = materialize_observed(
            df,
            first=F.unix_micros(F.min(F.array_min(timestamps))),
            last=F.unix_micros(F.max(F.array_max(timestamps))),
            rows_bytes=F.sum(row_size_bytes(df)),
            instants_bytes=F.sum(
                F.array_size(timestamps)
                * row_size_bytes(df.select(F.explode(timestamps)))
            ),
        )
        first, last = (
            F.timestamp_micros(F.lit(metrics[bound]).cast("bigint"))
            for bound in ("first", "last")
        )
        return cls(
            materialized,
            timestamps,
            first,
            last,
            metrics["rows_bytes"] or 0,
            metrics["instants_bytes"] or 0,
        )

    def pick_from(self, history: DataFrame, time_col: str) -> DataFrame:
        """Semi-join ``history`` to the stored timestamps, pruning the scan to their range."""
        timestamps = self.rows.select(F.explode(self.instants).alias(time_col))
        history_in_range = history.filter(
            F.col(time_col).between(self.first, self.last)
        )
        return lookup_join(
            history_in_range, timestamps, [time_col], "left_semi", self.instants_bytes
        )


class AsOfIndex:
    """Matches each row of ``df`` to the latest ``history`` timestamp at or before its ``event_time``.

    This as-of join needs neither a range join nor a sort of ``df``. For each one-minute bucket in ``df``, the index
    holds the history timestamps within it and the latest one before it. Rows join to the index on their bucket.

    The pass that finds the buckets also draws the sample that joins use to detect skewed keys. List any columns a
    later join needs from that sample in ``sampled``. If known, pass the typical interval between history
    timestamps as ``spacing`` to scan less history.
    """

    def __init__(
        self,
        df: DataFrame,
        event_time: Column,
        history: DataFrame,
        history_time_col: str,
        sampled: Sequence[str] = (),
        spacing: timedelta | None = None,
    ) -> None:
        self._rows = df
        self._time = event_time
        self._history = history
        self._instant = history_time_col
        bucketed = df.select(
            _time_bucket(event_time), event_time.alias("_time"), *sampled
        )
        summary = TimestampedRows.store(
            distinct_with_sample(bucketed, ["_slot"]), F.array("_slot")
        )
        self._sample = summary.rows.filter(IN_SAMPLE).drop(IN_SAMPLE)
        requested_buckets = (
            summary.rows.filter(~F.col(IN_SAMPLE)).select("_slot").dropna()
        )
        candidates = _get_candidate_timestamps(
            history.select(F.col(history_time_col).alias("_instant")), summary, spacing
        ).distinct()
        buckets = (
            candidates.select("_instant", _time_bucket(F.col("_instant")))
            .unionByName(requested_buckets, allowMissingColumns=True)
            .groupBy("_slot")
            .agg(
                F.collect_list("_instant").alias("_within"),
                F.bool_or(F.isnull("_instant")).alias("_asked"),
            )
        )
        index = (
            with_previous_value(buckets, [], "_slot", F.array_max("_within"), "_before")
            .filter("_asked")
            .drop("_asked")
        )
        self._index = TimestampedRows.store(
            index, F.array_append("_within", F.col("_before"))
        )
        self._by_slot = LookupTable(self._index.rows, ["_slot"], self._index.rows_bytes)

    def matched_rows(self) -> DataFrame:
        """Return the input rows with their as-of timestamp, which is null for rows that predate the history."""
        return self._matched(self._rows, self._time)

    def matched_sample(self) -> DataFrame:
        """Return the ``sampled`` columns and as-of timestamp for the sample, without rescanning the input."""
        return self._matched(self._sample.drop("_slot"), F.col("_time")).drop("_time")

    def history_in_use(self) -> DataFrame:
        """Return the history rows in effect during the input's one-minute buckets."""
        return self._index.pick_from(self._history, self._instant)

    def _matched(self, df: DataFrame, event_time: Column) -> DataFrame:
        indexed = self._by_slot.join(
            df.select("*", _time_bucket(event_time)), sample=self._sample
        )
        latest_in_bucket = F.array_max(
            F.filter("_within", lambda candidate: candidate <= event_time)
        )
        return indexed.select(
            *df.columns, F.coalesce(latest_in_bucket, "_before").alias(self._instant)
        )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the last non-null ``value`` from earlier rows with the same non-null ``keys`` as ``output_col``.

    The window is partitioned by key and day to limit each sort. Values carry across days through a second
    window over one row per day, so its size is bounded by the number of days even without keys.
    """

    def get_previous_non_null(
        column: Column, partition_by: Sequence[str], order_by: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(column, ignorenulls=True).over(window)

    daily_keys = [*keys, "_day"]
    with_day = df.withColumn("_day", window_index(F.col(time_col), timedelta(days=1)))
    last_of_day = F.max_by(value, F.when(value.isNotNull(), F.col(time_col)))
    closing_values = with_day.groupBy(daily_keys).agg(last_of_day.alias("_last"))
    opening_values = closing_values.select(
        *daily_keys,
        get_previous_non_null(F.col("_last"), keys, "_day").alias("_inherited"),
    )
    intraday = with_day.withColumn(
        "_same_day", get_previous_non_null(value, daily_keys, time_col)
    )
    return intraday.join(opening_values, daily_keys, "left").select(
        *df.columns, F.coalesce("_same_day", "_inherited").alias(output_col)
    )


def _time_bucket(timestamp: Column) -> Column:
    return window_start(timestamp, _SEARCH_BUCKET_SIZE).alias("_slot")


def _get_candidate_timestamps(
    timestamps: DataFrame, buckets: TimestampedRows, spacing: timedelta | None
) -> DataFrame:
    """Return timestamps that could match the buckets, scanning older history only if the lookbacks find no match."""
    timestamp = F.col("_instant")
    candidates = timestamps.filter(
        timestamp < shift_timestamp(buckets.last, _SEARCH_BUCKET_SIZE)
    )
    # Look back twice the spacing to tolerate a slightly late timestamp.
    lookbacks = (
        [2 * spacing, _RECENT_LOOKBACK]
        if spacing and 2 * spacing < _RECENT_LOOKBACK
        else [_RECENT_LOOKBACK]
    )
    for lookback in lookbacks:
        recent = candidates.filter(
            timestamp >= shift_timestamp(buckets.first, -lookback)
        )
        if _has_rows(recent.filter(timestamp <= buckets.first)):
            return recent
    return candidates


def _has_rows(df: DataFrame) -> bool:
    """Check whether a selective filter matches any row. Few partitions can match, so start the scan on all cores."""
    spark = df.sparkSession
    with sql_setting(
        spark,
        "spark.sql.limit.initialNumPartitions",
        str(spark.sparkContext.defaultParallelism),
    ):
        return bool(df.select().take(1))
