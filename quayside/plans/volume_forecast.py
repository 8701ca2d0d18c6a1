"""Forecast hourly record volume to help detect missing or duplicate loads.

The model is the mean count for each hour of the day over the *normal* training days. Outlier days with
roughly half or double the usual volume are excluded so that past incidents do not mask new ones.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import utc_date, window_index, window_start
from quayside.operators.joins import lookup_join
from quayside.scratch import materialize
from quayside.sinks.tables import Table

logger = logging.getLogger(__name__)

HOUR = timedelta(hours=1)

# A day is normal if its total is between these multiples of the median daily total.
NORMAL_DAY_RANGE = (0.55, 1.8)
# Below this fraction of normal days, irregular loads are considered typical and no days are excluded.
MIN_NORMAL_FRACTION = 0.8


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC dates from ``first`` to ``last``."""

    first: date
    last: date

    def holds(self, timestamp: Column) -> Column:
        """Return whether the timestamp's UTC date is within the range."""
        return utc_date(timestamp).between(self.first, self.last)


def forecast_volume(
    records: DataFrame,
    training: DayRange,
    horizon: DayRange,
    model: Table,
    scores: Table,
) -> DataFrame:
    """Return ``actual_count`` and ``expected_count`` for every hour of ``horizon``.

    The model is fitted on ``training`` only. Overwrites ``model`` with the fitted profile, and ``scores`` with
    the mean absolute errors of the model and the baseline (the unfiltered mean per hour of day).
    """
    full_range = DayRange(
        min(training.first, horizon.first), max(training.last, horizon.last)
    )
    hourly_counts = materialize(count_records_per_hour(records, full_range))
    hour_start = F.col("hour_start")
    model.replace(fit_profile(hourly_counts.filter(training.holds(hour_start))))
    horizon_counts = hourly_counts.filter(horizon.holds(hour_start)).withColumn(
        "hour_of_day", _hour_of_day()
    )
    forecast = lookup_join(horizon_counts, model.read(), ["hour_of_day"])
    scores.replace(
        forecast.agg(
            F.avg(F.abs(F.col("expected_count") - F.col("actual_count"))).alias(
                "model_mae"
            ),
            F.avg(F.abs(F.col("baseline_count") - F.col("actual_count"))).alias(
                "baseline_mae"
            ),
        )
    )
    logger.info("Hourly volume forecast: %s", scores.read().first())
    return forecast.select("hour_start", "actual_count", "expected_count")


def count_records_per_hour(records: DataFrame, days: DayRange) -> DataFrame:
    """Return the ``actual_count`` of records for every hour in ``days``, including hours with no records."""
    start, end = (
        datetime.combine(day, time(), UTC)
        for day in (days.first, days.last + timedelta(days=1))
    )
    epoch_seconds = records.sparkSession.range(
        int(start.timestamp()), int(end.timestamp()), HOUR.seconds
    )
    hour_spine = epoch_seconds.select(
        F.timestamp_seconds("id").alias("hour_start"), F.lit(0).alias("records")
    )
    event_ts = F.col("date_time")
    record_hours = records.filter((event_ts >= start) & (event_ts < end)).select(
        window_start(event_ts, HOUR), F.lit(1)
    )
    return (
        hour_spine.union(record_hours)
        .groupBy("hour_start")
        .agg(F.sum("records").alias("actual_count"))
    )


def fit_profile(hourly_counts: DataFrame) -> DataFrame:
    """Compute the model's ``expected_count`` and the unfiltered ``baseline_count`` for each ``hour_of_day``."""
    counts_with_day = hourly_counts.withColumn("day", utc_date(F.col("hour_start")))
    daily_totals = counts_with_day.groupBy("day").agg(
        F.sum("actual_count").alias("total")
    )
    median = daily_totals.agg(F.median("total")).first()[0]
    low, high = (median * factor for factor in NORMAL_DAY_RANGE)
    day_flags = daily_totals.select(
        "day", F.col("total").between(low, high).alias("ordinary")
    )
    count = F.col("actual_count")
    is_normal = F.col("ordinary")
    is_mostly_normal = F.avg(is_normal.cast("int")) >= MIN_NORMAL_FRACTION
    per_hour_of_day = counts_with_day.join(day_flags, "day").groupBy(
        _hour_of_day().alias("hour_of_day")
    )
    return per_hour_of_day.agg(
        F.when(is_mostly_normal, F.avg(F.when(is_normal, count)))
        .otherwise(F.avg(count))
        .alias("expected_count"),
        F.avg(count).alias("baseline_count"),
    )


def _hour_of_day() -> Column:
    return F.pmod(window_index(F.col("hour_start"), HOUR), F.lit(24)).cast("int")
