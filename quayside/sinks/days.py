"""Tables partitioned by day: the ways to choose a row's day, and to append to or replace days."""

import re
from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import partition_name, utc_date, window_last_instant
from quayside.sinks.tables import PartitionValue, Table

PARTITION_DAY = "partition_day"
INGESTION_DAY = "ingestion_day"
SALT_BUCKETS_PER_PARTITION = 8


def append_by_day(
    table: Table, df: DataFrame, day: Column, partition_col: str = PARTITION_DAY
) -> None:
    """Append rows partitioned by ``day``, creating the table if needed. Null days go to the null partition."""
    table.append(
        cluster_by_partition(df.withColumn(partition_col, day), partition_col),
        [partition_col],
    )


def append_by_event_day(table: Table, df: DataFrame, event_time: Column) -> None:
    """Append rows partitioned by the UTC date of ``event_time``."""
    append_by_day(table, df, utc_date(event_time))


def append_by_load_day(
    table: Table, df: DataFrame, load_time: Column | datetime
) -> None:
    """Append rows to the ``ingestion_day`` partition for ``load_time``. A constant datetime avoids a shuffle."""
    if isinstance(load_time, datetime):
        append_to_day(table, df, load_time.astimezone(UTC).date(), INGESTION_DAY)
    else:
        append_by_day(table, df, utc_date(load_time), INGESTION_DAY)


def append_by_window_day(
    table: Table, df: DataFrame, event_time: Column, window_duration: timedelta
) -> None:
    """Append rows partitioned by the UTC date of their window's last instant, so no window spans partitions."""
    append_by_day(table, df, utc_date(window_last_instant(event_time, window_duration)))


def append_to_day(
    table: Table, df: DataFrame, day: date, partition_col: str = PARTITION_DAY
) -> None:
    """Append all rows to the partition for ``day`` without a shuffle."""
    table.append(df.withColumn(partition_col, F.lit(day)), [partition_col])


def parse_partition_decorator(destination: str) -> tuple[str, date]:
    """The table and the day of an address like ``events$20181125``. Anything else is a ``ValueError``."""
    if not (
        match := re.fullmatch(r"(\w+(?:\.\w+){0,2})\$(\d{8})", destination, re.ASCII)
    ):
        raise ValueError(
            f"A day is addressed as table$yyyyMMdd, unlike {destination!r}."
        )
    return match[1], date.fromisoformat(match[2])


def overwrite_day_partitions(
    table: Table,
    df: DataFrame,
    days: Collection[date | None],
    load_id: str | None = None,
) -> None:
    """Overwrite the partitions in ``days`` with ``df``, leaving other partitions unchanged.

    A target partition with no input rows is emptied. A row whose ``partition_day`` is not in ``days`` fails
    the write before anything is overwritten.
    """
    error = F.raise_error(
        F.lit(f"A row lies outside the days that are being replaced in {table.name}.")
    )
    validated_df = df.withColumn(
        PARTITION_DAY,
        F.when(in_partitions(PARTITION_DAY, days), F.col(PARTITION_DAY)).otherwise(
            error
        ),
    )
    table.replace(cluster_by_partition(validated_df), [PARTITION_DAY], days, load_id)


def cluster_by_partition(
    df: DataFrame, partition_col: str = PARTITION_DAY
) -> DataFrame:
    """Cluster rows by partition to limit output files, without sending a large partition to a single task.

    Each partition is salted into a few buckets. Spark then coalesces small buckets and splits skewed ones. A
    small partition gets at most one file per bucket, provided that shuffle partitions far outnumber the buckets.
    """
    salted_df = df.withColumn(
        "_lane", F.spark_partition_id() % SALT_BUCKETS_PER_PARTITION
    )
    return salted_df.hint("rebalance", partition_col, "_lane").drop("_lane")


def get_partition_values(
    df: DataFrame, partition_col: str = PARTITION_DAY
) -> list[PartitionValue]:
    """Collect the distinct values of a partition column. Only one value per partition reaches the driver."""
    return [row[0] for row in df.select(partition_col).distinct().collect()]


def in_partitions(partition_col: str, values: Collection[PartitionValue]) -> Column:
    """Build a partition pruning predicate that never evaluates to null. ``None`` selects the null partition."""
    partition = F.col(partition_col)
    in_values = partition.isin([value for value in values if value is not None])
    return (
        partition.isNull() | in_values
        if None in values
        else partition.isNotNull() & in_values
    )


def read_with_destination(table: Table) -> DataFrame:
    """Read the table with a ``destination`` column holding each row's partition decorator."""
    return table.read().withColumn(
        "destination", partition_name(table.short_name, F.col(PARTITION_DAY))
    )
