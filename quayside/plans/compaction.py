"""Compact the small files that appends create in day partitions into fewer, larger files."""

import math
from collections import Counter
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sinks.days import PARTITION_DAY, in_partitions, overwrite_day_partitions
from quayside.sinks.tables import LOAD_ID, Table
from quayside.sources.files import read_parquet
from quayside.sources.generated import literal_table

DEFAULT_FILE_BYTES = 128 * 1024 * 1024

_ARCHIVED_LOADS_PROPERTY = "quayside.sealed_loads"


class RowCountMismatchError(RuntimeError):
    """Raised when a rewritten partition's row count differs from that of the partition it would replace."""


@dataclass(frozen=True)
class PartitionFileStats:
    """Data file statistics for one partition."""

    file_count: int
    total_bytes: int
    row_count: int


def compact_partitions(
    table: Table, target_file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact day partitions with more files than their size requires; return per-day file counts before and after.

    Staged row counts are validated against the table before any partition is swapped, and the old files are
    left in place, so an interruption at any point causes no data loss.
    """
    df = table.read()
    table.require_partitioning([PARTITION_DAY])
    before = _get_file_stats_by_day(df)
    target_file_counts = {
        day: math.ceil(stats.total_bytes / target_file_bytes)
        for day, stats in before.items()
    }
    plan = {
        day: count
        for day, count in target_file_counts.items()
        if count < before[day].file_count
    }
    after = {}
    if plan:
        staged = table.stage(_dealt_into_files(df, plan))
        after = _get_file_stats_by_day(
            read_parquet(table.spark, staged.folder.uri, df.schema)
        )
        current_row_counts = (
            table.read()
            .filter(in_partitions(PARTITION_DAY, plan))
            .groupBy(PARTITION_DAY)
            .count()
        )
        if {day: stats.row_count for day, stats in after.items()} != dict(
            current_row_counts.collect()
        ):
            raise RowCountMismatchError(
                f"The rewritten days of {table.name} differ in size; nothing was replaced."
            )
        table.publish(staged)
    report = [
        (day, stats.file_count, after.get(day, stats).file_count)
        for day, stats in before.items()
    ]
    return literal_table(
        table.spark,
        report,
        f"{PARTITION_DAY} date, files_before bigint, files_after bigint",
    )


def archive_completed_days(
    source: Table, archive: Table, before: date = date.max
) -> list[date | None]:
    """Copy completed days, and the null day, from a streaming table into one archive partition per day.

    The stream is append-only, so a day is recopied only if its load count exceeds the count recorded in the
    archive. This check uses catalog metadata, and other days are not scanned. Returns the copied days.
    """
    df = source.read().drop(LOAD_ID)
    properties = archive.create(df.schema, [PARTITION_DAY]).properties()
    load_counts = Counter(
        spec[PARTITION_DAY] and date.fromisoformat(spec[PARTITION_DAY])
        for spec in source.partitions()
    )
    completed_days = sorted(
        (day for day in load_counts if day is None or day < before), key=str
    )
    days = [
        day
        for day in completed_days
        if properties.get(f"{_ARCHIVED_LOADS_PROPERTY}.{day}") != str(load_counts[day])
    ]
    if days:
        overwrite_day_partitions(
            archive, df.filter(in_partitions(PARTITION_DAY, days)), days
        )
    for day in days:
        archive.set_property(f"{_ARCHIVED_LOADS_PROPERTY}.{day}", str(load_counts[day]))
    return days


def _get_file_stats_by_day(df: DataFrame) -> dict[date | None, PartitionFileStats]:
    file_stats = df.groupBy(
        PARTITION_DAY, "_metadata.file_path", "_metadata.file_size"
    ).count()
    daily_stats = file_stats.groupBy(PARTITION_DAY).agg(
        F.count("*"), F.sum("file_size"), F.sum("count")
    )
    return {
        day: PartitionFileStats(*metrics) for day, *metrics in daily_stats.collect()
    }


def _dealt_into_files(
    df: DataFrame, files_per_day: dict[date | None, int]
) -> DataFrame:
    """Filter to the days in ``files_per_day`` and repartition into one task per output file."""
    file_ranges = zip(
        files_per_day,
        files_per_day.values(),
        accumulate(files_per_day.values(), initial=0),
        strict=False,
    )
    file_ranges_df = literal_table(
        df.sparkSession, file_ranges, "_day date, _files int, _first_file int"
    )
    # Include the input partition ID in the hash so that even duplicate rows are spread across a day's files.
    file_index = F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.col("_files"))
    return (
        df.filter(in_partitions(PARTITION_DAY, files_per_day))
        .join(
            F.broadcast(file_ranges_df), F.col(PARTITION_DAY).eqNullSafe(F.col("_day"))
        )
        .select(*df.columns, (F.col("_first_file") + file_index).alias("_file"))
        .repartitionById(sum(files_per_day.values()), "_file")
        .drop("_file")
    )
