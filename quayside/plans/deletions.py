"""Apply row deletions and a TTL to the cell store, and row deletions to the table it mirrors.

A deletion is a ``row_key`` and a ``delete_version``. It removes all versions of that row up to and including that one.
Purged rows are absent from a table's current files but remain in superseded files, which
:func:`quayside.plans.retention.find_superseded_files` lists for storage-level cleanup.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import utf8_bytes
from quayside.functions.times import duration_micros
from quayside.operators.cells import CELL_KEY, PUT_COLUMNS
from quayside.operators.joins import LookupTable
from quayside.scratch import materialize, scratch_scope
from quayside.sinks.days import (
    PARTITION_DAY,
    cluster_by_partition,
    in_partitions,
    get_partition_values,
    overwrite_day_partitions,
)
from quayside.sinks.tables import PartitionValue, Table

_BUCKET_COLUMN = "day_slot"
_NUM_BUCKETS = 64


@dataclass(frozen=True)
class PurgingStore:
    """A versioned cell store that purges deleted and expired puts. Tombstones in ``markers`` prevent reinsertion.

    Versions are epoch microseconds. ``cells`` is partitioned by version day modulo the bucket count, so a batch
    rewrites only the partitions where a put is added or removed.
    """

    cells: Table
    markers: Table
    max_age: timedelta

    def apply(self, puts: DataFrame, deletions: DataFrame, now: datetime) -> None:
        """Merge a batch, and purge puts that match any tombstone or are older than ``max_age`` as of ``now``.

        Puts are deduplicated by cell and version, keeping the greatest value. Tombstones are written first and each
        partition is swapped atomically, so after an interruption the store is readable and the batch can be retried.
        """
        latest_deletions = get_latest_deletions(deletions)
        self.markers.replace(
            get_latest_deletions(
                self.markers.create(latest_deletions.schema)
                .read()
                .unionByName(latest_deletions)
            )
        )
        tombstones = LookupTable(self.markers.read(), ["row_key"])

        version = F.col("cell_version")
        bucket = F.pmod(
            F.expr(f"cell_version DIV {duration_micros(timedelta(days=1))}"),
            F.lit(_NUM_BUCKETS),
        )
        is_deleted = F.coalesce(version <= F.col("delete_version"), F.lit(False))
        should_purge = is_deleted | (version < F.unix_micros(F.lit(now - self.max_age)))
        with scratch_scope():
            bucketed = puts.select(*PUT_COLUMNS, bucket.alias(_BUCKET_COLUMN))
            incoming = materialize(
                tombstones.join(bucketed).filter(~should_purge).select(bucketed.columns)
            )
            existing = tombstones.join(
                self.cells.create(incoming.schema, [_BUCKET_COLUMN]).read()
            )
            if buckets := get_partition_values(
                existing.filter(should_purge)
                .select(_BUCKET_COLUMN)
                .union(incoming.select(_BUCKET_COLUMN)),
                _BUCKET_COLUMN,
            ):
                retained = (
                    existing.filter(
                        in_partitions(_BUCKET_COLUMN, buckets) & ~should_purge
                    )
                    .select(incoming.columns)
                    .union(incoming)
                )
                deduplicated = retained.groupBy(*CELL_KEY, version, _BUCKET_COLUMN).agg(
                    F.max("cell_value").alias("cell_value")
                )
                self.cells.replace(
                    cluster_by_partition(deduplicated, _BUCKET_COLUMN),
                    [_BUCKET_COLUMN],
                    buckets,
                )

    def read(self) -> DataFrame:
        """Return all retained versions of every cell."""
        return self.cells.read().drop(_BUCKET_COLUMN)


def get_latest_deletions(deletions: DataFrame) -> DataFrame:
    """Return the highest ``delete_version`` per row key, which supersedes all earlier deletions."""
    return deletions.groupBy("row_key").agg(
        F.max("delete_version").alias("delete_version")
    )


def delete_plays(table: Table, deletions: DataFrame) -> list[PartitionValue]:
    """Delete records from a day-partitioned table whose UTF-8 encoded ``play_id`` matches a deleted row key.

    A deletion applies to the play's records at or before its version, and to those with a null timestamp. Null or
    empty IDs never match. Only affected partitions are rewritten, each atomically. Returns the rewritten days.
    """
    table.require_partitioning([PARTITION_DAY])
    plays = table.read()
    delete_version = F.col("delete_version")
    tombstones = LookupTable(
        get_latest_deletions(deletions.filter(F.length("row_key") > 0)), ["row_key"]
    )
    joined = tombstones.join(plays.withColumn("row_key", utf8_bytes(F.col("play_id"))))
    is_deleted = delete_version.isNotNull() & F.coalesce(
        F.unix_micros("date_time") <= delete_version, F.lit(True)
    )
    if days := get_partition_values(joined.filter(is_deleted)):
        overwrite_day_partitions(
            table,
            joined.filter(in_partitions(PARTITION_DAY, days) & ~is_deleted).select(
                plays.columns
            ),
            days,
        )
    return days
