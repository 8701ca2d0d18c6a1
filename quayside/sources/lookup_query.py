"""Lookup tables defined by a user-supplied SQL query."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.scratch import materialize


def key_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """Select two columns as the strings ``lookup_key`` and ``lookup_value``, dropping rows with a null key."""
    return df.select(*_entry_columns(key, value)).filter(
        F.col("lookup_key").isNotNull()
    )


def as_snapshots(df: DataFrame, snapshot_ts: Column, key: str, value: str) -> DataFrame:
    """Select the columns that the snapshot operators expect: ``snapshot_ts``, ``lookup_key``, ``lookup_value``.

    Rows with a null key are kept, because they still show that a snapshot was taken.
    """
    return df.select(snapshot_ts.alias("snapshot_ts"), *_entry_columns(key, value))


@dataclass(frozen=True)
class LookupQuery:
    """A SQL query and the names of its key and value columns.

    ``taken_at`` names the timestamp column of a source that keeps a history of full snapshots. Every call reruns
    the query, and raises if it fails or lacks a named column. Spark caches table file listings, so
    ``refresh_tables`` should list any tables that another application writes to.
    """

    sql: str
    key: str
    value: str
    taken_at: str | None = None
    refresh_tables: tuple[str, ...] = ()

    def run(self, spark: SparkSession) -> DataFrame:
        """Refresh the configured tables and run the query."""
        for table in self.refresh_tables:
            spark.catalog.refreshTable(table)
        return spark.sql(self.sql)

    def key_values(self, spark: SparkSession) -> DataFrame:
        """Return the query's keys and values as strings."""
        return key_values(self.run(spark), self.key, self.value)

    def snapshots(
        self, spark: SparkSession, read_at: Column | None = None
    ) -> DataFrame:
        """Return the source's snapshots.

        A source without history yields one snapshot at ``read_at``, materialized because the source may change.
        """
        if self.taken_at:
            return as_snapshots(
                self.run(spark), F.col(self.taken_at), self.key, self.value
            )
        if read_at is None:
            raise ValueError("This job needs a lookup query with a taken_at column.")
        return materialize(as_snapshots(self.run(spark), read_at, self.key, self.value))


def _entry_columns(key: str, value: str) -> list[Column]:
    return [
        F.col(key).cast("string").alias("lookup_key"),
        F.col(value).cast("string").alias("lookup_value"),
    ]
