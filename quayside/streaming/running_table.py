"""Tables that are incrementally updated by a stream.

These jobs must accept arbitrarily late data, so a watermark could never evict their state. State is kept in the
output table rather than Spark's state store, where it would be duplicated and retained indefinitely.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.filesystem import Folder
from quayside.scratch import materialize_observed
from quayside.sinks.days import cluster_by_partition, in_partitions
from quayside.sinks.tables import PartitionValue, Table

# Retain the previous version for queries that are still reading it.
RETAINED_VERSIONS = 2


class IncrementalTable:
    """Applies each micro-batch to a table exactly once, overwriting only the affected partitions.

    Expired versions written by this instance are deleted as new ones are published.
    """

    def __init__(self, table: Table, partition_col: str | None = None) -> None:
        self._table = table
        self._partition = partition_col
        self._versions: dict[str, list[Folder]] = defaultdict(list)

    def read_like(self, df: DataFrame) -> DataFrame:
        """Read the table, creating it with the schema of ``df`` if it does not exist."""
        return self._table.create(
            df.schema, [self._partition] if self._partition else []
        ).read()

    def rewrite(
        self, df: DataFrame, load_id: str, partitions: Collection[PartitionValue] = ()
    ) -> None:
        """Overwrite ``partitions`` with ``df``, or the whole table if it is unpartitioned."""
        if self._partition:
            df = cluster_by_partition(df, self._partition)
        staged = self._table.stage(df, partitions, load_id)
        self._table.publish(staged)
        if staged.is_new:
            for partition, folder in staged.leaves().items():
                versions = self._versions[partition]
                versions.append(folder)
                if len(versions) > RETAINED_VERSIONS:
                    versions.pop(0).remove()

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        load_id: str,
    ) -> None:
        """Overwrite the affected numeric partitions with ``merge_fn`` applied to their rows plus ``updates``."""
        updates, metrics = materialize_observed(
            updates, touched=F.to_json(F.collect_set(self._partition))
        )
        affected_partitions = json.loads(metrics["touched"])
        existing = self.read_like(updates).filter(
            in_partitions(self._partition, affected_partitions)
        )
        self.rewrite(
            merge_fn(existing.unionByName(updates)), load_id, affected_partitions
        )
