"""Queries that track changes to ``lookup_snapshots`` over time."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.backlog import split_into_batches
from quayside.operators.history import build_change_feed, build_validity_intervals
from quayside.operators.snapshots import check_keys, build_snapshot_maps
from quayside.plans.lookup_table import merge_snapshots
from quayside.sources.datasets import read_snapshots
from quayside.workspace import Workspace

_SOURCE_COLUMN_NAMES = {"lookup_key": "event_id", "lookup_value": "event_ts"}

MAP_ENTRIES_SQL = """
SELECT snapshot_ts, event_id AS lookup_key, max(event_ts) AS lookup_value
FROM lookup_snapshots WHERE event_id IS NOT NULL
GROUP BY snapshot_ts, event_id HAVING count(*) = 1
"""

SNAPSHOT_TIMES_SQL = """
SELECT snapshot_ts, lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS next_ts,
       row_number() OVER (ORDER BY snapshot_ts) AS snapshot_no
FROM lookup_snapshots GROUP BY snapshot_ts
"""


def lookup_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a key-value map for each snapshot, quarantining duplicate keys."""
    return build_snapshot_maps(
        read_snapshots(spark, data_dir), Workspace(spark).quarantine("repeated_keys")
    )


KEY_CHECK_SQL = """
WITH keys AS (
    SELECT snapshot_ts, event_id, count(*) AS copies, count(DISTINCT [event_ts]) AS different_values
    FROM lookup_snapshots GROUP BY snapshot_ts, event_id)
SELECT snapshot_ts,
       sum(copies)::BIGINT AS row_count,
       coalesce(max(copies) FILTER (event_id IS NULL), 0) AS null_key_rows,
       count(event_id) AS key_count,
       count(event_id) FILTER (copies > 1) AS repeated_keys,
       count(event_id) FILTER (different_values > 1) AS conflicting_keys,
       repeated_keys = 0 AS is_valid
FROM keys GROUP BY snapshot_ts
"""


def snapshot_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate key uniqueness per snapshot and count null, duplicate and conflicting keys."""
    return check_keys(read_snapshots(spark, data_dir))


CHANGES_SQL = f"""
WITH maps AS ({MAP_ENTRIES_SQL}),
earlier AS (
    SELECT next_ts AS snapshot_ts, lookup_key, lookup_value AS old_value, true AS was_there
    FROM maps JOIN ({SNAPSHOT_TIMES_SQL}) USING (snapshot_ts) WHERE next_ts IS NOT NULL),
later AS (SELECT snapshot_ts, lookup_key, lookup_value AS new_value, true AS is_there FROM maps)
SELECT snapshot_ts, lookup_key AS event_id,
       CASE WHEN was_there IS NULL THEN 'insert' WHEN is_there IS NULL THEN 'delete' ELSE 'update' END
           AS change_kind,
       old_value, new_value
FROM earlier FULL JOIN later USING (snapshot_ts, lookup_key)
WHERE change_kind <> 'update' OR old_value IS DISTINCT FROM new_value
"""


def lookup_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of inserts, updates and deletes between consecutive snapshots."""
    return build_change_feed(read_snapshots(spark, data_dir)).withColumnsRenamed(
        _SOURCE_COLUMN_NAMES
    )


VALIDITY_INTERVALS_SQL = f"""
WITH entries AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY lookup_key, lookup_value ORDER BY snapshot_ts)
                  AS run
    FROM ({MAP_ENTRIES_SQL}) JOIN ({SNAPSHOT_TIMES_SQL}) USING (snapshot_ts))
SELECT lookup_key AS event_id, min(snapshot_ts) AS valid_from, last(next_ts ORDER BY snapshot_ts) AS valid_to,
       lookup_value AS event_ts, count(*) AS snapshot_count
FROM entries GROUP BY lookup_key, lookup_value, run
"""


def lookup_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history table with one validity interval per version of each key."""
    table = Workspace(spark).table("lookup_history")
    table.replace(
        build_validity_intervals(read_snapshots(spark, data_dir)).withColumnsRenamed(
            _SOURCE_COLUMN_NAMES
        )
    )
    return table.read()


CURRENT_LOOKUP_SQL = f"""
SELECT lookup_key AS event_id, last(lookup_value ORDER BY snapshot_ts) AS event_ts,
       min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       last_seen < (SELECT max(snapshot_ts) FROM lookup_snapshots) AS is_deleted
FROM ({MAP_ENTRIES_SQL}) GROUP BY lookup_key
"""


def lookup_merge_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all snapshots in two batches, oldest first, and return the current lookup table."""
    workspace = Workspace(spark)
    table = workspace.table("current_lookup")
    for batch in split_into_batches(read_snapshots(spark, data_dir), "snapshot_ts"):
        merge_snapshots(batch, table, workspace.quarantine("repeated_keys"))
    return table.read().drop("merged_through").withColumnsRenamed(_SOURCE_COLUMN_NAMES)
