"""Queries on the wide-column store. Results show bytes as upper-case hexadecimal."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.backlog import split_into_batches
from quayside.operators.cells import (
    get_cells_as_of,
    get_latest_versions,
    rows_to_puts,
    with_cell,
)
from quayside.operators.plays import EVENT_QUALIFIER, event_puts
from quayside.plans.cell_jobs import export_wide_table, reconcile_play_events
from quayside.plans.deletions import PurgingStore
from quayside.sinks.cell_store import CellStore
from quayside.sources.datasets import read_dataset
from quayside.workspace import Workspace


def visible_cells_sql(puts: str = "cell_puts") -> str:
    """Build SQL that selects the latest version of each cell from the ``puts`` relation."""
    return f"""
    SELECT hex(row_key) AS row_key_hex, cell_family, qualifier, cell_version, hex(cell_value) AS value_hex
    FROM {puts}
    QUALIFY row_number() OVER (
        PARTITION BY row_key, cell_family, qualifier ORDER BY cell_version DESC, hex(cell_value) DESC) = 1
    """


PLAY_PUTS_SQL = """
WITH fields AS (
    SELECT play_id, date_time, unnest(['event', 'file_id']) AS qualifier,
           unnest([play_event, file_id::VARCHAR]) AS value
    FROM play_records WHERE play_id <> '' AND date_time IS NOT NULL)
SELECT hex(encode(play_id)) AS row_key_hex, 'cf' AS cell_family, qualifier, hex(encode(value)) AS value_hex,
       epoch_us(date_time) AS cell_version
FROM fields WHERE value IS NOT NULL
"""


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each play record into one put for its event and one for its file ID."""
    fields = {"event": F.col("play_event"), "file_id": F.col("file_id")}
    puts = rows_to_puts(
        read_dataset(spark, data_dir, "play_records"),
        F.col("play_id"),
        F.col("date_time"),
        fields,
    )
    return puts.select(_cell_display_columns()).select(
        "row_key_hex", "cell_family", "qualifier", "value_hex", "cell_version"
    )


LATEST_EVENT_PER_PLAY_SQL = """
SELECT play_id AS row_key, 'event' AS qualifier, play_event AS cell_text, date_time AS cell_time
FROM play_records
WHERE play_id <> '' AND date_time IS NOT NULL AND play_event IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY date_time DESC, play_event DESC) = 1
"""


def upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all play records into a cell store and return each play's latest event as text."""
    store = CellStore(Workspace(spark).table("cells"))
    store.put(event_puts(read_dataset(spark, data_dir, "play_records")))
    return store.read_text(EVENT_QUALIFIER)


VISIBLE_CELLS_SQL = visible_cells_sql()


def cells_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all puts in two batches, in arrival order, and return the latest version of each cell."""
    store = CellStore(Workspace(spark).table("cells"))
    for batch in split_into_batches(
        read_dataset(spark, data_dir, "cell_puts"), "received_ts"
    ):
        store.put(batch)
    return store.read().select(_cell_display_columns())


RETAINED_VERSIONS_SQL = """
SELECT hex(row_key) AS row_key_hex, cell_family, qualifier, cell_version, max(hex(cell_value)) AS value_hex
FROM cell_puts
WHERE cell_version >= epoch_us(TIMESTAMPTZ '2018-11-22 00:00:00Z') AND NOT EXISTS (
    FROM cell_deletes WHERE cell_deletes.row_key = cell_puts.row_key AND delete_version >= cell_version)
GROUP BY ALL
"""


def cells_delete_and_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all puts and deletes in two batches with a 7-day TTL, and return the versions retained on 2018-11-29."""
    workspace = Workspace(spark)
    store = PurgingStore(
        workspace.table("cells"), workspace.table("markers"), max_age=timedelta(days=7)
    )
    puts, deletions = (
        read_dataset(spark, data_dir, name) for name in ("cell_puts", "cell_deletes")
    )
    is_put = F.col("delete_version").isNull()
    for batch in split_into_batches(
        puts.unionByName(deletions, allowMissingColumns=True), "received_ts"
    ):
        store.apply(
            batch.filter(is_put),
            batch.filter(~is_put),
            now=datetime(2018, 11, 29, tzinfo=UTC),
        )
    return store.read().select(_cell_display_columns())


CELLS_AS_OF_SQL = f"""
WITH received AS (SELECT * FROM cell_puts WHERE received_ts <= TIMESTAMPTZ '2018-11-25 00:00:00Z')
SELECT past.*, past.value_hex <> present.value_hex AS changed_since
FROM ({visible_cells_sql("received")}) past
JOIN ({VISIBLE_CELLS_SQL}) present USING (row_key_hex, cell_family, qualifier)
"""


def cells_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells as of 2018-11-25 00:00 UTC, flagging those that have changed since."""
    snapshot = get_cells_as_of(
        read_dataset(spark, data_dir, "cell_puts"), datetime(2018, 11, 25, tzinfo=UTC)
    )
    return snapshot.select(*_cell_display_columns(), "changed_since")


LATEST_VERSIONS_SQL = """
SELECT hex(row_key) AS row_key_hex, cell_family, qualifier, cell_version, max(hex(cell_value)) AS value_hex,
       rank() OVER (PARTITION BY row_key, cell_family, qualifier ORDER BY cell_version DESC)::INT
           AS version_rank
FROM cell_puts GROUP BY row_key, cell_family, qualifier, cell_version
QUALIFY version_rank <= 3
"""


def cells_compact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all puts, compact the store to three versions per cell, and return the retained versions."""
    store = CellStore(Workspace(spark).table("cells"))
    store.put(read_dataset(spark, data_dir, "cell_puts"))
    store.compact(versions=3)
    return get_latest_versions(store.table.read(), versions=3).select(
        *_cell_display_columns(), "version_rank"
    )


WIDE_ROWS_SQL = f"""
SELECT row_key_hex,
       max(value_hex) FILTER (cell_family = 'cf' AND qualifier = 'event') AS event_hex,
       max(value_hex) FILTER (cell_family = 'cf' AND qualifier = 'position') AS position_hex,
       max(value_hex) FILTER (cell_family = 'cf' AND qualifier = 'device') AS device_hex,
       max(value_hex) FILTER (cell_family = 'cf' AND qualifier = 'qualifier') AS qualifier_hex,
       count(*) AS cell_count, max(cell_version) AS last_version
FROM ({VISIBLE_CELLS_SQL}) GROUP BY row_key_hex
"""


def cells_to_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as a wide table with one row per row key."""
    table = Workspace(spark).table("wide_rows")
    qualifiers = ["event", "position", "device", "qualifier"]
    export_wide_table(read_dataset(spark, data_dir, "cell_puts"), qualifiers, table)
    return table.read().select(
        *map(_hex, ["row_key", *qualifiers]), "cell_count", "last_version"
    )


PLAYS_WITH_DEVICE_SQL = f"""
SELECT play_records.*, value_hex AS device_hex, cell_version AS device_version
FROM play_records LEFT JOIN ({VISIBLE_CELLS_SQL})
    ON row_key_hex = hex(encode(play_id)) AND cell_family = 'cf' AND qualifier = 'device'
"""


def enrich_from_cell_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each play record with the latest device for its ``play_id`` from the cell store."""
    plays = read_dataset(spark, data_dir, "play_records")
    enriched = with_cell(
        plays, F.col("play_id"), read_dataset(spark, data_dir, "cell_puts"), "device"
    )
    return enriched.select(
        *plays.columns,
        F.hex("cell_value").alias("device_hex"),
        F.col("cell_version").alias("device_version"),
    )


TABLE_STORE_RECONCILIATION_SQL = f"""
WITH in_table AS (
    SELECT hex(encode(row_key)) AS row_key_hex, epoch_us(cell_time) AS table_version,
           hex(encode(cell_text)) AS table_value
    FROM ({LATEST_EVENT_PER_PLAY_SQL})),
in_store AS (
    SELECT row_key_hex, cell_version AS store_version, value_hex AS store_value
    FROM ({VISIBLE_CELLS_SQL}) WHERE cell_family = 'cf' AND qualifier = 'event')
SELECT row_key_hex, table_version, store_version,
       CASE WHEN store_version IS NULL THEN 'missing'
            WHEN table_version IS NULL THEN 'orphan'
            WHEN store_version < table_version THEN 'stale'
            WHEN store_version > table_version THEN 'ahead'
            WHEN store_value <> table_value THEN 'conflict'
            ELSE 'same' END AS verdict
FROM in_table FULL JOIN in_store USING (row_key_hex)
"""


def reconcile_table_and_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each play's latest event between the play records and the cell store."""
    plays = read_dataset(spark, data_dir, "play_records")
    puts = read_dataset(spark, data_dir, "cell_puts")
    results = reconcile_play_events(
        plays, puts, repairs=Workspace(spark).table("repair_puts")
    )
    return results.select(_hex("row_key"), "table_version", "store_version", "verdict")


def _hex(column: str) -> Column:
    return F.hex(column).alias(f"{column}_hex")


def _cell_display_columns() -> list[Column | str]:
    return [
        _hex("row_key"),
        "cell_family",
        "qualifier",
        "cell_version",
        F.hex("cell_value").alias("value_hex"),
    ]
