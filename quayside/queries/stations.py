"""Queries on ``station_feeds``."""

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.json_values import json_identifier
from quayside.operators import station_feed
from quayside.plans.station_loads import (
    load_status_table,
    upsert_station_cells,
    validate_feed,
    read_validated_lines,
)
from quayside.queries.sql_parts import (
    json_object_sql,
    json_text_sql,
    format_key_value_sql,
)
from quayside.sinks.cell_store import CellStore
from quayside.sinks.days import PARTITION_DAY
from quayside.sources.datasets import read_dataset
from quayside.workspace import Workspace

CLASSIFIED_FEED_SQL = f"""
SELECT line_id, fetched_ts, json_extract(document, '$.data.stations[*]') AS stations,
       CASE WHEN document IS NULL THEN 'bad_json'
            WHEN coalesce(json_type(document, '$.data.stations'), 'NULL') = 'NULL' THEN 'no_path'
            WHEN json_type(document, '$.data.stations') <> 'ARRAY' THEN 'not_array'
            WHEN len(list_filter(stations, lambda s: json_type(s) <> 'OBJECT')) > 0 THEN 'bad_element'
            ELSE 'ok' END AS verdict
FROM (SELECT *, {json_object_sql("line")} AS document FROM station_feeds)
"""

STATIONS_SQL = f"""
SELECT line_id, fetched_ts, (generate_subscripts(stations, 1) - 1)::INT AS station_pos,
       unnest(stations) AS station
FROM ({CLASSIFIED_FEED_SQL}) WHERE verdict = 'ok'
"""

TYPED_STATIONS_SQL = f"""
SELECT *,
       CASE WHEN json_type(station, '$.id') = 'VARCHAR' THEN station ->> 'id' END AS text_id,
       CASE WHEN (station -> 'id') SIMILAR TO '".*"|-?[0-9]+' THEN station ->> 'id' END AS station_id,
       CASE WHEN (station -> 'bikes') SIMILAR TO '-?[0-9]+' THEN TRY_CAST(station ->> 'bikes' AS BIGINT) END AS bikes,
       CASE WHEN (station -> 'docks') SIMILAR TO '-?[0-9]+' THEN TRY_CAST(station ->> 'docks' AS BIGINT) END AS docks,
       CASE WHEN (station -> 'ok') SIMILAR TO 'true|false' THEN (station ->> 'ok') = 'true' END AS is_ok,
       CASE WHEN (station -> 'lat') SIMILAR TO '-?[0-9].*' THEN TRY_CAST(station ->> 'lat' AS DOUBLE) END AS lat
FROM ({STATIONS_SQL})
"""

ALL_FIELDS_SQL = f"""
SELECT line_id, fetched_ts, station_pos, text_id, field.key AS field_name, field.type AS stored_type,
       {json_text_sql("field.value")} AS field_value,
       {format_key_value_sql("field_name", " : ", "field_value")} AS printed
FROM ({TYPED_STATIONS_SQL}), LATERAL json_each(station) AS field
"""

FEED_VALIDATION_RESULTS_SQL = f"""
SELECT line_id, verdict, CASE WHEN verdict = 'ok' THEN len(stations)::INT END AS station_count
FROM ({CLASSIFIED_FEED_SQL})
"""


def station_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid feed lines, quarantine invalid ones, and return each line's validation result."""
    workspace = Workspace(spark)
    accepted_table = workspace.table("accepted")
    quarantine = workspace.quarantine()
    validate_feed(
        read_dataset(spark, data_dir, "station_feeds"), accepted_table, quarantine
    )
    return read_validated_lines(accepted_table, quarantine).select(
        "line_id", "verdict", "station_count"
    )


STATION_POSITIONS_SQL = f"""
SELECT line_id, station_pos, station_id, len(json_keys(station))::INT AS field_count FROM ({TYPED_STATIONS_SQL})
"""


def json_array_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid line into one row per station, with its ID and field count."""
    return station_feed.explode_stations(
        read_dataset(spark, data_dir, "station_feeds").drop("fetched_ts"),
        json_identifier(station_feed.station_field("id")).alias("station_id"),
        station_feed.station_field_count().alias("field_count"),
    )


STATION_FIELDS_SQL = f"SELECT line_id, station_pos, field_name, field_value, printed FROM ({ALL_FIELDS_SQL})"


def json_fields_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each station into one row per field."""
    return station_feed.flatten_station_fields(
        read_dataset(spark, data_dir, "station_feeds").drop("fetched_ts")
    )


FIRST_ARRIVED_STATION_SQL = f"""
SELECT line_id, field_name, field_value, printed FROM ({ALL_FIELDS_SQL})
WHERE station_pos = 0 AND line_id = (SELECT min(line_id) FROM ({STATIONS_SQL}))
"""


def first_station_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first station's fields from the earliest document by arrival order."""
    feed_df = read_dataset(spark, data_dir, "station_feeds").drop("fetched_ts")
    return station_feed.preview_first_station(feed_df, "line_id")


FIRST_POLLED_STATION_SQL = f"""
SELECT line_id, fetched_ts, field_name, field_value, printed FROM ({ALL_FIELDS_SQL})
WHERE station_pos = 0 AND line_id = (SELECT first(line_id ORDER BY fetched_ts, line_id) FROM ({STATIONS_SQL}))
"""


def first_record_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first station's fields from the earliest document by fetch time, even if it arrived late."""
    feed_df = read_dataset(spark, data_dir, "station_feeds")
    return station_feed.preview_first_station(feed_df, "fetched_ts", "line_id")


STATION_STATUS_SQL = f"""
SELECT line_id, station_pos, fetched_ts::DATE AS partition_day, station_id, bikes, docks, is_ok, lat
FROM ({TYPED_STATIONS_SQL})
"""


def station_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed table of all station readings, partitioned by day."""
    workspace = Workspace(spark)
    table = workspace.table("station_status")
    load_status_table(
        read_dataset(spark, data_dir, "station_feeds"), table, workspace.quarantine()
    )
    return table.read().select(
        "line_id",
        "station_pos",
        PARTITION_DAY,
        "station_id",
        "bikes",
        "docks",
        "is_ok",
        "lat",
    )


FIELD_PROFILE_SQL = f"""
SELECT field_name,
       CASE WHEN stored_type = 'VARCHAR' THEN 'string'
            WHEN stored_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(stored_type) END AS json_type,
       count(*) AS occurrences, count(DISTINCT line_id) AS line_count,
       min(fetched_ts) AS first_seen, max(fetched_ts) AS last_seen
FROM ({ALL_FIELDS_SQL}) GROUP BY ALL
"""


def station_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's fields and types, including when each was first and last seen."""
    return station_feed.profile_fields(read_dataset(spark, data_dir, "station_feeds"))


LATEST_FIELD_VALUES_SQL = f"""
SELECT text_id AS station_id, field_name AS qualifier, field_value AS cell_text, fetched_ts
FROM ({ALL_FIELDS_SQL})
WHERE text_id <> '' AND field_name <> 'id' AND field_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY text_id, field_name ORDER BY fetched_ts DESC, field_value DESC) = 1
"""


def station_fields_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert station fields into a cell store and return the latest value per station and field."""
    workspace = Workspace(spark)
    store = CellStore(workspace.table("station_cells"))
    upsert_station_cells(
        read_dataset(spark, data_dir, "station_feeds"), store, workspace.quarantine()
    )
    return store.read_text().withColumnsRenamed(
        {"row_key": "station_id", "cell_time": "fetched_ts"}
    )
