"""Jobs that validate and flatten polled station feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.json_values import (
    json_boolean,
    json_identifier,
    json_integer,
    json_number,
    json_string,
)
from quayside.operators.cells import put_columns, filter_valid_puts, get_latest_cells
from quayside.operators.station_feed import (
    OK,
    classify_feed_lines,
    explode_field_texts,
    station_field,
    explode_stations,
)
from quayside.sinks.cell_store import CellStore
from quayside.sinks.days import append_by_event_day
from quayside.sinks.fanout import fan_out
from quayside.sinks.quarantine import Quarantine
from quayside.sinks.tables import LOAD_ID, Table
from quayside.sources.files import Paths, read_lines_with_positions, with_line_numbers


def flatten_feed_files(
    spark: SparkSession, source: Paths, rejects: Quarantine
) -> DataFrame:
    """Flatten JSON Lines feed files into one row per station field, with its source file and line number."""
    lines = read_lines_with_positions(spark, source)
    return explode_field_texts(
        explode_stations(
            lines, with_texts=True, rejects=rejects, once_stored=with_line_numbers
        )
    )


def validate_feed(lines: DataFrame, valid_table: Table, rejects: Quarantine) -> None:
    """Parse each line once, append valid lines to ``valid_table`` and quarantine the rest, preserving the raw text."""
    is_valid = F.col("verdict") == OK
    fan_out(
        classify_feed_lines(lines),
        lambda df: rejects.put(df.filter(~is_valid).drop("station_count")),
        lambda df: valid_table.append(df.filter(is_valid)),
    )


def read_validated_lines(valid_table: Table, rejects: Quarantine) -> DataFrame:
    """Read all lines written by :func:`validate_feed`, with their validation results."""
    return valid_table.read().unionByName(
        rejects.table.read().drop(LOAD_ID), allowMissingColumns=True
    )


def load_status_table(lines: DataFrame, table: Table, rejects: Quarantine) -> None:
    """Append one typed row per station, partitioned by fetch date. Fields of the wrong type become null."""
    status = explode_stations(
        lines,
        json_identifier(station_field("id")).alias("station_id"),
        json_integer(station_field("bikes")).alias("bikes"),
        json_integer(station_field("docks")).alias("docks"),
        json_boolean(station_field("ok")).alias("is_ok"),
        json_number(station_field("lat")).alias("lat"),
        rejects=rejects,
    )
    append_by_event_day(table, status, F.col("fetched_ts"))


def upsert_station_cells(
    lines: DataFrame, store: CellStore, rejects: Quarantine
) -> None:
    """Upsert the latest value of every station field, using the station's string ``id`` as the row key.

    Field names can be arbitrary. A field that is null or missing in a later feed keeps its previous value.
    """
    station_id = json_string(station_field("id")).alias("station_id")
    stations = explode_stations(lines, station_id, with_texts=True, rejects=rejects)
    fields = stations.select(
        "station_id", "fetched_ts", F.explode("texts").alias("name", "text")
    )
    puts = fields.filter(F.col("name") != "id").select(
        put_columns(
            F.col("station_id"), F.col("name"), F.col("text"), F.col("fetched_ts")
        )
    )
    store.put(get_latest_cells(filter_valid_puts(puts)))
