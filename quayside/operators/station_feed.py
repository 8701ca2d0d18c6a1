"""JSON feed documents of the shape ``{"data": {"stations": [{...}, ...]}}``, one per ``line``.

A line is *usable* if it is one valid JSON object, with no name twice in any object, whose stations are an
array of objects. The flattening functions skip all other lines and keep every input column but ``line``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.evaluation import evaluate_once
from quayside.functions.json_texts import preserve_field_text
from quayside.functions.json_values import json_type, parse_object
from quayside.functions.text import printed_pair
from quayside.operators.sizing import repartition_if_small
from quayside.scratch import materialize
from quayside.sinks.quarantine import Quarantine

OK = "ok"

_STATIONS_PATH = "$.data.stations"
_STATIONS_AS_TEXT = "data struct<stations: array<map<string,string>>>"
_PREVIEW_LINES = 16


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` column and, for valid lines, the ``station_count``.

    Verdicts are checked in this order: ``bad_json``, ``no_path``, ``not_array``, ``bad_element``, ``ok``.
    """
    station_count = F.when(F.col("verdict") == OK, F.size("_stations"))
    return _parse_feed_lines(lines).select(
        *lines.columns, "verdict", station_count.alias("station_count")
    )


def station_field(name: str) -> Column:
    """Return the field with this exact name as a variant, or null if missing. Use with :func:`explode_stations`."""
    return F.try_element_at("_station.variants", F.lit(name))


def explode_stations(
    lines: DataFrame,
    *columns: Column,
    with_texts: bool = False,
    rejects: Quarantine | None = None,
    load_id: str | None = None,
    once_stored: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per station, with a zero-based ``station_pos`` and ``columns`` built on :func:`station_field`.

    Variants preserve JSON types but not nested key order, so ``with_texts`` uses a second parser to add all
    fields as the string map ``texts``. If ``rejects`` is given, invalid lines are quarantined there, unchanged
    and with their verdict. They are materialized together with the station rows to avoid parsing lines twice.
    ``once_stored`` can then transform the passthrough columns, for example to number the lines.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    is_valid = F.col("verdict") == OK
    parsed = _parse_feed_lines(lines)
    station_arrays = [F.col("_stations").alias("variants")]
    if with_texts:
        document = preserve_field_text(F.col("line"), "data", "stations")
        parsed = parsed.withColumn("_exact", evaluate_once(document))
        station_arrays.append(
            F.from_json("_exact", _STATIONS_AS_TEXT)["data"]["stations"].alias("texts")
        )
        columns = (*columns, F.col("_station.texts"))
    explode_expr = F.posexplode_outer(
        F.when(is_valid, F.arrays_zip(*station_arrays))
    ).alias("station_pos", "_station")
    exploded = (
        parsed.withColumn("_rejected", F.when(~is_valid, F.col("line")))
        .select(*passthrough_cols, "verdict", "_rejected", explode_expr)
        .select(
            *passthrough_cols,
            F.col("_rejected").alias("line"),
            "verdict",
            "station_pos",
            *columns,
        )
    )
    if rejects is not None:
        station_cols = exploded.columns[exploded.columns.index("station_pos") :]
        exploded = (
            once_stored(materialize(exploded)) if once_stored else materialize(exploded)
        )
        rejects.put(exploded.filter(~is_valid).drop(*station_cols), load_id)
    return exploded.filter(F.col("station_pos").isNotNull()).drop("verdict", "line")


def flatten_station_fields(
    lines: DataFrame, rejects: Quarantine | None = None
) -> DataFrame:
    """Return one row for every field of every station, with its name, string value and ``printed`` form."""
    return explode_field_texts(
        explode_stations(lines, with_texts=True, rejects=rejects)
    )


def explode_field_texts(with_texts: DataFrame) -> DataFrame:
    """Explode the ``texts`` map from :func:`explode_stations` into one row per entry."""
    return (
        with_texts.select("*", F.explode("texts").alias("field_name", "field_value"))
        .drop("texts")
        .withColumn(
            "printed", printed_pair(F.col("field_name"), " : ", F.col("field_value"))
        )
    )


def station_field_count() -> Column:
    """Return the number of fields in a station. Use with :func:`explode_stations`."""
    return F.size("_station.variants")


def preview_first_station(lines: DataFrame, *order_by: str) -> DataFrame:
    """Return the fields of the first station in the first valid line that contains one.

    ``order_by`` must uniquely identify a line. The match is almost always in the first few lines, so the text
    of the remaining lines is read only as a fallback.
    """
    sort_key = F.struct(*order_by)
    leading_key = F.col(order_by[0])

    def find_first_line_with_stations(candidates: DataFrame) -> DataFrame:
        min_sort_key = (
            classify_feed_lines(candidates)
            .filter(F.col("station_count") > 0)
            .agg(F.min(sort_key))
        )
        return candidates.filter(sort_key == min_sort_key.scalar())

    upper_bound = (
        lines.select(leading_key)
        .orderBy(leading_key)
        .limit(_PREVIEW_LINES)
        .agg(F.max(leading_key))
    )
    first_line = materialize(
        find_first_line_with_stations(lines.filter(leading_key <= upper_bound.scalar()))
    )
    if first_line.isEmpty():
        first_line = find_first_line_with_stations(lines)
    return (
        flatten_station_fields(first_line)
        .filter(F.col("station_pos") == 0)
        .drop("station_pos")
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return the occurrence count, line count and first and last seen times per field name and JSON type."""
    fields = explode_stations(
        lines, F.explode("_station.variants").alias("field_name", "value")
    )
    return fields.groupBy(
        "field_name", json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("line_id").alias("line_count"),
        F.min("fetched_ts").alias("first_seen"),
        F.max("fetched_ts").alias("last_seen"),
    )


def _parse_feed_lines(lines: DataFrame) -> DataFrame:
    document = F.col("_document")
    stations = F.col("_stations")
    stations_variant = F.try_variant_get(document, _STATIONS_PATH, "variant")
    # The lenient cast returns null for a non-array value, and a null element for each non-object element.
    station_maps = F.try_variant_get(
        document, _STATIONS_PATH, "array<map<string,variant>>"
    )
    verdict = (
        F.when(document.isNull(), "bad_json")
        .when(
            stations_variant.isNull() | F.is_variant_null(stations_variant), "no_path"
        )
        .when(stations.isNull(), "not_array")
        .when(F.exists(stations, lambda station: station.isNull()), "bad_element")
        .otherwise(OK)
    )
    return (
        repartition_if_small(lines)
        .withColumn("_document", evaluate_once(parse_object(F.col("line"))))
        .withColumn("_stations", evaluate_once(station_maps))
        .withColumn("verdict", verdict)
    )
