"""Load CSV files that have no schema file, using schema inference."""

from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quayside.functions.csv_fields import split_fields, cast_field
from quayside.operators.csv_detection import infer_types
from quayside.scratch import materialize_observed, scratch_scope
from quayside.sinks.quarantine import Quarantine
from quayside.sinks.tables import SchemaMismatchError, Table
from quayside.sources.schema_files import FIELD_TYPES

_HEADER_NAME_PATTERN = r"\A(?!(?i:true|false)\z)[A-Za-z_][A-Za-z0-9_ -]*+\z"


def load_with_inferred_schema(
    lines: DataFrame, table: Table, quarantine: Quarantine
) -> StructType:
    """Load numbered lines from files that share a layout, and return the schema inferred from all values.

    Inference is lossless: a column falls back to string if no other type fits, and short lines are padded with
    nulls. Lines are quarantined for malformed quoting or more than twice the 90th-percentile field count.
    A first line of distinct, valid names is treated as a header unless all data columns are strings; spaces and
    hyphens in the names become underscores. Without a header, columns are named ``field_1``, ``field_2`` and so on.
    """
    with scratch_scope():
        field_count = F.size("fields")
        parsed, metrics = materialize_observed(
            lines.withColumn("fields", split_fields(F.col("line"))),
            usual_width=F.percentile_approx(field_count, 0.9),
        )
        has_too_many_fields = field_count > 2 * F.lit(metrics["usual_width"]).cast(
            "int"
        )
        reason = F.when(F.col("fields").isNull(), "quoting").when(
            has_too_many_fields, "field_count"
        )
        quarantine.put(
            parsed.filter(reason.isNotNull()).select(
                *lines.columns, reason.alias("reason")
            )
        )
        data, schema = _get_data_and_schema(parsed.filter(reason.isNull()))
        typed_cols = [
            cast_field(F.get("fields", index), field.dataType).alias(field.name)
            for index, field in enumerate(schema)
        ]
        table.append(data.select("file_id", "line_no", *typed_cols))
    return schema


def _get_data_and_schema(lines: DataFrame) -> tuple[DataFrame, StructType]:
    """Return the non-header lines and their inferred schema."""
    has_valid_names = F.forall(
        "fields", lambda field: field.rlike(_HEADER_NAME_PATTERN)
    )
    distinct_names = F.array_distinct(
        F.transform(_normalize_column_names(), lambda name: F.lower(name))
    )
    looks_like_header = (
        (F.col("line_no") == 1)
        & has_valid_names
        & (F.size(distinct_names) == F.size("fields"))
    )
    data = lines.filter(~looks_like_header)
    headers = lines.filter(looks_like_header)
    types = _infer_column_types(data)
    if set(types) <= {"STRING"}:
        return lines, _schema([], _infer_column_types(lines))
    return data, _schema(_get_header_names(headers), types)


def _schema(names: list[str], types: list[str]) -> StructType:
    columns = enumerate(zip_longest(names, types), start=1)
    return StructType(
        [
            StructField(name or f"field_{position}", FIELD_TYPES[dtype or "STRING"])
            for position, (name, dtype) in columns
        ]
    )


def _infer_column_types(lines: DataFrame) -> list[str]:
    return [column.detected_type for column in sorted(infer_types(lines).collect())]


def _normalize_column_names() -> Column:
    return F.transform("fields", lambda field: F.translate(field, " -", "__"))


def _get_header_names(header_lines: DataFrame) -> list[str]:
    headers = [
        row[0]
        for row in header_lines.select(_normalize_column_names()).distinct().take(2)
    ]
    if len(headers) > 1:
        raise SchemaMismatchError(f"The files have different headers: {headers}.")
    return headers[0] if headers else []
