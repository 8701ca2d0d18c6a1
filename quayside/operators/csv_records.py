"""Parse and validate raw CSV lines against named schemas."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quayside.functions.csv_fields import split_fields, cast_field
from quayside.functions.evaluation import evaluate_once
from quayside.sinks.tables import SchemaMismatchError

OK = "ok"


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas, keeping fields in order of first appearance and making them nullable.

    Raises ``SchemaMismatchError`` if a field's type differs between schemas.
    """
    merged: dict[str, StructField] = {}
    for field in (field for schema in schemas for field in schema):
        existing = merged.setdefault(
            field.name.lower(), StructField(field.name, field.dataType)
        )
        if existing.dataType != field.dataType:
            old_type = existing.dataType.simpleString()
            new_type = field.dataType.simpleString()
            raise SchemaMismatchError(
                f"A schema changes field {field.name} from {old_type} to {new_type}."
            )
    return StructType(list(merged.values()))


def parse_lines(
    lines: DataFrame, schemas: Mapping[str, StructType], target: StructType
) -> DataFrame:
    """Parse each ``line`` with the schema given by its ``schema_name``, adding ``verdict`` and ``record`` columns.

    The verdict is the first match among ``no_schema``, ``schema_conflict`` (a field's type differs from that in
    ``target``), ``quoting``, ``field_count``, ``required``, ``type`` and ``ok``. The record has the fields of
    ``target``, matched by name, with nulls for fields missing from the line's schema. It is null unless the verdict
    is ``ok``. All schemas are handled in a single pass.
    """
    fields = F.col("_fields")
    verdicts = {
        name: (
            F.lit("schema_conflict")
            if _has_type_conflict(schema, target)
            else _validate_fields(fields, schema)
        )
        for name, schema in schemas.items()
    }
    records = {
        name: _build_record(fields, schema, target) for name, schema in schemas.items()
    }
    null_record = F.lit(None).cast(target.toNullable())
    return (
        lines.withColumn("_fields", evaluate_once(split_fields(F.col("line"))))
        .withColumn(
            "verdict",
            evaluate_once(_select_by_schema_name(verdicts, F.lit("no_schema"))),
        )
        .withColumn(
            "record",
            F.when(
                F.col("verdict") == OK, _select_by_schema_name(records, null_record)
            ),
        )
        .drop("_fields")
    )


def _has_type_conflict(schema: StructType, target: StructType) -> bool:
    target_types = {field.name.lower(): field.dataType for field in target}
    return any(
        target_types.get(field.name.lower(), field.dataType) != field.dataType
        for field in schema
    )


def _select_by_schema_name(choices: Mapping[str, Column], default: Column) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("schema_name") == name, value)
            for name, value in choices.items()
        ),
        default,
    )


def _validate_fields(fields: Column, schema: StructType) -> Column:
    columns = [
        (F.get(fields, position), field) for position, field in enumerate(schema)
    ]
    missing_required = [value == "" for value, field in columns if not field.nullable]
    cast_failures = [
        (value != "") & cast_field(value, field.dataType).isNull()
        for value, field in columns
    ]
    return (
        F.when(fields.isNull(), "quoting")
        .when(F.size(fields) != len(schema), "field_count")
        .when(reduce(or_, missing_required, F.lit(False)), "required")
        .when(reduce(or_, cast_failures, F.lit(False)), "type")
        .otherwise(OK)
    )


def _build_record(fields: Column, schema: StructType, target: StructType) -> Column:
    values = {
        name.lower(): F.get(fields, position)
        for position, name in enumerate(schema.names)
    }
    null_value = F.lit(None).cast("string")
    return F.struct(
        *(
            cast_field(
                values.get(field.name.lower(), null_value), field.dataType
            ).alias(field.name)
            for field in target
        )
    )
