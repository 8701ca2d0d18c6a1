"""JSON schema files for CSV uploads: a list of ``{"name", "type", "mode"}`` objects in field order."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

logger = logging.getLogger(__name__)

# Type names used in schema files, including legacy aliases.
FIELD_TYPES = {
    "INT64": LongType(),
    "INTEGER": LongType(),
    "FLOAT64": DoubleType(),
    "FLOAT": DoubleType(),
    "BOOL": BooleanType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "DATE": DateType(),
    "STRING": StringType(),
}
_NULLABLE_BY_MODE = {"NULLABLE": True, "REQUIRED": False}


def parse_schema(schema_json: str) -> StructType:
    """Parse a schema file's JSON; ``REQUIRED`` fields are non-nullable. Raises ``ValueError`` if invalid."""
    field_defs = json.loads(schema_json)
    if not isinstance(field_defs, list) or not field_defs:
        raise ValueError("A schema file must hold a non-empty list of fields.")
    schema = StructType([_parse_field(field_def) for field_def in field_defs])
    if len({name.lower() for name in schema.names}) < len(schema):
        raise ValueError(f"A field name is repeated in {schema.names}.")
    return schema


def get_schema_names(uploads_df: DataFrame) -> list[str]:
    """Return the distinct schema names that uploads reference. Each schema becomes part of the load's query plan."""
    return [
        row.schema_name
        for row in uploads_df.select("schema_name").dropna().distinct().collect()
    ]


def parse_valid_schemas(
    files_df: DataFrame, names: Sequence[str] | None = None
) -> dict[str, StructType]:
    """Parse rows of ``schema_name`` and ``schema_json``, optionally filtered to ``names``, skipping invalid files."""
    selected_df = (
        files_df
        if names is None
        else files_df.filter(F.col("schema_name").isin(list(names)))
    )
    schemas = {}
    for name, schema_json in sorted(
        selected_df.select("schema_name", "schema_json").collect()
    ):
        try:
            schemas[name] = parse_schema(schema_json)
        except ValueError as error:
            logger.warning("Schema file %s is unreadable: %s", name, error)
    return schemas


def read_schema_folder(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> dict[str, StructType]:
    """Read the valid schemas in a directory, keyed by file name and optionally filtered to ``names``."""
    files_df = spark.read.text(folder, wholetext=True)
    return parse_valid_schemas(
        files_df.select(
            F.col("_metadata.file_name").alias("schema_name"),
            F.col("value").alias("schema_json"),
        ),
        names,
    )


def read_schema_file(spark: SparkSession, path: str) -> StructType:
    """Read and parse a single schema file. Raises ``ValueError`` if it is invalid."""
    return parse_schema(
        "".join(row.value for row in spark.read.text(path, wholetext=True).take(1))
    )


def _parse_field(field_def: object) -> StructField:
    match field_def:
        case {"name": str(name), "type": str(type_name), **rest} if (
            name and type_name.upper() in FIELD_TYPES
        ):
            mode = str(rest.get("mode") or "NULLABLE").upper()
            if mode in _NULLABLE_BY_MODE:
                return StructField(
                    name, FIELD_TYPES[type_name.upper()], _NULLABLE_BY_MODE[mode]
                )
    raise ValueError(f"Unsupported field definition: {field_def!r}.")
