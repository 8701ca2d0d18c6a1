"""Infer CSV column types from all values rather than from a sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.csv_fields import split_fields, cast_field
from quayside.operators.sizing import repartition_if_small
from quayside.sources.schema_files import FIELD_TYPES

# Bitmasks of compatible types, narrowest first. Every integer is also a valid FLOAT64; no other types overlap.
_TYPE_BITS = {
    "INT64": 0b0011,
    "FLOAT64": 0b0010,
    "BOOL": 0b0100,
    "TIMESTAMP": 0b1000,
    "STRING": 0b0000,
}


def infer_types(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``detected_type`` and ``value_count`` of each ``column_pos``, optionally grouped by ``group_cols``.

    Each column gets the narrowest type that fits all its values. Lines with malformed quoting are skipped, empty
    fields are ignored, and a column with no values defaults to ``STRING``.
    """
    fields = F.posexplode(split_fields(F.col("line"))).alias("position", "value")
    value = F.col("value")
    common_mask = F.bit_and(F.when(value != "", _compatible_type_mask(value)))
    types = [F.when(common_mask == mask, name) for name, mask in _TYPE_BITS.items()]
    return (
        repartition_if_small(lines)
        .select(*group_cols, fields)
        .groupBy(*group_cols, (F.col("position") + 1).alias("column_pos"))
        .agg(
            F.coalesce(*types, F.lit("STRING")).alias("detected_type"),
            F.count_if(value != "").alias("value_count"),
        )
    )


def _compatible_type_mask(value: Column) -> Column:
    """Return the bitmask of types a value can be cast to. Its last character limits the candidates to at most two."""

    def try_casts(*type_names: str) -> Column:
        masks = [
            F.when(cast_field(value, FIELD_TYPES[name]).isNotNull(), _TYPE_BITS[name])
            for name in type_names
        ]
        return F.coalesce(*masks, F.lit(_TYPE_BITS["STRING"]))

    return (
        F.when(value.endswith("Z"), try_casts("TIMESTAMP"))
        .when(value.endswith("e") | value.endswith("E"), try_casts("BOOL"))
        .otherwise(try_casts("INT64", "FLOAT64"))
    )
