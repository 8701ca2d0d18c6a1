"""Strict parsing and type casting of individual CSV lines.

Spark's CSV reader silently repairs malformed quoting and pads short records. Loads that must report
why a line is invalid need these stricter expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from quayside.functions.times import parse_iso

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Required format for each type. A plain cast would trim whitespace and accept other formats.
_TYPE_PATTERNS = {
    LongType(): r"[+-]?[0-9]+",
    DoubleType(): r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?",
    BooleanType(): r"(?i:true|false)",
    DateType(): r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_fields(line: Column) -> Column:
    """Split an RFC 4180 line into unquoted, untrimmed fields, or return null if its quoting is malformed.

    Empty fields are returned as empty strings, which :func:`cast_field` converts to null.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(raw_fields, _unquote)
    )


def cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty or invalid for that type."""
    if data_type == StringType():
        return F.when(field != "", field)
    if data_type == TimestampType():
        return parse_iso(field, allow_offset=False)
    return F.when(
        field.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), field.try_cast(data_type)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
