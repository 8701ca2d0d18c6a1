"""Strict JSON parsing and typed access without coercion, built on the VARIANT type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.json_texts import preserve_field_text

# Maps a variant's schema prefix to its JSON type. All other schemas are numeric.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def parse_object(text: Column) -> Column:
    """Parse ``text`` as a variant. Return null unless it is exactly one JSON object with no duplicate keys at any depth.

    Spark's parser ignores content after the first value. To detect it, the text is wrapped in an array with its
    own hash appended as a sentinel. The sentinel is the second element only if the text is a single document.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    validated = F.filter(
        F.array(wrapped),
        lambda pair: F.try_variant_get(pair, "$[1]", "string") == sentinel,
    )
    return F.when(
        text.rlike(r"\A[ \t\r\n]*\{"),
        F.variant_get(F.get(validated, 0), "$[0]", "variant"),
    )


def extract_fields(object_text: Column) -> Column:
    """Return the top-level fields of a JSON object as a map of strings.

    Strings are unescaped, fractional numbers are formatted as doubles (``1.50`` becomes ``1.5``), arrays and
    objects are serialized as compact JSON in source order, and JSON null becomes SQL null.
    """
    return F.from_json(preserve_field_text(object_text), "map<string,string>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    schema_prefix = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_map = F.create_map(
        *(F.lit(text) for entry in _JSON_TYPES.items() for text in entry)
    )
    return F.when(
        value.isNotNull(),
        F.coalesce(F.try_element_at(type_map, schema_prefix), F.lit("number")),
    )


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return _cast_if_type(value, "STRING")


def json_integer(value: Column) -> Column:
    """Return a JSON integer that fits in 64 bits, or null for any other value, including ``"5"`` and ``5.0``."""
    return _cast_if_type(value, "BIGINT")


def json_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return _cast_if_type(value, "BOOLEAN")


def json_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def json_identifier(value: Column) -> Column:
    """Return a JSON string or integer as a string, or null for any other type."""
    # Integers beyond 64 bits are stored as decimals of 19 to 38 digits.
    is_identifier = F.schema_of_variant(value).rlike(
        r"\A(?:STRING|BIGINT|DECIMAL\((?:19|[23]\d),0\))"
    )
    return F.when(is_identifier, value.try_cast("string"))


def _cast_if_type(value: Column, sql_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == sql_type, value.try_cast(sql_type))
