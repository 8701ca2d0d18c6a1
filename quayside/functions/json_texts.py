"""Preserve the text of JSON values, including edge cases that Spark's parser would reformat.

Spark renders ``-0`` as ``0``, some doubles with unnecessary digits (``2e23``), and characters above U+FFFF
inside arrays and objects as escapes. Only documents that may contain such a value are sent to the Python UDF.
"""

import json
import math
import sys
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPECIAL_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0(?![.\d])|-?(?:[\d.]{16}|[\d.]++[eE]))"
_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]|\\u[dD][89abAB]"


def preserve_field_text(document: Column, *path: str) -> Column:
    """Rewrite the document so fields of the objects at ``path`` keep their exact text when parsed as strings.

    Integers are preserved as written. Other numbers use the fewest digits that round-trip to the same double.
    """

    def rewrite(documents: pa.Array) -> pa.Array:
        return pa.array(
            [text and _rewrite_document(text, path) for text in documents.to_pylist()],
            pa.string(),
        )

    candidate = F.when(
        document.rlike(f"{_SPECIAL_NUMBER_PATTERN}|{_NON_BMP_PATTERN}"),
        F.make_valid_utf8(document),
    )
    return F.coalesce(F.arrow_udf(rewrite, "string")(candidate), document)


class _NumberLiteral(str):
    """A numeric literal that is serialized without quotes."""


def _rewrite_document(document: str, path: tuple[str, ...]) -> str | None:
    """Rewrite one document. Return None if its structure is unexpected, leaving validation to the caller's parser."""
    try:
        target = parsed = json.loads(
            document, parse_int=_NumberLiteral, parse_float=_format_double
        )
        for name in path:
            target = target[name]
        for fields in target if isinstance(target, list) else [target]:
            fields.update(
                {
                    name: _to_compact_json(value)
                    for name, value in fields.items()
                    if isinstance(value, list | dict)
                }
            )
        return json.dumps(parsed)
    except (ValueError, LookupError, TypeError, AttributeError, RecursionError):
        return None


def _to_compact_json(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(name)}:{_to_compact_json(member)}"
                for name, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    return (
        value
        if isinstance(value, _NumberLiteral)
        else json.dumps(value, ensure_ascii=False)
    )


def _format_double(literal: str) -> _NumberLiteral:
    """Format a double in decimal notation for zero and magnitudes in [0.001, 1e7), else scientific (``1.0E7``)."""
    value = float(literal)
    if value == 0 or 0.001 <= abs(value) < 1e7 or math.isinf(value):
        return _NumberLiteral(json.dumps(value))
    mantissa, _, exponent = f"{Decimal(repr(value)).normalize():E}".partition("E")
    return _NumberLiteral(
        f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"
    )
