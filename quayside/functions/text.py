"""String expressions for tokenization, blank detection, key-value formatting, encoding and URL parsing."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more Unicode letters.
WORD_PATTERN = r"\p{L}+"
_BOM = "\ufeff"


def words(line: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract words from a line, preserving case. By default a word is a maximal run of Unicode letters."""
    return F.regexp_extract_all(line, F.lit(pattern), 0)


def is_blank(line: Column) -> Column:
    """Return whether a line has no characters above U+0020. Tabs count as blank; no-break spaces do not."""
    return ~line.rlike(r"[^\x00-\x20]")


def printed_pair(key: Column, separator: str, value: Column) -> Column:
    """Format a key-value pair as one string, rendering nulls as ``null``."""
    key_text, value_text = (
        F.coalesce(part.cast("string"), F.lit("null")) for part in (key, value)
    )
    return F.concat(key_text, F.lit(separator), value_text)


def escape_leading_bom(line: Column) -> Column:
    """Escape a leading byte-order mark (BOM) in each partition's first line so the line round-trips.

    Readers strip a BOM from the start of a file, so an extra one is prepended.
    """
    is_first_row = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    return F.when(
        is_first_row & line.startswith(_BOM), F.concat(F.lit(_BOM), line)
    ).otherwise(line)


def utf8_bytes(value: Column) -> Column:
    """Cast a value to a string and encode it as UTF-8."""
    return value.cast("string").cast("binary")


def url_host(url: Column) -> Column:
    """Return the host of an HTTP(S) URL with ASCII letters lowercased, or an empty string if there is no match."""
    host = F.regexp_extract(url, r"(?i)\Ahttps?://([^/:?#]*)", 1)
    return F.coalesce(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")
    )
