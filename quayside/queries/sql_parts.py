"""DuckDB SQL fragments shared across queries. The session time zone must be UTC."""


def window_start_sql(timestamp: str, window_s: int | str) -> str:
    """Build SQL for the start of the epoch-aligned tumbling window containing ``timestamp``."""
    size_us = f"({window_s} * 1000000::BIGINT)"
    return f"make_timestamptz(epoch_us({timestamp}) - (epoch_us({timestamp}) % {size_us} + {size_us}) % {size_us})"


def iso_text_sql(timestamp: str) -> str:
    """Build SQL that formats a timestamp as an ISO-8601 string with millisecond precision."""
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def format_key_value_sql(key: str, separator: str, value: str) -> str:
    """Build SQL that concatenates a key, separator and value, rendering nulls as ``'null'``."""
    return f"coalesce({key}, 'null') || '{separator}' || coalesce({value}, 'null')"


def json_text_sql(value: str) -> str:
    """Build SQL that formats a JSON value as a string, with very small or large floats in scientific notation."""
    number = f"TRY_CAST({value} ->> '$' AS DOUBLE)"
    digits = f"trim(replace(regexp_extract({value} ->> '$', '[0-9.]+'), '.', ''), '0')"
    return f"""
        CASE WHEN json_type({value}) = 'DOUBLE' AND regexp_matches({value} ->> '$', '[.e]')
                  AND {number} <> 0 AND NOT (abs({number}) >= 0.001 AND abs({number}) < 1e7)
             THEN if({number} < 0, '-', '') || {digits}[1] || '.' || coalesce(nullif({digits}[2:], ''), '0')
                  || 'E' || floor(log10(abs({number})))::INT
             ELSE {value} ->> '$' END"""


def json_object_sql(text: str) -> str:
    """Build SQL that parses ``text`` as one JSON object, or null if invalid or with duplicate keys at any depth."""
    parsed = f"if(json_valid({text}), {text}, 'null')::JSON"
    keys_per_object = f"list_append(json_keys({parsed}, '$..*'), json_keys({parsed}))"
    return f"""
        CASE WHEN json_type({parsed}) = 'OBJECT'
                  AND len(list_filter({keys_per_object}, lambda names: list_unique(names) < len(names))) = 0
             THEN {parsed} END"""
