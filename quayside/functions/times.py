"""UTC dates, epoch-aligned windows, and timestamp parsing and formatting.

All values are computed from epoch microseconds, so partitioning and formatting do not depend on the
cluster's time zone. Null timestamps produce null.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_LOCAL_TIME = r"\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d:[0-5]\d)"


def duration_micros(duration: timedelta) -> int:
    """Convert a window or period duration to microseconds. The duration must be positive."""
    if duration <= timedelta(0):
        raise ValueError(f"A window or period must be positive, not {duration}.")
    return duration // timedelta(microseconds=1)


def shift_timestamp(instant: Column, offset: timedelta) -> Column:
    """Shift a timestamp by elapsed time. Adding an interval would apply the session time zone's DST rules."""
    return F.timestamp_micros(
        F.unix_micros(instant) + offset // timedelta(microseconds=1)
    )


def window_index(instant: Column, size: timedelta) -> Column:
    """Return the index of the window containing ``instant``, counted from the epoch and negative before 1970."""
    return F.call_function(
        "div", _floor_micros(instant, size), F.lit(duration_micros(size))
    )


def window_start(instant: Column, size: timedelta) -> Column:
    """Return the inclusive start of the tumbling window containing ``instant``."""
    return F.timestamp_micros(_floor_micros(instant, size))


def window_end(instant: Column, size: timedelta) -> Column:
    """Return the exclusive end of the tumbling window containing ``instant``."""
    return F.timestamp_micros(_floor_micros(instant, size) + duration_micros(size))


def window_last_instant(instant: Column, size: timedelta) -> Column:
    """Return the last microsecond of the tumbling window containing ``instant``."""
    return F.timestamp_micros(
        _floor_micros(instant, size) + (duration_micros(size) - 1)
    )


def utc_date(instant: Column) -> Column:
    """Return the calendar date of ``instant`` in UTC."""
    return F.date_from_unix_date(window_index(instant, timedelta(days=1)).cast("int"))


def partition_name(table: str, day: Column) -> Column:
    """The address of a day partition, such as ``plays$20181125``."""
    return F.concat(F.lit(f"{table}$"), F.replace(day.cast("string"), F.lit("-")))


def micros_to_millis_timestamp(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, truncating toward zero to millisecond precision."""
    return F.timestamp_millis(F.call_function("div", epoch_micros, F.lit(1000)))


def iso_text(instant: Column) -> Column:
    """UTC text like ``2018-11-25T00:00:00.000Z``, cut to milliseconds."""
    seconds = _format_utc_micros(_floor_micros(instant, timedelta(seconds=1)))
    millis = F.lpad(F.pmod(F.unix_millis(instant), F.lit(1000)).cast("string"), 3, "0")
    fallback = F.concat(
        F.replace(seconds, F.lit(" "), F.lit("T")), F.lit("."), millis, F.lit("Z")
    )
    # date_format is twice as fast but uses the session time zone. The optimizer prunes the unused branch.
    formatted = F.date_format(instant, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return F.when(F.current_timezone().isin("UTC", "Etc/UTC"), formatted).otherwise(
        fallback
    )


def format_sql_timestamp(instant: Column) -> Column:
    """UTC text like ``2018-11-25 08:30:00.12``: no trailing zeros, but at least one fraction digit."""
    micros = F.unix_micros(instant)
    return F.concat(
        _format_utc_micros(micros), F.when(micros % 1_000_000 == 0, ".0").otherwise("")
    )


def parse_iso(text: Column, allow_offset: bool = True) -> Column:
    """Parse a full ISO-8601 timestamp ending in ``Z`` or an offset, returning null for any other input.

    A plain cast would also accept padded strings, bare dates and times without a zone, inferring the missing parts.
    """
    zone_pattern = _ISO_OFFSET if allow_offset else "Z"
    return F.when(
        text.rlike(rf"\A{_ISO_LOCAL_TIME}{zone_pattern}\z"),
        text.try_cast("timestamp_ltz"),
    )


def _floor_micros(instant: Column, size: timedelta) -> Column:
    micros = F.unix_micros(instant)
    return micros - F.pmod(micros, F.lit(duration_micros(size)))


def _format_utc_micros(epoch_micros: Column) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", epoch_micros, epoch).cast("string")
