"""Tests for date, time window, and timestamp formatting and parsing functions."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from quayside.functions import times
from quayside.session import sql_setting
from tests.support import assert_rows_equal, at, utc


def assert_column_mapping(frame, sql_type, function, expected):
    """Assert that a column function maps each key of ``expected`` to its value."""
    input_df = frame([(value,) for value in expected], f"value {sql_type}")
    assert_rows_equal(
        input_df.select("value", function(F.col("value"))), list(expected.items())
    )


def test_utc_date_rolls_over_at_midnight_utc(frame):
    expected = {
        utc("2018-11-25T23:59:59.999999"): date(2018, 11, 25),
        utc("2018-11-26T00:00:00"): date(2018, 11, 26),
        at(-0.0015): date(1969, 12, 31),
        None: None,
    }
    assert_column_mapping(frame, "timestamp", times.utc_date, expected)


def test_windows_are_epoch_aligned_for_positive_and_negative_timestamps(frame):
    window_size = timedelta(seconds=20)
    assert_column_mapping(
        frame,
        "timestamp",
        lambda ts: times.window_start(ts, window_size),
        {at(19.9): at(0), at(20): at(20), at(-1): at(-20)},
    )
    assert_column_mapping(
        frame,
        "timestamp",
        lambda ts: times.window_end(ts, window_size),
        {at(0): at(20), at(-20): at(0), None: None},
    )
    assert_column_mapping(
        frame,
        "timestamp",
        lambda ts: times.window_last_instant(ts, window_size),
        {at(3): at(19.999999)},
    )


def test_duration_micros_rejects_zero_duration():
    with pytest.raises(ValueError, match="positive"):
        times.duration_micros(timedelta(0))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_iso_text_truncates_to_milliseconds_regardless_of_session_timezone(
    spark, frame, zone
):
    expected = {
        utc("2018-11-25T00:00:00"): "2018-11-25T00:00:00.000Z",
        utc("2018-03-11T02:30:00.012999"): "2018-03-11T02:30:00.012Z",
        at(-0.0015): "1969-12-31T23:59:59.998Z",
        None: None,
    }
    with sql_setting(spark, "spark.sql.session.timeZone", zone):
        assert_column_mapping(frame, "timestamp", times.iso_text, expected)


def test_sql_timestamp_truncates_toward_zero_and_keeps_at_least_one_fractional_digit(
    frame,
):
    expected = {
        1543104000000999: "2018-11-25 00:00:00.0",
        1543134600120000: "2018-11-25 08:30:00.12",
        -1500: "1969-12-31 23:59:59.999",
        -999: "1970-01-01 00:00:00.0",
        None: None,
    }
    assert_column_mapping(
        frame,
        "bigint",
        lambda micros: times.format_sql_timestamp(
            times.micros_to_millis_timestamp(micros)
        ),
        expected,
    )


def test_shift_timestamp_adds_elapsed_time_across_dst_transition(frame):
    expected = {utc("2018-11-03T12:00:00"): utc("2018-11-04T12:00:00")}
    assert_column_mapping(
        frame,
        "timestamp",
        lambda ts: times.shift_timestamp(ts, timedelta(days=1)),
        expected,
    )


def test_parse_iso_accepts_only_complete_valid_timestamps(frame):
    valid = {
        "2018-11-18T10:00:00Z": utc("2018-11-18T10:00:00"),
        "2018-11-18T10:00:00.5+05:30": utc("2018-11-18T04:30:00.5"),
        "2016-02-29T23:59:59.999999-08:00": utc("2016-03-01T07:59:59.999999"),
    }
    invalid = [
        None,
        "",
        "2018-11-18",
        "2018-11-18 10:00:00Z",
        "2018-11-18T10:00:00",
        " 2018-11-18T10:00:00Z",
        "2018-11-18T10:00:00Z\n",
        "2018-11-31T10:00:00Z",
        "2018-11-18T24:00:00Z",
        "2018-11-18T10:00:00.1234567Z",
    ]
    assert_column_mapping(
        frame, "string", times.parse_iso, valid | dict.fromkeys(invalid)
    )


def test_partition_name_combines_table_name_and_date(frame):
    expected = {date(2018, 1, 5): "plays$20180105", None: None}
    assert_column_mapping(
        frame, "date", lambda day: times.partition_name("plays", day), expected
    )
