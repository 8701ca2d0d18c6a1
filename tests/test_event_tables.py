"""Tests for the jobs that load event tables."""

from collections import Counter
from datetime import date, timedelta

import pytest

from quayside.plans import event_tables
from quayside.queries.events import sequence_to_named_day, stamp_rows
from quayside.sinks.cell_store import CellStore
from quayside.sinks.tables import MissingTableError
from tests.support import assert_matches_sql, assert_rows_equal, at, to_multiset, utc

EVENT_SCHEMA = "event_id bigint, message string, event_ts string"
MESSAGE_SCHEMA = "message_id bigint, body string, publish_ts timestamp"


def assert_evenly_spread(events_df):
    bucket_counts = Counter(
        event_id // 100
        for (event_id,) in to_multiset(events_df.select("event_id")).elements()
    )
    assert sorted(bucket_counts) == list(range(10))
    assert max(bucket_counts.values()) < 1.3 * min(bucket_counts.values())


def test_each_text_load_appends_one_timestamped_event_per_line(workspace, tmp_path):
    (tmp_path / "lines.txt").write_text(" a \n\n a \n")
    table = workspace.table("events")
    for day in (18, 19):
        event_tables.load_text_files(
            f"{tmp_path}/*.txt", table, utc(f"2018-11-{day}T10:00:00")
        )
    expected = [
        (line, f"2018-11-{day}T10:00:00.000Z")
        for day in (18, 19)
        for line in (" a ", "", " a ")
    ]
    assert_rows_equal(
        table.read().filter("event_id BETWEEN 0 AND 999").drop("event_id"), expected
    )


def test_sequences_are_written_to_target_partition_regardless_of_load_time(
    spark, rough_data
):
    stored_df = sequence_to_named_day(spark, rough_data)
    sql = """
        SELECT seq, 'test' AS message, if(seq < n, '2018-11-19', '2018-11-20') || 'T10:00:00.000Z' AS event_ts,
               DATE '2018-11-18' AS partition_day, 'event_log$20181118' AS destination
        FROM (SELECT n, unnest(range(2 * n)) AS seq FROM (SELECT count(*) AS n FROM event_rows))
    """
    assert_matches_sql(stored_df.drop("event_id"), sql, rough_data)
    assert_evenly_spread(stored_df)


def test_generated_event_ids_are_uniform_and_deterministic(spark, rough_data):
    events_df = stamp_rows(spark, rough_data)
    sql = "SELECT line_id, line AS message, '2018-11-18T10:00:00.000Z' AS event_ts FROM text_lines"
    assert_matches_sql(events_df.drop("event_id"), sql, rough_data)
    assert_evenly_spread(events_df)
    assert to_multiset(events_df) == to_multiset(stamp_rows(spark, rough_data))


def test_routing_quarantines_events_without_valid_timestamp(workspace, frame):
    table = workspace.table("events")
    quarantine = workspace.quarantine()
    events_df = frame(
        [(1, "a", "2018-11-18T23:00:00-08:00"), (2, "b", "n/a"), (3, "c", None)],
        EVENT_SCHEMA,
    )
    event_tables.route_events(events_df, table, timedelta(hours=1), quarantine)
    assert_rows_equal(
        table.read().select("event_id", "partition_day"), [(1, date(2018, 11, 19))]
    )
    assert_rows_equal(
        quarantine.table.read().select("event_id", "reason"),
        [(2, "bad_time"), (3, "no_time")],
    )


def test_event_lookup_keeps_latest_record_and_overwrites_existing_table(
    workspace, frame
):
    table = workspace.table("lookup")
    quarantine = workspace.quarantine()
    event_tables.build_event_lookup(
        frame([(9, "old", "2018-11-18T00:00:00Z")], EVENT_SCHEMA), table, quarantine
    )
    events = [
        (1, "greatest text", "2018-11-18T12:00:00+05:30"),
        (1, None, "2018-11-18T10:00:00Z"),
        (1, "a", "2018-11-18T10:00:00.000Z"),
        (None, "no id", "2018-11-18T10:00:00Z"),
    ]
    event_tables.build_event_lookup(frame(events, EVENT_SCHEMA), table, quarantine)
    assert_rows_equal(table.read(), [(1, utc("2018-11-18T10:00:00"), "a", 3)])
    assert_rows_equal(quarantine.table.read().select("reason"), [("no_id",)])


def test_fan_out_to_missing_table_writes_nothing(workspace, frame):
    table = workspace.table("events")
    store = CellStore(workspace.table("cells"))
    with pytest.raises(MissingTableError):
        event_tables.fan_out_messages(
            frame([(1, "a", at(0))], MESSAGE_SCHEMA), table, store
        )
    assert not table.exists()
    assert not store.table.exists()
