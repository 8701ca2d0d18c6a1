"""Tests for loading, restating, merging and compacting the play table."""

import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.plans import compaction, play_loads
from quayside.plans.deletions import delete_plays
from quayside.queries.plays import compact_day_partitions
from quayside.sinks.days import append_by_event_day
from quayside.sources.datasets import DATASET_SCHEMAS
from quayside.sources.files import AVRO_FORMAT
from quayside.sources.manifest import Manifest
from quayside.sources.plays import PLAY_AVRO_COLUMNS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    to_multiset,
    get_physical_plan,
    unreadable,
    utc,
)

SUNDAY = date(2018, 11, 25)
MONDAY = date(2018, 11, 26)
P1 = ("p1", utc("2018-11-25T00:00:00"), "start")
P2 = ("p2", utc("2018-11-25T23:59:59.999999"), "pause")
P3 = ("p3", utc("2018-11-26T00:00:00"), None)
P4 = (None, at(-0.0015), "seek")
P5 = ("p5", None, "stop")
PLAY_SCHEMA = DATASET_SCHEMAS["play_records"]


def make_upload_row(file_id, landed_day, mode, target_day):
    return (
        file_id,
        f"file-{file_id}",
        "avro",
        utc(f"2018-11-{landed_day}T03:00:00"),
        mode,
        target_day,
        None,
    )


@pytest.fixture
def avro(frame, tmp_path):
    """Return a helper that writes records as Avro under ``tmp_path`` and returns the output path."""

    def write(name, *records):
        frame(records, PLAY_AVRO_COLUMNS).write.format(AVRO_FORMAT).save(
            str(tmp_path / name)
        )
        return str(tmp_path / name)

    return write


@pytest.fixture
def table(workspace):
    return workspace.table("plays")


@pytest.fixture
def filled_table(table, frame):
    plays_df = frame(
        [P1, P2, P3, P5], "play_id string, date_time timestamp, play_event string"
    )
    append_by_event_day(table, plays_df, F.col("date_time"))
    return table


@pytest.fixture
def history(frame):
    """Return play records and landed files that mix appends with partition overwrites.

    Sunday is overwritten on two load days, between appends. Monday is overwritten by an empty file.
    """
    files = [
        make_upload_row(1, 26, "append", SUNDAY),
        make_upload_row(2, 27, "truncate", SUNDAY),
        make_upload_row(3, 27, "append", MONDAY),
        make_upload_row(4, 28, "truncate", SUNDAY),
        make_upload_row(5, 28, "truncate", SUNDAY),
        make_upload_row(6, 28, "append", SUNDAY),
        make_upload_row(7, 29, "truncate", MONDAY),
        make_upload_row(8, 29, "truncate", None),
    ]
    records_by_file = {
        1: [P1, P3, P5],
        2: [P2],
        3: [P1, P3, P4],
        4: [P1, P1, P3],
        5: [P2, P5],
        6: [P2],
        8: [P1],
        99: [P1],
    }
    records = [
        (file_id, *record)
        for file_id, file_records in records_by_file.items()
        for record in file_records
    ]
    return frame(records, PLAY_SCHEMA), frame(files, DATASET_SCHEMAS["landed_files"])


def collect_play_ids(table):
    return sorted(row.play_id for row in table.read().collect())


def test_avro_to_parquet_prepends_partition_date_and_preserves_microseconds(
    spark, avro, tmp_path
):
    play_loads.convert_avro_to_parquet(
        spark, avro("in", P1, P2, P3, P4, P5), str(tmp_path / "out")
    )
    output = pq.read_table(tmp_path / "out")
    assert output.schema.names == [
        "DATE_FOR_PARTITIONING",
        "play_id",
        "dateTime",
        "event",
    ]
    assert output.schema.field("dateTime").type.unit == "us"
    assert to_multiset(output) == to_multiset(
        [
            (SUNDAY, *P1),
            (SUNDAY, *P2),
            (MONDAY, *P3),
            (date(1969, 12, 31), *P4),
            (None, *P5),
        ]
    )


def test_sales_rows_format_timestamps_as_strings(avro, table):
    play_loads.load_sales_rows(avro("in", P1, P4, P5), table)
    expected = [
        ("p1", 11, "2018-11-25 00:00:00.0"),
        (None, 11, "1969-12-31 23:59:59.999"),
        ("p5", 11, None),
    ]
    assert_rows_equal(table.read(), expected)


def test_upload_is_appended_to_target_partition_regardless_of_event_time(
    avro, frame, table, tmp_path
):
    avro("file_id=1", P1, P3, P5)
    avro("file_id=2", P2)
    files_df = frame(
        [
            make_upload_row(1, 26, "append", SUNDAY),
            make_upload_row(2, 26, "append", None),
        ],
        DATASET_SCHEMAS["landed_files"],
    )
    play_loads.append_to_target_days(str(tmp_path), files_df, table)
    assert_rows_equal(
        play_loads.summarize_loads_per_file(table),
        [(1, SUNDAY, "plays$20181125", 3, P1[1], P3[1])],
    )


def test_manifest_assigns_file_ids_without_partition_discovery(
    spark, frame, avro, tmp_path
):
    landing_dir = "file_id=9/new uploads"
    for file_id, record in [(-1, P1), (2**40, P2), (3, P3)]:
        avro(f"{landing_dir}/file_id={file_id}", record)
    manifest = Manifest.of_uploads(
        str(tmp_path / landing_dir), frame([(-1,), (2**40,)], "file_id bigint")
    )
    records_df = manifest.read(spark, PLAY_AVRO_COLUMNS)
    assert_rows_equal(records_df, [(*P1, -1), (*P2, 2**40)])
    assert "PartitionFilters: []" in get_physical_plan(
        records_df.filter("file_id = -1")
    )


def test_delete_rewrites_only_affected_partitions(frame, filled_table):
    sunday_noon_micros = int(utc("2018-11-25T12:00:00").timestamp()) * 10**6
    deletion_rows = [
        (key, sunday_noon_micros) for key in (b"p1", b"p2", b"P3", b"p5", b"\xff")
    ]
    deletions_df = frame(deletion_rows, "row_key binary, delete_version bigint")
    assert set(delete_plays(filled_table, deletions_df)) == {SUNDAY, None}
    assert delete_plays(filled_table, deletions_df) == []
    assert collect_play_ids(filled_table) == ["p2", "p3"]


EXPECTED_AFTER_DAILY_LOADS = [
    (1, "p5"),
    (3, None),
    (4, "p1"),
    (4, "p1"),
    (5, "p2"),
    (6, "p2"),
]


def test_merge_inserts_each_record_once_without_rewriting_files(history, table):
    records_df, files_df = history
    play_loads.merge_plays(records_df, files_df.filter("file_id = 1"), table)
    initial_files = set(table.read().inputFiles())
    for _ in range(2):
        play_loads.merge_plays(records_df, files_df, table)
    assert_rows_equal(
        table.read().select("play_id", "first_file_id"),
        [("p1", 1), ("p3", 1), ("p5", 1), ("p2", 2), (None, 3)],
    )
    assert initial_files < set(table.read().inputFiles())


def test_date_range_report_uses_partition_pruning(filled_table):
    report_df = play_loads.count_events_per_day(
        filled_table, MONDAY, MONDAY + timedelta(days=1)
    )
    assert "PartitionFilters: [isnotnull(partition_day" in get_physical_plan(report_df)
    assert_rows_equal(report_df, [(MONDAY, None, 1, 1)])


def test_compaction_writes_one_file_per_small_partition_and_preserves_rows(
    spark, rough_data
):
    report_df = compact_day_partitions(spark, rough_data)
    sql = """
        SELECT date_time::DATE AS partition_day, count(*) AS record_count, count(DISTINCT play_id) AS play_count,
               min(date_time) AS first_time, max(date_time) AS last_time, 1::BIGINT AS files_after
        FROM play_records GROUP BY partition_day
    """
    assert_matches_sql(report_df.drop("files_before"), sql, rough_data)
    assert report_df.agg(F.max("files_before")).first()[0] >= 3


@pytest.fixture
def fragmented_table(spark, table):
    table.append(
        spark.range(0, 40_000, numPartitions=8).withColumn(
            "partition_day", F.lit(SUNDAY)
        ),
        ["partition_day"],
    )
    return table


def test_large_partition_is_compacted_into_multiple_files(fragmented_table):
    original_rows = to_multiset(fragmented_table.read())
    assert_rows_equal(
        compaction.compact_partitions(fragmented_table, target_file_bytes=60_000),
        [(SUNDAY, 8, 3)],
    )
    assert to_multiset(fragmented_table.read()) == original_rows


def test_completed_day_is_archived_and_rearchived_only_after_late_data(
    workspace, frame, table
):
    archive = workspace.table("archive")

    def append_and_archive(load_id, *days):
        table.append_once(
            frame([(1, day) for day in days], "id int, partition_day date"),
            load_id,
            ["partition_day"],
        )
        return compaction.archive_completed_days(table, archive, before=MONDAY)

    assert append_and_archive("first", SUNDAY, MONDAY) == [SUNDAY]
    assert append_and_archive("second", MONDAY) == []
    assert append_and_archive("late", SUNDAY) == [SUNDAY]
    assert_rows_equal(archive.read(), [(1, SUNDAY), (1, SUNDAY)])
    assert len(archive.read().inputFiles()) == 1
    with unreadable(table, "true"), unreadable(archive, "true"):
        assert append_and_archive("undated", None) == [None]


def test_compaction_aborts_without_data_loss_on_row_count_mismatch(
    fragmented_table, monkeypatch
):
    monkeypatch.setattr(
        compaction, "_dealt_into_files", lambda df, plan: df.filter("id > 0")
    )
    with pytest.raises(compaction.RowCountMismatchError):
        compaction.compact_partitions(fragmented_table)
    assert fragmented_table.read().count() == 40_000
