"""Tests for streaming jobs, most of which are interrupted mid-batch and restarted."""

import os
import random
import string
import time
from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quayside.operators.enrichment import KeyValueMap
from quayside.operators.intervals import interval_bucket, overlapping_buckets
from quayside.operators.station_feed import flatten_station_fields
from quayside.operators.transport import RecordedTransport
from quayside.session import sql_setting
from quayside.sinks.cell_store import CellStore
from quayside.sources.datasets import DATASET_SCHEMAS
from quayside.sources.files import AVRO_FORMAT
from quayside.sources.lookup_query import LookupQuery
from quayside.sources.plays import PLAY_AVRO_COLUMNS
from quayside.sources.streams import TickClock, csv_upload_stream, plain_file_stream
from quayside.streaming import ingestion, lookups, totals
from quayside.streaming.reloads import (
    enrich_from_live_table,
    publish_map_per_tick,
    run_on_ticks,
)
from quayside.streaming.runner import StreamRunConfig
from quayside.streaming.running_table import IncrementalTable
from quayside.streaming.service import ServiceSinks, enrich_requests, retry_dead_letters
from quayside.streaming.sessions import track_sessions
from tests.support import (
    assert_rows_equal,
    at,
    with_read_counter,
    fewer_tasks_than,
    fail_after_first_partition,
    stopped_at,
    unreadable,
)

SECONDS_PER_DAY = 86_400
SNAPSHOT_SCHEMA = "taken timestamp, id string, name string"


class ParquetStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, frame, path, dataset):
        self.path = str(path)
        self._frame = frame
        self._schema = DATASET_SCHEMAS[dataset]
        self.stream = spark.readStream.schema(self._schema).parquet(self.path)

    def land(self, *rows):
        self._frame(rows, self._schema).coalesce(1).write.mode("append").parquet(
            self.path
        )


@pytest.fixture
def inbox(spark, frame, tmp_path):
    return lambda dataset: ParquetStreamSource(spark, frame, tmp_path, dataset)


@pytest.fixture
def topic(inbox):
    return inbox("topic_messages")


@pytest.fixture
def output(workspace):
    return workspace.table("output")


@pytest.fixture
def source(workspace):
    return workspace.table("source").create(SNAPSHOT_SCHEMA)


@pytest.fixture
def lookup(workspace, source):
    query = LookupQuery(f"SELECT * FROM {source.name}", "id", "name", taken_at="taken")
    return lookups.LookupConfig(query, workspace.quarantine(strict=True))


def message(message_id, body, published_s, delivered_s=None):
    return (
        message_id,
        body,
        at(published_s),
        at(published_s if delivered_s is None else delivered_s),
    )


@pytest.mark.parametrize(
    "after", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_subscription_is_ingested_exactly_once(topic, output, run, after):
    topic.land(message(1, None, -1), message(1, None, -1))
    with stopped_at(output, "publish", after):
        ingestion.ingest_subscription(topic.path, output, run).awaitTermination()
    topic.land(message(2, "", 0))
    ingestion.ingest_subscription(topic.path, output, run).awaitTermination()
    first_row = (1, None, "1969-12-31T23:59:59.000Z", date(1969, 12, 31))
    assert_rows_equal(
        output.read().drop("load_id"),
        [first_row, first_row, (2, "", "1970-01-01T00:00:00.000Z", date(1970, 1, 1))],
    )


def test_batches_from_new_checkpoint_are_not_treated_as_replays(
    workspace, topic, output
):
    topic.land(message(1, "a", 0))
    for checkpoint_name in ("one", "another"):
        StreamRunConfig(workspace.path(checkpoint_name)).start(
            topic.stream, output.append_once
        ).awaitTermination()
    assert output.read().count() == 2


def test_operators_accept_streaming_dataframes(
    frame, inbox, output, run, no_broadcasts
):
    feed = inbox("station_feeds")
    feed.land((1, at(0), '{"data": {"stations": [{"id": "a"}, {"id": "b"}]}}'))
    station_names = KeyValueMap(
        frame([("a", "Quay Street")], "lookup_key string, lookup_value string")
    )
    enriched_df = station_names.enrich(
        flatten_station_fields(feed.stream).withColumnRenamed("field_value", "body")
    )
    run.start(enriched_df, output.append_once).awaitTermination()
    assert_rows_equal(
        output.read().select("body", "lookup_value"),
        [("a", "Quay Street"), ("b", None)],
    )


def test_redeliveries_are_deduplicated_regardless_of_delay(topic, output, run):
    topic.land(message(-(2**63), "a", 0, 5), message(-(2**63), "a", 0, 1))
    with stopped_at(output, "publish", after=True):
        ingestion.keep_first_deliveries(topic.stream, output, run).awaitTermination()
    topic.land(
        message(-(2**63), "a", 0, 400 * SECONDS_PER_DAY),
        message(2**63 - 1, "a", -SECONDS_PER_DAY, 400 * SECONDS_PER_DAY),
    )
    ingestion.keep_first_deliveries(topic.stream, output, run).awaitTermination()
    expected = [
        message(-(2**63), "a", 0, 1),
        message(2**63 - 1, "a", -SECONDS_PER_DAY, 400 * SECONDS_PER_DAY),
    ]
    assert_rows_equal(output.read().drop("id_range", "load_id"), expected)


def test_deduplication_prunes_unrelated_id_ranges(topic, output, run):
    topic.land(*(message(message_id, "a", 0) for message_id in range(0, 200, 5)))
    ingestion.keep_first_deliveries(
        topic.stream, output, run, ids_per_range=10
    ).awaitTermination()
    topic.land(message(5, "a", 0, SECONDS_PER_DAY), message(6, "a", 0))
    with unreadable(output, "id_range > 0"):
        ingestion.keep_first_deliveries(
            topic.stream, output, run, ids_per_range=10
        ).awaitTermination()
    assert output.read().count() == 41


def test_csv_uploads_are_loaded_once_and_only_if_all_lines_are_valid(
    workspace, output, run, tmp_path
):
    landing_dir = tmp_path / "landing"
    schema_dir = tmp_path / "schemas"
    quarantine = workspace.quarantine()
    landing_dir.mkdir()
    schema_dir.mkdir()
    (schema_dir / "v1.json").write_text(
        '[{"name": "message", "type": "STRING"}, {"name": "event_id", "type": "INT64"}]'
    )

    def ingest_and_count(*uploads):
        for schema_name, file_id, text in uploads:
            upload_dir = (
                landing_dir / f"schema_name={schema_name}" / f"file_id={file_id}"
            )
            upload_dir.mkdir(parents=True)
            (upload_dir / "export.csv").write_text(text)
        ingestion.ingest_csv_uploads(
            str(landing_dir), str(schema_dir), output, quarantine, run
        ).awaitTermination()
        return output.read().count()

    assert ingest_and_count() == 0
    assert ingest_and_count(("v1.json", 1, '"a,b",1\n,2\n')) == 2
    assert ingest_and_count() == 2
    assert (
        ingest_and_count(
            ("v1.json", 2, "c,3\n"),
            ("v1.json", 3, "d,4\ne,x\n\n"),
            ("v2.json", 4, "f,5\n"),
        )
        == 3
    )
    assert_rows_equal(
        output.read().drop("load_id"),
        [(1, 1, "a,b", None), (1, 2, None, None), (2, 3, "c", None)],
    )
    assert_rows_equal(
        quarantine.table.read().select("file_id", "reasons"),
        [(3, ["field_count", "type"]), (4, ["no_schema"])],
    )


def test_backlog_does_not_split_uploads_and_each_upload_gets_a_receipt(
    workspace, output, run, tmp_path
):
    landing_dir = tmp_path / "landing"
    schema_dir = tmp_path / "schemas"
    quarantine = workspace.quarantine()
    schema_dir.mkdir()
    for schema_name, type_name in {
        "v1": "INT64",
        "clash": "STRING",
        "unused": "BOOL",
    }.items():
        (schema_dir / schema_name).write_text(
            f'[{{"name": "event_id", "type": "{type_name}"}}]'
        )
    for file_id, (schema_name, *parts) in enumerate(
        [("v1", "1", "2"), ("v1", "3", "x"), ("clash", "4"), ("v1", "")]
    ):
        upload_dir = landing_dir / f"schema_name={schema_name}" / f"file_id={file_id}"
        upload_dir.mkdir(parents=True)
        for part_index, text in enumerate(parts):
            (upload_dir / f"{part_index}.csv").write_text(text)
    ingestion.ingest_csv_uploads(
        str(landing_dir), str(schema_dir), output, quarantine, run, max_batch_bytes=1
    ).awaitTermination()
    assert_rows_equal(output.read().select("event_id"), [(1,), (2,)])
    assert_rows_equal(
        quarantine.table.read().select("file_id", "reasons"),
        [(1, ["type"]), (2, ["schema_conflict"])],
    )
    assert quarantine.table.read().select("load_id").distinct().count() == 2
    ingestion.write_upload_receipts(
        str(landing_dir), output, quarantine, workspace.table("receipts")
    )
    assert_rows_equal(
        workspace.table("receipts").read(), [(0, 2, 0), (1, 0, 1), (2, 0, 1), (3, 0, 0)]
    )


def test_ingestion_and_receipts_use_fewer_tasks_than_uploads(
    spark, workspace, output, run, tmp_path
):
    landing_dir = tmp_path / "landing"
    schema_dir = tmp_path / "schemas"
    quarantine = workspace.quarantine()
    schema_dir.mkdir()
    (schema_dir / "v1").write_text('[{"name": "event_id", "type": "INT64"}]')
    file_ids = range(100 + 25 * spark.sparkContext.defaultParallelism)
    for file_id in file_ids:
        upload_dir = landing_dir / "schema_name=v1" / f"file_id={file_id}"
        upload_dir.mkdir(parents=True)
        (upload_dir / "export.csv").write_text("7\n" * (file_id % 3))

    spark.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    with fewer_tasks_than(spark, len(file_ids)):
        ingestion.ingest_csv_uploads(
            str(landing_dir), str(schema_dir), output, quarantine, run
        ).awaitTermination()
    spark.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    with fewer_tasks_than(spark, len(file_ids)):
        ingestion.write_upload_receipts(
            str(landing_dir), output, quarantine, workspace.table("receipts")
        )
    assert_rows_equal(
        workspace.table("receipts").read(),
        [(file_id, file_id % 3, 0) for file_id in file_ids],
    )


def test_small_uploads_are_packed_into_shared_partitions(spark, run, tmp_path):
    file_ids = range(100 * spark.sparkContext.defaultParallelism)
    for file_id in file_ids:
        upload_dir = tmp_path / "schema_name=v1" / f"file_id={file_id}"
        upload_dir.mkdir(parents=True)
        (upload_dir / "export.csv").write_text("7")
    batches = []

    def record_batch(batch_df, load_id):
        batches.append(
            (
                batch_df.rdd.getNumPartitions(),
                sorted(row.file_id for row in batch_df.collect()),
            )
        )

    run.start(csv_upload_stream(spark, str(tmp_path)), record_batch).awaitTermination()
    assert batches == [(spark.sparkContext.defaultParallelism, list(file_ids))]


def test_upload_path_parsing_matches_partition_discovery(spark, output, run, tmp_path):
    landing_dir = tmp_path / "landing"
    schema_names = [
        "v1.json",
        "a b+c}",
        "%2Fa%3Db%0A",
        "%2541",
        "100%",
        "%zz%e9",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    for file_id, schema_name in enumerate(schema_names, start=-1):
        parts_dir = (
            landing_dir / f"schema_name={schema_name}" / f"file_id={file_id}" / "parts"
        )
        parts_dir.mkdir(parents=True)
        (parts_dir / "file_id=7.csv").write_text(schema_name)
    (landing_dir / "notes.txt").write_text("not an upload")
    expected_df = spark.read.schema(
        "line string, schema_name string, file_id bigint"
    ).text(str(landing_dir))
    run.start(
        csv_upload_stream(spark, str(landing_dir)), output.append_once
    ).awaitTermination()
    assert expected_df.count() == len(schema_names)
    assert_rows_equal(output.read().select(expected_df.columns), expected_df)


@pytest.mark.parametrize(
    "folder", ["schema_name=v1/file_id=seven", "schema_name=v1", "file_id=7"]
)
def test_invalid_upload_path_fails_stream(spark, output, run, tmp_path, folder):
    (tmp_path / folder).mkdir(parents=True)
    (tmp_path / folder / "export.csv").write_text("7")
    with sql_setting(spark, "spark.sql.ansi.enabled", "false"), pytest.raises(
        StreamingQueryException, match=folder
    ):
        run.start(
            csv_upload_stream(spark, str(tmp_path)), output.append_once
        ).awaitTermination()


@pytest.mark.parametrize(
    ("watched", "loaded", "rejected"),
    [("drop", 3, [["required"]]), ("drop/test.csv", 2, [])],
)
def test_plain_csv_ingestion_waits_for_files_and_loads_each_once(
    workspace, output, run, tmp_path, watched, loaded, rejected
):
    schema_file = tmp_path / "schema.json"
    quarantine = workspace.quarantine()
    schema_file.write_text(
        '[{"name": "n", "type": "INT64", "mode": "REQUIRED"}, {"name": "note", "type": "STRING"}]'
    )

    def ingest_and_count(**files):
        for name, text in files.items():
            (tmp_path / "drop").mkdir(exist_ok=True)
            (tmp_path / "drop" / f"{name}.csv").write_text(text)
        ingestion.ingest_plain_csv(
            str(tmp_path / watched), str(schema_file), output, quarantine, run
        ).awaitTermination()
        return output.read().count()

    assert [
        ingest_and_count(),
        ingest_and_count(test="1,a\n2,\n"),
        ingest_and_count(good="3,c", bad="4,d\n,e"),
    ] == [0, 2, loaded]
    assert output.read().columns == ["n", "note", "load_id"]
    assert [row.reasons for row in quarantine.table.read().collect()] == rejected


def test_small_plain_files_are_packed_into_shared_partitions(
    spark, workspace, output, run, tmp_path
):
    landing_dir = tmp_path / "drop"
    schema_file = tmp_path / "schema.json"
    landing_dir.mkdir()
    schema_file.write_text('[{"name": "n", "type": "INT64"}]')
    numbers = range(500 + 400 * spark.sparkContext.defaultParallelism)
    for number in numbers:
        (landing_dir / f"{number}.csv").write_text(str(number))
    with fewer_tasks_than(spark, len(numbers) // 32):
        ingestion.ingest_plain_csv(
            str(landing_dir), str(schema_file), output, workspace.quarantine(), run
        ).awaitTermination()
    assert_rows_equal(output.read().select("n"), list(zip(numbers)))


def test_plain_file_stream_respects_session_config_without_modifying_it(
    spark, run, tmp_path
):
    for file_index in range(40):
        (tmp_path / f"{file_index}.csv").write_text("7")
    partition_counts = []
    with sql_setting(spark, "spark.sql.files.openCostInBytes", "128m"):
        original_conf = spark.conf.getAll
        lines_df = plain_file_stream(spark, str(tmp_path))
        assert lines_df.sparkSession is spark
        assert spark.conf.getAll == original_conf
        run.start(
            lines_df,
            lambda batch_df, load_id: partition_counts.append(
                batch_df.rdd.getNumPartitions()
            ),
        ).awaitTermination()
    assert partition_counts == [40]


def test_csv_stream_started_on_empty_directory_waits_for_files(
    workspace, output, tmp_path
):
    landing_dir = tmp_path / "landing"
    upload_dir = tmp_path / "schema_name=v1" / "file_id=1"
    for directory in (landing_dir, upload_dir, tmp_path / "schemas"):
        directory.mkdir(parents=True)
    (tmp_path / "schemas" / "v1").write_text('[{"name": "event_id", "type": "INT64"}]')
    (upload_dir / "export.csv").write_text("7\n")
    run = StreamRunConfig(
        workspace.path("checkpoint"), every=timedelta(milliseconds=50)
    )
    job = ingestion.ingest_csv_uploads(
        str(landing_dir), str(tmp_path / "schemas"), output, workspace.quarantine(), run
    )
    try:
        job.processAllAvailable()
        upload_dir.parent.rename(landing_dir / upload_dir.parent.name)
        job.processAllAvailable()
    finally:
        job.stop()
    assert_rows_equal(output.read().select("file_id", "event_id"), [(1, 7)])


def test_fan_out_recovers_from_failure_between_sinks_without_rewriting_first_sink(
    workspace, frame, output, run, tmp_path
):
    store = CellStore(workspace.table("cells"))
    records = [
        ("p", at(SECONDS_PER_DAY), "stop"),
        ("p", at(0), "start"),
        ("p", None, "seek"),
        ("", at(0), "start"),
    ]
    frame(records, PLAY_AVRO_COLUMNS).write.mode("append").format(AVRO_FORMAT).save(
        str(tmp_path)
    )
    with stopped_at(store.table, "append"):
        ingestion.fan_out_plays(str(tmp_path), output, store, run).awaitTermination()
    original_files = sorted(output.read().inputFiles())
    ingestion.fan_out_plays(str(tmp_path), output, store, run).awaitTermination()
    assert sorted(output.read().inputFiles()) == original_files
    assert_rows_equal(
        ingestion.reconcile_play_sinks(output, store),
        [("p", 3, 2, "stop", at(SECONDS_PER_DAY)), ("", 1, 1, None, None)],
    )


def test_replayed_batch_keeps_original_outcomes_until_dead_letters_are_retried(
    workspace, frame, inbox, run
):
    requests = inbox("service_requests")
    sinks = ServiceSinks(*map(workspace.table, ["calls", "replies", "dead"]))
    requests.land((1, at(0), "a"), (2, at(0), "b"))

    def make_single_url_transport(url):
        return RecordedTransport(
            frame([(url, 1, 500, "boom", None, 1)], DATASET_SCHEMAS["service_replies"])
        )

    with stopped_at(sinks.dead_letters, "stage"):
        enrich_requests(
            requests.stream, make_single_url_transport("a"), sinks, run
        ).awaitTermination()
    enrich_requests(
        requests.stream, make_single_url_transport("b"), sinks, run
    ).awaitTermination()
    assert_rows_equal(
        sinks.outcomes().select("url", "sink", "message"),
        [("a", "replies", "boom"), ("b", "dead_letter", "Error")],
    )

    for _ in range(2):
        retry_dead_letters(make_single_url_transport("b"), sinks, attempt=1)
    assert_rows_equal(sinks.replies.read().select("url"), [("a",), ("b",)])
    assert_rows_equal(sinks.unanswered(), [])


def test_words_are_counted_once_across_restart_regardless_of_file_age(
    output, run, tmp_path
):
    (tmp_path / "one.txt").write_text("to be\nto")
    with stopped_at(output, "publish", after=True):
        totals.count_streaming_words(str(tmp_path), output, run).awaitTermination()
    (tmp_path / "two.txt").write_text("to go")
    os.utime(tmp_path / "two.txt", (0, 0))
    totals.count_streaming_words(str(tmp_path), output, run).awaitTermination()
    assert_rows_equal(output.read().drop("bucket"), [("to", 3), ("be", 1), ("go", 1)])


def test_late_message_updates_its_window_without_rewriting_other_partitions(
    topic, output, run
):
    topic.land(message(1, None, 19), message(2, "a", SECONDS_PER_DAY))
    with stopped_at(output, "publish", after=True):
        totals.count_messages_per_window(topic.stream, output, run).awaitTermination()
    original_files = set(output.read().inputFiles())
    topic.land(message(3, None, 0, 20))
    totals.count_messages_per_window(topic.stream, output, run).awaitTermination()
    assert_rows_equal(
        output.read().drop("window_group"),
        [
            (at(0), at(20), None, 2, 1),
            (at(SECONDS_PER_DAY), at(SECONDS_PER_DAY + 20), "a", 1, 0),
        ],
    )
    assert len(original_files & set(output.read().inputFiles())) == 1


def test_incremental_table_deletes_only_its_own_old_versions(spark, output):
    output.replace(spark.range(1))
    incremental_table = IncrementalTable(output)
    version_files = [output.read().inputFiles()[0]]
    for batch_id in range(4):
        incremental_table.rewrite(
            output.read().union(spark.range(1)), f"batch-{batch_id}"
        )
        version_files.append(output.read().inputFiles()[0])
    assert [Path(urlsplit(uri).path).exists() for uri in version_files] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert output.read().count() == 5


def test_small_batch_upserts_word_counts_in_affected_buckets_only(
    output, run, tmp_path
):
    (tmp_path / "one.txt").write_text(" ".join(string.ascii_lowercase))
    totals.count_streaming_words(str(tmp_path), output, run).awaitTermination()
    affected_buckets = tuple(
        {
            row.bucket
            for row in output.read().filter("word IN ('a', 'b', 'c')").collect()
        }
    )
    (tmp_path / "two.txt").write_text("a b c")
    with unreadable(output, f"bucket NOT IN {affected_buckets}"):
        with fail_after_first_partition(output):
            totals.count_streaming_words(str(tmp_path), output, run).awaitTermination()
        totals.count_streaming_words(str(tmp_path), output, run).awaitTermination()
    assert_rows_equal(
        output.read().drop("bucket"),
        list(Counter(string.ascii_lowercase + "abc").items()),
    )


def test_out_of_order_reading_is_counted_but_does_not_overwrite_latest(
    workspace, inbox, output, run
):
    feed = inbox("station_feeds")
    quarantine = workspace.quarantine()
    feed.land(
        (
            1,
            at(9),
            '{"data": {"stations": [{"id": "a", "bikes": "n/a", "ok": false}]}}',
        ),
        (2, at(9), "junk"),
    )
    with stopped_at(output, "stage"):
        totals.track_latest_readings(
            feed.stream, output, quarantine, run
        ).awaitTermination()
    feed.land(
        (
            3,
            at(1),
            '{"data": {"stations": [{"id": "a", "bikes": 4, "ok": true}, {"id": 5}]}}',
        )
    )
    totals.track_latest_readings(
        feed.stream, output, quarantine, run
    ).awaitTermination()
    latest_df = output.read()
    assert_rows_equal(
        latest_df.select("station_id", "bikes", "is_ok", "reading_count"),
        [("a", None, False, 2)],
    )
    assert_rows_equal(quarantine.table.read().select("line"), [("junk",)])


@pytest.mark.parametrize(
    "halfway", [False, True], ids=["stop_before_writing", "stop_between_days"]
)
def test_late_record_merges_two_sessions_across_midnight(
    workspace, inbox, output, run, halfway
):
    plays = inbox("play_records")
    seen_table = workspace.table("seen")
    before_midnight = at(SECONDS_PER_DAY - 1800)
    midnight = at(SECONDS_PER_DAY)
    after_midnight = at(SECONDS_PER_DAY + 1800)
    plays.land(
        (1, "p", before_midnight, None),
        (1, "p", after_midnight, "stop"),
        (1, "q", at(0), "Stop"),
        (1, "q", at(1801), "x"),
    )
    track_sessions(plays.stream, output, seen_table, run).awaitTermination()
    assert output.read().count() == 4
    plays.land(
        (2, "p", midnight, "seek"),
        (2, "p", before_midnight, None),
        (2, None, midnight, "x"),
        (2, "p", None, "x"),
    )
    with fail_after_first_partition(output) if halfway else stopped_at(output, "stage"):
        track_sessions(plays.stream, output, seen_table, run).awaitTermination()
    track_sessions(plays.stream, output, seen_table, run).awaitTermination()
    expected = [
        ("p", before_midnight, after_midnight, 3, True),
        ("q", at(0), at(0), 1, False),
        ("q", at(1801), at(1801), 1, False),
    ]
    assert_rows_equal(output.read().drop("slot"), expected)


def test_new_record_does_not_scan_earlier_record_or_session_partitions(
    workspace, inbox, output, run
):
    plays = inbox("play_records")
    seen_table = workspace.table("seen")
    plays.land(*((1, "p", at(3600 * hour), None) for hour in range(23)))
    track_sessions(plays.stream, output, seen_table, run).awaitTermination()
    plays.land((2, "p", at(3600 * 22 + 60), "stop"))
    with unreadable(seen_table, "period < 7"), unreadable(output, "slot < 2 * 7"):
        track_sessions(plays.stream, output, seen_table, run).awaitTermination()
    assert_rows_equal(output.read().groupBy("record_count").count(), [(1, 22), (2, 1)])


def test_late_record_updates_long_session_without_scanning_later_partitions(
    workspace, inbox, output, run
):
    plays = inbox("play_records")
    seen_table = workspace.table("seen")
    long_session_records = [
        (1, "kiosk", at(1800 * step), None) for step in range(-3, 47)
    ]
    plays.land(
        *long_session_records, *((1, "p", at(3600 * hour), None) for hour in range(23))
    )
    track_sessions(plays.stream, output, seen_table, run).awaitTermination()
    plays.land(
        (2, "p", at(3660), None),
        (2, "kiosk", at(3660), None),
        (2, "p", at(3600 * 22 + 60), None),
    )
    with unreadable(seen_table, "period BETWEEN 1 AND 6"), unreadable(
        output, "slot BETWEEN 2 * 1 AND 2 * 6"
    ):
        track_sessions(plays.stream, output, seen_table, run).awaitTermination()
    assert_rows_equal(
        output.read().groupBy("record_count").count(), [(1, 21), (2, 2), (51, 1)]
    )


def test_interval_bucket_overlaps_every_period_in_interval(frame):
    intervals = [
        (base + low, base + high)
        for base in (-20, 2**40 - 20)
        for high in range(40)
        for low in range(high + 1)
    ]
    bucketed_df = frame(intervals, "first bigint, last bigint").select(
        "*", interval_bucket(F.col("first"), F.col("last"))
    )
    for first, last, bucket in bucketed_df.collect():
        assert all(
            bucket in overlapping_buckets([period]) for period in range(first, last + 1)
        )
        assert 2 * first <= bucket <= 2 * last


def test_sessions_are_independent_of_arrival_order(workspace, inbox, output, run):
    rng = random.Random(5)
    plays = inbox("play_records")
    records = [
        (rng.choice("pq"), SECONDS_PER_DAY + 600 * rng.randrange(-60, 60))
        for _ in range(100)
    ]
    for start in range(0, len(records), 25):
        plays.land(
            *(
                (1, play_id, at(seconds), None)
                for play_id, seconds in records[start : start + 25]
            )
        )
        track_sessions(
            plays.stream, output, workspace.table("seen"), run
        ).awaitTermination()

    sessions = []
    for play_id, seconds in sorted(set(records)):
        if (
            not sessions
            or sessions[-1][0] != play_id
            or seconds - sessions[-1][1][-1] > 1800
        ):
            sessions.append((play_id, []))
        sessions[-1][1].append(seconds)
    expected = [
        (play_id, at(times[0]), at(times[-1]), len(times), False)
        for play_id, times in sessions
    ]
    assert_rows_equal(output.read().drop("slot"), expected)


def test_messages_are_buffered_until_snapshot_is_ready_and_emitted_exactly_once(
    workspace, frame, topic, source, lookup, output, run
):
    pending_table = workspace.table("held")

    def run_enrichment_at(now_s):
        job = lookups.enrich_by_window_snapshot(
            topic.stream, lookup, output, pending_table, run, clock=lambda: at(now_s)
        )
        job.awaitTermination()
        return output.read().select("message_id", "enriched")

    source.append(frame([(at(11), "a", "early")], SNAPSHOT_SCHEMA))
    topic.land(message(1, "a", 3), message(2, "a", 21), message(3, "a", 41))
    assert_rows_equal(run_enrichment_at(12), [])
    source.append(
        frame([(at(19), "a", "final"), (at(20), "a", "next")], SNAPSHOT_SCHEMA)
    )
    with stopped_at(pending_table, "stage"):
        run_enrichment_at(21)
    source.append(
        frame([(at(35), "a", "later"), (at(40), "a", "unused")], SNAPSHOT_SCHEMA)
    )
    assert_rows_equal(run_enrichment_at(42), [(1, "a, final"), (2, "a, later")])
    assert_rows_equal(
        run_enrichment_at(400), [(1, "a, final"), (2, "a, later"), (3, "a, null")]
    )
    assert_rows_equal(pending_table.read(), [])


def test_new_snapshots_are_picked_up_without_a_restart(
    workspace, frame, topic, source, lookup, output
):
    source.append(frame([(at(10), "a", "old"), (at(10), "b", "old")], SNAPSHOT_SCHEMA))
    topic.land(message(1, "a", 0, 9), message(2, "a", 0, 10))
    fast_refresh_lookup = replace(lookup, refresh=timedelta(milliseconds=100))
    job = lookups.enrich_by_delivery_time(
        topic.stream,
        fast_refresh_lookup,
        output,
        StreamRunConfig(workspace.path("run"), timedelta(0)),
    )
    try:
        job.processAllAvailable()
        source.append(frame([(at(20), "a", "new")], SNAPSHOT_SCHEMA))
        topic.land(message(3, "a", 0, SECONDS_PER_DAY), message(4, "b", 0, 21))
        job.processAllAvailable()
    finally:
        job.stop()
    expected = [
        (None, "a, null"),
        (at(10), "a, old"),
        (at(20), "a, new"),
        (at(20), "b, null"),
    ]
    assert_rows_equal(output.read().select("snapshot_ts", "enriched"), expected)


def test_delivery_time_enrichment_reads_messages_only_twice(
    frame, topic, source, lookup, output, run, no_broadcasts
):
    source.append(frame([(at(0), "a", "x")], SNAPSHOT_SCHEMA))
    topic.land(
        *(message(message_id, "a", message_id % 90) for message_id in range(1000))
    )
    stream, read_counter = with_read_counter(topic.stream)
    lookups.enrich_by_delivery_time(stream, lookup, output, run).awaitTermination()
    assert_rows_equal(output.read().select("enriched"), [("a, x",)] * 1000)
    assert read_counter.value == 2 * 1000


def test_duplicate_lookup_key_fails_strict_stream_before_writing(
    frame, topic, source, lookup, output, run
):
    source.append(frame([(at(0), "a", "x"), (at(0), "a", "y")], SNAPSHOT_SCHEMA))
    topic.land(message(1, "a", 1))
    with pytest.raises(StreamingQueryException, match="cannot be used"):
        lookups.enrich_by_delivery_time(
            topic.stream, lookup, output, run
        ).awaitTermination()
    assert not output.exists()


def test_cached_lookup_reloads_only_after_refresh_interval(
    workspace, frame, topic, source, output
):
    query = LookupQuery(
        f"SELECT id, name FROM {source.name}",
        "id",
        "name",
        refresh_tables=(source.name,),
    )
    lookup_config, now = lookups.LookupConfig(query, workspace.quarantine()), at(0)
    job = lookups.enrich_from_cached_lookup(
        topic.stream,
        lookup_config,
        output,
        StreamRunConfig(workspace.path("run"), timedelta(0)),
        lambda: now,
    )
    try:
        for seconds in (0, 9, 10):
            now = at(seconds)
            source.replace(frame([(None, "a", f"as of {seconds}")], SNAPSHOT_SCHEMA))
            topic.land(message(seconds, "a", seconds))
            job.processAllAvailable()
    finally:
        job.stop()
    expected = [(0, "as of 0", at(0)), (9, "as of 0", at(0)), (10, "as of 10", at(10))]
    assert_rows_equal(
        output.read().select("message_id", "lookup_value", "lookup_read_ts"), expected
    )


def test_restart_resumes_from_first_unpublished_tick(
    frame, source, lookup, output, run
):
    source.append(frame([(at(5), "a", "x"), (at(30), "b", None)], SNAPSHOT_SCHEMA))
    clock = TickClock(at(0), timedelta(seconds=10), count=4, ticks_per_batch=3)
    with stopped_at(output, "publish", after=True):
        publish_map_per_tick(
            lookup.query, clock, output, lookup.repeats, run.checkpoint
        )
    for _ in range(2):
        publish_map_per_tick(
            lookup.query, clock, output, lookup.repeats, run.checkpoint
        )
    assert_rows_equal(
        output.read().drop("load_id"),
        [(1, at(10), "a", "x"), (2, at(20), "a", "x"), (3, at(30), "b", None)],
    )


def test_unversioned_source_publishes_current_rows_on_each_tick(lookup, output, run):
    query = LookupQuery("SELECT 7 AS id, 'x' AS name", "id", "name")
    publish_map_per_tick(
        query,
        TickClock(at(5), timedelta(seconds=10), 2, 2),
        output,
        lookup.repeats,
        run.checkpoint,
    )
    assert_rows_equal(
        output.read().drop("load_id"), [(0, at(5), "7", "x"), (1, at(15), "7", "x")]
    )


def test_windows_wait_for_last_tick_map_and_are_stable_across_restarts(
    spark, workspace, topic, output, run
):
    def run_enrichment(label):
        def update_live_view(tick_time):
            workspace.view(
                "live",
                spark.sql(f"SELECT 'a' AS id, '{label} {tick_time.second}' AS name"),
            )

        query = LookupQuery(f"SELECT * FROM {workspace.database}_live", "id", "name")
        clock = TickClock(
            at(0),
            timedelta(seconds=10),
            count=4,
            ticks_per_batch=2,
            wait=update_live_view,
        )
        messages_df = topic.stream.selectExpr(
            "body AS value", "publish_ts AS timestamp"
        )
        enrich_from_live_table(
            messages_df, query, clock, output, workspace.quarantine(), run.checkpoint
        )

    topic.land(
        message(1, "a", 3),
        message(2, "a", 21),
        message(3, "b", 21),
        message(4, "a", -1),
        message(5, "a", 40),
    )
    with stopped_at(output, "stage"):
        run_enrichment("first")
    run_enrichment("second")
    topic.land(message(6, "a", 19))
    run_enrichment("third")
    expected = [
        (3, "first 10"),
        (21, "second 30"),
        (21, None),
        (-1, None),
        (19, "first 10"),
    ]
    assert_rows_equal(
        output.read().select("publish_ts", "lookup_value"),
        [(at(seconds), value) for seconds, value in expected],
    )
    assert_rows_equal(workspace.table("output_held").read(), [("a", at(40))])


@pytest.fixture
def enrich_two_windows(workspace, output, run):
    """Return a function that enriches messages from a lookup with a valid entry, a null value, a duplicate key and a null key."""
    sql = "SELECT * FROM VALUES ('a', 'x'), ('', NULL), ('twice', 'x'), ('twice', 'x'), (NULL, 'x') AS live(id, name)"

    def run_enrichment(stream, ticks_per_batch):
        messages_df = stream.selectExpr("body AS value", "publish_ts AS timestamp")
        query = LookupQuery(sql, "id", "name")
        clock = TickClock(at(0), timedelta(seconds=10), 4, ticks_per_batch)
        enrich_from_live_table(
            messages_df, query, clock, output, workspace.quarantine(), run.checkpoint
        )

    return run_enrichment


def test_messages_are_read_only_twice_when_lookup_maps_exist(
    topic, output, enrich_two_windows, no_broadcasts
):
    topic.land(
        *(message(message_id, "a", message_id % 40) for message_id in range(1000))
    )
    stream, read_counter = with_read_counter(topic.stream)
    enrich_two_windows(stream, ticks_per_batch=4)
    assert_rows_equal(output.read().select("enriched"), [("a, x",)] * 1000)
    assert read_counter.value == 2 * 1000


@pytest.mark.parametrize(
    "after", [False, True], ids=["before_holding", "after_holding"]
)
def test_live_table_enrichment_emits_edge_case_messages_exactly_once(
    workspace, topic, output, enrich_two_windows, after
):
    topic.land(
        (1, "a", None, at(0)),
        message(2, None, 1),
        message(3, "", 1),
        message(4, "twice", 1),
    )
    topic.land(message(5, "a", 39), message(5, "a", 39))
    with stopped_at(workspace.table("output_held"), "publish", after):
        enrich_two_windows(topic.stream, ticks_per_batch=1)
    assert_rows_equal(output.read().select("body", "publish_ts"), [("a", None)])
    enrich_two_windows(topic.stream, ticks_per_batch=1)
    unmatched_rows = [
        (None, False, "a, null"),
        (at(10), False, "null, null"),
        (at(10), False, "twice, null"),
    ]
    matched_rows = [
        (at(10), True, ", null"),
        (at(30), True, "a, x"),
        (at(30), True, "a, x"),
    ]
    assert_rows_equal(
        output.read().select("tick_ts", "matched", "enriched"),
        unmatched_rows + matched_rows,
    )
    assert_rows_equal(workspace.table("output_held").read(), [])
    duplicate_keys = [(at(seconds), "twice", 2) for seconds in (0, 10, 20, 30)]
    assert_rows_equal(
        workspace.quarantine().table.read().drop("load_id"), duplicate_keys
    )


def test_stored_maps_have_timestamp_statistics_regardless_of_session_config(
    spark, workspace, topic, enrich_two_windows
):
    with sql_setting(spark, "spark.sql.parquet.outputTimestampType", "INT96"):
        enrich_two_windows(topic.stream, ticks_per_batch=4)
        assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    maps_df = workspace.table("output_maps").read()
    footers = [pq.read_metadata(urlsplit(uri).path) for uri in maps_df.inputFiles()]
    column_stats = [
        footer.row_group(0).column(maps_df.columns.index("tick_ts")).statistics
        for footer in footers
    ]
    assert all(column_stats)
    assert (
        min(stats.min for stats in column_stats),
        max(stats.max for stats in column_stats),
    ) == (at(0), at(30))


def test_pending_table_has_no_files_when_no_messages_are_buffered(
    workspace, topic, output, enrich_two_windows
):
    topic.land(message(1, "a", 1), message(1, "a", 1), (2, None, None, at(0)))
    enrich_two_windows(topic.stream, ticks_per_batch=2)
    assert_rows_equal(
        output.read().select("enriched"), [("a, x",), ("a, x",), ("null, null",)]
    )
    assert workspace.table("output_held").read().inputFiles() == []


def test_empty_stream_still_writes_maps_and_empty_output(
    workspace, topic, output, enrich_two_windows
):
    enrich_two_windows(topic.stream, ticks_per_batch=4)
    assert_rows_equal(output.read(), [])
    entries = [(tick, key) for tick in range(4) for key in ("a", "")]
    assert_rows_equal(
        workspace.table("output_maps").read().select("tick", "lookup_key"), entries
    )


def test_lookup_query_error_fails_reload(lookup, output, run):
    invalid_query = LookupQuery("SELECT * FROM absent_table", "id", "name")
    with pytest.raises(StreamingQueryException, match="absent_table"):
        publish_map_per_tick(
            invalid_query,
            TickClock(at(0), timedelta(seconds=10), 1),
            output,
            lookup.repeats,
            run.checkpoint,
        )


def test_tick_is_not_processed_before_scheduled_time(spark, run):
    clock = TickClock(datetime.now(UTC), timedelta(seconds=2), count=2)
    processed_times = []
    run_on_ticks(
        spark,
        clock,
        run.checkpoint,
        lambda ticks, load_id: processed_times.append(time.time()),
    )
    assert len(processed_times) == 2
    assert processed_times[1] >= clock.time_of(1).timestamp()
