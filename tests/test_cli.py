"""Smoke tests that run each CLI command on minimal input."""

import pytest

from quayside.cli import build_parser
from quayside.operators.stamping import EVENT_SCHEMA
from quayside.sources.datasets import DATASET_SCHEMAS
from quayside.sources.files import AVRO_FORMAT, read_lines, read_parquet
from quayside.sources.plays import PLAY_AVRO_COLUMNS
from tests.support import assert_rows_equal, at


@pytest.fixture
def launch(spark):
    def run_command(*argv):
        args = build_parser().parse_args([str(argument) for argument in argv])
        args.command(spark, args)

    return run_command


@pytest.fixture
def table(workspace):
    return workspace.table("output")


def test_text_commands(spark, launch, table, tmp_path):
    (tmp_path / "in.txt").write_text("to be to\n")
    launch("copy-lines", tmp_path / "in.txt", tmp_path / "copy")
    launch("count-words", tmp_path / "copy", tmp_path / "counts")
    launch("load-text", tmp_path / "counts", table.name)
    assert_rows_equal(read_lines(spark, str(tmp_path / "copy")), [("to be to",)])
    assert_rows_equal(table.read().select("message"), [("to: 2",), ("be: 1",)])


def test_sequence_and_maintenance_commands(spark, launch, table, tmp_path):
    for start in (0, 50):
        launch("load-sequence", table.name, "2018-11-18", start, start + 50)
    small_file_count = len(table.read().inputFiles())
    launch("compact", table.name)
    launch("list-superseded", table.name, tmp_path / "unused", "--min-days", 0)
    assert (table.read().count(), len(table.read().inputFiles())) == (100, 1)
    assert read_lines(spark, str(tmp_path / "unused")).count() == small_file_count


def test_avro_commands(spark, frame, launch, table, tmp_path):
    frame([("p", at(0), "start")], PLAY_AVRO_COLUMNS).write.format(AVRO_FORMAT).save(
        str(tmp_path / "avro")
    )
    launch("avro-to-parquet", tmp_path / "avro", tmp_path / "parquet")
    launch("overwrite-day", table.name, "1970-01-01", tmp_path / "avro", "--strict")
    assert (
        read_parquet(spark, str(tmp_path / "parquet")).count()
        == table.read().count()
        == 1
    )
    launch(
        "overwrite-partition",
        f"{table.name}_raw$19700101",
        "dateTime",
        tmp_path / "avro",
    )
    assert spark.table(f"{table.name}_raw").columns == [
        "play_id",
        "dateTime",
        "event",
        "partition_day",
    ]


def test_feed_command(launch, table, tmp_path):
    (tmp_path / "feed.json").write_text('{"data": {"stations": [{"id": 1}]}}')
    launch("flatten-feed", tmp_path, table.name)
    assert_rows_equal(table.read().select("printed"), [("id : 1",)])


def test_service_command(workspace, frame, launch, table):
    requests_view = workspace.view(
        "requests", frame([(7, "not an address")], "request_id bigint, url string")
    )
    table.create("event_id bigint, request_id bigint, message string, status_code int")
    launch("call-service", requests_view, table.name, "--max-in-flight", 2)
    assert_rows_equal(table.read(), [(1, 7, "Error", None)])


def test_message_commands(workspace, frame, launch, table, tmp_path):
    messages_df = frame([(1, "a", at(0), at(0))], DATASET_SCHEMAS["topic_messages"])
    topic_dir = tmp_path / "topic"
    drained = workspace.table("drained")
    enriched = workspace.table("enriched")
    messages_df.write.parquet(str(topic_dir))
    launch(
        "fan-out",
        workspace.view("messages", messages_df),
        table.create(EVENT_SCHEMA).name,
        workspace.table("cells").name,
    )
    launch("drain", topic_dir, drained.name, "--checkpoint", tmp_path / "drain")
    launch(
        "enrich",
        topic_dir,
        enriched.name,
        "SELECT 'a' AS id, 5 AS n",
        "id",
        "n",
        "--checkpoint",
        tmp_path / "enrich",
    )
    assert_rows_equal(drained.read().select(table.read().columns), table.read())
    assert_rows_equal(enriched.read().select("enriched"), [("a, 5",)])


def test_csv_command(launch, table, tmp_path):
    upload_dir = tmp_path / "landing" / "schema_name=ids.json" / "file_id=1"
    schema_dir = tmp_path / "schemas"
    upload_dir.mkdir(parents=True)
    schema_dir.mkdir()
    (upload_dir / "ids.csv").write_text("7\n")
    (schema_dir / "ids.json").write_text('[{"name": "event_id", "type": "INT64"}]')
    launch(
        "ingest-csv",
        tmp_path / "landing",
        schema_dir,
        table.name,
        "--checkpoint",
        tmp_path / "checkpoint",
    )
    assert_rows_equal(table.read().select("event_id"), [(7,)])
    options = ["--checkpoint", tmp_path / "watch", "--rejects", f"{table.name}_files"]
    launch(
        "watch-csv",
        upload_dir / "ids.csv",
        schema_dir / "ids.json",
        table.name,
        *options,
    )
    assert_rows_equal(table.read().select("event_id"), [(7,), (7,)])


def test_windowed_enrichment_command(frame, launch, table, tmp_path):
    frame([("a", at(3))], "value string, timestamp timestamp").write.parquet(
        str(tmp_path / "topic")
    )
    options = [
        "--start",
        "1970-01-01T00:00:10Z",
        "--ticks",
        1,
        "--checkpoint",
        tmp_path / "checkpoint",
    ]
    launch(
        "enrich-windows",
        tmp_path / "topic",
        table.name,
        "SELECT 'a' AS id, 5 AS n",
        "id",
        "n",
        *options,
    )
    assert_rows_equal(table.read().select("enriched"), [("a, 5",)])
