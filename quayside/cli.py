"""Launch the common jobs from a shell or a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from quayside.operators.transport import HttpTransport
from quayside.plans.compaction import compact_partitions
from quayside.plans.event_tables import fan_out_messages, load_sequence, load_text_files
from quayside.plans.play_loads import convert_avro_to_parquet
from quayside.plans.restatements import overwrite_addressed_day, overwrite_day
from quayside.plans.retention import find_superseded_files
from quayside.plans.service_jobs import append_replies
from quayside.plans.station_loads import flatten_feed_files
from quayside.plans.text_files import copy_lines, write_word_counts
from quayside.session import build_session
from quayside.sinks.cell_store import CellStore
from quayside.sinks.days import parse_partition_decorator
from quayside.sinks.files import write_lines
from quayside.sinks.quarantine import Quarantine
from quayside.sinks.tables import Table
from quayside.sources.lookup_query import LookupQuery
from quayside.sources.manifest import Manifest
from quayside.sources.streams import TickClock, file_stream, message_stream
from quayside.streaming.ingestion import (
    ingest_subscription,
    ingest_csv_uploads,
    ingest_plain_csv,
)
from quayside.streaming.lookups import (
    MESSAGE_WINDOW,
    REFRESH_PERIOD,
    LookupConfig,
    enrich_from_cached_lookup,
)
from quayside.streaming.reloads import enrich_from_live_table
from quayside.streaming.runner import StreamRunConfig

Command = Callable[[SparkSession, argparse.Namespace], object]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in a session that takes its cluster settings from ``spark-submit``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    args.command(build_session(f"quayside {args.job}"), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs. The parsed arguments expose the job's handler as ``command``."""
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")

    def add_job(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        job_parser.set_defaults(command=command)
        for positional in positionals:
            job_parser.add_argument(positional)
        return job_parser

    add_job("copy-lines", _copy_lines, "source", "output")
    add_job("count-words", _count_words, "source", "output")
    add_job("avro-to-parquet", _avro_to_parquet, "source", "output")
    add_job("load-text", _load_text, "source", "table")
    add_job("fan-out", _write_events_and_cells, "messages", "table", "cells")
    add_job("compact", _compact, "table").add_argument(
        "--file-mb", type=int, default=128
    )
    add_job("list-superseded", _list_obsolete_files, "table", "output").add_argument(
        "--min-days", type=float, default=7
    )
    _add_quarantine_options(add_job("flatten-feed", _flatten_feed, "source", "table"))

    sequence_parser = add_job("load-sequence", _load_sequence, "table")
    sequence_parser.add_argument("day", type=date.fromisoformat)
    sequence_parser.add_argument("start", type=int)
    sequence_parser.add_argument("end", type=int)

    day_parser = add_job("overwrite-day", _overwrite_day, "table")
    day_parser.add_argument("day", type=date.fromisoformat)
    day_parser.add_argument("files", nargs="+")
    _add_quarantine_options(day_parser)

    partition_parser = add_job(
        "overwrite-partition", _overwrite_partition, "address", "time_field"
    )
    partition_parser.add_argument("files", nargs="+")
    _add_quarantine_options(partition_parser)

    service_parser = add_job("call-service", _call_service, "requests", "table")
    service_parser.add_argument(
        "--max-in-flight", type=int, default=HttpTransport.max_in_flight
    )
    service_parser.add_argument(
        "--timeout",
        type=_parse_seconds,
        default=HttpTransport.timeout,
        metavar="SECONDS",
    )

    _add_stream_options(add_job("drain", _stream_subscription, "subscription", "table"))

    ingest_parser = add_job("ingest-csv", _ingest_csv, "folder", "schemas", "table")
    watch_parser = add_job("watch-csv", _watch_csv, "path", "schema_file", "table")
    for csv_parser in (ingest_parser, watch_parser):
        csv_parser.add_argument(
            "--max-batch-bytes",
            type=int,
            help="take a backlog in micro-batches of about this size",
        )
        _add_quarantine_options(csv_parser)
        _add_stream_options(csv_parser)

    enrich_parser = add_job("enrich", _enrich, "subscription", "table")
    _add_lookup_options(enrich_parser)
    _add_stream_options(enrich_parser)

    windows_parser = add_job("enrich-windows", _enrich_windows, "messages", "table")
    _add_lookup_options(windows_parser)
    windows_parser.add_argument(
        "--window", type=_parse_seconds, default=MESSAGE_WINDOW, metavar="SECONDS"
    )
    windows_parser.add_argument(
        "--start",
        type=datetime.fromisoformat,
        required=True,
        help="the time of the first tick",
    )
    windows_parser.add_argument("--ticks", type=int, help="end after this many ticks")
    windows_parser.add_argument(
        "--checkpoint", required=True, help="a shared folder for the job's progress"
    )
    return parser


def _copy_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy text files to a new folder of shards."""
    copy_lines(spark, args.source, args.output)


def _count_words(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the word counts of text files to a new folder."""
    write_word_counts(spark, args.source, args.output)


def _avro_to_parquet(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert Avro play files to Parquet with a leading date."""
    convert_avro_to_parquet(spark, args.source, args.output)


def _load_text(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append one event row per line of text."""
    load_text_files(args.source, Table(spark, args.table), datetime.now(UTC))


def _load_sequence(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append one event row per integer of a range to a named day."""
    load_sequence(
        args.start, args.end, Table(spark, args.table), args.day, datetime.now(UTC)
    )


def _write_events_and_cells(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table of messages to an existing event table and to a cell store."""
    fan_out_messages(
        spark.table(args.messages),
        Table(spark, args.table),
        CellStore(Table(spark, args.cells)),
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the small files of a day-partitioned table."""
    compact_partitions(Table(spark, args.table), args.file_mb * 1024 * 1024).show()


def _list_obsolete_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the paths of a table's old, unused files to a new folder. Nothing is deleted."""
    files = find_superseded_files(
        Table(spark, args.table), datetime.now(UTC) - timedelta(days=args.min_days)
    )
    write_lines(files, files.file_path, args.output)


def _flatten_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append every field of every station in JSON-lines files to a table."""
    Table(spark, args.table).append(
        flatten_feed_files(spark, args.source, _build_quarantine(spark, args))
    )


def _overwrite_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace one day of the play table with the listed Avro files."""
    overwrite_day(
        Manifest(args.files),
        Table(spark, args.table),
        args.day,
        _build_quarantine(spark, args),
    )


def _overwrite_partition(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the day addressed as table$yyyyMMdd with Avro records of any layout."""
    args.table, _ = parse_partition_decorator(args.address)
    overwrite_addressed_day(
        spark,
        Manifest(args.files),
        args.address,
        args.time_field,
        _build_quarantine(spark, args),
    )


def _call_service(spark: SparkSession, args: argparse.Namespace) -> None:
    """GET the url of each row of a table, and append the replies to an existing table."""
    transport = HttpTransport(max_in_flight=args.max_in_flight, timeout=args.timeout)
    append_replies(spark.table(args.requests), transport, Table(spark, args.table))


def _stream_subscription(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a subscription into a day-partitioned event table."""
    ingest_subscription(
        args.subscription, Table(spark, args.table), _build_stream_config(args)
    ).awaitTermination()


def _ingest_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append each CSV upload that arrives in a folder, typed by its schema file."""
    sink_args = (
        Table(spark, args.table),
        _build_quarantine(spark, args),
        _build_stream_config(args),
    )
    ingest_csv_uploads(
        args.folder, args.schemas, *sink_args, max_batch_bytes=args.max_batch_bytes
    ).awaitTermination()


def _watch_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a CSV file, or each one that is dropped into a folder, typed by one schema file."""
    sink_args = (
        Table(spark, args.table),
        _build_quarantine(spark, args),
        _build_stream_config(args),
    )
    ingest_plain_csv(
        args.path, args.schema_file, *sink_args, max_batch_bytes=args.max_batch_bytes
    ).awaitTermination()


def _enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enrich a subscription from a lookup query that is run again as it ages."""
    lookup = LookupConfig(
        _build_lookup_query(args), _build_quarantine(spark, args), args.refresh
    )
    messages = message_stream(spark, args.subscription)
    enrich_from_cached_lookup(
        messages, lookup, Table(spark, args.table), _build_stream_config(args)
    ).awaitTermination()


def _enrich_windows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enrich Parquet files of (value, timestamp) in windows, from a live table that is read on every tick."""
    messages = file_stream(
        spark, args.messages, "parquet", "value string, timestamp timestamp"
    )
    clock = TickClock(args.start.astimezone(UTC), args.refresh, args.ticks)
    table = Table(spark, args.table)
    quarantine = _build_quarantine(spark, args)
    enrich_from_live_table(
        messages,
        _build_lookup_query(args),
        clock,
        table,
        quarantine,
        args.checkpoint,
        args.window,
    )


def _add_lookup_options(parser: argparse.ArgumentParser) -> None:
    for positional in ("lookup_sql", "key", "value"):
        parser.add_argument(positional)
    parser.add_argument(
        "--refresh", type=_parse_seconds, default=REFRESH_PERIOD, metavar="SECONDS"
    )
    parser.add_argument(
        "--refresh-table",
        action="append",
        default=[],
        help="a table that another job writes",
    )
    _add_quarantine_options(parser)


def _build_lookup_query(args: argparse.Namespace) -> LookupQuery:
    return LookupQuery(
        args.lookup_sql, args.key, args.value, refresh_tables=tuple(args.refresh_table)
    )


def _add_quarantine_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rejects", help="the table for rejected rows (default: <table>_rejected)"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail if any row is rejected"
    )


def _build_quarantine(spark: SparkSession, args: argparse.Namespace) -> Quarantine:
    return Quarantine(
        Table(spark, args.rejects or f"{args.table}_rejected"), args.strict
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="a shared folder for the job's progress"
    )
    parser.add_argument(
        "--every",
        type=_parse_seconds,
        metavar="SECONDS",
        help="keep running at this interval",
    )


def _build_stream_config(args: argparse.Namespace) -> StreamRunConfig:
    return StreamRunConfig(args.checkpoint, args.every)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
