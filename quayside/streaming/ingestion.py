"""Streaming jobs that ingest messages and files into tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.functions.times import utc_date
from quayside.operators.csv_records import OK, parse_lines
from quayside.operators.deliveries import deduplicate_messages
from quayside.operators.joins import lookup_join
from quayside.operators.plays import EVENT_QUALIFIER, event_puts, with_event_day
from quayside.operators.stamping import EVENT_SCHEMA, messages_as_events
from quayside.scratch import materialize
from quayside.session import batched_listing
from quayside.sinks.cell_store import CellStore
from quayside.sinks.days import (
    PARTITION_DAY,
    cluster_by_partition,
    in_partitions,
    get_partition_values,
)
from quayside.sinks.quarantine import Quarantine
from quayside.sinks.tables import Table
from quayside.sources.generated import literal_table
from quayside.sources.schema_files import (
    read_schema_file,
    read_schema_folder,
    get_schema_names,
)
from quayside.sources.streams import (
    csv_upload_stream,
    message_stream,
    plain_file_stream,
    play_stream,
    read_complete_uploads,
)
from quayside.streaming.runner import StreamRunConfig

ID_RANGE = "id_range"

# ID ranges are taken modulo this value to bound the partition count, even for random IDs.
_NUM_ID_RANGES = 1024
_ERROR_SUMMARY_SCHEMA = "reasons array<string>, bad_lines bigint"


def ingest_subscription(
    subscription: str, table: Table, run: StreamRunConfig
) -> StreamingQuery:
    """Run :func:`append_by_publish_date` on the messages spooled to the ``subscription`` folder."""
    return append_by_publish_date(message_stream(table.spark, subscription), table, run)


def append_by_publish_date(
    messages: DataFrame, table: Table, run: StreamRunConfig
) -> StreamingQuery:
    """Append each delivery as an event row, partitioned by publish date. Create the table if it does not exist.

    Nearly all rows of a micro-batch fall in one date partition, so the batch is written without a shuffle.
    """
    table.create_for_loads(f"{EVENT_SCHEMA}, {PARTITION_DAY} date", [PARTITION_DAY])
    events = messages_as_events(
        messages, utc_date(F.col("publish_ts")).alias(PARTITION_DAY)
    )
    return run.start(
        events,
        lambda batch, load_id: table.append_once(batch, load_id, [PARTITION_DAY]),
    )


def keep_first_deliveries(
    messages: DataFrame,
    table: Table,
    run: StreamRunConfig,
    ids_per_range: int = 1 << 24,
) -> StreamingQuery:
    """Append messages deduplicated by ``message_id``, no matter how late a duplicate arrives.

    The target table serves as the deduplication state. It is partitioned by ``id_range``, so a micro-batch scans
    only the partitions that its IDs fall in. ``ids_per_range`` must not change between runs.
    """
    id_range = F.pmod(F.expr(f"message_id DIV {ids_per_range}"), F.lit(_NUM_ID_RANGES))

    def append_new_messages(batch: DataFrame, load_id: str) -> None:
        new_messages = deduplicate_messages(batch).withColumn(ID_RANGE, id_range)
        if table.exists():
            partitions = get_partition_values(
                batch.withColumn(ID_RANGE, id_range), ID_RANGE
            )
            existing_ids = (
                table.read()
                .filter(in_partitions(ID_RANGE, partitions))
                .select("message_id")
            )
            new_messages = new_messages.join(existing_ids, "message_id", "left_anti")
        table.append_once(new_messages, load_id, [ID_RANGE])

    return run.start(messages, append_new_messages)


def ingest_csv_uploads(
    folder: str,
    schema_folder: str,
    table: Table,
    rejects: Quarantine,
    run: StreamRunConfig,
    target_schema: str = EVENT_SCHEMA,
    max_batch_bytes: int | None = None,
) -> StreamingQuery:
    """Append each CSV upload that arrives in ``folder`` atomically and exactly once.

    An upload with an invalid line, or whose schema is unreadable or incompatible with ``target_schema``, is recorded
    in ``rejects`` with its errors and left in place. Each micro-batch reloads the schema files it references, so new
    schemas need no restart. If ``max_batch_bytes`` is set, a backlog is split into micro-batches of about that size.
    """

    def load_batch(batch: DataFrame, load_id: str) -> None:
        lines = (
            batch if max_batch_bytes is None else read_complete_uploads(batch, folder)
        )
        schemas = read_schema_folder(
            table.spark, schema_folder, get_schema_names(lines)
        )
        parsed = parse_lines(lines, schemas, StructType.fromDDL(target_schema))
        valid_lines = _quarantine_invalid_files(
            parsed, ["file_id", "schema_name"], rejects, load_id
        )
        table.append_once(valid_lines.select("file_id", "record.*"), load_id)

    table.create_for_loads(f"file_id bigint, {target_schema}")
    rejects.table.create_for_loads(
        f"file_id bigint, schema_name string, {_ERROR_SUMMARY_SCHEMA}"
    )
    return run.start(
        csv_upload_stream(table.spark, folder, max_batch_bytes), load_batch
    )


def write_upload_receipts(
    folder: str, table: Table, rejects: Quarantine, receipts: Table
) -> None:
    """Overwrite ``receipts`` with ``loaded_rows`` and ``bad_lines`` for each :func:`ingest_csv_uploads` upload.

    Scans return no rows for empty files, so empty uploads are found from Spark's file listing of ``folder``.
    Uploads still waiting to be processed by the stream get no receipt.
    """
    with batched_listing(table.spark):
        files = table.spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    listing = literal_table(table.spark, zip(files.inputFiles()), "path string")
    file_id = (
        F.regexp_extract("path", r"/file_id=(-?\d+)/[^/]+\z", 1)
        .try_cast("bigint")
        .alias("file_id")
    )
    empty_files = (
        listing.select(file_id)
        .subtract(files.filter("length > 0").select(file_id))
        .dropna()
    )
    loaded = table.read().groupBy("file_id").agg(F.count("*").alias("loaded_rows"))
    processed = loaded.unionByName(
        rejects.table.read().select("file_id", "bad_lines"), allowMissingColumns=True
    )
    receipts.replace(
        processed.unionByName(empty_files, allowMissingColumns=True).fillna(0)
    )


def ingest_plain_csv(
    path: str,
    schema_file: str,
    table: Table,
    rejects: Quarantine,
    run: StreamRunConfig,
    max_batch_bytes: int | None = None,
) -> StreamingQuery:
    """Watch a file or folder path and append each CSV file atomically and exactly once.

    Files may have any name. They are parsed with the JSON ``schema_file``, which is also used to create the table if
    it does not exist. A file with an invalid line is recorded in ``rejects`` with its errors and left in place.
    """
    schema = read_schema_file(table.spark, schema_file)

    def load_batch(lines: DataFrame, load_id: str) -> None:
        parsed = parse_lines(
            lines.withColumn("schema_name", F.lit(schema_file)),
            {schema_file: schema},
            schema,
        )
        table.append_once(
            _quarantine_invalid_files(parsed, ["file_path"], rejects, load_id).select(
                "record.*"
            ),
            load_id,
        )

    table.create_for_loads(schema.toNullable().toDDL())
    rejects.table.create_for_loads(f"file_path string, {_ERROR_SUMMARY_SCHEMA}")
    return run.start(plain_file_stream(table.spark, path, max_batch_bytes), load_batch)


def fan_out_plays(
    folder: str, table: Table, store: CellStore, run: StreamRunConfig
) -> StreamingQuery:
    """Append incoming Avro play records to a date-partitioned table and write their events to a cell store.

    The sinks do not share a transaction. If the job stops between the two writes, the replayed batch skips the
    completed table write and continues with the store, where puts are idempotent.
    """

    def write_to_sinks(plays: DataFrame, load_id: str) -> None:
        table.append_once(
            cluster_by_partition(with_event_day(plays)), load_id, [PARTITION_DAY]
        )
        store.put(event_puts(plays))

    return run.start(play_stream(table.spark, folder), write_to_sinks)


def reconcile_play_sinks(table: Table, store: CellStore) -> DataFrame:
    """Return the table's row and day counts and the visible cell for each play written by :func:`fan_out_plays`."""
    records = table.read().filter(F.col("play_id").isNotNull())
    table_counts = records.groupBy("play_id").agg(
        F.count("*").alias("table_rows"),
        F.count_distinct(PARTITION_DAY).alias("day_count"),
    )
    latest_events = store.read_text(EVENT_QUALIFIER).select(
        F.col("row_key").alias("play_id"),
        F.col("cell_text").alias("last_event"),
        F.col("cell_time").alias("last_time"),
    )
    return table_counts.join(latest_events, "play_id", "left")


def _quarantine_invalid_files(
    parsed: DataFrame, file_cols: list[str], rejects: Quarantine, load_id: str
) -> DataFrame:
    """Quarantine files with invalid lines and return the lines of valid files. ``file_cols[0]`` is the file key."""
    lines = materialize(parsed.select(*file_cols, "verdict", "record"))
    error_aggs = F.sort_array(F.collect_set("verdict")).alias("reasons"), F.count(
        "*"
    ).alias("bad_lines")
    rejects.put(
        lines.filter(F.col("verdict") != OK).groupBy(file_cols).agg(*error_aggs),
        load_id,
    )
    return lookup_join(
        lines,
        rejects.table.read_load(load_id).select(file_cols[0]),
        file_cols[:1],
        "left_anti",
    )
