"""Streaming sources: messages, incoming files and clock ticks."""

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.evaluation import evaluate_once
from quayside.functions.times import duration_micros
from quayside.session import enable_batched_listing, build_small_file_session
from quayside.sources.datasets import DATASET_SCHEMAS
from quayside.sources.files import AVRO_FORMAT
from quayside.sources.plays import (
    PLAY_AVRO_COLUMNS,
    PLAY_AVRO_SCHEMA,
    rename_avro_fields,
)

# By default, Spark silently skips files with a timestamp a week older than the newest it has seen. This maxFileAge
# puts the cutoff well before 1970 for any possible clock time.
_UNLIMITED_FILE_AGE = "10000000d"
_UPLOAD_COLUMNS = "line string, schema_name string, file_id bigint"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"


def file_stream(
    spark: SparkSession, path: str, file_format: str, schema: str, **options: str
) -> DataFrame:
    """Stream rows from every file that arrives under a path, regardless of file age.

    On every trigger, the source lists files using the current configuration of ``spark``, not the configuration
    that the stream started with. Batched listing is therefore enabled on the session and left enabled.
    """
    enable_batched_listing(spark)
    return spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE).load(
        path, file_format, schema, **options
    )


def normalize_messages(
    stream: DataFrame, value_col: str = "value", timestamp_col: str = "timestamp"
) -> DataFrame:
    """Map a stream's payload and timestamp (e.g. from Kafka) to the ``body`` and ``publish_ts`` that jobs expect."""
    return stream.select(
        stream[value_col].cast("string").alias("body"),
        stream[timestamp_col].alias("publish_ts"),
    )


def message_stream(
    spark: SparkSession, subscription: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Stream the messages that a subscription spools to a directory, using the declared message schema.

    Each job tracks its progress in its own checkpoint, so multiple jobs can read the same subscription.
    """
    return file_stream(
        spark, subscription, file_format, DATASET_SCHEMAS["topic_messages"], **options
    )


def dataset_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archived dataset as a stream, to run a streaming job on historical data."""
    # A streaming source cannot take a plain file path, but it accepts a glob that matches a single file.
    return file_stream(
        spark, f"{data_dir}/{{{name}.parquet}}", "parquet", DATASET_SCHEMAS[name]
    )


def line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream one row per ``line`` of each text file that arrives in a directory."""
    return file_stream(spark, folder, "text", "line string")


def csv_upload_stream(
    spark: SparkSession, folder: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """The raw lines of CSV uploads that arrive as ``<folder>/schema_name=<name>/file_id=<id>/``.

    An upload of several parts must be moved into place whole, since it is accepted or rejected as one. With
    ``max_batch_bytes`` a backlog comes in several micro-batches, which must each go through :func:`whole_uploads`.

    The tasks take names and ids from the paths. Spark's partition discovery would go through all folders in one
    thread on every trigger. A file in neither kind of folder is not an upload; one in only one kind is an error.
    """
    lines = _small_file_line_stream(
        spark,
        folder,
        recursiveFileLookup="true",
        **_batch_limit_options(max_batch_bytes),
    )
    for column in ("schema_name", "file_id"):
        partition_value = F.regexp_extract(
            "file_path", rf"(?is)\A.*/{column}=([^/]+)/", 1
        )
        lines = lines.withColumn(column, evaluate_once(partition_value))
    name = F.col("schema_name")
    file_id = F.col("file_id")
    path_error = F.raise_error(
        F.concat(F.lit("An upload needs a schema name and a numeric id: "), "file_path")
    )
    return lines.filter((name != "") | (file_id != "")).select(
        "line",
        F.when(name == "", path_error)
        .when(name != _NULL_PARTITION, _decode_partition_value(name))
        .alias("schema_name"),
        F.when(
            file_id != _NULL_PARTITION,
            F.coalesce(file_id.try_cast("bigint"), path_error),
        ).alias("file_id"),
        "file_name",
    )


def read_complete_uploads(batch_df: DataFrame, folder: str) -> DataFrame:
    """Read all lines of uploads whose first part is in this micro-batch, so each belongs to exactly one batch."""
    file_ids = [row.file_id for row in batch_df.select("file_id").distinct().collect()]
    uploads_df = _with_file_name(
        batch_df.sparkSession.read.schema(_UPLOAD_COLUMNS).text(folder)
    )
    first_parts_df = (
        uploads_df.filter(F.col("file_id").isin(file_ids))
        .groupBy("file_id")
        .agg(F.min("file_name"))
    )
    assigned_uploads = first_parts_df.intersect(
        batch_df.select("file_id", "file_name")
    ).collect()
    return uploads_df.filter(
        F.col("file_id").isin([row.file_id for row in assigned_uploads])
    )


def plain_file_stream(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream ``line`` and ``file_path`` from a single file or a directory. The path does not need to exist yet."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    pattern = (
        path if set(name) & set("*?[]{}") else f"{parent}{slash}[{name[0]}]{name[1:]}"
    )
    return _small_file_line_stream(
        spark, pattern, **_batch_limit_options(max_batch_bytes)
    ).select("line", "file_path")


def play_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream records from each Avro play file that arrives in a directory, using the declared reader schema."""
    return rename_avro_fields(
        file_stream(
            spark, folder, AVRO_FORMAT, PLAY_AVRO_COLUMNS, avroSchema=PLAY_AVRO_SCHEMA
        )
    )


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, even while the input is idle, without adding rows."""
    empty_stream = (
        _rate_stream(stream.sparkSession, 1).filter(F.col("value") < 0).select()
    )
    return stream.unionByName(empty_stream, allowMissingColumns=True)


def sleep_until(target_time: datetime) -> None:
    """Sleep until the wall clock reaches ``target_time``."""
    time.sleep(max(0.0, target_time.timestamp() - time.time()))


@dataclass(frozen=True)
class TickClock:
    """A clock that emits ticks 0, 1, 2, ... every ``period`` from ``start``, unbounded unless ``count`` is set.

    Each micro-batch contains ``ticks_per_batch`` ticks: one for live processing, many for a backfill.
    These values must not change between runs that share a checkpoint. ``wait`` blocks until a tick is due; a
    historical replay can use it to advance its sources to that time.
    """

    start: datetime
    period: timedelta
    count: int | None = None
    ticks_per_batch: int = 1
    wait: Callable[[datetime], None] = sleep_until

    def time_of(self, tick: int) -> datetime:
        """Return the scheduled time of a tick."""
        return self.start + tick * self.period

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a stream with ``tick`` and ``tick_ts`` columns."""
        tick = F.col("value")
        tick_ts = F.timestamp_micros(
            F.unix_micros(F.lit(self.start)) + tick * duration_micros(self.period)
        )
        ticks = _rate_stream(spark, self.ticks_per_batch).select(
            tick.alias("tick"), tick_ts.alias("tick_ts")
        )
        return ticks if self.count is None else ticks.filter(F.col("tick") < self.count)


def _small_file_line_stream(
    spark: SparkSession, path: str, **options: str
) -> DataFrame:
    """Stream ``line``, ``file_path`` and ``file_name`` from a potentially large number of small files.

    A source lists and scans files using the configuration of the session that created it. This one is created in a
    separate session and shared as a global temp view, so the stream belongs to ``spark`` without changing its config.
    """
    lines = file_stream(
        build_small_file_session(spark), path, "text", "line string", **options
    )
    view = f"quayside_lines_{uuid.uuid4().hex}"
    lines.select(
        "line", "_metadata.file_path", "_metadata.file_name"
    ).createGlobalTempView(view)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def _decode_partition_value(value: Column) -> Column:
    """Decode a partition value that is percent-encoded twice: once for the directory name and once for the URI."""

    def unescape(segment: Column) -> Column:
        char = F.char(F.conv(segment.substr(2, 2), 16, 10).cast("int"))
        return F.when(
            segment.rlike(rf"\A{_PERCENT_ESCAPE_PATTERN}"),
            F.overlay(segment, char, 1, 3),
        ).otherwise(segment)

    segments = F.split(
        F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B"))),
        f"(?={_PERCENT_ESCAPE_PATTERN})",
    )
    return F.when(
        value.contains("%"), F.array_join(F.transform(segments, unescape), "")
    ).otherwise(value)


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.select("*", F.col("_metadata.file_name").alias("file_name"))


def _batch_limit_options(max_bytes: int | None) -> dict[str, str]:
    """Return options that limit micro-batch size. Files over the limit are deferred, never dropped or split."""
    return {} if max_bytes is None else {"maxBytesPerTrigger": str(max_bytes)}


def _rate_stream(spark: SparkSession, rows_per_batch: int) -> DataFrame:
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=rows_per_batch, numPartitions=1
    )
