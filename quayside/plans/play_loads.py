"""Jobs that convert and append play records, and reports on the resulting tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import utc_date
from quayside.operators.plays import (
    as_sales_rows,
    not_yet_stored,
    play_totals,
    with_leading_date,
)
from quayside.operators.uploads import join_to_uploads, select_uploads
from quayside.sinks.days import (
    PARTITION_DAY,
    INGESTION_DAY,
    append_by_day,
    append_by_load_day,
    cluster_by_partition,
    read_with_destination,
)
from quayside.sinks.files import write_parquet_files
from quayside.sinks.tables import Table
from quayside.sources.files import Paths, read_avro
from quayside.sources.manifest import Manifest
from quayside.sources.plays import (
    PLAY_AVRO_SCHEMA,
    PLAY_COLUMNS,
    read_listed_plays,
    rename_avro_fields,
)


def convert_avro_to_parquet(
    spark: SparkSession,
    source: Paths,
    output: str,
    reader_schema: str = PLAY_AVRO_SCHEMA,
    time_field: str = "dateTime",
) -> None:
    """Convert Avro records to Parquet, prepending the UTC date of ``time_field`` as a column to partition by."""
    write_parquet_files(
        with_leading_date(read_avro(spark, source, reader_schema), time_field), output
    )


def load_sales_rows(source: Paths, table: Table) -> None:
    """Map Avro play records to the sales schema and append them, creating the table if it does not exist."""
    table.append(
        as_sales_rows(
            rename_avro_fields(read_avro(table.spark, source, PLAY_AVRO_SCHEMA))
        )
    )


def append_to_target_days(
    landing_dir: str, landed_files: DataFrame, table: Table
) -> None:
    """Append each Avro upload to its ``target_day`` partition, regardless of its records' timestamps."""
    uploads = select_uploads(landed_files, "avro", "append").filter(
        F.col("target_day").isNotNull()
    )
    records = read_listed_plays(table.spark, Manifest.of_uploads(landing_dir, uploads))
    routed = join_to_uploads(
        records, uploads.withColumnRenamed("target_day", PARTITION_DAY), PARTITION_DAY
    )
    append_by_day(table, routed, F.col(PARTITION_DAY))


def summarize_loads_per_file(table: Table) -> DataFrame:
    """Return the record count and event time range for each source file and destination partition."""
    records = read_with_destination(table)
    return records.groupBy("file_id", PARTITION_DAY, "destination").agg(
        F.count("*").alias("record_count"),
        F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"),
    )


def append_by_landing_day(
    records: DataFrame, landed_files: DataFrame, table: Table
) -> None:
    """Append the records of each Avro upload to the ``ingestion_day`` partition for the file's landing date."""
    uploads = select_uploads(landed_files, "avro", "append")
    append_by_load_day(
        table, join_to_uploads(records, uploads, "landed_ts"), F.col("landed_ts")
    )


def build_lateness_report(table: Table) -> DataFrame:
    """How the event days of a table partitioned by ingestion day spread over its partitions."""
    return (
        table.read()
        .groupBy(INGESTION_DAY, utc_date(F.col("date_time")).alias("event_day"))
        .agg(F.count("*").alias("record_count"))
        .withColumn("days_late", F.date_diff(INGESTION_DAY, "event_day"))
    )


def merge_plays(records: DataFrame, uploads: DataFrame, table: Table) -> None:
    """Insert the distinct records of ``uploads`` that are not yet in the table, each with its first source file.

    The merge is insert-only and idempotent: existing rows are never rewritten, and a rerun inserts nothing.
    """
    first_file = F.min_by("file_id", F.struct("landed_ts", "file_id")).alias(
        "first_file_id"
    )
    table.create(
        f"{PLAY_COLUMNS}, first_file_id bigint, {PARTITION_DAY} date", [PARTITION_DAY]
    )
    incoming = join_to_uploads(records, uploads, "landed_ts")
    table.append_existing(
        cluster_by_partition(not_yet_stored(incoming, table.read(), first_file))
    )


def count_events_per_day(table: Table, first_day: date, last_day: date) -> DataFrame:
    """Count records and plays per day and event, scanning only the partitions in the inclusive date range."""
    records = table.read().filter(F.col(PARTITION_DAY).between(first_day, last_day))
    return records.groupBy(PARTITION_DAY, "play_event").agg(*play_totals())
