"""Queries that transform, load and report on ``play_records``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import (
    micros_to_millis_timestamp,
    partition_name,
    format_sql_timestamp,
    utc_date,
)
from quayside.operators.backlog import split_into_batches
from quayside.operators.plays import (
    as_sales_rows,
    play_totals,
    with_leading_date,
    with_player_state,
)
from quayside.operators.thresholds import filter_above_minimum
from quayside.operators.uploads import select_uploads
from quayside.plans.compaction import compact_partitions
from quayside.plans.deletions import delete_plays
from quayside.plans.play_loads import (
    append_by_landing_day,
    count_events_per_day,
    build_lateness_report,
    merge_plays,
)
from quayside.sinks.days import PARTITION_DAY, append_by_event_day
from quayside.sources.datasets import read_dataset
from quayside.workspace import Workspace

PLAYS_WITH_PARTITION_DATE_SQL = (
    "SELECT date_time::DATE AS date_for_partitioning, * FROM play_records"
)


def add_partition_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC date of ``date_time`` as the first column."""
    return with_leading_date(
        read_dataset(spark, data_dir, "play_records"),
        "date_time",
        "date_for_partitioning",
    )


PLAYS_AFTER_DELETIONS_SQL = """
SELECT date_time::DATE AS partition_day, * FROM play_records
WHERE NOT EXISTS (
    FROM cell_deletes
    WHERE row_key = encode(nullif(play_id, '')) AND coalesce(epoch_us(date_time) <= delete_version, true))
"""


def delete_plays_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records into a day-partitioned table, apply the cell store's deletes and return the rest."""
    table = Workspace(spark).table("plays")
    plays = read_dataset(spark, data_dir, "play_records")
    append_by_event_day(table, plays, F.col("date_time"))
    delete_plays(table, read_dataset(spark, data_dir, "cell_deletes"))
    return table.read().select(PARTITION_DAY, *plays.columns)


PLAY_TIMES_IN_MILLIS_SQL = """
SELECT play_id, epoch_us(date_time) AS epoch_micros,
       make_timestamptz(epoch_micros // 1000 * 1000) AS instant,
       regexp_replace(strftime(instant, '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') AS printed
FROM play_records
"""


def micros_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's epoch microseconds to a millisecond-precision timestamp and a formatted string."""
    micros = F.unix_micros("date_time")
    return read_dataset(spark, data_dir, "play_records").select(
        "play_id",
        micros.alias("epoch_micros"),
        micros_to_millis_timestamp(micros).alias("instant"),
        format_sql_timestamp(micros_to_millis_timestamp(micros)).alias("printed"),
    )


SALES_ROWS_SQL = f"SELECT play_id AS qtr, 11::BIGINT AS sales, printed AS year FROM ({PLAY_TIMES_IN_MILLIS_SQL})"


def remap_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record to the sales table schema."""
    return as_sales_rows(read_dataset(spark, data_dir, "play_records"))


RECORDS_PER_DESTINATION_SQL = """
SELECT 'plays$' || strftime(date_time, '%Y%m%d') AS destination, count(*) AS record_count
FROM play_records GROUP BY destination
"""


def day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per destination partition of the ``plays`` table."""
    destination = partition_name("plays", utc_date(F.col("date_time"))).alias(
        "destination"
    )
    return (
        read_dataset(spark, data_dir, "play_records")
        .groupBy(destination)
        .agg(F.count("*").alias("record_count"))
    )


PLAYS_AFTER_FEED_START_SQL = """
SELECT *, (SELECT min(publish_ts) FROM topic_messages) AS threshold
FROM play_records WHERE date_time > (SELECT min(publish_ts) FROM topic_messages)
"""


def filter_above_side_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with an event time after the live feed's earliest publish time."""
    plays = read_dataset(spark, data_dir, "play_records")
    return filter_above_minimum(
        plays,
        "date_time",
        read_dataset(spark, data_dir, "topic_messages"),
        "publish_ts",
    )


TOTALS_PER_PLAYER_STATE_SQL = """
SELECT CASE WHEN play_event IN ('start', 'resume', 'heartbeat') THEN 'playing'
            WHEN play_event IN ('pause', 'seek', 'buffer') THEN 'waiting'
            WHEN play_event IN ('stop', 'error') THEN 'ended'
            ELSE 'unknown' END AS player_state,
       count(*) AS record_count, count(DISTINCT play_id) AS play_count
FROM play_records GROUP BY player_state
"""


def literal_table_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map play events to player states and count records and distinct plays per state."""
    plays = with_player_state(read_dataset(spark, data_dir, "play_records"))
    return plays.groupBy("player_state").agg(*play_totals())


EVENT_DAYS_PER_LOAD_DAY_SQL = """
SELECT landed_ts::DATE AS ingestion_day, date_time::DATE AS event_day, count(*) AS record_count,
       (ingestion_day - event_day)::INT AS days_late
FROM play_records JOIN landed_files USING (file_id)
WHERE file_kind = 'avro' AND write_mode = 'append'
GROUP BY ingestion_day, event_day
"""


def append_by_ingestion_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load append-mode files partitioned by ingestion day and report record lateness."""
    table = Workspace(spark).table("plays")
    records = read_dataset(spark, data_dir, "play_records")
    append_by_landing_day(records, read_dataset(spark, data_dir, "landed_files"), table)
    return build_lateness_report(table)


DISTINCT_PLAYS_WITH_FIRST_FILE_SQL = """
SELECT play_id, date_time, play_event, first(file_id ORDER BY landed_ts, file_id) AS first_file_id,
       date_time::DATE AS partition_day
FROM play_records JOIN landed_files USING (file_id)
WHERE file_kind = 'avro'
GROUP BY play_id, date_time, play_event
"""


def merge_new_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all Avro uploads in two batches, oldest first, and return the deduplicated table."""
    table = Workspace(spark).table("plays")
    records = read_dataset(spark, data_dir, "play_records")
    uploads = select_uploads(read_dataset(spark, data_dir, "landed_files"), "avro")
    for batch in split_into_batches(uploads, "landed_ts"):
        merge_plays(records, batch, table)
    return table.read()


EVENTS_PER_DAY_IN_RANGE_SQL = """
SELECT date_time::DATE AS partition_day, play_event, count(*) AS record_count,
       count(DISTINCT play_id) AS play_count
FROM play_records
WHERE partition_day BETWEEN DATE '2018-11-18' AND DATE '2018-11-25'
GROUP BY partition_day, play_event
"""


def day_range_play_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records partitioned by day and report on 2018-11-18 to 2018-11-25 using partition pruning."""
    table = Workspace(spark).table("plays")
    append_by_event_day(
        table, read_dataset(spark, data_dir, "play_records"), F.col("date_time")
    )
    return count_events_per_day(table, date(2018, 11, 18), date(2018, 11, 25))


def compact_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all records in three batches, compact the table and return record and file stats per partition."""
    table = Workspace(spark).table("plays")
    for batch in split_into_batches(
        read_dataset(spark, data_dir, "play_records"), "file_id", runs=3
    ):
        append_by_event_day(table, batch, F.col("date_time"))
    file_stats = compact_partitions(table).withColumnRenamed(PARTITION_DAY, "day")
    time_bounds = [
        F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"),
    ]
    record_stats = table.read().groupBy(PARTITION_DAY).agg(*play_totals(), *time_bounds)
    return record_stats.join(
        file_stats, F.col(PARTITION_DAY).eqNullSafe(F.col("day"))
    ).drop("day")
