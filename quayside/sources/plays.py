"""Avro schema and reader for player events."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.manifest import Manifest

# The reader schema of the play files that producers export.
PLAY_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Root",
        "fields": [
            {"name": "play_id", "type": ["null", "string"]},
            {
                "name": "dateTime",
                "type": ["null", {"type": "long", "logicalType": "timestamp-micros"}],
            },
            {"name": "event", "type": ["null", "string"]},
        ],
    }
)
PLAY_AVRO_COLUMNS = "play_id string, dateTime timestamp, event string"

# Record columns in the play tables. Records that match on all of them are duplicates, regardless of source file.
PLAY_COLUMNS = "play_id string, date_time timestamp, play_event string"
PLAY_RECORD_KEY = ["play_id", "date_time", "play_event"]


def rename_avro_fields(avro_df: DataFrame) -> DataFrame:
    """Rename the Avro fields to the column names that the play tables use."""
    return avro_df.withColumnsRenamed({"dateTime": "date_time", "event": "play_event"})


def read_listed_plays(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Read play records from a manifest's files. Uploads under a base path include their ``file_id``."""
    schema_ddl = (
        f"{PLAY_AVRO_COLUMNS}, file_id bigint"
        if manifest.base_path
        else PLAY_AVRO_COLUMNS
    )
    plays_df = rename_avro_fields(manifest.read(spark, schema_if_empty=schema_ddl))
    if "file_id" not in plays_df.columns:
        return plays_df
    return plays_df.select(
        F.col("file_id").cast("bigint"), *plays_df.drop("file_id").columns
    )
