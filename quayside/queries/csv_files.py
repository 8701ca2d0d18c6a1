"""Queries for type inference, validation and loading of ``csv_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.backlog import split_into_batches
from quayside.operators.csv_detection import infer_types
from quayside.operators.stamping import EVENT_SCHEMA
from quayside.operators.uploads import join_to_uploads, select_uploads
from quayside.plans import csv_autodetect, csv_loads, csv_staging
from quayside.sinks.ledger import UploadLedger
from quayside.sources.datasets import read_dataset
from quayside.sources.schema_files import parse_valid_schemas, get_schema_names
from quayside.workspace import Workspace

SPLIT_LINES_SQL = """
SELECT *,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
           lambda raw: nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), ''))
       END AS fields
FROM csv_lines
"""

COLUMN_TYPES_SQL = rf"""
WITH fields AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS column_pos, unnest(fields) AS value
    FROM ({SPLIT_LINES_SQL}))
SELECT file_id, column_pos,
       CASE WHEN count(value) = 0 THEN 'STRING'
            WHEN bool_and(value SIMILAR TO '[+-]?\d+') AND count(TRY_CAST(value AS BIGINT)) = count(value) THEN 'INT64'
            WHEN bool_and(value SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN 'FLOAT64'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'BOOL'
            WHEN bool_and(value SIMILAR TO '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?Z')
                 AND count(TRY_CAST(value AS TIMESTAMP)) = count(value) THEN 'TIMESTAMP'
            ELSE 'STRING' END AS detected_type,
       count(value) AS value_count
FROM fields GROUP BY file_id, column_pos
"""


def csv_detect_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each file from all of its values."""
    return infer_types(read_dataset(spark, data_dir, "csv_lines"), "file_id")


def csv_autodetect_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads that specify no schema file into a table with an inferred schema."""
    workspace = Workspace(spark)
    table = workspace.table("detected")
    lines, uploads = _read_lines_and_uploads(spark, data_dir)
    schemaless_lines = join_to_uploads(
        lines, uploads.filter(F.col("schema_name").isNull())
    )
    csv_autodetect.load_with_inferred_schema(
        schemaless_lines, table, workspace.quarantine()
    )
    return table.read()


CLASSIFIED_LINES_SQL = rf"""
WITH schemas AS (
    SELECT schema_name,
           from_json(schema_json, '[{{"name": "VARCHAR", "type": "VARCHAR", "mode": "VARCHAR"}}]') AS layout
    FROM schema_files WHERE json_valid(schema_json))
SELECT file_id, line_no, schema_name,
       CASE WHEN layout IS NULL THEN 'no_schema'
            WHEN fields IS NULL THEN 'quoting'
            WHEN len(fields) <> len(layout) THEN 'field_count'
            WHEN len(list_filter(layout, lambda f, i: f.mode = 'REQUIRED' AND fields[i] IS NULL)) > 0
                THEN 'required'
            WHEN len(list_filter(layout, lambda f, i: f.type = 'INT64' AND fields[i] IS NOT NULL
                     AND NOT (fields[i] SIMILAR TO '[+-]?\d+' AND TRY_CAST(fields[i] AS BIGINT) IS NOT NULL))) > 0
                THEN 'type'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'ok' THEN map(list_transform(layout, lambda f: f.name), fields) END AS record
FROM ({SPLIT_LINES_SQL}) JOIN landed_files USING (file_id) LEFT JOIN schemas USING (schema_name)
WHERE file_kind = 'csv'
"""

LINE_VALIDATION_RESULTS_SQL = f"""
SELECT file_id, line_no, verdict,
       record['event_id']::BIGINT AS event_id, record['message'] AS message, record['event_ts'] AS event_ts
FROM ({CLASSIFIED_LINES_SQL})
"""


def csv_load_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads using their schema files and return the validation result for each line."""
    workspace = Workspace(spark)
    table = workspace.table("events")
    rejects = workspace.quarantine()
    lines, uploads = _read_lines_and_uploads(spark, data_dir)
    schemas = parse_valid_schemas(
        read_dataset(spark, data_dir, "schema_files"), get_schema_names(uploads)
    )
    csv_loads.load_with_quarantine(lines, uploads, schemas, table, rejects)
    return csv_loads.read_validation_results(table, rejects)


SCHEMA_EVOLUTION_EVENTS_SQL = f"""
SELECT file_id, line_no, schema_name,
       record['event_id']::BIGINT AS event_id, record['message'] AS message, record['event_ts'] AS event_ts,
       record['retries']::BIGINT AS retries, record['origin'] AS origin
FROM ({CLASSIFIED_LINES_SQL}) WHERE verdict = 'ok'
"""


def csv_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads into one table with schema evolution, and read it back with the latest schema."""
    workspace = Workspace(spark)
    table = workspace.table("events")
    lines, uploads = _read_lines_and_uploads(spark, data_dir)
    schemas = parse_valid_schemas(
        read_dataset(spark, data_dir, "schema_files"), get_schema_names(uploads)
    )
    csv_loads.load_with_schema_evolution(
        lines, uploads, schemas, table, workspace.quarantine()
    )
    schema_ddl = f"file_id bigint, line_no bigint, schema_name string, {EVENT_SCHEMA}, retries bigint, origin string"
    return table.read().to(StructType.fromDDL(schema_ddl))


LATEST_UPLOAD_LINES_SQL = """
WITH last_uploads AS (
    SELECT uri, file_id, count(*) OVER (PARTITION BY uri) AS upload_count
    FROM landed_files WHERE file_kind = 'csv'
    QUALIFY row_number() OVER (PARTITION BY uri ORDER BY landed_ts DESC, file_id DESC) = 1)
SELECT uri, line_no, file_id, line, upload_count FROM last_uploads JOIN csv_lines USING (file_id)
"""


def csv_reupload_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the uploads in two batches, in landing order, and return the raw staging table."""
    workspace = Workspace(spark)
    table = workspace.table("staged_lines")
    ledger = UploadLedger(workspace.table("loaded_files"))
    lines, uploads = _read_lines_and_uploads(spark, data_dir)
    for batch in split_into_batches(uploads, "landed_ts"):
        csv_staging.stage_uploads(lines, batch, table, ledger)
    return csv_staging.read_staged_lines(table, ledger)


def _read_lines_and_uploads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    uploads = select_uploads(read_dataset(spark, data_dir, "landed_files"), "csv")
    return read_dataset(spark, data_dir, "csv_lines"), uploads
