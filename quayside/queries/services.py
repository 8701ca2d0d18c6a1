"""Queries that replay ``service_requests`` against the recorded ``service_replies`` without network access."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.operators.numbering import add_row_numbers
from quayside.operators.service_calls import (
    call_cached,
    call_per_request,
    call_following_redirects,
)
from quayside.operators.snapshots import get_latest_snapshot, build_snapshot_maps
from quayside.operators.transport import RecordedTransport
from quayside.plans import service_jobs
from quayside.queries.enrichment import MESSAGES_WITH_CURRENT_VALUE_SQL
from quayside.queries.sql_parts import json_object_sql, json_text_sql
from quayside.queries.writes import REQUESTS_WITH_HOSTS_SQL
from quayside.sources.datasets import read_dataset, read_snapshots
from quayside.sources.generated import literal_table
from quayside.sources.lookup_query import key_values
from quayside.workspace import Workspace

KEY_SERVICE_URL = "https://keys.svc.example/v1/events/"

# HTTP status classes, keyed by the first digit of the status code.
STATUS_CLASSES = [
    (1, "informational"),
    (2, "success"),
    (3, "redirection"),
    (4, "client_error"),
    (5, "server_error"),
]

MESSAGE_SQL = (
    "CASE WHEN status_code IS NULL THEN 'Error' ELSE coalesce(reply_body, '') END"
)
FIRST_REPLIES_SQL = "SELECT * FROM service_replies WHERE attempt = 1"
FIRST_CALLS_SQL = (
    f"SELECT * FROM service_requests LEFT JOIN ({FIRST_REPLIES_SQL}) USING (url)"
)

REQUEST_KEY_VALUES_SQL = """
SELECT url AS lookup_key, request_id::VARCHAR AS lookup_value FROM service_requests WHERE url IS NOT NULL
"""


def project_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project requests to string key-value pairs of URL and request id."""
    return key_values(
        read_dataset(spark, data_dir, "service_requests"), key="url", value="request_id"
    )


NUMBERED_REQUESTS_SQL = """
SELECT row_number() OVER (ORDER BY requested_ts, request_id) AS row_id, * FROM service_requests
"""


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential row ids starting at 1, ordered by request time."""
    return add_row_numbers(
        read_dataset(spark, data_dir, "service_requests"),
        ["requested_ts", "request_id"],
        "row_id",
    )


REPLY_CLASSES_SQL = """
SELECT url, attempt, status_code,
       CASE status_code // 100 WHEN 1 THEN 'informational' WHEN 2 THEN 'success' WHEN 3 THEN 'redirection'
                               WHEN 4 THEN 'client_error' WHEN 5 THEN 'server_error' END AS status_class
FROM service_replies
"""


def source_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the HTTP status class to each recorded reply from an inline lookup table."""
    status_classes = literal_table(
        spark, STATUS_CLASSES, "digit bigint, status_class string"
    )
    replies = read_dataset(spark, data_dir, "service_replies").select(
        "url", "attempt", "status_code"
    )
    keyed_replies = replies.withColumn("digit", F.floor(F.col("status_code") / 100))
    return lookup_join(keyed_replies, status_classes, ["digit"]).drop("digit")


REQUESTS_WITH_REPLIES_SQL = f"""
SELECT request_id, url, {MESSAGE_SQL} AS message, status_code FROM ({FIRST_CALLS_SQL})
"""


def http_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request with the result of a single HTTP call."""
    requests, transport = _load_requests_and_transport(spark, data_dir)
    return call_per_request(requests.drop("requested_ts"), transport)


NUMBERED_REPLIES_SQL = f"""
SELECT request_id, row_number() OVER (ORDER BY request_id) AS event_id, message, status_code
FROM ({REQUESTS_WITH_REPLIES_SQL})
"""


def service_replies_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each request's reply, with a sequential id, to an empty table and return its rows."""
    table = Workspace(spark).table("replies")
    table.create("request_id bigint, event_id bigint, message string, status_code int")
    service_jobs.append_replies(*_load_requests_and_transport(spark, data_dir), table)
    return table.read()


CACHED_CALLS_SQL = f"""
SELECT request_id,
       first_value(request_id) OVER (
           PARTITION BY url, time_bucket(INTERVAL 10 MINUTE, requested_ts) ORDER BY requested_ts, request_id)
           AS caller_id,
       caller_id <> request_id AS from_cache, {MESSAGE_SQL} AS message, status_code
FROM ({FIRST_CALLS_SQL})
"""


def service_calls_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's result, caching replies so each URL is called only once per 10-minute window."""
    results = call_cached(
        *_load_requests_and_transport(spark, data_dir), period=timedelta(minutes=10)
    )
    return results.select(
        "request_id", "caller_id", "from_cache", "message", "status_code"
    )


LAST_ATTEMPTS_SQL = f"""
SELECT request_id, attempt AS tries, status_code, {MESSAGE_SQL} AS message,
       status_code IS NULL OR status_code = 429 OR status_code BETWEEN 500 AND 599 AS gave_up
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM service_requests)
LEFT JOIN service_replies USING (url, attempt)
WHERE NOT gave_up OR attempt = 3
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1
"""


def service_calls_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's final result after up to three attempts. Recorded replies need no backoff."""
    requests, transport = _load_requests_and_transport(spark, data_dir)
    dead_letters = Workspace(spark).table("gave_up")
    results = service_jobs.enrich_with_retries(
        requests, transport, dead_letters, max_tries=3, backoff=timedelta(0)
    )
    return results.select("request_id", "tries", "status_code", "message", "gave_up")


FINAL_REPLIES_SQL = f"""
WITH RECURSIVE redirects AS (
    SELECT url, redirect_url FROM ({FIRST_REPLIES_SQL})
    WHERE status_code IN (301, 302, 303, 307, 308) AND redirect_url IS NOT NULL),
calls AS (
    SELECT request_id, 0 AS hops, url FROM service_requests
    UNION ALL
    SELECT request_id, hops + 1, redirect_url FROM calls JOIN redirects USING (url) WHERE hops < 20),
last_calls AS (SELECT * FROM calls QUALIFY hops = max(hops) OVER (PARTITION BY request_id))
SELECT request_id, hops, url AS final_url,
       CASE WHEN reply.status_code IS NULL THEN 'failed'
            WHEN redirects.redirect_url IS NOT NULL THEN 'too_many'
            ELSE 'answered' END AS outcome,
       CASE WHEN outcome = 'answered' THEN reply.status_code END AS status_code,
       CASE WHEN outcome = 'answered' THEN coalesce(reply_body, '') ELSE 'Error' END AS message
FROM last_calls LEFT JOIN ({FIRST_REPLIES_SQL}) reply USING (url) LEFT JOIN redirects USING (url)
"""


def service_follow_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's final URL and result after following up to 20 redirects."""
    results = call_following_redirects(
        *_load_requests_and_transport(spark, data_dir), max_hops=20
    )
    return results.drop("requested_ts", "url")


REPLY_FIELDS_SQL = f"""
WITH documents AS (
    SELECT url, {json_object_sql("reply_body")} AS document FROM ({FIRST_REPLIES_SQL}) WHERE status_code = 200)
SELECT request_id, field.key AS field_name, {json_text_sql("field.value")} AS field_value
FROM service_requests JOIN documents USING (url), LATERAL json_each(document) AS field
"""


def service_reply_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each successful JSON reply into one row per top-level field."""
    return service_jobs.flatten_reply_fields(
        *_load_requests_and_transport(spark, data_dir), Workspace(spark).quarantine()
    )


HEALTH_PER_HOST_SQL = f"""
WITH hosts AS (
    SELECT host, count(*) AS call_count, count(*) - count(status_code) AS io_failures,
           count(*) FILTER (status_code >= 400) AS http_errors,
           list(latency_ms ORDER BY latency_ms) FILTER (status_code IS NOT NULL AND latency_ms IS NOT NULL)
               AS latencies
    FROM ({FIRST_CALLS_SQL}) JOIN ({REQUESTS_WITH_HOSTS_SQL}) USING (request_id) GROUP BY host)
SELECT * EXCLUDE (latencies), latencies[(95 * len(latencies) + 99) // 100] AS p95_latency_ms FROM hosts
"""


def service_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call counts, failures and p95 latency per host, making one call per request."""
    requests, transport = _load_requests_and_transport(spark, data_dir)
    return service_jobs.compute_health_per_host(transport.get(requests.select("url")))


LOOKUPS_WITH_FALLBACK_SQL = f"""
SELECT message_id, body,
       CASE WHEN matched THEN 'lookup'
            WHEN NOT coalesce(body SIMILAR TO '[0-9]+', false) THEN 'skipped'
            WHEN status_code IS NULL THEN 'failed'
            ELSE 'service' END AS origin,
       CASE WHEN matched THEN lookup_value WHEN origin <> 'skipped' THEN {MESSAGE_SQL} END AS answer
FROM ({MESSAGES_WITH_CURRENT_VALUE_SQL}) LEFT JOIN ({FIRST_REPLIES_SQL}) ON url = '{KEY_SERVICE_URL}' || body
"""


def lookup_with_service_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message from the latest snapshot, falling back to the key service on a lookup miss."""
    messages = read_dataset(spark, data_dir, "topic_messages").select(
        "message_id", "body"
    )
    lookup_entries = build_snapshot_maps(
        get_latest_snapshot(read_snapshots(spark, data_dir))
    )
    transport = RecordedTransport(read_dataset(spark, data_dir, "service_replies"))
    return service_jobs.enrich_with_fallback(
        messages, lookup_entries, transport, KEY_SERVICE_URL
    )


def _load_requests_and_transport(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordedTransport]:
    transport = RecordedTransport(read_dataset(spark, data_dir, "service_replies"))
    return read_dataset(spark, data_dir, "service_requests"), transport
