"""Batch jobs that enrich requests from an HTTP service."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.json_values import extract_fields, parse_object
from quayside.functions.text import url_host
from quayside.operators.joins import lookup_join
from quayside.operators.numbering import continue_row_numbers
from quayside.operators.service_calls import call_per_request, call_with_retries
from quayside.operators.transport import Transport
from quayside.scratch import materialize, scratch_scope
from quayside.sinks.quarantine import Quarantine
from quayside.sinks.tables import Table

HTTP_OK = 200
FIRST_ERROR_STATUS = 400


def append_replies(requests: DataFrame, transport: Transport, table: Table) -> None:
    """Call the service for every request and append the responses to an existing table.

    ``event_id`` is assigned in ``request_id`` order, continuing from the table's current maximum. If the table
    is missing, the job fails before the first call.
    """
    table.require()
    with scratch_scope():
        numbered = continue_row_numbers(
            requests.select("request_id", "url"),
            ["request_id"],
            table.read(),
            "event_id",
        )
        table.append_existing(call_per_request(numbered, transport).drop("url"))


def store_replies_in_batches(
    requests: DataFrame,
    transport: Transport,
    table: Table,
    load_id: str,
    batch_size: int = 1_000_000,
) -> None:
    """Call the service for a large, static set of requests, committing the responses in batches.

    A rate-limited service allows only a few concurrent tasks, which would each run for days. With batching,
    an executor failure repeats only part of one batch, and a rerun with the same ``load_id`` skips committed
    batches. Requests are materialized once, partitioned by batch, so they are read twice for any batch count.
    """
    num_batches = max(1, math.ceil(requests.count() / batch_size))
    batched = requests.withColumn(
        "call_slice", F.pmod(F.xxhash64("request_id"), F.lit(num_batches))
    )
    with scratch_scope():
        staged = materialize(batched.hint("rebalance", "call_slice"), "call_slice")
        for batch_index in range(num_batches):
            responses = call_per_request(
                staged.filter(F.col("call_slice") == batch_index).drop("call_slice"),
                transport,
            )
            table.append_once(
                responses, f"{load_id}-{batch_index + 1}-of-{num_batches}"
            )


def enrich_with_retries(
    requests: DataFrame,
    transport: Transport,
    dead_letter_table: Table,
    max_tries: int = 3,
    backoff: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Return each request's final attempt, and append requests that exhaust their retries to ``dead_letter_table``.

    The dead-letter table has the same columns as ``requests``, so it can be replayed in a later run.
    """
    results = call_with_retries(requests, transport, max_tries, backoff)
    dead_letter_table.append(results.filter("gave_up").select(requests.columns))
    return results


def enrich_with_fallback(
    messages: DataFrame, entries: DataFrame, transport: Transport, url_prefix: str
) -> DataFrame:
    """Enrich messages from the lookup ``entries``, falling back to one service call per unmatched numeric key.

    Adds ``answer`` and ``origin`` columns. The origin is ``lookup``, ``service``, ``failed`` or, for an
    unmatched non-numeric body, ``skipped``.
    """
    lookup = entries.select(
        F.col("lookup_key").alias("body"),
        F.lit("lookup").alias("origin"),
        F.col("lookup_value").alias("answer"),
    )
    numeric_keys = (
        messages.select("body").filter(F.col("body").rlike(r"\A[0-9]+\z")).distinct()
    )
    requests = numeric_keys.join(lookup, "body", "left_anti").withColumn(
        "url", F.concat(F.lit(url_prefix), "body")
    )
    origin = F.when(F.col("status_code").isNull(), "failed").otherwise("service")
    fetched = call_per_request(requests, transport).select(
        "body", origin.alias("origin"), F.col("message").alias("answer")
    )
    combined_lookup = materialize(lookup.unionByName(fetched))
    return lookup_join(messages, combined_lookup, ["body"]).fillna(
        "skipped", ["origin"]
    )


def flatten_reply_fields(
    requests: DataFrame, transport: Transport, rejects: Quarantine
) -> DataFrame:
    """Explode HTTP 200 responses into one row per top-level field, quarantining those that are not JSON objects."""
    successful = transport.get(requests.select("request_id", "url")).filter(
        F.col("status_code") == HTTP_OK
    )
    is_object = parse_object(F.col("reply_body")).isNotNull()
    responses = materialize(
        successful.select(
            "request_id", "url", "reply_body", is_object.alias("is_object")
        )
    )
    rejects.put(responses.filter(~F.col("is_object")).drop("is_object"))
    fields = F.explode(extract_fields(F.col("reply_body"))).alias(
        "field_name", "field_value"
    )
    return responses.filter("is_object").select("request_id", fields)


def compute_health_per_host(calls: DataFrame) -> DataFrame:
    """Compute call counts, failure counts and exact p95 latency per host from a transport's output.

    The percentile is computed from a histogram with one-millisecond buckets. The timeout bounds the number
    of buckets per host, so a host that receives most of the calls does not cause data skew.
    """
    status = F.col("status_code")
    latency = F.col("latency_ms")
    histogram = calls.groupBy(
        url_host(F.col("url")).alias("host"),
        F.when(status.isNotNull(), latency).alias("latency_ms"),
    ).agg(
        F.count("*").alias("call_count"),
        F.count_if(status.isNull()).alias("io_failures"),
        F.count_if(status >= FIRST_ERROR_STATUS).alias("http_errors"),
    )
    host_window = Window.partitionBy("host")
    sample_count = F.sum(F.when(latency.isNotNull(), F.col("call_count")))
    in_tail = 100 * sample_count.over(
        host_window.orderBy(latency)
    ) >= 95 * sample_count.over(host_window)
    flagged = histogram.withColumn("in_tail", in_tail)
    return flagged.groupBy("host").agg(
        *(
            F.sum(name).alias(name)
            for name in ("call_count", "io_failures", "http_errors")
        ),
        F.min(F.when(F.col("in_tail"), latency)).alias("p95_latency_ms"),
    )
