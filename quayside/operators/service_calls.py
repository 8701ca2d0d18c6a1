"""Enrich requests from an HTTP service: directly, with caching, with retries or following redirects.

Each function returns one row per request, with ``message`` and ``status_code``. The message is the response body,
regardless of status. After an I/O failure it is ``Error``, which is the only case where the status is null.
"""

import time
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import window_index
from quayside.operators.joins import lookup_join
from quayside.operators.transport import REPLY_COLUMNS, Transport
from quayside.scratch import materialize, materialize_with_sum

FAILURE_MESSAGE = "Error"
TOO_MANY_REQUESTS = 429
REDIRECT_STATUSES = [301, 302, 303, 307, 308]

# Few URLs remain after the first call, so batch several hops into one Spark job to amortize its overhead.
_HOPS_PER_JOB = 5


def call_per_request(
    requests: DataFrame, transport: Transport, attempt: int = 1
) -> DataFrame:
    """Make one HTTP call per request. The result is lazy, so materialize it before reusing it."""
    return transport.get(requests, attempt).select(
        *requests.columns, _reply_message(), "status_code"
    )


def call_cached(
    requests: DataFrame, transport: Transport, period: timedelta
) -> DataFrame:
    """Call each URL once per epoch-aligned ``period`` of ``requested_ts`` and reuse the result.

    The call is attributed to the earliest request, whose ``request_id`` is returned as ``caller_id``.
    """
    cache_key = F.struct(
        "url", window_index(F.col("requested_ts"), period).alias("period")
    )
    keyed_df = requests.withColumn("_entry", cache_key)
    callers_df = keyed_df.groupBy("_entry").agg(
        F.min_by("request_id", F.struct("requested_ts", "request_id")).alias(
            "caller_id"
        )
    )
    cache_df = materialize(
        call_per_request(
            callers_df.withColumn("url", F.col("_entry.url")), transport
        ).drop("url")
    )
    joined_df = lookup_join(keyed_df, cache_df, ["_entry"]).drop("_entry")
    return joined_df.withColumn("from_cache", F.col("caller_id") != F.col("request_id"))


def call_with_retries(
    requests: DataFrame,
    transport: Transport,
    max_attempts: int = 3,
    backoff: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Retry calls on an I/O failure, status 429 or a 5xx status, and return the result of the last attempt.

    Each pass retries only the failed requests, with an exponential backoff that starts at ``backoff`` and doubles.
    Adds ``tries``, and ``gave_up`` to flag requests that still fail after ``max_attempts``.
    """
    if max_attempts < 1:
        raise ValueError("A request needs at least one try.")
    status = F.col("status_code")
    is_retryable = (
        status.isNull() | (status == TOO_MANY_REQUESTS) | status.between(500, 599)
    )
    completed_dfs, pending_df = [], requests
    for attempt in range(1, max_attempts + 1):
        responses_df = call_per_request(pending_df, transport, attempt).withColumn(
            "tries", F.lit(attempt)
        )
        responses_df, failure_count = materialize_with_sum(responses_df, is_retryable)
        if not failure_count or attempt == max_attempts:
            completed_dfs.append(responses_df)
            break
        completed_dfs.append(responses_df.filter(~is_retryable))
        pending_df = responses_df.filter(is_retryable).select(requests.columns)
        time.sleep(backoff.total_seconds() * 2 ** (attempt - 1))
    return reduce(DataFrame.unionByName, completed_dfs).withColumn(
        "gave_up", is_retryable
    )


def call_following_redirects(
    requests: DataFrame, transport: Transport, max_hops: int = 20
) -> DataFrame:
    """Follow up to ``max_hops`` redirects. Adds ``hops``, the ``final_url`` called and an ``outcome``.

    The outcome is ``answered``, ``failed`` or, for redirect loops and chains over the limit, ``too_many``, which
    counts as a failure. Requests for the same URL share one redirect chain.
    """
    chain_key = F.struct("url").alias("_start")
    responses_df = transport.get(requests.select("url").distinct())
    chains_df = responses_df.select(
        chain_key, F.lit(0).alias("hops"), _last_call_struct().alias("last")
    )
    is_redirect = _redirect_url().isNotNull()
    completed_dfs, remaining_hops = [], max_hops
    while True:
        chains_df, pending_count = materialize_with_sum(chains_df, is_redirect)
        if not pending_count or remaining_hops <= 0:
            break
        completed_dfs.append(chains_df.filter(~is_redirect))
        chains_df = chains_df.filter(is_redirect)
        for _ in range(min(_HOPS_PER_JOB, remaining_hops)):
            chains_df = _follow_one_hop(chains_df, transport)
        remaining_hops -= _HOPS_PER_JOB
    outcomes_df = _classify_outcomes(
        reduce(DataFrame.unionByName, completed_dfs, chains_df)
    )
    return lookup_join(requests.select("*", chain_key), outcomes_df, ["_start"]).drop(
        "_start"
    )


def _reply_message() -> Column:
    body = F.coalesce("reply_body", F.lit(""))
    return (
        F.when(F.col("status_code").isNull(), FAILURE_MESSAGE)
        .otherwise(body)
        .alias("message")
    )


def _last_call_struct() -> Column:
    return F.struct("url", *REPLY_COLUMNS)


def _redirect_url() -> Column:
    return F.when(
        F.col("last.status_code").isin(REDIRECT_STATUSES), F.col("last.redirect_url")
    )


def _follow_one_hop(chains_df: DataFrame, transport: Transport) -> DataFrame:
    """Follow one redirect per pending chain. Completed chains have no redirect URL and pass through without a call."""
    was_redirected = F.col("url").isNotNull()
    return transport.get(chains_df.withColumn("url", _redirect_url())).select(
        "_start",
        (F.col("hops") + was_redirected.cast("int")).alias("hops"),
        F.when(was_redirected, _last_call_struct())
        .otherwise(F.col("last"))
        .alias("last"),
    )


def _classify_outcomes(chains_df: DataFrame) -> DataFrame:
    status = F.col("last.status_code")
    outcome = (
        F.when(status.isNull(), "failed")
        .when(_redirect_url().isNotNull(), "too_many")
        .otherwise("answered")
    )
    outcomes_df = chains_df.select(
        "_start",
        "hops",
        F.col("last.url").alias("final_url"),
        outcome.alias("outcome"),
        F.when(outcome == "answered", status).alias("status_code"),
        "last.reply_body",
    )
    return outcomes_df.select("*", _reply_message()).drop("reply_body")
