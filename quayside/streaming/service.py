"""Enrich a stream of requests by calling an HTTP service."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.service_calls import call_per_request
from quayside.operators.transport import Transport
from quayside.sinks.tables import LOAD_ID, Table, new_load_id
from quayside.streaming.runner import StreamRunConfig


@dataclass(frozen=True)
class ServiceSinks:
    """The log of all ``calls``, and the reply and dead-letter tables derived from it."""

    calls: Table
    replies: Table
    dead_letters: Table

    def outcomes(self) -> DataFrame:
        """Return the union of both output tables, with each row labeled by its ``sink``."""
        replies = self.replies.read().withColumn("sink", F.lit("replies"))
        dead_letters = self.dead_letters.read().withColumn("sink", F.lit("dead_letter"))
        return replies.unionByName(dead_letters).drop(LOAD_ID)

    def unanswered(self) -> DataFrame:
        """Return the dead letters that have not received a reply on any retry."""
        return (
            self.dead_letters.read()
            .drop(LOAD_ID)
            .join(self.replies.read(), "request_id", "left_anti")
        )


def enrich_requests(
    requests: DataFrame, transport: Transport, sinks: ServiceSinks, run: StreamRunConfig
) -> StreamingQuery:
    """Call the service once per request, routing replies (of any status) and I/O failures to separate tables.

    Both tables are populated from the call log. A replayed batch therefore does not repeat its calls, so a
    different second response cannot cause a request to end up in both tables or in neither.
    """

    def call_and_route(batch: DataFrame, load_id: str) -> None:
        sinks.calls.append_once(call_per_request(batch, transport), load_id)
        calls = sinks.calls.read_load(load_id)
        is_failure = F.col("status_code").isNull()
        sinks.replies.append_once(calls.filter(~is_failure), load_id)
        sinks.dead_letters.append_once(calls.filter(is_failure), load_id)

    return run.start(requests, call_and_route)


def retry_dead_letters(
    transport: Transport, sinks: ServiceSinks, attempt: int = 2
) -> None:
    """Retry the unanswered dead letters and append any replies to the reply table.

    The dead-letter table is left unchanged as a record of the failures. Run this while the stream is stopped.
    """
    calls = call_per_request(
        sinks.unanswered().drop("message", "status_code"), transport, attempt
    )
    sinks.replies.append_once(
        calls.filter(F.col("status_code").isNotNull()), new_load_id()
    )
