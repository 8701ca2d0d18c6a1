"""Pluggable transports that fetch an HTTP response for each row's ``url``."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quayside.operators.http_client import (
    REPLY_FIELDS,
    HttpClient,
    KeepAliveClient,
    call_batches,
)
from quayside.operators.joins import LookupTable

REPLY_COLUMNS = REPLY_FIELDS.names


class Transport(Protocol):
    """Sends one GET request per row."""

    def get(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        """Add ``status_code``, ``reply_body``, ``redirect_url`` and ``latency_ms`` to rows with a ``url``.

        ``status_code`` is null after an I/O failure, which never fails the job, and for a null ``url``, which
        is not requested. The result is lazy, so every action on it resends the requests.
        """


@dataclass(frozen=True)
class HttpTransport:
    """Calls a live service with cluster-wide concurrency and rate limits.

    Rows are repartitioned so that the total thread count is at most ``max_in_flight``, regardless of the number
    of executors. Leave ``spark.speculation`` off, as speculative tasks would send duplicate requests.
    """

    max_in_flight: int = 64
    threads_per_task: int = 8
    max_calls_per_second: float | None = None
    timeout: timedelta = timedelta(seconds=10)
    new_client: Callable[[], HttpClient] = KeepAliveClient

    def __post_init__(self) -> None:
        if min(self.max_in_flight, self.threads_per_task) < 1:
            raise ValueError("At least one call must be allowed at a time.")

    def get(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        """See :meth:`Transport.get`. ``attempt`` is ignored for live requests."""
        num_threads = min(self.threads_per_task, self.max_in_flight)
        num_tasks = self.max_in_flight // num_threads
        fetch_batches = partial(
            call_batches,
            new_client=self.new_client,
            threads=num_threads,
            timeout_s=self.timeout.total_seconds(),
            min_interval_s=(
                num_tasks * num_threads / self.max_calls_per_second
                if self.max_calls_per_second
                else 0.0
            ),
        )
        schema = StructType([*requests.schema, *from_arrow_schema(REPLY_FIELDS)])
        return requests.repartition(num_tasks).mapInArrow(fetch_batches, schema)


class RecordedTransport:
    """Replays a run offline from recorded responses, which must be unique by ``url`` and ``attempt``.

    A request with no recorded response is treated as an I/O failure.
    """

    def __init__(self, responses: DataFrame) -> None:
        self._replies = responses
        self._by_attempt: dict[int, LookupTable] = {}

    def get(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        """See :meth:`Transport.get`."""
        if attempt not in self._by_attempt:
            recorded = self._replies.where(F.col("attempt") == attempt).select(
                "url", *REPLY_COLUMNS
            )
            self._by_attempt[attempt] = LookupTable(recorded, ["url"])
        return self._by_attempt[attempt].join(requests)
