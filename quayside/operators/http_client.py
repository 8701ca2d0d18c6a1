"""Executor-side HTTP enrichment: concurrent GET requests for batches of rows."""

import io
import socket
import sys
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing
from functools import partial
from http.client import HTTPConnection, HTTPException, HTTPResponse, HTTPSConnection
from typing import NamedTuple, Protocol
from urllib.parse import urljoin, urlsplit, urlunsplit

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLY_FIELDS = pa.schema(
    {
        "status_code": pa.int32(),
        "reply_body": pa.string(),
        "redirect_url": pa.string(),
        "latency_ms": pa.int32(),
    }
)


class HttpResponse(NamedTuple):
    """An HTTP response with any status code."""

    status_code: int
    reply_body: str | None
    redirect_url: str | None = None


class HttpClient(Protocol):
    """A client that sends one GET request at a time. Each thread has its own instance."""

    def get(self, url: str, timeout_s: float) -> HttpResponse:
        """Return the response without following redirects. Raise ``OSError`` on I/O failure or timeout."""

    def close(self) -> None:
        """Release any connections."""


class KeepAliveClient:
    """An HTTP client with an LRU pool of keep-alive connections."""

    _CONNECTION_TYPES = {"http": HTTPConnection, "https": HTTPSConnection}
    _MAX_IDLE_CONNECTIONS = 16

    def __init__(self) -> None:
        self._idle: dict[tuple[str, str], HTTPConnection] = {}

    def get(self, url: str, timeout_s: float) -> HttpResponse:
        """See :meth:`HttpClient.get`. The timeout applies to the whole request, not to each socket read."""
        deadline = time.monotonic() + timeout_s
        scheme, host, *_ = urlsplit(url)
        if scheme not in self._CONNECTION_TYPES or not host:
            raise ValueError(f"Not an HTTP address: {url!r}")
        if connection := self._idle.pop((scheme, host), None):
            try:
                return self._exchange(connection, url, deadline)
            except ConnectionError:
                # The server closed the idle connection. This is not a request failure, so retry on a new one.
                pass
        return self._exchange(self._CONNECTION_TYPES[scheme](host), url, deadline)

    def close(self) -> None:
        """Close all idle connections."""
        while self._idle:
            self._idle.popitem()[1].close()

    def _exchange(
        self, connection: HTTPConnection, url: str, deadline: float
    ) -> HttpResponse:
        scheme, host, path, query, _ = urlsplit(url)
        with ExitStack() as on_failure:
            on_failure.callback(connection.close)
            connection.timeout = _seconds_left(deadline)
            if connection.sock:
                connection.sock.settimeout(connection.timeout)
            connection.response_class = partial(_DeadlineResponse, deadline)
            connection.request("GET", urlunsplit(("", "", path or "/", query, "")))
            response = connection.getresponse()
            body = _decode_body(
                response.read(), response.headers.get_content_charset("utf-8")
            )
            on_failure.pop_all()
        self._idle[scheme, host] = connection
        if len(self._idle) > self._MAX_IDLE_CONNECTIONS:
            self._idle.pop(next(iter(self._idle))).close()
        location = response.getheader("Location")
        return HttpResponse(
            response.status, body, urljoin(url, location) if location else None
        )


class _DeadlineResponse(HTTPResponse):
    """A response whose headers and body must be received before a deadline."""

    def __init__(
        self, deadline: float, sock: socket.socket, *args: object, **kwargs: object
    ) -> None:
        super().__init__(sock, *args, **kwargs)
        self.fp = io.BufferedReader(_DeadlineReader(self.fp, sock, deadline))


class _DeadlineReader(io.RawIOBase):
    """A reader that sets the socket timeout to the remaining time before each read."""

    def __init__(
        self, stream: io.BufferedIOBase, sock: socket.socket, deadline: float
    ) -> None:
        self._stream = stream
        self._sock = sock
        self._deadline = deadline

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._sock.settimeout(_seconds_left(self._deadline))
        return self._stream.readinto1(buffer)

    def close(self) -> None:
        self._stream.close()
        super().close()


def call_batches(
    batches: Iterator[pa.RecordBatch],
    new_client: Callable[[], HttpClient],
    threads: int,
    timeout_s: float,
    min_interval_s: float,
) -> Iterator[pa.RecordBatch]:
    """Fetch each row's ``url`` and append :data:`REPLY_FIELDS`. Response fields are null if no response arrived.

    At most ``threads`` requests are in flight, and each thread is rate limited to one per ``min_interval_s``.
    """
    thread_local = threading.local()

    def fetch(url: str | None) -> dict[str, object]:
        if url is None:
            return {}
        start_time = time.monotonic()
        try:
            response = thread_local.client.get(url, timeout_s)._asdict()
        except (OSError, HTTPException, ValueError):
            response = {}
        elapsed_s = time.monotonic() - start_time
        if elapsed_s < min_interval_s:
            time.sleep(min_interval_s - elapsed_s)
        return {**response, "latency_ms": int(1000 * elapsed_s)}

    with ExitStack() as client_stack:

        def init_client() -> None:
            thread_local.client = client_stack.enter_context(closing(new_client()))

        with ThreadPoolExecutor(threads, initializer=init_client) as pool:
            for batch in batches:
                responses = pa.RecordBatch.from_pylist(
                    list(pool.map(fetch, batch["url"].to_pylist())), REPLY_FIELDS
                )
                yield pa.record_batch(
                    batch.columns + responses.columns,
                    batch.schema.names + REPLY_FIELDS.names,
                )


def _seconds_left(deadline: float) -> float:
    if (remaining_s := deadline - time.monotonic()) <= 0:
        raise TimeoutError("The reply was not complete in time.")
    return remaining_s


def _decode_body(body: bytes, charset: str) -> str:
    try:
        return body.decode(charset, errors="replace")
    except LookupError:
        return body.decode(errors="replace")
