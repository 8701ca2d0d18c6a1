"""Tests for HTTP enrichment. All URLs and responses are synthetic, and no sockets are opened."""

import io
import json
import threading
import time
from datetime import timedelta
from http.client import HTTPConnection
from itertools import accumulate

import pyarrow as pa
import pytest

from quayside.operators.http_client import KeepAliveClient, HttpResponse, call_batches
from quayside.operators.service_calls import (
    call_cached,
    call_per_request,
    call_following_redirects,
)
from quayside.operators.transport import HttpTransport, RecordedTransport
from quayside.plans import service_jobs
from quayside.sinks.tables import MissingTableError
from quayside.sources.datasets import DATASET_SCHEMAS
from tests.support import assert_rows_equal, at, stopped_at


class RecordingTransport(RecordedTransport):
    """A ``RecordedTransport`` that also tracks every non-null requested URL in ``calls``."""

    def __init__(self, responses_df):
        super().__init__(responses_df)
        self.calls = []

    def get(self, requests_df, attempt=1):
        self.calls += [row.url for row in requests_df.collect() if row.url is not None]
        return super().get(requests_df, attempt)


class ScriptedSocket:
    """Fake socket that replays one raw response per request, then behaves like a closed connection."""

    def __init__(self, *responses):
        self.responses = list(responses)
        self.requests = []

    def sendall(self, data):
        self.requests.append(data.split(b"\r\n")[0])

    def settimeout(self, seconds):
        assert seconds > 0

    def makefile(self, mode):
        return io.BytesIO(self.responses.pop(0) if self.responses else b"")

    def close(self):
        self.responses.clear()


@pytest.fixture
def requests(frame):
    """Return a factory that builds requests from URLs, one minute apart and with IDs starting at 1."""

    def build(*urls):
        rows = [
            (request_id, at(60 * request_id), url)
            for request_id, url in enumerate(urls, start=1)
        ]
        return frame(rows, DATASET_SCHEMAS["service_requests"])

    return build


@pytest.fixture
def service(frame):
    """Return a factory that builds a transport from (URL, attempt, status, body, redirect target) tuples."""
    return lambda *responses: RecordingTransport(
        frame(
            [(*response, 5) for response in responses],
            DATASET_SCHEMAS["service_replies"],
        )
    )


def test_client_reuses_connection_and_reconnects_after_close(monkeypatch):
    first_socket = ScriptedSocket(
        b"HTTP/1.1 500 Oops\r\nContent-Type: text/plain; charset=latin-1\r\nContent-Length: 1\r\n\r\n\xe9",
        b"HTTP/1.1 302 Found\r\nLocation: /next\r\nContent-Length: 0\r\n\r\n",
    )
    sockets = [
        first_socket,
        ScriptedSocket(b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nok"),
    ]
    monkeypatch.setattr(
        HTTPConnection,
        "connect",
        lambda connection: setattr(connection, "sock", sockets.pop(0)),
    )
    client = KeepAliveClient()
    assert client.get("http://a.example", 1) == HttpResponse(500, "é")
    assert client.get("http://a.example/x?y=1#z", 1) == HttpResponse(
        302, "", "http://a.example/next"
    )
    assert client.get("http://a.example/next", 1) == HttpResponse(200, "ok")
    assert first_socket.requests[:2] == [b"GET / HTTP/1.1", b"GET /x?y=1 HTTP/1.1"]


@pytest.mark.parametrize(
    "head",
    [b"HTTP/1.1 200 OK\r\nContent-Length: 999\r\n\r\n", b"HTTP/1.1 200 OK\r\nSlow: "],
)
def test_slowly_streamed_response_times_out_at_deadline(monkeypatch, head):
    class SlowStream(io.BytesIO):
        def readinto1(self, buffer):
            time.sleep(0.02)
            return super().readinto1(buffer[: 1 if self.tell() else len(head)])

    sock = ScriptedSocket()
    monkeypatch.setattr(sock, "makefile", lambda mode: SlowStream(head + b"x" * 999))
    monkeypatch.setattr(
        HTTPConnection, "connect", lambda connection: setattr(connection, "sock", sock)
    )
    (responses,) = call_batches(
        iter([pa.record_batch({"url": ["http://a.example"]})]),
        KeepAliveClient,
        1,
        0.2,
        0,
    )
    assert responses["status_code"].to_pylist() == [None]
    assert 200 <= responses["latency_ms"][0].as_py() < 2000


@pytest.mark.parametrize("url", ["", "a.example/x", "file:///etc/hostname", "http://"])
def test_client_rejects_malformed_and_non_http_urls(url):
    with pytest.raises(ValueError, match="Not an HTTP address"):
        KeepAliveClient().get(url, 1)


def test_calls_are_rate_limited_and_all_clients_are_closed():
    open_clients = set()

    class FakeClient:
        def get(self, url, timeout_s):
            open_clients.add(self)
            return HttpResponse(200, threading.current_thread().name)

        def close(self):
            open_clients.discard(self)

    start_time = time.monotonic()
    (responses,) = call_batches(
        iter([pa.record_batch({"url": ["u"] * 10})]),
        FakeClient,
        2,
        1.0,
        min_interval_s=0.04,
    )
    assert time.monotonic() - start_time >= 0.2
    assert len(responses["reply_body"].unique()) == 2
    assert not open_clients


def test_http_transport_respects_cluster_concurrency_limit_and_handles_failures(
    requests,
):
    class FakeClient:
        def get(self, url, timeout_s):
            if url == "slow":
                raise TimeoutError
            start_time = time.time()
            time.sleep(0.02)
            return HttpResponse(503, json.dumps([[start_time, 1], [time.time(), -1]]))

        def close(self):
            pass

    transport = HttpTransport(
        max_in_flight=5, threads_per_task=2, new_client=FakeClient
    )
    results = call_per_request(
        requests(None, "slow", *["busy"] * 100).repartition(8), transport
    ).collect()
    failures = {
        row.request_id: row.message for row in results if row.status_code is None
    }
    assert failures == {1: "Error", 2: "Error"}
    concurrency_events = sorted(
        event
        for row in results
        if row.status_code == 503
        for event in json.loads(row.message)
    )
    assert len(concurrency_events) == 200
    assert 2 <= max(accumulate(delta for _, delta in concurrency_events)) <= 5


def test_append_replies_continues_id_sequence_and_fails_fast_on_missing_table(
    workspace, requests, service
):
    table = workspace.table("replies")
    transport = service(("a", 1, 200, "Error", None), ("b", 1, 404, None, None))
    with pytest.raises(MissingTableError):
        service_jobs.append_replies(requests("a"), transport, table)
    assert (transport.calls, table.exists()) == ([], False)
    table.create("message string, status_code int, event_id bigint, request_id bigint")
    service_jobs.append_replies(requests("a", "unknown"), transport, table)
    service_jobs.append_replies(requests("b"), transport, table)
    assert_rows_equal(
        table.read(), [("Error", 200, 1, 1), ("Error", None, 2, 2), ("", 404, 3, 1)]
    )


def test_resumed_run_preserves_committed_batches(workspace, requests, service):
    table = workspace.table("replies")
    requests_df = requests(*["a"] * 30)
    with stopped_at(table, "publish", after=True):
        service_jobs.store_replies_in_batches(
            requests_df, service(("a", 1, 200, "first run", None)), table, "load", 10
        )
    service_jobs.store_replies_in_batches(
        requests_df, service(("a", 1, 200, "second run", None)), table, "load", 10
    )
    assert_rows_equal(
        table.read().select("request_id"), requests_df.select("request_id")
    )
    expected = [
        ("load-1-of-3", "first run"),
        ("load-2-of-3", "second run"),
        ("load-3-of-3", "second run"),
    ]
    assert_rows_equal(table.read().select("load_id", "message").distinct(), expected)


def test_batches_do_not_rescan_source_table(workspace, requests, service):
    source = workspace.table("requests")
    transport = service()
    files_read = set()
    source.append(requests(*["a"] * 30))
    original_get = transport.get
    transport.get = lambda df, attempt: files_read.update(
        df.inputFiles()
    ) or original_get(df, attempt)
    service_jobs.store_replies_in_batches(
        source.read(), transport, workspace.table("replies"), "load", 10
    )
    assert len(transport.calls) == 30
    assert files_read.isdisjoint(source.read().inputFiles())


def test_cache_makes_one_call_per_url_and_period(requests, service):
    transport = service(("a", 1, 200, "ok", None))
    results_df = call_cached(
        requests("a", None, None, "a", "a"), transport, timedelta(minutes=5)
    )
    assert_rows_equal(
        results_df.select("request_id", "caller_id"),
        [(1, 1), (2, 2), (3, 2), (4, 1), (5, 5)],
    )
    assert transport.calls == ["a", "a"]


def test_retries_only_transient_failures_and_dead_letters_exhausted_requests(
    workspace, requests, service
):
    transport = service(
        ("gone", 1, 404, "", None),
        ("busy", 1, 429, "", None),
        ("busy", 2, 200, "ok", None),
    )
    dead_letter_table = workspace.table("backlog")
    results_df = service_jobs.enrich_with_retries(
        requests("gone", "busy", "down"),
        transport,
        dead_letter_table,
        backoff=timedelta(0),
    )
    assert_rows_equal(
        results_df.select("tries", "message", "gave_up"),
        [(1, "", False), (2, "ok", False), (3, "Error", True)],
    )
    assert sorted(transport.calls) == ["busy", "busy", "down", "down", "down", "gone"]
    assert_rows_equal(dead_letter_table.read(), [(3, at(180), "down")])


def test_redirects_are_followed_up_to_max_hops(requests, service):
    redirect_chain = [
        (f"step {step}", 1, 301, "", f"step {step - 1}") for step in range(1, 9)
    ]
    edge_cases = [
        ("loop", 1, 308, "", "loop"),
        ("dead", 1, 302, "", "nowhere"),
        ("bare", 1, 302, "stay", None),
    ]
    transport = service(
        ("step 0", 1, 200, "end", "ignored"), *redirect_chain, *edge_cases
    )
    results_df = call_following_redirects(
        requests("step 7", "step 8", "loop", "dead", "bare", None),
        transport,
        max_hops=7,
    )
    expected = [
        (1, 7, "step 0", "answered", 200, "end"),
        (2, 7, "step 1", "too_many", None, "Error"),
        (3, 7, "loop", "too_many", None, "Error"),
        (4, 1, "nowhere", "failed", None, "Error"),
        (5, 0, "bare", "answered", 302, "stay"),
        (6, 0, None, "failed", None, "Error"),
    ]
    assert_rows_equal(results_df.drop("requested_ts", "url"), expected)


def test_fallback_is_called_once_per_unmatched_numeric_key(frame, service):
    transport = service(("keys/2", 1, 500, None, None))
    messages_df = frame(
        [(body,) for body in ["1", "2", "2", "3", "3\n", None]], "body string"
    )
    lookup_df = frame([("1", None)], "lookup_key string, lookup_value string")
    enriched_df = service_jobs.enrich_with_fallback(
        messages_df, lookup_df, transport, "keys/"
    )
    skipped = [("3\n", "skipped", None), (None, "skipped", None)]
    assert_rows_equal(
        enriched_df,
        [
            ("1", "lookup", None),
            *[("2", "service", "")] * 2,
            ("3", "failed", "Error"),
            *skipped,
        ],
    )
    assert sorted(transport.calls) == ["keys/2", "keys/3"]


def test_successful_responses_without_valid_json_object_are_quarantined(
    workspace, requests, service
):
    bodies = {"a": ' {"n": 1.50}\n', "b": "[1]", "c": '{"n": 1, "n": 2}', "d": None}
    transport = service(
        *((url, 1, 200, body, None) for url, body in bodies.items()),
        ("e", 1, 500, "{", None),
    )
    quarantine = workspace.quarantine()
    assert_rows_equal(
        service_jobs.flatten_reply_fields(requests(*"abcde"), transport, quarantine),
        [(1, "n", "1.5")],
    )
    assert_rows_equal(quarantine.table.read().select("url"), [("b",), ("c",), ("d",)])


def test_tail_latency_excludes_calls_without_response(frame):
    completed_calls = [
        ("HTTPS://A.example:8/x", 200 + 10 * latency, latency)
        for latency in range(1, 22)
    ]
    calls_df = frame(
        [*completed_calls, ("http://a.example?", None, 999), (None, None, None)],
        "url string, status_code int, latency_ms int",
    )
    assert_rows_equal(
        service_jobs.compute_health_per_host(calls_df),
        [("a.example", 22, 1, 2, 20), ("", 1, 1, 0, None)],
    )
