"""Tests for the cell store and related jobs."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from quayside.operators import cells
from quayside.plans.cell_jobs import reconcile_play_events
from quayside.plans.deletions import PurgingStore
from quayside.sinks.cell_store import CellStore
from tests.support import (
    assert_rows_equal,
    at,
    to_multiset,
    get_physical_plan,
    stopped_at,
)


@pytest.fixture
def store(workspace):
    return CellStore(workspace.table("cells"))


@pytest.fixture
def puts(frame):
    """Return a factory that builds ``cf:event`` puts from (row key, version, value) tuples."""

    def build(*rows):
        schema = "row_key binary, cell_family string, qualifier string, cell_version bigint, cell_value binary"
        return frame(
            [(key, "cf", "event", version, value) for key, version, value in rows],
            schema,
        )

    return build


def test_read_returns_latest_version_and_breaks_ties_by_max_unsigned_bytes(store, puts):
    store.put(puts((b"r", 2, b""), (b"\xff", 1, b"\x80")))
    for _ in range(2):
        store.put(puts((b"r", 1, b"late"), (b"\xff", 1, b"\x7f")))
    assert_rows_equal(
        store.read().select("row_key", "cell_value"), [(b"r", b""), (b"\xff", b"\x80")]
    )


def test_rows_to_puts_skips_missing_keys_timestamps_and_values(frame):
    rows = [
        ("é", at(-1), "", None),
        ("", at(0), "a", 1),
        (None, at(0), "a", 1),
        ("k", None, "a", 1),
    ]
    source_df = frame(rows, "id string, time timestamp, text string, number int")
    puts_df = cells.rows_to_puts(
        source_df,
        F.col("id"),
        F.col("time"),
        {"t": F.col("text"), "n": F.col("number")},
    )
    assert_rows_equal(puts_df, [("é".encode(), "cf", "t", -1_000_000, b"")])


def test_compaction_preserves_read_results_even_if_interrupted(store, puts):
    store.put(
        puts(
            *((b"r", version, value) for version in range(6) for value in (b"a", b"b")),
            (b"s", 0, b"c"),
        )
    )
    rows_before = to_multiset(store.read())
    with stopped_at(store.table, "publish"):
        store.compact(versions=2)
    assert store.table.read().count() == 13
    for _ in range(2):
        store.compact(versions=2)
        assert to_multiset(store.table.read()) == to_multiset(
            puts((b"r", 5, b"b"), (b"r", 4, b"b"), (b"s", 0, b"c"))
        )
    assert to_multiset(store.read()) == rows_before


def test_old_versions_are_pruned_before_shuffle(puts):
    assert "row_number(), 3, Partial" in get_physical_plan(
        cells.get_latest_versions(puts(*[(b"r", 1, b"")] * 9), 3)
    )


def test_reconciliation_repairs_only_missing_and_stale_cells(workspace, frame, puts):
    statuses = ["missing", "stale", "ahead", "conflict", "same"]
    plays_df = frame(
        [(status, at(0), "stop") for status in statuses],
        "play_id string, date_time timestamp, play_event string",
    )
    stored_df = puts(
        (b"stale", -1, b"x"),
        (b"ahead", 1, b"x"),
        (b"conflict", 0, b"x"),
        (b"same", 0, b"stop"),
        (b"orphan", 0, b"x"),
    )
    repairs = workspace.table("repairs")
    result_df = reconcile_play_events(plays_df, stored_df, repairs)
    assert_rows_equal(
        result_df.select("row_key", "verdict"),
        [(status.encode(), status) for status in [*statuses, "orphan"]],
    )
    assert to_multiset(repairs.read()) == to_multiset(
        puts((b"missing", 0, b"stop"), (b"stale", 0, b"stop"))
    )


def test_tombstones_persist_after_purge_and_old_versions_expire(workspace, frame, puts):
    store = PurgingStore(
        workspace.table("cells"),
        workspace.table("markers"),
        max_age=timedelta(microseconds=100),
    )

    def apply_batch(puts_df, *deletions, now_micros=100):
        store.apply(
            puts_df,
            frame(deletions, "row_key binary, delete_version bigint"),
            at(now_micros / 1e6),
        )
        return store.read().select("row_key", "cell_version", "cell_value")

    apply_batch(
        puts((b"a", 5, b"x"), (b"a", 8, b""), (b"b", 0, b"x"), (b"b", -1, b"expired"))
    )
    with stopped_at(store.cells, "publish"):
        apply_batch(puts(), (b"a", 7))
    assert store.read().count() == 3
    assert_rows_equal(
        apply_batch(puts(), (b"a", 7), (b"a", 2)), [(b"a", 8, b""), (b"b", 0, b"x")]
    )
    assert_rows_equal(
        apply_batch(puts((b"a", 7, b"late"), (b"a", 8, b"\xff")), now_micros=101),
        [(b"a", 8, b"\xff")],
    )
