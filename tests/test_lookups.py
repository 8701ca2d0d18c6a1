"""Tests for lookup snapshot enrichment, history and quality, some against a dict-based reference model."""

import random
import re
from collections import Counter
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quayside.operators import enrichment, history
from quayside.operators.snapshots import build_snapshot_maps
from quayside.plans import lookup_quality
from quayside.plans.lookup_table import merge_snapshots
from quayside.scratch import materialize
from quayside.session import sql_setting
from quayside.sinks.quarantine import RejectedRowsError
from quayside.sources.datasets import DATASET_SCHEMAS
from quayside.sources.lookup_query import LookupQuery
from tests.support import assert_rows_equal, at, to_multiset, get_physical_plan

SNAPSHOT_SCHEMA = "snapshot_ts timestamp, lookup_key string, lookup_value string"
MISS = object()


@pytest.fixture
def snapshots(frame):
    """Return a factory that builds a snapshot DataFrame from (seconds, key, value) tuples."""
    return lambda *rows: frame(
        [(at(seconds), key, value) for seconds, key, value in rows], SNAPSHOT_SCHEMA
    )


@pytest.fixture
def messages(frame):
    """Return a factory that builds messages from (body, publish time in seconds) tuples, with IDs starting at 0."""

    def build(*rows):
        message_rows = [
            (message_id, body, at(seconds), at(seconds))
            for message_id, (body, seconds) in enumerate(rows)
        ]
        return frame(message_rows, DATASET_SCHEMAS["topic_messages"])

    return build


class RandomLookup:
    """Randomized reference model of a lookup, with snapshots at irregular times around the epoch.

    In each snapshot, a key may have a value, have a null value, be absent or be duplicated.
    """

    def __init__(self, seed):
        rng = random.Random(seed)
        self.times = sorted({0, 30, *rng.sample(range(-90, 200), 25)})
        self.rows = [(time, None, None) for time in self.times] + [
            (time, key, rng.choice(["x", "x", "y", None]))
            for time in self.times
            for key in "abc"
            for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ]
        key_counts = Counter((time, key) for time, key, _ in self.rows)
        self.entries = {
            (time, key): value
            for time, key, value in self.rows
            if key and key_counts[time, key] == 1
        }
        self.messages = [
            (rng.choice(["a", "b", "c", "d", None]), rng.randrange(-120, 230))
            for _ in range(600)
        ]

    def answer(self, key, seconds):
        snapshot_time = max(
            (time for time in self.times if time <= seconds), default=None
        )
        return self.entries.get((snapshot_time, key), MISS)


def test_window_enrichment_uses_only_snapshot_from_last_refresh_period(
    snapshots, messages
):
    snapshots_df = snapshots(
        (0, "a", "a0"),
        (0, "c", "c0"),
        (10, "a", "a1"),
        (10, "b", "b1"),
        (20, "a", "a2"),
        (30, "a", "a3"),
    )
    messages_df = messages(
        ("a", 3), ("c", 5), ("a", 12), ("b", 19), ("a", 20), ("a", 41)
    )
    enriched_df = enrichment.enrich_by_window(
        messages_df, snapshots_df, timedelta(seconds=20), timedelta(seconds=10)
    )
    expected = ["a, a1", "c, null", "a, a1", "b, b1", "a, a3", "a, null"]
    assert_rows_equal(
        enrichment.with_enriched_text(enriched_df).select("message_id", "enriched"),
        list(enumerate(expected)),
    )


def test_duplicate_keys_are_unmatched_and_quarantined_or_raise_in_strict_mode(
    workspace, snapshots, messages
):
    snapshots_df = snapshots(
        (0, "old", "x"),
        (9, "twice", "x"),
        (9, "twice", "x"),
        (9, "unset", None),
        (9, None, "x"),
    )
    messages_df = messages(
        ("old", 0), ("twice", 0), ("unset", 0), (" unset", 0), (None, 0)
    )
    quarantine = workspace.quarantine()
    enriched_df = enrichment.enrich_from_latest(messages_df, snapshots_df, quarantine)
    assert_rows_equal(
        enriched_df.select("message_id", "matched"),
        list(enumerate([False, False, True, False, False])),
    )
    assert_rows_equal(quarantine.table.read().drop("load_id"), [(at(9), "twice", 2)])
    with pytest.raises(RejectedRowsError):
        enrichment.enrich_from_latest(
            messages_df, snapshots_df, workspace.quarantine(strict=True)
        )


@pytest.mark.parametrize("broadcast_up_to", ["10m", "-1"])
def test_as_of_lookup_handles_nulls_duplicates_and_empty_input(
    spark, frame, snapshots, broadcast_up_to
):
    def enrich(rows, snapshots_df):
        messages_df = frame(rows, "body string, time timestamp")
        return enrichment.enrich_as_of(
            messages_df, snapshots_df, F.col("time"), refresh=timedelta(seconds=10)
        ).drop("time")

    snapshots_df = snapshots(
        (0, "a", "x"),
        (0, "", None),
        (0, "twice", "x"),
        (0, "twice", "x"),
        (10, None, "x"),
    )
    rows = [
        ("a", at(1)),
        ("a", at(1)),
        ("", at(1)),
        ("twice", at(1)),
        (None, at(10)),
        ("a", at(10)),
        ("a", None),
    ]
    hits = [("a", at(0), True, "x"), ("a", at(0), True, "x"), ("", at(0), True, None)]
    misses = [
        (*key_and_ts, False, None)
        for key_and_ts in [("twice", at(0)), (None, at(10)), ("a", at(10)), ("a", None)]
    ]
    with sql_setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_up_to):
        assert_rows_equal(enrich(rows, snapshots_df), hits + misses)
        assert_rows_equal(
            enrich([("a", at(1))], snapshots()), [("a", None, False, None)]
        )
        assert_rows_equal(enrich([], snapshots_df), [])


def test_duplicate_key_report_uses_partition_pruning(spark, snapshots):
    quarantine = mock.Mock()
    entries_df = build_snapshot_maps(
        make_unchanged_snapshots(spark, 100).union(snapshots((10, "7", None))),
        quarantine,
    )
    duplicates_df, _ = quarantine.put.call_args.args
    assert re.search(
        r"DataFilters: \[\].*PartitionFilters: \[\w", get_physical_plan(duplicates_df)
    )
    assert_rows_equal(duplicates_df, [(at(10), "7", 2)])
    assert entries_df.count() == 399


@pytest.mark.parametrize(
    "sql", ["SELECT 1 AS id, 2 AS name FROM absent_table", "SELECT 1 AS id"]
)
def test_lookup_query_raises_on_missing_table_or_column(spark, sql):
    with pytest.raises(AnalysisException):
        LookupQuery(sql, key="id", value="name").key_values(spark)


def test_replaying_change_feed_rebuilds_every_snapshot(snapshots):
    lookup = RandomLookup(seed=1)
    changes = list(
        to_multiset(history.build_change_feed(snapshots(*lookup.rows))).elements()
    )
    state = {}
    for time in lookup.times:
        for _, key, change_type, old_value, new_value in (
            change for change in changes if change[0] == at(time)
        ):
            assert state.get(key, MISS) == (
                MISS if change_type == "insert" else old_value
            )
            assert change_type != "update" or old_value != new_value
            state[key] = MISS if change_type == "delete" else new_value
        assert [state.get(key, MISS) for key in "abc"] == [
            lookup.answer(key, time) for key in "abc"
        ]


def test_reinserted_key_starts_new_validity_interval(snapshots):
    snapshots_df = snapshots(
        (0, "a", None), (10, "a", None), (20, None, "x"), (30, "a", None), (40, "a", "")
    )
    expected = [
        ("a", at(0), at(20), None, 2),
        ("a", at(30), at(40), None, 1),
        ("a", at(40), None, "", 1),
    ]
    assert_rows_equal(history.build_validity_intervals(snapshots_df), expected)


def make_unchanged_snapshots(spark, num_keys):
    """Build four snapshots, ten seconds apart, with identical keys and values."""
    snapshot_ts = F.timestamp_seconds(F.floor(F.col("id") / num_keys) * 10).alias(
        "snapshot_ts"
    )
    key = (F.col("id") % num_keys).cast("string")
    return spark.range(4 * num_keys).select(
        snapshot_ts, key.alias("lookup_key"), key.alias("lookup_value")
    )


def test_change_feed_shuffles_and_sorts_large_history_once(spark):
    snapshots_df = materialize(make_unchanged_snapshots(spark, 10_000))
    with sql_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "8k"):
        plan = get_physical_plan(history.build_change_feed(snapshots_df))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["lookup_key"]
    assert plan.count("Sort [") == 1


def test_hot_key_is_partially_aggregated_before_repartitioning_by_key(spark, snapshots):
    duplicates_df = spark.range(10_000).select(
        F.lit(at(10)), F.lit("hot"), F.col("id").cast("string")
    )
    unique_df = snapshots((0, "hot", "x"), (20, "hot", "x"), (30, "hot", None))
    changes_df = history.build_change_feed(
        materialize(
            make_unchanged_snapshots(spark, 10_000)
            .union(duplicates_df)
            .union(unique_df)
        )
    )
    assert (
        "partial_count"
        in get_physical_plan(changes_df).partition("REPARTITION_BY_COL")[2]
    )
    hot_key_changes = [
        (at(0), "hot", "insert", None, "x"),
        (at(10), "hot", "delete", "x", None),
        (at(20), "hot", "insert", None, "x"),
        (at(30), "hot", "update", "x", None),
    ]
    assert_rows_equal(
        changes_df,
        hot_key_changes
        + [(at(0), str(key), "insert", None, str(key)) for key in range(10_000)],
    )


@pytest.mark.parametrize("broadcast_up_to", ["10m", "-1"])
def test_change_feed_handles_nulls_duplicates_and_empty_input(
    spark, snapshots, broadcast_up_to
):
    snapshots_df = snapshots(
        (0, "", None),
        (10, "", ""),
        (20, None, "x"),
        (30, "", ""),
        (40, "", ""),
        (40, "", ""),
    )
    expected = [
        (at(0), "", "insert", None, None),
        (at(10), "", "update", None, ""),
        (at(20), "", "delete", "", None),
        (at(30), "", "insert", None, ""),
        (at(40), "", "delete", "", None),
    ]
    with sql_setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_up_to):
        assert_rows_equal(history.build_change_feed(snapshots_df), expected)
        assert_rows_equal(history.build_change_feed(snapshots()), [])


@pytest.mark.parametrize("periods", [[10, 30, 60, 300], [7, 20]])
def test_staleness_matches_reference_model(snapshots, messages, periods):
    lookup = RandomLookup(seed=2)
    expected = [
        (
            period,
            600,
            sum(
                lookup.answer(key, s) != lookup.answer(key, s - s % period)
                for key, s in lookup.messages
            ),
        )
        for period in periods
    ]
    assert_rows_equal(
        lookup_quality.compute_staleness_by_period(
            messages(*lookup.messages), snapshots(*lookup.rows), periods
        ),
        expected,
    )


def test_misses_are_backfilled_from_next_snapshot_containing_key(snapshots, messages):
    lookup = RandomLookup(seed=3)
    expected = []
    for message_id, (key, seconds) in enumerate(lookup.messages):
        if key is not None and lookup.answer(key, seconds) is MISS:
            later_entries = [
                (at(time), value)
                for (time, entry_key), value in lookup.entries.items()
                if entry_key == key and time > seconds
            ]
            expected.append(
                (
                    message_id,
                    key,
                    at(seconds),
                    *(later_entries[0] if later_entries else (None, None)),
                )
            )
    assert_rows_equal(
        lookup_quality.backfill_lookup_misses(
            messages(*lookup.messages), snapshots(*lookup.rows)
        ),
        expected,
    )


def test_merge_soft_deletes_keys_and_tolerates_reruns_and_failures(
    workspace, snapshots
):
    table = workspace.table("current")
    quarantine = workspace.quarantine(strict=True)
    first_df = snapshots((0, "gone", "x"), (0, "back", "x"), (10, "gone", None))
    second_df = snapshots((20, "back", "y"))
    for snapshots_df in (first_df, second_df, first_df, second_df):
        merge_snapshots(snapshots_df, table, quarantine)
    with pytest.raises(RejectedRowsError):
        merge_snapshots(
            snapshots((30, "twice", "x"), (30, "twice", "y")), table, quarantine
        )
    expected = [
        ("gone", None, at(0), at(10), True),
        ("back", "y", at(0), at(20), False),
    ]
    assert_rows_equal(table.read().drop("merged_through"), expected)
