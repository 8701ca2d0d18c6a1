"""Tests for lookup joins, row numbering, thresholds and other operators that must handle data skew."""

import random
import re
from bisect import bisect_right
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from quayside.operators.backlog import split_into_batches
from quayside.operators.enrichment import enrich_as_of
from quayside.operators.joins import (
    IN_SAMPLE,
    LookupTable,
    distinct_with_sample,
    lookup_join,
)
from quayside.operators.numbering import continue_row_numbers, add_row_numbers
from quayside.operators.thresholds import filter_above_minimum
from quayside.operators.timeline import AsOfIndex, with_previous_value
from quayside.scratch import ScratchScope, materialize
from quayside.session import sql_setting
from tests.support import (
    assert_rows_equal,
    at,
    to_multiset,
    with_read_counter,
    get_physical_plan,
    unreadable,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are identical (one hot key) and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 6 != 1, F.col("id") % 1000)
    return spark.range(0, 60_000, numPartitions=24).select(key.alias("key"))


@pytest.fixture
def odd_keys(spark):
    return spark.range(7, 1000, 2).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("value")
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_small_lookup_uses_broadcast_join_without_shuffle(skewed, odd_keys):
    plan = get_physical_plan(lookup_join(skewed, odd_keys, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_small_file_with_wide_rows_is_not_broadcast_or_rematerialized(spark, skewed):
    wide_value = F.repeat(F.lit("x"), 50_000).alias("value")
    compressible_df = materialize(
        spark.range(2_000, numPartitions=1).select(F.col("id").alias("key"), wide_value)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        skewed.join(compressible_df, "key", "left")
    )
    scratch = ScratchScope()
    with scratch.active():
        assert "hashpartitioning" not in get_physical_plan(
            lookup_join(skewed, compressible_df.filter("key < 9"), ["key"])
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(skewed, compressible_df, ["key"])
        )
    assert scratch.folders == []


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(no_broadcasts, skewed, odd_keys, how):
    salted_df = lookup_join(skewed, odd_keys, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(skewed.join(odd_keys, "key", how))


def test_salted_join_distributes_duplicate_rows_across_tasks(
    spark, no_broadcasts, skewed, odd_keys
):
    with (
        sql_setting(spark, "spark.sql.shuffle.partitions", "32"),
        sql_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        assert largest_task_share(skewed.join(odd_keys, "key", "left")) > 0.33
        assert largest_task_share(lookup_join(skewed, odd_keys, ["key"])) < 0.15


def test_salted_join_splits_hot_key_from_single_input_partition(
    spark, no_broadcasts, skewed, odd_keys
):
    partitioned_df = skewed.withColumn(
        "payload", F.monotonically_increasing_id()
    ).repartition(8, "key")
    with (
        sql_setting(spark, "spark.sql.shuffle.partitions", "32"),
        sql_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        assert largest_task_share(lookup_join(partitioned_df, odd_keys, ["key"])) < 0.15


def test_distinct_with_sample_provides_sample_for_salting_hot_keys(
    spark, no_broadcasts, skewed, odd_keys
):
    df = skewed.withColumn("group", F.col("key") % 500)
    summary_df = materialize(distinct_with_sample(df, ["group"]))
    assert_rows_equal(
        summary_df.filter(~F.col(IN_SAMPLE)).select("group"),
        df.select("group").distinct(),
    )
    with (
        sql_setting(spark, "spark.sql.shuffle.partitions", "32"),
        sql_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = LookupTable(odd_keys, ["key"]).join(
            df, sample=summary_df.filter(IN_SAMPLE)
        )
        assert largest_task_share(joined_df) < 0.15
    assert_rows_equal(joined_df, df.join(odd_keys, "key", "left"))


def test_row_numbers_are_consecutive_and_ordered_with_duplicates(spark, skewed):
    with sql_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df = add_row_numbers(skewed.fillna(-1), ["key"], "number", first=5)
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    keys = sorted(key for (key,) in to_multiset(skewed.fillna(-1)).elements())
    assert_rows_equal(numbered_df, list(enumerate(keys, start=5)))


def test_row_numbers_continue_from_max_existing_id(frame):
    df = frame([("b",), ("a",)], "name string")
    assert_rows_equal(
        continue_row_numbers(df, ["name"], frame([(41,), (None,)], "id bigint"), "id"),
        [(42, "a"), (43, "b")],
    )
    assert_rows_equal(
        continue_row_numbers(df, ["name"], frame([], "id bigint"), "id"),
        [(1, "a"), (2, "b")],
    )


def test_filter_keeps_only_rows_strictly_above_minimum(frame):
    values_df = frame([(value,) for value in [1, 2, 3, 4, 5, 6, None]], "value int")
    thresholds_df = frame([(2,), (50,), (20,)], "limit int")
    assert_rows_equal(
        filter_above_minimum(values_df, "value", thresholds_df, "limit"),
        [(3, 2), (4, 2), (5, 2), (6, 2)],
    )
    assert_rows_equal(
        filter_above_minimum(values_df, "value", thresholds_df.limit(0), "limit"), []
    )


def test_minimum_filter_is_pushed_down_to_scan_without_join(spark):
    df = materialize(spark.range(10))
    plan = get_physical_plan(filter_above_minimum(df, "id", spark.range(5, 9), "id"))
    assert re.search(r"DataFilters: .*id#\d+L > Subquery", plan)
    assert "Join" not in plan


@pytest.mark.parametrize("values", [[3, None, 1, 2, 2, 2, 9, 4], [5, 5], [None], []])
def test_batches_cover_every_row_once_in_order(frame, values):
    batches = split_into_batches(
        frame([(value,) for value in values], "value int"), "value", runs=3
    )
    batched_values = [
        value
        for batch_df in batches
        for value in sorted(row.value or 0 for row in batch_df.collect())
    ]
    assert (len(batches), batched_values) == (3, sorted(value or 0 for value in values))


def test_previous_value_is_forward_filled_across_nulls_and_days(frame):
    rows = [
        ("a", at(0), 1),
        ("a", at(9), None),
        ("a", at(SECONDS_PER_DAY), None),
        ("a", at(5 * SECONDS_PER_DAY), 2),
        ("b", at(7), 3),
    ]
    readings_df = frame(
        [*rows, ("a", at(5 * SECONDS_PER_DAY + 1), 4)],
        "key string, time timestamp, value int",
    )
    result_df = with_previous_value(
        readings_df, ["key"], "time", F.col("value"), "previous"
    ).orderBy("key", "time")
    assert [row.previous for row in result_df.collect()] == [None, 1, 1, 1, 2, None]


@pytest.mark.parametrize(
    "earliest_row_s", [-3 * SECONDS_PER_DAY, 100, 20 * SECONDS_PER_DAY]
)
def test_as_of_index_matches_binary_search(frame, earliest_row_s):
    rng = random.Random(1)
    snapshot_times = sorted(
        {
            -SECONDS_PER_DAY,
            0,
            60,
            9 * SECONDS_PER_DAY,
            *(rng.randrange(900) for _ in range(40)),
        }
    )
    candidates = [
        -2 * SECONDS_PER_DAY,
        -1,
        4 * SECONDS_PER_DAY,
        30 * SECONDS_PER_DAY,
        *snapshot_times,
        *(rng.randrange(1200) for _ in range(200)),
    ]
    lookup_times = [seconds for seconds in candidates if seconds >= earliest_row_s]
    history_df = frame(
        [(at(seconds),) for seconds in snapshot_times * 2], "taken timestamp"
    )
    df = frame(
        [(None,), *((at(seconds),) for seconds in lookup_times)], "time timestamp"
    )
    snapshot_by_rank = [None, *map(at, snapshot_times)]
    expected = [
        (None, None),
        *(
            (at(seconds), snapshot_by_rank[bisect_right(snapshot_times, seconds)])
            for seconds in lookup_times
        ),
    ]
    index = AsOfIndex(df, F.col("time"), history_df, "taken")
    assert_rows_equal(index.matched_rows(), expected)
    assert {snapshot_ts for _, snapshot_ts in expected} - {None} <= {
        snapshot_ts for (snapshot_ts,) in to_multiset(index.history_in_use())
    }


@pytest.mark.parametrize("age_s", [0, 20, 21, 3600, 3601, 9 * SECONDS_PER_DAY])
def test_as_of_index_finds_snapshot_regardless_of_age_relative_to_spacing(frame, age_s):
    history_df = frame(
        [(at(-age_s - 1),), (at(-age_s),), (at(1),), (None,)], "taken timestamp"
    )
    df = frame([(at(0),)], "time timestamp")
    index = AsOfIndex(
        df, F.col("time"), history_df, "taken", spacing=timedelta(seconds=10)
    )
    assert_rows_equal(index.matched_rows(), [(at(0), at(-age_s))])


def test_as_of_index_prunes_old_partitions_of_regularly_spaced_history(
    workspace, frame
):
    table = workspace.table("history")
    table.append(
        frame([("x", -600), ("x", -10)], "value string, taken_s int"), ["taken_s"]
    )
    history_df = table.read().select(F.timestamp_seconds("taken_s").alias("taken"))
    df = frame([(at(5),)], "time timestamp")
    with unreadable(table, "taken_s = -600"):
        index = AsOfIndex(
            df, F.col("time"), history_df, "taken", spacing=timedelta(seconds=10)
        )
        assert_rows_equal(index.matched_rows(), [(at(5), at(-10))])


def test_as_of_lookup_salts_hot_keys_after_single_message_scan(
    spark, frame, no_broadcasts, skewed
):
    messages_df, read_counter = with_read_counter(
        skewed.select(
            F.col("key").cast("string").alias("body"), F.lit(at(5)).alias("time")
        )
    )
    snapshots_df = frame(
        [(at(0), "7", "x")],
        "snapshot_ts timestamp, lookup_key string, lookup_value string",
    )
    with (
        sql_setting(spark, "spark.sql.shuffle.partitions", "32"),
        sql_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        enriched_df = enrich_as_of(messages_df, snapshots_df, F.col("time"))
        assert read_counter.value == 60_000
        assert largest_task_share(enriched_df) < 0.15
    assert_rows_equal(
        enriched_df.select("lookup_value"),
        skewed.select(F.when(F.col("key") == 7, "x")),
    )
