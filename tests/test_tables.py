"""Tests for table writes, day partitions, quarantines and scratch storage."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayside.plans.retention import find_superseded_files
from quayside.scratch import materialize, get_scratch_root, scratch_scope
from quayside.session import sql_setting
from quayside.sinks import days
from quayside.sinks.fanout import fan_out
from quayside.sinks.quarantine import RejectedRowsError
from quayside.sinks.tables import (
    MissingTableError,
    SchemaMismatchError,
    Table,
    create_database,
)
from tests.support import (
    assert_rows_equal,
    to_multiset,
    get_physical_plan,
    stopped_at,
    utc,
)

SUNDAY = date(2018, 11, 25)
MONDAY = date(2018, 11, 26)
DAY_PARTITIONED_SCHEMA = "name string, partition_day date"
EXISTING_ROWS = [("a", SUNDAY), ("b", SUNDAY), ("c", MONDAY), ("d", None)]


@pytest.fixture
def table(workspace):
    return workspace.table("events")


@pytest.fixture
def day_table(table, frame):
    table.append(frame(EXISTING_ROWS, DAY_PARTITIONED_SCHEMA), [days.PARTITION_DAY])
    return table


def test_append_creates_table_then_matches_columns_by_name(table, frame):
    table.append(frame([("a", "b")], "first string, second string"))
    table.append(frame([("d", "c")], "second string, first string"))
    table.append_existing(frame([("e",)], "first string"))
    assert_rows_equal(table.read(), [("a", "b"), ("c", "d"), ("e", None)])


def test_append_existing_fails_without_creating_the_table(table, frame):
    with pytest.raises(MissingTableError):
        table.append_existing(frame([(1,)], "id int"))
    assert not table.exists()


def test_rejects_unknown_columns_and_mismatched_partitioning(day_table, frame):
    with pytest.raises(SchemaMismatchError, match="no columns"):
        day_table.append_existing(frame([(1,)], "typo int"))
    with pytest.raises(SchemaMismatchError, match="partitioned by"):
        day_table.replace(frame(EXISTING_ROWS, DAY_PARTITIONED_SCHEMA))


def test_append_once_is_idempotent_per_load_id(table, frame):
    with stopped_at(table, "publish"):
        table.append_once(
            frame(EXISTING_ROWS, DAY_PARTITIONED_SCHEMA), "first", [days.PARTITION_DAY]
        )
    assert_rows_equal(table.read(), [])
    table.append_once(
        frame([("ignored", MONDAY)], DAY_PARTITIONED_SCHEMA),
        "first",
        [days.PARTITION_DAY],
    )
    table.append_once(
        frame([("ignored", MONDAY)], DAY_PARTITIONED_SCHEMA),
        "first",
        [days.PARTITION_DAY],
    )
    table.append_once(
        frame([("e", MONDAY)], DAY_PARTITIONED_SCHEMA), "007", [days.PARTITION_DAY]
    )
    assert_rows_equal(table.read_load("first"), EXISTING_ROWS)
    assert_rows_equal(table.read_load("007"), [("e", MONDAY)])


def test_replaying_old_replace_does_not_overwrite_newer_data(table, frame):
    for load_id in ("old", "new", "old"):
        table.replace(frame([(load_id,)], "name string"), load_id=load_id)
    assert_rows_equal(table.read(), [("new",)])


def test_replace_rejects_non_parquet_table(spark, table):
    spark.range(1).write.format("orc").saveAsTable(table.name)
    with pytest.raises(SchemaMismatchError, match="USING parquet"):
        table.replace(spark.range(2))


def test_rejects_path_traversal_in_load_id(table, frame):
    with pytest.raises(ValueError, match="load id"):
        table.append_once(frame([(1,)], "id int"), "../elsewhere")


def test_table_can_be_replaced_from_itself_with_special_characters_in_path(
    spark, frame, tmp_path
):
    create_database(spark, "awkward", str(tmp_path / "it's 100% odd"))
    table = Table(spark, "awkward.numbers")
    table.replace(frame([(1,)], "id int"))
    table.replace(table.read().select((F.col("id") + 1).alias("id")))
    table.append(frame([(9,)], "id int"))
    assert_rows_equal(table.read(), [(2,), (9,)])
    assert [path.name for path in tmp_path.iterdir()] == ["it's 100% odd"]


def test_day_overwrite_preserves_other_partitions_and_allows_appends(day_table, frame):
    days.overwrite_day_partitions(
        day_table, frame([("new", SUNDAY)], DAY_PARTITIONED_SCHEMA), [SUNDAY]
    )
    days.append_to_day(day_table, frame([("late",)], "name string"), SUNDAY)
    assert_rows_equal(
        day_table.read(),
        [("new", SUNDAY), ("late", SUNDAY), ("c", MONDAY), ("d", None)],
    )


def test_empty_overwrite_clears_target_partitions_including_null_day(day_table, frame):
    days.overwrite_day_partitions(
        day_table, frame([], DAY_PARTITIONED_SCHEMA), [SUNDAY, None]
    )
    assert_rows_equal(day_table.read(), [("c", MONDAY)])


def test_row_outside_target_partitions_fails_and_leaves_table_unchanged(
    day_table, frame
):
    with pytest.raises(Exception, match="outside the days"):
        days.overwrite_day_partitions(
            day_table,
            frame([("new", SUNDAY), ("stray", MONDAY)], DAY_PARTITIONED_SCHEMA),
            [SUNDAY],
        )
    assert_rows_equal(day_table.read(), EXISTING_ROWS)


def test_only_replaced_files_count_as_superseded(table, frame):
    file_names = []
    for value in range(3):
        table.replace(frame([(value,)], "id int"))
        file_names += [Path(uri).name for uri in table.read().inputFiles()]
    superseded_df = find_superseded_files(table, written_before=datetime.now(UTC))
    assert sorted(
        Path(row.file_path).name for row in superseded_df.collect()
    ) == sorted(file_names[:2])
    assert_rows_equal(
        find_superseded_files(table, written_before=utc("2000-01-01")), []
    )


def test_large_day_partition_has_many_files_and_small_partition_has_few(spark, table):
    day_col = F.when(F.col("id") % 5000 == 0, MONDAY).otherwise(SUNDAY)
    with (
        sql_setting(spark, "spark.sql.shuffle.partitions", "1000"),
        sql_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"),
    ):
        days.append_by_day(table, spark.range(0, 400_000, numPartitions=40), day_col)
    file_counts = Counter(Path(uri).parent.name for uri in table.read().inputFiles())
    assert (
        file_counts["partition_day=2018-11-26"]
        <= days.SALT_BUCKETS_PER_PARTITION
        < file_counts["partition_day=2018-11-25"]
    )


def test_window_is_partitioned_by_day_of_its_last_timestamp(table, frame):
    df = frame([(utc("2018-11-25T23:30:00"),)], "time timestamp")
    days.append_by_window_day(table, df, F.col("time"), timedelta(hours=1))
    days.append_by_window_day(table, df, F.col("time"), timedelta(hours=7))
    assert_rows_equal(
        days.read_with_destination(table).select("destination"),
        [("events$20181125",), ("events$20181126",)],
    )


def test_quarantine_stores_rejected_rows_and_raises_only_in_strict_mode(
    workspace, frame
):
    df = frame([(1,), (-1,)], "id int")
    reason = F.when(F.col("id") < 0, "negative")
    lenient = workspace.quarantine("lenient")
    strict = workspace.quarantine("strict", strict=True)
    assert_rows_equal(lenient.screen(df, reason), [(1,)])
    assert_rows_equal(strict.screen(df.filter("id > 0"), reason), [(1,)])
    with pytest.raises(RejectedRowsError):
        strict.screen(df, reason)
    for quarantine in (lenient, strict):
        assert_rows_equal(
            quarantine.table.read().select("id", "reason"), [(-1, "negative")]
        )


def test_fan_out_sinks_receive_same_rows_from_nondeterministic_input(spark):
    sink_inputs = []
    nondeterministic_df = spark.range(3).select(F.current_timestamp().alias("now"))
    fan_out(
        nondeterministic_df,
        lambda df: sink_inputs.append(to_multiset(df)),
        lambda df: sink_inputs.append(to_multiset(df)),
    )
    assert sink_inputs[0] == sink_inputs[1]


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_file = Path(urlsplit(materialize(spark.range(1)).inputFiles()[0]).path)
        assert scoped_file.is_relative_to(urlsplit(get_scratch_root(spark).uri).path)
    assert not scoped_file.exists()
    assert unscoped_df.count() == 1


def test_cluster_requires_shared_scratch_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(
            SimpleNamespace(
                sparkContext=spark_context,
                conf={"spark.sql.warehouse.dir": "file:/home/warehouse"},
            )
        )
    hdfs_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.sql.warehouse.dir": "hdfs:/warehouse"}
    )
    assert get_scratch_root(hdfs_session).uri == "hdfs:/warehouse/quayside-scratch"


def test_dropped_table_can_be_recreated_at_new_location(spark, table, tmp_path):
    table.replace(spark.range(3))
    spark.sql(f"DROP TABLE {table.name}")
    table.create("id bigint", location=str(tmp_path)).replace(spark.range(1))
    assert_rows_equal(table.read(), [(0,)])


def test_append_with_constant_load_time_does_not_shuffle(spark):
    plans = []
    spy = SimpleNamespace(
        append=lambda df, partition_by: plans.append(get_physical_plan(df))
    )
    days.append_by_load_day(spy, spark.range(9), utc("2018-11-25T00:05:00"))
    assert "2018-11-25" in plans[0]
    assert "Exchange" not in plans[0]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_drop_preserves_files_and_allows_table_name_reuse(
    spark, workspace, frame, partition_by
):
    table, files = workspace.table("dropped"), set()
    for generation in range(3):
        df = frame([(generation, 1), (generation, None)], "value int, part int")
        table.append(df, partition_by)
        assert_rows_equal(table.read(), [(generation, 1), (generation, None)])
        table.replace(df.filter("part = 1"), partition_by)
        files |= {
            row.file_path
            for row in table.read().select("_metadata.file_path").collect()
        }
        assert table.drop().exists()
        assert not table.exists()
    assert {row.value for row in spark.read.parquet(*files).collect()} == {0, 1, 2}


def test_table_creation_fails_when_location_has_orphaned_files(workspace, frame):
    table = workspace.table("forgotten")
    df = frame([(1,)], "value int")
    table.append(df)
    df.write.parquet(f"{table.drop().uri}-1")
    with pytest.raises(PySparkException, match="LOCATION_ALREADY_EXISTS"):
        table.append(df)
