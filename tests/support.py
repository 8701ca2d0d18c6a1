"""Shared test helpers."""

import os
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sinks.tables import Table
from quayside.sources.datasets import DATASET_SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

Rows = DataFrame | pa.Table | list[tuple]


def get_data_dir(name: str) -> str:
    """Return the path of a dataset directory under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample datasets.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return EPOCH + timedelta(seconds=seconds)


def utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp without a time zone as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_multiset(rows: Rows) -> Counter:
    """Convert rows to a multiset of tuples, with timestamps in UTC and doubles rounded."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not (
        extra or missing
    ), f"extra: {extra.most_common(3)}, missing: {missing.most_common(3)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASET_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def fewer_tasks_than(spark: SparkSession, limit: int) -> Iterator[None]:
    """Assert that the block launches fewer than ``limit`` tasks in total, including streaming tasks."""

    def next_task_id() -> int:
        return (
            spark.sparkContext.parallelize([0], 1)
            .map(lambda _: TaskContext.get().taskAttemptId())
            .collect()[0]
        )

    start_task_id = next_task_id()
    yield
    task_count = next_task_id() - start_task_id - 1
    assert task_count < limit, f"{task_count} tasks were launched"


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same batch or streaming rows, along with an accumulator that counts every row read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_read(_: object) -> bool:
        read_counter.add(1)
        return True

    return (
        df.filter(
            F.udf(count_read, "boolean", useArrow=False).asNondeterministic()(
                df.columns[0]
            )
        ),
        read_counter,
    )


@contextmanager
def stopped_at(table: Table, method_name: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or after) the block's first call to ``method_name`` on ``table``."""
    original = getattr(Table, method_name)

    def inject_failure(self: Table, *args: object, **kwargs: object) -> object:
        if self.name != table.name:
            return original(self, *args, **kwargs)
        if after:
            original(self, *args, **kwargs)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(Table, method_name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def unreadable(table: Table, condition: str) -> Iterator[None]:
    """Temporarily corrupt the files of partitions matching ``condition``, so any job that reads them fails."""
    file_rows = (
        table.read()
        .filter(condition)
        .select("_metadata.file_path")
        .distinct()
        .collect()
    )
    original_contents = {
        path: path.read_bytes()
        for path in (Path(urlsplit(row.file_path).path) for row in file_rows)
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def fail_after_first_partition(table: Table) -> AbstractContextManager[None]:
    """Inject a failure after the job in the block swaps the first of the partitions it overwrites."""
    return stopped_at(table, "_relocate", after=True)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value
