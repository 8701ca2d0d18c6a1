"""Checkpointing for the steps of long-running jobs.

Each step is materialized in the shared checkpoint directory, so losing an executor only reruns its tasks.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.filesystem import Folder
from quayside.scratch import ScratchScope, materialize_observed, scratch_scope
from quayside.session import sql_setting

_Arguments = ParamSpec("_Arguments")

_STEP_SETTINGS = {
    # Delete a step's shuffle files once it is materialized, so disk usage does not accumulate across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Choose broadcast joins only from AQE runtime statistics, never from compressed file sizes.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.parquet.compression.codec": "zstd",
}
_ADAPTIVE_THRESHOLD = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class CheckpointedStep:
    """A completed step that persists across applications. ``folder`` holds its output and any auxiliary files."""

    folder: Folder

    def rows(self) -> DataFrame:
        """Read the step's output."""
        return self.folder.spark.read.parquet((self.folder / "rows").uri)


def checkpoint_step(
    step_dir: Folder, job: Callable[[Folder], DataFrame]
) -> CheckpointedStep:
    """Reuse a completed attempt under ``step_dir``, or run ``job`` in a new subdirectory and write its output there."""
    for attempt_dir in step_dir.subfolders():
        if attempt_dir.has_file(_FINISHED_MARKER):
            return CheckpointedStep(attempt_dir)
    attempt_dir = step_dir / uuid.uuid4().hex
    with scratch_scope():
        df = job(attempt_dir)
        with _step_settings(step_dir.spark):
            df.write.parquet((attempt_dir / "rows").uri)
    attempt_dir.write_file(_FINISHED_MARKER)
    return CheckpointedStep(attempt_dir)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return the stored copy with the named ``aggregates``, computed in the same pass."""
    with _step_settings(df.sparkSession):
        return materialize_observed(df, **aggregates)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return the stored copy with its row count."""
    materialized, metrics = materialize_with_metrics(df, rows_stored=F.count("*"))
    return materialized, metrics["rows_stored"]


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and return a DataFrame that reads the stored copy."""
    return materialize_with_count(df)[0]


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to potentially skewed data.

    AQE only splits a skewed join when both sides come directly from a shuffle, so the aggregate is reshuffled.
    """
    return aggregated.hint("rebalance")


def stores_result(
    job: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate ``job`` to materialize its result and then delete its intermediate outputs."""

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        scope = ScratchScope()
        try:
            with scope.active():
                result = job(*args, **kwargs)
            return store(result)
        finally:
            scope.release()

    return wrapper


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    threshold = spark.conf.get(_ADAPTIVE_THRESHOLD, None) or spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    )
    with ExitStack() as stack:
        for key, value in {_ADAPTIVE_THRESHOLD: threshold, **_STEP_SETTINGS}.items():
            stack.enter_context(sql_setting(spark, key, value))
        yield
