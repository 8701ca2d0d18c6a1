"""Intermediate results, materialized in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.filesystem import Folder
from quayside.session import sql_setting

_active_scratch: ContextVar[ScratchScope | None] = ContextVar(
    "active_scratch", default=None
)


def get_scratch_root(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``, or else one in the warehouse, which must then be shared."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return Folder(spark, checkpoint_dir)
    warehouse = Folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if sc.master.partition("[")[0] != "local" and warehouse.uri.startswith(
        ("file:", "/")
    ):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return warehouse / "quayside-scratch"


class ScratchScope:
    """Tracks the directories that :func:`materialize` creates while this scope is active, for early cleanup."""

    def __init__(self) -> None:
        self.folders: list[Folder] = []

    @contextmanager
    def active(self) -> Iterator[None]:
        """Register data materialized inside the block with this scope."""
        token = _active_scratch.set(self)
        try:
            yield
        finally:
            _active_scratch.reset(token)

    def release(self) -> None:
        """Delete the tracked directories. DataFrames that read them can no longer be used."""
        while self.folders:
            self.folders.pop().remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete data materialized inside the block, so long-running streams do not accumulate files."""
    scope = ScratchScope()
    try:
        with scope.active():
            yield
    finally:
        scope.release()


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Compute ``df`` once and return a DataFrame backed by temporary Parquet files.

    The files last until their scratch scope is released or the application ends.

    Unlike a cached DataFrame, the result is not recomputed when an executor is lost. That matters for
    nondeterministic results, such as HTTP responses and sampled ranges.
    """
    spark = df.sparkSession
    folder = get_scratch_root(spark) / f"quayside-rows-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(folder.uri)
    folder.remove_on_exit()
    if scope := _active_scratch.get():
        scope.folders.append(folder)
    return spark.read.schema(df.schema).parquet(folder.uri)


def materialize_split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Like :func:`materialize`, but return matching and non-matching rows as DataFrames backed by separate files."""
    # Avoid a sort: a task sorts by partition only if its open writers reach this limit, and two partitions never do.
    with sql_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "3"):
        materialized_df = materialize(
            df.withColumn("_met", condition.eqNullSafe(True)), "_met"
        )
    return materialized_df.filter(F.col("_met")).drop("_met"), materialized_df.filter(
        ~F.col("_met")
    ).drop("_met")


def materialize_observed(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the named ``aggregates``, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_sum(df: DataFrame, amount: Column) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the sum of ``amount`` (for a boolean, the count of true rows)."""
    materialized_df, metrics = materialize_observed(
        df, total=F.sum(amount.cast("bigint"))
    )
    return materialized_df, metrics["total"] or 0
