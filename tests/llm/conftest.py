"""Fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import functions as F

from quayside.session import sql_setting
from tests.llm.corpora import DOCUMENT_SCHEMA

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "at band block bucket component_id copies count digest kept key n name node row score shard size start terms words"
).split()


@pytest.fixture
def table(frame):
    """Return a factory for three-partition DataFrames with extra columns that expose column name collisions."""

    def build_df(rows, schema=DOCUMENT_SCHEMA):
        conflicting_cols = dict.fromkeys(
            CONFLICTING_COLUMN_NAMES, F.create_map(F.lit("extra"), F.lit(1))
        )
        return frame(rows, schema).coalesce(3).withColumns(conflicting_cols)

    return build_df


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles still run as multiple tasks."""
    with sql_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
