"""Shared test fixtures."""

from functools import partial

import duckdb
import pytest

from quayside.session import build_session, sql_setting
from quayside.sources.datasets import DATASET_SCHEMAS
from quayside.sources.generated import literal_table
from quayside.streaming.runner import StreamRunConfig
from quayside.workspace import Workspace
from tests.support import get_data_dir

NULLABLE_COLUMNS = {
    "topic_messages": ["body"],
    "lookup_snapshots": ["event_id", "event_ts"],
    "event_rows": ["event_id", "message", "event_ts"],
    "landed_files": ["target_day", "schema_name"],
    "play_records": ["play_id", "date_time", "play_event"],
    "service_requests": ["url"],
    "service_replies": ["status_code", "reply_body", "redirect_url", "latency_ms"],
}
DATASETS_WITH_DUPLICATES = [
    "topic_messages",
    "lookup_snapshots",
    "event_rows",
    "play_records",
    "cell_puts",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("quayside-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def workspace(spark):
    """Create an isolated database and folder."""
    return Workspace(spark)


@pytest.fixture
def run(workspace):
    """Return a run config that processes the available input and terminates."""
    return StreamRunConfig(workspace.path("checkpoint"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a DDL schema."""
    return partial(literal_table, spark)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins."""
    with sql_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(scope="session")
def rough_data(tmp_path_factory):
    """Write shuffled copies of the datasets, with extra nulls and duplicates where allowed, and return their folder."""
    folder = tmp_path_factory.mktemp("rough")
    for name in DATASET_SCHEMAS:
        sql = f"SELECT *, hash(source) AS draw FROM '{get_data_dir('sf0.01')}/{name}.parquet' AS source"
        for column in NULLABLE_COLUMNS.get(name, []):
            sql = f"SELECT * REPLACE (if(hash(draw, '{column}') % 23 = 0, NULL, {column}) AS {column}) FROM ({sql})"
        if name in DATASETS_WITH_DUPLICATES:
            sql = f"{sql} UNION ALL SELECT * FROM ({sql}) WHERE draw % 17 = 0"
        duckdb.execute(
            f"COPY (SELECT * EXCLUDE (draw) FROM ({sql}) ORDER BY draw) TO '{folder}/{name}.parquet'"
        )
    return str(folder)
