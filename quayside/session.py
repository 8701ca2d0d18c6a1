"""Spark session setup."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every micro-batch plans the same few dozen stages, so cache their generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SMALL_FILE_SETTINGS = {
    # A task that reads a hundred files gains little from data locality, so skip fetching block locations.
    "spark.sql.sources.ignoreDataLocality": "true",
    # The default, 4 MB, limits each task to 32 files, however small they are.
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(
    app_name: str = "quayside",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def sql_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a SQL setting that has no equivalent reader or writer option."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def parquet_timestamp_statistics(spark: SparkSession) -> AbstractContextManager[None]:
    """Write Parquet timestamps with statistics, so that timestamp filters can skip row groups."""
    return sql_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """List paths with one task per core, unless the session already sets the listing parallelism.

    By default Spark runs one task per path. Launching that task takes longer than the listing itself, and the
    result it sends to the driver is several times the size of the path's entry.
    """
    return sql_setting(spark, _LISTING_PARALLELISM_KEY, _get_listing_parallelism(spark))


def enable_batched_listing(spark: SparkSession) -> None:
    """Like :func:`batched_listing`, but for the rest of the session."""
    spark.conf.set(_LISTING_PARALLELISM_KEY, _get_listing_parallelism(spark))


def build_small_file_session(spark: SparkSession) -> SparkSession:
    """Create a session tuned for listing and scanning many small files. Settings from ``spark`` take precedence."""
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for key, value in (_SMALL_FILE_SETTINGS | spark.conf.getAll).items():
        if inherited_settings.get(key) != value:
            session.conf.set(key, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _get_listing_parallelism(spark: SparkSession) -> str:
    return spark.conf.get(_LISTING_PARALLELISM_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
