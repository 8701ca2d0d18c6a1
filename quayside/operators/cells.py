"""Operations on wide-column cells in long format.

A *put* is a row with ``row_key`` and ``cell_value`` (both binary), ``cell_family``, ``qualifier`` and
``cell_version``. A cell's latest put is the one with the highest version, with ties broken by the highest
value. Results are therefore independent of the order in which puts arrive.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.text import utf8_bytes
from quayside.operators.joins import lookup_join

DEFAULT_FAMILY = "cf"
CELL_KEY = ["row_key", "cell_family", "qualifier"]
PUT_COLUMNS = [*CELL_KEY, "cell_version", "cell_value"]


def put_columns(
    row_key: Column,
    qualifier: Column,
    value: Column,
    timestamp: Column,
    family: str = DEFAULT_FAMILY,
) -> list[Column]:
    """Build the columns of a put. The key and value are UTF-8 encoded, and ``timestamp`` sets the version."""
    exprs = [
        utf8_bytes(row_key),
        F.lit(family),
        qualifier,
        F.unix_micros(timestamp),
        utf8_bytes(value),
    ]
    return [expr.alias(name) for expr, name in zip(exprs, PUT_COLUMNS, strict=True)]


def filter_valid_puts(puts: DataFrame) -> DataFrame:
    """Keep the puts that a store accepts: those with a non-empty row key and a non-null version and value."""
    return puts.filter(
        (F.length("row_key") > 0)
        & F.col("cell_version").isNotNull()
        & F.col("cell_value").isNotNull()
    )


def rows_to_puts(
    df: DataFrame,
    row_key: Column,
    timestamp: Column,
    fields: Mapping[str, Column],
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Unpivot each row into one valid put per non-null field. ``fields`` maps qualifiers to values."""
    cells = [
        F.struct(
            F.lit(qualifier).alias("qualifier"), value.cast("string").alias("value")
        )
        for qualifier, value in fields.items()
    ]
    unpivoted_df = df.select(
        row_key.alias("key"), timestamp.alias("time"), F.inline(F.array(*cells))
    )
    return filter_valid_puts(
        unpivoted_df.select(
            put_columns(
                F.col("key"), F.col("qualifier"), F.col("value"), F.col("time"), family
            )
        )
    )


def filter_by_column(
    puts: DataFrame, qualifier: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Keep the puts for the given column family and qualifier."""
    return puts.filter(_is_column(family, qualifier))


def get_latest_cells(puts: DataFrame) -> DataFrame:
    """Return the latest put for each cell. Map-side aggregation keeps hot cells from causing skew."""
    return (
        puts.groupBy(CELL_KEY)
        .agg(F.max(_precedence()).alias("winner"))
        .select(*CELL_KEY, "winner.*")
    )


def get_cells_as_of(puts: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest put for each cell among those with ``received_ts`` at or before ``as_of``.

    ``changed_since`` indicates whether the current value differs from the value at that time.
    """
    snapshots = puts.groupBy(CELL_KEY).agg(
        F.max(F.when(F.col("received_ts") <= as_of, _precedence())).alias("past"),
        F.max(_precedence()).alias("present"),
    )
    changed = F.col("past.cell_value") != F.col("present.cell_value")
    return snapshots.filter(F.col("past").isNotNull()).select(
        *CELL_KEY, "past.*", changed.alias("changed_since")
    )


def get_latest_versions(puts: DataFrame, versions: int) -> DataFrame:
    """Return up to ``versions`` of each cell's latest versions, with a 1-based ``version_rank``.

    Puts with the same version resolve to the highest value. Spark applies the rank limit in each task before the
    shuffle, so no single task receives the full history of a hot cell.
    """
    if versions < 1:
        raise ValueError("At least one version of each cell must be kept.")
    version_window = Window.partitionBy(CELL_KEY).orderBy(F.desc("cell_version"))
    return (
        puts.groupBy(*CELL_KEY, "cell_version")
        .agg(F.max("cell_value").alias("cell_value"))
        .withColumn("version_rank", F.row_number().over(version_window))
        .filter(F.col("version_rank") <= versions)
    )


def pivot_cells(
    cells: DataFrame, qualifiers: Sequence[str], family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Pivot the latest cells to one row per ``row_key``, with a column for each of ``qualifiers``.

    ``cell_count`` and ``last_version`` cover all of the row's cells, including those that are not pivoted.
    """
    values = [
        F.max(F.when(_is_column(family, name), F.col("cell_value"))).alias(name)
        for name in qualifiers
    ]
    return cells.groupBy("row_key").agg(
        *values,
        F.count("*").alias("cell_count"),
        F.max("cell_version").alias("last_version")
    )


def with_cell(
    df: DataFrame,
    row_key: Column,
    puts: DataFrame,
    qualifier: str,
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Add the latest ``cell_value`` and ``cell_version`` of one store column, or nulls if no cell matches."""
    cells = get_latest_cells(filter_by_column(puts, qualifier, family)).select(
        F.col("row_key").alias("_row_key"), "cell_value", "cell_version"
    )
    return lookup_join(
        df.withColumn("_row_key", utf8_bytes(row_key)), cells, ["_row_key"]
    ).drop("_row_key")


def compare_cells(expected_puts: DataFrame, stored_puts: DataFrame) -> DataFrame:
    """Reconcile the stored cells against the expected cells.

    Returns the latest ``expected`` and ``stored`` put and a ``verdict`` for each cell in either input. A union and
    a single aggregation avoid the shuffles of a full outer join.
    """
    expected = F.col("expected")
    stored = F.col("stored")
    combined_df = expected_puts.select(
        *CELL_KEY, _precedence().alias("expected")
    ).unionByName(
        stored_puts.select(*CELL_KEY, _precedence().alias("stored")),
        allowMissingColumns=True,
    )
    verdict = (
        F.when(stored.isNull(), "missing")
        .when(expected.isNull(), "orphan")
        .when(stored.cell_version < expected.cell_version, "stale")
        .when(stored.cell_version > expected.cell_version, "ahead")
        .when(stored.cell_value != expected.cell_value, "conflict")
        .otherwise("same")
    )
    latest_df = combined_df.groupBy(CELL_KEY).agg(
        F.max(expected).alias("expected"), F.max(stored).alias("stored")
    )
    return latest_df.withColumn("verdict", verdict)


def _precedence() -> Column:
    return F.struct("cell_version", "cell_value")


def _is_column(family: str, qualifier: str) -> Column:
    return (F.col("cell_family") == family) & (F.col("qualifier") == qualifier)
