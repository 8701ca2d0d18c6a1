"""Export a cell store and reconcile it with the table it mirrors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.cells import (
    CELL_KEY,
    compare_cells,
    filter_by_column,
    get_latest_cells,
    pivot_cells,
)
from quayside.operators.plays import EVENT_QUALIFIER, event_puts
from quayside.scratch import materialize
from quayside.sinks.tables import Table


def export_wide_table(puts: DataFrame, qualifiers: Sequence[str], table: Table) -> None:
    """Overwrite ``table`` with the latest cells, pivoted to one row per row key. Values remain binary."""
    table.replace(pivot_cells(get_latest_cells(puts), qualifiers))


def reconcile_play_events(
    plays: DataFrame, puts: DataFrame, repairs: Table
) -> DataFrame:
    """Compare each play's latest event in the table and in the store, and return a verdict per row key.

    Overwrites ``repairs`` with the puts needed to fix missing and stale cells. Other mismatches are only
    reported, since deciding which side is correct requires manual review.
    """
    comparison = materialize(
        compare_cells(event_puts(plays), filter_by_column(puts, EVENT_QUALIFIER))
    )
    repairs.replace(
        comparison.filter(F.col("verdict").isin("missing", "stale")).select(
            *CELL_KEY, "expected.*"
        )
    )
    return comparison.select(
        "row_key",
        F.col("expected.cell_version").alias("table_version"),
        F.col("stored.cell_version").alias("store_version"),
        "verdict",
    )
