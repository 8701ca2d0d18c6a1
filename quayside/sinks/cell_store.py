"""A wide-column store backed by a table of versioned puts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.cells import (
    DEFAULT_FAMILY,
    PUT_COLUMNS,
    get_latest_versions,
    get_latest_cells,
)
from quayside.sinks.tables import Table


@dataclass(frozen=True)
class CellStore:
    """Versioned cells with binary keys and values. Reads return the highest version of each cell.

    Writes are append-only, so their cost is independent of the store's size. They are also idempotent:
    duplicate puts and late-arriving older versions do not change read results.
    """

    table: Table

    def put(self, puts_df: DataFrame) -> None:
        """Upsert cells, creating the store if it does not exist."""
        self.table.append(puts_df.select(*PUT_COLUMNS))

    def read(self) -> DataFrame:
        """Return the latest version of each cell."""
        return get_latest_cells(self.table.read())

    def read_text(
        self, qualifier: str | None = None, family: str = DEFAULT_FAMILY
    ) -> DataFrame:
        """Return a family's latest cells as text with versions as timestamps, optionally filtered by qualifier."""
        cells_df = self.read().filter(F.col("cell_family") == family)
        if qualifier is not None:
            cells_df = cells_df.filter(F.col("qualifier") == qualifier)
        return cells_df.select(
            F.col("row_key").cast("string"),
            "qualifier",
            F.col("cell_value").cast("string").alias("cell_text"),
            F.timestamp_micros("cell_version").alias("cell_time"),
        )

    def compact(self, versions: int = 3) -> None:
        """Keep only the latest ``versions`` of each cell. Reads use the existing data until compaction completes."""
        self.table.replace(
            get_latest_versions(self.table.read(), versions).select(*PUT_COLUMNS)
        )
