"""Quarantine sink for invalid rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.sinks.tables import Table, new_load_id


class RejectedRowsError(ValueError):
    """Raised when a job in strict mode encounters invalid rows."""


@dataclass(frozen=True)
class Quarantine:
    """A table of rejected rows. If ``strict``, any rejected row also fails the job before it writes output."""

    table: Table
    strict: bool = False

    def put(self, rejected_df: DataFrame, load_id: str | None = None) -> None:
        """Append rejected rows. The write is idempotent per ``load_id``."""
        self.table.append_once(rejected_df.hint("rebalance"), load_id or new_load_id())
        if self.strict and not rejected_df.isEmpty():
            raise RejectedRowsError(
                f"The input has rows that cannot be used; see table {self.table.name}."
            )

    def screen(
        self, df: DataFrame, reason: Column, load_id: str | None = None
    ) -> DataFrame:
        """Quarantine rows with a non-null ``reason``, recording that reason, and return the valid rows."""
        reason_col = (
            "rejection_reason" if "reason" in map(str.lower, df.columns) else "reason"
        )
        self.put(
            df.withColumn(reason_col, reason).filter(F.col(reason_col).isNotNull()),
            load_id,
        )
        return df.filter(reason.isNull())
